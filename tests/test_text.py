import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.strings import space_tokens, word_tokens
from tessera.operators import text as X
from tessera.plans import text as P
from tests.oracle import assert_same_rows

CASES = [
    (P.posts_per_group, P.POSTS_PER_GROUP_SQL),
    (P.select_posts, P.SELECT_POSTS_SQL),
    (P.space_token_counts, P.SPACE_TOKEN_COUNTS_SQL),
    (P.word_tokens, P.WORD_TOKENS_SQL),
    (P.token_counts, P.TOKEN_COUNTS_SQL),
    (P.rare_tokens, P.RARE_TOKENS_SQL),
    (P.vocabulary, P.VOCABULARY_SQL),
    (P.vocabulary_report, P.VOCABULARY_REPORT_SQL),
    (P.tokenize_posts, P.TOKENIZE_POSTS_SQL),
    (P.hashed_term_counts, P.HASHED_TERM_COUNTS_SQL),
    (P.idf_table, P.IDF_TABLE_SQL),
    (P.post_tfidf, P.POST_TFIDF_SQL),
    (P.tfidf_weight_range, P.TFIDF_WEIGHT_RANGE_SQL),
    (P.term_weights, P.TERM_WEIGHTS_SQL),
    (P.post_pair_cosine, P.POST_PAIR_COSINE_SQL),
    (P.group_similarity_matrix, P.GROUP_SIMILARITY_MATRIX_SQL),
    (P.group_tfidf, P.GROUP_TFIDF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf0001, odd, job, sql):
    for d in (sf0001, odd):
        assert_same_rows(job(spark, d), d, sql)


def test_java_split_edge_cases(spark):
    df = spark.createDataFrame([(" a_b café x1. ",), ("",), ("...",), ("a  b  ",)], "s string")
    rows = df.select(word_tokens(F.col("s")).alias("w"), space_tokens(F.col("s")).alias("sp")).collect()
    assert rows[0].w == ["", "a_b", "caf", "x1"]
    assert rows[1].w == [""] and rows[1].sp == [""]
    assert rows[2].w == [] and rows[2].sp == ["..."]
    assert rows[3].sp == ["a", "", "b"]


def test_tfidf_known_answer(spark):
    # three made-up documents: [aa bb bb], [aa cc], [aa]
    tf = spark.createDataFrame([("d1", 1, 1.0), ("d1", 2, 2.0), ("d2", 1, 1.0), ("d2", 3, 1.0), ("d3", 1, 1.0)],
                               "path string, bucket int, tf double")
    idf = X.idf_table(tf, 3)
    w = {(r.path, r.bucket): r.weight for r in X.tfidf(tf, idf).collect()}
    assert w[("d1", 1)] == 0.0
    assert w[("d1", 2)] == pytest.approx(2 * math.log(4 / 2), abs=1e-4)
    assert w[("d2", 3)] == pytest.approx(math.log(4 / 2), abs=1e-4)


def test_pair_cosine_laws(spark, sf001):
    paths = [r.path for r in spark.read.parquet(f"{sf001}/posts.parquet").limit(3).collect()]
    pairs = [(paths[0], paths[1]), (paths[1], paths[0]), (paths[2], paths[2]), (paths[0], "missing")]
    rows = {(r.path_a, r.path_b): r.cosine for r in P.post_pair_cosine(spark, sf001, pairs).collect()}
    assert rows[(paths[0], paths[1])] == pytest.approx(rows[(paths[1], paths[0])])
    if rows[(paths[2], paths[2])] is not None:
        assert rows[(paths[2], paths[2])] == pytest.approx(1.0)
    assert rows[(paths[0], "missing")] is None


def test_sampling(spark, sf001):
    n = spark.read.parquet(f"{sf001}/posts.parquet").count()
    a = P.sample_posts(spark, sf001).collect()
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(0.1 * n) + 1
    assert sorted(a) == sorted(P.sample_posts(spark, sf001).collect())
    row = P.sampled_group_cosine(spark, sf001, fraction=0.5).collect()
    assert "comp." in row[0].path_a and "sci." in row[0].path_b
    direct = P.post_pair_cosine(spark, sf001, [(row[0].path_a, row[0].path_b)]).collect()[0].cosine
    assert direct == pytest.approx(row[0].cosine, rel=1e-12)


def test_page_group_match_matches_sql(spark, sf001):
    assert_same_rows(P.page_group_match(spark, sf001), sf001, P.PAGE_GROUP_MATCH_SQL)


def test_similar_posts_match_sql(spark, sf001):
    assert_same_rows(P.similar_posts(spark, sf001), sf001, P.SIMILAR_POSTS_SQL)
