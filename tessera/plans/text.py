"""Text jobs over the ``posts`` corpus (one row per post file: path and full text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.functions.strings import parent_dir
from tessera.operators import text as X
from tessera.operators.blocked import similar_sparse
from tessera.operators.relational import sample_with_replacement, top_n_per_group
from tessera.session import cut_lineage, new_run_dir
from tessera.sources.tables import read_table, spread

# The probe words of the original common-versus-rare comparison.
PROBE_TERMS = ("telescope", "legislation", "investment", "you", "do", "we")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "posts"))


# DuckDB forms of the Java-style splits used by the oracles: trailing separators are cut
# before splitting, "" gives [""] and a text of separators gives [].
def _split_sql(expr: str, sep_regex: str) -> str:
    return (f"(CASE WHEN {expr} = '' THEN [''] WHEN regexp_replace({expr}, '({sep_regex})+$', '') = '' "
            f"THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace({expr}, '({sep_regex})+$', ''), "
            f"'{sep_regex}') END)")


_WORDS_SQL = f"list_transform({_split_sql('text', chr(92) + 'W+')}, lambda t: lower(t))"
_SPACES_SQL = f"list_transform({_split_sql('text', ' ')}, lambda t: lower(t))"
_WORD_ROWS_SQL = f"""
wr AS (SELECT path, CAST(i - 1 AS INTEGER) AS pos, w[i] AS token
       FROM (SELECT path, {_WORDS_SQL} AS w FROM posts), range(1, len(w) + 1) t(i)),
tc AS (SELECT token, count(*) AS n FROM wr WHERE NOT regexp_matches(token, '[0-9]') GROUP BY token),
vocab AS (SELECT token, n FROM tc WHERE token NOT IN ('the', 'to', 'a', 'of', 'and') AND length(token) >= 2 AND n >= 2),
kept AS (SELECT wr.path, wr.pos, wr.token FROM wr JOIN vocab USING (token))
"""


def _java_hash_sql(col: str) -> str:
    # fold over UTF-16 code units (all kept tokens are ASCII words)
    return (f"CAST(list_reduce(list_transform(range(1, length({col}) + 1), lambda i: ascii(substr({col}, i, 1))::BIGINT), "
            f"lambda h, c: (h * 31 + c) % 4294967296, 0::BIGINT) AS BIGINT)")


_TF_SQL = _WORD_ROWS_SQL + f""",
kc AS (SELECT path, token, count(*) AS c FROM kept GROUP BY path, token),
hv AS (SELECT token, {_java_hash_sql('token')} AS h FROM vocab),
tf AS (SELECT path, CAST(((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 262144 + 262144) % 262144 AS INTEGER) AS bucket,
              CAST(sum(c) AS DOUBLE) AS tf
       FROM kc JOIN hv USING (token) GROUP BY 1, 2),
nd AS (SELECT count(*) AS n FROM posts),
idf AS (SELECT bucket, count(*) AS df, (SELECT n FROM nd) AS n_docs,
               ln(((SELECT n FROM nd) + 1.0) / (count(*) + 1.0)) AS idf FROM tf GROUP BY bucket),
w AS (SELECT path, bucket, tf * idf AS weight FROM tf JOIN idf USING (bucket))
"""


def posts_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per discussion group (parent directory of the path)."""
    return X.document_groups(_posts(spark, data_dir))


POSTS_PER_GROUP_SQL = """
SELECT CASE WHEN len(p) >= 2 THEN p[len(p) - 1] END AS group_name, count(*) AS n
FROM (SELECT CASE WHEN regexp_replace(path, '/+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(path, '/+$', ''), '/') END AS p FROM posts) GROUP BY 1
"""


def select_posts(spark: SparkSession, data_dir: str, substring: str = "comp.") -> DataFrame:
    """Posts whose full path contains ``substring`` (case-sensitive)."""
    return _posts(spark, data_dir).filter(F.col("path").contains(substring))


SELECT_POSTS_SQL = "SELECT path, text FROM posts WHERE contains(path, 'comp.')"


def space_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lower-cased tokens split on single spaces only."""
    return X.space_token_counts(_posts(spark, data_dir))


SPACE_TOKEN_COUNTS_SQL = f"SELECT token, count(*) AS n FROM (SELECT unnest({_SPACES_SQL}) AS token FROM posts) GROUP BY token"


def word_tokens(spark: SparkSession, data_dir: str, drop_digits: bool = False) -> DataFrame:
    """Every word-token occurrence (path, pos, token), lower-cased, in order."""
    return X.word_token_rows(_posts(spark, data_dir), drop_digits=drop_digits)


WORD_TOKENS_SQL = "WITH " + _WORD_ROWS_SQL + "SELECT path, pos, token FROM wr"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide occurrence counts of digit-free word tokens."""
    return X.token_counts(_posts(spark, data_dir))


TOKEN_COUNTS_SQL = "WITH " + _WORD_ROWS_SQL + "SELECT token, n FROM tc"


def rare_tokens(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Tokens seen fewer than ``min_count`` times in the corpus."""
    return X.rare_tokens(X.token_counts(_posts(spark, data_dir)), min_count)


RARE_TOKENS_SQL = "WITH " + _WORD_ROWS_SQL + "SELECT token FROM tc WHERE n < 2"


def vocabulary(spark: SparkSession, data_dir: str, min_len: int = 2, min_count: int = 2) -> DataFrame:
    """Digit-free tokens without stop words, short or rare tokens, with counts."""
    return X.vocabulary(X.token_counts(_posts(spark, data_dir)), min_len=min_len, min_count=min_count)


VOCABULARY_SQL = "WITH " + _WORD_ROWS_SQL + "SELECT token, n FROM vocab"


def vocabulary_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Vocabulary size and the k most and least frequent tokens after each cleaning stage."""
    posts = _posts(spark, data_dir)
    words = X.word_token_counts(posts).cache()
    no_digits = words.filter(~F.col("token").rlike("[0-9]"))
    no_stop = no_digits.filter(~F.col("token").isin(*X.STOP_WORDS))
    min_len = no_stop.filter(F.length("token") >= X.MIN_LEN)
    no_rare = min_len.filter(F.col("n") >= X.MIN_COUNT)
    stages = [("space", X.space_token_counts(posts)), ("word", words), ("no_digits", no_digits),
              ("no_stopwords", no_stop), ("min_length", min_len), ("no_rare", no_rare)]
    long = None
    for name, frame in stages:
        f = frame.select(F.lit(name).alias("stage"), "token", "n")
        long = f if long is None else long.unionByName(f)
    long = long.cache()
    size = long.groupBy("stage").agg(F.count(F.lit(1)).alias("size"))
    top = top_n_per_group(long, ["stage"], [F.col("n").desc(), F.col("token").asc()], k).withColumn("side", F.lit("top"))
    bottom = top_n_per_group(long, ["stage"], [F.col("n").asc(), F.col("token").asc()], k).withColumn("side", F.lit("bottom"))
    return (top.unionByName(bottom).join(size, "stage")
               .select("stage", "size", "side", "rank", "token", "n"))


VOCABULARY_REPORT_SQL = "WITH " + _WORD_ROWS_SQL + f""",
sp AS (SELECT token, count(*) AS n FROM (SELECT unnest({_SPACES_SQL}) AS token FROM posts) GROUP BY token),
wc AS (SELECT token, count(*) AS n FROM wr GROUP BY token),
st AS (SELECT 'space' AS stage, token, n FROM sp
       UNION ALL SELECT 'word', token, n FROM wc
       UNION ALL SELECT 'no_digits', token, n FROM tc
       UNION ALL SELECT 'no_stopwords', token, n FROM tc WHERE token NOT IN ('the', 'to', 'a', 'of', 'and')
       UNION ALL SELECT 'min_length', token, n FROM tc WHERE token NOT IN ('the', 'to', 'a', 'of', 'and') AND length(token) >= 2
       UNION ALL SELECT 'no_rare', token, n FROM vocab),
sz AS (SELECT stage, count(*) AS size FROM st GROUP BY stage),
rk AS (SELECT stage, token, n, row_number() OVER (PARTITION BY stage ORDER BY n DESC, token) AS rt,
              row_number() OVER (PARTITION BY stage ORDER BY n ASC, token) AS rb FROM st)
SELECT stage, size, 'top' AS side, CAST(rt AS INTEGER) AS rank, token, n FROM rk JOIN sz USING (stage) WHERE rt <= 20
UNION ALL
SELECT stage, size, 'bottom', CAST(rb AS INTEGER), token, n FROM rk JOIN sz USING (stage) WHERE rb <= 20
"""


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's cleaned token list (order and repeats kept; [] when nothing survives)."""
    return X.tokenize(_posts(spark, data_dir))


TOKENIZE_POSTS_SQL = "WITH " + _WORD_ROWS_SQL + """
SELECT p.path, coalesce(k.tokens, []::VARCHAR[]) AS tokens FROM posts p
LEFT JOIN (SELECT path, list(token ORDER BY pos) AS tokens FROM kept GROUP BY path) k USING (path)
"""


def hashed_term_counts(spark: SparkSession, data_dir: str, dim: int = X.DIM) -> DataFrame:
    """Raw counts of each post's cleaned tokens in ``dim`` Java-hash buckets."""
    return X.hashed_tf(_posts(spark, data_dir), dim=dim)


HASHED_TERM_COUNTS_SQL = "WITH " + _TF_SQL + "SELECT path, bucket, tf FROM tf"


def _tfidf_parts(spark: SparkSession, data_dir: str, dim: int = X.DIM):
    # N from the plain scan (Parquet metadata), not from the spread copy of the texts
    n_docs = read_table(spark, data_dir, "posts").count()
    tf = X.hashed_tf(_posts(spark, data_dir), dim=dim)
    idf = X.idf_table(tf, n_docs)
    return tf, idf, n_docs


def idf_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per bucket: document frequency, N and IDF; written so later jobs can weight new text."""
    _, idf, _ = _tfidf_parts(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "idf_table")
    idf.write.parquet(f"{out_dir}/idf")
    return spark.read.parquet(f"{out_dir}/idf")


IDF_TABLE_SQL = "WITH " + _TF_SQL + "SELECT bucket, df, n_docs, idf FROM idf"


def post_tfidf(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole text job: tokens, hashed counts and IDF weights; writes the frequency and weight tables."""
    n_docs = read_table(spark, data_dir, "posts").count()
    # both tables come from the same term counts: tokenize the corpus once
    tf = X.hashed_tf(_posts(spark, data_dir)).persist()
    out_dir = out_dir or new_run_dir(spark, "post_tfidf")
    X.idf_table(tf, n_docs).write.parquet(f"{out_dir}/idf")
    idf_written = spark.read.parquet(f"{out_dir}/idf")
    X.tfidf(tf, idf_written).write.parquet(f"{out_dir}/weights")
    tf.unpersist()
    return spark.read.parquet(f"{out_dir}/weights")


POST_TFIDF_SQL = "WITH " + _TF_SQL + "SELECT path, bucket, weight FROM w"


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    tf, idf, _ = _tfidf_parts(spark, data_dir)
    return X.tfidf(tf, idf)


def tfidf_weight_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest stored TF-IDF weight, and the number of posts with entries."""
    w = _weights(spark, data_dir)
    return w.agg(F.count_distinct("path").alias("n_docs"), F.min("weight").alias("min_weight"),
                 F.max("weight").alias("max_weight"))


TFIDF_WEIGHT_RANGE_SQL = "WITH " + _TF_SQL + """
SELECT count(DISTINCT path) AS n_docs, min(weight) AS min_weight, max(weight) AS max_weight FROM w
"""


def term_weights(spark: SparkSession, data_dir: str, terms=PROBE_TERMS) -> DataFrame:
    """TF-IDF of an ad hoc word list under the corpus's frequency table."""
    _, idf, n_docs = _tfidf_parts(spark, data_dir)
    return X.term_weights(X.literal_terms(spark, terms), idf, n_docs)


def _term_list_sql(terms) -> str:
    values = ", ".join(f"('{t}')" for t in terms)
    return "WITH " + _TF_SQL + f""",
terms(term) AS (VALUES {values}),
tb AS (SELECT term, CAST(((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 262144 + 262144) % 262144 AS INTEGER) AS bucket
       FROM (SELECT term, {_java_hash_sql('term')} AS h FROM terms)),
ttf AS (SELECT bucket, count(*) AS tf FROM tb GROUP BY bucket)
SELECT DISTINCT tb.term, tb.bucket, ttf.tf * ln(((SELECT n FROM nd) + 1.0) / (coalesce(idf.df, 0) + 1.0)) AS weight
FROM tb JOIN ttf USING (bucket) LEFT JOIN idf USING (bucket)
"""


TERM_WEIGHTS_SQL = _term_list_sql(PROBE_TERMS)


def _first_of_group_pairs(posts: DataFrame) -> DataFrame:
    """Each post paired with the first post (smallest path) of its group."""
    g = posts.select("path", parent_dir(F.col("path")).alias("group"))
    first = g.groupBy("group").agg(F.min("path").alias("doc_b"))
    return g.join(first, "group").select(F.col("path").alias("doc_a"), "doc_b")


def post_pair_cosine(spark: SparkSession, data_dir: str, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """TF-IDF cosine of given (path_a, path_b) pairs; by default every post against its group's first post."""
    posts = _posts(spark, data_dir)
    if pairs is None:
        pair_df = _first_of_group_pairs(posts)
    else:
        pair_df = spark.createDataFrame(pairs, "doc_a string, doc_b string")
    # the weights feed both sides and the norms: materialise them once
    out = X.pair_cosines(cut_lineage(_weights(spark, data_dir)), pair_df)
    return out.select(F.col("doc_a").alias("path_a"), F.col("doc_b").alias("path_b"), "cosine")


POST_PAIR_COSINE_SQL = "WITH " + _TF_SQL + """,
g AS (SELECT path, string_split(path, '/')[-2] AS grp FROM posts),
pairs AS (SELECT DISTINCT g.path AS path_a, f.first AS path_b FROM g JOIN (SELECT grp, min(path) AS first FROM g GROUP BY grp) f USING (grp)),
nrm AS (SELECT path, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY path),
dots AS (SELECT p.path_a, p.path_b, sum(a.weight * b.weight) AS dot FROM pairs p
         JOIN w a ON a.path = p.path_a JOIN w b ON b.path = p.path_b AND b.bucket = a.bucket GROUP BY 1, 2)
SELECT p.path_a, p.path_b, CASE WHEN na.norm * nb.norm > 0 THEN coalesce(d.dot, 0) / (na.norm * nb.norm) END AS cosine
FROM pairs p LEFT JOIN nrm na ON na.path = p.path_a LEFT JOIN nrm nb ON nb.path = p.path_b
LEFT JOIN dots d ON d.path_a = p.path_a AND d.path_b = p.path_b
"""


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded sample of posts with replacement at ``fraction``."""
    return sample_with_replacement(read_table(spark, data_dir, "posts"), fraction, seed)


def sampled_group_cosine(spark: SparkSession, data_dir: str, substring_a: str = "comp.",
                         substring_b: str = "sci.", fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Draw one post from each of two path subsets by seeded sampling; report their cosine."""
    posts = _posts(spark, data_dir)

    def draw(sub: str, role: str) -> DataFrame:
        sampled = sample_with_replacement(posts.filter(F.col("path").contains(sub)), fraction, seed)
        return sampled.select(F.lit(role).alias("role"), "path")

    both = draw(substring_a, "a").unionByName(draw(substring_b, "b"))
    pair = (both.agg(F.min(F.when(F.col("role") == "a", F.col("path"))).alias("doc_a"),
                     F.min(F.when(F.col("role") == "b", F.col("path"))).alias("doc_b"))
                .filter(F.col("doc_a").isNotNull() & F.col("doc_b").isNotNull()))
    out = X.pair_cosines(_weights(spark, data_dir), pair)
    return out.select(F.col("doc_a").alias("path_a"), F.col("doc_b").alias("path_b"), "cosine")


def group_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TF-IDF cosine between posts of every pair of groups (same group included)."""
    posts = _posts(spark, data_dir)
    groups = posts.select("path", parent_dir(F.col("path")).alias("group")).filter(F.col("group").isNotNull())
    # the weights feed the norms and the unit vectors: materialise them once
    return X.group_similarity(cut_lineage(_weights(spark, data_dir)), groups)


GROUP_SIMILARITY_MATRIX_SQL = "WITH " + _TF_SQL + """,
g AS (SELECT path, string_split(path, '/')[-2] AS grp FROM posts),
nrm AS (SELECT path, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY path HAVING sqrt(sum(weight * weight)) > 0),
e AS (SELECT nrm.path, g.grp FROM nrm JOIN g USING (path)),
pairs AS (SELECT a.path AS pa, b.path AS pb, a.grp AS ga, b.grp AS gb FROM e a JOIN e b
          ON a.path <> b.path AND (a.grp < b.grp OR (a.grp = b.grp AND a.path < b.path))),
dots AS (SELECT p.pa, p.pb, sum(x.weight * y.weight) AS dot FROM pairs p
         JOIN w x ON x.path = p.pa JOIN w y ON y.path = p.pb AND y.bucket = x.bucket GROUP BY 1, 2)
SELECT p.ga AS group_a, p.gb AS group_b, count(*) AS n_pairs,
       avg(coalesce(d.dot, 0) / (na.norm * nb.norm)) AS mean_cosine
FROM pairs p JOIN nrm na ON na.path = p.pa JOIN nrm nb ON nb.path = p.pb
LEFT JOIN dots d ON d.pa = p.pa AND d.pb = p.pb GROUP BY 1, 2
"""


def group_tfidf(spark: SparkSession, data_dir: str, substring: str = "sci.") -> DataFrame:
    """TF-IDF weights of the posts whose path contains ``substring``, frequencies from all posts."""
    return _weights(spark, data_dir).filter(F.col("path").contains(substring))


GROUP_TFIDF_SQL = "WITH " + _TF_SQL + "SELECT path, bucket, weight FROM w WHERE contains(path, 'sci.')"


def page_group_match(spark: SparkSession, data_dir: str, corpus_dir: str | None = None) -> DataFrame:
    """The discussion group that each web page's text resembles most, with their cosine.

    ``corpus_dir`` is a folder that :func:`post_tfidf` wrote, whose frequencies and weights are used
    as they are; without it that job runs first.  A page without weights, or a corpus without
    any, gives nulls.
    """
    if corpus_dir is None:
        corpus_dir = new_run_dir(spark, "page_group_match")
        post_tfidf(spark, data_dir, corpus_dir)
    idf, weights = spark.read.parquet(f"{corpus_dir}/idf"), spark.read.parquet(f"{corpus_dir}/weights")
    groups = (weights.groupBy(parent_dir(F.col("path")).alias("group_name"), "bucket").agg(F.sum("weight").alias("weight"))
                     .filter(F.col("group_name").isNotNull()))
    pages = read_table(spark, data_dir, "site_pages").select("url_id", "boilerplate")
    counts = X.token_counts(_posts(spark, data_dir))
    vectors = cut_lineage(X.new_text_weights(pages, counts, idf, "url_id", "boilerplate"))
    return pages.select("url_id").join(X.nearest_group(vectors, groups, "url_id"), "url_id", "left")


PAGE_GROUP_MATCH_SQL = "WITH " + _TF_SQL + f""",
pw AS (SELECT url_id, unnest({_WORDS_SQL.replace('text', 'boilerplate')}) AS token FROM site_pages),
pc AS (SELECT url_id, token, count(*) AS c FROM pw
       WHERE NOT regexp_matches(token, '[0-9]') AND token NOT IN ('the', 'to', 'a', 'of', 'and') AND length(token) >= 2
         AND token NOT IN (SELECT token FROM tc WHERE n < 2) GROUP BY url_id, token),
ph AS (SELECT token, {_java_hash_sql('token')} AS h FROM (SELECT DISTINCT token FROM pc)),
pt AS (SELECT url_id, CAST(((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 262144 + 262144) % 262144 AS INTEGER) AS bucket,
              sum(c) AS tf FROM pc JOIN ph USING (token) GROUP BY 1, 2),
pv AS (SELECT url_id, bucket, tf * ln(((SELECT n FROM nd) + 1.0) / (coalesce(df, 0) + 1.0)) AS weight FROM pt LEFT JOIN idf USING (bucket)),
gv AS (SELECT string_split(path, '/')[-2] AS group_name, bucket, sum(weight) AS weight FROM w GROUP BY 1, 2),
pn AS (SELECT url_id, sqrt(sum(weight * weight)) AS norm FROM pv GROUP BY url_id HAVING norm > 0),
gn AS (SELECT group_name, sqrt(sum(weight * weight)) AS norm FROM gv WHERE group_name IS NOT NULL GROUP BY group_name HAVING norm > 0),
dt AS (SELECT url_id, group_name, sum(pv.weight * gv.weight) AS dot FROM pv JOIN gv USING (bucket) GROUP BY 1, 2),
cs AS (SELECT url_id, group_name, coalesce(dot, 0) / (pn.norm * gn.norm) AS cosine
       FROM pn CROSS JOIN gn LEFT JOIN dt USING (url_id, group_name)),
rk AS (SELECT *, row_number() OVER (PARTITION BY url_id ORDER BY round(cosine, 9) DESC, group_name) AS r FROM cs)
SELECT site_pages.url_id, group_name, cosine FROM site_pages LEFT JOIN rk ON rk.url_id = site_pages.url_id AND r = 1
"""


def similar_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every post the ``k`` other posts of highest TF-IDF cosine; writes the weights on the way."""
    weights = post_tfidf(spark, data_dir)
    unit = weights.join(X.norms(weights).filter(F.col("norm") > 0), "path").groupBy("path").agg(
        F.collect_list(F.struct("bucket", (F.col("weight") / F.col("norm")).alias("u"))).alias("v"))
    vectors = cut_lineage(unit.select(F.col("path").alias("key"), F.col("v.bucket").alias("dims"), F.col("v.u").alias("weights")))
    return similar_sparse(vectors, k).select(
        F.col("key").alias("path"), "rank", F.col("neighbour").alias("neighbour_path"), F.col("score").alias("cosine"))


SIMILAR_POSTS_SQL = "WITH " + _TF_SQL + """,
nm AS (SELECT path, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY path HAVING norm > 0),
u AS (SELECT path, bucket, weight / norm AS u FROM w JOIN nm USING (path)),
c AS (SELECT a.path, b.path AS neighbour_path, sum(a.u * b.u) AS cosine
      FROM u a JOIN u b ON a.bucket = b.bucket AND a.path <> b.path GROUP BY 1, 2),
r AS (SELECT path, row_number() OVER (PARTITION BY path ORDER BY round(cosine, 9) DESC, neighbour_path) AS rank,
             neighbour_path, cosine FROM c WHERE round(cosine, 9) > 0)
SELECT path, CAST(rank AS INTEGER) AS rank, neighbour_path, cosine FROM r WHERE rank <= 10
"""


def post_group_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group that a post's words suggest to a model of all other posts, beside the group it is in."""
    groups = read_table(spark, data_dir, "posts").select("path", parent_dir(F.col("path")).alias("group_name"))
    return X.group_of_unseen(post_tfidf(spark, data_dir), groups.filter(F.col("group_name").isNotNull()))


POST_GROUP_CHECK_SQL = "WITH " + _TF_SQL + """,
g AS (SELECT path, string_split(path, '/')[-2] AS grp FROM posts),
s AS (SELECT grp, bucket, sum(weight) AS s FROM w JOIN g USING (path) GROUP BY grp, bucket),
c AS (SELECT grp, count(*) AS n, coalesce((SELECT sum(s) FROM s WHERE s.grp = g.grp), 0) AS total FROM g GROUP BY grp),
l AS (SELECT path, sum(weight) AS len FROM w GROUP BY path),
d AS (SELECT w.path, s.grp, sum(w.weight * ln(1 + greatest(s.s - CASE WHEN s.grp = g.grp THEN w.weight ELSE 0 END, 0))) AS dot
      FROM w JOIN g USING (path) JOIN s USING (bucket) GROUP BY w.path, s.grp),
r AS (SELECT g.path, g.grp, c.grp AS predicted, ln((c.n - (c.grp = g.grp)::INT + 1) / ((SELECT count(*) FROM g) - 1 + (SELECT count(*) FROM c)))
             + coalesce(dot, 0) - coalesce(len, 0) * ln(greatest(total - CASE WHEN c.grp = g.grp THEN coalesce(len, 0) ELSE 0 END, 0)
             + (SELECT count(*) FROM idf)) AS score
      FROM g CROSS JOIN c LEFT JOIN l USING (path) LEFT JOIN d ON d.path = g.path AND d.grp = c.grp)
SELECT path, grp AS group_name, arg_min(predicted, (-round(score, 6), predicted)) AS predicted_group FROM r GROUP BY path, grp
"""
