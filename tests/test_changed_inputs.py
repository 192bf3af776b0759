"""Jobs follow their input: changed tables, other partition layouts, odd fields and groups without common words."""

from pyspark.sql import functions as F

from tessera.operators.pages import with_page_problems
from tessera.operators.relational import sample_with_replacement
from tessera.operators.text import group_similarity


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(5_000).withColumn("text", F.concat(F.lit("t"), "id"))
    one, many = (sorted(r.id for r in sample_with_replacement(rows.repartition(n), 0.3, 7).collect()) for n in (1, 9))
    assert one == many
    assert 1_350 < len(one) < 1_650 and len(set(one)) < len(one)


def test_odd_number_fields_are_malformed(spark):
    good = ["1"] * 21
    rows = [(0, [*good, '"2.5"']), (1, [*good, None]), (2, [*good, '1"2']), (3, [*good, "7\n"])]
    pages = spark.createDataFrame([(i, 1, f) for i, f in rows], "url_id long, label int, fields array<string>")
    problems = {r.url_id: r.problem for r in with_page_problems(pages).collect()}
    assert problems == {0: None, 1: "malformed number", 2: "malformed number", 3: "malformed number"}


def test_groups_without_common_words_have_a_row(spark):
    weights = spark.createDataFrame([("a/1", 1, 1.0), ("b/1", 2, 1.0), ("b/2", 2, 3.0)], "path string, bucket int, weight double")
    groups = spark.createDataFrame([("a/1", "a"), ("b/1", "b"), ("b/2", "b")], "path string, `group` string")
    got = {(r.group_a, r.group_b): (r.n_pairs, round(r.mean_cosine, 9)) for r in group_similarity(weights, groups).collect()}
    assert got == {("a", "b"): (2, 0.0), ("b", "b"): (1, 1.0)}
