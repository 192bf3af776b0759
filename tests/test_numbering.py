"""Positions and running totals over range-partitioned tables."""

import random

from pyspark.sql import functions as F

from tessera.operators.numbering import dense_numbers, running_totals


def test_numbers_follow_the_order_of_the_keys(spark):
    rng = random.Random(1)
    keys = [rng.randrange(-2**63, 2**63) for _ in range(3_000)] + [-2**63, 2**63 - 1, 0, 1]
    df = spark.createDataFrame([(k,) for k in keys * 2] + [(None,)], "key long").repartition(7)
    assert {r.key: r.number for r in dense_numbers(df, "key").collect()} == {k: i for i, k in enumerate(sorted(set(keys)))}
    assert dense_numbers(df.where("false"), "key").count() == 0


def test_running_totals_pass_partition_borders(spark):
    rng = random.Random(2)
    rows = [(i, rng.random(), rng.randint(0, 9)) for i in range(4_000)]
    df = spark.createDataFrame(rows, "id long, score double, n long").repartition(5)
    got = running_totals(df, [F.desc("score"), F.asc("id")], {"rows": F.lit(1), "total": F.col("n")})
    total = 0
    want = {i: (at, total := total + n) for at, (i, _, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1)}
    assert {r.id: (r.rows, r.total) for r in got.collect()} == want
