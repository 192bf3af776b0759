"""Plans stay inside the JVM where Spark expresses the work, and results do not depend
on how the input is partitioned."""

from collections import Counter

import pytest

from tessera.operators import graph as G
from tessera.operators import text as X
from tessera.plans import  text
from tessera.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapCoGroupsInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def test_results_survive_repartitioning(spark, sf0001):
    posts = read_table(spark, sf0001, "posts")
    a = Counter(X.hashed_tf(posts).collect())
    b = Counter(X.hashed_tf(posts.repartition(7)).collect())
    assert a == b
    links = read_table(spark, sf0001, "links")
    ra = {r.node: round(r.rank, 9) for r in G.pagerank(links).collect()}
    rb = {r.node: round(r.rank, 9) for r in G.pagerank(links.repartition(5)).collect()}
    assert ra == rb


def test_latest_ratings_use_a_hash_table(spark, sf0001):
    from tessera.operators.ratings import latest_ratings
    plan = latest_ratings(spark.read.parquet(f"{sf0001}/ratings.parquet"))._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_latest_rating_prefers_any_time_to_none(spark):
    import datetime as dt
    from tessera.operators.ratings import latest_ratings
    early, late = dt.datetime(1955, 1, 1, 0, 0, 0, 7), dt.datetime(2020, 1, 1)
    rows = [(1, 1, 5, None), (1, 1, 2, early), (2, 1, 3, late), (2, 1, 4, late), (2, 1, 5, early), (3, 1, 1, None), (3, 1, 2, None)]
    got = latest_ratings(spark.createDataFrame(rows, "user_id long, item_id long, rating int, rated_at timestamp"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 2.0, early), (2, 1, 4.0, late), (3, 1, 2.0, None)]
