import pytest

from tessera.operators import graph as G
from tessera.plans import graph as P
from tests.oracle import assert_same_rows

CASES = [
    (P.pagerank, P.PAGERANK_SQL),
    (P.pagerank_all_nodes, P.PAGERANK_ALL_NODES_SQL),
    (P.link_contributions, P.LINK_CONTRIBUTIONS_SQL),
    (P.link_degrees, P.LINK_DEGREES_SQL),
    (P.top_ranked_pages, P.TOP_RANKED_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_same_rows(job(spark, d), d, sql)


def test_four_node_known_answer(spark):
    # A:[D] B:[A] C:[A,B] D:[A,C] with letters as ids 1..4
    edges = [(1, 4), (2, 1), (3, 1), (3, 2), (4, 1), (4, 3)]
    links = spark.createDataFrame(edges, "src long, dst long")
    ranks = {r.node: r.rank for r in G.pagerank(links).collect()}
    assert ranks[1] == pytest.approx(1.479600, abs=1e-6)
    assert ranks[2] == pytest.approx(0.441682, abs=1e-6)
    assert ranks[3] == pytest.approx(0.741773, abs=1e-6)
    assert ranks[4] == pytest.approx(1.336945, abs=1e-6)


def test_contributions_sum_to_one(spark, sf001):
    from pyspark.sql import functions as F
    sums = P.link_contributions(spark, sf001).groupBy("src").agg(F.sum("contribution").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_rounds_move_no_edges_and_split_hubs(spark, sf001, monkeypatch):
    from pyspark.sql import functions as F
    links = spark.read.parquet(f"{sf001}/links.parquet")
    want = {r.node: r.rank for r in G.pagerank(links).collect()}
    monkeypatch.setattr(G, "PART_EDGES", 5)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        edges, hubs = G.placed_edges(links)
        assert hubs.count() and edges.groupBy("src", "part").count().agg(F.max("count")).first()[0] < 25
        ranks = links.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
        plan = G.contributions(edges, hubs, ranks)._jdf.queryExecution().executedPlan().toString()
        scan = next(i for i, line in enumerate(plan.splitlines()) if "InMemoryTableScan" in line)
        join = max(i for i, line in enumerate(plan.splitlines()[:scan]) if "Join" in line)
        assert not any("Exchange" in line for line in plan.splitlines()[join:scan])     # the edges meet the ranks where they are
        got = {r.node: r.rank for r in G.pagerank(links).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == pytest.approx(want, rel=1e-9)
