"""Link-ranking jobs over the ``links`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators.relational import top_k
from tessera.session import new_run_dir
from tessera.sources.tables import read_table


def pagerank(spark: SparkSession, data_dir: str, rounds: int = 5, damping: float = 0.85,
             out_dir: str | None = None) -> DataFrame:
    """Five rounds of unnormalized PageRank; writes and returns the rank table."""
    ranks = G.pagerank(read_table(spark, data_dir, "links"), rounds, damping)
    out_dir = out_dir or new_run_dir(spark, "pagerank")
    ranks.write.parquet(f"{out_dir}/ranks")
    return spark.read.parquet(f"{out_dir}/ranks")


def pagerank_all_nodes(spark: SparkSession, data_dir: str, rounds: int = 5, damping: float = 0.85) -> DataFrame:
    """PageRank keeping every node ranked (nodes without in-links hold the base value)."""
    return G.pagerank(read_table(spark, data_dir, "links"), rounds, damping, keep_all=True)


def link_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round's contribution along each distinct link from ranks of 1.0."""
    return G.weighted_edges(read_table(spark, data_dir, "links")).select(
        "src", "dst", "n_links", F.col("weight").alias("contribution"))


LINK_CONTRIBUTIONS_SQL = """
SELECT src, dst, count(*) AS n_links, count(*) / sum(count(*)) OVER (PARTITION BY src) AS contribution
FROM links GROUP BY src, dst
"""


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every node, counting repeated links and distinct neighbours."""
    return G.degrees(read_table(spark, data_dir, "links"))


LINK_DEGREES_SQL = """
WITH o AS (SELECT src AS node, count(*) AS out_links, count(DISTINCT dst) AS out_distinct FROM links GROUP BY src),
i AS (SELECT dst AS node, count(*) AS in_links, count(DISTINCT src) AS in_distinct FROM links GROUP BY dst)
SELECT coalesce(o.node, i.node) AS node, coalesce(out_links, 0) AS out_links, coalesce(in_links, 0) AS in_links,
       coalesce(out_distinct, 0) AS out_distinct, coalesce(in_distinct, 0) AS in_distinct
FROM o FULL JOIN i ON o.node = i.node
"""


def top_ranked_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k highest-ranked nodes after PageRank, with page addresses where known."""
    ranks = G.pagerank(read_table(spark, data_dir, "links"))
    top = top_k(ranks, [F.col("rank").desc(), F.col("node").asc()], k, rank_col="position")
    pages = read_table(spark, data_dir, "site_pages").select(F.col("url_id").alias("node"), "url")
    return top.join(pages, "node", "left").select("position", "node", "url", "rank")


def _pagerank_sql(rounds: int, keep_all: bool) -> str:
    parts = ["od AS (SELECT src, count(*) AS out FROM links GROUP BY src)"]
    if keep_all:
        parts.append("nodes AS (SELECT src AS node FROM links UNION SELECT dst FROM links)")
        parts.append("r0 AS (SELECT node, 1.0::DOUBLE AS rank FROM nodes)")
    else:
        parts.append("r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank FROM od)")
    for i in range(1, rounds + 1):
        contrib = (f"SELECT l.dst AS node, sum(r.rank / od.out) AS s FROM links l "
                   f"JOIN r{i - 1} r ON l.src = r.node JOIN od ON od.src = l.src GROUP BY l.dst")
        if keep_all:
            parts.append(f"c{i} AS ({contrib}), r{i} AS (SELECT n.node, 0.15 + 0.85 * coalesce(c.s, 0) AS rank "
                         f"FROM nodes n LEFT JOIN c{i} c ON c.node = n.node)")
        else:
            parts.append(f"r{i} AS (SELECT node, 0.15 + 0.85 * s AS rank FROM ({contrib}))")
    return "WITH " + ",\n".join(parts) + f"\nSELECT node, rank FROM r{rounds}"


PAGERANK_SQL = _pagerank_sql(5, keep_all=False)
PAGERANK_ALL_NODES_SQL = _pagerank_sql(5, keep_all=True)
TOP_RANKED_PAGES_SQL = PAGERANK_SQL.replace(
    "\nSELECT node, rank FROM r5",
    """,
t AS (SELECT node, rank, row_number() OVER (ORDER BY rank DESC, node) AS position FROM r5)
SELECT CAST(position AS INTEGER) AS position, node, p.url, rank
FROM t LEFT JOIN site_pages p ON p.url_id = t.node WHERE position <= 100""")
