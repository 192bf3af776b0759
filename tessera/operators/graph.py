"""Link-graph operators: degrees, rank contributions and unnormalized PageRank."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

PART_EDGES = 1_000_000      # edges of one source that a task takes at most, on average


def weighted_edges(links: DataFrame) -> DataFrame:
    """Distinct (src, dst) with ``n_links`` and ``weight = n_links / out(src)``.

    Both counts are aggregates combined map-side, so a hub source with a large share
    of the links never lands whole in one task; the join of pairs with out-degrees
    is one that adaptive execution can split when a source is hot.
    """
    pairs = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_links"))
    out = pairs.groupBy("src").agg(F.sum("n_links").alias("_out"))
    return (pairs.join(out, "src")
                 .withColumn("weight", F.col("n_links") / F.col("_out"))
                 .drop("_out"))


def degrees(links: DataFrame) -> DataFrame:
    """Per node: out/in link counts (repeats included) and distinct out/in neighbours."""
    pairs = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = pairs.groupBy(F.col("src").alias("node")).agg(
        F.sum("n").alias("out_links"), F.count(F.lit(1)).alias("out_distinct"))
    inn = pairs.groupBy(F.col("dst").alias("node")).agg(
        F.sum("n").alias("in_links"), F.count(F.lit(1)).alias("in_distinct"))
    return out.join(inn, "node", "full").select(
        "node",
        F.coalesce("out_links", F.lit(0)).cast("bigint").alias("out_links"),
        F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
        F.coalesce("out_distinct", F.lit(0)).cast("bigint").alias("out_distinct"),
        F.coalesce("in_distinct", F.lit(0)).cast("bigint").alias("in_distinct"))


def placed_edges(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weighted edges (src, part, dst, weight), kept on disk by (src, part), and the hubs (src, parts).

    A source with more than ``PART_EDGES`` edges is a hub; its edges are dealt to several parts, so that no
    task holds them all.
    """
    edges = cut_lineage(weighted_edges(links).select("src", "dst", "weight"))
    sizes = edges.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / PART_EDGES).cast("int").alias("parts"))
    hubs = cut_lineage(sizes.where("parts > 1"))
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    shards = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = edges.join(hubs, "src", "left").select("src", part, "dst", "weight").repartition(shards, "src", "part")
    return placed.persist(StorageLevel.DISK_ONLY), hubs


def contributions(edges: DataFrame, hubs: DataFrame, ranks: DataFrame) -> DataFrame:
    """What each node (dst) receives in one round, as ``s``; a hub's rank goes to all parts of its edges."""
    parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    sent = ranks.join(hubs, F.col("node") == F.col("src"), "left").select(F.col("node").alias("src"), parts, "rank")
    return edges.join(sent, ["src", "part"]).groupBy("dst").agg(F.sum(F.col("rank") * F.col("weight")).alias("s"))


def pagerank(links: DataFrame, rounds: int = 5, damping: float = 0.85, keep_all: bool = False) -> DataFrame:
    """Unnormalized PageRank: ``rank(v) = (1 - d) + d * sum(rank(u) / out(u))``.

    Ranks start at 1.0.  With ``keep_all=False`` only nodes that appear as a source
    start ranked and each round keeps exactly the nodes that receive a contribution;
    with ``keep_all=True`` every node stays ranked and one without in-links holds
    ``1 - d``.  Mass of nodes without out-links is never redistributed.

    The weighted edges are partitioned by their source once and stay where they are: a round
    shuffles ranks and contributions only.  Contributions are combined map-side before they meet
    at their destination, and the new ranks are checkpointed to keep the plan short.
    """
    edges, hubs = placed_edges(links)
    base = 1.0 - damping
    if keep_all:
        nodes = cut_lineage(links.select(F.col("src").alias("node"))
                            .union(links.select(F.col("dst").alias("node"))).distinct())
        ranks = nodes.withColumn("rank", F.lit(1.0))
    else:
        nodes = None
        ranks = edges.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
    for _ in range(rounds):
        contrib = contributions(edges, hubs, ranks)
        if keep_all:
            new = (nodes.join(contrib, nodes["node"] == contrib["dst"], "left")
                        .select("node", (F.lit(base) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("rank")))
        else:
            new = contrib.select(F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("s")).alias("rank"))
        ranks = cut_lineage(new)
    edges.unpersist()
    return ranks
