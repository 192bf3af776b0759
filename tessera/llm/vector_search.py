"""Approximate nearest neighbours by cosine through an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, staged

CENTROIDS = 32          # per half; their pairs make 1,024 cells
SAMPLE_ROWS = 20_000    # vectors that the centroids are fitted on
PILOT_QUERIES = 400     # sample rows that measure how far a query must read
GOAL = 0.95             # share of true neighbours that the cells read must hold
BLOCK_ROWS = 4_096      # vectors of a cell that one task compares at a time
ROUNDS = 15


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one Arrow column as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centroids(rows: np.ndarray, count: int) -> np.ndarray:
    """k-means centres of ``rows``."""
    rng = np.random.default_rng(1)
    centres = rows[rng.choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(ROUNDS):
        nearest = centre_distances(rows, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(1, sizes)[:, None], centres)
    return centres


def centre_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row from every centre."""
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def nearest_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> Iterator[int]:
    """Cells by growing sum of their two centroid distances, until they hold ``wanted`` vectors."""
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, seen = [(left[a[0]] + right[b[0]], 0, 0)], {(0, 0)}
    while heap and wanted > 0:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if sizes[cell]:
            wanted -= sizes[cell]
            yield cell
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(heap, (left[a[i]] + right[b[j]], i, j))


def needed_share(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, goal: float) -> float:
    """Share of all vectors that a query must read to meet ``goal`` of its ``k`` nearest, measured on a sample.

    Neighbours in a sample lie farther off than in the whole set, so the answer errs upwards.
    """
    half = books[0].shape[1]
    left, right = centre_distances(rows[:, :half], books[0]), centre_distances(rows[:, half:], books[1])
    cells = left.argmin(axis=1) * len(books[1]) + right.argmin(axis=1)
    sizes = np.bincount(cells, minlength=len(books[0]) * len(books[1]))
    reached = []
    for i in range(min(PILOT_QUERIES, len(rows))):
        near = rows @ rows[i]
        near[i] = -2
        order = np.argsort((left[i][:, None] + right[i]).ravel(), kind="stable")
        read = np.empty(len(order))
        read[order] = np.cumsum(sizes[order])
        reached.append(read[cells[np.argsort(-near)[:k]]] / len(rows))
    return float(np.quantile(np.concatenate(reached), goal))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, goal: float = GOAL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells which rows ask.  The halves of the
    unit vectors are quantised apart.  A query reads the cells of centroid pairs nearest to it until
    they hold a share of all vectors, and ranks those by exact cosine; ties go to the smaller
    ``vec_id``.  The share is measured on a sample so that ``goal`` of the true neighbours are met: a few
    hundredths for embeddings that cluster, near half for such as point anywhere.  Equal vectors are indexed once with their ``k + 1`` smallest ids, so thousands of copies
    cost no more than one.  Vectors that are null, zero, not finite, or of another length than most
    take no part.
    """
    valid = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    common = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return valid.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    size, half = common.n, common.n // 2
    valid = valid.where(F.size("embedding") == size)
    lowest = Window.partitionBy("embedding").orderBy("vec_id")
    copies = valid.select("embedding", "vec_id").withColumn("n", F.row_number().over(lowest)).where(F.col("n") <= k + 1)
    asked = valid.groupBy("embedding").agg(F.max("asks").alias("asks"))
    points = staged(copies.groupBy("embedding").agg(F.array_sort(F.array_distinct(F.collect_list("vec_id"))).alias("ids"))
                    .join(asked, "embedding").select(F.col("ids")[0].alias("point"), "ids", "asks", "embedding"), "vectors")

    sample = bounded_sample(points, "point", SAMPLE_ROWS, 9).select("embedding").toArrow()
    rows = unit_rows(sample["embedding"].combine_chunks(), size)
    books = fit_centroids(rows[:, :half], CENTROIDS), fit_centroids(rows[:, half:], CENTROIDS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch["embedding"], size)
            a, b = (centre_distances(r, c).argmin(axis=1) for r, c in zip((rows[:, :half], rows[:, half:]), books))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((a * len(books[1]) + b).astype(np.int32))],
                                             [*batch.schema.names, "cell"])

    kind = dict(points.dtypes)["embedding"]
    placed = staged(points.select("point", "embedding").mapInArrow(place, f"point long, embedding {kind}, cell int"), "cells")
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for row in placed.groupBy("cell").count().collect():    # one row per centroid pair at most
        sizes[row.cell] = row["count"]
    blocks = -(-sizes // BLOCK_ROWS)
    wanted = max(k + 1, int(needed_share(rows, books, k, goal) * sizes.sum()))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch["embedding"], size)
            left, right = centre_distances(rows[:, :half], books[0]), centre_distances(rows[:, half:], books[1])
            visits = [(i, cell, block) for i in range(len(rows)) for cell in nearest_cells(left[i], right[i], sizes, wanted)
                      for block in range(blocks[cell])]
            i, cell, block = np.array(visits, np.int64).reshape(-1, 3).T
            for start in range(0, len(i), 5_000):
                part = slice(start, start + 5_000)
                taken = batch.take(pa.array(i[part]))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell[part].astype(np.int32)), pa.array(block[part].astype(np.int32))],
                                                 ["query", "embedding", "cell", "block"])

    def compare(queries: pa.Table, here: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(here):
            q, v = (unit_rows(t["embedding"].combine_chunks(), size) for t in (queries, here))
            ids, asking = here["point"].to_numpy(), queries["query"].to_numpy()
            order = np.argsort(ids)
            ids, v = ids[order], v[order]
            for start in range(0, len(q), 1_024):
                near = np.round(q[start:start + 1_024] @ v.T, 12)   # equal directions tie, however they were summed
                best = np.argsort(-near, axis=1, kind="stable")[:, :k + 1]
                found = np.repeat(asking[start:start + 1_024], best.shape[1]), ids[best].ravel(), np.take_along_axis(near, best, 1).ravel()
                out = [np.concatenate(pair) for pair in zip(out, found)]
        return pa.table(dict(zip(("query", "point", "near"), out)))

    count = F.element_at(F.lit([max(1, int(b)) for b in blocks]), F.col("cell") + 1)
    shelves = placed.withColumn("block", F.pmod(F.xxhash64("point"), count).cast("int"))
    visits = points.where("asks").select(F.col("point").alias("query"), "embedding").mapInArrow(
        ask, f"query long, embedding {kind}, cell int, block int")
    pairs = visits.groupBy("cell", "block").cogroup(shelves.groupBy("cell", "block")).applyInArrow(
        compare, "query long, point long, near double")
    best = Window.partitionBy("query").orderBy(F.desc("near"), "point")
    top = pairs.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)

    # from different vectors back to rows: all copies of a near vector, less the query itself
    vector = points.select("point", "ids", F.col("embedding").alias("other"))
    hits = top.join(vector, "point").groupBy("query").agg(F.collect_list(F.struct("ids", "other")).alias("hits"))
    asking = valid.where("asks").select("vec_id", "embedding").distinct().join(points.select("point", "embedding"), "embedding")
    rows = asking.join(hits, F.col("point") == F.col("query")).select(
        F.col("vec_id").alias("query_id"), "embedding", F.explode("hits").alias("hit")).select(
        "query_id", cosine(F.col("embedding"), F.col("hit.other")).alias("score"), F.explode("hit.ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors, in double precision."""
    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda s, p: s + p)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other rows of ``embeddings`` for every row whose ``vec_id`` is divisible by 50."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
