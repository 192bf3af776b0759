"""User vectors worked out from stored film vectors, without fitting the factor model again."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_RATINGS = 1 << 23     # about 200 MB in a task, beside the film vectors
LEAST_RATINGS = 1 << 16     # smaller blocks are not made only to give more tasks
SOLVED_USERS = 1024         # normal equations that are solved at a time


def fold_in_users(ratings: DataFrame, films: DataFrame, reg: float, block_ratings: int = BLOCK_RATINGS) -> DataFrame:
    """(user_id, features) for every user of ``ratings`` who rated a film of ``films`` (id, features), ids being unique.

    A vector x minimises the squared errors of the user's n ratings plus ``reg * n * |x|^2``.  Users are
    dealt to large blocks, and each block gets every film vector once, not once per rating.
    """
    rated = ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")).dropna(subset=["user_id", "item_id"])
    rows, tasks = rated.count(), ratings.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(rows / block_ratings), min(tasks, math.ceil(rows / LEAST_RATINGS)))
    rated = rated.withColumn("_block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)))
    copies = films.select("id", "features", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("_block"))

    def solve(ratings: pa.Table, films: pa.Table) -> pa.Table:
        if not len(ratings) or not len(films):
            return vectors_table(np.zeros(0, np.int64), np.zeros((0, 0)))
        ids, vectors = films["id"].to_numpy(), np.asarray(films["features"].combine_chunks().flatten()).reshape(len(films), -1)
        order = np.argsort(ids)
        users, items, stars = (ratings[name].to_numpy() for name in ("user_id", "item_id", "rating"))
        at = order[np.searchsorted(ids, items, sorter=order).clip(max=len(ids) - 1)]
        known = np.flatnonzero(ids[at] == items)
        known = known[np.argsort(users[known], kind="stable")]
        at, stars = at[known], stars[known]
        users, starts, sizes = np.unique(users[known], return_index=True, return_counts=True)
        width = vectors.shape[1]
        solved = np.zeros((len(users), width))
        for first in range(0, len(users), SOLVED_USERS):
            part = slice(first, first + SOLVED_USERS)
            grams, targets = np.zeros((len(users[part]), width, width)), np.zeros((len(users[part]), width, 1))
            for i, (start, n) in enumerate(zip(starts[part], sizes[part])):
                x = vectors[at[start:start + n]].astype(np.float64)
                grams[i], targets[i, :, 0] = x.T @ x + reg * n * np.eye(width), stars[start:start + n] @ x
            answers = np.linalg.solve(grams, targets) if reg > 0 else np.linalg.pinv(grams, hermitian=True) @ targets
            solved[part] = answers[:, :, 0]
        return vectors_table(users, solved)

    def vectors_table(users: np.ndarray, vectors: np.ndarray) -> pa.Table:
        ends = np.arange(len(users) + 1, dtype=np.int32) * vectors.shape[1]
        return pa.table({"user_id": pa.array(users, pa.int64()), "features": pa.ListArray.from_arrays(ends, vectors.ravel())})

    return rated.groupBy("_block").cogroup(copies.groupBy("_block")).applyInArrow(solve, "user_id long, features array<double>")
