"""Generic relational building blocks: ranked top-n, keyed splits, sampling and folds."""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FRACTION_BITS = 1 << 53


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n.

    ``row_number`` over a partitioned window with a rank filter is planned as a
    ``WindowGroupLimit`` before the shuffle, so each task keeps only ``n`` rows per
    group and a huge group never has to be sorted whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` rows with a 1-based rank (``TakeOrderedAndProject``: no full sort)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def uniform_from_hash(seed: int, *cols: Column) -> Column:
    """A deterministic draw in [0, 1) from the hash of ``cols`` under ``seed``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(_FRACTION_BITS)).cast("double") / float(_FRACTION_BITS)


def with_occurrence(df: DataFrame, occurrence_col: str = "_occurrence") -> DataFrame:
    """Number identical rows 1..m so that copies can be told apart.

    Identical rows are first collapsed to ``(row, m)`` (a partial aggregate, so copies
    are combined before the shuffle) and then expanded again.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    return (counted.withColumn(occurrence_col, F.explode(F.sequence(F.lit(1), F.col("_m"))))
                   .drop("_m"))


def keyed_split(df: DataFrame, weights: Sequence[float], seed: int, names: Sequence[str],
                part_col: str = "part") -> DataFrame:
    """Assign every row to one named part with the given weights.

    The draw is a hash of the row's content and its occurrence number under the seed,
    so it does not depend on row order, partitioning or the number of executors, and
    repeated rows are drawn independently.
    """
    total = float(sum(weights))
    bounds = []
    acc = 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    numbered = with_occurrence(df)
    u = uniform_from_hash(seed, *[F.col(c) for c in df.columns], F.col("_occurrence"))
    part = F.lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds[:-1]))):
        part = F.when(u < bound, F.lit(name)).otherwise(part)
    return numbered.withColumn(part_col, part).drop("_occurrence")


def sample_with_replacement(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Seeded Poisson sample with replacement (each row copied Poisson(fraction) times).

    The number of copies follows from a hash of the row's values and the seed, so the same rows
    come out however they are partitioned.  Equal rows get equal numbers.
    """
    chance = total = math.exp(-fraction)
    bounds = [total]    # chances of at most 0, 1, 2, ... copies
    while chance > 1e-12 or len(bounds) < fraction:
        chance *= fraction / len(bounds)
        total += chance
        bounds.append(total)
    grain = 1 << 52
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns]), F.lit(grain)) / grain
    copies = F.size(F.filter(F.lit(bounds), lambda bound: bound <= draw))
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("_copy")


def fold_sum(df: DataFrame, col: str, zero: int = 1, partitions: int = 3) -> DataFrame:
    """Sum of ``col`` plus ``zero`` once per declared partition and once more.

    The partition count is a parameter, never the physical layout, so the answer does
    not change when Spark repartitions the input.
    """
    return df.agg((F.coalesce(F.sum(F.col(col).cast("bigint")), F.lit(0))
                   + F.lit(zero * (partitions + 1))).cast("bigint").alias("total"))


def column_summary(df: DataFrame, vec_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Statistics for every position of an array column (per group of ``keys``).

    One row per (keys, pos) that some vector has: count, mean, sample variance (null
    below two values), min, max, nonzeros, L1 and L2 norms.  Null elements are
    skipped at their position (a position holding only nulls reports count 0).
    The explode feeds a hash aggregate on (keys, pos), which is combined map-side.
    """
    exploded = df.select(*keys, F.posexplode(vec_col).alias("pos", "x"))
    return (exploded.groupBy(*keys, "pos").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.var_samp("x").alias("variance"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.count(F.when(F.col("x") != 0.0, 1)).alias("nonzeros"),
        F.sum(F.abs("x")).alias("norm_l1"),
        F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm_l2"),
    ).withColumn("pos", F.col("pos").cast("int"))
     .withColumn("variance", F.when(F.col("count") >= 2, F.col("variance"))))


def take_rows(df: DataFrame, order: Sequence[Column], n: int, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1 .. offset + n`` under ``order`` (first/take/slice of a sorted table)."""
    return df.orderBy(*order).offset(offset).limit(n)


def union_reports(*dfs: DataFrame) -> DataFrame:
    """Concatenate result tables with the same columns, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       block: int = 100_000, _depth: int = 0) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over all rows with a smaller ``order_col``.

    ``order_col`` is a non-negative integer position (such as a delivery offset).  A
    multi-level scan keeps every step bounded: rows get a running maximum inside
    blocks of ``block`` positions; the per-block maxima form a table ``block`` times
    smaller whose own exclusive running maximum is computed the same way (recursively,
    until it fits one block); each row then combines the two.
    """
    blk, inn, bmax, pre = (f"_blk{_depth}", f"_in{_depth}", f"_bmax{_depth}", f"_pre{_depth}")
    keyed = df.withColumn(blk, F.floor(F.col(order_col) / block).cast("bigint"))
    inner = keyed.withColumn(inn, F.max(value_col).over(
        Window.partitionBy(blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)))
    maxima = keyed.groupBy(blk).agg(F.max(value_col).alias(bmax))
    if maxima.count() <= block:
        prefix = maxima.withColumn(pre, F.max(bmax).over(
            Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)))
    else:
        prefix = running_max_before(maxima, blk, bmax, pre, block, _depth + 1)
    return (inner.join(prefix.select(blk, pre), blk)
                 .withColumn(out_col, F.greatest(F.col(inn), F.col(pre)))
                 .drop(blk, inn, pre))
