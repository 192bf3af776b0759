"""Positions and running totals over a whole table in a given order, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

ROW_BITS = 33       # monotonically_increasing_id keeps the partition above these bits and the row below


def running_totals(df: DataFrame, order: Sequence[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with one running sum per entry of ``sums``, up to and including each row in ``order``.

    Rows are range-partitioned by ``order``, which must leave no ties.  Each partition is summed on its
    own and then raised by the totals of the partitions before it: one row per partition.  The
    partitioned rows are checkpointed first, so a lost executor cannot move a row to another partition.
    """
    names = list(sums)
    ranged = cut_lineage(df.withColumns(sums).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(*[F.sum(n).alias(n) for n in names])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_{n}") for n in names])
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({n: F.sum(n).over(inside) for n in names}).join(F.broadcast(offsets), "_part")
    return summed.withColumns({n: F.col(n) + F.col(f"_{n}") for n in names}).drop("_part", *[f"_{n}" for n in names])


def dense_numbers(df: DataFrame, key: str, number: str = "number") -> DataFrame:
    """The distinct non-null values of ``key``, numbered 0, 1, 2, ... in ascending order.

    The values are range-partitioned and sorted; a row's number is its place in its partition plus the
    sizes of the partitions before it.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    placed = cut_lineage(keys.repartitionByRange(key).sortWithinPartitions(key).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned("_at", ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(key, (place + F.col("_offset")).alias(number))
