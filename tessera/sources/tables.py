"""Explicit schemas of the project's tables and a reader that applies them.

Every job reads through :func:`read_table`, so a file whose columns drift from the
schema fails at scan time instead of deep inside a job, and Parquet scans get
column pruning and filter pushdown from the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "genres": T.StructType([
        T.StructField("genre", T.StringType()),
        T.StructField("genre_idx", T.IntegerType()),
    ]),
    "movies": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_date", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("flags", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "site_pages": T.StructType([
        T.StructField("url_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("boilerplate", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("label", T.IntegerType()),
    ]),
    "links": T.StructType([
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
    ]),
    "posts": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "purchases": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]),
    "points": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]),
    "phrases": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "rating_lines": T.StructType([
        T.StructField("line", T.StringType()),
    ]),
    "page_lines": T.StructType([
        T.StructField("line", T.StringType()),
    ]),
    "purchase_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over the cluster's cores when its scan yields fewer partitions.

    A table stored as one large row group is read by a single task; heavy per-row
    work (tokenizing whole documents) would then run on one core.  Inputs that
    already have enough partitions are left untouched (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
