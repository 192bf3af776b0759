"""Phrase-feed job: word counts in sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import SCHEMAS, table_path
from tessera.streaming.runtime import report_intervals

SCHEMA = SCHEMAS["phrases"]

RESULT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
])


def words(df: DataFrame) -> DataFrame:
    """One row per word: the value split at single spaces, empty pieces dropped, case kept."""
    pieces = F.explode(F.split(F.col("value"), " ", -1)).alias("word")
    return df.filter(F.col("value").isNotNull()).select("ts", pieces).filter(F.col("word") != "")


def windowed_word_counts(spark: SparkSession, data_dir: str, width_seconds: int = 10, slide_seconds: int = 5,
                         run_dir: str | None = None) -> DataFrame:
    """Word counts of the phrase stream in 10-second windows sliding every 5 seconds."""
    def partial(rows: DataFrame) -> DataFrame:
        window = F.window("ts", f"{width_seconds} seconds", f"{slide_seconds} seconds").alias("w")
        return (words(rows).groupBy(window, "word").agg(F.count(F.lit(1)).alias("n"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("window_start", "window_end", "word").agg(F.sum("n").alias("n"))

    return report_intervals(spark, table_path(data_dir, "phrases"), SCHEMA, partial, merge, lambda df: df,
                            RESULT_SCHEMA, "windowed_word_counts", width_seconds, run_dir)


WINDOWED_WORD_COUNTS_SQL = """
WITH w AS (SELECT ts, unnest(string_split(value, ' ')) AS word FROM phrases WHERE value IS NOT NULL),
s AS (SELECT (epoch_us(ts) // 5000000) * 5000000 AS s1, word FROM w WHERE word <> ''),
b AS (SELECT s1 AS st, word FROM s UNION ALL SELECT s1 - 5000000, word FROM s)
SELECT make_timestamp(st) AS window_start, make_timestamp(st + 10000000) AS window_end, word, count(*) AS n
FROM b GROUP BY st, word
"""
