"""Ingest of ratings and labelled pages that arrive as lines of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import pages as PG
from tessera.operators.ratings import item_genres, latest_ratings
from tessera.session import new_run_dir
from tessera.sources.tables import read_table

WHOLE_NUMBER = r"^-?[0-9]+\z"
STARS = r"^0*[1-5](\.0+)?\z"
LAST_SECOND = 253_402_300_799   # the end of the year 9999
PAGE_FIELDS = 5 + PG.N_FIELDS   # url, id, text and category before the numbers, the label after them


def _whole(field: Column) -> Column:
    """A whole number in the 64-bit range, else null."""
    return F.when(field.rlike(WHOLE_NUMBER), field.try_cast("bigint"))


def _write_and_read(good: DataFrame, bad: DataFrame, out_dir: str) -> DataFrame:
    bad.write.parquet(f"{out_dir}/quarantine")
    good.write.parquet(f"{out_dir}/clean")
    return good.sparkSession.read.parquet(f"{out_dir}/clean")


def rating_lines_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's latest rating of each film, from lines of user, item, rating and time.

    Writes ``clean/`` and, with the reason, ``quarantine/`` under ``out_dir``.  The time may be
    missing; further fields are ignored.
    """
    split = read_table(spark, data_dir, "rating_lines").withColumn("_f", F.split("line", "\t", -1))
    stars, seconds = F.get("_f", 2), F.coalesce(F.get("_f", 3), F.lit(""))
    typed = split.select("line", _whole(F.get("_f", 0)).alias("user_id"), _whole(F.get("_f", 1)).alias("item_id"),
                         F.when(stars.rlike(STARS), stars.try_cast("double")).alias("rating"),
                         (seconds == "").alias("_untimed"), _whole(seconds).alias("_seconds"))
    timed = F.col("_untimed") | F.coalesce(F.col("_seconds").between(0, LAST_SECOND), F.lit(False))
    checked = typed.withColumn("reason", F.when(F.col("user_id").isNull(), "malformed user")
                               .when(F.col("item_id").isNull(), "malformed item")
                               .when(F.col("rating").isNull(), "rating not 1 to 5")
                               .when(~timed, "malformed time"))
    valid = checked.filter(F.col("reason").isNull()).withColumn("rated_at", F.timestamp_seconds("_seconds"))
    return _write_and_read(latest_ratings(valid), checked.filter(F.col("reason").isNotNull()).select("line", "reason"),
                           out_dir or new_run_dir(spark, "rating_lines_ingest"))


RATING_LINES_INGEST_SQL = """
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM rating_lines),
v AS (SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id, TRY_CAST(f[3] AS DOUBLE) AS rating,
             TRY_CAST(nullif(f[4], '') AS BIGINT) AS seconds
      FROM f WHERE regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
        AND regexp_full_match(f[3], '[0-9]+([.][0-9]+)?') AND regexp_full_match(coalesce(f[4], ''), '(-?[0-9]+)?'))
SELECT user_id, item_id, arg_max(rating, (coalesce(seconds, -1), rating)) AS rating,
       make_timestamp(max(seconds) * 1000000) AS rated_at
FROM v WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5)
  AND coalesce(seconds, 0) BETWEEN 0 AND 253402300799
GROUP BY user_id, item_id
"""


def page_lines_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label and numeric features of pages that arrive as quoted, tab-separated lines.

    Only lines that start with a quoted web address are pages.  Writes ``clean/`` and, with the
    reason, ``quarantine/`` under ``out_dir``.
    """
    pages = read_table(spark, data_dir, "page_lines").filter(F.col("line").startswith('"http'))
    unquoted = F.transform(F.split("line", "\t", -1), lambda x: F.regexp_replace(x, r'(?s)^"(.*)"\z', "$1"))
    split = pages.select("line", unquoted.alias("_f"))
    parts = split.select("line", F.size("_f").alias("_n"), _whole(F.get("_f", 1)).alias("url_id"), F.get("_f", 3).alias("category"),
                         F.slice("_f", 5, PG.N_FIELDS).alias("_numbers"), F.element_at("_f", -1).alias("_label"))
    checked = parts.withColumn("reason", F.when(F.col("_n") != PAGE_FIELDS, "wrong field count")
                               .when(F.col("url_id").isNull(), "malformed page id")
                               .when(F.col("_label") == PG.MISSING, "missing label")
                               .when(~F.col("_label").isin("0", "1"), "label not 0 or 1")
                               .when(~F.forall("_numbers", PG.is_number_field), "malformed number"))
    valid = checked.filter(F.col("reason").isNull()).select(
        "url_id", "category", F.col("_label").cast("double").alias("label"), F.transform("_numbers", PG.number_value).alias("features"))
    return _write_and_read(valid, checked.filter(F.col("reason").isNotNull()).select("line", "reason"),
                           out_dir or new_run_dir(spark, "page_lines_ingest"))


PAGE_LINES_INGEST_SQL = """
WITH f AS (SELECT list_transform(string_split(line, chr(9)), lambda x: CASE WHEN length(x) > 1 AND starts_with(x, '"')
                  AND ends_with(x, '"') THEN substr(x, 2, length(x) - 2) ELSE x END) AS f
           FROM page_lines WHERE starts_with(line, '"http'))
SELECT TRY_CAST(f[2] AS BIGINT) AS url_id, f[4] AS category, TRY_CAST(f[27] AS DOUBLE) AS label,
       list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features
FROM f WHERE len(f) = 27 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND f[27] IN ('0', '1')
  AND list_bool_and(list_transform(f[5:26], lambda x: x = '?'
      OR regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')))
"""


FILM_FIELDS = r"(?s)^([^|]*)\|([^|]*)\|[^|]*\|[^|]*\|[^|]*\|(.*)$"   # id, title, three fields of no use here, flags


def catalogue_files_ingest(spark: SparkSession, films_path: str, genres_path: str) -> DataFrame:
    """Films with their genre names, from text files of ``id|title|date|date|url|flag|flag...`` and ``genre|position`` lines.

    Nothing is quoted, so every ``|`` ends a field.  A title is taken as written, empty ones included.  Lines
    of the catalogue without a whole number as id, or with fewer than six fields, are no films.
    """
    def field(i: int) -> Column:
        return F.regexp_extract("value", FILM_FIELDS, i)

    films = spark.read.text(films_path).select(_whole(field(1)).alias("item_id"), field(2).alias("title"), field(3).alias("flags"))
    position = F.get(F.split("value", r"\|", -1), 1)
    genres = spark.read.text(genres_path).select(
        F.get(F.split("value", r"\|", -1), 0).alias("genre"), F.when(position.rlike(r"^(0|[1-9][0-9]*)\z"), position.try_cast("int")).alias("genre_idx"))
    return item_genres(films.filter(F.col("item_id").isNotNull()), genres)
