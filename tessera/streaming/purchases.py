"""Purchase-feed jobs: ingest with quarantine, de-duplication, per-interval reports,
product popularity, running per-buyer totals, approximate hourly buyers and a
late-arrival audit.

The feed delivers rows ``(seq, ts, user, product, price)``; a replayed delivery
repeats its row with the same ``seq``.  Rows count however late they arrive, and a
job run again with the same ``run_dir`` takes in only what is new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.relational import running_max_before
from tessera.session import new_run_dir
from tessera.sources.tables import SCHEMAS, table_path
from tessera.streaming.runtime import (add_part, append_once, batch_input, feed, read_batches, read_parts, report_intervals,
                                       run_to_end, write_batch)

SCHEMA = SCHEMAS["purchases"]
MONEY = T.DecimalType(20, 2)


def _cents(col: str = "price"):
    return F.col(col).cast(MONEY)


def _problem():
    """What is wrong with a purchase; null for a valid one."""
    return (F.when(F.col("user").isNull(), F.lit("null user"))
             .when(F.trim(F.col("user")) == "", F.lit("empty user"))
             .when(F.col("product").isNull(), F.lit("null product"))
             .when(F.col("price").isNull(), F.lit("null price")))


def _ingested(spark: SparkSession, data_dir: str, run_dir: str | None) -> DataFrame:
    return append_once(spark, table_path(data_dir, "purchases"), SCHEMA, _problem(), "purchase_ingest", run_dir)


def purchase_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Validate the feed, drop replays and append purchases to a table; returns its valid rows.

    Invalid rows stay in the same table with a reason, also once per offset.  Restarting
    with the same ``run_dir`` resumes from the checkpoint without loss or duplicates.
    """
    return _ingested(spark, data_dir, run_dir).filter(F.col("reason").isNull()).drop("reason")


def purchase_quarantine(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the purchase ingest and return the rows it set aside (once per offset), with the reason."""
    return _ingested(spark, data_dir, run_dir).filter(F.col("reason").isNotNull())


def dedupe_purchase_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The feed without replayed deliveries (one row per seq); no validation."""
    return append_once(spark, table_path(data_dir, "purchases"), SCHEMA, F.lit(None).cast("string"),
                       "dedupe_purchase_stream", run_dir).drop("reason")


REPORT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("revenue", MONEY),
    T.StructField("top_product", T.StringType()),
    T.StructField("top_purchases", T.LongType()),
])


def _counted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("user").isNotNull() & F.col("product").isNotNull() & F.col("price").isNotNull())


def _merged(*keys: str):
    """Add up the counts (and amounts) of partial aggregates of the same interval and keys."""
    def merge(parts: DataFrame) -> DataFrame:
        sums = [F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in ("n", "cents") if c in parts.columns]
        return parts.groupBy("window_start", *keys).agg(*sums)
    return merge


def report_from_groups(groups: DataFrame) -> DataFrame:
    """Per window: rows, distinct users, revenue and best seller, from (window, user, product) groups."""
    totals = groups.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.count_distinct("user").alias("unique_users"),
        F.sum("cents").cast(MONEY).alias("revenue"))
    per_product = groups.groupBy("window_start", "product").agg(F.sum("n").cast("bigint").alias("top_purchases"))
    w = Window.partitionBy("window_start").orderBy(F.col("top_purchases").desc(), F.col("product").asc())
    top = (per_product.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
                      .select("window_start", F.col("product").alias("top_product"), "top_purchases"))
    return totals.join(top, "window_start").select(*REPORT_SCHEMA.fieldNames())


def purchase_report(spark: SparkSession, data_dir: str, width_seconds: int = 10,
                    run_dir: str | None = None) -> DataFrame:
    """Per 10-second interval: purchases, distinct buyers, revenue and the best seller."""
    def partial(rows: DataFrame) -> DataFrame:
        return (_counted(rows).groupBy(F.window("ts", f"{width_seconds} seconds").alias("w"), "user", "product")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(_cents()).cast(MONEY).alias("cents"))
                .select(F.col("w.start").alias("window_start"), "user", "product", "n", "cents"))

    return report_intervals(spark, table_path(data_dir, "purchases"), SCHEMA, partial, _merged("user", "product"),
                            report_from_groups, REPORT_SCHEMA, "purchase_report", width_seconds, run_dir)


# A price in a text line: digits with an optional fraction and exponent, spaces around them aside.
PRICE = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
PRICE_LIMIT = 10**12


def purchase_lines_report(spark: SparkSession, data_dir: str, width_seconds: int = 10,
                          run_dir: str | None = None) -> DataFrame:
    """The purchase report of a feed of raw ``user,product,price`` lines, by time of arrival.

    Lines without a readable price below ``PRICE_LIMIT`` are left out.  Users and products
    count as written, and replayed lines count again.
    """
    def partial(rows: DataFrame) -> DataFrame:
        price = F.get("fields", 2)
        size = F.abs(F.trim(price).try_cast("decimal(38,18)"))
        return (rows.select("arrived_at", F.split("line", ",", -1).alias("fields"))
                .filter(price.rlike(PRICE) & (size < PRICE_LIMIT))
                .groupBy(F.window("arrived_at", f"{width_seconds} seconds").alias("w"),
                         F.get("fields", 0).alias("user"), F.get("fields", 1).alias("product"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.trim(price).try_cast(MONEY)).cast(MONEY).alias("cents"))
                .select(F.col("w.start").alias("window_start"), "user", "product", "n", "cents"))

    return report_intervals(spark, table_path(data_dir, "purchase_lines"), SCHEMAS["purchase_lines"], partial,
                            _merged("user", "product"), report_from_groups, REPORT_SCHEMA, "purchase_lines_report",
                            width_seconds, run_dir)


POPULARITY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("product", T.StringType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])


def _rank_products(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("product").asc())
    return counts.select("window_start", "product", F.col("n").alias("purchases"),
                         F.row_number().over(w).cast("int").alias("rank"))


def product_popularity(spark: SparkSession, data_dir: str, width_seconds: int = 10,
                       run_dir: str | None = None) -> DataFrame:
    """Products ranked by purchases within each 10-second interval."""
    def partial(rows: DataFrame) -> DataFrame:
        return (rows.filter(F.col("product").isNotNull())
                .groupBy(F.window("ts", f"{width_seconds} seconds").alias("w"), "product")
                .agg(F.count(F.lit(1)).alias("n")).select(F.col("w.start").alias("window_start"), "product", "n"))

    return report_intervals(spark, table_path(data_dir, "purchases"), SCHEMA, partial, _merged("product"),
                            _rank_products, POPULARITY_SCHEMA, "product_popularity", width_seconds, run_dir)


APPROX_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("approx_users", T.LongType()),
])


def approx_hourly_buyers(spark: SparkSession, data_dir: str, log2_registers: int = 14,
                         run_dir: str | None = None) -> DataFrame:
    """Per hour: exact purchase count and an estimate of distinct buyers from mergeable HyperLogLog sketches.

    With 2^14 registers the standard error is about 0.8%.
    """
    def partial(rows: DataFrame) -> DataFrame:
        return (rows.filter(F.col("user").isNotNull()).groupBy(F.window("ts", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("user", log2_registers).alias("buyers"))
                .select(F.col("w.start").alias("window_start"), "n", "buyers"))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("window_start").agg(F.sum("n").alias("n"), F.hll_union_agg("buyers").alias("buyers"))

    def finish(hours: DataFrame) -> DataFrame:
        return hours.select("window_start", F.col("n").alias("purchases"), F.hll_sketch_estimate("buyers").alias("approx_users"))

    return report_intervals(spark, table_path(data_dir, "purchases"), SCHEMA, partial, merge, finish,
                            APPROX_SCHEMA, "approx_hourly_buyers", 3_600, run_dir)


TOTALS_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("revenue", MONEY),
])


def running_user_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """All-time purchase count and revenue per buyer.

    A micro-batch writes the amounts of its own buyers only; the totals of all buyers are the sums of
    what is written.  Resuming with the same ``run_dir`` adds what has arrived since.
    """
    run_dir = run_dir or new_run_dir(spark, "running_user_totals")
    parts_dir, done_dir = f"{run_dir}/totals", f"{run_dir}/done"

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("user").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").cast(MONEY).alias("revenue"))

    def sink(rows: DataFrame, batch_id: int) -> None:
        bought = rows.filter(F.col("user").isNotNull() & F.col("price").isNotNull())
        own = bought.groupBy("user").agg(F.count(F.lit(1)).alias("purchases"), F.sum(_cents()).cast(MONEY).alias("revenue"))
        add_part(own, parts_dir, batch_id, merge, "user")
        write_batch(spark.range(1), done_dir, batch_id)

    run_to_end(feed(spark, table_path(data_dir, "purchases"), SCHEMA), sink, run_dir)
    last = read_batches(spark, done_dir, spark.range(1).schema).agg(F.max("batch")).first()[0]
    return merge(read_parts(spark, parts_dir, TOTALS_SCHEMA, 0 if last is None else last + 1))


SESSION_GAP_SECONDS = 1800


def buyer_visits(purchases: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per visit: purchases of one buyer, each less than ``gap_seconds`` after the one before it.

    Purchases are first added up per buyer, product and time slot of one gap's width.  All purchases of a
    slot belong to one visit, so only slots are put in order, and a buyer with a large share of all
    purchases has no more of them than any other.
    """
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("ts")
    counted = purchases.groupBy("user", (at - F.pmod(at, F.lit(gap))).alias("slot"), "product").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"), F.sum(_cents()).cast(MONEY).alias("cents"))
    slots = counted.groupBy("user", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user").orderBy("slot")
    new = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= gap, F.lit(True))
    visits = slots.withColumn("_start", F.when(new, F.col("first"))).select(
        "user", "slot", F.last("_start", ignorenulls=True).over(in_order).alias("start"))
    return counted.join(visits, ["user", "slot"]).groupBy("user", "start").agg(
        F.max("last").alias("end"), F.sum("n").alias("purchases"), F.count_distinct("product").alias("products"),
        F.sum("cents").cast(MONEY).alias("revenue")).select(
        "user", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
        "purchases", "products", "revenue")


def buyer_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS,
                   run_dir: str | None = None) -> DataFrame:
    """Visits of every buyer with their length, purchases, distinct products and revenue.

    The feed is taken into the purchase table as in :func:`purchase_ingest`; a late purchase may join two
    visits, so they are worked out from that table after each run and written to a folder of their own.
    """
    run_dir = run_dir or new_run_dir(spark, "buyer_sessions")
    valid = purchase_ingest(spark, data_dir, run_dir).filter(~F.isnan("price") & (F.abs("price") < PRICE_LIMIT))
    path = f"{run_dir}/sessions/{uuid.uuid4().hex}"
    buyer_visits(valid, gap_seconds).write.parquet(path)
    return spark.read.parquet(path)


BUYER_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT seq, ts, "user", product, price FROM purchases
           WHERE trim("user") <> '' AND product IS NOT NULL AND NOT isnan(price) AND abs(price) < 1e12),
b AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY "user" ORDER BY ts, seq)) >= 1800000000, true) AS opens FROM p),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY "user" ORDER BY ts, seq) AS visit FROM b)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS purchases, count(DISTINCT product) AS products,
       CAST(sum(CAST(price AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS revenue
FROM v GROUP BY "user", visit
"""


def late_purchase_audit(spark: SparkSession, data_dir: str, watermark_seconds: int = 1800,
                        width_seconds: int = 10, block_offsets: int = 100_000) -> DataFrame:
    """Per interval, purchases that arrived after a watermark of ``watermark_seconds`` closed it.

    A row's watermark at arrival is the largest event time delivered before it (in
    offset order) minus the delay; the row is late when its interval ends at or before
    that watermark.  The running maximum is a bounded multi-level scan
    (:func:`running_max_before`), so no step orders the whole feed in one task.
    """
    rows = batch_input(spark, table_path(data_dir, "purchases"), SCHEMA).dropDuplicates(["seq"])
    seen = running_max_before(rows, "seq", "ts", "_high", block_offsets)
    wm = F.col("_high") - F.expr(f"INTERVAL {watermark_seconds} SECONDS")
    win = F.window("ts", f"{width_seconds} seconds")
    late = (seen.withColumn("_w", win).filter(F.col("_w.end") <= wm)
                .withColumn("_lateness", F.unix_micros(F.col("_high")) - F.unix_micros(F.col("ts"))))
    return (late.groupBy(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))
                .agg(F.count(F.lit(1)).alias("late_purchases"),
                     (F.max("_lateness") / 1e6).alias("max_lateness_seconds")))


# The same results in plain SQL over the whole feed table (a replayed delivery is the same row).
_WINDOW_10S_SQL = "make_timestamp((epoch_us(ts) // 10000000) * 10000000)"

DEDUPE_PURCHASE_STREAM_SQL = "SELECT DISTINCT seq, ts, \"user\", product, price FROM purchases"

PURCHASE_INGEST_SQL = """
SELECT DISTINCT seq, ts, "user", product, price FROM purchases
WHERE "user" IS NOT NULL AND trim("user") <> '' AND product IS NOT NULL AND price IS NOT NULL
"""

PURCHASE_REPORT_SQL = f"""
WITH c AS (SELECT {_WINDOW_10S_SQL} AS window_start, "user", product, CAST(price AS DECIMAL(20,2)) AS cents
           FROM purchases WHERE "user" IS NOT NULL AND product IS NOT NULL AND price IS NOT NULL),
t AS (SELECT window_start, count(*) AS purchases, count(DISTINCT "user") AS unique_users,
             CAST(sum(cents) AS DECIMAL(20,2)) AS revenue FROM c GROUP BY window_start),
p AS (SELECT window_start, product, count(*) AS np,
             row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product) AS r
      FROM c GROUP BY window_start, product)
SELECT t.window_start, t.purchases, t.unique_users, t.revenue, p.product AS top_product, p.np AS top_purchases
FROM t JOIN p ON p.window_start = t.window_start AND p.r = 1
"""

PURCHASE_LINES_REPORT_SQL = """
WITH f AS (SELECT make_timestamp((epoch_us(arrived_at) // 10000000) * 10000000) AS window_start,
                  string_split(line, ',') AS f FROM purchase_lines),
c AS (SELECT window_start, f[1] AS "user", f[2] AS product, TRY_CAST(trim(f[3]) AS DECIMAL(20,2)) AS cents FROM f
      WHERE regexp_full_match(f[3], ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *')
        AND abs(TRY_CAST(trim(f[3]) AS DOUBLE)) < 1e12),
t AS (SELECT window_start, count(*) AS purchases, count(DISTINCT "user") AS unique_users,
             CAST(sum(cents) AS DECIMAL(20,2)) AS revenue FROM c GROUP BY window_start),
p AS (SELECT window_start, product, count(*) AS np,
             row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product) AS r
      FROM c GROUP BY window_start, product)
SELECT t.window_start, t.purchases, t.unique_users, t.revenue, p.product AS top_product, p.np AS top_purchases
FROM t JOIN p ON p.window_start = t.window_start AND p.r = 1
"""

PRODUCT_POPULARITY_SQL = f"""
SELECT window_start, product, count(*) AS purchases,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product) AS INTEGER) AS rank
FROM (SELECT {_WINDOW_10S_SQL} AS window_start, product FROM purchases WHERE product IS NOT NULL)
GROUP BY window_start, product
"""

RUNNING_USER_TOTALS_SQL = """
SELECT "user", count(*) AS purchases, CAST(sum(CAST(price AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS revenue
FROM purchases WHERE "user" IS NOT NULL AND price IS NOT NULL GROUP BY "user"
"""

PURCHASE_QUARANTINE_SQL = """
SELECT DISTINCT seq, ts, "user", product, price,
  CASE WHEN "user" IS NULL THEN 'null user' WHEN trim("user") = '' THEN 'empty user'
       WHEN product IS NULL THEN 'null product' ELSE 'null price' END AS reason
FROM purchases
WHERE "user" IS NULL OR trim("user") = '' OR product IS NULL OR price IS NULL
"""
