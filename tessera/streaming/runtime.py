"""Feeds, batch-keyed tables and the runners shared by the stream jobs.

Every job reads its feed with ``readStream`` and an explicit schema and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off.
Results written from ``foreachBatch`` go to one folder per batch id and overwrite
it, so a batch that Spark re-delivers after a failure replaces its own output
instead of duplicating it.

No job drops a row for arriving late.  Reports store mergeable partial aggregates of
each micro-batch and work out anew the intervals that the batch touches; replay removal
compares each micro-batch with the rows already written.  Neither needs a watermark, and
what a job remembers lies in tables, not in memory.

Partial aggregates are merged as they pile up: every ``MERGE_EVERY`` folders of one level
become one folder of the next.  After n micro-batches the digits of n in that base tell
which folders hold everything, so a micro-batch reads a few folders per level, however
long the job has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import new_run_dir

# New files read by one micro-batch, so that a long backlog is worked off in steps.
MICRO_BATCH_BYTES = 16 * 1024**3
MERGE_EVERY = 16


def source_glob(path: str) -> str:
    """``path`` as a pattern that matches only itself.

    The file stream source takes a plain path to be a folder; a pattern may also name a single file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def feed(spark: SparkSession, path: str, schema: T.StructType, max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """A streaming DataFrame over Parquet files at ``path`` (folder or file) with the given schema."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(source_glob(path))


def batch_input(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder (overwritten on re-delivery)."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id:012d}")


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch-keyed table with their ``batch`` (no rows when nothing was written yet)."""
    keyed = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(keyed).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], keyed)


def part_folders(table_dir: str, batches: int) -> list[str]:
    """The folders that together hold the partial aggregates of the first ``batches`` micro-batches."""
    folders, level = [], 0
    while batches:
        batches, extra = divmod(batches, MERGE_EVERY)
        folders += [f"{table_dir}/level={level}/part={batches * MERGE_EVERY + i:012d}" for i in range(extra)]
        level += 1
    return folders


def read_parts(spark: SparkSession, table_dir: str, schema: T.StructType, batches: int) -> DataFrame:
    """Partial aggregates of the first ``batches`` micro-batches."""
    folders = part_folders(table_dir, batches)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def add_part(rows: DataFrame, table_dir: str, batch_id: int, merge: Callable[[DataFrame], DataFrame], order: str) -> DataFrame:
    """Write the partial aggregates of a micro-batch, and merge folders that have become many; returns the written rows.

    Merged rows are laid out by ``order``, so a scan can skip what it does not need.  A batch that Spark
    delivers again writes the same folders again.
    """
    spark, schema = rows.sparkSession, rows.schema
    own = f"{table_dir}/level=0/part={batch_id:012d}"
    rows.write.mode("overwrite").parquet(own)
    level, number = 0, batch_id + 1
    while number % MERGE_EVERY == 0:
        number //= MERGE_EVERY
        full = [f"{table_dir}/level={level}/part={i:012d}" for i in range((number - 1) * MERGE_EVERY, number * MERGE_EVERY)]
        level += 1
        merge(spark.read.schema(schema).parquet(*full)).select(*schema.fieldNames()).repartitionByRange(order).write.mode(
            "overwrite").parquet(f"{table_dir}/level={level}/part={number - 1:012d}")
    return spark.read.schema(schema).parquet(own)


def newest(table: DataFrame, *keys: str) -> DataFrame:
    """The rows of the last batch that wrote each key, without the ``batch`` column."""
    last = table.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return table.join(last, [*keys, "batch"]).drop("batch")


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], run_dir: str,
               output_mode: str = "append") -> None:
    """Pass everything that has arrived since the last run with ``run_dir`` to ``sink``, batch by batch."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", f"{run_dir}/checkpoint")
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def append_once(spark: SparkSession, source_path: str, schema: T.StructType, problem: Column,
                job: str, run_dir: str | None = None) -> DataFrame:
    """Append each delivery offset (``seq``) of a feed once; returns the table with its ``reason`` column.

    ``problem`` names what is wrong with a row, or is null for a good one.  Good and
    bad rows are one table, so that both are written in one step.  A batch is compared
    with written rows of its own range of offsets only, and a replay is recognised
    however long after the first delivery it comes.
    """
    run_dir = run_dir or new_run_dir(spark, job)
    table_dir = f"{run_dir}/deliveries"
    written = T.StructType([*schema.fields, T.StructField("reason", T.StringType())])

    def sink(rows: DataFrame, batch_id: int) -> None:
        low, high = rows.agg(F.min("seq"), F.max("seq")).first()
        seen = (read_batches(rows.sparkSession, table_dir, written)
                .filter((F.col("batch") < batch_id) & (F.col("seq").between(low, high) | F.col("seq").isNull()))
                .select(F.col("seq").alias("_seen")))
        fresh = rows.dropDuplicates(["seq"]).join(seen, F.col("seq").eqNullSafe(F.col("_seen")), "left_anti")
        write_batch(fresh.withColumn("reason", problem), table_dir, batch_id)

    run_to_end(feed(spark, source_path, schema), sink, run_dir)
    return read_batches(spark, table_dir, written).drop("batch")


def report_intervals(spark: SparkSession, source_path: str, schema: T.StructType,
                     partial: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                     finish: Callable[[DataFrame], DataFrame], result_schema: T.StructType,
                     job: str, width_seconds: int, run_dir: str | None = None) -> DataFrame:
    """Report on event-time intervals of a feed, counting rows however late they are.

    ``partial`` aggregates the rows of one micro-batch by ``window_start`` and any
    further keys; ``merge`` combines such aggregates into ones of the same columns;
    ``finish`` turns the merged aggregates of whole intervals into result rows.

    The report table gets an interval once the feed has reached its end, ``width_seconds`` after its
    start, and a corrected one if a late row comes.  The returned table also has the intervals that are
    still open, as they stand.
    """
    run_dir = run_dir or new_run_dir(spark, job)
    parts_dir, result_dir, reached_dir = f"{run_dir}/partials", f"{run_dir}/report", f"{run_dir}/reached"
    start, width = F.col("window_start"), F.expr(f"interval {width_seconds} seconds")
    one_time = T.StructType([T.StructField("reached", T.TimestampType())])

    def reached(batches: int) -> Column:
        """The latest interval start in the first ``batches`` micro-batches, null if there is none."""
        row = spark.read.schema(one_time).parquet(f"{reached_dir}/batch={batches - 1:012d}").select(
            F.unix_micros("reached")).first() if batches else None
        return F.timestamp_micros(F.lit(row[0] if row else None).cast("long"))

    def sink(rows: DataFrame, batch_id: int) -> None:
        own = add_part(partial(rows), parts_dir, batch_id, merge, "window_start")
        before = reached(batch_id)
        write_batch(own.agg(F.greatest(F.max("window_start"), before).alias("reached")), reached_dir, batch_id)
        now = reached(batch_id + 1)
        # open until now, or changed by this batch
        first = own.agg(F.unix_micros(F.min("window_start"))).first()[0]
        first = F.timestamp_micros(F.lit(first).cast("long"))
        parts = read_parts(spark, parts_dir, own.schema, batch_id + 1).where(start + width <= now)
        opened = before.isNull() | (start + width > before)
        touched = own.select("window_start").union(parts.where(opened).select("window_start")).distinct()
        whole = parts.where(opened | (start >= first)).join(touched, "window_start", "left_semi")
        # finish may read the merged aggregates more than once; compute them once
        merged = merge(whole).persist()
        write_batch(finish(merged), result_dir, batch_id)
        merged.unpersist()

    def batches_done() -> int:
        done = read_batches(spark, reached_dir, one_time).agg(F.max("batch")).first()[0]
        return 0 if done is None else done + 1

    run_to_end(feed(spark, source_path, schema), sink, run_dir)
    complete = newest(read_batches(spark, result_dir, result_schema), "window_start").select(*result_schema.fieldNames())
    done = batches_done()
    if not done:
        return complete
    part_schema = spark.read.parquet(*part_folders(parts_dir, done)).schema
    still_open = read_parts(spark, parts_dir, part_schema, done).where(start + width > reached(done))
    return complete.unionByName(finish(merge(still_open)).select(*result_schema.fieldNames()))


def stream_lines(spark: SparkSession, source: str = "text", path: str | None = None,
                 host: str | None = None, port: int | None = None) -> DataFrame:
    """Unbounded lines of text as (value, ts).

    ``source="text"`` reads new files appearing under ``path`` (``ts`` is the time a
    line is read); ``source="socket"`` reads a text socket with Spark's arrival
    timestamps.  Pair it with the ``parse_*`` functions of ``tessera.sources.lines``.
    """
    if source == "socket":
        raw = (spark.readStream.format("socket").option("host", host).option("port", port)
               .option("includeTimestamp", True).load())
        return raw.select("value", F.col("timestamp").alias("ts"))
    if source == "text":
        return spark.readStream.text(path).select("value", F.current_timestamp().alias("ts"))
    raise ValueError("source must be 'text' or 'socket'")
