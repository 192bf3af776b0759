"""Labelled-point feed jobs: ingest with quarantine and online least-squares models.

Online training treats each 10-second event-time window as one batch: for a window
with n valid rows, ``w <- w - step * mean((w.x - y) x)`` with the step never
decaying and weights carried between windows.  The gradient is linear in the
window's sufficient statistics, ``(X'X w - X'y) / n``, so the stream only has to
aggregate ``X'X``, ``X'y`` and ``n`` per window.  Each micro-batch stores the
statistics of its own rows; the driver then folds the windows in time order, from
the earliest one that the micro-batch touches, starting at the weights stored before
it.  So a late row corrects every later weight, a re-delivered micro-batch recomputes
from the previous version, and a restarted job resumes from the last stored weights.
Predictions and errors are then computed per row against the stored weights, in plain
IEEE double arithmetic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import vectors as V
from tessera.session import new_run_dir
from tessera.sources.growing_text import growing_lines
from tessera.sources.tables import SCHEMAS, table_path
from tessera.streaming.runtime import (append_once, batch_input, feed, newest, read_batches, run_to_end,
                                       write_batch)

SCHEMA = SCHEMAS["points"]
DIM = 100
WIDTH_SECONDS = 10
# Windows whose sums a task holds before it passes them on (about 80 KB each).
HELD_WINDOWS = 500

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("step", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("before", T.ArrayType(T.DoubleType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


def has_full_vector(dim: int = DIM):
    return (F.col("features").isNotNull() & (F.size("features") == dim)
            & ~V.has_null(F.col("features")))


def is_valid_point(dim: int = DIM):
    finite_label = F.col("label").isNotNull() & ~F.isnan("label") & (F.abs(F.col("label")) != float("inf"))
    return finite_label & has_full_vector(dim) & V.all_finite(F.col("features"))


def _problem(dim: int):
    """What is wrong with a point; null for a valid one."""
    return (F.when(F.col("label").isNull(), F.lit("null label"))
             .when(~F.coalesce(has_full_vector(dim), F.lit(False)), F.lit("wrong vector"))
             .when(~is_valid_point(dim), F.lit("non-finite value")))


def _ingested(spark: SparkSession, data_dir: str, dim: int, run_dir: str | None) -> DataFrame:
    return append_once(spark, table_path(data_dir, "points"), SCHEMA, _problem(dim), "points_ingest", run_dir)


def points_ingest(spark: SparkSession, data_dir: str, dim: int = DIM, run_dir: str | None = None) -> DataFrame:
    """Validate labelled points, drop replays and append them to a table; returns its valid rows."""
    return _ingested(spark, data_dir, dim, run_dir).filter(F.col("reason").isNull()).drop("reason")


def points_quarantine(spark: SparkSession, data_dir: str, dim: int = DIM, run_dir: str | None = None) -> DataFrame:
    """Run the point ingest and return the rows it set aside (once per offset), with the reason."""
    return _ingested(spark, data_dir, dim, run_dir).filter(F.col("reason").isNotNull())


LOGGED_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
LOGGED_SCHEMA = T.StructType([
    T.StructField("label", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("line", T.StringType()),
])


def point_log_ingest(spark: SparkSession, log_path: str, dim: int = DIM, run_dir: str | None = None) -> DataFrame:
    """Take in what a growing log of ``label<TAB>x1,x2,...`` lines has gained; returns all valid points so far.

    Each complete line is written once, whenever it was appended and however often the job stops.  Lines
    that are no point are kept in the same table, as they are, without a label.
    """
    run_dir = run_dir or new_run_dir(spark, "point_log_ingest")

    def number(field: Column) -> Column:
        value = F.when(field.rlike(LOGGED_NUMBER), field.try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)

    def sink(rows: DataFrame, batch_id: int) -> None:
        parts = F.split("value", "\t", 2)
        typed = rows.select("value", number(F.get(parts, 0)).alias("label"),
                            F.transform(F.split(F.get(parts, 1), ",", -1), number).alias("features"))
        good = F.col("label").isNotNull() & F.coalesce(has_full_vector(dim), F.lit(False))
        write_batch(typed.select(*[F.when(good, F.col(c)).alias(c) for c in ("label", "features")],
                                 F.when(~good, F.col("value")).alias("line")), f"{run_dir}/points", batch_id)

    run_to_end(growing_lines(spark, log_path), sink, run_dir)
    return read_batches(spark, f"{run_dir}/points", LOGGED_SCHEMA).filter(F.col("label").isNotNull()).select("label", "features")


def _windowed(rows: DataFrame, dim: int) -> DataFrame:
    """Rows with a full vector and the start of their window."""
    return (rows.filter(has_full_vector(dim))
            .withColumn("batch_start", F.window("ts", f"{WIDTH_SECONDS} seconds").start))


STATISTICS_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("n", T.LongType()),
    T.StructField("s", T.ArrayType(T.DoubleType())),
])


def _partial_statistics(rows: DataFrame, dim: int) -> DataFrame:
    """Per task and window of ``_windowed`` rows: n and [vec(X'X), X'y] of the labelled rows, summed with numpy.

    A window without labelled rows has n = 0, so that it too gets a row of weights.
    """
    def partials(batches):
        held: dict = {}

        def passed_on():
            out = pd.DataFrame([(start, n, s) for start, (n, s) in held.items()], columns=["batch_start", "n", "s"])
            held.clear()
            return out

        for pdf in batches:
            for start, g in pdf.groupby("batch_start", sort=False):
                n, s = held.get(start, (0, np.zeros(dim * dim + dim)))
                g = g[g["labelled"]]
                if len(g):
                    x = np.vstack(g["features"].to_numpy()).astype(np.float64)
                    s = s + np.concatenate([(x.T @ x).ravel(), x.T @ g["label"].to_numpy(np.float64)])
                held[start] = n + len(g), s
                if len(held) >= HELD_WINDOWS:
                    yield passed_on()
        if held:
            yield passed_on()

    keyed = rows.select("batch_start", "label", "features", F.col("label").isNotNull().alias("labelled"))
    return keyed.mapInPandas(partials, STATISTICS_SCHEMA)


def _fold(windows, start: dict[float, np.ndarray], steps, dim: int):
    """Apply each window's update in time order for every step size; yields weight rows.

    ``windows`` must arrive in ascending ``batch_start`` order; it may be an iterator,
    so the per-window statistics never need to sit on the driver all at once.
    """
    current = {s: start[s].copy() for s in steps}
    for row in windows:
        s = np.asarray(row.s.toArray(), dtype=float)
        xtx = s[: dim * dim].reshape(dim, dim)
        xty = s[dim * dim:]
        for step in steps:
            w = new = current[step]
            if row.n:
                with np.errstate(over="ignore", invalid="ignore"):
                    new = w - step * ((xtx @ w - xty) / row.n)
            yield (row.batch_start, float(step), int(row.n), [float(v) for v in w], [float(v) for v in new])
            current[step] = new


FOLD_CHUNK_ROWS = 2000


def _write_fold(spark: SparkSession, stats: DataFrame, start, steps, dim: int, folder: str) -> None:
    """Fold windows read in order from ``stats`` and write the weight rows in chunks."""
    ordered = stats.orderBy("batch_start").toLocalIterator()
    chunk, part = [], 0
    for row in _fold(ordered, start, steps, dim):
        chunk.append(row)
        if len(chunk) >= FOLD_CHUNK_ROWS:
            spark.createDataFrame(chunk, WEIGHTS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/chunk={part:06d}")
            chunk, part = [], part + 1
    spark.createDataFrame(chunk, WEIGHTS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/chunk={part:06d}")


def _weights_before(stored: DataFrame, first, steps, initial: np.ndarray) -> dict:
    """Each model's newest weights of the last window before ``first`` (``initial`` where there is none)."""
    last = (stored.filter(F.col("batch_start") < first)
            .groupBy("step").agg(F.max_by("weights", F.struct("batch_start", "batch")).alias("weights")).collect())
    found = {r.step: np.asarray(r.weights, dtype=float) for r in last}
    return {s: found.get(s, initial) for s in steps}


def train_online(spark: SparkSession, data_dir: str, steps=(0.01,), dim: int = DIM,
                 run_dir: str | None = None, windows: Column | None = None,
                 initial: np.ndarray | None = None) -> DataFrame:
    """Run the online models over the feed; returns their weights before and after each window.

    ``windows`` is a condition on ``batch_start`` that chooses the windows to train on; the models
    start at ``initial`` (zeros by default).  A ``run_dir`` belongs to one set of these arguments.
    """
    initial = np.zeros(dim) if initial is None else initial
    run_dir = run_dir or new_run_dir(spark, "online_regression")
    statistics_dir, weights_dir = f"{run_dir}/statistics", f"{run_dir}/weights"
    steps = tuple(float(s) for s in steps)

    def sink(rows: DataFrame, batch_id: int) -> None:
        chosen = _windowed(rows, dim) if windows is None else _windowed(rows, dim).filter(windows)
        write_batch(_partial_statistics(chosen, dim), statistics_dir, batch_id)
        stored = read_batches(spark, statistics_dir, STATISTICS_SCHEMA).filter(F.col("batch") <= batch_id)
        first = stored.filter(F.col("batch") == batch_id).agg(F.min(F.unix_micros("batch_start"))).first()[0]
        if first is None:
            return
        first = F.timestamp_micros(F.lit(first).cast("long"))
        sums = (stored.filter(F.col("batch_start") >= first).groupBy("batch_start")
                   .agg(F.sum("n").alias("n"), Summarizer.sum(array_to_vector("s")).alias("s")))
        earlier = read_batches(spark, weights_dir, WEIGHTS_SCHEMA).filter(F.col("batch") < batch_id)
        _write_fold(spark, sums, _weights_before(earlier, first, steps, initial), steps, dim,
                    f"{weights_dir}/batch={batch_id:012d}")

    run_to_end(feed(spark, table_path(data_dir, "points"), SCHEMA), sink, run_dir)
    return newest(read_batches(spark, weights_dir, WEIGHTS_SCHEMA), "batch_start").select(*WEIGHTS_SCHEMA.fieldNames())


def online_regression_weights(spark: SparkSession, data_dir: str, step: float = 0.01, dim: int = DIM,
                              run_dir: str | None = None) -> DataFrame:
    """Weights after each 10-second batch of the point stream (step 0.01, no intercept)."""
    return train_online(spark, data_dir, (step,), dim, run_dir).filter("n > 0").select("batch_start", "n", "weights")


def online_predictions(spark: SparkSession, data_dir: str, step: float = 0.01, dim: int = DIM,
                       run_dir: str | None = None) -> DataFrame:
    """Every full-vector point predicted with the weights after training on its own batch."""
    weights = train_online(spark, data_dir, (step,), dim, run_dir).select("batch_start", "weights")
    rows = _windowed(batch_input(spark, table_path(data_dir, "points"), SCHEMA), dim)
    return (rows.join(weights, "batch_start")
                .select("seq", "batch_start", "label", V.dot(F.col("weights"), F.col("features")).alias("prediction")))


def online_error_monitor(spark: SparkSession, data_dir: str, steps=(0.01, 1.0), dim: int = DIM,
                         run_dir: str | None = None) -> DataFrame:
    """Per batch and model: MSE and RMSE of the predictions made before training on the batch."""
    weights = train_online(spark, data_dir, steps, dim, run_dir).select("batch_start", "step", "before")
    rows = _windowed(batch_input(spark, table_path(data_dir, "points"), SCHEMA), dim).filter(F.col("label").isNotNull())
    err = V.dot(F.col("before"), F.col("features")) - F.col("label")
    return (rows.join(weights, "batch_start")
                .groupBy("batch_start", "step")
                .agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))
                .select("batch_start", "step", "n", "mse", F.sqrt("mse").alias("rmse")))


SAVED_SCHEMA = T.StructType([T.StructField("weights", T.ArrayType(T.DoubleType()))])


def save_online_weights(spark: SparkSession, data_dir: str, stop_at: str, path: str, step: float = 0.01,
                        dim: int = DIM) -> None:
    """Train on the windows that start before ``stop_at`` (UTC) and save the last weights at ``path``."""
    trained = train_online(spark, data_dir, (step,), dim, windows=F.col("batch_start") < F.lit(stop_at).cast("timestamp"))
    last = trained.agg(F.max_by("weights", "batch_start").alias("weights"))
    last.select(F.coalesce("weights", F.array_repeat(F.lit(0.0), dim)).alias("weights")).write.parquet(path)


def online_resume_monitor(spark: SparkSession, data_dir: str, stop_at: str = "2026-05-04 09:30:00", step: float = 0.01,
                          dim: int = DIM, saved: str | None = None) -> DataFrame:
    """Error per batch of a model resumed from saved weights and of a copy that no longer learns.

    ``saved`` names the weights of an earlier run up to ``stop_at``; without it that run comes first.
    """
    if saved is None:
        saved = f"{new_run_dir(spark, 'online_resume_monitor')}/weights"
        save_online_weights(spark, data_dir, stop_at, saved, step, dim)
    start = spark.read.schema(SAVED_SCHEMA).parquet(saved).first().weights
    rest = F.col("batch_start") >= F.lit(stop_at).cast("timestamp")
    resumed = train_online(spark, data_dir, (step,), dim, windows=rest, initial=np.array(start)).select("batch_start", "before")
    points = _windowed(batch_input(spark, table_path(data_dir, "points"), SCHEMA), dim).filter(rest & F.col("label").isNotNull())

    def squared_error(weights: Column) -> Column:
        error = V.dot(weights, F.col("features")) - F.col("label")
        return error * error

    frozen = F.array(*[F.lit(w) for w in start])
    scored = points.join(resumed, "batch_start").groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg(squared_error(frozen)).alias("frozen"), F.avg(squared_error(F.col("before"))).alias("resumed"))
    return (scored.unpivot(["batch_start", "n"], ["frozen", "resumed"], "model", "mse")
            .select("batch_start", "model", "n", "mse", F.sqrt("mse").alias("rmse")))


POINTS_INGEST_SQL = """
SELECT DISTINCT seq, ts, label, features FROM points
WHERE label IS NOT NULL AND isfinite(label) AND len(features) = 100
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
"""

POINTS_QUARANTINE_SQL = """
SELECT DISTINCT seq, ts, label, features,
  CASE WHEN label IS NULL THEN 'null label'
       WHEN features IS NULL OR len(features) <> 100 OR list_count(features) <> len(features) THEN 'wrong vector'
       ELSE 'non-finite value' END AS reason
FROM points
WHERE NOT (label IS NOT NULL AND isfinite(label) AND len(features) = 100
           AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x))))
   OR features IS NULL
"""
