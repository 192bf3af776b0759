"""Spark session construction and the shared work folder.

Jobs that write intermediate tables, checkpoints or stream state put them under the
folder named by ``spark.checkpoint.dir``; on a cluster that is a shared file system.
The library never invents a machine-local folder: callers that run locally (tests,
notebooks) set the option themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    The session time zone is pinned to UTC so that epoch-aligned windows and
    timestamps print the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` when set.  Otherwise the jobs use a folder under
    the session's warehouse location (``spark.sql.warehouse.dir``, shared storage on
    a cluster) and record it as the checkpoint folder so that every job of the
    session agrees on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tessera_work"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the re-read frame.

    Used between rounds of iterative jobs so that plans stay small and a lost executor
    only recomputes from the last checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept by Spark for the length of a ``with`` block that reads it several times.

    What the block returns must be computed before it ends, for instance by :func:`cut_lineage`.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
