"""What the corpus operators share: reading documents, staged tables, words and Arrow passes."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and return the written table.

    Later steps read the files, so a lost executor costs a re-read and never the
    work that made the rows.
    """
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.written_to = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` wrote and that nothing will read again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table.written_to)
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once the driver has collected the plans that made them.  Asking for that between
    large steps keeps the files of one step on disk, not of all.
    """
    gc.collect()
    spark._jvm.System.gc()


def map_batches(df: DataFrame, step: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``step`` to the columns of each Arrow batch; it returns the output columns as lists.

    Strings arrive as UTF-8 bytes: splitting bytes cuts at the six ASCII blanks only,
    which is what a word means throughout this package.
    """
    names = [part.strip().split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {}
            for name, column in zip(batch.schema.names, batch.columns):
                if pa.types.is_string(column.type):
                    column = column.cast(pa.binary())
                columns[name] = column.to_pylist()
            out = step(columns)
            if len(out[names[0]]):
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, types[n]) for n, x in
                          ((n, out[n]) for n in names)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    types = arrow_types(schema)
    return df.mapInArrow(run, schema)


ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(),
    "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64()),
    "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}


def arrow_types(schema: str) -> dict[str, pa.DataType]:
    """Arrow types of a ``name type, name type`` schema string."""
    pairs = [part.split(maxsplit=1) for part in schema.split(",")]
    return {name: ARROW_TYPES[kind.strip()] for name, kind in pairs}


def hash_order(column: str, buckets: int, seed: int) -> Column:
    """A pseudo-random bucket of a key; the same on every run and partition layout."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(buckets))


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key``; all of it when it is smaller."""
    total = df.count()
    if total <= rows:
        return df
    grain = 1 << 40
    return df.where(hash_order(key, grain, seed) < int(grain * rows / total))


def with_decisions(docs: DataFrame, decisions: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` beside its row of ``decisions`` (one per key) as struct ``verdict``.

    Keeping both sides whole in a struct lets ``docs`` carry columns of any name.  Rows
    without a decision get a null ``verdict``.
    """
    left = docs.select(F.col(key).alias("_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    right = decisions.select(F.col(key).alias("_other"), F.struct(*decisions.columns).alias("verdict"))
    return left.join(right, F.col("_key") == F.col("_other"), "left").select("row", "verdict")
