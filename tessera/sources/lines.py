"""Readers and parsers for the original plain-text formats.

The same data also arrives as text: ratings as tab-separated lines, the film
catalogue and genre dictionary as pipe-separated lines, labelled pages as quoted
tab-separated lines, purchases as ``user,product,price`` and labelled points as
``label<TAB>x1,x2,...``.  Each ``parse_*`` takes a batch or streaming frame with a
``value`` column, passes every other column (such as ``ts``) through, and types the
fields.  ``on_error="fail"`` lets a malformed number fail the job (ANSI casts);
``"drop"`` removes such rows instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.strings import java_split


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: (path, text) with the whole file as text, empty for an empty file."""
    file = F.col("_metadata.file_path").alias("path")
    texts = spark.read.text(path, wholetext=True)
    # Spark's readers pass over empty files, so those are taken from the listing
    # (which writes local files as file:///x, the metadata as file:/x)
    listed = spark.createDataFrame([(name,) for name in texts.inputFiles()], "path string").select(
        F.regexp_replace("path", "^file:///", "file:/").alias("path"))
    filled = spark.read.format("binaryFile").load(path).select(file)
    empty = listed.join(filled, "path", "left_anti").select("path", F.lit("").alias("text"))
    return texts.select(file, F.col("value").alias("text")).unionByName(empty)


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table from local rows (tests, dictionaries)."""
    return spark.createDataFrame(rows, schema)


def _num(col: Column, typ: str, on_error: str) -> Column:
    col = F.coalesce(col, F.lit(""))  # a missing field is as malformed as an empty one
    if on_error == "fail":
        return col.cast(typ)
    if on_error == "drop":
        return col.try_cast(typ)
    raise ValueError("on_error must be 'fail' or 'drop'")


def _finish(df: DataFrame, typed: list[str], on_error: str) -> DataFrame:
    if on_error == "drop":
        for c in typed:
            df = df.filter(F.col(c).isNotNull())
    return df


def _others(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "value"]


def parse_ratings(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """``user<TAB>item<TAB>rating[<TAB>...]`` to (user_id INT, item_id INT, rating DOUBLE)."""
    f = java_split(F.col("value"), "\t")
    out = lines.select(*_others(lines),
                       _num(F.get(f, 0), "int", on_error).alias("user_id"),
                       _num(F.get(f, 1), "int", on_error).alias("item_id"),
                       _num(F.get(f, 2), "double", on_error).alias("rating"))
    return _finish(out, ["user_id", "item_id", "rating"], on_error)


def parse_items(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """``id|title|x|x|x|flag|flag...`` to (item_id INT, title, flags ARRAY<STRING>); flags from field 5."""
    f = F.split(F.col("value"), r"\|", -1)
    out = lines.select(*_others(lines),
                       _num(F.get(f, 0), "int", on_error).alias("item_id"),
                       F.get(f, 1).alias("title"),
                       F.slice(f, 6, F.greatest(F.size(f) - 5, F.lit(0))).alias("flags"))
    return _finish(out, ["item_id"], on_error)


def parse_genres(lines: DataFrame) -> DataFrame:
    """``name|position`` to (genre_idx INT, genre); blank lines are skipped."""
    f = F.split(F.col("value"), r"\|", -1)
    return (lines.filter(F.trim(F.col("value")) != "")
                 .select(F.get(f, 1).try_cast("int").alias("genre_idx"), F.get(f, 0).alias("genre")))


def parse_pages(lines: DataFrame) -> DataFrame:
    """Quoted tab-separated pages: keep lines starting with ``"http``, remove all quotes.

    Returns (url, category, raw_features ARRAY<STRING>, label STRING); field 0 is the
    url, field 3 the category, fields 4..n-2 the raw features and the last the label.
    """
    kept = lines.filter(F.col("value").startswith('"http'))
    f = F.split(F.regexp_replace(F.col("value"), '"', ""), "\t", -1)
    n = F.size(f)
    return kept.select(*_others(kept), F.get(f, 0).alias("url"), F.get(f, 3).alias("category"),
                       F.slice(f, 5, F.greatest(n - 5, F.lit(0))).alias("raw_features"),
                       F.element_at(f, -1).alias("label"))


def parse_purchases(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """``user,product,price`` to (user, product, price DOUBLE)."""
    f = F.split(F.col("value"), ",", -1)
    out = lines.select(*_others(lines), F.get(f, 0).alias("user"), F.get(f, 1).alias("product"),
                       _num(F.get(f, 2), "double", on_error).alias("price"))
    return _finish(out, ["price"], on_error)


def parse_points(lines: DataFrame, with_label: bool = True, on_error: str = "fail") -> DataFrame:
    """``label<TAB>x1,x2,...`` to (label DOUBLE, features ARRAY<DOUBLE>); the label can be dropped."""
    f = F.split(F.col("value"), "\t", -1)
    feats = F.transform(F.split(F.coalesce(F.get(f, 1), F.lit("")), ",", -1), lambda x: _num(F.trim(x), "double", on_error))
    cols = [*_others(lines)]
    if with_label:
        cols.append(_num(F.get(f, 0), "double", on_error).alias("label"))
    out = lines.select(*cols, feats.alias("features"))
    if on_error == "drop":
        out = out.filter(F.col("features").isNotNull() & ~F.exists("features", lambda x: x.isNull()))
        if with_label:
            out = out.filter(F.col("label").isNotNull())
    return out
