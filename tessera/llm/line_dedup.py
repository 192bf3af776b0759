"""Removing lines that many documents repeat, by hashes and bitmaps instead of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, staged, with_decisions

MIN_CHARACTERS = 10
NEAR_BITS = 16          # a range of documents has 2**16 ids
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """Lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and nothing else changed."""
    return F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def keep_bitmaps(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``doc_id, keep``: which lines stay, for documents that lose any.

    A line goes when an equal one, blanks at its ends and the case of A-Z aside, stands in a
    document of smaller ``doc_id``.  ``keep`` maps a group of 64 lines to their bits (1: stays) and
    leaves out groups that stay whole.  Only 128-bit hashes of lines are shuffled.  They are
    range-partitioned by hash and range of documents and sorted by document and position within, so
    that a line which a third of all documents share spreads over many tasks.  Each streams through
    its rows and passes on a line's first document, and the next one if there is one.
    """
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
    keys = lines.select("doc_id", "pos", lower_ascii(F.btrim("line", F.lit(BLANKS))).alias("key"))
    hashes = staged(keys.where(F.char_length("key") >= min_characters).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "pos"), "line-hashes")
    shard = ["h1", "h2", "near"]
    order = Window.partitionBy(*shard).orderBy("doc_id", "pos")
    shards = hashes.withColumn("near", F.shiftright("doc_id", NEAR_BITS)).repartitionByRange(*shard)
    seen = shards.select("h1", "h2", "doc_id", F.first("doc_id").over(order).alias("first"), F.lag("doc_id").over(order).alias("before"))
    heads = seen.where("before is null or (before = first and doc_id > first)")
    firsts = heads.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    later = hashes.join(firsts.select("h1", "h2", "first_doc"), ["h1", "h2"]).where("doc_id > first_doc")
    bits = later.groupBy("doc_id", F.expr("pos div 64").cast("int").alias("part")).agg(
        F.expr("~bit_or(shiftleft(1L, pos % 64))").alias("bits"))
    return bits.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias("keep"))


def kept_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``row`` with its ``lines`` and those ``kept``, both as arrays.

    Rows without a ``doc_id`` keep all their lines.  Rows that share one count as one document.
    """
    joined = with_decisions(docs, keep_bitmaps(docs)).withColumn("lines", split_lines(F.col("row.text")))
    stays = F.expr("filter(lines, (x, i) -> coalesce(shiftright(verdict.keep[i div 64], i % 64) & 1L, 1L) = 1L)")
    return joined.select("row", "lines", F.when(F.col("verdict").isNull(), F.col("lines")).otherwise(stays).alias("kept"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated line left only in the first document that holds it."""
    text = F.when(F.size("kept") == F.size("lines"), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    return kept_lines(docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of the remaining text for every row of ``documents``."""
    return kept_lines(documents(spark, data_dir)).select(
        F.col("row.doc_id").alias("doc_id"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))
