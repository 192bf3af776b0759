"""Prepares ``documents`` for language-model training, from raw rows to packed token windows.

Each stage takes the rows that its predecessor kept and returns rows of the same columns, except
for the last one, which returns token pieces.  Between stages the rows are written to the shared
work folder, so a lost executor never costs more than the stage it worked on.  The table of a stage is
deleted once the next one is written.

A null text counts as an empty one everywhere.  Rows that share a ``doc_id`` are one document when lines
and near-duplicates are compared.  Columns that a stage does not know pass through unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import line_dedup, packing, quality_classifier, secret_scan, simhash
from tessera.llm.common import discard, documents, staged


def _recount(docs: DataFrame) -> DataFrame:
    """Bring the character count of changed texts up to date."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects, empty ones among them."""
    return quality_classifier.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier document already has; a document that loses all of them stays, empty."""
    return _recount(line_dedup.drop_repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that of the smallest ``doc_id``."""
    return simhash.drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials; no document goes."""
    return _recount(secret_scan.mask_secrets(docs))


def windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into windows of 4,096 tokens; an empty one is its end id alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("windows", windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    rows, before = documents(spark, data_dir), []
    for name, stage in STAGES:
        rows = staged(stage(spark, rows, data_dir), f"pipeline-{name}")
        discard(*before)
        before = [rows]
    return rows
