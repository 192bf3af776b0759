"""Quality rules on compressibility: text that packs too well repeats itself, text that hardly packs is noise."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.common import documents, map_batches

# (bytes from, lowest ratio, highest ratio, highest share of the letter cost).  The ratio is compressed
# to raw size.  The letter cost is what a code for single bytes of these frequencies needs: prose
# repeats words and packs below it, random strings do not, even those of few different characters.
# The limits are those of ordinary prose with a margin.  Short texts carry the frame's fixed cost and
# little history, so theirs are wider; below 2,000 bytes the letter cost tells nothing, below 200 the ratio.
BANDS = (
    (0, 0.0, math.inf, math.inf),
    (200, 0.40, 0.88, math.inf),
    (300, 0.40, 0.86, math.inf),
    (500, 0.36, 0.78, math.inf),
    (700, 0.34, 0.72, math.inf),
    (1_000, 0.33, 0.69, math.inf),
    (1_500, 0.32, 0.64, math.inf),
    (2_000, 0.31, 0.60, 1.045),
    (3_000, 0.30, 0.57, 1.03),
    (4_000, 0.29, 0.55, 1.03),
    (8_000, 0.27, 0.52, 1.03),
    (16_000, 0.25, 0.50, 1.03),
    (64_000, 0.22, 0.50, 1.03),
)
CHUNK_BYTES = 4_096
MAX_BAD_CHUNKS = 0.25
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
LEVEL = 3

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, ratio double, bad_chunks double, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window which occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    end = covered = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def duplicate_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def letter_cost(text: bytes) -> float:
    """Bytes that a text takes when each byte is coded by its frequency alone."""
    counts = np.bincount(np.frombuffer(text, np.uint8))
    counts = counts[counts > 0]
    return float(-(counts * np.log2(counts / len(text))).sum() / 8)


def in_band(text: bytes, packed: int, bands=BANDS) -> bool:
    """Whether ``packed``, the compressed size of a text, lies within the limits for its length."""
    _, low, high, share = [band for band in bands if len(text) >= band[0]][-1]
    return low <= packed / max(1, len(text)) <= high and (share == math.inf or packed <= share * letter_cost(text))


def quality_rules(docs: DataFrame, bands=BANDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it passes the compression bands.

    The whole text and every ``chunk_bytes`` piece of it are compressed alone.  A document is
    kept when the whole lies in the band for its length and no more than a quarter of its
    chunks leave theirs; too few words or too many repeated windows fail it beforehand.
    A null text counts as no text; it has no words and fails.  Repeated rows give repeated results.
    """
    def step(columns):
        pack = zstandard.ZstdCompressor(level=LEVEL).compress
        out = {part.split()[0]: [] for part in SCHEMA.split(",")}
        for doc_id, text in zip(columns["doc_id"], columns["text"]):
            text = text or b""
            words = text.split()
            repeats = repeated_words(words)
            failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
            packed = len(pack(text))
            chunks = [text[i:i + chunk_bytes] for i in range(0, len(text), chunk_bytes)]
            bad = sum(not in_band(c, len(pack(c)), bands) for c in chunks) / max(1, len(chunks))
            row = (doc_id, len(words), len(b"".join(words).decode()), sum(text.count(s) for s in SYMBOLS),
                   duplicate_lines(text), repeats, failed, packed / max(1, len(text)), bad,
                   not failed and in_band(text, packed, bands) and bad <= MAX_BAD_CHUNKS)
            for values, value in zip(out.values(), row):
                values.append(value)
        return out

    return map_batches(docs.select("doc_id", "text"), step, SCHEMA)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the keep decision for every row of ``documents``."""
    return quality_rules(documents(spark, data_dir))
