"""Removing passages that an earlier document already holds, word for word."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.common import discard, documents, map_batches, release_shuffles, staged, with_decisions

WINDOW = 13             # words of a passage that count as repeated
ANCHOR = 6              # words that stand for the windows around them
BLOCK_PHRASES = 20_000  # phrases whose windows one automaton holds


def anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``ANCHOR`` words, and which run stands for each window.

    A window's anchor is the run of smallest hash in it, so equal windows have equal anchors in
    any document, and neighbouring windows mostly share one.
    """
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    single = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - ANCHOR + 1, np.uint64)
    for i in range(ANCHOR):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + single[i:i + len(runs)]
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    within = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1)
    return runs, within.argmin(axis=1) + np.arange(len(within))


def passage_hints(texts: DataFrame) -> DataFrame:
    """``doc_id, copy, shared`` for documents that may repeat others or be repeated.

    ``copy`` marks those whose whole text an earlier document has.  ``shared`` lists the anchors that
    a document has in common with a different text; it is null for copies, whose first one speaks for
    them, so a text that a third of all documents repeat is looked at once.
    """
    def mark(columns):
        found = []
        for text in columns["text"]:
            runs, at = anchors((text or b"").split())
            found.append(np.unique(runs[at]).view(np.int64))
        return {"text_id": pa.array(np.repeat(np.array(columns["text_id"], np.int64), [len(f) for f in found])),
                "anchor": pa.array(np.concatenate(found))}

    digest = F.xxhash64("text").alias("text_id")
    marks = staged(map_batches(texts.select(digest, "text"), mark, "text_id long, anchor long"), "anchors")
    ends = marks.groupBy("anchor").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high"))
    common = staged(ends.where("low < high").select("anchor"), "shared-anchors")
    del ends
    release_shuffles(texts.sparkSession)
    lists = marks.join(common, "anchor").groupBy("text_id").agg(
        F.collect_set("anchor").alias("shared"))
    ids = texts.select("doc_id", digest, F.xxhash64(F.lit(1), "text").alias("check"))
    firsts = ids.groupBy("text_id", "check").agg(F.min("doc_id").alias("first_doc"))
    copies = ids.join(firsts, ["text_id", "check"]).where("doc_id > first_doc").select(
        "doc_id", F.lit(True).alias("copy"), F.lit(None).cast("array<long>").alias("shared"))
    sources = firsts.join(lists, "text_id").select(F.col("first_doc").alias("doc_id"), F.lit(False), "shared")
    hints = staged(copies.distinct().unionAll(sources), "passage-hints")
    discard(marks, common)
    del marks, common, lists, sources
    release_shuffles(texts.sparkSession)
    return hints


def candidate_phrases(columns: dict[str, list]) -> dict[str, list]:
    """Runs of windows around shared anchors, for each document, and its text if it has any.

    Where it has none the result is known: a copy of an earlier text loses all its words if they fill a
    window, and any other text loses nothing.
    """
    out = {"doc_id": columns["doc_id"], "n_words": [], "n_removed": [], "kept": [], "packed": [], "anchors": [], "starts": [], "phrases": []}
    pack = zstandard.ZstdCompressor(level=1).compress
    for text, copy, shared in zip(columns["text"], columns["copy"], columns["shared"]):
        words = (text or b"").split()
        starts, ends, here = np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64)
        if shared:
            runs, at = anchors(words)
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            last = np.append(first[1:], len(at)) - 1
            here = runs[at[first]].view(np.int64)
            use = np.isin(here, np.array(shared, np.int64))
            starts, ends, here = first[use], last[use] + WINDOW, here[use]
        removed = len(words) if copy and len(words) >= WINDOW else 0
        joined = b"" if removed else b" ".join(words)
        out["n_words"].append(len(words))
        out["n_removed"].append(removed)
        out["kept"].append(None if len(starts) else hashlib.sha256(joined).hexdigest())
        out["packed"].append(pack(joined) if len(starts) else None)
        out["anchors"].append(here.tolist())
        out["starts"].append(starts.tolist())
        out["phrases"].append([b" ".join(words[a:b]).decode() for a, b in zip(starts, ends)])
    return out


def locate(rows: list[tuple[int, str, int, int]]) -> Iterator[tuple[str, list[int], list[int]]]:
    """Where windows that recur lie in each phrase, with the first document of each.

    ``rows`` are ``anchor, phrase, first and last document``.  A window recurs if two documents hold
    it.  All such windows form one automaton over words, and every phrase is read through it.
    """
    number: dict[str, int] = {}
    phrases = [tuple(number.setdefault(w, len(number)) for w in row[1].split(" ")) for row in rows]
    span: dict[tuple, list[int]] = {}
    for ids, (_, _, low, high) in zip(phrases, rows):
        for i in range(len(ids) - WINDOW + 1):
            seen = span.setdefault(ids[i:i + WINDOW], [low, high])
            seen[0], seen[1] = min(seen[0], low), max(seen[1], high)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for window, (low, high) in span.items():
        if low < high:
            automaton.add_word(window, low)
    if not len(automaton):
        return
    automaton.make_automaton()
    for ids, row in zip(phrases, rows):
        hits = list(automaton.iter(ids))
        if any(low < row[3] for _, low in hits):
            yield row[1], [end - WINDOW + 1 for end, _ in hits], [low for _, low in hits]


def locate_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``locate`` over rows sorted by anchor, in blocks that never part the rows of one anchor."""
    def found(rows):
        parts = list(zip(*((r[0], *r[1:]) for r in locate(rows)))) or [(), (), ()]
        kinds = pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(p, k) for p, k in zip(parts, kinds)], ["phrase", "at", "firsts"])

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if len(held) >= BLOCK_PHRASES and row[0] != held[-1][0]:
                yield found(held)
                held = []
            held.append(row)
    yield found(held)


def drop_windows(columns: dict[str, list]) -> dict[str, list]:
    """Texts without the words that the given windows cover."""
    out = {"doc_id": columns["doc_id"], "n_words": columns["n_words"], "n_removed": [], "text": []}
    unpack = zstandard.ZstdDecompressor().decompress
    for packed, windows in zip(columns["packed"], columns["windows"]):
        words = unpack(packed).split() if packed else []
        gone = np.zeros(len(words) + 1, np.int64)
        starts = np.unique(np.array(windows or (), np.int64))
        gone[starts] += 1
        np.subtract.at(gone, starts + WINDOW, 1)
        stays = np.cumsum(gone)[:-1] == 0
        out["n_removed"].append(len(words) - int(stays.sum()))
        out["text"].append(b" ".join(w for w, s in zip(words, stays) if s).decode())
    return out


def split_crowded(parts: DataFrame) -> DataFrame:
    """``doc_id, anchor, start, phrase`` of all phrases, those around a crowded anchor cut into single windows.

    An anchor is crowded if more than ``BLOCK_PHRASES`` different phrases lie around it.  Each window there
    becomes a phrase and an anchor of its own, so no task has to hold all texts that share a few words.
    """
    phrases = parts.select("doc_id", F.explode(F.arrays_zip("anchors", "starts", "phrases")).alias("p")).select(
        "doc_id", "p.anchors", "p.starts", "p.phrases").toDF("doc_id", "anchor", "start", "phrase")
    common = staged(parts.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count().where(
        F.col("count") > BLOCK_PHRASES).select("anchor"), "common-anchors")
    crowded = staged(phrases.join(common, "anchor").select("anchor", F.xxhash64("phrase").alias("h")).distinct().groupBy("anchor").count().where(
        F.col("count") > BLOCK_PHRASES).select("anchor", F.lit(True).alias("crowded")), "crowded-anchors")
    discard(common)
    if crowded.isEmpty():
        return phrases
    windows = F.expr(f"""transform(sequence(0, size(words) - {WINDOW}),
                         i -> struct(start + i AS start, array_join(slice(words, i + 1, {WINDOW}), ' ') AS phrase))""")
    marked = phrases.join(crowded, "anchor", "left").withColumn("words", F.when(F.col("crowded"), F.split("phrase", " ")))
    units = marked.select("doc_id", "anchor", "crowded", F.explode(
        F.when(F.col("crowded"), windows).otherwise(F.array(F.struct("start", "phrase")))).alias("u"))
    return units.select("doc_id", F.when(F.col("crowded"), F.xxhash64("u.phrase")).otherwise(F.col("anchor")).alias("anchor"),
                        "u.start", "u.phrase")


def repeated_passages(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staged documents and, for those that repeat an earlier one, the starts of repeated windows.

    Anchors that one document alone has are sorted out first.  The phrases around the others go to
    the shard of their anchor, equal phrases as one row; automata there find the windows that recur.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    hints = passage_hints(texts)
    joined = with_decisions(texts, hints).select("row.doc_id", "row.text", "verdict.copy", "verdict.shared")
    parts = staged(map_batches(joined, candidate_phrases, "doc_id long, n_words long, n_removed long, kept string, packed binary, "
                               "anchors array<long>, starts array<long>, phrases array<string>"), "phrases")
    discard(hints)
    del hints, joined
    release_shuffles(docs.sparkSession)
    phrases = split_crowded(parts)
    distinct = phrases.groupBy("anchor", "phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shards = distinct.repartition("anchor").sortWithinPartitions("anchor")
    digest = [F.xxhash64("phrase").alias("h1"), F.xxhash64(F.lit(1), "phrase").alias("h2")]
    recurring = staged(shards.mapInArrow(locate_phrases, "phrase string, at array<int>, firsts array<long>").select(
        *digest, F.arrays_zip("at", "firsts").alias("found")), "recurring")
    release_shuffles(docs.sparkSession)
    places = phrases.select("doc_id", "start", *digest).join(recurring, ["h1", "h2"]).select(
        "doc_id", F.expr("transform(filter(found, x -> x.firsts < doc_id), x -> start + x.at)").alias("windows"))
    return parts, places.where(F.size("windows") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("windows")).alias("windows"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text, kept_sha256`` for each document.

    Words go that lie in 13 words in a row which also stand in a document of smaller ``doc_id``; what
    stays is joined by single blanks.  ``text`` is null where nothing went; ``kept_sha256`` is the digest of
    what stays in any case.  A null text has no words.  Rows without a ``doc_id`` are left out, and rows that
    share one must be equal; they give equal results.
    """
    parts, windows = repeated_passages(docs)
    whole = parts.where("kept is not null").select(
        "doc_id", "n_words", "n_removed", F.when(F.col("n_removed") > 0, "").alias("text"), F.col("kept").alias("kept_sha256"))
    cut = with_decisions(parts.where("kept is null").select("doc_id", "n_words", "packed"), windows).select(
        "row.*", "verdict.windows")
    cut = map_batches(cut, drop_windows, "doc_id long, n_words long, n_removed long, text string")
    return whole.unionAll(cut.withColumn("kept_sha256", F.sha2("text", 256)))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words before, words removed and a digest of the rest for every row of ``documents``."""
    return drop_repeated_passages(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", "kept_sha256")
