"""SimHash near-duplicates: 64-bit fingerprints linked through shards of a vantage-point tree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.common import bounded_sample, documents, map_batches, staged, with_decisions
from tessera.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SAMPLE_ROWS = 65_536    # fingerprints that place the vantage points
SHARD_ROWS = 4_096      # fingerprints aimed at per shard
LEAF_ROWS = 1_024       # fingerprints compared with each other directly
VANTAGE_TRIES = 12


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        block = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def distances(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    """Hamming distances of ``points`` from one fingerprint."""
    return np.bitwise_count(points ^ vantage)


def choose_split(points: np.ndarray, max_bits: int, seed: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve ``points`` with few of them in the overlap.

    None when no try leaves both sides clearly smaller than the whole.
    """
    picks = np.random.default_rng(seed).choice(len(points), min(VANTAGE_TRIES, len(points)), replace=False)
    best = None
    for vantage in points[picks]:
        away = distances(points, vantage)
        middle = int(np.median(away))
        for radius in (middle - 1, middle):
            inner, outer = np.count_nonzero(away <= radius + max_bits), np.count_nonzero(away > radius)
            if outer and (best is None or max(inner, outer) < best[0]):
                best = (max(inner, outer), vantage, radius)
    return best[1:] if best and best[0] < 0.85 * len(points) else None


def build_tree(points: np.ndarray, leaf_rows: int, max_bits: int, count: Iterator[int], seed: int = 0):
    """Nested ``(vantage, radius, inside, outside)``; leaves are shard numbers taken from ``count``."""
    split = choose_split(points, max_bits, seed) if len(points) > leaf_rows else None
    if split is None:
        return next(count)
    away = distances(points, split[0])
    return (*split, build_tree(points[away <= split[1]], leaf_rows, max_bits, count, seed + 1),
            build_tree(points[away > split[1]], leaf_rows, max_bits, count, seed + 2))


def route(tree, points: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The shards that ``points`` belong to, with copies where a link may cross a boundary.

    If two linked points lie on both sides of a sphere, the triangle inequality keeps the
    outer one within ``max_bits`` of it, so copying that shell inwards lets them meet.
    """
    if not len(points):
        return
    if not isinstance(tree, tuple):
        yield tree, points
        return
    away = distances(points, tree[0])
    yield from route(tree[2], points[away <= tree[1] + max_bits], max_bits)
    yield from route(tree[3], points[away > tree[1]], max_bits)


def link_leaf(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Groups of linked points, each with its smallest member; single points are left out."""
    step = max(1, 4_000_000 // len(points))
    near = [np.count_nonzero(np.bitwise_count(points[i:i + step, None] ^ points[None, :]) <= max_bits, axis=1)
            for i in range(0, len(points), step)]
    left = points[np.concatenate(near) > 1]
    while len(left):
        group, border, left = [left[:1]], left[:1], left[1:]
        while len(border) and len(left):
            reached = np.zeros(len(left), bool)
            for start in range(0, len(border), 64):
                rest = np.flatnonzero(~reached)
                hit = np.bitwise_count(left[rest, None] ^ border[None, start:start + 64]) <= max_bits
                reached[rest[hit.any(axis=1)]] = True
            border, left = left[reached], left[~reached]
            group.append(border)
        members = np.concatenate(group)
        yield members, members.min()


def link_shard(points: np.ndarray, max_bits: int, seed: int = 0) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Groups of linked points in a shard, splitting it further while that saves comparisons."""
    split = choose_split(points, max_bits, seed) if len(points) > LEAF_ROWS else None
    if split is None:
        yield from link_leaf(points, max_bits)
        return
    away = distances(points, split[0])
    yield from link_shard(points[away <= split[1] + max_bits], max_bits, seed + 1)
    yield from link_shard(points[away > split[1]], max_bits, seed + 2)


def fingerprint_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join all of the distinct fingerprints ``fp`` within ``max_bits`` of each other.

    A group of near fingerprints comes out as one link per member, not as all its pairs.
    The tree that deals fingerprints to shards is laid out by a bounded sample; every
    fingerprint is routed and compared.
    """
    total = points.count()
    sample = np.array([r.fp for r in bounded_sample(points, "fp", SAMPLE_ROWS, 7).collect()], np.int64).view(np.uint64)
    leaf_rows = max(16, int(len(sample) * SHARD_ROWS / max(1, total)))
    tree = build_tree(np.sort(sample), leaf_rows, max_bits, iter(range(1 << 30)))

    def deal(columns):
        here = np.array(columns["fp"], np.int64).view(np.uint64)
        parts = list(route(tree, here, max_bits))
        return {"shard": pa.array(np.concatenate([np.full(len(p), s, np.int32) for s, p in parts])),
                "fp": pa.array(np.concatenate([p for _, p in parts]).view(np.int64))}

    def link(table: pa.Table) -> pa.Table:
        here = np.unique(table["fp"].to_numpy().view(np.uint64))
        groups = list(link_shard(here, max_bits)) if len(here) > 1 else []
        a = np.concatenate([g for g, _ in groups]) if groups else here[:0]
        b = np.concatenate([np.full(len(g), low) for g, low in groups]) if groups else here[:0]
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return map_batches(points.select("fp"), deal, "shard int, fp long").groupBy("shard").applyInArrow(
        link, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id``: each document's fingerprint and near-duplicate group.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; a group is
    named by its smallest ``doc_id``.  Null and blank texts have fingerprint 0 and are linked like
    any other.  Copies meet once, as one fingerprint, however many there are.
    """
    def mark(columns):
        return {"doc_id": columns["doc_id"], "fp": [fingerprint(t, shingle_words) for t in columns["text"]]}

    marked = staged(map_batches(docs.select("doc_id", "text"), mark, "doc_id long, fp long"), "fingerprints")
    points = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "points")
    groups = connected_components(fingerprint_links(points, max_bits))
    named = points.join(groups, points.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(lowest, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one of smallest ``doc_id``, of each near-duplicate group.

    Rows that share a ``doc_id`` are one document and stay or go together; rows without one stay.
    """
    groups = simhash_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return with_decisions(docs, groups).where("verdict is null").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return simhash_groups(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
