"""Quality classifier without labels: heuristics vote, their accuracies are estimated, and a linear model learns the result."""

from __future__ import annotations

import re
import zlib
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, documents, map_batches, with_decisions

BUCKETS = 4_096
FIT_ROWS = 8_000        # documents that the linear model is fitted on
MIN_VOTE_WORDS = 5      # shorter texts get no votes
FEW_WORDS = 10          # at this length the words count half
ROUNDS = 50
MEMO_WORDS = 300_000
GOOD, BAD, ABSTAIN = "1", "0", "-"

LABELLERS = 8

# a word as prose writes it, with at most a mark before and two after; bytes above 127 are letters
PROSE_WORD = re.compile(rb"[('\"]?[A-Za-z\x80-\xff]?[a-z\x80-\xff]*(?:['-][a-z\x80-\xff]+)?[.,;:?!)'\"]{0,2}|[0-9][0-9.,:/-]*")


def votes(text: bytes) -> str:
    """One character per labeller: 1 for good text, 0 for bad, - for no opinion.

    Labellers that know one kind of junk speak up only against it; those that look at prose as a
    whole vote both ways.  Each kind of junk is seen by two or more of them.  Texts of a few words
    give no evidence.
    """
    words = text.split()
    count = len(words)
    if count < MIN_VOTE_WORDS:
        return ABSTAIN * LABELLERS
    prose = sum(w is not None for w in map(PROSE_WORD.fullmatch, words)) / count
    marks = sum(text.count(c) for c in b"#*$%&<>{}~^@=|!\\") / count
    letters = sum(map(text.count, b"etaoinsr")) + 1
    capitals = sum(map(text.count, b"ETAOINSR"))
    lone = sum(len(w) == 1 and not w.isalnum() for w in words) / count
    distinct = len(set(words)) / min(count, 400)
    again = sum(map(bytes.__eq__, words, words[1:])) / count
    ends = text.count(b". ") + text.count(b".\n") + text.count(b"? ") + text.count(b"! ") + 1
    return "".join((
        BAD if prose < 0.7 else GOOD if prose > 0.85 else ABSTAIN,
        BAD if marks > 0.3 else GOOD if marks < 0.05 else ABSTAIN,
        BAD if capitals > letters else ABSTAIN,
        BAD if lone > 0.15 else ABSTAIN,
        BAD if count > 40 and distinct < 0.25 else ABSTAIN,
        BAD if again > 0.2 else ABSTAIN,
        BAD if len(zlib.compress(text, 1)) < 0.2 * len(text) else ABSTAIN,
        ABSTAIN if count < 40 else BAD if count > 60 * ends else GOOD if 3 * ends < count < 40 * ends else ABSTAIN,
    ))


def label_model(patterns: dict[str, int]) -> dict[str, float]:
    """Chance that a document with each vote pattern is good, by expectation-maximisation.

    ``patterns`` counts the documents of each pattern.  The labellers are taken as independent
    given the true label; each has its own chance of every vote under either label.
    """
    if not patterns:
        return {}
    keys = sorted(patterns)
    weight = np.array([patterns[k] for k in keys], float)
    cast = np.array([[[v == o for o in (BAD, GOOD, ABSTAIN)] for v in k] for k in keys], float)
    # start from the votes themselves: one objection weighs as much as all approvals
    good = np.array([0.1 if BAD in k else 0.9 if GOOD in k else 0.5 for k in keys])
    for _ in range(ROUNDS):
        prior, log = [], []
        for chance in (1 - good, good):
            share = weight * chance
            prior.append(np.log(share.sum() + 1.0))
            counts = np.einsum("p,plo->lo", share, cast) + 1.0
            log.append(np.einsum("plo,lo->p", cast, np.log(counts / counts.sum(axis=1, keepdims=True))))
        gap = np.clip(prior[1] + log[1] - prior[0] - log[0], -30, 30)
        good = 1 / (1 + np.exp(-gap))
    return dict(zip(keys, good.tolist()))


class Buckets(dict):
    """Two feature buckets of a word: one of the word, one of its shape, packed in one number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        shape = re.sub(rb"[\x80-\xffa-z]+", b"a", re.sub(rb"[A-Z]+", b"A", re.sub(rb"[0-9]+", b"0", word)))
        value = (crc32(word.lower()) % BUCKETS) << 16 | crc32(shape, 1) % BUCKETS
        if len(word) < 64:
            self[word] = value
        return value


_buckets = Buckets()


def features(text: bytes) -> np.ndarray:
    """Hashed words, word shapes and repeats of a whole text.

    The vector's length nears 1 for long texts; short ones have less of it and lean on the intercept.
    """
    words = text.split()
    if not words:
        return np.zeros(BUCKETS, np.float32)
    packed = np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words))
    counts = np.bincount(packed >> 16, minlength=BUCKETS) + np.bincount(packed & 0xFFFF, minlength=BUCKETS)
    counts = counts.astype(float)
    counts[0] += 4 * np.count_nonzero(packed[1:] == packed[:-1])
    root = np.sqrt(counts)
    return (root / np.sqrt(counts.sum()) * len(words) / (len(words) + FEW_WORDS)).astype(np.float32)


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.8, l2: float = 1e-5) -> np.ndarray:
    """Logistic weights for soft labels ``y``, with the log odds of their mean as fixed intercept at the end."""
    mean = np.clip(y.mean(), 0.01, 0.99)
    start = np.log(mean / (1 - mean))
    w = np.zeros(x.shape[1], np.float32)
    speed = np.zeros_like(w)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ w + start, -30, 30))) - y
        speed = 0.9 * speed - rate * (x.T @ error.astype(np.float32) / len(x) + l2 * w)
        w = w + speed
    return np.append(w, np.float32(start))


def quality_scores(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id, quality, accepted``: the chance that each document is good text, and whether it is 0.5 or more.

    All documents vote, and the labellers' accuracies come from the counts of all vote patterns.
    The linear model is fitted on those with any vote among about ``fit_rows`` documents chosen by a hash of ``doc_id``.
    No true label is used.  A null text is an empty one, and texts without words are rejected.
    """
    texts = docs.select("doc_id", "text")
    ballots = map_batches(texts, lambda c: {"votes": [votes(t or b"") for t in c["text"]]}, "votes string")
    chances = label_model({r.votes: r["count"] for r in ballots.groupBy("votes").count().collect()})

    def example(columns):
        ballots = [(t, votes(t)) for t in columns["text"] if t]
        ballots = [(t, v) for t, v in ballots if v.strip(ABSTAIN)]
        return {"x": [zlib.compress(features(t).astype(np.float16).tobytes(), 1) for t, _ in ballots], "y": [chances[v] for _, v in ballots]}

    sample = map_batches(bounded_sample(texts, "doc_id", fit_rows, 3), example, "x binary, y double").collect()
    x = np.empty((len(sample), BUCKETS), np.float32)
    for i, row in enumerate(sample):
        x[i] = np.frombuffer(zlib.decompress(row.x), np.float16)
    weights = fit_linear(x, np.array([r.y for r in sample])) if len(sample) else np.zeros(BUCKETS + 1, np.float32)

    def score(columns):
        margin = np.array([features(t or b"") @ weights[:-1] + weights[-1] for t in columns["text"]], float)
        empty = np.array([not (t or b"").strip() for t in columns["text"]], bool)
        chance = np.where(empty, 0.0, 1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        return {"doc_id": columns["doc_id"], "quality": pa.array(chance), "accepted": pa.array(chance >= 0.5)}

    return map_batches(texts, score, "doc_id long, quality double, accepted boolean")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects.

    Rows that share a ``doc_id`` go together if any of them is rejected; rows without one stay.
    """
    rejected = quality_scores(docs).where("not accepted").select("doc_id").distinct()
    return with_decisions(docs, rejected).where("verdict is null").select("row.*")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every row of ``documents``."""
    return quality_scores(documents(spark, data_dir))
