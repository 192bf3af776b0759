"""Byte-level BPE encoding and decoding, with a merge queue that takes very long runs in its stride."""

from __future__ import annotations

import base64
import os
import re
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, map_batches
from tessera.llm.packing import CLASSES, PLAIN

# what the vocabularies of this kind merge within: contractions, letters, numbers, other marks and blanks
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_PARTS = 500_000
MEMO_LENGTH = 64
WORD_BITS = 8           # the bitmap has words of 2**8 ranks


class RankQueue:
    """Positions waiting for their merge, lowest rank first and leftmost among equals.

    Each rank has a bucket of positions.  A bitmap tells which buckets hold any, and a second one
    which words of the first are not zero, so the next rank is two searches for a lowest set bit.
    """

    def __init__(self, ranks: int):
        self.words = [0] * ((ranks >> WORD_BITS) + 1)
        self.summary = 0
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, at: int) -> None:
        """Let position ``at`` wait for a merge of ``rank``."""
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [at]
            word = rank >> WORD_BITS
            self.words[word] |= 1 << (rank & (1 << WORD_BITS) - 1)
            self.summary |= 1 << word
        else:
            heappush(bucket, at)

    def pop(self) -> tuple[int, int]:
        """The next rank and its leftmost position."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = (word << WORD_BITS) + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        at = heappop(bucket) if len(bucket) > 1 else bucket.pop()
        if not bucket:
            del self.buckets[rank]
            self.words[word] = bits & (bits - 1)
            if not self.words[word]:
                self.summary &= self.summary - 1
        return rank, at


class BytePairs(dict):
    """The ids of a rank file's vocabulary for each part of a text, remembered as packed 32-bit ids."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.queue = RankQueue(max(self.tokens) + 1)
        self.split = regex.compile(SPLIT).findall
        latin = SPLIT
        for name, characters in CLASSES.items():
            latin = latin.replace(name, characters)
        self.split_latin = re.compile(latin).findall

    def __missing__(self, part: str) -> bytes:
        if len(self) >= MEMO_PARTS:
            self.clear()
        ids = np.array(self.merge(part.encode()), "<u4").tobytes()
        if len(part) <= MEMO_LENGTH:
            self[part] = ids
        return ids

    def merge(self, part: bytes) -> list[int]:
        """Ids of one part: that of the whole part if it is a token, else what merging its bytes by rank leaves.

        Tokens form a linked list.  A merge leaves entries of the pairs it breaks in the queue; they
        are skipped when their turn comes, as the rank noted at their position has changed.
        """
        if part in self.ranks:
            return [self.ranks[part]]
        rank_of, tokens, count = self.ranks.get, self.tokens, len(part)
        ids = [self.ranks[part[i:i + 1]] for i in range(count)]
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        # rank of the merge of each token with the next one
        waiting = [rank_of(part[i:i + 2], -1) for i in range(count - 1)] + [-1]
        queue = self.queue
        for at, rank in enumerate(waiting):
            if rank >= 0:
                queue.push(rank, at)
        while queue.summary:
            rank, at = queue.pop()
            if waiting[at] != rank:
                continue
            gone = after[at]
            following = after[gone]
            ids[at], waiting[gone], after[at] = rank, -1, following
            token = tokens[rank]
            waiting[at] = new = rank_of(token + tokens[ids[following]], -1) if following < count else -1
            if new >= 0:
                queue.push(new, at)
            if following < count:
                before[following] = at
            if at:
                left = before[at]
                waiting[left] = new = rank_of(tokens[ids[left]] + token, -1)
                if new >= 0:
                    queue.push(new, left)
        out, at = [], 0
        while at < count:
            out.append(ids[at])
            at = after[at]
        return out

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        split = self.split_latin if PLAIN(text) else self.split
        return b"".join(map(self.__getitem__, split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_coders: dict[str, BytePairs] = {}


def coder(ranks_file: str) -> BytePairs:
    """The coder of a rank file, kept for the life of a Python worker."""
    if ranks_file not in _coders:
        _coders[ranks_file] = BytePairs(ranks_file)
    return _coders[ranks_file]


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``, the ids packed as little-endian 32-bit integers.

    A null or empty text has no ids.  Repeated rows are encoded each for itself.
    """
    def step(columns):
        encode = coder(ranks_file).encode
        return {"doc_id": columns["doc_id"], "ids": [encode((t or b"").decode()) for t in columns["text"]]}

    return map_batches(docs.select("doc_id", "text"), step, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the ``decoded`` bytes beside the ids; null ids give none."""
    def step(columns):
        decode = coder(ranks_file).decode
        return {**columns, "decoded": [decode(ids or b"") for ids in columns["ids"]]}

    return map_batches(encoded.select("doc_id", "ids"), step, "doc_id long, ids binary, decoded binary")


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every row of ``documents``, with digests of its ids and of the text decoded from them."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return decode_ids(encode_texts(documents(spark, data_dir), ranks_file), ranks_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
