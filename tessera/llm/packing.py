"""Packing documents into fixed token windows, each filled with texts that resemble its first one."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tessera.llm.common import documents, staged

WINDOW_TOKENS = 4_096
END_ID = 2
BLOCK_TOKENS = 2_000_000    # tokens that one shard of the index holds at least, if there are as many
MEMO_PARTS = 700_000
# printable Latin characters, blanks and common marks; none of them composes with another
PLAIN = re.compile("[ \t\n\r!-~\u00a1-\u024f\u2010-\u2027\u20ac]*").fullmatch
# what letters and numbers mean among those characters, for a pattern engine without Unicode classes
CLASSES = {r"\p{L}": "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", r"\p{N}": "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"}
K1, B = 1.2, 0.75           # the usual BM25 constants

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class TextIds(dict):
    """Token ids of texts, with the ids of letter runs, numbers and symbol runs remembered as bytes.

    Made for tokenizers that lower-case, drop blanks and merge within the matches of a split
    pattern.  Texts of Latin letters and common marks are cut by that pattern here and merged by
    the tokenizer's model, several times faster than on its full path, which all others take.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.code = "H" if self.vocabulary <= 1 << 16 else "I"
        self.end = array(self.code, [END_ID]).tobytes()
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        pattern = steps[0]["pattern"]["Regex"]
        for name, characters in CLASSES.items():
            pattern = pattern.replace(name, characters)
        self.split = re.compile(pattern).findall
        self.merge = self.tokenizer.model.tokenize
        self.to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, part: str) -> bytes:
        if len(self) >= MEMO_PARTS:
            self.clear()
        plain = part if part.isascii() else self.to_bytes(part)[0][0]
        ids = array(self.code, [t.id for t in self.merge(plain)]).tobytes()
        if len(part) < 64:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a text and the end id."""
        if PLAIN(text) and "<|" not in text:
            return b"".join(map(self.__getitem__, self.split(text.lower()))) + self.end
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + self.end


_memo: dict[str, TextIds] = {}


def text_ids(path: str) -> TextIds:
    """The encoder of a tokenizer file, kept for the life of a Python worker."""
    if path not in _memo:
        _memo[path] = TextIds(path)
    return _memo[path]


class Statistics:
    """Document frequency of every token, number of documents and of tokens, over the whole corpus."""

    def __init__(self, encoded: DataFrame, tokenizer_path: str):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = text_ids(tokenizer_path)
            found, docs, tokens = np.zeros(encoder.vocabulary, np.int64), 0, 0
            for batch in batches:
                for packed in batch.column(0).to_pylist():
                    ids = np.frombuffer(packed, encoder.code)
                    found[np.unique(ids)] += 1
                    docs, tokens = docs + 1, tokens + len(ids)
            counts = np.append(found, [docs, tokens])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["token", "n"])

        # one row per token of the vocabulary, and two more; the tokenizer itself stays with the tasks
        sums = encoded.select("packed").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
        totals = np.zeros(max(len(sums), 2), np.int64)
        totals[np.asarray(sums["token"])] = np.asarray(sums["n"])
        self.found, docs, tokens = totals[:-2], int(totals[-2]), int(totals[-1])
        self.mean_length = tokens / max(docs, 1)
        # a token found in half of the documents or more tells nothing and weighs nothing
        self.weight = np.maximum(0, np.log((docs - self.found + 0.5) / (self.found + 0.5)))

    def rarity(self) -> np.ndarray:
        """Place of each token among those that several documents share, rarest first; equal ones in a mixed order."""
        mix = np.random.default_rng(11).permutation(len(self.found))
        order = np.lexsort((mix, self.found, self.found < 2))
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        place[self.found < 2] = len(order)
        return place


class Index:
    """BM25 postings of one shard of documents, with weights that hold for the whole corpus."""

    def __init__(self, docs: list[np.ndarray], corpus: Statistics):
        self.terms = []
        counts = []
        for ids in docs:
            ordered = np.sort(ids, kind="stable")
            first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            self.terms.append(ordered[first])
            counts.append(np.diff(first, append=len(ordered)))
        sizes = np.array([len(t) for t in self.terms])
        lengths = np.array([len(d) for d in docs], float)
        term, tf = np.concatenate(self.terms), np.concatenate(counts)
        owner = np.repeat(np.arange(len(docs)), sizes)
        score = corpus.weight[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[owner] / corpus.mean_length))
        use = score > 0
        order = np.argsort(term[use], kind="stable")
        self.owner, self.score = owner[use][order], score[use][order]
        self.size = np.bincount(term[use], minlength=len(corpus.weight))
        self.start = np.cumsum(self.size) - self.size
        self.docs = len(docs)

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document of the shard for the terms of one of them."""
        terms = self.terms[doc]
        size = self.size[terms]
        terms, size = terms[size > 0], size[size > 0]
        if not len(terms):
            return np.zeros(self.docs)
        at = np.repeat(self.start[terms] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.owner[at], self.score[at], self.docs)


class Packer:
    """Cuts documents into pieces that fill one window after another."""

    def __init__(self, sequence_id: int, window: int):
        self.sequence_id, self.window, self.filled = sequence_id, window, 0
        self.pieces: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray, start: int, room: int) -> int:
        """Put up to ``room`` ids from ``start`` into the open window; returns where it stopped."""
        stop = min(len(ids), start + room)
        self.pieces.append((doc_id, start, ids[start:stop].astype("<u4").tobytes(), len(ids), self.sequence_id,
                            self.filled))
        self.filled += stop - start
        if self.filled == self.window:
            self.sequence_id, self.filled = self.sequence_id + 1, 0
        return stop

    def pack(self, doc_ids: list[int], docs: list[np.ndarray], corpus: Statistics) -> None:
        """Fill windows from one shard: a seed document, then its best unused neighbours.

        Equal scores go by the order of the documents.
        """
        index = Index(docs, corpus)
        used = np.zeros(len(docs), bool)
        for seed in range(len(docs)):
            queue = iter([seed] if not used[seed] else [])
            ranked = False
            doc = next(queue, None)
            while doc is not None:
                used[doc] = True
                at = 0
                while at < len(docs[doc]):
                    if not self.filled and at:
                        seed, ranked = doc, False   # the rest of a cut document opens the next window
                    at = self.add(doc_ids[doc], docs[doc], at, self.window - self.filled)
                if not self.filled:
                    break
                if not ranked:
                    scores = np.where(used, -1.0, index.scores(seed))
                    queue, ranked = iter(np.argsort(-scores, kind="stable")[:np.count_nonzero(~used)]), True
                doc = next((d for d in queue if not used[d]), None)

    def flush(self) -> dict[str, list]:
        """The pieces made so far, by column."""
        columns = list(zip(*self.pieces)) or [()] * 6
        self.pieces = []
        return dict(zip((part.split()[0] for part in PIECES.split(",")), columns))

    def close(self) -> None:
        """Move the ids of the unfinished window into windows of power-of-two sizes, which need no padding."""
        rest, left = [p for p in self.pieces if p[4] == self.sequence_id], self.filled
        self.pieces = [p for p in self.pieces if p[4] != self.sequence_id]
        self.filled = 0
        size = 1 << max(0, left.bit_length() - 1)
        for doc_id, start, ids, total, _, _ in rest:
            while ids:
                part = ids[:4 * (size - self.filled)]
                self.pieces.append((doc_id, start, part, total, self.sequence_id, self.filled))
                start, ids, left = start + len(part) // 4, ids[len(part):], left - len(part) // 4
                self.filled += len(part) // 4
                if self.filled == size:
                    self.sequence_id, self.filled, size = self.sequence_id + 1, 0, 1 << max(0, left.bit_length() - 1)


def shard_key(ids: np.ndarray, rarity: np.ndarray) -> int:
    """Place of the rarest token that a document shares with others, which brings related texts together.

    The end id, which every document has, does not count.  Texts that share nothing have one key.
    """
    return int(rarity[ids[:-1]].min(initial=len(rarity)))


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """Token pieces ``doc_id, start, ids, doc_tokens, sequence_id, offset`` of all documents.

    ``ids`` holds little-endian 32-bit ids, the end id 2 after each document included.  Documents
    are brought together by the rarest token that they share with any other; large groups are split
    over tasks.  Each task indexes its documents in shards of ``BLOCK_TOKENS``, opens a window with the
    next unused document and fills it with that one's best BM25 neighbours in the shard.  Document
    frequencies and the mean length are those of all documents.  A document that overflows is cut and
    goes on in the next window.  A task's last, unfinished window becomes windows of power-of-two
    sizes, so none is padded.  A null text is an empty one: its end id alone.  Repeated rows are packed
    each for itself.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_ids(tokenizer_path).encode
        for batch in batches:
            packed = pa.array([encode(text or "") for text in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["doc_id", "packed"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = text_ids(tokenizer_path).code
        for batch in batches:
            meet = [shard_key(np.frombuffer(ids, code), rarity) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(meet, pa.int32()), batch.column(1)], ["doc_id", "meet", "packed"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = text_ids(tokenizer_path).code
        packer = Packer(TaskContext.get().partitionId() << 36, window)
        doc_ids, held, tokens = [], [], 0

        def rows(keep_open: bool) -> pa.RecordBatch:
            open_window = [p for p in packer.pieces if keep_open and p[4] == packer.sequence_id]
            packer.pieces = packer.pieces[:len(packer.pieces) - len(open_window)]
            out = packer.flush()
            packer.pieces = open_window
            return pa.RecordBatch.from_arrays(
                [pa.array(v, pa.binary() if n == "ids" else pa.int64()) for n, v in out.items()], list(out))

        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                held.append(np.frombuffer(packed, code))
                tokens += len(held[-1])
                if tokens >= BLOCK_TOKENS:
                    packer.pack(doc_ids, held, corpus)
                    doc_ids, held, tokens = [], [], 0
                    yield rows(True)
        if held:
            packer.pack(doc_ids, held, corpus)
        packer.close()
        yield rows(False)

    encoded = staged(docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, packed binary"), "token-ids")
    corpus = Statistics(encoded, tokenizer_path)
    rarity = corpus.rarity()
    together = encoded.mapInArrow(place, "doc_id long, meet int, packed binary").hint("rebalance", "meet").sortWithinPartitions("meet", "doc_id")
    return together.select("doc_id", "packed").mapInArrow(fill, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of ``documents`` lies in windows of 4,096, with a checksum of each piece."""
    return piece_digests(pack_documents(documents(spark, data_dir),
                                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with their length and CRC-32 in place of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
