"""SentencePiece encoding and decoding with a path search that holds a bounded window of text."""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tessera.llm.common import documents, map_batches

SPACE = "▁"            # how pieces write a blank
# no piece has a blank after another character, so paths always meet before a blank
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
MEMO_ENTRIES = 400_000
MEMO_LENGTH = 48
ALONE = (1,)


class Node:
    """The best path to one boundary: its last piece and the node before that piece."""

    __slots__ = ("end", "piece", "score", "back")

    def __init__(self, end: int, piece: str | None, score: float, back: Node | None):
        self.end, self.piece, self.score, self.back = end, piece, score, back


class PieceCodec:
    """Turns text into the piece ids of a SentencePiece model and back.

    Paths are built from left to right.  In a unigram model the best path has the largest sum of
    scores.  In a merge (BPE) model the scores say which merge comes first, and a path is right if
    every two neighbouring pieces are what merging their joint text gives; just one path to each
    boundary passes that test, the library's own.
    """

    def __init__(self, model_file: str):
        model = sentencepiece_model_pb2.ModelProto()
        self.library = SentencePieceProcessor(model_file=model_file)
        model.ParseFromString(self.library.serialized_model_proto())
        self.merges = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.prefix = model.normalizer_spec.add_dummy_prefix
        normal, byte = model.SentencePiece.NORMAL, model.SentencePiece.BYTE
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (normal, model.SentencePiece.USER_DEFINED)}
        self.scores = {p.piece: p.score for p in model.pieces if p.piece in self.ids}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == byte}
        self.unknown = self.library.unk_id()
        self.bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == byte else p.piece.replace(SPACE, " ").encode()
                      if p.piece in self.ids else b"" for p in model.pieces]
        self.bytes[self.unknown] = " ⁇ ".encode()
        self.longest = max(map(len, self.ids))
        self.worst = min(self.scores.values()) - 10
        # lengths of the pieces that end in two given characters, and all pairs of neighbours within pieces
        ends: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                ends.setdefault(piece[-2:], {1}).add(len(piece))
        self.sizes = {pair: sorted(sizes, reverse=True) for pair, sizes in ends.items()}
        self.pairs = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.finder.add_word(piece, len(piece))
        self.finder.make_automaton()
        self.memo: dict[str, list[int]] = {}
        self.cuts: dict[str, int] = {}

    def cut(self, text: str) -> int:
        """Where merging a short text leaves one boundary: 0 if it becomes a single piece, -1 if more than two.

        The pair of best score merges first, the leftmost of equals.
        """
        scores, parts = self.scores, list(text)
        ranks = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
        while True:
            known = [rank for rank in ranks if rank is not None]
            if not known:
                break
            i = ranks.index(max(known))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = scores.get(parts[i - 1] + parts[i])
            if i < len(ranks):
                ranks[i] = scores.get(parts[i] + parts[i + 1])
        return (0, len(parts[0]))[len(parts) - 1] if len(parts) < 3 else -1

    def known_cut(self, text: str) -> int:
        """``cut`` of a text, remembered."""
        found = self.cuts.get(text)
        if found is None:
            if len(self.cuts) >= MEMO_ENTRIES:
                self.cuts.clear()
            found = self.cuts[text] = self.cut(text)
        return found

    def fits(self, before: str | None, piece: str) -> bool:
        """Whether ``piece`` may follow ``before``."""
        return not self.merges or self.known_cut((before or "") + piece) == len(before or "")

    def piece_ids(self, piece: str) -> list[int]:
        """The id of a piece; of a character without one, the ids of its bytes or the unknown id."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Ids of a text of any length, given character by character.

        Only the last ``longest`` boundaries can still be extended.  Whenever the paths to all of them
        run through one boundary, the ids up to it are final: they are passed on and forgotten.
        """
        root = Node(0, None, 0.0, None)
        window, recent = deque([root], self.longest), ""
        for end, character in enumerate(characters, 1):
            recent = (recent + character)[-self.longest:]
            best = None
            for size in self.sizes.get(recent[-2:], ALONE):
                piece = recent[-size:]
                if size > 1 and (size > end or piece not in self.ids):
                    continue
                back = window[-size]
                if back is None or not self.fits(back.piece, piece):
                    continue
                score = back.score + self.scores.get(piece, self.worst)
                if best is None or score > best.score:
                    best = Node(end, piece, score, back)
                if self.merges:
                    break
            window.append(best)
            if end % (4 * self.longest) == 0:
                shared = self.meeting({node for node in window if node is not None})
                yield from self.committed(shared)
                shared.back = None
        yield from self.committed(window[-1])

    def word_ids(self, text: str) -> list[int]:
        """Ids of a text that fits into the window of a merge model, so that nothing is final before its end.

        This is the search of ``stream`` with the pieces that end at each boundary, longest first, found by an automaton.
        """
        sizes, settled, cuts = [0] + [1] * len(text), -1, self.cuts
        for last, size in self.finder.iter(text):
            if last == settled:
                continue
            start = last + 1 - size
            before = sizes[start]
            joint = text[start - before:last + 1]
            found = cuts.get(joint)
            if (self.known_cut(joint) if found is None else found) == before:
                sizes[last + 1], settled = size, last
        pieces, end = [], len(text)
        while end:
            pieces.append(text[end - sizes[end]:end])
            end -= sizes[end]
        return [i for piece in reversed(pieces) for i in self.piece_ids(piece)]

    @staticmethod
    def meeting(nodes: set[Node]) -> Node:
        """The last boundary that the paths to all ``nodes`` have in common."""
        while len(nodes) > 1:
            last = max(nodes, key=lambda node: node.end)
            nodes.remove(last)
            nodes.add(last.back)
        return nodes.pop()

    def committed(self, node: Node) -> list[int]:
        """Ids on the path to ``node`` that were not passed on before."""
        pieces = []
        while node.back is not None:
            pieces.append(node.piece)
            node = node.back
        return [i for piece in reversed(pieces) for i in self.piece_ids(piece)]

    def segment_ids(self, segment: str) -> list[int]:
        """Ids of one segment, cut further wherever no piece holds the two characters side by side."""
        cuts = [0, *(i for i in range(1, len(segment)) if segment[i - 1:i + 1] not in self.pairs), len(segment)]
        if len(cuts) == 2:
            return self.part_ids(segment)
        return [i for start, end in zip(cuts, cuts[1:]) for i in self.remembered(segment[start:end], self.part_ids)]

    def part_ids(self, part: str) -> list[int]:
        """Ids of a part that pieces may span."""
        return self.word_ids(part) if self.merges and len(part) <= self.longest else list(self.stream(part))

    def remembered(self, text: str, encode: Callable[[str], Iterable[int]]) -> list[int]:
        """What ``encode`` gives for ``text``, kept if the text is short."""
        ids = self.memo.get(text)
        if ids is None:
            ids = list(encode(text))
            if len(text) <= MEMO_LENGTH:
                if len(self.memo) >= MEMO_ENTRIES:
                    self.memo.clear()
                self.memo[text] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text."""
        ids: list[int] = []
        for segment in SEGMENT.findall(self.library.normalize(text)):
            ids += self.memo.get(segment) or self.remembered(segment, self.segment_ids)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the blank that encoding puts in front."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text[:1] == " " else text


_codecs: dict[str, PieceCodec] = {}


def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, kept for the life of a Python worker."""
    if model_file not in _codecs:
        _codecs[model_file] = PieceCodec(model_file)
    return _codecs[model_file]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, decoded_sha256`` for every row of ``docs``; a null or empty text has no ids.

    The digest is that of the text which the ids decode to: the model's normal form of the original.
    """
    def step(columns):
        coder = codec(model_file)
        ids = [coder.encode((t or b"").decode()) for t in columns["text"]]
        digests = [hashlib.sha256(coder.decode(row).encode()).hexdigest() for row in ids]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.fromiter((i for row in ids for i in row), np.int32, int(ends[-1]))
        return {"doc_id": columns["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                "decoded_sha256": digests}

    return map_batches(docs.select("doc_id", "text"), step, "doc_id long, ids array<int>, decoded_sha256 string")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` for rows of ``doc_id, ids``; null ids give an empty text."""
    def step(columns):
        return {"doc_id": columns["doc_id"], "text": [codec(model_file).decode(ids or ()) for ids in columns["ids"]]}

    return map_batches(encoded.select("doc_id", "ids"), step, "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every row of ``documents``, and a digest of the text that they decode to."""
    return encode_texts(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
