"""Phrases whose words stand together more often than the words alone would suggest."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.common import documents, staged
from tessera.operators.relational import top_n_per_group

LONGEST = 3                 # words of a phrase
MIN_COUNT = 10
INSIDE_PERCENT = 50         # a phrase goes if this share of it lies inside one longer phrase
TOP_PHRASES = 2_000

RANKED = 1 << 16            # most frequent words, and phrases of one length, that have a rank
RANKED_BYTES = 64           # longer words have none, which bounds the dictionary
TILE_BITS = 10              # a tile counts 2**10 left by 2**10 right ranks
DENSE_SHARE = 16            # a tile is counted densely if it holds a sixteenth as many pairs as cells
FILTER_BITS = 27
BLOCK_WORDS = 2_000_000     # words that a task counts at a time
MEMO_WORDS = 400_000
BREAK = 1 << 62             # stands between pieces of text; no word has this id

MARKS = b".,;:!?\n\x0b\x0c\r"
# the byte 0xFF never occurs in UTF-8; here it stands for the end of a piece
READ = bytes.maketrans(bytes(range(65, 91)) + MARKS, bytes(range(97, 123)) + b"\xff" * len(MARKS))


def pieces_and_words(text: bytes) -> list[bytes]:
    """Lower-case words of a text, with 0xFF between its pieces."""
    return text.translate(READ).replace(b"\xff", b" \xff ").split()


def language_texts(docs: DataFrame) -> DataFrame:
    """``lang, text`` without nulls: an unknown language is ``und``."""
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and UTF-8 text of each row."""
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, n, id`` of every word; ``id`` is a negative hash of language and word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            langs = [lang for lang, words in counts.items() for _ in words]
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array([w for words in counts.values() for w in words], pa.binary()).cast(pa.string()),
                 pa.array([n for words in counts.values() for n in words.values()], pa.int64())], ["lang", "word", "n"])

        counts: dict[str, Counter] = {}
        for lang, text in text_batches(batches):
            words = counts.setdefault(lang, Counter())
            words.update(pieces_and_words(text))
            words.pop(b"\xff", None)
            if len(words) > MEMO_WORDS:
                yield rows()
                counts.clear()
        yield rows()

    counted = texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return counted.withColumn("id", F.xxhash64("lang", "word").bitwiseOR(F.lit(-2**63)))


def rank_words(words: DataFrame) -> tuple[dict[str, dict[bytes, int]], DataFrame]:
    """Ranks of the most frequent words by language, and the frequent words with their final ``id``.

    Two words of equal hash, should there be any, get ranks too, so no two words share an id.
    """
    same = words.groupBy("id").agg(F.count(F.lit(1)).alias("words")).where("words > 1").join(words, "id").select("lang", "word")
    often = words.where((F.col("n") >= MIN_COUNT) & (F.octet_length("word") <= RANKED_BYTES))
    top = often.orderBy(F.desc("n"), "lang", "word").limit(RANKED).select("lang", "word").collect()
    rows = list(dict.fromkeys((r.lang, r.word) for r in [*top, *same.collect()]))
    ranks: dict[str, dict[bytes, int]] = {}
    for rank, (lang, word) in enumerate(rows):
        ranks.setdefault(lang, {})[word.encode()] = rank
    table = words.sparkSession.createDataFrame([(*row, i) for i, row in enumerate(rows)], "lang string, word string, rank long")
    frequent = words.where(F.col("n") >= MIN_COUNT).join(F.broadcast(table), ["lang", "word"], "left")
    return ranks, frequent.select(F.coalesce("rank", "id").alias("w1"), "lang", "word", "n")


class WordIds(dict):
    """Ids of one language's words: the rank, or a hash for words without one."""

    def __init__(self, lang: str, ranks: dict[bytes, int]):
        self.ranks = {**ranks, b"\xff": BREAK}
        self.seed = xxh64_intdigest(lang.encode(), 42)
        self.update(self.ranks)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
            self.update(self.ranks)
        self[word] = found = (xxh64_intdigest(word, self.seed) | 1 << 63) - (1 << 64)
        return found


def phrase_keys(columns: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key for the word ids of each phrase."""
    key = np.zeros(len(columns[0]), np.uint64)
    for ids in columns:
        key = (key ^ ids.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key


def filter_slots(keys: np.ndarray) -> np.ndarray:
    """Place of each key in the filter of frequent phrases."""
    return (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class Shorter:
    """What is known of the frequent phrases one word shorter: the ranks of the top ones, and a filter of all.

    The filter is a bitmap of fixed size.  It may let through a phrase that is not frequent, which costs
    a row in the shuffle, and never stops one that is.
    """

    def __init__(self, phrases: DataFrame, size: int):
        names = [f"w{i + 1}" for i in range(size)]

        def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = np.unique(filter_slots(phrase_keys([np.asarray(c) for c in batch.columns])))
                yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.int64(1) << (at & 63))], ["place", "bits"])

        set_bits = phrases.select(*names).mapInArrow(slots, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits"))
        found = set_bits.toArrow()      # at most 2**FILTER_BITS / 64 rows
        self.bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
        self.bits[np.asarray(found["place"])] = np.asarray(found["bits"])
        top = phrases.orderBy(F.desc("n"), *names).limit(RANKED).select(*names).toArrow()
        self.top = [np.asarray(top[name]).astype(np.int64) for name in names]
        keys = phrase_keys(self.top)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        """Whether phrases may be frequent."""
        at = filter_slots(keys)
        return (self.bits[at >> 6] >> (at & 63) & 1).astype(bool)

    def ranks(self, keys: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
        """Rank of each phrase by frequency, -1 for those without one."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        rank = self.order[np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)]
        equal = np.logical_and.reduce([top[rank] == ids for top, ids in zip(self.top, columns)])
        return np.where(equal, rank, -1)


def count_tiles(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and their counts.

    Pairs are dealt to tiles.  A well filled tile is counted by direct address; the pairs of all others are sorted.
    """
    cells = 1 << 2 * TILE_BITS
    side = (RANKED >> TILE_BITS) + 1
    tile = (left >> TILE_BITS) * side + (right >> TILE_BITS)
    cell = (left & (1 << TILE_BITS) - 1) << TILE_BITS | right & (1 << TILE_BITS) - 1
    sizes = np.bincount(tile, minlength=side * side)
    dense = sizes >= cells // DENSE_SHARE
    codes, counts = np.unique((tile << 2 * TILE_BITS | cell)[~dense[tile]], return_counts=True)
    found, totals = [codes], [counts]
    for number in np.flatnonzero(dense):
        table = np.bincount(cell[tile == number], minlength=cells)
        hit = np.flatnonzero(table)
        found.append(number << 2 * TILE_BITS | hit)
        totals.append(table[hit])
    codes = np.concatenate(found)
    tile, cell = codes >> 2 * TILE_BITS, codes & cells - 1
    return (tile // side << TILE_BITS) + (cell >> TILE_BITS), (tile % side << TILE_BITS) + (cell & (1 << TILE_BITS) - 1), np.concatenate(totals)


def count_sorted(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct phrases and their counts, by sorting."""
    order = np.argsort(phrase_keys(columns))
    columns = [ids[order] for ids in columns]
    first = np.ones(len(order), bool)
    if len(order):
        first[1:] = np.logical_or.reduce([ids[1:] != ids[:-1] for ids in columns])
    start = np.flatnonzero(first)
    return [ids[start] for ids in columns], np.diff(start, append=len(order))


def count_block(words: np.ndarray, size: int, shorter: Shorter) -> list[np.ndarray]:
    """Columns ``w1`` to ``w<size>`` and ``n`` of the phrases in a row of word ids whose parts may be frequent."""
    columns = [words[i:len(words) - size + 1 + i] for i in range(size)]
    keys = phrase_keys([words[i:len(words) - size + 2 + i] for i in range(size - 1)])
    whole = np.logical_and.reduce([ids != BREAK for ids in columns])
    use = np.flatnonzero(whole & shorter.frequent(keys[:-1]) & shorter.frequent(keys[1:]))
    columns = [ids[use] for ids in columns]
    rank, last = shorter.ranks(keys[use], columns[:-1]), columns[-1]
    ranked = (rank >= 0) & (last >= 0) & (last < RANKED)
    left, right, counts = count_tiles(rank[ranked], last[ranked])
    others, more = count_sorted([ids[~ranked] for ids in columns])
    tiled = [*(top[left] for top in shorter.top), right]
    return [np.concatenate(pair) for pair in zip([*tiled, counts], [*others, more])]


def count_phrases(texts: DataFrame, size: int, ranks: Broadcast, shorter: Broadcast) -> DataFrame:
    """``w1`` to ``w<size>`` and ``n`` of all phrases of ``size`` words that occur ``MIN_COUNT`` times or more.

    Each task counts its phrases in blocks before anything is shuffled, so the most frequent phrase costs
    one row per block.
    """
    names = [*(f"w{i + 1}" for i in range(size)), "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            block = np.concatenate([*held, np.full(size, BREAK)])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in count_block(block, size, shorter.value)], names)

        ids: dict[str, WordIds] = {}
        held, total = [], 0
        for lang, text in text_batches(batches):
            if lang not in ids:
                ids[lang] = WordIds(lang, ranks.value.get(lang, {}))
            words = pieces_and_words(text)
            words.append(b"\xff")
            held.append(np.fromiter(map(ids[lang].__getitem__, words), np.int64, len(words)))
            total += len(words)
            if total >= BLOCK_WORDS:
                yield rows()
                held, total = [], 0
        yield rows()

    counted = texts.mapInArrow(count, ", ".join(f"{name} long" for name in names))
    return counted.groupBy(*names[:-1]).agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """How often a phrase occurs against its two parts, in millionths, rounded down."""
    wide = [F.expr("1000000").cast("decimal(7,0)"), a.cast("decimal(15,0)"), a.cast("decimal(15,0)")]
    return F.call_function("div", wide[0] * wide[1] * wide[2], left.cast("decimal(18,0)") * right.cast("decimal(18,0)"))


def mine_phrases(docs: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of two or three words that stick together most.

    ``a`` counts a phrase, ``l`` and ``r`` the two parts at its weakest cut and ``n`` all words of the
    language.  Phrases that mostly occur inside one longer phrase are left out.  Words are lower-cased
    (A-Z only); no phrase spans a punctuation mark or a line end.  A null text has no words, a null
    language is ``und``, repeated rows count each time, and equal scores rank by count and then by phrase.
    """
    spark, texts = docs.sparkSession, language_texts(docs)
    words = staged(count_words(texts), "phrase-words")
    ranks, frequent = rank_words(words)
    ids = spark.sparkContext.broadcast(ranks)
    tables = [staged(frequent, "phrases-1")]
    for size in range(2, LONGEST + 1):
        shorter = spark.sparkContext.broadcast(Shorter(tables[-1], size - 1))
        tables.append(staged(count_phrases(texts, size, ids, shorter), f"phrases-{size}"))
    single, pairs, triples = tables

    def word(number: int) -> DataFrame:
        extra = [F.col("lang")] if number == 1 else []
        return single.select(F.col("w1").alias(f"w{number}"), F.col("word").alias(f"word{number}"), F.col("n").alias(f"n{number}"), *extra)

    inside = triples.select("w1", "w2", "n").unionAll(triples.select("w2", "w3", "n")).groupBy("w1", "w2").agg(F.max("n").alias("longer"))
    two = pairs.join(inside, ["w1", "w2"], "left").where(F.expr(f"longer is null or 100 * longer < {INSIDE_PERCENT} * n"))
    two = two.join(word(1), "w1").join(word(2), "w2").select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"), F.col("n2").alias("r"),
        cohesion(F.col("n"), F.col("n1"), F.col("n2")).alias("score"))
    three = triples.join(pairs.withColumnRenamed("n", "n12"), ["w1", "w2"]).join(
        pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23")), ["w2", "w3"])
    three = three.join(word(1), "w1").join(word(2), "w2").join(word(3), "w3").withColumns({
        "early": cohesion(F.col("n"), F.col("n1"), F.col("n23")), "late": cohesion(F.col("n"), F.col("n12"), F.col("n3"))})
    first = F.col("early") <= F.col("late")
    three = three.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("n").alias("a"),
                         F.when(first, F.col("n1")).otherwise(F.col("n12")).alias("l"),
                         F.when(first, F.col("n23")).otherwise(F.col("n3")).alias("r"), F.least("early", "late").alias("score"))
    best = top_n_per_group(two.unionAll(three), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                            F.col("words").alias("n"), "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of ``documents`` that stick together most, 2,000 for each language."""
    return mine_phrases(documents(spark, data_dir))
