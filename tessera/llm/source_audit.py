"""How far the vocabularies of sources lie apart, and which terms set each source off from its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, staged

MIN_DOCUMENTS = 10
SHARE_UNIT = 1_000_000_000  # term shares are whole numbers of billionths
TOP_TERMS = 10
BLOCK_POSTINGS = 500_000    # postings that a task holds before it passes them on
HELD_PAIRS = 500_000

# letters and all characters beyond ASCII make terms, A-Z in lower case; anything else ends one
READ = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Postings ``lang, term, source, n, docs`` of all texts, in runs sorted by term.

    A run is built in memory: once it holds ``most`` postings, it is sorted, passed on and begun anew.
    """
    def run() -> list[pa.RecordBatch]:
        parts = [pa.table({"lang": pa.repeat(lang, len(counts)), "term": pa.array(counts, pa.binary()).cast(pa.string()),
                           "source": pa.repeat(source, len(counts)), "n": pa.array(counts.values(), pa.int64()),
                           "docs": pa.array(map(found.__getitem__, counts), pa.int64())}) for (lang, source), (counts, found) in block.items()]
        return pa.concat_tables(parts).sort_by("term").combine_chunks().to_batches()

    block: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        lang, source, text = (column.to_pylist() for column in (*batch.columns[:2], batch.column(2).cast(pa.binary())))
        for key, value in zip(zip(lang, source), text):
            counts, found = block.setdefault(key, (Counter(), Counter()))
            terms = value.translate(READ).split()
            held -= len(counts)
            counts.update(terms)
            found.update(set(terms))
            held += len(counts)
            if held >= most:
                yield from run()
                block, held = {}, 0
    if block:
        yield from run()


def starts(*columns: pa.Array) -> np.ndarray:
    """Where rows differ from the row before, in columns sorted together."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        codes = np.asarray(column.dictionary_encode().indices)
        first[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(first)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that never part rows whose first ``keys`` columns are equal."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(starts(*batch.columns[:keys])[-1])
        same = rest and all(rest[-1].column(i)[-1] == batch.column(i)[0] for i in range(keys))
        if rest and not same:
            yield pa.concat_batches(rest)
            rest = []
        if last:
            yield pa.concat_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.concat_batches(rest)


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, term, source, n, total, leads`` of the terms in enough documents, from runs merged by term.

    ``total`` counts the term in its language; ``leads`` marks one row of each term.
    """
    for batch in whole_groups(batches, 2):
        lang, term, source, n, docs = batch.columns
        by_term = starts(lang, term)
        sizes = np.diff(by_term, append=len(lang))
        enough = np.add.reduceat(np.asarray(docs), by_term) >= MIN_DOCUMENTS
        total = np.repeat(np.add.reduceat(np.asarray(n), by_term), sizes)
        at = starts(lang, term, source)
        counts = np.add.reduceat(np.asarray(n), at)
        use = np.repeat(enough, sizes)[at]
        keep = pa.array(at[use])
        yield pa.RecordBatch.from_arrays(
            [lang.take(keep), term.take(keep), source.take(keep), pa.array(counts[use]), pa.array(total[at][use]),
             pa.array(np.isin(at, by_term)[use])], ["lang", "term", "source", "n", "total", "leads"])


def term_frequencies(texts: DataFrame, most: int) -> DataFrame:
    """Counts of every kept term by source: sorted runs go to the shard of their term and are merged there.

    Spark's sort merges the runs and spills them where a shard is large.
    """
    runs = texts.select("lang", "source", "text").mapInArrow(
        partial(term_runs, most=most), "lang string, term string, source string, n long, docs long")
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return shards.mapInArrow(merge_runs, "lang string, term string, source string, n long, total long, leads boolean")


def share(count: Column, tokens: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, and 1 more; exact for any count."""
    return F.lit(1) + F.call_function("div", F.lit(SHARE_UNIT).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)"),
                                      (tokens + 2 * terms).cast("decimal(20,0)"))


def gap(p: Column, q: Column) -> Column:
    """How much two shares differ: the squared difference over the sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def common_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, item, value``: what terms that two sources share add to the sum of their one-sided gaps.

    Rows ``lang, term, source, p, rest`` come sorted.  The rows of a term meet at a growing distance, all
    terms of a batch at once.  Sums are kept by pair and passed on when there are many.
    """
    def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def rows() -> pa.RecordBatch:
        lang, source, item = zip(*sums) if sums else [()] * 3
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in (lang, source, item)), pa.array(sums.values(), pa.int64())],
                                          ["lang", "source", "item", "value"])

    sums: Counter = Counter()
    for batch in whole_groups(batches, 2):
        first = starts(*batch.columns[:2])
        group = np.repeat(np.arange(len(first)), np.diff(first, append=batch.num_rows))
        langs, sources = (batch.column(i).dictionary_encode() for i in (0, 2))
        lang, source = np.asarray(langs.indices).astype(np.int64), np.asarray(sources.indices).astype(np.int64)
        names, several = sources.dictionary.to_pylist(), langs.dictionary.to_pylist()
        p, rest = np.asarray(batch.column(3)), np.asarray(batch.column(4))
        for step in range(1, batch.num_rows):
            a = np.flatnonzero(group[step:] == group[:-step])
            if not len(a):
                break
            b = a + step
            value = gaps(p[a], p[b]) - gaps(p[a], rest[b]) - gaps(rest[a], p[b]) + gaps(rest[a], rest[b])
            pairs, where = np.unique((lang[a] * len(names) + source[a]) * len(names) + source[b], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, where, value)
            for code, amount in zip(pairs.tolist(), total.tolist()):
                code, right = divmod(code, len(names))
                sums[several[code // len(names)], names[code % len(names)], names[right]] += amount
        if len(sums) >= HELD_PAIRS:
            yield rows()
            sums.clear()
    yield rows()


def both_ways(pairs: DataFrame) -> DataFrame:
    """Pairs ``lang, source, item, value`` and the same with the two sources exchanged."""
    return pairs.unionAll(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def audit_sources(docs: DataFrame, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Part ``pair`` compares a source with every other one of its language over all kept terms, those in
    ``MIN_DOCUMENTS`` documents of the language or more; part ``term`` lists the ten terms that a source
    uses more than its language does.  A larger ``value`` means a larger difference; equal ones rank by
    ``item``.  Terms that neither source of a pair has differ by one amount, so only terms that occur
    are looked at: their gaps to the other source's share of an absent term, and a correction where both
    have them.  Null texts, languages and sources count as empty ones, and a repeated row as a document
    of its own.  Sources without kept terms stay.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = staged(term_frequencies(texts, block_postings), "term-frequencies")
    tokens = terms.groupBy("lang", "source").agg(F.sum("n").alias("tokens"))
    kept = terms.where("leads").groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("all_tokens"))
    groups = texts.select("lang", "source").distinct().join(tokens, ["lang", "source"], "left").join(kept, "lang", "left")
    groups = groups.na.fill(0, ["tokens", "terms", "all_tokens"]).withColumn(
        "rest", F.when(F.col("terms") > 0, share(F.lit(0), F.col("tokens"), F.col("terms"))).otherwise(1))
    groups = staged(groups, "term-sources")
    rated = terms.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("tokens"), F.col("terms")))

    others = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other"))
    apart = F.col("source") != F.col("item")
    absent = groups.join(others, "lang").where(apart).select(
        "lang", "source", "item", (F.col("terms") * gap(F.col("rest"), F.col("other"))).alias("value"))
    alike = rated.groupBy("lang", "source", "rest", "p").agg(F.count(F.lit(1)).alias("times"))
    one_sided = alike.join(others, "lang").where(apart).select("lang", "source", "item", (
        F.col("times") * (gap(F.col("p"), F.col("other")) - gap(F.col("rest"), F.col("other")))).alias("value"))
    shared = rated.select("lang", "term", "source", "p", "rest").repartition("lang", "term").sortWithinPartitions(
        "lang", "term", "source").mapInArrow(common_corrections, "lang string, source string, item string, value long")
    pairs = absent.unionAll(both_ways(one_sided)).unionAll(both_ways(shared)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    usual = share(F.col("total"), F.col("all_tokens"), F.col("terms"))
    marked = rated.withColumn("usual", usual).where("p > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    marked = marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(order))
    return pairs.unionAll(marked)


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of ``documents``, and the terms that set each one off."""
    return audit_sources(documents(spark, data_dir))
