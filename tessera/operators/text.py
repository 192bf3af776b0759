"""Corpus operators: tokens, vocabulary cleaning, hashed term frequencies, IDF, TF-IDF
and cosine similarity on sparse (doc, bucket, weight) tables.

Documents stay whole only while they are split; everything after that is a long
table of token occurrences or (doc, bucket) entries, aggregated with map-side
combining.  Term hashing runs once per distinct token of the vocabulary, not once
per occurrence, and the IDF table is bounded by the bucket count, so joining it to
the corpus-sized entry table is a broadcast of at most ``dim`` rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_bucket
from tessera.functions.strings import NON_WORD_RUN, SINGLE_SPACE, has_digit, parent_dir, with_java_split
from tessera.operators.blocked import all_sparse_products
from tessera.operators.relational import top_n_per_group
from tessera.session import cut_lineage

# The five stop words of the original cleaning step (exactly these, not a stock list).
STOP_WORDS = ("the", "to", "a", "of", "and")
DIM = 1 << 18
MIN_LEN = 2
# Tokens found only once are dropped; cleaned_token_rows relies on this being two.
MIN_COUNT = 2

# Parts into which the documents of one token are dealt when it meets the vocabulary.
TOKEN_SHARES = 16

# Above this many buckets the IDF table is joined by shuffle instead of broadcast.
MAX_BROADCAST_BUCKETS = 1 << 22


def document_groups(corpus: DataFrame, doc: str = "path") -> DataFrame:
    """Posts per group (parent directory of the path; a null group counts as its own)."""
    return corpus.groupBy(parent_dir(F.col(doc)).alias("group_name")).agg(F.count(F.lit(1)).alias("n"))


def word_token_rows(corpus: DataFrame, doc: str = "path", text: str = "text",
                    drop_digits: bool = False) -> DataFrame:
    """One row per token occurrence: (doc, pos, token), pos counted before any removal."""
    split = with_java_split(corpus.select(doc, text), text, NON_WORD_RUN, "_tokens")
    rows = split.select(doc, F.posexplode("_tokens").alias("pos", "token"))
    rows = rows.withColumn("pos", F.col("pos").cast("int"))
    return rows.filter(~has_digit(F.col("token"))) if drop_digits else rows


def space_token_counts(corpus: DataFrame, text: str = "text") -> DataFrame:
    """Corpus-wide counts of lower-cased tokens split on single spaces only."""
    split = with_java_split(corpus.select(text), text, SINGLE_SPACE, "_tokens")
    return (split.select(F.explode("_tokens").alias("token"))
                 .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def word_token_counts(corpus: DataFrame, text: str = "text") -> DataFrame:
    """Corpus-wide counts of every word token (digits included)."""
    split = with_java_split(corpus.select(text), text, NON_WORD_RUN, "_tokens")
    return (split.select(F.explode("_tokens").alias("token"))
                 .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def token_counts(corpus: DataFrame, text: str = "text") -> DataFrame:
    """Corpus-wide counts of digit-free word tokens (the empty token included)."""
    return word_token_counts(corpus, text).filter(~has_digit(F.col("token")))


def rare_tokens(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    return counts.filter(F.col("n") < min_count).select("token")


def is_kept_word(token, stop_words: Sequence[str] = STOP_WORDS, min_len: int = MIN_LEN):
    return ~token.isin(*stop_words) & (F.length(token) >= min_len)


def vocabulary(counts: DataFrame, stop_words: Sequence[str] = STOP_WORDS, min_len: int = MIN_LEN,
               min_count: int = MIN_COUNT) -> DataFrame:
    """Tokens that survive every cleaning step, with their corpus counts."""
    return counts.filter(is_kept_word(F.col("token"), stop_words, min_len) & (F.col("n") >= min_count))


def cleaned_token_rows(corpus: DataFrame, doc: str = "path", text: str = "text") -> DataFrame:
    """Occurrences (doc, pos, token) of vocabulary tokens only, positions as in the text."""
    rows = word_token_rows(corpus, doc, text, drop_digits=True).filter(is_kept_word(F.col("token")))
    # A token found once stands in one document only, so the rare ones are removed by document and
    # token: no task gathers all occurrences of a frequent token.
    once = (rows.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min(doc).alias("_doc"))
                .filter(F.col("n") == 1).select("_doc", F.col("token").alias("_token")))
    return rows.join(once, F.col(doc).eqNullSafe(F.col("_doc")) & (F.col("token") == F.col("_token")), "left_anti")


def tokenize(corpus: DataFrame, doc: str = "path", text: str = "text") -> DataFrame:
    """Each document's cleaned token list, in order and with repeats; [] when none survive."""
    kept = cleaned_token_rows(corpus, doc, text)
    lists = kept.groupBy(doc).agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("_t"))
    return (corpus.select(doc).join(lists, doc, "left")
                  .select(doc, F.coalesce(F.transform("_t", lambda s: s["token"]),
                                          F.array().cast("array<string>")).alias("tokens")))


def hashed_tf(corpus: DataFrame, doc: str = "path", text: str = "text", dim: int = DIM) -> DataFrame:
    """Raw term counts per (doc, bucket) of the cleaned tokens; colliding terms add up.

    The corpus is tokenized once into per-(doc, token) counts.  The vocabulary is
    derived from those counts (filtering by token identity does not change a kept
    token's corpus count), so both branches share one exchange that Spark reuses.
    The vocabulary carries the bucket, so the Java-hash fold runs once per distinct
    token, and the inner join with it also removes rare words.  It is joined in
    ``TOKEN_SHARES`` copies, each to its share of the documents, which splits a token
    that most documents hold.
    """
    occ = (word_token_rows(corpus, doc, text, drop_digits=True)
           .filter(is_kept_word(F.col("token")))
           .groupBy(doc, "token").agg(F.count(F.lit(1)).alias("c")))
    vocab = (occ.groupBy("token").agg(F.sum("c").alias("n")).filter(F.col("n") >= MIN_COUNT)
                .select("token", hash_bucket(F.col("token"), dim).alias("bucket")))
    shares = vocab.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(TOKEN_SHARES - 1))))
    return (occ.withColumn("_share", F.pmod(F.hash(doc), F.lit(TOKEN_SHARES))).join(shares, ["token", "_share"])
               .groupBy(doc, "bucket").agg(F.sum("c").cast("double").alias("tf")))


def idf_table(tf: DataFrame, n_docs: int, doc: str = "path") -> DataFrame:
    """(bucket, df, n_docs, idf) with ``idf = ln((N + 1) / (df + 1))``; N counts every document."""
    return (tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
              .select("bucket", "df", F.lit(n_docs).cast("bigint").alias("n_docs"),
                      F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)).alias("idf")))


def _idf_side(idf: DataFrame, dim: int) -> DataFrame:
    return F.broadcast(idf) if dim <= MAX_BROADCAST_BUCKETS else idf


def tfidf(tf: DataFrame, idf: DataFrame, doc: str = "path", dim: int = DIM) -> DataFrame:
    """Weights ``tf * idf`` per (doc, bucket); zero weights (buckets in every doc) are kept."""
    return (tf.join(_idf_side(idf.select("bucket", "idf"), dim), "bucket")
              .select(doc, "bucket", (F.col("tf") * F.col("idf")).alias("weight")))


def term_weights(terms: DataFrame, idf: DataFrame, n_docs: int, dim: int = DIM) -> DataFrame:
    """TF-IDF of an ad hoc term list (one row per entry in ``terms.term``), used as given.

    tf of a bucket counts the list entries that hash to it; a bucket no document holds
    has df = 0.
    """
    entries = terms.select("term", hash_bucket(F.col("term"), dim).alias("bucket"))
    tf = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("tf"))
    distinct_terms = entries.distinct()
    joined = (distinct_terms.join(tf, "bucket")
                            .join(idf.select("bucket", "df"), "bucket", "left"))
    df_ = F.coalesce(F.col("df"), F.lit(0))
    return joined.select("term", "bucket",
                         (F.col("tf") * F.log((F.lit(n_docs) + 1.0) / (df_ + 1.0))).alias("weight"))


def new_text_weights(texts: DataFrame, counts: DataFrame, idf: DataFrame, doc: str, text: str, dim: int = DIM) -> DataFrame:
    """TF-IDF weights (doc, bucket, weight) of texts outside the corpus, by the corpus's stored frequencies.

    ``counts`` are the corpus's token counts: its rare words are removed here too, while words that
    it never holds stay.  A bucket without a row in ``idf`` counts as one that no document holds.
    """
    words = word_token_rows(texts, doc, text, drop_digits=True).filter(is_kept_word(F.col("token")))
    occ = words.groupBy(doc, "token").agg(F.count(F.lit(1)).alias("c"))
    rare = rare_tokens(counts)
    tf = (occ.join(rare, "token", "left_anti").groupBy(doc, hash_bucket(F.col("token"), dim).alias("bucket"))
             .agg(F.sum("c").cast("double").alias("tf")))
    unseen = F.log(F.lit(idf.agg(F.max("n_docs")).first()[0] or 0) + 1.0)
    return tf.join(_idf_side(idf.select("bucket", "idf"), dim), "bucket", "left").select(
        doc, "bucket", (F.col("tf") * F.coalesce("idf", unseen)).alias("weight"))


def nearest_group(weights: DataFrame, groups: DataFrame, doc: str) -> DataFrame:
    """For each document of non-zero weights, the group (group_name, bucket, weight) of highest cosine.

    Cosines are compared after rounding to nine decimals, ties going to the smallest name.  All
    weights are at least zero, so a document that meets no group has cosine 0 with each of them.
    Groups are joined in ``TOKEN_SHARES`` copies, which splits a bucket that most documents hold.
    """
    sizes = norms(groups, "group_name").filter(F.col("norm") > 0)
    first = sizes.agg(F.min("group_name")).first()[0]
    unit = groups.join(sizes, "group_name").select("group_name", "bucket", (F.col("weight") / F.col("norm")).alias("u"))
    shares = unit.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(TOKEN_SHARES - 1))))
    dots = (weights.withColumn("_share", F.pmod(F.hash(doc), F.lit(TOKEN_SHARES))).join(shares, ["bucket", "_share"])
                   .groupBy(doc, "group_name").agg(F.sum(F.col("weight") * F.col("u")).alias("dot")))
    cosines = (dots.join(norms(weights, doc), doc).filter(F.col("norm") > 0)
                   .select(doc, "group_name", (F.col("dot") / F.col("norm")).alias("cosine"))
                   .filter(F.round("cosine", 9) > 0))
    best = top_n_per_group(cosines, [doc], [F.round("cosine", 9).desc(), F.col("group_name").asc()], 1)
    everyone = norms(weights, doc).filter((F.col("norm") > 0) & F.lit(first is not None)).select(doc)
    return everyone.join(best, doc, "left").select(
        doc, F.coalesce("group_name", F.lit(first)).alias("group_name"), F.coalesce("cosine", F.lit(0.0)).alias("cosine"))


def group_of_unseen(weights: DataFrame, groups: DataFrame, doc: str = "path") -> DataFrame:
    """For each document of ``groups`` (doc, group_name), the group that its words suggest: (doc, group_name, predicted_group).

    Multinomial naive Bayes over bucket weights, add-one smoothed, trained on all other documents.  The
    sums of all documents are made once; a document's own weights are taken off its own group where its
    score is worked out.  Entries are joined with their own group only; the products with the other groups
    are worked out in blocks of documents.  Scores are compared after rounding to six decimals, ties going
    to the smallest name.
    """
    n_buckets = weights.select("bucket").distinct().count()
    n_docs = groups.count()
    known = weights.join(groups, doc)
    copies = F.explode(F.sequence(F.lit(0), F.lit(TOKEN_SHARES - 1))).alias("_share")
    share = F.pmod(F.hash(doc), F.lit(TOKEN_SHARES)).alias("_share")
    sums = cut_lineage(known.groupBy("group_name", "bucket").agg(F.sum("weight").alias("_sum")))
    sizes = groups.groupBy("group_name").agg(F.count(F.lit(1)).alias("_n")).join(
        sums.groupBy("group_name").agg(F.sum("_sum").alias("_total")), "group_name", "left")
    sizes = sizes.select(F.col("group_name").alias("predicted_group"), "_n", F.coalesce("_total", F.lit(0.0)).alias("_total"))
    n_groups = sizes.count()

    own = F.col("group_name") == F.col("predicted_group")
    others = F.greatest(F.col("_sum") - F.col("weight"), F.lit(0.0))
    in_own = (known.select(doc, "group_name", "bucket", "weight", share).join(sums.select("*", copies), ["group_name", "bucket", "_share"])
                   .groupBy(doc).agg(F.sum(F.col("weight") * F.log1p(others)).alias("_own_dot")))

    def vectors(rows: DataFrame, key: str, name: str, value: Column) -> DataFrame:
        entries = rows.groupBy(F.col(key).alias(name)).agg(F.collect_list(F.struct("bucket", value.alias("v"))).alias("e"))
        return cut_lineage(entries.select(name, F.col("e.bucket").alias("dims"), F.col("e.v").alias("weights")))

    dots = all_sparse_products(vectors(known, doc, "key", F.col("weight")), vectors(sums, "group_name", "other", F.log1p("_sum"))).select(
        F.col("key").alias(doc), F.col("other").alias("predicted_group"), F.col("score").alias("_dot"))
    lengths = weights.groupBy(doc).agg(F.sum("weight").alias("_length"))
    # every document is scored for every group, also one whose buckets it never meets
    scored = (groups.join(lengths, doc, "left").fillna(0.0, ["_length"]).withColumn("_share", share)
              .join(sizes.withColumn("_share", copies), "_share").join(dots, [doc, "predicted_group"], "left").join(in_own, doc, "left")
              .withColumn("_dot", F.when(own, F.col("_own_dot")).otherwise(F.col("_dot"))))
    prior = F.log((F.col("_n") - own.cast("int") + 1) / F.lit(n_docs - 1 + n_groups))
    total = F.greatest(F.col("_total") - F.when(own, F.col("_length")).otherwise(0.0), F.lit(0.0))
    score = prior + F.coalesce("_dot", F.lit(0.0)) - F.col("_length") * F.log(total + F.lit(n_buckets))
    # without any bucket only the first term counts
    ranked = scored.withColumn("_score", F.round(F.when(F.col("_length") > 0, score).otherwise(prior), 6))
    return top_n_per_group(ranked, [doc], [F.col("_score").desc(), F.col("predicted_group").asc()], 1).select(
        doc, "group_name", "predicted_group")


def norms(weights: DataFrame, doc: str = "path") -> DataFrame:
    return weights.groupBy(doc).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))


def pair_cosines(weights: DataFrame, pairs: DataFrame, doc: str = "path") -> DataFrame:
    """Cosine of each (doc_a, doc_b) pair of sparse vectors; null for a missing doc or zero norm.

    The dot product is a join on (doc, bucket): only buckets the two documents share
    meet, so cost follows the entries of the paired documents.
    """
    pairs = pairs.select("doc_a", "doc_b").distinct()
    wa = weights.select(F.col(doc).alias("doc_a"), "bucket", F.col("weight").alias("wa"))
    wb = weights.select(F.col(doc).alias("doc_b"), "bucket", F.col("weight").alias("wb"))
    dots = (pairs.join(wa, "doc_a").join(wb, ["doc_b", "bucket"])
                 .groupBy("doc_a", "doc_b").agg(F.sum(F.col("wa") * F.col("wb")).alias("dot")))
    n = norms(weights, doc)
    na = n.select(F.col(doc).alias("doc_a"), F.col("norm").alias("na"))
    nb = n.select(F.col(doc).alias("doc_b"), F.col("norm").alias("nb"))
    out = (pairs.join(na, "doc_a", "left").join(nb, "doc_b", "left").join(dots, ["doc_a", "doc_b"], "left"))
    denom = F.col("na") * F.col("nb")
    return out.select("doc_a", "doc_b",
                      F.when(denom > 0, F.coalesce(F.col("dot"), F.lit(0.0)) / denom).alias("cosine"))


def group_similarity(weights: DataFrame, groups: DataFrame, doc: str = "path") -> DataFrame:
    """Mean cosine over pairs of distinct documents for every pair of groups, without pairs.

    With unit vectors u and group sums S_g, the mean over cross-group pairs is
    ``S_a . S_b / (n_a n_b)`` and over the unordered pairs inside one group it is
    ``(|S_g|^2 - sum |u|^2) / (n_g (n_g - 1))``.  So only group-sized sums are joined
    (on bucket), never document pairs.  Documents of zero norm are left out.
    """
    n = norms(weights, doc).filter(F.col("norm") > 0)
    unit = (weights.join(n, doc).join(groups, doc)
                   .select("group", "bucket", (F.col("weight") / F.col("norm")).alias("u")))
    sums = unit.groupBy("group", "bucket").agg(F.sum("u").alias("s"))
    sizes = n.join(groups, doc).groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    # sum of |u|^2 per group (1 per document up to rounding) for the within-group term
    self_dots = unit.groupBy("group").agg(F.sum(F.col("u") * F.col("u")).alias("self"))
    a = sums.select(F.col("group").alias("group_a"), "bucket", F.col("s").alias("sa"))
    b = sums.select(F.col("group").alias("group_b"), "bucket", F.col("s").alias("sb"))
    dots = (a.join(b, "bucket").filter(F.col("group_a") <= F.col("group_b"))
             .groupBy("group_a", "group_b").agg(F.sum(F.col("sa") * F.col("sb")).alias("dot")))
    sa = sizes.join(self_dots, "group").select(F.col("group").alias("group_a"), F.col("n").alias("na"), "self")
    sb = sizes.select(F.col("group").alias("group_b"), F.col("n").alias("nb"))
    # every pair of groups has a row, also one whose posts share no bucket
    g = sa.join(sb, F.col("group_a") <= F.col("group_b")).join(dots, ["group_a", "group_b"], "left").withColumn(
        "dot", F.coalesce("dot", F.lit(0.0)))
    same = F.col("group_a") == F.col("group_b")
    n_pairs = F.when(same, F.col("na") * (F.col("na") - 1) / 2).otherwise(F.col("na") * F.col("nb")).cast("bigint")
    mean = F.when(same, (F.col("dot") - F.col("self")) / (F.col("na") * (F.col("na") - 1))).otherwise(
        F.col("dot") / (F.col("na") * F.col("nb")))
    return (g.select("group_a", "group_b", n_pairs.alias("n_pairs"), mean.alias("mean_cosine"))
             .filter(F.col("n_pairs") > 0))


def literal_terms(spark, terms: Iterable[str]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in terms], "term string")
