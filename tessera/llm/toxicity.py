"""Toxicity scores: boosted trees over dense text features, calibrated to chances."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, documents, hash_order, map_batches

FIT_ROWS = 20_000           # labelled documents used for fitting
FIT_PARTITIONS = 8          # the fitting rows are few and short; each tree level passes over them again
MIN_SUPPORT = 4             # toxic documents that must hold a lexicon entry
MIN_LOG_ODDS = 2.5
PREFIX_SIZES = range(3, 9)  # invented or inflected insults share their beginnings
NEAR_WORDS = 6
THRESHOLD = 0.7

WORD = re.compile(r"[^\W_]+(?:[@$!*013457][^\W_]+)*")
SECOND_PERSON = frozenset("you your yours yourself tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch "
                          "usted ustedes tus eres".split())
LEET = str.maketrans("@$!013457", "asioieast")


def entries(word: str) -> list[str]:
    """What the lexicon may know a word by: the word itself and its beginnings."""
    return [word + "$", *(word[:n] for n in PREFIX_SIZES if n <= len(word))]


def learn_lexicon(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """Words and beginnings of words with the log odds that they speak for a toxic document."""
    found: dict[int, Counter] = {0: Counter(), 1: Counter()}
    suspects = set()
    for want in (1, 0):     # only what toxic documents hold need be counted in the others
        for text, label in zip(texts, toxic):
            if label == want:
                here = {e for w in set(WORD.findall(text.lower())) for e in entries(w.translate(LEET))}
                found[want].update(here if want else here & suspects)
        if want:
            suspects = {e for e, n in found[1].items() if n >= MIN_SUPPORT}
    total = {label: toxic.count(label) + 1 for label in (0, 1)}
    odds = {e: math.log((found[1][e] + 0.1) / total[1] / ((found[0][e] + 0.5) / total[0])) for e in suspects}
    return {e: v for e, v in odds.items() if v >= MIN_LOG_ODDS}


def dense_features(text: str, lexicon: dict[str, float], memo: dict[str, float]) -> list[float]:
    """Lexicon densities, hits near a second person, capitals, punctuation and obfuscation rates."""
    words = WORD.findall(text.lower())
    hits, strong, near, veiled, total, top, person = 0, 0, 0, 0, 0.0, 0.0, -NEAR_WORDS - 1
    for i, word in enumerate(words):
        if word in SECOND_PERSON:
            person = i
        weight = memo.get(word)
        if weight is None:
            plain = word.translate(LEET)
            weight = max((lexicon.get(e, 0.0) for e in entries(plain)), default=0.0)
            if len(memo) > 300_000:
                memo.clear()
            memo[word] = weight
        if weight:
            hits, total, top = hits + 1, total + weight, max(top, weight)
            strong += weight > 4
            near += i - person <= NEAR_WORDS
            veiled += not word.isalpha()
    count, size = max(1, len(words)), max(1, len(text))
    letters = sum(map(str.isupper, text)) / size
    return [float(x) for x in (
        min(hits, 50), min(strong, 50), total / count, top, 100 * hits / count, 100 * strong / count, near, veiled,
        letters, (text.count("!") + text.count("?")) / size, text.count("*") / size, math.log(count))]


def feature_rows(docs: DataFrame, lexicon: dict[str, float], kept: str = "") -> DataFrame:
    """``doc_id``, the columns named in ``kept`` and the vector ``features`` of each document."""
    memo: dict[str, float] = {}

    def step(columns):
        return columns | {"dense": [dense_features((t or b"").decode(), lexicon, memo) for t in columns.pop("text")]}

    schema = f"doc_id long,{kept} dense array<double>"
    return map_batches(docs, step, schema).withColumn("features", array_to_vector("dense")).drop("dense")


def toxicity_scores(docs: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; ``labelled`` has ``doc_id, text, toxic`` to learn from.

    About ``fit_rows`` labelled rows are used, chosen by a hash of ``doc_id``: half teach the
    lexicon, a third the trees and the rest the calibration, so that none of them sees its own
    training rows in the features.  Rows without a label are left out.  If the labelled rows hold one
    label only, every score is the share of label 1.  A null text is an empty one.
    """
    rows = bounded_sample(labelled.where("toxic in (0, 1) and text is not null").select("doc_id", "text", "toxic"),
                          "doc_id", fit_rows, 13).withColumn("part", hash_order("doc_id", 12, 17))
    teach = rows.where("part < 6").select("text", "toxic").toPandas()     # bounded by fit_rows
    lexicon = learn_lexicon(teach["text"].tolist(), teach["toxic"].tolist())
    data = feature_rows(rows.select("doc_id", "text", F.col("toxic").cast("double").alias("label"), "part").where("part >= 6")
                        .withColumn("part", F.col("part").cast("long")), lexicon, " label double, part long,").repartition(FIT_PARTITIONS).persist()
    shares = {r.part: r.share for r in data.groupBy((F.col("part") < 10).alias("part")).agg(F.avg("label").alias("share")).collect()}
    if not 0 < shares.get(True, 0) < 1 or not 0 < shares.get(False, 0) < 1:
        data.unpersist()
        share = float(teach["toxic"].mean()) if len(teach) else 0.0
        return docs.select("doc_id", F.lit(share).alias("score"))
    trees = GBTClassifier(maxDepth=3, maxIter=20, stepSize=0.3, seed=1).fit(data.where("part < 10"))

    def chance(frame: DataFrame) -> DataFrame:
        return trees.transform(frame).withColumn("raw", vector_to_array("probability")[1])

    steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(chance(data.where("part >= 10")).select("raw", "label"))
    data.unpersist()
    calibrated = steps.setPredictionCol("calibrated").transform(chance(feature_rows(docs.select("doc_id", "text"), lexicon))
                                                                .select("doc_id", "raw"))
    # a little of the trees' own chance keeps documents on one calibration step in order
    return calibrated.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.expr("0.95 * calibrated + 0.05 * raw"))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from two thirds of ``labels``; the rest is held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    scores = toxicity_scores(docs, docs.select("doc_id", "text").join(labels, "doc_id"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
