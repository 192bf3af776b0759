"""Classifiers beyond linear models, and metrics of hard 0/1 predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import vectors as V
from tessera.operators.numbering import running_totals
from tessera.session import new_run_dir


def binary_metrics(scored: DataFrame, label_col: str = "label", pred_col: str = "prediction",
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """One row: n, n_correct, accuracy, roc_auc and pr_auc of hard 0/1 predictions.

    With recall r, precision p, false-positive rate f and positive share pi, the
    curves through the single operating point give ``roc = (1 + r - f) / 2`` and
    ``pr = r(1 + p)/2 + (1 - r)(p + pi)/2`` (the PR curve starts at (0, 1)); with no
    positive prediction pr is ``(1 + pi)/2``.  One aggregate computes all counts.
    """
    y = F.col(label_col) == 1.0
    p = F.col(pred_col) == 1.0
    counts = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(y & p, 1)).alias("tp"),
        F.count(F.when(~y & p, 1)).alias("fp"),
        F.count(F.when(y & ~p, 1)).alias("fn"),
        F.count(F.when(~y & ~p, 1)).alias("tn"))
    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn", "n"))
    pos = tp + fn
    neg = fp + tn
    r = F.when(pos > 0, tp / pos)
    f = F.when(neg > 0, fp / neg)
    prec = F.when(tp + fp > 0, tp / (tp + fp))
    pi = F.when(n > 0, pos / n)
    roc = F.when((pos > 0) & (neg > 0), (F.lit(1.0) + r - f) / 2.0)
    pr = (F.when(pos == 0, F.lit(None).cast("double"))
           .when(tp + fp == 0, (F.lit(1.0) + pi) / 2.0)
           .otherwise(r * (F.lit(1.0) + prec) / 2.0 + (F.lit(1.0) - r) * (prec + pi) / 2.0))
    return counts.select(
        *keys, F.col("n"), (F.col("tp") + F.col("tn")).alias("n_correct"),
        F.when(n > 0, (tp + tn) / n).alias("accuracy"),
        roc.alias("roc_auc"), pr.alias("pr_auc"))


@dataclass(frozen=True)
class NaiveBayesModel:
    """Multinomial naive Bayes: log priors and log feature likelihoods per class."""

    log_prior: tuple[float, float]
    log_theta: tuple[tuple[float, ...], tuple[float, ...]]

    def transform(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        s0 = F.lit(self.log_prior[0]) + V.dot(F.array(*[F.lit(x) for x in self.log_theta[0]]), F.col(features_col))
        s1 = F.lit(self.log_prior[1]) + V.dot(F.array(*[F.lit(x) for x in self.log_theta[1]]), F.col(features_col))
        return (df.withColumn("score_0", s0).withColumn("score_1", s1)
                  .withColumn("prediction", F.when(F.col("score_1") > F.col("score_0"), 1.0).otherwise(0.0)))


def metrics_by_model(df: DataFrame, predictions: dict[str, Column], label_col: str = "label",
                     model_col: str = "model") -> DataFrame:
    """Hard-prediction metrics of several models scored on the same rows, in one pass.

    Each row is fanned out to one (model, prediction) pair per model and the
    confusion counts are aggregated per model (map-side combined).
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias(model_col), pred.cast("double").alias("prediction"))
                                 for name, pred in predictions.items()]))
    long = df.select(F.col(label_col).alias("label"), pairs.alias("_p")).select("label", "_p.*")
    return binary_metrics(long, "label", "prediction", keys=(model_col,))


def fit_naive_bayes(df: DataFrame, dim: int, smoothing: float = 1.0,
                    label_col: str = "label", features_col: str = "features") -> NaiveBayesModel:
    """Fit from one aggregate of per-class feature sums (2 x dim numbers reach the driver)."""
    import math

    sums = (df.select(F.col(label_col).cast("int").alias("c"), F.posexplode(features_col).alias("pos", "x"))
              .groupBy("c", "pos").agg(F.sum("x").alias("s")).collect())
    counts = {r.c: r.n for r in df.groupBy(F.col(label_col).cast("int").alias("c"))
                                .agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    classes = (0, 1)
    s = {c: [0.0] * dim for c in classes}
    for r in sums:
        s[r.c][r.pos] = float(r.s)
    prior = tuple(math.log((counts.get(c, 0) + smoothing) / (n + len(classes) * smoothing)) for c in classes)
    theta = tuple(tuple(math.log((s[c][j] + smoothing) / (sum(s[c]) + dim * smoothing)) for j in range(dim))
                  for c in classes)
    return NaiveBayesModel(prior, theta)


def fit_tree(df: DataFrame, impurity: str = "entropy", max_depth: int = 5, max_bins: int = 32,
             label_col: str = "label", features_col: str = "features", seed: int = 42, leaf_col: str = ""):
    """A binary classification tree (Spark ML) on an ``ARRAY<DOUBLE>`` feature column.

    If ``leaf_col`` is named, its predictions also tell the number of the leaf that a row falls into.
    """
    data = df.withColumn("_vec", array_to_vector(F.col(features_col)))
    tree = DecisionTreeClassifier(labelCol=label_col, featuresCol="_vec", impurity=impurity,
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed, leafCol=leaf_col)
    return tree.fit(data)


def cut_tree(model, leaf: Column, depths: Sequence[int]) -> dict[int, Column]:
    """What a tree predicts for the rows of a ``leaf`` when it is cut off at each of ``depths``.

    A tree grows level by level, so the cut one is the tree that a fit of that depth gives.  The nodes are
    read from the saved model, all at once: asking the model for one after the other takes longer than fitting it.
    """
    spark = SparkSession.active()
    path = new_run_dir(spark, "cut_tree")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("id", "prediction", "leftChild", "rightChild").toPandas().sort_values("id")
    prediction, left, right = (nodes[name].to_numpy() for name in ("prediction", "leftChild", "rightChild"))
    cut = {d: prediction.copy() for d in depths}
    level, depth = np.zeros(1, int), 0      # nodes are numbered from the root, each before those below it, left before right
    while len(level := level[left[level] >= 0]):
        depth += 1
        for d in depths:
            if depth > d:
                cut[d][left[level]] = cut[d][right[level]] = cut[d][level]
        level = np.concatenate([left[level], right[level]])
    return {d: _looked_up(values[left < 0], leaf) for d, values in cut.items()}


def _looked_up(values: np.ndarray, place: Column) -> Column:
    @F.pandas_udf("double")
    def look_up(at: pd.Series) -> pd.Series:
        return pd.Series(values[at.to_numpy(int)])

    return look_up(place)


def tree_predictions(model, df: DataFrame, features_col: str = "features") -> DataFrame:
    data = df.withColumn("_vec", array_to_vector(F.col(features_col)))
    out = model.transform(data)
    return out.drop("_vec", "rawPrediction", "probability")


def threshold_curve(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """What a classifier finds at every score it gives: counts, precision, recall and the curve areas so far.

    One row per distinct score, as ``threshold``; rows scoring at least that much are found.  ``roc_area``
    and ``pr_area`` lie under (false-positive rate, recall) from (0, 0) and (recall, precision) from
    (0, 1), neighbouring points joined by straight lines, up to this threshold.  Rows of equal score
    count together, so at the lowest threshold ``roc_area`` is the share of pairs of a positive and a
    negative row that the scores put in the right order, ties counting half.
    """
    y = F.col(label_col).cast("double") == 1.0
    points = scored.groupBy(F.col(score_col).alias("threshold")).agg(F.count(F.when(y, 1)).alias("tp"), F.count(F.when(~y, 1)).alias("fp"))
    found = {"true_positives": F.col("tp"), "false_positives": F.col("fp")}
    points = running_totals(points, [F.desc("threshold")], found)
    hits, misses = F.col("true_positives"), F.col("false_positives")
    before = hits - F.col("tp")
    precision = hits / (hits + misses)
    earlier = F.when(before + misses - F.col("fp") > 0, before / (before + misses - F.col("fp"))).otherwise(1.0)
    areas = {"roc_area": F.col("fp") * (hits + before) / 2.0, "pr_area": F.col("tp") * (precision + earlier) / 2.0}
    points = running_totals(points.withColumn("precision", precision), [F.desc("threshold")], areas)
    size = scored.agg(F.count(F.when(y, 1)).alias("pos"), F.count(F.when(~y, 1)).alias("neg"))
    pos, neg = F.nullif("pos", F.lit(0)), F.nullif("neg", F.lit(0))
    return points.crossJoin(F.broadcast(size)).select(      # one row
        "threshold", "true_positives", "false_positives", "precision", (hits / pos).alias("recall"),
        (F.col("roc_area") / pos / neg).alias("roc_area"), (F.col("pr_area") / pos).alias("pr_area"))


def curve_areas(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> tuple[float, float]:
    """(ROC area, PR area) of real-valued scores, exact (no binning).

    Spark's evaluator starts the PR curve at the precision of the highest-scoring
    group; the curve here starts at (recall 0, precision 1), so the triangle between
    the two starts, ``r1 * (1 - p1) / 2``, is added, where (r1, p1) is the operating
    point of the top-scoring group.  On hard 0/1 scores this equals the formulas of
    :func:`binary_metrics`.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col(score_col).cast("double").alias("s"), F.col(label_col).cast("double").alias("y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", numBins=0)
    roc = ev.setMetricName("areaUnderROC").evaluate(data)
    pr = ev.setMetricName("areaUnderPR").evaluate(data)
    top = (data.agg(F.max("s").alias("m"), F.sum("y").alias("pos")).collect()[0])
    first = data.filter(F.col("s") == F.lit(top.m)).agg(F.sum("y").alias("tp"), F.count(F.lit(1)).alias("k")).collect()[0]
    if top.pos:
        r1 = first.tp / top.pos
        p1 = first.tp / first.k
        pr += r1 * (1.0 - p1) / 2.0
    return roc, pr
