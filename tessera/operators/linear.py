"""Full-batch gradient descent for linear models, as a Spark aggregate per iteration.

Despite the historical name "SGD", every iteration uses all rows.  At iteration t
(from 1) with ``eta = step / sqrt(t)``::

    w <- w * (1 - eta * l2) - eta * mean(c * x)

    logistic       c = sigmoid(w.x) - y
    hinge          c = -s if s * (w.x) < 1 else 0, with s = 2y - 1
    least squares  c = w.x - y

From t = 2 a model stops when ``||w - w_prev|| < tol * max(||w||, 1)``.

Several models (a parameter sweep) train in the same pass: one Spark job per
iteration computes every still-running model's gradient sum over the cached rows
(a matrix product per Arrow batch inside the tasks, partial sums added by Spark),
so the job count follows the longest run.  Only the weights (a few dozen doubles
per model) travel to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import vectors as V

LOSSES = ("logistic", "hinge", "least_squares")


@dataclass(frozen=True)
class GDSpec:
    """One model: loss, iteration budget, step, L2 strength and stop tolerance.

    ``snapshots`` lists iteration counts whose weights are kept as well.  The update
    never looks at the budget, so the model trained for k iterations is exactly the
    snapshot at k of a longer run (or its final weights if it stopped earlier); a
    sweep over iteration counts therefore needs one trajectory, not one per count.
    """

    loss: str = "logistic"
    iterations: int = 10
    step: float = 1.0
    l2: float = 0.0
    tol: float = 0.001
    snapshots: tuple[int, ...] = ()


@dataclass
class GDResult:
    spec: GDSpec
    weights: np.ndarray
    iterations_run: int = 0
    snapshots: dict[int, np.ndarray] = field(default_factory=dict)
    done: bool = field(default=False, repr=False)


_PARTIAL_SCHEMA = T.StructType([
    T.StructField("model", T.IntegerType()),
    T.StructField("g", T.ArrayType(T.DoubleType())),
])


def _multipliers(losses, margins: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per row and model, the factor c with gradient term c * x (IEEE semantics)."""
    out = np.empty_like(margins)
    with np.errstate(over="ignore", invalid="ignore"):
        for j, loss in enumerate(losses):
            m = margins[:, j]
            if loss == "logistic":
                out[:, j] = 1.0 / (1.0 + np.exp(-m)) - y
            elif loss == "hinge":
                s = 2.0 * y - 1.0
                out[:, j] = np.where(s * m < 1.0, -s, 0.0)
            elif loss == "least_squares":
                out[:, j] = m - y
            else:
                raise ValueError(f"unknown loss {loss!r}")
    return out


def _gradient_sums(data: DataFrame, losses, weights: np.ndarray, dim: int) -> np.ndarray:
    """Sum over all rows of c * x for every model, as a (models x dim) array.

    Each task forms its rows' margins for all models with one matrix product per
    Arrow batch and emits one partial sum per model; Spark adds the partials per
    model.  Only models x dim numbers per task leave the executors.
    """
    k = weights.shape[0]

    def partial(batches):
        acc = np.zeros((k, dim))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(np.float64)
            y = pdf["y"].to_numpy(np.float64)
            with np.errstate(over="ignore", invalid="ignore"):
                c = _multipliers(losses, x @ weights.T, y)
                acc += c.T @ x
        yield pd.DataFrame({"model": np.arange(k, dtype=np.int32), "g": list(acc)})

    sums = (data.mapInPandas(partial, _PARTIAL_SCHEMA)
                .groupBy("model").agg(Summarizer.sum(array_to_vector("g")).alias("g"))
                .collect())
    out = np.zeros((k, dim))
    for r in sums:
        out[r.model] = r.g.toArray()
    return out


def weights_literal(w) -> Column:
    return F.array(*[F.lit(float(x)) for x in w])


def fit_gradient_descent(df: DataFrame, specs: list[GDSpec], dim: int,
                         label_col: str = "label", features_col: str = "features") -> list[GDResult]:
    """Train every spec on ``df`` (label 0/1 or real target; features ARRAY<DOUBLE> of ``dim``)."""
    data = df.select(F.col(label_col).cast("double").alias("y"), F.col(features_col).alias("x")).persist()
    n = data.count()
    results = [GDResult(s, np.zeros(dim)) for s in specs]
    try:
        if n == 0:
            return results
        t = 0
        while True:
            t += 1
            active = [r for r in results if not r.done and t <= r.spec.iterations]
            if not active:
                break
            grads = _gradient_sums(data, [r.spec.loss for r in active],
                                   np.vstack([r.weights for r in active]), dim)
            for i, r in enumerate(active):
                g = grads[i] / n
                eta = r.spec.step / math.sqrt(t)
                prev = r.weights
                with np.errstate(over="ignore", invalid="ignore"):
                    r.weights = prev * (1.0 - eta * r.spec.l2) - eta * g
                r.iterations_run = t
                if t in r.spec.snapshots:
                    r.snapshots[t] = r.weights.copy()
                if t >= 2:
                    diff = float(np.linalg.norm(r.weights - prev))
                    if diff < r.spec.tol * max(float(np.linalg.norm(r.weights)), 1.0):
                        r.done = True
                if t >= r.spec.iterations:
                    r.done = True
    finally:
        data.unpersist()
    for r in results:
        for k in r.spec.snapshots:
            r.snapshots.setdefault(k, r.weights.copy())
    return results


def margin(weights, features_col: str = "features") -> Column:
    return V.dot(weights_literal(weights), F.col(features_col))


def logistic_scores(df: DataFrame, weights, threshold: float = 0.5,
                    features_col: str = "features") -> DataFrame:
    """Add ``score = sigmoid(w.x)`` and ``prediction = 1.0 if score > threshold``."""
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin(weights, features_col)))
    return (df.withColumn("score", score)
              .withColumn("prediction", F.when(F.col("score") > threshold, 1.0).otherwise(0.0)))
