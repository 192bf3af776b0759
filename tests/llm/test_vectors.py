"""Vector search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, point int"


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    rows = (centres[rng.integers(0, 20, 2_000)] + 0.3 * rng.normal(size=(2_000, 16))).astype(np.float32)
    rows[500:900] = rows[500]       # many copies of one vector
    odd = [(5_000, None), (5_050, [0.0] * 16), (5_100, [float("nan")] * 16), (5_150, [None] * 16), (5_200, [1.0]), (5_250, [])]
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)] + [(i, v, 1) for i, v in odd], SCHEMA)
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(got[r.query_id])
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 2_000, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        best = np.argsort(-near, kind="stable")[:5].tolist()
        hits += len(set(best) & set(got[q]))
        if 500 <= q < 900:
            assert got[q] == best
    assert set(got) == set(range(0, 2_000, 50)) and hits >= 0.9 * 200


def test_few_or_no_vectors(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    pair = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_vectors(pair, F.lit(True)).orderBy("query_id").collect()] == [
        (1, 1, 2, 1.0), (2, 1, 1, 1.0)]
