from datetime import datetime

import numpy as np

from tessera.operators.fold_in import fold_in_users
from tessera.operators.ratings import merge_ratings
from tessera.plans import updates
from tests.oracle import assert_same_rows

RATING = "user_id long, item_id long, rating double, rated_at timestamp"


def test_merge_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same_rows(updates.ratings_merge(spark, d), d, updates.RATINGS_MERGE_SQL)


def test_deliveries_may_come_twice_or_in_parts(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    stored = spark.createDataFrame([(1, 1, 3.0, early), (1, 2, 3.0, None), (2, 1, 4.0, late), (3, 1, 2.0, None)], RATING)
    new = [(1, 1, 5.0, late), (1, 2, 4.0, None), (2, 1, 1.0, early), (3, 1, 1.0, None), (4, 9, 1.0, None)]
    once = merge_ratings(stored, spark.createDataFrame(new, RATING))
    assert {(r.user_id, r.item_id): (r.rating, r.change) for r in once.collect()} == {
        (1, 1): (5.0, "changed"), (1, 2): (4.0, "changed"), (2, 1): (4.0, "kept"), (3, 1): (2.0, "kept"), (4, 9): (1.0, "added")}
    again = merge_ratings(once, spark.createDataFrame(new, RATING))
    assert {r.change for r in again.collect()} == {"kept"}
    parts = merge_ratings(merge_ratings(stored, spark.createDataFrame(new[3:], RATING)), spark.createDataFrame(new[:3], RATING))
    assert sorted(parts.drop("change").collect(), key=str) == sorted(once.drop("change").collect(), key=str)


def test_film_vectors_are_copied_per_block_of_users(spark):
    rng = np.random.default_rng(5)      # ratings and vectors made up for the test
    vectors = rng.normal(size=(30, 4))
    rows = [(u, f, float(rng.integers(1, 6))) for u in range(-20, 20) for f in range(35) if rng.random() < 0.3]
    ratings = spark.createDataFrame([*rows, (99, 34, 5.0)], "user_id long, item_id long, rating double")
    films = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, features array<double>")
    found = fold_in_users(ratings, films, 0.01)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()     # a join would copy a vector for every rating
    want = {}
    for user in {u for u, f, _ in rows if f < 30}:
        x, stars = vectors[[f for u, f, _ in rows if u == user and f < 30]], [s for u, f, s in rows if u == user and f < 30]
        want[user] = np.linalg.solve(x.T @ x + 0.01 * len(x) * np.eye(4), x.T @ stars)
    for result in (found, fold_in_users(ratings, films, 0.01, block_ratings=50)):
        got = {r.user_id: r.features for r in result.collect()}
        assert got.keys() == want.keys() and all(np.allclose(got[u], want[u]) for u in want)
    assert fold_in_users(ratings, films.limit(0), 0.01).count() == 0
