import pytest

from tessera.plans import factors_fixed as P
from tests.oracle import assert_same_rows

CASES = [
    (P.factor_column_summary, P.FACTOR_COLUMN_SUMMARY_SQL),
    (P.predict_ratings_fixed, P.PREDICT_RATINGS_FIXED_SQL),
    (P.recommend_fixed, P.RECOMMEND_FIXED_SQL),
    (P.similar_items_fixed, P.SIMILAR_ITEMS_FIXED_SQL),
    (P.assign_clusters_fixed, P.ASSIGN_CLUSTERS_FIXED_SQL),
    (P.cluster_exemplars_fixed, P.CLUSTER_EXEMPLARS_FIXED_SQL),
    (P.wcss_fixed, P.WCSS_FIXED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf0001, odd, job, sql):
    for d in (sf0001, odd):
        assert_same_rows(job(spark, d), d, sql)
