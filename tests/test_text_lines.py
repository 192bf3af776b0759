from collections import Counter

from tessera.plans import text_lines as P
from tessera.streaming import purchases
from tests.oracle import assert_same_rows


def test_line_ingests_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same_rows(P.rating_lines_ingest(spark, d), d, P.RATING_LINES_INGEST_SQL)
        assert_same_rows(P.page_lines_ingest(spark, d), d, P.PAGE_LINES_INGEST_SQL)
        assert_same_rows(purchases.purchase_lines_report(spark, d), d, purchases.PURCHASE_LINES_REPORT_SQL)


def test_malformed_lines_are_set_aside_with_the_reason(spark, tmp_path):
    # made-up lines, most of them malformed on purpose
    lines = ["1\t2\t4.0\t5\tmore", "1\t2\t3", "x1\t2\t3\t5", "1\t2 \t3\t5", "1\t2\t3.5\t5", "1\t2\t3\tn/a", "1\t2", "", None]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{tmp_path}/rating_lines.parquet")
    out = P.rating_lines_ingest(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [(r.user_id, r.item_id, r.rating, r.rated_at.second) for r in out] == [(1, 2, 4.0, 5)]
    reasons = Counter(r.reason for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect())
    assert reasons == {"malformed user": 3, "malformed item": 1, "rating not 1 to 5": 2, "malformed time": 1}
