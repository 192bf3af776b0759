from datetime import datetime, timedelta

from tessera.operators.text import group_of_unseen
from tessera.plans import text, text_lines
from tessera.streaming import purchases
from tests.oracle import assert_same_rows


def test_sessions_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same_rows(purchases.buyer_sessions(spark, d), d, purchases.BUYER_SESSIONS_SQL)


def test_a_late_purchase_joins_two_visits(spark):
    noon = datetime(2024, 1, 1, 12)
    minutes = [0, 25, 54, 90, 120, 149]     # 36 and 30 minutes part two of them
    rows = [(noon + timedelta(minutes=m), "ann", "tea", 0.125) for m in minutes]
    schema = "ts timestamp, user string, product string, price double"
    assert sorted(r.purchases for r in purchases.buyer_visits(spark.createDataFrame(rows, schema)).collect()) == [1, 2, 3]
    rows += [(noon + timedelta(minutes=m), "ann", "cup", 1.0) for m in (70, 105)]
    visit, = purchases.buyer_visits(spark.createDataFrame(rows, schema)).collect()
    assert (visit.purchases, visit.products, str(visit.revenue)) == (8, 2, "2.78")


def test_groups_of_unseen_posts_match_sql(spark, sf0001, odd):
    for d in (sf0001, odd):
        assert_same_rows(text.post_group_check(spark, d), d, text.POST_GROUP_CHECK_SQL)


def test_entries_are_joined_with_their_own_group_only(spark):
    weights = spark.createDataFrame([(f"g{i % 5}/{i}", b, 1.0 + i % 3) for i in range(50) for b in range(4)], "path string, bucket int, weight double")
    groups = weights.selectExpr("path", "split(path, '/')[0] AS group_name").distinct()
    found = group_of_unseen(weights, groups)
    assert found.count() == 50
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "bucket" in line]
    assert joins and all("group_name" in line for line in joins)


def test_catalogue_lines(spark, tmp_path):
    (tmp_path / "films").write_text("1| A \"b\" |||x|0|1|1\n2||||u|1\n3|a|b|c\nx|a|b|c|d|1\n4|odd|one|||x|1\n")
    (tmp_path / "genres").write_text("drama|1\nart|1\ncrime|2\nnone|\n\nold|01\nwar|0\n")
    films = text_lines.catalogue_files_ingest(spark, str(tmp_path / "films"), str(tmp_path / "genres")).collect()
    assert {r.item_id: (r.title, r.genres) for r in films} == {
        1: (' A "b" ', ["art", "drama", "crime"]), 2: ("", ["war"]), 4: ("odd", ["art", "drama"])}
