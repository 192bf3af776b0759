import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.streaming import phrases as H
from tessera.streaming import points as Q
from tessera.streaming import purchases as P
from tessera.streaming import runtime
from tests.oracle import assert_same_rows, duck

CASES = [
    (P.dedupe_purchase_stream, P.DEDUPE_PURCHASE_STREAM_SQL),
    (P.purchase_ingest, P.PURCHASE_INGEST_SQL),
    (P.purchase_report, P.PURCHASE_REPORT_SQL),
    (P.product_popularity, P.PRODUCT_POPULARITY_SQL),
    (P.running_user_totals, P.RUNNING_USER_TOTALS_SQL),
    (H.windowed_word_counts, H.WINDOWED_WORD_COUNTS_SQL),
    (Q.points_ingest, Q.POINTS_INGEST_SQL),
    (P.purchase_quarantine, P.PURCHASE_QUARANTINE_SQL),
    (Q.points_quarantine, Q.POINTS_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf0001, odd, job, sql):
    for d in (sf0001, odd):
        assert_same_rows(job(spark, d), d, sql)


def test_approx_buyers_within_bound(spark, sf001):
    got = {r.window_start: r for r in P.approx_hourly_buyers(spark, sf001).collect()}
    exact = duck(sf001).execute("""
        SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS h, count(*), count(DISTINCT "user")
        FROM purchases WHERE "user" IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for h, n, users in exact:
        r = got[h.replace(tzinfo=None) if h.tzinfo else h]
        assert r.purchases == n
        assert abs(r.approx_users - users) <= max(2, 0.05 * users)


PARTS = 3
STREAM_JOBS = [
    P.purchase_ingest, P.purchase_quarantine, P.dedupe_purchase_stream, P.purchase_report, P.product_popularity,
    P.approx_hourly_buyers, P.running_user_totals, H.windowed_word_counts, Q.points_ingest, Q.points_quarantine,
    Q.online_regression_weights, Q.online_predictions, Q.online_error_monitor,
]


@pytest.fixture(scope="module")
def scattered(spark, sf0001):
    """The feeds in parts that each span the whole time and all offsets; replays fall in other parts."""
    folder = tempfile.mkdtemp(prefix="tessera-parts-")
    for table in ("purchases", "points", "phrases"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        rows = rows.unionByName(rows.filter("seq % 10 = 0")).withColumn("part", F.monotonically_increasing_id() % PARTS)
        rows = rows.cache()
        for part in range(PARTS):
            rows.filter(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{folder}/{part}/{table}.parquet")
        rows.drop("part").coalesce(1).write.parquet(f"{folder}/whole/{table}.parquet")
        rows.unpersist()
    return folder


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
def test_late_rows_and_restarts_change_nothing(spark, scattered, job, monkeypatch):
    monkeypatch.setattr(runtime, "MERGE_EVERY", 2)      # so that three micro-batches merge partial tables
    folder = tempfile.mkdtemp(prefix="tessera-resume-")
    for part in range(PARTS):
        for table in ("purchases", "points", "phrases"):
            os.makedirs(f"{folder}/data/{table}.parquet", exist_ok=True)
            for f in os.listdir(f"{scattered}/{part}/{table}.parquet"):
                if f.endswith(".parquet"):
                    os.link(f"{scattered}/{part}/{table}.parquet/{f}", f"{folder}/data/{table}.parquet/{part}-{f}")
        got = job(spark, f"{folder}/data", run_dir=f"{folder}/run")
    got, want = got.toPandas(), job(spark, f"{scattered}/whole").toPandas()
    keys = [c for c in ("batch_start", "window_start", "step", "seq", "user", "product", "word") if c in got.columns]
    got, want = (d.sort_values(keys, ignore_index=True) for d in (got, want))
    assert len(want)
    pd.testing.assert_frame_equal(got, want, rtol=1e-6, atol=1e-9)


def test_single_file_feed_named_by_uri(spark, sf0001):
    assert P.purchase_report(spark, f"file:{sf0001}").count() == P.purchase_report(spark, sf0001).count()


def _numpy_online(spark, d, steps):
    pdf = spark.read.parquet(f"{d}/points.parquet").toPandas()
    ok = pdf.label.notna() & pdf.features.map(lambda f: f is not None and len(f) == 100 and not any(v is None for v in f))
    pdf = pdf[ok].copy()
    pdf["b"] = pdf.ts.map(lambda t: pd.Timestamp(t).floor("10s"))
    out = {}
    for step in steps:
        w = np.zeros(100)
        rows = []
        for b, g in sorted(pdf.groupby("b"), key=lambda kv: kv[0]):
            X = np.vstack(g.features.to_numpy()).astype(float)
            y = g.label.to_numpy(float)
            before = w
            with np.errstate(all="ignore"):
                err = X @ before - y
                w = before - step * (err[:, None] * X).mean(axis=0)
            rows.append((b, len(g), before, w, float(np.mean(err * err))))
        out[step] = rows
    return out


def test_online_models_match_numpy(spark, sf001):
    ref = _numpy_online(spark, sf001, (0.01, 1.0))
    got = {pd.Timestamp(r.batch_start): r for r in Q.online_regression_weights(spark, sf001).collect()}
    assert len(got) == len(ref[0.01])
    for b, n, _, w, _ in ref[0.01]:
        r = got[pd.Timestamp(b).tz_localize(None) if pd.Timestamp(b).tzinfo else pd.Timestamp(b)]
        assert r.n == n
        assert np.allclose(r.weights, w, rtol=1e-9, atol=1e-9)
    mon = {(pd.Timestamp(r.batch_start), r.step): r for r in Q.online_error_monitor(spark, sf001).collect()}
    for step in (0.01, 1.0):
        for b, n, _, _, mse in ref[step]:
            b = pd.Timestamp(b).tz_localize(None) if pd.Timestamp(b).tzinfo else pd.Timestamp(b)
            r = mon[(b, step)]
            assert r.n == n
            if math.isfinite(mse) and mse < 1e100:
                assert r.mse == pytest.approx(mse, rel=1e-6)
            else:
                assert not math.isfinite(r.mse) or r.mse > 1e90


def test_online_predictions_use_trained_weights(spark, sf001):
    preds = Q.online_predictions(spark, sf001).toPandas()
    weights = Q.online_regression_weights(spark, sf001).toPandas().sort_values("batch_start")
    pts = spark.read.parquet(f"{sf001}/points.parquet").toPandas()
    full = pts.features.map(lambda f: f is not None and len(f) == 100 and not any(v is None for v in f))
    assert len(preds) == int(full.sum())
    merged = preds.merge(pts[["seq", "features"]].drop_duplicates("seq"), on="seq")
    wmap = {pd.Timestamp(b): np.asarray(w) for b, w in zip(weights.batch_start, weights.weights)}
    starts = sorted(wmap)
    for _, r in merged.head(200).iterrows():
        prior = [s for s in starts if s <= pd.Timestamp(r.batch_start)]
        w = wmap[prior[-1]] if prior else np.zeros(100)
        assert r.prediction == pytest.approx(float(np.dot(w, r.features)), rel=1e-9, abs=1e-9)


def test_late_audit_matches_sequential_scan(spark, sf001):
    from tessera.operators.relational import running_max_before
    pdf = (spark.read.parquet(f"{sf001}/purchases.parquet").dropDuplicates(["seq"]).toPandas()
           .sort_values("seq").reset_index(drop=True))
    want = pdf.ts.cummax().shift(1)
    got = running_max_before(spark.read.parquet(f"{sf001}/purchases.parquet").dropDuplicates(["seq"]),
                             "seq", "ts", "m", block=37).toPandas().sort_values("seq").reset_index(drop=True)
    assert (got.m.isna() == want.isna()).all()
    assert (pd.to_datetime(got.m[got.m.notna()]).values == pd.to_datetime(want[want.notna()]).values).all()
    audit = P.late_purchase_audit(spark, sf001).toPandas()
    high = want
    late = pdf[(pdf.ts.dt.floor("10s") + pd.Timedelta(seconds=10)) <= high - pd.Timedelta(seconds=1800)]
    assert audit.late_purchases.sum() == len(late)


def test_fold_chunks_do_not_change_weights(spark, sf001, monkeypatch):
    whole = {r.batch_start: r.weights for r in Q.online_regression_weights(spark, sf001).collect()}
    monkeypatch.setattr(Q, "FOLD_CHUNK_ROWS", 7)
    chunked = {r.batch_start: r.weights for r in Q.online_regression_weights(spark, sf001).collect()}
    assert set(whole) == set(chunked)
    assert all(np.allclose(whole[k], chunked[k], rtol=0, atol=0) for k in whole)


def test_empty_feed_gives_no_rows(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tessera-empty-")
    for table in ("purchases", "points"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert P.purchase_report(spark, folder).count() == 0
    assert P.running_user_totals(spark, folder).count() == 0
    assert Q.online_regression_weights(spark, folder).count() == 0


def test_resumed_model_goes_on_as_if_never_stopped(spark, sf0001):
    rows = Q.online_resume_monitor(spark, sf0001).collect()
    resumed = {r.batch_start: r for r in rows if r.model == "resumed"}
    frozen = {r.batch_start: r for r in rows if r.model == "frozen"}
    whole = {r.batch_start: r for r in Q.online_error_monitor(spark, sf0001, steps=(0.01,)).collect()
             if r.batch_start >= min(resumed)}
    assert resumed.keys() == frozen.keys() == whole.keys() and len(resumed) > 10
    assert frozen[min(frozen)].mse == pytest.approx(resumed[min(resumed)].mse, rel=1e-9)
    assert all(r.mse == pytest.approx(whole[b].mse, rel=1e-6) and r.n == whole[b].n for b, r in resumed.items())
    assert sum(r.mse for r in resumed.values()) < sum(r.mse for r in frozen.values())


def test_merged_folders_hold_every_batch_once():
    for batches in (0, 1, 15, 16, 17, 300, 4_095, 4_097):
        held = []
        for folder in runtime.part_folders("t", batches):
            level, part = (int(x.split("=")[1]) for x in folder.split("/")[1:])
            held += range(part * 16**level, (part + 1) * 16**level)
        assert sorted(held) == list(range(batches))
    assert len(runtime.part_folders("t", 10**6)) < 15 * 6


def test_report_table_holds_complete_intervals_only(spark):
    folder = tempfile.mkdtemp(prefix="tessera-open-")

    def deliver(rows):        # purchases made up for the test, at seconds after nine
        df = spark.createDataFrame([(i, s, "ann", "tea", 1.0) for i, s in rows], "seq long, second long, user string, product string, price double")
        df = df.withColumn("ts", F.timestamp_seconds(F.lit(1_777_885_200) + F.col("second"))).select("seq", "ts", "user", "product", "price")
        df.coalesce(1).write.mode("append").parquet(f"{folder}/data/purchases.parquet")
        got = P.purchase_report(spark, f"{folder}/data", run_dir=f"{folder}/run").orderBy("window_start").collect()
        written = runtime.newest(runtime.read_batches(spark, f"{folder}/run/report", P.REPORT_SCHEMA), "window_start").orderBy("window_start").collect()
        return [r.purchases for r in got], [r.purchases for r in written]

    assert deliver([(1, 1), (2, 2), (3, 11)]) == ([2, 1], [2])         # the second interval is still open
    assert deliver([(4, 12)]) == ([2, 2], [2])
    assert deliver([(5, 31), (6, 3)]) == ([3, 2, 1], [3, 2])           # a late row corrects the first one
