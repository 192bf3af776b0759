import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import classify as C
from tessera.operators import linear as L
from tessera.plans import pages as P
from tests.oracle import assert_same_rows

SQL_CASES = [
    (P.page_numeric_features, P.PAGE_NUMERIC_FEATURES_SQL),
    (P.page_clamped_features, P.PAGE_CLAMPED_FEATURES_SQL),
    (P.page_category_index, P.PAGE_CATEGORY_INDEX_SQL),
    (P.page_features_one_hot, P.PAGE_FEATURES_ONE_HOT_SQL),
    (P.page_features_standardized, P.PAGE_FEATURES_STANDARDIZED_SQL),
    (P.page_feature_summary, P.PAGE_FEATURE_SUMMARY_SQL),
    (P.category_label_rates, P.CATEGORY_LABEL_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_features_match_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_same_rows(job(spark, d), d, sql)


def _numpy_gd(X, y, loss, iterations, step, l2, tol=0.001):
    w = np.zeros(X.shape[1])
    t = 0
    for t in range(1, iterations + 1):
        m = X @ w
        if loss == "logistic":
            c = 1 / (1 + np.exp(-m)) - y
        elif loss == "hinge":
            s = 2 * y - 1
            c = np.where(s * m < 1, -s, 0.0)
        else:
            c = m - y
        g = (c[:, None] * X).mean(axis=0)
        eta = step / math.sqrt(t)
        prev = w
        w = prev * (1 - eta * l2) - eta * g
        if t >= 2 and np.linalg.norm(w - prev) < tol * max(np.linalg.norm(w), 1.0):
            break
    return w, t


def test_known_small_cases(spark):
    rows = [(1.0, [1.0, 2.0]), (0.0, [2.0, -1.0]), (0.0, [-1.0, -1.0]), (1.0, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    lr, lr2, svm, ls = L.fit_gradient_descent(df, [
        L.GDSpec("logistic", 10, 1.0, 0.0), L.GDSpec("logistic", 10, 1.0, 0.1),
        L.GDSpec("hinge", 10, 1.0, 0.01), L.GDSpec("least_squares", 1, 0.01, 0.0)], 2)
    assert np.allclose(lr.weights, [-0.0981, 1.5920], atol=1e-4)
    assert np.allclose(lr2.weights, [-0.0830, 1.2926], atol=1e-4)
    assert np.allclose(svm.weights, [0.0, 1.2006], atol=1e-4)
    assert np.allclose(ls.weights, [0.0025, 0.0075], atol=1e-4)


def test_gradient_descent_matches_numpy(spark, sf001):
    df = P._feature_set(spark, sf001, "raw")
    pdf = df.select("label", "features").toPandas()
    X = np.vstack(pdf["features"].to_numpy())
    y = pdf["label"].to_numpy()
    w = P.logistic_gd_weights(spark, sf001).orderBy("pos").collect()
    want, t = _numpy_gd(X, y, "logistic", 10, 1.0, 0.0)
    assert np.allclose([r.weight for r in w], want, rtol=1e-9, atol=1e-12)
    assert w[0].iterations_run == t
    s = P.svm_gd_weights(spark, sf001).orderBy("pos").collect()
    want, _ = _numpy_gd(X, y, "hinge", 10, 1.0, 0.01)
    assert np.allclose([r.weight for r in s], want, rtol=1e-9, atol=1e-12)


def test_hard_metrics_known_answer(spark):
    rows = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4
    m = C.binary_metrics(spark.createDataFrame(rows, "label double, prediction double")).collect()[0]
    assert m.roc_auc == pytest.approx(0.7)
    assert m.pr_auc == pytest.approx(0.775)
    assert m.accuracy == pytest.approx(0.7)
    single = C.binary_metrics(spark.createDataFrame([(1.0, 1.0)], "label double, prediction double")).collect()[0]
    assert single.roc_auc is None


def test_metrics_agree_with_predictions(spark, sf001):
    preds = P.page_predictions(spark, sf001).toPandas()
    acc = P.classifier_accuracy(spark, sf001).collect()[0]
    assert acc.n == len(preds)
    assert acc.n_correct == int((preds.label == preds.prediction).sum())
    roc = P.roc_auc_hard(spark, sf001).collect()[0].roc_auc
    tp = ((preds.label == 1) & (preds.prediction == 1)).sum()
    fn = ((preds.label == 1) & (preds.prediction == 0)).sum()
    fp = ((preds.label == 0) & (preds.prediction == 1)).sum()
    tn = ((preds.label == 0) & (preds.prediction == 0)).sum()
    assert roc == pytest.approx((1 + tp / (tp + fn) - fp / (fp + tn)) / 2)


def test_naive_bayes_formula(spark, sf001):
    out = P.naive_bayes_pages(spark, sf001).toPandas()
    clamped = P.page_clamped_features(spark, sf001).toPandas()
    X = np.vstack(clamped["features"].to_numpy())
    y = clamped["label"].to_numpy()
    n = len(y)
    scores = []
    for c in (0, 1):
        s = X[y == c].sum(axis=0)
        prior = math.log(((y == c).sum() + 1) / (n + 2))
        theta = np.log((s + 1) / (s.sum() + X.shape[1]))
        scores.append(prior + X @ theta)
    merged = clamped[["url_id"]].assign(s0=scores[0], s1=scores[1]).merge(out, on="url_id")
    assert np.allclose(merged.s0, merged.score_0) and np.allclose(merged.s1, merged.score_1)
    assert ((merged.s1 > merged.s0).astype(float) == merged.prediction).all()


def test_tree_and_sweeps(spark, sf001):
    tree = P.decision_tree_pages(spark, sf001).toPandas()
    majority = max(tree.label.mean(), 1 - tree.label.mean())
    assert (tree.label == tree.prediction).mean() >= majority
    comp = {r.model: r for r in P.classifier_comparison(spark, sf001).collect()}
    assert set(comp) == {"logistic", "svm", "naive_bayes", "decision_tree"}
    acc = P.classifier_accuracy(spark, sf001).collect()[0].accuracy
    assert comp["logistic"].accuracy == pytest.approx(acc)
    assert len(P.optimizer_sweep(spark, sf001).collect()) == 9
    assert len(P.l2_sweep(spark, sf001).collect()) == 5
    depth = P.tree_depth_sweep(spark, sf001).collect()
    assert len(depth) == 14 and all(0.5 <= r.roc_auc <= 1 for r in depth)
    fs = P.feature_set_comparison(spark, sf001).collect()
    assert {r.feature_set for r in fs} == {"raw", "scaled", "scaled_category"}
    hold = P.l2_holdout_validation(spark, sf001).collect()
    assert len(hold) == 5 and len({(r.n_train, r.n_test) for r in hold}) == 1


def test_snapshots_equal_separate_runs(spark, sf001):
    df = P._feature_set(spark, sf001, "scaled_category").cache()
    dim = P._dim(df)
    long, *short = L.fit_gradient_descent(df, [L.GDSpec("logistic", 12, 1.0, 0.0, snapshots=(1, 5, 10))] +
                                          [L.GDSpec("logistic", k, 1.0, 0.0) for k in (1, 5, 10)], dim)
    for k, res in zip((1, 5, 10), short):
        assert np.allclose(long.snapshots[k], res.weights, rtol=1e-12, atol=1e-15)


def test_page_quarantine_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same_rows(P.page_quarantine(spark, d), d, P.PAGE_QUARANTINE_SQL)


def _hard_roc(y, p):
    tp = ((y == 1) & (p == 1)).sum()
    fn = ((y == 1) & (p == 0)).sum()
    fp = ((y == 0) & (p == 1)).sum()
    tn = ((y == 0) & (p == 0)).sum()
    return (1 + tp / (tp + fn) - fp / (fp + tn)) / 2


def test_sweeps_brute_force(spark, sf001):
    pdf = P.page_features_standardized(spark, sf001).toPandas()
    X = np.vstack(pdf["features"].to_numpy())
    y = pdf["label"].to_numpy()

    def roc_of(w):
        with np.errstate(over="ignore"):
            p = (1 / (1 + np.exp(-(X @ w))) > 0.5).astype(float)
        return _hard_roc(y, p)

    opt = {(r.param, r.value): r.roc_auc for r in P.optimizer_sweep(spark, sf001).collect()}
    for it in (1, 5, 10, 50):
        assert opt[("iterations", float(it))] == pytest.approx(roc_of(_numpy_gd(X, y, "logistic", it, 1.0, 0.0)[0]))
    for st in (0.001, 0.01, 0.1, 1.0, 10.0):
        assert opt[("step", st)] == pytest.approx(roc_of(_numpy_gd(X, y, "logistic", 10, st, 0.0)[0]))
    l2 = {r.l2: r.roc_auc for r in P.l2_sweep(spark, sf001).collect()}
    for v in (0.001, 0.01, 0.1, 1.0, 10.0):
        assert l2[v] == pytest.approx(roc_of(_numpy_gd(X, y, "logistic", 10, 1.0, v)[0]))


def test_curve_areas_reduce_to_hard_formulas(spark):
    rows = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "label double, score double")
    roc, pr = C.curve_areas(df)
    assert roc == pytest.approx(0.7)
    assert pr == pytest.approx(0.775)
    # real-valued scores: a perfect ranking has both areas 1
    perfect = spark.createDataFrame([(1.0, 0.9), (1.0, 0.8), (0.0, 0.3), (0.0, 0.1)], "label double, score double")
    assert C.curve_areas(perfect) == (pytest.approx(1.0), pytest.approx(1.0))


def test_new_pages_are_scored_as_the_training_pages_would_be(spark, sf001):
    """A labelled page scored as a new one gets the score that the model gives it."""
    got = {r.url_id: r for r in P.label_new_pages(spark, sf001).collect()}
    pages = {r.url_id: r for r in spark.read.parquet(f"{sf001}/site_pages.parquet").collect()}
    training = P.page_features_standardized(spark, sf001).toPandas()
    x, y = np.vstack(training.features), training.label.to_numpy()
    w = np.zeros(x.shape[1])
    for t in range(1, 11):
        before, w = w, w - (1 / (1 + np.exp(-x @ w)) - y) @ x / len(x) / np.sqrt(t)
        if t > 1 and np.linalg.norm(w - before) < 0.001 * max(1, np.linalg.norm(w)):
            break
    labelled = P.page_numeric_features(spark, sf001).toPandas()
    categories = sorted(set(labelled.category), key=str.encode)
    raw = np.array([[*(c == k for k in categories), *f] for c, f in zip(labelled.category, labelled.features)], float)
    mean, std = raw.mean(axis=0), raw.std(axis=0, ddof=1)

    def numbers(fields):
        try:
            return [0.0 if f == "?" else float(f) for f in fields] if len(fields) == 22 else None
        except ValueError:
            return None

    new = {i: numbers(p.fields) for i, p in pages.items() if p.label is None}
    assert set(got) == {i for i, f in new.items() if f is not None} and got
    for i, r in got.items():
        v = np.array([*(pages[i].category == k for k in categories), *new[i]], float)
        v = np.divide(v - mean, std, out=np.zeros_like(v), where=std > 0)
        assert r.score == pytest.approx(1 / (1 + np.exp(-v @ w)), abs=1e-9)
        assert r.prediction == float(r.score > 0.5) and r.category == pages[i].category


def test_thresholds_match_counting(spark):
    from tessera.operators.classify import curve_areas, threshold_curve
    rng = np.random.default_rng(8)      # labels and scores with many ties, made up for the test
    labels, scores = rng.integers(0, 2, 400), rng.integers(0, 60, 400) / 64
    df = spark.createDataFrame(list(zip(labels.tolist(), scores.tolist())), "label int, score double")
    rows = threshold_curve(df).orderBy(F.desc("threshold")).collect()
    assert [r.threshold for r in rows] == sorted(set(scores.tolist()), reverse=True)
    x = y = roc = pr = 0.0
    last = 1.0
    for r in rows:
        found = scores >= r.threshold
        tp, fp = int(labels[found].sum()), int((1 - labels[found]).sum())
        recall, rate, precision = tp / labels.sum(), fp / (1 - labels).sum(), tp / (tp + fp)
        roc, pr = roc + (rate - x) * (recall + y) / 2, pr + (recall - y) * (precision + last) / 2
        x, y, last = rate, recall, precision
        assert (r.true_positives, r.false_positives) == (tp, fp)
        assert np.allclose([r.precision, r.recall, r.roc_area, r.pr_area], [precision, recall, roc, pr])
    ones, zeros = scores[labels == 1][:, None], scores[labels == 0][None]
    assert np.isclose(rows[-1].roc_area, ((ones > zeros) + (ones == zeros) / 2).mean())
    assert np.allclose(curve_areas(df), (rows[-1].roc_area, rows[-1].pr_area))
    one_sided = threshold_curve(df.where("label = 0")).first()
    assert one_sided.recall is None and one_sided.roc_area is None and one_sided.pr_area is None
    assert threshold_curve(df.where("label = 1")).first().roc_area is None
    assert threshold_curve(df.where("false")).count() == 0


def test_page_thresholds_cover_all_training_pages(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = P.score_thresholds(spark, folder).orderBy("threshold").collect()
        n = P.page_predictions(spark, folder).count()
        assert rows[0].true_positives + rows[0].false_positives == n and rows[0].recall == 1
        assert 0.5 < rows[0].roc_area <= 1


def test_cut_trees_equal_shallow_fits(spark, sf001):
    df = P._feature_set(spark, sf001, "raw").cache()
    deep = C.fit_tree(df, "gini", 9, leaf_col="leaf")
    cut = C.cut_tree(deep, F.col("leaf"), (1, 3, 6, 9))
    rows = C.tree_predictions(deep, df).select("url_id", *[p.alias(f"d{d}") for d, p in cut.items()])
    for depth in cut:
        shallow = C.tree_predictions(C.fit_tree(df, "gini", depth), df).select("url_id", "prediction")
        assert rows.join(shallow, "url_id").where(f"d{depth} != prediction").count() == 0
    df.unpersist()


def test_a_tree_is_cut_without_a_call_per_node(spark, monkeypatch):
    df = spark.range(4_000).selectExpr("CAST(xxhash64(id) % 2 = 0 AS DOUBLE) AS label", "array(CAST(id AS DOUBLE), rand(1)) AS features").cache()
    model = C.fit_tree(df, "gini", 12, leaf_col="leaf")
    java = model._java_obj

    class Saved:
        save = staticmethod(model.save)
        _java_obj = None

    cut = C.cut_tree(Saved, F.col("leaf"), (0, 12))
    rows = C.tree_predictions(model, df).select("prediction", cut[0].alias("root"), cut[12].alias("whole"))
    assert rows.where("whole != prediction").count() == 0 and java.numNodes() > 100
    assert rows.select("root").distinct().count() == 1
    df.unpersist()
