"""Web-page classification jobs: features, linear models by gradient descent, naive
Bayes, trees, hard-prediction metrics and parameter sweeps.

Pages are parsed once per job with :func:`tessera.operators.pages.numeric_features`;
every model reads the same valid rows.  Trainers bring only weights or tree models
to the driver; scoring and metrics are distributed aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import classify as C
from tessera.operators import linear as L
from tessera.operators import pages as PG
from tessera.operators.relational import column_summary, uniform_from_hash
from tessera.session import cut_lineage, held, new_run_dir
from tessera.sources.tables import read_table

DIM = PG.N_FIELDS


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.numeric_features(read_table(spark, data_dir, "site_pages"))


def page_numeric_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid labelled pages as numeric vectors; malformed rows are written to a quarantine."""
    pages = read_table(spark, data_dir, "site_pages")
    out_dir = out_dir or new_run_dir(spark, "page_numeric_features")
    PG.quarantined_pages(pages).write.parquet(f"{out_dir}/quarantine")
    return PG.numeric_features(pages)


_VALID_PAGES_SQL = """
vp AS (SELECT url_id, category, CAST(label AS DOUBLE) AS label,
              list_transform(fields, lambda x: CASE WHEN regexp_replace(x, '^"|"$', '', 'g') = '?' THEN 0.0
                                                    ELSE CAST(regexp_replace(x, '^"|"$', '', 'g') AS DOUBLE) END) AS features
       FROM site_pages
       WHERE label IN (0, 1) AND len(fields) = 22
         AND list_bool_and(list_transform(fields, lambda x: regexp_replace(x, '^"|"$', '', 'g') = '?'
             OR regexp_full_match(regexp_replace(x, '^"|"$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))))
"""

PAGE_NUMERIC_FEATURES_SQL = "WITH " + _VALID_PAGES_SQL + "SELECT url_id, category, label, features FROM vp"


def page_clamped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid page features with negative values set to zero."""
    return PG.clamp_negative(_valid(spark, data_dir)).select("url_id", "label", "features")


PAGE_CLAMPED_FEATURES_SQL = "WITH " + _VALID_PAGES_SQL + """
SELECT url_id, label, list_transform(features, lambda x: greatest(x, 0.0)) AS features FROM vp
"""


def page_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories of valid pages numbered from 0 in byte order."""
    return PG.category_index(_valid(spark, data_dir)).select("category", "idx")


PAGE_CATEGORY_INDEX_SQL = "WITH " + _VALID_PAGES_SQL + """
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT category FROM vp)
"""


def page_features_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category one-hot block followed by the 22 numeric features."""
    return PG.one_hot_features(_valid(spark, data_dir)).select("url_id", "label", "features")


_ONE_HOT_SQL = """,
ci AS (SELECT category, row_number() OVER (ORDER BY category) - 1 AS idx, count(*) OVER () AS nc
       FROM (SELECT DISTINCT category FROM vp)),
oh AS (SELECT vp.url_id, vp.label,
              list_concat(list_transform(range(0, ci.nc), lambda j: CASE WHEN j = ci.idx THEN 1.0 ELSE 0.0 END),
                          vp.features) AS features
       FROM vp JOIN ci USING (category))
"""

PAGE_FEATURES_ONE_HOT_SQL = "WITH " + _VALID_PAGES_SQL + _ONE_HOT_SQL + "SELECT url_id, label, features FROM oh"


def _standardized(spark: SparkSession, data_dir: str, numeric_only: bool = False) -> DataFrame:
    valid = _valid(spark, data_dir)
    base = valid if numeric_only else PG.one_hot_features(valid)
    return PG.standardize(base.select("url_id", "label", "features"))


def page_features_standardized(spark: SparkSession, data_dir: str, numeric_only: bool = False) -> DataFrame:
    """One-hot-plus-numeric (or numeric only) features scaled to zero mean, unit sample deviation."""
    return _standardized(spark, data_dir, numeric_only)


PAGE_FEATURES_STANDARDIZED_SQL = "WITH " + _VALID_PAGES_SQL + _ONE_HOT_SQL + """,
x AS (SELECT url_id, label, i, features[i] AS v FROM oh, range(1, len(features) + 1) t(i)),
st AS (SELECT i, avg(v) AS m, stddev_samp(v) AS s FROM x GROUP BY i)
SELECT url_id, label,
       list(CASE WHEN coalesce(s, 0) = 0 THEN 0.0 ELSE (v - m) * (1.0 / s) END ORDER BY i) AS features
FROM x JOIN st USING (i) GROUP BY url_id, label
"""


def page_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics for each of the 22 numeric features over valid pages."""
    return column_summary(_valid(spark, data_dir), "features").select(
        "pos", "count", "mean", "variance", "min", "max", "nonzeros", "norm_l1", "norm_l2")


PAGE_FEATURE_SUMMARY_SQL = "WITH " + _VALID_PAGES_SQL + """,
x AS (SELECT CAST(i - 1 AS INTEGER) AS pos, features[i] AS x FROM vp, range(1, len(features) + 1) t(i))
SELECT pos, count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN var_samp(x) END AS variance,
       min(x) AS min, max(x) AS max, count(CASE WHEN x <> 0 THEN 1 END) AS nonzeros,
       sum(abs(x)) AS norm_l1, sqrt(sum(x * x)) AS norm_l2
FROM x GROUP BY pos
"""


def category_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of evergreen (label 1) pages per category."""
    valid = _valid(spark, data_dir)
    return valid.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("n_positive"),
    ).withColumn("positive_share", F.col("n_positive") / F.col("n_pages"))


CATEGORY_LABEL_RATES_SQL = "WITH " + _VALID_PAGES_SQL + """
SELECT category, count(*) AS n_pages, count(CASE WHEN label = 1 THEN 1 END) AS n_positive,
       count(CASE WHEN label = 1 THEN 1 END) / count(*) AS positive_share
FROM vp GROUP BY category
"""


# --- linear models -----------------------------------------------------------------

def _feature_set(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    if feature_set == "raw":
        return _valid(spark, data_dir).select("url_id", "label", "features")
    if feature_set == "scaled":
        return _standardized(spark, data_dir, numeric_only=True)
    if feature_set == "scaled_category":
        return _standardized(spark, data_dir, numeric_only=False)
    raise ValueError(f"unknown feature set {feature_set!r}")


def _dim(df: DataFrame) -> int:
    row = df.select(F.max(F.size("features")).alias("d")).collect()[0]
    return int(row.d or 0)


def _weights_frame(spark: SparkSession, weights, extra: dict | None = None) -> DataFrame:
    fields = [T.StructField("pos", T.IntegerType()), T.StructField("weight", T.DoubleType())]
    extra = extra or {}
    for name, (typ, _) in extra.items():
        fields.append(T.StructField(name, typ))
    rows = [(i, float(w), *[v for _, v in extra.values()]) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, T.StructType(fields))


def logistic_gd_weights(spark: SparkSession, data_dir: str, iterations: int = 10, step: float = 1.0,
                        l2: float = 0.0, feature_set: str = "raw") -> DataFrame:
    """Logistic regression weights by full-batch gradient descent, with iterations run."""
    df = _feature_set(spark, data_dir, feature_set)
    res = L.fit_gradient_descent(df, [L.GDSpec("logistic", iterations, step, l2)], _dim(df))[0]
    return _weights_frame(spark, res.weights, {"iterations_run": (T.IntegerType(), res.iterations_run)})


def svm_gd_weights(spark: SparkSession, data_dir: str, iterations: int = 10, step: float = 1.0,
                   l2: float = 0.01) -> DataFrame:
    """Linear SVM weights by full-batch gradient descent on the hinge loss."""
    df = _feature_set(spark, data_dir, "raw")
    res = L.fit_gradient_descent(df, [L.GDSpec("hinge", iterations, step, l2)], DIM)[0]
    return _weights_frame(spark, res.weights)


def _logistic_weights(df: DataFrame, dim: int, iterations=10, step=1.0, l2=0.0):
    return L.fit_gradient_descent(df, [L.GDSpec("logistic", iterations, step, l2)], dim)[0].weights


def page_predictions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every valid page scored by the fitted logistic weights, with 0/1 predictions."""
    df = _feature_set(spark, data_dir, "raw")
    w = _logistic_weights(df, DIM)
    return L.logistic_scores(df, w, threshold).select("url_id", "label", "score", "prediction")


def _page_classifier(training: DataFrame) -> tuple[DataFrame, PG.Scaler, tuple[float, ...]]:
    """Features of the training pages, their scaler and the logistic weights fitted on them."""
    known = PG.one_hot_features(training)
    scaler = PG.fit_scaler(known)
    if not scaler.mean:
        scaler = PG.Scaler((0.0,) * DIM, (0.0,) * DIM)
    return known, scaler, _logistic_weights(scaler.transform(known), len(scaler.mean))


def score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and curve areas of the page classifier at every score that it gives its training pages.

    Scores are rounded to six decimals.  This shows where to set the threshold of ``label_new_pages``.
    """
    known, scaler, weights = _page_classifier(_valid(spark, data_dir))
    scored = L.logistic_scores(scaler.transform(known), weights)
    return C.threshold_curve(scored.withColumn("score", F.round("score", 6)))


def label_new_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the pages without a label by a model that learns from the labelled ones.

    Categories, means and deviations are those of the labelled pages, so a page's score does
    not depend on the other new pages.  A category that no labelled page has fills no slot.
    Without labelled pages every score is 0.5.
    """
    training = _valid(spark, data_dir)
    known, scaler, weights = _page_classifier(training)
    dim = len(scaler.mean)
    unlabelled = read_table(spark, data_dir, "site_pages").filter(F.col("label").isNull())
    new = PG.numeric_features(unlabelled.withColumn("label", F.lit(0)))
    index = PG.category_index(training).select("category", "idx")
    slots = [F.when(F.col("idx") == i, 1.0).otherwise(0.0) for i in range(dim - DIM)]
    vectors = new.join(index, "category", "left").withColumn("features", F.concat(F.array(*slots).cast("array<double>"), "features"))
    return L.logistic_scores(scaler.transform(vectors), weights).select("url_id", "category", "score", "prediction")


def _logistic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.binary_metrics(page_predictions(spark, data_dir))


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy of the logistic model."""
    return _logistic_metrics(spark, data_dir).select("n", "n_correct", "accuracy")


def roc_auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the logistic model's hard predictions."""
    return _logistic_metrics(spark, data_dir).select("roc_auc")


def pr_auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR area of the logistic model's hard predictions (curve from recall 0, precision 1)."""
    return _logistic_metrics(spark, data_dir).select("pr_auc")


def naive_bayes_pages(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on clamped features; class scores and predictions per page."""
    with held(PG.clamp_negative(_feature_set(spark, data_dir, "raw"))) as df:
        model = C.fit_naive_bayes(df, DIM, smoothing)
        return cut_lineage(model.transform(df).select("url_id", "label", "score_0", "score_1", "prediction"))


def decision_tree_pages(spark: SparkSession, data_dir: str, impurity: str = "entropy",
                        max_depth: int = 5) -> DataFrame:
    """A classification tree on unscaled numeric features; prediction for each training page."""
    with held(_feature_set(spark, data_dir, "raw")) as df:
        model = C.fit_tree(df, impurity, max_depth)
        return cut_lineage(C.tree_predictions(model, df).select("url_id", "label", "prediction"))


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic, SVM, naive Bayes and tree models scored on their own training rows."""
    with held(_feature_set(spark, data_dir, "raw")) as df:
        lr, svm = L.fit_gradient_descent(df, [L.GDSpec("logistic", 10, 1.0, 0.0), L.GDSpec("hinge", 10, 1.0, 0.01)], DIM)
        nb = C.fit_naive_bayes(PG.clamp_negative(df), DIM)
        tree = C.fit_tree(df, "entropy", 5)
        sig = F.lit(1.0) / (F.lit(1.0) + F.exp(-L.margin(lr.weights)))
        with_clamped = df.withColumn("_clamped", F.transform("features", lambda x: F.greatest(x, F.lit(0.0))))
        nb_scored = nb.transform(with_clamped, features_col="_clamped")
        scored = C.tree_predictions(tree, nb_scored.withColumnRenamed("prediction", "nb_prediction"))
        preds = {
            "logistic": F.when(sig > 0.5, 1.0).otherwise(0.0),
            "svm": F.when(L.margin(svm.weights) > 0.0, 1.0).otherwise(0.0),
            "naive_bayes": F.col("nb_prediction"),
            "decision_tree": F.col("prediction"),
        }
        return cut_lineage(C.metrics_by_model(scored, preds).select("model", "accuracy", "pr_auc", "roc_auc"))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on raw, scaled and scaled-with-category features."""
    out = []
    for name in ("raw", "scaled", "scaled_category"):
        with held(_feature_set(spark, data_dir, name)) as df:
            w = _logistic_weights(df, _dim(df))
            m = C.binary_metrics(L.logistic_scores(df, w)).select(
                F.lit(name).alias("feature_set"), "accuracy", "pr_auc", "roc_auc")
            out.append(cut_lineage(m))
    result = out[0]
    for m in out[1:]:
        result = result.unionByName(m)
    return result


def _predict_1(weights):
    sig = F.lit(1.0) / (F.lit(1.0) + F.exp(-L.margin(weights)))
    return F.when(sig > 0.5, 1.0).otherwise(0.0)


def _sweep(spark: SparkSession, df: DataFrame, specs: dict, dim: int) -> DataFrame:
    """Train every named spec in one pass per iteration, then score all on the same rows."""
    names = list(specs)
    results = L.fit_gradient_descent(df, [specs[k] for k in names], dim)
    preds = {name: _predict_1(res.weights) for name, res in zip(names, results)}
    return C.metrics_by_model(df, preds)


def optimizer_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ROC area over iteration counts (step 1) and step sizes (10 iterations).

    The iteration-count settings are snapshots of one step-1 trajectory, so five
    trajectories cover the nine settings.
    """
    with held(_feature_set(spark, data_dir, "scaled_category")) as df:
        counts = (1, 5, 10, 50)
        steps = (0.001, 0.01, 0.1, 1.0, 10.0)
        specs = [L.GDSpec("logistic", max(counts) if st == 1.0 else 10, st, 0.0,
                          snapshots=counts if st == 1.0 else ()) for st in steps]
        results = dict(zip(steps, L.fit_gradient_descent(df, specs, _dim(df))))
        preds = {f"iterations|{float(c)}": _predict_1(results[1.0].snapshots[c]) for c in counts}
        for st in steps:
            w = results[st].snapshots[10] if st == 1.0 else results[st].weights
            preds[f"step|{st}"] = _predict_1(w)
        m = C.metrics_by_model(df, preds)
        parts = F.split("model", r"\|")
        return cut_lineage(m.select(parts[0].alias("param"), parts[1].cast("double").alias("value"), "roc_auc"))


def l2_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ROC area over L2 strengths at 10 iterations and step 1."""
    with held(_feature_set(spark, data_dir, "scaled_category")) as df:
        specs = {str(l2): L.GDSpec("logistic", 10, 1.0, l2) for l2 in (0.001, 0.01, 0.1, 1.0, 10.0)}
        m = _sweep(spark, df, specs, _dim(df))
        return cut_lineage(m.select(F.col("model").cast("double").alias("l2"), "roc_auc"))


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ROC area of trees over depths, for entropy and Gini impurity."""
    with held(_feature_set(spark, data_dir, "raw")) as df:
        scored = df
        preds = {}
        depths = (1, 2, 3, 4, 5, 10, 20)
        for impurity in ("entropy", "gini"):
            col = f"leaf_{impurity}"
            model = C.fit_tree(df, impurity, max(depths), leaf_col=col)
            scored = C.tree_predictions(model, scored).drop("prediction")
            preds |= {f"{impurity}|{depth}": p for depth, p in C.cut_tree(model, F.col(col), depths).items()}
        m = C.metrics_by_model(scored, preds)
        parts = F.split("model", r"\|")
        return cut_lineage(m.select(parts[0].alias("impurity"), parts[1].cast("int").alias("depth"), "roc_auc"))


def l2_holdout_validation(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """Test-set ROC area over small L2 strengths on a seeded 60/40 split of scaled pages."""
    df = _feature_set(spark, data_dir, "scaled_category")
    with held(df.withColumn("_train", uniform_from_hash(seed, F.col("url_id")) < 0.6)) as split:
        train = split.filter("_train")
        test = split.filter("not _train")
        dim = _dim(split)
        values = (0.0, 0.001, 0.0025, 0.005, 0.01)
        results = L.fit_gradient_descent(train, [L.GDSpec("logistic", 10, 1.0, v) for v in values], dim)
        preds = {}
        for v, res in zip(values, results):
            sig = F.lit(1.0) / (F.lit(1.0) + F.exp(-L.margin(res.weights)))
            preds[str(v)] = F.when(sig > 0.5, 1.0).otherwise(0.0)
        n_train = train.count()
        m = C.metrics_by_model(test, preds)
        return cut_lineage(m.select(F.col("model").cast("double").alias("l2"), F.lit(n_train).cast("bigint").alias("n_train"),
                        F.col("n").alias("n_test"), "roc_auc"))


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pages set aside by validation, with the first reason that applies."""
    return PG.quarantined_pages(read_table(spark, data_dir, "site_pages")).select(
        "url_id", "category", "label", F.size("fields").alias("n_fields"), F.col("problem").alias("reason"))


PAGE_QUARANTINE_SQL = """
SELECT url_id, category, label, len(fields) AS n_fields,
  CASE WHEN label IS NULL THEN 'missing label'
       WHEN label NOT IN (0, 1) THEN 'label not 0 or 1'
       WHEN fields IS NULL OR len(fields) <> 22 THEN 'wrong field count'
       ELSE 'malformed number' END AS reason
FROM site_pages
WHERE label IS NULL OR label NOT IN (0, 1) OR fields IS NULL OR len(fields) <> 22
   OR NOT list_bool_and(list_transform(fields, lambda x: regexp_replace(x, '^"|"$', '', 'g') = '?'
          OR regexp_full_match(regexp_replace(x, '^"|"$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')))
"""
