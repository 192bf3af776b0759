"""Jobs on given factor vectors: profiling, predictions, recommendations, similar films
and nearest-centre clustering.

The factors are derived from the ``embeddings`` table (each element times
1 + vec_id mod 3; even ids are users, odd ids are films), so every operator that
normally follows a trainer can be checked exactly against SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import vectors as V
from tessera.operators import factors as FX
from tessera.operators.blocked import top_k_by_score
from tessera.operators.relational import column_summary, top_n_per_group
from tessera.sources.tables import read_table


def _factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.stand_in_factors(read_table(spark, data_dir, "embeddings"))


# Shared SQL pieces: stand-in factors and the well-formed subset.
_STAND_IN_SQL = """
f AS (SELECT vec_id, label, CASE WHEN vec_id % 2 = 0 THEN 'user' ELSE 'item' END AS side,
             list_transform(embedding, lambda x: CAST(x AS DOUBLE) * (1 + vec_id % 3)) AS features
      FROM embeddings),
mode_len AS (SELECT l FROM (SELECT len(features) AS l, count(*) AS c FROM f WHERE features IS NOT NULL GROUP BY 1)
             ORDER BY c DESC, l DESC LIMIT 1),
v AS (SELECT * FROM f WHERE features IS NOT NULL AND list_count(features) = len(features)
      AND len(features) = (SELECT l FROM mode_len))
"""

_CENTRES_SQL = """
cp AS (SELECT label, i, avg(features[i]) AS m FROM v, range(1, len(features) + 1) t(i)
       WHERE label IS NOT NULL GROUP BY label, i),
c AS (SELECT label, list(m ORDER BY i) AS centre FROM cp GROUP BY label),
d AS (SELECT v.vec_id, v.side, c.label AS cluster,
             list_sum(list_transform(range(1, len(v.features) + 1),
                      lambda i: (v.features[i] - c.centre[i]) * (v.features[i] - c.centre[i]))) AS distance
      FROM v, c),
a AS (SELECT vec_id, side, arg_min(cluster, (distance, cluster)) AS cluster, min(distance) AS distance
      FROM d GROUP BY vec_id, side)
"""


def factor_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side and position: count, mean, sample variance, extremes, non-zeros and norms."""
    f = _factors(spark, data_dir).filter(F.col("features").isNotNull())
    return column_summary(f, "features", keys=["side"]).select(
        "side", "pos", "count", "mean", "variance", "min", "max", "nonzeros", "norm_l1", "norm_l2")


FACTOR_COLUMN_SUMMARY_SQL = """
WITH f AS (SELECT CASE WHEN vec_id % 2 = 0 THEN 'user' ELSE 'item' END AS side,
                  list_transform(embedding, lambda x: CAST(x AS DOUBLE) * (1 + vec_id % 3)) AS features
           FROM embeddings WHERE embedding IS NOT NULL),
x AS (SELECT side, CAST(i - 1 AS INTEGER) AS pos, features[i] AS x FROM f, range(1, len(features) + 1) t(i))
SELECT side, pos, count(x) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN var_samp(x) END AS variance, min(x) AS min, max(x) AS max,
       count(CASE WHEN x <> 0 THEN 1 END) AS nonzeros, sum(abs(x)) AS norm_l1, sqrt(sum(x * x)) AS norm_l2
FROM x GROUP BY side, pos
"""


def predict_ratings_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction for each user u and film u + 1: the dot product of their factors."""
    f = _factors(spark, data_dir)
    users = f.filter(F.col("side") == "user").select(F.col("vec_id").alias("user_id"), F.col("features").alias("u"))
    items = f.filter(F.col("side") == "item").select(F.col("vec_id").alias("item_id"), F.col("features").alias("i"))
    pairs = users.join(items, items["item_id"] == users["user_id"] + 1)
    return pairs.select("user_id", "item_id", V.dot(F.col("u"), F.col("i")).alias("prediction"))


PREDICT_RATINGS_FIXED_SQL = """
WITH f AS (SELECT vec_id, list_transform(embedding, lambda x: CAST(x AS DOUBLE) * (1 + vec_id % 3)) AS features
           FROM embeddings)
SELECT u.vec_id AS user_id, i.vec_id AS item_id,
       CASE WHEN len(u.features) = len(i.features) THEN
         list_sum(list_transform(range(1, len(u.features) + 1), lambda k: u.features[k] * i.features[k])) END AS prediction
FROM f u JOIN f i ON i.vec_id = u.vec_id + 1 WHERE u.vec_id % 2 = 0
"""


def recommend_fixed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user, the k films with the highest dot product (already-rated films included)."""
    v = FX.well_formed(_factors(spark, data_dir))
    users = v.filter(F.col("side") == "user").select(F.col("vec_id").alias("qid"), "features")
    items = v.filter(F.col("side") == "item").select(F.col("vec_id").alias("cid"), "features")
    top = top_k_by_score(users, items, k, metric="dot")
    return top.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("item_id"), "score")


RECOMMEND_FIXED_SQL = "WITH " + _STAND_IN_SQL + """,
s AS (SELECT u.vec_id AS user_id, i.vec_id AS item_id,
             list_sum(list_transform(range(1, len(u.features) + 1), lambda k: u.features[k] * i.features[k])) AS score
      FROM v u, v i WHERE u.side = 'user' AND i.side = 'item'),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM r WHERE rank <= 10
"""


def similar_items_fixed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every film, the k other films with the highest factor cosine."""
    v = FX.well_formed(_factors(spark, data_dir)).filter(F.col("side") == "item")
    films = v.select(F.col("vec_id").alias("qid"), "features")
    top = top_k_by_score(films, films.withColumnRenamed("qid", "cid"), k, metric="cosine", exclude_self=True)
    return top.select(F.col("qid").alias("query_id"), "rank", F.col("cid").alias("item_id"),
                      F.col("score").alias("cosine"))


SIMILAR_ITEMS_FIXED_SQL = "WITH " + _STAND_IN_SQL + """,
n AS (SELECT vec_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm
      FROM v WHERE side = 'item'),
s AS (SELECT a.vec_id AS query_id, b.vec_id AS item_id,
             CASE WHEN a.norm * b.norm <> 0 THEN
               list_sum(list_transform(range(1, len(a.features) + 1), lambda k: a.features[k] * b.features[k]))
               / (a.norm * b.norm) END AS cosine
      FROM n a, n b WHERE a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC NULLS LAST, item_id) AS rank FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, item_id, cosine FROM r WHERE rank <= 10
"""


def _assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest label-mean centre of every well-formed vector."""
    v = FX.well_formed(_factors(spark, data_dir))
    centres = FX.elementwise_mean(v.filter(F.col("label").isNotNull()), "label").withColumnRenamed("label", "cluster")
    return FX.nearest_of_table(v, centres, ["vec_id", "side"])


def assign_clusters_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest label-mean centre of every well-formed vector, with the squared distance."""
    return _assigned(spark, data_dir).select("vec_id", "cluster", "distance")


ASSIGN_CLUSTERS_FIXED_SQL = "WITH " + _STAND_IN_SQL + "," + _CENTRES_SQL + """
SELECT vec_id, CAST(cluster AS INTEGER) AS cluster, distance FROM a
"""


def cluster_exemplars_fixed(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n vectors closest to each centre among those assigned to it."""
    a = _assigned(spark, data_dir)
    top = top_n_per_group(a, ["cluster"], [F.col("distance").asc(), F.col("vec_id").asc()], n)
    return top.select("cluster", "rank", "vec_id", "distance")


CLUSTER_EXEMPLARS_FIXED_SQL = "WITH " + _STAND_IN_SQL + "," + _CENTRES_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY distance, vec_id) AS rank FROM a)
SELECT CAST(cluster AS INTEGER) AS cluster, CAST(rank AS INTEGER) AS rank, vec_id, distance FROM r WHERE rank <= 20
"""


def wcss_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances per side (users even ids, films odd ids)."""
    a = _assigned(spark, data_dir)
    return a.groupBy("side").agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("wcss"))


WCSS_FIXED_SQL = "WITH " + _STAND_IN_SQL + "," + _CENTRES_SQL + """
SELECT side, count(*) AS n, sum(distance) AS wcss FROM a GROUP BY side
"""
