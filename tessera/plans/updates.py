"""Jobs that bring stored results up to date when new ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.blocked import top_k_by_score
from tessera.operators.fold_in import fold_in_users
from tessera.operators.ratings import merge_ratings
from tessera.plans.ratings import CLEAN_RATINGS_SQL, clean_ratings
from tessera.plans.recommend import als_factors
from tessera.plans.text_lines import RATING_LINES_INGEST_SQL, rating_lines_ingest
from tessera.session import new_run_dir
from tessera.sources.tables import read_table


def ratings_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the ratings delivered as text lines into the cleaned ratings; writes ``merged/`` under ``out_dir``.

    Each row says whether the delivery ``added`` or ``changed`` it, or whether it was ``kept``.
    """
    merged = merge_ratings(clean_ratings(spark, data_dir), rating_lines_ingest(spark, data_dir))
    out_dir = out_dir or new_run_dir(spark, "ratings_merge")
    merged.write.parquet(f"{out_dir}/merged")
    return spark.read.parquet(f"{out_dir}/merged")


RATINGS_MERGE_SQL = f"""
WITH s AS ({CLEAN_RATINGS_SQL}), d AS ({RATING_LINES_INGEST_SQL}),
m AS (SELECT coalesce(s.user_id, d.user_id) AS user_id, coalesce(s.item_id, d.item_id) AS item_id,
             s.rating AS old_rating, s.rated_at AS old_at, d.rating AS new_rating, d.rated_at AS new_at,
             s.user_id IS NULL AS added,
             d.user_id IS NOT NULL AND (coalesce(d.rated_at > s.rated_at, d.rated_at IS NOT NULL AND s.rated_at IS NULL)
               OR (d.rated_at IS NOT DISTINCT FROM s.rated_at AND d.rating > s.rating)) AS newer
      FROM s FULL JOIN d ON s.user_id = d.user_id AND s.item_id = d.item_id)
SELECT user_id, item_id, CASE WHEN added OR newer THEN new_rating ELSE old_rating END AS rating,
       CASE WHEN added OR newer THEN new_at ELSE old_at END AS rated_at,
       CASE WHEN added THEN 'added' WHEN newer THEN 'changed' ELSE 'kept' END AS change
FROM m
"""


def refresh_recommendations(spark: SparkSession, data_dir: str, k: int = 10, reg: float = 0.01,
                            out_dir: str | None = None) -> DataFrame:
    """The k best films of every user whom new ratings concern, by the film vectors that are already saved.

    The factor model stays as it is: only the vectors of these users are worked out anew, each from the
    user's merged ratings.  Writes ``recommendations/`` under ``out_dir``.
    """
    merged = ratings_merge(spark, data_dir)
    affected = merged.filter(F.col("change") != "kept").select("user_id").distinct()
    films = als_factors(spark, data_dir).filter(F.col("side") == "item").select("id", "features")
    fitted = films.withColumn("features", F.col("features").cast("array<float>"))    # exact: the fit works in single precision
    users = fold_in_users(merged.join(affected, "user_id", "left_semi"), fitted, reg)
    out_dir = out_dir or new_run_dir(spark, "refresh_recommendations")
    users.write.parquet(f"{out_dir}/users")
    users = spark.read.parquet(f"{out_dir}/users")
    top = top_k_by_score(users.withColumnRenamed("user_id", "qid"), films.withColumnRenamed("id", "cid"), k)
    titles = read_table(spark, data_dir, "movies").select(F.col("item_id").alias("cid"), "title")
    top.join(titles, "cid", "left").select(
        F.col("qid").alias("user_id"), "rank", F.col("cid").alias("item_id"), "title", "score").write.parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")
