"""Ratings and catalogue operators: validation, de-duplication, genre decoding, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_RATINGS = (1, 2, 3, 4, 5)
# Stands for a missing time: microseconds long before the first year that a timestamp can hold.
NO_TIME = -(1 << 59)


def is_valid_rating(col: str = "rating"):
    return F.col(col).isNotNull() & F.col(col).isin(*VALID_RATINGS)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is 1..5 (repeats and re-ratings kept)."""
    return ratings.filter(is_valid_rating())


def quarantine_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that fail validation, with the reason."""
    reason = (F.when(F.col("rating").isNull(), F.lit("null rating"))
               .otherwise(F.lit("rating out of range")))
    return ratings.filter(~is_valid_rating() | F.col("rating").isNull()).withColumn("reason", reason)


def latest_ratings(valid: DataFrame) -> DataFrame:
    """One row per (user, film): the latest rating wins, ties to the larger rating.

    Time and rating are packed into one number (the rating in the last three bits, a null
    time before every time), whose maximum Spark keeps in a hash table; a maximum of
    structs would sort all ratings instead.
    """
    micros = F.coalesce(F.unix_micros("rated_at"), F.lit(NO_TIME))
    packed = F.max(F.shiftleft(micros, 3) + F.col("rating").cast("bigint")).alias("_best")
    time = F.shiftright("_best", 3)
    return (valid.groupBy("user_id", "item_id").agg(packed)
                 .select("user_id", "item_id", F.col("_best").bitwiseAND(F.lit(7)).cast("double").alias("rating"),
                         F.when(time != NO_TIME, F.timestamp_micros(time)).alias("rated_at")))


def item_genres(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Each film's genre names in flag order (by name within one position).

    Flags are split on ``|``; a field equal to ``"1"`` at position i names every genre
    with ``genre_idx == i``.  Films without a named genre get ``[]``.  The exploded
    flags are left-joined to the dictionary (small, so adaptive execution broadcasts
    it) and gathered back per film in a single aggregation, so the catalogue is
    shuffled once.
    """
    flags = movies.select("item_id", "title",
                          F.posexplode_outer(F.split(F.col("flags"), r"\|", -1)).alias("pos", "flag"))
    names = genres.filter(F.col("genre_idx").isNotNull()).select(
        F.col("genre_idx").alias("g_pos"), "genre")
    on = flags.join(names, (flags["pos"] == names["g_pos"]) & (flags["flag"] == "1"), "left")
    gathered = on.groupBy("item_id").agg(
        F.first("title").alias("title"),
        F.sort_array(F.collect_list(
            F.when(F.col("genre").isNotNull(), F.struct("pos", "genre")))).alias("_g"))
    return gathered.select("item_id", "title",
                           F.transform("_g", lambda s: s["genre"]).alias("genres"))


def item_genre_rows(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per (film, genre it carries) — the long form of :func:`item_genres`."""
    flags = movies.select("item_id", F.posexplode(F.split(F.col("flags"), r"\|", -1)).alias("pos", "flag"))
    names = genres.filter(F.col("genre_idx").isNotNull()).select(F.col("genre_idx").alias("pos"), "genre")
    return flags.filter(F.col("flag") == "1").join(names, "pos").select("item_id", "genre").distinct()


def per_item_totals(valid: DataFrame) -> DataFrame:
    """Rating count and sum per film; the per-film pre-aggregate that later joins use."""
    return valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum("rating").cast("bigint").alias("total"))


def merge_ratings(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Both tables of (user_id, item_id, rating, rated_at) as one, with what the delivery did to each row.

    Where both hold a pair, the later time wins (null before every time), then the larger rating.
    ``change`` is ``added``, ``changed`` or ``kept``, as seen from ``stored``.  So a delivery may come
    twice, or in parts and in any order.
    """
    version = F.struct("rated_at", "rating")
    both = stored.select("user_id", "item_id", version.alias("_old")).join(
        delivery.select("user_id", "item_id", version.alias("_new")), ["user_id", "item_id"], "full")
    change = (F.when(F.col("_old").isNull(), "added")
               .when(F.col("_old").eqNullSafe(F.col("_best")), "kept").otherwise("changed"))
    return both.withColumn("_best", F.greatest("_old", "_new")).select(
        "user_id", "item_id", "_best.rating", "_best.rated_at", change.alias("change"))
