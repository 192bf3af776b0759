"""Labelled-page features: parsing with quarantine, clamping, category one-hot and scaling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.strings import DECIMAL_NUMBER

N_FIELDS = 22
MISSING = "?"


def _clean(field):
    return F.regexp_replace(field, r'^"|"\z', "")


def is_number_field(field):
    """Whether a raw numeric field is ``?`` or a decimal number; a null field is neither."""
    return F.coalesce((field == MISSING) | field.rlike(DECIMAL_NUMBER), F.lit(False))


def number_value(field):
    """Value of a well-formed numeric field; a missing one counts as 0.0."""
    return F.when(field == MISSING, F.lit(0.0)).otherwise(field.try_cast("double"))


def with_page_problems(pages: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """Add ``problem`` (null for a valid row) and, for valid rows, ``features``.

    A row is valid when its label is 0 or 1 and it has exactly ``n_fields`` fields,
    each ``?`` (read as 0.0) or a decimal number once the quotes around it are removed; a null field is malformed.
    """
    fields = F.transform("fields", _clean)
    well_formed = F.forall(fields, is_number_field)
    problem = (F.when(F.col("label").isNull(), F.lit("missing label"))
                .when(~F.col("label").isin(0, 1), F.lit("label not 0 or 1"))
                .when(F.col("fields").isNull() | (F.size("fields") != n_fields), F.lit("wrong field count"))
                .when(~well_formed, F.lit("malformed number")))
    features = F.transform(fields, number_value)
    return (pages.withColumn("problem", problem)
                 .withColumn("features", F.when(F.col("problem").isNull(), features)))


def numeric_features(pages: DataFrame) -> DataFrame:
    """Valid pages as (url_id, category, label DOUBLE, features ARRAY<DOUBLE>)."""
    checked = with_page_problems(pages)
    return checked.filter(F.col("problem").isNull()).select(
        "url_id", "category", F.col("label").cast("double").alias("label"), "features")


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages set aside, with the reason."""
    return with_page_problems(pages).filter(F.col("problem").isNotNull()).drop("features")


def clamp_negative(df: DataFrame, col: str = "features") -> DataFrame:
    """Negative feature values become 0.0 (multinomial naive Bayes needs counts)."""
    return df.withColumn(col, F.transform(col, lambda x: F.greatest(x, F.lit(0.0))))


def category_index(valid: DataFrame) -> DataFrame:
    """Distinct categories numbered 0.. in byte order, with the category count.

    The window runs over the distinct categories only, a table of a few rows.
    """
    cats = valid.select("category").distinct()
    w = Window.orderBy("category")
    return (cats.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
                .withColumn("n_categories", F.count(F.lit(1)).over(Window.partitionBy())))


def one_hot_features(valid: DataFrame) -> DataFrame:
    """Features = one 1.0/0.0 slot per category (every category has one), then the numbers."""
    index = category_index(valid)
    joined = valid.join(index, "category")
    slots = F.transform(F.sequence(F.lit(0), F.col("n_categories") - 1),
                        lambda j: F.when(j == F.col("idx"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return joined.withColumn("features", F.concat(slots, F.col("features"))).drop("idx", "n_categories")


@dataclass(frozen=True)
class Scaler:
    """Per-slot mean and sample standard deviation (a fitted model; a few doubles)."""

    mean: tuple[float, ...]
    std: tuple[float, ...]

    def transform(self, df: DataFrame, col: str = "features") -> DataFrame:
        means = F.array(*[F.lit(m) for m in self.mean])
        inv = F.array(*[F.lit(0.0 if not s else 1.0 / s) for s in self.std])
        scaled = F.zip_with(F.zip_with(F.col(col), means, lambda x, m: x - m), inv,
                            lambda d, i: F.when(i == 0.0, F.lit(0.0)).otherwise(d * i))
        return df.withColumn(col, scaled)


def fit_scaler(df: DataFrame, col: str = "features") -> Scaler:
    """Mean and sample deviation of each slot, from one distributed aggregate."""
    stats = (df.select(F.posexplode(col).alias("pos", "x"))
               .groupBy("pos").agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s"))
               .orderBy("pos").collect())
    return Scaler(tuple(float(r.m) for r in stats),
                  tuple(float(r.s) if r.s is not None else 0.0 for r in stats))


def standardize(df: DataFrame, col: str = "features") -> DataFrame:
    return fit_scaler(df, col).transform(df, col)
