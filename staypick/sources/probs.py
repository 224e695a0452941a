"""The probability store: one keyed row ``(id, model, probs)`` per query and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypick import schema as S

MODEL = "model"
PROBS = "probs"
MODELS = ("forest", "boosted", "adaboost")


def collapse_copies(df: DataFrame, keys: tuple[str, ...] = (S.QUERY_ID, MODEL), validate: bool = True) -> DataFrame:
    """One row per key, repeated identical rows collapsed.

    A single aggregate keyed by ``keys`` (partial aggregation first, so repeated keys
    shrink map-side) keeps the least and greatest stored list; they differ only when a
    key has conflicting rows, which fails the job. With ``validate``, lists must hold
    exactly 100 values, none null, NaN or negative.
    """
    bad_value = F.col(PROBS).isNull() | (F.size(PROBS) != S.NUM_CLASSES) | F.exists(
        PROBS, lambda x: x.isNull() | F.isnan(x) | (x < 0)
    )
    grouped = df.groupBy(*keys).agg(
        F.min(PROBS).alias(PROBS),
        F.max(PROBS).alias("_hi"),
        F.max(F.when(bad_value, 1).otherwise(0)).alias("_bad"),
    )
    if validate:
        problems = grouped.agg(
            F.sum(F.when(F.col(PROBS) != F.col("_hi"), 1).otherwise(0)).alias("conflicts"),
            F.sum("_bad").alias("bad"),
        ).collect()[0]
        if problems["conflicts"]:
            raise ValueError(f"{problems['conflicts']} keys have conflicting probability rows")
        if problems["bad"]:
            raise ValueError(f"{problems['bad']} probability rows are not {S.NUM_CLASSES} non-negative numbers")
    return grouped.drop("_hi", "_bad")


def store_probs(df: DataFrame, path: str) -> DataFrame:
    """Write the keyed probability table and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_probs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def models_side_by_side(store: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """One row per id with one probability column per model (null when a model is absent).

    Conditional aggregates under one groupBy on id: a single shuffle, no join.
    """
    return store.groupBy(S.QUERY_ID).agg(
        *[F.max(F.when(F.col(MODEL) == m, F.col(PROBS))).alias(m) for m in models]
    )
