"""Feature jobs: cluster affinity, the model feature matrix, training rows and date features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.operators.affinity import affinity_long as affinity_long_rows
from staypick.operators.affinity import affinity_pivot, affinity_vectors
from staypick.operators.features import FEATURES, date_features as date_feature_rows, with_features
from staypick.session import new_output_dir, write_table
from staypick.sources.logs import apply_schema, load_search_log
from staypick.sources.tables import DESTINATIONS, SEARCH_QUERIES, SEARCHES, read_table


def affinity_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per destination context and cluster: bookings, events, score and shares."""
    return affinity_long_rows(read_table(spark, base_dir, SEARCHES))


def write_affinity(history: DataFrame, out_dir: str) -> DataFrame:
    """Compute the affinity once, write the wide table, return the array form read back."""
    long = write_table(affinity_long_rows(history), f"{out_dir}/affinity_long")
    affinity_pivot(long).write.mode("errorifexists").parquet(f"{out_dir}/affinity_pivot")
    return write_table(affinity_vectors(long), f"{out_dir}/affinity_vectors")


def write_feature_names(spark: SparkSession, out_dir: str) -> None:
    names = spark.createDataFrame(list(enumerate(S.FEATURE_NAMES)), "position int, name string")
    names.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/feature_names")


def typed_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_schema(read_table(spark, base_dir, SEARCH_QUERIES), S.QUERY_COLUMNS)


def query_features(queries: DataFrame, destinations: DataFrame, affinity: DataFrame) -> DataFrame:
    """(id, features) for typed queries."""
    return with_features(queries, destinations, affinity).select(S.QUERY_ID, FEATURES)


def training_rows(history: DataFrame, destinations: DataFrame, affinity: DataFrame) -> DataFrame:
    """(features, label) for the history's bookings, copies kept."""
    bookings = load_search_log(history).where(F.col(S.BOOKING) == 1)
    return with_features(bookings, destinations, affinity).select(FEATURES, F.col(S.LABEL).alias("label"))


def feature_matrix(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 273 model inputs for every query; also writes the affinity table and feature names."""
    out_dir = out_dir or new_output_dir(spark, "feature_matrix")
    affinity = write_affinity(read_table(spark, base_dir, SEARCHES), out_dir)
    write_feature_names(spark, out_dir)
    return query_features(typed_queries(spark, base_dir), read_table(spark, base_dir, DESTINATIONS), affinity)


def training_feature_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled training rows from the history's bookings, same layout as the queries."""
    out_dir = out_dir or new_output_dir(spark, "training_rows")
    history = read_table(spark, base_dir, SEARCHES)
    affinity = write_affinity(history, out_dir)
    return training_rows(history, read_table(spark, base_dir, DESTINATIONS), affinity)


def date_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stay length, lead time and calendar parts of every query."""
    return date_feature_rows(typed_queries(spark, base_dir))


def missing_destination_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destinations used in the logs without a feature row, with the rows they affect."""
    searches = read_table(spark, base_dir, SEARCHES)
    queries = read_table(spark, base_dir, SEARCH_QUERIES)
    dest = read_table(spark, base_dir, DESTINATIONS).select(S.DEST)
    s = searches.where(F.col(S.DEST).isNotNull()).groupBy(S.DEST).agg(F.count(F.lit(1)).alias("search_rows"))
    q = queries.where(F.col(S.DEST).isNotNull()).groupBy(S.DEST).agg(F.count(F.lit(1)).alias("query_rows"))
    used = s.join(q, S.DEST, "full")
    return used.join(dest, S.DEST, "left_anti").select(
        S.DEST,
        F.coalesce(F.col("search_rows"), F.lit(0)).cast("bigint").alias("search_rows"),
        F.coalesce(F.col("query_rows"), F.lit(0)).cast("bigint").alias("query_rows"),
    )
