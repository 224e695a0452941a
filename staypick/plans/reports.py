"""Reports that data teams read before a delivery: how queries differ from the training bookings, how new
lists differ from the last delivery, and which model inputs repeat each other."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.functions.arrays import first_k_distinct
from staypick.operators.blend import merged_lists
from staypick.operators.features import FEATURES
from staypick.plans.features import training_rows, write_affinity
from staypick.plans.lists import blend_lists, hybrid_lists
from staypick.plans.rules import rule_lists
from staypick.session import new_output_dir, write_table
from staypick.sources.lists import parse_ranked_lists
from staypick.sources.tables import DESTINATIONS, MODEL_PROBS, PRIOR_LISTS, SEARCH_QUERIES, SEARCHES, read_table

SHIFT_COLUMNS = [*S.LOG_FEATURES, S.USER]


def _values(rows: DataFrame, side: str) -> DataFrame:
    """(name, value, training, queries): one row per row and column, counted on ``side``. Values are exact texts."""

    def text(name: str) -> Column:
        # Adding zero turns a negative zero into the usual one.
        value = F.col(name) + F.lit(0.0) if name == S.DIST else F.col(name)
        return F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))

    counts = [F.lit(int(s == side)).cast("long").alias(s) for s in ("training", "queries")]
    return rows.select(F.explode(F.array(*map(text, SHIFT_COLUMNS))).alias("v")).select("v.*", *counts)


def value_shift(training: DataFrame, queries: DataFrame) -> DataFrame:
    """Per column: shares of nulls on both sides, query rows with unseen values, and the total variation distance.

    Differences of shares are summed as whole numbers over a common denominator, so equal shares give exactly 0.
    """
    n, m = training.count(), queries.count()
    counts = _values(training, "training").union(_values(queries, "queries")).groupBy("name", "value").agg(
        F.sum("training").alias("training"), F.sum("queries").alias("queries")
    )
    whole = "decimal(19,0)"
    apart = F.abs(F.col("training").cast(whole) * F.lit(m).cast(whole) - F.col("queries").cast(whole) * F.lit(n).cast(whole))
    per = counts.groupBy("name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("training")).otherwise(0)).alias("training_nulls"),
        F.sum(F.when(F.col("value").isNull(), F.col("queries")).otherwise(0)).alias("query_nulls"),
        F.sum(F.when(F.col("value").isNotNull() & (F.col("training") == 0), F.col("queries")).otherwise(0)).alias("unseen_rows"),
        F.sum(apart).cast("double").alias("apart"),
    )
    names = training.sparkSession.createDataFrame([(name,) for name in SHIFT_COLUMNS], "name string")
    share = lambda count, total: F.try_divide(F.col(count).cast("double"), F.lit(float(total)))
    return names.join(F.broadcast(per), "name", "left").select(
        "name",
        share("training_nulls", n).alias("training_nulls"),
        share("query_nulls", m).alias("query_nulls"),
        F.coalesce("unseen_rows", F.lit(0)).cast("long").alias("unseen_rows"),
        share("apart", 2 * n * m).alias("shift"),
    )


def query_shift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column by column, how the queries differ from the bookings that the models train on."""
    bookings = read_table(spark, base_dir, SEARCHES).where(F.col(S.BOOKING) == 1)
    return value_shift(bookings, read_table(spark, base_dir, SEARCH_QUERIES))


def prior_delivery(prior: DataFrame) -> DataFrame:
    """(id, rules, models, final): the label lists of the stored list files, first occurrences, five at most."""
    labels = parse_ranked_lists(prior)
    by_id = labels.groupBy(S.QUERY_ID).agg(*[F.max(F.when(F.col("source") == s, F.col("labels"))).alias(s) for s in ("rules", "models")])
    return by_id.select(
        S.QUERY_ID, *[first_k_distinct([F.col(s)]).alias(s) for s in ("rules", "models")],
        merged_lists(F.col("rules"), F.col("models")).alias("final"),
    )


def list_changes(ids: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """Per kind of list: answered queries, equal first labels, equal lists and the mean number of common labels.

    Both sides hold (id, rules, models, final); a missing row counts as empty lists.
    """
    kinds = ("rules", "models", "final")
    side = lambda df, name: df.select(S.QUERY_ID, F.struct(*kinds).alias(name))
    rows = ids.join(side(before, "before"), S.QUERY_ID, "left").join(side(now, "now"), S.QUERY_ID, "left")
    empty = F.array().cast("array<int>")
    pair = lambda kind: F.struct(
        F.lit(kind).alias("list"), *[F.coalesce(F.col(f"{s}.{kind}"), empty).alias(s) for s in ("before", "now")]
    )
    pairs = rows.select(F.explode(F.array(*map(pair, kinds))).alias("p")).select("p.*")
    first = lambda labels: F.get(F.col(labels), F.lit(0))
    counted = pairs.groupBy("list").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(F.when(F.size("before") > 0, 1)).alias("answered_before"),
        F.count(F.when(F.size("now") > 0, 1)).alias("answered_now"),
        F.count(F.when(first("before") == first("now"), 1)).alias("same_first"),
        F.count(F.when(F.col("before") == F.col("now"), 1)).alias("same_list"),
        (F.sum(F.size(F.array_intersect("before", "now"))) / F.count(F.lit(1))).alias("common_labels"),
    )
    names = ids.sparkSession.createDataFrame([(kind,) for kind in kinds], "list string")
    return names.join(F.broadcast(counted), "list", "left").fillna(0)


def prediction_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """New rule, model and final lists against the last delivery's files."""
    out = new_output_dir(spark, "prediction_changes")
    queries = read_table(spark, base_dir, SEARCH_QUERIES)
    rules = write_table(rule_lists(read_table(spark, base_dir, SEARCHES), queries).select(S.QUERY_ID, "labels"), f"{out}/rules")
    blended = write_table(blend_lists(read_table(spark, base_dir, MODEL_PROBS)), f"{out}/blend")
    named = [(rules, "rules"), (blended, "models"), (hybrid_lists(rules, queries, blended), "final")]
    now = reduce(lambda a, b: a.join(b, S.QUERY_ID, "full"), [df.withColumnRenamed("labels", name) for df, name in named])
    return list_changes(queries.select(S.QUERY_ID), prior_delivery(read_table(spark, base_dir, PRIOR_LISTS)), now)


def correlations(rows: DataFrame, names: list[str]) -> DataFrame:
    """Pearson's correlation of every pair of features, null where one of them never varies.

    ``rows`` should be a stored table. Features are brought to the range 0 to 1 first, so that rare values
    keep a variance that can be told from zero. What reaches the driver has a row per pair of features.
    """
    vectors = rows.select(array_to_vector(FEATURES).alias("v"))
    matrix, varies = np.full((len(names), len(names)), np.nan), np.zeros(len(names), bool)
    if len(rows.take(2)) == 2:
        scaler = MinMaxScaler(inputCol="v", outputCol="scaled").fit(vectors)
        varies = scaler.originalMax.toArray() > scaler.originalMin.toArray()
        matrix = Correlation.corr(scaler.transform(vectors), "scaled").first()[0].toArray()
    pairs = [
        (a, b, names[a], names[b], round(float(matrix[a, b]), 6) + 0.0 if varies[a] and varies[b] else None)
        for a, b in combinations(range(len(names)), 2)
    ]
    return rows.sparkSession.createDataFrame(pairs, "feature_a int, feature_b int, name_a string, name_b string, correlation double")


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The correlation of every pair of model inputs over the training rows, to find inputs that repeat each other."""
    out = new_output_dir(spark, "feature_correlations")
    history = read_table(spark, base_dir, SEARCHES)
    rows = training_rows(history, read_table(spark, base_dir, DESTINATIONS), write_affinity(history, out))
    return correlations(write_table(rows.select(FEATURES), f"{out}/rows"), [n.removeprefix("share_") for n in S.FEATURE_NAMES])
