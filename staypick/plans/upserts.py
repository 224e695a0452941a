"""Incremental jobs: merge each calendar month of history into stored tallies and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.functions.dates import month_index
from staypick.operators.affinity import affinity_counts, affinity_shares
from staypick.operators.joins import all_present
from staypick.operators.upsert import MONTH, SumTable, stage_by_month, staged_months
from staypick.session import new_output_dir
from staypick.sources.tables import SEARCHES, read_table

TALLY_KEYS = [S.CITY, S.DIST, S.LABEL]


def distance_tally_table(spark: SparkSession, root: str) -> SumTable:
    return SumTable(spark, root, TALLY_KEYS, ["units", "rows"])


def merge_distance_tally_month(table: SumTable, batch: DataFrame, name: str) -> bool:
    """Add one batch of history rows to the stored tier A tally."""
    sums = (
        batch.where(all_present([S.CITY, S.DIST]))
        .groupBy(*TALLY_KEYS)
        .agg(F.sum(month_index(S.EVENT_TIME).cast("bigint")).alias("units"), F.count(F.lit(1)).alias("rows"))
    )
    return table.merge(sums, name)


def distance_tally_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the history month by month into a stored tier A tally; return the final table.

    The history is staged once by month; each month is then merged as one batch.
    """
    root = out_dir or new_output_dir(spark, "distance_tally_upsert")
    staged = stage_by_month(read_table(spark, base_dir, SEARCHES), S.EVENT_TIME, f"{root}/incoming")
    table = distance_tally_table(spark, root)
    for month in staged_months(staged):
        merge_distance_tally_month(table, staged.where(F.col(MONTH) == month), month)
    return table.table().select(
        *TALLY_KEYS, F.col("units").cast("double").alias("score"), F.col("rows").cast("bigint").alias("rows")
    )


def affinity_count_table(spark: SparkSession, root: str) -> SumTable:
    """Counts per context and cluster, with the shares derived from them."""
    return SumTable(spark, root, [*S.CONTEXT, S.LABEL], ["bookings", "events"], derive=affinity_shares)


def affinity_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the history month by month into stored context counts, refreshing shares each time."""
    root = out_dir or new_output_dir(spark, "affinity_upsert")
    staged = stage_by_month(read_table(spark, base_dir, SEARCHES), S.EVENT_TIME, f"{root}/incoming")
    table = affinity_count_table(spark, f"{root}/counts")
    for month in staged_months(staged):
        table.merge(affinity_counts(staged.where(F.col(MONTH) == month)), month)
    return table.derived().select(
        *S.CONTEXT, S.LABEL, F.col("bookings").cast("bigint"), F.col("events").cast("bigint"), "score_share"
    )
