"""Label affinity of destination contexts: how strongly each (destination, country, market)
leans to each hotel cluster, from bookings and clicks.

Per context and cluster: bookings = sum of is_booking, events = rows,
score = 0.85 * bookings + 0.15 * events (a booking is worth 1, a click 0.15), and each
value's share within the context. Rows with a missing context field are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.operators.joins import all_present

# The score in twentieths. Whole units sum to the same total in any row order.
BOOKING_UNITS = 17
EVENT_UNITS = 3
UNITS_PER_POINT = 20


def affinity_counts(log: DataFrame, context: list[str] = S.CONTEXT) -> DataFrame:
    """(context..., cluster, bookings, events); every stored row counts, copies included.

    The aggregate combines map-side first, so a destination holding a large share of the
    log reaches the shuffle as one partial row per task and cluster.
    """
    return (
        log.where(all_present(context))
        .groupBy(*context, S.LABEL)
        .agg(
            F.sum(F.col(S.BOOKING).cast("bigint")).alias("bookings"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def affinity_shares(counts: DataFrame, context: list[str] = S.CONTEXT) -> DataFrame:
    """Add score and the three shares within each context.

    The window runs over the aggregated counts, at most one row per cluster per context.
    booking_share is null for a context without bookings.
    """
    ctx = Window.partitionBy(*context)
    units = F.col("bookings") * BOOKING_UNITS + F.col("events") * EVENT_UNITS
    return (
        counts.withColumn("score", units / UNITS_PER_POINT)
        .withColumn("booking_share", F.try_divide(F.col("bookings").cast("double"), F.sum("bookings").over(ctx).cast("double")))
        .withColumn("event_share", F.col("events") / F.sum("events").over(ctx))
        .withColumn("score_share", units / F.sum(units).over(ctx))
    )


def affinity_long(log: DataFrame, context: list[str] = S.CONTEXT) -> DataFrame:
    """One row per context and cluster that occurs, with counts, score and shares."""
    return affinity_shares(affinity_counts(log, context), context).select(
        *context, S.LABEL, "bookings", "events", "score", "booking_share", "event_share", "score_share"
    )


def affinity_vectors(long: DataFrame, context: list[str] = S.CONTEXT, n_classes: int = S.NUM_CLASSES) -> DataFrame:
    """(context..., affinity array<double>): score shares by cluster position, 0 when absent.

    Carried as one array instead of 100 columns so that rows stay narrow and inside
    whole-stage code generation. A context has at most ``n_classes`` entries.
    """
    grouped = long.groupBy(*context).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(S.LABEL), F.col("score_share")))).alias("_m")
    )
    return grouped.select(
        *context,
        F.transform(
            F.sequence(F.lit(0), F.lit(n_classes - 1)),
            lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0.0)),
        ).alias("affinity"),
    )


def affinity_pivot(long: DataFrame, context: list[str] = S.CONTEXT, n_classes: int = S.NUM_CLASSES) -> DataFrame:
    """The wide affinity table: one row per context, ``share_<c>`` per cluster, null when absent."""
    grouped = long.groupBy(*context).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(S.LABEL), F.col("score_share")))).alias("_m")
    )
    return grouped.select(
        *context, *[F.try_element_at(F.col("_m"), F.lit(c)).alias(f"share_{c}") for c in range(n_classes)]
    )
