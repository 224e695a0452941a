"""Data-quality counts over the search history before it feeds rules and models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.functions.dates import parse_date, trimmed
from staypick.sources.tables import POSITION, with_stored_position


def quality_counts(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(check, n) rows: rows, repeated rows, nulls per column, bad and late dates.

    Three independent aggregates, unioned: one pass for all null and date counts, one
    grouping on all columns for repeated rows (rows minus distinct rows, null equal to
    null), and one self-join on stored position for rows older than their predecessor.
    """
    columns = columns or S.SEARCH_NAMES
    ci_text = trimmed(S.CHECK_IN)
    ci = parse_date(S.CHECK_IN)
    co = parse_date(S.CHECK_OUT)
    counted = [("rows", F.count(F.lit(1)))]
    counted += [(f"null_{c}", F.sum(F.when(F.col(c).isNull(), 1).otherwise(0))) for c in columns]
    counted += [
        ("checkin_day_00", F.sum(F.when(F.col(S.CHECK_IN).isNotNull() & ci_text.endswith("00"), 1).otherwise(0))),
        ("checkin_invalid", F.sum(F.when(F.col(S.CHECK_IN).isNotNull() & ci.isNull(), 1).otherwise(0))),
        ("checkout_invalid", F.sum(F.when(F.col(S.CHECK_OUT).isNotNull() & co.isNull(), 1).otherwise(0))),
        ("checkout_before_checkin", F.sum(F.when(ci.isNotNull() & co.isNotNull() & (co < ci), 1).otherwise(0))),
    ]
    one = log.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in counted])
    stacked = one.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("n")) for n, _ in counted])
        ).alias("_c")
    ).select("_c.check", "_c.n")

    repeated = (
        log.select(*columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg((F.sum("_n") - F.count(F.lit(1))).alias("n"))
        .select(F.lit("repeated_rows").alias("check"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )

    pos = with_stored_position(log).select(POSITION, S.EVENT_TIME)
    prev = pos.select((F.col(POSITION) + 1).alias(POSITION), F.col(S.EVENT_TIME).alias("_prev"))
    late = (
        pos.join(prev, POSITION)
        .agg(F.sum(F.when(F.col(S.EVENT_TIME) < F.col("_prev"), 1).otherwise(0)).alias("n"))
        .select(F.lit("late_rows").alias("check"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )
    return reduce(lambda a, b: a.unionByName(b), [stacked, repeated, late])
