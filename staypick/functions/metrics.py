"""Ranking quality: reciprocal rank at k and its mean (MAP@k with one true label)."""

from __future__ import annotations

from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.functions.arrays import top_k_positions


def reciprocal_rank(labels: Column | str, truth: Column | str, k: int = S.LIST_LENGTH) -> Column:
    """1/position of ``truth`` in the first ``k`` labels, 0 when absent or the list is null."""
    labels = F.col(labels) if isinstance(labels, str) else labels
    truth = F.col(truth) if isinstance(truth, str) else truth
    pos = F.array_position(F.slice(F.coalesce(labels, F.array().cast("array<int>")), 1, k), truth)
    return F.when(pos > 0, F.lit(1.0) / pos).otherwise(F.lit(0.0))


# The least number that every place of a list divides: hits are summed as whole parts of it.
HIT_UNITS = lcm(*range(1, S.LIST_LENGTH + 1))


def mean_reciprocal_rank(labels: Column | str, truth: Column | str = S.LABEL) -> Column:
    """Aggregate: the mean reciprocal rank of ``truth`` in the first LIST_LENGTH labels, 0.0 without rows.

    Ranks are added up as whole numbers, so equal lists give equal scores in any order of addition.
    """
    hits = F.round(reciprocal_rank(labels, truth) * HIT_UNITS).cast("long")
    return F.coalesce(F.sum(hits) / F.lit(HIT_UNITS) / F.nullif(F.count(F.lit(1)), F.lit(0)), F.lit(0.0))


def map5_from_probs(
    scored: DataFrame, probs: str = "probs", truth: str = S.LABEL, legacy: bool = False
) -> DataFrame:
    """One row ``map5`` from probability rows: the mean reciprocal rank of the true class.

    The list is the five most likely classes. With ``legacy`` the earlier, off-by-one
    evaluation metric is computed instead: its list starts with the least likely class, followed
    by the four most likely ones, and the mean is negated.
    """
    top = top_k_positions(probs)
    if legacy:
        worst = F.element_at(top_k_positions(F.transform(F.col(probs), lambda x: -x), 1), 1)
        top = F.concat(F.array(worst), F.slice(top_k_positions(probs), 1, S.LIST_LENGTH - 1))
    mean = mean_reciprocal_rank(top.cast("array<int>"), truth)
    return scored.agg((-mean if legacy else mean).alias("map5"))
