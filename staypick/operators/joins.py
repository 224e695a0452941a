"""Join helpers: null-safe key joins and marker joins that work on batch and stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null matches null; the right side's key columns are dropped.

    Spark plans ``<=>`` keys as hash/sort-merge equi-join keys, so this is an ordinary
    shuffle (or broadcast) join, not a nested loop.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def matching(table: DataFrame, asked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``table`` whose ``keys`` some row of ``asked`` has, null like any value."""
    wanted = asked.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & table[k].eqNullSafe(wanted[f"_r_{k}"])
    return table.join(wanted, cond, "left_semi")


def all_present(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def all_absent(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond
