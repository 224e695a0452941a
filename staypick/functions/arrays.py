"""Per-row array expressions over label lists and probability rows.

All of these are built-in higher-order functions, so they stay inside whole-stage code
generation and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staypick import schema as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_labels(labels: Column | str) -> Column:
    """An int label list as text: decimal labels joined by single spaces, '' when empty."""
    return F.array_join(_col(labels).cast("array<string>"), " ")


def split_tokens(text: Column | str) -> Column:
    """Pieces of ``text`` between single spaces, empty pieces dropped; null gives []."""
    return F.filter(F.split(F.coalesce(_col(text), F.lit("")), " "), lambda x: x != "")


def parse_labels(text: Column | str) -> Column:
    """Ranked-list text to an int label list, repeats kept, in order."""
    return split_tokens(text).cast("array<int>")


def ordered_distinct(items: Column | str, key: Callable[[Column], Column] | None = None) -> Column:
    """First occurrences in order. With ``key``, items compare by ``key(item)``."""
    items = _col(items)
    if key is None:
        return F.array_distinct(items)
    keys = F.transform(items, key)
    return F.filter(items, lambda x, i: F.array_position(keys, key(x)) == i + 1)


def first_k_distinct(lists: Sequence[Column], k: int = S.LIST_LENGTH) -> Column:
    """Concatenate lists (null as empty), keep first occurrences, cut to ``k``."""
    parts = [F.coalesce(c, F.array().cast("array<int>")) for c in lists]
    return F.slice(F.array_distinct(F.concat(*parts)), 1, k)


def top_k_positions(values: Column | str, k: int = S.LIST_LENGTH) -> Column:
    """Positions (0-based) of the ``k`` largest values, largest first, ties to the smaller position."""
    ranked = F.array_sort(F.transform(_col(values), lambda v, i: F.struct((-v).alias("v"), i.alias("i"))))
    return F.transform(F.slice(ranked, 1, k), lambda s: s["i"])


def l1_normalize(values: Column | str) -> Column:
    """Each value over the sum of absolute values; an all-zero row stays all zero.

    The sum is taken in ``aggregate``'s finish step, so it is computed once per row and
    not once per element (a scalar captured inside a lambda is re-evaluated per element).
    """
    values = _col(values)
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc + F.abs(x),
        lambda total: F.transform(values, lambda x: F.when(total == 0, F.lit(0.0)).otherwise(x / total)),
    )


def softmax(values: Column | str) -> Column:
    """exp(x - max) over its sum, each row's max and sum computed once."""
    values = _col(values)
    shifted = F.aggregate(
        values,
        F.lit(float("-inf")),
        lambda acc, x: F.greatest(acc, x),
        lambda top: F.transform(values, lambda x: F.exp(x - top)),
    )
    return F.aggregate(
        shifted, F.lit(0.0), lambda acc, x: acc + x, lambda total: F.transform(shifted, lambda x: x / total)
    )


def centred(values: Column | str) -> Column:
    """Each value minus the row mean, the mean computed once per row."""
    values = _col(values)
    n = F.size(values).cast("double")
    return F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + x, lambda total: F.transform(values, lambda x: x - total / n)
    )


def weighted_sum(arrays: Sequence[Column], weights: Sequence[float | Column]) -> Column:
    """Element-wise sum of ``weights[i] * arrays[i]``; a weight is a number or a double column."""
    out = F.transform(arrays[0], lambda x: x * F.lit(weights[0]))
    for arr, w in zip(arrays[1:], weights[1:]):
        out = F.zip_with(out, arr, _add_scaled(w))
    return out


def _add_scaled(w: float | Column):
    def add(a: Column, b: Column) -> Column:
        return a + b * F.lit(w)

    return add


def array_sum(values: Column | str) -> Column:
    return F.aggregate(_col(values), F.lit(0.0), lambda acc, x: acc + x)
