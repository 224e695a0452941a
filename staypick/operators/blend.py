"""Blending saved model probabilities and merging ranked lists.

A probability row is L1-normalised (an all-zero row, a query a model never scored, stays
zero), the three models are summed with fixed weights, and the five largest positions
form the model list. The final list puts rule labels first, then model labels, keeping
first occurrences, five in all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.functions.arrays import first_k_distinct, l1_normalize, split_tokens, top_k_positions, weighted_sum
from staypick.sources.probs import MODEL, MODELS, PROBS

# Blend weights of the forest, boosted-tree and AdaBoost probabilities.
DEFAULT_WEIGHTS = (0.44, 0.55, 0.01)
# The earlier blend, in which the forest term was lost: kept to compare old lists with new ones.
AS_WRITTEN_WEIGHTS = (0.0, 0.55, 0.01)


def _fail(message: str) -> Column:
    return F.raise_error(F.lit(message))


def models_by_id(store: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """One row per id with one probability column per model, checked as it is computed.

    A single aggregate keyed by id (combined map-side) collapses identical copies by
    taking the least and greatest stored list per model; if they differ the id has
    conflicting rows and the job fails, as it does for an id that lacks a model. The
    checks are expressions in the same pass, not extra jobs.
    """
    aggs = []
    for m in models:
        sel = F.when(F.col(MODEL) == m, F.col(PROBS))
        aggs += [F.min(sel).alias(m), F.max(sel).alias(f"_{m}_hi")]
    grouped = store.groupBy(S.QUERY_ID).agg(*aggs)
    checked = []
    for m in models:
        checked.append(
            F.when(F.col(m).isNull(), _fail(f"a query has no {m} probabilities"))
            .when(F.col(m) != F.col(f"_{m}_hi"), _fail(f"a query has conflicting {m} probabilities"))
            .otherwise(F.col(m))
            .alias(m)
        )
    return grouped.select(S.QUERY_ID, *checked)


def blend(by_id: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, models: tuple[str, ...] = MODELS) -> DataFrame:
    """(id, probs): the weighted sum of the L1-normalised model rows."""
    return by_id.select(S.QUERY_ID, weighted_sum([l1_normalize(m) for m in models], weights).alias(PROBS))


def top5(probs: Column | str, k: int = S.LIST_LENGTH) -> Column:
    """The ``k`` largest positions, largest first, ties to the smaller position."""
    return top_k_positions(probs, k).cast("array<int>")


def normalised_rows(store: DataFrame) -> DataFrame:
    """(id, model, probs): one row per (id, model), copies collapsed, L1-normalised."""
    return (
        store.groupBy(S.QUERY_ID, MODEL)
        .agg(F.min(PROBS).alias(PROBS), F.max(PROBS).alias("_hi"))
        .select(
            S.QUERY_ID,
            MODEL,
            F.when(F.col(PROBS) != F.col("_hi"), _fail("conflicting probability rows"))
            .otherwise(l1_normalize(PROBS))
            .alias(PROBS),
        )
    )


def merged_lists(rule_labels: Column, model_labels: Column, k: int = S.LIST_LENGTH) -> Column:
    """Rule labels, then model labels, first occurrences, cut to ``k``."""
    return first_k_distinct([rule_labels, model_labels], k)


def merge_prior_lists(prior: DataFrame, k: int = S.LIST_LENGTH) -> DataFrame:
    """(id, tokens): merge stored rule and model list texts per id that has a model row.

    Tokens are the pieces between single spaces, compared as text; one aggregate keyed
    by id pairs the two texts.
    """
    paired = prior.groupBy(S.QUERY_ID).agg(
        F.max(F.when(F.col("source") == "rules", F.col(S.LABEL))).alias("_rules"),
        F.max(F.when(F.col("source") == "models", F.col(S.LABEL))).alias("_models"),
        F.max(F.when(F.col("source") == "models", F.lit(1))).alias("_has_models"),
    )
    tokens = F.slice(F.array_distinct(F.concat(split_tokens("_rules"), split_tokens("_models"))), 1, k)
    return paired.where(F.col("_has_models").isNotNull()).select(S.QUERY_ID, tokens.alias("tokens"))
