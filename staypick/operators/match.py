"""The match cascade: probe each tier's top-k lists by the query's keys, in priority order.

Each tier contributes its labels in rank order; the cascade concatenates tiers A, B and
C, keeps first occurrences and cuts to five. A repeated label is not replaced by that
tier's next best. Tier C is skipped for a query whose exact context (user, city,
destination, country, market) is in the seen-context set.

Every step is a left join on the tier key followed by per-row array expressions, so the
same code runs on a batch of queries and on a stream of them (stream-static joins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.operators.joins import all_absent, all_present, null_safe_join
from staypick.operators.tally import CASCADE, KEY_COLUMNS, Tier, rule_tallies
from staypick.session import broadcast_if_small



def _empty_labels():
    return F.array().cast("array<int>")


def labels_col(tier: Tier) -> str:
    return f"labels_{tier.name}"


def _eligible(tier: Tier) -> Column:
    return all_present(tier.query_present) & all_absent(tier.query_absent)


def tier_labels(
    queries: DataFrame, top: DataFrame, tier: Tier, blocked: DataFrame | None = None, id_col: str = S.QUERY_ID
) -> DataFrame:
    """(id, labels_<tier>) for the queries the tier answers; others are absent.

    ``top`` is the tier's (keys..., top) frame. Only queries the tier probes take part
    (a missing tier-A key or a tier-B query with a distance never reaches the join, so
    null keys cannot pile up on one partition), and a query whose exact context is in
    ``blocked`` is removed first by a null-safe anti join.
    """
    out_col = labels_col(tier)
    right = top.select(*tier.keys, F.transform("top", lambda e: e["label"]).alias(out_col))
    probed = queries.where(_eligible(tier)).select(id_col, *{*tier.keys, *(blocked.columns if blocked is not None else [])})
    if blocked is not None:
        keys = list(blocked.columns)
        renamed = blocked.select(*[F.col(c).alias(f"_b_{c}") for c in keys])
        cond = None
        for c in keys:
            part = probed[c].eqNullSafe(renamed[f"_b_{c}"])
            cond = part if cond is None else cond & part
        probed = probed.join(renamed, cond, "left_anti")
    if tier.null_safe:
        joined = null_safe_join(probed, right, list(tier.keys), "inner")
    else:
        joined = probed.join(right, list(tier.keys), "inner")
    return joined.select(id_col, out_col)


def probe_tier(queries: DataFrame, top: DataFrame, tier: Tier, blocked: DataFrame | None = None) -> DataFrame:
    """Add ``labels_<tier>`` (array<int>, [] when nothing matched) to every query row.

    The tier's answers are joined back on the unique query id, so every query is kept
    and the plan stays linear in the number of tiers.
    """
    out_col = labels_col(tier)
    answers = tier_labels(queries, top, tier, blocked)
    return queries.join(answers, S.QUERY_ID, "left").withColumn(
        out_col, F.coalesce(F.col(out_col), _empty_labels())
    )


def _tagger(name: str):
    def tag(x: Column) -> Column:
        return F.struct(x.alias("label"), F.lit(name).alias("tier"))

    return tag


def cascade_columns(tiers: tuple[Tier, ...] = CASCADE, k: int = S.LIST_LENGTH) -> list[Column]:
    """``labels`` and ``tiers``: first occurrences over the tiers in order, cut to ``k``."""
    tagged = F.concat(*[F.transform(F.col(labels_col(t)), _tagger(t.name)) for t in tiers])
    plain = F.transform(tagged, lambda s: s["label"])
    kept = F.slice(F.filter(tagged, lambda s, i: F.array_position(plain, s["label"]) == i + 1), 1, k)
    return [
        F.transform(kept, lambda s: s["label"]).alias("labels"),
        F.transform(kept, lambda s: s["tier"]).alias("tiers"),
    ]


def relevant_history(history: DataFrame, queries: DataFrame, key_sets: list[tuple[tuple[str, ...], bool]]) -> DataFrame:
    """History rows sharing at least one tier key with some query.

    A query's list depends only on history rows that share one of its tier keys, so
    the rest can be dropped before any shuffle. Each key set of the queries is
    broadcast only after a size check; when any is too large the history is returned
    whole and the aggregates do the work.
    """
    filtered = history
    markers = []
    for i, (keys, null_safe) in enumerate(key_sets):
        ks = queries.select(*keys).distinct()
        if not null_safe:
            ks = ks.where(all_present(keys))
        hinted = broadcast_if_small(ks)
        if hinted is ks:
            return history
        m = f"_q{i}"
        markers.append(m)
        hinted = hinted.withColumn(m, F.lit(True))
        filtered = null_safe_join(filtered, hinted, list(keys), "left") if null_safe else filtered.join(
            hinted, list(keys), "left"
        )
    keep = None
    for m in markers:
        keep = F.col(m).isNotNull() if keep is None else keep | F.col(m).isNotNull()
    return filtered.where(keep).drop(*markers)


def history_of_queries(history: DataFrame, queries: DataFrame, tiers: tuple[Tier, ...] = CASCADE) -> DataFrame:
    """History rows that some query can meet in one of the ``tiers``."""
    key_sets = [(t.keys, t.null_safe) for t in tiers]
    # A coarser key set implies its refinements: keep only the minimal ones.
    minimal = [ks for ks in key_sets if not any(set(o[0]) < set(ks[0]) and o[1] == ks[1] for o in key_sets)]
    return relevant_history(history, queries, minimal)


def match_queries(
    history: DataFrame,
    queries: DataFrame,
    tiers: tuple[Tier, ...] = CASCADE,
    k: int = S.LIST_LENGTH,
    prune_history: bool = True,
) -> DataFrame:
    """Queries with ``labels_<tier>`` for each tier and the cascade's ``labels``/``tiers``."""
    if prune_history:
        history = history_of_queries(history, queries, tiers)
    tallies = rule_tallies(history.select(*KEY_COLUMNS, S.LABEL, S.EVENT_TIME, S.BOOKING), tiers)
    return cascade(queries, tallies, tiers, k)


def cascade(queries: DataFrame, tallies: dict[str, DataFrame], tiers: tuple[Tier, ...] = CASCADE, k: int = S.LIST_LENGTH) -> DataFrame:
    """Queries with each tier's labels and the cascade's ``labels``/``tiers``.

    Every tier answers from the base queries; the answers are joined back by id.
    """
    out = queries
    for t in tiers:
        answers = tier_labels(queries, tallies[t.name], t, tallies.get("block:" + t.name))
        out = out.join(answers, S.QUERY_ID, "left")
    out = out.select(
        *[c for c in out.columns if not c.startswith("labels_")],
        *[F.coalesce(F.col(labels_col(t)), _empty_labels()).alias(labels_col(t)) for t in tiers],
    )
    return out.select("*", *cascade_columns(tiers, k))


def cascade_long(matched: DataFrame, id_col: str = S.QUERY_ID) -> DataFrame:
    """(id, rank, hotel_cluster, tier): one row per kept label; empty lists give no rows."""
    return matched.select(
        id_col, F.posexplode(F.arrays_zip(F.col("labels").alias("l"), F.col("tiers").alias("t"))).alias("_p", "_e")
    ).select(
        id_col,
        (F.col("_p") + 1).cast("int").alias("rank"),
        F.col("_e.l").alias(S.LABEL),
        F.col("_e.t").alias("tier"),
    )


def tier_contribution(long: DataFrame, tiers: tuple[Tier, ...] = CASCADE, id_col: str = S.QUERY_ID) -> DataFrame:
    """(tier, labels, queries) for every tier, zeros included."""
    counts = long.groupBy("tier").agg(
        F.count(F.lit(1)).alias("labels"), F.countDistinct(id_col).alias("queries")
    )
    names = long.sparkSession.createDataFrame([(t.name,) for t in tiers], "tier string")
    return names.join(F.broadcast(counts), "tier", "left").select(
        "tier",
        F.coalesce(F.col("labels"), F.lit(0)).cast("bigint").alias("labels"),
        F.coalesce(F.col("queries"), F.lit(0)).cast("bigint").alias("queries"),
    )
