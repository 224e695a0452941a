"""Recency-weighted label tallies under exact keys, and their top-k lists.

A tally sums a weight per (key, label) over the history rows that pass a presence
filter. Three tallies and one seen-key set feed the match cascade:

* tier A, the distance tally: key (city, distance), weight = month index m, top 5;
* tier B, the missing-distance tally: key (user, city, destination, country, market)
  over rows without a distance, weight w = m^2 (3 + 17.6 b), top 4;
* tier C, the user-destination tally: key (user, destination, country, market) over
  rows with a distance, weight w, top 4;
* the seen-context set: keys (user, city, destination, country, market) seen with a
  distance; it blocks tier C.

Missing key fields form their own group and match only missing (null-safe), except in
tier A whose keys are always present. Ties in score go to the label compared as text, so
10 precedes 2. Weights are summed as exact integers (w in tenths) so ties are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.functions.dates import month_index, recency_weight_tenths
from staypick.operators.joins import all_absent, all_present, null_safe_join
from staypick.session import in_parts, new_output_dir, write_table

MONTH = "month"
RECENCY = "recency"

# Scale of each weight's integer units: m is exact, w is carried in tenths.
UNIT_SCALE = {MONTH: 1, RECENCY: 10}

UNITS = "_units"
M_COL = "_m"
W_COL = "_w10"


@dataclass(frozen=True)
class KeySet:
    """Distinct keys of the history rows that have every ``present`` field."""

    keys: tuple[str, ...]
    present: tuple[str, ...]


@dataclass(frozen=True)
class Tier:
    """One match tier: which history rows it tallies, under which key, and how it is probed."""

    name: str
    keys: tuple[str, ...]
    present: tuple[str, ...]
    absent: tuple[str, ...] = ()
    weight: str = RECENCY
    k: int = 4
    null_safe: bool = True
    query_present: tuple[str, ...] = ()
    query_absent: tuple[str, ...] = ()
    blocked_by: KeySet | None = field(default=None)

    @property
    def scale(self) -> int:
        return UNIT_SCALE[self.weight]

    def history_filter(self) -> Column:
        return all_present(self.present) & all_absent(self.absent)


SEEN_CONTEXT = KeySet(
    keys=(S.USER, S.CITY, S.DEST, S.COUNTRY, S.MARKET),
    present=(S.CITY, S.DIST, S.USER, S.DEST, S.COUNTRY),
)

TIER_A = Tier(
    name="A",
    keys=(S.CITY, S.DIST),
    present=(S.CITY, S.DIST),
    weight=MONTH,
    k=5,
    null_safe=False,
    query_present=(S.CITY, S.DIST),
)

TIER_B = Tier(
    name="B",
    keys=(S.USER, S.CITY, S.DEST, S.COUNTRY, S.MARKET),
    present=(S.CITY, S.USER, S.DEST, S.COUNTRY),
    absent=(S.DIST,),
    weight=RECENCY,
    k=4,
    query_absent=(S.DIST,),
)

TIER_C = Tier(
    name="C",
    keys=(S.USER, S.DEST, S.COUNTRY, S.MARKET),
    present=(S.CITY, S.DIST, S.USER, S.DEST),
    weight=RECENCY,
    k=4,
    blocked_by=SEEN_CONTEXT,
)

CASCADE = (TIER_A, TIER_B, TIER_C)

KEY_COLUMNS = (S.USER, S.CITY, S.DIST, S.DEST, S.COUNTRY, S.MARKET)


def weigh(history: DataFrame) -> DataFrame:
    """The pruned history the tallies read: key fields, label, m and w in tenths."""
    m = month_index(S.EVENT_TIME)
    return history.select(
        *KEY_COLUMNS,
        F.col(S.LABEL),
        m.alias(M_COL),
        recency_weight_tenths(m, F.col(S.BOOKING)).alias(W_COL),
    )


def _units(weight: str) -> Column:
    return F.col(M_COL).cast("bigint") if weight == MONTH else F.col(W_COL)


def tally(history: DataFrame, tier: Tier) -> DataFrame:
    """(keys..., label, units): the tier's weight summed per key and label."""
    w = weigh(history).where(tier.history_filter())
    return w.groupBy(*tier.keys, S.LABEL).agg(F.sum(_units(tier.weight)).alias(UNITS))


def seen_keys(history: DataFrame, key_set: KeySet = SEEN_CONTEXT) -> DataFrame:
    """Distinct keys of the history rows with every ``present`` field."""
    return history.where(all_present(key_set.present)).select(*key_set.keys).distinct()


def _ranked_struct(units: Column, scale: int) -> Column:
    return F.struct(
        (-units).alias("neg"),
        F.col(S.LABEL).cast("string").alias("txt"),
        F.col(S.LABEL).alias("label"),
        (units / F.lit(float(scale))).alias("score"),
    )


def top_k(tallied: DataFrame, keys: tuple[str, ...], k: Column | int, scale: int | Column = 1) -> DataFrame:
    """One row per key: ``top``, the k best (label, score) structs in rank order.

    A key has at most one row per label, so each group holds at most 100 entries; the
    sorted collect is bounded whatever the skew of the raw history.
    """
    k = F.lit(k) if isinstance(k, int) else k
    if isinstance(scale, int):
        entry = _ranked_struct(F.col(UNITS), scale)
    else:
        entry = F.struct(
            (-F.col(UNITS)).alias("neg"),
            F.col(S.LABEL).cast("string").alias("txt"),
            F.col(S.LABEL).alias("label"),
            (F.col(UNITS) / scale).alias("score"),
        )
    return tallied.groupBy(*keys).agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("top"))


def labels_only(top: DataFrame) -> DataFrame:
    """Top-k arrays without the scores, for lookups that only need the labels; a block set stays as it is."""
    return top.withColumn("top", F.transform("top", lambda e: F.struct(e["label"].alias("label")))) if "top" in top.columns else top


def top_k_long(top: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Explode top-k arrays to (keys..., rank, hotel_cluster, score)."""
    return top.select(*keys, F.posexplode("top").alias("_p", "_e")).select(
        *keys,
        (F.col("_p") + 1).cast("int").alias("rank"),
        F.col("_e.label").alias(S.LABEL),
        F.col("_e.score").alias("score"),
    )


def tier_top_long(history: DataFrame, tier: Tier) -> DataFrame:
    """The tier's tally as ranked rows (keys..., rank, hotel_cluster, score)."""
    return top_k_long(top_k(tally(history, tier), tier.keys, tier.k, tier.scale), tier.keys)


def _grouping_id(cols: tuple[str, ...], grouped: tuple[str, ...]) -> int:
    n = len(cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in grouped)


def rule_tallies(history: DataFrame, tiers: tuple[Tier, ...] = CASCADE, weighted: bool = False) -> dict[str, DataFrame]:
    """All tiers' top-k arrays and the block sets, from one pass over the history.

    One GROUPING SETS aggregate (one scan, one shuffle) computes every tier's sums, each
    under its own filter as a conditional sum, and every block set as a conditional
    flag. Its result is written to the shared folder, and the per-tier frames returned read
    and rank their own part of it.

    With ``weighted`` the input already holds the key columns, the label and summable
    ``_m`` and ``_w10`` columns (for example running sums kept by a stream).

    Returns ``{tier name: (keys..., top)}`` and ``{"block:" + tier name: keys}``.
    """
    cols = tuple(list(KEY_COLUMNS) + [S.LABEL])
    w = history if weighted else weigh(history)
    sets: list[tuple[str, ...]] = []
    aggs: list[Column] = []
    gids: dict[str, int] = {}
    for t in tiers:
        grouped = tuple(t.keys) + (S.LABEL,)
        sets.append(grouped)
        gids[t.name] = _grouping_id(cols, grouped)
        aggs.append(F.sum(F.when(t.history_filter(), _units(t.weight))).alias(f"_u_{t.name}"))
    blocks = {t.name: t.blocked_by for t in tiers if t.blocked_by is not None}
    for name, ks in blocks.items():
        sets.append(tuple(ks.keys))
        gids["block:" + name] = _grouping_id(cols, tuple(ks.keys))
        aggs.append(F.max(F.when(all_present(ks.present), F.lit(1))).alias(f"_seen_{name}"))
    if len(set(gids.values())) != len(gids):
        raise ValueError("two tallies share a grouping set; give them distinct keys")
    w = in_parts(w, [*cols])
    # Written once: filters on the set would otherwise move below the aggregate, and every tier scan the history anew.
    sums = w.groupingSets([list(s) for s in sets], *cols).agg(*aggs, F.grouping_id().alias("_gid"))
    g = write_table(sums, new_output_dir(history.sparkSession, "rule-tallies"))

    units = None
    k_expr = None
    scale_expr = None
    for t in tiers:
        cond = F.col("_gid") == gids[t.name]
        units = F.when(cond, F.col(f"_u_{t.name}")) if units is None else units.when(cond, F.col(f"_u_{t.name}"))
        k_expr = F.when(cond, F.lit(t.k)) if k_expr is None else k_expr.when(cond, F.lit(t.k))
        scale_expr = (
            F.when(cond, F.lit(float(t.scale)))
            if scale_expr is None
            else scale_expr.when(cond, F.lit(float(t.scale)))
        )
    tier_gids = [gids[t.name] for t in tiers]
    tallied = g.where(F.col("_gid").isin(tier_gids)).select(
        "_gid", *KEY_COLUMNS, S.LABEL, units.alias(UNITS)
    ).where(F.col(UNITS).isNotNull())
    ranked = top_k(
        tallied.withColumn("_k", k_expr).withColumn("_scale", scale_expr),
        ("_gid", "_k", "_scale") + KEY_COLUMNS,
        F.col("_k"),
        F.col("_scale"),
    )
    out: dict[str, DataFrame] = {}
    for t in tiers:
        out[t.name] = ranked.where(F.col("_gid") == gids[t.name]).select(*t.keys, "top")
    for name, ks in blocks.items():
        out["block:" + name] = g.where(
            (F.col("_gid") == gids["block:" + name]) & F.col(f"_seen_{name}").isNotNull()
        ).select(*ks.keys)
    return out


def single_tier_tallies(history: DataFrame, tiers: tuple[Tier, ...] = CASCADE) -> dict[str, DataFrame]:
    """The same frames as :func:`rule_tallies`, one aggregate per tally (for comparison)."""
    out: dict[str, DataFrame] = {}
    for t in tiers:
        out[t.name] = top_k(tally(history, t), t.keys, t.k, t.scale)
        if t.blocked_by is not None:
            out["block:" + t.name] = seen_keys(history, t.blocked_by)
    return out


def tallies_as_of(history: DataFrame, queries: DataFrame, tiers: tuple[Tier, ...] = CASCADE) -> dict[str, DataFrame]:
    """The frames of :func:`rule_tallies` as they stood at the start of each query's month.

    ``queries`` holds its month index in ``_m``, and so do the returned frames, as one more key column.
    The history is read once, for its sums per month. Running sums over a key's months then hold from one
    change to the next, and a query's month meets exactly one of them per label.
    """
    units = {weight: f"_u_{weight}" for weight in UNIT_SCALE}
    monthly = weigh(history).groupBy(*KEY_COLUMNS, S.LABEL, M_COL).agg(*[F.sum(_units(w)).alias(name) for w, name in units.items()])
    monthly = write_table(monthly, new_output_dir(history.sparkSession, "monthly-tallies"))
    out: dict[str, DataFrame] = {}
    for t in tiers:
        months = Window.partitionBy(*t.keys, S.LABEL).orderBy("_since")
        sums = monthly.where(t.history_filter()).groupBy(*t.keys, S.LABEL, F.col(M_COL).alias("_since")).agg(F.sum(units[t.weight]).alias(UNITS))
        running = sums.select(*t.keys, S.LABEL, "_since", F.sum(UNITS).over(months).alias(UNITS), F.lead("_since").over(months).alias("_until"))
        held = null_safe_join(queries.select(*t.keys, M_COL).distinct(), running, list(t.keys), "inner")
        held = held.where((F.col(M_COL) > F.col("_since")) & (F.col("_until").isNull() | (F.col(M_COL) <= F.col("_until"))))
        out[t.name] = top_k(held, (*t.keys, M_COL), t.k, t.scale)
        if t.blocked_by is not None:
            keys = list(t.blocked_by.keys)
            first = monthly.where(all_present(t.blocked_by.present)).groupBy(*keys).agg(F.min(M_COL).alias("_since"))
            seen = null_safe_join(queries.select(*keys, M_COL).distinct(), first, keys, "inner")
            out["block:" + t.name] = seen.where(F.col(M_COL) > F.col("_since")).select(*keys, M_COL)
    return out
