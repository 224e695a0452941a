"""Rule recommender jobs: tallies, tier matches, the cascade and its reports.

Each job reads the stored tables below ``base_dir`` and returns a DataFrame. Jobs that
produce files write them below the shared folder (``spark.checkpoint.dir``) unless an
``out_dir`` is given, and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.functions.arrays import join_labels
from staypick.functions.dates import month_index, recency_weight
from staypick.operators.match import cascade_long, match_queries, probe_tier, tier_contribution as contribution
from staypick.operators.tally import (
    CASCADE,
    SEEN_CONTEXT,
    TIER_A,
    TIER_B,
    TIER_C,
    Tier,
    seen_keys,
    tally,
    tier_top_long,
    top_k,
)
from staypick.session import new_output_dir, write_table
from staypick.sources.lists import write_ranked_lists
from staypick.sources.tables import SEARCH_QUERIES, SEARCHES, read_table


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SEARCHES)


def _queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SEARCH_QUERIES)


def month_recency_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every history row with its month index and recency-and-booking weight."""
    log = _history(spark, base_dir)
    m = month_index(S.EVENT_TIME)
    return log.select(
        S.EVENT_TIME,
        S.BOOKING,
        m.alias("month_index"),
        recency_weight(m, F.col(S.BOOKING)).alias("recency_weight"),
    )


def distance_tally_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier A tally: top 5 clusters per (city, exact distance), weighted by month index."""
    return tier_top_long(_history(spark, base_dir), TIER_A)


def missing_distance_tally_top4(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier B tally: top 4 clusters per user context over searches without a distance."""
    return tier_top_long(_history(spark, base_dir), TIER_B)


def user_destination_tally_top4(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier C tally: top 4 clusters per (user, destination, country, market) with a distance."""
    return tier_top_long(_history(spark, base_dir), TIER_C)


def seen_context_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier C block set: contexts already seen with a known distance."""
    return seen_keys(_history(spark, base_dir), SEEN_CONTEXT)


def single_tier_lists(history: DataFrame, queries: DataFrame, tier: Tier) -> DataFrame:
    """(id, labels) from one tier alone; every query kept."""
    top = top_k(tally(history, tier), tier.keys, tier.k, tier.scale)
    blocked = seen_keys(history, tier.blocked_by) if tier.blocked_by is not None else None
    probed = probe_tier(queries, top, tier, blocked)
    return probed.select(S.QUERY_ID, F.col(f"labels_{tier.name}").alias("labels"))


def _tier_match_job(spark: SparkSession, base_dir: str, tier: Tier) -> DataFrame:
    lists = single_tier_lists(_history(spark, base_dir), _queries(spark, base_dir), tier)
    return lists.select(S.QUERY_ID, join_labels("labels").alias(S.LABEL))


def tier_a_distance_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per query: the top 5 clusters from the same user city at the same distance."""
    return _tier_match_job(spark, base_dir, TIER_A)


def tier_b_missing_distance_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per query without a distance: the top 4 clusters of its exact user context."""
    return _tier_match_job(spark, base_dir, TIER_B)


def tier_c_other_city_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per query whose exact context is unseen: the top 4 clusters its user chose there."""
    return _tier_match_job(spark, base_dir, TIER_C)


def rule_lists(history: DataFrame, queries: DataFrame, tiers: tuple[Tier, ...] = CASCADE) -> DataFrame:
    """(id, labels, tiers): the cascade's labels per query with the tier of each label."""
    matched = match_queries(history, queries.select(S.QUERY_ID, *[c for c in queries.columns if c != S.QUERY_ID]), tiers)
    return matched.select(S.QUERY_ID, "labels", "tiers")


def match_cascade_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cascade in long form: (id, rank, hotel_cluster, tier)."""
    return cascade_long(rule_lists(_history(spark, base_dir), _queries(spark, base_dir)))


def tier_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels and queries contributed by each tier over all queries."""
    return contribution(match_cascade_long(spark, base_dir))


def run_rule_recommender(history: DataFrame, queries: DataFrame, out_dir: str) -> DataFrame:
    """Write the rule lists, the list file and the tier report below ``out_dir``.

    Returns the lists table (id, labels, tiers) read back.
    """
    lists = write_table(rule_lists(history, queries), f"{out_dir}/rule_lists")
    write_ranked_lists(lists, f"{out_dir}/match_pred")
    write_table(contribution(cascade_long(lists)), f"{out_dir}/tier_contribution")
    return lists


def rule_recommender(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every query, up to five clusters from the match cascade, as list text."""
    out_dir = out_dir or new_output_dir(spark, "rule_recommender")
    lists = run_rule_recommender(_history(spark, base_dir), _queries(spark, base_dir), out_dir)
    return lists.select(S.QUERY_ID, join_labels("labels").alias(S.LABEL))


def rule_coverage_by_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per query destination: queries, those the rules answer, and the tier of each first label.

    Shows where the match rules never fire, so the blend carries the whole list there.
    """
    queries = _queries(spark, base_dir)
    lists = rule_lists(_history(spark, base_dir), queries)
    first = F.try_element_at(F.col("tiers"), F.lit(1))
    per = lists.join(queries.select(S.QUERY_ID, S.DEST), S.QUERY_ID)
    return per.groupBy(S.DEST).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(first).alias("answered"),
        F.count(F.when(first == "A", 1)).alias("first_a"),
        F.count(F.when(first == "B", 1)).alias("first_b"),
        F.count(F.when(first == "C", 1)).alias("first_c"),
    )
