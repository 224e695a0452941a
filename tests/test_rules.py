import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_matches
from staypick import schema as S
from staypick.plans import rules, rules_sql
from staypick.operators.match import cascade_long, match_queries
from staypick.operators import tally
from staypick.operators.tally import rule_tallies, single_tier_tallies
from staypick.session import in_parts

JOBS = [
    ("month_recency_weights", rules_sql.MONTH_RECENCY_WEIGHTS_SQL),
    ("distance_tally_top5", rules_sql.DISTANCE_TALLY_TOP5_SQL),
    ("missing_distance_tally_top4", rules_sql.MISSING_DISTANCE_TALLY_TOP4_SQL),
    ("user_destination_tally_top4", rules_sql.USER_DESTINATION_TALLY_TOP4_SQL),
    ("seen_context_keys", rules_sql.SEEN_CONTEXT_KEYS_SQL),
    ("tier_a_distance_match", rules_sql.TIER_A_DISTANCE_MATCH_SQL),
    ("tier_b_missing_distance_match", rules_sql.TIER_B_MISSING_DISTANCE_MATCH_SQL),
    ("tier_c_other_city_match", rules_sql.TIER_C_OTHER_CITY_MATCH_SQL),
    ("match_cascade_long", rules_sql.MATCH_CASCADE_LONG_SQL),
    ("tier_contribution", rules_sql.TIER_CONTRIBUTION_SQL),
    ("rule_recommender", rules_sql.RULE_RECOMMENDER_SQL),
    ("rule_coverage_by_destination", rules_sql.RULE_COVERAGE_BY_DESTINATION_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_rule_jobs_match_sql(spark, request, where, name, sql):
    base = request.getfixturevalue(where)
    assert_matches(getattr(rules, name)(spark, base), base, sql)


def test_rule_recommender_medium(spark, medium):
    assert_matches(rules.rule_recommender(spark, medium), medium, rules_sql.RULE_RECOMMENDER_SQL)


HIST_COLS = "date_time timestamp_ntz, city int, dist double, user bigint, market int, b int, label int"


def _case_history(spark):
    # Made-up history for the test; every row has destination 7 and country 3.
    rows = [
        ("2013-01-05", 1, 10.5, 1, 4, 0, 2),
        ("2013-01-05", 1, 10.5, 2, 4, 1, 10),
        ("2013-03-05", 1, 10.5, 2, 4, 0, 5),
        ("2013-02-05", 1, None, 1, 4, 1, 8),
        ("2013-05-05", 1, None, 1, 4, 0, 9),
        ("2013-01-05", 2, 20.0, 3, None, 0, 6),
    ]
    df = spark.createDataFrame(
        [(dt.datetime.fromisoformat(r[0]),) + r[1:] for r in rows], HIST_COLS
    )
    return df.select(
        "date_time",
        F.col("city").alias(S.CITY),
        F.col("dist").alias(S.DIST),
        F.col("user").alias(S.USER),
        F.lit(7).cast("bigint").alias(S.DEST),
        F.lit(3).alias(S.COUNTRY),
        F.col("market").alias(S.MARKET),
        F.col("b").alias(S.BOOKING),
        F.col("label").alias(S.LABEL),
    )


def _case_queries(spark):
    # Made-up queries for the test, with the same destination and country.
    rows = [
        (0, 1, 10.5, 1, 4),
        (1, 1, None, 1, 4),
        (2, 9, 99.0, 2, 4),
        (3, 9, None, 3, None),
        (4, 2, 20.0, 2, 4),
        (5, 9, None, 9, 4),
    ]
    df = spark.createDataFrame(rows, "id bigint, city int, dist double, user bigint, market int")
    return df.select(
        "id",
        F.col("city").alias(S.CITY),
        F.col("dist").alias(S.DIST),
        F.col("user").alias(S.USER),
        F.lit(7).cast("bigint").alias(S.DEST),
        F.lit(3).alias(S.COUNTRY),
        F.col("market").alias(S.MARKET),
    )


EXPECTED_CASE = {0: [5, 10, 2], 1: [8, 9], 2: [5, 10], 3: [6], 4: [6, 5, 10], 5: []}


@pytest.mark.parametrize("prune", [True, False])
def test_cascade_worked_case(spark, prune):
    matched = match_queries(_case_history(spark), _case_queries(spark), prune_history=prune)
    got = {r["id"]: list(r["labels"]) for r in matched.select("id", "labels").collect()}
    assert got == EXPECTED_CASE
    long = cascade_long(matched).collect()
    tiers = {(r["id"], r["rank"]): r["tier"] for r in long}
    assert tiers[(0, 1)] == "A" and tiers[(1, 1)] == "B" and tiers[(2, 1)] == "C" and tiers[(4, 2)] == "C"


def test_one_pass_tallies_equal_separate_aggregates(spark, small):
    from staypick.sources.tables import read_table

    history = read_table(spark, small, "searches")
    one = rule_tallies(history)
    sep = single_tier_tallies(history)
    for name in ("A", "B", "C", "block:C"):
        a = sorted(map(str, one[name].collect()))
        b = sorted(map(str, sep[name].collect()))
        assert a == b, name


def test_lists_never_repeat_and_respect_tiers(spark, odd):
    lists = rules.rule_lists(rules._history(spark, odd), rules._queries(spark, odd))
    q = rules._queries(spark, odd).select(S.QUERY_ID, S.DIST)
    for r in lists.join(q, S.QUERY_ID).collect():
        assert len(r["labels"]) == len(set(r["labels"])) <= 5
        assert not ("A" in r["tiers"] and "B" in r["tiers"])
        if r[S.DIST] is None:
            assert "A" not in r["tiers"]
        else:
            assert "B" not in r["tiers"]


def test_tallies_of_one_large_file_are_summed_in_parts(spark, small, monkeypatch):
    history = rules.read_table(spark, small, "searches").coalesce(1)
    sizes = []

    def small_parts(rows, keys):
        parts = in_parts(rows, keys, 200)
        sizes.extend(r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect())
        return parts

    monkeypatch.setattr(tally, "in_parts", small_parts)
    got, want = rule_tallies(history), single_tier_tallies(history)
    assert sum(sizes) == history.count() and max(sizes) < 400
    for name, frame in want.items():
        assert sorted(map(str, got[name].collect())) == sorted(map(str, frame.select(got[name].columns).collect()))
