import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import duck
from staypick import schema as S
from staypick.functions.dates import date_feature_columns, parse_checkin, parse_date
from staypick.operators.affinity import affinity_long
from staypick.plans import features
from staypick.sources.tables import table_path


def test_affinity_worked_case(spark):
    # Made-up log rows for the test: one context, and one row with a missing market.
    rows = [(7, 3, 4, 2, 0), (7, 3, 4, 10, 1), (7, 3, 4, 5, 0), (7, 3, 4, 8, 1), (7, 3, 4, 9, 0), (7, 3, None, 6, 0)]
    log = spark.createDataFrame(
        rows, f"{S.DEST} bigint, {S.COUNTRY} int, {S.MARKET} int, {S.LABEL} int, {S.BOOKING} int"
    )
    got = {r[S.LABEL]: round(r["score_share"], 6) for r in affinity_long(log).collect()}
    assert got == {8: 0.408163, 10: 0.408163, 2: 0.061224, 5: 0.061224, 9: 0.061224}


def test_date_features_worked_case(spark):
    # Made-up dates for the test, including a day-zero check-in and missing dates.
    t = dt.datetime(2014, 8, 11, 18, 0, 0)
    rows = [(t, "2014-08-11", "2014-08-14"), (t, None, None), (t, "2014-05-00", "2014-05-03")]
    df = spark.createDataFrame(rows, "date_time timestamp_ntz, srch_ci string, srch_co string")
    typed = df.select("date_time", parse_checkin("srch_ci").alias("srch_ci"), parse_date("srch_co").alias("srch_co"))
    got = [tuple(r) for r in typed.select(*date_feature_columns()).collect()]
    assert got == [
        (3.0, -0.75, 8, 11, 8, 11, 18),
        (0.0, -16293.75, 1, 1, 8, 11, 18),
        (-607.0, 506.25, 12, 31, 8, 11, 18),
    ]


def test_loader_fails_on_missing_column_and_repeated_id(spark, small):
    from staypick.sources.logs import load_query_log, load_search_log

    raw = spark.read.parquet(table_path(small, "searches"))
    with pytest.raises(ValueError, match="missing"):
        load_search_log(raw.drop(S.MARKET))
    extra = load_search_log(raw.withColumn("extra_1", F.lit(1)))
    assert extra.columns[-1] == "extra_1"
    q = spark.read.parquet(table_path(small, "search_queries"))
    with pytest.raises(ValueError, match="unique"):
        load_query_log(q.unionByName(q.limit(1)))


def test_feature_matrix_has_273_features(spark, small):
    fm = features.feature_matrix(spark, small)
    sizes = {r[0] for r in fm.select(F.size("features")).distinct().collect()}
    assert sizes == {len(S.FEATURE_NAMES)} == {273}
    n_queries = duck(small, "select count(*) from search_queries").iloc[0, 0]
    assert fm.count() == n_queries


def test_score_shares_sum_to_one_per_context(spark, odd):
    long = features.affinity_long(spark, odd)
    sums = long.groupBy(*S.CONTEXT).agg(F.sum("score_share").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1) < 1e-9 for r in sums)
