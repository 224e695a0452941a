import numpy as np
import pytest
from staypick.plans import reports
from staypick.session import read_csv_table, write_csv_table


def test_equal_sides_have_no_shift_and_empty_sides_no_shares(spark, small):
    bookings = spark.read.parquet(f"{small}/searches.parquet").where("is_booking = 1")
    assert {r["shift"] for r in reports.value_shift(bookings.union(bookings), bookings).collect()} == {0.0}
    rows = reports.value_shift(bookings, bookings.limit(0)).collect()
    assert len(rows) == 18 and all(r["shift"] is None and r["query_nulls"] is None and r["unseen_rows"] == 0 for r in rows)


def test_csv_files_keep_texts_and_times(spark, tmp_path):
    # Made-up texts with everything that CSV files quote.
    texts = [" padded ", 'a "quoted" word', "comma, comma", "two\nlines", "back\\slash", "#5", None, "\ttab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").selectExpr(
        "n", "text", "timestamp_ntz'2014-03-30 02:30:00.25' + make_dt_interval(0, 0, 0, n) AS at", "n / 3 AS share"
    )
    write_csv_table(rows, str(tmp_path / "rows"))
    back = read_csv_table(spark, str(tmp_path / "rows"), rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_correlations_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(200, 4)) * [1, 1e6, 1e-7, 1] + [0, 1e9, 0, 3]
    values[:, 3] = 3.0
    rows = spark.createDataFrame([(v,) for v in values.tolist()], "features array<double>")
    got = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in reports.correlations(rows, list("abcd")).collect()}
    want = np.corrcoef(values[:, :3].T)
    assert all(got[a, b] == pytest.approx(want[a, b], abs=2e-6) for a, b in [(0, 1), (0, 2), (1, 2)])
    assert [got[a, 3] for a in range(3)] == [None] * 3
    for few in (rows.limit(0), rows.limit(1)):
        assert {r["correlation"] for r in reports.correlations(few, list("abcd")).collect()} == {None}
