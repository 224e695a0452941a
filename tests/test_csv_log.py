import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from staypick import schema as S
from staypick.sources.logs import read_csv_log
from staypick.sources.tables import read_table

# Made-up search: one value per column, with a missing distance and an unreadable check-out.
ROW = dict.fromkeys(S.SEARCH_NAMES, "1") | {
    "date_time": "2014-03-09 02:30:00.5", "orig_destination_distance": "", "srch_ci": "2014-04-01", "srch_co": "soon",
}


def _write(path, names, *rows):
    path.write_text("\n".join([",".join(names), *[",".join(row[n] for n in names) for row in rows]]) + "\n")


def test_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    _write(tmp_path / "a.csv", S.SEARCH_NAMES, ROW, ROW)
    _write(tmp_path / "b.csv", S.SEARCH_NAMES[::-1], ROW | {"hotel_cluster": "7"})
    rows = read_csv_log(spark, str(tmp_path)).collect()
    assert sorted(r["hotel_cluster"] for r in rows) == [1, 1, 7]
    for r in rows:
        assert str(r["date_time"]) == "2014-03-09 02:30:00.500000"
        assert r["orig_destination_distance"] is None and r["srch_co"] is None and str(r["srch_ci"]) == "2014-04-01"


@pytest.mark.parametrize("names, change", [(S.SEARCH_NAMES[1:], {}), (S.SEARCH_NAMES, {"cnt": "many"}), (S.SEARCH_NAMES, {"cnt": "1,2"})])
def test_missing_columns_and_unreadable_records_fail(spark, tmp_path, names, change):
    _write(tmp_path / "a.csv", S.SEARCH_NAMES, ROW)
    _write(tmp_path / "b.csv", names, ROW | change)
    with pytest.raises((PySparkException, Py4JError)):
        read_csv_log(spark, str(tmp_path)).collect()


def test_values_are_taken_by_their_place_and_not_from_a_map_per_record(spark, small, tmp_path):
    log = read_table(spark, small, "searches").limit(5)
    log.withColumn("date_time", log["date_time"].cast("string")).write.option("header", True).csv(str(tmp_path / "log"))
    assert "map_from_arrays" not in read_csv_log(spark, str(tmp_path / "log"))._jdf.queryExecution().optimizedPlan().toString()
