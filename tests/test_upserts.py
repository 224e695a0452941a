import pytest
from pyspark.sql import functions as F

from compare import assert_matches
from staypick import schema as S
from staypick.operators.upsert import month_batch, month_starts
from staypick.plans import features_sql, upserts
from staypick.sources.tables import read_table


@pytest.mark.parametrize("name,sql", [
    ("distance_tally_upsert", features_sql.DISTANCE_TALLY_UPSERT_SQL),
    ("affinity_upsert", features_sql.AFFINITY_UPSERT_SQL),
])
def test_upserts_equal_full_recount(spark, small, name, sql):
    assert_matches(getattr(upserts, name)(spark, small), small, sql, digits=9)


def test_remerging_a_month_changes_nothing(spark, small, tmp_path):
    root = str(tmp_path / "tally")
    log = read_table(spark, small, "searches")
    table = upserts.distance_tally_table(spark, root)
    first = month_starts(log, S.EVENT_TIME)[3]
    batch = month_batch(log, S.EVENT_TIME, first)
    assert upserts.merge_distance_tally_month(table, batch, "m")
    before = sorted(map(tuple, table.table().collect()))
    assert not upserts.merge_distance_tally_month(table, batch, "m")
    assert sorted(map(tuple, table.table().collect())) == before
    assert table.merged() == {"m"}


def test_a_merge_stopped_before_its_commit_can_be_repeated(spark, tmp_path, monkeypatch):
    counts = spark.createDataFrame([(1, 1, 1, 5, 2, 4), (1, 1, 1, 6, 0, 4)], [*S.CONTEXT, S.LABEL, "bookings", "events"])
    table = upserts.affinity_count_table(spark, str(tmp_path / "counts"))
    assert table.merge(counts, "first")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(table, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(counts, "second")
    assert table.merged() == {"first"}
    assert table.merge(counts, "second")
    assert sorted((r[S.LABEL], r.bookings, r.events) for r in table.derived().collect()) == [(5, 4, 8), (6, 0, 8)]
