import pytest
from pyspark.sql import functions as F
from staypick.operators.joins import matching
from staypick.sources.tables import POSITION, read_table, table_path, with_stored_position


def _stage(spark, base, name, folder, pieces):
    """Append the table in ``pieces`` stored-order slices, so a stream sees several files."""
    df = with_stored_position(read_table(spark, base, name))
    n = df.count()
    step = -(-n // pieces)
    cols = [c for c in df.columns if c != POSITION]
    for i in range(pieces):
        part = df.where((F.col(POSITION) >= i * step) & (F.col(POSITION) < (i + 1) * step)).select(*cols)
        part.coalesce(1).write.mode("append").parquet(f"{folder}/land")
    return f"{folder}/land"


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_matching_keeps_asked_rows_and_takes_null_for_a_value(spark):
    table = spark.createDataFrame([(1, None, "a"), (1, 2, "b"), (2, 2, "c"), (None, None, "d")], "x int, y int, name string")
    asked = spark.createDataFrame([(1, None), (1, None), (2, 2), (3, 3)], "x int, y int")
    assert sorted(r["name"] for r in matching(table, asked, ["x", "y"]).collect()) == ["a", "c"]
