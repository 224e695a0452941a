import pytest
from pyspark.sql import functions as F
from staypick.functions.arrays import parse_labels


def _store(spark, rows):
    return spark.createDataFrame(rows, "id bigint, model string, probs array<double>")


def test_store_validation(spark):
    from staypick.sources.probs import collapse_copies

    bad = _store(spark, [(1, "forest", [0.5, -0.1])])
    with pytest.raises(ValueError):
        collapse_copies(bad)


def test_merge_worked_case(spark):
    # Made-up list texts for the test, in the format the rule and model jobs write.
    rows = [
        (1, "rules", " 5 10 2"),
        (1, "models", "10 7 5 1 3"),
        (2, "rules", ""),
        (2, "models", "10 7 5 1 3"),
        (3, "rules", " 1 2 3 4 6"),
        (3, "models", "10 7 5 1 3"),
        (4, "models", "4  5 6 7 8 "),
    ]
    prior = spark.createDataFrame(rows, "id bigint, source string, hotel_cluster string")
    from staypick.operators.blend import merge_prior_lists

    got = {r["id"]: " ".join(r["tokens"]) for r in merge_prior_lists(prior).collect()}
    assert got == {1: "5 10 2 7 1", 2: "10 7 5 1 3", 3: "1 2 3 4 6", 4: "4 5 6 7 8"}
    parsed = prior.select(parse_labels("hotel_cluster").alias("l")).collect()
    assert [r["l"] for r in parsed][-1] == [4, 5, 6, 7, 8]
