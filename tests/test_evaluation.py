import numpy as np
import pytest
from staypick import schema as S
from staypick.operators.splits import holdout_split
from staypick.sources.tables import read_table


def test_split_is_complete_disjoint_and_partition_independent(spark, odd):
    log = read_table(spark, odd, "searches")
    history, holdout = holdout_split(log)
    n, h, v = log.count(), history.count(), holdout.count()
    assert h + v == n
    ids = [r[0] for r in holdout.select(S.QUERY_ID).collect()]
    assert sorted(ids) == list(range(v))
    _, again = holdout_split(log.repartition(7), bucket_bits=4)
    a = sorted(map(tuple, holdout.collect()))
    b = sorted(map(tuple, again.collect()))
    assert a == b


def test_map5_worked_case_standard_and_as_written(spark):
    # Made-up probabilities for the test.
    from staypick.functions.metrics import map5_from_probs

    probs = [0.30, 0.25, 0.20, 0.12, 0.08, 0.05]
    df = spark.createDataFrame([(probs, t) for t in (0, 3, 4, 5)], "probs array<double>, hotel_cluster int")
    assert round(map5_from_probs(df).collect()[0]["map5"], 6) == 0.3625
    assert round(map5_from_probs(df, legacy=True).collect()[0]["map5"], 6) == -0.425
