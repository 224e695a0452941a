import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.operators.splits import stratified_split
from staypick.plans.features import training_rows, write_affinity
from staypick.sources.tables import read_table


def _inputs(spark, base, tmp_path):
    history = read_table(spark, base, "searches")
    destinations = read_table(spark, base, "destinations")
    affinity = write_affinity(history, str(tmp_path / "aff"))
    return history, destinations, affinity


def _check_probs(rows):
    for r in rows:
        p = np.array(r["probs"])
        assert p.shape == (S.NUM_CLASSES,)
        assert (p >= 0).all() and abs(p.sum() - 1) < 1e-9
        top = [int(x) for x in r["hotel_cluster"].split(" ")]
        assert top == sorted(range(S.NUM_CLASSES), key=lambda i: (-p[i], i))[:5]


def test_stratified_sides_do_not_depend_on_partitioning(spark, small, tmp_path):
    history, destinations, affinity = _inputs(spark, small, tmp_path)
    rows = training_rows(history, destinations, affinity)
    a = stratified_split(rows, label="label").select(F.xxhash64("features", "label").alias("h"), "held_out")
    b = stratified_split(rows.repartition(5), label="label").select(F.xxhash64("features", "label").alias("h"), "held_out")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
