"""The model feature layout: log fields, destination features, cluster affinity and dates.

273 doubles per row, in this order: the 17 log columns of
:data:`staypick.schema.LOG_FEATURES`, d1..d149 of the destination joined on
srch_destination_id, the 100 affinity shares of the row's (destination, country, market)
context, then the 7 date features. Every null or unmatched value becomes 0. Training and
scoring rows get exactly the same layout.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.functions.dates import date_feature_columns
from staypick.session import broadcast_if_small

FEATURES = "features"
# Cells into which a range of values is divided at a time.
CELLS = 512


def destination_vectors(destinations: DataFrame, names: list[str] = S.DESTINATION_FEATURES) -> DataFrame:
    """(srch_destination_id, dest_vec): the destination features as one array."""
    return destinations.select(
        F.col(S.DEST), F.array(*[F.col(n).cast("double") for n in names]).alias("dest_vec")
    )


def _zeros(n: int):
    return F.array_repeat(F.lit(0.0), n)


def with_features(
    rows: DataFrame,
    destinations: DataFrame,
    affinity: DataFrame,
    n_dest: int = len(S.DESTINATION_FEATURES),
    n_classes: int = S.NUM_CLASSES,
) -> DataFrame:
    """Add ``features`` to typed log rows (check-in and check-out already parsed to dates).

    ``affinity`` is (context..., affinity array). The destination side is broadcast only
    when its checked size allows; the affinity side grows with the log and is left to the
    planner (a shuffle join; adaptive execution splits a hot destination's partition).
    """
    dest = broadcast_if_small(destination_vectors(destinations))
    # Affinity first: its shuffle then carries the log's own columns only.
    joined = rows.join(affinity, S.CONTEXT, "left").join(dest, S.DEST, "left")
    log_part = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in S.LOG_FEATURES])
    date_part = F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in date_feature_columns()])
    features = F.concat(
        log_part,
        F.coalesce(F.col("dest_vec"), _zeros(n_dest)),
        F.coalesce(F.col("affinity"), _zeros(n_classes)),
        date_part,
    )
    return joined.withColumn(FEATURES, features).drop("dest_vec", "affinity")


def date_features(rows: DataFrame, id_col: str = S.QUERY_ID) -> DataFrame:
    """(id, the seven date features) from typed rows."""
    return rows.select(id_col, *date_feature_columns())


def quantile_cuts(rows: DataFrame, bins: int = 32, rel_error: float = 0.01) -> DataFrame:
    """(feature, bin, cut): values near the ranks b/bins (b = 1..bins-1) of every feature.

    The values of each feature are counted in cells of equal width. A cell that holds a wanted rank and
    more than ``rel_error`` of all rows is counted again in narrower cells, unless it holds one value only.
    Counts don't depend on the order of rows, so neither do the cuts. ``rows`` is read once per step and
    should be a stored table; what reaches the driver is bounded by features x cells.
    """
    spark = rows.sparkSession
    values = rows.select(F.posexplode(FEATURES).alias("feature", "x"))
    cells = values.groupBy("feature").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("x").alias("n")).toPandas()
    while True:
        cells = cells.sort_values(["feature", "low"], ignore_index=True)
        upto = cells.groupby("feature")["n"].cumsum()
        total = cells.groupby("feature")["n"].transform("sum")
        # How many of the wanted ranks lie up to the end of a cell, and before it.
        reached, before = upto * bins // total, (upto - cells["n"]) * bins // total
        wide = (reached > before) & (cells["n"] > rel_error * total) & (cells["low"] < cells["high"])
        if not wide.any():
            break
        ranges = spark.createDataFrame(cells[wide][["feature", "low", "high"]], "feature int, low double, high double")
        place = F.floor((F.col("x") - F.col("low")) / (F.col("high") - F.col("low")) * CELLS)
        inside = values.join(F.broadcast(ranges), "feature").filter(F.col("x").between(F.col("low"), F.col("high")))
        finer = inside.groupBy("feature", F.col("low").alias("range"), place.alias("place")).agg(
            F.min("x").alias("low"), F.max("x").alias("high"), F.count("x").alias("n")
        )
        cells = pd.concat([cells[~wide], finer.select("feature", "low", "high", "n").toPandas()])
    out = [
        (int(feature), b, float(high))
        for feature, high, first, last in zip(cells["feature"], cells["high"], before, reached)
        for b in range(int(first) + 1, min(int(last), bins - 1) + 1)
    ]
    return spark.createDataFrame(out, "feature int, bin int, cut double")
