"""Reproducible splits, dense ids, stored-order caps and shards.

Nothing here depends on partitioning: sides are decided by a seeded md5 of the row's
content, and dense ids come from a bucketed row number plus bucket offsets, which equals a
global row number without sorting the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypick import schema as S
from staypick.session import broadcast_if_small
from staypick.sources.tables import POSITION, with_stored_position

SEED = 42
HOLDOUT_PERCENT = 20

# Dense ids are numbered within 2^ID_BUCKET_BITS hash buckets. The offset table is
# bounded by the bucket count, not the data, so it is safe to broadcast.
ID_BUCKET_BITS = 16

HASH = "_h"


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def split_hash(seed: int = SEED) -> Column:
    """First 8 hex digits of md5('seed:date_time:user_id:srch_destination_id:hotel_cluster').

    Nulls are written as empty text and the time as yyyy-MM-dd HH:mm:ss. The value is
    an unsigned 32-bit integer held in a bigint.
    """
    text = F.concat(
        F.lit(f"{seed}:"),
        F.coalesce(F.substring(F.col(S.EVENT_TIME).cast("string"), 1, 19), F.lit("")),
        F.lit(":"),
        _text(F.col(S.USER)),
        F.lit(":"),
        _text(F.col(S.DEST)),
        F.lit(":"),
        _text(F.col(S.LABEL)),
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def mark_holdout(log: DataFrame, seed: int = SEED, percent: int = HOLDOUT_PERCENT) -> DataFrame:
    """Add the split hash and ``_held``: true for the held-out side."""
    return log.withColumn(HASH, split_hash(seed)).withColumn("_held", (F.col(HASH) % 100) < percent)


def bucketed_rank(
    df: DataFrame,
    hash_col: str,
    hash_bits: int,
    order: list[Column],
    groups: list[str] | None = None,
    bucket_bits: int = ID_BUCKET_BITS,
    rank_col: str = "_rank",
) -> DataFrame:
    """Add ``rank_col``: the 0-based rank of each row within ``groups`` by (hash, order).

    Rows are bucketed by the leading bits of the ``hash_bits``-bit hash (an arithmetic
    shift, so buckets are a prefix of the sort order). A per-(group, bucket) count gives
    each bucket's offset as a running sum, and a row number within the bucket adds the
    rest. The sum equals a row number over the whole group, but no task ever sorts more
    than one bucket, so a group holding a third of all rows is still spread over
    2^bucket_bits tasks. The offset table has at most groups x 2^bucket_bits rows.
    """
    groups = list(groups or [])
    shift = hash_bits - bucket_bits
    b = df.withColumn("_bucket", F.shiftright(F.col(hash_col), shift))
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    w = Window.partitionBy(*groups, "_bucket").orderBy(F.col(hash_col), *order)
    numbered = b.join(broadcast_if_small(offsets), [*groups, "_bucket"]).withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(w) - 1).cast("bigint")
    )
    return numbered.drop("_bucket", "_offset")


def dense_ids(df: DataFrame, order: list[Column], id_col: str = S.QUERY_ID, bucket_bits: int = ID_BUCKET_BITS) -> DataFrame:
    """Number rows 0..n-1 in ascending 32-bit split hash ``_h``, then ``order``."""
    return bucketed_rank(df, HASH, 32, order, None, bucket_bits, id_col)


def holdout_split(
    log: DataFrame, seed: int = SEED, percent: int = HOLDOUT_PERCENT, bucket_bits: int = ID_BUCKET_BITS
) -> tuple[DataFrame, DataFrame]:
    """(history, holdout): every row lands on exactly one side; copies stay together.

    ``holdout`` has a dense ``id`` first (ascending hash, then all columns in table order,
    nulls first), then the log's other columns.
    """
    marked = mark_holdout(log, seed, percent)
    history = marked.where(~F.col("_held")).drop(HASH, "_held")
    held = marked.where(F.col("_held")).drop("_held")
    order = [F.col(c).asc_nulls_first() for c in log.columns]
    numbered = dense_ids(held, order, S.QUERY_ID, bucket_bits).drop(HASH)
    return history, numbered.select(S.QUERY_ID, *log.columns)


def validation_tables(holdout: DataFrame, bookings_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """(queries, truth): queries without the outcome columns, truth as (id, hotel_cluster)."""
    if bookings_only:
        holdout = holdout.where(F.col(S.BOOKING) == 1)
    queries = holdout.select(S.QUERY_ID, *[c for c in holdout.columns if c not in S.OUTCOME_COLUMNS and c != S.QUERY_ID])
    truth = holdout.select(S.QUERY_ID, S.LABEL)
    return queries, truth


def stratified_split(
    rows: DataFrame,
    label: str = S.LABEL,
    seed: int = SEED,
    percent: int = HOLDOUT_PERCENT,
    key: Column | None = None,
    bucket_bits: int = 10,
) -> DataFrame:
    """Add ``held_out``: within each label, the first rows in seeded-hash order.

    Per label of n rows, floor(n * percent / 100) rows are held out, and the rows still
    needed for the overall ceiling go to the labels with the largest fractional parts
    (ties to the smaller label). So each label is within 1 of its share and the total
    is ceil(percent% of all rows). The order is a seeded 64-bit hash of ``key`` (all
    columns by default), with a second hash as tie-break, so the side of a row does not
    depend on partitioning. Ranks within a label are bucketed (see
    :func:`bucketed_rank`), so a dominant label never lands in one task. The per-label
    quota table has one row per label.
    """
    cols = [F.col(c) for c in rows.columns] if key is None else [key]
    # Two independent 64-bit hashes of the row: the first orders, the second breaks the
    # (astronomically rare) ties of the first; identical rows are interchangeable.
    keyed = rows.withColumn("_sh", F.xxhash64(F.lit(seed), *cols)).withColumn(
        "_key", F.xxhash64(F.lit(seed + 1), *cols)
    )
    ranked = bucketed_rank(keyed, "_sh", 64, [F.col("_key")], [label], bucket_bits, "_r")
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    quota = counts.withColumn("_base", F.floor(F.col("_n") * percent / 100)).withColumn(
        "_frac", F.col("_n") * percent % 100
    )
    sums = quota.agg(F.sum("_n").alias("n"), F.sum("_base").alias("base")).collect()[0]
    total, base_sum = int(sums["n"] or 0), int(sums["base"] or 0)
    extra = -(-total * percent // 100) - base_sum
    quota = quota.withColumn(
        "_extra_rank", F.row_number().over(Window.orderBy(F.desc("_frac"), F.col(label)))
    ).withColumn(
        "_quota", F.col("_base") + F.when((F.col("_extra_rank") <= extra) & (F.col("_frac") > 0), 1).otherwise(0)
    )
    out = ranked.join(broadcast_if_small(quota.select(label, "_quota")), label).withColumn(
        "held_out", F.col("_r") < F.col("_quota")
    )
    return out.drop("_key", "_sh", "_r", "_quota")


def first_rows(log: DataFrame, n: int, pos_col: str = POSITION) -> DataFrame:
    """The first ``n`` rows in stored order (all rows when there are fewer)."""
    return with_stored_position(log, pos_col).where(F.col(pos_col) < n)


def shard_coverage(log: DataFrame, shard_rows: int = 200_000, n_labels: int = S.NUM_CLASSES) -> DataFrame:
    """Per stored-order shard of ``shard_rows`` rows: rows, bookings, distinct booked labels, eligibility."""
    pos = with_stored_position(log).select(S.BOOKING, S.LABEL, POSITION)
    return (
        pos.withColumn("shard", F.floor(F.col(POSITION) / F.lit(shard_rows)).cast("int"))
        .groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col(S.BOOKING) == 1, 1).otherwise(0)).cast("bigint").alias("bookings"),
            F.countDistinct(F.when(F.col(S.BOOKING) == 1, F.col(S.LABEL))).cast("int").alias("booking_clusters"),
        )
        .withColumn("eligible", F.col("booking_clusters") == n_labels)
    )
