"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

Every source's documents are shuffled by a seeded hash and laid end to end; the run of words
is cut into blocks of equal size. The schedule's slot t draws the golden-ratio point
frac(t * phi) and looks it up in the cumulative block shares of the sources, so any stretch of
the schedule holds the sources in nearly their target proportion. The k-th slot of a source
takes its k-th block; after the last block the source starts over, at most ``max_repeats`` times.

Defined cases: a null or blank text has size 0 and is never taken; a null source is a source of
its own and sorts last; repeated rows are separate documents; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staypick.session import new_output_dir, write_table

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
SHUFFLE_BUCKETS = 4096
LOOKUP_CELLS = 4096


def document_sizes(docs: DataFrame) -> DataFrame:
    """One row (doc_id, source, size) per document; size counts whitespace-separated words."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def source_targets(sizes: DataFrame, weights=(3, 1, 2), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Words to take from every source: (source, source_size, target).

    ``weights`` repeat over the sources in code-point order. Together the targets are ``share``
    of all words. A target stops at ``max_repeats`` times its source's size and the excess goes
    to the others by weight: with sources sorted by cap / weight, the common level per unit of
    weight is the first that its own source can still hold.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    total = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    level = (F.col("total") - (F.sum("cap").over(by_room) - F.col("cap"))) / (
        F.sum("weight").over(total) - F.sum("weight").over(by_room) + F.col("weight")
    )
    ranked = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(total) * share)
        .withColumn("level", level)
    )
    reached = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "place", "level"))).over(total)
    return ranked.withColumn("common", reached["level"]).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def block_plan(targets: DataFrame, block_words: int = 64, max_blocks: int = 65536) -> DataFrame:
    """Blocks and slots per source. Large sources get larger blocks, never more than ``max_blocks``."""
    blocks = F.least(F.ceil(F.col("source_size") / block_words), F.lit(max_blocks)).cast("long")
    return (
        targets.filter("source_size > 0")
        .withColumn("blocks", blocks)
        .withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size"))
        .withColumn("upto", F.sum("slots").over(Window.orderBy(F.col("source").asc_nulls_last())))
    )


def schedule(plan: DataFrame, max_repeats: int = 2) -> DataFrame:
    """The mix in order: (slot, source, block). ``plan`` comes from :func:`block_plan`."""
    n_slots = plan.agg(F.max("upto")).first()[0] or 0.0
    if n_slots <= 0:
        return plan.select(F.lit(0).cast("long").alias("slot"), "source", "blocks").filter("false").withColumnRenamed("blocks", "block")
    spans = plan.select(
        "source", "blocks", "slots", ((F.col("upto") - F.col("slots")) / n_slots).alias("low"), (F.col("upto") / n_slots).alias("high")
    )
    # The upper end of the last span is 1 up to rounding; points there still belong to it.
    spans = spans.withColumn("high", F.when(F.col("high") >= 1 - 1e-12, F.lit(2.0)).otherwise(F.col("high")))
    last_cell = F.least(F.floor(F.col("high") * LOOKUP_CELLS), F.lit(LOOKUP_CELLS - 1))
    cells = spans.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * LOOKUP_CELLS), last_cell)))
    points = plan.sparkSession.range(1, int(n_slots + 0.5) + 1).select(
        F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1.0).alias("point")
    ).withColumn("cell", F.floor(F.col("point") * LOOKUP_CELLS))
    turn = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    return (
        points.join(cells, "cell").filter("point >= low and point < high")
        .withColumn("turn", turn)
        .filter((F.col("turn") < F.ceil("slots")) & (F.col("turn") < F.col("blocks") * max_repeats))
        .select("slot", "source", (F.col("turn") % F.col("blocks")).alias("block"))
    )


def place_documents(sizes: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``start``: the document's first word in its source's shuffled run of words.

    The running sum works per hash bucket with offsets between buckets, so that no task sorts a
    whole source.
    """
    mixed = sizes.withColumn("_h", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "_bucket", F.pmod("_h", F.lit(SHUFFLE_BUCKETS))
    )
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = mixed.groupBy("source", "_bucket").agg(F.sum("size").alias("_words")).select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("_h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (
        mixed.withColumn("_run", F.sum("size").over(inside) - F.col("size"))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
        .select("doc_id", "source", "size", (F.col("_run") + F.col("_offset")).alias("start"))
    )


def mix_sources(docs: DataFrame, weights=(3, 1, 2), share: float = 1.5, max_repeats: int = 2, seed: int = 42) -> DataFrame:
    """Words that the mix takes from every document.

    Returns doc_id, size, source, source_size, target (of its source) and taken (repeats counted).
    """
    spark = docs.sparkSession
    sizes = write_table(document_sizes(docs), new_output_dir(spark, "document-sizes"))
    targets = source_targets(sizes, weights, share, max_repeats)
    plan = write_table(block_plan(targets), new_output_dir(spark, "source-blocks"))
    times = schedule(plan, max_repeats).groupBy(F.col("source").alias("_s"), "block").agg(F.count("*").alias("times"))
    facts = targets.select(F.col("source").alias("_t"), "source_size", "target")
    placed = (
        place_documents(sizes, seed)
        .join(facts, F.col("source").eqNullSafe(F.col("_t")))
        .drop("_t")
    )
    blocks = plan.select(F.col("source").alias("_p"), "blocks")
    pieces = (
        placed.filter("size > 0").join(blocks, F.col("source").eqNullSafe(F.col("_p"))).drop("_p")
        .withColumn("block", F.explode(F.expr(
            "sequence(start * blocks div source_size, (start + size - 1) * blocks div source_size)")))
        .withColumn("_from", F.expr("greatest(start, (block * source_size + blocks - 1) div blocks)"))
        .withColumn("_to", F.expr("least(start + size, ((block + 1) * source_size + blocks - 1) div blocks)"))
    )
    joined = pieces.join(
        times, F.col("source").eqNullSafe(F.col("_s")) & (pieces["block"] == times["block"]), "left"
    )
    keys = ["doc_id", "size", "source", "source_size", "target", "start"]
    taken = joined.groupBy(*keys).agg(F.sum((F.col("_to") - F.col("_from")) * F.coalesce("times", F.lit(0))).alias("taken"))
    unused = placed.filter("size = 0").select(*keys, F.lit(0).cast("long").alias("taken"))
    return taken.unionByName(unused).drop("start")
