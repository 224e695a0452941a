"""Turn the raw document table into a training mix, stage by stage.

Every stage takes the session, the documents left by the stage before and the folder of the side
tables. Its result is written as parquet and read again, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypick.llm.decontaminate import without_leaks
from staypick.llm.line_dedup import without_duplicate_lines
from staypick.llm.mixing import mix_sources
from staypick.llm.quality import judge_quality
from staypick.llm.simhash import near_duplicates
from staypick.session import broadcast_if_small, new_output_dir, write_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    ids = write_table(rejected.select("doc_id").distinct(), new_output_dir(docs.sparkSession, name))
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted text of their language."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return _without(docs, judge_quality(docs, labels).filter(~F.col("keep")), "low-quality")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out lines that an earlier line nearly equals."""
    return without_duplicate_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate component."""
    return _without(docs, near_duplicates(docs).filter("doc_id <> component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix uses, with ``taken``: the words it takes, repeats counted.

    A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("taken")
    taken = mix_sources(docs).groupBy("doc_id").agg(F.sum("taken").alias("taken")).filter("taken > 0")
    mixed = write_table(taken, new_output_dir(spark, "mix"))
    return docs.join(broadcast_if_small(mixed), "doc_id").select(*docs.columns, "taken")


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    out = new_output_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, base_dir), f"{out}/{number}-{name.replace(' ', '-')}")
    return docs
