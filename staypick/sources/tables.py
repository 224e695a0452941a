"""Reading the stored tables and their stored row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEARCHES = "searches"
SEARCH_QUERIES = "search_queries"
DESTINATIONS = "destinations"
MODEL_PROBS = "model_probs"
PRIOR_LISTS = "prior_lists"

POSITION = "_pos"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored parquet table ``name`` below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def with_stored_position(df: DataFrame, pos_col: str = POSITION) -> DataFrame:
    """Add each row's 0-based position in stored order: files by name, rows by position.

    Within a file the position is the parquet row index, which Spark computes per split,
    so no single task ever sees the whole table. Files are put in order by a small
    per-file count table (one row per file), whose running sum gives each file's offset;
    that table is broadcast, its size being the file count, not the row count.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = located.join(F.broadcast(offsets), "_file").withColumn(pos_col, F.col("_offset") + F.col("_row"))
    return out.drop("_file", "_row", "_offset")


def read_side_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A side table (destination features, a submission template) from parquet or headed CSV.

    CSV types are inferred, which costs one extra pass; parquet carries its own schema.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    raise ValueError(f"unsupported side-table format {fmt!r}")
