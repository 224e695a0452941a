"""Session-level helpers: where jobs write their tables, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Broadcast a side only when it holds at most this many bytes, estimated from its row
# count and schema. Above it the planner's shuffle join handles the side.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, so that every executor sees
    them and lineage can be cut by reading a written table back.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by the cluster when the session is built"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/staypick/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as parquet and return the table read back, cutting the lineage.

    By default an existing folder is an error, never replaced: jobs write below fresh
    folders of their own.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _field_bytes(dt: T.DataType) -> int:
    if isinstance(dt, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(dt, (T.ShortType,)):
        return 2
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, T.StringType):
        return 32
    if isinstance(dt, T.ArrayType):
        return 16 + 100 * _field_bytes(dt.elementType)
    if isinstance(dt, T.StructType):
        return sum(_field_bytes(f.dataType) for f in dt.fields)
    return 8


def row_bytes(schema: T.StructType) -> int:
    return max(1, sum(_field_bytes(f.dataType) for f in schema.fields))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking its size.

    The check counts the rows (one cheap job over a side that is expected to be small)
    and multiplies by a width estimate from the schema. A side over the limit is
    returned unhinted, so the planner falls back to a shuffle join.
    """
    limit_rows = max_bytes // row_bytes(df.schema)
    n = df.limit(limit_rows + 1).count()
    return F.broadcast(df) if n <= limit_rows else df


# Rows that a task sums up under several keys at once: their sums, one per row and key at worst, fit its memory.
ROWS_PER_PART = 500_000


def in_parts(df: DataFrame, keys: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``df`` in parts of about ``rows_per_part`` rows, equal ``keys`` together, however large the files are that it is read from."""
    parts = -(-df.count() // rows_per_part)
    return df.repartition(parts, *keys) if parts > 1 else df


# Texts come back as they were written, spaces, quotes and line breaks included; a missing value is an empty field.
CSV_OPTIONS = {
    "header": True, "emptyValue": "", "nullValue": "", "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# A file whose texts may hold line breaks is read by one task.
CSV_FILE_ROWS = 1_000_000


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header. Times without a zone are written as yyyy-MM-dd HH:mm:ss, with a fraction if any."""
    times = {f.name: F.col(f.name).cast("string") for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    rows = df.withColumns(times) if times else df
    rows.write.mode("errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_csv_table` wrote, typed by ``schema``."""
    texts = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType) for f in schema.fields])
    rows = spark.read.schema(texts).options(**CSV_OPTIONS, multiLine=True).csv(path)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
