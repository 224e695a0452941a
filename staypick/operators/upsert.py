"""Merging batches of new history into stored sum tables.

A stored table holds additive measures per key. Every merge writes a new version of the table
and then commits it with one manifest row that names the batch and the version. A run that stops
before the commit leaves the old version in force, so the batch can simply be merged again;
merging a recorded batch is a no-op. Older versions stay readable for jobs that still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staypick.session import write_table

MANIFEST = "number int, batch string, version string"

def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of its Hadoop file system (no parquet footer is read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


class SumTable:
    """A stored table of additive ``measures`` per ``keys``, merged batch by batch.

    ``derive`` computes a second table from the sums; it is committed together with them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        measures: Sequence[str],
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.measures = list(measures)
        self.derive = derive

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def _commits(self) -> list[Row]:
        """One row per merged batch, in order."""
        if not _exists(self.spark, self.manifest_path):
            return []
        return self.spark.read.schema(MANIFEST).parquet(self.manifest_path).orderBy("number").collect()

    def merged(self) -> set[str]:
        """Names of merged batches."""
        return {r["batch"] for r in self._commits()}

    def _read(self, part: str) -> DataFrame:
        commits = self._commits()
        if not commits:
            raise ValueError(f"nothing has been merged into {self.root}")
        return self.spark.read.parquet(f"{self.root}/{commits[-1]['version']}/{part}")

    def table(self) -> DataFrame:
        return self._read("sums")

    def derived(self) -> DataFrame:
        return self._read("derived")

    def merge(self, batch_sums: DataFrame, name: str) -> bool:
        """Add ``batch_sums`` (keys and measures); False if ``name`` was merged before."""
        commits = self._commits()
        if name in {r["batch"] for r in commits}:
            return False
        rows = batch_sums.select(*self.keys, *self.measures)
        if commits:
            rows = rows.unionByName(self.table())
        version = f"version-{uuid.uuid4().hex[:12]}"
        sums = write_table(
            rows.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures]), f"{self.root}/{version}/sums"
        )
        if self.derive:
            write_table(self.derive(sums), f"{self.root}/{version}/derived")
        self._commit(len(commits), name, version)
        return True

    def _commit(self, number: int, name: str, version: str) -> None:
        entry = self.spark.createDataFrame([(number, name, version)], MANIFEST)
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)


MONTH = "_month"


def stage_by_month(log: DataFrame, time_col: str, path: str) -> DataFrame:
    """Write the log once, partitioned by calendar month, and return it read back.

    Each monthly batch is then one partition read (partition pruning) instead of a filter
    over the whole log.
    """
    staged = log.withColumn(MONTH, F.date_format(F.col(time_col), "yyyy-MM"))
    staged.write.mode("overwrite").partitionBy(MONTH).parquet(path)
    return log.sparkSession.read.parquet(path)


def staged_months(staged: DataFrame) -> list[str]:
    """The month partitions present, in order (one row per month)."""
    return [r[MONTH] for r in staged.select(MONTH).distinct().orderBy(MONTH).collect() if r[MONTH] is not None]


def month_starts(log: DataFrame, time_col: str) -> list[dt.date]:
    """First days of the calendar months present, in order (one row per month)."""
    months = log.select(F.trunc(F.col(time_col), "month").alias("m")).distinct().orderBy("m").collect()
    return [r["m"] for r in months if r["m"] is not None]


def month_batch(log: DataFrame, time_col: str, start: dt.date) -> DataFrame:
    """Rows of one calendar month, as a range filter the parquet scan can push down."""
    nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    lo = F.lit(f"{start.year:04d}-{start.month:02d}-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{nxt.year:04d}-{nxt.month:02d}-01 00:00:00").cast("timestamp_ntz")
    return log.where((F.col(time_col) >= lo) & (F.col(time_col) < hi))
