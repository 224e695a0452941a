"""Typed loading of the search history and the query log by one declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staypick import schema as S
from staypick.functions.dates import parse_checkin, parse_date
from staypick.session import broadcast_if_small, new_output_dir, write_table

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def read_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed search history from CSV files that each start with a header line.

    Columns are matched by header name in every file, so their order may differ. Empty fields are
    null. A file without exactly the declared columns, a record with another number of fields or a
    value of another type makes the job fail; unreadable check-in and check-out texts become null.
    Quoted texts may hold line breaks, so a file is read by one task.
    """
    fields = [f"_c{i}" for i in range(len(S.SEARCH_NAMES))]
    options = {"header": False, "multiLine": True, "mode": "FAILFAST", "escape": '"', "columnPruning": False}
    raw = spark.read.options(**options).schema(", ".join(f"{c} string" for c in fields)).csv(path)
    records = raw.select(F.array(*fields).alias("values"), F.col("_metadata.file_path").alias("file"))
    is_header = F.sort_array("values") == F.array(*[F.lit(n) for n in sorted(S.SEARCH_NAMES)])
    # Where each declared column stands, found once per file and written, as finding the headers reads all files.
    places = F.array(*[F.array_position(F.first("values"), name).cast("int") - 1 for name in S.SEARCH_NAMES])
    headers = write_table(records.where(is_header).groupBy("file").agg(places.alias("places")), new_output_dir(spark, "csv-headers"))
    rows = records.where(~F.coalesce(is_header, F.lit(False))).join(broadcast_if_small(headers), "file", "left")
    known = F.coalesce("places", F.raise_error(F.concat(F.lit("no header with the declared columns in "), "file")).cast("array<int>"))
    placed = rows.select("values", known.alias("places"))
    by_name = placed.select(*[F.get("values", F.col("places")[i]).alias(name) for i, name in enumerate(S.SEARCH_NAMES)])

    def typed(name: str, kind: T.DataType) -> Column:
        text = F.nullif(F.col(name), F.lit(""))
        value = text.try_cast(kind)
        bad = F.raise_error(F.concat(F.lit(f"{name} can't be read: "), text)).cast(kind)
        return F.when(text.isNotNull() & value.isNull(), bad).otherwise(value).alias(name)

    return load_search_log(by_name.select(*[typed(name, kind) for name, kind in S.SEARCH_COLUMNS]))


def apply_schema(raw: DataFrame, columns: list[tuple[str, T.DataType]], parse_dates: bool = True) -> DataFrame:
    """Select the declared columns by name and cast them; extra numeric columns pass through.

    Fails when a declared column is missing. With ``parse_dates`` the check-in and
    check-out texts become dates: trimmed, a day-zero check-in repaired, anything that is
    not a valid yyyy-MM-dd date set to null.
    """
    present = set(raw.columns)
    missing = [n for n, _ in columns if n not in present]
    if missing:
        raise ValueError(f"log is missing declared columns: {', '.join(missing)}")
    declared = {n for n, _ in columns}
    out = []
    for name, dtype in columns:
        c = F.col(name)
        if parse_dates and name == S.CHECK_IN:
            out.append(parse_checkin(c.cast("string")).alias(name))
        elif parse_dates and name == S.CHECK_OUT:
            out.append(parse_date(c.cast("string")).alias(name))
        else:
            out.append(c.cast(dtype).alias(name))
    extras = [
        F.col(f.name)
        for f in raw.schema.fields
        if f.name not in declared and isinstance(f.dataType, _NUMERIC)
    ]
    return raw.select(*out, *extras)


def load_search_log(raw: DataFrame, parse_dates: bool = True) -> DataFrame:
    """The history log typed by the declared schema, row for row."""
    return apply_schema(raw, S.SEARCH_COLUMNS, parse_dates)


def check_unique_ids(df: DataFrame, id_col: str = S.QUERY_ID) -> None:
    """Fail when an id is null or occurs twice (one aggregate over the ids)."""
    bad = (
        df.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(id_col).isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"query ids must be unique and non-null; offending id: {bad[0][id_col]!r}")


def load_query_log(raw: DataFrame, parse_dates: bool = True, validate: bool = True) -> DataFrame:
    """The query log typed by the declared schema; fails on a null or repeated id."""
    typed = apply_schema(raw, S.QUERY_COLUMNS, parse_dates)
    if validate:
        check_unique_ids(typed)
    return typed
