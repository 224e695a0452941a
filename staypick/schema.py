"""Column names, declared schemas and fixed sizes shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

NUM_CLASSES = 100
LIST_LENGTH = 5

LABEL = "hotel_cluster"
BOOKING = "is_booking"
EVENT_TIME = "date_time"
CHECK_IN = "srch_ci"
CHECK_OUT = "srch_co"
CITY = "user_location_city"
DIST = "orig_destination_distance"
USER = "user_id"
DEST = "srch_destination_id"
COUNTRY = "hotel_country"
MARKET = "hotel_market"
QUERY_ID = "id"

# The history log in table order: 24 columns.
SEARCH_COLUMNS: list[tuple[str, T.DataType]] = [
    ("date_time", T.TimestampNTZType()),
    ("site_name", T.IntegerType()),
    ("posa_continent", T.IntegerType()),
    ("user_location_country", T.IntegerType()),
    ("user_location_region", T.IntegerType()),
    ("user_location_city", T.IntegerType()),
    ("orig_destination_distance", T.DoubleType()),
    ("user_id", T.LongType()),
    ("is_mobile", T.IntegerType()),
    ("is_package", T.IntegerType()),
    ("channel", T.IntegerType()),
    ("srch_ci", T.StringType()),
    ("srch_co", T.StringType()),
    ("srch_adults_cnt", T.IntegerType()),
    ("srch_children_cnt", T.IntegerType()),
    ("srch_rm_cnt", T.IntegerType()),
    ("srch_destination_id", T.LongType()),
    ("srch_destination_type_id", T.IntegerType()),
    ("is_booking", T.IntegerType()),
    ("cnt", T.IntegerType()),
    ("hotel_continent", T.IntegerType()),
    ("hotel_country", T.IntegerType()),
    ("hotel_market", T.IntegerType()),
    ("hotel_cluster", T.IntegerType()),
]

# Columns a query does not carry: the outcome of the search.
OUTCOME_COLUMNS = ("is_booking", "cnt", "hotel_cluster")

# The query log: id, then the history columns without the outcome, in the same order.
QUERY_COLUMNS: list[tuple[str, T.DataType]] = [(QUERY_ID, T.LongType())] + [
    (n, t) for n, t in SEARCH_COLUMNS if n not in OUTCOME_COLUMNS
]

SEARCH_NAMES = [n for n, _ in SEARCH_COLUMNS]
QUERY_NAMES = [n for n, _ in QUERY_COLUMNS]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


SEARCH_SCHEMA = struct_of(SEARCH_COLUMNS)
QUERY_SCHEMA = struct_of(QUERY_COLUMNS)

# Model inputs taken straight from the log, in feature order.
LOG_FEATURES = [
    "site_name",
    "posa_continent",
    "user_location_country",
    "user_location_region",
    "user_location_city",
    "orig_destination_distance",
    "is_mobile",
    "is_package",
    "channel",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_rm_cnt",
    "srch_destination_id",
    "srch_destination_type_id",
    "hotel_continent",
    "hotel_country",
    "hotel_market",
]

DESTINATION_FEATURES = [f"d{i}" for i in range(1, 150)]

AFFINITY_FEATURES = [f"share_{c}" for c in range(NUM_CLASSES)]

DATE_FEATURES = [
    "srch_duration",
    "time_to_ci",
    "ci_month",
    "ci_day",
    "bk_month",
    "bk_day",
    "bk_hour",
]

FEATURE_NAMES = LOG_FEATURES + DESTINATION_FEATURES + AFFINITY_FEATURES + DATE_FEATURES

# A destination context: the key of the affinity table.
CONTEXT = [DEST, COUNTRY, MARKET]
