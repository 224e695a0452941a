"""DuckDB statements that state what the feature and table jobs return.

The date expressions follow the loaders: trimmed yyyy-MM-dd text, a day-zero check-in
repaired to 2015-12-31, anything else invalid set to null, and 1970-01-01 for a missing
date in the model features.
"""

from staypick import schema as S

CHECKIN_SQL = (
    "CASE WHEN trim(srch_ci) LIKE '%00' THEN DATE '2015-12-31' "
    "ELSE CAST(try_strptime(trim(srch_ci), '%Y-%m-%d') AS DATE) END"
)
CHECKOUT_SQL = "CAST(try_strptime(trim(srch_co), '%Y-%m-%d') AS DATE)"


def _typed_select(names: list[str]) -> str:
    parts = []
    for n in names:
        if n == "srch_ci":
            parts.append(f"{CHECKIN_SQL} AS srch_ci")
        elif n == "srch_co":
            parts.append(f"{CHECKOUT_SQL} AS srch_co")
        else:
            parts.append(n)
    return ", ".join(parts)


SEARCH_LOG_LOAD_SQL = f"SELECT {_typed_select(S.SEARCH_NAMES)} FROM searches"

QUERY_LOG_LOAD_SQL = f"SELECT {_typed_select(S.QUERY_NAMES)} FROM search_queries"

AFFINITY_LONG_SQL = """
WITH counts AS (
    SELECT srch_destination_id, hotel_country, hotel_market, hotel_cluster,
           CAST(sum(is_booking) AS BIGINT) AS bookings, CAST(count(*) AS BIGINT) AS events
    FROM searches
    WHERE srch_destination_id IS NOT NULL AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL
    GROUP BY ALL
),
scored AS (SELECT *, 0.85 * bookings + 0.15 * events AS score FROM counts)
SELECT srch_destination_id, hotel_country, hotel_market, hotel_cluster, bookings, events,
       CAST(score AS DOUBLE) AS score,
       CASE WHEN sum(bookings) OVER w = 0 THEN NULL
            ELSE CAST(bookings AS DOUBLE) / CAST(sum(bookings) OVER w AS DOUBLE) END AS booking_share,
       CAST(events AS DOUBLE) / CAST(sum(events) OVER w AS DOUBLE) AS event_share,
       CAST(score AS DOUBLE) / CAST(sum(score) OVER w AS DOUBLE) AS score_share
FROM scored
WINDOW w AS (PARTITION BY srch_destination_id, hotel_country, hotel_market)
"""

_DATE_FEATURES = """
    CAST(coalesce(co, DATE '1970-01-01') - coalesce(ci, DATE '1970-01-01') AS DOUBLE),
    (epoch_us(CAST(coalesce(ci, DATE '1970-01-01') AS TIMESTAMP)) - epoch_us(date_time)) / 86400000000.0,
    CAST(month(coalesce(ci, DATE '1970-01-01')) AS DOUBLE),
    CAST(day(coalesce(ci, DATE '1970-01-01')) AS DOUBLE),
    CAST(month(date_time) AS DOUBLE),
    CAST(day(date_time) AS DOUBLE),
    CAST(hour(date_time) AS DOUBLE)"""

DATE_FEATURES_SQL = f"""
WITH q AS (SELECT id, date_time, {CHECKIN_SQL} AS ci, {CHECKOUT_SQL} AS co FROM search_queries)
SELECT id,
    CAST(coalesce(co, DATE '1970-01-01') - coalesce(ci, DATE '1970-01-01') AS DOUBLE) AS srch_duration,
    (epoch_us(CAST(coalesce(ci, DATE '1970-01-01') AS TIMESTAMP)) - epoch_us(date_time)) / 86400000000.0 AS time_to_ci,
    CAST(month(coalesce(ci, DATE '1970-01-01')) AS INTEGER) AS ci_month,
    CAST(day(coalesce(ci, DATE '1970-01-01')) AS INTEGER) AS ci_day,
    CAST(month(date_time) AS INTEGER) AS bk_month,
    CAST(day(date_time) AS INTEGER) AS bk_day,
    CAST(hour(date_time) AS INTEGER) AS bk_hour
FROM q
"""

_LOG_LIST = ", ".join(f"coalesce(CAST(r.{c} AS DOUBLE), 0.0)" for c in S.LOG_FEATURES)
_DEST_LIST = ", ".join(f"d.{c}" for c in S.DESTINATION_FEATURES)


def _feature_sql(rows_cte: str, select_head: str, select_tail: str = "") -> str:
    return f"""
WITH counts AS (
    SELECT srch_destination_id, hotel_country, hotel_market, hotel_cluster,
           0.85 * sum(is_booking) + 0.15 * count(*) AS score
    FROM searches
    WHERE srch_destination_id IS NOT NULL AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, CAST(score AS DOUBLE) / CAST(sum(score) OVER (PARTITION BY srch_destination_id, hotel_country, hotel_market) AS DOUBLE) AS s
    FROM counts
),
aff AS (
    SELECT srch_destination_id, hotel_country, hotel_market,
           list_transform(range(100), lambda i: coalesce(
               list_extract(list_filter(list({{'l': hotel_cluster, 's': s}}), lambda p: p.l = i), 1).s, 0.0)) AS vec
    FROM shares GROUP BY ALL
),
{rows_cte}
SELECT {select_head},
    list_concat(list_concat(list_concat(
        [{_LOG_LIST}],
        CASE WHEN d.srch_destination_id IS NULL THEN list_transform(range(149), lambda i: 0.0) ELSE [{_DEST_LIST}] END),
        coalesce(a.vec, list_transform(range(100), lambda i: 0.0))),
        [{_DATE_FEATURES.replace('co,', 'r.co,').replace('ci,', 'r.ci,').replace('date_time', 'r.date_time')}]) AS features{select_tail}
FROM r
LEFT JOIN destinations d ON d.srch_destination_id = r.srch_destination_id
LEFT JOIN aff a ON a.srch_destination_id = r.srch_destination_id AND a.hotel_country = r.hotel_country
     AND a.hotel_market = r.hotel_market
"""


FEATURE_MATRIX_SQL = _feature_sql(
    f"r AS (SELECT *, {CHECKIN_SQL} AS ci, {CHECKOUT_SQL} AS co FROM search_queries)", "r.id"
)

TRAINING_FEATURE_ROWS_SQL = _feature_sql(
    f"r AS (SELECT *, {CHECKIN_SQL} AS ci, {CHECKOUT_SQL} AS co FROM searches WHERE is_booking = 1)",
    "",
    ", r.hotel_cluster AS label",
).replace("SELECT ,", "SELECT")

MISSING_DESTINATION_FEATURES_SQL = """
WITH s AS (SELECT srch_destination_id, count(*) AS n FROM searches WHERE srch_destination_id IS NOT NULL GROUP BY ALL),
q AS (SELECT srch_destination_id, count(*) AS n FROM search_queries WHERE srch_destination_id IS NOT NULL GROUP BY ALL),
used AS (
    SELECT coalesce(s.srch_destination_id, q.srch_destination_id) AS srch_destination_id,
           CAST(coalesce(s.n, 0) AS BIGINT) AS search_rows, CAST(coalesce(q.n, 0) AS BIGINT) AS query_rows
    FROM s FULL JOIN q ON s.srch_destination_id = q.srch_destination_id
)
SELECT * FROM used WHERE srch_destination_id NOT IN (SELECT srch_destination_id FROM destinations)
"""

STRATIFIED_HOLDOUT_SPLIT_SQL = """
WITH counts AS (
    SELECT hotel_cluster, count(*) AS n FROM searches WHERE is_booking = 1 GROUP BY ALL
),
quota AS (
    SELECT *, n * 20 // 100 AS base, n * 20 % 100 AS frac FROM counts
),
extra AS (
    SELECT CAST(ceil(sum(n) * 20 / 100.0) AS BIGINT) - sum(base) AS e FROM quota
),
ranked AS (
    SELECT q.*, row_number() OVER (ORDER BY frac DESC, hotel_cluster) AS er FROM quota q
)
SELECT hotel_cluster, CAST(n AS BIGINT) AS rows,
       CAST(base + CASE WHEN er <= (SELECT e FROM extra) AND frac > 0 THEN 1 ELSE 0 END AS BIGINT) AS held_out,
       CAST(n - base - CASE WHEN er <= (SELECT e FROM extra) AND frac > 0 THEN 1 ELSE 0 END AS BIGINT) AS kept
FROM ranked
"""

# Stored-order jobs read the history with its file row numbers: {searches_path} is the
# parquet path, read directly so that the row position is the stored one.
_ORDERED = "read_parquet('{searches_path}', file_row_number = true)"

SHARD_LABEL_COVERAGE_SQL = f"""
SELECT CAST(file_row_number // {{shard_rows}} AS INTEGER) AS shard, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_booking = 1) AS BIGINT) AS bookings,
       CAST(count(DISTINCT hotel_cluster) FILTER (WHERE is_booking = 1) AS INTEGER) AS booking_clusters,
       count(DISTINCT hotel_cluster) FILTER (WHERE is_booking = 1) = 100 AS eligible
FROM {_ORDERED}
GROUP BY 1
"""

TRAINING_ROW_CAP_SQL = f"""
SELECT * EXCLUDE (file_row_number) FROM {_ORDERED}
WHERE file_row_number < {{cap}} AND is_booking = 1
"""

_NULL_COUNTS = ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_{c}" for c in S.SEARCH_NAMES
)

SEARCH_LOG_QUALITY_COUNTS_SQL = f"""
WITH s AS (SELECT * FROM {_ORDERED}),
stats AS (
    SELECT count(*) AS rows_n,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_row_number) FROM s)) AS distinct_n,
           count(*) FILTER (WHERE srch_ci IS NOT NULL AND trim(srch_ci) LIKE '%00') AS day00,
           count(*) FILTER (WHERE srch_ci IS NOT NULL AND try_strptime(trim(srch_ci), '%Y-%m-%d') IS NULL) AS ci_bad,
           count(*) FILTER (WHERE srch_co IS NOT NULL AND try_strptime(trim(srch_co), '%Y-%m-%d') IS NULL) AS co_bad,
           count(*) FILTER (WHERE try_strptime(trim(srch_co), '%Y-%m-%d') < try_strptime(trim(srch_ci), '%Y-%m-%d')) AS co_before
    FROM s
),
late AS (
    SELECT count(*) AS n FROM (
        SELECT date_time < lag(date_time) OVER (ORDER BY file_row_number) AS is_late FROM s
    ) WHERE is_late
),
nulls AS (SELECT {_NULL_COUNTS} FROM s)
SELECT * FROM (VALUES
    ('rows', (SELECT CAST(rows_n AS BIGINT) FROM stats)),
    ('repeated_rows', (SELECT CAST(rows_n - distinct_n AS BIGINT) FROM stats)),
    ('checkin_day_00', (SELECT CAST(day00 AS BIGINT) FROM stats)),
    ('checkin_invalid', (SELECT CAST(ci_bad AS BIGINT) FROM stats)),
    ('checkout_invalid', (SELECT CAST(co_bad AS BIGINT) FROM stats)),
    ('checkout_before_checkin', (SELECT CAST(co_before AS BIGINT) FROM stats)),
    ('late_rows', (SELECT CAST(n AS BIGINT) FROM late))
) v("check", n)
UNION ALL
SELECT "check", n FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME "check" VALUE n)
"""

DISTANCE_TALLY_UPSERT_SQL = """
SELECT user_location_city, orig_destination_distance, hotel_cluster,
       CAST(sum((year(date_time) - 2012) * 12 + (month(date_time) - 12)) AS DOUBLE) AS score,
       CAST(count(*) AS BIGINT) AS rows
FROM searches
WHERE user_location_city IS NOT NULL AND orig_destination_distance IS NOT NULL
GROUP BY ALL
"""

AFFINITY_UPSERT_SQL = """
WITH counts AS (
    SELECT srch_destination_id, hotel_country, hotel_market, hotel_cluster,
           CAST(sum(is_booking) AS BIGINT) AS bookings, CAST(count(*) AS BIGINT) AS events
    FROM searches
    WHERE srch_destination_id IS NOT NULL AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL
    GROUP BY ALL
),
scored AS (SELECT *, 0.85 * bookings + 0.15 * events AS score FROM counts)
SELECT srch_destination_id, hotel_country, hotel_market, hotel_cluster, bookings, events,
       CAST(score AS DOUBLE) / CAST(sum(score) OVER (PARTITION BY srch_destination_id, hotel_country, hotel_market) AS DOUBLE)
           AS score_share
FROM scored
"""
