"""DuckDB statements that state what the reports and holdout reports return."""

from staypick import schema as S
from staypick.plans.evaluation_sql import SPLIT_CTES
from staypick.plans.lists_sql import HYBRID_RECOMMENDER_SQL, MODEL_BLEND_LISTS_SQL
from staypick.plans.rules_sql import RULE_RECOMMENDER_SQL


def _shift(column: str) -> str:
    return f"""
SELECT '{column}' AS name,
       coalesce(sum(t) FILTER (WHERE v IS NULL), 0) / sum(t) AS training_nulls,
       coalesce(sum(q) FILTER (WHERE v IS NULL), 0) / sum(q) AS query_nulls,
       CAST(coalesce(sum(q) FILTER (WHERE v IS NOT NULL AND t = 0), 0) AS BIGINT) AS unseen_rows,
       sum(abs(t / (SELECT count(*) FROM searches WHERE is_booking = 1) - q / (SELECT count(*) FROM search_queries))) / 2 AS shift
FROM (SELECT v, CAST(sum(t) AS DOUBLE) AS t, CAST(sum(q) AS DOUBLE) AS q FROM (
        SELECT {column} AS v, 1 AS t, 0 AS q FROM searches WHERE is_booking = 1
        UNION ALL SELECT {column}, 0, 1 FROM search_queries) GROUP BY v)
"""


QUERY_SHIFT_REPORT_SQL = "\nUNION ALL\n".join(_shift(c) for c in [*S.LOG_FEATURES, S.USER])

_PARSED = "list_transform(list_filter(string_split(coalesce({0}, ''), ' '), lambda x: x <> ''), lambda x: CAST(x AS INTEGER))"


def _first_five(labels: str) -> str:
    """First occurrences of a list, five at most."""
    return f"list_slice(list_filter({labels}, lambda x, i: list_position({labels}, x) = i), 1, 5)"


_KINDS = ("rules", "models", "final")
_NEW = ", ".join(f"coalesce({_PARSED.format(k + '_now.hotel_cluster')}, []) AS {k}_new" for k in _KINDS)

PREDICTION_CHANGE_REPORT_SQL = f"""
WITH rules_now AS ({RULE_RECOMMENDER_SQL}), models_now AS ({MODEL_BLEND_LISTS_SQL}), final_now AS ({HYBRID_RECOMMENDER_SQL}),
texts AS (
    SELECT id, max(hotel_cluster) FILTER (WHERE source = 'rules') AS r, max(hotel_cluster) FILTER (WHERE source = 'models') AS m
    FROM prior_lists GROUP BY id
),
stored AS (SELECT id, {_PARSED.format('r')} AS r, {_PARSED.format('m')} AS m, list_concat({_PARSED.format('r')}, {_PARSED.format('m')}) AS b FROM texts),
prior AS (SELECT id, {_first_five('r')} AS rules, {_first_five('m')} AS models, {_first_five('b')} AS final FROM stored),
sides AS (
    SELECT q.id, p.rules, p.models, p.final, {_NEW}
    FROM search_queries q LEFT JOIN prior p ON p.id = q.id LEFT JOIN rules_now ON rules_now.id = q.id
    LEFT JOIN models_now ON models_now.id = q.id LEFT JOIN final_now ON final_now.id = q.id
),
pairs AS ({" UNION ALL ".join(f"SELECT '{k}' AS list, coalesce({k}, []) AS a, {k}_new AS b FROM sides" for k in _KINDS)})
SELECT list, count(*) AS queries, count(*) FILTER (WHERE len(a) > 0) AS answered_before,
       count(*) FILTER (WHERE len(b) > 0) AS answered_now, count(*) FILTER (WHERE a[1] = b[1]) AS same_first,
       count(*) FILTER (WHERE a = b) AS same_list, avg(len(list_intersect(a, b))) AS common_labels
FROM pairs GROUP BY list
"""

# Every booking is ranked on its own, against the counts with and without its row.
AFFINITY_LEAK_REPORT_SQL = "WITH " + SPLIT_CTES + """
counts AS (
    SELECT srch_destination_id AS d, hotel_country AS c, hotel_market AS m, hotel_cluster AS label,
           17 * sum(is_booking) + 3 * count(*) AS units, count(*) AS events
    FROM hist GROUP BY ALL
),
booked AS (
    SELECT row_number() OVER () AS n, * FROM (
        SELECT 'own_row_in' AS counted, 0 AS own, srch_destination_id AS d, hotel_country AS c, hotel_market AS m, hotel_cluster AS truth
        FROM hist WHERE is_booking = 1
        UNION ALL SELECT 'own_row_out', 1, srch_destination_id, hotel_country, hotel_market, hotel_cluster FROM hist WHERE is_booking = 1
        UNION ALL SELECT 'holdout', 0, srch_destination_id, hotel_country, hotel_market, hotel_cluster FROM held WHERE is_booking = 1
    )
),
ranked AS (
    SELECT n, label = truth AS hit,
           row_number() OVER (PARTITION BY n ORDER BY units - CASE WHEN label = truth THEN 20 * own ELSE 0 END DESC, label) AS place
    FROM booked JOIN counts USING (d, c, m)
    WHERE events > CASE WHEN label = truth THEN own ELSE 0 END
)
SELECT k.counted, count(b.n) AS bookings, coalesce(avg(CASE WHEN b.n IS NULL THEN NULL WHEN r.place <= 5 THEN 1.0 / r.place ELSE 0.0 END), 0.0) AS map5
FROM (VALUES ('own_row_in'), ('own_row_out'), ('holdout')) k(counted)
LEFT JOIN booked b ON b.counted = k.counted LEFT JOIN ranked r ON r.n = b.n AND r.hit
GROUP BY k.counted
"""

_TEXTS = ("srch_ci", "srch_co")


def _part(file: str, relation: str, held: set[str]) -> str:
    columns = [f"nullif({c}, '') AS {c}" if c in _TEXTS and c in held else c if c in held else f"NULL AS {c}" for c in ["id", *S.SEARCH_NAMES]]
    return f"SELECT '{file}' AS file, {', '.join(columns)} FROM {relation}"


HOLDOUT_CSV_EXPORT_SQL = "WITH " + SPLIT_CTES.rstrip().rstrip(",") + "\n" + "\nUNION ALL\n".join([
    _part("history", "hist", set(S.SEARCH_NAMES)),
    _part("validation", "held", {"id", *S.SEARCH_NAMES} - set(S.OUTCOME_COLUMNS)),
    _part("truth", "held", {"id", S.LABEL}),
])
