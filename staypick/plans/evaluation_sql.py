"""DuckDB statements that state what the holdout jobs of :mod:`staypick.plans.evaluation` return."""

from staypick.plans.rules_sql import rule_ctes

_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in (
        "date_time site_name posa_continent user_location_country user_location_region user_location_city "
        "orig_destination_distance user_id is_mobile is_package channel srch_ci srch_co srch_adults_cnt "
        "srch_children_cnt srch_rm_cnt srch_destination_id srch_destination_type_id is_booking cnt "
        "hotel_continent hotel_country hotel_market hotel_cluster"
    ).split()
)

# The seeded split: h from the md5 of the row's text, held out when h % 100 < 20, dense ids
# in ascending h then all columns.
SPLIT_CTES = f"""
hashed AS (
    SELECT *, ('0x' || substr(md5('42:' || coalesce(strftime(date_time, '%Y-%m-%d %H:%M:%S'), '') || ':'
                 || coalesce(CAST(user_id AS VARCHAR), '') || ':'
                 || coalesce(CAST(srch_destination_id AS VARCHAR), '') || ':'
                 || coalesce(CAST(hotel_cluster AS VARCHAR), '')), 1, 8))::BIGINT AS h
    FROM searches
),
hist AS (SELECT * EXCLUDE (h) FROM hashed WHERE h % 100 >= 20),
held AS (
    SELECT CAST(row_number() OVER (ORDER BY h, {_ORDER}) - 1 AS BIGINT) AS id, * EXCLUDE (h)
    FROM hashed WHERE h % 100 < 20
),
held_queries AS (SELECT * EXCLUDE (is_booking, cnt, hotel_cluster) FROM held),
held_booking_queries AS (SELECT * EXCLUDE (is_booking, cnt, hotel_cluster) FROM held WHERE is_booking = 1),
"""

HOLDOUT_SPLIT_SQL = "WITH " + SPLIT_CTES.rstrip().rstrip(",") + """
SELECT * EXCLUDE (is_booking, cnt, hotel_cluster), hotel_cluster FROM held
"""

_RR = "CASE WHEN list_position(list_transform(c.kept, lambda s: s.label), held.hotel_cluster) > 0 " \
      "THEN 1.0 / list_position(list_transform(c.kept, lambda s: s.label), held.hotel_cluster) ELSE 0.0 END"

RULE_HOLDOUT_EVALUATION_SQL = "WITH " + SPLIT_CTES + rule_ctes("hist", "held_queries") + f"""
SELECT CAST(count(*) AS BIGINT) AS queries,
       CAST(count(*) FILTER (WHERE len(c.kept) > 0) AS BIGINT) AS matched,
       coalesce(avg({_RR}), 0.0) AS map5
FROM cascade c JOIN held ON held.id = c.id
"""

RULE_HOLDOUT_BOOKINGS_EVALUATION_SQL = "WITH " + SPLIT_CTES + rule_ctes("hist", "held_booking_queries") + f"""
SELECT CAST(count(*) AS BIGINT) AS queries,
       CAST(count(*) FILTER (WHERE len(c.kept) > 0) AS BIGINT) AS matched,
       coalesce(avg({_RR}), 0.0) AS map5
FROM cascade c JOIN held ON held.id = c.id
"""

MAP5_BY_FIRST_TIER_SQL = "WITH " + SPLIT_CTES + rule_ctes("hist", "held_queries") + f""",
scored AS (
    SELECT coalesce(c.kept[1].tier, 'none') AS first_tier, {_RR} AS rr
    FROM cascade c JOIN held ON held.id = c.id
)
SELECT g.first_tier, CAST(count(s.rr) AS BIGINT) AS queries, coalesce(avg(s.rr), 0.0) AS map5
FROM (VALUES ('A'), ('B'), ('C'), ('none')) g(first_tier) LEFT JOIN scored s ON s.first_tier = g.first_tier
GROUP BY g.first_tier
"""

TIER_A_HOLDOUT_MAP5_SQL = "WITH " + SPLIT_CTES + rule_ctes("hist", "held_queries") + """
SELECT CAST(count(*) AS BIGINT) AS queries,
       CAST(count(*) FILTER (WHERE len(p.la) > 0) AS BIGINT) AS matched,
       CAST(coalesce(sum(len(p.la)), 0) AS BIGINT) AS labels,
       coalesce(avg(CASE WHEN list_position(p.la, held.hotel_cluster) > 0
                         THEN 1.0 / list_position(p.la, held.hotel_cluster) ELSE 0.0 END), 0.0) AS map5
FROM probed p JOIN held ON held.id = p.id
"""

POPULARITY_HOLDOUT_MAP5_SQL = "WITH " + SPLIT_CTES + """
top AS (
    SELECT list(hotel_cluster ORDER BY n DESC, hotel_cluster) AS labels FROM (
        SELECT hotel_cluster, count(*) AS n FROM hist WHERE is_booking = 1
        GROUP BY hotel_cluster ORDER BY n DESC, hotel_cluster LIMIT 5
    )
)
SELECT array_to_string(top.labels, ' ') AS top5,
       coalesce(avg(CASE WHEN list_position(top.labels, held.hotel_cluster) > 0
                         THEN 1.0 / list_position(top.labels, held.hotel_cluster) ELSE 0.0 END), 0.0) AS map5
FROM held, top
GROUP BY top.labels
"""
