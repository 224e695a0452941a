"""DuckDB statements that state what the rule jobs return, over tables named as stored.

They are the independent check of the Spark jobs in :mod:`staypick.plans.rules`: same
filters, weights (in exact tenths), ranks and ties, written as plain SQL.
"""

# Shared common table expressions: weighted history, the three tallies, the seen set,
# per-key top lists, the probed queries and the cascade.
def rule_ctes(history: str = "searches", queries: str = "search_queries") -> str:
    """The cascade's common table expressions over the named history and query relations."""
    return _RULE_CTES.replace("{history}", history).replace("{queries}", queries)


_RULE_CTES = """
weighted AS (
    SELECT user_location_city AS city, orig_destination_distance AS dist, user_id AS usr,
           srch_destination_id AS dest, hotel_country AS country, hotel_market AS market,
           hotel_cluster AS label,
           CAST((year(date_time) - 2012) * 12 + (month(date_time) - 12) AS BIGINT) AS m,
           CAST((year(date_time) - 2012) * 12 + (month(date_time) - 12) AS BIGINT)
             * CAST((year(date_time) - 2012) * 12 + (month(date_time) - 12) AS BIGINT)
             * (30 + 176 * CAST(is_booking AS BIGINT)) AS w10
    FROM {history}
),
tally_a AS (
    SELECT city, dist, label, SUM(m) AS units FROM weighted
    WHERE city IS NOT NULL AND dist IS NOT NULL GROUP BY ALL
),
tally_b AS (
    SELECT usr, city, dest, country, market, label, SUM(w10) AS units FROM weighted
    WHERE dist IS NULL AND city IS NOT NULL AND usr IS NOT NULL AND dest IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
),
tally_c AS (
    SELECT usr, dest, country, market, label, SUM(w10) AS units FROM weighted
    WHERE city IS NOT NULL AND dist IS NOT NULL AND usr IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
),
seen AS (
    SELECT DISTINCT usr, city, dest, country, market FROM weighted
    WHERE city IS NOT NULL AND dist IS NOT NULL AND usr IS NOT NULL AND dest IS NOT NULL AND country IS NOT NULL
),
ranked_a AS (
    SELECT *, row_number() OVER (PARTITION BY city, dist ORDER BY units DESC, CAST(label AS VARCHAR)) AS rank
    FROM tally_a
),
ranked_b AS (
    SELECT *, row_number() OVER (PARTITION BY usr, city, dest, country, market
                                 ORDER BY units DESC, CAST(label AS VARCHAR)) AS rank
    FROM tally_b
),
ranked_c AS (
    SELECT *, row_number() OVER (PARTITION BY usr, dest, country, market
                                 ORDER BY units DESC, CAST(label AS VARCHAR)) AS rank
    FROM tally_c
),
top_a AS (SELECT city, dist, list(label ORDER BY rank) AS labels FROM ranked_a WHERE rank <= 5 GROUP BY ALL),
top_b AS (SELECT usr, city, dest, country, market, list(label ORDER BY rank) AS labels FROM ranked_b WHERE rank <= 4 GROUP BY ALL),
top_c AS (SELECT usr, dest, country, market, list(label ORDER BY rank) AS labels FROM ranked_c WHERE rank <= 4 GROUP BY ALL),
q AS (
    SELECT id, user_location_city AS city, orig_destination_distance AS dist, user_id AS usr,
           srch_destination_id AS dest, hotel_country AS country, hotel_market AS market
    FROM {queries}
),
probed AS (
    SELECT q.id,
           coalesce(a.labels, []::INTEGER[]) AS la,
           CASE WHEN q.dist IS NULL THEN coalesce(b.labels, []::INTEGER[]) ELSE []::INTEGER[] END AS lb,
           CASE WHEN s.usr IS NULL AND s.dest IS NULL THEN coalesce(c.labels, []::INTEGER[]) ELSE []::INTEGER[] END AS lc
    FROM q
    LEFT JOIN top_a a ON q.city = a.city AND q.dist = a.dist
    LEFT JOIN top_b b ON q.dist IS NULL AND q.usr IS NOT DISTINCT FROM b.usr AND q.city IS NOT DISTINCT FROM b.city
         AND q.dest IS NOT DISTINCT FROM b.dest AND q.country IS NOT DISTINCT FROM b.country
         AND q.market IS NOT DISTINCT FROM b.market
    LEFT JOIN seen s ON q.usr IS NOT DISTINCT FROM s.usr AND q.city IS NOT DISTINCT FROM s.city
         AND q.dest IS NOT DISTINCT FROM s.dest AND q.country IS NOT DISTINCT FROM s.country
         AND q.market IS NOT DISTINCT FROM s.market
    LEFT JOIN top_c c ON q.usr IS NOT DISTINCT FROM c.usr AND q.dest IS NOT DISTINCT FROM c.dest
         AND q.country IS NOT DISTINCT FROM c.country AND q.market IS NOT DISTINCT FROM c.market
),
tagged AS (
    SELECT id, la, lb, lc,
           list_concat(list_concat(list_transform(la, lambda x: {'label': x, 'tier': 'A'}),
                                   list_transform(lb, lambda x: {'label': x, 'tier': 'B'})),
                       list_transform(lc, lambda x: {'label': x, 'tier': 'C'})) AS tg
    FROM probed
),
cascade AS (
    SELECT id, la, lb, lc,
           list_slice(list_filter(tg, lambda s, i: list_position(list_transform(tg, lambda t: t.label), s.label) = i), 1, 5) AS kept
    FROM tagged
)
"""

RULE_CTES = rule_ctes()

MONTH_RECENCY_WEIGHTS_SQL = """
SELECT date_time, is_booking,
       CAST((year(date_time) - 2012) * 12 + (month(date_time) - 12) AS INTEGER) AS month_index,
       CAST(((year(date_time) - 2012) * 12 + (month(date_time) - 12))
            * ((year(date_time) - 2012) * 12 + (month(date_time) - 12))
            * (30 + 176 * is_booking) AS BIGINT) / 10.0 AS recency_weight
FROM searches
"""

DISTANCE_TALLY_TOP5_SQL = "WITH " + RULE_CTES + """
SELECT city AS user_location_city, dist AS orig_destination_distance, CAST(rank AS INTEGER) AS rank,
       label AS hotel_cluster, CAST(units AS DOUBLE) AS score
FROM ranked_a WHERE rank <= 5
"""

MISSING_DISTANCE_TALLY_TOP4_SQL = "WITH " + RULE_CTES + """
SELECT usr AS user_id, city AS user_location_city, dest AS srch_destination_id, country AS hotel_country,
       market AS hotel_market, CAST(rank AS INTEGER) AS rank, label AS hotel_cluster, units / 10.0 AS score
FROM ranked_b WHERE rank <= 4
"""

USER_DESTINATION_TALLY_TOP4_SQL = "WITH " + RULE_CTES + """
SELECT usr AS user_id, dest AS srch_destination_id, country AS hotel_country, market AS hotel_market,
       CAST(rank AS INTEGER) AS rank, label AS hotel_cluster, units / 10.0 AS score
FROM ranked_c WHERE rank <= 4
"""

SEEN_CONTEXT_KEYS_SQL = "WITH " + RULE_CTES + """
SELECT usr AS user_id, city AS user_location_city, dest AS srch_destination_id, country AS hotel_country,
       market AS hotel_market
FROM seen
"""

TIER_A_DISTANCE_MATCH_SQL = "WITH " + RULE_CTES + """
SELECT id, array_to_string(la, ' ') AS hotel_cluster FROM probed
"""

TIER_B_MISSING_DISTANCE_MATCH_SQL = "WITH " + RULE_CTES + """
SELECT id, array_to_string(lb, ' ') AS hotel_cluster FROM probed
"""

TIER_C_OTHER_CITY_MATCH_SQL = "WITH " + RULE_CTES + """
SELECT id, array_to_string(lc, ' ') AS hotel_cluster FROM probed
"""

MATCH_CASCADE_LONG_SQL = "WITH " + RULE_CTES + """
SELECT id, CAST(unnest(generate_series(1, len(kept))) AS INTEGER) AS rank,
       unnest(list_transform(kept, lambda s: s.label)) AS hotel_cluster,
       unnest(list_transform(kept, lambda s: s.tier)) AS tier
FROM cascade WHERE len(kept) > 0
"""

TIER_CONTRIBUTION_SQL = "WITH " + RULE_CTES + """, long AS (
    SELECT id, unnest(list_transform(kept, lambda s: s.tier)) AS tier FROM cascade WHERE len(kept) > 0
)
SELECT t.tier, CAST(count(l.id) AS BIGINT) AS labels, CAST(count(DISTINCT l.id) AS BIGINT) AS queries
FROM (VALUES ('A'), ('B'), ('C')) t(tier) LEFT JOIN long l ON l.tier = t.tier
GROUP BY t.tier
"""

RULE_RECOMMENDER_SQL = "WITH " + RULE_CTES + """
SELECT id, array_to_string(list_transform(kept, lambda s: s.label), ' ') AS hotel_cluster FROM cascade
"""
RULE_COVERAGE_BY_DESTINATION_SQL = "WITH " + RULE_CTES + """
SELECT q.srch_destination_id,
       CAST(count(*) AS BIGINT) AS queries,
       CAST(count(*) FILTER (WHERE len(c.kept) > 0) AS BIGINT) AS answered,
       CAST(count(*) FILTER (WHERE c.kept[1].tier = 'A') AS BIGINT) AS first_a,
       CAST(count(*) FILTER (WHERE c.kept[1].tier = 'B') AS BIGINT) AS first_b,
       CAST(count(*) FILTER (WHERE c.kept[1].tier = 'C') AS BIGINT) AS first_c
FROM cascade c JOIN search_queries q ON q.id = c.id
GROUP BY q.srch_destination_id
"""
