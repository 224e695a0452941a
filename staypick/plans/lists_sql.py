"""DuckDB statements that state what the probability and list jobs of :mod:`staypick.plans.lists` return."""

from staypick.plans.rules_sql import rule_ctes

_NORMALISED = """
distinct_rows AS (SELECT DISTINCT id, model, probs FROM model_probs),
normalised AS (
    SELECT id, model,
           list_transform(probs, lambda x: CASE WHEN s = 0 THEN 0.0 ELSE x / s END) AS p
    FROM (SELECT *, list_sum(list_transform(probs, lambda x: abs(x))) AS s FROM distinct_rows)
),
by_id AS (
    SELECT id,
           max(p) FILTER (WHERE model = 'forest') AS f,
           max(p) FILTER (WHERE model = 'boosted') AS b,
           max(p) FILTER (WHERE model = 'adaboost') AS a
    FROM normalised GROUP BY id
)"""


def _blend(wf: float, wb: float, wa: float) -> str:
    return f"""
blended AS (
    SELECT id, list_transform(range(100),
        lambda i: {wf} * f[i + 1] + {wb} * b[i + 1] + {wa} * a[i + 1]) AS probs
    FROM by_id
)"""


def _top5(col: str) -> str:
    return (
        f"list_transform(list_slice(list_sort(list_transform(range(len({col})), "
        f"lambda i: {{'v': -{col}[i + 1], 'i': i}})), 1, 5), lambda s: CAST(s.i AS INTEGER))"
    )


MODEL_PROBS_STORE_SQL = "SELECT DISTINCT id, model, probs FROM model_probs"

L1_NORMALISED_PROBS_SQL = "WITH " + _NORMALISED + "\nSELECT id, model, p AS probs FROM normalised"

WEIGHTED_BLEND_PROBS_SQL = "WITH " + _NORMALISED + "," + _blend(0.44, 0.55, 0.01) + "\nSELECT id, probs FROM blended"

MODEL_TOP5_LISTS_SQL = f"""
SELECT DISTINCT id, model, array_to_string({_top5('probs')}, ' ') AS hotel_cluster FROM model_probs
"""

MODEL_BLEND_LISTS_SQL = (
    "WITH " + _NORMALISED + "," + _blend(0.44, 0.55, 0.01)
    + f"\nSELECT id, array_to_string({_top5('probs')}, ' ') AS hotel_cluster FROM blended"
)

BLEND_AS_WRITTEN_LISTS_SQL = (
    "WITH " + _NORMALISED + "," + _blend(0.0, 0.55, 0.01)
    + f"\nSELECT id, array_to_string({_top5('probs')}, ' ') AS hotel_cluster FROM blended"
)

RANKED_LIST_PARSE_SQL = """
SELECT id, source,
       CAST(list_filter(string_split(coalesce(hotel_cluster, ''), ' '), lambda t: t <> '') AS INTEGER[]) AS labels
FROM prior_lists
"""

FINAL_LIST_MERGE_SQL = """
WITH paired AS (
    SELECT id,
           max(hotel_cluster) FILTER (WHERE source = 'rules') AS r,
           max(hotel_cluster) FILTER (WHERE source = 'models') AS m,
           count(*) FILTER (WHERE source = 'models') AS has_models
    FROM prior_lists GROUP BY id
),
tokens AS (
    SELECT id, list_concat(list_filter(string_split(coalesce(r, ''), ' '), lambda t: t <> ''),
                           list_filter(string_split(coalesce(m, ''), ' '), lambda t: t <> '')) AS t
    FROM paired WHERE has_models > 0
)
SELECT id, array_to_string(list_slice(list_filter(t, lambda x, i: list_position(t, x) = i), 1, 5), ' ') AS hotel_cluster
FROM tokens
"""

HYBRID_RECOMMENDER_SQL = (
    "WITH " + rule_ctes() + "," + _NORMALISED + "," + _blend(0.44, 0.55, 0.01) + f""",
model_lists AS (SELECT id, {_top5('probs')} AS ml FROM blended),
joined AS (
    SELECT c.id, list_concat(list_transform(c.kept, lambda s: s.label), m.ml) AS l
    FROM cascade c JOIN model_lists m ON m.id = c.id
)
SELECT id, array_to_string(list_slice(list_filter(l, lambda x, i: list_position(l, x) = i), 1, 5), ' ') AS hotel_cluster
FROM joined
"""
)
