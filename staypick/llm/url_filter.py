"""Allow or block web addresses: fixed rules first, a classifier for everything else.

The classifier is a logistic regression on hashed character n-grams of host and path, fitted on
a small table of labelled addresses.

Defined cases: a null address, or one without ``://``, has an empty host and path and fits no
rule; repeated addresses are judged alike; if the labelled table lacks one of the two verdicts,
the other is given to all addresses without a rule, and ``allow`` if it is empty.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host and path prefix)
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower-cased) and ``path``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substr(`{url}`, instr(`{url}`, '://') + 3)")).otherwise(F.lit(""))
    return (
        pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
        .withColumn("host", F.translate(F.regexp_extract("_rest", r"^[^/?#]*", 0), UPPER, LOWER))
        .withColumn("path", F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1))
        .drop("_rest")
    )


def rule_column(rules=RULES) -> Column:
    """The longest rule that fits: a struct of its text and verdict, or null.

    ``rules`` is a short list kept by hand. A rule fits its host and all subdomains when the path
    starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(text: str, tag: str, n: int) -> Column:
    padded = F.concat(F.lit("^"), F.col(text), F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(padded) - (n - 1), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(tag), F.substring(padded, i, F.lit(n))))


def address_features(pages: DataFrame, buckets: int = 1 << 14) -> DataFrame:
    """Add ``features``: hashed counts of 3- and 4-letter runs of host and path, kept apart."""
    grams = F.concat(_grams("host", "h", 3), _grams("host", "h", 4), _grams("path", "p", 3), _grams("path", "p", 4))
    return HashingTF(numFeatures=buckets, binary=True, inputCol="_grams", outputCol="features").transform(
        pages.withColumn("_grams", grams)
    ).drop("_grams")


def labelled_by_rules(pages: DataFrame, rules=RULES, max_labelled: int = 20_000) -> DataFrame:
    """A labelled table (host, path, label) from addresses that a rule decides; 1 means block.

    It holds at most ``max_labelled`` distinct addresses, picked by hash.
    """
    decided = with_parts(pages).select("host", "path", rule_column(rules)["verdict"].alias("verdict"))
    return (
        decided.filter("verdict is not null").distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_labelled)
        .select("host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
    )


def judge_addresses(pages: DataFrame, labelled: DataFrame, rules=RULES, seed_buckets: int = 1 << 14) -> DataFrame:
    """Every page with host, path, rule, verdict and the classifier's block_score (0 to 1)."""
    parts = with_parts(pages).withColumn("_rule", rule_column(rules))
    classes = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(classes) == 2:
        learner = LogisticRegression(maxIter=50, regParam=0.001, standardization=False)
        model = learner.fit(address_features(labelled, seed_buckets).select("features", "label"))
        parts = model.transform(address_features(parts, seed_buckets)).withColumn(
            "block_score", vector_to_array("probability")[1]
        ).drop("features", "rawPrediction", "probability", "prediction")
    else:
        parts = parts.withColumn("block_score", F.lit(float(classes[0]) if classes else 0.0))
    guess = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return parts.withColumn("rule", F.col("_rule.rule")).withColumn(
        "verdict", F.coalesce("_rule.verdict", guess)
    ).drop("_rule")
