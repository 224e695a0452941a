"""Remove lines that are nearly equal to an earlier line of any document.

An exact set-similarity join. A line's tokens are its runs of five words (a shorter line is one
token). Tokens are put in order of rarity, so that two lines with a Jaccard similarity of
``similarity`` must share one of their first tokens. Such pairs pass a length and a position filter
before their whole sets are compared. Equal sets are joined once, through their first line.

Lines are ordered by doc_id and place, and a line goes if any earlier line of the input matches it.

Defined cases: null texts have no lines; lines without words always stay; rows that share a
doc_id count as one document, those without one are left as they are; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypick.session import DEFAULT_BROADCAST_BYTES, broadcast_if_small, new_output_dir, write_table

COUNTERS = 1 << 18


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, words) of every line that has words, in lower case."""
    # Splitting at one fixed character needs no regular expression, which would cost most of the job.
    spaced = F.lower(F.regexp_replace("text", r"[\x09\x0B-\x0D]", " "))
    lines = docs.select("doc_id", F.posexplode(F.split(spaced, "\n")).alias("line_no", "line")).filter(F.trim("line") != "")
    return lines.select("doc_id", "line_no", F.array_remove(F.split("line", " "), "").alias("words"))


def _run_starts(run: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size("words") - run, F.lit(0)))


def _run_hash(start: Column, run: int) -> Column:
    """59-bit hash of the run of words at ``start``; words past the end are left out."""
    return F.shiftrightunsigned(F.xxhash64(*[F.get("words", start + i) for i in range(run)]), 5)


def _tokens(run: int) -> Column:
    """Distinct hashes of all runs of ``run`` words."""
    return F.array_distinct(F.transform(_run_starts(run), lambda start: _run_hash(start, run)))


def token_levels(lines: DataFrame, run: int) -> list[int]:
    """How frequent the tokens of every counter are, as levels of four bits, 16 to a number.

    Every token of every line is counted. Its 14 highest bits name the number, its 4 lowest the place in
    it. Level 0 holds counters up to twice the mean; each further level doubles the count.
    """
    starts = lines.select("words", F.explode(_run_starts(run)).alias("start"))
    tokens = starts.select(_run_hash(F.col("start"), run).alias("t"))
    counts = tokens.groupBy((F.shiftright("t", 45) * 16 + F.col("t") % 16).alias("c")).agg(F.count("*").alias("n"))
    counts = write_table(counts, new_output_dir(lines.sparkSession, "token-counts"))
    mean = max((counts.agg(F.sum("n")).first()[0] or 0) / COUNTERS, 1)
    level = F.least(F.floor(F.log2(F.col("n") / mean)), F.lit(15))
    bits = F.call_function("shiftleft", level, (F.col("c") % 16 * 4).cast("int"))
    common = counts.filter(F.col("n") >= 2 * mean).groupBy(F.expr("c div 16").alias("w")).agg(F.bit_or(bits).alias("bits"))
    words = [0] * (COUNTERS // 16)
    for row in common.collect():
        words[row["w"]] = row["bits"]
    return words


def _rare_first(tokens: Column, levels: list[int]) -> Column:
    """Tokens in order of rarity: the level becomes their highest bits, equals go by hash."""
    table = F.from_json(F.lit(str(levels)), "array<long>")

    def placed(token: Column) -> Column:
        group = F.get(table, F.shiftright(token, 45).cast("int"))
        # The Python function takes a fixed distance only.
        level = F.call_function("shiftright", group, (token % 16 * 4).cast("int")).bitwiseAND(15)
        return F.shiftleft(level, 59).bitwiseOR(token)

    return F.sort_array(F.transform(tokens, placed))


def _parity(tokens: Column | str) -> Column:
    """64 parity bits of a token set. Two sets differ in at least as many tokens as parities in bits."""
    bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), (t % 64).cast("int"))
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(bit(t)))


def _sketch(tokens: str) -> list[Column]:
    """Four parities, each of the tokens with the same next two bits."""

    def part(number: int) -> Column:
        return _parity(F.filter(tokens, lambda t: F.shiftright(t, 6) % 4 == number)).alias(f"bits{number}")

    return [part(number) for number in range(4)]


def _token_sets(docs: DataFrame, firsts: DataFrame, keys: DataFrame, run: int, out: str) -> tuple[DataFrame, DataFrame]:
    """((key, tokens), (key, sketch)) of the sets named by ``keys``, read again from their first lines."""
    wanted = write_table(firsts.join(keys, "key", "left_semi").select("key", "doc_id", "line_no"), f"{out}/asked")
    texts = docs.join(broadcast_if_small(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
    sets = write_table(
        _lines(texts).join(broadcast_if_small(wanted), ["doc_id", "line_no"]).select("key", _tokens(run).alias("tokens")).dropDuplicates(["key"]),
        f"{out}/tokens",
    )
    return sets, write_table(sets.select("key", F.struct(F.size("tokens").alias("n"), *_sketch("tokens")).alias("sketch")), f"{out}/sketches")


def _near(a: str, b: str, similarity: float) -> Column:
    """Whether two sketches leave room for that similarity. Few pairs of other sets pass."""
    apart = sum((F.bit_count(F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}"))) for i in range(4)), F.lit(0))
    return apart <= F.col(f"{a}.n") + F.col(f"{b}.n") - 2 * _needed(f"{a}.n", f"{b}.n", similarity)


def _matched(sets: DataFrame, pairs: DataFrame, similarity: float, out: str) -> DataFrame:
    """(key) of the later set of every pair (earlier, later) that is similar enough."""
    both = F.size(F.array_intersect("a.tokens", "b.tokens"))
    return write_table(
        pairs.join(sets.alias("a"), F.col("a.key") == F.col("earlier")).join(sets.alias("b"), F.col("b.key") == F.col("later"))
        .filter(both >= (F.size("a.tokens") + F.size("b.tokens") - both) * similarity)
        .select(F.col("later").alias("key")).distinct(),
        f"{out}/matched",
    )


def _needed(n: str, other: str, similarity: float) -> Column:
    """Tokens that sets of these sizes must share."""
    return F.ceil((F.col(n) + F.col(other)) * (similarity / (1 + similarity)) - 1e-9)


def _possible(a: str, b: str, similarity: float) -> Column:
    """Length, position and parity filter for two sets (structs n, place, parity) that share a token."""
    n, m, i, j = f"{a}.n", f"{b}.n", f"{a}.place", f"{b}.place"
    shared = F.least(i, j) + F.least(F.col(n) - F.col(i), F.col(m) - F.col(j))
    apart = F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity")))
    needed = _needed(n, m, similarity)
    fits = (shared >= needed) & (apart <= F.col(n) + F.col(m) - 2 * needed)
    return (F.least(n, m) >= F.greatest(n, m) * similarity) & fits


def duplicate_lines(docs: DataFrame, similarity: float = 0.8, run: int = 5) -> DataFrame:
    """(doc_id, line_no) of every line that an earlier line matches; lines count from 0."""
    spark = docs.sparkSession
    out = new_output_dir(spark, "lines")
    docs = docs.filter(F.col("doc_id").isNotNull())
    tokens = _rare_first(_tokens(run), token_levels(_lines(docs), run))
    prefix = F.slice("tokens", F.lit(1), F.col("n") - F.ceil(F.col("n") * similarity).cast("int") + 1)
    lines = write_table(
        _lines(docs).select("doc_id", "line_no", tokens.alias("tokens")).withColumn("n", F.size("tokens"))
        .select("doc_id", "line_no", "n", F.xxhash64("tokens").alias("key"), _parity("tokens").alias("parity"), prefix.alias("prefix")),
        f"{out}/lines",
    )
    firsts = write_table(
        lines.groupBy("key").agg(F.min(F.struct("doc_id", "line_no")).alias("f")).select("key", "f.*"), f"{out}/sets"
    )
    # Only the first line of every set is indexed. The join's keys differ for copies, so a large group of them is spread.
    entries = lines.join(firsts, ["key", "doc_id", "line_no"], "left_semi").select("key", "n", "parity", F.posexplode("prefix").alias("place", "token"))
    met = write_table(
        entries.withColumn("sets", F.count("*").over(Window.partitionBy("token"))).filter("sets > 1"), f"{out}/met"
    )
    # Where a set stands is looked up for the few tokens that sets share.
    own = F.struct("doc_id", "line_no", "key", "n", "place", "parity").alias("own")
    shared = write_table(
        met.join(firsts, "key").select("token", "sets", own).withColumn("first", F.min("own").over(Window.partitionBy("token"))), f"{out}/shared"
    )
    # Most near-equal sets match the first set of one of their tokens.
    later = F.col("own.key") != F.col("first.key")
    leading = write_table(
        shared.filter(later & _possible("first", "own", similarity)).select(F.col("first.key").alias("earlier"), F.col("own.key").alias("later")).distinct(),
        f"{out}/leading/pairs",
    )
    sets, sketches = _token_sets(docs, firsts, leading.select(F.explode(F.array("earlier", "later")).alias("key")).distinct(), run, f"{out}/leading")
    a, b = (sketches.select(F.col("key").alias(side), F.col("sketch").alias(f"{side}_sketch")) for side in ("earlier", "later"))
    likely = write_table(leading.join(a, "earlier").join(b, "later").filter(_near("earlier_sketch", "later_sketch", similarity)), f"{out}/leading/likely")
    matched = _matched(sets, likely.select("earlier", "later"), similarity, f"{out}/leading")
    # The others are compared with all earlier sets of their token. Sketches are part of the join there, so
    # that a large group of copies of one line makes few pairs beside the true ones.
    unmatched = write_table(
        shared.filter(later & (F.col("sets") > 2)).join(matched, F.col("own.key") == matched["key"], "left_anti")
        .select("token", F.col("own.key").alias("key"), F.col("own").alias("late"), F.col("first.key").alias("tried")),
        f"{out}/others/open",
    )
    crowd = write_table(
        shared.join(unmatched.select("token").distinct(), "token", "left_semi").select("token", F.col("own.key").alias("key"), F.col("own").alias("early")),
        f"{out}/others/crowd",
    )
    sets, sketches = _token_sets(docs, firsts, crowd.select("key").distinct(), run, f"{out}/others")
    late = unmatched.join(sketches.withColumnRenamed("sketch", "late_sketch"), "key").drop("key")
    early = crowd.join(sketches.withColumnRenamed("sketch", "early_sketch"), "key").drop("key")
    possible = _possible("early", "late", similarity) & _near("early_sketch", "late_sketch", similarity)
    others = late.join(early, (late["token"] == early["token"]) & (F.col("early") < F.col("late")) & (F.col("early.key") != F.col("tried")) & possible)
    pairs = write_table(others.select(F.col("early.key").alias("earlier"), F.col("late.key").alias("later")).distinct(), f"{out}/others/pairs")
    rest = _matched(sets, pairs, similarity, f"{out}/others")
    known = firsts.select("key", F.col("doc_id").alias("_doc"), F.col("line_no").alias("_line")).join(
        matched.union(rest).withColumn("matched", F.lit(True)), "key", "left"
    )
    copy = ~(F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("line_no") == F.col("_line")))
    return lines.select("key", "doc_id", "line_no").join(known, "key").filter(copy | F.col("matched").isNotNull()).select("doc_id", "line_no")


def removed_lines(docs: DataFrame, similarity: float = 0.8, run: int = 5) -> DataFrame:
    """One row per document that loses lines: doc_id and the places of these lines, in order."""
    return duplicate_lines(docs, similarity, run).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))


def without_duplicate_lines(docs: DataFrame, similarity: float = 0.8, run: int = 5) -> DataFrame:
    """``docs`` with the remaining lines as text, and n_chars to match."""
    removed = write_table(removed_lines(docs, similarity, run), new_output_dir(docs.sparkSession, "removed-lines"))
    size = removed.agg(F.sum(F.size("removed") * 4 + 40)).first()[0] or 0
    removed = removed.withColumnRenamed("removed", "_removed_lines")
    rows = docs.join(F.broadcast(removed) if size <= DEFAULT_BROADCAST_BYTES else removed, "doc_id", "left")
    stays = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_removed_lines", at))
    text = F.when(F.col("_removed_lines").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    rows = rows.withColumn("text", text)
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
