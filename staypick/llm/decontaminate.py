"""Find benchmark items inside documents, also with words replaced, added or left out.

Spaced seeds: a mask fixes which of a few consecutive words must agree and ignores the others.
The masked words of every place in a benchmark item and in a document are hashed and joined.
Each hit fixes an alignment of item and document, on which all words are then compared. Where words
were added or left out, the alignment moves; alignments up to REACH words apart are therefore
joined, and every move costs one equal word.

The masks miss nothing: if 60 % of an item's words are in place, some four or five neighbouring
words hold three equal ones, and MASKS has every such pattern that is needed from MIN_WORDS words on.

A document also counts if it quotes a part: QUOTE words of an item, or half of a shorter one, of
which QUOTE_EQUAL agree (all, if the part has fewer).

Items with fewer than MIN_WORDS words are too short for this. They are found where all their words stand
in a row; items with fewer than SHORTEST words are common phrases and are not searched.

Defined cases: null and blank texts contain nothing; repeated items or documents are reported once per pair of ids; an empty
table on either side gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypick.session import broadcast_if_small, new_output_dir, write_table

#: 1: the word must agree, 0: any word
MASKS = ("111", "1101", "1011", "11001")
MIN_WORDS, REACH = 9, 8
SHORTEST = 4
QUOTE, QUOTE_EQUAL = 13, 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str = "text") -> Column:
    """Lower-case words: runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def seeds(worded: DataFrame, masks=MASKS) -> DataFrame:
    """(id, place, seed) for every place and mask of every text in ``worded`` (columns id, words)."""
    places = worded.filter(F.size("words") >= MIN_WORDS // 2).select("id", "words", F.posexplode("words").alias("place", "_word"))
    found = []
    for number, mask in enumerate(masks):
        kept = F.xxhash64(F.lit(number), *[F.get("words", F.col("place") + i) for i, bit in enumerate(mask) if bit == "1"])
        found.append(F.when(F.col("place") + len(mask) <= F.size("words"), kept))
    return places.select("id", "place", F.explode(F.array(*found)).alias("seed")).filter("seed is not null")


def _in_place(shift: Column, i: Column) -> Column:
    return F.coalesce((F.get("words", shift + i) == F.get("item", i)).cast("int"), F.lit(0))


def _joined_equal() -> Column:
    """Most equal words on a way through the item that may move between the alignments in ``near``."""

    def step(scores: Column, i: Column) -> Column:
        # An array of one holds the value of a move, so that it is worked out once per word.
        moved = lambda top: F.zip_with(scores, "near", lambda score, shift: F.greatest(score, top) + _in_place(shift, i))
        return F.get(F.transform(F.array(F.array_max(scores) - 1), moved), F.lit(0))

    return F.array_max(F.aggregate(F.sequence(F.lit(0), F.size("item") - 1), F.transform("near", lambda _: F.lit(0)), step))


def _quoted() -> Column:
    """Whether one part of the item, as long as a quotation must be, agrees on this alignment."""
    length = F.least(F.lit(QUOTE), F.ceil(F.col("n_item_words") / 2).cast("int"))
    equal = lambda start: F.aggregate(F.slice("equal", start, length), F.lit(0), lambda n, e: n + e)
    return F.exists(F.sequence(F.lit(1), F.col("n_item_words") - length + 1), lambda start: equal(start) >= F.least(length, F.lit(QUOTE_EQUAL)))


def whole_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Where documents hold all words of short ``items`` (item_id, item) in a row; None without such items."""
    short = items.filter(F.size("item").between(SHORTEST, MIN_WORDS - 1)).select("item_id", F.array_join("item", " ").alias("phrase"), F.size("item").alias("n"))
    # At most MIN_WORDS - SHORTEST rows.
    lengths = [row["n"] for row in short.select("n").distinct().collect()]
    if not lengths:
        return None
    texts = docs.select("doc_id", words().alias("words")).select("doc_id", "words", F.posexplode("words").alias("place", "_word"))
    phrases = [F.when(F.col("place") + n <= F.size("words"), F.array_join(F.slice("words", F.col("place") + 1, n), " ")) for n in lengths]
    stands = texts.select("doc_id", "place", F.explode(F.array(*phrases)).alias("phrase")).join(broadcast_if_small(short), "phrase")
    return stands.groupBy("doc_id", "item_id", "n").agg(F.min("place").alias("first_word")).select(
        "doc_id", "item_id", F.col("n").alias("n_equal"), F.col("n").alias("n_item_words"), F.lit(1.0).alias("share"), "first_word"
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.6, masks=MASKS) -> DataFrame:
    """Pairs (doc_id, item_id) where a document holds ``min_share`` of an item's words in place, or quotes a part.

    Also returns n_equal and n_item_words, the share, and first_word: where the item would start.
    Alignments are joined only where this can reach ``min_share``.
    """
    out = new_output_dir(docs.sparkSession, "leaks")
    whole = whole_items(docs, benchmark.select("item_id", words().alias("item")))
    items = benchmark.select(F.col("item_id").alias("id"), words().alias("words")).filter(F.size("words") >= MIN_WORDS)
    item_seeds = seeds(items, masks).select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "seed")
    texts = docs.select(F.col("doc_id").alias("id"), words().alias("words"))
    hits = seeds(texts, masks).join(broadcast_if_small(item_seeds), "seed").select(
        F.col("id").alias("doc_id"), "item_id", (F.col("place") - F.col("item_place")).alias("shift")
    )
    nearby = Window.partitionBy("doc_id", "item_id").orderBy("shift").rangeBetween(-REACH, REACH)
    aligned = write_table(hits.distinct().withColumn("near", F.collect_list("shift").over(nearby)), f"{out}/alignments")
    touched = broadcast_if_small(aligned.select("doc_id").distinct())
    found = docs.select("doc_id", "text").join(touched, "doc_id", "left_semi").select("doc_id", words().alias("words"))
    every, n = F.sequence(F.lit(0), F.size("item") - 1), F.size("item")
    equal = F.transform(every, lambda i: _in_place(F.col("shift"), i))
    # Moves are tried only if enough of the item's words stand near the alignment at all.
    around = F.slice("words", F.greatest(F.col("shift") + 1 - REACH, F.lit(1)), n + 2 * REACH)
    may_reach = (F.size("near") > 1) & (n - F.size(F.array_except("item", around)) >= n * min_share)
    # Written, as the filter below would otherwise compare all words again for every part of an item.
    compared = write_table(
        aligned.join(broadcast_if_small(items.select(F.col("id").alias("item_id"), F.col("words").alias("item"))), "item_id")
        .join(found, "doc_id")
        .select(
            "doc_id", "item_id", "shift", n.alias("n_item_words"), equal.alias("equal"), F.when(may_reach, _joined_equal()).alias("joined"),
        ),
        f"{out}/compared",
    )
    own = F.aggregate("equal", F.lit(0), lambda total, e: total + e)
    compared = compared.withColumn("n_equal", F.greatest("joined", own))
    best = F.max(F.struct((F.col("n_equal") / F.col("n_item_words")).alias("share"), "n_equal", "n_item_words", own.alias("own"), (-F.col("shift")).alias("back")))
    found = (
        compared.filter((F.col("n_equal") >= F.col("n_item_words") * min_share) | _quoted())
        .groupBy("doc_id", "item_id").agg(best.alias("b"))
        .select("doc_id", "item_id", "b.n_equal", "b.n_item_words", "b.share", (-F.col("b.back")).alias("first_word"))
    )
    return found.unionByName(whole) if whole else found


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.6) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = write_table(
        find_leaks(docs, benchmark, min_share).select("doc_id").distinct(), new_output_dir(docs.sparkSession, "leaked")
    )
    return docs.join(broadcast_if_small(leaked), "doc_id", "left_anti").select(docs.columns)
