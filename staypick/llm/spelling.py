"""Group spelling variants: link every word to a far more frequent word one edit away.

Permuterm rotations find the pairs. A word with a terminator is turned so that each of its code points
stands last once. What stands before that last one is the prefix: words that share it differ in this
code point only, and a word whose whole rotation equals it lacks the code point. Sorted by prefix, the
words one edit apart stand together.

A prefix fixes all code points but one, so a group holds at most one word per letter of the alphabet
and one more, however common the words are. Of a run of equal letters only the first counts as the one
left out, so that each pair is met once.

Defined cases: null texts have no words; an empty table gives no rows; repeated rows count as often as
they stand there; words without a near word are returned without a form.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypick.session import new_output_dir, write_table

# Letters are A-Z, a-z and U+00C0 to U+00FF. In Latin-1 each is one byte; A-Z are lower-cased, the rest is space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
END = "$"
HELD_WORDS = 1 << 20


def damaged(word: bytes, doc: int, one_in: int) -> bytes:
    """``word`` (Latin-1) without one letter if its checksum, begun with ``doc``, is a multiple of ``one_in``."""
    check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), doc)
    if check % one_in:
        return word
    at = check % len(word)
    return word[:at] + word[at + 1:]


def count_words(docs: DataFrame, shortest: int = 6, damage_one_in: int | None = None) -> DataFrame:
    """(word, n): occurrences of every lower-cased word of at least ``shortest`` letters in all texts.

    With ``damage_one_in`` a fixed share of the occurrences loses a letter first, chosen by a checksum of
    ``<doc_id>:<word>``. This plants misspellings whose right forms are known.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in total]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # Letters beyond Latin-1 become "?", which parts words like any other sign.
                own = Counter((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if damage_one_in:
                    doc = zlib.crc32(f"{doc_id}:".encode())
                    for word, n in own.items():
                        if len(word) >= shortest:
                            total[damaged(word, doc, damage_one_in)] += n
                else:
                    total.update(own)
                if len(total) > HELD_WORDS:
                    yield flushed()
                    total.clear()
        yield flushed()

    words = docs.select("doc_id", "text").mapInArrow(counted, "word string, n long")
    return words.filter(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) of every word with a word one edit away; ``near`` is the most frequent one.

    ``words`` holds each word once, with its count n. Ties go to the first word in code-point order.
    """
    size = F.length("word")
    left_out = F.transform(
        F.sequence(F.lit(1), size),
        lambda at: F.struct(
            F.concat(F.substring("word", at + 1, size), F.lit(END), F.substring("word", F.lit(1), at - 1)).alias("prefix"),
            # Whether a shorter word may lack this letter: the first of a run stands for the whole run.
            ((at == 1) | (F.substring("word", at, F.lit(1)) != F.substring("word", at - 1, F.lit(1)))).alias("lacks"),
            F.lit(False).alias("whole"),
        ),
    )
    whole = F.transform(
        F.sequence(F.lit(0), size),
        lambda at: F.struct(
            F.concat(F.substring("word", at + 1, size), F.lit(END), F.substring("word", F.lit(1), at)).alias("prefix"),
            F.lit(False).alias("lacks"),
            F.lit(True).alias("whole"),
        ),
    )
    rotations = words.select("word", "n", F.explode(F.concat(left_out, whole)).alias("r")).select("word", "n", "r.*")
    member = F.struct((-F.col("n")).alias("order"), "word", "lacks", "whole")
    groups = rotations.groupBy("prefix").agg(F.sort_array(F.collect_list(member)).alias("members")).filter(F.size("members") > 1)

    def neighbours(own):
        def near(other):
            replaced = ~own["whole"] & ~other["whole"] & (own["word"] != other["word"])
            return replaced | (own["whole"] & other["lacks"]) | (own["lacks"] & other["whole"])

        return F.filter("members", near)

    found = groups.select(F.explode(F.transform("members", lambda m: F.struct(m["word"].alias("word"), neighbours(m).alias("near")))).alias("m"))
    best = F.struct(F.get("m.near", F.lit(0))["order"].alias("order"), F.get("m.near", F.lit(0))["word"].alias("near"))
    return (
        found.filter(F.size("m.near") > 0)
        .groupBy("m.word")
        .agg(F.sum(F.size("m.near")).cast("long").alias("n_near"), F.min(best).alias("best"))
        .select("word", "n_near", (-F.col("best.order")).alias("near_n"), F.col("best.near").alias("near"))
    )


def _last_forms(forms: DataFrame, out: str) -> DataFrame:
    """(word, root): where the chain of forms ends. Each step doubles the length of chain that is followed."""
    links = write_table(forms.select("word", F.col("form").alias("root")), f"{out}/roots-0")
    step = 0
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        moved = write_table(
            links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{out}/roots-{step}",
        )
        links = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return links


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """One row per word: its form, the root that its chain of forms leads to, and counts.

    A word's form is its most frequent near word, if that occurs at least ``times`` as often.
    """
    out = new_output_dir(words.sparkSession, "spelling")
    words = write_table(words, f"{out}/words")
    known = F.col("near_n") >= F.col("n") * times
    judged = write_table(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(known, F.col("near")).alias("form"), F.when(known, F.col("near_n")).alias("form_n")
        ),
        f"{out}/forms",
    )
    roots = _last_forms(judged.filter("form is not null"), out)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
