"""Spelling variants against a brute-force comparison of all words. All words here are made up."""

import random
import re
import zlib
from collections import Counter

from staypick.llm.spelling import count_words, group_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_match_brute_force(spark):
    draw = random.Random(8)
    words = {"".join(draw.choice("aabé") for _ in range(draw.randint(4, 8))): draw.choice((5, 6, 30, 160, 900)) for _ in range(250)}
    near = {w: sorted((v for v in words if _one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 5 * words[w] else None for w in words}

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)
    got = {tuple(r) for r in group_variants(table).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert any(form[w] and root(w) != form[w] for w in words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straßen, STRAßEN straßen_xŠtraßen", None, "", "kitten " * 5000 + "Kitten's", "ÉCOLES École", "kitten"]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, n int")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"straßen": 6, "traßen": 2, "kitten": 5002, "Écoles": 1}


def test_damaged_occurrences_follow_the_checksum(spark):
    docs = [(i, " ".join(f"Wörter{chr(97 + i % 7)}{chr(97 + j)}" for j in range(20))) for i in range(60)]
    want = Counter()
    for i, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text):
            word = word.lower()
            check = zlib.crc32(f"{i}:{word}".encode())
            want[word[:check % len(word)] + word[check % len(word) + 1:] if check % 5 == 0 else word] += 1
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.word: r.n for r in count_words(table, damage_one_in=5).collect()} == want


def test_empty_tables_have_no_words(spark):
    assert group_variants(count_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
