"""Text jobs against brute-force versions on small rows. All texts here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staypick.llm.decontaminate import MASKS, find_leaks, without_leaks
from staypick.llm.license_scan import scan_licenses
from staypick.llm.line_dedup import duplicate_lines, without_duplicate_lines
from staypick.llm.mixing import mix_sources
from staypick.llm.simhash import fingerprint, link_groups, near_duplicates
from staypick.llm.substring_dedup import remove_repeated_passages
from staypick.llm.suffix_dedup import pack_texts, remove_repeated_strings
from staypick.llm.url_filter import judge_addresses, labelled_by_rules
from staypick.llm.vector_search import nearest_neighbours

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, edge int"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("aeioubcdlmnrst") for _ in range(draw.randint(2, 8)))
    passage = [word() for _ in range(90)]
    found = {}
    for i in range(24):
        words = [word() for _ in range(draw.randint(1, 160))]
        if i % 3 == 0:
            words[len(words) // 2:len(words) // 2] = passage[i % 7: 80 + i % 5]
        found[i] = " ".join(w + ("\n" if n % 17 == 16 else "") for n, w in enumerate(words))
    found |= {30: None, 31: "", 32: " \n\t ", 33: found[3], 34: found[3], 35: "same " * 400, 36: "same " * 300, 37: "é ü " * 60}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def _covered(units_by_doc, size):
    """For every document, which units lie in a run of ``size`` that a smaller document also holds."""
    seen, found = {}, {}
    for doc, units in sorted(units_by_doc.items()):
        gone = [False] * len(units)
        for i in range(len(units) - size + 1):
            if seen.setdefault(tuple(units[i:i + size]), doc) < doc:
                gone[i:i + size] = [True] * size
        found[doc] = gone
    return found


def test_repeated_strings_match_brute_force(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    gone = _covered(data, 50)
    for row in remove_repeated_strings(docs).collect():
        kept = bytes(b for b, g in zip(data[row.doc_id], gone[row.doc_id]) if not g)
        assert (bytes(row.kept), row.n_removed) == (kept, sum(gone[row.doc_id]))


def test_repeated_passages_match_brute_force(docs, texts):
    data = {i: (t or "").split() for i, t in texts.items()}
    gone = _covered(data, 50)
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.kept_text.split() == [w for w, g in zip(data[row.doc_id], gone[row.doc_id]) if not g]


@pytest.mark.parametrize("job, shared, ends", [
    (remove_repeated_strings, "the passage that all of these texts share ", ("00216008", "00294233")),
    (remove_repeated_passages, " ".join(f"w{i}" for i in range(49)) + " ", ("38616", "167173")),
])
def test_different_ends_of_a_shared_passage_stay(spark, job, shared, ends):
    # Half of the bits of these texts' hashes agree.
    docs = spark.createDataFrame([(i, shared + end, None, None, 0, 1) for i, end in enumerate(ends)], SCHEMA)
    assert [r.n_removed for r in job(docs).collect()] == [0, 0]


def test_near_equal_lines_go_after_the_first(spark):
    line = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"{line}\nshort", None, None, 0, 1), (2, f"{line} more\nother\n\n", None, None, 0, 1), (3, None, None, None, 0, 1), (4, "SHORT\nnew", None, None, 0, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in duplicate_lines(docs).collect()} == {(2, 0), (4, 0)}
    assert {r.doc_id: r.text for r in without_duplicate_lines(docs).collect()}[2] == "other\n\n"


def test_near_equal_lines_match_brute_force(spark):
    draw = random.Random(11)
    base = [[f"w{draw.randrange(5000)}" for _ in range(60)] for _ in range(4)]
    texts = {}
    for i in range(80):
        lines = []
        for _ in range(draw.randint(0, 4)):
            words = list(draw.choice(base))[: draw.choice((60, 60, 55, 48, 3))]
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = f"x{draw.randrange(9)}"
            lines.append(draw.choice((" ", "\t", "  ")).join(words) + draw.choice(("", "\r", " ")))
        texts[i] = "\n".join(lines)
    seen, gone = [], set()
    for i, text in texts.items():
        for at, line in enumerate(text.split("\n")):
            words = line.split()
            tokens = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
            if words and any(len(tokens & other) >= 0.8 * len(tokens | other) for other in seen):
                gone.add((i, at))
            if words:
                seen.append(tokens)
    docs = spark.createDataFrame([(i, t, None, None, 0, 1) for i, t in texts.items()], SCHEMA)
    found = [tuple(r) for r in duplicate_lines(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == gone


def test_simhash_components_match_brute_force(docs, texts):
    prints = {i: fingerprint((t or "").encode()) for i, t in texts.items()}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}


def test_mix_comes_near_its_targets(docs, texts):
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 200
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_leaks_are_found_with_replaced_words(spark, docs):
    item = [f"term{i}" for i in range(30)]
    changed = ["x" if i in (4, 19) else w for i, w in enumerate(item)]
    rows = [(1, "before " + " ".join(changed) + " after", None, None, 0, 1), (2, " ".join(item[:9]), None, None, 0, 1), (3, None, None, None, 0, 1)]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    held = spark.createDataFrame(rows, SCHEMA)
    assert [(r.doc_id, r.item_id, r.n_equal, r.first_word) for r in find_leaks(held, bench).collect()] == [(1, 7, 28, 1)]
    assert {r.doc_id for r in without_leaks(held, bench).collect()} == {2, 3}


def test_leaks_are_found_in_parts_and_with_words_added_or_left_out(spark):
    item = [f"term{i}" for i in range(50)]
    texts = [item[:25], item[25:], item[:25] + ["new"] + item[25:], item[:24] + item[25:], ["x" if i % 4 == 3 else w for i, w in enumerate(item)], item[:9]]
    held = spark.createDataFrame([(i, " ".join(["so", *t, "on"]), None, None, 0, 1) for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id: r.n_equal for r in find_leaks(held, bench).collect()} == {0: 25, 1: 25, 2: 49, 3: 48, 4: 38}


def test_short_items_are_found_whole(spark):
    items = spark.createDataFrame([(1, "Which river runs through the old town?"), (2, "of the"), (3, None), (4, "name the four inner moons")], "item_id long, text string")
    rows = [(1, "so: which river runs -- through the OLD town, then"), (2, "which river runs through the new town of the"), (3, "name the four inner moons, name the four inner moons"), (4, None), (5, "town")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["n_equal"], r["first_word"]) for r in found} == {(1, 1, 7, 1), (3, 4, 5, 0)}


def test_masks_meet_every_pattern_of_replaced_words():
    masks = [(int(m[::-1], 2), len(m)) for m in MASKS]
    for n in range(9, 18):
        for equal in range(1 << n):
            if equal.bit_count() >= 0.6 * n:
                assert any(equal >> at & mask == mask for mask, size in masks for at in range(n - size + 1)), f"{equal:0{n}b}"


def test_licence_phrases_and_wrong_letters(spark):
    rows = [(1, "Under the MIT-License, or CC BY.", None, None, 0, 1), (2, "GNU Genral Public Licence v3", None, None, 0, 1), (3, None, None, None, 0, 1)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (7, 2, 2, 5, "cc-by,mit")
    assert (got[2].n_base, got[2].labels, got[2].spans[0].edits) == (0, "gpl", 2)
    assert (got[3].n_words, got[3].labels, got[3].score) == (0, "", 0.0)


def test_hits_late_in_a_very_long_text_count_words_right(spark):
    text = "some words here MIT License " * 40_000 + "apachee license"
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["labels"]) == (200_002, 40_000, 3, 199_998, "apache,mit")
    assert [s["first_word"] for s in row["spans"] if s["label"] == "apache"] == [200_000]


def test_a_crowded_key_keeps_every_link():
    draw = np.random.default_rng(3)
    heads = draw.integers(0, 1 << 50, 2500)
    fps = np.unique(np.concatenate([heads, heads ^ (1 << draw.integers(0, 50, 2500)) ^ (1 << draw.integers(0, 50, 2500))]))
    links = link_groups(np.zeros(len(fps), np.int64), fps, np.zeros(len(fps), bool), 4)
    near = {}
    for a, b in links.itertuples(index=False):
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)

    def component(start):
        seen, todo = {start}, [start]
        while todo:
            fresh = near.get(todo.pop(), set()) - seen
            seen |= fresh
            todo += fresh
        return seen

    for fp in fps[::250]:
        want, todo = {fp}, [fp]
        while todo:
            close = fps[np.bitwise_count(fps ^ todo.pop()) <= 4]
            todo += [x for x in close if x not in want]
            want |= set(close)
        assert component(fp) == want


def test_many_chunks_of_one_partition_have_numbers_of_their_own(spark, tmp_path):
    docs = spark.range(0, 9000, 1, 2).selectExpr("id AS doc_id", "'text' AS text")
    chunks = pack_texts(docs, str(tmp_path / "packed"), chunk_bytes=1).select("chunk").collect()
    assert sorted(r["chunk"] for r in chunks) == list(range(len(chunks))) and len(chunks) > 2 * 4096


def test_longest_address_rule_wins(spark):
    urls = ["http://A.example.NET/en/1", "http://b.net/x", "http://a.example.com/de/", "http://c.org/fr/?q", "none", None, "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_addresses(pages, labelled_by_rules(pages)).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/") and got[1][2] == "net/" and got[3] == ("c.org", "/fr/", "org/fr/")
    assert got[4] == got[5] == ("", "", None) and got[6] == ("net", "", None)


def test_neighbours_match_brute_force_on_few_vectors(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(60)] + [(60, None), (61, [0.0] * 8), (62, [None] * 8)]
    rows += [(i, rows[5][1]) for i in range(70, 110)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    stored = {r.vec_id: r.embedding for r in vectors.collect() if r.vec_id not in (60, 61, 62)}
    got = {}
    for r in nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), probe_share=1.0, doubt=100.0).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert set(got) == {i for i in stored if i % 20 == 0}
    for query, found in got.items():
        score = {i: sum(a * b for a, b in zip(v, stored[query])) for i, v in stored.items() if i != query}
        assert [found[r] for r in range(1, 21)] == sorted(score, key=lambda i: (-score[i], i))[:20]


def test_default_search_finds_most_neighbours(spark):
    draw = np.random.default_rng(6)
    points = draw.standard_normal((3000, 64))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(points.tolist())], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = points[::20].astype(float) @ points.T.astype(float)
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    hits = [len(found[20 * i] & set(row)) for i, row in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist())]
    assert np.mean(hits) >= 18


def test_pipeline_keeps_the_columns_of_documents(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    clash = docs.withColumn("taken", F.lit("x")).withColumn("removed", F.lit(1))
    clash = clash.union(clash.limit(1).withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit(None).cast("string")))
    for name, rows in (("all", clash), ("none", clash.limit(0))):
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(str(tmp_path / name / f"{table}.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path / "all"))
    assert sorted(mixed.columns) == sorted(clash.columns)
    assert 0 < mixed.count() < docs.count() and mixed.filter("taken <= 0").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("job", [remove_repeated_strings, remove_repeated_passages, duplicate_lines, near_duplicates, mix_sources, scan_licenses])
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
