"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Links are found by the generalised pigeonhole principle: the 64 bits are cut into parts of
correlated bits, and part i gets its own threshold t_i with sum(t_i + 1) = max_bits + 1. Two
fingerprints within ``max_bits`` then differ in at most t_i bits of some part i. The thresholds
are chosen by dynamic programming on estimated candidate counts. Every distinct fingerprint is
stored under its part values and probed with all values within t_i; candidates are verified
on all 64 bits.

Defined cases: a null or blank text has fingerprint zero and links like any other; texts shorter
than a shingle are hashed whole; repeated rows share a component; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypick.llm.components import connected_components
from staypick.session import new_output_dir, write_table

BITS = 64
HASH_SEED = 42
ROWS_PER_GROUP = 200_000
# Rows under one key that are compared pair by pair.
CROWD = 2048


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """Bit b is 1 if it is set in over half of the hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, 65536):
        part = hashes[k:k + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp): the fingerprint as a signed long."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            fps = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fp long")


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_groups(distinct: DataFrame, parts: int) -> list[list[int]]:
    """Cut the 64 bits into ``parts`` groups, correlated bits together."""

    def counted(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        for frame in frames:
            bits = _bits(frame["fp"].to_numpy()).astype(np.float32)
            both += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": both.ravel()})

    rows = distinct.select("fp").mapInPandas(counted, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    both = np.zeros(BITS * BITS)
    for cell, n in rows:
        both[cell] = n
    both, total = both.reshape(BITS, BITS), max(1, distinct.count())
    share = both.diagonal() / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    linked = np.abs(both / total - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        room = BITS * (k + 1) // parts - BITS * k // parts
        rest = sorted(free)
        group = [rest[int(np.argmax(linked[np.ix_(rest, rest)].sum(axis=0)))]]
        free.discard(group[0])
        while len(group) < room:
            rest = sorted(free)
            group.append(rest[int(np.argmax(linked[np.ix_(rest, group)].sum(axis=1)))])
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def part_values(fps: np.ndarray, group: list[int]) -> np.ndarray:
    bits = fps.view(np.uint64)
    value = np.zeros(len(bits), np.int64)
    for place, bit in enumerate(group):
        value |= ((bits >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << place
    return value


def candidate_counts(distinct: DataFrame, groups: list[list[int]], max_bits: int) -> np.ndarray:
    """[part, t + 1]: estimated pairs within t bits in that part; none for t = -1.

    Counts use at most 16 bits of a part; each further bit is taken to halve the exact matches.
    """
    heads = [g[:16] for g in groups]

    def counted(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, head in enumerate(heads):
                value, n = np.unique(part_values(frame["fp"].to_numpy(), head), return_counts=True)
                yield pd.DataFrame({"part": part, "value": value, "n": n})

    rows = distinct.select("fp").mapInPandas(counted, "part int, value long, n long").groupBy("part", "value").agg(F.sum("n").alias("n")).toPandas()
    costs = np.zeros((len(groups), max_bits + 2))
    for part, head in enumerate(heads):
        own = rows[rows["part"] == part]
        n = np.zeros(1 << len(head))
        n[own["value"].to_numpy(np.int64)] = own["n"]
        cells, extra, pairs = np.arange(len(n)), len(groups[part]) - len(head), 0.0
        for t in range(min(max_bits, 3) + 1):
            for flips in combinations(range(len(head)), t):
                pairs += float(n @ n[cells ^ sum(1 << f for f in flips)])
            costs[part, t + 1] = pairs * (1 + extra) ** t / 2.0**extra
        costs[part, min(max_bits, 3) + 2:] = np.inf
    return costs


def thresholds(costs: np.ndarray, max_bits: int) -> list[int]:
    """Thresholds t_i >= -1 with sum(t_i + 1) = max_bits + 1 and the smallest total cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        found: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, max_bits - spent + 1):
                now = (cost + row[t + 1], [*chosen, t])
                if now < found.get(spent + t + 1, (np.inf, [])):
                    found[spent + t + 1] = now
        best = found
    return best[max_bits + 1][1]


def split_crowds(key: np.ndarray, fps: np.ndarray, probe: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same rows, with every key of more than CROWD rows split by the other bits.

    Of ``max_bits`` + 1 ranges of bits, two fingerprints within ``max_bits`` agree in one at least. A row
    stands once under each range's value, so no link is lost and few rows meet that are no link.
    """
    _, number, sizes = np.unique(key, return_inverse=True, return_counts=True)
    crowded = sizes[number] > CROWD
    if not crowded.any():
        return number, fps, probe
    width = -(-64 // (max_bits + 1))
    bits, own = fps[crowded].view(np.uint64), number[crowded] * (max_bits + 1)
    ranges = [(bits >> np.uint64(part * width)) & np.uint64((1 << width) - 1) for part in range(max_bits + 1)]
    # Keys of whole groups are kept apart by a negative sign.
    split = [(own + part << width) + value.astype(np.int64) for part, value in enumerate(ranges)]
    repeated = lambda column: np.concatenate([column[~crowded], np.tile(column[crowded], max_bits + 1)])
    return np.concatenate([-1 - number[~crowded], *split]), repeated(fps), repeated(probe)


def link_groups(key: np.ndarray, fps: np.ndarray, probe: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` under one key.

    Not every pair is returned: fingerprints that are already joined are not linked again, so
    there are fewer links than fingerprints.
    """
    key, fps, probe = split_crowds(key, fps, probe, max_bits)
    order = np.lexsort((fps, probe, key))
    key, fps, probe = key[order], fps[order], probe[order]
    names, ids = np.unique(fps, return_inverse=True)
    root = np.arange(len(names))
    ends = np.searchsorted(key, key, side="right")
    left = np.flatnonzero(~probe & (np.arange(len(key)) + 1 < ends))
    step = 1
    while len(left):
        right = left + step
        near = np.bitwise_count((fps[left] ^ fps[right]).view(np.uint64)) <= max_bits
        a, b = ids[left[near]], ids[right[near]]
        while len(a := a[(apart := root[a] != root[b])]):
            b = b[apart]
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        step += 1
        left = left[left + step < ends[left]]
    joined = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": names[joined], "b": names[root[joined]]})


def similar_links(distinct: DataFrame, max_bits: int = 4, choices=(3, 4, 5)) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column fp) within ``max_bits``."""
    n = distinct.count()
    plans = []
    for parts in choices:
        groups = bit_groups(distinct, parts)
        costs = candidate_counts(distinct, groups, max_bits)
        limits = thresholds(costs, max_bits)
        masks = [
            [sum(1 << f for f in flips) for t in range(limit + 1) for flips in combinations(range(len(g)), t)]
            for g, limit in zip(groups, limits)
        ]
        # A stored or probed row costs about as much as a hundred comparisons.
        cost = sum(costs[i, t + 1] for i, t in enumerate(limits)) + 100.0 * n * sum(map(len, masks))
        plans.append((cost, groups, masks))
    _, groups, masks = min(plans, key=lambda p: p[0])
    buckets = max(1, n * sum(map(len, masks)) // ROWS_PER_GROUP)

    def keyed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fps = frame["fp"].to_numpy()
            for part, group in enumerate(groups):
                value = part_values(fps, group)
                for mask in masks[part]:
                    key = (value ^ mask) * len(groups) + part
                    yield pd.DataFrame({"bucket": (key * 2654435761 >> 7) % buckets, "key": key, "fp": fps, "probe": mask > 0})

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        return link_groups(frame["key"].to_numpy(), frame["fp"].to_numpy(), frame["probe"].to_numpy(bool), max_bits)

    return (
        distinct.select("fp").mapInPandas(keyed, "bucket long, key long, fp long, probe boolean")
        .groupBy("bucket").applyInPandas(linked, "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links, itself included.
    """
    spark = docs.sparkSession
    out = new_output_dir(spark, "simhash")
    marked = write_table(fingerprints(docs, shingle), f"{out}/documents")
    distinct = write_table(marked.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), f"{out}/distinct")
    roots = connected_components(similar_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    known = write_table(rooted.join(smallest, "root").select("fp", "component_id"), f"{out}/components")
    return marked.join(known, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
