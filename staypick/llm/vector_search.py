"""Nearest neighbours by inner product with an adaptive scan of dimensions.

Vectors get one more dimension that makes all norms equal, so that the largest inner product is
the smallest distance, and are turned by a random rotation. They are dealt to lists around
centroids. A query reads its nearest lists; within a list, distances grow over blocks of rotated
columns, and a candidate is dropped as soon as its partial distance shows, at the confidence set
by ``doubt``, that it lies beyond the nearest found so far. Survivors are scored on the original
vectors in double precision.

Equal vectors are searched for once, and of their copies only the k + 1 smallest ids can appear.

Defined cases: vectors that are null, empty, zero, hold null or non-finite components, or differ
in length from most others take no part; with too few candidates all of them are returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staypick.session import broadcast_if_small, new_output_dir, write_table

BLOCK_ROWS = 8192


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that take part."""
    kept = vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull()
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    common = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.filter(F.size("embedding") == (common["n"] if common else 0))


class Lists:
    """Rotation and centroids, fitted on a bounded sample of vectors."""

    def __init__(self, sample: np.ndarray, largest_norm: float, n_lists: int, seed: int = 42, rounds: int = 12):
        draw = np.random.default_rng(seed)
        self.limit = largest_norm
        self.turn = np.linalg.qr(draw.standard_normal((sample.shape[1] + 1,) * 2))[0].astype(np.float32)
        points = self.rotated(sample)
        self.centres = points[draw.permutation(len(points))[:n_lists]]
        for _ in range(rounds):
            near = self.distances(points).argmin(axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, near, points)
            sizes = np.bincount(near, minlength=len(self.centres))[:, None]
            self.centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), self.centres).astype(np.float32)

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        last = np.sqrt(np.maximum(self.limit**2 - norms, 0)).astype(np.float32)
        return np.column_stack((vectors, last)) @ self.turn

    def distances(self, points: np.ndarray) -> np.ndarray:
        return (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        points = self.rotated(vectors)
        parts = [self.distances(points[i:i + 4096]).argmin(axis=1) for i in range(0, len(points), 4096)]
        return np.concatenate(parts) if parts else np.zeros(0, int)


def exact_scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products row by row in double precision, summed in column order so that equal vectors tie."""
    total = np.zeros(len(vectors))
    for own, other in zip(vectors.T, queries.T):
        total += own.astype(np.float64) * other.astype(np.float64)
    return total


def nearest_of_each(query: np.ndarray, k: int, *order: np.ndarray) -> np.ndarray:
    """Places of the first ``k`` entries of every query, in the order of the keys ``order``, first key first."""
    ranked = np.lexsort((*reversed(order), query))
    group = query[ranked]
    return ranked[np.arange(len(group)) - np.searchsorted(group, group) < k]


def scan(points: np.ndarray, queries: np.ndarray, k: int, doubt: float, columns: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of all pairs in which the row of ``points`` may be among the query's k nearest.

    All pairs grow by one block of columns at a time, as one matrix product. A pair whose partial distance
    lies too far out is given up; once few pairs are left, only these go on.
    """
    size = points.shape[1]
    if len(points) <= 2 * k:
        return tuple(places.ravel() for places in np.indices((len(queries), len(points))))

    def distances(rows: np.ndarray, start: int, stop: int) -> np.ndarray:
        own, others = queries[:, start:stop], rows[:, start:stop]
        return (own**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * own @ others.T

    bound = np.partition(distances(points[: 8 * k], 0, size), k - 1, axis=1)[:, k - 1]
    partial, pairs = np.zeros((len(queries), len(points)), np.float32), None
    for start in range(0, size, columns):
        stop = min(size, start + columns)
        slack = (1 + doubt / np.sqrt(stop)) ** 2 if stop < size else 1.0001
        limit = bound * np.float32(slack * stop / size)
        if pairs is None:
            partial += distances(points, start, stop)
            near = partial <= limit[:, None]
            if near.mean() < 0.05 or stop == size:
                pairs = np.nonzero(near)
                partial = partial[pairs]
        else:
            query, row = pairs
            partial = partial + ((points[row, start:stop] - queries[query, start:stop]) ** 2).sum(axis=1)
            near = partial <= limit[query]
            pairs, partial = (query[near], row[near]), partial[near]
    query, row = pairs
    last = np.full(len(queries), np.inf)
    nearest = nearest_of_each(query, k, partial)
    full = np.bincount(query, minlength=len(queries)) >= k
    np.maximum.at(worst := np.zeros(len(queries)), query[nearest], partial[nearest])
    last[full] = worst[full] * 1.0001 + 1e-6  # rounding may swap near ties, so what is hardly farther stays
    near = partial <= last[query]
    return query[near], row[near]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, probe_share: float = 0.7, doubt: float = 2.1, sample_rows: int = 20_000, seed: int = 42
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors found for every query.

    ``queries`` holds rows of ``vectors``. Lists are fitted on at most ``sample_rows`` vectors
    picked by hash; every vector is indexed. ``probe_share`` is the share of lists that a query
    reads: weakly clustered vectors need most of them for a recall above 0.9, and vectors of very
    different lengths all of them.
    """
    spark = vectors.sparkSession
    out = new_output_dir(spark, "vector-search")
    schema = "query_id long, rank int, vec_id long, score double"
    rows = write_table(usable(vectors), f"{out}/vectors")
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    n, largest = rows.agg(F.count("*"), F.max(F.sqrt(norm))).first()
    if not n:
        return spark.createDataFrame([], schema)
    sample = rows.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(sample_rows).toPandas()
    lists = Lists(np.stack(sample["embedding"]).astype(np.float32), largest * 1.000001, max(1, min(4096, int(n**0.5 / 2))), seed)
    probes = int(np.ceil(probe_share * len(lists.centres)))

    def dealt(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(list=lists.nearest(np.stack(frame["embedding"]).astype(np.float32)))

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    index = write_table(distinct.mapInPandas(dealt, "vec_id long, embedding array<float>, list int"), f"{out}/index")
    sizes = {r["list"]: r["count"] for r in index.groupBy("list").count().collect()}
    blocks = np.array([-(-sizes.get(i, 0) // BLOCK_ROWS) for i in range(len(lists.centres))])
    held = np.array([sizes.get(i, 0) for i in range(len(lists.centres))])

    def probed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for i in range(0, len(frame), 1024):
                part = frame.iloc[i:i + 1024]
                order = lists.distances(lists.rotated(np.stack(part["embedding"]).astype(np.float32))).argsort(axis=1)
                for query, vector, near in zip(part["query_id"], part["embedding"], order):
                    enough = int(np.searchsorted(held[near].cumsum(), 10 * k)) + 1
                    for number in near[: max(probes, enough)]:
                        found += [(query, vector, number, block) for block in range(blocks[number])]
            yield pd.DataFrame(found, columns=["query_id", "embedding", "list", "block"])

    def searched(key: tuple, block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(wanted):
            block = block.sort_values("vec_id")
            ids, plain = block["vec_id"].to_numpy(), np.stack(block["embedding"]).astype(np.float32)
            points, asked_for = lists.rotated(plain), np.stack(wanted["embedding"]).astype(np.float32)
            for start in range(0, len(wanted), 512):
                some = asked_for[start:start + 512]
                query, row = scan(points, lists.rotated(some), k + 1, doubt)
                score = exact_scores(plain[row], some[query])
                best = nearest_of_each(query, k + 1, -score, ids[row])
                found.append((wanted["query_id"].to_numpy()[start + query[best]], ids[row[best]], score[best]))
        if found:
            return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    # One search per distinct vector, under the smallest id that asks for it.
    firsts = asked.groupBy("embedding").agg(F.min("vec_id").alias("query_id"))
    counts = spark.createDataFrame([(i, int(b)) for i, b in enumerate(blocks)], "list int, blocks int")
    placed = index.join(broadcast_if_small(counts), "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    found = (
        placed.groupBy("list", "block")
        .cogroup(firsts.mapInPandas(probed, "query_id long, embedding array<float>, list int, block int").groupBy("list", "block"))
        .applyInPandas(searched, "query_id long, vec_id long, score double")
    )
    order = [F.desc("score"), "vec_id"]
    top = found.withColumn("place", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("place") <= k + 1)
    results = top.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    shared = firsts.join(results, "query_id").select("embedding", "found")
    own = asked.select(F.col("vec_id").alias("query_id"), "embedding").join(shared, "embedding")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"
    )
