"""Remove byte strings that also stand in a document with a smaller id.

Only suffixes that can repeat are compared. Every string of ``length`` bytes names the k-byte
gram inside it with the smallest hash, so equal strings name equal grams. A first pass finds
the grams that occur more than once; the suffixes around these are then sorted by gram and
document, and each is compared with the smallest document that holds the same string. They travel
as text, which takes less room than a hash of every string, and are hashed where they are compared.

Texts are packed once into compressed chunks in the shared folder. The passes read the chunks,
and only marks and spans are shuffled.

Defined cases: null, empty and short texts lose nothing; a null doc_id takes no part in the
comparison; rows that share a doc_id count as one document; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staypick.llm.rolling import Rolling, chosen_places, joined_spans
from staypick.llm.substring_dedup import EDGES, repeated_spans, settled
from staypick.session import DEFAULT_BROADCAST_BYTES, new_output_dir, write_table

CHUNK_BYTES = 2_000_000
BUCKET_BYTES = 32_000_000
PACKED = "doc_ids array<long>, sizes array<long>, bytes long, packed binary"


def pack_texts(docs: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write all texts as rows of about ``chunk_bytes`` each, numbered from 0 in column ``chunk``."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, total = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                ids.append(doc_id)
                texts.append(text.as_py() or b"")
                total += len(texts[-1])
                if total >= chunk_bytes:
                    yield _chunk(ids, texts)
                    ids, texts, total = [], [], 0
        if ids:
            yield _chunk(ids, texts)

    def _chunk(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        line = b"\n".join(texts)
        longs = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], longs), pa.array([[len(t) for t in texts]], longs), pa.array([len(line)]), pa.array([zstandard.compress(line, 3)])],
            names=["doc_ids", "sizes", "bytes", "packed"],
        )

    # Spark numbers rows by partition << 33 + row. The chunks of earlier partitions, counted, close the gaps.
    row = F.monotonically_increasing_id()
    stored = write_table(
        docs.select("doc_id", "text").mapInArrow(packed, PACKED).select("*", F.shiftright(row, 33).alias("part"), row.bitwiseAND((1 << 33) - 1).alias("place")),
        f"{path}/chunks",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    firsts = write_table(stored.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")), f"{path}/firsts")
    return stored.join(F.broadcast(firsts), "part").withColumn("chunk", F.col("first") + F.col("place")).drop("part", "place", "first")


class Chunk:
    """The texts of one chunk, one byte apart, and the grams that their strings name."""

    def __init__(self, sizes: list[int], packed: bytes):
        self.line = zstandard.decompress(packed)
        self.stops = np.cumsum(np.array(sizes, np.int64) + 1) - 1
        self.starts = self.stops - np.array(sizes, np.int64)

    def name_grams(self, length: int, k: int) -> None:
        rolled = Rolling(np.frombuffer(self.line, np.uint8).astype(np.uint64) + np.uint64(1))
        grams = rolled.windows(k)
        places = chosen_places(grams, length - k + 1)
        owner = np.repeat(np.arange(len(self.stops)), self.stops - self.starts + 1)[: len(places)]
        whole = np.arange(len(places)) + length <= self.stops[owner]
        fresh = np.concatenate(([True], (places[1:] != places[:-1]) | ~whole[:-1])) if len(places) else whole
        self.first = np.flatnonzero(fresh & whole)
        ends = np.flatnonzero(np.concatenate((fresh[1:] | ~whole[1:], [True])) & whole) if len(places) else self.first
        self.last, self.owner, self.gram = ends + 1, owner[self.first], grams[places[self.first]]

    def by_bucket(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Order of the named grams by bucket, and where each bucket ends."""
        bucket = ((self.gram >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        return np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))


def repeated_grams(chunks: DataFrame, length: int, k: int, buckets: int) -> DataFrame:
    """(chunk, bucket, marks): one bit per named gram of the chunk's bucket, set if it occurs elsewhere too."""

    def named(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, sizes, packed in zip(frame["chunk"], frame["sizes"], frame["packed"]):
                chunk = Chunk(sizes, packed)
                chunk.name_grams(length, k)
                order, ends = chunk.by_bucket(buckets)
                parts = np.split(chunk.gram.astype(np.uint32)[order], ends[:-1])
                rows = pd.DataFrame({"chunk": number, "bucket": np.arange(buckets), "grams": [p.tobytes() for p in parts]})
                yield rows[rows["grams"].str.len() > 0]

    def marked(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        grams = np.frombuffer(b"".join(frame["grams"]), np.uint32)
        ordered = np.sort(grams)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        again = np.zeros(len(grams), bool)
        if len(twice):
            at = np.minimum(np.searchsorted(twice, grams), len(twice) - 1)
            again = twice[at] == grams
        parts = np.split(again, np.cumsum(frame["grams"].str.len().to_numpy() // 4)[:-1])
        return pd.DataFrame({"chunk": frame["chunk"], "bucket": frame["bucket"], "marks": [np.packbits(p).tobytes() for p in parts]})

    return (
        chunks.select("chunk", "sizes", "packed").mapInPandas(named, "chunk long, bucket int, grams binary")
        .groupBy("bucket").applyInPandas(marked, "chunk long, bucket int, marks binary")
    )


def _with_facts(chunks: DataFrame, facts: DataFrame, size_in_bytes: int) -> DataFrame:
    """Join facts about chunks to them; they are sent to all tasks only up to a fixed size."""
    return chunks.join(F.broadcast(facts) if size_in_bytes <= DEFAULT_BROADCAST_BYTES else facts, "chunk", "left")


def string_hashes(runs: list[bytes], length: int) -> np.ndarray:
    """64-bit hash of every string of ``length`` bytes inside each run."""
    hashes = Rolling(np.frombuffer(b"".join(runs), np.uint8).astype(np.uint64) + np.uint64(1)).windows(length)
    inside = np.ones(len(hashes) + length - 1, bool)
    stops = np.cumsum([len(run) for run in runs if run], dtype=np.int64)
    for step in range(1, length):
        inside[stops - step] = False
    return hashes[inside[: len(hashes)]]


def repeating_suffixes(chunks: DataFrame, length: int, k: int, buckets: int) -> DataFrame:
    """Runs of strings around every gram that occurs more than once; ``start`` is chunk << 32 + byte."""

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ids, sizes, packed, marks in zip(*(column.to_pylist() for column in batch.columns)):
                chunk = Chunk(sizes, packed)
                chunk.name_grams(length, k)
                order, ends = chunk.by_bucket(buckets)
                again = np.zeros(len(order), bool)
                for mark in marks or ():
                    rows = order[ends[mark["bucket"] - 1] if mark["bucket"] else 0: ends[mark["bucket"]]]
                    again[rows] = np.unpackbits(np.frombuffer(mark["marks"], np.uint8), count=len(rows))
                known = np.array([i is not None for i in ids])
                found = np.flatnonzero(again & known[chunk.owner])
                names = np.array([i or 0 for i in ids], np.int64)[chunk.owner[found]]
                first, last = chunk.first[found], chunk.last[found]
                runs = [chunk.line[a:b] for a, b in zip(first.tolist(), (last + length - 1).tolist())]
                grams = chunk.gram[found].view(np.int64).tolist()
                yield settled(grams, names.tolist(), (first + (number << 32)).tolist(), runs, (last - first).tolist())

    marks = write_table(repeated_grams(chunks, length, k, buckets), new_output_dir(chunks.sparkSession, "gram-marks"))
    size = marks.agg(F.sum(F.length("marks") + 16)).first()[0] or 0
    facts = marks.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "marks")).alias("marks"))
    joined = _with_facts(chunks.select("chunk", "doc_ids", "sizes", "packed"), facts, size)
    return joined.select("chunk", "doc_ids", "sizes", "packed", "marks").mapInArrow(suffixes, EDGES)


def remove_repeated_strings(docs: DataFrame, length: int = 50, k: int = 26) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (bytes).

    A byte goes if a string of ``length`` bytes around it also starts in a document with a
    smaller id; strings are judged on the input.
    """
    chunks = pack_texts(docs, new_output_dir(docs.sparkSession, "packed-texts"))
    total = chunks.agg(F.sum("bytes")).first()[0] or 0
    spans = repeated_spans(repeating_suffixes(chunks, length, k, 1 + total // BUCKET_BYTES), length, lambda runs: string_hashes(runs, length))
    place = F.col("start").bitwiseAND((1 << 32) - 1)
    found = spans.groupBy(F.shiftright("start", 32).alias("chunk")).agg(
        F.collect_list(F.struct(place.alias("start"), (F.col("stop") - F.col("start") + place).alias("stop"))).alias("spans")
    )

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ends = joined_spans(*(x.to_numpy() for x in batch.column(1)[row].values.flatten()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), *(pa.array([x], pa.list_(pa.int64())) for x in ends)], names=["chunk", "starts", "stops"]
                )

    cuts = write_table(
        found.mapInArrow(merged, "chunk long, starts array<long>, stops array<long>"), new_output_dir(docs.sparkSession, "cuts")
    )
    cut_bytes = cuts.agg(F.sum(F.size("starts") * 16 + 64)).first()[0] or 0

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, packed, first, last = (column[row] for column in batch.columns)
                chunk = Chunk(sizes.as_py(), packed.as_py())
                starts, stops = (np.array(x.as_py() or [], np.int64) for x in (first, last))
                out = []
                lows, highs = np.searchsorted(starts, chunk.starts), np.searchsorted(starts, chunk.stops)
                for a, b, low, high in zip(chunk.starts.tolist(), chunk.stops.tolist(), lows, highs):
                    kept, at = [], a
                    for x, y in zip(starts[low:high].tolist(), stops[low:high].tolist()):
                        kept.append(chunk.line[at:x])
                        at = y
                    kept = b"".join([*kept, chunk.line[at:b]])
                    out.append((b - a, b - a - len(kept), int(high - low), kept))
                kinds = [pa.int64()] * 3 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, *(pa.array(c, t) for c, t in zip(zip(*out), kinds))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    return _with_facts(chunks.select("chunk", "doc_ids", "sizes", "packed"), cuts, cut_bytes).select(
        "doc_ids", "sizes", "packed", "starts", "stops"
    ).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
