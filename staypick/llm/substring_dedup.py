"""Remove long word passages that also stand in a document with a smaller id.

Works on a sparse de Bruijn graph of the texts. Its edges are runs of k consecutive words. Of
the edges in every window of ``window`` words only the one with the smallest hash is kept, so equal
windows keep the same edge. Each kept edge carries its source coordinates and a hash for every
window that chose it. Edges that meet under one hash are compared window by window against the
smallest document id; what repeats is a path of edges without a branch, and the pieces of one
document are compacted into maximal spans by a grouped join on their coordinates.

Defined cases: null, blank and short texts lose nothing; a null doc_id takes no part; rows that
share a doc_id count as one document; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypick.llm.rolling import Rolling, chosen_places, joined_spans, mixed

EDGES = "edge long, doc_id long, start long, windows binary, n long"
SPANS = "doc_id long, start long, stop long"


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per whitespace-separated word."""
    line = b" ".join(text.split())
    if not line:
        return np.zeros(0, np.uint64)
    letters = np.frombuffer(line, np.uint8)
    gaps = np.flatnonzero(letters == 32)
    starts, stops = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(letters)]))
    return Rolling(letters.astype(np.uint64) + np.uint64(1)).between(starts, stops)


def document_edges(words: np.ndarray, window: int, k: int) -> Iterator[tuple[int, int, bytes]]:
    """(edge, first window that chose it, hashes of these windows) in order.

    Each window has 64 bits of its own besides its edge's: the ends of a passage that many
    documents share put a different window of each of them under one edge.
    """
    rolled = Rolling(mixed(words))
    edges, windows = rolled.windows(k), rolled.windows(window)
    places = chosen_places(edges, window - k + 1)
    if len(places):
        firsts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
        stops = [*firsts[1:].tolist(), len(places)]
        for edge, a, b in zip(edges[places[firsts]].view(np.int64).tolist(), firsts.tolist(), stops):
            yield edge, a, windows[a:b].tobytes()


def settled(edges: list[int], doc_ids: list[int], starts: list[int], runs: list[bytes], sizes: list[int]) -> pa.RecordBatch:
    """Rows of EDGES, without those that a smaller document of the same batch already settles.

    ``runs`` tell the windows of an edge apart and ``sizes`` count them. Settled windows are known
    to repeat. They travel as spans, joined where they follow each other, without ``windows`` and
    under a key of their own, so that a frequent passage doesn't pile up.
    """
    smallest: dict[tuple[int, bytes], int] = {}
    for key, doc_id in zip(zip(edges, runs), doc_ids):
        if doc_id <= smallest.get(key, doc_id):
            smallest[key] = doc_id
    open_rows, spans = [], []
    for edge, doc_id, start, run, n in zip(edges, doc_ids, starts, runs, sizes):
        if smallest[edge, run] == doc_id:
            open_rows.append((edge, doc_id, start, run, n))
        elif spans and spans[-1][1] == doc_id and spans[-1][2] + spans[-1][4] == start:
            spans[-1][4] += n
        else:
            spans.append([edge ^ start * 0x9E3779B1 % (1 << 62), doc_id, start, b"", n])
    columns = list(zip(*open_rows, *spans)) or [()] * 5
    kinds = [pa.int64()] * 3 + [pa.binary(), pa.int64()]
    names = ["edge", "doc_id", "start", "windows", "n"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)


def edges(docs: DataFrame, window: int, k: int) -> DataFrame:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                rows += [(e, doc_id, a, h, len(h) // 8) for e, a, h in document_edges(word_hashes(text.as_py()), window, k)]
                if len(rows) > 50_000:
                    yield settled(*zip(*rows))
                    rows = []
            if rows:
                yield settled(*zip(*rows))

    return docs.filter("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(cut, EDGES)


class Seen:
    """Smallest document of every window, for edges that arrive sorted by (edge, doc_id)."""

    def __init__(self):
        self.edge, self.keys, self.docs = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def repeated(self, edge: np.ndarray, doc: np.ndarray, row: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Which windows also stand in a smaller document. ``row`` is each window's row."""
        held = np.full(len(self.keys), self.edge if len(self.keys) else 0, np.int64)
        edges, docs = np.concatenate((held, edge[row])), np.concatenate((self.docs, doc[row]))
        keys = np.concatenate((self.keys, window))
        _, first, back = np.unique(mixed(edges.view(np.uint64)) + keys, return_index=True, return_inverse=True)
        if len(edge):
            last = first[edges[first] == edge[-1]]
            self.edge, self.keys, self.docs = edge[-1], keys[last], docs[last]
        return (docs[first][back] < docs)[len(held):]


def stored_hashes(runs: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(runs), np.uint64)


def repeated_spans(edge_rows: DataFrame, window: int, hashes: Callable[[list[bytes]], np.ndarray] = stored_hashes) -> DataFrame:
    """(doc_id, start, stop): words covered by windows that a smaller document also holds.

    ``hashes`` gives the 64-bit hashes of all windows in a list of runs.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Seen()
        for batch in batches:
            if not batch.num_rows:
                continue
            edge, doc, start = (batch.column(i).to_numpy() for i in range(3))
            runs, n = batch.column(3).to_pylist(), batch.column(4).to_numpy()
            known = np.array([not run for run in runs])
            sizes = np.where(known, 0, n)
            row = np.repeat(np.arange(len(edge)), sizes)
            place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            again = seen.repeated(edge, doc, row, hashes(runs))
            row, place = row[again], place[again]
            first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)))) if len(row) else row
            last = np.concatenate((first[1:] - 1, [len(row) - 1])) if len(row) else row
            settled_rows = np.flatnonzero(known)
            spans = (
                np.concatenate((doc[row[first]], doc[settled_rows])),
                np.concatenate((place[first], start[settled_rows])),
                np.concatenate((place[last], start[settled_rows] + n[settled_rows] - 1)) + window,
            )
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in spans], names=["doc_id", "start", "stop"])

    return edge_rows.repartition("edge").sortWithinPartitions("edge", "doc_id").mapInArrow(compare, SPANS)


def remove_repeated_passages(docs: DataFrame, window: int = 50, k: int = 25) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text, its words joined by one space.

    A word goes if a window of ``window`` words around it also starts in a document with a
    smaller id; windows are judged on the input.
    """
    spans = repeated_spans(edges(docs, window, k), window)
    paths = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, texts = [], [], []
            for text, spans in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                words, kept, at = (text.as_py() or b"").split(), [], 0
                if spans.is_valid:
                    starts, stops = (x.to_numpy() for x in spans.values.flatten())
                    for a, b in zip(*(x.tolist() for x in joined_spans(starts, stops))):
                        kept += words[at:a]
                        at = b
                kept += words[at:]
                sizes.append(len(words))
                gone.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return docs.select("doc_id", "text").join(paths, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
