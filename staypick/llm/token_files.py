"""Token ids in files of directly addressable codes.

Every id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every id and a bitmap
that tells which ids go on; level 1 holds the next chunk of these only, and so on. Counts of set bits
before every ``BLOCK`` entries lead from an entry to its chunk one level up, so any id, or any run of
ids, is read by its position without decoding what stands before it.

A file starts with ``MAGIC``, the number of levels as an unsigned 64-bit integer and the entries of
every level likewise. Per level follow the chunks, the bitmap (lowest bit first) and the counts as
unsigned 32-bit integers; all numbers are little-endian.

Documents are stored in ascending order of doc_id. Tasks write files under names of their own and hand
over one index row per document, so a repeated task leaves no trace in the index. The folder must be
one that ``pyarrow.fs`` opens.

Defined cases: null and empty texts hold the end id only; rows that share a doc_id are all stored, in
an order set by their texts; rows without a doc_id come first; an empty table gives an empty index.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from staypick.session import broadcast_if_small, write_table

MAGIC = b"DACIDS01"
BLOCK = 512
# A file is closed after the document that brings it to this many ids.
FILE_IDS = 1 << 24
KNOWN_WORDS = 1 << 20


def encode_codes(ids: np.ndarray) -> bytes:
    """The file that holds these ids."""
    levels, left = [], ids.astype(np.uint32)
    while len(left) or not levels:
        more = left > 255
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK)) if len(more) else np.zeros(0, int)
        ranks = np.concatenate(([0], np.cumsum(counts)[:-1])) if len(counts) else counts
        parts = (left.astype(np.uint8), np.packbits(more, bitorder="little"), ranks.astype("<u4"))
        levels.append((len(left), b"".join(part.tobytes() for part in parts)))
        left = left[more] >> 8
    sizes = struct.pack(f"<{len(levels) + 1}Q", len(levels), *(n for n, _ in levels))
    return b"".join((MAGIC, sizes, *(body for _, body in levels)))


class CodeFile:
    """Random access to the ids of one open file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        magic, n_levels = struct.unpack("<8sQ", source.read_at(16, 0))
        if magic != MAGIC:
            raise ValueError("not a file of directly addressable codes")
        sizes = struct.unpack(f"<{n_levels}Q", source.read_at(8 * n_levels, 16))
        self.levels, at = [], 16 + 8 * n_levels
        for n in sizes:
            bitmap, ranks = at + n, at + n + -(-n // 8)
            self.levels.append((at, bitmap, ranks))
            at = ranks + 4 * -(-n // BLOCK)
        self.n_ids = sizes[0]

    def _read(self, at: int, size: int, kind: str = "u1") -> np.ndarray:
        return np.frombuffer(self.source.read_at(size, at), kind)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"positions {start} to {stop} of {self.n_ids}")
        found = np.zeros(stop - start, np.uint32)
        places = slice(None)
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            if start == stop:
                break
            found[places] |= self._read(chunks + start, stop - start).astype(np.uint32) << np.uint32(8 * level)
            block = start // BLOCK
            first = block * BLOCK
            bits = np.unpackbits(self._read(bitmap + first // 8, -(-stop // 8) - first // 8), bitorder="little")
            more = bits[start - first:stop - first].view(bool)
            places = np.flatnonzero(more) if level == 0 else places[more]
            start = int(self._read(ranks + 4 * block, 4, "<u4")[0]) + int(np.count_nonzero(bits[: start - first]))
            stop = start + len(places)
        return found


class WordEncoder:
    """Ids of whole texts from a tokenizer that ignores case and joins nothing across white space.

    For such a tokenizer a text's ids are those of its words in turn, so each different word is encoded
    once and looked up after that. A word is also cut before punctuation that follows a letter or digit,
    as the tokenizer does. Texts that hold one of the tokenizer's added tokens are encoded as a whole, and
    with ``by_word=False`` all are.
    """

    def __init__(self, tokenizer_file: str, by_word: bool = True):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.by_word = by_word
        self.added = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids per text, all ids)"""
        found = [code.ids for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return _flat(found)

    def _encoded_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Normalising and splitting leave plain words as they are, so these go straight to the model.
        tokenize = self.tokenizer.model.tokenize
        found = [[token.id for token in tokenize(word)] if word.isascii() and word.isalpha() else None for word in words]
        others = [place for place, ids in enumerate(found) if ids is None]
        for place, code in zip(others, self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            found[place] = code.ids
        return _flat(found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids per text, all ids in turn) of a string array; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            return self._encoded(texts.to_pylist())
        lower = pc.ascii_lower(texts)
        whole = pa.array(np.zeros(len(texts), bool))
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(lower, token))
        sizes, ids = self._looked_up(pc.if_else(whole, "", lower))
        places = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        own_sizes, own_ids = self._encoded(texts.filter(whole).to_pylist())
        ids = np.insert(ids, np.repeat(np.cumsum(sizes)[places], own_sizes), own_ids)
        sizes[places] = own_sizes
        return sizes, ids

    def _looked_up(self, lower: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cut = pc.replace_substring_regex(lower, r"([a-z0-9])([!-/:-@\[-`{-~])", r"\1 \2")
        split = pc.ascii_split_whitespace(cut)
        words = split.flatten().dictionary_encode()
        wanted = words.dictionary.to_pylist()
        if len(self.places) > KNOWN_WORDS:
            self._forget()
        new = [word for word in wanted if word not in self.places]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        sizes, ids = self._encoded_words(new)
        self.sizes, self.ids = np.concatenate((self.sizes, sizes)), np.concatenate((self.ids, ids))
        place = np.fromiter(map(self.places.__getitem__, wanted), np.int64, len(wanted))[words.indices.to_numpy()]
        long = self.sizes[place]
        ends = np.concatenate(([0], np.cumsum(long)))
        starts = (np.cumsum(self.sizes) - self.sizes)[place]
        ids = self.ids[np.repeat(starts - ends[:-1], long) + np.arange(ends[-1])]
        text_ends = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))))
        return np.diff(ends[text_ends]), ids


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(length of every list, all numbers in turn)"""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return sizes, np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum()))


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, by_word: bool = True) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write the ids below ``folder``.

    Returns the index that is written beside them: doc_id, file, first (the document's position in its
    file), n_tokens and start (its position among all ids).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file, by_word)
        part = TaskContext.get().partitionId()
        store, root = _open_folder(folder)
        store.create_dir(f"{root}/ids", recursive=True)
        held, rows, size, number = [], [], 0, 0

        def closed() -> Iterator[pa.RecordBatch]:
            name = f"ids/{part:06d}-{number:06d}-{uuid.uuid4().hex[:12]}.dac"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(encode_codes(np.concatenate(held)))
            for doc_ids, first, n in rows:
                same = [pa.array([value] * len(n), type) for value, type in ((part, pa.int32()), (number, pa.int32()), (name, pa.string()))]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, *same, pa.array(first), pa.array(n)], names=["doc_id", "part", "number", "file", "first", "n_tokens"]
                )

        for batch in batches:
            n, ids = encoder.encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(n), end_id).astype(np.uint32)
            ends = np.cumsum(n + 1)
            done = 0
            while done < len(n):
                before = ends[done - 1] if done else 0
                # Up to and with the document that fills the file.
                stop = min(len(n), int(np.searchsorted(ends, before + FILE_IDS - size)) + 1)
                rows.append((batch.column(0).slice(done, stop - done), ends[done:stop] - n[done:stop] - 1 - before + size, n[done:stop] + 1))
                held.append(ids[before:ends[stop - 1]])
                size += len(held[-1])
                done = stop
                if size >= FILE_IDS:
                    yield from closed()
                    held, rows, size, number = [], [], 0, number + 1
        if held:
            yield from closed()

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"doc_id {kind}, part int, number int, file string, first long, n_tokens long"
    index = write_table(ordered.mapInArrow(written, schema), f"{folder}/written")
    # One row per file of FILE_IDS ids, so this order by a single window stays small.
    files = index.groupBy("part", "number", "file").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = write_table(files.select("file", before.alias("before")), f"{folder}/files")
    placed = index.join(broadcast_if_small(starts), "file")
    return write_table(placed.select("doc_id", "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start")), f"{folder}/index")


def read_token_ids(index: DataFrame, folder: str) -> DataFrame:
    """The rows of ``index`` with ``ids``: the document's ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        name, codes = None, None
        for batch in batches:
            found = []
            for file, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    with store.open_input_file(f"{root}/{file}") as source:
                        codes = CodeFile(pa.BufferReader(source.readall()))
                    name = file
                found.append(codes.ids(first, first + n).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "ids"])

    n_files = max(1, index.select("file").distinct().count())
    rows = index.repartition(n_files, "file").sortWithinPartitions("file", "first")
    return rows.mapInArrow(read, StructType([*rows.schema.fields, StructField("ids", BinaryType())]))
