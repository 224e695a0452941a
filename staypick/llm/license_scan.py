"""Find licence notices in whole texts, exactly and with a few wrong letters.

A text is reduced to its lower-case words joined by single spaces. Fixed phrases are counted
where their words stand consecutively. Short notices are also found with up to k edits: a
notice is cut into k + 1 pieces, one of which must occur unchanged; each such place is then
verified by the ``regex`` library's bounded-error matching, which gives span and edits.

Defined cases: a null or empty text has no words and no labels; repeated rows are scanned alike;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: phrase and label
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: notice, label and the edits allowed in it
NOTICES = (
    ("gnu general public license", "gpl", 3),
    ("gnu lesser general public license", "lgpl", 3),
    ("apache license", "apache", 1),
    ("apache software license", "apache", 2),
    ("mit license", "mit", 1),
    ("creative commons attribution", "cc-by", 3),
    ("mozilla public license", "mpl", 3),
    ("bsd license", "bsd", 1),
    ("permission is hereby granted free of charge to any person", "mit", 5),
    ("redistribution and use in source and binary forms", "bsd", 5),
)

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, spans array<struct<label:string,first_word:long,last_word:long,edits:int>>"
)

# Upper case becomes lower case; every ASCII byte that is no letter or digit becomes a space.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class Notice:
    """One notice with its exact seeds and its bounded-error pattern."""

    def __init__(self, text: str, label: str, edits: int):
        self.text, self.label, self.edits = text.encode(), label, edits
        cuts = [len(self.text) * i // (edits + 1) for i in range(edits + 2)]
        self.seeds = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.text, literal_spaces=True), edits))

    def find(self, line: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) of every place in ``line``, which has a space at both ends."""
        reach, done = len(self.text) + self.edits + 1, set()
        for offset, seed in self.seeds:
            at = line.find(seed)
            while at >= 0:
                low = max(0, at - offset - self.edits - 1)
                match = self.pattern.search(line, low, min(len(line), at - offset + reach))
                if match and match.span() not in done:
                    done.add(match.span())
                    yield *match.span(), sum(match.fuzzy_counts)
                at = line.find(seed, at + 1)


def scan_text(text: bytes, phrases, notices: list[Notice]) -> tuple:
    words = split_words(text)
    line = b" " + b" ".join(words) + b" "
    starts, base = [], set()
    for phrase, label in phrases:
        at = line.find(phrase)
        while at >= 0:
            starts.append(at + 1)
            base.add(label)
            at = line.find(phrase, at + 1)
    found = [(notice, *place) for notice in notices for place in notice.find(line)]
    # Words are told by the spaces before them, which are looked up only in texts with a hit.
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32) if starts or found else np.array([], int)
    word_at = lambda place: int(np.searchsorted(spaces, place)) - 1
    first_words = [word_at(at) for at in starts]
    spans = [(notice.label, word_at(start), word_at(end), edits) for notice, start, end, edits in found]
    score = max((1 - edits / len(notice.text) for notice, _, _, edits in found), default=0.0)
    labels = {notice.label for notice, *_ in found}
    return (
        len(words), len(first_words), min(first_words, default=None), max(first_words, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if base else score,
        [dict(zip(("label", "first_word", "last_word", "edits"), s)) for s in sorted(spans, key=lambda s: s[1:])],
    )


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per document: words, exact phrase places, labels, score and fuzzy spans.

    ``score`` is 1 for an exact phrase, else the best notice's share of right letters.
    """
    exact = [(f" {p} ".encode(), label) for p, label in phrases]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fuzzy = [Notice(*n) for n in notices]
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = [scan_text(t.as_py() or b"", exact, fuzzy) for t in texts]
            columns = list(zip(*found)) or [()] * 8
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), spans_type]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names
            )

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    spans_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32())]))
    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
