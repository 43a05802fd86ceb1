"""Find licence notices in texts: exact phrases, and short notices with a few typing errors.

A notice that may hold up to *k* errors is split into *k* + 1 pieces, of which any
occurrence has at least one intact. Exact search for the pieces finds the places
to look at, and a regular expression with bounded errors checks each of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.decontaminate import WindowSet
from sonicat.llm.textbytes import ALPHANUMERIC, LOWER, slices, words

#: Phrases that name a licence, word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices, in lower case, with the licence that each grants.
NOTICES = {
    "licensed under the apache license, version 2.0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person": "mit",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "licensed under a creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
}

#: Characters of a notice for each error that it may hold.
LENGTH_PER_ERROR = 12


@dataclass
class Notice:
    text: str
    label: str
    errors: int

    def __post_init__(self):
        edges = np.linspace(0, len(self.text), self.errors + 2).astype(int).tolist()
        self.pieces = [(a, self.text[a:b].encode()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        self.pattern = regex.compile(f"(?b)(?:{regex.escape(self.text)}){{e<={self.errors}}}")

    def search(self, raw: bytes, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of its occurrences in bytes ``start`` .. ``end`` of lower-cased text."""
        reach = 4 * self.errors + 3
        todo = []
        for before, piece in self.pieces:
            at = raw.find(piece, start, end)
            while at >= 0:
                todo.append((max(start, at - before - reach), min(end, at - before + len(self.text) + reach)))
                at = raw.find(piece, at + 1, end)
        done = start
        for lo, hi in sorted(set(todo)):
            lo = max(lo, done)
            while lo > start and lo < end and raw[lo] & 0xC0 == 0x80:
                lo -= 1
            while lo < hi and (match := self.pattern.search(text := raw[lo:hi].decode(errors="ignore"))):
                begin = lo + len(text[: match.start()].encode())
                stop = lo + len(text[: match.end()].encode())
                yield begin, stop, sum(match.fuzzy_counts)
                lo = done = max(stop, lo + 1)


def find_notices(
    docs: DataFrame, id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """Per document: its id, ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` lists (label, word) for every place where a phrase's words stand
    in a row, ``notices`` (label, start, end, errors) for every notice found,
    with start and end in bytes of the text's UTF-8 form. Both are in order of
    place. A null text is empty and has none.
    """
    exact = WindowSet([(label, phrase) for phrase, label in phrases.items()], max(len(p.split()) for p in phrases) if phrases else 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(notice, label, len(notice) // LENGTH_PER_ERROR) for notice, label in notices.items()]
        for batch in batches:
            counts = np.zeros(len(batch), dtype=np.int64)
            places = [[] for _ in range(len(batch))]
            spans = [[] for _ in range(len(batch))]
            for part in slices(batch["text"]):
                data = LOWER[part.data]
                found = words(data, part.offsets, ALPHANUMERIC)
                counts[part.first : part.last] = found.counts
                for word, _, owner in exact.search(data, found):
                    row = int(np.searchsorted(found.first, word, side="right")) - 1
                    places[part.first + row].append({"label": exact.items[owner], "word": word - int(found.first[row])})
                raw = data.tobytes()
                for notice in known:
                    rows = {int(r) for _, piece in notice.pieces for r in _rows_with(raw, piece, part.offsets)}
                    for row in sorted(rows):
                        a, b = int(part.offsets[row]), int(part.offsets[row + 1])
                        spans[part.first + row] += [
                            {"label": notice.label, "start": start - a, "end": end - a, "errors": errors} for start, end, errors in notice.search(raw, a, b)
                        ]
            ordered = [sorted(x, key=lambda p: (p["word"], p["label"])) for x in places], [sorted(x, key=lambda s: (s["start"], s["label"])) for x in spans]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts), pa.array(ordered[0], _PLACES), pa.array(ordered[1], _SPANS)], names=[id, "n_words", "phrases", "notices"]
            )

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    listed = "phrases array<struct<label:string,word:bigint>>, notices array<struct<label:string,start:bigint,end:bigint,errors:bigint>>"
    return rows.mapInArrow(search, f"`{id}` {kind}, n_words bigint, {listed}")


_PLACES = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64())]))


def _rows_with(raw: bytes, piece: bytes, offsets: np.ndarray) -> Iterator[int]:
    """Rows in which ``piece`` stands."""
    at = raw.find(piece)
    while at >= 0:
        row = int(np.searchsorted(offsets, at, side="right")) - 1
        yield row
        at = raw.find(piece, max(at + 1, int(offsets[row + 1]) - len(piece) + 1))
