"""Remove text that repeats: every byte of a long string that also starts earlier in the corpus.

The strings of ``LENGTH`` bytes at all places are the *windows*. Sorting all
suffixes of the corpus would bring equal windows together, but almost no text
repeats. So the windows are first cut into runs that share an *anchor*, the run of
``GRAM`` bytes in them with the smallest hash. Equal windows have equal anchors:

1. Runs that are equal as a whole to an earlier run are repeats.
2. A run whose anchor nothing else has holds no repeat.
3. What remains, where copies begin and end, goes to the shard of its anchor. There
   its suffixes are sorted by induction, with queues on disk, and windows that are
   neighbours in that order and agree in all their bytes are repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.frames import light, unused, with_columns
from sonicat.llm.suffixes import sorted_suffixes
from sonicat.llm.textbytes import Slice, byte_hashes, mix64, release_memory, slices
from sonicat.workspace import materialize, run_dir

LENGTH = 100
GRAM = 32
#: Bytes whose suffixes are sorted at a time, unless a single anchor has more.
SHARD_BYTES = 1 << 20
_PLACE = 23
_PIECE = 1 << 22


def segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH):
    """Runs of windows that share their anchor: (first window, count, anchor's hash, hash of all their bytes)."""
    grams = length - GRAM + 1
    size = len(data) - length + 1
    if size <= 0:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),) * 2
    hashes = byte_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    keys = hashes.of(at, at + GRAM)
    marked = keys >> np.uint64(_PLACE) << np.uint64(_PLACE) | at.astype(np.uint64)
    blocks = np.full(-(-len(marked) // grams) * grams, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(marked)] = marked
    blocks = blocks.reshape(-1, grams)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(before[:size], after[grams - 1 : grams - 1 + size]) & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
    # Windows that reach into the next row do not count.
    whole = np.ones(len(data) + 1, dtype=bool)
    for back in offsets[1:].tolist():
        whole[max(0, back - length + 1) : back] = False
    starts = np.flatnonzero(whole[:size])
    if len(starts) == 0:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),) * 2
    anchors = anchors[starts]
    edges = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(starts)]))
    first, counts, anchor = starts[edges[:-1]], np.diff(edges), anchors[edges[:-1]]
    whole_hash = hashes.of(first, first + counts - 1 + length)
    return first, counts, keys[anchor], mix64(whole_hash ^ mix64((anchor - first).astype(np.uint64)))


def _pieces(part: Slice, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(place of its first byte, bytes, row ends): a very long text in pieces that overlap by less than a window."""
    if len(part.data) <= 2 * _PIECE:
        yield 0, part.data, part.offsets
        return
    for at in range(0, max(1, len(part.data) - length + 1), _PIECE):
        data = part.data[at : at + _PIECE + length - 1]
        inside = part.offsets[(part.offsets > at) & (part.offsets < at + len(data))] - at
        yield at, data, np.concatenate(([0], inside, [len(data)]))


_RUNS = ["anchor", "bytes", "row", "start", "count", "repeat"]


def _runs(anchor, whole, row, start, count, repeat) -> pa.RecordBatch:
    columns = [anchor.view(np.int64), whole.view(np.int64), row, start.astype(np.int32), count.astype(np.int32), repeat]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_RUNS)


def _find_runs(length: int):
    """Every run of windows; of equal ones in a batch all but the earliest are marked as repeats."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            found = []
            for part in slices(batch["text"]):
                for at, data, offsets in _pieces(part, length):
                    first, counts, anchors, whole = segments(data, offsets, length)
                    row = np.searchsorted(part.offsets, first + at, side="right") - 1
                    found.append((anchors, whole, rows[part.first + row], first + at - part.offsets[row], counts))
            if not found:
                continue
            anchors, whole, row, start, counts = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((start, row))
            _, earliest = np.unique(mix64(anchors)[order] ^ whole[order], return_index=True)
            repeat = np.ones(len(row), dtype=bool)
            repeat[order[earliest]] = False
            yield _runs(anchors, whole, row, start, counts, repeat)

    return find


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by anchor, bytes and place: repeats, and the first of each run whose anchor has different ones."""
    held = None
    for batch in batches:
        if len(batch) == 0:
            continue
        done = batch["repeat"].to_numpy(zero_copy_only=False)
        columns = [batch[name].to_numpy() for name in _RUNS[:5]]
        if done.any():
            yield _runs(*(c[done] for c in columns), done[done])
            columns = [c[~done] for c in columns]
        shared = np.zeros(len(columns[0]), dtype=bool)
        if held is not None:
            columns = [np.concatenate([h, c]) for h, c in zip(held[0], columns, strict=True)]
            shared = np.insert(shared, 0, held[1])
        if len(shared) == 0:
            continue
        anchors, whole = columns[:2]
        new = np.insert((anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1]), 0, True)
        if not new.all():
            yield _runs(*(c[~new] for c in columns), np.ones((~new).sum(), dtype=bool))
        columns, shared = [c[new] for c in columns], shared[new]
        same = columns[0][1:] == columns[0][:-1]
        shared[1:] |= same
        shared[:-1] |= same
        # The next batch may have more of the last anchor.
        held = [c[-1:] for c in columns], shared[-1]
        shared[-1] = False
        yield _runs(*(c[shared] for c in columns), np.zeros(shared.sum(), dtype=bool))
    if held is not None and held[1]:
        yield _runs(*held[0], np.zeros(1, dtype=bool))


def _repeated_windows(texts: list[bytes], first_windows: np.ndarray, length: int) -> np.ndarray:
    """Which windows of the texts, numbered through, equal one of an earlier text; ``first_windows`` has each text's first number."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    # Bytes become 2 .. 257; a 1 follows each text, and one 0 all of them.
    symbols = np.ones(len(data) + len(texts) + 1, dtype=np.int16)
    symbols[-1] = 0
    text_of = np.repeat(np.arange(len(texts)), sizes)
    symbols[np.arange(len(data)) + text_of] = data.astype(np.int16) + 2
    begins = ends - sizes + np.arange(len(texts))
    number = np.full(len(symbols), -1)
    counts = sizes - length + 1
    steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    number[np.repeat(begins, counts) + steps] = np.repeat(first_windows, counts) + steps
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    repeated = np.zeros(counts.sum(), dtype=bool)
    for part in sorted_suffixes(symbols, length):
        part = part[number[part] >= 0]
        if len(part) < 2:
            continue
        equal = np.concatenate([(windows[part[k + 1 : k + 4097]] == windows[part[k : k + 4096][: len(part) - k - 1]]).all(axis=1) for k in range(0, len(part) - 1, 4096)])
        groups = np.insert(np.flatnonzero(~equal) + 1, 0, 0)
        earliest = np.repeat(np.minimum.reduceat(part, groups), np.diff(np.append(groups, len(part))))
        repeated[number[part[part != earliest]]] = True
    return repeated


def _sort_shards(length: int):
    """From runs with their bytes, sorted by anchor: the windows that repeat, again as runs."""

    def sort(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        rows, starts, counts = (table[name].to_numpy() for name in ("row", "start", "count"))
        order = np.lexsort((starts, rows))
        rows, starts, counts = rows[order], starts[order], counts[order]
        texts = table["text"].take(pa.array(order)).to_pylist()
        begins = np.cumsum(counts) - counts
        repeated = _repeated_windows(texts, begins, length)
        run = np.repeat(np.arange(len(rows)), counts)
        release_memory()
        opens = repeated & np.insert(~repeated[:-1] | (run[1:] != run[:-1]), 0, True)
        closes = repeated & np.append(~repeated[1:] | (run[1:] != run[:-1]), True)
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        of = run[first]
        start = (starts[of] + first - begins[of]).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(rows[of]), pa.array(start), pa.array((last - first + 1).astype(np.int32))], names=["row", "start", "count"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for k in range(0, len(batch), 500):
                some = batch.slice(k, 500)
                anchors = some["anchor"].to_numpy()
                if size > SHARD_BYTES:
                    before = waiting[-1]["anchor"][len(waiting[-1]) - 1].as_py()
                    rest = int(np.searchsorted(anchors, before, side="right"))
                    if rest < len(some):
                        yield sort([*waiting, some.slice(0, rest)])
                        waiting, size, some = [], 0, some.slice(rest)
                waiting.append(some)
                size += some["text"].nbytes
        if waiting:
            yield sort(waiting)

    return shards


def _numbered(docs: DataFrame, id: str, text: str, work: str) -> tuple[DataFrame, str]:
    """``docs`` with a column that numbers rows in the order of their ids, and its name."""
    kind = docs.schema[id].dataType.simpleString()
    if kind in ("bigint", "int", "smallint", "tinyint"):
        total, known, distinct = docs.agg(F.count(F.lit(1)), F.count(id), F.count_distinct(id)).first()
        if total == distinct == known:
            return docs, id
    row = unused(docs, "row")
    ordered = docs.withColumn(row, F.xxhash64(text)).repartitionByRange(id, row).sortWithinPartitions(id, row)
    return materialize(ordered.withColumn(row, F.monotonically_increasing_id()), f"{work}/numbered"), row


def find_repeats(docs: DataFrame, row: str, text: str, work: str, length: int = LENGTH) -> DataFrame:
    """Per text with repeats: its ``row`` number and ``spans``, start and end of each run of repeated bytes, one after another."""
    rows = docs.select(F.col(row).cast("bigint").alias("row"), F.col(text).alias("text"))
    kinds = "anchor bigint, bytes bigint, row bigint, start int, count int, repeat boolean"
    runs = rows.mapInArrow(_find_runs(length), kinds)
    # Known repeats only pass through, so they are dealt out evenly.
    dealt = runs.repartition(F.when(F.col("repeat"), F.xxhash64("row", "start")).otherwise(F.col("anchor")))
    sifted = materialize(dealt.sortWithinPartitions("anchor", "bytes", "row", "start").mapInArrow(_sift, kinds), f"{work}/sifted")

    asked = sifted.where("not repeat").groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("runs"))
    asked = materialize(asked, f"{work}/asked")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                some = batch.slice(k, 256)
                runs = some["runs"].flatten()
                anchor, start, count = (runs.field(i) for i in range(3))
                of = np.repeat(np.arange(len(some)), pa.compute.list_value_length(some["runs"]).to_numpy())
                texts = [t.encode() for t in some["text"].to_pylist()]
                ranges = zip(of.tolist(), start.to_pylist(), count.to_pylist(), strict=True)
                pieces = pa.array([texts[i][a : a + n - 1 + length] for i, a, n in ranges], pa.binary())
                yield pa.RecordBatch.from_arrays([anchor, some["row"].take(pa.array(of)), start, count, pieces], names=["anchor", "row", "start", "count", "text"])

    pieces = rows.join(light(asked, "size(runs)"), "row").select("row", "text", "runs").mapInArrow(cut, "anchor bigint, row bigint, start int, count int, text binary")
    sorted_out = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort_shards(length), "row bigint, start int, count int")
    both = sifted.where("repeat").select("row", "start", "count").unionByName(sorted_out)
    listed = both.groupBy("row").agg(F.collect_list("start").alias("start"), F.collect_list("count").alias("count"))
    return materialize(listed.mapInArrow(_join_runs(length), "row bigint, spans array<int>"), f"{work}/repeats")


def _join_runs(length: int):
    """The byte ranges that runs of windows cover, joined where they touch."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) == 0:
                continue
            of = np.repeat(np.arange(len(batch)), pa.compute.list_value_length(batch["start"]).to_numpy())
            start, count = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("start", "count"))
            order = np.lexsort((start, of))
            of, start, end = of[order], start[order], (start + count - 1 + length)[order]
            # Rows lie one after another on a common line, with a gap between them.
            shift = of * (int(end.max()) + 2)
            reach = np.maximum.accumulate(end + shift)
            first = np.flatnonzero(np.insert(start[1:] + shift[1:] > reach[:-1], 0, True))
            last = np.append(first[1:], len(of)) - 1
            edges = np.stack([start[first], reach[last] - shift[last]], axis=1).ravel().astype(np.int32)
            offsets = 2 * np.searchsorted(of[first], np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(edges))], names=["row", "spans"])

    return join


def _kept(raw: bytes, spans: list[int]) -> bytes:
    edges = [0, *spans, len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per row: its id, ``n_bytes``, ``removed`` (start and end of each run of repeated bytes) and ``kept``, the other bytes.

    A byte is repeated if a string of ``length`` bytes over it also starts
    earlier: in a text with a smaller id, or earlier in the same text. A null
    text is empty. Null ids come first, and rows of one id follow each other in
    the order of their texts' hashes, so of equal rows one stays whole.
    """
    work = run_dir(docs.sparkSession, "repeats")
    rows, row = _numbered(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "id", "text", work)
    found = find_repeats(rows, row, "text", work, length).withColumnRenamed("row", row)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                some = batch.slice(k, 1000)
                texts = [(t or "").encode() for t in some["text"].to_pylist()]
                spans = [s or [] for s in some["spans"].to_pylist()]
                kept = [_kept(t, s) for t, s in zip(texts, spans, strict=True)]
                listed = pa.array([[{"start": a, "end": b} for a, b in zip(s[::2], s[1::2], strict=True)] for s in spans], _SPANS)
                yield pa.RecordBatch.from_arrays([some["id"], pa.array([len(t) for t in texts], pa.int64()), listed, pa.array(kept, pa.binary())], names=[id, "n_bytes", "removed", "kept"])

    joined = rows.join(light(found, "size(spans)"), row, "left").select("id", "text", "spans")
    kind = docs.schema[id].dataType.simpleString()
    return joined.mapInArrow(describe, f"`{id}` {kind}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", chars: str | None = "n_chars", length: int = LENGTH) -> DataFrame:
    """The documents without their repeated bytes, as :func:`repeated_spans` finds them; null texts stay null.

    Where a repeat begins or ends inside a character, the whole character stays.
    ``chars`` names the column of text lengths to keep true, or is None.
    """
    work = run_dir(docs.sparkSession, "repeats")
    rows, row = _numbered(docs, id, text, work)
    spans, names = unused(rows, "spans"), docs.columns
    found = find_repeats(rows, row, text, work, length).select(F.col("row").alias(row), F.col("spans").alias(spans))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text].to_pylist()
            for k, listed in enumerate(batch[spans].to_pylist()):
                if listed:
                    raw = texts[k].encode()
                    texts[k] = _kept(raw, _whole_characters(raw, listed)).decode()
            new = {text: pa.array(texts, pa.string())}
            if chars:
                new[chars] = pa.array([None if t is None else len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([new.get(name, batch[name]) for name in names], names=names)

    size_of = {chars: "bigint"} if chars in docs.columns else {}
    return rows.join(light(found, f"size(`{spans}`)"), row, "left").select(*docs.columns, spans).mapInArrow(clean, with_columns(docs, **size_of))


def _whole_characters(raw: bytes, spans: list[int]) -> list[int]:
    """The spans without the bytes of characters that they hold only in part."""
    found = []
    for start, end in zip(spans[::2], spans[1::2], strict=True):
        while start < end and raw[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(raw) and raw[end] & 0xC0 == 0x80:
            end -= 1
        found += [start, end]
    return found
