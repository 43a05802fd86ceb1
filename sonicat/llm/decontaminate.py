"""Find and remove passages of benchmark items in training documents.

The normalised word windows of the benchmark form a hash set that every task
holds. Each document's windows are looked up in it by array operations, and
every hit is then compared word by word, so a chance collision never counts.
A benchmark larger than ``BLOCK_BYTES`` is searched for in several passes, one
block of items at a time, which keeps the set small whatever its total size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.frames import unused, with_columns
from sonicat.llm.textbytes import ALPHANUMERIC, LOWER, RangeHashes, slices, word_hashes, windows, words
from sonicat.workspace import materialize, run_dir

WINDOW_WORDS = 10
#: Bytes of item text searched for at a time; a task holds about five times as much.
BLOCK_BYTES = 16 << 20


class WindowSet:
    """Windows of ``size`` consecutive item words; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        self.items = [item for item, _ in items]
        keys, owners, begins, sizes, raws, starts, ends = ([] for _ in range(7))
        base = length_before = 0
        for part in slices(pa.array([text for _, text in items], pa.string())):
            data = LOWER[part.data]
            found = words(data, part.offsets, ALPHANUMERIC)
            ranges = RangeHashes(word_hashes(data, found))
            raws.append(data.tobytes())
            starts.append(found.starts + length_before)
            ends.append(found.ends + length_before)
            length_before += len(data)
            for row, (lo, hi) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True)):
                if lo == hi:
                    continue
                length = min(size, hi - lo)
                at = np.arange(lo, hi - length + 1)
                keys.append(ranges.of(at, at + length))
                begins.append(at + base)
                owners.append(np.full(len(at), part.first + row, dtype=np.int32))
                sizes.append(np.full(len(at), length, dtype=np.int32))
            base += len(found.starts)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
        keys = join(keys, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owners, self.begins, self.sizes = (join(x, np.int32)[order].astype(np.int32) for x in (owners, begins, sizes))
        self.lengths = np.unique(self.sizes).tolist()
        # The text of every word, for comparing hits.
        self.raw, self.starts, self.ends = b"".join(raws), join(starts, np.int32).astype(np.int32), join(ends, np.int32).astype(np.int32)
        # Marks the first bits of all hashes, at least eight times as many places as hashes.
        bits = max(16, (8 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, dtype=bool)
        self.seen[self.keys >> self.shift] = True

    def words(self, first: int, count: int) -> list[bytes]:
        spans = zip(self.starts[first : first + count].tolist(), self.ends[first : first + count].tolist(), strict=True)
        return [self.raw[a:b] for a, b in spans]

    def search(self, data: np.ndarray, found) -> Iterator[tuple[int, int, int]]:
        """(first word, word count, item index) of every occurrence of a window."""
        if len(self.keys) == 0 or len(found.starts) == 0:
            return
        ranges = RangeHashes(word_hashes(data, found))
        raw = None
        for size in self.lengths:
            at = windows(found, size)
            keys = ranges.of(at, at + size)
            maybe = np.flatnonzero(self.seen[keys >> self.shift])
            at, keys = at[maybe], keys[maybe]
            lo = np.searchsorted(self.keys, keys, side="left")
            hi = np.searchsorted(self.keys, keys, side="right")
            hits = np.flatnonzero(lo < hi)
            if raw is None and len(hits):
                raw = data.tobytes()
            for word, a, b in zip(at[hits].tolist(), lo[hits].tolist(), hi[hits].tolist(), strict=True):
                here = [raw[s:e] for s, e in zip(found.starts[word : word + size].tolist(), found.ends[word : word + size].tolist(), strict=True)]
                for k in range(a, b):
                    if self.sizes[k] == size and self.words(int(self.begins[k]), size) == here:
                        yield word, size, int(self.owners[k])


def _runs(marked: np.ndarray) -> list[int]:
    """Start and end of every run of true values, one after another."""
    return np.flatnonzero(np.diff(np.concatenate(([False], marked, [False])).astype(np.int8))).tolist()


def _scan(window_set, text: str, names: tuple[str, str, str]):
    """Adds to each row its word count, runs of hit words and item ids; merges with those of earlier blocks."""
    count, hit, items = names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: WindowSet = window_set.value
        for batch in batches:
            runs = batch[hit].to_pylist() if hit in batch.schema.names else [[] for _ in range(len(batch))]
            names_of = batch[items].to_pylist() if items in batch.schema.names else [[] for _ in range(len(batch))]
            counts = np.zeros(len(batch), dtype=np.int64)
            for part in slices(batch[text]):
                data = LOWER[part.data]
                found = words(data, part.offsets, ALPHANUMERIC)
                counts[part.first : part.last] = found.counts
                marks = np.zeros(len(found.starts) + 1, dtype=np.int64)
                owners: dict[int, set] = {}
                row_of = found.rows
                for word, size, owner in known.search(data, found):
                    marks[word] += 1
                    marks[word + size] -= 1
                    owners.setdefault(int(row_of[word]), set()).add(owner)
                marked = np.cumsum(marks[:-1]) > 0
                for row, who in owners.items():
                    here = marked[found.first[row] : found.first[row + 1]].copy()
                    for a, b in zip(runs[part.first + row][::2], runs[part.first + row][1::2], strict=True):
                        here[a:b] = True
                    runs[part.first + row] = _runs(here)
                    names_of[part.first + row] = sorted({*names_of[part.first + row], *(known.items[k] for k in who)})
            kept = [i for i, name in enumerate(batch.schema.names) if name not in names]
            columns = [batch.column(i) for i in kept] + [pa.array(counts), pa.array(runs, pa.list_(pa.int64())), pa.array(names_of, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[i] for i in kept] + list(names))

    return scan


def _found(docs: DataFrame, benchmark: DataFrame, text: str, item: str, item_text: str, size: int) -> tuple[DataFrame, tuple[str, str, str]]:
    spark = docs.sparkSession
    names = tuple(unused(docs, name) for name in ("n_words", "hit_runs", "item_ids"))
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("item is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        known = spark.sparkContext.broadcast(WindowSet([(row["item"], row["text"]) for row in rows], size))
        schema = with_columns(docs.drop(*names), **dict(zip(names, ("bigint", "array<bigint>", "array<string>"), strict=True)))
        docs = docs.mapInArrow(_scan(known, text, names), schema)
        if block < blocks - 1:
            docs = materialize(docs, f"{run_dir(spark, 'decontaminate')}/block-{block}")
    return docs, names


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """Per document: its id, ``n_words``, ``hit_runs`` and ``item_ids``.

    ``hit_runs`` lists start and end (exclusive) of every run of words that lie
    in an occurrence of a benchmark window, ``item_ids`` the items with such
    windows. Words are runs of letters and digits, A-Z lower-cased. A null or
    empty text has no words. Items without words or without an id match nothing.
    Rows that repeat an id stay separate rows.
    """
    found, names = _found(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), benchmark, "text", item, item_text, size)
    return found.select(F.col("id").alias(id), *names)


def _cut_runs(text: str, hit: str, size: str | None):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text].to_pylist()
            for row, runs in enumerate(batch[hit].to_pylist()):
                if runs:
                    raw = texts[row].encode()
                    data = np.frombuffer(raw, dtype=np.uint8)
                    found = words(LOWER[data], np.array([0, len(data)]), ALPHANUMERIC)
                    edges = [0]
                    for first, end in zip(runs[::2], runs[1::2], strict=True):
                        edges += [int(found.starts[first]), int(found.ends[end - 1])]
                    edges.append(len(raw))
                    texts[row] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            names = [name for name in batch.schema.names if name != hit]
            new = {text: pa.array(texts, pa.string())}
            if size:
                new[size] = pa.array([None if t is None else len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([new.get(name, batch[name]) for name in names], names=names)

    return cut


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", chars: str | None = "n_chars", item: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """The documents without the words that :func:`find_contamination` reports; nothing else changes.

    ``chars`` names the column of text lengths to keep true, or is None. Rows
    whose whole text is benchmark text keep what lies around its words.
    """
    found, (count, hit, items) = _found(docs, benchmark, text, item, item_text, size)
    size_of = {chars: "bigint"} if chars in docs.columns else {}
    return found.drop(count, items).mapInArrow(_cut_runs(text, hit, chars), with_columns(docs, **size_of))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Only the documents in which :func:`find_contamination` finds nothing."""
    found, names = _found(docs, benchmark, text, item, item_text, size)
    return found.where(F.size(names[1]) == 0).drop(*names)
