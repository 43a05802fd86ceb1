"""Token ids in Arrow files that readers map into memory.

A run writes one file per range of document ids. Every record batch holds
sequences of equal length as fixed-size lists, so sequence *i* lies at a known
place and reading it copies nothing:

- ``ids``: token ids, 16 bits each where the vocabulary allows, else 32;
- ``mask``: true for tokens, false for the padding after a file's last one;
- ``ends``: true for the last id of each document;
- ``doc_ids``: the documents that end in the sequence, in order.

A table lists the finished files in order. A task that is run again writes a new
file, and files of lost attempts are never listed.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.llm.tokens import Encoder, tokenizer_text

SEQUENCE = 2048
_BATCH = 256


def _store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a folder that Spark names, such as ``file:/data`` or ``hdfs://name/data``."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(folder)


class _Writer:
    """Cuts a stream of ids into sequences and writes full batches of them."""

    def __init__(self, path: str, folder: str, kind: pa.DataType, id_kind: pa.DataType, length: int):
        self.length, self.kind, self.id_kind = length, kind, id_kind
        listed = lambda of: pa.list_(of, length)
        self.schema = pa.schema([("ids", listed(kind)), ("mask", listed(pa.bool_())), ("ends", listed(pa.bool_())), ("doc_ids", pa.list_(id_kind))])
        store, at = _store(folder)
        store.create_dir(at, recursive=True)
        self.sink = store.open_output_stream(f"{at}/{path}")
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        self.names: list = []
        self.waiting = self.n_ids = self.n_docs = 0

    def add(self, ids: np.ndarray, offsets: np.ndarray, names: list) -> None:
        ends = np.zeros(len(ids), dtype=bool)
        ends[offsets[1:] - 1] = True
        self.ids.append(ids)
        self.ends.append(ends)
        self.names += names
        self.waiting += len(ids)
        self.n_ids += len(ids)
        self.n_docs += len(names)
        if self.waiting >= _BATCH * self.length:
            self._write(self.waiting // self.length)

    def _write(self, rows: int) -> None:
        ids, ends = np.concatenate(self.ids), np.concatenate(self.ends)
        size = rows * self.length
        pad = max(0, size - len(ids))
        used, closed = np.pad(ids[:size], (0, pad)), np.pad(ends[:size], (0, pad))
        mask = np.arange(size) < size - pad
        per_row = closed.reshape(rows, self.length).sum(axis=1)
        done = int(per_row.sum())
        listed = lambda values: pa.FixedSizeListArray.from_arrays(values, self.length)
        names = pa.ListArray.from_arrays(pa.array(np.insert(np.cumsum(per_row), 0, 0), pa.int32()), pa.array(self.names[:done], self.id_kind))
        columns = [listed(pa.array(used.astype(self.kind.to_pandas_dtype()))), listed(pa.array(mask)), listed(pa.array(closed)), names]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.names = self.names[done:]
        self.ids, self.ends = [ids[size:]], [ends[size:]]
        self.waiting = max(0, len(ids) - size)

    def close(self) -> None:
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.file.close()
        self.sink.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id: str = "doc_id", text: str = "text", end: int = 0, length: int = SEQUENCE) -> str:
    """Write every text's ids, each followed by ``end``, in ascending order of ``id``; returns the path of the file list.

    ``folder`` is new, on storage that all executors share. A null text is empty
    and has only the end id. Null ids come first; rows of one id are in the order
    of their texts' hashes. No rows: an empty list.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_text(tokenizer))
    files = f"{folder}/files"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = encoder = None
        path = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if len(batch) == 0:
                continue
            if writer is None:
                encoder = Encoder(definition.value, end)
                kind = pa.uint16() if len(encoder.lengths) <= 1 << 16 else pa.uint32()
                writer = _Writer(path, files, kind, batch["id"].type, length)
            names = batch["id"].to_pylist()
            for part in encoder.encode(batch["text"]):
                writer.add(part.ids, part.offsets, names[part.first : part.last])
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "path": [path], "n_ids": [writer.n_ids], "n_docs": [writer.n_docs]})

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    listed = f"{folder}/list"
    ordered.mapInArrow(write, "shard bigint, path string, n_ids bigint, n_docs bigint").write.parquet(listed)
    return listed


class MappedSequences:
    """The sequences of one finished file by number, read in place from a local or mounted disk.

    ``file[i]`` is the pair of sequence *i*'s ids, a read-only numpy array, and its
    mask, an Arrow array. Both lie in the mapped file: nothing is copied, and only
    the pages that are looked at are read.
    """

    def __init__(self, path: str):
        reader = pa.ipc.open_file(pa.memory_map(path))
        self.batches = [reader.get_batch(k) for k in range(reader.num_record_batches)]
        self.first = np.cumsum([0, *(batch.num_rows for batch in self.batches)])

    def __len__(self) -> int:
        return int(self.first[-1])

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        k = int(np.searchsorted(self.first, i, side="right")) - 1
        ids, mask = (self.batches[k][name] for name in ("ids", "mask"))
        length, row = ids.type.list_size, i - int(self.first[k])
        return ids.values.slice(row * length, length).to_numpy(), mask.values.slice(row * length, length)


def read_token_files(spark: SparkSession, listed: str, id: str = "doc_id", id_type: str = "bigint") -> DataFrame:
    """Per document: its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    # One row per file: as many as the write had tasks.
    shards = spark.read.parquet(listed).orderBy("shard").collect()
    base, todo = 0, []
    for shard in shards:
        todo.append((shard["path"], base))
        base += shard["n_ids"]
    files = listed.removesuffix("/list") + "/files"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch["id"].to_pylist()):
            path, start = todo[number]
            store, at = _store(files)
            with store.open_input_file(f"{at}/{path}") as source:
                reader = pa.ipc.open_file(source)
                rest = np.zeros(0, dtype="<u4")
                for k in range(reader.num_record_batches):
                    batch = reader.get_batch(k)
                    flat = lambda name: batch[name].flatten().to_numpy(zero_copy_only=False)
                    ids = np.concatenate([rest, flat("ids")[flat("mask")].astype("<u4")])
                    stops = np.flatnonzero(flat("ends")) + 1 + len(rest)
                    begins = np.insert(stops, 0, 0)[:-1]
                    raw, bounds = ids.tobytes(), zip((begins * 4).tolist(), (stops * 4).tolist(), strict=True)
                    names = batch["doc_ids"].flatten()
                    columns = [names, pa.array(begins + start), pa.array(stops - begins), pa.array([raw[a:b] for a, b in bounds], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=[id, "start", "n_tokens", "ids"])
                    done = int(stops[-1]) if len(stops) else 0
                    rest, start = ids[done:], start + done

    schema = f"`{id}` {id_type}, start bigint, n_tokens bigint, ids binary"
    return spark.range(0, len(todo), 1, max(1, len(todo))).mapInArrow(read, schema)
