"""Pack tokenised documents into training sequences with a controlled mixture.

Every source is a queue of tokens. In each window of ``WINDOW`` sequences a queue
earns its share of the window's tokens, spends whole tokens, and carries the
fraction that is left over into the next window: deficit round-robin. After *w*
of *K* windows a queue of *N* tokens has therefore spent ``N * w // K``, so a task
can tell where any token goes from the number of tokens before it in its queue.
Partitions need no order among them, and deficits carry across them too.

With the corpus's own proportions all queues run dry together. With other
targets the queue that runs dry first ends a phase, and the others share the
windows of the next phase in the proportions of their targets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicat.llm.frames import light
from sonicat.llm.tokens import Encoder, tokenizer_text
from sonicat.workspace import materialize, run_dir

SEQUENCE = 1024
#: Sequences to a window, within which a source's tokens lie together.
WINDOW = 256
#: Numbers that a task remembers about how windows are laid out.
REMEMBERED = 6_000_000


class Phase:
    """Windows that all draw on the same queues; ``begin`` are the tokens each queue has spent before."""

    def __init__(self, begin: np.ndarray, tokens: np.ndarray, place: int, window: int):
        self.begin, self.tokens, self.place = begin, tokens, place
        self.windows = max(1, -(-int(tokens.sum()) // window))
        self.quotient, self.rest = np.divmod(tokens, self.windows)
        self.known: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}

    def spent(self, window: int) -> np.ndarray:
        """Tokens that each queue has given to earlier windows of the phase."""
        return self.quotient * window + self.rest * window // self.windows

    def layout(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per queue: its tokens before the window and after it, and the place of its first token there."""
        if window not in self.known:
            before, after = self.spent(window), self.spent(window + 1)
            if 3 * len(self.known) * len(before) > REMEMBERED:
                self.known.clear()
            self.known[window] = before, after, self.place + before.sum() + np.cumsum(after - before) - (after - before)
        return self.known[window]


def phases(tokens: np.ndarray, targets: np.ndarray, window: int) -> list[Phase]:
    """Phases in order; ``targets`` are positive weights, one for each queue."""
    found, spent, place = [], np.zeros_like(tokens), 0
    for time in sorted({float(t) for t in tokens / targets}):
        until = np.where(tokens / targets <= time, tokens, np.floor(targets * time).astype(np.int64))
        until = np.clip(until, spent, tokens)
        if (until > spent).any():
            found.append(Phase(spent, until - spent, place, window))
            place += int((until - spent).sum())
            spent = until
    return found


def cut(plan: list[Phase], queue: int, begin: int, length: int, sequence: int) -> Iterator[tuple[int, int, int]]:
    """(first token of the document, token count, place in the packed stream) of each piece of a document."""
    done = 0
    for phase in plan:
        own = int(phase.tokens[queue])
        at = begin + done - int(phase.begin[queue])
        while done < length and own and at < own:
            before, after, place = phase.layout(((at + 1) * phase.windows - 1) // own)
            spot = int(place[queue]) + at - int(before[queue])
            size = min(length - done, int(after[queue]) - at, sequence - spot % sequence)
            yield done, size, spot
            done, at = done + size, at + size


def pack(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", source: str = "source",
    targets: dict[str, float] | None = None, sequence: int = SEQUENCE, window: int = WINDOW, end: int = 0,
) -> DataFrame:
    """One row per piece: its document's id, ``start`` in it, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``ids`` are little-endian 32-bit integers. Every document's ids, followed by
    ``end``, lie in exactly one piece each, and all sequences but the last are
    full. A null text is empty; a null source is a queue of its own; rows that
    repeat an id are packed each; an empty table has no pieces. The driver and each
    task hold about 200 bytes for each source. ``targets`` weighs sources by name, 1 for those
    that it leaves out; without it the corpus's own proportions hold.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_text(tokenizer))
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), name.alias("queue"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, spent = None, {}
        part = TaskContext.get().partitionId()
        for batch in batches:
            encoder = encoder or Encoder(definition.value, end)
            kind = "<u2" if len(encoder.lengths) <= 1 << 16 else "<u4"
            queues = batch["queue"].to_pylist()
            for group in encoder.encode(batch["text"]):
                raw, sizes = group.ids.astype(kind).tobytes(), np.diff(group.offsets).tolist()
                before = []
                for queue, size in zip(queues[group.first : group.last], sizes, strict=True):
                    before.append(spent.get(queue, 0))
                    spent[queue] = before[-1] + size
                bounds = (group.offsets * int(kind[-1])).tolist()
                some = batch.slice(group.first, group.last - group.first)
                ids = pa.array([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [some["id"], some["queue"], pa.array([part] * len(some), pa.int64()), pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), ids],
                    names=["id", "queue", "part", "before", "n", "ids"],
                )

    id_type = docs.schema[id].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"id {id_type}, queue string, part bigint, before bigint, n bigint, ids binary")
    encoded = materialize(encoded, f"{run_dir(spark, 'packing')}/encoded")

    parts = encoded.groupBy("queue", "part").agg(F.sum("n").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("queue", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    totals = {row["queue"]: row["n"] for row in parts.groupBy("queue").agg(F.sum("tokens").alias("n")).collect()}
    names = sorted(totals)
    tokens = np.array([totals[q] for q in names], dtype=np.int64)
    weights = tokens if targets is None else np.array([targets.get(q[1:], 1.0) for q in names], dtype=float)
    plan = phases(tokens, weights, sequence * window)
    shared = spark.sparkContext.broadcast((plan, {queue: k for k, queue in enumerate(names)}))
    bases = light(bases)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, number = shared.value
        for batch in batches:
            for row in range(0, len(batch), 512):
                some = batch.slice(row, 512)
                pieces, ids = [], []
                facts = zip(*(some[c].to_pylist() for c in ("queue", "base", "before", "n", "ids")), strict=True)
                for k, (queue, base, before, n, raw) in enumerate(facts):
                    values = np.frombuffer(raw, dtype=f"<u{len(raw) // n}").astype("<u4").tobytes()
                    for start, size, spot in cut(plan, number[queue], base + before, n, sequence):
                        pieces.append((k, start, size, n, spot // sequence, spot % sequence))
                        ids.append(values[4 * start : 4 * (start + size)])
                rows, start, size, n, which, offset = (pa.array(x) for x in np.array(pieces, dtype=np.int64).reshape(-1, 6).T)
                columns = [some["id"].take(rows), start, size, pa.array(ids, pa.binary()), n, which, offset]
                yield pa.RecordBatch.from_arrays(columns, names=[id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    schema = f"`{id}` {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return encoded.join(bases, ["queue", "part"]).mapInArrow(place, schema)
