"""A hidden Markov language model over whole words.

Word counts over all training texts give every word a smoothed probability. Hidden
states emit words. Tasks count expected transitions and emissions over their own
texts (Baum-Welch), Spark adds the counts up, and the next round starts from the
sums. The scaled forward recursion then gives the exact probability of any text.

Every task holds the emissions of the most frequent words. Those of all others stay
in Spark: texts are dealt into chunks, each with a list of its rarer words. A chunk
sends its expected counts of these words, in packs by the words' hashes, to where
the packs of all chunks are added up, and gets the sums of its own words back. On
the way counts are rounded to two bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.textbytes import LOWER, NOT_SPACE, mix64, slices, word_hashes, words
from sonicat.workspace import materialize, run_dir

STATES = 6
ROUNDS = 5
#: Words whose emissions every task holds; the others' are exchanged between chunks of texts.
SYMBOLS = 4096
#: Words whose counts every task holds; the others' are joined.
COMMON = 400_000
#: Training keeps the states of so many steps at a time, of as many texts as ``TOGETHER``.
STEPS = 512
TOGETHER = 1024
#: Added to every word's count, and once for all words that training lacks.
SMOOTHING = 0.1

_END = np.uint64(0x9E3779B97F4A7C15)
_FLUSH = 500_000
#: A chunk of texts ends after so many words.
CHUNK = 4_000_000
#: Distinct words to a pack, over all chunks.
PACK = 5_000
#: Place of a chunk's list of words, before its packs and texts.
_WORDS = -(1 << 62)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of each row's words with the end after them, where each row starts)."""
    for part in slices(column):
        data = LOWER[part.data]
        found = words(data, part.offsets, NOT_SPACE)
        offsets = found.first + np.arange(len(found.first))
        keys = np.full(offsets[-1], _END, dtype=np.uint64)
        keys[np.arange(len(found.starts)) + found.rows] = word_hashes(data, found)
        yield part.first, keys, offsets


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, weights=np.concatenate([n for _, n in parts])).astype(np.int64)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word of the texts occurs: ``key``, its hash, and ``n``. Every text ends with one more word, its end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda keys, n: pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])
        waiting, size = [], 0
        for batch in batches:
            for _, keys, _ in _tokens(batch["text"]):
                waiting.append(np.unique(keys, return_counts=True))
                size += len(waiting[-1][0])
                if size > _FLUSH:
                    waiting = [_merged(waiting)]
                    size = len(waiting[0][0])
                    if size > _FLUSH // 2:
                        yield row(*waiting[0])
                        waiting, size = [], 0
        if waiting:
            yield row(*_merged(waiting))

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


class Chain:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    @classmethod
    def first(cls, shares: np.ndarray, states: int, seed: int = 5) -> "Chain":
        """States that tend to stay, each with its own chance variation of the symbols' shares."""
        emits = shares[:, None] * np.random.default_rng(seed).uniform(0.5, 1.5, (len(shares), states))
        moves = np.full((states, states), 0.1 / max(1, states - 1))
        np.fill_diagonal(moves, 0.9 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))

    @classmethod
    def of_counts(cls, counts: np.ndarray, shares: np.ndarray, states: int) -> "Chain":
        start, moves, emits = np.split(counts, [states, states + states * states])
        start, moves, emits = start + 1, moves.reshape(states, states) + 1, emits.reshape(-1, states) + shares[:, None]
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    def forward(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Natural log of each sequence's probability; every sequence has at least one symbol."""
        sizes = np.array([len(s) for s in sequences])
        order = np.argsort(-sizes, kind="stable")
        begins = (np.cumsum(sizes) - sizes)[order]
        flat = np.concatenate(sequences)
        live = np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), side="right")
        total = np.zeros(len(sequences))
        chance = None
        scales: list[np.ndarray] = []
        for t, n in enumerate(live.tolist()):
            chance = self.emits[flat[begins[:n] + t]] * (self.start if t == 0 else chance[:n] @ self.moves)
            scale = chance.sum(axis=1)
            chance /= scale[:, None]
            scales.append(scale)
            if len(scales) == 64 or t == len(live) - 1:
                for part in scales:
                    total[: len(part)] += np.log(part)
                scales = []
        found = np.empty(len(sequences))
        found[order] = total
        return found

    def expected(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Expected counts over the sequences, each with at least one symbol: starts, transitions, emissions.

        Only the states that enter each block of ``STEPS`` steps are kept on the
        way forward; the way back works out those within a block again.
        """
        sizes = np.array([len(s) for s in sequences])
        order = np.argsort(-sizes, kind="stable")
        begins = (np.cumsum(sizes) - sizes)[order]
        flat = np.concatenate(sequences)
        live = np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), side="right")
        states = len(self.start)
        ones = np.ones((states, 1))

        def block(first: int, entering: np.ndarray | None):
            """Symbols, their emissions, states and scales from step ``first`` on, and where each step's rows lie."""
            counts = live[first : first + STEPS]
            edges = np.concatenate(([0], np.cumsum(counts)))
            step = np.repeat(np.arange(len(counts)), counts)
            symbols = flat[begins[np.arange(edges[-1]) - edges[step]] + first + step]
            emits = self.emits[symbols]
            chance, scale = np.empty_like(emits), np.empty((len(emits), 1))
            edges, before = edges.tolist(), entering
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                now = emits[a:b] * (self.start if before is None else before[: b - a] @ self.moves)
                np.matmul(now, ones, out=scale[a:b])
                before = np.divide(now, scale[a:b], out=chance[a:b])
            return symbols, emits, chance, scale, edges

        firsts = range(0, len(live), STEPS)
        entering: list[np.ndarray | None] = [None]
        for first in firsts:
            held = block(first, entering[-1])
            if first != firsts[-1]:
                entering.append(held[2][held[4][-2] :].copy())

        moves, emitted = np.zeros((states, states)), np.zeros((len(self.emits), states))
        later = np.ones((live[-1], states))
        for first in reversed(firsts):
            symbols, emits, chance, scale, edges = held if first == firsts[-1] else block(first, entering[-1])
            before = entering.pop()
            emits /= scale
            for t in range(len(edges) - 2, -1, -1):
                a, b = edges[t], edges[t + 1]
                ahead = emits[a:b] * later
                chance[a:b] *= later
                earlier = chance[edges[t - 1] : a] if t else before
                if earlier is not None:
                    moves += earlier[: b - a].T @ ahead
                    # Sequences that end one step earlier have nothing after them.
                    later = np.ones((len(earlier), states))
                    np.matmul(ahead, self.moves.T, out=later[: b - a])
            for k in range(states):
                emitted[:, k] += np.bincount(symbols, weights=chance[:, k], minlength=len(self.emits))
        return np.concatenate([chance[: live[0]].sum(axis=0), (moves * self.moves).ravel(), emitted.ravel()])


def _short(counts: np.ndarray) -> bytes:
    """Expected counts as the upper halves of 32-bit floats: right to 0.2%, at any size."""
    return ((counts.astype("<f4").view("<u4") + np.uint32(0x8000)) >> np.uint32(16)).astype("<u2").tobytes()


def _counts(data: bytes, states: int) -> np.ndarray:
    return (np.frombuffer(data, dtype="<u2").astype("<u4") << np.uint32(16)).view("<f4").reshape(-1, states)


class Rarer:
    """What gives the rarer words of a chunk their emissions: how the states share such words, and their smoothed number."""

    def __init__(self, packs: int, total: float, states: int):
        self.packs, self.total, self.shares = packs, total, np.full(states, 1 / states)

    def order(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' places pack by pack, and where each pack starts."""
        pack = (mix64(keys) % np.uint64(self.packs)).astype(np.int64)
        return np.argsort(pack, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(pack, minlength=self.packs))))

    def extend(self, chain: Chain, keys: np.ndarray, packs: list[bytes]) -> Chain:
        """The chain with the chunk's own words in place of the symbol that stands for all of them."""
        emits = np.full((len(keys), len(self.shares)), SMOOTHING / self.total)
        if packs:
            counts = _counts(b"".join(packs), len(self.shares))
            emits[self.order(keys)[0]] = (counts / self.shares + SMOOTHING) / self.total
        return Chain(chain.start, chain.moves, np.concatenate([chain.emits[:-1], emits * chain.emits[-1]]))


def _packed(symbols: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then their next ones, and so on: the higher ones are mostly zeros, which compress well."""
    return np.ascontiguousarray(symbols.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list[bytes], list[int], list[np.ndarray]]]:
    """(chunk, its rarer words, packs of their counts, rows, the rows' symbols) from rows sorted by chunk and place."""
    chunk, keys, packs, rows, texts = None, None, [], [], []
    for batch in batches:
        for own, place, data in zip(*(batch[c].to_pylist() for c in ("chunk", "place", "data")), strict=True):
            if own != chunk:
                if chunk is not None:
                    yield chunk, keys, packs, rows, texts
                chunk, keys, packs, rows, texts = own, np.frombuffer(data, dtype="<u8"), [], [], []
            elif place < 0:
                packs.append(data)
            else:
                rows.append(place)
                texts.append(_unpacked(data))
    if chunk is not None:
        yield chunk, keys, packs, rows, texts


def _by_length(rows: list[int], texts: list[np.ndarray]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Up to ``TOGETHER`` texts of similar length at a time."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    for k in range(0, len(order), TOGETHER):
        yield [rows[i] for i in order[k : k + TOGETHER]], [texts[i] for i in order[k : k + TOGETHER]]


def _gathered(ready: DataFrame, sums: DataFrame | None) -> DataFrame:
    """Whole chunks: their words, the packs of counts that they get back, and their texts."""
    rows = ready.select("chunk", "place", "data")
    if sums is not None:
        rows = rows.unionByName(sums.where("chunk >= 0"))
    return rows.repartition("chunk").sortWithinPartitions("chunk", "place")


def _add_up(batches: Iterator[pa.RecordBatch], packs: int, states: int) -> Iterator[pa.RecordBatch]:
    """From rows sorted by pack to each chunk's words' counts over all chunks. Pack -1 has the tasks' other counts."""

    def sums(pack: int, chunks: list[int], keys: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
        _, at = np.unique(np.frombuffer(b"".join(keys), dtype="<u8"), return_inverse=True)
        each = _counts(b"".join(counts), states)
        total = np.stack([np.bincount(at, weights=each[:, k]) for k in range(states)], axis=1)[at]
        edges = np.cumsum([0, *(len(k) // 8 for k in keys)]).tolist()
        data = [_short(total[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array([pack - packs] * len(chunks), pa.int64()), pa.array(data, pa.binary())], names=["chunk", "place", "data"])

    last, held, others = None, ([], [], []), None
    for batch in batches:
        for pack, *facts in zip(*(batch[c].to_pylist() for c in ("pack", "chunk", "keys", "counts")), strict=True):
            if pack < 0:
                own = np.frombuffer(facts[2], dtype="<f8")
                others = own if others is None else others + own
                continue
            if pack != last and held[0]:
                yield sums(last, *held)
                held = ([], [], [])
            last = pack
            for values, value in zip(held, facts, strict=True):
                values.append(value)
    if held[0]:
        yield sums(last, *held)
    if others is not None:
        yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([0]), pa.array([others.tobytes()], pa.binary())], names=["chunk", "place", "data"])


def _expected_counts(ready: DataFrame, sums: DataFrame | None, chain: Chain, rarer: Rarer, path: str) -> tuple[np.ndarray, DataFrame]:
    """Expected counts with all rarer words as the last symbol, and the sums of these words' own counts for each chunk."""
    shared = ready.sparkSession.sparkContext.broadcast((chain, rarer))
    states, top = len(chain.start), len(chain.emits) - 1
    fixed = states + states * states + top * states

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, rarer = shared.value
        total = np.zeros(fixed + states)
        for chunk, keys, packs, rows, texts in _chunks(batches):
            own, counts = rarer.extend(chain, keys, packs), np.zeros((len(keys), states))
            for _, some in _by_length(rows, texts):
                found = own.expected(some)
                total[:fixed] += found[:fixed]
                counts += found[fixed:].reshape(-1, states)
            total[fixed:] += counts.sum(axis=0)
            order, edges = rarer.order(keys)
            keys, counts = keys[order], counts[order]
            some = np.flatnonzero(np.diff(edges)).tolist()
            parts = [slice(edges[k], edges[k + 1]) for k in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int64()), pa.array([chunk] * len(some), pa.int64()), pa.array([keys[x].tobytes() for x in parts], pa.binary()), pa.array([_short(counts[x]) for x in parts], pa.binary())],
                names=["pack", "chunk", "keys", "counts"],
            )
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([-1]), pa.array([b""], pa.binary()), pa.array([total.tobytes()], pa.binary())], names=["pack", "chunk", "keys", "counts"])

    # Every round shuffles the texts anew, so Spark should not keep the files of those before.
    spark, setting = ready.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    packs = rarer.packs
    sent = _gathered(ready.where("learn or place < 0"), sums).mapInArrow(expect, "pack bigint, chunk bigint, keys binary, counts binary")
    sent = sent.repartition("pack").sortWithinPartitions("pack")
    summed = sent.mapInArrow(lambda batches: _add_up(batches, packs, states), "chunk bigint, place bigint, data binary")
    spark.conf.set(setting, "true")
    try:
        sums = materialize(summed, path)
    finally:
        spark.conf.set(setting, before)
    return np.frombuffer(sums.where("chunk < 0").first()["data"], dtype="<f8"), sums


def score_texts(
    docs: DataFrame, training, id: str = "doc_id", text: str = "text", states: int = STATES, rounds: int = ROUNDS, symbols: int = SYMBOLS
) -> DataFrame:
    """Per row: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``training`` is a condition on the rows of ``docs`` that the model learns
    from, in at least one round. A text's tokens are its words, A-Z lower-cased,
    and its end, so a null or empty text has one. ``n_known`` counts those that
    training has. ``base_score`` is the log10 probability of the tokens one by
    one, ``score`` that of their sequence under the hidden Markov model. Rows
    that repeat an id are scored each. Without training rows every token has
    probability 1.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "markov")
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    counts = materialize(word_counts(rows.where("learn")), f"{work}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    whole = total + SMOOTHING * (distinct + 1)
    top = counts.orderBy(F.desc("n"), "key").limit(COMMON).toArrow()
    keys, n = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    ranked = np.lexsort((keys, -n))
    keys, n = keys[ranked], n[ranked]
    shares = np.append((n[:symbols] + SMOOTHING) / whole, 0.0)
    shares[-1] = max(1 - shares.sum(), SMOOTHING / whole)
    other = len(shares) - 1
    order = np.argsort(keys)
    common = spark.sparkContext.broadcast((keys[order], np.log10((n[order] + SMOOTHING) / whole), np.minimum(order, other).astype(np.uint32)))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs, numbers = common.value
        row = chunk = TaskContext.get().partitionId() << 33
        # The chunk's rarer words in order, and their numbers, given as they come.
        own, given, size_of_chunk, schema = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), 0, None

        def words_of_chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"chunk": chunk, "place": _WORDS, "data": own[np.argsort(given)].tobytes()}], schema=schema)

        for batch in batches:
            for first, tokens, offsets in _tokens(batch["text"]):
                distinct, which = np.unique(tokens, return_inverse=True)
                at = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
                found = known[at] == distinct if len(known) else np.zeros(len(distinct), dtype=bool)
                log = np.where(found, logs[at] if len(known) else 0.0, 0.0)[which]
                symbol = np.where(found, numbers[at] if len(known) else other, other).astype("<u4")
                rarer = np.flatnonzero(symbol == other)
                new = np.setdiff1d(distinct[rarer], own, assume_unique=True)
                own, given = np.concatenate([own, new]), np.concatenate([given, len(own) + np.arange(len(new))])
                sort = np.argsort(own, kind="stable")
                own, given = own[sort], given[sort]
                symbol[rarer] += given[np.searchsorted(own, distinct[rarer])].astype("<u4")
                symbol, found = symbol[which], found[which]
                size = len(offsets) - 1
                of = np.repeat(np.arange(size), np.diff(offsets))
                add = lambda values: pa.array(np.bincount(of, weights=values, minlength=size))
                rare = np.flatnonzero(~found)
                listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, offsets), pa.int32()), pa.array(tokens[rare].view(np.int64)))
                bounds = offsets.tolist()
                some = batch.slice(first, size)
                ready = pa.RecordBatch.from_arrays(
                    [
                        some["id"], some["learn"], pa.array(np.diff(offsets)), add(found.astype(float)).cast(pa.int64()), add(log), listed,
                        pa.array(np.full(size, chunk)), pa.array(np.arange(row, row + size)),
                        pa.array([_packed(symbol[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    ],
                    names=["id", "learn", "n_tokens", "n_common", "log_common", "rare", "chunk", "place", "data"],
                )
                schema = pa.schema([f.with_nullable(True) for f in ready.schema])
                yield ready
                row += size
                size_of_chunk += len(tokens)
                if size_of_chunk > CHUNK:
                    yield words_of_chunk()
                    own, given, size_of_chunk, chunk = own[:0], given[:0], 0, row
        if size_of_chunk:
            yield words_of_chunk()

    kind = docs.schema[id].dataType.simpleString()
    schema = f"id {kind}, learn boolean, n_tokens bigint, n_common bigint, log_common double, rare array<bigint>, chunk bigint, place bigint, data binary"
    ready = materialize(rows.mapInArrow(prepare, schema), f"{work}/ready")

    chain, sums = Chain.first(shares, states), None
    rarer = Rarer(-(-max(1, distinct - other) // PACK), float(whole * shares[-1]), states)
    for step in range(max(1, rounds) if total else 0):
        # A round reads the sums of the one before, and writes over those before that.
        found, sums = _expected_counts(ready, sums, chain, rarer, f"{work}/sums-{step % 2}")
        chain = Chain.of_counts(found, shares, states)
        rarer.shares = (found[-states:] + SMOOTHING) / (found[-states:] + SMOOTHING).sum()

    texts = ready.where("place >= 0").withColumnRenamed("place", "row")
    rare = texts.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count(F.lit(1)).alias("times"))
    chance = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / F.lit(float(whole)))
    rare = rare.join(counts, "key", "left").groupBy("row").agg(F.sum(F.col("times") * chance).alias("log_rare"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"))
    scored = texts.select("row", "id", "n_tokens", "n_common", "log_common").join(_forward_scores(ready, sums, chain, rarer), "row")
    joined = scored.join(rare, "row", "left").na.fill(0, ["log_rare", "n_rare"])
    return joined.select(
        F.col("id").alias(id),
        "n_tokens",
        (F.col("n_common") + F.col("n_rare")).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (F.col("log_common") + F.col("log_rare")).alias("base_score"),
        F.col("log_chain").alias("score"),
    )


def _forward_scores(ready: DataFrame, sums: DataFrame | None, chain: Chain, rarer: Rarer) -> DataFrame:
    """The log10 probability of each ``row``'s text."""
    shared = ready.sparkSession.sparkContext.broadcast((chain, rarer))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, rarer = shared.value
        for _, keys, packs, rows, texts in _chunks(batches):
            own = rarer.extend(chain, keys, packs)
            for some, symbols in _by_length(rows, texts):
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(own.forward(symbols) / np.log(10))], names=["row", "log_chain"])

    return _gathered(ready, sums).mapInArrow(rate, "row bigint, log_chain double")
