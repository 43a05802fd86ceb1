"""A text-quality classifier: support vectors over naive Bayes features.

A document's features say which short runs of bytes it contains, and which
patterns of repeats its words make (as in "a a a" or "a b a b"). Each is scaled
by the logarithm of how much more often good documents contain it than bad ones,
and a linear hinge-loss model over the scaled features is fitted by dual
coordinate descent. A logistic curve, fitted to rows that the model has not seen,
turns its margins into probabilities.

The fit takes a bounded sample of labelled rows, ``SAMPLE_ROWS`` by default, so
the model costs the same however large the corpus is; every document is scored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.frames import filled, with_columns
from sonicat.llm.textbytes import NOT_SPACE, mix64, slices, word_hashes, words

SAMPLE_ROWS = 8_000
GRAM_BYTES = (1, 2, 3, 4)
_BITS = 18
_SIZE = 1 << _BITS
_REACH = 4


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Per word: a number for which of it and the word before equal one of the three words before them."""
    code = np.zeros(len(keys), dtype=np.uint64)
    for back in range(1, _REACH):
        code[back:] |= (keys[back:] == keys[:-back]).astype(np.uint64) << np.uint64(back - 1)
    code[1:] |= code[:-1] << np.uint64(8) & np.uint64(0xFF00)
    return (mix64(code << np.uint64(3) | np.uint64(7)) >> np.uint64(64 - _BITS)).astype(np.int32)


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted numbers of its text's byte n-grams and repeat patterns), hashed to ``_BITS`` bits."""
    for part in slices(column, 1 << 18):
        data = np.concatenate([part.data, np.zeros(max(GRAM_BYTES), dtype=np.uint8)]).astype(np.uint64)
        grams, code = [], np.zeros(len(part.data), dtype=np.uint64)
        for k in range(max(GRAM_BYTES)):
            code = code << np.uint64(8) | data[k : k + len(part.data)]
            if k + 1 in GRAM_BYTES:
                grams.append((mix64(code << np.uint64(3) | np.uint64(k)) >> np.uint64(64 - _BITS)).astype(np.int32))
        found = words(part.data, part.offsets, NOT_SPACE)
        repeats = _repeats(word_hashes(part.data, found))
        word = found.first.tolist()
        seen = np.zeros(_SIZE, dtype=bool)
        for row, (a, b) in enumerate(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist(), strict=True)):
            for size, gram in zip(GRAM_BYTES, grams, strict=True):
                seen[gram[a : max(a, b - size + 1)]] = True
            seen[repeats[min(word[row] + _REACH, word[row + 1]) : word[row + 1]]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield part.first + row, found.astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per feature: log of its smoothed share of the good rows' features over that of the bad rows'."""
    counts = [np.ones(_SIZE), np.ones(_SIZE)]
    for found, label in zip(rows, good.tolist(), strict=True):
        counts[int(label)][found] += 1
    # As in multivariate naive Bayes: shares of rows, as a feature counts once in each.
    n_good = max(1, int(good.sum()))
    n_bad = max(1, len(good) - int(good.sum()))
    return np.log(counts[1] / (n_good + 2)) - np.log(counts[0] / (n_bad + 2))


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of the squared-hinge linear model, by dual coordinate descent; the last is the bias."""
    signs = np.where(good, 1.0, -1.0)
    share = max(good.mean(), 1e-9), max(1 - good.mean(), 1e-9)
    norms = [max(float(np.linalg.norm(scale[found])), 1e-9) for found in rows]
    weights, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    # Both classes weigh the same in the fit; the curve brings their true shares back.
    ease = np.where(good, share[0], share[1]) / cost
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)).tolist():
            values = scale[rows[i]] / norms[i]
            margin = signs[i] * (weights[rows[i]] @ values + bias)
            new = max(0.0, dual[i] - (margin - 1 + ease[i] * dual[i]) / (2 + ease[i]))
            step = (new - dual[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values
                bias += step
                dual[i] = new
    return np.append(weights, bias)


def margins(rows, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scaled, bias = scale * weights[:-1], weights[-1]
    return np.array([scaled[found].sum() / max(np.linalg.norm(scale[found]), 1e-9) + bias for found in rows])


def fit_curve(x: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (margin, label), by Newton's method with softened labels."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    slope, offset = 1.0, np.log((n_good + 1) / (n_bad + 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        weight, error = p * (1 - p) + 1e-9, p - target
        hessian = np.array([[(weight * x * x).sum() + 1e-6, (weight * x).sum()], [(weight * x).sum(), weight.sum() + 1e-6]])
        step = np.linalg.solve(hessian, [(error * x).sum() + 1e-6 * slope, error.sum()])
        slope, offset = slope - step[0], offset - step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(max(slope, 1e-3)), float(offset)


def fit(texts: pa.Array, good: np.ndarray, cost: float = 1.0) -> tuple[np.ndarray, np.ndarray, float, float]:
    """(scale, weights, slope, offset); every fifth row is kept for the curve."""
    rows = [found for _, found in features(texts)]
    kept = np.arange(len(rows)) % 5 == 4
    pick = lambda chosen: [rows[i] for i in np.flatnonzero(chosen)]
    scale = log_count_ratios(pick(~kept), good[~kept])
    weights = fit_hinge(pick(~kept), good[~kept], scale, cost)
    if kept.any():
        slope, offset = fit_curve(margins(pick(kept), scale, weights), good[kept])
    else:
        slope, offset = 1.0, 0.0
    return scale, weights, slope, offset


def train(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE_ROWS, cost: float = 1.0
) -> dict:
    """Fit the classifier to ``docs`` whose id has a 0 or 1 in ``labels``; returns what :func:`score` needs.

    Where more than ``sample`` ids have labels, those whose hashes are smallest
    are used. An id with both labels counts as each of them.
    """
    picked = labels.select(F.col(id).alias("id"), F.col(label).alias("good")).where("id is not null and good in (0, 1)").distinct()
    picked = picked.orderBy(F.xxhash64("id"), "id", "good").limit(sample)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id").select("id", "text", "good")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b for b in batches if len(b)] or [_NO_ROWS])
        if len(table):
            scale, weights, slope, offset = fit(table["text"], table["good"].to_numpy() == 1, cost)
            both = (scale * scale, scale * weights[:-1])
            packed = [part.astype("<f4").tobytes() for part in both]
            yield pa.RecordBatch.from_pydict({"scale": [packed[0]], "weights": [packed[1]], "bias": [float(weights[-1])], "slope": [slope], "offset": [offset]})

    model = rows.repartition(1).sortWithinPartitions(F.xxhash64("id"), "good", "text")
    found = model.mapInArrow(learn, "scale binary, weights binary, bias double, slope double, offset double").first()
    return found.asDict() if found else {}


_NO_ROWS = pa.RecordBatch.from_pydict({"id": [], "text": [], "good": []}, schema=pa.schema([("id", pa.int64()), ("text", pa.string()), ("good", pa.int32())]))


def score(docs: DataFrame, model: dict, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good in column ``name``, which replaces one of that name.

    Null and empty texts have no features and get the model's share for such
    texts. A model that saw no labelled row gives 0.5 to every text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = with_columns(docs, **{name: "double"})

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        if model:
            squares, weights = (np.frombuffer(model[part], dtype="<f4").astype(float) for part in ("scale", "weights"))
        for batch in batches:
            found = np.full(len(batch), 0.5)
            if model:
                for row, grams in features(batch[text]):
                    margin = weights[grams].sum() / max(np.sqrt(squares[grams].sum()), 1e-9) + model["bias"]
                    found[row] = 1 / (1 + np.exp(-np.clip(model["slope"] * margin + model["offset"], -30, 30)))
            yield filled(batch, schema, **{name: pa.array(found)})

    return docs.mapInArrow(rate, schema)
