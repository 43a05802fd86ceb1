"""Whitening of embedding vectors: their leading principal components, each with variance one.

The components come from Chebyshev-filtered subspace iteration. A pass over the
vectors multiplies a small block Q by their covariance, as XᵀXQ with X centred. A
recurrence over such passes applies a polynomial that grows on the wanted end of
the spectrum and stays small on the rest; QR and Rayleigh-Ritz then turn the block
into components. This repeats until the residuals certify them. One more column in
each pass runs a Lanczos iteration, which tells where the spectrum begins.

Only blocks of (dimensions x components) numbers reach the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.frames import with_columns
from sonicat.workspace import materialize, run_dir

#: Passes between two Rayleigh-Ritz steps.
DEGREE = 8
#: Residuals, as a share of the largest eigenvalue, that certify the components, and those accepted when rounding lets them fall no further.
CERTIFIED, ACCEPTED = 1e-14, 1e-10
MAX_CYCLES = 200
#: Partial results that the driver adds up by itself; more are added up by tasks first.
DIRECT_PARTS = 64


@dataclass(frozen=True)
class Whitening:
    """``count`` vectors with the given ``sums``; ``vectors`` holds a component in each column, by falling eigenvalue in ``values``."""

    count: int
    sums: list
    values: np.ndarray
    vectors: np.ndarray
    variance: float


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _usable(column: str, width: int):
    """Whether a vector has ``width`` finite entries."""
    finite = F.forall(column, lambda c: F.coalesce(~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < math.inf), F.lit(False)))
    return F.coalesce((F.size(column) == width) & finite, F.lit(False))


def _exact_sums(vectors: DataFrame, width: int) -> tuple[int, list]:
    """How many vectors there are and their sum in each dimension: exact for integers below 2^49."""
    whole = vectors.schema[0].dataType.elementType.typeName() in ("byte", "short", "integer", "long")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(width, dtype=object if whole else np.float64)
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            count, total = count + len(rows), total + (rows.sum(axis=0, dtype=np.int64 if whole else np.float64))
        numbers = pa.array([int(x) for x in total], pa.decimal128(38, 0)) if whole else pa.array(total, pa.float64())
        yield pa.record_batch([pa.array(range(width), pa.int32()), numbers, pa.array([count] * width, pa.int64())], ["i", "total", "n"])

    parts = vectors.mapInArrow(add, f"i int, total {'decimal(38,0)' if whole else 'double'}, n bigint")
    rows = sorted(parts.groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
    return (rows[0]["n"] if rows else 0), [int(r["total"]) if whole else r["total"] for r in rows]


def _centred_blocks(vectors: DataFrame, mean: np.ndarray, work: str) -> tuple[DataFrame, int]:
    """The centred vectors as stored matrices, one for each Arrow batch, and how many those are."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array([(_matrix(batch.column(0), len(mean)) - mean).tobytes()], pa.binary())], ["rows"])

    blocks = materialize(vectors.mapInArrow(pack, "rows binary"), work)
    return blocks, blocks.count()


def _add_up(parts: DataFrame, many: int, shape: tuple[int, int]) -> np.ndarray:
    """The sum of matrices, one in each row of ``parts``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_buffer()).reshape(shape)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    if many > DIRECT_PARTS:
        parts = parts.repartition(math.isqrt(many)).mapInArrow(add, "total binary")
    return sum((np.frombuffer(row[0]).reshape(shape) for row in parts.collect()), np.zeros(shape))


def _pass(blocks: DataFrame, many: int, q: np.ndarray) -> np.ndarray:
    """XᵀXQ over all stored rows X."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(q.shape)
        for batch in batches:
            for block in batch.column(0):
                x = np.frombuffer(block.as_buffer()).reshape(-1, len(q))
                total += x.T @ (x @ q)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["product"])

    return _add_up(blocks.mapInArrow(multiply, "product binary"), many, q.shape)


def _squares(blocks: DataFrame, many: int) -> float:
    """The sum of all squared entries."""

    def square(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in batch.column(0):
                x = np.frombuffer(block.as_buffer())
                total += float(x @ x)
        yield pa.record_batch([pa.array([np.array([[total]]).tobytes()], pa.binary())], ["total"])

    return float(_add_up(blocks.mapInArrow(square, "total binary"), many, (1, 1))[0, 0])


class _Lowest:
    """A Lanczos iteration that bounds the spectrum from below, one vector a pass."""

    def __init__(self, start: np.ndarray):
        self.basis, self.diagonal, self.beside = [start / np.linalg.norm(start)], [], []

    def column(self) -> np.ndarray:
        return self.basis[-1][:, None]

    def take(self, image: np.ndarray) -> None:
        known = np.array(self.basis)
        self.diagonal.append(float(image @ known[-1]))
        for _ in range(2):
            image = image - known.T @ (known @ image)
        size = float(np.linalg.norm(image))
        if size > 1e-8 * max(self.diagonal) and len(known) < len(image):
            self.beside.append(size)
            self.basis.append(image / size)
        else:  # the basis spans all that the start vector reaches: begin anew
            self.__init__(known[0] + image + 1e-3 * known[-1])

    def bound(self) -> float:
        steps = len(self.diagonal)
        if steps < 2:
            return 0.0
        values, vectors = np.linalg.eigh(np.diag(self.diagonal) + np.diag(self.beside[: steps - 1], 1) + np.diag(self.beside[: steps - 1], -1))
        return max(0.0, values[0] - (self.beside[steps - 1] * abs(vectors[-1, 0]) if len(self.beside) >= steps else 0.0))


def _components(product, width: int, wanted: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their eigenvectors of the matrix that ``product`` multiplies by."""
    random = np.random.default_rng(seed)
    lowest = _Lowest(random.standard_normal(width))

    def multiply(q: np.ndarray) -> np.ndarray:
        image = product(np.hstack([q, lowest.column()]))
        lowest.take(image[:, -1])
        return image[:, :-1]

    q = np.linalg.qr(random.standard_normal((width, min(width, wanted + max(8, wanted // 2)))))[0]
    best, stalled = math.inf, 0
    for _ in range(MAX_CYCLES):
        image = multiply(q)
        ritz = q.T @ image
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        top = max(values[0], 0.0)
        residual = np.linalg.norm(image[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0).max()
        stalled = stalled + 1 if residual > best / 2 else 0
        best = min(best, residual)
        if residual <= CERTIFIED * top or stalled >= 3 and residual <= ACCEPTED * top:
            return values[:wanted], q[:, :wanted]
        # Damp what lies between the spectrum's lower end and the smallest value of the block.
        low, high = min(lowest.bound(), 0.999 * values[-1]), values[-1]
        middle, half = (high + low) / 2, max((high - low) / 2, 1e-12 * top)
        scale = half / max(top - middle, half)
        first = scale
        before, now = q, (image - middle * q) * (scale / half)
        for _ in range(DEGREE - 1):
            after = 1 / (2 / first - scale)
            before, now = now, (multiply(now) - middle * now) * (2 * after / half) - scale * after * before
            scale = after
        q = np.linalg.qr(now)[0]
    raise RuntimeError(f"components are not certified after {MAX_CYCLES} cycles")


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32, seed: int = 1) -> Whitening | None:
    """Learn to whiten the vectors in ``column`` (arrays of numbers) from all of them.

    Vectors that are null, hold a null or an entry that is not finite, or are shorter
    than the longest one are left out; None where none remain. Components without
    variance are left out too.
    """
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    if width < 1:
        return None
    usable = vectors.where(_usable(column, width)).select(column)
    count, sums = _exact_sums(usable, width)
    if not count:
        return None
    mean = np.array([total / count for total in sums])
    blocks, many = _centred_blocks(usable, mean, run_dir(vectors.sparkSession, "centred-vectors"))
    variance = _squares(blocks, many) / count
    if variance <= 0:
        return Whitening(count, sums, np.zeros(0), np.zeros((width, 0)), 0.0)
    values, directions = _components(lambda q: _pass(blocks, many, q) / count, width, min(components, width), seed)
    real = values > 1e-12 * values[0]
    return Whitening(count, sums, values[real], directions[:, real], variance)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened") -> DataFrame:
    """Add each vector's whitened components as an array in ``name``, which replaces a column of that name.

    Null where the vector was of no use to ``fit``. Other columns stay as they are.
    """
    width = len(model.sums)
    mean = np.array([total / model.count for total in model.sums])
    scaled = model.vectors / np.sqrt(model.values)
    out = with_columns(vectors, **{name: "array<double>"})
    at = vectors.columns.index(name) if name in vectors.columns else None
    source = vectors.columns.index(column)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column(batch.num_columns - 1)
            rows = (_matrix(batch.column(source).filter(good), width) - mean) @ scaled
            mask = good.to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(mask * scaled.shape[1])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()), mask=pa.array(~mask))
            columns = batch.columns[:-1]
            if at is None:
                columns.append(lists)
            else:
                columns[at] = lists
            yield pa.record_batch(columns, out.names)

    return vectors.withColumn("_usable_", _usable(column, width)).mapInArrow(project, out)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest entry, in size, of the covariance of whitened vectors minus the identity."""
    known = whitened.where(F.col(column).isNotNull()).select(column)
    width = known.agg(F.max(F.size(column))).first()[0] or 0

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.hstack([_matrix(batch.column(0), width), np.ones((batch.num_rows, 1))])
            total += rows.T @ rows
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    if not width:
        return 0.0
    total = _add_up(known.mapInArrow(multiply, "total binary"), DIRECT_PARTS + 1, (width + 1, width + 1))
    count, mean = total[-1, -1], total[-1, :-1] / total[-1, -1]
    return float(np.abs(total[:-1, :-1] / count - np.outer(mean, mean) - np.eye(width)).max())
