"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments. Two codes whose segments all differ in more than *r*
bits differ in at least ``segments * (r + 1)`` bits. So a search that looks up
every segment value within *r* bits of the query's has seen all codes nearer than
that. The radii grow, one segment at a time, until a query's k-th neighbour is that near.

Codes lie in blocks, each with an index of its own. A first pass over the blocks stops
as soon as it has seen k neighbours, which bounds how far the k-th one can be. The
second pass searches each block until that distance is covered.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicat.workspace import materialize, run_dir

BITS = 64


def binary_codes(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", seed: int = 11) -> DataFrame:
    """(id, ``code``): on which side of 64 random planes through the origin each vector lies.

    Null vectors have a null code. Missing numbers count as 0, and so do the last
    ones of a vector that is shorter than others.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.zeros((0, BITS))
        for batch in batches:
            column = batch["vector"]
            sizes = np.array([0 if n is None else n for n in pa.compute.list_value_length(column).to_pylist()], dtype=np.int64)
            dense = np.zeros((len(batch), int(sizes.max(initial=0))))
            if dense.shape[1] > len(planes):
                planes = np.stack([np.random.default_rng((seed, k)).standard_normal(BITS) for k in range(dense.shape[1])])
            flat = np.nan_to_num(column.flatten().to_numpy(zero_copy_only=False).astype(float))
            dense[np.arange(dense.shape[1]) < sizes[:, None]] = flat
            bits = dense @ planes[: dense.shape[1]] > 0
            codes = np.packbits(bits, axis=1).view(">i8").ravel().astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codes, mask=column.is_null().to_numpy(zero_copy_only=False))], names=[id, "code"])

    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    return rows.mapInArrow(encode, f"`{id}` {vectors.schema[id].dataType.simpleString()}, code bigint")


#: Codes in a block, and different query codes that every task gets at a time.
BLOCK, TOGETHER = 1 << 20, 1 << 18


@cache
def _masks(width: int, radius: int) -> np.ndarray:
    """All numbers of ``width`` bits with ``radius`` of them set."""
    return np.array([sum(1 << bit for bit in bits) for bits in combinations(range(width), radius)], dtype=np.int64)


class _Index:
    """A block of codes, ordered by the value of each of their segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        count = max(4, round(BITS / max(4.0, math.log2(max(2, len(codes))))))
        edges = np.linspace(0, BITS, count + 1).astype(int)
        self.segments = []
        for shift, width in zip(edges[:-1].tolist(), np.diff(edges).tolist()):
            values = self._value(codes, shift, width)
            order = np.argsort(values, kind="stable")
            self.segments.append((shift, width, order, np.searchsorted(values[order], np.arange((1 << width) + 1))))

    @staticmethod
    def _value(codes, shift: int, width: int):
        return ((codes >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)

    def _within(self, query: np.uint64, at: int, radius: int) -> np.ndarray:
        """Codes whose segment ``at`` differs in ``radius`` bits and that no earlier step has seen."""
        shift, width, order, starts = self.segments[at]
        values = _masks(width, radius) ^ int(self._value(query, shift, width))
        first, many = starts[values], starts[values + 1] - starts[values]
        found = order[np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())]
        difference = self.codes[found] ^ query
        new = np.ones(len(found), dtype=bool)
        for other, (shift, width, _, _) in enumerate(self.segments):
            if other != at:
                new &= np.bitwise_count(self._value(difference, shift, width)) >= (radius + 1 if other < at else radius)
        return found[new]

    def nearest(self, query: np.uint64, k: int, bound: int, sure: bool) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` nearest codes (ids, distances) at most ``bound`` bits away; any ``k`` near ones unless ``sure``."""
        seen, distances = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        steps = ((radius, at) for radius in range(max(width for _, width, _, _ in self.segments) + 1) for at in range(len(self.segments)))
        for step, (radius, at) in enumerate(steps):
            # The steps so far have seen every code that differs in fewer bits than their number.
            if step > bound or (not sure and len(seen) >= k):
                break
            if radius <= self.segments[at][1]:
                found = self._within(query, at, radius)
                far = np.bitwise_count(self.codes[found] ^ query).astype(np.int64)
                seen, distances = np.concatenate([seen, found[far <= bound]]), np.concatenate([distances, far[far <= bound]])
                if len(seen) >= k:
                    best = np.lexsort((self.ids[seen], distances))[:k]
                    seen, distances = seen[best], distances[best]
                    bound = min(bound, int(distances[-1])) if sure else bound
        return self.ids[seen], distances


def _search(blocks: DataFrame, asked: pa.Table, k: int, sure: bool) -> DataFrame:
    """For each query code (``query``, ``bound``), near codes of every block: (query, neighbor_id, distance)."""
    shared = blocks.sparkSession.sparkContext.broadcast((asked["query"].to_numpy().view(np.uint64), asked["bound"].to_numpy()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def found() -> Iterator[pa.RecordBatch]:
            block = pa.Table.from_batches(held)
            index = _Index(block["neighbor_id"].to_numpy(), block["code"].to_numpy().view(np.uint64))
            rows, waiting = [], 0
            for number, (query, bound) in enumerate(zip(*shared.value), 1):
                ids, distances = index.nearest(query, k, int(bound), sure)
                rows.append((np.full(len(ids), query).view(np.int64), ids, distances))
                waiting += len(ids)
                if waiting > 100_000 or number == len(shared.value[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*rows)], names=["query", "neighbor_id", "distance"])
                    rows, waiting = [], 0

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= 2 * BLOCK:
                yield from found()
                held, size = [], 0
        if size:
            yield from found()

    return blocks.mapInArrow(search, "query bigint, neighbor_id bigint, distance bigint")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id") -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each query: ``query_id``, ``rank``, ``neighbor_id``, ``distance``.

    Both frames hold an integer id and a 64-bit ``code``. Distances are exact; the
    smaller id wins a tie. A row is no neighbour of its own id. Queries that find
    fewer than ``k`` other rows return them all; null ids and codes are left out.
    Rows that repeat an id count once, with the code that is nearest. Empty frames
    give no rows.
    """
    spark = codes.sparkSession
    work = run_dir(spark, "nearest-codes")
    known = codes.where(F.col(id).isNotNull() & F.col("code").isNotNull()).select(F.col(id).cast("bigint").alias("neighbor_id"), "code").distinct()
    # Of equal codes no query needs more than the first k + 1 ids.
    first = F.row_number().over(Window.partitionBy("code").orderBy("neighbor_id"))
    known = materialize(known.withColumn("n", first).where(F.col("n") <= k + 1).drop("n"), f"{work}/codes")
    total, repeats = known.groupBy("neighbor_id").agg(F.count(F.lit(1)).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(1))).first()
    parts = max(1, math.ceil(total / BLOCK), min(spark.sparkContext.defaultParallelism, total // 4096))
    blocks = materialize(known.repartition(parts), f"{work}/blocks")
    # A query may meet itself, and each id as often as it is repeated.
    enough = (k + 1) * repeats
    asked = queries.where(F.col(id).isNotNull() & F.col("code").isNotNull()).select(F.col(id).alias("query_id"), F.col("code").alias("query")).distinct()
    asked = materialize(asked, f"{work}/queries")
    distinct = materialize(asked.select("query").distinct().withColumn("bound", F.lit(BITS)), f"{work}/query-codes")
    turns = max(1, math.ceil(distinct.count() / TOGETHER))
    found = None
    for turn in range(turns):
        some = distinct.where(F.pmod(F.xxhash64("query"), F.lit(turns)) == turn)
        by_distance = Window.partitionBy("query").orderBy("distance")
        near = _search(blocks, some.toArrow(), enough, sure=False).withColumn("n", F.row_number().over(by_distance)).where(F.col("n") == enough)
        bounds = some.select("query").join(near.select("query", F.col("distance").alias("bound")), "query", "left").na.fill(BITS, ["bound"])
        sure = materialize(_search(blocks, bounds.toArrow(), enough, sure=True), f"{work}/found-{turn}")
        found = sure if found is None else found.unionByName(sure)
    best = found.groupBy("query", "neighbor_id").agg(F.min("distance").alias("distance"))
    best = best.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbor_id"))).where(F.col("n") <= enough).drop("n")
    pairs = asked.join(best, "query").where(F.col("neighbor_id") != F.col("query_id")).groupBy("query_id", "neighbor_id").agg(F.min("distance").cast("int").alias("distance"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbor_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbor_id", "distance")
