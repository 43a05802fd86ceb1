"""Nearest tracks in audio-feature space.

Candidates come from randomly shifted grids: each point falls in one cell of
each grid, and a query is compared only with the points sharing one of its
cells, through an equi-join on the cell key. A near neighbour shares a cell
with the query in at least one grid with high probability, so recall is high
while the work per query stays local.

The cell side is picked from the data: for a ladder of sides, one
aggregation measures how many points share a cell with the average point,
and the largest side keeping that under ``per_cell`` is used. Dense regions
therefore get small cells, and the work per query stays near
``grids * per_cell`` at any catalog size. Of many points at one place only the
first few by id can be anyone's neighbours, so the others are left out before.
Distances are exact; neighbours are ranked by (distance, id).
"""

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonicat.operators.skew import BROADCAST_ROWS
from sonicat.workspace import materialize

NEIGHBOUR_FEATURES = ("danceability", "energy", "acousticness", "instrumentalness", "liveness", "speechiness")
SIDES = (0.5, 0.35, 0.25, 0.18, 0.125, 0.09, 0.0625, 0.045, 0.03125, 0.022, 0.015625)


def _shifts(n_dims: int, side: float, grids: int, seed: int):
    rng = random.Random(seed)
    return [[rng.random() * side for _ in range(n_dims)] for _ in range(grids)]


def _grids(shifts, side: float) -> Column:
    """A literal array of (g, side, shift) structs, one per grid."""
    return F.array(
        *[
            F.struct(F.lit(g).alias("g"), F.lit(side).alias("side"), F.array(*[F.lit(v) for v in shift]).alias("shift"))
            for g, shift in enumerate(shifts)
        ]
    )


def _cell_of(x: Column, grid: Column) -> Column:
    """Cell coordinates of point ``x`` (an array) in ``grid``."""
    return F.transform(x, lambda v, i: F.floor((v + F.element_at(grid["shift"], i + 1)) / grid["side"]).cast("int"))


def _as_array(cols) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def choose_side(points: DataFrame, cols, per_cell: int, seed: int) -> float:
    """Largest ladder side whose mean same-cell population stays under ``per_cell``."""
    probes = F.array(
        *[
            F.struct(F.lit(i).alias("g"), F.lit(side).alias("side"), F.array(*[F.lit(v) for v in _shifts(len(cols), side, 1, seed)[0]]).alias("shift"))
            for i, side in enumerate(SIDES)
        ]
    )
    located = points.select(_as_array(cols).alias("x"), F.explode(probes).alias("grid"))
    cells = located.groupBy(F.col("grid.g").alias("s"), _cell_of(F.col("x"), F.col("grid")).alias("cell")).agg(F.count(F.lit(1)).alias("k"))
    crowd = cells.groupBy("s").agg((F.sum(F.col("k") * F.col("k")) / F.sum("k")).alias("mean_crowd")).collect()
    by_side = {row["s"]: row["mean_crowd"] for row in crowd}
    for i, side in enumerate(SIDES):
        if by_side.get(i, 0.0) <= per_cell:
            return side
    return SIDES[-1]


def _keyed(df: DataFrame, id_col: str, cols, side: float, grids: int, seed: int) -> DataFrame:
    """One row per point and grid, keyed by (grid, cell), carrying the point as an array."""
    located = df.select(F.col("id").alias(id_col), _as_array(cols).alias("x"), F.explode(_grids(_shifts(len(cols), side, grids, seed), side)).alias("grid"))
    key = F.struct(F.col("grid.g").alias("g"), _cell_of(F.col("x"), F.col("grid")).alias("cell"))
    return located.select(id_col, "x", key.alias("_key"))


def eligible(candidates: DataFrame, k: int, cols) -> DataFrame:
    """The points that can be among the ``k`` nearest of any: of those at one place, the first ``k`` + 1 by id."""
    place = Window.partitionBy(*cols).orderBy("id")
    return candidates.withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= k + 1).drop("_n")


def grid_neighbours(queries: DataFrame, candidates: DataFrame, side: float, k: int, cols, grids: int, seed: int) -> DataFrame:
    """Up to ``k`` nearest candidates met in a shared cell of one of the grids."""
    q = _keyed(queries, "track_id", cols, side, grids, seed).withColumnRenamed("x", "qx")
    c = _keyed(candidates, "neighbour_id", cols, side, grids, seed).withColumnRenamed("x", "cx")
    if queries.count() * grids <= BROADCAST_ROWS:
        # Candidates then meet the queries' cells where they are read, and those in other cells are never shuffled.
        q = F.broadcast(q)
    return _closest(q.join(c, "_key"), k)


def all_neighbours(queries: DataFrame, candidates: DataFrame, k: int, cols) -> DataFrame:
    """Up to ``k`` nearest of all candidates. Meant for the few queries that grids leave short."""
    q = queries.select(F.col("id").alias("track_id"), _as_array(cols).alias("qx"))
    return _closest(q.crossJoin(candidates.select(F.col("id").alias("neighbour_id"), _as_array(cols).alias("cx"))), k)


def _closest(pairs: DataFrame, k: int) -> DataFrame:
    pairs = pairs.where(F.col("track_id") != F.col("neighbour_id"))
    sq = F.aggregate(F.zip_with("qx", "cx", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    pairs = pairs.select("track_id", "neighbour_id", F.sqrt(sq).alias("distance"))
    # A pair met in several grids repeats with equal (distance, id), so a
    # dense rank keeps every copy of the k best; copies are dropped after.
    window = Window.partitionBy("track_id").orderBy("distance", "neighbour_id")
    best = pairs.withColumn("_r", F.dense_rank().over(window)).where(F.col("_r") <= k).dropDuplicates(["track_id", "neighbour_id"])
    return best.select("track_id", F.col("_r").cast("int").alias("rank"), "neighbour_id", "distance")


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, cols=NEIGHBOUR_FEATURES, grids: int = 16,
            per_cell: int = 100, seed: int = 5, max_side: float = 1.0, work: str | None = None) -> DataFrame:
    """The ``k`` nearest candidates (other ids) for each query id, or all where there are fewer.

    ``queries`` and ``candidates`` hold ``id`` and the feature columns, all
    non-null. Returns (track_id, rank, neighbour_id, distance). Queries in
    sparse regions that meet fewer than ``k`` candidates are retried with
    cells twice as wide, up to ``max_side``, and those still short are compared
    with all candidates. With ``work``, points and result are
    written there and the intermediate caches are released.
    """
    candidates = eligible(candidates, k, cols)
    if work is not None:
        # A point is small but meets many queries: spread them, so that reading them keeps every core busy.
        spread = candidates.repartition(candidates.sparkSession.sparkContext.defaultParallelism)
        candidates, queries = materialize(spread, f"{work}/points"), materialize(queries, f"{work}/queries")
    side = choose_side(candidates, cols, per_cell, seed)
    found = grid_neighbours(queries, candidates, side, k, cols, grids, seed).persist()
    cached = [found]
    result = found
    complete = False
    while not complete:
        full = found.where(F.col("rank") == k).select(F.col("track_id").alias("id"))
        short = queries.join(full, "id", "left_anti").persist()
        cached.append(short)
        if short.isEmpty():
            break
        complete = side >= max_side
        side = min(side * 2, max_side)
        retry = all_neighbours(short, candidates, k, cols) if complete else grid_neighbours(short, candidates, side, k, cols, grids, seed + 1)
        retry = retry.persist()
        cached.append(retry)
        kept = result.join(short.select(F.col("id").alias("track_id")), "track_id", "left_anti")
        result = kept.unionByName(retry)
        found = retry
        queries = short
    if work is None:
        return result
    final = materialize(result, f"{work}/neighbours")
    for df in cached:
        df.unpersist()
    return final
