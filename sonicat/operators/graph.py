"""The co-credit graph: artists credited together on a track.

Edges come from each track's own credit list, which is bounded by the row,
never from pairing the rows of a large group. A performer credited across
the catalog is a hub with a huge adjacency list; its arcs join a broadcast of
its own state row each round instead of being shuffled to one task. Iterative algorithms write
each round's state to the shared folder, so lineage stays one round deep and
a lost executor recomputes at most one round.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators.catalog import GENRE, has_genre
from sonicat.operators.skew import HOT_ROWS, hot_keys, join_skewed
from sonicat.workspace import materialize

#: Arcs that one task joins in a round.
ARCS_PER_PART = 1_000_000


def track_credits(tracks: DataFrame) -> DataFrame:
    """Distinct (track_id, artist_id) credits over all rows of each track id."""
    credits = tracks.select(F.col("id").alias("track_id"), F.explode("artists.id").alias("artist_id"))
    return credits.where(F.col("artist_id").isNotNull()).dropDuplicates()


def credit_sets(tracks: DataFrame) -> DataFrame:
    """Per track id: its sorted distinct artist ids."""
    return track_credits(tracks).groupBy("track_id").agg(F.array_sort(F.collect_set("artist_id")).alias("ids"))


def co_credits(tracks: DataFrame) -> DataFrame:
    """Per unordered artist pair (a < b): the number of tracks crediting both."""
    sets = credit_sets(tracks).where(F.size("ids") >= 2)
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "ids",
                    lambda a, i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("artist_a"), F.col("p.b").alias("artist_b")).agg(F.count(F.lit(1)).alias("tracks"))


def vertices(tracks: DataFrame) -> DataFrame:
    return track_credits(tracks).select(F.col("artist_id").alias("v")).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """(src, dst, w) for each undirected pair, once in each direction."""
    fwd = edges.select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"), F.col("tracks").alias("w"))
    back = edges.select(F.col("artist_b").alias("src"), F.col("artist_a").alias("dst"), F.col("tracks").alias("w"))
    return fwd.unionByName(back)


class RoundState:
    """Holds an iterative algorithm's state between rounds.

    Each round's state is cached; every ``cut_every`` rounds it is written to
    the shared folder and read back, so lineage never grows beyond that many
    rounds and a lost executor recomputes at most that much.
    """

    def __init__(self, work: str, cut_every: int = 5):
        self.work = work
        self.cut_every = cut_every
        self.cached: list[DataFrame] = []

    def keep(self, df: DataFrame, step: int) -> DataFrame:
        if step % self.cut_every == 0:
            kept = materialize(df, f"{self.work}/state-{step}")
        else:
            kept = df.persist()
        self.cached.append(kept)
        return kept

    def release(self, keep_last: int = 2) -> None:
        while len(self.cached) > keep_last:
            self.cached.pop(0).unpersist()

    def close(self) -> None:
        for df in self.cached:
            df.unpersist()
        self.cached = []


class Arcs:
    """Weighted arcs (``src``, ``dst`` and more) that stay in place while each round brings them their sources' state.

    They are cached by source, and a round shuffles only the state. A broadcast would
    collect the whole state in Spark's driver, once a round. Only the arcs of hubs stay
    spread and get a broadcast, of one row a hub.
    """

    def __init__(self, arcs: DataFrame, hubs: list):
        self.hubs = hubs
        self.parts = max(arcs.sparkSession.sparkContext.defaultParallelism, arcs.count() // ARCS_PER_PART + 1)
        hot = F.col("src").isin(hubs)
        self.spread = arcs.where(hot) if hubs else None
        self.placed = (arcs.where(~hot) if hubs else arcs).repartition(self.parts, "src").sortWithinPartitions("src").persist()

    def carry(self, state: DataFrame) -> DataFrame:
        """Every arc whose source has a row in ``state`` (``v`` and more), with that row."""
        state = state.withColumnRenamed("v", "src")
        sent = self.placed.join(state.repartition(self.parts, "src").hint("merge"), "src")
        if self.spread is None:
            return sent
        return sent.unionByName(self.spread.join(F.broadcast(state.where(F.col("src").isin(self.hubs))), "src"))

    def close(self) -> None:
        self.placed.unpersist()


def connected_components(verts: DataFrame, edges: DataFrame, work: str, max_rounds: int = 500) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of that
    label. Labels only decrease and stay inside the component, and the loop
    stops when a round changes nothing, so the result is exact. A round
    reads the previous labels several times, so every round is written out
    to keep the plan flat.
    """
    state = RoundState(work, cut_every=1)
    adj = materialize(both_directions(edges).select("src", "dst"), f"{work}/adjacency")
    hubs = hot_keys(adj, "src")
    labels = state.keep(verts.select(F.col("v"), F.col("v").alias("label")), 0)
    # Most vertices of a giant component soon share its label.
    crowded = labels.count() >= HOT_ROWS
    for step in range(1, max_rounds + 1):
        reached = join_skewed(adj, labels.withColumnRenamed("v", "src"), "src", "inner", heavy=hubs)
        offered = reached.select(F.col("dst").alias("v"), F.col("label").alias("cand"))
        candidates = labels.select("v", F.col("label").alias("cand")).unionByName(offered)
        best = materialize(candidates.groupBy("v").agg(F.min("cand").alias("m")), f"{work}/best-{step}")
        hop = best.select(F.col("v").alias("m"), F.col("m").alias("mm"))
        jumped = join_skewed(best, hop, "m", "left", heavy=hot_keys(best, "m") if crowded else []).select("v", F.least("m", F.coalesce("mm", "m")).alias("label"))
        nxt = state.keep(jumped, step)
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old")).count()
        labels = nxt
        state.release()
        if changed == 0:
            final = materialize(labels, f"{work}/labels")
            state.close()
            return final
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def weighted_pagerank(edges: DataFrame, work: str, damping: float = 0.85, tol: float = 1e-4, max_rounds: int = 500) -> DataFrame:
    """Weighted PageRank over the undirected co-credit graph.

    rank(v) = (1 - d)/N + d * sum over neighbours u of rank(u) * w(u, v) / W(u),
    iterated from the uniform vector until the largest relative change in a
    round (checked every other round) is below ``tol``; the remaining error
    is at most d/(1-d) times that.
    Every vertex has an edge, so no rank mass leaks.
    """
    state = RoundState(work, cut_every=5)
    arcs = materialize(both_directions(edges), f"{work}/weights")
    hubs = hot_keys(arcs, "src")
    out_w = arcs.groupBy("src").agg(F.sum("w").alias("out_weight"))
    shares = materialize(join_skewed(arcs, out_w.hint("merge"), "src", heavy=hubs).select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")), f"{work}/arcs")
    # The uniform start already gives every connected component its final
    # share of the mass, |C| / N, so the error modes that decay slowest (at
    # the damping rate) start at zero.
    nodes = out_w.select(F.col("src").alias("v"))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    arcs = Arcs(shares, hubs)
    ranks = state.keep(nodes.withColumn("rank", F.lit(1.0 / n)), 0)
    for step in range(1, max_rounds + 1):
        sent = arcs.carry(ranks.select("v", "rank")).select(F.col("dst").alias("v"), (F.col("rank") * F.col("p")).alias("inflow"), F.lit(None).cast("double").alias("old"))
        # Each vertex also passes its rank on to itself, to tell the change without a join.
        kept = ranks.select("v", F.lit(0.0).alias("inflow"), F.col("rank").alias("old"))
        flow = sent.unionByName(kept).groupBy("v").agg(F.sum("inflow").alias("inflow"), F.max("old").alias("old"))
        ranks = state.keep(flow.select("v", (F.lit((1 - damping) / n) + F.lit(damping) * F.col("inflow")).alias("rank"), "old"), step)
        delta = ranks.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0] if step % 2 == 0 else None
        state.release(keep_last=3)
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
    final = materialize(ranks.select("v", "rank"), f"{work}/ranks")
    state.close()
    arcs.close()
    return final


def reach(seeds: DataFrame, credits: DataFrame, hops: int, work: str) -> DataFrame:
    """Breadth-first reach over shared albums: each artist id with its smallest hop."""
    bridge = materialize(credits.select("artist_id", "album_id").dropDuplicates(), f"{work}/bridge")
    busy, shared = hot_keys(bridge, "artist_id"), hot_keys(bridge, "album_id")
    reached = materialize(seeds.select("artist_id").distinct().withColumn("hop", F.lit(0)), f"{work}/reach-0")
    frontier = reached
    for hop in range(1, hops + 1):
        albums = join_skewed(bridge, frontier.select("artist_id"), "artist_id", "left_semi", heavy=busy).select("album_id").distinct()
        nxt = join_skewed(bridge, albums, "album_id", "left_semi", heavy=shared).select("artist_id").distinct()
        nxt = nxt.join(reached.select("artist_id"), "artist_id", "left_anti").withColumn("hop", F.lit(hop))
        frontier = materialize(nxt, f"{work}/frontier-{hop}")
        reached = materialize(reached.unionByName(frontier), f"{work}/reach-{hop}")
    return reached


def genre_closeness(artists: DataFrame, tracks: DataFrame, work: str, genre: str = GENRE, damping: float = 0.85, tol: float = 5e-4, max_rounds: int = 200) -> DataFrame:
    """For credited artists without a known genre: how closely they record with those of ``genre`` (artist_id, score).

    Artists with a known genre score 1 or 0. Every other one scores ``damping`` times the
    mean of its neighbours, weighted by shared tracks. Scores start at 0 and only rise.
    A round adds at most ``damping`` of what the one before added, so what is left to add
    is known; the rounds end when that is below ``tol`` of every score above 0 and no
    further artist is reached.
    """
    known = F.exists("genres", lambda g: F.coalesce(g.rlike(r"(?U)\S"), F.lit(False)))
    genres = artists.where(F.coalesce(known, F.lit(False))).select(F.col("id").alias("v"), has_genre(F.col("genres"), genre).cast("double").alias("fixed"))
    nodes = materialize(vertices(tracks).join(genres, "v", "left"), f"{work}/nodes")
    arcs = materialize(both_directions(co_credits(tracks)), f"{work}/weights")
    weight = arcs.groupBy("dst").agg(F.sum("w").alias("total"))
    unknown = nodes.where(F.col("fixed").isNull()).select(F.col("v").alias("dst"))
    arcs = join_skewed(join_skewed(arcs, unknown, "dst", "left_semi"), weight, "dst").select("src", "dst", (damping * F.col("w") / F.col("total")).alias("share"))
    arcs = materialize(arcs, f"{work}/arcs")
    arcs = Arcs(arcs, hot_keys(arcs, "src"))
    # Each round passes on only what the last one added.
    added = nodes.where(F.col("fixed") > 0).select("v", F.col("fixed").alias("more"))
    scores = unknown.select(F.col("dst").alias("v"), F.lit(0.0).alias("score"))
    for step in range(max_rounds):
        flow = arcs.carry(added).groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("more") * F.col("share")).alias("more")).hint("merge")
        joined = materialize(scores.join(flow, "v", "left").na.fill(0.0, ["more"]).withColumn("score", F.col("score") + F.col("more")), f"{work}/round-{step}")
        scores, added = joined.select("v", "score"), joined.where(F.col("more") > 0).select("v", "more")
        most, least, new = joined.agg(F.max("more"), F.min(F.when(F.col("score") > 0, F.col("score"))), F.count(F.when((F.col("more") > 0) & (F.col("more") == F.col("score")), 1))).first()
        if not most or (not new and most * damping / (1 - damping) <= tol * least):
            arcs.close()
            return scores.select(F.col("v").alias("artist_id"), "score")
    raise RuntimeError(f"scores did not settle in {max_rounds} rounds")
