"""Graph jobs against direct computations on the collected edges."""

import numpy as np

from sonicat.operators import graph
from sonicat.plans import graph as graph_jobs


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_components_match_union_find(spark, mid_root, odd_root):
    for root in (mid_root, odd_root):
        tracks = spark.read.parquet(f"{root}/tracks.parquet")
        verts = [r.v for r in graph.vertices(tracks).collect()]
        edges = [(r.artist_a, r.artist_b) for r in graph.co_credits(tracks).collect()]
        roots = union_find(verts, edges)
        got = {r.artist_id: (r.component, r.size) for r in graph_jobs.collaboration_components(spark, root).collect()}
        sizes = {}
        for c in roots.values():
            sizes[c] = sizes.get(c, 0) + 1
        assert got == {v: (c, sizes[c]) for v, c in roots.items()}


def test_components_on_a_long_chain(spark, tmp_path):
    ids = [f"v{i:04d}" for i in range(300)]
    edges = spark.createDataFrame([(ids[i], ids[i + 1], 1) for i in range(299)] + [("x1", "x2", 1)], "artist_a string, artist_b string, tracks long")
    verts = spark.createDataFrame([(v,) for v in ids + ["x1", "x2", "solo"]], "v string")
    labels = {r.v: r.label for r in graph.connected_components(verts, edges, str(tmp_path)).collect()}
    assert {labels[v] for v in ids} == {"v0000"} and labels["x2"] == "x1" and labels["solo"] == "solo"


def test_pagerank_matches_linear_solve(spark, mid_root):
    tracks = spark.read.parquet(f"{mid_root}/tracks.parquet")
    edges = [(r.artist_a, r.artist_b, r.tracks) for r in graph.co_credits(tracks).collect()]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, t in edges:
        w[index[a], index[b]] += t
        w[index[b], index[a]] += t
    transition = (w / w.sum(axis=1, keepdims=True)).T
    exact = np.linalg.solve(np.eye(n) - 0.85 * transition, np.full(n, 0.15 / n))
    got = {r.artist_id: r.rank for r in graph_jobs.collaboration_rank(spark, mid_root).collect()}
    assert len(got) == n
    rel = max(abs(got[v] - exact[index[v]]) / exact[index[v]] for v in nodes)
    assert rel < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_ranks_are_not_broadcast_each_round(spark, tmp_path):
    edges = spark.createDataFrame([(f"a{i:03d}", f"a{j:03d}", 1 + i % 3) for i in range(60) for j in (i + 1, i + 7)], "artist_a string, artist_b string, tracks long")
    ranks = {r.v: r["rank"] for r in graph.weighted_pagerank(edges, f"{tmp_path}/any").collect()}
    # Any broadcast of a table fails under this limit.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        again = {r.v: r["rank"] for r in graph.weighted_pagerank(edges, f"{tmp_path}/none").collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert again.keys() == ranks.keys() and all(abs(again[v] - ranks[v]) < 1e-12 for v in ranks)


def test_arcs_of_hubs_get_the_same_state(spark):
    arcs = spark.createDataFrame([("hub", f"v{i}") for i in range(30)] + [(f"v{i}", "hub") for i in range(30)], "src string, dst string")
    state = spark.createDataFrame([("hub", 1)] + [(f"v{i}", i) for i in range(20)], "v string, x int")
    plain, split = graph.Arcs(arcs, []), graph.Arcs(arcs, ["hub"])
    found = [sorted(tuple(r) for r in held.carry(state).select("src", "dst", "x").collect()) for held in (plain, split)]
    plain.close()
    split.close()
    assert found[0] == found[1] and len(found[0]) == 50


def test_pagerank_of_an_empty_graph_is_empty(spark, tmp_path):
    edges = spark.createDataFrame([], "artist_a string, artist_b string, tracks long")
    ranks = graph.weighted_pagerank(edges, str(tmp_path))
    assert ranks.count() == 0 and ranks.columns == ["v", "rank"]


def test_genre_closeness_solves_its_equations(spark, odd_root):
    from sonicat.plans.upkeep import missed_artists

    weights = {}
    credits = {}
    for row in spark.read.parquet(f"{odd_root}/tracks.parquet").select("id", "artists.id").toDF("id", "artists").collect():
        credits.setdefault(row["id"], set()).update(a for a in row["artists"] or () if a is not None)
    for ids in credits.values():
        for a in ids:
            weights.setdefault(a, {})
            for b in ids - {a}:
                weights[a][b] = weights[a].get(b, 0) + 1
    fixed = {}
    for row in spark.read.parquet(f"{odd_root}/artists.parquet").select("id", "genres").collect():
        known = [g for g in row["genres"] or () if g is not None and g.strip()]
        if known:
            fixed[row["id"]] = float(any(g.lower() == "k-pop" for g in known))
    score = {v: fixed.get(v, 0.0) for v in weights}
    for _ in range(300):
        score = {v: fixed[v] if v in fixed else 0.85 * sum(score[u] * w for u, w in near.items()) / max(1, sum(near.values())) for v, near in weights.items()}
    got = {r["artist_id"]: r["score"] for r in missed_artists(spark, odd_root).collect()}
    assert set(got) == set(weights) - set(fixed) and any(got.values())
    assert all(abs(got[v] - score[v]) <= 1e-3 * score[v] for v in got)
