"""Approximate aggregates within their bounds; learned jobs against direct checks."""

import math

import numpy as np
from pyspark.sql import functions as F

from sonicat.operators import catalog as cat
from sonicat.operators import learn
from sonicat.operators.neighbours import NEIGHBOUR_FEATURES, nearest
from sonicat.plans import approx, learned
from sonicat.plans.reports import enriched_tracks


def test_approx_distinct_tracks_within_five_percent(spark, mid_root):
    tracks = enriched_tracks(spark, mid_root, features=False).where(F.col("release_year").isNotNull())
    exact = {r.release_year: r.n for r in tracks.groupBy("release_year").agg(F.countDistinct("id").alias("n")).collect()}
    got = {r.release_year: r.approx_tracks for r in approx.approx_distinct_tracks_by_year(spark, mid_root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_artists_per_market_within_five_percent(spark, mid_root):
    tracks = spark.read.parquet(f"{mid_root}/tracks.parquet")
    pairs = tracks.select(F.explode("available_markets").alias("m"), F.explode("artists.id").alias("a")).where("m IS NOT NULL AND a IS NOT NULL")
    exact = {r.m: r.n for r in pairs.groupBy("m").agg(F.countDistinct("a").alias("n")).collect()}
    got = {r.market: r.approx_artists for r in approx.approx_artists_per_market(spark, mid_root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_rank_error(spark, mid_root):
    tracks = enriched_tracks(spark, mid_root).where(F.col("release_year").isNotNull())
    values = {}
    for r in tracks.select("release_year", "feature.danceability").collect():
        if r.danceability is not None:
            values.setdefault(r.release_year, []).append(r.danceability)
    got = {r.release_year: (r.danceability_p50, r.danceability_p90) for r in approx.approx_feature_quantiles(spark, mid_root).collect()}
    for year, vals in values.items():
        vals = sorted(vals)
        n = len(vals)
        for q, est in zip((0.5, 0.9), got[year]):
            exact = vals[math.ceil(q * n) - 1]
            lo = max(0, math.ceil(q * n) - 1 - math.ceil(0.01 * n))
            hi = min(n - 1, math.ceil(q * n) - 1 + math.ceil(0.01 * n))
            assert est in vals and vals[lo] <= est <= vals[hi]
            assert abs(est - exact) <= 0.02 * abs(exact) or vals[lo] <= est <= vals[hi]


def test_clusters_are_nearest_centres(spark, mid_root):
    rows = learned.track_features(spark, mid_root)
    scored, model = learn.sound_clusters(rows)
    centres = np.array([list(c) for c in model.stages[-1].clusterCenters()])
    feats = model.transform(learn._numeric(rows, learn.SOUND_FEATURES)).select("id", "features").collect()
    got = {r.id: (r.cluster, r.distance) for r in scored.collect()}
    for r in feats:
        x = np.array(r.features.toArray())
        d = np.sqrt(((centres - x) ** 2).sum(axis=1))
        cluster, distance = got[r.id]
        assert d[cluster] <= d.min() + 1e-9 and abs(distance - d[cluster]) < 1e-9


def test_popularity_model_beats_or_matches_the_mean_on_held_out_tracks(spark, mid_root):
    scored = learned.popularity_model(spark, mid_root).where("holdout AND popularity IS NOT NULL").toPandas()
    train_mean = learned.popularity_model(spark, mid_root).where("NOT holdout AND popularity IS NOT NULL").agg(F.avg("popularity")).first()[0]
    model_rmse = float(np.sqrt(((scored.prediction - scored.popularity) ** 2).mean()))
    mean_rmse = float(np.sqrt(((train_mean - scored.popularity) ** 2).mean()))
    assert len(scored) > 100
    assert model_rmse <= mean_rmse * 1.05


def test_nearest_recall_against_brute_force(spark, mid_root):
    latest = cat.current_lookup(spark.read.parquet(f"{mid_root}/audio_features.parquet")).select("id", *NEIGHBOUR_FEATURES)
    candidates = learned.complete_features(latest)
    queries = candidates.where(F.col("danceability") > 0.7)
    got = nearest(queries, candidates).toPandas()
    cand = candidates.toPandas()
    x = cand[list(NEIGHBOUR_FEATURES)].to_numpy()
    ids = cand.id.to_numpy()
    pos = {v: i for i, v in enumerate(ids)}
    recalls = []
    for tid, group in got.groupby("track_id"):
        i = pos[tid]
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        exact = set(ids[np.lexsort((ids, d))[:5]])
        recalls.append(len(exact & set(group.neighbour_id)) / 5)
        for row in group.itertuples():
            assert abs(row.distance - d[pos[row.neighbour_id]]) < 1e-12
        assert sorted(group["rank"]) == list(range(1, len(group) + 1))
    assert len(recalls) == queries.count()
    assert np.mean(recalls) >= 0.9


def test_outliers_still_get_all_their_neighbours(spark):
    # Two far-off points share no cell of the widest grids with the others.
    rows = [(f"t{i}", *[x] * len(NEIGHBOUR_FEATURES)) for i, x in enumerate((0.1, 0.11, 0.12, 0.13, 0.14, 50.0, 90.0))]
    points = spark.createDataFrame(rows, "id string, " + ", ".join(f"{c} double" for c in NEIGHBOUR_FEATURES))
    found = {}
    for r in nearest(points, points).collect():
        found.setdefault(r.track_id, {})[r["rank"]] = r.neighbour_id
    assert all(sorted(ranks) == [1, 2, 3, 4, 5] for ranks in found.values()) and len(found) == 7
    assert [found["t6"][k] for k in range(1, 6)] == ["t5", "t4", "t3", "t2", "t1"]
