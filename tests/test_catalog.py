"""Catalog semantics on small hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from sonicat.operators import catalog as cat
from sonicat.plans.enrich import enrich_catalog
from pyspark.sql.types import StructField, StructType, TimestampType

from sonicat.schemas import ALBUM, ARTIST, FEATURE
from sonicat.sources.stores import Store, merge_by_key, read_collection, write_collection

T0 = dt.datetime(2025, 3, 1)
T1 = dt.datetime(2025, 4, 1)


def fetched(schema: StructType) -> StructType:
    """``schema`` plus a fetch time, without touching the shared schema object."""
    return StructType(list(schema.fields) + [StructField("fetched_at", TimestampType())])


def artists_df(spark, rows):
    """rows: (id, genres, popularity)."""
    full = [(None, None, g, None, i, None, f"name-{i}", p, "artist", None) for i, g, p in rows]
    return spark.createDataFrame(full, ARTIST)


def albums_df(spark, rows):
    """rows: (id, release_date, fetched_at, total_tracks)."""
    schema = fetched(ALBUM)
    full = [("album", None, None, None, None, i, None, f"album-{i}", d, None, n, "album", None, f) for i, d, f, n in rows]
    return spark.createDataFrame(full, schema)


def tracks_df(spark, rows):
    """rows: (id, album_id)."""
    return spark.createDataFrame([(i, a, f"track-{i}", 1) for i, a in rows], "id string, album_id string, name string, track_number int")


def test_genre_matching(spark):
    artists = artists_df(spark, [
        ("a", ["K-Pop"], 1), ("b", ["k-pop ballad"], 1), ("c", [], 1), ("d", None, 1),
        ("e", [None, "k-pop"], 1), ("f", [" k-pop"], 1), ("g", ["kpop"], 1), ("h", [None], 1),
    ])
    assert sorted(r.id for r in cat.artists_by_genre(artists).collect()) == ["a", "e"]


def test_slice_ranks_by_popularity_then_id_nulls_last(spark):
    artists = artists_df(spark, [("b", ["k-pop"], 50), ("a", ["k-pop"], 50), ("c", ["k-pop"], None), ("d", ["k-pop"], 90)])
    got = [(r["rank"], r.id) for r in cat.slice_artists(artists, offset=1, limit=2).orderBy("rank").collect()]
    assert got == [(2, "a"), (3, "b")]
    everything = [(r["rank"], r.id) for r in cat.slice_artists(artists, offset=0, limit=None).orderBy("rank").collect()]
    assert everything == [(1, "d"), (2, "a"), (3, "b"), (4, "c")]


def test_global_rank_matches_a_single_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id").cast("string").alias("id")).repartition(7)
    ranked = cat.global_rank(df, [F.col("k").desc(), F.col("id")])
    rows = ranked.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 5001))
    assert [r.k for r in rows] == sorted((r.k for r in rows), reverse=True)


def test_albums_keep_one_row_per_credit_and_latest_fetch(spark):
    artists = artists_df(spark, [("a1", ["k-pop"], 5), ("a2", ["k-pop"], 4), ("a3", ["k-pop"], 3), ("x", ["rock"], 9)])
    credits = spark.createDataFrame([("a1", "s"), ("a2", "s"), ("a1", "s"), ("x", "s"), ("a1", "gone")], "artist_id string, album_id string")
    albums = albums_df(spark, [("s", "2019", T0, 1), ("s", "2020-05", T1, 2)])
    out = cat.albums_of_artists(cat.artists_by_genre(artists), credits, cat.current_albums(albums))
    got = sorted((r.artist_id, r.album_id, r.release_date) for r in out.collect())
    assert got == [("a1", "s", "2020-05"), ("a2", "s", "2020-05")]


def test_lookups_attach_latest_and_null_struct_when_missing(spark):
    tracks = tracks_df(spark, [("t1", "s"), ("t2", "s")])
    feature_schema = fetched(FEATURE)

    def feature(track, dance, when):
        return (dance, None, None, None, None, None, None, None, None, None, None, None, track, None, None, None, None, None, when)

    features = spark.createDataFrame([feature("t1", 0.1, T0), feature("t1", 0.9, T1)], feature_schema)
    got = {r.id: r.feature for r in cat.attach_features(tracks, features).collect()}
    assert got["t1"].danceability == 0.9 and got["t2"] is None
    pops = spark.createDataFrame([("t1", 10, T0), ("t1", None, T1), ("t2", 7, T0), ("t2", 7, T0)], "id string, popularity int, fetched_at timestamp")
    got = sorted((r.id, r.popularity) for r in cat.attach_popularity(tracks, pops).collect())
    assert got == [("t1", None), ("t2", 7)]


def test_enrich_repeats_shared_albums_and_keeps_empty_albums(spark):
    artists = artists_df(spark, [("a1", ["k-pop"], 5), ("a2", ["k-pop"], 4), ("lonely", ["k-pop"], 3)])
    credits = spark.createDataFrame([("a1", "s"), ("a2", "s"), ("a1", "empty")], "artist_id string, album_id string")
    albums = albums_df(spark, [("s", "2019-02-01", T0, 2), ("empty", None, T0, 0)])
    tracks_full = spark.createDataFrame(
        [(t, "s", None, None, None, None, None, None, None, None, None, None, None, None, None) for t in ("t1", "t2")],
        "id string, album_id string, name string, artists array<struct<id:string>>, available_markets array<string>, disc_number int, "
        "track_number int, duration_ms int, explicit boolean, is_local boolean, preview_url string, external_urls struct<web:string>, "
        "href string, type string, uri string",
    )
    features = spark.createDataFrame([], fetched(FEATURE))
    pops = spark.createDataFrame([("t1", 3, T0)], "id string, popularity int, fetched_at timestamp")
    feeds = enrich_catalog(artists, credits, albums, tracks_full, features, pops, offset=0, limit=10)
    assert feeds.artists.count() == 3
    assert sorted((r.artist_id, r.id) for r in feeds.albums.collect()) == [("a1", "empty"), ("a1", "s"), ("a2", "s")]
    rows = sorted((r.artist_id, r.id, r.popularity, r.release_year, r.feature) for r in feeds.tracks.collect())
    assert rows == [("a1", "t1", 3, "2019", None), ("a1", "t2", None, "2019", None), ("a2", "t1", 3, "2019", None), ("a2", "t2", None, "2019", None)]


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    rows = [("x", 1, T0), ("x", 2, T1), ("y", 5, T0), ("y", 5, T0)]
    df = spark.createDataFrame(rows, "id string, popularity int, fetched_at timestamp")
    newer, older = df.where(F.col("fetched_at") == T1), df.where(F.col("fetched_at") == T0)
    results = []
    for order in ((newer, older), (older, newer), (df, df)):
        store = Store("parquet", str(tmp_path / f"store-{len(results)}"))
        for i, part in enumerate(order):
            merged = merge_by_key(spark, store, "current", part, ["id"], ["fetched_at"], str(tmp_path / f"s-{len(results)}-{i}"))
        results.append(sorted(tuple(r) for r in merged.collect()))
    assert results[0] == results[1] == results[2] == [("x", 2, T1), ("y", 5, T0)]


def test_append_doubles_and_overwrite_replaces(spark, tmp_path):
    store = Store("parquet", str(tmp_path))
    df = spark.createDataFrame([(1,), (2,)], "n int")
    write_collection(df, store, "c", "append")
    write_collection(df, store, "c", "append")
    assert read_collection(spark, store, "c").count() == 4
    write_collection(df, store, "c", "overwrite")
    assert read_collection(spark, store, "c").count() == 2


def test_merge_rewrites_only_touched_partitions(spark, tmp_path):
    import os

    store = Store("parquet", str(tmp_path / "store"))
    first = spark.createDataFrame([(f"k{i}", i, T0) for i in range(200)], "id string, popularity int, fetched_at timestamp")
    merge_by_key(spark, store, "current", first, ["id"], ["fetched_at"], str(tmp_path / "m1"), buckets=16)
    folder = store.location("current")
    before = {d: os.listdir(f"{folder}/{d}") for d in os.listdir(folder) if d.startswith("merge_part=")}
    update = spark.createDataFrame([("k7", 70, T1)], "id string, popularity int, fetched_at timestamp")
    merged = merge_by_key(spark, store, "current", update, ["id"], ["fetched_at"], str(tmp_path / "m2"), buckets=16)
    after = {d: os.listdir(f"{folder}/{d}") for d in os.listdir(folder) if d.startswith("merge_part=")}
    changed = [d for d in before if before[d] != after.get(d)]
    assert len(changed) == 1 and set(before) == set(after)
    rows = {r.id: r.popularity for r in merged.collect()}
    assert len(rows) == 200 and rows["k7"] == 70 and rows["k8"] == 8
    assert "merge_part" not in merged.columns


def test_skewed_join_equals_plain_join(spark, mid_root):
    import contextlib
    import io

    from sonicat.operators.skew import hot_keys, join_skewed

    tracks = cat.distinct_tracks(spark.read.parquet(f"{mid_root}/tracks.parquet"))
    albums = cat.current_albums(spark.read.parquet(f"{mid_root}/albums.parquet")).select(F.col("id").alias("album_id"), "release_date")
    assert hot_keys(tracks, "album_id", 50)
    for how in ("inner", "left"):
        split = join_skewed(tracks, albums, "album_id", how, hot_rows=50)
        plain = tracks.join(albums, "album_id", how)
        assert split.count() == plain.count()
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        join_skewed(tracks, albums, "album_id", "inner", hot_rows=50).explain()
    assert "BroadcastHashJoin" in out.getvalue()


def test_skewed_join_splits_hot_keys_with_a_large_other_side(spark, mid_root):
    from sonicat.operators.skew import join_skewed

    tracks = spark.read.parquet(f"{mid_root}/tracks.parquet").select("id", "album_id").distinct()
    albums = cat.current_albums(spark.read.parquet(f"{mid_root}/albums.parquet")).select(F.col("id").alias("album_id"), "release_date")
    for how in ("inner", "left", "left_semi"):
        split = join_skewed(tracks, albums, "album_id", how, hot_rows=50, broadcast_rows=0)
        plain = tracks.join(albums, "album_id", how)
        assert split.exceptAll(plain).isEmpty() and plain.exceptAll(split).isEmpty()
