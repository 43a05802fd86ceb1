"""Catalog jobs: selections, joins, current-state merges and profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonicat.functions.dates import strip_blanks
from sonicat.functions.records import json_text
from sonicat.functions.text import title_key
from sonicat.operators import catalog as cat
from sonicat.operators.skew import hot_keys, join_skewed
from sonicat.plans.enrich import album_feed, selected_artists, stored
from sonicat.plans.oracle_sql import (
    CURRENT_ALBUMS,
    CURRENT_FEATURES,
    CURRENT_POPULARITY,
    DISTINCT_TRACKS,
    GENRE_ARTISTS,
    SLICE_ARTISTS,
)
from sonicat.schemas import FEATURE_FIELDS
from sonicat.sources.stores import Store, merge_by_key
from sonicat.sources.tables import Catalog
from sonicat.workspace import run_dir


def artists_by_genre(spark: SparkSession, root: str, genre: str = cat.GENRE) -> DataFrame:
    """The artists of one genre."""
    return cat.artists_by_genre(Catalog(spark, root).artists, genre).select("id", "name", "genres", "popularity")


ARTISTS_BY_GENRE_SQL = f"SELECT id, name, genres, popularity FROM ({GENRE_ARTISTS})"


def slice_artists(spark: SparkSession, root: str, genre: str = cat.GENRE, offset: int = 812, limit: int = 150) -> DataFrame:
    """The crawl's ranked range of a genre's artists."""
    ranked = cat.slice_artists(Catalog(spark, root).artists, genre, offset, limit)
    return ranked.select("rank", "id", "name", "popularity")


SLICE_ARTISTS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, id ASC) AS rank, id, name, popularity
  FROM ({GENRE_ARTISTS})) WHERE rank BETWEEN 813 AND 962
"""


def albums_of_artists(spark: SparkSession, root: str, genre: str = cat.GENRE) -> DataFrame:
    """Every credited album of each genre artist, one row per artist and album."""
    c = Catalog(spark, root)
    joined = cat.albums_of_artists(cat.artists_by_genre(c.artists, genre), c.artist_albums, cat.current_albums(c.albums))
    return joined.select("artist_id", "album_id", "name", "album_type", "release_date")


ALBUMS_OF_ARTISTS_SQL = f"""
WITH p AS (SELECT DISTINCT artist_id, album_id FROM artist_albums WHERE artist_id IN (SELECT id FROM ({GENRE_ARTISTS})))
SELECT p.artist_id, p.album_id, a.name, a.album_type, a.release_date FROM p JOIN ({CURRENT_ALBUMS}) a ON a.id = p.album_id
"""


def tracks_of_albums(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct listed track of a known album, with the album's date."""
    c = Catalog(spark, root)
    joined = cat.tracks_of_albums(cat.current_albums(c.albums), cat.distinct_tracks(c.tracks), heavy=hot_keys(c.tracks, "album_id"))
    return joined.select("album_id", "id", "name", "track_number", "release_date")


TRACKS_OF_ALBUMS_SQL = f"""
SELECT t.album_id, t.id, t.name, t.track_number, a.release_date
FROM ({DISTINCT_TRACKS}) t JOIN ({CURRENT_ALBUMS}) a ON a.id = t.album_id
"""


def attach_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct track row with its latest looked-up popularity."""
    c = Catalog(spark, root)
    return cat.attach_popularity(cat.distinct_tracks(c.tracks), c.track_popularity).select("id", "album_id", "popularity")


ATTACH_POPULARITY_SQL = f"""
SELECT t.id, t.album_id, p.popularity FROM ({DISTINCT_TRACKS}) t LEFT JOIN ({CURRENT_POPULARITY}) p ON p.id = t.id
"""


def attach_features(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct track row with its latest audio-feature record, flattened."""
    c = Catalog(spark, root)
    rows = cat.attach_features(cat.distinct_tracks(c.tracks), c.audio_features)
    flat = [F.col(f"feature.{f}").alias(f) for f in FEATURE_FIELDS]
    return rows.select("id", "album_id", *flat, F.col("feature").isNotNull().alias("has_feature"))


ATTACH_FEATURES_SQL = f"""
SELECT t.id, t.album_id, {", ".join(f"f.{field}" for field in FEATURE_FIELDS)}, f.id IS NOT NULL AS has_feature
FROM ({DISTINCT_TRACKS}) t LEFT JOIN ({CURRENT_FEATURES}) f ON f.id = t.id
"""


def with_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct track row with its album's release-year text."""
    c = Catalog(spark, root)
    rows = cat.with_release_year(cat.distinct_tracks(c.tracks), cat.current_albums(c.albums), heavy=hot_keys(c.tracks, "album_id"))
    return rows.select("id", "album_id", "release_year")


WITH_RELEASE_YEAR_SQL = f"""
SELECT t.id, t.album_id, substr(a.release_date, 1, 4) AS release_year
FROM ({DISTINCT_TRACKS}) t LEFT JOIN ({CURRENT_ALBUMS}) a ON a.id = t.album_id
"""

UPSERT_COLUMNS = ("id", "name", "album_type", "release_date", "total_tracks", "fetched_at")


def upsert_albums(spark: SparkSession, root: str) -> DataFrame:
    """Merge album fetches into a current-albums table, the newest fetch winning."""
    work = run_dir(spark, "upsert_albums")
    store = Store("parquet", work + "/store")
    updates = Catalog(spark, root).albums.select(*UPSERT_COLUMNS)
    return merge_by_key(spark, store, "current_albums", updates, ["id"], ["fetched_at"], work + "/merge-1")


UPSERT_ALBUMS_SQL = f"SELECT id, name, album_type, release_date, total_tracks, fetched_at FROM ({CURRENT_ALBUMS})"


def current_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Merge popularity lookups into a current-popularity table by track id."""
    work = run_dir(spark, "current_popularity")
    store = Store("parquet", work + "/store")
    updates = Catalog(spark, root).track_popularity.select("id", "popularity", "fetched_at")
    return merge_by_key(spark, store, "current_popularity", updates, ["id"], ["fetched_at"], work + "/merge-1")


CURRENT_POPULARITY_SQL = f"SELECT id, popularity, fetched_at FROM ({CURRENT_POPULARITY})"


def slice_album_feed(spark: SparkSession, root: str) -> DataFrame:
    """The genre slice's album feed: one album record per selected artist and album."""
    c = Catalog(spark, root)
    return album_feed(selected_artists(c.artists, cat.GENRE, 812, 150), c.artist_albums, c.albums)


def slice_track_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per selected artist: albums, tracks and lookup coverage of its run."""
    c = Catalog(spark, root)
    chosen = selected_artists(c.artists, cat.GENRE, 812, 150).select(F.col("id").alias("artist_id"))
    known = c.albums.select(F.col("id").alias("album_id"))
    credits = cat.credits_of(chosen.select(F.col("artist_id").alias("id")), c.artist_albums).join(known, "album_id", "left_semi")
    credits = stored(credits, "slice-credits")
    tracks = c.tracks.join(credits.select("album_id"), "album_id", "left_semi")
    ids = stored(tracks.select("id").distinct(), "slice-tracks")
    with_f = c.audio_features.select("id").join(ids, "id", "left_semi").distinct().select(F.col("id").alias("_fid"), F.lit(1).alias("_f"))
    with_p = c.track_popularity.select("id").join(ids, "id", "left_semi").distinct().select(F.col("id").alias("_pid"), F.lit(1).alias("_p"))
    # At most one credit per selected artist and album: the tracks of a hot
    # album join a broadcast of its few credits in place.
    rows = join_skewed(cat.distinct_tracks(tracks), credits, "album_id", "inner", heavy=hot_keys(tracks, "album_id"))
    rows = rows.join(with_f, rows["id"] == with_f["_fid"], "left").join(with_p, rows["id"] == with_p["_pid"], "left")
    per_tracks = rows.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("tracks"), F.count("_f").alias("with_feature"), F.count("_p").alias("with_popularity")
    )
    per_albums = credits.groupBy("artist_id").agg(F.count(F.lit(1)).alias("albums"))
    out = chosen.join(per_albums, "artist_id", "left").join(per_tracks, "artist_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "artist_id",
        F.coalesce("albums", zero).alias("albums"),
        F.coalesce("tracks", zero).alias("tracks"),
        F.coalesce("with_feature", zero).alias("with_feature"),
        F.coalesce("with_popularity", zero).alias("with_popularity"),
    )


SLICE_TRACK_COUNTS_SQL = f"""
WITH s AS ({SLICE_ARTISTS}),
cr AS (SELECT DISTINCT artist_id, album_id FROM artist_albums WHERE artist_id IN (SELECT id FROM s) AND album_id IN (SELECT id FROM albums)),
t AS (SELECT cr.artist_id, dt.id FROM cr JOIN ({DISTINCT_TRACKS}) dt ON dt.album_id = cr.album_id)
SELECT s.id AS artist_id,
  (SELECT count(*) FROM cr WHERE cr.artist_id = s.id) AS albums,
  (SELECT count(*) FROM t WHERE t.artist_id = s.id) AS tracks,
  (SELECT count(*) FROM t WHERE t.artist_id = s.id AND t.id IN (SELECT id FROM audio_features)) AS with_feature,
  (SELECT count(*) FROM t WHERE t.artist_id = s.id AND t.id IN (SELECT id FROM track_popularity)) AS with_popularity
FROM s
"""


def top_artists_by_followers(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` artists with the most followers (a bounded top-k)."""
    artists = Catalog(spark, root).artists.where(F.col("followers.total").isNotNull())
    artists = artists.select("id", "name", F.col("followers.total").alias("followers"))
    order = [F.col("followers").desc(), F.col("id").asc()]
    ranked = cat.ranked_range(artists, order, 0, top)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "id", "name", "followers")


TOP_ARTISTS_BY_FOLLOWERS_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY followers.total DESC, id) AS rank, id, name, followers.total AS followers
FROM artists WHERE followers.total IS NOT NULL) WHERE rank <= 100
"""


def top_tracks_per_artist(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Each credited artist's ``top`` most popular tracks by current popularity.

    The per-artist ranking is a row_number limit, which Spark evaluates
    partially on the map side, so an artist credited on a large share of the
    catalog sends only its local top rows through the shuffle.
    """
    c = Catalog(spark, root)
    credits = c.tracks.select(F.explode("artists.id").alias("artist_id"), F.col("id").alias("track_id"))
    credits = credits.where(F.col("artist_id").isNotNull()).dropDuplicates()
    pop = cat.popularity_lookup(c.track_popularity).where(F.col("popularity").isNotNull())
    rated = credits.join(pop, credits["track_id"] == pop["_pid"], "inner").drop("_pid")
    window = Window.partitionBy("artist_id").orderBy(F.col("popularity").desc(), F.col("track_id").asc())
    ranked = rated.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top)
    return ranked.select("artist_id", "rank", "track_id", "popularity")


TOP_TRACKS_PER_ARTIST_SQL = f"""
WITH cr AS (SELECT DISTINCT unnest(artists).id AS artist_id, id AS track_id FROM tracks),
p AS (SELECT id, popularity FROM ({CURRENT_POPULARITY}) WHERE popularity IS NOT NULL)
SELECT * FROM (SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY popularity DESC, track_id) AS rank, track_id, popularity
FROM cr JOIN p ON p.id = cr.track_id WHERE artist_id IS NOT NULL) WHERE rank <= 3
"""


def genre_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised genre: artists, their mean popularity and total followers."""
    artists = Catalog(spark, root).artists
    listed = artists.select("id", "popularity", F.col("followers.total").alias("fol"), F.explode("genres").alias("g"))
    listed = listed.withColumn("genre", F.lower(strip_blanks(F.col("g"))))
    listed = listed.where(F.col("genre").isNotNull() & (F.col("genre") != "")).dropDuplicates(["genre", "id"])
    return listed.groupBy("genre").agg(
        F.countDistinct("id").alias("artists"),
        F.avg("popularity").alias("mean_popularity"),
        F.coalesce(F.sum(F.col("fol").cast("bigint")), F.lit(0).cast("bigint")).alias("followers"),
    )


GENRE_POPULARITY_SQL = """
WITH g AS (SELECT DISTINCT lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS genre, id, popularity, followers.total AS fol
           FROM (SELECT unnest(genres) AS x, id, popularity, followers FROM artists))
SELECT genre, count(DISTINCT id) AS artists, avg(popularity) AS mean_popularity, coalesce(sum(fol), 0)::BIGINT AS followers
FROM g WHERE genre IS NOT NULL AND genre <> '' GROUP BY 1
"""


def duplicate_albums(spark: SparkSession, root: str) -> DataFrame:
    """Albums listed under different ids with the same normalised title and main artist."""
    albums = cat.current_albums(Catalog(spark, root).albums)
    keyed = albums.select(
        "id", F.get(F.col("artists"), 0).getField("id").alias("main_artist_id"), title_key("name").alias("title_key")
    )
    keyed = keyed.where(F.col("main_artist_id").isNotNull() & F.col("title_key").isNotNull() & (F.col("title_key") != ""))
    groups = keyed.groupBy("main_artist_id", "title_key").agg(
        F.countDistinct("id").alias("albums"), F.array_sort(F.collect_set("id")).alias("ids")
    )
    return groups.where(F.col("albums") >= 2)


def popularity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tracks looked up more than once: first and latest popularity and the change."""
    lookups = Catalog(spark, root).track_popularity.dropDuplicates()
    per_id = lookups.groupBy("id").agg(
        F.countDistinct("fetched_at").alias("fetches"),
        F.min_by("popularity", "fetched_at").alias("first_popularity"),
        F.max_by("popularity", "fetched_at").alias("last_popularity"),
    )
    per_id = per_id.where(F.col("fetches") >= 2)
    return per_id.withColumn("change", F.col("last_popularity") - F.col("first_popularity"))


POPULARITY_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM track_popularity)
SELECT id, count(DISTINCT fetched_at) AS fetches, arg_min_null(popularity, fetched_at) AS first_popularity,
       arg_max_null(popularity, fetched_at) AS last_popularity,
       arg_max_null(popularity, fetched_at) - arg_min_null(popularity, fetched_at) AS change
FROM d GROUP BY id HAVING count(DISTINCT fetched_at) >= 2
"""


def album_track_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each album's listed tracks match the count it declares."""
    c = Catalog(spark, root)
    albums = cat.current_albums(c.albums).select(F.col("id").alias("album_id"), "total_tracks")
    listed = c.tracks.select("album_id", "id").groupBy("album_id").agg(F.countDistinct("id").alias("listed"))
    out = albums.join(listed, "album_id", "left").withColumn("listed", F.coalesce("listed", F.lit(0).cast("bigint")))
    complete = F.when(F.col("total_tracks").isNotNull(), F.col("listed") == F.col("total_tracks"))
    return out.select("album_id", "total_tracks", "listed", complete.alias("complete"))


ALBUM_TRACK_COMPLETENESS_SQL = f"""
WITH l AS (SELECT album_id, count(DISTINCT id) AS listed FROM tracks GROUP BY 1)
SELECT a.id AS album_id, a.total_tracks, coalesce(l.listed, 0) AS listed,
       CASE WHEN a.total_tracks IS NULL THEN NULL ELSE coalesce(l.listed, 0) = a.total_tracks END AS complete
FROM ({CURRENT_ALBUMS}) a LEFT JOIN l ON l.album_id = a.id
"""


def encode_records(spark: SparkSession, root: str) -> DataFrame:
    """Every listed track row as JSON text keeping explicit nulls and nesting."""
    tracks = Catalog(spark, root).tracks
    return tracks.select("id", json_text(tracks.columns).alias("value"))


SLICE_ALBUM_FEED_SQL = f"""
WITH s AS ({SLICE_ARTISTS}),
p AS (SELECT DISTINCT artist_id, album_id FROM artist_albums WHERE artist_id IN (SELECT id FROM s))
SELECT p.artist_id, a.album_type, a.artists, a.available_markets, a.external_urls, a.href, a.id, a.images, a.name,
       a.release_date, a.release_date_precision, a.total_tracks, a.type, a.uri
FROM p JOIN ({CURRENT_ALBUMS}) a ON a.id = p.album_id
"""

DUPLICATE_ALBUMS_SQL = f"""
WITH k AS (SELECT id, artists[1].id AS main_artist_id,
                  trim(regexp_replace(lower(nfc_normalize(name)), '\\s+', ' ', 'g')) AS title_key
           FROM ({CURRENT_ALBUMS}))
SELECT main_artist_id, title_key, count(DISTINCT id) AS albums, list_sort(list_distinct(list(id))) AS ids
FROM k WHERE main_artist_id IS NOT NULL AND title_key IS NOT NULL AND title_key <> ''
GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
"""
