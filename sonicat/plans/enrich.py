"""Catalog enrichment: build one genre slice's artist, album and track feeds.

The crawl walks a genre's ranked artists to their albums and each album's
tracks, and looks up features and popularity per track. Here that walk is a
lazy plan of joins over the landed catalog tables: the selected artists are
at most ``limit`` rows and are broadcast. The ids of each step are written out,
so that Spark knows their size, and every table is cut to them before its
repeats are dropped: only the slice's own rows are ever shuffled whole.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat import schemas
from sonicat.functions.dates import release_year_text
from sonicat.functions.records import encode_records
from sonicat.operators import catalog as cat
from sonicat.operators.skew import hot_keys, join_skewed
from sonicat.sources.tables import Catalog
from sonicat.sources.topics import TopicSource, publish_topic, read_topic_batch
from sonicat.workspace import materialize, run_dir

TRACK_FIELDS = tuple(f.name for f in schemas.TRACK.fields)


@dataclass
class CatalogFeeds:
    """The three feeds of one crawl, each row ready to publish."""

    artists: DataFrame
    albums: DataFrame
    tracks: DataFrame


def selected_artists(artists: DataFrame, genre: str, offset: int, limit: int | None) -> DataFrame:
    chosen = cat.slice_artists(artists, genre, offset, limit)
    return F.broadcast(chosen) if limit is not None and limit <= 100_000 else chosen


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder: later joins know its size and don't compute it again."""
    return materialize(df, run_dir(df.sparkSession, name))


def album_feed(selected: DataFrame, artist_albums: DataFrame, albums: DataFrame) -> DataFrame:
    """artist_id plus the thirteen album fields, one row per artist and album."""
    credits = stored(cat.credits_of(selected, artist_albums), "slice-credits")
    wanted = albums.join(credits.select(F.col("album_id").alias("id")), "id", "left_semi")
    joined = credits.join(cat.current_albums(wanted).withColumnRenamed("id", "album_id"), "album_id")
    return joined.withColumnRenamed("album_id", "id").select("artist_id", *cat.ALBUM_FIELDS)


def track_feed(albums_feed: DataFrame, tracks: DataFrame, audio_features: DataFrame, track_popularity: DataFrame) -> DataFrame:
    """One row per album-feed row and distinct listed track, fully enriched.

    An album has at most one feed row per selected artist, so the tracks of
    a hot album join a broadcast of its few feed rows in place.
    """
    occurrences = stored(albums_feed.select("artist_id", F.col("id").alias("album_id"), "release_date"), "slice-albums")
    listed = tracks.join(occurrences.select("album_id"), "album_id", "left_semi")
    ids = stored(listed.select("id").distinct(), "slice-tracks")
    rows = join_skewed(cat.distinct_tracks(listed), occurrences, "album_id", "inner", heavy=hot_keys(listed, "album_id"))
    rows = cat.attach_features(rows, audio_features.join(ids, "id", "left_semi"))
    rows = cat.attach_popularity(rows, track_popularity.join(ids, "id", "left_semi"))
    rows = rows.withColumn("release_year", release_year_text("release_date"))
    return rows.select("artist_id", "album_id", *TRACK_FIELDS)


def enrich_catalog(
    artists: DataFrame,
    artist_albums: DataFrame,
    albums: DataFrame,
    tracks: DataFrame,
    audio_features: DataFrame,
    track_popularity: DataFrame,
    genre: str = cat.GENRE,
    offset: int = 812,
    limit: int | None = 150,
) -> CatalogFeeds:
    """Build the genre slice's three feeds from the catalog tables."""
    chosen = selected_artists(artists, genre, offset, limit)
    albums_out = album_feed(chosen, artist_albums, albums)
    tracks_out = track_feed(albums_out, tracks, audio_features, track_popularity)
    return CatalogFeeds(chosen.select(*cat.ARTIST_FIELDS), albums_out, tracks_out)


def catalog_feeds(spark: SparkSession, root: str, genre: str = cat.GENRE, offset: int = 812, limit: int | None = 150) -> CatalogFeeds:
    c = Catalog(spark, root)
    return enrich_catalog(
        c.artists, c.artist_albums, c.albums, c.tracks, c.audio_features, c.track_popularity, genre, offset, limit
    )


def enriched_track_feed(spark: SparkSession, root: str) -> DataFrame:
    """The slice's track feed: the whole enriched records, with the artist and album that list them."""
    return catalog_feeds(spark, root).tracks


def publish_feeds(feeds: CatalogFeeds, target: TopicSource) -> None:
    """Publish each feed to its topic, one keyless JSON message per row."""
    publish_topic(encode_records(feeds.artists, cat.ARTIST_FIELDS), target, "artists")
    publish_topic(encode_records(feeds.albums, cat.ALBUM_FIELDS), target, "albums")
    publish_topic(encode_records(feeds.tracks, TRACK_FIELDS), target, "tracks")


def publish_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the k-pop slice's feeds to a landed topic log and read it back."""
    target = TopicSource("parquet", run_dir(spark, "publish_catalog") + "/topics")
    publish_feeds(catalog_feeds(spark, root), target)
    log = read_topic_batch(spark, target)
    return log.select("topic", F.col("value").cast("string").alias("value"))


def slice_release_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publish the slice's album feed, ingest it into the store, report its releases.

    End to end: the album feed goes to topic ``albums`` of a landed log, the
    ingest stream appends it to the albums store with a checkpoint, and the
    three release reports are written over the stored albums.
    """
    from sonicat.plans.reports import write_release_reports
    from sonicat.sources.stores import Store, read_collection
    from sonicat.streaming.ingest import COLLECTIONS, ingest_albums

    work = run_dir(spark, "slice_release_reports")
    topics = TopicSource("parquet", work + "/topics")
    feeds = catalog_feeds(spark, root)
    publish_topic(encode_records(feeds.albums, cat.ALBUM_FIELDS), topics, "albums")
    store = Store("parquet", work + "/store")
    query = ingest_albums(spark, topics, store, work + "/checkpoint", {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    stored = read_collection(spark, store, COLLECTIONS["albums"])
    return write_release_reports(stored, Store("parquet", work + "/reports"))


def slice_feature_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the slice's track feed, ingest it into the tracks store, report yearly means of six audio features."""
    from sonicat.operators.reports import feature_means_by_year
    from sonicat.sources.stores import Store, read_collection, write_collection
    from sonicat.streaming.ingest import COLLECTIONS, ingest_tracks

    work = run_dir(spark, "slice_feature_report")
    topics, store = TopicSource("parquet", work + "/topics"), Store("parquet", work + "/store")
    publish_topic(encode_records(catalog_feeds(spark, root).tracks, TRACK_FIELDS), topics, "tracks")
    query = ingest_tracks(spark, topics, store, work + "/checkpoint", {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    write_collection(feature_means_by_year(read_collection(spark, store, COLLECTIONS["tracks"])), store, "FeatureMeansByYear", "overwrite")
    return read_collection(spark, store, "FeatureMeansByYear")


def _slice_release_reports_sql() -> str:
    from sonicat.plans.oracle_sql import CURRENT_ALBUMS, SLICE_ARTISTS, parsed_date

    feed = (
        f"SELECT {parsed_date('a.release_date')} AS d FROM (SELECT DISTINCT artist_id, album_id FROM artist_albums "
        f"WHERE artist_id IN (SELECT id FROM ({SLICE_ARTISTS}))) p JOIN ({CURRENT_ALBUMS}) a ON a.id = p.album_id"
    )
    return f"""
SELECT 'by_year' AS report, year(d)::INT AS year, NULL::INT AS month, count(*) AS count FROM ({feed}) GROUP BY 2
UNION ALL
SELECT 'by_month', NULL::INT, month(d)::INT, count(*) FROM ({feed}) GROUP BY 3
UNION ALL
SELECT 'by_year_month', year(d)::INT, month(d)::INT, count(*) FROM ({feed}) GROUP BY 2, 3
"""


SLICE_RELEASE_REPORTS_SQL = _slice_release_reports_sql()


def _enrich_catalog_sql() -> str:
    from sonicat.plans.oracle_sql import CURRENT_ALBUMS, CURRENT_FEATURES, CURRENT_POPULARITY, DISTINCT_TRACKS, SLICE_ARTISTS

    listed = ", ".join(f"t.{name}" for name in TRACK_FIELDS[:14])
    feature = ", ".join(f"'{name}': f.{name}" for name in schemas.FEATURE.fieldNames())
    return f"""
WITH s AS ({SLICE_ARTISTS}),
p AS (SELECT DISTINCT artist_id, album_id FROM artist_albums WHERE artist_id IN (SELECT id FROM s)),
a AS (SELECT p.artist_id, p.album_id, ca.release_date FROM p JOIN ({CURRENT_ALBUMS}) ca ON ca.id = p.album_id)
SELECT a.artist_id, a.album_id, {listed}, CASE WHEN f.id IS NOT NULL THEN {{{feature}}} END AS feature, pop.popularity,
       substr(a.release_date, 1, 4) AS release_year
FROM a JOIN ({DISTINCT_TRACKS}) t ON t.album_id = a.album_id
LEFT JOIN ({CURRENT_FEATURES}) f ON f.id = t.id LEFT JOIN ({CURRENT_POPULARITY}) pop ON pop.id = t.id
"""


ENRICH_CATALOG_SQL = _enrich_catalog_sql()
SLICE_FEATURE_REPORT_SQL = f"""
SELECT release_year, {', '.join(f'avg(feature.{name}) AS {name}' for name in schemas.REPORT_FEATURES)}
FROM ({ENRICH_CATALOG_SQL}) WHERE release_year IS NOT NULL GROUP BY 1
"""
