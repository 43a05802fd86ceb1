"""Report jobs: release counts, yearly feature means and catalog profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.functions.dates import parse_release_date as parse_release_date_column
from sonicat.functions.dates import release_calendar as calendar_columns
from sonicat.operators import catalog as cat
from sonicat.operators import reports as rep
from sonicat.operators.skew import hot_keys, join_skewed
from sonicat.plans.oracle_sql import (
    CURRENT_ALBUMS,
    CURRENT_FEATURES,
    CURRENT_POPULARITY,
    DISTINCT_TRACKS,
    GENRE_ARTISTS,
    parsed_date,
)
from sonicat.schemas import FEATURE_FIELDS
from sonicat.sources.stores import Store, read_collection, write_collection
from sonicat.sources.tables import Catalog
from sonicat.workspace import run_dir


def release_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each album row's partial release date as a calendar date, year and month."""
    albums = Catalog(spark, root).albums.select("id", "release_date")
    return calendar_columns(albums).select("id", "release_date", "release_day", "year", "month")


RELEASE_CALENDAR_SQL = f"""
SELECT id, release_date, d AS release_day, year(d)::INT AS year, month(d)::INT AS month
FROM (SELECT id, release_date, {parsed_date('release_date')} AS d FROM albums)
"""


def releases_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Album release rows per parsed year, null year for bad dates, sorted."""
    return rep.releases_by_year(Catalog(spark, root).albums)


def releases_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Album release rows per calendar month pooled over years, sorted."""
    return rep.releases_by_month(Catalog(spark, root).albums)


def releases_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Album release rows per year and month, sorted."""
    return rep.releases_by_year_month(Catalog(spark, root).albums)


_DATED = f"SELECT {parsed_date('release_date')} AS d FROM albums"
RELEASES_BY_YEAR_SQL = f"SELECT year(d)::INT AS year, count(*) AS count FROM ({_DATED}) GROUP BY 1"
RELEASES_BY_MONTH_SQL = f"SELECT month(d)::INT AS month, count(*) AS count FROM ({_DATED}) GROUP BY 1"
RELEASES_BY_YEAR_MONTH_SQL = (
    f"SELECT year(d)::INT AS year, month(d)::INT AS month, count(*) AS count FROM ({_DATED}) GROUP BY 1, 2"
)


def write_release_reports(albums: DataFrame, store: Store, mode: str = "overwrite") -> DataFrame:
    """Write the three sorted release reports; return them as one table.

    The albums are scanned once: the small (year, month) counts are kept
    while the three reports are written. The default mode replaces the
    reports, so a rerun leaves them unchanged.
    """
    ym = rep.release_counts(albums, ["year", "month"]).persist()
    reports = rep.reports_from_counts(ym)
    for name, df in reports.items():
        write_collection(df.coalesce(1), store, rep.REPORT_TABLES[name], mode)
    ym.unpersist()
    spark = albums.sparkSession
    stored = {
        name: read_collection(spark, store, rep.REPORT_TABLES[name]) for name in reports
    }
    return rep.union_reports(stored)


def release_reports(spark: SparkSession, root: str) -> DataFrame:
    """Count releases by year, month and year-month into three report tables."""
    store = Store("parquet", run_dir(spark, "release_reports"))
    return write_release_reports(Catalog(spark, root).albums, store)


RELEASE_REPORTS_SQL = f"""
SELECT 'by_year' AS report, year(d)::INT AS year, NULL::INT AS month, count(*) AS count FROM ({_DATED}) GROUP BY 2
UNION ALL
SELECT 'by_month', NULL::INT, month(d)::INT, count(*) FROM ({_DATED}) GROUP BY 3
UNION ALL
SELECT 'by_year_month', year(d)::INT, month(d)::INT, count(*) FROM ({_DATED}) GROUP BY 2, 3
"""


def genre_releases_by_year(spark: SparkSession, root: str, genre: str = cat.GENRE) -> DataFrame:
    """A genre's album releases per parsed year through its artists' credits."""
    c = Catalog(spark, root)
    credited = cat.albums_of_artists(
        cat.artists_by_genre(c.artists, genre), c.artist_albums, cat.current_albums(c.albums)
    )
    return rep.releases_by_year(credited)


GENRE_RELEASES_BY_YEAR_SQL = f"""
WITH ga AS ({GENRE_ARTISTS}), ca AS ({CURRENT_ALBUMS}),
pairs AS (SELECT DISTINCT artist_id, album_id FROM artist_albums WHERE artist_id IN (SELECT id FROM ga))
SELECT year({parsed_date('ca.release_date')})::INT AS year, count(*) AS count
FROM pairs JOIN ca ON ca.id = pairs.album_id GROUP BY 1
"""


def enriched_tracks(spark: SparkSession, root: str, features: bool = True, popularity: bool = False) -> DataFrame:
    """Distinct catalog tracks with release year and optional lookups attached."""
    c = Catalog(spark, root)
    tracks = cat.with_release_year(cat.distinct_tracks(c.tracks), cat.current_albums(c.albums), heavy=hot_keys(c.tracks, "album_id"))
    if features:
        tracks = cat.attach_features(tracks, c.audio_features)
    if popularity:
        tracks = cat.attach_popularity(tracks, c.track_popularity)
    return tracks


def feature_means_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Six audio-feature means per release-year text over the whole catalog."""
    return rep.feature_means_by_year(enriched_tracks(spark, root))


_YEARED_TRACKS = f"""
SELECT t.*, substr(a.release_date, 1, 4) AS release_year
FROM ({DISTINCT_TRACKS}) t LEFT JOIN ({CURRENT_ALBUMS}) a ON a.id = t.album_id
"""
FEATURE_MEANS_BY_YEAR_SQL = f"""
SELECT t.release_year, avg(f.danceability) AS danceability, avg(f.energy) AS energy,
       avg(f.acousticness) AS acousticness, avg(f.instrumentalness) AS instrumentalness,
       avg(f.liveness) AS liveness, avg(f.speechiness) AS speechiness
FROM ({_YEARED_TRACKS}) t LEFT JOIN ({CURRENT_FEATURES}) f ON f.id = t.id
WHERE t.release_year IS NOT NULL GROUP BY 1
"""


def explicit_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of explicit tracks per release-year text."""
    tracks = enriched_tracks(spark, root, features=False).where(F.col("release_year").isNotNull())
    return tracks.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count(F.when(F.col("explicit"), 1)).alias("explicit"),
        F.try_divide(F.count(F.when(F.col("explicit"), 1)), F.count("explicit")).alias("share"),
    )


EXPLICIT_SHARE_BY_YEAR_SQL = f"""
SELECT release_year, count(*) AS tracks, count(*) FILTER (WHERE explicit) AS explicit,
       (count(*) FILTER (WHERE explicit))::DOUBLE / nullif(count(explicit), 0) AS share
FROM ({_YEARED_TRACKS}) WHERE release_year IS NOT NULL GROUP BY 1
"""


def popularity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of current track popularity per release-year text."""
    tracks = enriched_tracks(spark, root, features=False, popularity=True)
    tracks = tracks.where(F.col("release_year").isNotNull())
    return tracks.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count("popularity").alias("rated"),
        F.avg("popularity").alias("mean_popularity"),
        F.max("popularity").alias("max_popularity"),
    )


POPULARITY_BY_YEAR_SQL = f"""
SELECT t.release_year, count(*) AS tracks, count(p.popularity) AS rated,
       avg(p.popularity) AS mean_popularity, max(p.popularity) AS max_popularity
FROM ({_YEARED_TRACKS}) t LEFT JOIN ({CURRENT_POPULARITY}) p ON p.id = t.id
WHERE t.release_year IS NOT NULL GROUP BY 1
"""


def market_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Albums and tracks available per market code.

    Each side is reduced to distinct (market, id) pairs with a partial
    aggregate before counting, so a market listed by most rows does not
    gather its rows in one task.
    """
    c = Catalog(spark, root)
    albums = cat.current_albums(c.albums).select(F.explode("available_markets").alias("market"), "id")
    tracks = c.tracks.select(F.explode("available_markets").alias("market"), "id")
    a = albums.where(F.col("market").isNotNull()).groupBy("market").agg(F.countDistinct("id").alias("albums"))
    t = tracks.where(F.col("market").isNotNull()).groupBy("market").agg(F.countDistinct("id").alias("tracks"))
    both = a.join(t, "market", "full_outer")
    return both.select("market", F.coalesce("albums", F.lit(0)).alias("albums"), F.coalesce("tracks", F.lit(0)).alias("tracks"))


MARKET_COVERAGE_SQL = f"""
WITH a AS (SELECT m AS market, count(DISTINCT id) AS albums FROM (SELECT unnest(available_markets) AS m, id FROM ({CURRENT_ALBUMS})) WHERE m IS NOT NULL GROUP BY 1),
t AS (SELECT m AS market, count(DISTINCT id) AS tracks FROM (SELECT unnest(available_markets) AS m, id FROM tracks) WHERE m IS NOT NULL GROUP BY 1)
SELECT coalesce(a.market, t.market) AS market, coalesce(albums, 0) AS albums, coalesce(tracks, 0) AS tracks
FROM a FULL OUTER JOIN t ON a.market = t.market
"""


def artist_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: albums and tracks held by the crawl and its span of years.

    Tracks are counted as distinct (artist, track) pairs after the join, so a
    track listed under two of an artist's albums counts once.
    """
    c = Catalog(spark, root)
    albums = cat.current_albums(c.albums).select(
        F.col("id").alias("album_id"), F.year(parse_release_date_column("release_date")).alias("year")
    )
    credits = cat.distinct_credits(c.artist_albums).join(albums, "album_id", "inner")
    per_album = credits.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("albums"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    listed = c.tracks.select("album_id", F.col("id").alias("track_id")).dropDuplicates()
    # An album is credited to a few artists, so the tracks of a hot album
    # join a broadcast of its credits in place.
    per_track = (
        join_skewed(listed, credits.select("artist_id", "album_id"), "album_id", "inner", heavy=hot_keys(c.tracks, "album_id"))
        .groupBy("artist_id")
        .agg(F.countDistinct("track_id").alias("tracks"))
    )
    artists = c.artists.select(F.col("id").alias("artist_id"), "name")
    out = artists.join(per_album, "artist_id", "left").join(per_track, "artist_id", "left")
    return out.select(
        "artist_id",
        "name",
        F.coalesce("albums", F.lit(0)).alias("albums"),
        F.coalesce("tracks", F.lit(0)).alias("tracks"),
        "first_year",
        "last_year",
    )


ARTIST_CATALOG_SUMMARY_SQL = f"""
WITH ca AS (SELECT id, year({parsed_date('release_date')})::INT AS y FROM ({CURRENT_ALBUMS})),
cr AS (SELECT DISTINCT artist_id, album_id FROM artist_albums WHERE album_id IN (SELECT id FROM ca)),
pa AS (SELECT artist_id, count(*) AS albums, min(y) AS first_year, max(y) AS last_year FROM cr JOIN ca ON ca.id = cr.album_id GROUP BY 1),
pt AS (SELECT artist_id, count(DISTINCT t.id) AS tracks FROM cr JOIN tracks t ON t.album_id = cr.album_id GROUP BY 1)
SELECT a.id AS artist_id, a.name, coalesce(pa.albums, 0) AS albums, coalesce(pt.tracks, 0) AS tracks, first_year, last_year
FROM artists a LEFT JOIN pa ON pa.artist_id = a.id LEFT JOIN pt ON pt.artist_id = a.id
"""


def parse_release_date(spark: SparkSession, root: str) -> DataFrame:
    """Each album row's release-date text and the calendar date it names."""
    albums = Catalog(spark, root).albums
    return albums.select("id", "release_date", parse_release_date_column("release_date").alias("release_day"))


PARSE_RELEASE_DATE_SQL = f"SELECT id, release_date, {parsed_date('release_date')} AS release_day FROM albums"


def sort_report(spark: SparkSession, root: str) -> DataFrame:
    """The year-and-month release report sorted by year then month, nulls first."""
    counts = rep.release_counts(Catalog(spark, root).albums, ["year", "month"])
    return rep.sort_report(counts, ["year", "month"])


SORT_REPORT_SQL = RELEASES_BY_YEAR_MONTH_SQL


def dated_track_features(spark: SparkSession, root: str) -> DataFrame:
    """Enriched catalog tracks that have a release year, with their features flattened."""
    dated = rep.dated_track_features(enriched_tracks(spark, root))
    return dated.select("release_year", *[F.col(f"feature.{f}").alias(f) for f in FEATURE_FIELDS])


DATED_TRACK_FEATURES_SQL = f"""
SELECT t.release_year, {", ".join(f"f.{field}" for field in FEATURE_FIELDS)}
FROM ({_YEARED_TRACKS}) t LEFT JOIN ({CURRENT_FEATURES}) f ON f.id = t.id WHERE t.release_year IS NOT NULL
"""
