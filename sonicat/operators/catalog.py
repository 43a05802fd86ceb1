"""Catalog operators: genre selection, ranked slices and the entity joins.

Each lookup table is reduced to one row per id before it is joined, so joins
never multiply rows; the credit bridge and the album listing keep their
repetition where it is meaningful (an album shared by two selected artists
appears once per artist). Reductions use a per-key ``row_number`` that Spark
plans with a partial window-group limit before the shuffle, so a key held by
many rows is cut down on the map side.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonicat import schemas
from sonicat.functions.dates import release_year_text
from sonicat.operators.skew import HOT_ROWS, join_skewed
from sonicat.sources.stores import newest_per_key

GENRE = "k-pop"

ALBUM_FIELDS = tuple(f.name for f in schemas.ALBUM.fields)
ARTIST_FIELDS = tuple(f.name for f in schemas.ARTIST.fields)
FEATURE_FIELDS = tuple(f.name for f in schemas.FEATURE.fields)


def has_genre(genres: Column, genre: str) -> Column:
    """True when an element equals ``genre`` after Unicode lower-casing.

    No trimming: ' k-pop' and 'k-pop ballad' do not match 'k-pop'. Null
    lists and null elements never match.
    """
    wanted = F.lower(F.lit(genre))
    return F.coalesce(F.exists(genres, lambda g: F.lower(g) == wanted), F.lit(False))


def artists_by_genre(artists: DataFrame, genre: str = GENRE) -> DataFrame:
    """The artists listing ``genre``."""
    return artists.where(has_genre(F.col("genres"), genre))


def popularity_order() -> list[Column]:
    """Popularity descending, nulls last, then id ascending."""
    return [F.col("popularity").desc_nulls_last(), F.col("id").asc()]


def global_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add a 1-based ``rank`` under ``order`` without a single-partition window.

    The sort range-partitions the rows in order; each row's rank is the number
    of rows in earlier partitions (a table of one count per partition) plus its
    position inside its own partition.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = ordered.join(F.broadcast(starts), "_part")
    rank = (F.col("_start") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return ranked.withColumn("rank", rank).drop("_part", "_pos", "_first", "_start")


def ranked_range(df: DataFrame, order: list[Column], offset: int = 0, limit: int | None = None) -> DataFrame:
    """Rows ranked ``offset + 1`` to ``offset + limit`` under ``order``, with ``rank``.

    With a limit, Spark keeps the top ``offset + limit`` rows per partition and
    merges them (a bounded top-k), and ranks are numbered over that bounded
    result only. Without one, ranks come from a distributed global sort.
    """
    if limit is None:
        return global_rank(df, order).where(F.col("rank") > offset)
    top = df.orderBy(*order).limit(offset + limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") > offset)


def slice_artists(artists: DataFrame, genre: str = GENRE, offset: int = 812, limit: int | None = 150, order=None) -> DataFrame:
    """The crawl's fixed range of a genre's artists, ranked by popularity."""
    return ranked_range(artists_by_genre(artists, genre), order or popularity_order(), offset, limit)


def current_albums(albums: DataFrame) -> DataFrame:
    """One row per album id: its latest fetch."""
    return newest_per_key(albums, ["id"], ["fetched_at"])


def current_lookup(lookup: DataFrame) -> DataFrame:
    """One row per track id of a per-track lookup: its latest fetch."""
    return newest_per_key(lookup, ["id"], ["fetched_at"])


def distinct_credits(artist_albums: DataFrame) -> DataFrame:
    """Distinct (artist_id, album_id) pairs of the credit bridge."""
    return artist_albums.select("artist_id", "album_id").dropDuplicates()


def credits_of(artists: DataFrame, artist_albums: DataFrame) -> DataFrame:
    """Distinct credits of the given artists, cut to them before repeats are dropped."""
    chosen = artists.select(F.col("id").alias("artist_id"))
    return distinct_credits(artist_albums.join(chosen, "artist_id", "left_semi"))


def albums_of_artists(artists: DataFrame, artist_albums: DataFrame, albums: DataFrame) -> DataFrame:
    """One row per given artist and credited album found in ``albums``.

    ``artists`` is a selection (for example a genre); ``albums`` must already
    hold one row per id (see ``current_albums``). A shared album repeats once
    per credited artist.
    """
    credits = credits_of(artists, artist_albums)
    return credits.join(albums.withColumnRenamed("id", "album_id"), "album_id", "inner")


def distinct_tracks(tracks: DataFrame) -> DataFrame:
    """Tracks listing with identical repeated rows counted once."""
    return tracks.dropDuplicates()


def tracks_of_albums(albums: DataFrame, tracks: DataFrame, hot_rows: int = HOT_ROWS, heavy=None) -> DataFrame:
    """Every listed track of a known album, carrying the album's release date.

    ``albums`` holds one row per id. One album may hold a large share of all
    tracks: its tracks join a broadcast of its single album row in place,
    and only the other tracks are shuffled by album. ``heavy`` may name such
    albums, which the raw listing tells without dropping its repeats first.
    """
    dates = albums.select(F.col("id").alias("album_id"), "release_date")
    return join_skewed(tracks, dates, "album_id", "inner", hot_rows, heavy)


def feature_lookup(audio_features: DataFrame) -> DataFrame:
    """Latest feature record per track id, nested under ``feature``.

    The struct is built before any join, so a track without a lookup row gets
    a null ``feature`` rather than a struct of nulls.
    """
    latest = current_lookup(audio_features)
    return latest.select(F.col("id").alias("_fid"), F.struct(*FEATURE_FIELDS).alias("feature"))


def attach_features(tracks: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Add the latest ``feature`` record per track; null when none."""
    lookup = feature_lookup(audio_features)
    return tracks.join(lookup, tracks["id"] == lookup["_fid"], "left").drop("_fid")


def popularity_lookup(track_popularity: DataFrame) -> DataFrame:
    """Latest popularity per track id, kept even when its value is null."""
    latest = current_lookup(track_popularity)
    return latest.select(F.col("id").alias("_pid"), "popularity")


def attach_popularity(tracks: DataFrame, track_popularity: DataFrame) -> DataFrame:
    """Add the latest looked-up ``popularity``; null when the lookup has none."""
    lookup = popularity_lookup(track_popularity)
    return tracks.join(lookup, tracks["id"] == lookup["_pid"], "left").drop("_pid")


def with_release_year(tracks: DataFrame, albums: DataFrame, hot_rows: int = HOT_ROWS, heavy=None) -> DataFrame:
    """Add ``release_year``: the first four characters of the album's date.

    ``albums`` holds one row per id. Null when the album is unknown or its
    date is null. Tracks of a hot album join its broadcast row in place.
    """
    years = albums.select(F.col("id").alias("album_id"), release_year_text("release_date").alias("release_year"))
    return join_skewed(tracks, years, "album_id", "left", hot_rows, heavy)
