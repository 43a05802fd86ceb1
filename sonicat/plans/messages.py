"""Batch jobs over the landed message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.functions.dates import release_year_text
from sonicat.functions.records import decode_albums as decode_album_records
from sonicat.functions.records import decode_artists as decode_artist_records
from sonicat.functions.records import decode_tracks, stored_rows
from sonicat.operators import catalog as cat
from sonicat.operators import log
from sonicat.operators.reports import feature_means_by_year
from sonicat.sources.stores import Store, newest_per_key, read_collection, write_collection
from sonicat.sources.tables import Catalog
from sonicat.streaming.ingest import COLLECTIONS
from sonicat.workspace import run_dir

POSITION = ("partition", "offset")


def _topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return Catalog(spark, root).messages.where(F.col("topic") == topic)


def decode_albums(spark: SparkSession, root: str) -> DataFrame:
    """Every albums message decoded into a typed album record, with its position."""
    decoded = decode_album_records(_topic(spark, root, "albums"), keep=POSITION)
    return decoded.select(*POSITION, "record.*")


def decode_artists(spark: SparkSession, root: str) -> DataFrame:
    """Every artists message decoded into a typed artist record, with its position."""
    decoded = decode_artist_records(_topic(spark, root, "artists"), keep=POSITION)
    return decoded.select(*POSITION, "record.*")


def decode_track_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every tracks message decoded into an enriched track record, with its position."""
    decoded = decode_tracks(_topic(spark, root, "tracks"), keep=POSITION)
    return decoded.select(*POSITION, "record.*")


def quarantine_messages(spark: SparkSession, root: str) -> DataFrame:
    """Set aside messages that are not one JSON object, with the reason."""
    store = Store("parquet", run_dir(spark, "quarantine_messages"))
    held = log.quarantine(Catalog(spark, root).messages)
    write_collection(held.select("topic", "partition", "offset", "timestamp", "value", "reason"), store, "quarantine", "overwrite")
    return read_collection(spark, store, "quarantine").select("topic", "partition", "offset", "timestamp", "reason")


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct topic and payload, with the copy count."""
    return log.dedupe_messages(Catalog(spark, root).messages)


DEDUPE_MESSAGES_SQL = """
SELECT topic, value, min({'p': "partition", 'o': "offset", 't': "timestamp"}).p AS "partition",
       min({'p': "partition", 'o': "offset", 't': "timestamp"}).o AS "offset",
       min({'p': "partition", 'o': "offset", 't': "timestamp"}).t AS "timestamp", count(*) AS copies
FROM messages GROUP BY topic, value
"""


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, missing offsets and re-landed rows."""
    return log.offset_gaps(Catalog(spark, root).messages)


OFFSET_GAPS_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS offsets, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS relanded, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM messages GROUP BY 1, 2
"""


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose timestamp lags earlier offsets of their partition."""
    return log.late_messages(Catalog(spark, root).messages)


LATE_MESSAGES_SQL = """
WITH h AS (SELECT m.topic, m."partition", m."offset", m.timestamp,
                  (SELECT max(e.timestamp) FROM messages e WHERE e.topic = m.topic AND e."partition" = m."partition" AND e."offset" < m."offset") AS high
           FROM messages m)
SELECT topic, "partition", "offset", timestamp, (epoch_us(high) - epoch_us(timestamp)) // 1000000 AS lateness_seconds
FROM h WHERE epoch_us(high) - epoch_us(timestamp) > 60000000
"""


def rebuild_stores(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the three entity stores from the whole log, replacing them."""
    store = Store("parquet", run_dir(spark, "rebuild_stores"))
    messages = Catalog(spark, root).messages
    summaries = []
    for topic, collection in COLLECTIONS.items():
        rows = stored_rows(messages.where(F.col("topic") == topic), topic)
        write_collection(rows, store, collection, "overwrite")
        stored = read_collection(spark, store, collection)
        empty = F.count(F.when(_all_null(stored), 1))
        summaries.append(stored.agg(F.count(F.lit(1)).alias("rows"), empty.alias("empty")).select(F.lit(topic).alias("store"), "rows", "empty"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def _all_null(df: DataFrame):
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNull()
    return cond


def feature_report(spark: SparkSession, root: str) -> DataFrame:
    """Yearly means of six features over the stored track messages; written as a table."""
    store = Store("parquet", run_dir(spark, "feature_report"))
    stored = stored_rows(_topic(spark, root, "tracks"), "tracks")
    write_collection(feature_means_by_year(stored).repartition(1), store, "FeatureMeansByYear", "overwrite")
    return read_collection(spark, store, "FeatureMeansByYear")


def feature_report_sorted(spark: SparkSession, root: str) -> DataFrame:
    """The yearly feature report of the stored track messages, written and returned in order of release year."""
    store = Store("parquet", run_dir(spark, "feature_report_sorted"))
    report = feature_means_by_year(stored_rows(_topic(spark, root, "tracks"), "tracks"))
    # One row for each year's text: small enough for a file that keeps its order.
    write_collection(report.coalesce(1).sortWithinPartitions("release_year"), store, "FeatureMeansByYear", "overwrite")
    return read_collection(spark, store, "FeatureMeansByYear").orderBy("release_year")


def reconcile_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Stored track messages whose popularity or release year disagree with the catalog."""
    c = Catalog(spark, root)
    decoded = decode_tracks(_topic(spark, root, "tracks"), ("id", "popularity", "release_year"), keep=("partition", "offset", "timestamp"))
    stored = decoded.select("partition", "offset", "timestamp", "record.id", "record.popularity", "record.release_year")
    listed = c.tracks.groupBy("id").agg(F.min("album_id").alias("album_id"))
    stored = stored.where(F.col("id").isNotNull()).join(listed.select("id"), "id", "left_semi")
    newest = newest_per_key(stored, ["id"], ["timestamp", "partition", "offset"])
    years = cat.current_albums(c.albums).select(F.col("id").alias("album_id"), release_year_text("release_date").alias("catalog_release_year"))
    catalog = listed.join(years, "album_id", "left")
    catalog = cat.attach_popularity(catalog, c.track_popularity).withColumnRenamed("popularity", "catalog_popularity")
    both = newest.join(catalog, "id", "inner")
    same = F.col("popularity").eqNullSafe(F.col("catalog_popularity")) & F.col("release_year").eqNullSafe(F.col("catalog_release_year"))
    return both.where(~same).select(
        "id",
        F.col("popularity").alias("stored_popularity"),
        "catalog_popularity",
        F.col("release_year").alias("stored_release_year"),
        "catalog_release_year",
    )


def _rebuild_stores_sql() -> str:
    from sonicat.plans.oracle_sql import json_object, json_present
    from sonicat.schemas import TRACK

    kinds = {"StringType": "string", "IntegerType": "int", "BooleanType": "boolean", "StructType": "struct", "ArrayType": "array"}
    track_fields = [(f.name, kinds[type(f.dataType).__name__]) for f in TRACK.fields]
    stores = {
        "albums": [("release_date", "string"), ("name", "string")],
        "artists": [("name", "string"), ("followers.total", "int"), ("popularity", "int")],
        "tracks": track_fields,
    }
    parts = []
    for topic, fields in stores.items():
        present = " OR ".join(json_present("j", f"$.{name}", kind) for name, kind in fields)
        parts.append(
            f"SELECT '{topic}' AS store, count(*) AS rows, count(*) FILTER (WHERE j IS NULL OR NOT ({present})) AS empty "
            f"FROM (SELECT {json_object('value')} AS j FROM messages WHERE topic = '{topic}')"
        )
    return "\nUNION ALL\n".join(parts)


REBUILD_STORES_SQL = _rebuild_stores_sql()


def _track_message_sql() -> tuple[str, str]:
    from sonicat.plans.oracle_sql import CURRENT_ALBUMS, CURRENT_POPULARITY, FEATURE_MEANS_OF_STORED_TRACKS, stored_tracks_sql

    reconcile = f"""
WITH s AS (SELECT * FROM ({stored_tracks_sql()}) WHERE id IS NOT NULL AND id IN (SELECT id FROM tracks)
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, "partition" DESC, "offset" DESC) = 1),
l AS (SELECT id, min(album_id) AS album_id FROM tracks GROUP BY 1),
c AS (SELECT l.id, p.popularity AS catalog_popularity, substr(a.release_date, 1, 4) AS catalog_release_year
      FROM l LEFT JOIN ({CURRENT_ALBUMS}) a ON a.id = l.album_id LEFT JOIN ({CURRENT_POPULARITY}) p ON p.id = l.id)
SELECT s.id, s.popularity AS stored_popularity, c.catalog_popularity, s.release_year AS stored_release_year, c.catalog_release_year
FROM s JOIN c ON c.id = s.id
WHERE s.popularity IS DISTINCT FROM c.catalog_popularity OR s.release_year IS DISTINCT FROM c.catalog_release_year
"""
    return reconcile, FEATURE_MEANS_OF_STORED_TRACKS


RECONCILE_TRACKS_SQL, FEATURE_REPORT_SQL = _track_message_sql()


def _quarantine_sql() -> str:
    text = "try(decode(value))"
    reason = (
        "CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty' "
        f"WHEN {text} IS NULL OR NOT json_valid({text}) THEN 'invalid_json' "
        f"WHEN json_type({text}) <> 'OBJECT' THEN 'not_object' END"
    )
    return f'SELECT topic, "partition", "offset", timestamp, reason FROM (SELECT *, {reason} AS reason FROM messages) WHERE reason IS NOT NULL'


QUARANTINE_MESSAGES_SQL = _quarantine_sql()


def project_albums(spark: SparkSession, root: str) -> DataFrame:
    """Album messages decoded and reduced to the stored (release_date, name)."""
    return stored_rows(_topic(spark, root, "albums"), "albums")


def project_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artist messages decoded and reduced to the stored (name, total, popularity)."""
    return stored_rows(_topic(spark, root, "artists"), "artists")


def project_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Track messages decoded and expanded by one level, as the track store keeps them."""
    return stored_rows(_topic(spark, root, "tracks"), "tracks")


def _projection_sql() -> tuple[str, str]:
    from sonicat.streaming.jobs import INGEST_ALBUMS_SQL, INGEST_ARTISTS_SQL

    return INGEST_ALBUMS_SQL, INGEST_ARTISTS_SQL


PROJECT_ALBUMS_SQL, PROJECT_ARTISTS_SQL = _projection_sql()


def _decode_sql() -> tuple[str, str, str]:
    from sonicat import schemas
    from sonicat.plans.oracle_sql import decoded_record_sql

    return decoded_record_sql("albums", schemas.ALBUM), decoded_record_sql("artists", schemas.ARTIST), decoded_record_sql("tracks", schemas.TRACK)


DECODE_ALBUMS_SQL, DECODE_ARTISTS_SQL, DECODE_TRACKS_SQL = _decode_sql()
PROJECT_TRACKS_SQL = f'SELECT * EXCLUDE ("partition", "offset") FROM ({DECODE_TRACKS_SQL})'
