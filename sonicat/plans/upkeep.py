"""Upkeep jobs: what the log carries, what is missing or unpublished, and how records changed over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.functions.records import decode_tracks
from sonicat.operators import changes, charts, fields, graph, timeline
from sonicat.operators.catalog import ALBUM_FIELDS
from sonicat.operators.pages import page_items
from sonicat.plans.oracle_sql import json_object, json_string
from sonicat.sources.stores import Store, newest_per_key, read_collection, write_collection
from sonicat.sources.tables import Catalog
from sonicat.sources.topics import TopicSource, publish_topic
from sonicat.streaming.current import MESSAGE_ORDER, RECORDS, identified_records
from sonicat.workspace import materialize, run_dir


def profile_message_fields(spark: SparkSession, root: str) -> DataFrame:
    """Which JSON fields and types the log's messages carry at any depth, and in how many messages."""
    return fields.message_fields(Catalog(spark, root).messages, run_dir(spark, "profile_message_fields"))


def publish_changes(spark: SparkSession, root: str, target: TopicSource | None = None) -> DataFrame:
    """Publish the albums that are new or changed since they were last published; return what was sent.

    Without a ``target``, the messages go to a landed log in a fresh folder.
    """
    catalog, work = Catalog(spark, root), run_dir(spark, "publish_changes")
    changed = materialize(changes.unpublished_albums(catalog.albums, catalog.messages), f"{work}/changes")
    publish_topic(changed.select(F.encode("value", "UTF-8").alias("value")), target or TopicSource("parquet", f"{work}/topics"), "albums")
    return changed


def crawl_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The next crawl's work list: artists, albums, tracks and lookups referred to but not held."""
    c = Catalog(spark, root)
    return changes.crawl_backlog(c.artists, c.albums, c.artist_albums, c.tracks, c.audio_features, c.track_popularity, c.listing_pages)


CRAWL_BACKLOG_SQL = """
WITH refs AS (
  SELECT 'artist' AS kind, artist_id AS id FROM artist_albums
  UNION SELECT 'artist', unnest(artists).id FROM albums UNION SELECT 'artist', unnest(artists).id FROM tracks
  UNION SELECT 'album', album_id FROM artist_albums UNION SELECT 'album', album_id FROM tracks
  UNION SELECT 'album', unnest(items).id FROM listing_pages WHERE parent_type = 'artist'
  UNION SELECT 'track', unnest(items).id FROM listing_pages WHERE parent_type = 'album'
  UNION SELECT 'feature', id FROM tracks UNION SELECT 'popularity', id FROM tracks),
held AS (
  SELECT 'artist' AS kind, id FROM artists UNION SELECT 'album', id FROM albums UNION SELECT 'track', id FROM tracks
  UNION SELECT 'feature', id FROM audio_features UNION SELECT 'popularity', id FROM track_popularity)
SELECT kind, id FROM refs WHERE id IS NOT NULL EXCEPT SELECT kind, id FROM held
"""


def popularity_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each published track message with the popularity that was known when it was sent."""
    catalog = Catalog(spark, root)
    decoded = decode_tracks(catalog.messages.where(F.col("topic") == "tracks"), ("id",), keep=("partition", "offset", "timestamp"))
    sent = decoded.select("partition", "offset", "timestamp", "record.id").dropDuplicates(["partition", "offset"])
    known = timeline.as_of(sent, "timestamp", catalog.track_popularity, "fetched_at", "id")
    return known.select("partition", "offset", "timestamp", "id", "found.popularity", "found.fetched_at")


POPULARITY_AS_OF_SQL = f"""
WITH m AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", timestamp, {json_string('j', '$.id')} AS id
           FROM (SELECT *, {json_object('value')} AS j FROM messages WHERE topic = 'tracks'))
SELECT m.*, p.popularity, p.fetched_at
FROM m ASOF LEFT JOIN (SELECT DISTINCT * FROM track_popularity) p ON m.id = p.id AND m.timestamp >= p.fetched_at
"""


def album_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of every album: which record was valid from when until when."""
    store = Store("parquet", run_dir(spark, "album_history"))
    albums = Catalog(spark, root).albums.select(*ALBUM_FIELDS, "fetched_at")
    write_collection(timeline.history(albums, "id", "fetched_at"), store, "AlbumHistory", "overwrite")
    return read_collection(spark, store, "AlbumHistory")


ALBUM_HISTORY_SQL = f"""
WITH f AS (SELECT DISTINCT ON (id, fetched_at) *, row({', '.join(ALBUM_FIELDS)}) AS record FROM albums),
s AS (SELECT *, row_number() OVER w = 1 OR record IS DISTINCT FROM lag(record) OVER w AS starts FROM f WINDOW w AS (PARTITION BY id ORDER BY fetched_at)),
v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY fetched_at) AS version FROM s),
c AS (SELECT *, count(*) OVER (PARTITION BY id, version) AS fetches FROM v)
SELECT {', '.join(ALBUM_FIELDS)}, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to, fetches
FROM c WHERE starts
"""


def restore_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the artists, albums, artist_albums and tracks tables from the message log and the landed listings.

    Each record is an id's newest message. A track comes once for each album that lists
    it, or once without an album. The tables hold whole records; the result names them.
    """
    catalog, store = Catalog(spark, root), Store("parquet", run_dir(spark, "restore_catalog"))
    newest = {topic: newest_per_key(identified_records(catalog.messages, topic), ["id"], MESSAGE_ORDER).drop(*MESSAGE_ORDER) for topic in RECORDS}
    listed = page_items(catalog.listing_pages).where(F.col("id").isNotNull()).select("parent_type", "parent_id", "id").distinct()
    albums_of = listed.where(F.col("parent_type") == "artist").select(F.col("parent_id").alias("artist_id"), F.col("id").alias("album_id"))
    tracks_of = listed.where(F.col("parent_type") == "album").select("id", F.col("parent_id").alias("album_id"))
    tables = {
        "artists": (newest["artists"], "id", None),
        "albums": (newest["albums"], "id", None),
        "artist_albums": (albums_of, "album_id", "artist_id"),
        "tracks": (newest["tracks"].join(tracks_of, "id", "left"), "id", "album_id"),
    }
    restored = None
    for name, (table, id, parent) in tables.items():
        write_collection(table, store, name, "overwrite")
        stored = read_collection(spark, store, name)
        column = lambda source: F.col(source) if source in stored.columns else F.lit(None).cast("string")
        rows = stored.select(F.lit(name).alias("catalog_table"), F.col(id).alias("id"), column(parent).alias("parent_id"), column("name").alias("name"))
        restored = rows if restored is None else restored.unionByName(rows)
    return restored


def _restore_catalog_sql() -> str:
    record = f"""SELECT topic, {json_string('j', '$.id')} AS id, {json_string('j', '$.name')} AS name
FROM (SELECT *, {json_object('value')} AS j FROM messages) WHERE {json_string('j', '$.id')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, {json_string('j', '$.id')} ORDER BY timestamp DESC, "partition" DESC, "offset" DESC) = 1"""
    return f"""
WITH r AS ({record}), l AS (SELECT DISTINCT parent_type, parent_id, item.id AS id FROM (SELECT *, unnest(items) AS item FROM listing_pages) WHERE item.id IS NOT NULL)
SELECT topic AS catalog_table, id, NULL AS parent_id, name FROM r WHERE topic IN ('artists', 'albums')
UNION ALL SELECT 'artist_albums', id, parent_id, NULL FROM l WHERE parent_type = 'artist'
UNION ALL SELECT 'tracks', r.id, l.parent_id, r.name FROM r LEFT JOIN l ON l.id = r.id AND l.parent_type = 'album' WHERE r.topic = 'tracks'
"""


RESTORE_CATALOG_SQL = _restore_catalog_sql()


def weekly_charts(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most popular tracks at the end of every week, with their rank of the week before."""
    return charts.weekly_charts(Catalog(spark, root).track_popularity, run_dir(spark, "weekly_charts"))


WEEKLY_CHARTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM track_popularity),
w AS (SELECT unnest(generate_series(date_trunc('week', min(fetched_at)::TIMESTAMP) + INTERVAL 7 DAY, date_trunc('week', max(fetched_at)::TIMESTAMP) + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS ends FROM p),
c AS (SELECT w.ends, p.id, arg_max(struct_pack(v := p.popularity), p.fetched_at).v AS popularity FROM w JOIN p ON p.fetched_at::TIMESTAMP < w.ends GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ends ORDER BY popularity DESC, id) AS rank FROM c WHERE popularity IS NOT NULL QUALIFY rank <= 100)
SELECT r.ends::DATE AS week_end, r.rank::INT AS rank, r.id, r.popularity, b.rank::INT AS previous_rank
FROM r LEFT JOIN r b ON b.id = r.id AND b.ends = r.ends - INTERVAL 7 DAY
"""


def missed_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists without a known genre, scored by how closely they record with the artists of the crawl's genre."""
    catalog = Catalog(spark, root)
    return graph.genre_closeness(catalog.artists, catalog.tracks, run_dir(spark, "missed_artists"))
