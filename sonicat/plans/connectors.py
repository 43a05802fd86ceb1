"""Source and sink jobs: stored collections, topic publishing and stream appends.

Each job moves catalog-derived rows through one connector and reads back
what was stored, so the round trip itself is the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.functions.records import encode_records, stored_rows
from sonicat.operators import reports as rep
from sonicat.sources.stores import Store, append_stream as append_to_store, read_collection as scan_collection
from sonicat.sources.stores import write_collection as store_collection
from sonicat.sources.tables import Catalog
from sonicat.sources.topics import TopicSource, publish_topic as send_to_topic, read_topic, read_topic_batch
from sonicat.workspace import run_dir


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    """Scan a stored albums collection kept as JSON documents, inferring its schema.

    The stored albums (release date and name per album message) are written
    as JSON documents, the document-store layout, and scanned back without a
    schema.
    """
    store = Store("json", run_dir(spark, "read_collection"))
    stored = stored_rows(Catalog(spark, root).messages.where(F.col("topic") == "albums"), "albums")
    store_collection(stored, store, "Albums", "overwrite")
    scanned = scan_collection(spark, store, "Albums")
    return scanned.select(*[F.col(c) if c in scanned.columns else F.lit(None).cast("string").alias(c) for c in ("release_date", "name")])


def write_collection(spark: SparkSession, root: str) -> DataFrame:
    """Append the yearly release report to a collection twice; appends add up."""
    store = Store("parquet", run_dir(spark, "write_collection"))
    report = rep.releases_by_year(Catalog(spark, root).albums)
    store_collection(report, store, "NumberAlbumReleaseByYear", "append")
    store_collection(report, store, "NumberAlbumReleaseByYear", "append")
    return scan_collection(spark, store, "NumberAlbumReleaseByYear")


def publish_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish every listed track as a keyless JSON message and read the topic back."""
    target = TopicSource("parquet", run_dir(spark, "publish_topic") + "/topics")
    tracks = Catalog(spark, root).tracks
    send_to_topic(encode_records(tracks), target, "tracks")
    log = read_topic_batch(spark, target, "tracks")
    return log.select("topic", F.col("value").cast("string").alias("value"))


def append_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole message log and append every micro-batch to a store."""
    from sonicat.streaming.jobs import message_log

    work = run_dir(spark, "append_stream")
    store = Store("parquet", work + "/store")
    query = append_to_store(read_topic(spark, message_log(root), None), store, "Messages", work + "/checkpoint", {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return scan_collection(spark, store, "Messages").select("topic", "partition", "offset", "timestamp", "value")


APPEND_STREAM_SQL = 'SELECT topic, "partition", "offset", timestamp, value FROM messages'


def _connector_sql() -> tuple[str, str]:
    from sonicat.plans.reports import RELEASES_BY_YEAR_SQL
    from sonicat.streaming.jobs import INGEST_ALBUMS_SQL

    return INGEST_ALBUMS_SQL, f"{RELEASES_BY_YEAR_SQL} UNION ALL {RELEASES_BY_YEAR_SQL}"


READ_COLLECTION_SQL, WRITE_COLLECTION_SQL = _connector_sql()
