"""Topic ingestion: decode each message and append it to its entity's store.

The jobs are stateless and keep one stored row per message: a malformed
message is stored as a row of nulls, and nothing is de-duplicated. Progress
is checkpointed, so a restart resumes after the last committed batch, and
a new job starts from the earliest offset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sonicat.functions.records import stored_rows
from sonicat.sources.stores import Store, append_stream
from sonicat.sources.topics import TopicSource, read_topic

COLLECTIONS = {"albums": "Albums", "artists": "Artists", "tracks": "Tracks"}


def ingest_rows(stream: DataFrame, topic: str) -> DataFrame:
    """The stored rows for a stream of ``topic`` messages."""
    return stored_rows(stream, topic)


def ingest_topic(spark: SparkSession, source: TopicSource, target: Store, checkpoint: str, topic: str, trigger=None) -> StreamingQuery:
    stream = read_topic(spark, source, topic)
    return append_stream(ingest_rows(stream, topic), target, COLLECTIONS[topic], checkpoint, trigger)


def ingest_albums(spark: SparkSession, source: TopicSource, target: Store, checkpoint: str, trigger=None) -> StreamingQuery:
    """Topic ``albums`` to collection ``Albums``: release date and name."""
    return ingest_topic(spark, source, target, checkpoint, "albums", trigger)


def ingest_artists(spark: SparkSession, source: TopicSource, target: Store, checkpoint: str, trigger=None) -> StreamingQuery:
    """Topic ``artists`` to collection ``Artists``: name, follower total, popularity."""
    return ingest_topic(spark, source, target, checkpoint, "artists", trigger)


def ingest_tracks(spark: SparkSession, source: TopicSource, target: Store, checkpoint: str, trigger=None) -> StreamingQuery:
    """Topic ``tracks`` to collection ``Tracks``: all seventeen record fields."""
    return ingest_topic(spark, source, target, checkpoint, "tracks", trigger)
