"""Audio features joined to track messages while both stream in.

A message is stored at once, without a feature record; whenever a lookup of its
track turns up within the window, before or after the message, the row is replaced.
So nothing waits for a watermark, which only decides how long both sides are kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from sonicat import schemas
from sonicat.functions.records import decode_tracks
from sonicat.sources.merged import MergedTable
from sonicat.sources.topics import TopicSource, read_topic

#: How far apart a message and a lookup of its track may be, and how late either may arrive.
WINDOW, LATENESS = "30 days", "7 days"


def read_features_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Audio-feature lookups as they land in the Parquet files of ``path``."""
    lookups = StructType([*schemas.FEATURE.fields, StructField("fetched_at", TimestampType())])
    return spark.readStream.schema(lookups).options(**options).parquet(path)


def featured_messages(messages: DataFrame, lookups: DataFrame, window: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Every track message without a feature record, and again with each record looked up within ``window`` of it."""
    decoded = decode_tracks(messages, ("id",), keep=("partition", "offset", "timestamp"))
    sent = decoded.select("partition", "offset", "timestamp", "record.id").withWatermark("timestamp", lateness)
    feature = F.struct(*schemas.FEATURE.fieldNames()).alias("feature")
    known = lookups.select(F.col("id").alias("looked_up"), "fetched_at", feature).withWatermark("fetched_at", lateness)
    near = F.expr(f"id = looked_up AND fetched_at BETWEEN timestamp - INTERVAL {window} AND timestamp + INTERVAL {window}")
    none = [F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast(schemas.FEATURE).alias("feature")]
    return sent.select("*", *none).unionByName(sent.join(known, near).drop("looked_up"))


def featured_table(path: str) -> MergedTable:
    """One row per message, with the latest lookup."""
    return MergedTable(path, ("partition", "offset"), ("fetched_at",))


def stream_track_features(spark: SparkSession, source: TopicSource, lookups: DataFrame, path: str, checkpoint: str, trigger=None, **bounds) -> StreamingQuery:
    """Keep every track message with its latest feature lookup in the table below ``path``."""
    rows = featured_messages(read_topic(spark, source, "tracks"), lookups, **bounds)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "0 seconds"}))
    return writer.foreachBatch(lambda batch, number: featured_table(path).add(batch, number)).start()
