"""Streams that keep current tables: whole records by id, and release reports.

Each micro-batch is merged under its batch number, so a restart on the same
checkpoint repeats at most one batch, with the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from sonicat import schemas
from sonicat.functions.dates import release_calendar
from sonicat.functions.records import decode
from sonicat.operators.reports import REPORT_TABLES, reports_from_counts, union_reports
from sonicat.sources.merged import MergedTable, finished
from sonicat.sources.stores import Store, newest_per_key, read_collection, write_collection
from sonicat.sources.topics import TopicSource, read_topic
from sonicat.streaming.ingest import COLLECTIONS
from sonicat.workspace import materialize

RECORDS = {"albums": schemas.ALBUM, "artists": schemas.ARTIST, "tracks": schemas.TRACK}
#: Of two messages with the same record, the newer one has the greater of these.
MESSAGE_ORDER = ("timestamp", "partition", "offset")


def _start(stream: DataFrame, checkpoint: str, handler, trigger=None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "0 seconds"}))
    return writer.foreachBatch(handler).start()


def identified_records(messages: DataFrame, topic: str) -> DataFrame:
    """The whole records in messages of ``topic``, with their position; those without an id are left out."""
    decoded = decode(messages.where(F.col("topic") == topic), RECORDS[topic], keep=MESSAGE_ORDER)
    return decoded.where(F.col("record.id").isNotNull()).select("record.*", *MESSAGE_ORDER)


def current_table(path: str, topic: str) -> MergedTable:
    """The table below ``path`` with the current records of ``topic``."""
    return MergedTable(f"{path}/{COLLECTIONS[topic]}", ("id",), MESSAGE_ORDER)


def stream_current_catalog(spark: SparkSession, source: TopicSource, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the current albums, artists and tracks below ``path``, the newest message of each id winning.

    Messages may come in any order and in any split: an older one never replaces a
    newer one. Values that are not one JSON object with an id are left out.
    """

    def merge(batch: DataFrame, number: int) -> None:
        batch = batch.where(F.col("topic").isin(list(RECORDS))).persist()
        for topic in RECORDS:
            current_table(path, topic).add(identified_records(batch, topic), number)
        batch.unpersist()

    return _start(read_topic(spark, source, None), checkpoint, merge, trigger)


def read_albums_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Album fetches as they land in the Parquet files of ``path``."""
    fetches = StructType([*schemas.ALBUM.fields, StructField("fetched_at", TimestampType())])
    return spark.readStream.schema(fetches).options(**options).parquet(path)


def release_changes(fetches: DataFrame, before: DataFrame | None) -> DataFrame:
    """The albums whose newest fetch is among ``fetches``: the group they are in now and the one they leave, if they had one.

    ``before`` holds each album's (id, fetched_at, year, month) so far.
    """
    dated = release_calendar(fetches.select("id", "fetched_at", "release_date")).select("id", "fetched_at", "year", "month")
    latest = newest_per_key(dated, ["id"], ["fetched_at"])
    left = "struct<fetched_at: timestamp, year: int, month: int>"
    if before is None:
        return latest.withColumn("left", F.lit(None).cast(left))
    known = before.select("id", F.struct("fetched_at", "year", "month").alias("left"))
    joined = latest.join(known, "id", "left")
    return joined.where(F.col("left").isNull() | (F.col("fetched_at") > F.col("left.fetched_at")))


def apply_changes(counts: DataFrame | None, changes: DataFrame) -> DataFrame:
    """(year, month, count) after albums entered and left groups; groups without albums go."""
    signed = changes.select("year", "month", F.lit(1).cast("bigint").alias("count"))
    signed = signed.unionByName(changes.where(F.col("left").isNotNull()).select("left.year", "left.month", F.lit(-1).cast("bigint").alias("count")))
    signed = signed if counts is None else signed.unionByName(counts)
    return signed.groupBy("year", "month").agg(F.sum("count").alias("count")).where(F.col("count") != 0)


def live_release_reports(spark: SparkSession, fetches: DataFrame, target: Store, state: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the three release reports in ``target`` equal to a full count of the albums fetched so far.

    An album counts once, by its newest fetch. A batch is joined with the albums' dates
    below the shared folder ``state``; only the albums that it changes are counted anew.
    """
    dates = MergedTable(f"{state}/dates", ("id",), ("fetched_at",))

    def update(batch: DataFrame, number: int) -> None:
        changes = materialize(release_changes(batch, dates.read(spark, before=number)), f"{state}/changes/batch={number}")
        earlier = [int(run.rpartition("=")[2]) for run in finished(spark, f"{state}/counts/batch=*")]
        last = max((n for n in earlier if n < number), default=None)
        counts = None if last is None else spark.read.parquet(f"{state}/counts/batch={last}")
        counts = materialize(apply_changes(counts, changes).coalesce(1), f"{state}/counts/batch={number}")
        for name, report in reports_from_counts(counts).items():
            write_collection(report.coalesce(1), target, REPORT_TABLES[name], "overwrite")
        dates.add(changes.drop("left"), number)

    return _start(fetches, checkpoint, update, trigger)


def stored_reports(spark: SparkSession, store: Store) -> DataFrame:
    """The three stored release reports as one table."""
    return union_reports({name: read_collection(spark, store, table) for name, table in REPORT_TABLES.items()})
