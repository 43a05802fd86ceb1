"""Redelivery filtering for a track message stream.

A message is a redelivery when a smaller offset of the same partition carries the
byte-identical payload, sent at most ``horizon`` seconds before it. The original may
land after its copy. So every message is stored with its decision, and a batch decides
again on those stored messages that it can change: the ones with a payload of its own,
sent within the horizon. The stored messages are all the state there is.

Time is cut into slots as long as the horizon, so that even a payload repeated
throughout the log is spread over tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sonicat.functions.records import decode_tracks
from sonicat.sources.merged import MergedTable
from sonicat.sources.stores import Store
from sonicat.sources.topics import TopicSource, read_topic

HORIZON_SECONDS = 600
POSITION = ["partition", "offset"]
PAYLOAD = ["partition", "digest"]


def _slot(horizon: int) -> Column:
    return F.floor(F.unix_micros("timestamp") / F.lit(horizon * 1_000_000)).cast("bigint")


def mark_redeliveries(messages: DataFrame, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """Set ``again`` where a message repeats an earlier offset; rows are distinct (partition, offset) with ``timestamp`` and ``digest``.

    The originals of a message lie in its own slot, up to its time, or at the end of the
    slot before. For the latter, each message also counts in the next slot, one horizon later.
    """
    own = messages.withColumn("_slot", _slot(horizon)).withColumn("_at", F.unix_micros("timestamp")).withColumn("_own", F.lit(True))
    ahead = own.select(*PAYLOAD, "offset", (F.col("_slot") + 1).alias("_slot"), (F.col("_at") + horizon * 1_000_000).alias("_at"), F.lit(False).alias("_own"))
    key = Window.partitionBy(*PAYLOAD, "_slot")
    until = key.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = key.orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.least(F.min(F.when(F.col("_own"), F.col("offset"))).over(until), F.min(F.when(~F.col("_own"), F.col("offset"))).over(since))
    marked = own.unionByName(ahead, allowMissingColumns=True).withColumn("again", first < F.col("offset"))
    return marked.where("_own").select(*[c for c in messages.columns if c != "again"], "again")


def decide(new: DataFrame, stored: DataFrame | None, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """``new`` messages with their decisions, and those of ``stored`` whose decision they may change."""
    new = new.dropDuplicates(POSITION)
    if stored is None:
        return mark_redeliveries(new, horizon)
    slot = _slot(horizon)
    near = new.select(*PAYLOAD, F.explode(F.array(slot - 1, slot, slot + 1)).alias("_slot")).distinct()
    around = stored.select(new.columns).withColumn("_slot", slot).join(near, [*PAYLOAD, "_slot"], "left_semi").drop("_slot")
    # Messages one slot earlier are originals at most; theirs may lie further back.
    changeable = new.select(*PAYLOAD, F.explode(F.array(slot, slot + 1)).alias("_slot")).distinct()
    marked = mark_redeliveries(around.unionByName(new).dropDuplicates(POSITION), horizon).withColumn("_slot", slot)
    return marked.join(changeable, [*PAYLOAD, "_slot"], "left_semi").drop("_slot")


def track_messages(target: Store) -> MergedTable:
    """The stored track messages of ``target``, each with its latest decision."""
    return MergedTable(target.location("Tracks"), tuple(POSITION), ("decided",))


def read_originals(spark: SparkSession, target: Store) -> DataFrame:
    """The stored track messages that are no redeliveries."""
    return track_messages(target).read(spark).where(~F.col("again")).select(*POSITION, "timestamp", "id")


def stream_dedupe_tracks(spark: SparkSession, source: TopicSource, target: Store, checkpoint: str, trigger=None) -> StreamingQuery:
    """Store each track message once, and mark redeliveries. ``target`` is a file store; read it with ``read_originals``."""
    table = track_messages(target)
    digest = F.coalesce(F.sha2(F.col("value"), 256), F.lit("null")).alias("digest")
    stream = read_topic(spark, source, "tracks")

    def store(batch: DataFrame, number: int) -> None:
        decoded = decode_tracks(batch.select("*", digest), ("id",), keep=(*POSITION, "timestamp", "digest"))
        new = decoded.select(*POSITION, "timestamp", "digest", "record.id")
        table.add(decide(new, table.read(spark, before=number)).withColumn("decided", F.lit(number)), number)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "0 seconds"}))
    return writer.foreachBatch(store).start()
