"""Replay of a topic from a point in time.

Timestamps of a partition are not in order, its offsets are. So a replay starts
at an offset of each partition: the smallest one with a timestamp at or after the
chosen time. These offsets are looked up once, when the replay begins, and kept in
the shared folder ``state``; a restart goes on from its checkpoint with the same ones.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sonicat.sources.merged import finished
from sonicat.sources.stores import Store, write_batch
from sonicat.sources.topics import TopicSource, read_topic, read_topic_batch


def first_offsets(messages: DataFrame, start: dt.datetime) -> DataFrame:
    """For each partition, the smallest offset of a message at or after ``start``: (partition, first)."""
    return messages.where(F.col("timestamp") >= F.lit(start)).groupBy("partition").agg(F.min("offset").alias("first"))


def replay_topic(spark: SparkSession, source: TopicSource, topic: str, start: dt.datetime, target: Store, name: str, state: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Store the messages of ``topic`` from ``start`` on, batch by batch, in collection ``name`` of ``target``.

    ``start`` should name its time zone. A partition that has no message at or after
    ``start`` yet begins with the first one that arrives.
    """
    if not finished(spark, f"{state}/first/batch=-1"):
        first_offsets(read_topic_batch(spark, source, topic), start).coalesce(1).write.mode("overwrite").parquet(f"{state}/first/batch=-1")

    def store(batch: DataFrame, number: int) -> None:
        earlier = [run for run in finished(spark, f"{state}/first/batch=*") if int(run.rpartition("=")[2]) < number]
        known = spark.read.parquet(*earlier)
        batch = batch.persist()
        new = first_offsets(batch, start).join(known, "partition", "left_anti").coalesce(1).persist()
        if not new.isEmpty():
            new.write.mode("overwrite").parquet(f"{state}/first/batch={number}")
        # One row for each partition of the topic.
        replayed = batch.join(F.broadcast(known.unionByName(new)), "partition").where(F.col("offset") >= F.col("first"))
        write_batch(replayed.select("partition", "offset", "timestamp", "value"), target, name, number)
        new.unpersist()
        batch.unpersist()

    stream = read_topic(spark, source, topic)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "0 seconds"}))
    return writer.foreachBatch(store).start()
