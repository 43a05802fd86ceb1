"""Topics: keyless JSON messages per entity.

A topic source is either a Kafka cluster or a landed message log, a folder
of files whose rows have the Kafka source layout (topic, partition, offset,
timestamp, key, value). Both stream through the same code path.
"""

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat import schemas

TOPIC_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")


@dataclass(frozen=True)
class TopicSource:
    """Where topics are read from or published to.

    ``format`` is ``"kafka"`` (``options`` carry ``kafka.bootstrap.servers``
    and the like) or a file format of a landed log under ``path``; for a log
    kept among other files, ``options`` may hold a ``pathGlobFilter``.
    """

    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def read_topic(spark: SparkSession, source: TopicSource, topic: str | None) -> DataFrame:
    """Subscribe to ``topic`` (all topics when None), from the earliest offset unless the source's ``startingOffsets`` says otherwise."""
    if source.is_kafka:
        reader = spark.readStream.format("kafka").options(**{"startingOffsets": "earliest"} | source.options)
        reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
        stream = reader.load()
    else:
        stream = (
            spark.readStream.format(source.format)
            .schema(schemas.MESSAGE_LOG)
            .options(**source.options)
            .load(source.path)
        )
        if topic is not None:
            stream = stream.where(F.col("topic") == F.lit(topic))
    return stream.select(*TOPIC_COLUMNS)


def read_topic_batch(spark: SparkSession, source: TopicSource, topic: str | None = None) -> DataFrame:
    """Everything landed so far on ``topic`` (all topics when None), as a batch."""
    if source.is_kafka:
        reader = spark.read.format("kafka").options(**{"startingOffsets": "earliest", "endingOffsets": "latest"} | source.options)
        reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
        log = reader.load()
    else:
        log = spark.read.format(source.format).schema(schemas.MESSAGE_LOG).options(**source.options).load(source.path)
        if topic is not None:
            log = log.where(F.col("topic") == F.lit(topic))
    return log.select(*TOPIC_COLUMNS)


def publish_topic(values: DataFrame, target: TopicSource, topic: str) -> None:
    """Send one keyless message per row of ``values`` (a binary ``value``).

    To Kafka the broker assigns partitions and offsets. A landed log records
    the writing task as partition and a per-task increasing offset, which
    continues after the highest one that the topic has, and the publish time as
    timestamp. One job at a time may publish to a topic of a landed log.
    """
    rows = values.select(F.lit(topic).alias("topic"), F.col("value").cast("binary").alias("value"))
    if target.is_kafka:
        rows.write.format("kafka").options(**target.options).save()
        return
    try:
        last = read_topic_batch(values.sparkSession, target, topic).agg(F.max("offset")).first()[0]
    except AnalysisException:
        last = None
    landed = rows.select(
        "topic",
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + (0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        "value",
    )
    landed.write.mode("append").format(target.format).options(**target.options).save(target.path)
