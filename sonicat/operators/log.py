"""Message-log operators: de-duplication, completeness and lateness checks.

The log has the Kafka layout. A topic partition can hold far more rows than
one task should see, so nothing here gathers a whole partition: running
maxima are computed per block of offsets and stitched with a small table of
block maxima.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicat.functions.records import message_problem

OFFSET_BLOCK = 1 << 20


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (topic, value): the first landed copy and the copy count."""
    first = F.min(F.struct("partition", "offset", "timestamp")).alias("first")
    groups = messages.groupBy("topic", "value").agg(first, F.count(F.lit(1)).alias("copies"))
    return groups.select("topic", "value", "first.partition", "first.offset", "first.timestamp", "copies")


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, never-landed offsets and re-landed rows."""
    per = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("offset").alias("offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("offsets")
    return per.select(
        "topic",
        "partition",
        "rows",
        "offsets",
        "min_offset",
        "max_offset",
        missing.alias("missing"),
        (F.col("rows") - F.col("offsets")).alias("relanded"),
        "first_ts",
        "last_ts",
    )


def prior_high_water(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``high``: the greatest timestamp at a smaller offset of the same partition.

    Offsets are cut into blocks. Inside a block a range window over offsets
    gives the running maximum of strictly smaller offsets; across blocks, a
    window over the small per-block maxima gives everything before the block.
    """
    keyed = messages.withColumn("_block", F.expr(f"offset div {block}"))
    blocks = keyed.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("topic", "partition", "_block", F.max("_bmax").over(earlier_blocks).alias("_before"))
    earlier_rows = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    within = keyed.withColumn("_within", F.max("timestamp").over(earlier_rows))
    joined = within.join(before, ["topic", "partition", "_block"], "left")
    return joined.withColumn("high", F.greatest("_within", "_before")).drop("_block", "_within", "_before")


def late_messages(messages: DataFrame, slack_seconds: int = 60) -> DataFrame:
    """Rows whose timestamp lags the partition's earlier high-water mark by more than the slack."""
    marked = prior_high_water(messages.select("topic", "partition", "offset", "timestamp"))
    lag = F.unix_micros("high") - F.unix_micros("timestamp")
    late = marked.where(lag > slack_seconds * 1_000_000)
    return late.select(
        "topic", "partition", "offset", "timestamp", F.expr("(unix_micros(high) - unix_micros(timestamp)) div 1000000").alias("lateness_seconds")
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not one JSON object, with the ``reason`` and raw value."""
    marked = messages.withColumn("reason", message_problem(F.col("value")))
    return marked.where(F.col("reason").isNotNull())
