"""Stored collections: named tables in a document store or a file folder.

A file store keeps each collection in its own folder below ``path``. Other
formats (for example ``mongodb``) go through their Spark connector with the
collection name passed as the ``collection`` option.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

FILE_FORMATS = {"parquet", "json", "orc", "csv", "text"}


@dataclass(frozen=True)
class Store:
    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_files(self) -> bool:
        return self.format in FILE_FORMATS

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def connector_options(self, name: str) -> dict:
        return {**self.options, "collection": name}


def read_collection(spark: SparkSession, store: Store, name: str, schema=None) -> DataFrame:
    """Scan collection ``name``; the schema is inferred unless given."""
    reader = spark.read.format(store.format)
    if schema is not None:
        reader = reader.schema(schema)
    if store.is_files:
        return reader.options(**store.options).load(store.location(name))
    return reader.options(**store.connector_options(name)).load()


def collection_exists(spark: SparkSession, store: Store, name: str) -> bool:
    try:
        read_collection(spark, store, name).schema
        return True
    except AnalysisException:
        return False


def write_collection(df: DataFrame, store: Store, name: str, mode: str = "append") -> None:
    """Write a batch result to collection ``name`` (append or overwrite)."""
    writer = df.write.mode(mode).format(store.format)
    if store.is_files:
        writer.options(**store.options).save(store.location(name))
    else:
        writer.options(**store.connector_options(name)).save()


def append_stream(stream: DataFrame, store: Store, name: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append every micro-batch of ``stream`` to collection ``name``.

    File stores use Spark's file sink, which commits each batch exactly once
    through its metadata log. Connector stores append from ``foreachBatch``,
    one write per batch.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
    if store.is_files:
        return writer.format(store.format).options(**store.options).start(store.location(name))

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        write_collection(batch, store, name, "append")

    return writer.foreachBatch(write_batch).start()


def newest_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """One row per key: the row greatest in ``order_cols`` (newest wins)."""
    order = [F.col(c).desc_nulls_last() for c in order_cols]
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(window)).where("_pick = 1").drop("_pick")


MERGE_PART = "merge_part"


def merge_by_key(spark: SparkSession, store: Store, name: str, updates: DataFrame, keys, order_cols, scratch: str,
                 part=None, buckets: int | None = None) -> DataFrame:
    """Merge ``updates`` into collection ``name``, the newest row per key winning.

    Merging is idempotent and order-free: the table is always the newest row
    per key over everything merged so far. A file store is partitioned by
    ``part`` (by default one of ``buckets`` hash buckets of the keys, as many
    as the session's shuffle partitions unless given; their number is fixed when
    the collection is created and is part of each bucket's name. A caller may pass
    a column such as a month that keeps related keys together) and only the
    partitions the updates touch are read, merged and replaced, each by one
    task. The merged partitions are written to ``scratch`` first, so the
    collection is never overwritten while it is read. Other stores are
    merged whole.
    """
    exists = collection_exists(spark, store, name)
    if updates.isEmpty():
        if not exists:
            return updates
        stored = read_collection(spark, store, name)
        return stored.drop(MERGE_PART) if MERGE_PART in stored.columns else stored
    if part is None:
        bucket = read_collection(spark, store, name).select(MERGE_PART).first() if exists and store.is_files else None
        buckets = int(bucket[0].partition("x")[0]) if bucket else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        part = F.concat(F.lit(f"{buckets}x"), F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    updates = updates.withColumn(MERGE_PART, part)
    merged = updates
    if exists:
        current = read_collection(spark, store, name)
        if store.is_files:
            # One value per partition, so the list is short; as literals they prune the scan.
            touched = [row[0] for row in updates.select(MERGE_PART).distinct().collect()]
            current = current.where(F.col(MERGE_PART).isin(touched))
        elif MERGE_PART not in current.columns:
            current = current.withColumn(MERGE_PART, part)
        merged = current.select(*updates.columns).unionByName(updates)
    merged = newest_per_key(merged, keys, order_cols)
    if store.is_files:
        merged.repartition(MERGE_PART).write.mode("overwrite").partitionBy(MERGE_PART).parquet(scratch)
        fresh = spark.read.parquet(scratch)
        writer = fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MERGE_PART)
        writer.format(store.format).options(**store.options).save(store.location(name))
    else:
        merged.write.mode("overwrite").parquet(scratch)
        write_collection(spark.read.parquet(scratch).drop(MERGE_PART), store, name, "overwrite")
    stored = read_collection(spark, store, name)
    return stored.drop(MERGE_PART) if MERGE_PART in stored.columns else stored


def write_batch(df: DataFrame, store: Store, name: str, batch_id: int) -> None:
    """Write one micro-batch's rows of collection ``name``.

    File stores keep each batch in its own ``batch_id=N`` folder, replaced on
    a retry, so a replayed batch never duplicates rows. Connector stores
    append.
    """
    if store.is_files:
        df.write.mode("overwrite").format(store.format).options(**store.options).save(f"{store.location(name)}/batch_id={batch_id}")
    else:
        write_collection(df, store, name, "append")


def read_batches(spark: SparkSession, store: Store, name: str, schema=None) -> DataFrame:
    """Read a collection written batch by batch, without the batch column."""
    df = read_collection(spark, store, name, schema)
    return df.drop("batch_id") if "batch_id" in df.columns else df
