"""Searches along each key's time line, split by time.

One key may hold a large share of all rows, so no window covers a whole key. Time
is cut into slots; a window runs inside a key's slot, and what it needs from
earlier or later slots comes from a table with one row per key and slot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
DAY = 24 * HOUR


def _slot(time: Column, width: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(width)).cast("bigint")


def as_of(events: DataFrame, time: str, lookups: DataFrame, looked_up: str, key: str, width: int = HOUR) -> DataFrame:
    """Add to each event ``found``: of its key's lookups, the latest one not after the event's ``time``; null without one.

    Of lookups with the same key and time, any one is taken. Events without a key keep a
    null ``found``. ``width`` is that of a slot, in microseconds.
    """
    keyed = events.where(F.col(key).isNotNull())
    asked = keyed.select(F.col(key).alias("k"), _slot(F.col(time), width).alias("slot"), F.col(time).alias("t"), F.struct(*events.columns).alias("event"))
    known = lookups.where(F.col(key).isNotNull()).select(
        F.col(key).alias("k"), _slot(F.col(looked_up), width).alias("slot"), F.col(looked_up).alias("t"), F.struct(*lookups.columns).alias("found")
    )
    slots = known.groupBy("k", "slot").agg(F.max_by(F.struct("t", "found"), "t").alias("last"), F.lit(False).alias("asked"))
    slots = slots.unionByName(asked.select("k", "slot", F.lit(True).alias("asked")).distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("k").orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    carried = slots.withColumn("before", F.last("last", ignorenulls=True).over(earlier)).where(F.col("asked") & F.col("before").isNotNull())
    rows = known.unionByName(carried.select("k", "slot", "before.t", "before.found")).unionByName(asked, allowMissingColumns=True)
    until = Window.partitionBy("k", "slot").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = rows.withColumn("found", F.last("found", ignorenulls=True).over(until)).where(F.col("event").isNotNull())
    without = events.where(F.col(key).isNull()).withColumn("found", F.lit(None).cast(matched.schema["found"].dataType))
    return matched.select("event.*", "found").unionByName(without)


def history(fetches: DataFrame, key: str, time: str, width: int = DAY) -> DataFrame:
    """The versions of each key's record, from repeated fetches.

    A record is a row without ``time``. Neighbouring fetches with equal records form one
    version, valid from its first fetch until the next version's: adds ``valid_from``,
    ``valid_to`` (null for the last) and ``fetches``, its distinct fetch times. Rows with
    the same key and time must be copies.
    """
    fields = [name for name in fetches.columns if name != time]
    record = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    rows = fetches.withColumn("_slot", _slot(F.col(time), width)).withColumn("_record", record)
    whole, by_slot = Window.partitionBy(key), Window.partitionBy(key).orderBy("_slot")
    slots = rows.groupBy(key, "_slot").agg(F.max_by("_record", time).alias("_last"), F.countDistinct(time).alias("_n"))
    slots = slots.select(
        key,
        "_slot",
        F.lag("_last").over(by_slot).alias("_before"),
        F.coalesce(F.sum("_n").over(by_slot.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.sum("_n").over(whole).alias("_total"),
    )
    inside = Window.partitionBy(key, "_slot").orderBy(time)
    numbered = rows.join(slots, [key, "_slot"]).select(
        *fields,
        "_slot",
        "_total",
        F.col(time).alias("valid_from"),
        (F.col("_earlier") + F.dense_rank().over(inside)).alias("_number"),
        F.col("_record").eqNullSafe(F.coalesce(F.lag("_record").over(inside), "_before")).alias("_same"),
    )
    starts = numbered.where(~F.col("_same"))
    start = F.struct("valid_from", "_number")
    firsts = starts.groupBy(key, "_slot").agg(F.min(start).alias("_first"))
    later = firsts.select(key, "_slot", F.lead("_first").over(by_slot).alias("_later"))
    following = F.coalesce(F.lead(start).over(Window.partitionBy(key, "_slot").orderBy("valid_from")), "_later")
    versions = starts.join(later, [key, "_slot"]).withColumn("_next", following)
    count = F.coalesce("_next._number", F.col("_total") + 1) - F.col("_number")
    return versions.select(*fields, "valid_from", F.col("_next.valid_from").alias("valid_to"), count.cast("bigint").alias("fetches"))
