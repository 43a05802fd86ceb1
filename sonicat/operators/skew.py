"""Joins that stay balanced when one key holds a large share of the rows.

A key held by at least ``hot_rows`` rows is hot. There are at most
``rows / hot_rows`` hot keys, so their list is small enough for the driver.
The other side's rows for them are counted. When they are few, hot rows join
a broadcast of them where they are, with no shuffle; otherwise each hot key is
split over ``SALTS`` parts. The remaining rows take the ordinary shuffled join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000
#: Rows that a broadcast for hot keys may have.
BROADCAST_ROWS = 500_000
#: Parts of a hot key whose other side is too large for a broadcast.
SALTS = 64


def hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> list:
    """Keys held by at least ``hot_rows`` rows (a partial-then-final count)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") >= hot_rows).select(key).collect()]


def join_skewed(big: DataFrame, small: DataFrame, key: str, how: str = "inner", hot_rows: int = HOT_ROWS, heavy=None,
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``big.join(small, key, how)`` that spreads the hot keys of ``big``.

    ``small`` should hold few rows per key (one for a current lookup table);
    ``how`` is ``inner``, ``left`` or ``left_semi``. ``heavy`` may pass the hot
    keys when they are already known, as for a join repeated every round of an
    iteration, or when a plainer table tells them at less cost than ``big``.
    """
    heavy = hot_keys(big, key, hot_rows) if heavy is None else heavy
    if not heavy:
        return big.join(small, key, how)
    hot = F.col(key).isin(heavy)
    cold = F.coalesce(~hot, F.lit(True))
    many, few = big.where(hot), small.where(hot)
    if few.count() <= broadcast_rows:
        hot_part = many.join(F.broadcast(few), key, how)
    else:
        many = many.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(SALTS)))
        few = few.withColumn("_salt", F.expr(f"explode(sequence(0L, {SALTS - 1}L))"))
        hot_part = many.join(few, [key, "_salt"], how).drop("_salt")
    cold_part = big.where(cold).join(small.where(cold), key, how)
    return hot_part.unionByName(cold_part)
