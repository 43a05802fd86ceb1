"""Popularity charts over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicat.workspace import materialize

CHART_SIZE = 100


def weekly_charts(track_popularity: DataFrame, work: str, size: int = CHART_SIZE) -> DataFrame:
    """The ``size`` most popular tracks at the end of every week, Monday 00:00 UTC: (week_end, rank, id, popularity, previous_rank).

    A lookup counts from its week's end until the track's next lookup; a null popularity
    takes the track off. Each track's last lookup of a week becomes one row, valid for a
    range of weeks. A task keeps only the best of its rows for each week.
    """
    # Days since 1970 of the Monday after each lookup; 1970-01-05 was a Monday.
    week = (F.floor((F.unix_micros("fetched_at") / 86_400_000_000 - 4) / 7) + 1).cast("int")
    weekly = track_popularity.groupBy("id", week.alias("week")).agg(F.max_by("popularity", "fetched_at").alias("popularity"))
    weekly = materialize(weekly, f"{work}/weekly")
    last = weekly.agg(F.max("week")).first()[0]
    until = F.coalesce(F.lead("week").over(Window.partitionBy("id").orderBy("week")) - 1, F.lit(last))
    ranges = weekly.withColumn("until", until).where(F.col("popularity").isNotNull())
    current = ranges.select(F.explode(F.sequence("week", "until")).alias("week"), "id", "popularity")
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.col("popularity").desc(), "id"))
    chart = materialize(current.withColumn("rank", rank).where(F.col("rank") <= size), f"{work}/charts")
    before = chart.select((F.col("week") + 1).alias("week"), "id", F.col("rank").alias("previous_rank"))
    week_end = F.date_add(F.lit("1970-01-05").cast("date"), F.col("week") * 7)
    return chart.join(before, ["week", "id"], "left").select(week_end.alias("week_end"), "rank", "id", "popularity", "previous_rank")
