"""Paged listing responses: flatten to items and check completeness.

A listing of n items lands as pages of up to ``page_limit`` items; an item at
index i of a page sits at absolute position ``page_offset + i``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_FIELDS = ("id", "type", "uri", "href")


def page_items(pages: DataFrame) -> DataFrame:
    """One row per non-null item element with its parent and absolute position."""
    exploded = pages.select("parent_type", "parent_id", "page_offset", F.posexplode("items").alias("_i", "_item"))
    exploded = exploded.where(F.col("_item").isNotNull())
    return exploded.select(
        "parent_type",
        "parent_id",
        (F.col("page_offset") + F.col("_i")).alias("position"),
        *[F.col(f"_item.{f}").alias(f) for f in ITEM_FIELDS],
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Distinct listed items: a page fetched twice adds nothing."""
    return page_items(pages).dropDuplicates()


def listing_completeness(pages: DataFrame) -> DataFrame:
    """Per listing: declared total, pages, distinct landed positions, missing, refetched."""
    keys = ["parent_type", "parent_id"]
    per_page = pages.groupBy(*keys).agg(
        F.max("total").alias("total"),
        F.countDistinct("page_offset").alias("pages"),
        F.count(F.lit(1)).alias("_page_rows"),
    )
    landed = page_items(pages).select(*keys, "position").groupBy(*keys).agg(F.countDistinct("position").alias("landed"))
    out = per_page.join(landed, keys, "left").withColumn("landed", F.coalesce("landed", F.lit(0).cast("bigint")))
    missing = F.greatest(F.col("total") - F.col("landed"), F.lit(0)).cast("bigint")
    return out.select(*keys, "total", "pages", "landed", missing.alias("missing"), (F.col("_page_rows") - F.col("pages")).alias("refetched"))
