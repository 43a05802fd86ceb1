"""Listing jobs: paged responses flattened and checked for completeness."""

from pyspark.sql import DataFrame, SparkSession

from sonicat.operators import pages
from sonicat.sources.tables import Catalog


def flatten_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed item with its parent and absolute position."""
    return pages.flatten_pages(Catalog(spark, root).listing_pages)


FLATTEN_PAGES_SQL = """
SELECT DISTINCT parent_type, parent_id, (page_offset + i - 1)::INT AS position, it.id, it.type, it.uri, it.href
FROM (SELECT parent_type, parent_id, page_offset, unnest(items) AS it, generate_subscripts(items, 1) AS i FROM listing_pages)
WHERE it IS NOT NULL
"""


def listing_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether every paged listing landed in full."""
    return pages.listing_completeness(Catalog(spark, root).listing_pages)


LISTING_COMPLETENESS_SQL = """
WITH p AS (SELECT parent_type, parent_id, max(total) AS total, count(DISTINCT page_offset) AS pages, count(*) AS page_rows
           FROM listing_pages GROUP BY 1, 2),
l AS (SELECT parent_type, parent_id, count(DISTINCT page_offset + i - 1) AS landed
      FROM (SELECT parent_type, parent_id, page_offset, unnest(items) AS it, generate_subscripts(items, 1) AS i FROM listing_pages)
      WHERE it IS NOT NULL GROUP BY 1, 2)
SELECT p.parent_type, p.parent_id, p.total, p.pages, coalesce(l.landed, 0) AS landed,
       greatest(p.total - coalesce(l.landed, 0), 0)::BIGINT AS missing, p.page_rows - p.pages AS refetched
FROM p LEFT JOIN l ON l.parent_type = p.parent_type AND l.parent_id = p.parent_id
"""
