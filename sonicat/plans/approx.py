"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ sketches with a 0.5% relative standard
deviation (about 48 KB per group); quantiles use Greenwald-Khanna
summaries with a rank error of 1/10,000 of the group. Both are merged
partially on the map side, so a large group never gathers its rows in one
task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators import catalog as cat
from sonicat.operators.skew import hot_keys
from sonicat.plans.reports import enriched_tracks
from sonicat.sources.tables import Catalog

DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000


def approx_distinct_tracks_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tracks per release-year text (within 5%)."""
    c = Catalog(spark, root)
    # Sketches ignore repeated rows, so the listing is counted as it landed.
    listed = c.tracks.select("id", "album_id")
    tracks = cat.with_release_year(listed, cat.current_albums(c.albums), heavy=hot_keys(listed, "album_id"))
    return tracks.where(F.col("release_year").isNotNull()).groupBy("release_year").agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("approx_tracks"))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of danceability and energy per year."""
    tracks = enriched_tracks(spark, root).where(F.col("release_year").isNotNull())
    qs = F.array(F.lit(0.5), F.lit(0.9))
    agg = tracks.groupBy("release_year").agg(
        F.percentile_approx("feature.danceability", qs, QUANTILE_ACCURACY).alias("d"),
        F.percentile_approx("feature.energy", qs, QUANTILE_ACCURACY).alias("e"),
    )
    return agg.select(
        "release_year",
        F.get("d", 0).alias("danceability_p50"),
        F.get("d", 1).alias("danceability_p90"),
        F.get("e", 0).alias("energy_p50"),
        F.get("e", 1).alias("energy_p90"),
    )


def approx_artists_per_market(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct credited artists available per market (within 5%)."""
    tracks = Catalog(spark, root).tracks
    pairs = tracks.select(F.explode("available_markets").alias("market"), "artists.id")
    pairs = pairs.where(F.col("market").isNotNull()).select("market", F.explode("id").alias("artist_id"))
    pairs = pairs.where(F.col("artist_id").isNotNull())
    return pairs.groupBy("market").agg(F.approx_count_distinct("artist_id", DISTINCT_RSD).cast("double").alias("approx_artists"))
