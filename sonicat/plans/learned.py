"""Learned and similarity jobs over the catalog's audio features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators import catalog as cat
from sonicat.operators import learn
from sonicat.operators.neighbours import NEIGHBOUR_FEATURES, nearest
from sonicat.plans.enrich import catalog_feeds
from sonicat.sources.tables import Catalog
from sonicat.workspace import materialize, run_dir


def track_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed track id with its latest audio-feature values."""
    c = Catalog(spark, root)
    ids = c.tracks.select("id").distinct()
    latest = cat.current_lookup(c.audio_features)
    return ids.join(latest.drop("fetched_at", "type", "uri", "track_href", "analysis_url"), "id", "left")


def popularity_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict each track's current popularity from its audio features."""
    c = Catalog(spark, root)
    rows = cat.attach_popularity(track_features(spark, root), c.track_popularity)
    # Fitting passes over the rows many times; read them from one written table.
    rows = materialize(rows, run_dir(spark, "popularity_model") + "/rows")
    scored, _ = learn.popularity_model(rows)
    return scored


def track_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster tracks by sound and label every track with its cluster."""
    rows = materialize(track_features(spark, root), run_dir(spark, "track_clusters") + "/rows")
    scored, _ = learn.sound_clusters(rows)
    return scored


def complete_features(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for f in NEIGHBOUR_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def similar_tracks(spark: SparkSession, root: str) -> DataFrame:
    """For each track of the genre slice feed, its five nearest catalog tracks."""
    c = Catalog(spark, root)
    latest = cat.current_lookup(c.audio_features).select("id", *NEIGHBOUR_FEATURES)
    listed = c.tracks.select("id").distinct()
    candidates = complete_features(latest.join(listed, "id", "left_semi"))
    feed_ids = catalog_feeds(spark, root).tracks.select("id").distinct()
    queries = candidates.join(feed_ids, "id", "left_semi")
    return nearest(queries, candidates, work=run_dir(spark, "similar_tracks"))
