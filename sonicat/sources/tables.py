"""Catalog tables as the crawler lands them, one Parquet table per name."""

from pyspark.sql import DataFrame, SparkSession

CATALOG_TABLES = (
    "artists",
    "albums",
    "artist_albums",
    "tracks",
    "audio_features",
    "track_popularity",
    "listing_pages",
    "messages",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read catalog table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


class Catalog:
    """Lazy access to the catalog tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in CATALOG_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
