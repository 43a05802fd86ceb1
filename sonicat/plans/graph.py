"""Co-credit graph jobs: collaborations, components, centrality and crawl reach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators import catalog as cat
from sonicat.operators import graph
from sonicat.operators.skew import join_skewed
from sonicat.plans.oracle_sql import GENRE_ARTISTS
from sonicat.sources.tables import Catalog
from sonicat.workspace import run_dir


def artist_collaborations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of artists credited on a common track, with how many tracks they share."""
    return graph.co_credits(Catalog(spark, root).tracks)


_CREDITS_SQL = "SELECT DISTINCT id AS track_id, unnest(artists).id AS artist_id FROM tracks"
ARTIST_COLLABORATIONS_SQL = f"""
WITH c AS (SELECT * FROM ({_CREDITS_SQL}) WHERE artist_id IS NOT NULL)
SELECT x.artist_id AS artist_a, y.artist_id AS artist_b, count(DISTINCT x.track_id) AS tracks
FROM c x JOIN c y ON x.track_id = y.track_id AND x.artist_id < y.artist_id GROUP BY 1, 2
"""


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the co-credit graph, labelled by smallest artist id."""
    tracks = Catalog(spark, root).tracks
    labels = graph.connected_components(graph.vertices(tracks), graph.co_credits(tracks), run_dir(spark, "components"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return join_skewed(labels, sizes, "label").select(F.col("v").alias("artist_id"), F.col("label").alias("component"), "size")


COLLABORATION_COMPONENTS_SQL = f"""
WITH RECURSIVE c AS (SELECT * FROM ({_CREDITS_SQL}) WHERE artist_id IS NOT NULL),
e AS (SELECT DISTINCT x.artist_id AS s, y.artist_id AS d FROM c x JOIN c y ON x.track_id = y.track_id AND x.artist_id <> y.artist_id),
walk(v, r) AS (SELECT DISTINCT artist_id, artist_id FROM c UNION SELECT e.d, walk.r FROM walk JOIN e ON e.s = walk.v),
lab AS (SELECT v, min(r) AS component FROM walk GROUP BY v)
SELECT v AS artist_id, component, count(*) OVER (PARTITION BY component) AS size FROM lab
"""


def collaboration_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank centrality of artists in the co-credit graph."""
    edges = graph.co_credits(Catalog(spark, root).tracks)
    ranks = graph.weighted_pagerank(edges, run_dir(spark, "collaboration_rank"))
    return ranks.select(F.col("v").alias("artist_id"), "rank")


def crawl_reach(spark: SparkSession, root: str, genre: str = cat.GENRE, hops: int = 3) -> DataFrame:
    """How far the crawl spreads from a genre's artists through shared albums."""
    c = Catalog(spark, root)
    seeds = cat.artists_by_genre(c.artists, genre).select(F.col("id").alias("artist_id"))
    return graph.reach(seeds, c.artist_albums, hops, run_dir(spark, "crawl_reach"))


CRAWL_REACH_SQL = f"""
WITH RECURSIVE b AS (SELECT DISTINCT artist_id, album_id FROM artist_albums),
bfs(artist_id, hop) AS (
  SELECT id, 0 FROM ({GENRE_ARTISTS})
  UNION
  SELECT b2.artist_id, bfs.hop + 1 FROM bfs JOIN b b1 ON b1.artist_id = bfs.artist_id JOIN b b2 ON b2.album_id = b1.album_id
  WHERE bfs.hop < 3
)
SELECT artist_id, min(hop)::INT AS hop FROM bfs GROUP BY 1
"""
