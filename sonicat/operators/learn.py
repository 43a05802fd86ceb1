"""Learned jobs over audio features, trained and scored with Spark ML.

Training rows are split by a hash of the track id, so a track always lands
in the same split on every run and every cluster.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FEATURES = (
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "time_signature",
)
SOUND_FEATURES = ("danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo")


def holdout_flag(id_col: str = "id", percent: int = 20):
    """True for the stable ``percent`` share of ids held out of training."""
    return F.pmod(F.xxhash64(id_col), F.lit(100)) < percent


def _numeric(df: DataFrame, cols) -> DataFrame:
    return df.select("id", *[F.col(c).cast("double").alias(c) for c in cols], *[c for c in df.columns if c not in cols and c != "id"])


def popularity_model(tracks: DataFrame, seed: int = 7) -> tuple[DataFrame, object]:
    """Fit a random-forest regressor of popularity on audio features; score all rows.

    ``tracks`` has ``id``, the feature columns and ``popularity`` (null when
    unknown). Rows with a known popularity outside the hold-out share train
    the model; every row is scored. Missing feature values are imputed with
    the training median.
    """
    data = _numeric(tracks, MODEL_FEATURES).withColumn("holdout", holdout_flag())
    train = data.where(F.col("popularity").isNotNull() & ~F.col("holdout"))
    imputed = [f"{c}_i" for c in MODEL_FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=list(MODEL_FEATURES), outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="features"),
            RandomForestRegressor(
                featuresCol="features", labelCol="popularity", numTrees=24, maxDepth=6, seed=seed, subsamplingRate=0.8
            ),
        ]
    )
    model = pipeline.fit(train.withColumn("popularity", F.col("popularity").cast("double")))
    scored = model.transform(data).select("id", "popularity", "prediction", "holdout")
    return scored, model


def sound_clusters(tracks: DataFrame, k: int = 8, seed: int = 11) -> tuple[DataFrame, object]:
    """K-means clusters of standardised sound features; label every row.

    Returns (id, cluster, distance) where distance is the Euclidean distance
    to the assigned centre in standardised space, and the fitted model.
    """
    data = _numeric(tracks, SOUND_FEATURES)
    imputed = [f"{c}_i" for c in SOUND_FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=list(SOUND_FEATURES), outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=25),
        ]
    )
    model = pipeline.fit(data)
    centres = [list(map(float, c)) for c in model.stages[-1].clusterCenters()]
    scored = model.transform(data).withColumn("_x", vector_to_array("features"))
    centre = F.element_at(F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres]), F.col("cluster") + 1)
    sq = F.aggregate(F.zip_with("_x", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    return scored.select("id", F.col("cluster").cast("int").alias("cluster"), F.sqrt(sq).alias("distance")), model
