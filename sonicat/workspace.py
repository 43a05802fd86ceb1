"""Shared working folder for stores, checkpoints and intermediate tables.

Jobs that must cut lineage or keep streaming state write under the folder the
session names in ``spark.checkpoint.dir``. A local session that names none uses
a folder below its warehouse directory; on a cluster that folder might lie on
one machine's own disk, so there the setting is required.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        named = warehouse.rstrip("/") + "/_sonicat_work"
    spark.sparkContext.setCheckpointDir(named)
    return named.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back, cutting lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
