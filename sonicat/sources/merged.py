"""Tables that keep the newest row of every key while batches come in.

Each batch is stored as a run of its own. Whenever ``FAN_IN`` runs of one size
are there, they are merged into the next larger one, so a row is rewritten only
a logarithmic number of times, however many batches follow, and reading merges
few runs. Runs never change: a batch that is repeated after a restart writes the
same run again, and a reader never meets a half-written one.

A table belongs to one streaming checkpoint, whose batch numbers name the runs.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sonicat.sources.stores import newest_per_key

FAN_IN = 8


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` that a Spark write has completed."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return [str(status.getPath().getParent()) for status in found or []]


@dataclass(frozen=True)
class MergedTable:
    path: str
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def _run(self, level: int, number: int) -> str:
        return f"{self.path}/level={level}/run={number}"

    def _runs(self, spark: SparkSession) -> dict[tuple[int, int], str]:
        """Completed runs; run ``n`` of level ``l`` holds ``FAN_IN ** l`` batches, from ``n * FAN_IN ** l`` on."""
        named = {re.search(r"level=(\d+)/run=(\d+)$", run): run for run in finished(spark, f"{self.path}/level=*/run=*")}
        return {(int(name[1]), int(name[2])): run for name, run in named.items()}

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store the newest row per key of batch number ``batch``, then merge runs that are due."""
        spark = rows.sparkSession
        newest_per_key(rows, self.keys, self.order).write.mode("overwrite").parquet(self._run(0, batch))
        level, runs = 0, batch + 1
        while runs % FAN_IN == 0:
            runs //= FAN_IN
            there = self._runs(spark)
            parts = [there[level, n] for n in range((runs - 1) * FAN_IN, runs * FAN_IN) if (level, n) in there]
            newest_per_key(spark.read.parquet(*parts), self.keys, self.order).write.mode("overwrite").parquet(self._run(level + 1, runs - 1))
            level += 1

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest row per key over all batches, or those numbered below ``before``; None where there is none."""
        there = self._runs(spark)
        end = before if before is not None else max((n + 1 for level, n in there if level == 0), default=0)
        chosen, batch = [], 0
        while batch < end:
            level = max((lv for lv, n in there if n * FAN_IN**lv == batch and batch + FAN_IN**lv <= end), default=None)
            if level is not None:
                chosen.append(there[level, batch // FAN_IN**level])
            batch += FAN_IN ** (level or 0)
        return newest_per_key(spark.read.parquet(*chosen), self.keys, self.order) if chosen else None
