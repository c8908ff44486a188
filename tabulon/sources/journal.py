"""The journal of a run: which steps are finished, so that a restart skips them.

Fetched files are keyed by URL and content digest, other steps by name.  Each
record is appended as one small Parquet write, which is there whole or not at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources import staging

SCHEMA = "step string, key string, digest string, path string, n_bytes long, finished_at timestamp"
FETCHED = "fetched"


@dataclass
class Journal:
    spark: SparkSession
    folder: str

    def _append(self, rows: DataFrame) -> None:
        rows.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(self.folder)

    def steps(self, step: str) -> DataFrame:
        """Finished records of a step."""
        if not staging.exists(f"{self.folder}/_SUCCESS"):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.folder).filter(F.col("step") == step)

    def fetched(self) -> DataFrame:
        """url, sha256, staged_path, n_bytes of every file that this run has staged."""
        columns = {"key": "url", "digest": "sha256", "path": "staged_path", "n_bytes": "n_bytes"}
        return self.steps(FETCHED).select(*[F.col(c).alias(n) for c, n in columns.items()]).dropDuplicates(["url", "sha256"])

    def record_fetched(self, files: DataFrame) -> None:
        """Add files (url, sha256, staged_path, n_bytes) that are not recorded yet."""
        new = files.join(self.fetched(), ["url", "sha256"], "left_anti")
        self._append(new.select(F.lit(FETCHED).alias("step"), F.col("url").alias("key"), F.col("sha256").alias("digest"), F.col("staged_path").alias("path"), "n_bytes"))

    def path_of(self, step: str) -> str | None:
        """What a named step left, null if it is not finished."""
        row = self.steps(step).agg(F.max_by("path", "finished_at")).first()
        return row[0]

    def record(self, step: str, path: str) -> str:
        self._append(self.spark.createDataFrame([(step, None, None, path, None)], "step string, key string, digest string, path string, n_bytes long"))
        return path
