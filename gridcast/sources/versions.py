"""Tables whose parts are replaced as a whole while others read them.

The rows of a new version go to a folder of their own. Once they are all
written, one small file names that folder, so a reader sees a version whole
or not at all, and an attempt that fails midway is never seen. Replaced
versions stay where they are until their owner clears the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """Rows in named parts (``part``, one by default), each at its newest complete version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def newest(self) -> dict[str, tuple[int, str]]:
        """Per part, its newest complete version and the folder that holds it."""
        try:
            named = self.spark.read.parquet(f"{self.path}/versions")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return {}
            raise
        return {r["part"]: (r["v"]["version"], r["v"]["folder"]) for r in named.groupBy("part").agg(F.max(F.struct("version", "folder")).alias("v")).collect()}

    def version(self) -> int:
        """The number of the newest complete version, -1 for a table without any."""
        return max((v for v, _ in self.newest().values()), default=-1)

    def read(self, parts: list[str] | None = None) -> DataFrame | None:
        """Current rows of all or some parts; None if there are none yet."""
        paths = [f"{self.path}/rows/{folder}/part={part}" for part, (_, folder) in self.newest().items() if parts is None or part in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, rows: DataFrame, version: int, part: Column | None = None) -> None:
        """Replace every part that has rows in ``rows`` by them, as ``version``."""
        folder = uuid.uuid4().hex
        written = rows.withColumn("part", F.lit("all") if part is None else part)
        written.write.partitionBy("part").parquet(f"{self.path}/rows/{folder}")
        parts = self.spark.read.schema(written.schema).parquet(f"{self.path}/rows/{folder}").select("part").distinct()
        named = parts.select("part", F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
        named.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
