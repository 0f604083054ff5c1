"""A landing folder for a stream of files, filled a given number of files at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.streaming.common import file_stream, read_log


class Landing:
    """Files ``(path, content)`` released to a stream in ascending order of path, each once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def release(self, files: DataFrame, count: int | None = None, files_written: int | None = None) -> None:
        """Land the first ``count`` (default: all) of ``files`` that have not landed before.

        ``files_written`` spreads them over that many files of the landing
        folder, of which a stream takes some per micro-batch.
        """
        files = files.select("path", "content")
        landed = read_log(self.spark, self.path)
        if landed is not None:
            files = files.join(landed.select("path"), "path", "left_anti")
        if count is not None:
            held_back = files.select("path").orderBy("path").offset(count).first()
            if held_back is not None:
                files = files.where(F.col("path") < held_back["path"])
        if files_written is not None:
            files = files.repartition(files_written)
        files.write.mode("append").parquet(self.path)

    def stream(self, files_per_trigger: int | None = 1) -> DataFrame:
        """What has landed, as a stream; a restart from its checkpoint goes on with what is new.

        Without ``files_per_trigger`` micro-batches are bounded by their bytes."""
        return file_stream(self.spark, "path string, content binary", self.path, files_per_trigger)
