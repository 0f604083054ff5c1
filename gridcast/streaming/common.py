"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Bytes of files that a micro-batch takes. Each one costs some seconds whatever
# it holds, so a backlog of many small files is not taken one by one.
BATCH_BYTES = 512 << 20


def file_stream(spark: SparkSession, schema, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` as a stream: ``BATCH_BYTES`` of them per
    micro-batch (one file at least), or a given number of files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def stream_source_path(path: str) -> str:
    """A glob matching ``path`` itself, so a single-file table or a folder of
    landed files can both be read as a file stream."""
    return path[:-1] + f"[{path[-1]}]" if path and path[-1] not in "/]" else path


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
