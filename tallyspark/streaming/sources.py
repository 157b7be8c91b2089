"""Streaming readers for folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of ``folder`` (optionally only those matching ``file_glob``) as a stream,
    oldest first. ``max_files_per_trigger`` bounds the size of one micro-batch."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of one table in a data folder as a stream: ``<table>.parquet`` and the
    files ``<table>-<anything>.parquet`` that land there later, oldest first; each may be
    a folder of part files. The schema is read once, from the footer of the first file."""
    path = f"{data_dir.rstrip('/')}/{{{table}.parquet,{table}-*.parquet}}"
    return parquet_stream(spark, path, spark.read.parquet(path).schema, max_files_per_trigger=max_files_per_trigger)


def trigger_args(trigger: str | None) -> dict:
    """``None`` or ``"available_now"`` processes what has landed and stops; any other
    text is a processing-time interval such as ``"1 minute"`` for a long-running job."""
    if trigger in (None, "available_now"):
        return {"availableNow": True}
    return {"processingTime": trigger}
