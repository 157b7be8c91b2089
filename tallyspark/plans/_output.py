"""Output folders for jobs that write reports or tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyspark.session import run_dir


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` when given (it must not exist yet), else a new folder for this run
    inside the session's shared folder."""
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)
