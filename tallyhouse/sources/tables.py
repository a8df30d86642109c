"""Reading named Parquet input tables from a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; fails if it is absent."""
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read ``<folder>/<name>.parquet``, or None when the table does not exist."""
    try:
        return spark.read.parquet(table_path(folder, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return None
        raise
