"""Declared-schema scans of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.schemas import TABLES
from meterflow.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
