"""Raw meter telemetry as received: redelivered copies, late rows, text loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import trimmed_meter_id
from meterflow.sources.tables import read_table


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan ``meter_readings`` with its declared schema."""
    return read_table(spark, data_dir, "meter_readings")


def distinct_readings(readings: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per ``reading_id``, keeping only ``columns`` (all when none given).

    Redelivered readings are exact copies, so a full-row distinct over the kept
    columns is the same as keeping one row per id. It plans as a hash
    aggregation with map-side de-duplication on just the columns needed, which
    is cheaper than keeping the first row per id.
    """
    cols = list(columns) or readings.columns
    return readings.select(*cols).distinct()


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings with a non-blank meter id and a time; ``meter_id`` is trimmed, case kept."""
    return (readings.withColumn("meter_id", trimmed_meter_id("meter_id"))
            .filter((F.col("meter_id") != "") & F.col("ts").isNotNull()))


def read_readings_json(spark: SparkSession, path: str) -> DataFrame:
    """Scan reading documents exported as JSON lines, with the declared telemetry schema.

    Fields missing from a document read as NULL; the typed view then treats a
    missing or unparsable load as 0 and a missing status as ``''``.
    """
    from meterflow.schemas import METER_READINGS
    return (spark.read.schema(METER_READINGS).option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path))
