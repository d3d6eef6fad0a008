"""Data-quality counts for raw telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import is_number_text, zone_prefix

STATUSES = ("Normal", "Theft", "Fault")


def telemetry_validation(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """One row of counts: rows, readings, redeliveries and per-reading problems.

    All but ``rows`` count distinct readings once each. A zone is known when the
    trimmed meter id's prefix names a zone; ``outside_zone`` needs a known zone
    and both coordinates, with the box edges counting as inside.
    """
    # One scan: copies collapse in a group-by over the whole row that also counts them.
    r = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    z = zones.select(F.col("prefix").alias("_zp"), "lat_min", "lat_max", "lng_min", "lng_max")
    j = r.join(z, zone_prefix(F.col("meter_id")) == F.col("_zp"), "left")
    known = F.col("_zp").isNotNull()
    both = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    inside = (F.col("lat").between(F.col("lat_min"), F.col("lat_max"))
              & F.col("lng").between(F.col("lng_min"), F.col("lng_max")))
    blank = F.col("meter_id").isNull() | (F.trim("meter_id") == "")
    counts = j.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(blank).alias("null_meter"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("current_load").isNull()).alias("null_load"),
        F.count_if(F.col("current_load").isNotNull() & ~is_number_text("current_load"))
        .alias("bad_load"),
        F.count_if(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)))
        .alias("unknown_status"),
        F.count_if(F.col("lat").isNull() | F.col("lng").isNull()).alias("missing_coords"),
        F.count_if((F.col("lat") == 0) & (F.col("lng") == 0)).alias("zero_coords"),
        F.count_if(~known).alias("unknown_zone"),
        F.count_if(known & both & ~inside).alias("outside_zone"))
    out = counts
    cols = ["rows", "readings"]
    return out.select(*[F.col(c).cast("bigint") for c in cols],
                      (F.col("rows") - F.col("readings")).cast("bigint").alias("redelivered"),
                      *[F.col(c).cast("bigint") for c in (
                          "null_meter", "null_ts", "null_load", "bad_load", "unknown_status",
                          "missing_coords", "zero_coords", "unknown_zone", "outside_zone")])
