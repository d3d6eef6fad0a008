"""Meters under theft suspicion, joined into hotspots where they lie close together.

Positions are points in space, filed in cubes so small that any two points of one cube are in
reach of each other. What is left to find out is which neighbouring cubes hold two points in reach;
the components of that graph of cubes are the hotspots.
"""

from __future__ import annotations

from itertools import product
from math import sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import zone_prefix
from meterflow.operators.components import connected_components
from meterflow.session import materialize

EARTH_KM = 6371
REACH_KM = 0.5
AXIS_BITS = 20  # of a cube's number, per axis
# Cubes further apart than two steps on any axis are out of reach. Half of the steps find each pair once.
STEPS = [step for d in product(range(-2, 3), repeat=3) if (step := (d[0] << 2 * AXIS_BITS) + (d[1] << AXIS_BITS) + d[2]) > 0]


def theft_suspects(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """``meter_id, lat, lng`` of every meter whose latest reading says theft.

    The position is the latest one inside the zone's box; meters without any are left out.
    ``readings`` are distinct and usable.
    """
    order = F.struct("ts", "reading_id")
    inside = F.col("lat").between(F.col("lat_min"), F.col("lat_max")) & F.col("lng").between(F.col("lng_min"), F.col("lng_max"))
    box = zones.select("prefix", "lat_min", "lat_max", "lng_min", "lng_max")
    last = readings.join(box, zone_prefix("meter_id") == F.col("prefix")).groupBy("meter_id").agg(
        F.max_by("status", order).alias("status"), F.max_by(F.struct("lat", "lng"), F.when(inside, order)).alias("at"))
    return last.filter((F.col("status") == "Theft") & F.col("at").isNotNull()).select("meter_id", "at.lat", "at.lng")


def _distance(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.sqrt(sum(((p[c] - q[c]) * (p[c] - q[c]) for c in "xyz"), F.lit(0.0)))


def hotspots(suspects: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """``suspects`` (``meter_id, lat, lng``) with their hotspot's lowest meter id and number of meters.

    Meters at most ``reach_km`` apart on the globe share a hotspot, directly or through others. ``reach_km`` is at
    least 0.03.
    """
    straight = 2 * EARTH_KM * sin(reach_km / 2 / EARTH_KM)
    edge = straight / 1.75  # a cube's diagonal is 1.73 edges
    lat, lng = F.radians("lat"), F.radians("lng")
    place = F.struct((EARTH_KM * F.cos(lat) * F.cos(lng)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lng)).alias("y"),
                     (EARTH_KM * F.sin(lat)).alias("z"))
    on_axis = lambda c: F.floor(F.col("p")[c] / edge) + (1 << AXIS_BITS - 1)
    cube = F.shiftleft(on_axis("x"), 2 * AXIS_BITS) + F.shiftleft(on_axis("y"), AXIS_BITS) + on_axis("z")
    # Written, since every later step reads it; suspects are few beside the readings they come from.
    placed = materialize(suspects.withColumn("p", place).withColumn("cube", cube), "suspects")
    points = placed.select("cube", "p").distinct()
    cubes = placed.groupBy("cube").agg(F.min("meter_id").alias("first"), F.count("*").alias("n"),
                                       F.struct(*[F.avg(f"p.{c}").alias(c) for c in "xyz"]).alias("centre"))
    hung = connected_components(_cubes_in_reach(points, cubes, straight))
    groups = cubes.join(hung, F.col("cube") == F.col("node"), "left").withColumn("component", F.coalesce("component", "cube"))
    named = groups.groupBy("component").agg(F.min("first").alias("hotspot"), F.sum("n").alias("meters"))
    by_cube = groups.select("cube", "component").join(named, "component").select("cube", "hotspot", "meters")
    return placed.join(by_cube, "cube").select("meter_id", "lat", "lng", "hotspot", "meters")


def _cubes_in_reach(points: DataFrame, cubes: DataFrame, straight: float) -> DataFrame:
    """Pairs ``a, b`` of cubes that hold two points at most ``straight`` apart.

    Of crowded cubes, the point of one that is nearest to the other's centre nearly always has a partner
    there, which costs one look at every point. Only the other pairs have their points compared with each other.
    """
    steps = F.explode(F.array(*[F.lit(s).cast("long") for s in STEPS]))
    pairs = (cubes.select(F.col("cube").alias("a"), steps.alias("step")).withColumn("b", F.col("a") + F.col("step"))
             .join(cubes.select(F.col("cube").alias("b"), "centre"), "b").select("a", "b", "centre"))
    of_a, of_b = (points.select(F.col("cube").alias(c), F.col("p").alias(f"p{c}")) for c in "ab")
    facing = pairs.join(of_a, "a").groupBy("a", "b").agg(F.min_by("pa", _distance("pa", "centre")).alias("pa"))
    tried = materialize(facing.join(of_b, "b").groupBy("a", "b").agg((F.min(_distance("pa", "pb")) <= straight).alias("near")),
                        "suspect_cubes")
    compared = (tried.filter(~F.col("near")).select("a", "b").join(of_a, "a").join(of_b, "b")
                .filter(_distance("pa", "pb") <= straight).select("a", "b").distinct())
    return tried.filter("near").select("a", "b").unionByName(compared)
