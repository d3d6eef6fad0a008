"""Consumers grouped by the shape of their year, whatever their size."""

from __future__ import annotations

import re
from math import inf

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterflow.functions.text import theft_label
from meterflow.operators.readings import day_values
from meterflow.schemas import CONSUMER_ID, LABEL
from meterflow.session import materialize
from meterflow.sources.consumption import day_columns

GROUPS = 8
SEED = 42
MOST_MISPLACED = 0.01  # share of consumers that may lie nearer to another group's mean

Shape = list[float]


def year_shapes(consumers: DataFrame) -> DataFrame:
    """``cons_no, flag, shape``: a consumer's monthly means over their own mean.

    ``shape`` is NULL where a month has no present cell or the mean isn't above 0. Day columns end in their
    date, such as ``d_2025_01_31``.
    """
    months: dict[str, list[str]] = {}
    for day in day_columns(consumers):
        months.setdefault(re.search(r"(\d{4}_\d\d)_\d\d$", day)[1], []).append(day)
    present = [F.filter(day_values(days), lambda x: x.isNotNull()).alias(f"_{i}") for i, days in enumerate(months.values())]
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
    means = F.array(*[F.when(F.size(f"_{i}") > 0, total(f"_{i}") / F.size(f"_{i}")) for i in range(len(months))])
    level = F.col("level")
    return (consumers.select(CONSUMER_ID, theft_label(LABEL).alias(LABEL), *present)
            .select(CONSUMER_ID, LABEL, means.alias("means")).withColumn("level", total("means") / len(months))
            .select(CONSUMER_ID, LABEL, F.when((level > 0) & (level < inf), F.transform("means", lambda m: m / level)).alias("shape")))


def _distance(a: Column | str, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))


def _nearest(centres: list[Shape]) -> Column:
    """Distance and number, from 0, of the centre nearest to ``shape``; the first of equals."""
    return F.array_min(F.array(*[F.struct(_distance("shape", F.lit(c)).alias("distance"), F.lit(i).alias("group"))
                                 for i, c in enumerate(centres)]))


def _summary(shapes: DataFrame, centres: list[Shape], before: list[Shape]) -> dict[int, Row]:
    """Per group around ``centres``: size, theft rate, mean, its farthest shape, and how many were elsewhere ``before``."""
    rows = shapes.select(LABEL, "shape", _nearest(centres).alias("now"), _nearest(before)["group"].alias("was"))
    found = rows.groupBy("now.group").agg(
        F.count("*").alias("n"), (F.avg(LABEL) * 100).alias("theft_rate"),
        F.array(*[F.avg(F.col("shape")[i]) for i in range(len(centres[0]))]).alias("mean"),
        F.max(F.struct("now.distance", "shape")).alias("farthest"), F.count_if(F.col("was") != F.col("now.group")).alias("moved"))
    return {r.group: r for r in found.collect()}


def shape_groups(consumers: DataFrame, groups: int = GROUPS, seed: int = SEED) -> DataFrame:
    """``cons_no, flag, shape_group, distance, theft_rate`` for every consumer.

    Groups start from k-means and are then moved to their members' means until hardly anyone is nearer to
    another group. An empty group takes the shape that lies farthest from its own, so all groups have members
    if that many shapes differ. Consumers without a shape have no group. Only a row per group comes to the driver.
    """
    every = materialize(year_shapes(consumers), "year_shapes")
    shapes = every.filter(F.col("shape").isNotNull())
    if shapes.isEmpty():
        nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("shape_group", "int"), ("distance", "double"), ("theft_rate", "double"))]
        return every.select(CONSUMER_ID, LABEL, *nothing)
    fitted = KMeans(k=groups, seed=seed, featuresCol="shape").fit(shapes.select(array_to_vector("shape").alias("shape")))
    centres = [c.tolist() for c in fitted.clusterCenters()]
    centres += centres[:1] * (groups - len(centres))
    summary = _summary(shapes, centres, centres)
    while True:
        means = [summary[i].mean if i in summary else centres[i] for i in range(groups)]
        farthest = max(r.farthest for r in summary.values())
        # Means are rounded, so copies of one shape may lie a hair from it.
        refill = len(summary) < groups and farthest.distance > 1e-9
        if refill:
            means[min(set(range(groups)) - set(summary))] = farthest.shape
        after = _summary(shapes, means, centres)
        if not refill and sum(r.moved for r in after.values()) <= MOST_MISPLACED * sum(r.n for r in after.values()):
            break
        centres, summary = means, after
    group = F.col("near.group")
    own = lambda values: F.when(group.isNotNull(), F.array(*[F.lit(v) for v in values])[group])
    rates = [float(summary[i].theft_rate) if i in summary else 0.0 for i in range(groups)]
    near = every.withColumn("near", F.when(F.col("shape").isNotNull(), _nearest(centres)))
    return near.select(CONSUMER_ID, LABEL, (group + 1).alias("shape_group"), _distance("shape", own(means)).alias("distance"),
                       own(rates).alias("theft_rate"))
