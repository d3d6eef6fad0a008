"""Sharding by sampled splitters: shards of nearly equal bytes along key ranges.

Every record gets a 64-bit key whose high bits come from its group and whose low
bits come from the record, so equal texts are neighbours in key order and a group
of any size can still be cut. Size-weighted samples of the keys give quantile
boundaries; ranges that turn out overfull, as counted over all records, are cut
again with denser samples. The ranges are then packed into shards, largest first.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.draws import keyed_uniform
from meterflow.llm.common import documents, range_of
from meterflow.session import materialize

# The low bits of a key tell the records of one group apart.
RECORD_BITS = 24


def quantile_bounds(samples: list[tuple[int, float]], parts: int) -> list[int]:
    """Keys that cut weighted samples into ``parts`` runs of nearly equal weight."""
    samples = sorted(samples)
    total = sum(w for _, w in samples)
    bounds, part = [], 1
    for (key, _), run in zip(samples, accumulate(w for _, w in samples)):
        if run >= part * total / parts and part < parts:
            bounds.append(key)
            part = int(run * parts / total) + 1
    return bounds


def _sample(keyed: DataFrame, expected: float, seed: int) -> list[tuple[int, int, float]]:
    """``range, key, weight`` of about ``expected`` records, drawn in proportion to weight."""
    rate = F.col("weight") * expected
    return [tuple(r) for r in keyed.filter(keyed_uniform(seed, "splitter", "key") < rate)
            .select("part", "key", F.greatest(rate, F.lit(1.0))).collect()]


def shard_records(records: DataFrame, size: Column, group: Column, shards: int = 8,
                  ranges_per_shard: int = 256, samples_per_range: int = 16, seed: int = 7) -> DataFrame:
    """``record`` (a struct of the input row), ``shard`` and ``slot`` for every row.

    ``size`` is what the shards share out evenly and must be positive. Rows with an
    equal ``group`` stay together unless the group overfills a range. Slots run from
    0 without gaps in each shard. The driver holds about ``shards * ranges_per_shard
    * samples_per_range`` sampled keys. An empty input gives no rows; repeated rows
    are placed one by one.
    """
    low = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << RECORD_BITS))
    high = F.shiftleft(F.shiftright(F.xxhash64(group), RECORD_BITS), RECORD_BITS)
    rows = materialize(records.select(F.struct("*").alias("record"), size.cast("long").alias("size"),
                                      high.bitwiseOR(low).alias("key")), "sharding")
    n, total = rows.agg(F.count(F.lit(1)), F.sum("size")).first()
    ranges = shards * ranges_per_shard
    # A range is full by bytes or by rows, so that no task gets too many small records.
    weighted = rows.withColumn("weight", (F.col("size") / F.lit(float(total or 1)) + 1 / max(n, 1)) / 2)
    first = _sample(weighted.withColumn("part", F.lit(0)), ranges * samples_per_range, seed)
    whole_groups = [((key >> RECORD_BITS) << RECORD_BITS, w) for _, key, w in first]
    bounds = sorted(set(quantile_bounds(whole_groups, ranges)))
    while True:
        parted = weighted.withColumn("part", range_of(F.col("key"), bounds))
        totals = parted.groupBy("part").agg(F.sum("weight").alias("weight"), F.sum("size").alias("size"),
                                            F.count(F.lit(1)).alias("n"), F.min("key").alias("lo"),
                                            F.max("key").alias("hi")).collect()
        overfull = {t.part: t.weight for t in totals if t.weight > 4 / ranges and t.lo < t.hi}
        inside = parted.filter(F.col("part").isin(list(overfull)))
        by_part: dict[int, list[tuple[int, float]]] = {p: [] for p in overfull}
        if overfull:
            seed += 1
            for part, key, w in _sample(inside, 4 * ranges * samples_per_range, seed):
                by_part[part].append((key, w))
        new = {b for p, s in by_part.items() for b in quantile_bounds(s, int(overfull[p] * ranges) + 1)}
        if not new - set(bounds):
            break
        bounds = sorted(new | set(bounds))
    loads, placed, filled = [(0, s) for s in range(shards)], [], [0] * shards
    for t in sorted(totals, key=lambda t: (-t["size"], t.part)):
        load, shard = heapq.heappop(loads)
        placed.append((t.part, shard, filled[shard]))
        filled[shard] += t.n
        heapq.heappush(loads, (load + t["size"], shard))
    plan = records.sparkSession.createDataFrame(placed, "part int, shard int, first long")
    order = Window.partitionBy("part").orderBy("key")
    return (parted.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(plan), "part")
            .select("record", "shard", (F.col("first") + F.col("place")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; the shards hold nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("group"))
    return shard_records(rows, F.col("size"), F.col("group")).select(
        "record.doc_id", "record.size", "record.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
