"""Near-duplicate join on word shingles by parity sketches.

Every shingle flips one bit of a text's sketch, so two sketches differ in at most as many
bits as the shingle sets differ in shingles. For texts of a size band, a similarity bounds
that difference by some d; of a sketch cut into more than d parts, all but d then agree with
that of every similar text. Long texts have far more parts than it takes to find one that
agrees: shingles fall into parts by hash, so ``FILED_PARTS`` of them miss a similar text with a
chance below one in a billion, and only those are filed. Texts that share a part are
compared exactly, first with one text per part, later only across groups that are still
apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import documents, mix64, ship_library
from meterflow.llm.shingles import shingle_sets
from meterflow.session import materialize

# At the least similarity a part of two similar sets agrees, and isn't empty, with a chance of
# 0.37 or more; that none of 48 does has a chance of 0.63 ** 48, or 2e-10.
FILED_PARTS = 48
SKETCH_WORDS = 16
# Rounds of leading texts go on while each finds a link for at least one in so many texts.
MERGING_SHARE = 50


def size_bands(n: int, percent: int) -> Iterator[tuple[int, int]]:
    """Numbers of parts, and how many of them must agree, under which a set of ``n`` shingles is filed.

    That of its own size band, and that of the next one if a similar set may lie there.
    Sets so small that only equal ones are similar need none.
    """
    low = 1
    while True:
        high = low + max(1, low // 2)  # sizes from low to high - 1
        if n < low and 100 * n < percent * low:
            return
        differing = 2 * (100 - percent) * (high - 1) // (100 + percent)
        if n < high and differing:
            agreeing = max(2, differing // 8)
            yield differing + agreeing, agreeing
        low = high


def sketch_keys(shingles: np.ndarray, parts: int, agreeing: int, filed_parts: int = FILED_PARTS) -> np.ndarray:
    """Hashes of the non-empty sketch parts; of every pair of empty ones, too, if there are many.

    Two sets that agree in at least ``agreeing`` parts, 2 or more, share at least one such key.
    Of more than ``filed_parts`` parts only so many are hashed.
    """
    part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    if parts > filed_parts:
        # Shingles are in ascending order, and so are their parts.
        filed = np.searchsorted(part, np.uint64(filed_parts))
        part, shingles = part[:filed], shingles[:filed]
        if not filed:
            return part
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
    # A part has 2**32 bits; the XOR of its set bits' codes stands for it, as bits flipped twice cancel.
    sketch = np.bitwise_xor.reduceat(mix64(shingles & np.uint64(0xFFFFFFFF)), starts)
    name = lambda p: mix64(p.astype(np.uint64) + np.uint64(parts << 32))
    keys = mix64(sketch ^ name(part[starts]))
    empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part)
    if parts <= filed_parts and len(empty) >= agreeing:
        i, j = np.triu_indices(len(empty), 1)
        keys = np.append(keys, mix64(name(empty[i]) * np.uint64(3) + name(empty[j])))
    return keys


def small_sketch(shingles: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """The parity of the shingles in each of ``64 * words`` bits."""
    sketch = np.zeros(words, np.uint64)
    np.bitwise_xor.at(sketch, shingles % np.uint64(words), np.uint64(1) << ((shingles >> np.uint64(20)) & np.uint64(63)))
    return sketch.view(np.int64)


def _map_sets(df: DataFrame, width: int, keep: list[str], schema: str, describe) -> DataFrame:
    """``keep`` columns and what ``describe`` makes of every text's shingle set."""
    ship_library(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(zip(*map(describe, shingle_sets(batch.column("text"), width)))) or [[]] * schema.count(",")
            kept = [batch.column(c) for c in keep]
            types = [pa.list_(pa.int64()) if "array" in field else pa.int64() for field in schema.split(",")]
            yield pa.RecordBatch.from_arrays(
                [*kept, *[pa.array(m, t) for m, t in zip(made, types)]],
                names=[*keep, *[field.split()[0] for field in schema.split(",")]])

    kept = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in keep)
    return df.select(*keep, "text").mapInArrow(run, f"{kept}, {schema}")


def components(links: DataFrame) -> DataFrame:
    """``node, group`` of every node of ``links`` (``a, b``): the smallest node that links lead to."""
    both = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")),
                         "groups")
    while True:
        near = (both.join(groups, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near")))
        low = (groups.join(near, F.col("node") == F.col("a"))
               .select("node", F.col("group").alias("old"), F.least("group", "near").alias("via")))
        jump = groups.select(F.col("node").alias("via"), F.col("group").alias("far"))
        new = materialize(low.join(jump, "via").select("node", "old", F.least("via", "far").alias("group")), "groups")
        groups = new.drop("old")
        if new.filter(F.col("old") != F.col("group")).isEmpty():
            return groups


def _divided(parts: DataFrame, column: str, *more: Column) -> DataFrame:
    """The rows of keys under which ``column`` has several values, beside ``more`` aggregates of their key.

    A join rather than a window, as one key may hold a large share of the rows.
    """
    several = (parts.groupBy("key").agg(F.min(column).alias("least"), F.max(column).alias("most"), *more)
               .filter(F.col("least") != F.col("most")).drop("least", "most"))
    return parts.join(several, "key")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, filed_parts: int = FILED_PARTS) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two texts link when their common shingles are at least ``percent`` of all shingles of
    both. ``component_id`` is the smallest id that links lead to; a text without words is
    linked with nothing. ``text_key`` is a hash of the text. With ``filed_parts`` as high as the
    number of a text's parts, which grows with its length, no link can be missed.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def describe(s: np.ndarray) -> tuple[int, int, np.ndarray]:
        keys = [sketch_keys(s, *p, filed_parts) for p in size_bands(len(s), percent)] if len(s) else []
        return (len(s), xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63),
                np.concatenate(keys or [np.zeros(0, np.uint64)]).view(np.int64))

    marks = materialize(_map_sets(keyed, width, ["doc_id", "text_key"],
                                  "n_shingles long,set_key long,keys array<long>", describe), "shingle_marks")
    # Texts with one shingle set are one node from here on.
    nodes = (marks.filter(F.size("keys") > 0).groupBy("set_key")
             .agg(F.first("keys").alias("keys"), F.min(F.struct("doc_id", "text_key")).alias("text")))
    filed = nodes.select(F.explode("keys").alias("key"), F.col("set_key").alias("node"))
    shared = materialize(_divided(filed, "node").select("key", "node", F.col("node").alias("group")), "shared_parts")
    groups = shared.select("node", "group").distinct()
    wanted = (groups.join(marks, F.col("node") == F.col("set_key"))
              .groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("t")).select("node", "t.*"))
    same = wanted["doc_id"].eqNullSafe(keyed["doc_id"]) & (wanted["text_key"] == keyed["text_key"])
    chosen = keyed.join(wanted, same).select("node", "text")
    sets = materialize(_map_sets(chosen, width, ["node"], "shingles array<long>,sketch array<long>",
                                 lambda s: (s.view(np.int64), small_sketch(s))),
                       "shingle_sets")

    def merged(pairs: DataFrame) -> tuple[int, DataFrame]:
        """The number of links among ``pairs``, and new names for the groups that they join.

        ``pairs`` has ``a, b`` and their groups. Written first, few pairs have a known size, and Spark
        sends them to the sets instead of shuffling those.
        """
        pairs = materialize(pairs, "candidate_pairs")
        side = lambda name: pairs.join(sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}")), name)
        common = F.size(F.array_intersect("of_a", "of_b"))
        links = materialize(
            side("a").join(side("b").select("a", "b", "of_b"), ["a", "b"])
            .select("group_a", "group_b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
            .filter(100 * F.col("common") >= percent * (F.col("total") - F.col("common")))
            .select(F.least("group_a", "group_b").alias("a"), F.greatest("group_a", "group_b").alias("b")), "group_links")
        return links.count(), components(links.distinct()).toDF("old", "new")

    def renamed(df: DataFrame, names: DataFrame) -> DataFrame:
        return df.join(names, F.col("group") == F.col("old"), "left").withColumn(
            "group", F.coalesce("new", "group")).drop("old", "new")

    sketches = sets.select("node", "sketch", F.size("shingles").alias("n"))

    def may_link(a: str, b: str) -> Column:
        # Sketches differ in no more bits than the sets in shingles. Written out, the sum is compiled.
        bits = sum((F.bit_count(F.col(f"{a}sketch")[i].bitwiseXOR(F.col(f"{b}sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
        return (100 + percent) * bits <= (100 - percent) * (F.col(f"{a}n") + F.col(f"{b}n"))

    # First each text is compared with the text that leads a part they share. The same few texts lead
    # most parts of a group of near copies. That goes on while it joins a fair share of them.
    turn = joined = texts = 0
    while turn == 0 or MERGING_SHARE * joined > texts:
        leader = F.min_by(F.struct("node", "group"), F.xxhash64(F.lit(turn), "node"))
        # Only parts whose texts are still in several groups can hold a link that matters.
        shared = materialize(_divided(shared, "group", leader.alias("c")), "shared_parts")
        stars = (shared.filter(F.col("c.group") != F.col("group"))
                 .select(F.col("c.node").alias("a"), F.col("node").alias("b"), F.col("c.group").alias("group_a"),
                         F.col("group").alias("group_b")).distinct())
        of = lambda side: sketches.select(*[F.col(c).alias(f"{side}_{c}") for c in sketches.columns])
        pairs = stars.join(of("a"), F.col("a") == F.col("a_node")).join(of("b"), F.col("b") == F.col("b_node"))
        joined, names = merged(pairs.filter(may_link("a_", "b_")).select("a", "b", "group_a", "group_b"))
        groups, shared, turn = materialize(renamed(groups, names), "groups"), renamed(shared.drop("c"), names), turn + 1
        texts = groups.count()
    # What is left is compared with every text of another group under a shared part.
    sketched = _divided(shared, "group").join(sketches, "node")
    other = sketched.select(*[F.col(c).alias(f"b_{c}") for c in sketched.columns])
    pairs = sketched.join(other, (F.col("key") == F.col("b_key")) & (F.col("node") < F.col("b_node")) & (
        F.col("group") != F.col("b_group")) & may_link("", "b_")).select(
        F.col("node").alias("a"), F.col("b_node").alias("b"), F.col("group").alias("group_a"), F.col("b_group").alias("group_b"))
    groups = renamed(groups, merged(pairs.distinct())[1])
    lowest = marks.groupBy("set_key").agg(F.min("doc_id").alias("lowest"))
    named = lowest.join(groups, F.col("set_key") == F.col("node"), "left").withColumn(
        "group", F.coalesce("group", "set_key"))
    first = named.groupBy("group").agg(F.min("lowest").alias("component_id"))
    by_set = named.join(first, "group").select("set_key", "component_id")
    return marks.join(by_set, "set_key").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of every group of near duplicates, columns unchanged.

    The one with the smallest id stays. Documents without words all stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"))
    spare = found.filter(F.col("n_shingles") > 0)
    # One hash of id and text, null ids included, so that the join and the removal of repeated rows share a shuffle.
    key = lambda text_key: F.xxhash64(F.col("doc_id").isNull(), "doc_id", text_key)
    firsts = (spare.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key")).alias("kept")).select("kept.*")
              .select(key("text_key").alias("key")).distinct())
    keyed = docs.select(F.struct("*").alias("doc"), key(F.xxhash64("text")).alias("key"))
    kept = keyed.join(firsts, "key").dropDuplicates(["key"])
    wordless = keyed.filter(~F.coalesce(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return kept.select("doc.*").unionByName(wordless.select("doc.*"))


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(documents(spark, data_dir), width=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
