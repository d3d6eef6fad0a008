"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is as long as the corpus and made of equal blocks of words. Blocks go to
sources by the highest quotients target / (2 * blocks + 1), so every shard of the
mix has an integer quota of blocks per source. A source then gives the blocks at the
front of its documents in seeded order, starting over when it runs out.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.common import GAP, WORD, documents, set_aside
from meterflow.session import materialize


def share_out(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Split the sum of ``sizes`` by ``weights``, none above ``most`` times its own size.

    What a capped source can't take is shared among the others by weight.
    """
    targets: dict[int, float] = {}
    left = float(sum(sizes))
    while len(targets) < len(sizes):
        free = [i for i in range(len(sizes)) if i not in targets]
        per_weight = left / sum(weights[i] for i in free)
        above = [i for i in free if per_weight * weights[i] > most * sizes[i]]
        for i in above:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        if not above:
            targets.update({i: per_weight * weights[i] for i in free})
    return [targets[i] for i in range(len(sizes))]


def sainte_lague(targets: list[float], seats: int, most: list[int]) -> list[int]:
    """Seats per party by the highest quotients target / (2 * seats + 1), up to ``most`` each.

    Starts at a divisor so large that all its seats are certain, then gives out the
    few left one by one. More seats never take one away from a party.
    """
    total = sum(targets)
    given = [0] * len(targets)
    if total and seats > len(targets):
        divisor = total / (seats - len(targets) / 2)
        given = [min(m, int(t / divisor + 0.5)) for t, m in zip(targets, most)]
    queue = [(-t / (2 * g + 1), i) for i, (t, g, m) in enumerate(zip(targets, given, most)) if t and g < m]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        given[i] += 1
        if given[i] < most[i]:
            heapq.heappush(queue, (-targets[i] / (2 * given[i] + 1), i))
    return given


def _order(seed: int) -> Column:
    """Where a record stands in its source."""
    return F.xxhash64(F.lit(seed), "tie")


def mix_records(records: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3,
                block_words: int = 32, shards: int = 8, seed: int = 11) -> DataFrame:
    """How much of each record the mix takes.

    ``records`` has ``source``, ``size`` (words) and ``tie`` (a hash that tells records
    apart); sources take ``weights`` in turn, in code point order with null last. Adds
    ``source_size``, ``target``, ``passes`` (whole copies taken), ``part`` (words taken
    from the front for one more, partial copy), ``taken`` and ``shards`` (the shard in
    which each copy starts). One row per source and shard reaches the driver. Records
    without words take nothing; no input rows give no rows.
    """
    spark = records.sparkSession
    others = [c for c in records.columns if c not in ("source", "size", "tie")]
    rows = materialize(records.select("source", "size", "tie", _order(seed).alias("order"), F.struct(
        F.lit(None).cast("int").alias("none"), *[F.col(f"`{c}`").alias(f"other_{i}") for i, c in enumerate(others)]).alias("others")), "mixing")
    named = ["source", "size", "tie", *[F.col(f"others.other_{i}").alias(c) for i, c in enumerate(others)]]
    totals = sorted(((r[0], r[1] or 0, r[2]) for r in rows.groupBy("source").agg(
        F.sum("size"), F.count(F.lit(1))).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    if not totals:
        return rows.select(*named, *[F.lit(None).cast(t).alias(c) for c, t in (
            ("source_size", "long"), ("target", "double"), ("passes", "long"), ("part", "long"),
            ("taken", "long"), ("shards", "array<int>"))])
    sizes = [size for _, size, _ in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    blocks = [max(1, round(size / block_words)) for size in sizes]
    seats, caps = round(sum(sizes) / block_words), [most * b for b in blocks]
    # Cumulative quotas: a shard's own quota is the step between two of them.
    quotas = [sainte_lague(targets, seats * (k + 1) // shards, caps) for k in range(shards)]
    plan = [(name, i, size, targets[i], [q[i] * size // blocks[i] for q in quotas])
            for i, (name, size, _) in enumerate(totals)]
    sources = spark.createDataFrame(
        plan, "name string, source_no int, source_size long, target double, ends array<long>")
    # A source's running word count is built from many small stretches, as it may hold most records.
    bits = max(8, (sum(n for _, _, n in totals) // 20_000).bit_length())
    rows = (rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("stretch", F.shiftright("order", 64 - bits)))
    before = (rows.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(Window.partitionBy("source_no").orderBy("stretch"))
                          - F.col("words")).drop("words"))
    inside = Window.partitionBy("source_no", "stretch").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    start, end, size = F.col("start"), F.element_at("ends", -1), F.col("size")
    # A source without words gives nothing, however often it is read.
    whole = F.when(F.col("source_size") > 0, F.expr("element_at(ends, -1) div nullif(source_size, 0)")).otherwise(0)
    rest = end - whole * F.col("source_size")
    return (rows.withColumn("upto", F.sum("size").over(inside)).join(before, ["source_no", "stretch"])
            .withColumn("start", F.col("before") + F.col("upto") - size)
            .withColumn("passes", F.when(size > 0, whole + (start + size <= rest).cast("long")).otherwise(0))
            .withColumn("part", F.when((start < rest) & (rest < start + size), rest - start).otherwise(F.lit(0)))
            .withColumn("taken", F.col("passes") * size + F.col("part"))
            .withColumn("shards", F.when(F.col("taken") > 0, F.transform(
                F.sequence(F.lit(0), F.col("passes") + (F.col("part") > 0).cast("long") - 1),
                lambda copy: F.size(F.filter("ends", lambda e: e <= start + copy * F.col("source_size")))))
                .otherwise(F.array().cast("array<int>")))
            .select(*named, "source_size", "target", "passes", "part", "taken", "shards"))


def _measures() -> tuple[Column | str, ...]:
    """What ``mix_records`` needs to know of a document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("tie")


def mixed_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: a document once for every copy taken, all its columns kept.

    At most one document per source gives a partial copy, the first words of its text with
    the gaps between them. Only sizes and hashes are ordered; where a source's share
    ends is then looked up for each text. Rows that are equal in all columns are treated alike, null
    and blank texts take no part.
    """
    rows, restore = set_aside(docs, *_measures(), F.col("text").alias("whole"))
    ends = (mix_records(rows.select("source", "size", "tie"), seed=seed).filter("size > 0").withColumn("order", _order(seed))
            .groupBy("source").agg(F.min("passes").alias("fewest"), F.max(F.struct("passes", "order")).alias("last"),
                                   F.max(F.struct("part", "order")).alias("cut")))
    # Written, the few rows have a known size, so that Spark can send them to the texts.
    ends = materialize(ends.withColumnRenamed("source", "name"), "source_ends")
    order = _order(seed)
    full = F.col("fewest") + ((F.col("last.passes") > F.col("fewest")) & (order <= F.col("last.order"))).cast("long")
    is_cut = (F.col("cut.part") > 0) & (order == F.col("cut.order"))
    mix = rows.filter("size > 0").join(ends, F.col("source").eqNullSafe(F.col("name"))).select(
        "*", full.alias("full"), F.when(is_cut, F.col("cut.part")).otherwise(0).alias("part"))
    lead = F.array_join(F.slice(F.regexp_extract_all("whole", F.lit(f"({WORD}{GAP[:-1]}*)"), F.lit(1)),
                                1, F.col("part").cast("int")), "")
    copies = F.when(F.col("full") + F.col("part") > 0, F.sequence(F.lit(1), F.col("full") + (F.col("part") > 0).cast("long")))
    text = F.when(F.col("copy") <= F.col("full"), F.col("whole")).otherwise(lead)
    return restore(mix.withColumn("copy", F.explode(copies)), text=text)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    return mix_records(documents(spark, data_dir).select("doc_id", *_measures())).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")
