"""Document fingerprints from closed syncmers.

A syncmer is a run of short units, about a syllable each, whose smallest inner pair of units,
by hash, lies at one of its ends. Whether a run is chosen depends on its own units alone, so an
edit elsewhere never moves the anchors, and the anchors of two texts match wherever the texts do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.common import computed, documents, range_of

# Units in an anchor; it holds one pair of units less.
ANCHOR_UNITS = 8
# A unit ends after a vowel, a digit, a sign or any letter beyond a to z, before white space, and
# after eight consonants. So its ends depend on the text beside them, with or without spaces.
CONSONANTS = "b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z"
UNIT = rf"[{CONSONANTS}]{{0,7}}+[^{CONSONANTS}\x20\x09-\x0D]|[{CONSONANTS}]{{1,8}}"


def with_anchors(docs: DataFrame, text: str, anchors: str) -> DataFrame:
    """``docs`` with the hashes of the text's syncmers, in text order, as an array column.

    Both ends of a text are padded with the smallest pairs, so its first and last two units
    are always in an anchor and even an empty text has one. Null counts as empty.
    """
    seen = computed(docs, _units=F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)))
    last = ANCHOR_UNITS - 2
    padding = F.array_repeat(F.lit(-2**63), last - 1)
    unit = lambda i: F.get("_units", i)
    pairs = F.transform(F.sequence(F.lit(-1), F.size("_units") - 1), lambda i: F.xxhash64(unit(i), unit(i + 1)))
    seen = computed(seen, _pairs=F.concat(padding, pairs, padding))
    pair = lambda i: F.get("_pairs", i)
    ends = F.transform(F.sequence(F.lit(0), F.size("_pairs") - last - 1), lambda i: F.least(pair(i), pair(i + last)))

    def anchor(end: Column, i: Column) -> Column:
        smallest = pair(i + 1) >= end
        for k in range(2, last):
            smallest &= pair(i + k) >= end
        return F.when(smallest, F.xxhash64(*[pair(i + k) for k in range(0, last + 1, 2)]))

    seen = computed(seen, _ends=ends)
    return computed(seen, **{anchors: F.array_compact(F.transform("_ends", anchor))}).drop("_units", "_pairs", "_ends")


def likeness(a: str, b: str) -> Column:
    """Shared anchors as a part of all anchors of both texts, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def written(anchors: str) -> Column:
    """The fingerprint as text: eight hexadecimal digits for every anchor."""
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_next(docs: DataFrame, prepare: Callable[[DataFrame], DataFrame], rows_per_range: int = 2000) -> DataFrame:
    """``prepare(docs)`` with ``next``, a struct of the following row in descending ``doc_id`` order.

    The first row follows the last. Null ids come last; rows with one id are ordered by a
    hash of their text. Ranges of ids are ordered one by one, and each gets the first row
    of the range behind it as a guest.
    """
    spark = docs.sparkSession
    keyed = docs.withColumn("_tie", F.xxhash64("text"))
    ranges = max(256, docs.count() // rows_per_range)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    keyed = keyed.withColumn("_range", F.when(F.col("doc_id").isNull(), -1).otherwise(range_of(F.col("doc_id"), cuts)))
    firsts = sorted(tuple(r) for r in keyed.groupBy("_range").agg(F.max(F.struct("doc_id", "_tie")).alias("first"))
                    .select("_range", "first.doc_id", "first._tie").collect())
    guests = spark.createDataFrame([(host[0], doc_id, tie) for (_, doc_id, tie), host in
                                    zip(firsts, firsts[1:] + firsts[:1])], "host int, id long, tie long")
    visiting = (keyed.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("_tie") == F.col("tie")))
                .withColumn("_range", F.col("host")).drop("host", "id", "tie").withColumn("_guest", F.lit(True)))
    # Dealt out first, so that only the input's columns travel.
    rows = prepare(keyed.withColumn("_guest", F.lit(False)).unionByName(visiting).repartition("_range"))
    row = F.struct(*[c for c in rows.columns if c not in ("_tie", "_range", "_guest")])
    order = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last("doc_id"), F.desc("_tie"))
    return (rows.withColumn("next", F.lead(row).over(order)).filter(~F.col("_guest"))
            .drop("_tie", "_range", "_guest"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's second half is replaced by the beginning of the next document.
    """
    docs = with_next(documents(spark, data_dir).select("doc_id", "text"),
                     lambda rows: with_anchors(rows, "text", "anchors"))
    text, other = F.coalesce("text", F.lit("")), F.coalesce("next.text", F.lit(""))
    n = F.length(text)
    half = F.floor(n / 2).cast("int")
    edited = computed(docs, edited=F.concat(F.substr(text, F.lit(1), n - half), F.substr(other, F.lit(1), half)),
                      next_anchors=F.col("next.anchors")).drop("next")
    both = with_anchors(edited, "edited", "edited_anchors")
    return both.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       written("anchors").alias("fingerprint"), written("edited_anchors").alias("edited_fingerprint"),
                       likeness("anchors", "edited_anchors").alias("near_edited"),
                       likeness("anchors", "next_anchors").alias("near_next"))
