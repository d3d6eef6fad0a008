"""Removal of long strings that occur earlier in the corpus.

Every 100-byte string is filed under an anchor, the smallest hash of the shorter strings
inside it, so all its occurrences share an anchor. Only stretches whose anchor occurs
twice are looked at further. Equal stretches are told by a hash. Where an anchor has
different stretches, their bytes are compared: per group of anchors, they get a Burrows-Wheeler
order, on which intervals of rows with a common prefix are expanded breadth first by
backward extension: common prefixes come out in order of length, and the expansion stops
at the minimum length. What is still undivided then is a repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import documents, mix64, ship_library
from meterflow.llm.shingles import running_hash
from meterflow.session import materialize, recorded_tables, remove_recorded, shuffles_freed

LENGTH = 100  # bytes of a string that may not repeat
INNER = 40  # bytes of the strings that serve as anchors
SLICE = 1 << 19  # bytes of texts handled at once
LONGEST_RUN = 256  # positions of a stretch
BITMAP_BITS = 26  # the bitmaps of repeated and of divided anchors have two to this power bits

BYTE_CODES = np.random.default_rng(9).integers(1, 1 << 63, 256, np.uint64)


class Stretches(NamedTuple):
    """Runs of positions with one anchor, in several texts laid end to end."""

    data: bytes
    at: np.ndarray  # where in data
    run: np.ndarray  # number of positions
    anchor: np.ndarray
    name: np.ndarray  # hash of the bytes
    text: np.ndarray  # index of the text
    start: np.ndarray  # where in that text

    def may_repeat(self) -> np.ndarray:
        """Which stretches may hold one string twice."""
        return np.array([_may_repeat_itself(self.data, a, r) for a, r in zip(self.at.tolist(), self.run.tolist())], bool)


def stretches(texts: Iterable[bytes]) -> Iterator[Stretches]:
    """All stretches, from about ``SLICE`` bytes of texts at a time."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text) - LENGTH + 1, SLICE):
            parts.append((i, start, text[start:start + SLICE + LENGTH - 1]))
            size += len(parts[-1][2])
            if size >= SLICE:
                yield _stretches(parts)
                parts, size = [], 0
    if parts:
        yield _stretches(parts)


def _stretches(parts: list[tuple[int, int, bytes]]) -> Stretches:
    text, start = (np.array([p[k] for p in parts]) for k in (0, 1))
    ends = np.cumsum([len(p[2]) for p in parts])
    begins = np.append(0, ends[:-1])
    joined = b"".join(p[2] for p in parts)
    data = np.frombuffer(joined, np.uint8)
    window = LENGTH - INNER + 1
    run, fall = running_hash(BYTE_CODES[data])
    inner = mix64((run[INNER:] - run[:-INNER]) * fall[:len(data) - INNER + 1])
    # The smallest of each window: a block's suffix joined with the next block's prefix.
    blocks = np.pad(inner, (0, -len(inner) % window), constant_values=np.uint64(2**64 - 1)).reshape(-1, window)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(inner) - window + 1
    least = np.minimum(since[:n], upto[window - 1:window - 1 + n])
    # Stretches begin with their text, and end where a string would reach into the next one.
    opens = np.diff(least, prepend=~least[:1]) != 0
    opens[begins] = True
    opens[ends[:-1] - LENGTH + 1] = True
    new = np.flatnonzero(opens)
    length = np.diff(new, append=n)
    part = np.searchsorted(begins, new, "right") - 1
    whole = new + LENGTH <= ends[part]
    new, length, part = new[whole], length[whole], part[whole]
    pieces = -(-length // LONGEST_RUN)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at, part = np.repeat(new, pieces) + LONGEST_RUN * nth, np.repeat(part, pieces)
    runs = np.minimum(LONGEST_RUN, np.repeat(new + length, pieces) - at)
    names = mix64((run[at + runs + LENGTH - 1] - run[at]) * fall[at])
    return Stretches(joined, at, runs, np.repeat(least[new], pieces), names, text[part], at - begins[part] + start[part])


def _may_repeat_itself(text: bytes, start: int, run: int) -> bool:
    """False only if no string occurs twice in the stretch: what all its strings share occurs once."""
    shared = text[start + run - 1:start + LENGTH]
    return run > LENGTH - INNER + 1 or text.find(shared, start + run, start + run + LENGTH - 1) >= 0


def repeat_groups(codes: np.ndarray, length: int) -> np.ndarray:
    """A number for every position; positions share it when ``length`` codes from there are equal.

    ``codes`` are below 512.
    """
    n = len(codes)
    padded = np.append(codes.astype(np.int64), np.zeros(8, np.int64))
    rank, width = np.zeros(n, np.int64), 7
    for k in range(width):
        rank = (rank << 9) | padded[k:k + n]
    while True:
        order = np.argsort(rank, kind="stable")
        ranked = rank[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(ranked, prepend=ranked[:1]) != 0)
        if width >= length:
            break
        after = np.append(rank[width:] + 1, np.zeros(min(width, n), np.int64))[:n]
        rank, width = rank * (n + 1) + after, 2 * width
    row = np.empty(n, np.int64)
    row[order] = np.arange(n)
    # The row of what follows a row's first code; neighbours with one first code span an interval.
    follows = row[np.minimum(order + 1, n - 1)]
    low, high = np.minimum(follows[:-1], follows[1:]), np.maximum(follows[:-1], follows[1:])
    divided = np.append(True, codes[order[1:]] != codes[order[:-1]])
    joined = np.flatnonzero(~divided)
    low, high = low[joined - 1], high[joined - 1]
    for _ in range(1, length):
        upto = np.cumsum(divided)
        split = upto[high] != upto[low]
        if not split.any():
            break
        divided[joined[split]] = True
        joined, low, high = joined[~split], low[~split], high[~split]
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(divided)
    return group


def _later_strings(frame: pd.DataFrame) -> pd.DataFrame:
    """The byte ranges of one group's texts whose strings occur earlier in the group."""
    frame = frame.sort_values(["doc_id", "text_key", "start"], ignore_index=True)
    sizes = frame["piece"].map(len).to_numpy() + 1
    codes = np.frombuffer(b"\0".join([*frame["piece"], b""]), np.uint8).astype(np.int64) + 1
    first = np.cumsum(sizes) - sizes
    codes[first + sizes - 1] = 0
    group = repeat_groups(codes, LENGTH)
    runs = frame["run"].to_numpy()
    owner = np.repeat(np.arange(len(frame)), runs)
    offset = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    # Texts are in corpus order, so the first position of a group is the one to keep.
    _, earliest = np.unique(group[first[owner] + offset], return_index=True)
    later = np.ones(len(owner), bool)
    later[earliest] = False
    place = np.flatnonzero(later)
    opens = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(owner[place], prepend=-1) != 0))
    begin, end = place[opens], place[np.append(opens[1:], len(place)) - 1] if len(place) else place
    at = frame.iloc[owner[begin]]
    return pd.DataFrame({"doc_id": at["doc_id"].to_numpy(), "text_key": at["text_key"].to_numpy(),
                         "start": at["start"].to_numpy() + offset[begin],
                         "end": at["start"].to_numpy() + offset[end] + LENGTH})


def _cut(text: bytes, ranges: list) -> tuple[int, int, bytes]:
    """Bytes removed, number of maximal ranges, and what is left."""
    kept, at, removed, spans = [], 0, 0, 0
    reach = -1
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if start > reach:
            kept.append(text[at:start])
            spans += 1
        removed += end - max(start, at) if end > at else 0
        reach = at = max(at, end)
    return removed, spans, b"".join([*kept, text[at:]])


def _repeated_ranges(keyed: DataFrame, group_rows: int) -> DataFrame:
    """``doc_id, text_key, ranges``: the byte ranges to remove from the texts that have any."""
    spark = keyed.sparkSession

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in stretches(batch.column(0).to_pylist()):
                # An anchor is divided, too, where one stretch may hold the same string twice.
                own = s.may_repeat()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(s.anchor, s.anchor[own]).view(np.int64)),
                     pa.array(np.append(s.name, ~s.name[own]).view(np.int64))], names=["anchor", "name"])

    # The low bits: an anchor is the least of many hashes, so its high ones are nearly always zeros.
    low = (1 << BITMAP_BITS) - 1
    bit = F.col("anchor").bitwiseAND(low)
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    words = (keyed.select("text").mapInArrow(anchors, "anchor long, name long").groupBy("anchor")
             .agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("least"), F.max("name").alias("most"))
             .filter("n > 1").select(bit.alias("bit"), (F.col("least") != F.col("most")).alias("divided"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(one).alias("repeated"), F.bit_or(F.when(F.col("divided"), one).otherwise(0)).alias("divided"))
             .toArrow())
    bitmaps = np.zeros((2, 1 << (BITMAP_BITS - 6)), np.uint64)
    for bitmap, name in zip(bitmaps, ("repeated", "divided")):
        bitmap[words.column("word").to_numpy()] = words.column(name).to_numpy().view(np.uint64)
    known = spark.sparkContext.broadcast(bitmaps)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in stretches(batch.column("text").to_pylist()):
                bits = s.anchor & np.uint64(low)
                repeated, divided = (known.value[:, bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1
                cut = [s.data[a:a + r + LENGTH - 1] if d else None for a, r, d in zip(
                    s.at[repeated].tolist(), s.run[repeated].tolist(), divided[repeated].tolist())]
                text = pa.array(s.text[repeated])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(text), batch.column("text_key").take(text), pa.array(s.start[repeated]),
                     pa.array(s.run[repeated]), pa.array(s.anchor[repeated].view(np.int64)),
                     pa.array(s.name[repeated].view(np.int64)), pa.array(cut, pa.binary())],
                    names=["doc_id", "text_key", "start", "run", "anchor", "name", "piece"])

    written: list[str] = []
    with recorded_tables(written):
        found = materialize(keyed.mapInArrow(
            pieces, "doc_id long, text_key long, start long, run long, anchor long, name long, piece binary"), "repeat_pieces")
        # The first of equal stretches brings its bytes along, so that no other piece is shuffled again.
        firsts = materialize(found.groupBy("anchor", "name").agg(
            F.min(F.struct("doc_id", "text_key", "start", "run", "piece")).alias("first"), F.count(F.lit(1)).alias("n")),
            "first_pieces")
        # A divided anchor's stretches are compared once each, where they occur first.
        shared = firsts.filter(F.col("first.piece").isNotNull())
        groups = max(1, shared.count() // group_rows)
        # Written by itself, so that the shuffled pieces are gone before the equal stretches are shuffled.
        partly = materialize(
            shared.select("first.*", F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("part"))
            .groupBy("part").applyInPandas(lambda frame: _later_strings(frame),
                                           "doc_id long, text_key long, start long, end long"), "divided_ranges")
    place = lambda of: F.struct(*[F.col(of + c) for c in ("doc_id", "text_key", "start")])
    repeated = firsts.filter("n > 1").select("anchor", "name", place("first.").alias("first"))
    wholly = (found.drop("piece").join(repeated, ["anchor", "name"]).filter(place("") != F.col("first"))
              .select("doc_id", "text_key", "start", (F.col("start") + F.col("run") + LENGTH - 1).alias("end")))
    # Written before the texts are shuffled, so that the stretches needn't stay on disk beside them.
    ranges = materialize(partly.unionByName(wholly).groupBy("doc_id", "text_key")
                         .agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "repeat_ranges")
    remove_recorded(spark, written)
    return ranges


def remove_repeats(docs: DataFrame, group_rows: int = 2_000) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    Removes each byte in a 100-byte string that starts earlier in the corpus, in order of
    ``doc_id`` and position; null ids come first, and texts with one id are ordered by a
    hash. Rows with equal id and text count as one document. Null texts are empty.
    """
    spark = docs.sparkSession
    ship_library(spark)
    keyed = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), F.xxhash64("text").alias("text_key"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    with shuffles_freed(spark):
        marks = _repeated_ranges(keyed, group_rows)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = [_cut(text, [] if ranges is None else ranges) for text, ranges in zip(frame["text"], frame["ranges"])]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_bytes": frame["text"].map(len),
                                **{c: [d[i] for d in done] for i, c in enumerate(("n_removed", "n_spans", "kept"))}})

    out = keyed.join(marks, ["doc_id", "text_key"], "left").select("doc_id", "text", "ranges").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def remove_corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once strings of 100 bytes that occur earlier are gone."""
    return remove_repeats(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
