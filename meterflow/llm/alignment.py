"""Which tokens of two tokenizers cover the same bytes, counted over a corpus.

A text's two token sequences are cut where tokens of both end at one byte. Most groups
then hold one token of each. For those, an array that maps every id of the first vocabulary
to the id with the same bytes in the second names the pair, so they are counted in a
vector of the vocabulary's length. Only the pairs of other groups are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.bpe import SPLIT_PATTERN
from meterflow.llm.common import documents, ship_library
from meterflow.session import materialize

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes.

    Printable Latin-1 characters stand for themselves, the other bytes in ascending order
    for the characters from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers, the bytes of their tokens, and which tokens of the two are the same bytes."""

    def __init__(self, first: bytes, second: bytes):
        letters = byte_letters()
        file = json.loads(first)
        special = {t["content"] for t in file["added_tokens"]}
        # Merges are learned in the order of ids, so a token's id is its rank.
        ranks = {bytes(letters[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b, same = [], {}
        for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size()))):
            byte = BYTE_PIECE.fullmatch(piece)
            self.bytes_b.append(bytes.fromhex(byte[1]) if byte else piece.replace("\u2581", " ").encode())
            # Texts have a byte's plain piece, if there is one, rather than its fallback.
            if not byte or self.bytes_b[i] not in same:
                same[self.bytes_b[i]] = i
        self.same_bytes = np.array([same.get(token, -1) for token in self.bytes_a], np.int64)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in v], np.int64) for v in (self.bytes_a, self.bytes_b))
        # Ids as digits, at 2 * id with a comma, behind it with what ends a group's half.
        self.digits_a, self.digits_b = (
            np.array([f"{i}{end}".encode() for i in range(len(v)) for end in ends], "S8")
            for v, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")))

    def align(self, text: str | None) -> tuple:
        """Counts, digest, ids in one-to-one groups and ``first << 32 | second`` of other links."""
        whole = " " + text if text else ""
        a, b = self.first.encode_ordinary(whole), self.second.encode(text or "")
        if not text or not (b"".join(map(self.bytes_a.__getitem__, a)) == whole.encode()
                            == b"".join(map(self.bytes_b.__getitem__, b))):
            return 0, 0, 0, 0, "", (), ()
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends = np.zeros(ends_a[-1] + 1, np.int8)
        ends[ends_a] = 1
        ends[ends_b] += 2
        # A stretch between two ends lies in one token of each, and every link has one stretch.
        stretches = ends[np.flatnonzero(ends)]
        whole_group = stretches == 3
        links_a = a[np.cumsum(stretches & 1) - (stretches & 1)]
        links_b = b[np.cumsum(stretches >> 1) - (stretches >> 1)]
        single = whole_group & np.append(True, whole_group[:-1]) & (self.same_bytes[links_a] == links_b)
        # In the digest's text a token comes behind all earlier ones and the other half of earlier groups.
        last_a, last_b = ends[ends_a] == 3, ends[ends_b] == 3
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        digits = np.empty(len(a) + len(b), "S8")
        digits[np.arange(len(a)) + np.append(0, upto_b)[np.cumsum(last_a) - last_a]] = self.digits_a[2 * a + last_a]
        digits[np.arange(len(b)) + upto_a[np.cumsum(last_b) - last_b]] = self.digits_b[2 * b + last_b]
        groups = digits.tobytes().replace(b"\0", b"")[:-1]
        return (len(a), len(b), len(upto_a), len(stretches), hashlib.sha256(groups).hexdigest(),
                links_a[single], (links_a << 32 | links_b)[~single])


@lru_cache(maxsize=1)
def _aligner(first: bytes, second: bytes) -> Aligner:
    return Aligner(first, second)


class Alignment:
    """Alignments under one pair of tokenizer files, which the driver reads and ships."""

    COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    # Distinct ids in one-to-one groups, distinct pairs of other groups, and how often the text has each.
    LINKS = "single array<long>, single_times array<long>, pairs array<long>, pair_times array<long>"

    def __init__(self, spark: SparkSession, first: str, second: str):
        ship_library(spark)
        with open(first, "rb") as a, open(second, "rb") as b:
            self._files = spark.sparkContext.broadcast((a.read(), b.read()))

    def of_texts(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, counts, digest and links of every text."""
        files, names = self._files, re.findall(r"(\w+) \w+(?:<long>)?", f"{self.COUNTS}, {self.LINKS}")
        types = [*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 4]

        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = _aligner(*files.value)
            for batch in batches:
                rows = []
                for text in batch.column(1):
                    *counts, single, pairs = aligner.align(text.as_py())
                    rows.append((*counts, *np.unique(single, return_counts=True), *np.unique(pairs, return_counts=True)))
                made = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["doc_id", *names])

        doc_id = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {doc_id}, {self.COUNTS}, {self.LINKS}")

    def single_counts(self, rows: DataFrame) -> DataFrame:
        """``pair, n`` of all one-to-one groups, summed in one vector per task before anything is shuffled."""
        files = self._files

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            same = _aligner(*files.value).same_bytes
            total = np.zeros(len(same), np.int64)
            for batch in batches:
                ids, times = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (0, 1))
                total += np.bincount(ids, times, len(total)).astype(np.int64)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used << 32 | same[used]), pa.array(total[used])],
                                             names=["pair", "n"])

        return rows.select("single", "single_times").mapInArrow(count, "pair long, n long")

    def looked_up(self, rows: DataFrame, table: pa.Table) -> DataFrame:
        """``row``, sums over the links that ``table`` (``pair, n, is_best``) has, and the other pairs."""
        files, order = self._files, np.argsort(table["pair"].to_numpy())
        known = rows.sparkSession.sparkContext.broadcast(
            [np.append(table[c].to_numpy()[order].astype(np.int64), end) for c, end in (("pair", -1), ("n", 0), ("is_best", 0))])

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            same = _aligner(*files.value).same_bytes
            pair, n, is_best = known.value
            for batch in batches:
                made = []
                for single, single_times, pairs, pair_times in zip(*[
                        [x.values.to_numpy() for x in batch.column(i)] for i in range(1, 5)]):
                    pairs = np.concatenate([single << 32 | same[single], pairs])
                    times = np.concatenate([single_times, pair_times])
                    at = np.searchsorted(pair[:-1], pairs)
                    found = pair[at] == pairs
                    made.append((times[found] @ is_best[at[found]], times[found] @ n[at[found]],
                                 pairs[~found], times[~found]))
                types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array([m[i] for m in made], t) for i, t in enumerate(types)]],
                    names=["row", "n_best", "count_sum", "pairs", "times"])

        return rows.select("row", "single", "single_times", "pairs", "pair_times").mapInArrow(
            look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>")


def pair_counts(alignment: Alignment, rows: DataFrame) -> DataFrame:
    """``pair, n, is_best``: links with these two ids, and whether no other pair of the second id has more."""
    zipped = F.explode(F.arrays_zip("pairs", "pair_times"))
    irregular = rows.select(zipped.alias("z")).select("z.pairs", "z.pair_times").toDF("pair", "n")
    counts = materialize(alignment.single_counts(rows).unionByName(irregular).groupBy("pair").agg(F.sum("n").alias("n")),
                         "pair_counts").withColumn("second", F.col("pair").bitwiseAND(0xFFFFFFFF))
    best = counts.groupBy("second").agg(F.max("n").alias("most"))
    return counts.join(best, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))


def align_tokens(docs: DataFrame, first: str, second: str, shipped_pairs: int = 1 << 19) -> DataFrame:
    """How the tokens of two tokenizers line up in every row of ``docs`` (``doc_id, text``).

    ``first`` is the path of a byte-level BPE file, ``second`` that of a sentencepiece model.
    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. A link
    is a pair of overlapping tokens, its count the number of links in all rows with the same
    two ids; ``n_best`` counts the links that no other pair of their second id exceeds, ties
    included. Repeated rows and ids count repeatedly. A null or empty text, or one that a
    tokenizer alters, has no tokens: zeros and an empty digest. Other columns are ignored.

    To look up counts, pairs that hold at least one in ``shipped_pairs`` of all links, so at
    most that many, go to every task. The rest are joined; none of those is frequent.
    """
    alignment = Alignment(docs.sparkSession, first, second)
    # The numbers live in the written table only, so that each stands for one row in all reads.
    rows = materialize(alignment.of_texts(docs).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = materialize(pair_counts(alignment, rows), "pair_counts")
    links = counts.agg(F.sum("n")).first()[0] or 0
    found = materialize(alignment.looked_up(rows, counts.filter(F.col("n") * shipped_pairs >= links).toArrow()),
                        "looked_up")
    rest = (found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("z"))
            .select("row", F.col("z.pairs").alias("pair"), F.col("z.times").alias("times")).join(counts, "pair")
            .select("row", (F.col("times") * F.col("is_best").cast("long")).alias("n_best"),
                    (F.col("times") * F.col("n")).alias("count_sum")))
    sums = (found.select("row", "n_best", "count_sum").unionByName(rest).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return rows.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                         "groups_sha256")


def align_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, data_dir), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
