"""Byte-level BPE encoding and decoding, with long texts encoded in pieces.

A long text is cut into overlapping chunks, and the split pattern runs over all
chunks in parallel. Where two neighbours find the same boundary in their overlap,
they agree from there on, since a match depends only on what follows its start; the
text is stitched at these points and the pieces between them are encoded in
parallel. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.common import documents, ship_library
from meterflow.session import materialize

# How the byte-pair ranks of the vocabulary expect a text to be split.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def ranks_path() -> str:
    """The default rank file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class Encoder(dict):
    """Text to token bytes, remembering what a space and a word encode to.

    Between a visible character and a space there is always a split, so words behind
    single spaces can be encoded one by one. Words that end in other white space can't;
    they map to None.
    """

    def __init__(self, ranks: bytes, most_words: int = 400_000):
        super().__init__()
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.most_words = most_words

    def __missing__(self, word: str) -> bytes | None:
        ids = None if not word or word[-1].isspace() else self.whole(" " + word)
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        first, *words = (text or "").split(" ")
        if len(words) < 2 or first[-1:].isspace():
            return self.whole(text or "")
        if len(self) > self.most_words:
            self.clear()
        last = words.pop()
        ids = [self[word] for word in words]
        if None in ids or not last:
            return self.whole(text)
        return b"".join([self.whole(first), *ids, self.whole(" " + last)])

    def decode(self, ids: bytes) -> bytes:
        return self.bpe.decode_bytes(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


class Codec:
    """Encodes and decodes DataFrame columns by one rank file, which the driver reads and ships."""

    def __init__(self, spark: SparkSession, path: str | None = None, chunk_chars: int = 1 << 16,
                 overlap_chars: int = 1 << 10):
        if overlap_chars >= chunk_chars:
            raise ValueError("chunks must be longer than their overlap")
        ship_library(spark)
        with open(path or ranks_path(), "rb") as f:
            self._ranks = spark.sparkContext.broadcast(f.read())
        self.chunk, self.overlap = chunk_chars, overlap_chars

    def _map(self, df: DataFrame, source: str, target: str, convert) -> DataFrame:
        """Replace binary or text column ``source`` by binary column ``target``, value by value."""
        ranks = self._ranks

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = _encoder(ranks.value)
            for batch in batches:
                at = batch.schema.get_field_index(source)
                out = pa.array([convert(encoder, x.as_py()) for x in batch.column(at)], pa.binary())
                names = [target if n == source else n for n in batch.schema.names]
                yield pa.RecordBatch.from_arrays(
                    [out if i == at else c for i, c in enumerate(batch.columns)], names=names)

        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != source else f"`{target}` binary"
                           for f in df.schema.fields)
        return df.mapInArrow(run, fields)

    def _encode_pieces(self, df: DataFrame) -> DataFrame:
        return self._map(df, "text", "ids", Encoder.encode)

    def encode(self, records: DataFrame) -> DataFrame:
        """Replace ``text`` by ``ids``: token ids as little-endian unsigned 32-bit integers.

        Other columns stay. A null or empty text has no ids; special-token strings are
        ordinary text.
        """
        is_long = F.coalesce(F.length("text") > self.chunk, F.lit(False))
        short = self._encode_pieces(records.filter(~is_long))
        long = records.filter(is_long).withColumn("text", F.sha2("text", 256))
        return short.unionByName(long.join(self._encode_long(records.filter(is_long).select("text")), "text")
                                 .drop("text"))

    def _encode_long(self, texts: DataFrame) -> DataFrame:
        """``text`` (its SHA-256) and ``ids`` of every distinct text."""
        texts = materialize(texts.groupBy(F.sha2("text", 256).alias("key")).agg(F.first("text").alias("text")),
                            "long_texts")
        marks = F.sort_array(F.collect_list("cut"))
        cuts = self._cuts(texts).groupBy("key").agg(marks.alias("cuts"))
        ends = F.concat(F.slice("cuts", 2, F.size("cuts")), F.array(F.length("text").cast("long")))
        pieces = (texts.join(cuts, "key").select("key", "text", F.posexplode(F.arrays_zip("cuts", ends.alias("ends"))))
                  .select("key", "pos", F.col("text").substr(F.col("col.cuts").cast("int") + 1, (
                      F.col("col.ends") - F.col("col.cuts")).cast("int")).alias("text")))
        encoded = self._encode_pieces(pieces.repartition("key", "pos"))
        in_order = F.sort_array(F.collect_list(F.struct("pos", F.hex("ids").alias("ids"))))
        return (encoded.groupBy("key").agg(in_order.alias("parts"))
                .select(F.col("key").alias("text"), F.unhex(F.array_join("parts.ids", "")).alias("ids")))

    def _cuts(self, texts: DataFrame) -> DataFrame:
        """``key, cut``: the character offsets at which each text's pieces start, 0 included."""
        size, overlap = self.chunk, self.overlap
        starts = F.sequence(F.lit(0), (F.length("text") - 1).cast("long"), F.lit(size))
        chunks = (texts.select("key", "text", F.posexplode(starts))
                  .select("key", F.col("pos").cast("long").alias("no"),
                          F.col("text").substr(F.col("col").cast("int") + 1, F.lit(size + overlap)).alias("chunk")))

        def bounds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            split = regex.compile(SPLIT_PATTERN)
            for frame in frames:
                # A piece may end only after a visible character: what a run of spaces
                # splits into depends on what follows it.
                found = [np.array([m.start() for m in split.finditer(text)
                                   if m.start() and not text[m.start() - 1].isspace()], np.int64)
                         for text in frame["chunk"]]
                yield pd.DataFrame({"key": frame["key"], "no": frame["no"],
                                    "head": [b[b < overlap] for b in found],
                                    "tail": [b[b >= size] - size for b in found]})

        found = chunks.repartition("key", "no").mapInPandas(
            bounds, "key string, no long, head array<long>, tail array<long>")
        order = Window.partitionBy("key").orderBy("no")
        common = F.array_min(F.array_intersect(F.lag("tail").over(order), "head"))
        met = found.select("key", "no", F.when(F.col("no") == 0, F.lit(0)).otherwise(common).alias("at"))
        # Behind a chunk that met no boundary of its neighbour, no later one is certain.
        certain = F.count_if(F.col("at").isNull()).over(order) == 0
        return (met.withColumn("certain", certain).filter("certain")
                .select("key", (F.col("no") * size + F.col("at")).alias("cut")))

    def decode(self, records: DataFrame) -> DataFrame:
        """Replace ``ids`` by ``bytes``, the concatenated bytes of its tokens; other columns stay."""
        return self._map(records, "ids", "bytes", Encoder.decode)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Every document's id, token count and digests of its token ids and of the decoded bytes."""
    codec = Codec(docs.sparkSession, path)
    encoded = codec.encode(docs.select("doc_id", "text")).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return codec.decode(encoded).select("doc_id", "n_tokens", "ids_sha256",
                                        F.sha2("bytes", 256).alias("decoded_sha256"))


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, checked by decoding them again."""
    return encode_documents(documents(spark, data_dir))
