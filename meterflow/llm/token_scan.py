"""Token counts from flat token files that have no index.

A token file is a plain run of 16-bit ids in which an end-of-document id follows
every document. Blocks of a file are searched for that id with vectorised
comparisons; a prefix scan over the blocks then carries the last separator forward,
so a document that spans any number of blocks is counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.bpe import Codec, Encoder
from meterflow.llm.common import documents
from meterflow.session import run_dir

# The id behind the last one of the 50,256-token vocabularies.
END_OF_DOCUMENT = 50_256


def encode_narrow(encoder: Encoder, text: str | None) -> bytes:
    """A text's ids as little-endian unsigned 16-bit integers; larger ids are an error."""
    ids = np.frombuffer(encoder.encode(text), "<u4")
    if ids.max(initial=0) > 0xFFFF:
        raise ValueError("token files hold ids up to 65,535 only")
    return ids.astype("<u2").tobytes()


class NarrowCodec(Codec):
    """Encodes to 16-bit ids."""

    def _encode_pieces(self, df: DataFrame) -> DataFrame:
        return self._map(df, "text", "ids", encode_narrow)


def write_token_files(docs: DataFrame, path: str, end: int = END_OF_DOCUMENT, docs_per_file: int = 10_000,
                      ranks: str | None = None) -> None:
    """Encode every text and write flat files of unsigned 16-bit ids, ``end`` after each text.

    A null text becomes a document without tokens.
    """
    tokens = NarrowCodec(docs.sparkSession, ranks).encode(docs.select("text"))
    # The text writer passes a value's bytes on as they are, and the separator is the line end.
    (tokens.select(F.col("ids").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", int(end).to_bytes(2, "little").decode("latin-1"))
     .option("maxRecordsPerFile", docs_per_file).text(path))


def scan_token_files(spark: SparkSession, path: str, end: int = END_OF_DOCUMENT,
                     block_tokens: int = 1 << 18) -> DataFrame:
    """``file, document, first_token, n_tokens`` of every document in the files under ``path``.

    Documents count from 0 in each file. Tokens behind the last separator form a document
    of their own; an empty file has none.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(content.as_buffer(), "<u2")
                blocks = [np.flatnonzero(ids[at:at + block_tokens] == end) + at
                          for at in range(0, len(ids), block_tokens)]
                if len(ids) and ids[-1] != end:
                    blocks[-1] = np.append(blocks[-1], len(ids))
                for no, ends in enumerate(blocks):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()]), pa.array([no], pa.int64()),
                         pa.array([ends], pa.list_(pa.int64()))], names=["file", "block", "ends"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    blocks = (files.select(F.substring_index("path", "/", -1), "content")
              .mapInArrow(search, "file string, block long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("file", "ends", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last"),
                            F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("done"))
    starts = F.transform(F.concat(F.array("last"), F.col("ends")), lambda e: e + 1)
    return (carried.select("file", "done", F.posexplode(F.arrays_zip(starts.alias("start"), "ends")))
            .filter(F.col("col.ends").isNotNull())
            .select("file", (F.col("done") + F.col("pos")).alias("document"), F.col("col.start").alias("first_token"),
                    (F.col("col.ends") - F.col("col.start")).alias("n_tokens")))


def count_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole corpus as flat token files and count the tokens of every document in them."""
    path = run_dir(spark, "token_files")
    write_token_files(documents(spark, data_dir), path)
    return scan_token_files(spark, path)
