"""Shared pieces of the streaming jobs: sources, de-duplication, versioned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_BYTES = 256 << 20  # of Parquet files in a micro-batch whose number of files isn't given
ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")  # no such folder, or one without data


def read_present(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``; None where there is none. One that can't be read is an error."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ABSENT:
            return None
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table."""
    return read_present(spark, path) is not None


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return path
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1])
    if single:
        head, name = path.rstrip("/").rsplit("/", 1)
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """A Parquet file stream with a declared schema.

    A micro-batch takes up to ``max_files_per_trigger`` files; with None, as many as make up
    ``BATCH_BYTES``, so that the number of batches follows the data and not how it is cut into files.
    """
    limit = (("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else
             ("maxFilesPerTrigger", max_files_per_trigger))
    return spark.readStream.schema(schema).option(*limit).parquet(stream_path(spark, path))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def versions(spark: SparkSession, root: str, prefix: str = "v=") -> list[int]:
    """Version numbers written under ``root`` (folders named ``v=N``)."""
    if not exists(spark, root):
        return []
    found = set()
    for f in spark.read.parquet(root).inputFiles():
        rest = f.split(root.rstrip("/").split(":", 1)[-1], 1)[-1].lstrip("/")
        head = rest.split("/", 1)[0]
        if head.startswith(prefix) and head[len(prefix):].isdigit():
            found.add(int(head[len(prefix):]))
    return sorted(found)


def previous_version(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The latest ``v=N`` folder under ``root`` written by an earlier batch.

    Committed batches write their version in order, so ``v=batch_id-1`` is
    checked first; the folder listing is only a fallback.
    """
    if batch_id > 0 and exists(spark, f"{root}/v={batch_id - 1}"):
        return f"{root}/v={batch_id - 1}"
    earlier = [v for v in versions(spark, root) if v < batch_id]
    return f"{root}/v={earlier[-1]}" if earlier else None


def latest_version(spark: SparkSession, root: str) -> str | None:
    vs = versions(spark, root)
    return f"{root}/v={vs[-1]}" if vs else None


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_readings(batch: DataFrame, batch_id: int, seen_root: str) -> DataFrame:
    """Readings of this batch not delivered before, recording their ids for later batches.

    Exact copies inside the batch collapse by a full-row distinct. The seen-id
    index is laid out by event date, then batch id; only the folders of this
    batch's event dates are listed and read, so the lookup does not grow with
    the stream's history. This batch's folders are replaced (dynamic partition
    overwrite), so a retried batch rewrites exactly its own entries. The result
    (with an added ``event_date`` column) is cached; the caller releases it with
    ``unpersist()`` after the batch.
    """
    spark = batch.sparkSession
    rows = batch.distinct().withColumn("event_date", F.to_date("ts")).persist()
    dates = [r[0] for r in rows.select("event_date").distinct().collect()]
    names = sorted(NULL_PARTITION if d is None else d.isoformat() for d in dates)
    fresh = rows
    if names:
        seen = read_present(spark, f"{seen_root}/event_date={{{','.join(names)}}}", basePath=seen_root)
        if seen is not None:
            fresh = rows.join(seen.filter(F.col("batch_id") < batch_id).select("reading_id"), "reading_id", "left_anti").persist()
    # A few files per date, rather than one from every task.
    (fresh.select("reading_id", "event_date", F.lit(batch_id).alias("batch_id")).hint("rebalance", "event_date")
     .write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("event_date", "batch_id").parquet(seen_root))
    if fresh is not rows:
        rows.unpersist()
    return fresh


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace this batch's folder under an append-only table."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches of an append-only table (empty with ``schema`` before the first)."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop("batch_id")
