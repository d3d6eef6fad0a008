"""Session and shared-folder helpers.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), one fresh sub-folder per run, so a lost executor can
re-read what an earlier stage wrote and nothing depends on a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_recorders: list[list[str]] = []


def build_session(app_name: str = "meterflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the operators are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions; the session clock is UTC so that naive timestamps print as
    stored.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.session.timeZone", "UTC")
          .config("spark.ui.enabled", "false")
          .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is made and registered as the checkpoint folder. On a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir")
    if conf:
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="meterflow-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/meterflow/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of one source table (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df, job: str):
    """Write ``df`` once to a fresh shared folder and return a scan of it.

    Cuts the lineage of iterative jobs: a lost executor re-reads the written
    table instead of recomputing every earlier step. The plan runs once,
    unlike ``checkpoint()`` on an uncached frame.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    for made in _recorders:
        made.append(path)
    return spark.read.parquet(path)


@contextmanager
def recorded_tables(made: list[str]) -> Iterator[None]:
    """Note in ``made`` the tables that :func:`materialize` writes inside the block."""
    _recorders.append(made)
    try:
        yield
    finally:
        _recorders.pop()


def remove_recorded(spark: SparkSession, made: list[str]) -> None:
    """Remove the tables noted in ``made``, once nothing that is still to be computed reads them."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    while made:
        path = hadoop.Path(made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of each query made and run inside the block when it ends.

    Otherwise they stay on disk until the driver's garbage collector finds the query. A
    DataFrame made inside the block and computed twice shuffles its rows again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, True)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
