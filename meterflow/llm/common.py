"""Pieces that several corpus operators share."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import table_path

# The characters that separate words: tab, line feed, vertical tab, form feed,
# carriage return and space. Everything else belongs to a word.
SPACES = "\t\n\x0b\f\r "
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per document."""
    return spark.read.parquet(table_path(data_dir, "documents"))


@lru_cache(maxsize=8)
def _ship(spark: SparkSession, application: str) -> None:
    package = Path(__file__).parents[1]
    archive = Path(tempfile.mkdtemp(prefix="meterflow-")) / package.name
    spark.sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))


def ship_library(spark: SparkSession) -> None:
    """Give the Python workers of this application the package, wherever they run."""
    _ship(spark, spark.sparkContext.applicationId)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once per row.

    The optimizer copies ordinary columns into whatever uses them, filters and lambdas
    included; an expensive one would then run again for every use.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def set_aside(docs: DataFrame, *columns: Column | str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with its columns under neutral names, beside ``columns``, and a way back.

    What is added later can't clash with a column of the input. The returned function takes
    a DataFrame that still has the renamed columns, and replacements for some of them.
    """
    kept = [F.col(f"`{c}`").alias(f"aside_{i}") for i, c in enumerate(docs.columns)]

    def restore(df: DataFrame, **replaced: Column) -> DataFrame:
        return df.select(*[replaced.get(c, F.col(f"aside_{i}")).alias(c) for i, c in enumerate(docs.columns)])

    return docs.select(*kept, *columns), restore


def range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    table = F.lit([int(b) for b in bounds])
    steps = F.lit([1 << k for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(table, at + step - 1) <= key), at + step).otherwise(at))


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
