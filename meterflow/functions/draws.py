"""Reproducible pseudo-random draws keyed by row content.

A draw depends only on a seed, a purpose tag and the row's keys, never on
partitioning or execution order, so re-running a job or losing an executor
reproduces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def _key_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def keyed_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform DOUBLE in [0, 1) from the top 53 bits of a 64-bit hash of the keys."""
    h = _key_hash(seed, purpose, *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def keyed_index(n: Column | int, seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform integer in [0, n) drawn from the keys."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.floor(keyed_uniform(seed, purpose, *keys) * n_col).cast("int")
