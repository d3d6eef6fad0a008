"""The day from which a consumer's use fell against the fleet's."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.readings import day_values
from meterflow.schemas import CONSUMER_ID
from meterflow.sources.consumption import day_columns

LEAST_DAYS = 30  # present days on either side of an onset
SLICE = 1_000  # consumers handled at once
TOLERANCE = 1e-9


def theft_onsets(consumers: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """``cons_no, onset, before, after, lost_kwh`` for every consumer.

    A day's use is taken relative to the fleet's mean of that day. The onset is the present day that best splits
    the series into a higher and a lower level, by the squares it explains; the earliest one of equals. ``before`` and
    ``after`` are the two levels, ``lost_kwh`` what the higher one would have added since. All are NULL for a
    consumer without a drop, or with too few present days.
    """
    days = day_columns(consumers)
    rows = consumers.select(CONSUMER_ID, day_values(days).alias("kwh"))
    # One number per day column comes to the driver, however many consumers there are.
    means = {r.pos: r.norm for r in rows.select(F.posexplode("kwh")).groupBy("pos").agg(F.avg("col").alias("norm")).collect()}
    norm = np.array([means.get(i) or 0.0 for i in range(len(days))])

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), SLICE):
                part = frame.iloc[start:start + SLICE]
                kwh = np.stack(part["kwh"].to_numpy()).astype(float)
                present = ~np.isnan(kwh) & (norm > 0)
                with np.errstate(all="ignore"):
                    ratio = np.where(present, kwh / norm, 0.0)
                    earlier = present.cumsum(1) - present
                    later = present.sum(1, keepdims=True) - earlier
                    so_far = ratio.cumsum(1) - ratio
                    before, after = so_far / earlier, (ratio.sum(1, keepdims=True) - so_far) / later
                    drop = before - after
                    fits = present & (earlier >= least_days) & (later >= least_days) & (drop > TOLERANCE)
                    explained = np.where(fits, earlier * later * drop ** 2 / (earlier + later), -1.0)
                best = explained.max(1, keepdims=True)
                at = (fits & (explained >= best * (1 - TOLERANCE))).argmax(1)
                row = np.arange(len(part))
                level = before[row, at]
                since = present & (np.arange(len(norm)) >= at[:, None])
                lost = np.where(since, level[:, None] * norm - kwh, 0.0).sum(1)
                out = pd.DataFrame({CONSUMER_ID: part[CONSUMER_ID].to_numpy(), "onset": np.array(days, object)[at],
                                    "before": level, "after": after[row, at], "lost_kwh": lost})
                out.loc[~fits.any(1), ["onset", "before", "after", "lost_kwh"]] = None
                yield out

    found = rows.mapInPandas(split, f"{CONSUMER_ID} string, onset string, before double, after double, lost_kwh double")
    return found.select(CONSUMER_ID, "onset", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("before", "after", "lost_kwh")])
