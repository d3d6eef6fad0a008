"""Groups of consumers by the shape of their year."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from meterflow.operators import shapes
from meterflow.plans import consumption
from tests.conftest import data_root

DAYS = [f"d_2025_{month:02}_{day:02}" for month in range(1, 13) for day in (1, 2)]


def check_laws(spark, consumers, groups=8):
    """Every group has members, distances and rates are those of its members, and nearly all are in the nearest group."""
    shape = {r.cons_no: r.shape for r in shapes.year_shapes(consumers).collect()}
    rows = shapes.shape_groups(consumers).collect()
    assert {r.cons_no for r in rows} == set(shape) and len(rows) == len(shape)
    members = defaultdict(list)
    for r in rows:
        assert (r.shape_group is None) == (r.distance is None) == (r.theft_rate is None) == (shape[r.cons_no] is None)
        if r.shape_group:
            members[r.shape_group].append(r)
    assert len(members) == groups and set(members) <= set(range(1, 9))
    means = {g: np.mean([shape[r.cons_no] for r in m], axis=0) for g, m in members.items()}
    misplaced = 0
    for g, m in members.items():
        rate = 100 * sum(r.flag for r in m) / len(m)
        for r in m:
            away = {h: np.linalg.norm(mean - shape[r.cons_no]) for h, mean in means.items()}
            assert abs(away[g] - r.distance) < 1e-9 and abs(rate - r.theft_rate) < 1e-9
            misplaced += min(away.values()) < away[g] - 1e-9
    assert misplaced <= 0.01 * sum(map(len, members.values()))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["cons_no", "flag", *DAYS]))


def test_groups_of_the_export_keep_the_laws(spark):
    check_laws(spark, consumption.load_consumers(spark, str(data_root() / "sf0.01")))


def test_size_does_not_matter_and_rare_shapes_get_groups(spark):
    # One shape is nearly everyone's; seven others occur once each.
    peak = lambda month, size: [str(size * (5 if d[7:9] == f"{month:02}" else 1)) for d in DAYS]
    rows = [(f"c{i}", "0", *peak(1, i + 1)) for i in range(200)] + [(f"r{m}", "1", *peak(m, 3)) for m in range(2, 9)]
    rows += [("gap", "1", *[None if d.startswith("d_2025_03") else "2" for d in DAYS]), ("zero", "0", *["0"] * 24)]
    got = {r.cons_no: r for r in check_laws(spark, table(spark, rows))}
    assert got["gap"].shape_group is None and got["zero"].shape_group is None
    assert len({got[f"c{i}"].shape_group for i in range(200)}) == 1 and got["r2"].theft_rate == 100


def test_fewer_shapes_than_groups(spark):
    check_laws(spark, table(spark, [(f"c{i}", "0", *[str(i + 1)] * 24) for i in range(20)]), groups=1)
    assert [r[2:] for r in shapes.shape_groups(table(spark, [("a", "Theft", *["n/a"] * 24)])).collect()] == [(None,) * 3]
    assert shapes.shape_groups(table(spark, [])).isEmpty()
