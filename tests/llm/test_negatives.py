"""Hard negatives against a full comparison, and what the tree leaves out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows: list[tuple], count: int = 5, percent: int = 80) -> set[tuple]:
    kept = [(i, np.floor(256 * np.array(v, float)), label) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, anchor, label in (r for r in kept if r[0] % 10 == 0):
        ranked = sorted((-int(anchor @ v), j, other) for j, v, other in kept if j != i)
        for score, positive, _ in [r for r in ranked if r[2] == label][:count]:
            near = [r for r in ranked if r[2] != label and percent * -score <= -100 * r[0] <= 100 * -score][:count]
            out |= {(i, positive, place + 1, j, -score, -other) for place, (other, j, _) in enumerate(near)}
    return out


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_a_full_comparison(spark, spread):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(5, 6))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 5] + spread * draw.normal(size=6)], int(draw.integers(3)), "clash")
            for i in range(400)]
    # Equal vectors, rows that take no part, a vector of zeros, and a label of one row.
    rows += [(i, rows[0][1], i % 3, None) for i in range(400, 430)]
    rows += [(430, None, 1, ""), (440, [1.0] * 6, None, ""), (450, [float("nan")] * 6, 1, ""), (451, [None] * 6, 1, ""),
             (460, [0.0] * 6, 1, ""), (470, rows[1][1], 9, "")]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0,
                                   degree=4, part_rows=50)
    assert [tuple(r) for r in got.orderBy(*got.columns).collect()] == sorted(expected(rows))


def test_leaves_outside_the_rings_are_left_out():
    draw = np.random.default_rng(3)
    rows = np.repeat(np.eye(6) * 10, 50, axis=0) + 0.1 * draw.normal(size=(300, 6))
    nodes = negatives.grow_tree(rows, degree=6, depth=2)
    leaf, met = negatives.place(nodes, rows)
    for node, point, subtree, low, high in met:
        nodes[node].low[point, subtree], nodes[node].high[point, subtree] = low, high
    far = negatives.distances(rows, rows)
    inner, outer = np.full((300, 1), 0.2), np.full((300, 1), 0.5)
    searched = {leaf: set(at.tolist()) for leaf, at in negatives.leaves_to_search(nodes, rows, inner, outer)}
    wanted = {(i, leaf[j]) for i, j in zip(*np.nonzero((far >= 0.2) & (far <= 0.5)))}
    assert all(i in searched[of] for i, of in wanted)
    assert sum(map(len, searched.values())) < 300 * len(set(leaf)) / 3


def test_an_empty_table_gives_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
