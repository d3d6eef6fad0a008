"""Hard negatives: rows of another label that an anchor resembles nearly as much as a positive.

Vectors are searched through a multiway tree. A node has a few split points and one
subtree for each, holding the rows nearest to it. Every split point also knows how near and
how far the rows of each subtree lie. A search asks for rows whose score falls into windows,
so whose distance from the anchor falls into rings; it leaves out a subtree as soon as
one split point's distances show that none of its rows can lie in a ring. The leaves that remain
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import ship_library
from meterflow.session import materialize

SLACK = 1e-3  # more than distances can be off by rounding
ANY = float(1 << 52)  # beyond every exact score


@dataclass
class Node:
    """``points`` (one per row), their subtrees (nodes, or numbers of leaves), and ``low`` and ``high``.

    Row i of these has the least and the largest distance of split point i from each subtree's rows.
    """

    number: int
    points: np.ndarray
    subtrees: list
    low: np.ndarray
    high: np.ndarray


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows * rows).sum(1)[:, None] + (points * points).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def grow_tree(sample: np.ndarray, degree: int, depth: int) -> list[Node]:
    """All nodes, the root first; none if the rows are all alike.

    Split points are far apart: each is the row of the sample farthest from those chosen before.
    """
    nodes: list[Node] = []
    leaves = 0

    def grow(rows: np.ndarray, levels: int) -> Node | int:
        nonlocal leaves
        chosen, far = [0], np.full(len(rows), np.inf)
        while levels and len(chosen) < degree:
            far = np.minimum(far, distances(rows, rows[chosen[-1:]])[:, 0])
            if far.max(initial=0) <= SLACK:
                break
            chosen.append(int(far.argmax()))
        if len(chosen) < 2:
            leaves += 1
            return leaves - 1
        k = len(chosen)
        node = Node(len(nodes), rows[chosen], [], np.full((k, k), np.inf), np.full((k, k), -np.inf))
        nodes.append(node)
        nearest = distances(rows, node.points).argmin(1)
        node.subtrees = [grow(rows[nearest == i], levels - 1) for i in range(k)]
        return node

    grow(sample, depth)
    return nodes


def place(nodes: list[Node], rows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Each row's leaf, and ``(node, point, subtree, low, high)`` of the distances met on the way."""
    leaf, met = np.zeros(len(rows), np.int64), []

    def down(tree: Node | int, at: np.ndarray) -> None:
        if isinstance(tree, int):
            leaf[at] = tree
            return
        far = distances(rows[at], tree.points)
        nearest = far.argmin(1)
        for i in np.unique(nearest):
            inside = far[nearest == i]
            met.extend((tree.number, point, int(i), float(low), float(high))
                       for point, (low, high) in enumerate(zip(inside.min(0), inside.max(0))))
            down(tree.subtrees[i], at[nearest == i])

    if nodes and len(rows):
        down(nodes[0], np.arange(len(rows)))
    return leaf, met


def leaves_to_search(nodes: list[Node], rows: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf, and the places of the rows with a ring from ``inner`` to ``outer`` that may reach into it."""
    def down(tree: Node | int, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if isinstance(tree, int):
            yield tree, at
            return
        far = distances(rows[at], tree.points)[:, None, :, None]
        a, b = inner[at][:, :, None, None], outer[at][:, :, None, None]
        # Rows in a ring are no nearer to a split point, and no farther, than the triangle inequality lets them be.
        meets = (tree.high >= np.maximum(a - far, far - b) - SLACK) & (tree.low <= far + b + SLACK) & (a <= b)
        for i, reached in enumerate(meets.all(2).any(1).T):
            if reached.any():
                yield from down(tree.subtrees[i], at[reached])

    if len(rows):
        yield from down(nodes[0] if nodes else 0, np.arange(len(rows)))


def best_in_windows(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """For each anchor and window its ``count`` best rows; equal scores by smaller id."""
    names = ["anchor_id", "window", "found_id", "score"]
    if not len(anchors) or not len(rows):
        return pa.table([pa.array([], pa.int64())] * 4, names=names)
    order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
    ids, labels, vectors = (v[order] for v in (rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])))
    found = []
    asked = [anchors[c].to_numpy() for c in ("anchor_id", "anchor_label", "same")]
    sides = [matrix(anchors[c]) for c in ("anchor", "low", "high")]
    step = max(1, (1 << 22) // len(ids))
    for at in range(0, len(anchors), step):
        anchor_id, anchor_label, same = (x[at:at + step] for x in asked)
        anchor, low, high = (x[at:at + step] for x in sides)
        scores = anchor @ vectors.T
        fits = ((labels == anchor_label[:, None]) == same[:, None]) & (ids != anchor_id[:, None])
        for window in range(low.shape[1]):
            inside = fits & (scores >= low[:, window, None]) & (scores <= high[:, window, None])
            # Only rows at least as good as the last one that counts are sorted.
            ranked = np.where(inside, scores, -np.inf)
            if len(ids) > count:
                least = np.partition(ranked, len(ids) - count, axis=1)[:, len(ids) - count, None]
                inside &= ranked >= least
            who, which = np.nonzero(inside)
            ordered = np.lexsort((which, -scores[who, which], who))
            who, which = who[ordered], which[ordered]
            first = np.arange(len(who)) - np.searchsorted(who, who) < count
            who, which = who[first], which[first]
            found.append((anchor_id[who], np.full(len(who), window), ids[which], scores[who, which].astype(np.int64)))
    return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], names=names)


def _quantized(vectors: DataFrame, steps: int) -> DataFrame:
    """``vec_id, label, vector, placed``: whole-numbered vectors, and the same made equally long.

    ``placed`` has one more component, so that the distance of an anchor, which has 0 there,
    depends on nothing but the score.
    """
    whole = F.transform("embedding", lambda x: F.floor(steps * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.struct("label", whole.alias("vector")).alias("row"))
    rows = materialize(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole_vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    vector = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size or 0) - F.size("vector")))
    return rows.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"),
                       F.concat(vector, F.array(F.sqrt(F.lit(longest) - square))).alias("placed"))


class VectorIndex:
    """All rows of a table in the leaves of a tree.

    The tree is grown on a sample of about ``sample_rows`` rows and has at most ``degree ** depth``
    leaves. A leaf goes to tasks in parts of about ``part_rows`` rows, and so do the anchors
    that search it.
    """

    def __init__(self, rows: DataFrame, degree: int = 6, depth: int = 2, sample_rows: int = 20_000,
                 part_rows: int = 1 << 16):
        ship_library(rows.sparkSession)
        share = min(1.0, sample_rows / max(1, rows.count()))
        sampled = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < round(share * (1 << 30))
        sample = rows.filter(sampled).orderBy("vec_id").select("placed").toArrow()
        self.nodes = grow_tree(matrix(sample["placed"]), degree, depth) if len(sample) else []
        self.part_rows, nodes = part_rows, self.nodes

        def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf, _ = place(nodes, matrix(batch.column("placed")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, met = place(nodes, matrix(batch.column(0)))
                yield pa.RecordBatch.from_pandas(pd.DataFrame(met, columns=["node", "point", "subtree", "low", "high"]))

        self.rows = materialize(rows.mapInArrow(
            put, "vec_id long, label long, vector array<double>, placed array<double>, leaf long"), "placed_vectors")
        if nodes:
            ranges = (self.rows.select("placed").mapInArrow(
                measure, "node long, point long, subtree long, low double, high double")
                .groupBy("node", "point", "subtree").agg(F.min("low"), F.max("high")))
            for node, point, subtree, low, high in ranges.collect():
                nodes[node].low[point, subtree], nodes[node].high[point, subtree] = low, high
        self.leaf_parts = {leaf: -(-n // part_rows) for leaf, n in self.rows.groupBy("leaf").count().collect()}

    def best(self, anchors: DataFrame, count: int, own_leaf: bool = False) -> DataFrame:
        """``anchor_id, window, found_id, score, rank``: the ``count`` best rows in every window.

        ``anchors`` has ``anchor_id, anchor_label, same`` (whether rows of its label are wanted, or
        all others), ``anchor, placed, leaf``, and the arrays ``low`` and ``high`` of the windows' least and
        greatest scores. An anchor is never found itself. Only the anchors' own leaves
        are searched if ``own_leaf``.
        """
        nodes = self.nodes
        anchor_parts = -(-anchors.count() // self.part_rows) or 1

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                anchor, low, high = (matrix(batch.column(c)) for c in ("anchor", "low", "high"))
                at = np.append(anchor, np.zeros((len(anchor), 1)), axis=1)
                # The squared length of all placed rows, and of these anchors.
                both = ((matrix(batch.column("placed"))) ** 2).sum(1) + (anchor ** 2).sum(1)
                rings = [np.sqrt(np.maximum(both[:, None] - 2 * score, 0)) for score in (high, low)]
                for leaf, reached in leaves_to_search(nodes, at, *rings):
                    if len(reached):
                        kept = batch.take(pa.array(reached))
                        yield kept.set_column(kept.schema.get_field_index("leaf"), "leaf",
                                              pa.array(np.full(len(reached), leaf)))

        visits = anchors if own_leaf else anchors.mapInArrow(visit, anchors.schema)
        parts = F.lit([self.leaf_parts.get(i, 1) for i in range(max(self.leaf_parts, default=0) + 1)])
        of_leaf = F.get(parts, F.col("leaf").cast("int"))
        upto = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
        asked = visits.drop("placed").select("*", upto(of_leaf).alias("row_part"), F.pmod(
            F.xxhash64("anchor_id"), F.lit(anchor_parts)).cast("int").alias("anchor_part"))
        rows = self.rows.select("vec_id", "label", "vector", "leaf", F.pmod(F.xxhash64("vec_id"), of_leaf).cast("int").alias("row_part"),
                                upto(F.lit(anchor_parts)).alias("anchor_part"))

        def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            return best_in_windows(anchors, rows, count)

        key = ["leaf", "row_part", "anchor_part"]
        found = asked.groupBy(key).cogroup(rows.groupBy(key)).applyInArrow(
            compare, "anchor_id long, window long, found_id long, score long")
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   steps: int = 256, **index: int) -> DataFrame:
    """The best rows of other labels for each anchor and each of its positives.

    ``vectors`` has ``vec_id, embedding, label``; anchors are the rows for which ``is_anchor``, a
    condition on ``vec_id``, holds. Components are cut to whole ``steps`` of 1, and a row's score is its inner
    product with the anchor. Higher scores come first, then smaller ids. Positives are an
    anchor's best rows of its own label, negatives the best of the others that score at least
    ``percent`` percent of the positive and no more than it. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    A row with a null, or with a component that isn't a finite number, takes no part. Of
    rows with one id the least counts. Vectors shorter than others go on with zeros. Scores are
    exact below 2 ** 53. Other columns are ignored; an empty table gives no rows.
    """
    search = VectorIndex(_quantized(vectors, steps), **index)
    anchors = search.rows.filter(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"), "placed", "leaf")

    def asked(same: bool, low: Column, high: Column, table: DataFrame = anchors) -> DataFrame:
        return table.select("anchor_id", "anchor_label", F.lit(same).alias("same"), "anchor", "placed", "leaf",
                            low.alias("low"), high.alias("high"))

    # What an anchor's own leaf holds tells how good its positives are at least.
    near = search.best(asked(True, F.array(F.lit(-ANY)), F.array(F.lit(ANY))), positives, own_leaf=True)
    least = near.filter(F.col("rank") == positives).select("anchor_id", F.col("score").cast("double").alias("least"))
    bounded = anchors.join(least, "anchor_id", "left")
    found = materialize(search.best(asked(True, F.array(F.coalesce("least", F.lit(-ANY))), F.array(F.lit(ANY)), bounded), positives)
                        .select("anchor_id", F.col("rank").alias("place"), F.col("found_id").alias("positive_id"),
                                F.col("score").alias("positive_score")), "positives")
    # An anchor without a positive at some place has an empty window there.
    score = [F.max(F.when(F.col("place") == i + 1, F.col("positive_score"))) for i in range(positives)]
    windows = found.groupBy("anchor_id").agg(
        F.array(*[F.coalesce(F.ceil(s * percent / 100), F.lit(1)).cast("double") for s in score]).alias("lows"),
        F.array(*[F.coalesce(s, F.lit(0)).cast("double") for s in score]).alias("highs"))
    ranked = search.best(asked(False, F.col("lows"), F.col("highs"), anchors.join(windows, "anchor_id")), negatives)
    return (ranked.withColumn("place", F.col("window") + 1).join(found, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
