"""Hard negatives for contrastive training: rows of another label that score just below a positive.

The search is exact. Vectors are scaled to whole numbers, so scores are integers
without rounding, and extended by one coordinate that gives all the same length,
so that a range of scores around an anchor is a range of distances: an annulus.

A tree of split points divides the vectors, each going to the nearest of a
node's points. For every two points of a node the tree keeps the range of
distances from the one to all vectors below the other. An anchor passes over a
subtree when one of these ranges cannot meet its annulus; the leaves that
remain are compared row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.tables import kept

SCALE = 256  # a component x counts as floor(SCALE * x)
LONGEST = 2 ** 26  # up to this length of scaled vectors, scores are exact in double precision
SAMPLE = 10_000  # vectors that split points are chosen from
FAN_OUT = 16  # split points of a node
LEAF = 8192  # vectors that a leaf should hold
BLOCK = 4096  # vectors, and anchors, that are compared in one group
AT_ONCE = 512  # anchors whose scores are held at once


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(1)[:, None] + (others ** 2).sum(1) - 2 * points @ others.T
    return np.sqrt(np.maximum(squares, 0))


def far_points(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct points, each the farthest from those before it."""
    chosen = points[:1]
    nearest = distances(points, chosen)[:, 0]
    while len(chosen) < count and nearest.max() > 1e-3:
        chosen = np.vstack([chosen, points[nearest.argmax()]])
        nearest = np.minimum(nearest, distances(points, chosen[-1:])[:, 0])
    return chosen


class SplitTree:
    """Nodes of split points and children; a child below 0 is the leaf ~child."""

    def __init__(self, sample: np.ndarray, longest: float, rows: int, leaf: int, fan_out: int = FAN_OUT) -> None:
        self.square = longest ** 2
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.leaves = 0
        self.fan_out, self.leaf = fan_out, leaf
        self.root = self._grow(self.lifted(sample), rows)
        #: For each node the least and greatest distance from point i to the vectors below point j.
        self.low = [np.full((len(points), len(points)), np.inf) for points, _ in self.nodes]
        self.high = [np.full((len(points), len(points)), -np.inf) for points, _ in self.nodes]

    def _grow(self, points: np.ndarray, rows: float) -> int:
        count = min(self.fan_out, int(np.ceil(rows / self.leaf)))
        split = far_points(points, count) if count > 1 and len(points) > 1 else points[:0]
        if len(split) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.nodes)
        self.nodes.append((split, []))
        nearest = distances(points, split).argmin(1)
        for j in range(len(split)):
            own = points[nearest == j]
            self.nodes[node][1].append(self._grow(own, rows * len(own) / len(points)))
        return node

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(self.square - (vectors ** 2).sum(1), 0))])

    def place(self, vectors: np.ndarray, seen: Callable[[int, np.ndarray, np.ndarray], None] | None = None) -> np.ndarray:
        """The leaf of each vector; ``seen`` learns of the distances at each node and the child that was taken."""
        points, leaves = self.lifted(vectors), np.zeros(len(vectors), np.int32)
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                leaves[rows] = ~node
                continue
            split, children = self.nodes[node]
            found = distances(points[rows], split)
            nearest = found.argmin(1)
            if seen:
                seen(node, found, nearest)
            waiting += [(child, own) for j, child in enumerate(children) if len(own := rows[nearest == j])]
        return leaves

    def reached(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, leaf) such that the leaf may hold vectors that score from ``least`` to ``most``."""
        own = (anchors ** 2).sum(1) + self.square
        near, far = (np.sqrt(np.maximum(own - 2 * scores, 0)) for scores in (most, least))
        slack = 1e-6 * np.sqrt(self.square)  # for rounding
        points = np.column_stack([anchors, np.zeros(len(anchors))])
        waiting, found = [(self.root, np.flatnonzero(least <= most))], []
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                found.append((rows, np.full(len(rows), ~node)))
                continue
            split, children = self.nodes[node]
            to_split = distances(points[rows], split)
            for j, child in enumerate(children):
                low, high = self.low[node][:, j], self.high[node][:, j]
                closest = np.maximum(low - to_split, to_split - high).max(1)
                farthest = (to_split + high).min(1)
                kept_rows = rows[(closest <= far[rows] + slack) & (farthest >= near[rows] - slack)]
                if len(kept_rows):
                    waiting.append((child, kept_rows))
        return tuple(np.concatenate(x).astype(np.int32) for x in zip(*found)) if found else (np.empty(0, np.int32),) * 2


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def learn_ranges(tree: SplitTree, placed: DataFrame) -> None:
    """Fill the distance ranges of ``tree`` from all vectors."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = ([x.copy() for x in side] for side in (tree.low, tree.high))

        def seen(node: int, found: np.ndarray, nearest: np.ndarray) -> None:
            for j in np.unique(nearest):
                own = found[nearest == j]
                low[node][:, j] = np.minimum(low[node][:, j], own.min(0))
                high[node][:, j] = np.maximum(high[node][:, j], own.max(0))

        for batch in batches:
            if len(batch):
                tree.place(matrix(batch.column("vector")), seen)
        for node, (nearest, farthest) in enumerate(zip(low, high)):
            i, j = np.nonzero(np.isfinite(nearest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), node)), pa.array(i), pa.array(j), pa.array(nearest[i, j]),
                 pa.array(farthest[i, j])], ["node", "i", "j", "low", "high"])

    ranges = (placed.select("vector").mapInArrow(measure, "node long, i long, j long, low double, high double")
              .groupBy("node", "i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    # At most FAN_OUT squared rows for each node of a tree grown from a bounded sample.
    for node, i, j, low, high in ranges.collect():
        tree.low[node][i, j], tree.high[node][i, j] = low, high


def compared(placed: DataFrame, visits: DataFrame, choose: Callable[..., Iterator[tuple]], result: str) -> DataFrame:
    """Compare the vectors of each leaf with the anchors that visit it, in groups of bounded size.

    ``choose`` gets the anchor's row, its scores, and the ids and labels of the
    vectors in ascending order of their ids, and gives rows of ``result``.
    """
    names = [field.split()[0] for field in result.split(", ")]
    sizes = (placed.groupBy("leaf").agg((1 + F.count(F.lit(1)) / BLOCK).cast("int").alias("row_parts"))
             .join(visits.groupBy("leaf").agg((1 + F.count(F.lit(1)) / BLOCK).cast("int").alias("anchor_parts")), "leaf"))
    group = ["leaf", "row_part", "anchor_part"]

    def dealt(frame: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return (frame.join(sizes, "leaf").withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .drop("row_parts", "anchor_parts").groupBy(*group))

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors, asked = matrix(rows.column("vector")).T, anchors.drop(["vector"]).to_pylist()
            asking = matrix(anchors.column("vector"))
            for first in range(0, len(asked), AT_ONCE):
                scores = (asking[first:first + AT_ONCE] @ vectors).astype(np.int64)
                for anchor, own in zip(asked[first:], scores):
                    found += choose(anchor, own, ids, labels)
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found)] if found
                        else [pa.array([], pa.int64())] * len(names), names)

    return dealt(visits, "anchor_id", "anchor_part", "row_part").cogroup(
        dealt(placed, "vec_id", "row_part", "anchor_part")).applyInArrow(compare, result)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, leaf: int = LEAF) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window below the positive.

    ``vectors`` has vec_id, label and embedding (an array of numbers); ``anchors``
    is a condition on vec_id. A row's score is its integer inner product with the
    anchor, of components scaled by SCALE and rounded down. An anchor's positives
    are its ``positives`` best other rows of the same label; its negatives have
    other labels and a score from ``least`` to ``most`` percent of the positive's.
    Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; fewer rows where fewer fit. Rows with a null vec_id or label,
    a null vector or one with null or non-finite components take no part, nor do
    vectors of another size than most, or over LONGEST / SCALE long. Repeated rows
    of one vec_id count once; other columns are ignored.
    """
    spark = vectors.sparkSession
    result = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    number = F.col("embedding").cast("array<double>")
    sound = F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < LONGEST / SCALE))
    scaled = F.transform(number, lambda x: F.floor(x * SCALE).cast("int"))
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x.cast("long"))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"),
                      scaled.alias("vector")).dropDuplicates(["vec_id"]).withColumn("square", square)
              .where(F.col("square") <= LONGEST ** 2))
    fixed = kept(usable, "whole-number-vectors")
    sizes = (fixed.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max("square").alias("square"))
             .orderBy(F.desc("n"), "size").first())
    if sizes is None or not sizes["size"]:
        return spark.createDataFrame([], result)
    rows = fixed.where(F.size("vector") == sizes["size"]).drop("square")
    sample = rows.sample(min(1.0, 1.2 * SAMPLE / sizes["n"]), seed=5).limit(SAMPLE).toArrow()
    sample = sample if len(sample) else rows.limit(SAMPLE).toArrow()
    tree = SplitTree(matrix(sample.column("vector")), np.sqrt(sizes["square"]), sizes["n"], leaf)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("leaf", pa.array(tree.place(matrix(batch.column("vector")))))

    placed = kept(rows.mapInArrow(place, "vec_id long, label long, vector array<int>, leaf int"), "vector-leaves")
    learn_ranges(tree, placed)

    def visits(asked: DataFrame, name: str) -> DataFrame:
        """Each anchor once for every leaf that its scores from ``least`` to ``most`` reach."""

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    bounds = (batch.column(c).to_numpy() for c in ("least", "most"))
                    row, leaves = tree.reached(matrix(batch.column("vector")), *bounds)
                    yield batch.take(pa.array(row)).append_column("leaf", pa.array(leaves))

        return kept(asked.mapInArrow(route, f"{', '.join(f'{c} {t}' for c, t in asked.dtypes)}, leaf int"), name)

    def alike(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        own = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["anchor_id"]))
        for i in own[np.argsort(-scores[own], kind="stable")[:positives]]:
            yield anchor["anchor_id"], ids[i], scores[i]

    def unlike(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        own = np.flatnonzero((labels != anchor["label"]) & (scores >= anchor["least"]) & (scores <= anchor["most"]))
        own = own[np.argsort(-scores[own], kind="stable")]
        for positive in anchor["positives"]:
            share, whole = 100 * scores[own], positive["score"]
            for i in own[(share >= least * whole) & (share <= most * whole)][:negatives]:
                yield anchor["anchor_id"], positive["id"], whole, ids[i], scores[i]

    def best(found: DataFrame, by: list[str], score: str, other: str, count: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), other))
        return found.withColumn("rank", rank).where(F.col("rank") <= count)

    asking = kept(placed.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector",
                                               F.col("leaf").alias("home")), "anchors")
    pair = "anchor_id long, vec_id long, score long"
    # The anchor's own leaf gives a score that its positives reach; only what may score as much is searched then.
    at_home = kept(compared(placed, asking.withColumnRenamed("home", "leaf"), alike, pair), "positives-at-home")
    bound = (best(at_home, ["anchor_id"], "score", "vec_id", positives).where(F.col("rank") == positives)
             .select("anchor_id", F.col("score").cast("double").alias("least")))
    widest = float(sizes["square"])
    asked = asking.join(bound, "anchor_id", "left").withColumns(
        {"least": F.coalesce("least", F.lit(-widest)), "most": F.lit(widest)})
    elsewhere = visits(asked, "positive-visits").where(F.col("leaf") != F.col("home"))
    found = at_home.unionByName(compared(placed, elsewhere, alike, pair))
    chosen = kept(best(found, ["anchor_id"], "score", "vec_id", positives), "positives")

    # Below a negative score there is no window.
    windows = chosen.where(F.col("score") >= 0).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"),
        (F.min("score") * (least / 100) - 1).alias("least"), (F.max("score") * (most / 100) + 1).alias("most"))
    below = compared(placed, visits(asking.join(windows, "anchor_id"), "negative-visits"), unlike,
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(below, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
