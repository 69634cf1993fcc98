"""Approximate nearest neighbours by largest inner product, with an adaptive scan of dimensions.

Vectors are extended by one coordinate that gives all the same length, so that
the largest inner product is the smallest distance, and rotated at random, so
that the first coordinates of a difference foretell its length. They are dealt
to lists around centres fitted on a bounded sample; a query probes the lists
nearest to it. Within a list, distances grow column block by column block, and a
candidate is abandoned as soon as a hypothesis test on its partial distance says
that it will not reach the nearest ones. What survives is ranked by the exact
inner product of the original vectors.

How many lists a query probes is measured on the sample: enough that they hold
the wanted share of the nearest vectors. Embeddings that cluster well need few
lists, others most of them; tests measure the recall against brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.tables import kept

SAMPLE = 10_000  # vectors that the centres are fitted on
VECTORS_PER_LIST = 4000
MOST_LISTS = 1024
RECALL = 0.98  # share of the nearest vectors that the probed lists hold
TRIALS = 500  # queries of the sample that this share is measured on
BLOCK = 4096  # candidates in one block of a list
QUERIES = 1024  # queries that meet a block at once
HELD = 50_000  # queries whose best vectors a task holds before it passes them on
COLUMNS = 16  # dimensions in a column block
DOUBT = 3.0  # how far a partial distance must exceed its bound, in standard errors


class Space:
    """The rotated space and the centres of the lists."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.longest = longest
        size = sample.shape[1] + 1
        self.rotation = np.linalg.qr(rng.standard_normal((size, size)))[0].astype(np.float32)
        points = self.place(sample)
        centres = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(8):
            nearest = self._distances(points, centres).argmin(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, points)
            counts = np.bincount(nearest, minlength=len(centres))
            centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        self.centres = centres

    @staticmethod
    def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (centres ** 2).sum(1) - 2 * points @ centres.T

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors; a query's extra coordinate is 0, a candidate's fills it up to the common length."""
        scaled = vectors.astype(np.float64) / self.longest
        rest = np.zeros(len(scaled)) if query else np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1)))
        return np.column_stack([scaled, rest]).astype(np.float32) @ self.rotation

    def lists(self, points: np.ndarray) -> np.ndarray:
        """The lists from nearest to farthest of each point."""
        return self._distances(points, self.centres).argsort(1, kind="stable")

    def probes(self, sample: np.ndarray, k: int, recall: float, seed: int = 7) -> int:
        """How many lists queries must probe to meet ``recall`` of their ``k`` nearest vectors in ``sample``."""
        k = min(k, len(sample) - 1)
        if k < 1:
            return len(self.centres)
        chosen = np.random.default_rng(seed).choice(len(sample), min(TRIALS, len(sample)), replace=False)
        products = sample[chosen] @ sample.T
        products[np.arange(len(chosen)), chosen] = -np.inf
        nearest = np.argpartition(-products, k - 1, axis=1)[:, :k]
        turn = self.lists(self.place(sample[chosen], query=True)).argsort(1)
        own = self.lists(self.place(sample))[:, 0]
        return int(np.quantile(np.take_along_axis(turn, own[nearest], axis=1), recall, method="higher")) + 1


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(products: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -products))[:k]


def scan_block(queries: np.ndarray, points: np.ndarray, k: int) -> list[np.ndarray]:
    """For each rotated query the indices of ``points`` that may be among its ``k`` nearest (ties included)."""
    size = points.shape[1]
    first = points[:max(256, 4 * k)]
    known = (queries ** 2).sum(1)[:, None] + (first ** 2).sum(1) - 2 * queries @ first.T
    bound = np.partition(known, k - 1, axis=1)[:, k - 1] if len(first) > k else np.full(len(queries), np.inf)
    bound = np.maximum(bound, 0) * (1 + 1e-4) + 1e-5
    head, columns = slice(0, COLUMNS), min(COLUMNS, size)
    partial = ((queries[:, head] ** 2).sum(1)[:, None] + (points[:, head] ** 2).sum(1)
               - 2 * queries[:, head] @ points[:, head].T)

    def limit(done: int) -> np.ndarray:
        return bound if done == size else bound * done / size * (1 + DOUBT / np.sqrt(done)) ** 2

    row, place = np.nonzero(partial <= limit(columns)[:, None])
    distance = partial[row, place]
    while columns < size:
        block = slice(columns, min(columns + COLUMNS, size))
        distance = distance + ((queries[row, block] - points[place, block]) ** 2).sum(1)
        columns = block.stop
        alive = distance <= limit(columns)[row]
        row, place, distance = row[alive], place[alive], distance[alive]
    return np.split(place, np.searchsorted(row, np.arange(1, len(queries))))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL,
                    lists: int | None = None) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, itself excluded.

    The lists that a query probes hold about ``recall`` of its nearest vectors.

    Both frames have vec_id and embedding (an array of numbers). Returns
    query_id, rank (from 1), vec_id and score, the inner product of the original
    vectors in double precision; ties go to the smaller vec_id, and fewer
    candidates than ``k`` are all returned. Rows whose vec_id or embedding is
    null, whose components are all zero, null or non-finite in part, or whose
    length is not that of most vectors take no part; repeated rows of one vec_id
    count once; other columns are ignored.
    """
    spark = vectors.sparkSession
    number = F.col("embedding")
    sound = (F.col("vec_id").isNotNull() & F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists(number, lambda x: x != 0))

    def usable(frame: DataFrame) -> DataFrame:
        return (frame.select("vec_id", number.cast("array<double>").alias("embedding")).where(sound)
                .dropDuplicates(["vec_id"]))

    result = "query_id long, rank int, vec_id long, score double"
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    sizes = (usable(vectors).groupBy(F.size("embedding").alias("size"))
             .agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest")).orderBy(F.desc("n"), "size").first())
    if sizes is None:
        return spark.createDataFrame([], result)
    right_size = F.size("embedding") == sizes["size"]
    rows = usable(vectors).where(right_size)
    sample = rows.sample(min(1.0, 1.2 * SAMPLE / sizes["n"]), seed=5).limit(SAMPLE).toArrow()
    if not len(sample):
        sample = rows.limit(SAMPLE).toArrow()
    known = _matrix(sample.column("embedding").combine_chunks())
    space = Space(known, sizes["longest"], lists or min(MOST_LISTS, -(-sizes["n"] // VECTORS_PER_LIST)))
    # In a sample of a table the nearest vectors are as much fewer as the sample is smaller.
    probes = space.probes(known, -(-k * len(known) // sizes["n"]), recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = space.place(_matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([pa.array(space.lists(points)[:, 0].astype(np.int32)),
                                                  *batch.columns], ["list", "vec_id", "embedding"])

    kind = "vec_id long, embedding array<double>"
    placed = kept(rows.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(place, f"list int, {kind}"),
                  "vector-lists")
    # One row per list, of which there are at most MOST_LISTS.
    held = dict(placed.groupBy("list").count().collect())
    filled = np.array([held.get(i, 0) for i in range(len(space.centres))])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = space.lists(space.place(_matrix(batch.column("embedding")), query=True))
                # Lists until enough are probed and k candidates beside the query are among them.
                enough = (np.cumsum(filled[order], axis=1) <= k).sum(1) + 1
                count = np.minimum(np.maximum(enough, probes), order.shape[1])
                row = np.repeat(np.arange(len(batch)), count)
                chosen = order[np.arange(order.shape[1]) < count[:, None]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chosen.astype(np.int32)), *(c.take(pa.array(row)) for c in batch.columns)],
                    ["list", "vec_id", "embedding"])

    asked = (usable(queries).where(right_size).withColumn("vec_id", F.col("vec_id").cast("long"))
              .mapInArrow(probe, f"list int, {kind}"))

    def blocks(frame: DataFrame, parts: Column, name: str) -> DataFrame:
        """The rows of each list, dealt by their ids to ``parts`` blocks of bounded size."""
        return (frame.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts)).groupBy("list", "part")
                .agg(F.collect_list(F.struct("vec_id", "embedding")).alias(name)).drop("part"))

    list_parts = F.element_at(F.array(*[F.lit(1 + int(n) // BLOCK) for n in filled]), F.col("list") + 1)
    query_parts = F.lit(1 + queries.count() // QUERIES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best of each query so far, over all blocks that this task scans.
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i in range(len(batch)):
                both = [batch.column(name)[i].values for name in ("queries", "vectors")]
                asked_ids, ids = (x.field("vec_id").to_numpy() for x in both)
                wanted, given = (_matrix(x.field("embedding")) for x in both)
                found = scan_block(space.place(wanted, query=True), space.place(given), k + 1)
                for query_id, query, places in zip(asked_ids.tolist(), wanted, found):
                    places = places[ids[places] != query_id]
                    # Summed row by row, so that equal vectors have equal products.
                    own, products = ids[places], (given[places] * query).sum(1)
                    if query_id in best:
                        own, products = (np.concatenate(x) for x in zip(best[query_id], (own, products)))
                    order = _best(products, own, k)
                    best[query_id] = own[order], products[order]
                if len(best) > HELD:
                    yield gathered(best)
                    best = {}
        if best:
            yield gathered(best)

    def gathered(best: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, products = (np.concatenate(x) for x in zip(*best.values()))
        queries = np.repeat(np.fromiter(best, np.int64, len(best)), [len(own) for own, _ in best.values()])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (queries, ids, products)],
                                          ["query_id", "vec_id", "score"])

    met = blocks(asked, query_parts, "queries").join(blocks(placed, list_parts, "vectors"), "list")
    pairs = met.select("queries", "vectors").mapInArrow(scan, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
