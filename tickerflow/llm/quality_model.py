"""Score documents by co-training a classifier of their text with one of their metadata.

Two logistic classifiers see different views of a document: what it says, and
where it comes from. Each is trained on labelled documents; in every round each
passes the unlabelled documents it is most certain of, with its label, to the
other. Both are then calibrated on labelled documents kept aside, and a last
small classifier weighs the calibrated views into one score for every document.

Training uses bounded samples; every document is scored from its whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.word_tokens import text_slices

LABELLED = 5000  # labelled documents to learn from
POOL = 3000  # unlabelled documents to exchange
ROUNDS = 5
SHARE = 100  # documents that each view may pass on in a round
CERTAIN = 0.95
PAIRS = 512  # buckets of byte pairs
BUCKETS = 64  # buckets of each metadata column
SLICE_BYTES = 4 << 20


def text_view(texts: list[bytes]) -> np.ndarray:
    """Features of whole texts: byte pairs, length, distinct words and distinct lines."""
    result = np.zeros((len(texts), PAIRS + 3), np.float32)
    for i, text in enumerate(texts):
        codes = np.frombuffer(text, np.uint8).astype(np.uint32)
        if len(codes) > 1:
            pairs = (codes[:-1] * 256 + codes[1:]) * np.uint32(2654435761) >> np.uint32(23)
            result[i, :PAIRS] = np.sqrt(np.bincount(pairs, minlength=PAIRS) / len(pairs))
        words = text.split()
        size = max(1, len(words))
        lines = text.splitlines()
        result[i, PAIRS:] = (np.log1p(len(words)) / 5, len(set(words)) / size * np.log1p(size) / 5,
                             len(set(lines)) / max(1, len(lines)))
    return result


def metadata_view(columns: dict[str, list]) -> np.ndarray:
    """Features of metadata values: hashed text values, logarithms of numbers; nulls have their own bucket."""
    parts = []
    for name, values in columns.items():
        part = np.zeros((len(values), BUCKETS), np.float32)
        for i, value in enumerate(values):
            if isinstance(value, (int, float)):
                value = int(np.log1p(max(value, 0)) * 2) if value == value else None
            part[i, zlib.crc32(f"{name}={value}".encode()) % BUCKETS] = 1
        parts.append(part)
    return np.concatenate(parts, axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic regression, by accelerated gradient descent."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    step = 4 / (np.linalg.norm(x, 2) ** 2 / len(x) + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for i in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y
        new = ahead - step * (x.T @ error / len(x) + penalty * ahead)
        ahead, weights = new + i / (i + 3) * (new - weights), new
    return weights


def margin(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin(x, weights)))


@dataclass
class QualityModel:
    """Weights of the two views, of their calibrations, and of the combination of both."""

    views: list[np.ndarray]
    calibrations: list[np.ndarray]
    combination: np.ndarray

    def scores(self, views: list[np.ndarray]) -> list[np.ndarray]:
        """Calibrated probability by each view, and by both."""
        margins = [margin(margin(x, w)[:, None], c) for x, w, c in zip(views, self.views, self.calibrations)]
        return [*(1 / (1 + np.exp(-m)) for m in margins), probability(np.column_stack(margins), self.combination)]


def co_train(views: list[np.ndarray], labels: np.ndarray, pool: list[np.ndarray]) -> QualityModel:
    """Train both views on ``labels`` and on what each passes to the other from ``pool``."""
    aside = np.arange(len(labels)) % 4 == 3
    if len(set(labels[aside])) < 2:
        aside = np.ones(len(labels), bool)
        learned = aside
    else:
        learned = ~aside
    given = [[x[learned]] for x in views]
    targets = [[labels[learned]] for _ in views]
    free = np.ones(len(pool[0]), bool)
    for _ in range(ROUNDS):
        weights = [fit_logistic(np.concatenate(x), np.concatenate(y)) for x, y in zip(given, targets)]
        checks = [fit_logistic(margin(x[aside], w)[:, None], labels[aside]) for x, w in zip(views, weights)]
        passed = 0
        for mine, other in ((0, 1), (1, 0)):
            rows = np.flatnonzero(free)
            sure = probability(margin(pool[mine][rows], weights[mine])[:, None], checks[mine])
            for label, certainty in ((1, sure), (0, 1 - sure)):
                best = np.argsort(-certainty, kind="stable")[:SHARE // 2]
                chosen = rows[best[certainty[best] >= CERTAIN]]
                given[other].append(pool[other][chosen])
                targets[other].append(np.full(len(chosen), label))
                free[chosen] = False
                passed += len(chosen)
        if not passed:
            break
    weights = [fit_logistic(np.concatenate(x), np.concatenate(y)) for x, y in zip(given, targets)]
    checks = [fit_logistic(margin(x[aside], w)[:, None], labels[aside]) for x, w in zip(views, weights)]
    margins = [margin(margin(x[aside], w)[:, None], c) for x, w, c in zip(views, weights, checks)]
    return QualityModel(weights, checks, fit_logistic(np.column_stack(margins), labels[aside]))


def _views(batch: pa.RecordBatch, first: int, last: int, metadata: list[str]) -> list[np.ndarray]:
    part = batch.slice(first, last - first)
    texts = pc.fill_null(part.column("text").cast(pa.binary()), b"").to_pylist()
    return [text_view(texts), metadata_view({name: part.column(name).to_pylist() for name in metadata})]


def train(documents: DataFrame, labels: DataFrame, metadata: list[str], labelled: int = LABELLED,
          pool: int = POOL) -> QualityModel | None:
    """Co-train on at most ``labelled`` rows of ``labels`` (doc_id, quality 0 or 1) and ``pool`` other documents.

    Labels that are null or contradict each other are left out. None if there is
    no label of either kind.
    """
    marks = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("_label"), F.max("quality").alias("_most"))
             .where(F.col("_label") == F.col("_most")).drop("_most"))
    total, count = documents.count(), labels.count()
    # At most ``labelled`` rows, so every executor can hold them.
    chosen = marks.where(F.col("doc_id").isNotNull()).sample(min(1.0, 1.3 * labelled / max(count, 1)), seed=6)
    chosen = F.broadcast(chosen.limit(labelled).withColumnRenamed("doc_id", "_marked"))
    marked = documents.select("doc_id", "text", *metadata).join(chosen, F.col("doc_id") == F.col("_marked"), "left")
    rows = marked.where(F.col("_label").isNotNull() | (F.rand(8) < min(1.0, pool / max(total, 1))))

    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column("text"), SLICE_BYTES):
                both = [pa.array(list(x), pa.list_(pa.float32())) for x in _views(batch, first, last, metadata)]
                yield pa.RecordBatch.from_arrays([batch.column("_label").slice(first, last - first), *both],
                                                 ["label", "text", "metadata"])

    kind = labels.schema["quality"].dataType.simpleString()
    table = rows.mapInArrow(view, f"label {kind}, text array<float>, metadata array<float>").toArrow()
    if not len(table):
        return None
    known = pc.is_valid(table.column("label")).to_numpy()
    target = table.column("label").drop_null().to_numpy().astype(float)
    if len(set(target)) < 2:
        return None
    both = [np.asarray(table.column(name).combine_chunks().flatten()).reshape(len(table), -1)
            for name in ("text", "metadata")]
    return co_train([x[known] for x in both], target, [x[~known] for x in both])


def score(documents: DataFrame, model: QualityModel | None, metadata: list[str]) -> DataFrame:
    """Quality of every document: doc_id, text_score, metadata_score, score and good (a score of 0.5 or more).

    Scores are probabilities that the document is good. Null texts count as
    empty and null metadata as a value of its own; without a model all scores
    are null and every document is good; repeated rows get equal scores.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column("text"), SLICE_BYTES):
                found = model.scores(_views(batch, first, last, metadata)) if model else [[None] * (last - first)] * 3
                good = found[2] >= 0.5 if model else [True] * (last - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), *(pa.array(x, pa.float64()) for x in found),
                     pa.array(good, pa.bool_())], ["doc_id", "text_score", "metadata_score", "score", "good"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", *metadata).mapInArrow(
        rate, f"doc_id {kind}, text_score double, metadata_score double, score double, good boolean")
