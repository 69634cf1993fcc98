"""Language identification with a small bidirectional gated recurrent network over bytes.

The network is trained in numpy by backpropagation through time on windows of a
bounded sample of labelled texts. It gives every byte position a probability for
each language; a document's probabilities are the mean over all its positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.llm.tables import Bundle
from tickerflow.llm.word_tokens import text_slices

UNKNOWN = "und"
SAMPLE = 4000  # labelled texts to train on, dealt evenly to the languages
LEAST = 20  # texts of each language, if it has so many, however many languages there are
EXCERPT = 400  # characters taken at a random place of each
HIDDEN = 8
STEP = 64  # bytes in a training window
WINDOW = 128  # bytes that are read in one go when predicting
SLICE_BYTES = 1 << 18


class ByteGru:
    """Two gated recurrent layers, one reading forwards and one backwards, under a softmax.

    Arrays are laid out (direction, feature, window). Gates are in the order
    reset, update, candidate.
    """

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        scale = 1 / np.sqrt(hidden)
        self.weights = [(rng.standard_normal(shape) * s).astype(np.float32) for shape, s in (
            ((2, 3 * hidden, 256), 0.3), ((2, 3 * hidden, hidden), scale), ((classes, 2 * hidden), scale),
            ((classes, 1), 0.0))]

    def states(self, text: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states (position, 2 * hidden, window) for ``text`` of shape (window, position)."""
        entry, inner = self.weights[:2]
        size, (windows, steps) = self.hidden, text.shape
        state = np.zeros((2, size, windows), np.float32)
        result = np.empty((steps, 2 * size, windows), np.float32)
        letters = np.ascontiguousarray(text.T)
        for i in range(steps):
            seen = np.stack([entry[0].take(letters[i], axis=1), entry[1].take(letters[steps - 1 - i], axis=1)])
            kept = inner @ state
            gates = seen[:, :2 * size] + kept[:, :2 * size]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            fresh = gates[:, :size] * kept[:, 2 * size:]
            fresh += seen[:, 2 * size:]
            np.tanh(fresh, out=fresh)
            if trace is not None:
                trace.append((state, gates, fresh, kept[:, 2 * size:]))
            state = fresh + gates[:, size:] * (state - fresh)
            result[i, :size], result[steps - 1 - i, size:] = state
        return result

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """(position, class, window) from hidden states."""
        scores = self.weights[2] @ states + self.weights[3]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        return scores / scores.sum(1, keepdims=True)

    def gradients(self, text: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over all positions, by backpropagation through time."""
        inner, out = self.weights[1:3]
        size, (windows, steps), trace = self.hidden, text.shape, []
        states = self.states(text, trace)
        error = self.probabilities(states)
        error[:, labels, np.arange(windows)] -= 1
        error *= weight / (windows * steps)
        to_out = np.einsum("tcw,thw->ch", error, states)
        to_states = out.T @ error
        to_inner, carried = np.zeros_like(inner), np.zeros((2, size, windows), np.float32)
        to_entry = np.zeros_like(self.weights[0])
        codes = np.arange(256)
        for i in reversed(range(steps)):
            before, gates, fresh, kept = trace[i]
            reset, update = gates[:, :size], gates[:, size:]
            carried = carried + np.stack([to_states[i, :size], to_states[steps - 1 - i, size:]])
            to_fresh = carried * (1 - update) * (1 - fresh ** 2)
            to_reset = to_fresh * kept * reset * (1 - reset)
            to_update = carried * (before - fresh) * update * (1 - update)
            to_kept = np.concatenate([to_reset, to_update, to_fresh * reset], axis=1)
            to_seen = np.concatenate([to_reset, to_update, to_fresh], axis=1)
            to_inner += to_kept @ before.transpose(0, 2, 1)
            for way, letters in enumerate((text[:, i], text[:, steps - 1 - i])):
                to_entry[way] += to_seen[way] @ (letters[:, None] == codes).astype(np.float32)
            carried = carried * update + inner.transpose(0, 2, 1) @ to_kept
        return [to_entry, to_inner, to_out, error.sum((0, 2))[:, None]]

    def fit(self, text: np.ndarray, labels: np.ndarray, rounds: int = 400, batch: int = 128, rate: float = 0.02,
            seed: int = 2) -> None:
        """Adam over random windows; classes weigh the same however rare they are."""
        rng = np.random.default_rng(seed)
        share = np.bincount(labels, minlength=len(self.weights[2]))
        weight = (len(labels) / np.maximum(share, 1) / max(1, (share > 0).sum())).astype(np.float32)
        means = [np.zeros_like(w) for w in self.weights]
        squares = [np.zeros_like(w) for w in self.weights]
        for step in range(1, rounds + 1):
            rows = rng.integers(0, len(text), batch)
            found = self.gradients(text[rows], labels[rows], np.minimum(weight[labels[rows]], 20))
            pace = rate * min(1, 2 * (1 - step / (rounds + 1)))
            for w, g, m, s in zip(self.weights, found, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= (pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def windows_of(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in rows of ``size``, padded with spaces: (rows, their text, their true lengths)."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = -(-lengths // size)
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    padded = b"".join(text + b" " * (-len(text) % size) for text in texts)
    return np.frombuffer(padded, np.uint8).reshape(-1, size), owner, np.minimum(size, lengths[owner] - number * size)


def fractions(counts: dict[str, int], most: int) -> dict[str, float]:
    """Which part of each language's rows to draw for about ``most`` rows, dealt as evenly as ``counts`` allow."""
    result, left = {}, most
    for done, (lang, count) in enumerate(sorted(counts.items(), key=lambda item: item[1])):
        drawn = min(count, max(LEAST, left // (len(counts) - done)))
        result[lang], left = drawn / count, left - drawn
    return result


def train(labelled: DataFrame, most: int = SAMPLE) -> tuple[ByteGru, list[str]] | None:
    """Fit a network on about ``most`` rows of ``labelled`` (text, lang); None without usable rows.

    Every language is learned, however rare: each gives about as many rows as the
    others, or all it has, drawn at random from the whole table. Each row gives
    an excerpt at a random place of its text. Rows with a null text or lang are
    left out.
    """
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    place = F.floor(F.rand(3) * F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    drawn = rows.sampleBy("lang", fractions(counts, most), seed=4) if counts else rows
    sample = drawn.select(F.substring("text", place, F.lit(EXCERPT)).alias("text"), "lang").toArrow().to_pylist()
    if not sample:
        return None
    languages = sorted({row["lang"] for row in sample})
    text, owner, lengths = windows_of([row["text"].encode() for row in sample], STEP)
    labels = np.array([languages.index(row["lang"]) for row in sample])[owner]
    whole = lengths == STEP if (lengths == STEP).any() else lengths > 0
    network = ByteGru(len(languages))
    network.fit(text[whole], labels[whole])
    return network, languages


def predict(documents: DataFrame, trained: tuple[ByteGru, list[str]] | None) -> DataFrame:
    """The most probable language of every whole text: all columns of ``documents`` with lang_pred and score.

    score is the mean probability of that language over all byte positions. A
    null text or one without letters is ``und`` with score 0, and so is any text
    if there was nothing to learn from. Only text is read; repeated rows get
    equal results; columns named lang_pred or score are replaced.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, languages = trained or (None, [])
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            lettered = lettered.to_numpy(zero_copy_only=False)
            chosen, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for first, last in text_slices(texts, SLICE_BYTES) if network else ():
                rows = np.flatnonzero(lettered[first:last]) + first
                if not len(rows):
                    continue
                text, owner, lengths = windows_of([texts[int(i)].as_py() for i in rows], WINDOW)
                sums = np.zeros((len(rows), len(languages)))
                for at in range(0, len(text), 2048):
                    part = slice(at, at + 2048)
                    found = network.probabilities(network.states(text[part]))
                    found *= (np.arange(WINDOW)[:, None] < lengths[part])[:, None]
                    np.add.at(sums, owner[part], found.sum(0).T)
                means = sums / sums.sum(1, keepdims=True)
                chosen[rows] = np.array(languages, object)[means.argmax(1)]
                scores[rows] = means.max(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chosen, pa.string()), pa.array(scores)],
                [*batch.schema.names, "lang_pred", "score"])

    bundle = Bundle(documents, ("text",), ("lang_pred", "score"))
    schema = T.StructType([*bundle.rows.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return bundle.rows.mapInArrow(label, schema).select(*bundle.restored())
