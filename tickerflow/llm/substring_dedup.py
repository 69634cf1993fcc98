"""Remove passages of words that occur more than once in a corpus.

Windows of ``window`` consecutive words are counted by super-k-mers: each window
is represented by the least-hashed short word group in it, its minimiser, and
consecutive windows with the same minimiser stay together as one packed string.
Equal windows have equal minimisers, so

1. a first pass over the texts notes only where each minimiser occurs; one that
   occurs once cannot belong to a repeated window and ends there,
2. the windows of the others travel as packed strings to their minimiser's
   bucket, where sorting brings equal windows together,
3. the words that repeated windows cover are cut from the texts.

A minimiser that occurs very often does not get one bucket: its windows are
counted one by one under their own 128-bit keys, partially summed before they
move, so that a passage in a third of all texts burdens no single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.llm.tables import kept
from tickerflow.llm.word_tokens import text_slices

WINDOW = 35
GROUP = 8  # words in a minimiser
SLICE_BYTES = 1 << 20
# Super-k-mers of one minimiser that share a bucket; beyond it windows are counted one by one.
BUCKET = 20_000
POSITION_BITS = 28
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    steps = [np.full(size, x, np.uint64) for x in (base, pow(base, -1, 1 << 64))]
    for step in steps:
        step[0] = 1
    return tuple(np.multiply.accumulate(step) for step in steps)


def _word_hashes(line: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``line[start:end]``, from running sums over the bytes."""
    power, inverse = _powers(1 << max(20, (len(line) + 1).bit_length()))
    codes = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
    sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(codes[line] * power[:len(line)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


def super_kmers(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """The super-k-mers of ``texts``: (minimiser, text index, first window, number of windows)."""
    words = [text.split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    windows = np.maximum(counts - window + 1, 0)
    if not windows.any():
        return (np.empty(0, np.int64),) * 4
    line = np.frombuffer(b" ".join(word for own in words for word in own), np.uint8)
    gaps = np.flatnonzero(line == 32)
    hashes = _word_hashes(line, np.append(0, gaps + 1), np.append(gaps, len(line)))
    size = min(GROUP, window)
    groups = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        groups = groups * np.uint64(0xBF58476D1CE4E5B9) + hashes[i:i + len(groups)]
    groups = _mixed(groups)
    # Order by hash, then by place: the high bits of each entry are hash, the low bits place.
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (groups & ~low) | np.arange(len(groups), dtype=np.uint64)
    reach, width = 1, window - size + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    firsts = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = (least[firsts[text] + start] & low).astype(np.int64)
    new = np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))
    at = np.flatnonzero(new)
    return groups[place[at]].view(np.int64), text[at], start[at], np.diff(np.append(at, len(text)))


def _places(documents: DataFrame, window: int) -> DataFrame:
    """(minimiser, doc_id, _text, start, windows) of every super-k-mer; _text is a key of the text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            for first, last in text_slices(texts, SLICE_BYTES):
                minimiser, text, start, windows = super_kmers(texts.slice(first, last - first).to_pylist(), window)
                rows = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(minimiser), batch.column("doc_id").take(rows), batch.column("_text").take(rows),
                     pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["minimiser", "doc_id", "_text", "start", "windows"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(find, f"minimiser long, doc_id {kind}, _text long, start int, windows int")


def _same_document(left: DataFrame, right: DataFrame):
    return left["doc_id"].eqNullSafe(right["doc_id"]) & left["_text"].eqNullSafe(right["_text"])


def _packed(documents: DataFrame, places: DataFrame, window: int, single: bool) -> DataFrame:
    """Cut the super-k-mers at ``places`` out of the texts as (bucket, packed, doc_id, _text, start).

    With ``single``, each window is a row of its own: bucket and packed are then
    the halves of its 128-bit key.
    """
    spans = (places.groupBy("doc_id", "_text").agg(F.collect_set(F.struct("minimiser", "start", "windows"))
                                                   .alias("spans")))
    # All columns go along, so that this shuffle of the texts is the one that the last join uses.
    held = documents.join(spans, _same_document(documents, spans)).select(
        *[documents[c] for c in documents.columns], "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for first, last in text_slices(texts, SLICE_BYTES):
                buckets, strings, rows, starts = [], [], [], []
                for i in range(first, last):
                    words = texts[i].as_py().split()
                    for span in batch.column("spans")[i].as_py():
                        start, end = span["start"], span["start"] + span["windows"]
                        if not single:
                            buckets.append(span["minimiser"])
                            strings.append(b" ".join(words[start:end + window - 1]))
                            starts.append(start)
                            rows.append(i)
                            continue
                        for at in range(start, end):
                            key = xxhash.xxh3_128_digest(b" ".join(words[at:at + window]))
                            buckets.append(int.from_bytes(key[:8], "little", signed=True))
                            strings.append(key[8:])
                            starts.append(at)
                            rows.append(i)
                taken = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(buckets, pa.int64()), pa.array(strings, pa.binary()), batch.column("doc_id").take(taken),
                     batch.column("_text").take(taken), pa.array(starts, pa.int32())],
                    ["bucket", "packed", "doc_id", "_text", "start"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return held.mapInArrow(cut, f"bucket long, packed binary, doc_id {kind}, _text long, start int")


def repeated_windows(strings: list[bytes], window: int) -> list[tuple[int, int, int]]:
    """Runs (string index, first window, number of windows) of windows that occur twice or more in ``strings``."""
    if len(strings) < 2:
        return []
    entries = []
    for row, string in enumerate(strings):
        ends = np.flatnonzero(np.frombuffer(string, np.uint8) == 32).tolist() + [len(string)]
        starts = [0, *(end + 1 for end in ends)]
        entries += [(string[a:b], row, i) for i, (a, b) in enumerate(zip(starts, ends[window - 1:]))]
    entries.sort()
    again = [a[0] == b[0] for a, b in zip(entries, entries[1:])]
    found = sorted((row, i) for (_, row, i), before, after in zip(entries, [False, *again], [*again, False])
                   if before or after)
    runs: list[tuple[int, int, int]] = []
    for row, i in found:
        if runs and runs[-1][0] == row and sum(runs[-1][1:]) == i:
            runs[-1] = (row, runs[-1][1], runs[-1][2] + 1)
        else:
            runs.append((row, i, 1))
    return runs


def _repeats_in_buckets(packed: DataFrame, window: int) -> DataFrame:
    """(doc_id, _text, start, windows) of the repeated windows, found bucket by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.RecordBatch | None = None
        for batch in batches:
            if waiting is not None:
                batch = pa.concat_batches([waiting, batch])
            buckets = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist()]
            yield repeats(batch, cuts)
            waiting = batch.slice(cuts[-1])
        if waiting is not None:
            yield repeats(waiting, [0, len(waiting)])

    def repeats(batch: pa.RecordBatch, cuts: list[int]) -> pa.RecordBatch:
        strings = batch.column("packed").slice(0, cuts[-1]).to_pylist()
        runs = [(a + row, first, size) for a, b in zip(cuts, cuts[1:])
                for row, first, size in repeated_windows(strings[a:b], window)]
        rows, firsts, sizes = np.array(runs, np.int64).reshape(-1, 3).T
        taken = pa.array(rows)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(taken), batch.column("_text").take(taken),
             pa.array((batch.column("start").to_numpy()[rows] + firsts).astype(np.int32)),
             pa.array(sizes.astype(np.int32))], ["doc_id", "_text", "start", "windows"])

    kind = packed.schema["doc_id"].dataType.simpleString()
    return (packed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(count, f"doc_id {kind}, _text long, start int, windows int"))


def _without(text: bytes, spans: list[dict[str, int]], window: int) -> tuple[int, int, bytes]:
    """Number of words, of removed words, and the text without the words that windows in ``spans`` cover."""
    space = SPACE[np.frombuffer(text, np.uint8)]
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    change = np.zeros(len(starts) + 1, np.int64)
    for span in spans:
        change[span["start"]] += 1
        change[span["start"] + span["windows"] + window - 1] -= 1
    removed = np.cumsum(change[:-1]) > 0
    # A removed word goes with the white space up to the next word.
    lengths = np.diff(np.append(starts, len(text)))
    keep = np.append(np.ones(starts[0], bool), np.repeat(~removed, lengths))
    return len(starts), int(removed.sum()), np.frombuffer(text, np.uint8)[keep].tobytes()


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW, bucket: int = BUCKET) -> DataFrame:
    """Cut every word that a repeated window of ``window`` words covers, all of its places included.

    ``documents`` has doc_id and text; words lie between ASCII white space and
    are compared unchanged. All columns are returned with what is left of the
    text, its white space included, and with n_words and n_removed (replacing
    columns of those names). Texts shorter than a window stay as they are; a
    null text has no words and stays null; repeated rows repeat each other's
    windows; null doc_ids are kept.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("_text"),
                             *[F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")][:len(others)])
    places = kept(_places(texts.select("doc_id", "text", "_text"), window), "super-kmers")
    # Written out, so that the join shuffles both sides and can split a frequent minimiser.
    counts = kept(places.groupBy("minimiser").agg(F.count(F.lit(1)).alias("_times")).where(F.col("_times") > 1),
                  "shared-minimisers")
    shared = places.join(counts, "minimiser")
    repeats = _repeats_in_buckets(_packed(texts, shared.where(F.col("_times") <= bucket), window, False), window)
    frequent = _packed(texts, shared.where(F.col("_times") > bucket), window, True)
    again = (frequent.groupBy("bucket", "packed").agg(F.count(F.lit(1)).alias("_times"))
             .where(F.col("_times") > 1).drop("_times"))
    singles = frequent.join(again, ["bucket", "packed"], "left_semi").select(
        "doc_id", "_text", "start", F.lit(1).alias("windows"))
    spans = (repeats.unionByName(singles).groupBy("doc_id", "_text")
             .agg(F.collect_set(F.struct("start", "windows")).alias("spans")))
    joined = texts.join(spans, _same_document(texts, spans), "left").select(
        *[texts[c] for c in texts.columns], "spans")
    carried = ["_others"] if others else []

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(first, last - first)
                contents, counts, removed = [], [], []
                for text, spans in zip(part.column("text").cast(pa.binary()), part.column("spans")):
                    text, spans = text.as_py(), spans.as_py()
                    n, cut = len((text or b"").split()), 0
                    if spans:
                        n, cut, text = _without(text, spans, window)
                    contents.append(text)
                    counts.append(n)
                    removed.append(cut)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(contents, pa.binary()).cast(pa.string()),
                     pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), *(part.column(c) for c in carried)],
                    ["doc_id", "text", "n_words", "n_removed", *carried])

    schema = T.StructType([texts.schema["doc_id"], T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           *(texts.schema[c] for c in carried)])
    return joined.mapInArrow(clean, schema).select(
        *[F.col(f"_others.`{c}`") if c in others else F.col(c)
          for c in documents.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
