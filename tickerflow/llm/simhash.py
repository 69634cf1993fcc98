"""Group documents whose SimHash fingerprints differ in a few bits.

The 64 bits are cut into more blocks than bits may differ, so that two close
fingerprints agree on at least two whole blocks; fingerprints meet where two
blocks agree and are then compared bit by bit. Distinct fingerprints alone take
part, so exact copies cost nothing, and each meeting returns links that join
its close fingerprints instead of all close pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.tables import Bundle, kept
from tickerflow.llm.word_tokens import text_slices
from tickerflow.operators.graph import connected_components

SEED = 42
SLICE_BYTES = 1 << 20
# Fingerprints that are compared in one piece; larger meetings are split into pairs of parts.
PART = 20_000


def _shingle_hashes(text: bytes, shingle: int) -> list[int]:
    words = text.lower().split()
    if not words:
        return []
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b - 1], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])]


def _fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    own = [_shingle_hashes(text, shingle) for text in texts]
    counts = np.fromiter(map(len, own), np.int64, len(own))
    result = np.zeros(len(texts), np.uint64)
    filled = counts > 0
    if filled.any():
        hashes = np.array([h for part in own for h in part], np.uint64)
        starts = (np.cumsum(counts) - counts)[filled]
        half, found = counts[filled], np.zeros(filled.sum(), np.uint64)
        for bit in range(32):  # two bits at a time, counted in the halves of a 64-bit sum
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0000000100000001), starts)
            found |= (2 * (sums & np.uint64(0xFFFFFFFF)) > half).astype(np.uint64) << np.uint64(bit)
            found |= (2 * (sums >> np.uint64(32)) > half).astype(np.uint64) << np.uint64(bit + 32)
        result[filled] = found
    return result


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """The 64-bit SimHash of each text's shingles of ``shingle`` words, as (doc_id, text_key, fingerprint long).

    text_key is a hash that tells apart different texts under one doc_id.

    Words are split at ASCII white space and A-Z are lower-cased. A shorter text
    is one shingle; a null text or one without words has fingerprint 0.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            for first, last in text_slices(texts, SLICE_BYTES):
                values = _fingerprints(texts.slice(first, last - first).to_pylist(), shingle)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(first, last - first) for name in ("doc_id", "text_key")),
                     pa.array(values.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        digest, f"doc_id {kind}, text_key long, fingerprint long")


def block_keys(fingerprint: Column, most_bits: int) -> Column:
    """A key for each two of ``most_bits`` + 2 blocks of a fingerprint; close fingerprints share at least one."""
    edges = [round(64 * i / (most_bits + 2)) for i in range(most_bits + 3)]
    blocks = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1).cast("long"))
              for a, b in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(i).alias("blocks"), a.alias("first"), b.alias("second"))
                     for i, (a, b) in enumerate(combinations(blocks, 2))])


def joining_links(values: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly what the close pairs among distinct ``values`` connect.

    Each value found near another leaves the search, so a dense group takes few comparisons.
    """
    links, left = [], values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = np.bitwise_count(left ^ value) <= most_bits
            if near.any():
                found = left[near]
                links += [(value, other) for other in found]
                reached.extend(found)
                left = left[~near]
    return links


def close_links(values: DataFrame, most_bits: int, part: int = PART) -> DataFrame:
    """Links (src, dst) between distinct fingerprints that differ in at most ``most_bits`` bits.

    They connect the same fingerprints as all close pairs do. A meeting of over
    ``part`` fingerprints is dealt to one group for each two of its parts.
    """
    keyed = values.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), most_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    parts = F.ceil(F.col("size") / part)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    met = (keyed.join(sizes, "key").select("key", "fingerprint", own.alias("own"),
                                           F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"),
                                           parts.alias("parts"))
           .where((F.col("own") != F.col("other")) | (F.col("parts") == 1))
           .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in (0, 1)]
            if waiting is not None:
                columns = [np.concatenate(pair) for pair in zip(waiting, columns)]
            groups, prints = columns
            cuts = np.flatnonzero(np.diff(groups)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield links_of(prints[:last], cuts[:-1])
            waiting = groups[last:], prints[last:]
        if waiting is not None:
            yield links_of(waiting[1], np.empty(0, int))

    def links_of(prints: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        links = [pair for own in np.split(prints.view(np.uint64), cuts) for pair in joining_links(own, most_bits)]
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["src", "dst"])

    return met.repartition("group").sortWithinPartitions("group").mapInArrow(link, "src long, dst long").distinct()


def grouped_texts(documents: DataFrame, shingle: int, most_bits: int) -> DataFrame:
    """``fingerprints`` with group, the same for all linked fingerprints, and component_id, its smallest doc_id."""
    prints = kept(fingerprints(documents, shingle), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(close_links(least.select("fingerprint"), most_bits))
    grouped = least.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    found = grouped.join(smallest, "group").select("fingerprint", "group", "component_id")
    return prints.join(found, "fingerprint")


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose fingerprints are linked by at most ``most_bits`` differing bits.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id
    that links reach, the document itself included. Null and blank texts share
    fingerprint 0 and are linked like any other; repeated rows are kept; a group
    of null doc_ids alone has a null component_id; other columns are ignored.
    """
    return grouped_texts(documents, shingle, most_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    All columns of ``documents`` are returned. Of a group's rows that share the
    smallest doc_id one stays; rows of different groups stay even if they share
    a doc_id; documents without a doc_id all stay.
    """
    texts = grouped_texts(documents, shingle, most_bits).where(F.col("doc_id") == F.col("component_id"))
    leaders = texts.groupBy("group", F.col("doc_id").alias("_leader")).agg(F.min("text_key").alias("_leading")).drop(
        "group")
    bundle = Bundle(documents, ("doc_id", "text"))
    row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (bundle.rows.withColumns({"_row": row, "_text": F.xxhash64("text")})
            .join(leaders, (F.col("doc_id") == F.col("_leader")) & (F.col("_text") == F.col("_leading")), "left")
            .where(F.col("doc_id").isNull() | F.col("_leader").isNotNull())
            .dropDuplicates(["doc_id", "_row", "_text"]).select(*bundle.restored()))
