"""Pack token sequences of documents into windows of fixed length with little padding.

Best-fit decreasing: a document longer than a window is first cut into full
windows; what remains of each document, longest first, goes to the open window
with the least room that still holds it. A segment tree over the remaining room
finds that window in a few steps. Only sizes are packed, never the ids
themselves, so a document moves as a row of numbers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.word_tokens import text_slices, word_encoder

PIECES_PER_GROUP = 100_000


class OpenWindows:
    """Open windows by remaining room, in a segment tree that counts those under each node."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (window, room) with the least room of at least ``size``, if any."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing larger under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def token_pieces(documents: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Encode each document, append ``end_id`` and cut it after every ``window`` ids.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers) and
    doc_tokens. A null or empty text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            for first, last in text_slices(texts):
                ids, starts = encoder.encode(texts.slice(first, last - first))
                rows: list[tuple[int, int, int, int, int]] = []
                for i in range(last - first):
                    own = np.append(ids[starts[i]:starts[i + 1]], end_id).astype("<u4")
                    for at in range(0, len(own), window):
                        piece = own[at:at + window]
                        rows.append((first + i, at, len(piece), zlib.crc32(piece.tobytes()), len(own)))
                columns = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_pieces(pieces: DataFrame, groups: int, window: int) -> DataFrame:
    """Assign each row of ``pieces`` (with a ``length`` of 1 to ``window``) a place in a window.

    Rows are dealt evenly to ``groups`` groups that are packed side by side;
    a group has at most one window per piece. Adds sequence_id (unique over all
    groups) and offset (places in a sequence are gapless from 0).
    """
    names = pieces.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, used, windows = None, 0, OpenWindows(window)
        for batch in batches:
            sequences, offsets = [], []
            for own, length in zip(batch.column("_group").to_pylist(), batch.column("length").to_pylist()):
                if own != group:
                    group, used, windows = own, 0, OpenWindows(window)
                found = windows.take_tightest(length)
                if found is None:
                    found, used = (used, window), used + 1
                sequence, room = found
                if room > length:
                    windows.put(sequence, room - length)
                sequences.append((own << 32) + sequence)
                offsets.append(window - room)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                [*names, "sequence_id", "offset"])

    group = F.pmod(F.xxhash64(*names), F.lit(groups)).alias("_group")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.select("*", group).repartition(groups, "_group")
            .sortWithinPartitions("_group", F.desc("length"), *[n for n in names if n != "length"])
            .mapInArrow(pack, f"{schema}, sequence_id long, offset long"))


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all ``documents`` (doc_id, text) into sequences of at most ``window`` ids.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset. Each id lies in exactly one piece. Null or empty texts
    are the end id alone; repeated rows and null doc_ids are packed like any
    other row; other columns are ignored; no documents give no rows.
    """
    groups = max(1, -(-documents.count() // PIECES_PER_GROUP))
    return pack_pieces(token_pieces(documents, tokenizer, window, end_id), groups, window)
