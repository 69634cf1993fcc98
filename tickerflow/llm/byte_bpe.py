"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings with their merge ranks. Each byte is mapped to a
printable character, so that every rank becomes a sentencepiece piece scored by
its negative rank; with identity normalisation, sentencepiece then merges in
exactly the order of the ranks. A text is split by the vocabulary's pattern and
each distinct part of a batch is encoded once; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from tickerflow.llm.word_tokens import text_slices

#: How texts of these vocabularies are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 16 << 20
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
RARE_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it has one, else the next after U+00FF."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a small integer or a 32-bit float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    number_of = value if isinstance(value, int) else len(value)
    size = b""
    while number_of > 127:
        size += bytes([number_of & 127 | 128])
        number_of >>= 7
    size += bytes([number_of])
    return bytes([number << 3]) + size if isinstance(value, int) else bytes([number << 3 | 2]) + size + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ``i`` is ``tokens[i]``; one more piece stands for the unknown."""
    shown = byte_characters()
    pieces = [_field(1, "".join(shown[b] for b in token).encode()) + _field(2, -float(rank)) + _field(3, 1)
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unknown>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2)  # model type: BPE
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder for the rank file at ``path``."""

    def __init__(self, path: str, split: str = SPLIT) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[token] for token in tokens] != list(range(len(tokens))):
            raise ValueError(f"the ranks of {path} have gaps")
        self.split = regex.compile(split)
        self.characters = dict(enumerate(byte_characters()))
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.tokens = pa.array(tokens, pa.binary())
        # Tokens that merging does not reach by itself still stand for an equal part.
        shown = self._shown(tokens)
        self.direct = {text: [i] for i, (text, ids) in enumerate(zip(shown, self.model.encode(shown, num_threads=1)))
                       if ids != [i]}

    def _shown(self, parts: list[bytes]) -> list[str]:
        return [part.decode("latin-1").translate(self.characters) for part in parts]

    def _parts(self, parts: pa.Array) -> pa.ListArray:
        shown = self._shown(parts.cast(pa.binary()).to_pylist())
        coded = self.model.encode(shown, num_threads=1) if shown else []
        if self.direct:
            coded = [self.direct.get(text, ids) for text, ids in zip(shown, coded)]
        return pa.array(coded, pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array and where each text's ids start (one more than texts)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0]) if offsets[-1] else pa.py_buffer(b"")
        offsets = offsets - offsets[0]
        # No part reaches across the start of a run of white space, so texts can be
        # cut there; texts with rarer white space stay whole.
        space = SPACE[np.frombuffer(data, np.uint8)]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        for i in np.flatnonzero(pc.match_substring_regex(texts, RARE_SPACE).to_numpy(zero_copy_only=False)):
            cut[offsets[i]:offsets[i + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        begins = np.flatnonzero(cut)
        bounds = pa.py_buffer(np.append(begins, len(space)).astype(np.int64))
        pieces = pa.Array.from_buffers(pa.large_string(), len(begins), [None, bounds, data]).dictionary_encode()
        found = [self.split.findall(piece) for piece in pieces.dictionary.to_pylist()]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        parts = pa.array([part for own in found for part in own], pa.string()).dictionary_encode()
        ids = self._parts(parts.dictionary).take(parts.indices)
        ends = ids.offsets.to_numpy()[np.concatenate([[0], np.cumsum(counts)])]
        ids = pa.ListArray.from_arrays(pa.array(ends), ids.values).take(pieces.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[np.searchsorted(begins, offsets)].astype(np.int64)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The bytes that each run of ids stands for; ``starts`` as ``encode`` returns them."""
        taken = self.tokens.take(pa.array(ids))
        ends = np.frombuffer(taken.buffers()[1], np.int32)[starts] if len(ids) else np.zeros(len(starts), int)
        data = memoryview(taken.buffers()[2]) if len(ids) else b""
        return [data[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per rank file and Python worker."""
    return ByteBpe(path)


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode every whole text of ``documents`` (doc_id, text) by the rank file ``ranks``.

    Returns doc_id, ids (array of long). A null text counts as empty and has no
    ids; text that looks like a special token is ordinary text; repeated rows
    and null doc_ids are kept; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column("text"), SLICE_BYTES):
                ids, starts = byte_bpe(ranks).encode(batch.column("text").slice(first, last - first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int64)))],
                    ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<long>")


def round_trip(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded bytes) and exact (whether
    they are the text's bytes). Odd rows are treated as in ``encode_documents``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks)
        for batch in batches:
            for first, last in text_slices(batch.column("text"), SLICE_BYTES):
                texts = pc.fill_null(batch.column("text").slice(first, last - first), "").cast(pa.binary())
                ids, starts = bpe.encode(batch.column("text").slice(first, last - first))
                ids = ids.astype("<u4")
                decoded = bpe.decode(ids, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(starts)),
                     pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(starts, starts[1:])]),
                     pa.array([hashlib.sha256(own).hexdigest() for own in decoded]),
                     pa.array([own == text.as_buffer() if len(own) else not text.as_py()
                               for own, text in zip(decoded, texts)])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "exact"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean")
