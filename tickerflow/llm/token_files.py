"""Token ids of a corpus as compressed blocks that give fast access to single documents.

A token table is a Parquet dataset of blocks in ascending doc_id order. Each
document's ids are serialised as little-endian unsigned integers (16 bits where
the vocabulary allows it) and compressed on their own with a Zstandard
dictionary that all documents share, since short documents compress poorly
alone. A block row holds

- ``frames``: the documents' compressed frames, one after another,
- ``doc_ids``, ``token_counts``, ``frame_ends``: the index into ``frames``,
- ``shard``, ``shard_start``: the file part and the ids before the block in it,
- ``dictionary_sha256``: which dictionary reads the frames.

The dictionary itself lies beside the blocks. Spark writes all of it, so a lost
executor leaves no partial file behind and any store that Spark reaches will do.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.word_tokens import text_slices, word_encoder

DICTIONARY_BYTES = 64 << 10
DICTIONARY_DOCUMENTS = 500
DICTIONARY_TEXT = 20_000  # characters of a sampled document that the dictionary may learn from
BLOCK_BYTES = 4 << 20
LEVEL = 3
BLOCKS = ("shard int, shard_start long, first_doc_id {0}, last_doc_id {0}, doc_ids array<{0}>, "
          "token_counts array<int>, frame_ends array<long>, frames binary, id_bytes int, dictionary_sha256 string")


def _serialised(ids: np.ndarray, end_id: int, id_bytes: int) -> bytes:
    return np.append(ids, end_id).astype(f"<u{id_bytes}").tobytes()


def train_dictionary(documents: DataFrame, tokenizer: str, end_id: int,
                     most: int = DICTIONARY_DOCUMENTS) -> bytes:
    """A compression dictionary from the ids of at most ``most`` sampled documents, of long ones their beginning.

    It only affects the size of the result. Too few samples to train on give an
    empty dictionary.
    """
    total = documents.count()
    if not total:
        return b""
    sample = documents.select(F.substring("text", 1, DICTIONARY_TEXT).alias("text")).sample(
        min(1.0, 1.2 * most / total), seed=7).limit(most).toArrow()
    encoder = word_encoder(tokenizer)
    id_bytes = 2 if encoder.size <= 1 << 16 else 4
    texts = sample.column("text").combine_chunks()
    ids, starts = encoder.encode(texts)
    # Many short samples train better than few long ones.
    samples = [_serialised(ids[a:b][:4096], end_id, id_bytes) for a, b in zip(starts, starts[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


@lru_cache(maxsize=2)
def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_table(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every document (doc_id, text), each followed by ``end_id``, to a new table at ``path``.

    A null or empty text is the end id alone; null doc_ids come first; rows
    that repeat a doc_id lie side by side; other columns are ignored.
    """
    spark = documents.sparkSession
    dictionary = train_dictionary(documents, tokenizer, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        id_bytes = 2 if encoder.size <= 1 << 16 else 4
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
        shard, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id")
            for first, last in text_slices(texts):
                ids, starts = encoder.encode(texts.slice(first, last - first))
                counts, ends, frames, size, begin = [], [], [], 0, first
                for i in range(last - first):
                    frame = compressor.compress(_serialised(ids[starts[i]:starts[i + 1]], end_id, id_bytes))
                    size += len(frame)
                    frames.append(frame)
                    ends.append(size)
                    counts.append(int(starts[i + 1] - starts[i]) + 1)
                    if size >= BLOCK_BYTES or first + i + 1 == last:
                        own = doc_ids.slice(begin, len(frames))
                        yield pa.RecordBatch.from_pydict({
                            "shard": pa.array([shard], pa.int32()), "shard_start": pa.array([written], pa.int64()),
                            "first_doc_id": own.slice(0, 1), "last_doc_id": own.slice(len(own) - 1, 1),
                            "doc_ids": pa.array([own.to_pylist()], pa.list_(own.type)),
                            "token_counts": pa.array([counts], pa.list_(pa.int32())),
                            "frame_ends": pa.array([ends], pa.list_(pa.int64())),
                            "frames": pa.array([b"".join(frames)], pa.binary()),
                            "id_bytes": pa.array([id_bytes], pa.int32()), "dictionary_sha256": pa.array([digest])})
                        written += sum(counts)
                        begin += len(frames)
                        counts, ends, frames, size = [], [], [], 0

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCKS.format(kind))
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    spark.createDataFrame([(digest, dictionary)], "dictionary_sha256 string, dictionary binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")


def _stored_dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    data = bytes(row.dictionary)
    if hashlib.sha256(data).hexdigest() != row.dictionary_sha256:
        raise ValueError(f"the dictionary of {path} is damaged")
    return row.dictionary_sha256, data


def _document_ids(frames: bytes, begin: int, end: int, id_bytes: int, reader: zstandard.ZstdDecompressor) -> np.ndarray:
    return np.frombuffer(reader.decompress(frames[begin:end]), f"<u{id_bytes}")


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Summarise every document of a token table from its stored ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    digest, dictionary = _stored_dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per file part: where each part starts among all ids.
    tokens = F.aggregate("token_counts", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.select("shard", (F.col("shard_start") + tokens).alias("tokens")) \
        .groupBy("shard").agg(F.max("tokens").alias("tokens")).orderBy("shard").collect()
    begins, before = {}, 0
    for part in parts:
        begins[part.shard] = before
        before += part.tokens

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for batch in batches:
            for i in range(len(batch)):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                if block["dictionary_sha256"].as_py() != digest:
                    raise ValueError("a block was written with another dictionary")
                frames, id_bytes = block["frames"].as_py(), block["id_bytes"].as_py()
                ends = block["frame_ends"].values.to_numpy()
                sums, counts = [], []
                for begin, end in zip(np.concatenate([[0], ends[:-1]]), ends):
                    ids = _document_ids(frames, begin, end, id_bytes, reader)
                    counts.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                counts = np.array(counts, np.int64)
                starts = begins[block["shard"].as_py()] + block["shard_start"].as_py() + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [block["doc_ids"].values, pa.array(starts), pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = blocks.schema["first_doc_id"].dataType.simpleString()
    return blocks.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_ids(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of the documents with ``doc_id``, reading only the blocks that can hold it."""
    digest, dictionary = _stored_dictionary(spark, path)
    reader = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
    found = []
    # Null doc_ids come first, so a block may begin with one.
    holds = (F.col("first_doc_id").isNull() | (F.col("first_doc_id") <= doc_id)) & (F.col("last_doc_id") >= doc_id)
    for row in spark.read.parquet(f"{path}/blocks").where(holds).collect():
        for i, own in enumerate(row.doc_ids):
            if own == doc_id:
                begin = row.frame_ends[i - 1] if i else 0
                found.append(_document_ids(bytes(row.frames), begin, row.frame_ends[i], row.id_bytes, reader))
    return found
