"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import line_dedup, packing, quality_rules, simhash, substring_dedup
from tickerflow.llm.jobs import END_ID, tokenizer_file
from tickerflow.llm.tables import kept, read


def _documents(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``cleaned``, with n_chars counted again for its new text."""
    return cleaned.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`")
                            for c in docs.columns])


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their site shares."""
    return _documents(quality_rules.apply_quality_rules(docs).where("kept"), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return _documents(line_dedup.drop_site_boilerplate(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, most_bits=4)


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere."""
    return _documents(substring_dedup.drop_repeated_passages(docs, window=35), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), window=2048, end_id=END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_readable),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, keeping each stage's result in the checkpoint folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
