"""Every corpus job and the whole pipeline on small table folders: odd columns, long texts, and no rows at all."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import sentence
from tickerflow.llm.tables import read
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for columns of their own, and one with a dot.
CLASHES = ["meta.url", "_site", "_lines", "_text", "_row", "_others", "kept", "score", "size"]


def write_tables(spark, folder, documents):
    for name in CLASHES:
        documents = documents.withColumn(name, F.lit("own"))
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = documents.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    labels.write.parquet(f"{folder}/labels.parquet")
    vector = F.transform(F.sequence(F.lit(1), F.lit(6)), lambda i: F.sin(F.col("doc_id") * i).cast("float"))
    documents.select(F.col("doc_id").alias("vec_id"), vector.alias("embedding"), (F.col("doc_id") % 10).cast("int").alias(
        "label")).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up pages: ordinary ones, 40 near copies of an article, exact copies, a long text, and odd rows."""
    rng = random.Random(9)
    rows = [(i, f"home news contact\n{sentence(rng, 90)}", "en", "site") for i in range(560)]
    article = sentence(rng, 160)
    rows += [(1000 + i, f"home news contact\n{article} {i}", "en", "site") for i in range(40)]
    rows += [(2000 + i, rows[3][1], "de", "other") for i in range(3)]
    rows += [(3000, sentence(rng, 150_000), "de", "long"), (3001, None, None, None), (3002, "", "de", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return write_tables(spark, tmp_path_factory.mktemp("tables"), frame.withColumn("n_chars", F.length("text").cast("long")))


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), spark.createDataFrame([], SCHEMA))


def test_pipeline_keeps_one_of_the_near_copies_whole(spark, folder, empty):
    docs = read(spark, folder, "documents")
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.kept(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
    left = {r.doc_id: r.text for r in docs.collect()}
    copies = [doc for doc in left if 1000 <= doc < 2000]
    assert len(copies) == 1 and left[copies[0]] == before[copies[0]].removeprefix("home news contact\n")
    assert sum(doc < 1000 for doc in left) >= 559 and 3000 in left
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(left)
    assert corpus_pipeline.run(spark, empty).count() == 0
