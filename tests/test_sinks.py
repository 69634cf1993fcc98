"""Sinks round-trip and replays leave one copy."""

from __future__ import annotations

import json
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.frames import  rows_of_spark
from tickerflow.operators.board import landed_rows, lost_pointers, snapshot_pointers
from tickerflow.operators.news import archive_mentions
from tickerflow.operators.quotes import SNAPSHOT_KEY, clean_quotes
from tickerflow.plans import board, feeds, news, quotes
from tickerflow.sinks.files import documents_with_ids
from tickerflow.sources.tables import read_table


def test_clean_documents_have_unique_stable_ids(spark, sf0001):
    clean = clean_quotes(read_table(spark, sf0001, "board_snapshots"), read_table(spark, sf0001, "company_profiles"),
                         extra=("snapshot_stamp",))
    first, again = ({r.doc_id: r.document for r in documents_with_ids(rows, SNAPSHOT_KEY).collect()}
                    for rows in (clean, clean.repartition(5)))
    assert first == again and len(first) == clean.count()
    body = json.loads(next(iter(first.values())))
    assert "matchedPrice" in body and "time_stamp" in body


def test_batch_article_job_writes_each_sink_once(spark, sf001, tmp_path):
    from tickerflow.sources.tables import read_archive
    state = str(tmp_path / "articles")
    news.run_article_job(spark, sf001, state)
    news.run_article_job(spark, sf001, state)
    assert spark.read.parquet(f"{state}/documents").count() == news.article_ingest(spark, sf001).count()
    assert spark.read.parquet(f"{state}/mentions").count() == news.article_mentions(spark, sf001).count()
    assert read_archive(spark, str(tmp_path / "missing")).count() == 0


@pytest.mark.parametrize("stored, computed", [
    (news.store_new_articles, news.article_ingest), (news.store_mentions, news.article_mentions),
    (feeds.publish_feed_articles, feeds.crawl_feed_articles), (board.republish_configs, board.publish_configs),
    (board.land_board, board.land_board_snapshots), (quotes.store_clean_quotes, quotes.clean_board_quotes)])
def test_storing_jobs_return_what_they_compute(spark, sf0001, stored, computed):
    got, expected = stored(spark, sf0001), computed(spark, sf0001)
    assert got.dtypes == expected.dtypes
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_article_job_leaves_stream_batches_alone(spark, sf0001, tmp_path):
    state = str(tmp_path / "articles")
    news.run_article_job(spark, sf0001, state, batch_id=0)
    first = spark.read.parquet(f"{state}/documents").count()
    news.run_article_job(spark, sf0001, state)
    assert spark.read.parquet(f"{state}/documents").where("batch_id = 0").count() == first > 0


def test_archive_mentions_have_unique_ids(spark, odd):
    tagged = news.retag_archive(spark, odd)
    mentions = archive_mentions(tagged)
    tokens = sum(len(row.tag.split()) for row in tagged.select("tag").collect())
    assert mentions.count() == mentions.select("mention_id").distinct().count() == tokens > 0


def test_stored_documents_are_compressed(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(quotes, "state_folder", lambda *_: str(tmp_path))
    rows = quotes.store_clean_quotes(spark, sf0001).count()
    assert spark.read.json(str(tmp_path / "documents")).count() == rows > 0
    assert all(file.name.endswith(".gz") for file in (tmp_path / "documents").glob("part-*"))
