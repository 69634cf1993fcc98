"""Streams equal their batch definitions, including after stops, restarts and replays.

Restart cases split a table into several landed files (ordered by arrival)
and run the stream twice over the same state folder: first over the early
files, then again after the rest has landed.
"""

from __future__ import annotations

import json
import os
import time
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.frames import rows_of_spark
from tickerflow.operators.market import price_limit_rows
from tickerflow.plans import feeds, quotes
from tickerflow.sources.tables import read_table
from tickerflow.streaming import board as SB
from tickerflow.streaming import feeds as SF


def split_table(src: str, name: str, dest: Path, order: str, parts: int) -> list[Path]:
    """Write table ``name`` as ``parts`` files in arrival order, with increasing file times."""
    table = pq.read_table(f"{src}/{name}.parquet").sort_by(order)
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = dest / f"{name}-{i:03d}.parquet"
        pq.write_table(chunk, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        files.append(path)
    return files


def landing_with(src: str, tmp: Path, names: list[str]) -> Path:
    folder = tmp / "landing"
    folder.mkdir(exist_ok=True)
    for name in names:
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), folder / f"{name}.parquet")
    return folder


def brute_force_ontime(src: str) -> pd.DataFrame:
    """Board rows that are not late, by the definition, with pandas."""
    df = pq.read_table(f"{src}/board_snapshots.parquet").to_pandas()
    per = df.groupby("landed_at")["fetched_at"].max().sort_index()
    earlier_max = per.cummax().shift(1)
    bound = df["landed_at"].map(earlier_max)
    late = df["fetched_at"] < bound - pd.Timedelta(minutes=10)
    return df[~late.fillna(False)]


def test_minute_bar_stream_equals_bars_of_ontime_rows(spark, sf001, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    files = split_table(sf001, "board_snapshots", tmp_path, "landed_at", 5)
    state = str(tmp_path / "state")
    for f in files[:2]:
        f.rename(landing / f.name)
    SB.run_minute_bar_stream(spark, str(landing), state, max_files=1)
    for f in files[2:]:
        f.rename(landing / f.name)
    SB.run_minute_bar_stream(spark, str(landing), state, max_files=1)
    expected = SB.bars_of(SB.typed_rows(
        spark.createDataFrame(brute_force_ontime(sf001)).drop("landed_at").dropDuplicates()))
    assert rows_of_spark(SB.stored_bars(spark, state)) == rows_of_spark(expected)
    late = spark.read.parquet(f"{state}/late_rows").count()
    assert late == len(pq.read_table(f"{sf001}/board_snapshots.parquet")) - len(brute_force_ontime(sf001))


def test_price_limit_alerts_fire_once_on_first_arrival(spark, sf001, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    files = split_table(sf001, "board_snapshots", tmp_path, "landed_at", 4)
    state = str(tmp_path / "state")
    for f in files[:2]:
        f.rename(landing / f.name)
    SB.run_price_limit_alerts(spark, str(landing), state, max_files=1)
    for f in files[2:]:
        f.rename(landing / f.name)
    SB.run_price_limit_alerts(spark, str(landing), state, max_files=1)
    rows = price_limit_rows(SB.typed_rows(read_table(spark, sf001, "board_snapshots")))
    expected = rows.groupBy(*SB.ALERT_KEY).agg(
        F.min_by("fetched_at", F.struct("landed_at", "fetched_at")).alias("alert_fetched_at"))
    assert rows_of_spark(SB.stored_alerts(spark, state)) == rows_of_spark(expected)
    # The same key set as the batch price-limit report.
    hits = quotes.price_limit_hits(spark, sf001).select(*SB.ALERT_KEY)
    assert rows_of_spark(SB.stored_alerts(spark, state).select(*SB.ALERT_KEY)) == rows_of_spark(hits)


def test_feed_article_stream_fills_late_pages(spark, sf001, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    polls = split_table(sf001, "rss_polls", tmp_path, "poll_id", 2)
    pages = split_table(sf001, "article_pages", tmp_path, "fetched_at", 2)
    state = str(tmp_path / "state")
    # Polls arrive first; all pages arrive after the polls were processed.
    for f in polls:
        f.rename(landing / f.name)
    SF.run_feed_article_stream(spark, str(landing), state, max_files=1)
    for f in pages:
        f.rename(landing / f.name)
    SF.run_feed_article_stream(spark, str(landing), state, max_files=1)
    assert rows_of_spark(SF.stored_records(spark, state)) == rows_of_spark(feeds.crawl_feed_articles(spark, sf001))
    messages = spark.read.json(f"{state}/messages")
    assert messages.count() == read_table(spark, sf001, "rss_polls").where("status = 200").count()
