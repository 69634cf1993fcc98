"""Stores replace single units, publish loads in one step, and leave everything else as it is."""

from __future__ import annotations

import shutil
from tickerflow.plans import quotes
from tickerflow.sources.tables import read_table

ROWS = "request_exchange string, snapshot_stamp string, n int"


def snapshots(spark, *rows):
    return spark.createDataFrame(list(rows), ROWS)


def test_merged_days_keep_rows_and_single_snapshots(spark, sf0001):
    days = quotes.compact_quote_days(spark, sf0001).collect()
    assert sum(r.n_rows for r in days) == quotes.clean_board_quotes(spark, sf0001).count()
    assert all(r.n_files_after == 1 <= r.n_files_before for r in days)
    assert any(r.n_files_before > 1 for r in days)
