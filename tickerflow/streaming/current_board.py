"""The newest quote of every symbol, kept current as board rows land.

The board is a keyed store that can be read whole at any time. Of two quotes the
one fetched later wins, so rows that land late or again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.sinks.stores import KeyedStore
from tickerflow.streaming.board import typed_rows
from tickerflow.streaming.sources import run_available, spread, table_stream

KEY = ["stockSymbol", "exchange"]
# In the order that decides between quotes fetched at the same time.
VALUES = ["fetched_at", "nmTotalTradedQty", "matchedPrice", "refPrice", "ceiling", "floor", "priceChange",
          "priceChangePercent", "best1Bid", "best1BidVol", "best1Offer", "best1OfferVol"]
LONGS = ("nmTotalTradedQty", "best1BidVol", "best1OfferVol")
QUOTES = ", ".join([f"{c} string" for c in KEY] + ["fetched_at timestamp"]
                   + [f"{c} {'long' if c in LONGS else 'double'}" for c in VALUES[1:]])


def current_board(spark: SparkSession, state_root: str) -> KeyedStore:
    return KeyedStore(spark, f"{state_root}/current", QUOTES, KEY, buckets=8)


def newest(quotes: DataFrame) -> DataFrame:
    """One row per symbol: the latest fetched, ties by the greater values."""
    return quotes.groupBy(*KEY).agg(F.max(F.struct(*VALUES)).alias("quote")).select(*KEY, "quote.*")


def run_current_board(spark: SparkSession, landing: str, state_root: str, max_files: int | None = None) -> KeyedStore:
    """Take in the ``board_snapshots`` files in ``landing`` until caught up, and return the board."""
    board = current_board(spark, state_root)

    def update(raw: DataFrame, batch_id: int) -> None:
        priced = typed_rows(spread(raw)).where(F.col("matchedPrice") > 0)
        board.update(newest(priced), newest, batch_id)

    run_available(table_stream(spark, landing, "board_snapshots", max_files), update, f"{state_root}/checkpoint")
    return board
