"""Quote jobs: the clean enriched board and the market analytics built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import market as M
from tickerflow.plans.sqlparts import dbl0, iso_market_date, lng0, market_date, stamp_iso
from tickerflow.operators.quotes import SNAPSHOT_KEY, clean_quotes
from tickerflow.schemas import CLEAN_QUOTE_COLUMNS, CLEAN_QUOTE_NAMES
from tickerflow.session import state_folder
from tickerflow.sinks.clean_store import clean_store, load_landed_days, raw_store, stored_snapshots
from tickerflow.sinks.files import documents_with_ids
from tickerflow.sinks.stores import DAY
from tickerflow.sources.snapshots import decode_quote_responses, failed_responses
from tickerflow.sources.tables import read_table

# Clean rows that fill a file of 128 MB, at about 100 compressed bytes each.
ROWS_PER_FILE = 1_300_000


def _clean(spark: SparkSession, root: str, extra=("fetched_at", "company_matched"), copies: bool = False) -> DataFrame:
    return clean_quotes(read_table(spark, root, "board_snapshots"), read_table(spark, root, "company_profiles"),
                        extra=extra, copies=copies)


def _quotes_alone(spark: SparkSession, root: str, copies: bool = False) -> DataFrame:
    """Clean quotes for jobs that need no company attribute, so no company join runs."""
    return clean_quotes(read_table(spark, root, "board_snapshots"), None, copies=copies)


def clean_board_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The 40-column clean quote table plus the requested exchange, one row per raw delivery."""
    return _clean(spark, root, extra=()).select(*CLEAN_QUOTE_NAMES, "request_exchange")


def store_clean_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Store clean quotes by snapshot and one search document per row; return the stored rows."""
    folder = state_folder(spark, "clean_quotes")
    store = clean_store(spark, folder)
    store.land(_clean(spark, root, extra=("snapshot_stamp",)))
    stored = store.read().drop("market_date")
    documents_with_ids(stored, SNAPSHOT_KEY).write.json(f"{folder}/documents", compression="gzip")
    return stored.select(*CLEAN_QUOTE_NAMES, "request_exchange")


def clean_quote_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Load the board into a store of clean quotes day by day, as it landed, and list the stored snapshots."""
    store = state_folder(spark, "clean_quotes")
    load_landed_days(read_table(spark, root, "board_snapshots"), read_table(spark, root, "company_profiles"), store)
    return stored_snapshots(spark, store)


def compact_quote_days(spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the small files that each day's snapshots left in the clean quote store; list the days before and after."""
    store = clean_store(spark, state_folder(spark, "clean_quotes"))
    clean = _clean(spark, root, extra=("snapshot_stamp",))
    snapshots = read_table(spark, root, "board_snapshots").select(*SNAPSHOT_KEY).distinct()
    # As single snapshots leave it: about one file for each.
    store.land(clean, units=snapshots, file=F.pmod(F.hash(*SNAPSHOT_KEY), F.lit(max(1, snapshots.count()))))
    days = store.days().checkpoint()
    store.merge_days(rows_per_file, days)
    before = days.select(*DAY, F.col("n_files").alias("n_files_before"))
    after = store.days().withColumnRenamed("n_files", "n_files_after")
    return after.join(before, DAY).select(*DAY, "n_snapshots", "n_rows", "n_files_before", "n_files_after")


def quotes_from_responses(responses: DataFrame, profiles: DataFrame, state: str) -> DataFrame:
    """Clean quotes from the price board's responses: land the decoded rows by snapshot, set failed responses aside.

    Each record gives a row, equal ones too.
    """
    failed_responses(responses).write.option("compression", "zstd").parquet(f"{state}/failed_responses")
    store = raw_store(responses.sparkSession, state)
    store.land(decode_quote_responses(responses))
    clean = clean_quotes(store.read().drop("market_date"), profiles, extra=(), copies=True)
    return clean.select(*CLEAN_QUOTE_NAMES, "request_exchange")


def daily_symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_symbol_summary(_quotes_alone(spark, root, copies=True))


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    return M.minute_bars(_quotes_alone(spark, root))


def spread_stats_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.spread_stats_daily(_quotes_alone(spark, root))


def approx_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_spread_quantiles(_quotes_alone(spark, root))


def approx_median_trade_size(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_median_trade_size(_quotes_alone(spark, root))


def top_movers_daily(spark: SparkSession, root: str, k: int = 10, direction: str = "up") -> DataFrame:
    return M.top_movers(M.daily_bars(_quotes_alone(spark, root, copies=True)), k=k, direction=direction)


def price_limit_hits(spark: SparkSession, root: str) -> DataFrame:
    return M.price_limit_hits(_quotes_alone(spark, root))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return M.market_breadth(_quotes_alone(spark, root))


def sector_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    return M.sector_daily_performance(M.daily_bars(_clean(spark, root, copies=True)))


def order_book_imbalance_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.order_book_imbalance_daily(_quotes_alone(spark, root))


def unmatched_quote_symbols(spark: SparkSession, root: str) -> DataFrame:
    return M.unmatched_quote_symbols(_clean(spark, root))


def index_group_quotes(spark: SparkSession, root: str, group: str = "TOP30") -> DataFrame:
    """Clean quotes of one index group's members; only the members' raw rows are cleaned."""
    members = read_table(spark, root, "index_members")
    raw = M.index_member_rows(read_table(spark, root, "board_snapshots"), members, group=group)
    clean = clean_quotes(raw, read_table(spark, root, "company_profiles"), extra=()).select(
        *CLEAN_QUOTE_NAMES, "request_exchange")
    return M.index_group_quotes(clean, members, group=group)


def group_index_levels(spark: SparkSession, root: str, group: str = "TOP30") -> DataFrame:
    """Minute-by-minute level of an index group; only the members' raw rows are cleaned."""
    members = read_table(spark, root, "index_members")
    raw = M.index_member_rows(read_table(spark, root, "board_snapshots"), members, group=group)
    # Prices are carried, never counted, so repeated deliveries may stay.
    clean = clean_quotes(raw, read_table(spark, root, "company_profiles"), copies=True)
    return M.group_index_levels(clean, members, group=group)


def minute_bar_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving average, volatility bands and relative strength over one-minute bars."""
    return M.bar_indicators(M.minute_bars(_quotes_alone(spark, root, copies=True)))


def foreign_net_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.foreign_net_flow_daily(read_table(spark, root, "board_snapshots"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating the expected results of the jobs above.

_STRING_COLS = ["stockSymbol", "exchange", "session", "stockType"]
_COMPANY_STRINGS = ["subsectorcode", "industryname", "supersector", "sector", "subsector"]


def _clean_select() -> str:
    parts = []
    for name, type_ in CLEAN_QUOTE_COLUMNS:
        if name == "time_stamp":
            parts.append(f"{stamp_iso('snapshot_stamp')} AS time_stamp")
        elif name in _STRING_COLS:
            parts.append(f"coalesce({name}, 'undefined') AS {name}")
        elif name in _COMPANY_STRINGS:
            parts.append(f"coalesce(p.{name}, 'undefined') AS {name}")
        elif name in ("sharesoutstanding", "marketcap"):
            parts.append(f"{dbl0('s.' + name)} AS {name}")
        elif name in ("chartercapital", "issueshare", "firstprice"):
            parts.append(f"{dbl0('p.' + name)} AS {name}")
        elif name == "numberofemployee":
            parts.append(f"{lng0('p.' + name)} AS {name}")
        elif type_ == "double":
            parts.append(f"{dbl0(name)} AS {name}")
        else:
            parts.append(f"{lng0(name)} AS {name}")
    return ",\n       ".join(parts)


# Clean rows with their fetch time and whether a company version matched.
CLEAN_ROWS_SQL = f"""
WITH raw AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM board_snapshots),
r AS (SELECT *, row_number() OVER () AS rid FROM raw),
cp AS (SELECT * FROM company_profiles
       QUALIFY row_number() OVER (PARTITION BY stockSymbol, exchange, refresh_at ORDER BY list_pos DESC) = 1),
m AS (SELECT r.*, cp.companyProfile AS p, cp.companyStatistics AS s, cp.refresh_at AS v_ref
      FROM r LEFT JOIN cp ON cp.stockSymbol = r.stockSymbol AND cp.exchange = r.exchange
                          AND cp.refresh_at <= r.fetched_at
      QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY cp.refresh_at DESC NULLS LAST) = 1)
SELECT {_clean_select()},
       request_exchange, fetched_at, v_ref IS NOT NULL AS company_matched
FROM m
"""

CLEAN_BOARD_QUOTES_SQL = f"""
SELECT * EXCLUDE (fetched_at, company_matched) FROM ({CLEAN_ROWS_SQL})
"""

# Every snapshot is one file, rewritten by each day on which a row of it landed.
CLEAN_QUOTE_PARTITIONS_SQL = f"""
WITH c AS (SELECT request_exchange, time_stamp, count(*) AS n_rows FROM ({CLEAN_ROWS_SQL}) GROUP BY ALL),
l AS (SELECT request_exchange, {stamp_iso('snapshot_stamp')} AS time_stamp,
             count(DISTINCT {market_date('landed_at')}) AS n_loads FROM board_snapshots GROUP BY ALL)
SELECT request_exchange, {iso_market_date('time_stamp')} AS market_date, time_stamp, n_rows, n_loads,
       CAST(1 AS BIGINT) AS n_files
FROM c JOIN l USING (request_exchange, time_stamp)
"""

_PRICED = f"SELECT *,{market_date('fetched_at')} AS market_date FROM ({CLEAN_ROWS_SQL}) WHERE matchedPrice > 0"

DAILY_SYMBOL_SUMMARY_SQL = f"""
WITH b AS (
  SELECT stockSymbol, exchange, market_date,
         arg_min(matchedPrice, (fetched_at, matchedPrice)) AS open,
         max(matchedPrice) AS high, min(matchedPrice) AS low,
         arg_max(matchedPrice, (fetched_at, matchedPrice)) AS close,
         arg_max(refPrice, (fetched_at, matchedPrice)) AS ref_price,
         max(nmTotalTradedQty) AS traded_qty, count(DISTINCT time_stamp) AS n_snapshots
  FROM ({_PRICED}) GROUP BY ALL)
SELECT stockSymbol, exchange, market_date, open, high, low, close, ref_price,
       CASE WHEN ref_price <> 0 THEN (close - ref_price) / ref_price * 100 END AS change_pct,
       traded_qty, n_snapshots
FROM b
"""

MINUTE_BARS_SQL = f"""
SELECT stockSymbol, exchange, to_timestamp(floor(epoch_us(fetched_at) / 60000000) * 60) AS minute,
       arg_min(matchedPrice, (fetched_at, matchedPrice)) AS open,
       max(matchedPrice) AS high, min(matchedPrice) AS low,
       arg_max(matchedPrice, (fetched_at, matchedPrice)) AS close,
       max(nmTotalTradedQty) AS traded_qty, count(*) AS n_rows
FROM ({_PRICED}) GROUP BY ALL
"""

SPREAD_STATS_DAILY_SQL = f"""
WITH s AS (
  SELECT stockSymbol, exchange, {iso_market_date('time_stamp')} AS market_date,
         (best1Offer - best1Bid) / ((best1Offer + best1Bid) / 2) AS rel_spread, best1Offer - best1Bid AS tick
  FROM ({CLEAN_ROWS_SQL}) WHERE best1Bid > 0 AND best1Offer > 0 AND best1Offer >= best1Bid)
SELECT stockSymbol, exchange, market_date, count(*) AS n_rows, avg(rel_spread) AS avg_spread,
       min(rel_spread) AS min_spread, max(rel_spread) AS max_spread, avg(tick) AS avg_tick_spread
FROM s GROUP BY ALL
"""

PRICE_LIMIT_HITS_SQL = f"""
WITH k AS (
  SELECT stockSymbol, exchange, market_date, fetched_at, 'ceiling' AS kind FROM ({_PRICED})
  WHERE ceiling > 0 AND matchedPrice >= ceiling
  UNION ALL
  SELECT stockSymbol, exchange, market_date, fetched_at, 'floor' AS kind FROM ({_PRICED})
  WHERE floor > 0 AND matchedPrice <= floor)
SELECT stockSymbol, exchange, market_date, kind, min(fetched_at) AS first_at, count(*) AS n_rows
FROM k GROUP BY ALL
"""

MARKET_BREADTH_SQL = f"""
SELECT request_exchange, time_stamp,
       count(*) FILTER (WHERE priceChange > 0) AS advancers,
       count(*) FILTER (WHERE priceChange < 0) AS decliners,
       count(*) FILTER (WHERE priceChange = 0) AS unchanged,
       count(*) AS n_rows
FROM ({CLEAN_ROWS_SQL}) WHERE matchedPrice > 0 GROUP BY ALL
"""

ORDER_BOOK_IMBALANCE_DAILY_SQL = f"""
WITH r AS (
  SELECT stockSymbol, exchange, {iso_market_date('time_stamp')} AS market_date,
         best1BidVol + best2BidVol + best3BidVol AS bid, best1OfferVol + best2OfferVol + best3OfferVol AS offer
  FROM ({CLEAN_ROWS_SQL})),
i AS (SELECT *, (bid - offer) / (bid + offer) AS imbalance FROM r WHERE bid + offer <> 0)
SELECT stockSymbol, exchange, market_date, count(*) AS n_rows, avg(imbalance) AS avg_imbalance,
       avg(CASE WHEN imbalance > 0 THEN 1.0 ELSE 0.0 END) AS share_bid_heavy
FROM i GROUP BY ALL
"""

UNMATCHED_QUOTE_SYMBOLS_SQL = f"""
SELECT stockSymbol, exchange, count(*) AS n_rows, min(time_stamp) AS first_stamp, max(time_stamp) AS last_stamp
FROM ({CLEAN_ROWS_SQL}) WHERE NOT company_matched GROUP BY ALL
"""

INDEX_GROUP_QUOTES_SQL = f"""
SELECT 'TOP30' AS group_code, q.* EXCLUDE (fetched_at, company_matched)
FROM ({CLEAN_ROWS_SQL}) q
WHERE EXISTS (SELECT 1 FROM index_members m
              WHERE m.group_code = 'TOP30' AND m.stockSymbol = q.stockSymbol AND m.exchange = q.exchange
                AND m.valid_from <= {iso_market_date('q.time_stamp')}
                AND (m.valid_to IS NULL OR m.valid_to >= {iso_market_date('q.time_stamp')}))
"""

GROUP_INDEX_LEVELS_SQL = f"""
WITH q AS (
  SELECT *, {market_date('fetched_at')} AS market_date,
         to_timestamp(floor(epoch_us(fetched_at) / 60000000) * 60) AS minute
  FROM ({CLEAN_ROWS_SQL}) WHERE matchedPrice > 0 AND refPrice > 0 AND sharesoutstanding > 0),
g AS (
  SELECT * FROM q
  WHERE EXISTS (SELECT 1 FROM index_members m
                WHERE m.group_code = 'TOP30' AND m.stockSymbol = q.stockSymbol AND m.exchange = q.exchange
                  AND m.valid_from <= q.market_date AND (m.valid_to IS NULL OR m.valid_to >= q.market_date))),
l AS (
  SELECT t.minute, t.market_date, g.matchedPrice, g.refPrice, g.sharesoutstanding
  FROM (SELECT DISTINCT minute, market_date FROM g) t JOIN g ON g.market_date = t.market_date AND g.minute <= t.minute
  QUALIFY row_number() OVER (PARTITION BY t.minute, g.stockSymbol, g.exchange
                             ORDER BY g.fetched_at DESC, g.matchedPrice DESC, g.refPrice DESC) = 1)
SELECT 'TOP30' AS group_code, minute, market_date, count(*) AS n_members,
       100 * sum(matchedPrice * sharesoutstanding) / sum(refPrice * sharesoutstanding) AS index_level
FROM l GROUP BY ALL
"""

MINUTE_BAR_INDICATORS_SQL = f"""
WITH b AS (
  SELECT stockSymbol, exchange, minute, close, row_number() OVER s AS n, close - lag(close) OVER s AS change
  FROM ({MINUTE_BARS_SQL}) WINDOW s AS (PARTITION BY stockSymbol, exchange ORDER BY minute)),
w AS (
  SELECT *, avg(close) OVER s20 AS mean, stddev_pop(close) OVER s20 AS spread,
         sum(greatest(change, 0)) OVER s14 AS rises, sum(abs(change)) OVER s14 AS moves
  FROM b
  WINDOW s20 AS (PARTITION BY stockSymbol, exchange ORDER BY minute ROWS 19 PRECEDING),
         s14 AS (PARTITION BY stockSymbol, exchange ORDER BY minute ROWS 13 PRECEDING))
SELECT stockSymbol, exchange, minute, close, CASE WHEN n >= 20 THEN mean END AS sma_20,
       CASE WHEN n >= 20 THEN mean - 2 * spread END AS lower_band,
       CASE WHEN n >= 20 THEN mean + 2 * spread END AS upper_band,
       CASE WHEN n >= 15 AND moves > 0 THEN 100 * rises / moves END AS rsi_14
FROM w
"""

FOREIGN_NET_FLOW_DAILY_SQL = f"""
WITH r AS (
  SELECT stockSymbol, coalesce(exchange, 'undefined') AS exchange, {market_date('fetched_at')} AS market_date,
         fetched_at, {lng0('buyForeignQtty')} AS buy_qty, {lng0('sellForeignQtty')} AS sell_qty,
         {dbl0('buyForeignValue')} AS buy_value, {dbl0('sellForeignValue')} AS sell_value
  FROM board_snapshots WHERE stockSymbol IS NOT NULL),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY stockSymbol, exchange, market_date
                                                  ORDER BY fetched_at DESC, buy_value DESC, sell_value DESC,
                                                           buy_qty DESC, sell_qty DESC) = 1)
SELECT stockSymbol, exchange, market_date, buy_qty, sell_qty, buy_value, sell_value, buy_value - sell_value AS net_value
FROM l
"""

_DAILY_WITH_SECTOR = f"""
  SELECT stockSymbol, exchange, market_date,
         arg_max(matchedPrice, (fetched_at, matchedPrice)) AS close,
         arg_max(refPrice, (fetched_at, matchedPrice)) AS ref_price,
         arg_max(sector, (fetched_at, matchedPrice)) AS sector,
         arg_max(marketcap, (fetched_at, matchedPrice)) AS marketcap
  FROM ({_PRICED}) GROUP BY ALL
"""

SECTOR_DAILY_PERFORMANCE_SQL = f"""
WITH d AS (SELECT *, CASE WHEN ref_price <> 0 THEN (close - ref_price) / ref_price * 100 END AS change_pct
           FROM ({_DAILY_WITH_SECTOR}))
SELECT sector, market_date, count(*) AS n_symbols, avg(change_pct) AS avg_change_pct,
       sum(marketcap * change_pct) FILTER (WHERE marketcap > 0) / sum(marketcap) FILTER (WHERE marketcap > 0)
         AS cap_weighted_change_pct
FROM d WHERE change_pct IS NOT NULL GROUP BY ALL
"""

TOP_MOVERS_DAILY_SQL = f"""
WITH d AS (SELECT *, CASE WHEN ref_price <> 0 THEN (close - ref_price) / ref_price * 100 END AS change_pct
           FROM ({_DAILY_WITH_SECTOR}))
SELECT exchange, market_date,
       CAST(row_number() OVER (PARTITION BY exchange, market_date ORDER BY change_pct DESC, stockSymbol) AS INTEGER)
         AS rank, stockSymbol, change_pct, close, ref_price
FROM d WHERE change_pct IS NOT NULL
QUALIFY rank <= 10
"""
