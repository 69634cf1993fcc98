"""Market analytics over clean quotes: bars, spreads, limits, breadth, movers.

Inputs are clean quote rows (``operators.quotes.clean_quotes``) carrying their
raw ``fetched_at``. A ``matchedPrice`` of 0 means "no trade price" and such
rows are not priced. Every aggregation is a plain ``groupBy`` so Spark combines
partial results map-side before the shuffle; a symbol that holds a large share
of the rows therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import numbers as N
from tickerflow.functions import times as TM

SYMBOL = ["stockSymbol", "exchange"]


def priced(clean: DataFrame) -> DataFrame:
    """Clean rows with a trade price, with their UTC+7 ``market_date``."""
    return (clean.where(F.col("matchedPrice") > 0)
            .withColumn("market_date", TM.market_date(F.col("fetched_at"))))


def daily_bars(clean: DataFrame) -> DataFrame:
    """Per symbol and market date: OHLC, reference price, change, traded quantity.

    open is the price of the earliest fetch (ties to the lower price), close of
    the latest fetch (ties to the higher price); ref_price, sector and marketcap
    come from the close row.
    """
    order = F.struct("fetched_at", "matchedPrice", "refPrice", "sector", "marketcap")
    close_row = F.max_by(F.struct("refPrice", "sector", "marketcap"), order)
    bars = (priced(clean).groupBy(*SYMBOL, "market_date").agg(
        F.min_by("matchedPrice", F.struct("fetched_at", "matchedPrice")).alias("open"),
        F.max("matchedPrice").alias("high"),
        F.min("matchedPrice").alias("low"),
        F.max_by("matchedPrice", F.struct("fetched_at", "matchedPrice")).alias("close"),
        close_row.alias("c"),
        F.max("nmTotalTradedQty").alias("traded_qty"),
        F.count_distinct("time_stamp").alias("n_snapshots"),
    ))
    ref = F.col("c.refPrice")
    return bars.select(
        *SYMBOL, "market_date", "open", "high", "low", "close", ref.alias("ref_price"),
        F.when(ref != 0, (F.col("close") - ref) / ref * 100).alias("change_pct"),
        "traded_qty", "n_snapshots",
        F.col("c.sector").alias("sector"), F.col("c.marketcap").alias("marketcap"))


def daily_symbol_summary(clean: DataFrame) -> DataFrame:
    return daily_bars(clean).drop("sector", "marketcap")


def minute_bars(clean: DataFrame) -> DataFrame:
    """One-minute OHLC bars per symbol (minute = fetched_at truncated, UTC)."""
    order = F.struct("fetched_at", "matchedPrice")
    return (priced(clean).withColumn("minute", TM.truncate_minute(F.col("fetched_at")))
            .groupBy(*SYMBOL, "minute").agg(
                F.min_by("matchedPrice", order).alias("open"),
                F.max("matchedPrice").alias("high"),
                F.min("matchedPrice").alias("low"),
                F.max_by("matchedPrice", order).alias("close"),
                F.max("nmTotalTradedQty").alias("traded_qty"),
                F.count(F.lit(1)).alias("n_rows")))


def with_spread(clean: DataFrame) -> DataFrame:
    """Rows with a valid best bid and offer, with ``rel_spread`` and ``market_date`` of time_stamp."""
    bid, offer = F.col("best1Bid"), F.col("best1Offer")
    return (clean.where((bid > 0) & (offer > 0) & (offer >= bid))
            .withColumn("rel_spread", (offer - bid) / ((offer + bid) / 2))
            .withColumn("tick_spread", offer - bid)
            .withColumn("market_date", TM.market_date(TM.iso_instant(F.col("time_stamp")))))


def spread_stats_daily(clean: DataFrame) -> DataFrame:
    return with_spread(clean).groupBy(*SYMBOL, "market_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("rel_spread").alias("avg_spread"),
        F.min("rel_spread").alias("min_spread"),
        F.max("rel_spread").alias("max_spread"),
        F.avg("tick_spread").alias("avg_tick_spread"))


# percentile_approx accuracy: the rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_spread_quantiles(clean: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of the relative spread per exchange and market date."""
    q = F.percentile_approx("rel_spread", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (with_spread(clean).groupBy("exchange", "market_date")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("exchange", "market_date", "n_rows",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_median_trade_size(clean: DataFrame) -> DataFrame:
    """Approximate median last-trade volume per symbol over the whole period."""
    return (clean.where(F.col("matchedVolume") > 0).groupBy(*SYMBOL)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.percentile_approx("matchedVolume", 0.5, QUANTILE_ACCURACY).alias("median_volume")))


def top_movers(daily: DataFrame, k: int = 10, direction: str = "up") -> DataFrame:
    """The k largest daily gains ('up') or losses ('down') per exchange and market date.

    ``row_number() <= k`` lets Spark keep only k rows per group before the
    shuffle (window group limit).
    """
    if direction not in ("up", "down"):
        raise ValueError("direction must be 'up' or 'down'")
    chg = F.col("change_pct")
    order = chg.desc() if direction == "up" else chg.asc()
    w = Window.partitionBy("exchange", "market_date").orderBy(order, F.col("stockSymbol").asc())
    return (daily.where(chg.isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("exchange", "market_date", F.col("rank").cast("int"), "stockSymbol", "change_pct",
                    "close", "ref_price"))


def price_limit_rows(clean: DataFrame) -> DataFrame:
    """Priced rows at their ceiling or floor, one row per kind touched."""
    price = F.col("matchedPrice")
    kinds = F.array(
        F.when((F.col("ceiling") > 0) & (price >= F.col("ceiling")), F.lit("ceiling")),
        F.when((F.col("floor") > 0) & (price <= F.col("floor")), F.lit("floor")))
    return (priced(clean).withColumn("kind", F.explode(F.filter(kinds, lambda k: k.isNotNull()))))


def price_limit_hits(clean: DataFrame) -> DataFrame:
    return (price_limit_rows(clean).groupBy(*SYMBOL, "market_date", "kind")
            .agg(F.min("fetched_at").alias("first_at"), F.count(F.lit(1)).alias("n_rows")))


def market_breadth(clean: DataFrame) -> DataFrame:
    """Advancing, declining and unchanged counts per exchange snapshot (priced rows)."""
    chg = F.col("priceChange")
    return (clean.where(F.col("matchedPrice") > 0).groupBy("request_exchange", "time_stamp").agg(
        F.count(F.when(chg > 0, 1)).alias("advancers"),
        F.count(F.when(chg < 0, 1)).alias("decliners"),
        F.count(F.when(chg == 0, 1)).alias("unchanged"),
        F.count(F.lit(1)).alias("n_rows")))


def sector_daily_performance(daily: DataFrame) -> DataFrame:
    """Per sector and market date: symbols, mean change and market-cap-weighted change."""
    chg, cap = F.col("change_pct"), F.col("marketcap")
    weighted = F.sum(F.when(cap > 0, cap * chg)) / F.sum(F.when(cap > 0, cap))
    return (daily.where(chg.isNotNull()).groupBy("sector", "market_date").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.avg(chg).alias("avg_change_pct"),
        weighted.alias("cap_weighted_change_pct")))


def order_book_imbalance_daily(clean: DataFrame) -> DataFrame:
    """Mean top-3 order-book imbalance (bid - offer) / (bid + offer) per symbol and day."""
    bid = F.col("best1BidVol") + F.col("best2BidVol") + F.col("best3BidVol")
    offer = F.col("best1OfferVol") + F.col("best2OfferVol") + F.col("best3OfferVol")
    rows = (clean.withColumn("_bid", bid).withColumn("_offer", offer)
            .where((F.col("_bid") + F.col("_offer")) != 0)
            .withColumn("imbalance", (F.col("_bid") - F.col("_offer")) / (F.col("_bid") + F.col("_offer")))
            .withColumn("market_date", TM.market_date(TM.iso_instant(F.col("time_stamp")))))
    return rows.groupBy(*SYMBOL, "market_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("imbalance").alias("avg_imbalance"),
        F.avg(F.when(F.col("imbalance") > 0, 1.0).otherwise(0.0)).alias("share_bid_heavy"))


def unmatched_quote_symbols(clean: DataFrame) -> DataFrame:
    """Clean rows that found no company version, per emitted (stockSymbol, exchange)."""
    return (clean.where(~F.col("company_matched")).groupBy(*SYMBOL).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("time_stamp").alias("first_stamp"),
        F.max("time_stamp").alias("last_stamp")))


def index_group_quotes(clean: DataFrame, members: DataFrame, group: str = "TOP30") -> DataFrame:
    """Clean quotes of one index group's members, membership valid on the quote's market date."""
    kept = _valid_member_rows(clean, members, group, TM.market_date(TM.iso_instant(F.col("time_stamp"))))
    return kept.select(F.lit(group).alias("group_code"), *clean.columns)


def _valid_member_rows(clean: DataFrame, members: DataFrame, group: str, day: Column) -> DataFrame:
    """Clean rows of symbols that belong to the group on ``day``.

    A semi join keeps each row once however many membership rows match.
    """
    m = members.where(F.col("group_code") == group).select(
        F.col("stockSymbol").alias("_m_symbol"), F.col("exchange").alias("_m_exchange"), "valid_from", "valid_to")
    q = clean.withColumn("_md", day)
    cond = ((q["stockSymbol"] == F.col("_m_symbol")) & (q["exchange"] == F.col("_m_exchange"))
            & (F.col("valid_from") <= q["_md"])
            & (F.col("valid_to").isNull() | (F.col("valid_to") >= q["_md"])))
    return q.join(m, cond, "left_semi").drop("_md")


def group_index_levels(clean: DataFrame, members: DataFrame, group: str = "TOP30") -> DataFrame:
    """Level of an index group in every minute in which a member traded.

    The level is 100 times the members' market value over their value at the
    reference prices. A member's latest row of a minute stands for it until its
    next one on the same market date: each such row is repeated for the minutes
    it covers, so the work grows with members and minutes, not with quotes.
    """
    sound = (F.col("matchedPrice") > 0) & (F.col("refPrice") > 0) & (F.col("sharesoutstanding") > 0)
    rows = _valid_member_rows(priced(clean).where(sound), members, group, TM.market_date(F.col("fetched_at")))
    number = F.floor(F.unix_micros("fetched_at") / F.lit(TM.MICROS_PER_MINUTE))
    latest = F.max_by(F.struct("matchedPrice", "refPrice", "sharesoutstanding"),
                      F.struct("fetched_at", "matchedPrice", "refPrice"))
    bars = rows.groupBy(*SYMBOL, "market_date", number.alias("minute")).agg(latest.alias("q"))
    minutes = bars.select("minute").distinct()
    day_end = (F.datediff(F.col("market_date"), F.lit("1970-01-01").cast("date")) + 1) * F.lit(24 * 60) \
        - F.lit(TM.MARKET_OFFSET_HOURS * 60)
    following = F.lead("minute").over(Window.partitionBy(*SYMBOL, "market_date").orderBy("minute"))
    standing = (bars.withColumn("until", F.coalesce(following, day_end.cast("long")) - 1)
                .select("market_date", "q.*", F.explode(F.sequence("minute", "until")).alias("minute"))
                .join(minutes, "minute", "left_semi"))
    value, base = (F.sum(F.col(price) * F.col("sharesoutstanding")) for price in ("matchedPrice", "refPrice"))
    return (standing.groupBy("minute", "market_date")
            .agg(F.count(F.lit(1)).alias("n_members"), (100 * value / base).alias("index_level"))
            .select(F.lit(group).alias("group_code"),
                    F.timestamp_micros(F.col("minute") * F.lit(TM.MICROS_PER_MINUTE)).alias("minute"),
                    "market_date", "n_members", "index_level"))


def bar_indicators(bars: DataFrame, average: int = 20, strength: int = 14) -> DataFrame:
    """Chart indicators of each symbol's one-minute bars, in order of minute.

    sma and bands: the mean of the last ``average`` closes, and two population
    standard deviations around it. rsi: the share of rises in the last
    ``strength`` changes of the close, in percent; null when nothing changed. All
    are null until there are enough bars. A symbol has at most one bar a minute,
    so its window stays small however often it is quoted.
    """
    order = Window.partitionBy(*SYMBOL).orderBy("minute")
    last_closes, last_changes = (order.rowsBetween(1 - n, 0) for n in (average, strength))
    mean = F.when(F.count("close").over(last_closes) == average, F.avg("close").over(last_closes))
    changes = bars.select(*SYMBOL, "minute", "close", mean.alias("mean"),
                          F.stddev_pop("close").over(last_closes).alias("spread"),
                          (F.col("close") - F.lag("close").over(order)).alias("change"))
    moves = F.sum(F.abs("change")).over(last_changes)
    rises = F.sum(F.greatest(F.col("change"), F.lit(0.0))).over(last_changes)
    enough = F.count("change").over(last_changes) == strength
    return changes.select(
        *SYMBOL, "minute", "close", F.col("mean").alias(f"sma_{average}"),
        (F.col("mean") - 2 * F.col("spread")).alias("lower_band"),
        (F.col("mean") + 2 * F.col("spread")).alias("upper_band"),
        F.when(enough & (moves > 0), 100 * rises / moves).alias(f"rsi_{strength}"))


def foreign_net_flow_daily(raw: DataFrame) -> DataFrame:
    """Net foreign buying per symbol and market date from the last raw row of the day.

    The last row has the greatest fetched_at, ties to the greatest buyForeignValue.
    """
    rows = (raw.where(F.col("stockSymbol").isNotNull()).select(
        "stockSymbol", F.coalesce("exchange", F.lit("undefined")).alias("exchange"),
        TM.market_date(F.col("fetched_at")).alias("market_date"), "fetched_at",
        N.long_or_zero(F.col("buyForeignQtty")).alias("buy_qty"),
        N.long_or_zero(F.col("sellForeignQtty")).alias("sell_qty"),
        N.double_or_zero(F.col("buyForeignValue")).alias("buy_value"),
        N.double_or_zero(F.col("sellForeignValue")).alias("sell_value")))
    order = F.struct("fetched_at", "buy_value", "sell_value", "buy_qty", "sell_qty")
    last = F.max_by(F.struct("buy_qty", "sell_qty", "buy_value", "sell_value"), order)
    return (rows.groupBy(*SYMBOL, "market_date").agg(last.alias("l"))
            .select(*SYMBOL, "market_date", "l.buy_qty", "l.sell_qty", "l.buy_value", "l.sell_value",
                    (F.col("l.buy_value") - F.col("l.sell_value")).alias("net_value")))


def index_member_rows(raw: DataFrame, members: DataFrame, group: str = "TOP30") -> DataFrame:
    """Raw board rows of symbols that were ever members of the group.

    The test uses only the row's own symbol and exchange as the clean table
    emits them, so it keeps a superset of the rows ``index_group_quotes``
    keeps (which then applies the validity dates exactly), while
    deduplication and enrichment run on the group's rows only.
    """
    keys = (members.where(F.col("group_code") == group)
            .select(F.col("stockSymbol").alias("_m_symbol"), F.col("exchange").alias("_m_exchange")).distinct())
    cond = ((F.coalesce(raw["stockSymbol"], F.lit("undefined")) == F.col("_m_symbol"))
            & (F.coalesce(raw["exchange"], F.lit("undefined")) == F.col("_m_exchange")))
    return raw.join(keys, cond, "left_semi")
