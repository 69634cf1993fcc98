"""Analytics over ingested articles and their ticker mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import times as TM
from tickerflow.operators.graph import connected_components
from tickerflow.operators.joins import broadcast_if_small
from tickerflow.operators.news import pub_date_of

DISTINCT_RSD = 0.01


def ticker_mentions_daily(mentions: DataFrame) -> DataFrame:
    return (mentions.withColumn("pub_date", pub_date_of(F.col("pubDate")))
            .groupBy("tag", "pub_date").agg(F.count(F.lit(1)).alias("n_mentions"),
                                            F.count_distinct("id").alias("n_articles")))


def volume_and_news(summary: DataFrame, mentions: DataFrame, days: int = 5) -> DataFrame:
    """Daily symbol rows with the mean quantity of the ``days`` rows before, the ratio to it, and the day's mentions.

    The mean is null for a symbol's first ``days`` rows, the ratio also when the
    mean is 0.
    """
    before = Window.partitionBy("stockSymbol", "exchange").orderBy("market_date").rowsBetween(-days, -1)
    usual = F.when(F.count(F.lit(1)).over(before) == days, F.avg("traded_qty").over(before))
    rows = summary.select("stockSymbol", "exchange", "market_date", "traded_qty", usual.alias("usual_qty"))
    named = mentions.select(F.col("tag").alias("stockSymbol"), F.col("pub_date").alias("market_date"), "n_mentions")
    ratio = F.when(F.col("usual_qty") != 0, F.col("traded_qty") / F.col("usual_qty"))
    return rows.join(named, ["stockSymbol", "market_date"], "left").select(
        "stockSymbol", "exchange", "market_date", "traded_qty", "usual_qty", ratio.alias("volume_ratio"),
        F.coalesce("n_mentions", F.lit(0).cast("long")).alias("n_mentions"))


def top_mentioned_tickers(mentions: DataFrame, k: int = 10) -> DataFrame:
    """The k most mentioned tickers (ties by tag, binary order) with their rank.

    ``orderBy().limit(k)`` keeps k rows per partition before merging; the rank
    window then only sees those k rows.
    """
    counts = mentions.groupBy("tag").agg(F.count(F.lit(1)).alias("n_mentions"),
                                         F.count_distinct("id").alias("n_articles"))
    top = counts.orderBy(F.col("n_mentions").desc(), F.col("tag").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_mentions").desc(), F.col("tag").asc()))
    return top.select(rank.cast("int").alias("rank"), "tag", "n_mentions", "n_articles")


def co_mention_pairs(tagged: DataFrame) -> DataFrame:
    """Unordered ticker pairs mentioned in the same article id, with how many ids link them.

    Each id's ticker set is deduplicated first, so a pair is emitted once per
    id, and a set can never be larger than the ticker list.
    """
    sets = (tagged.select("id", F.explode(F.split(F.col("tag"), " ", -1)).alias("ticker"))
            .where(F.col("ticker") != "").distinct())
    a = sets.select("id", F.col("ticker").alias("ticker_a"))
    b = sets.select("id", F.col("ticker").alias("ticker_b"))
    pairs = a.join(b, "id").where(F.col("ticker_a") < F.col("ticker_b"))
    return pairs.groupBy("ticker_a", "ticker_b").agg(F.count(F.lit(1)).alias("n_articles"))


def co_mention_clusters(pairs: DataFrame, min_articles: int = 2) -> DataFrame:
    """Tickers linked by pairs with at least ``min_articles`` ids, grouped into components."""
    edges = pairs.where(F.col("n_articles") >= min_articles).select(F.col("ticker_a").alias("src"),
                                                                    F.col("ticker_b").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("ticker"),
                                                F.col("component").alias("cluster_id"), "cluster_size")


def mention_sector_daily(mentions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Mentions per sector and publication day; sector from the company with that symbol.

    When several dimension rows carry the symbol, the least exchange wins. The
    per-symbol sector table is as large as the ticker list and is broadcast
    when that size is checked.
    """
    order = F.struct("exchange", "stockSymbol")
    sectors = (dimension.where(F.col("companyProfile.symbol").isNotNull())
               .groupBy(F.col("companyProfile.symbol").alias("_symbol"))
               .agg(F.min_by(F.col("companyProfile.sector"), order).alias("_sector")))
    joined = mentions.join(broadcast_if_small(sectors), F.col("tag") == F.col("_symbol"), "left")
    return (joined.withColumn("sector", F.coalesce(F.col("_sector"), F.lit("undefined")))
            .withColumn("pub_date", pub_date_of(F.col("pubDate")))
            .groupBy("sector", "pub_date").agg(F.count(F.lit(1)).alias("n_mentions"),
                                               F.count_distinct("tag").alias("n_tickers")))


def articles_per_source_daily(tagged: DataFrame) -> DataFrame:
    n_tags = F.size(F.filter(F.split(F.col("tag"), " ", -1), lambda t: t != ""))
    return (tagged.withColumn("pub_date", pub_date_of(F.col("pubDate")))
            .groupBy("source", "pub_date").agg(
                F.count(F.lit(1)).alias("n_articles"),
                F.count(F.when(F.col("tag") != "", 1)).alias("n_tagged"),
                F.avg(n_tags.cast("double")).alias("avg_tags")))


def approx_distinct_mentioned_tickers_daily(mentions: DataFrame) -> DataFrame:
    return (mentions.withColumn("pub_date", pub_date_of(F.col("pubDate")))
            .groupBy("pub_date").agg(F.approx_count_distinct("tag", DISTINCT_RSD).cast("double").alias("approx_tickers"),
                                     F.count(F.lit(1)).alias("n_mentions")))


def last_price_asof(events: DataFrame, priced: DataFrame) -> DataFrame:
    """For each event (symbol, t), the trade price of the latest priced row at or before t.

    Ties in fetch time go to the higher price. Priced rows are first reduced
    map-side to the last price per symbol and minute, so a heavily traded
    symbol contributes at most one row per minute to the ordered scans, one per
    day, that carry prices forward; rows inside the event's own minute are checked
    exactly through an equi-join on (symbol, minute).

    ``events`` has (ev_key, symbol, t); ``priced`` has (symbol, fetched_at,
    price). Returns (ev_key, price).
    """
    order = F.struct("fetched_at", "price")
    p = priced.withColumn("minute", TM.truncate_minute(F.col("fetched_at")))
    per_minute = p.groupBy("symbol", "minute").agg(F.max_by("price", order).alias("price"))
    ev = events.withColumn("minute", TM.truncate_minute(F.col("t")))
    # Exact candidates in the event's own minute: only minutes holding an event
    # are kept (a size-checked broadcast semi-join) before anything is shuffled.
    event_minutes = broadcast_if_small(ev.select("symbol", "minute").distinct())
    in_event_minutes = p.join(event_minutes, ["symbol", "minute"], "left_semi")
    same_minute = (ev.join(in_event_minutes.select("symbol", "minute", "fetched_at", "price"), ["symbol", "minute"])
                   .where(F.col("fetched_at") <= F.col("t"))
                   .groupBy("ev_key").agg(F.max_by("price", order).alias("same_price")))
    # The last price of any strictly earlier minute, carried forward in time
    # order; an event sorts before its own minute's bar.
    stream = (per_minute.select("symbol", "minute", "price", F.lit(None).cast("string").alias("ev_key"))
              .unionByName(ev.select("symbol", "minute", F.lit(None).cast("double").alias("price"), "ev_key"))
              .withColumn("day", TM.day_of_micros(F.unix_micros("minute"))))
    earlier = Window.unboundedPreceding, -1
    w = Window.partitionBy("symbol", "day").orderBy(F.col("minute"), F.col("ev_key").isNull()).rowsBetween(*earlier)
    # Prices of earlier days come from one row per symbol and day.
    traded = F.when(F.col("price").isNotNull(), F.col("minute"))
    days = stream.groupBy("symbol", "day").agg(F.max_by("price", traded).alias("last_price"))
    days = days.select("symbol", "day", F.last("last_price", ignorenulls=True).over(
        Window.partitionBy("symbol").orderBy("day").rowsBetween(*earlier)).alias("day_before"))
    carried = (stream.withColumn("same_day", F.last("price", ignorenulls=True).over(w))
               .where(F.col("ev_key").isNotNull()).join(days, ["symbol", "day"])
               .select("ev_key", F.coalesce("same_day", "day_before").alias("prev_price")))
    return (events.select("ev_key").join(same_minute, "ev_key", "left").join(carried, "ev_key", "left")
            .select("ev_key", F.coalesce("same_price", "prev_price").alias("price")))
