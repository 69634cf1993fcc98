"""Jobs without expected-result SQL, checked against plain-Python versions of their definitions."""

from __future__ import annotations

import datetime as dt
import json
import xml.etree.ElementTree as ET
from collections import defaultdict
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tickerflow.functions.text import paragraph_text
from tickerflow.operators.feeds import article_batches
from tickerflow.operators.market import with_spread
from tickerflow.operators.news_analytics import co_mention_clusters
from tickerflow.plans import board, feeds, news, quotes

FOLDERS = ["sf0.01", "odd"]


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def py_items(root):
    """Feed items of status-200 polls, parsed with the standard library."""
    out = []
    for poll in table(root, "rss_polls"):
        if poll["status"] != 200:
            continue
        try:
            doc = ET.fromstring(poll["body"])
        except ET.ParseError:
            continue
        channel = doc.find("channel")
        if channel is None:
            continue
        for pos, item in enumerate(channel.findall("item"), start=1):
            fields = {c.tag: (c.text or "") for c in item}
            out.append((poll, pos, fields))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_crawl_feed_articles(spark, folder):
    root = str(data_dir() / folder)
    pages = {}
    for p in table(root, "article_pages"):
        if p["status"] == 200 and (p["url"] not in pages or p["fetched_at"] > pages[p["url"]]["fetched_at"]):
            pages[p["url"]] = p
    expected = []
    for poll, pos, f in py_items(root):
        link = f.get("link")
        page = pages.get(link)
        content = f.get("content", paragraph_text(page["html"]) if page else None)
        source = f.get("source", urlparse(poll["feed_url"]).hostname.split(".")[0])
        expected.append((poll["poll_id"], pos, content, f.get("description"), f.get("guid"), link, source,
                         f.get("title"), f.get("pubDate")))
    got = [tuple(r) for r in feeds.crawl_feed_articles(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def py_pub_micros(text):
    core = text[5:][:-6] if len(text) >= 11 else ""
    try:
        t = dt.datetime.strptime(core, "%d %b %Y %H:%M:%S")
    except ValueError:
        return None
    return t.replace(tzinfo=dt.timezone.utc) - dt.timedelta(hours=7)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_item_lifecycle(spark, folder):
    root = str(data_dir() / folder)
    by_link = defaultdict(list)
    for poll, pos, f in py_items(root):
        if f.get("link") is not None:
            by_link[f["link"]].append((poll["fetched_at"], poll["poll_id"], pos, f.get("pubDate", "")))
    expected = []
    for link, rows in by_link.items():
        first = min(rows)
        pub = py_pub_micros(first[3])
        lag = int((first[0] - pub).total_seconds()) if pub else None
        expected.append((link, first[0], max(r[0] for r in rows), len({r[1] for r in rows}), pub, lag))
    got = feeds.feed_item_lifecycle(spark, root).collect()
    norm = lambda t: tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in t)
    assert sorted((norm(tuple(r)) for r in got), key=repr) == sorted((norm(e) for e in expected), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_co_mention_clusters_are_components(spark, folder):
    root = str(data_dir() / folder)
    pairs = [r for r in news.co_mention_pairs(spark, root).collect() if r.n_articles >= 2]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pairs:
        a, b = find(p.ticker_a), find(p.ticker_b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    expected = sorted((t, min(m), len(m)) for m in members.values() for t in m)
    got = sorted(tuple(r) for r in news.co_mention_clusters(spark, root).collect())
    assert got == expected


def test_co_mention_clusters_on_a_chain(spark):
    pairs = spark.createDataFrame([("A", "B", 2), ("B", "C", 3), ("C", "D", 1), ("E", "F", 2), ("F", "G", 2)],
                                  "ticker_a string, ticker_b string, n_articles bigint")
    got = sorted(tuple(r) for r in co_mention_clusters(pairs).collect())
    assert got == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("E", "E", 3), ("F", "E", 3), ("G", "E", 3)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_news_price_reaction(spark, folder):
    root = str(data_dir() / folder)
    priced = defaultdict(list)
    for r in quotes._clean(spark, root).where("matchedPrice > 0").select("stockSymbol", "fetched_at",
                                                                       "matchedPrice").collect():
        priced[r.stockSymbol].append((r.fetched_at, r.matchedPrice))

    def price_at(sym, t):
        cands = [x for x in priced.get(sym, []) if x[0] <= t]
        return max(cands)[1] if cands else None

    first_pub = {}
    for m in news.article_mentions(spark, root).select("id", "tag", "pubDate").collect():
        key = (m.id, m.tag)
        first_pub[key] = min(first_pub.get(key, m.pubDate), m.pubDate)
    expected = set()
    for (mid, tag), pub in first_pub.items():
        t0 = dt.datetime.strptime(pub, "%Y-%m-%dT%H:%M:%S")
        before, after = price_at(tag, t0), price_at(tag, t0 + dt.timedelta(minutes=30))
        ret = (after - before) / before * 100 if before is not None and after is not None else None
        expected.add((mid, tag, pub, before, after, None if ret is None else round(ret, 9)))
    got = {(r.id, r.tag, r.pubDate, r.price_before, r.price_after,
            None if r.return_pct is None else round(r.return_pct, 9))
           for r in news.news_price_reaction(spark, root).collect()}
    assert got == expected


def rank_ok(values, value, target, tol=0.01):
    """The value is a member whose rank range (ties included) comes within ``tol`` of the target."""
    n = len(values)
    below = sum(v < value for v in values) / n
    at_or_below = sum(v <= value for v in values) / n
    return value in values and below - tol - 1e-12 <= target <= at_or_below + tol + 1e-12


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_approximate_sketches_within_bounds(spark, folder):
    root = str(data_dir() / folder)
    con = duckdb.connect()
    hourly = {(r.request_exchange, r.hour): r for r in board.approx_active_symbols_hourly(spark, root).collect()}
    exact = con.execute(f"""SELECT request_exchange, date_trunc('hour', make_timestamp(epoch_us(fetched_at))),
                                   count(DISTINCT stockSymbol), count(*)
                            FROM '{root}/board_snapshots.parquet' WHERE stockSymbol IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(exact) == len(hourly)
    for ex, hour, n_distinct, n in exact:
        r = hourly[(ex, hour)]
        assert abs(r.approx_symbols - n_distinct) <= 0.05 * n_distinct and r.n_rows == n

    clean = quotes._clean(spark, root)
    vols = defaultdict(list)
    for r in clean.where("matchedVolume > 0").select("stockSymbol", "exchange", "matchedVolume").collect():
        vols[(r.stockSymbol, r.exchange)].append(r.matchedVolume)
    for r in quotes.approx_median_trade_size(spark, root).collect():
        v = vols[(r.stockSymbol, r.exchange)]
        assert r.n_rows == len(v) and rank_ok(v, r.median_volume, 0.5, tol=max(0.01, 1 / len(v)))

    spreads = defaultdict(list)
    for r in with_spread(clean).select("exchange", "market_date", "rel_spread").collect():
        spreads[(r.exchange, r.market_date)].append(r.rel_spread)
    for r in quotes.approx_spread_quantiles(spark, root).collect():
        v = spreads[(r.exchange, r.market_date)]
        assert r.n_rows == len(v)
        for value, target in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert rank_ok(v, value, target, tol=max(0.01, 1 / len(v)))

    mentions = news.article_mentions(spark, root).collect()
    per_day = defaultdict(set)
    count = defaultdict(int)
    for m in mentions:
        day = (dt.datetime.strptime(m.pubDate, "%Y-%m-%dT%H:%M:%S") + dt.timedelta(hours=7)).date()
        per_day[day].add(m.tag)
        count[day] += 1
    for r in news.approx_distinct_mentioned_tickers_daily(spark, root).collect():
        assert abs(r.approx_tickers - len(per_day[r.pub_date])) <= 0.05 * len(per_day[r.pub_date])
        assert r.n_mentions == count[r.pub_date]


def test_article_batches_round_trip(spark, sf001):
    raw = feeds.crawl_feed_articles(spark, sf001)
    packed = article_batches(raw).collect()
    total = sum(len(json.loads(r.value)) for r in packed)
    assert total == raw.count()
