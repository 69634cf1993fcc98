"""Edge cases of the column rules and operators, on small rows built here.

Symbols, links and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions import numbers as N
from tickerflow.functions import text as X
from tickerflow.functions import times as TM
from tickerflow.functions.text import paragraph_text
from tickerflow.operators import companies as C
from tickerflow.operators import news as NW
from tickerflow.operators.feeds import feed_items
from tickerflow.operators.quotes import clean_quotes
from tickerflow.schemas import BOARD_SNAPSHOTS, COMPANY_PROFILES

UTC = dt.timezone.utc


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_number_reading(spark):
    df = one_column(spark, [None, "", "1,200", "NaN", "N/A", "-", "ATO", "23450", "2.345E4", "12.7", "-12.7", "1e3", ".5"])
    got = df.select(N.double_or_zero(F.col("x")).alias("d"), N.long_or_zero(F.col("x")).alias("l")).collect()
    assert [r.d for r in got] == [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 23450.0, 23450.0, 12.7, -12.7, 1000.0, 0.5]
    assert [r.l for r in got] == [0, 0, 0, 0, 0, 0, 0, 23450, 23450, 12, -12, 1000, 0]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Ho_Chi_Minh"])
def test_pub_date_is_read_the_same_in_every_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = one_column(spark, ["Mon, 06 Feb 2023 05:30:00 +0700", "Mon, 6 Feb 2023 05:30:00 +0000",
                                "Sun, 10 Mar 2024 05:30:00 +0700", "", None, "2024-03-08 01:41"])
        got = [r[0] for r in df.select(TM.normalize_pub_date(F.col("x"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2023-02-05T22:30:00", "2023-02-05T22:30:00", "2024-03-09T22:30:00", None, None, None]


def test_article_ids(spark):
    df = spark.createDataFrame([("wire", "https://news.example/a-b-4567.html"),
                                ("wire", "https://news.example/plain.html"),
                                ("wire", "https://news.example/a-1.html?u=x-y")], "source string, link string")
    got = [r[0] for r in df.select(X.article_id(F.col("source"), F.col("link"))).collect()]
    assert got == ["wire4567", "wirehttps://news", "wirey"]


def test_snapshot_stamp_and_trading_hours(spark):
    stamps = one_column(spark, ["02-06-2023-02-15-00", "13-45-2023-00-00-00"])
    assert [r[0] for r in stamps.select(TM.stamp_to_iso(F.col("x"))).collect()] == ["2023-02-06T02:15:00", None]
    kept = [dt.datetime(2024, 3, 9, 2, 0, 0, tzinfo=UTC), dt.datetime(2024, 3, 9, 4, 30, 0, tzinfo=UTC),
            dt.datetime(2024, 3, 10, 6, 0, 0, tzinfo=UTC), dt.datetime(2024, 3, 11, 8, 0, 0, tzinfo=UTC)]
    dropped = [dt.datetime(2024, 3, 9, 1, 59, 59, tzinfo=UTC), dt.datetime(2024, 3, 9, 4, 30, 0, 1, tzinfo=UTC),
               dt.datetime(2024, 3, 9, 5, 0, 0, tzinfo=UTC), dt.datetime(2024, 3, 9, 8, 0, 1, tzinfo=UTC)]
    df = one_column(spark, kept + dropped, "timestamp")
    assert [r[0] for r in df.select(TM.in_trading_hours(F.col("x"))).collect()] == [True] * 4 + [False] * 4


def test_dimension_expiry(spark):
    df = one_column(spark, [dt.datetime(2023, 2, 6, 17, 0, 0, tzinfo=UTC)], "timestamp")
    assert df.select(C.expiry_text(F.col("x"))).first()[0] == "2023-02-07T23:59:59"


def board_row(**fields):
    row = {f.name: None for f in BOARD_SNAPSHOTS.fields}
    row.update(request_exchange="hose", snapshot_stamp="03-04-2024-02-00-08",
               fetched_at=dt.datetime(2024, 3, 4, 2, 0, 8, tzinfo=UTC),
               landed_at=dt.datetime(2024, 3, 4, 2, 0, 9, tzinfo=UTC))
    row.update(fields)
    return row


def profile_row(symbol, exchange, refresh_at, list_pos, sector, marketcap="1e9"):
    prof = {f.name: None for f in COMPANY_PROFILES["companyProfile"].dataType.fields}
    prof.update(symbol=symbol, sector=sector)
    stats = {f.name: None for f in COMPANY_PROFILES["companyStatistics"].dataType.fields}
    stats.update(marketcap=marketcap)
    return {"refresh_at": refresh_at, "list_pos": list_pos, "stockSymbol": symbol, "exchange": exchange,
            "fetched_at": refresh_at, "companyProfile": prof, "companyStatistics": stats}


def test_clean_quotes_defaults_and_as_of_enrichment(spark):
    early = dt.datetime(2024, 3, 1, 17, 0, tzinfo=UTC)
    late = dt.datetime(2024, 3, 5, 17, 0, tzinfo=UTC)
    profiles = spark.createDataFrame([
        profile_row("AAA", "hose", early, 1, "old"), profile_row("AAA", "hose", early, 3, "newer-pos"),
        profile_row("AAA", "hose", late, 1, "after-fetch")], COMPANY_PROFILES)
    raw = spark.createDataFrame([
        board_row(stockSymbol="AAA", exchange="hose", matchedPrice="1,200", matchedVolume="12.7", session=None),
        board_row(stockSymbol="AAA", exchange="hose", matchedPrice="1,200", matchedVolume="12.7", session=None,
                  landed_at=dt.datetime(2024, 3, 4, 3, 0, tzinfo=UTC)),
        board_row(stockSymbol="AAA", exchange="hnx", matchedVolume="-12.7", session=""),
        board_row(stockSymbol="AAA", exchange="HOSE", matchedPrice="NaN"),
        board_row(stockSymbol=None, exchange=None),
    ], BOARD_SNAPSHOTS)
    rows = clean_quotes(raw, profiles, extra=("company_matched",)).orderBy("exchange").collect()
    assert len(rows) == 4
    by_exchange = {r.exchange: r for r in rows}
    hose = by_exchange["hose"]
    assert (hose.sector, hose.marketcap, hose.matchedPrice, hose.matchedVolume, hose.session) == \
        ("newer-pos", 1e9, 0.0, 12, "undefined")
    assert hose.time_stamp == "2024-03-04T02:00:08" and hose.company_matched
    assert by_exchange["hnx"].sector == "undefined" and by_exchange["hnx"].matchedVolume == -12
    assert by_exchange["hnx"].session == ""
    assert by_exchange["HOSE"].sector == "undefined" and not by_exchange["HOSE"].company_matched
    assert by_exchange["undefined"].stockSymbol == "undefined"


def test_new_articles_keep_in_batch_repeats(spark):
    items = spark.createDataFrame([(1, 1, "1"), (1, 2, "2"), (1, 3, "2"), (2, 1, "2"), (2, 2, "3")],
                                  "msg_id bigint, item_pos int, id string")
    archive = spark.createDataFrame([("1",)], "id string")
    got = sorted((r.msg_id, r.item_pos, r.id) for r in NW.new_articles(items, archive).collect())
    assert got == [(1, 2, "2"), (1, 3, "2"), (2, 2, "3")]
    empty = spark.createDataFrame([], "id string")
    assert NW.new_articles(items, empty).count() == 4
    everything = spark.createDataFrame([("1",), ("2",), ("3",)], "id string")
    assert NW.new_articles(items, everything).count() == 0


def test_tags_follow_whole_token_rules(spark):
    texts = ["BBB, (AAA) và BBB.", "aaa AAA-BBB tăng.AAA ĐAAA AAA_ AAA²", "AAA\nBBB", "A.A.A", ""]
    articles = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "msg_id bigint, item_pos int, content string")
    dictionary = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    got = {r.item_pos: r.tag for r in NW.tag_articles(articles, dictionary).collect()}
    assert [got[i] for i in range(len(texts))] == ["BBB AAA BBB", "", "", "AAA", ""]


def test_mentions_have_deterministic_ids(spark):
    tagged = spark.createDataFrame(
        [(5, 1, "BBB AAA BBB", "x1"), (5, 2, "AAA", "x1"), (6, 1, "", "y")],
        "msg_id bigint, item_pos int, tag string, id string")
    tagged = tagged.select("*", *[F.lit("").alias(c) for c in ["description", "link", "source", "title", "pubDate"]])
    got = sorted((r.mention_id, r.tag, r.occurrence) for r in NW.mentions(tagged).collect())
    assert got == [("x1-1-1", "BBB", 1), ("x1-1-2", "AAA", 2), ("x1-1-3", "BBB", 3), ("x1-2-1", "AAA", 1)]


def test_merge_companies_upserts_whole_rows(spark):
    previous = spark.createDataFrame([("A", "hose", "old"), ("B", "hose", "old")],
                                     "stockSymbol string, exchange string, v string")
    fresh = spark.createDataFrame([("A", "hose", None), ("C", "hose", "new")],
                                  "stockSymbol string, exchange string, v string")
    got = sorted((r.stockSymbol, r.v) for r in C.merge_companies(fresh, previous).collect())
    assert got == [("A", None), ("B", "old"), ("C", "new")]
    again = C.merge_companies(fresh, C.merge_companies(fresh, previous))
    assert sorted((r.stockSymbol, r.v) for r in again.collect()) == got


def test_paragraph_text():
    assert paragraph_text("<h1>x</h1><p>a &amp; <b>b</b><p>c</p>") == "a & bc"
    assert paragraph_text('<script>var t = "<p>" + x + "</p>";</script><div><p>one<p>two</div><p>3</p>') == "onetwo3"
    assert paragraph_text(None) is None


def test_feed_with_one_item_and_malformed_bodies(spark):
    body = ("<rss><channel><title>t</title><item><title>A &amp; B</title>"
            "<description><![CDATA[<b>x</b>]]></description><link>https://f.example/a-1.html</link></item>"
            "</channel></rss>")
    polls = spark.createDataFrame([(1, "https://feed.example/rss", None, 200, body),
                                   (2, "https://feed.example/rss", None, 200, "<rss><channel><item>"),
                                   (3, "https://feed.example/rss", None, 500, body)],
                                  "poll_id bigint, feed_url string, fetched_at timestamp, status int, body string")
    rows = feed_items(polls).collect()
    assert [(r.poll_id, r.item_pos, r.item_title, r.item_description, r.feed_name) for r in rows] == \
        [(1, 1, "A & B", "<b>x</b>", "feed")]


def test_schema_types_of_clean_table(spark):
    raw = spark.createDataFrame([board_row(stockSymbol="AAA")], BOARD_SNAPSHOTS)
    df = clean_quotes(raw, spark.createDataFrame([], COMPANY_PROFILES), extra=())
    assert dict((f.name, f.dataType) for f in df.schema.fields)["numberofemployee"] == T.LongType()
    assert len(df.columns) == 41


def test_archive_growth_running_total_across_buckets(spark):
    # Message ids straddle several buckets of the two-level running total.
    ids = [1, 5, 99_999, 100_000, 100_001, 250_000, 1_000_000]
    arrays = {i: "[" + ",".join(['{"link": "x-%d%d.h", "pubDate": "Mon, 04 Mar 2024 14:15:51 +0700"}' % (i, k)
                                 for k in range(i % 3 + 1)]) + "]" for i in ids}
    messages = spark.createDataFrame([(i, "article", None, bytearray(v, "utf-8")) for i, v in arrays.items()],
                                     "msg_id bigint, topic string, published_at timestamp, value binary")
    archive = spark.createDataFrame([("a",), ("b",)], "id string")
    new = NW.new_articles(NW.readable_items(messages), archive)
    got = [(r.msg_id, r.n_items, r.n_new, r.archive_rows)
           for r in NW.archive_growth(messages, archive, new).orderBy("msg_id").collect()]
    total, expected = 2, []
    for i in ids:
        n = i % 3 + 1
        total += n
        expected.append((i, n, n, total))
    assert got == expected


def test_cluster_settings_size_partitions_from_input():
    from tickerflow.session import cluster_settings
    small = cluster_settings(1024, 16)
    big = cluster_settings(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "32"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
