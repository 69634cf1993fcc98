"""News jobs: ingestion, mentions, listing and news analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import article_versions as AV
from tickerflow.operators import news as NW
from tickerflow.operators import news_analytics as NA
from tickerflow.operators import vendor as V
from tickerflow.operators.companies import latest_dimension
from tickerflow.operators.joins import broadcast_if_small
from tickerflow.operators.market import priced
from tickerflow.operators.quotes import clean_quotes
from tickerflow.functions import times as TM
from tickerflow.functions.text import NON_WORD_PATTERN
from tickerflow.plans.quotes import DAILY_SYMBOL_SUMMARY_SQL, daily_symbol_summary
from tickerflow.plans.sqlparts import iso_market_date
from tickerflow.schemas import ARTICLE_COLUMNS
from tickerflow.session import state_folder
from tickerflow.sources.tables import read_table
from tickerflow.streaming.articles import ArticleStream, stored_documents, stored_mentions


def _ingested(spark: SparkSession, root: str) -> DataFrame:
    return NW.ingest(read_table(spark, root, "bus_messages"), read_table(spark, root, "article_archive"),
                     read_table(spark, root, "company_profiles"))


def article_ingest(spark: SparkSession, root: str) -> DataFrame:
    """New article rows of the message log, tagged with the tickers their content mentions."""
    return _ingested(spark, root).select(*ARTICLE_COLUMNS)


def article_mentions(spark: SparkSession, root: str) -> DataFrame:
    return NW.mentions(_ingested(spark, root))


# Streams number their micro-batches from 0, so the job keeps clear of their partitions.
BATCH_JOB_ID = -1


def run_article_job(spark: SparkSession, root: str, state_root: str, batch_id: int = BATCH_JOB_ID) -> ArticleStream:
    """Run the article job over the whole message log once, with all its sinks.

    Appends new rows to the archive, stores tagged documents, indexes one
    mention document per tag occurrence and records rejected input under
    ``state_root``; running it again with the same ``batch_id`` rewrites the
    same partitions.
    """
    job = ArticleStream(spark, state_root, read_table(spark, root, "article_archive"),
                        read_table(spark, root, "company_profiles"), keep_counts=True)
    job(read_table(spark, root, "bus_messages"), batch_id)
    return job


def store_new_articles(spark: SparkSession, root: str) -> DataFrame:
    """Run the article job in a new state folder and return the tagged articles that it stored."""
    state = state_folder(spark, "articles")
    run_article_job(spark, root, state)
    return stored_documents(spark, state)


def store_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Run the article job in a new state folder and return the mention documents that it stored."""
    state = state_folder(spark, "mentions")
    run_article_job(spark, root, state)
    return stored_mentions(spark, state)


def latest_article_versions(spark: SparkSession, root: str) -> DataFrame:
    """Store the articles of the whole message log as they were last delivered, and return them."""
    store = AV.article_store(spark, state_folder(spark, "article_versions"))
    AV.update_articles(read_table(spark, root, "bus_messages"),
                       NW.ticker_dictionary(read_table(spark, root, "company_profiles")), store)
    return store.read().select(*AV.KEY, "id", *AV.TEXTS, "tag", F.size("versions").cast("long").alias("n_versions"))


def retag_archive(spark: SparkSession, root: str) -> DataFrame:
    """Tag the whole archive anew, store it with its mention documents, and return the stored articles.

    Each run writes a new folder, which replaces the one of the run before.
    """
    state = state_folder(spark, "archive_tags")
    tagged = NW.tag_archive(read_table(spark, root, "article_archive"),
                            NW.ticker_dictionary(read_table(spark, root, "company_profiles")))
    tagged.write.parquet(f"{state}/documents")
    stored = spark.read.schema(tagged.schema).parquet(f"{state}/documents")
    NW.archive_mentions(stored).write.parquet(f"{state}/mentions")
    return stored


def article_listing(spark: SparkSession, root: str) -> DataFrame:
    return NW.with_listing_total(_ingested(spark, root).select(*ARTICLE_COLUMNS))


def article_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return NW.quarantine(read_table(spark, root, "bus_messages"))


def archive_growth(spark: SparkSession, root: str) -> DataFrame:
    messages = read_table(spark, root, "bus_messages")
    archive = read_table(spark, root, "article_archive")
    new = NW.new_articles(NW.readable_items(messages), archive)
    return NW.archive_growth(messages, archive, new)


def archive_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    archive = read_table(spark, root, "article_archive")
    return (archive.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*[c for c in archive.columns]).alias("n_versions"),
        F.count_distinct("link").alias("n_links"))
        .where(F.col("n_rows") > 1))


def ticker_mentions_daily(spark: SparkSession, root: str) -> DataFrame:
    return NA.ticker_mentions_daily(article_mentions(spark, root))


def volume_and_news_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's traded quantity against its usual one, beside the day's mentions in the news."""
    return NA.volume_and_news(daily_symbol_summary(spark, root), ticker_mentions_daily(spark, root))


def top_mentioned_tickers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return NA.top_mentioned_tickers(article_mentions(spark, root), k=k)


def co_mention_pairs(spark: SparkSession, root: str) -> DataFrame:
    return NA.co_mention_pairs(_ingested(spark, root))


def co_mention_clusters(spark: SparkSession, root: str) -> DataFrame:
    return NA.co_mention_clusters(co_mention_pairs(spark, root))


def mention_sector_daily(spark: SparkSession, root: str) -> DataFrame:
    dimension = latest_dimension(read_table(spark, root, "company_profiles"))
    return NA.mention_sector_daily(article_mentions(spark, root), dimension)


def articles_per_source_daily(spark: SparkSession, root: str) -> DataFrame:
    return NA.articles_per_source_daily(_ingested(spark, root))


def approx_distinct_mentioned_tickers_daily(spark: SparkSession, root: str) -> DataFrame:
    return NA.approx_distinct_mentioned_tickers_daily(article_mentions(spark, root))


# How long after publication the price reaction is measured.
REACTION_MINUTES = 30


def news_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Price move of each mentioned ticker from publication to thirty minutes later."""
    # One row per (id, tag); rows of a repeated id share their pubDate, the least is kept if not.
    pairs = article_mentions(spark, root).groupBy("id", "tag").agg(F.min("pubDate").alias("pubDate"))
    pairs = pairs.withColumn("t0", TM.iso_instant(F.col("pubDate")))
    # Several steps below start from the pairs, so they are written once.
    path = state_folder(spark, "mentioned_tickers")
    pairs.write.parquet(path)
    pairs = spark.read.schema(pairs.schema).parquet(path)
    # Only mentioned tickers' quotes matter: clean just those raw rows. The
    # ticker set is at most the listed symbols, so it is broadcast after a capped
    # count; a shuffled join would move the whole board first.
    tickers = broadcast_if_small(pairs.select(F.col("tag").alias("_ticker")).distinct())
    raw = read_table(spark, root, "board_snapshots")
    raw = raw.join(tickers, F.coalesce(raw["stockSymbol"], F.lit("undefined")) == F.col("_ticker"), "left_semi")
    # Prices need no company and are not counted, so repeated deliveries may stay.
    prices = priced(clean_quotes(raw, None, copies=True)).select(F.col("stockSymbol").alias("symbol"), "fetched_at",
                                  F.col("matchedPrice").alias("price"))
    key = F.concat_ws("\u0000", "id", "tag")
    events = (pairs.select(key.alias("k"), F.col("tag").alias("symbol"), "t0")
              .select(F.concat("k", F.lit("\u0000before")).alias("ev_key"), "symbol", F.col("t0").alias("t"))
              .unionByName(pairs.select(F.concat(key, F.lit("\u0000after")).alias("ev_key"),
                                        F.col("tag").alias("symbol"),
                                        F.timestamp_micros(F.unix_micros("t0") + F.lit(REACTION_MINUTES * TM.MICROS_PER_MINUTE)).alias("t"))))
    found = NA.last_price_asof(events.where(F.col("t").isNotNull()), prices)
    before = found.where(F.col("ev_key").endswith("\u0000before")).select(
        F.regexp_replace("ev_key", "\u0000before$", "").alias("k"), F.col("price").alias("price_before"))
    after = found.where(F.col("ev_key").endswith("\u0000after")).select(
        F.regexp_replace("ev_key", "\u0000after$", "").alias("k"), F.col("price").alias("price_after"))
    out = pairs.withColumn("k", key).join(before, "k", "left").join(after, "k", "left")
    ret = (F.col("price_after") - F.col("price_before")) / F.col("price_before") * 100
    return out.select("id", "tag", "pubDate", "price_before", "price_after", ret.alias("return_pct"))


def filter_vendor_news(spark: SparkSession, root: str, equals: dict | None = None) -> DataFrame:
    return V.filter_news(read_table(spark, root, "vendor_news"), equals)


def latest_vendor_news(spark: SparkSession, root: str, k: int = 20, equals: dict | None = None) -> DataFrame:
    return V.latest_news(read_table(spark, root, "vendor_news"), k=k, equals=equals)


def vendor_news_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    return V.tag_counts(read_table(spark, root, "vendor_news"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating the expected results of the jobs above.

_JSON_ARRAY = "json_valid(v) AND (CASE WHEN json_valid(v) THEN json_type(v) END) = 'ARRAY'"
_PUB = ("CASE WHEN length(pubDate) >= 11 THEN strftime(try_strptime(substr(pubDate, 6, length(pubDate) - 11), "
        "'%d %b %Y %H:%M:%S') - INTERVAL 7 HOUR, '%Y-%m-%dT%H:%M:%S') END")

# Readable items of every article batch, with their row key and id.
ITEMS_SQL = f"""
WITH m AS (SELECT msg_id, decode(value) AS v FROM bus_messages WHERE topic = 'article'),
arr AS (SELECT msg_id, v FROM m WHERE {_JSON_ARRAY}),
it AS (SELECT msg_id, CAST(i + 1 AS INTEGER) AS item_pos, json_extract(v, '$[' || i || ']') AS item
       FROM arr, range(CAST(json_array_length(v) AS BIGINT)) t(i)),
f AS (SELECT msg_id, item_pos,
             coalesce(json_extract_string(item, '$.content'), '') AS content,
             coalesce(json_extract_string(item, '$.description'), '') AS description,
             coalesce(json_extract_string(item, '$.link'), '') AS link,
             coalesce(json_extract_string(item, '$.source'), '') AS source,
             coalesce(json_extract_string(item, '$.title'), '') AS title,
             coalesce(json_extract_string(item, '$.pubDate'), '') AS pubDate
      FROM it)
SELECT msg_id, item_pos, content, description, link, source, title, pubDate AS pubDate_raw, {_PUB} AS pubDate,
       source || split_part(list_last(string_split(link, '-')), '.', 1) AS id
FROM f
"""

# New rows: readable, id neither archived nor held by an earlier message; tagged.
TAGGED_SQL = f"""
WITH items AS (SELECT * FROM ({ITEMS_SQL}) WHERE pubDate IS NOT NULL),
holders AS (SELECT id, min(msg_id) AS first_msg FROM (
              SELECT id, msg_id FROM items UNION ALL SELECT id, -9223372036854775808 FROM article_archive)
            GROUP BY id),
new AS (SELECT i.* FROM items i JOIN holders h ON h.id = i.id AND h.first_msg = i.msg_id),
dict AS (SELECT DISTINCT companyProfile.symbol AS ticker FROM company_profiles WHERE companyProfile.symbol IS NOT NULL),
toks AS (SELECT msg_id, item_pos, unnest(t) AS tok, generate_subscripts(t, 1) AS pos
         FROM (SELECT msg_id, item_pos, string_split(regexp_replace(content, '{NON_WORD_PATTERN}', '', 'g'), ' ') AS t
               FROM new)),
tags AS (SELECT msg_id, item_pos, string_agg(tok, ' ' ORDER BY pos) AS tag
         FROM toks WHERE tok IN (SELECT ticker FROM dict) GROUP BY ALL)
SELECT new.*, coalesce(tags.tag, '') AS tag FROM new LEFT JOIN tags USING (msg_id, item_pos)
"""

# Articles as last delivered, whether their id is known or not.
LATEST_ARTICLE_VERSIONS_SQL = f"""
WITH items AS (SELECT * FROM ({ITEMS_SQL}) WHERE pubDate IS NOT NULL AND link <> ''),
v AS (SELECT source, link, count(*) AS n_versions
      FROM (SELECT DISTINCT source, link, title, description, content, pubDate FROM items) GROUP BY ALL),
l AS (SELECT * FROM items
      QUALIFY row_number() OVER (PARTITION BY source, link ORDER BY msg_id DESC, item_pos DESC) = 1),
toks AS (SELECT source, link, unnest(t) AS tok, generate_subscripts(t, 1) AS pos
         FROM (SELECT source, link, string_split(regexp_replace(content, '{NON_WORD_PATTERN}', '', 'g'), ' ') AS t FROM l)),
tags AS (SELECT source, link, string_agg(tok, ' ' ORDER BY pos) AS tag FROM toks
         WHERE tok IN (SELECT companyProfile.symbol FROM company_profiles WHERE companyProfile.symbol IS NOT NULL)
         GROUP BY ALL)
SELECT source, link, id, title, description, content, pubDate, coalesce(tag, '') AS tag, n_versions
FROM l JOIN v USING (source, link) LEFT JOIN tags USING (source, link)
"""

RETAG_ARCHIVE_SQL = f"""
WITH a AS (SELECT *, row_number() OVER () AS n FROM article_archive),
toks AS (SELECT n, unnest(t) AS tok, generate_subscripts(t, 1) AS pos
         FROM (SELECT n, string_split(regexp_replace(content, '{NON_WORD_PATTERN}', '', 'g'), ' ') AS t FROM a)),
tags AS (SELECT n, string_agg(tok, ' ' ORDER BY pos) AS tag FROM toks
         WHERE tok IN (SELECT companyProfile.symbol FROM company_profiles WHERE companyProfile.symbol IS NOT NULL)
         GROUP BY n)
SELECT coalesce(tag, '') AS tag, content, description, link, source, title, pubDate, id FROM a LEFT JOIN tags USING (n)
"""

ARTICLE_INGEST_SQL = f"""
SELECT tag, content, description, link, source, title, pubDate, id FROM ({TAGGED_SQL})
"""

ARTICLE_LISTING_SQL = f"""
SELECT tag, content, description, link, source, title, pubDate, id, count(*) OVER () AS total FROM ({TAGGED_SQL})
"""

MENTIONS_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_id, item_pos) AS rk FROM ({TAGGED_SQL})),
e AS (SELECT *, unnest(string_split(tag, ' ')) AS tok, generate_subscripts(string_split(tag, ' '), 1) AS occ FROM t)
SELECT id || '-' || rk || '-' || occ AS mention_id, id, tok AS tag, description, link, source, title, pubDate,
       CAST(occ AS INTEGER) AS occurrence
FROM e WHERE tok <> ''
"""

ARTICLE_MENTIONS_SQL = MENTIONS_SQL

ARTICLE_QUARANTINE_SQL = f"""
WITH m AS (SELECT msg_id, decode(value) AS v FROM bus_messages WHERE topic = 'article')
SELECT msg_id, CAST(NULL AS INTEGER) AS item_pos, 'bad_json' AS reason, v AS raw, CAST(NULL AS VARCHAR) AS link
FROM m WHERE NOT ({_JSON_ARRAY})
UNION ALL
SELECT msg_id, item_pos, 'bad_pubdate' AS reason, pubDate_raw AS raw, link FROM ({ITEMS_SQL}) WHERE pubDate IS NULL
"""

ARCHIVE_GROWTH_SQL = f"""
WITH m AS (SELECT msg_id, decode(value) AS v FROM bus_messages WHERE topic = 'article'),
sizes AS (SELECT msg_id, CAST(json_array_length(v) AS BIGINT) AS n_items FROM m WHERE {_JSON_ARRAY}),
added AS (SELECT msg_id, count(*) AS n_new FROM ({TAGGED_SQL}) GROUP BY msg_id),
per AS (SELECT s.msg_id, s.n_items, coalesce(a.n_new, 0) AS n_new FROM sizes s LEFT JOIN added a USING (msg_id))
SELECT msg_id, n_items, n_new,
       CAST((SELECT count(*) FROM article_archive) + sum(n_new) OVER (ORDER BY msg_id) AS BIGINT) AS archive_rows
FROM per
"""

ARCHIVE_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT (id, content, description, link, source, title, pubDate)) AS n_versions,
       count(DISTINCT link) AS n_links
FROM article_archive GROUP BY id HAVING count(*) > 1
"""

TICKER_MENTIONS_DAILY_SQL = f"""
SELECT tag, {iso_market_date('pubDate')} AS pub_date, count(*) AS n_mentions, count(DISTINCT id) AS n_articles
FROM ({MENTIONS_SQL}) GROUP BY ALL
"""

VOLUME_AND_NEWS_DAILY_SQL = f"""
WITH d AS (SELECT stockSymbol, exchange, market_date, traded_qty,
                  avg(traded_qty) OVER w AS mean_qty, count(*) OVER w AS n
           FROM ({DAILY_SYMBOL_SUMMARY_SQL})
           WINDOW w AS (PARTITION BY stockSymbol, exchange ORDER BY market_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
u AS (SELECT *, CASE WHEN n = 5 THEN mean_qty END AS usual_qty FROM d)
SELECT u.stockSymbol, u.exchange, u.market_date, u.traded_qty, u.usual_qty,
       CASE WHEN u.usual_qty <> 0 THEN u.traded_qty / u.usual_qty END AS volume_ratio,
       coalesce(m.n_mentions, 0) AS n_mentions
FROM u LEFT JOIN ({TICKER_MENTIONS_DAILY_SQL}) m ON m.tag = u.stockSymbol AND m.pub_date = u.market_date
"""

TOP_MENTIONED_TICKERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_mentions DESC, tag) AS INTEGER) AS rank, tag, n_mentions, n_articles
FROM (SELECT tag, count(*) AS n_mentions, count(DISTINCT id) AS n_articles FROM ({MENTIONS_SQL}) GROUP BY tag)
QUALIFY rank <= 10
"""

CO_MENTION_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT id, unnest(string_split(tag, ' ')) AS t FROM ({TAGGED_SQL})),
s2 AS (SELECT * FROM s WHERE t <> '')
SELECT a.t AS ticker_a, b.t AS ticker_b, count(*) AS n_articles
FROM s2 a JOIN s2 b ON a.id = b.id AND a.t < b.t GROUP BY ALL
"""

ARTICLES_PER_SOURCE_DAILY_SQL = f"""
SELECT source, {iso_market_date('pubDate')} AS pub_date, count(*) AS n_articles,
       count(*) FILTER (WHERE tag <> '') AS n_tagged,
       avg(CAST(len(list_filter(string_split(tag, ' '), lambda x: x <> '')) AS DOUBLE)) AS avg_tags
FROM ({TAGGED_SQL}) GROUP BY ALL
"""

MENTION_SECTOR_DAILY_SQL = f"""
WITH v AS (SELECT * FROM company_profiles
           QUALIFY row_number() OVER (PARTITION BY stockSymbol, exchange ORDER BY refresh_at DESC, list_pos DESC) = 1),
sec AS (SELECT companyProfile.symbol AS sym, arg_min(companyProfile.sector, (exchange, stockSymbol)) AS sector
        FROM v WHERE companyProfile.symbol IS NOT NULL GROUP BY 1)
SELECT coalesce(sec.sector, 'undefined') AS sector, {iso_market_date('m.pubDate')} AS pub_date,
       count(*) AS n_mentions, count(DISTINCT m.tag) AS n_tickers
FROM ({MENTIONS_SQL}) m LEFT JOIN sec ON sec.sym = m.tag GROUP BY ALL
"""

FILTER_VENDOR_NEWS_SQL = """
SELECT * FROM vendor_news WHERE newsGroup = 'company_news' AND locale = 'VN'
"""

LATEST_VENDOR_NEWS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY newsDate DESC, newsTime DESC NULLS LAST, newsId DESC) AS INTEGER) AS rank
FROM vendor_news WHERE newsGroup = 'company_news' AND locale = 'VN'
QUALIFY rank <= 20
"""

VENDOR_NEWS_TAG_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT newsId, newsDate, newsGroup, unnest(tagCodes) AS tag FROM vendor_news)
SELECT tag, newsDate, count(*) AS n_items, count(*) FILTER (WHERE newsGroup = 'company_news') AS n_company_news
FROM t WHERE tag IS NOT NULL GROUP BY ALL
"""
