"""Feed crawling: RSS polls and fetched article pages to raw article records.

Each successful feed poll lists items (title, description, pubDate, link,
guid). The crawler pairs each item with the text of its article page: the
paragraphs of the latest successful fetch of the item's link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions import text as X
from tickerflow.functions import times as TM

FEED_ITEM_FIELDS = ["title", "description", "pubDate", "link", "guid", "content", "source"]
RSS_SCHEMA = T.StructType([T.StructField("channel", T.StructType([
    T.StructField("item", T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in FEED_ITEM_FIELDS])))
]))])
RAW_ARTICLE_COLUMNS = ["poll_id", "item_pos", "content", "description", "guid", "link", "source", "title", "pubDate"]


def feed_items(polls: DataFrame) -> DataFrame:
    """One row per ``rss.channel.item`` of every status-200 poll with a well-formed body.

    Adds ``item_pos`` (1-based, document order) and the derived ``feed_name``
    (first label of the feed host). CDATA is unwrapped and entities decoded by
    the XML reader; a malformed body yields no channel and no rows.
    """
    doc = F.from_xml(F.col("body"), RSS_SCHEMA, {"ignoreSurroundingSpaces": "false"})
    ok = polls.where(F.col("status") == 200).select("poll_id", "feed_url", "fetched_at", doc.alias("doc"))
    items = ok.select("poll_id", "fetched_at", X.feed_source(F.col("feed_url")).alias("feed_name"),
                      F.posexplode(F.col("doc.channel.item")).alias("p", "item"))
    return items.select("poll_id", "fetched_at", "feed_name", (F.col("p") + 1).cast("int").alias("item_pos"),
                        *[F.col(f"item.{f}").alias(f"item_{f}") for f in FEED_ITEM_FIELDS])


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per URL, the text of its latest status-200 fetch (paragraphs, entities decoded)."""
    latest = (pages.where(F.col("status") == 200).groupBy("url")
              .agg(F.max_by("html", "fetched_at").alias("html")))
    return latest.select("url", X.paragraph_text_udf(F.col("html")).alias("page_text"))


def raw_articles(polls: DataFrame, pages: DataFrame) -> DataFrame:
    """Raw article records, one per listed item per poll, as the crawler publishes them.

    An item element named content or source overrides the page text or the
    feed name. Page text is extracted once per URL before the join.
    """
    return assemble(feed_items(polls), latest_pages(pages))


def assemble(items: DataFrame, page_text: DataFrame, *more: str) -> DataFrame:
    """Raw article records from parsed feed items and per-URL page text, with ``more`` columns of the items."""
    joined = items.join(page_text, F.col("item_link") == F.col("url"), "left")
    return joined.select(
        "poll_id", "item_pos",
        F.coalesce("item_content", "page_text").alias("content"),
        F.col("item_description").alias("description"), F.col("item_guid").alias("guid"),
        F.col("item_link").alias("link"),
        F.coalesce("item_source", "feed_name").alias("source"),
        F.col("item_title").alias("title"), F.col("item_pubDate").alias("pubDate"), *more)


def article_batches(raw: DataFrame, *more: str) -> DataFrame:
    """One JSON-array message value per poll, items in feed order (the crawler's publish form).

    ``more`` names columns that are the same in all records of a poll and stay beside its message.
    """
    fields = ["content", "source", "title", "description", "pubDate", "link", "guid"]
    packed = (raw.groupBy("poll_id", *more)
              .agg(F.array_sort(F.collect_list(F.struct("item_pos", F.struct(*fields).alias("a")))).alias("items")))
    return packed.select("poll_id", *more, F.to_json(F.transform("items", lambda s: s["a"])).alias("value"))


def item_lifecycle(polls: DataFrame) -> DataFrame:
    """Per distinct link: first and last listing, polls listing it, publication and listing lag."""
    items = feed_items(polls).where(F.col("item_link").isNotNull())
    first = F.struct("fetched_at", "poll_id", "item_pos")
    agg = items.groupBy(F.col("item_link").alias("link")).agg(
        F.min("fetched_at").alias("first_listed"),
        F.max("fetched_at").alias("last_listed"),
        F.count_distinct("poll_id").alias("n_polls"),
        F.min_by(F.coalesce("item_pubDate", F.lit("")), first).alias("first_pub"))
    pub = TM.pub_date_micros(F.col("first_pub"))
    lag = ((F.unix_micros("first_listed") - pub) / F.lit(float(TM.MICROS_PER_SECOND))).cast("bigint")
    return agg.select("link", "first_listed", "last_listed", "n_polls",
                      F.timestamp_micros(pub).alias("published_at"), lag.alias("lag_seconds"))
