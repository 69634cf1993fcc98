"""Streaming crawl assembly: feed polls and page fetches become raw article records.

Polls and pages arrive on two file streams, unioned into one micro-batch
stream. Items, records and messages lie by poll date. Each micro-batch stores the
items of its new polls and the text of its pages, then rebuilds the records and
messages of the dates it touches: those of its own polls, and those on which a
feed listed a link whose page it brings. So a page fetched after its poll was
first processed still fills content, and a replay writes the same dates again.
Two stores in hash buckets find the dates that list a link, and the newest text
of a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions import text as X
from tickerflow.operators import feeds as FD
from tickerflow.schemas import RSS_POLLS
from tickerflow.sinks.files import overwrite_partitions, read_or_empty
from tickerflow.sinks.stores import KeyedStore
from tickerflow.streaming.sources import run_available, table_stream

BATCH = "batch_id"
DATE = "poll_date"
_ITEMS = T.StructType([T.StructField("poll_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
                       T.StructField("feed_name", T.StringType()), T.StructField("item_pos", T.IntegerType())]
                      + [T.StructField(f"item_{f}", T.StringType()) for f in FD.FEED_ITEM_FIELDS]
                      + [T.StructField(DATE, T.DateType()), T.StructField(BATCH, T.LongType())])
_RECORDS = T.StructType([T.StructField("poll_id", T.LongType()), T.StructField("item_pos", T.IntegerType()),
                         T.StructField("content", T.StringType()), T.StructField("description", T.StringType()),
                         T.StructField("guid", T.StringType()), T.StructField("link", T.StringType()),
                         T.StructField("source", T.StringType()), T.StructField("title", T.StringType()),
                         T.StructField("pubDate", T.StringType()), T.StructField(DATE, T.DateType())])


def crawl_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Polls and pages of ``landing`` as one stream of tagged rows (kind 'poll' or 'page')."""
    polls = table_stream(spark, landing, "rss_polls", max_files).select(
        F.lit("poll").alias("kind"), "poll_id", "feed_url", "fetched_at", "status", "body",
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    pages = table_stream(spark, landing, "article_pages", max_files).select(
        F.lit("page").alias("kind"), F.lit(None).cast("bigint").alias("poll_id"),
        F.lit(None).cast("string").alias("feed_url"), "fetched_at", "status",
        F.lit(None).cast("string").alias("body"), "url", "html")
    return polls.unionByName(pages)


def newest_texts(pages: DataFrame) -> DataFrame:
    """The text of the latest fetch of each URL."""
    return (pages.groupBy("url").agg(F.max("fetched_at").alias("at"), F.max_by("page_text", "fetched_at").alias("page_text"))
            .withColumnRenamed("at", "fetched_at"))


class FeedArticleStream:
    """foreachBatch body: store new items and page texts, rebuild the dates they touch."""

    def __init__(self, spark: SparkSession, state_root: str) -> None:
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.listed = KeyedStore(spark, self.path("listed"), f"url string, {DATE} date", ["url"])
        self.texts = KeyedStore(spark, self.path("texts"), "url string, fetched_at timestamp, page_text string", ["url"])

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        polls = rows.where(F.col("kind") == "poll").select(*RSS_POLLS.fieldNames())
        pages = rows.where((F.col("kind") == "page") & (F.col("status") == 200))
        # The UTC date, whatever the session's time zone.
        date = F.date_from_unix_date(F.coalesce(F.floor(F.unix_seconds("fetched_at") / 86400), F.lit(0)).cast("int"))
        overwrite_partitions(FD.feed_items(polls).withColumn(DATE, date).withColumn(BATCH, F.lit(batch_id).cast("long")),
                             self.path("items"), [DATE, BATCH])
        items = read_or_empty(self.spark, self.path("items"), _ITEMS).where(F.col(BATCH) <= batch_id)
        new = items.where(F.col(BATCH) == batch_id)
        self.listed.update(new.where("item_link IS NOT NULL").select(F.col("item_link").alias("url"), DATE).distinct(),
                           lambda links: links.distinct(), batch_id)
        latest = pages.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"), F.max_by("html", "fetched_at").alias("html"))
        self.texts.update(latest.select("url", "fetched_at", X.paragraph_text_udf(F.col("html")).alias("page_text")),
                          newest_texts, batch_id)

        urls = pages.select("url").distinct()
        touched = new.select(DATE).union(self.listed.read(urls).join(urls, "url", "left_semi").select(DATE))
        # One row per date.
        dates = [row[0] for row in touched.distinct().collect()]
        if not dates:
            return
        concerned = items.where(F.col(DATE).isin(dates))
        texts = self.texts.read(concerned.select(F.col("item_link").alias("url"))).drop("fetched_at")
        overwrite_partitions(FD.assemble(concerned, texts, DATE), self.path("records"), [DATE])
        written = read_or_empty(self.spark, self.path("records"), _RECORDS).where(F.col(DATE).isin(dates))
        overwrite_partitions(FD.article_batches(written, DATE), self.path("messages"), [DATE], fmt="json")


def run_feed_article_stream(spark: SparkSession, landing: str, state_root: str,
                            max_files: int | None = None) -> FeedArticleStream:
    job = FeedArticleStream(spark, state_root)
    run_available(crawl_stream(spark, landing, max_files), job, f"{state_root}/checkpoint")
    return job


def stored_records(spark: SparkSession, state_root: str) -> DataFrame:
    return read_or_empty(spark, f"{state_root}/records", _RECORDS).select(*FD.RAW_ARTICLE_COLUMNS)
