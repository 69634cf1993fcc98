"""Feed crawl jobs: raw article records from polls and pages, and page-fetch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions import times as TM
from tickerflow.operators import feeds as FD
from tickerflow.plans.sqlparts import market_date
from tickerflow.session import state_folder
from tickerflow.sinks.files import publish_messages
from tickerflow.sources.tables import read_table


def crawl_feed_articles(spark: SparkSession, root: str) -> DataFrame:
    return FD.raw_articles(read_table(spark, root, "rss_polls"), read_table(spark, root, "article_pages"))


def publish_feed_articles(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw article records, publish one message per poll from them, and return the stored records."""
    state = state_folder(spark, "feed_articles")
    records = crawl_feed_articles(spark, root)
    records.write.parquet(f"{state}/records")
    stored = spark.read.schema(records.schema).parquet(f"{state}/records")
    publish_messages(FD.article_batches(stored), f"{state}/messages", "article", [])
    return stored


def feed_item_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return FD.item_lifecycle(read_table(spark, root, "rss_polls"))


def page_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily fetches, failures, distinct pages and refetched pages (UTC+7 dates)."""
    pages = read_table(spark, root, "article_pages").select(
        "url", "status", TM.market_date(F.col("fetched_at")).alias("fetch_date"))
    per_url = pages.groupBy("fetch_date", "url").agg(F.count(F.lit(1)).alias("n"),
                                                     F.count(F.when(F.col("status") == 200, 1)).alias("ok"))
    return per_url.groupBy("fetch_date").agg(
        F.sum("n").alias("n_fetches"), F.sum("ok").alias("n_ok"), (F.sum("n") - F.sum("ok")).alias("n_failed"),
        F.count(F.lit(1)).alias("n_urls"), F.count(F.when(F.col("n") > 1, 1)).alias("n_refetched"))


# Expected-result SQL (DuckDB) stating the expected result of page_fetch_health.
PAGE_FETCH_HEALTH_SQL = f"""
WITH u AS (SELECT {market_date('fetched_at')} AS fetch_date, url, count(*) AS n,
                  count(*) FILTER (WHERE status = 200) AS ok
           FROM article_pages GROUP BY ALL)
SELECT fetch_date, sum(n)::BIGINT AS n_fetches, sum(ok)::BIGINT AS n_ok, (sum(n) - sum(ok))::BIGINT AS n_failed,
       count(*) AS n_urls, count(*) FILTER (WHERE n > 1) AS n_refetched
FROM u GROUP BY fetch_date
"""
