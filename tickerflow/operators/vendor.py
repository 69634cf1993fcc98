"""Vendor news items: configured equality filters, latest items and tag counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The two news filters the crawl configurations name: company news in
# Vietnamese, and company reports of one source.
COMPANY_NEWS_FILTER = {"newsGroup": "company_news", "locale": "VN"}
COMPANY_REPORT_FILTER = {"newsType": "company_report", "locale": "VN"}


def report_filter(source: str) -> dict[str, str]:
    """The company-report filter for one news source."""
    return {**COMPANY_REPORT_FILTER, "newsSource": source}


def filter_news(news: DataFrame, equals: dict[str, str] | None = None) -> DataFrame:
    """Items where every configured column equals its value (exact, case-sensitive; null never matches)."""
    equals = COMPANY_NEWS_FILTER if equals is None else equals
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return news.where(F.coalesce(cond, F.lit(False)))


def latest_news(news: DataFrame, k: int = 20, equals: dict[str, str] | None = None) -> DataFrame:
    """The newest k filtered items by date, then time (nulls last in a date), then id, with a rank."""
    order = [F.col("newsDate").desc(), F.col("newsTime").desc_nulls_last(), F.col("newsId").desc()]
    top = filter_news(news, equals).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def tag_counts(news: DataFrame) -> DataFrame:
    """Items per ticker tag and news date; each item counts a tag once."""
    tags = F.array_distinct(F.filter(F.col("tagCodes"), lambda t: t.isNotNull()))
    return (news.select("newsDate", "newsGroup", F.explode(tags).alias("tag"))
            .groupBy("tag", "newsDate").agg(
                F.count(F.lit(1)).alias("n_items"),
                F.count(F.when(F.col("newsGroup") == "company_news", 1)).alias("n_company_news")))
