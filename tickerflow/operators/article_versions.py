"""Articles as their latest delivery has them, so that edits reach the stored articles.

Ingestion keeps the first text of every article id. Here an article is a (source,
link), and each delivery on the message log may replace its text and tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import news as NW
from tickerflow.sinks.stores import KeyedStore

KEY = ["source", "link"]
TEXTS = ["title", "description", "content", "pubDate"]
ARTICLES = ", ".join(f"{c} string" for c in [*KEY, "id", *TEXTS, "tag"]) + ", msg_id long, item_pos int, versions array<string>"


def article_store(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, root, ARTICLES, KEY)


def latest(rows: DataFrame) -> DataFrame:
    """One row per article: its latest delivery whole, and the digests of all its versions."""
    names = [c for c in rows.columns if c not in (*KEY, "versions")]
    newest = F.max_by(F.struct(*names), F.struct("msg_id", "item_pos"))
    return rows.groupBy(*KEY).agg(
        newest.alias("article"), F.array_distinct(F.flatten(F.collect_set("versions"))).alias("versions")).select(
        *KEY, "article.*", "versions")


def deliveries(messages: DataFrame, tickers: DataFrame) -> DataFrame:
    """The latest delivery of each article in ``messages``, tagged; items without a link are left out."""
    items = NW.readable_items(messages).where(F.col("link") != "")
    version = F.sha2(F.to_json(F.struct(*TEXTS)), 256)
    newest = latest(items.withColumn("versions", F.array(version)))
    return NW.tag_articles(newest, tickers).select(*KEY, "id", *TEXTS, "tag", "msg_id", "item_pos", "versions")


def update_articles(messages: DataFrame, tickers: DataFrame, store: KeyedStore) -> None:
    """Bring the stored articles up to date with ``messages``; those delivered again change nothing."""
    store.update(deliveries(messages, tickers), latest)
