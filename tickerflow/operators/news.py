"""News articles: decode batches, normalize, keep unseen ids, tag tickers, mentions.

An article batch is one ``article`` message on the bus whose value is a JSON
array of article objects. Processing is defined message by message in
``msg_id`` order, but every step is expressed over the whole message log at
once:

* a row is new when its id is neither archived nor present in an earlier
  message; that is, when its message is the first holder of the id and the
  archive does not hold it (repeats within one message all stay);
* the tag of a row is the sequence of its content tokens that are listed
  ticker symbols, in text order with repeats, joined by single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import json as J
from tickerflow.functions import text as X
from tickerflow.functions import times as TM
from tickerflow.operators.joins import broadcast_if_small
from tickerflow.schemas import ARCHIVE_COLUMNS, ARTICLE_COLUMNS

ARTICLE_TOPIC = "article"
# Keys read from each article object; missing or null ones become ''.
ITEM_FIELDS = ["content", "description", "link", "source", "title", "pubDate"]
ROW_KEY = ["msg_id", "item_pos"]
# Smaller than any message id: archived ids count as seen before every message.
ARCHIVE_MSG_ID = -(2 ** 63)


def article_messages(messages: DataFrame) -> DataFrame:
    """``article`` messages with their text and parsed array (null when not one JSON array)."""
    text = F.col("value").cast("string")
    return (messages.where(F.col("topic") == ARTICLE_TOPIC)
            .select("msg_id", text.alias("raw"), J.single_array(text).alias("doc")))


def article_items(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per array item of every decodable article message (1-based ``item_pos``).

    Item fields are the raw JSON values as text, null when absent.
    """
    msgs = article_messages(messages).where(F.col("doc").isNotNull())
    items = msgs.select("msg_id", *extra, F.posexplode(J.field(F.col("doc"), "$", "array<variant>")).alias("p", "item"))
    return items.select("msg_id", *extra, (F.col("p") + 1).cast("int").alias("item_pos"),
                        *[J.field(F.col("item"), f"$.{f}").alias(f) for f in ITEM_FIELDS])


def batch_sizes(messages: DataFrame) -> DataFrame:
    """Array length of every decodable article message."""
    msgs = article_messages(messages).where(F.col("doc").isNotNull())
    return msgs.select("msg_id", F.size(J.field(F.col("doc"), "$", "array<variant>")).cast("bigint").alias("n_items"))


def normalize_items(items: DataFrame) -> DataFrame:
    """Fill missing fields with '', derive ``id`` and the UTC ``pubDate`` text.

    Keeps the raw date as ``pubDate_raw``; ``pubDate`` is null when it does not parse.
    """
    filled = items.select(*[c for c in items.columns if c not in ITEM_FIELDS],
                          *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in ITEM_FIELDS])
    return (filled.withColumn("pubDate_raw", F.col("pubDate"))
            .withColumn("pubDate", TM.normalize_pub_date(F.col("pubDate")))
            .withColumn("id", X.article_id(F.col("source"), F.col("link"))))


def quarantine(messages: DataFrame, normalized: DataFrame | None = None) -> DataFrame:
    """Rejected article input: undecodable messages and items whose pubDate does not parse.

    ``normalized`` may pass already decoded items (``normalize_items`` of
    ``article_items``) so the messages are not parsed again.
    """
    bad_json = (article_messages(messages).where(F.col("doc").isNull())
                .select("msg_id", F.lit(None).cast("int").alias("item_pos"), F.lit("bad_json").alias("reason"),
                        "raw", F.lit(None).cast("string").alias("link")))
    normalized = normalize_items(article_items(messages)) if normalized is None else normalized
    bad_date = (normalized.where(F.col("pubDate").isNull())
                .select("msg_id", "item_pos", F.lit("bad_pubdate").alias("reason"),
                        F.col("pubDate_raw").alias("raw"), "link"))
    return bad_json.unionByName(bad_date)


def readable_items(messages: DataFrame, normalized: DataFrame | None = None) -> DataFrame:
    """Normalized items whose pubDate parses, in the archive's column names plus the row key."""
    normalized = normalize_items(article_items(messages)) if normalized is None else normalized
    return normalized.where(F.col("pubDate").isNotNull()).select(*ROW_KEY, *ARCHIVE_COLUMNS)


def new_articles(items: DataFrame, archive: DataFrame) -> DataFrame:
    """Items whose id is neither archived nor held by an earlier message.

    Archived ids enter the first-holder aggregate with a message id below every
    real one, so one ``groupBy(id)`` (combined map-side) decides novelty for
    the whole log. Novelty is decided on the narrow (id, msg_id, item_pos)
    columns; the articles themselves move once, by row key, and tagging then
    reuses that partitioning.
    """
    narrow = items.select("id", *ROW_KEY)
    holders = (narrow.select("id", "msg_id")
               .unionByName(archive.select("id", F.lit(ARCHIVE_MSG_ID).cast("bigint").alias("msg_id")))
               .groupBy("id").agg(F.min("msg_id").alias("first_msg_id")))
    new_keys = (narrow.join(holders, "id").where(F.col("msg_id") == F.col("first_msg_id")).select(*ROW_KEY))
    return items.join(new_keys, ROW_KEY, "left_semi")


def ticker_dictionary(profiles: DataFrame) -> DataFrame:
    """Distinct non-null ``companyProfile.symbol`` values, the tickers articles are tagged with."""
    return (profiles.select(F.col("companyProfile.symbol").alias("ticker"))
            .where(F.col("ticker").isNotNull()).distinct())


def tag_articles(articles: DataFrame, dictionary: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """Add ``tag``: the content tokens that are tickers, in text order with repeats.

    Content is stripped of punctuation and split on spaces; the token stream is
    semi-joined with the (size-checked, broadcast) ticker list, so only matches
    are shuffled to be regrouped per article, and ``tag`` is '' when nothing
    matches.
    """
    toks = (articles.select(*key, F.posexplode(X.tokens(F.col("content"))).alias("tok_pos", "token"))
            .where(F.col("token") != ""))
    matches = toks.join(broadcast_if_small(dictionary), F.col("token") == F.col("ticker"), "left_semi")
    ordered = F.array_sort(F.collect_list(F.struct("tok_pos", "token")))
    tags = (matches.groupBy(*key)
            .agg(F.array_join(F.transform(ordered, lambda s: s["token"]), " ").alias("tag")))
    return (articles.join(tags, key, "left")
            .withColumn("tag", F.coalesce(F.col("tag"), F.lit(""))))


def ingest(messages: DataFrame, archive: DataFrame, profiles: DataFrame) -> DataFrame:
    """New, tagged article rows with their row key (msg_id, item_pos)."""
    new = new_articles(readable_items(messages), archive)
    return tag_articles(new, ticker_dictionary(profiles)).select(*ROW_KEY, *ARTICLE_COLUMNS)


def tag_archive(archive: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Archived articles with their ``tag``; each distinct content is tagged once.

    The archive has no row key, and rows may repeat, so tags are found per
    content and joined back on its digest.
    """
    keyed = archive.withColumn("_content", F.sha2("content", 256))
    contents = keyed.select("_content", "content").dropDuplicates(["_content"])
    tags = tag_articles(contents, dictionary, key=["_content"]).where(F.col("tag") != "").select("_content", "tag")
    return (keyed.join(tags, "_content", "left").withColumn("tag", F.coalesce("tag", F.lit("")))
            .select(*ARTICLE_COLUMNS))


def archive_mentions(tagged: DataFrame) -> DataFrame:
    """``mentions`` of tagged archive rows; rows that share an id are numbered in the order of their values."""
    place = F.row_number().over(Window.partitionBy("id").orderBy(*[c for c in ARTICLE_COLUMNS if c != "id"]))
    return mentions(tagged.withColumns({"msg_id": F.lit(ARCHIVE_MSG_ID).cast("bigint"), "item_pos": place}))


def mentions(tagged: DataFrame) -> DataFrame:
    """One row per tag token occurrence, with a deterministic ``mention_id``.

    ``mention_id`` is id, the article row's 1-based rank among rows with that
    id (by msg_id, then item_pos) and the token's occurrence number. All new
    rows of an id come from its first message, so the rank window only spans
    one message's repeats of an id.
    """
    w = Window.partitionBy("id", "msg_id").orderBy("item_pos")
    ranked = tagged.withColumn("row_rank", F.row_number().over(w))
    exploded = ranked.select("*", F.posexplode(F.split(F.col("tag"), " ", -1)).alias("p", "token"))
    return (exploded.where(F.col("token") != "")
            .select(F.concat_ws("-", "id", F.col("row_rank").cast("string"),
                                (F.col("p") + 1).cast("string")).alias("mention_id"),
                    "id", F.col("token").alias("tag"), "description", "link", "source", "title", "pubDate",
                    (F.col("p") + 1).cast("int").alias("occurrence")))


def with_listing_total(stored: DataFrame) -> DataFrame:
    """Every stored row with ``total``, the number of stored rows (a scalar subquery)."""
    total = stored.agg(F.count(F.lit(1))).scalar()
    return stored.withColumn("total", total)


# Message ids per bucket of the two-level running total in archive_growth.
GROWTH_BUCKET = 100_000


def archive_growth(messages: DataFrame, archive: DataFrame, new: DataFrame) -> DataFrame:
    """Per article batch: its size, its new rows and the archive size after it.

    The running total is computed in two levels so no task holds every
    message: totals per bucket of message ids get a running sum over the
    buckets (one row each), and rows get a running sum inside their bucket.
    """
    sizes = batch_sizes(messages)
    added = new.groupBy("msg_id").agg(F.count(F.lit(1)).alias("n_new"))
    base = archive.agg(F.count(F.lit(1))).scalar()
    per_msg = (sizes.join(added, "msg_id", "left")
               .withColumn("n_new", F.coalesce(F.col("n_new"), F.lit(0)).cast("bigint"))
               .withColumn("bucket", F.floor(F.col("msg_id") / F.lit(GROWTH_BUCKET))))
    buckets = per_msg.groupBy("bucket").agg(F.sum("n_new").alias("bucket_new"))
    before = buckets.select("bucket", F.coalesce(
        F.sum("bucket_new").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before_bucket"))
    within = F.sum("n_new").over(Window.partitionBy("bucket").orderBy("msg_id")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    return (per_msg.withColumn("within", within).join(before, "bucket")
            .select("msg_id", "n_items", "n_new",
                    (base + F.col("before_bucket") + F.col("within")).cast("bigint").alias("archive_rows")))


def pub_date_of(iso: Column) -> Column:
    """UTC+7 date of a stored ``yyyy-MM-ddTHH:mm:ss`` UTC pubDate."""
    return TM.market_date(TM.iso_instant(iso))
