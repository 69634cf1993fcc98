"""Declared schemas and column lists of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()

# The 66 fields requested from the price board, in request order.
BOARD_PAYLOAD_FIELDS = (
    ["stockNo", "stockSymbol", "stockType", "exchange", "__typename",
     "ceiling", "floor", "refPrice", "matchedPrice", "priceChange", "priceChangePercent",
     "highest", "avgPrice", "lowest",
     "matchedVolume", "nmTotalTradedQty", "currentBidQty", "currentOfferQty"]
    + [f"best{n}{side}" for n in range(1, 11) for side in ("Bid", "BidVol", "Offer", "OfferVol")]
    + ["buyForeignQtty", "buyForeignValue", "sellForeignQtty", "sellForeignValue", "remainForeignQtty",
       "caStatus", "tradingStatus", "session"]
)

# Payload fields that carry text; every other payload field is a number sent as text.
BOARD_TEXT_FIELDS = ("stockNo", "stockSymbol", "stockType", "exchange", "__typename",
                     "caStatus", "tradingStatus", "session")

BOARD_SNAPSHOTS = T.StructType(
    [T.StructField("request_exchange", S), T.StructField("snapshot_stamp", S),
     T.StructField("fetched_at", TS), T.StructField("landed_at", TS)]
    + [T.StructField(name, S) for name in BOARD_PAYLOAD_FIELDS]
)

COMPANY_PROFILE_FIELDS = ["symbol", "subsectorcode", "industryname", "supersector", "sector", "subsector",
                          "foundingdate", "chartercapital", "numberofemployee", "banknumberofbranch",
                          "companyprofile", "listingdate", "exchange", "firstprice", "issueshare",
                          "listedvalue", "companyname", "__typename"]
COMPANY_STATISTICS_FIELDS = ["symbol", "ttmtype", "marketcap", "sharesoutstanding", "bv", "beta", "eps",
                             "dilutedeps", "pe", "pb", "dividendyield", "totalrevenue", "profit", "asset",
                             "roe", "roa", "npl", "financialleverage", "__typename"]

COMPANY_PROFILES = T.StructType([
    T.StructField("refresh_at", TS), T.StructField("list_pos", T.IntegerType()),
    T.StructField("stockSymbol", S), T.StructField("exchange", S), T.StructField("fetched_at", TS),
    T.StructField("companyProfile", T.StructType([T.StructField(f, S) for f in COMPANY_PROFILE_FIELDS])),
    T.StructField("companyStatistics", T.StructType([T.StructField(f, S) for f in COMPANY_STATISTICS_FIELDS])),
])

RSS_POLLS = T.StructType([T.StructField("poll_id", T.LongType()), T.StructField("feed_url", S),
                          T.StructField("fetched_at", TS), T.StructField("status", T.IntegerType()),
                          T.StructField("body", S)])

ARTICLE_PAGES = T.StructType([T.StructField("url", S), T.StructField("fetched_at", TS),
                              T.StructField("status", T.IntegerType()), T.StructField("html", S)])

BUS_MESSAGES = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("topic", S),
                             T.StructField("published_at", TS), T.StructField("value", T.BinaryType())])

ARCHIVE_COLUMNS = ["id", "content", "description", "link", "source", "title", "pubDate"]
ARTICLE_ARCHIVE = T.StructType([T.StructField(c, S) for c in ARCHIVE_COLUMNS])

VENDOR_NEWS = T.StructType([
    T.StructField("newsId", T.LongType()), T.StructField("newsGroup", S), T.StructField("newsType", S),
    T.StructField("newsSource", S), T.StructField("locale", S), T.StructField("newsDate", S),
    T.StructField("newsTime", S), T.StructField("newsTitle", S), T.StructField("tagCodes", T.ArrayType(S)),
])

SOURCE_CONFIGS = T.StructType([T.StructField("config_dir", S), T.StructField("body", S)])

INDEX_MEMBERS = T.StructType([T.StructField("group_code", S), T.StructField("stockSymbol", S),
                              T.StructField("exchange", S), T.StructField("valid_from", T.DateType()),
                              T.StructField("valid_to", T.DateType())])

TABLE_SCHEMAS = {
    "board_snapshots": BOARD_SNAPSHOTS,
    "company_profiles": COMPANY_PROFILES,
    "rss_polls": RSS_POLLS,
    "article_pages": ARTICLE_PAGES,
    "bus_messages": BUS_MESSAGES,
    "article_archive": ARTICLE_ARCHIVE,
    "vendor_news": VENDOR_NEWS,
    "source_configs": SOURCE_CONFIGS,
    "index_members": INDEX_MEMBERS,
}

# Clean quote table: 40 columns in order, with their types. Columns 25-35 come
# from the company dimension; the rest from the board.
QUOTE_STRING = ["stockSymbol", "exchange", "session", "stockType"]
QUOTE_DOUBLE = ["priceChange", "priceChangePercent",
                "best1Bid", "best2Bid", "best3Bid", "best1Offer", "best2Offer", "best3Offer",
                "lowest", "highest", "refPrice", "floor", "ceiling", "matchedPrice",
                "currentBidQty", "currentOfferQty"]
QUOTE_LONG = ["nmTotalTradedQty", "best1BidVol", "best2BidVol", "best3BidVol",
              "best1OfferVol", "best2OfferVol", "best3OfferVol", "matchedVolume"]

COMPANY_STRING = ["subsectorcode", "industryname", "supersector", "sector", "subsector"]
COMPANY_DOUBLE_PROFILE = ["chartercapital", "issueshare", "firstprice"]
COMPANY_LONG_PROFILE = ["numberofemployee"]
COMPANY_DOUBLE_STATISTICS = ["sharesoutstanding", "marketcap"]

CLEAN_QUOTE_COLUMNS = [
    ("stockSymbol", "string"), ("exchange", "string"),
    ("priceChange", "double"), ("priceChangePercent", "double"),
    ("nmTotalTradedQty", "bigint"),
    ("best1Bid", "double"), ("best2Bid", "double"), ("best3Bid", "double"),
    ("best1Offer", "double"), ("best2Offer", "double"), ("best3Offer", "double"),
    ("lowest", "double"), ("highest", "double"), ("refPrice", "double"), ("floor", "double"),
    ("ceiling", "double"), ("matchedPrice", "double"),
    ("best1BidVol", "bigint"), ("best2BidVol", "bigint"), ("best3BidVol", "bigint"),
    ("best1OfferVol", "bigint"), ("best2OfferVol", "bigint"), ("best3OfferVol", "bigint"),
    ("matchedVolume", "bigint"),
    ("subsectorcode", "string"), ("industryname", "string"), ("supersector", "string"),
    ("sector", "string"), ("subsector", "string"),
    ("chartercapital", "double"), ("numberofemployee", "bigint"), ("issueshare", "double"),
    ("firstprice", "double"), ("sharesoutstanding", "double"), ("marketcap", "double"),
    ("currentBidQty", "double"), ("currentOfferQty", "double"),
    ("session", "string"), ("stockType", "string"),
    ("time_stamp", "string"),
]
CLEAN_QUOTE_NAMES = [name for name, _ in CLEAN_QUOTE_COLUMNS]

ARTICLE_COLUMNS = ["tag", "content", "description", "link", "source", "title", "pubDate", "id"]
