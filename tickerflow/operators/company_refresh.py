"""Company dimension refresh from landed vendor responses.

A refresh lists every symbol of each exchange (one board response per
exchange, the exchange taken from the request), fetches one profile per
listed symbol, attaches profiles by symbol alone, keeps the last assignment
per (stockSymbol, exchange), and upserts the result over the previous
dimension: fresh rows win whole, keys missing from the fresh listing are
carried forward, nothing is deleted. The new version expires at 23:59:59
market time on the market date of the refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions import json as J
from tickerflow.operators.companies import KEY, expiry_text, merge_companies
from tickerflow.schemas import COMPANY_PROFILES

PROFILE_STRUCT = COMPANY_PROFILES["companyProfile"].dataType
STATISTICS_STRUCT = COMPANY_PROFILES["companyStatistics"].dataType
PROFILE_RESPONSE = T.StructType([T.StructField("data", T.StructType([
    T.StructField("companyProfile", PROFILE_STRUCT), T.StructField("companyStatistics", STATISTICS_STRUCT)]))])


def company_key(symbol: Column, exchange: Column) -> Column:
    """The interchange key ``SYMBOL-exchange`` of a listing."""
    return F.concat(symbol, F.lit("-"), exchange)


def split_company_key(key: Column) -> tuple[Column, Column]:
    """(stockSymbol, exchange) of a ``SYMBOL-exchange`` key, split at its last '-'."""
    exchange = F.substring_index(key, "-", -1)
    symbol = F.substr(key, F.lit(1), F.length(key) - F.length(exchange) - F.lit(1))
    return symbol, exchange


def decode_listings(board_responses: DataFrame) -> DataFrame:
    """(stockSymbol, exchange, list_pos) from status-200 board responses; exchange from the request."""
    ok = board_responses.where(F.col("status") == 200).withColumn("doc", J.single_object(F.col("body")))
    rows = ok.select(F.col("request_key").alias("exchange"),
                     F.posexplode(J.field(F.col("doc"), "$.data.stockRealtimes", "array<variant>")).alias("p", "r"))
    return rows.select(J.field(F.col("r"), "$.stockSymbol").alias("stockSymbol"), "exchange",
                       (F.col("p") + 1).cast("int").alias("list_pos")).where(F.col("stockSymbol").isNotNull())


def decode_profiles(profile_responses: DataFrame) -> DataFrame:
    """(symbol, companyProfile, companyStatistics) per status-200 profile response, keyed by the requested symbol."""
    doc = F.from_json(F.col("body"), PROFILE_RESPONSE)
    return (profile_responses.where(F.col("status") == 200)
            .select(F.col("request_key").alias("profile_symbol"), doc["data"]["companyProfile"].alias("companyProfile"),
                    doc["data"]["companyStatistics"].alias("companyStatistics")))


def attach_profiles(listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Listings with the profile fetched for their symbol (looked up by symbol alone)."""
    return (listings.join(profiles, listings["stockSymbol"] == profiles["profile_symbol"], "left")
            .drop("profile_symbol"))


def latest_assignment(listed: DataFrame) -> DataFrame:
    """One row per (stockSymbol, exchange): when a listing names a key twice, the later position wins."""
    last = F.max_by(F.struct("list_pos", "companyProfile", "companyStatistics"), "list_pos")
    return (listed.groupBy(*KEY).agg(last.alias("v"))
            .select(*KEY, "v.list_pos", "v.companyProfile", "v.companyStatistics"))


def refresh_dimension(listed: DataFrame, previous: DataFrame | None, refresh_at) -> DataFrame:
    """The new dimension version: fresh keys win whole, previous-only keys are carried forward."""
    fresh = (latest_assignment(listed)
             .withColumn("refresh_at", F.lit(refresh_at).cast("timestamp"))
             .select(*KEY, "refresh_at", "list_pos", "companyProfile", "companyStatistics"))
    merged = fresh if previous is None else merge_companies(fresh, previous.select(*fresh.columns))
    return merged.withColumn("expires_at", expiry_text(F.lit(refresh_at).cast("timestamp")))


COMPANY_DOCUMENT = T.StructType([
    T.StructField("time_stamp", T.StringType()),
    T.StructField("data", T.MapType(T.StringType(), T.StructType([
        T.StructField("companyProfile", PROFILE_STRUCT), T.StructField("companyStatistics", STATISTICS_STRUCT)]))),
])


def write_company_document(dimension: DataFrame, path: str) -> None:
    """Write the dimension as one keyed document ``{time_stamp, data: {SYMBOL-exchange: {...}}}`` to the new folder ``path``.

    The document is a single JSON value, so one task writes it; exchanges list a
    few thousand companies.
    """
    company = F.struct(company_key(F.col("stockSymbol"), F.col("exchange")).alias("key"),
                       F.struct("companyProfile", "companyStatistics").alias("value"))
    document = dimension.agg(F.max("expires_at").alias("time_stamp"), F.map_from_entries(F.collect_list(company)).alias("data"))
    document.write.json(path)


def scan_company_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed company document ``{time_stamp, data: {SYMBOL-exchange: {...}}}`` as one row per key."""
    doc = spark.read.schema(COMPANY_DOCUMENT).option("multiLine", "true").json(path)
    rows = doc.select(F.col("time_stamp").alias("expires_at"), F.explode("data").alias("key", "v"))
    symbol, exchange = split_company_key(F.col("key"))
    return rows.select(symbol.alias("stockSymbol"), exchange.alias("exchange"),
                       F.col("v.companyProfile").alias("companyProfile"),
                       F.col("v.companyStatistics").alias("companyStatistics"), "expires_at")
