"""The refresh chain, fed with responses rebuilt from the landed company rows, reproduces the dimension.

Listing and profile response bodies below are built from the test tables.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.frames import rows_of_spark
from tickerflow.operators import company_refresh as R
from tickerflow.operators.companies import latest_dimension
from tickerflow.plans.companies import refresh_from_responses
from tickerflow.sources.tables import read_table


def responses_of_refresh(profiles, refresh_at):
    rows = profiles.where(F.col("refresh_at") == F.lit(refresh_at))
    listing = (rows.groupBy("exchange").agg(F.array_sort(F.collect_list(F.struct("list_pos", "stockSymbol"))).alias("l"))
               .select(F.col("exchange").alias("request_key"), F.lit(200).alias("status"),
                       F.to_json(F.struct(F.struct(F.transform("l", lambda s: F.struct(s["stockSymbol"].alias("stockSymbol")))
                                                   .alias("stockRealtimes")).alias("data"))).alias("body")))
    per_symbol = (rows.groupBy("stockSymbol")
                  .agg(F.max_by(F.struct("companyProfile", "companyStatistics"), F.struct("exchange", "list_pos")).alias("v")))
    profile = per_symbol.select(F.col("stockSymbol").alias("request_key"), F.lit(200).alias("status"),
                                F.to_json(F.struct(F.struct(F.col("v.companyProfile").alias("companyProfile"),
                                                            F.col("v.companyStatistics").alias("companyStatistics"))
                                                   .alias("data"))).alias("body"))
    return listing, profile


def test_listing_and_profile_decoding(spark):
    board = spark.createDataFrame([("hose", 200, '{"data": {"stockRealtimes": [{"stockSymbol": "AAA"}, {"stockSymbol": "BBB"}, {"stockSymbol": "AAA"}]}}'),
                                   ("hnx", 500, "error"), ("hnx", 200, "{broken")], "request_key string, status int, body string")
    got = [tuple(r) for r in R.decode_listings(board).orderBy("list_pos").collect()]
    assert got == [("AAA", "hose", 1), ("BBB", "hose", 2), ("AAA", "hose", 3)]
    symbol, exchange = R.split_company_key(F.lit("CAAA01-x-hose"))
    assert spark.range(1).select(symbol, exchange).first() == ("CAAA01-x", "hose")


def test_refresh_chain_reproduces_latest_dimension(spark, sf001, tmp_path):
    profiles = read_table(spark, sf001, "company_profiles")
    runs = [r.refresh_at for r in profiles.select("refresh_at").distinct().orderBy("refresh_at").collect()]
    dim = None
    for refresh_at in runs:
        listing, profile = responses_of_refresh(profiles, refresh_at)
        dim = refresh_from_responses(listing, profile, dim, refresh_at, str(tmp_path))
    expected = latest_dimension(profiles).select("stockSymbol", "exchange", F.col("source_refresh_at").alias("refresh_at"),
                                                 F.col("source_list_pos").alias("list_pos"))
    got = dim.select("stockSymbol", "exchange", "refresh_at", "list_pos")
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_company_document_keeps_symbols_with_dashes(spark, tmp_path):
    rows = [("AAA-B", "hose", ("AAA-B",), None, "2024-03-05T23:59:59"), ("AAA", "hnx", None, ("x",), "2024-03-05T23:59:59")]
    dimension = spark.createDataFrame(rows, "stockSymbol string, exchange string, companyProfile struct<symbol:string>, "
                                            "companyStatistics struct<symbol:string>, expires_at string")
    R.write_company_document(dimension, str(tmp_path / "document"))
    back = R.scan_company_document(spark, str(tmp_path / "document")).select(
        "stockSymbol", "exchange", "companyProfile.symbol", "companyStatistics.symbol", "expires_at").collect()
    assert sorted(map(tuple, back)) == [("AAA", "hnx", None, "x", rows[0][4]), ("AAA-B", "hose", "AAA-B", None, rows[0][4])]
