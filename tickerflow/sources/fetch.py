"""Table-driven HTTP fetching: one request per row, responses landed as a table.

The transport is injected: a callable ``(method, url, body) -> (status, text)``.
Requests are spread over ``parallelism`` tasks and each task calls the
transport for its rows, so the number of concurrent requests is bounded by
the number of tasks. ``land_responses`` writes the responses before they are
used, so later steps do not fetch again.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.operators.configs import board_configs

Transport = Callable[[str, str, str | None], tuple[int, str]]
RESPONSES = T.StructType([T.StructField("request_key", T.StringType()), T.StructField("kind", T.StringType()),
                          T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
                          T.StructField("body", T.StringType()), T.StructField("fetched_at", T.TimestampType())])

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch(requests: DataFrame, transport: Transport, parallelism: int | None = None) -> DataFrame:
    """Issue one request per row of (request_key, kind, method, url, body) and return the responses.

    ``parallelism`` bounds the concurrent requests; by default the cluster's cores do.
    """
    parallelism = parallelism or requests.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, kind, method, url, body in zip(batch["request_key"], batch["kind"], batch["method"],
                                                    batch["url"], batch["body"]):
                try:
                    status, text = transport(method, url, body)
                except Exception as exc:
                    status, text = -1, f"{type(exc).__name__}: {exc}"
                rows.append((key, kind, url, int(status), text, dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame(rows, columns=RESPONSES.fieldNames())
    spread = requests.select("request_key", "kind", "method", "url", "body").repartition(parallelism)
    return spread.mapInPandas(run, RESPONSES)


def land_responses(requests: DataFrame, transport: Transport, path: str, parallelism: int | None = None) -> DataFrame:
    """Fetch ``requests``, write the responses to the new folder ``path`` and return what was written."""
    fetch(requests, transport, parallelism).write.parquet(path)
    return requests.sparkSession.read.schema(RESPONSES).parquet(path)


def page_requests(items: DataFrame) -> DataFrame:
    """A GET per distinct feed item link (``item_link`` of ``operators.feeds.feed_items``)."""
    links = items.where(F.col("item_link").isNotNull()).select(F.col("item_link").alias("url")).distinct()
    return links.select(F.col("url").alias("request_key"), F.lit("page").alias("kind"), F.lit("GET").alias("method"),
                        "url", F.lit(None).cast("string").alias("body"))


def profile_requests(listings: DataFrame, profile_url: str) -> DataFrame:
    """A GET per listed symbol; profiles are looked up by symbol alone."""
    symbols = listings.select("stockSymbol").distinct()
    return symbols.select(F.col("stockSymbol").alias("request_key"), F.lit("profile").alias("kind"),
                          F.lit("GET").alias("method"),
                          F.concat(F.lit(profile_url), F.col("stockSymbol")).alias("url"),
                          F.lit(None).cast("string").alias("body"))


def board_requests(configs: DataFrame) -> DataFrame:
    """A request per board configuration, with the exchange variable in the body."""
    cfg = board_configs(configs)
    body = F.to_json(F.struct(F.col("operation").alias("operationName"),
                              F.struct(F.col("exchange")).alias("variables")))
    return cfg.select(F.col("exchange").alias("request_key"), F.lit("board").alias("kind"),
                      F.coalesce("method", F.lit("POST")).alias("method"), "url", body.alias("body"))
