"""Quote cleaning: type, default and enrich raw price-board rows.

The clean quote table has the 40 columns of ``CLEAN_QUOTE_COLUMNS`` plus the
requested exchange. Raw rows that differ only in arrival time (``landed_at``)
are one delivery and count once. Company attributes come from the version of
the company dimension in effect at the row's fetch time: the key's latest
refresh at or before ``fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import numbers as N
from tickerflow.functions import times as TM
from tickerflow.operators.companies import (KEY, company_versions, enrichment_attributes, pruned_profiles,
                                             with_validity)
from tickerflow.operators.joins import BROADCAST_MAX_ROWS
from tickerflow.schemas import (BOARD_PAYLOAD_FIELDS, CLEAN_QUOTE_NAMES, COMPANY_DOUBLE_PROFILE, COMPANY_DOUBLE_STATISTICS,
                                COMPANY_LONG_PROFILE, COMPANY_STRING, QUOTE_DOUBLE, QUOTE_LONG, QUOTE_STRING)

COMPANY_COLUMNS = COMPANY_STRING + COMPANY_DOUBLE_PROFILE + COMPANY_LONG_PROFILE + COMPANY_DOUBLE_STATISTICS
COMPANY_DEFAULTS = {**{c: "undefined" for c in COMPANY_STRING},
                    **{c: 0.0 for c in COMPANY_DOUBLE_PROFILE + COMPANY_DOUBLE_STATISTICS},
                    **{c: 0 for c in COMPANY_LONG_PROFILE}}


SNAPSHOT_KEY = ["request_exchange", "snapshot_stamp"]


def distinct_deliveries(raw: DataFrame) -> DataFrame:
    """Collapse rows equal in every column except ``landed_at`` (nulls equal).

    Copies of a delivery always share their snapshot, so rows are first
    hash-partitioned by (request_exchange, snapshot_stamp): that one shuffle
    already satisfies the full-row deduplication, which then runs in every
    partition without a second exchange. A snapshot holds one poll of the
    board, so no partition can grow beyond one poll's rows per snapshot.
    """
    keys = [c for c in raw.columns if c != "landed_at"]
    if all(k in raw.columns for k in SNAPSHOT_KEY):
        raw = raw.repartition(*SNAPSHOT_KEY)
    return raw.dropDuplicates(keys)


def delivery_id(raw: DataFrame) -> Column:
    """SHA-256 of a raw row without its arrival time: copies of one delivery share it.

    The row is serialised as JSON with nulls kept, so rows that differ only in
    where a null sits still get different ids (Spark's column hash functions
    skip nulls and would not tell them apart).
    """
    cols = [c for c in raw.columns if c != "landed_at"]
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


def company_lookup(profiles: DataFrame) -> DataFrame:
    """Parsed company attributes per version, valid from ``refresh_at`` until ``valid_to``."""
    needed = pruned_profiles(profiles, COMPANY_STRING + COMPANY_DOUBLE_PROFILE + COMPANY_LONG_PROFILE,
                             COMPANY_DOUBLE_STATISTICS)
    versions = with_validity(company_versions(needed))
    return versions.select(*KEY, "refresh_at", "valid_to",
                           *enrichment_attributes(F.col("companyProfile"), F.col("companyStatistics")))


def _utc_day(ts):
    return F.floor(TM.micros(ts) / F.lit(TM.MICROS_PER_DAY))


def attach_company(quotes: DataFrame, profiles: DataFrame, ts_col: str = "fetched_at") -> DataFrame:
    """As-of lookup of company attributes on the raw (stockSymbol, exchange).

    Matching is exact and case-sensitive; a quote takes the key's version with
    the greatest refresh_at at or before its ``ts_col`` (greatest list_pos within
    a refresh). Quotes without a version get the defaults (``'undefined'``, 0).
    Adds ``company_matched``. The row count never changes.

    Closed versions (superseded by a later refresh of the key) are expanded to
    the UTC days they cover, so each quote meets at most two candidates on an
    equi-join of (key, day); each key's open-ended latest version is looked up
    on the key alone. Both lookup sides are broadcast when their size is
    bounded, otherwise shuffled (where adaptive execution splits hot symbols).
    """
    lookup = company_lookup(profiles)
    prefix = "_c_"
    renamed = lookup.select([F.col(c).alias(prefix + c) for c in lookup.columns])
    closed = (renamed.where(F.col(prefix + "valid_to").isNotNull())
              .withColumn(prefix + "day", F.explode(F.sequence(_utc_day(F.col(prefix + "refresh_at")),
                                                               _utc_day(F.col(prefix + "valid_to"))))))
    tail_prefix = "_t_"
    tail = lookup.where(F.col("valid_to").isNull()).drop("valid_to")
    tail = tail.select([F.col(c).alias(tail_prefix + c) for c in tail.columns])

    ts = F.col(ts_col)
    q = quotes.withColumn("_q_day", _utc_day(ts))
    # One small job sizes both lookup sides: the open versions, and the closed
    # versions expanded to the days they cover.
    days = _utc_day(F.col("valid_to")) - _utc_day(F.col("refresh_at")) + 1
    sizes = lookup.agg(F.count(F.when(F.col("valid_to").isNull(), 1)).alias("n_tail"),
                       F.coalesce(F.sum(F.when(F.col("valid_to").isNotNull(), days)), F.lit(0)).alias("n_closed")
                       ).first()
    if sizes["n_closed"] <= BROADCAST_MAX_ROWS:
        closed = F.broadcast(closed)
    if sizes["n_tail"] <= BROADCAST_MAX_ROWS:
        tail = F.broadcast(tail)
    on_closed = ((q["stockSymbol"] == closed[prefix + "stockSymbol"])
                 & (q["exchange"] == closed[prefix + "exchange"])
                 & (q["_q_day"] == closed[prefix + "day"])
                 & (closed[prefix + "refresh_at"] <= ts)
                 & (ts < closed[prefix + "valid_to"]))
    j = q.join(closed, on_closed, "left")
    on_tail = ((j["stockSymbol"] == tail[tail_prefix + "stockSymbol"])
               & (j["exchange"] == tail[tail_prefix + "exchange"])
               & (tail[tail_prefix + "refresh_at"] <= ts))
    j = j.join(tail, on_tail, "left")
    matched = F.col(prefix + "refresh_at").isNotNull() | F.col(tail_prefix + "refresh_at").isNotNull()
    attrs = [F.coalesce(F.col(prefix + c), F.col(tail_prefix + c), F.lit(COMPANY_DEFAULTS[c])).alias(c)
             for c in COMPANY_COLUMNS]
    keep = [c for c in quotes.columns if c not in COMPANY_COLUMNS]
    return j.select(*keep, *attrs, matched.alias("company_matched"))


def type_quote_fields(raw: DataFrame) -> DataFrame:
    """Typed board fields with defaults: strings null -> 'undefined', numbers unreadable -> 0.

    Keeps every non-payload column (request_exchange, snapshot_stamp,
    fetched_at, landed_at, ...) next to the typed quote fields.
    """
    control = [c for c in raw.columns if c not in BOARD_PAYLOAD_FIELDS]
    typed = ([F.coalesce(F.col(c), F.lit("undefined")).alias(c) for c in QUOTE_STRING]
             + [N.double_or_zero(F.col(c)).alias(c) for c in QUOTE_DOUBLE]
             + [N.long_or_zero(F.col(c)).alias(c) for c in QUOTE_LONG])
    raw_keys = [F.col("stockSymbol").alias("_raw_symbol"), F.col("exchange").alias("_raw_exchange")]
    return raw.select(*control, *raw_keys, *typed)


def clean_quotes(raw: DataFrame, profiles: DataFrame | None, extra: tuple[str, ...] = ("fetched_at",),
                 copies: bool = False) -> DataFrame:
    """The clean, company-enriched quote table from raw board rows.

    Returns the 40 clean columns, ``request_exchange`` and the ``extra``
    control columns (``fetched_at``, ``snapshot_stamp``, ``company_matched``...).
    Without ``profiles`` no company is looked up and its attributes have their
    defaults, for jobs that use none of them. With ``copies``, repeated deliveries
    stay: jobs that only take extremes and distinct counts need no shuffle of
    whole rows to remove them.
    """
    raw = raw.drop("landed_at")
    deliveries = raw if copies else distinct_deliveries(raw)
    typed = type_quote_fields(deliveries)
    # The lookup uses the raw key text: a null symbol or exchange never matches.
    keyed = (typed.withColumnRenamed("stockSymbol", "_clean_symbol").withColumnRenamed("exchange", "_clean_exchange")
             .withColumnRenamed("_raw_symbol", "stockSymbol").withColumnRenamed("_raw_exchange", "exchange"))
    if profiles is None:
        enriched = keyed.withColumns({c: F.lit(COMPANY_DEFAULTS[c]) for c in COMPANY_COLUMNS}
                                     | {"company_matched": F.lit(False)})
    else:
        enriched = attach_company(keyed, profiles)
    out = (enriched.drop("stockSymbol", "exchange")
           .withColumnRenamed("_clean_symbol", "stockSymbol").withColumnRenamed("_clean_exchange", "exchange")
           .withColumn("time_stamp", TM.stamp_to_iso(F.col("snapshot_stamp"))))
    return out.select(*CLEAN_QUOTE_NAMES, "request_exchange", *extra)
