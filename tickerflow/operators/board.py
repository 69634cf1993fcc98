"""Raw price-board operators: landing, delivery checks and feed quality.

These read ``board_snapshots`` as landed: one row per instrument per poll,
every payload field as text, with the requested exchange, the snapshot stamp
and the fetch and arrival instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import numbers as N
from tickerflow.functions import times as TM
from tickerflow.operators.configs import board_configs
from tickerflow.operators.quotes import distinct_deliveries
from tickerflow.schemas import BOARD_PAYLOAD_FIELDS, BOARD_TEXT_FIELDS

SNAPSHOT = ["request_exchange", "snapshot_stamp"]
# A row is late when it lands more than this many seconds after its fetch.
LATE_AFTER_SECONDS = 300
# Consecutive snapshots further apart than this within a session are a gap.
GAP_SECONDS = 120


def in_trading_hours(raw: DataFrame) -> DataFrame:
    """Rows fetched inside a trading session (market time, ends included)."""
    return raw.where(TM.in_trading_hours(F.col("fetched_at")))


def landed_rows(raw: DataFrame) -> DataFrame:
    """Rows to land: fetched in trading hours, one per delivery (arrival time ignored).

    Adds ``market_date`` for the partition layout.
    """
    distinct = distinct_deliveries(in_trading_hours(raw))
    return distinct.withColumn("market_date", TM.market_date(F.col("fetched_at")))


def snapshot_pointers(landed: DataFrame, configs: DataFrame) -> DataFrame:
    """One pointer per landed (request_exchange, snapshot_stamp), resolved to its configuration."""
    counts = landed.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("n_rows"))
    cfg = board_configs(configs).select(F.col("exchange").alias("request_exchange"), "config_dir", "hadoop_dir")
    out = counts.join(cfg, "request_exchange", "left")
    return out.select(*SNAPSHOT, "config_dir",
                      F.concat("hadoop_dir", "snapshot_stamp", F.lit(".parquet")).alias("data_dir"),
                      F.col("snapshot_stamp").alias("time_stamp"), "n_rows")


def lost_pointers(pointers: DataFrame, resolved: DataFrame) -> DataFrame:
    """``pointers`` of snapshots that no accepted pointer message in ``resolved`` names."""
    heard = resolved.where("accepted").select(F.col("exchange").alias("request_exchange"),
                                              F.col("time_stamp").alias("snapshot_stamp")).distinct()
    return pointers.join(heard, SNAPSHOT, "left_anti")


def quote_field_quality(raw: DataFrame) -> DataFrame:
    """Per payload field: rows, nulls, blanks and (numeric fields) unreadable values.

    Each row is unpivoted to (field, value) pairs inside the scan stage and
    counted per field; partial aggregation collapses the pairs to 66 rows per
    task before anything is shuffled.
    """
    entries = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("v")) for n in BOARD_PAYLOAD_FIELDS])
    text_fields = F.array(*[F.lit(n) for n in BOARD_TEXT_FIELDS])
    v = F.col("v")
    unreadable = (v != "") & ~N.is_number(v) & ~F.array_contains(text_fields, F.col("field"))
    return (raw.select(F.inline(entries)).groupBy("field").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(v == "", 1)).alias("n_blank"),
        F.count(F.when(unreadable, 1)).alias("n_unreadable")))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows, late rows and worst fetch-to-arrival delay per market date (repeats included)."""
    lag = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(float(TM.MICROS_PER_SECOND))
    return (raw.select(TM.market_date(F.col("fetched_at")).alias("market_date"), lag.alias("lag"))
            .groupBy("market_date").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("n_late"),
                F.max("lag").alias("max_lag_seconds")))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Snapshots delivered more than once: rows equal in every column but ``landed_at``.

    Rows are hash-partitioned by snapshot once; deliveries and then snapshots
    are counted inside those partitions without another exchange.
    """
    delivery_cols = [c for c in raw.columns if c != "landed_at"]
    per_delivery = raw.repartition(*SNAPSHOT).groupBy(*delivery_cols).agg(F.count(F.lit(1)).alias("cnt"),
                                                   F.max("landed_at").alias("last_landed_at"))
    per_snapshot = per_delivery.groupBy(*SNAPSHOT).agg(
        F.sum("cnt").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.max("last_landed_at").alias("last_landed_at"))
    return (per_snapshot.where(F.col("n_rows") > F.col("n_distinct"))
            .select(*SNAPSHOT, "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("extra_rows"),
                    "last_landed_at"))


def snapshot_gaps(raw: DataFrame) -> DataFrame:
    """Consecutive snapshots of an exchange within one session more than 120 s apart.

    A snapshot is a (request_exchange, snapshot_stamp) group with at least two
    distinct non-null symbols among its trading-hour rows. The window runs per
    exchange, market date and session, which holds at most one session's polls.
    """
    snaps = (in_trading_hours(raw).where(F.col("stockSymbol").isNotNull())
             .groupBy(*SNAPSHOT).agg(F.count_distinct("stockSymbol").alias("n_symbols"))
             .where(F.col("n_symbols") >= 2)
             .withColumn("instant", TM.stamp_instant(F.col("snapshot_stamp")))
             .where(F.col("instant").isNotNull())
             .withColumn("market_date", TM.market_date(F.col("instant")))
             .withColumn("session", TM.trading_session(F.col("instant"))))
    w = Window.partitionBy("request_exchange", "market_date", "session").orderBy("instant")
    gaps = (snaps.withColumn("next_instant", F.lead("instant").over(w))
            .withColumn("gap_seconds", F.unix_seconds("next_instant") - F.unix_seconds("instant"))
            .where(F.col("gap_seconds") > GAP_SECONDS))
    return gaps.select("request_exchange", TM.iso_utc(F.col("instant")).alias("gap_start"),
                       TM.iso_utc(F.col("next_instant")).alias("gap_end"), "gap_seconds")


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_active_symbols_hourly(raw: DataFrame) -> DataFrame:
    """Approximate distinct symbols (verbatim) and exact rows per requested exchange and UTC hour."""
    return (raw.where(F.col("stockSymbol").isNotNull())
            .withColumn("hour", TM.truncate_hour(F.col("fetched_at")))
            .groupBy("request_exchange", "hour").agg(
                F.approx_count_distinct("stockSymbol", DISTINCT_RSD).cast("double").alias("approx_symbols"),
                F.count(F.lit(1)).alias("n_rows")))
