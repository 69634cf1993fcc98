"""Streams over the raw board feed as it lands: price-limit alerts and minute bars.

Rows arrive in ``landed_at`` order. Both jobs type rows like the clean quote
table (company attributes are not needed) and keep their state in tables next
to the checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions import times as TM
from tickerflow.operators.market import price_limit_rows
from tickerflow.operators.quotes import delivery_id, type_quote_fields
from tickerflow.schemas import BOARD_SNAPSHOTS
from tickerflow.sinks.files import overwrite_partitions, read_or_empty
from tickerflow.streaming.sources import run_available, spread, table_stream

BATCH = "batch_id"
ALERT_KEY = ["stockSymbol", "exchange", "market_date", "kind"]
_ALERTS = T.StructType([T.StructField("stockSymbol", T.StringType()), T.StructField("exchange", T.StringType()),
                        T.StructField("market_date", T.DateType()), T.StructField("kind", T.StringType()),
                        T.StructField("alert_fetched_at", T.TimestampType()), T.StructField(BATCH, T.LongType())])
# A row is late when fetched more than this long before the latest fetch seen among earlier arrivals.
LATE_AFTER_MICROS = 10 * TM.MICROS_PER_MINUTE


def typed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows typed and defaulted like clean quotes, keeping arrival time and raw keys."""
    typed = type_quote_fields(raw).drop("_raw_symbol", "_raw_exchange")
    return typed


def narrow_rows(raw: DataFrame) -> DataFrame:
    """What bars need from a raw row: its delivery id, clean symbol keys, fetch time, price and quantity."""
    typed = typed_rows(raw.withColumn("delivery_id", delivery_id(raw)))
    return typed.select("delivery_id", "stockSymbol", "exchange", "fetched_at", "matchedPrice", "nmTotalTradedQty")


class PriceLimitAlerts:
    """foreachBatch body: alert once per symbol, market date and kind, on the first arrival."""

    def __init__(self, spark: SparkSession, state_root: str) -> None:
        self.spark = spark
        self.root = state_root.rstrip("/")

    def __call__(self, raw: DataFrame, batch_id: int) -> None:
        rows = price_limit_rows(typed_rows(spread(raw)))
        first = (rows.groupBy(*ALERT_KEY)
                 .agg(F.min_by("fetched_at", F.struct("landed_at", "fetched_at")).alias("alert_fetched_at")))
        alerted = read_or_empty(self.spark, f"{self.root}/alerts", _ALERTS).where(F.col(BATCH) != batch_id)
        fresh = first.join(alerted.select(*ALERT_KEY), ALERT_KEY, "left_anti")
        overwrite_partitions(fresh.withColumn(BATCH, F.lit(batch_id).cast("bigint")), f"{self.root}/alerts", [BATCH])


def run_price_limit_alerts(spark: SparkSession, landing: str, state_root: str,
                           max_files: int | None = None) -> PriceLimitAlerts:
    job = PriceLimitAlerts(spark, state_root)
    run_available(table_stream(spark, landing, "board_snapshots", max_files), job, f"{state_root}/checkpoint")
    return job


def stored_alerts(spark: SparkSession, state_root: str) -> DataFrame:
    return read_or_empty(spark, f"{state_root}/alerts", _ALERTS).drop(BATCH)


_ONTIME = T.StructType([T.StructField("delivery_id", T.StringType()), T.StructField("stockSymbol", T.StringType()),
                        T.StructField("exchange", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
                        T.StructField("matchedPrice", T.DoubleType()), T.StructField("nmTotalTradedQty", T.LongType()),
                        T.StructField(BATCH, T.LongType())])
_LATE = T.StructType(BOARD_SNAPSHOTS.fields + [T.StructField(BATCH, T.LongType())])
_BAR = T.StructType([
    T.StructField("stockSymbol", T.StringType()), T.StructField("exchange", T.StringType()),
    T.StructField("minute", T.TimestampType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("traded_qty", T.LongType()),
    T.StructField("n_rows", T.LongType())])
_EMITTED = T.StructType(_BAR.fields + [T.StructField(BATCH, T.LongType())])
_PROGRESS = T.StructType([T.StructField("max_fetched_at", T.TimestampType()), T.StructField(BATCH, T.LongType())])


def bars_of(rows: DataFrame) -> DataFrame:
    """Minute bars over typed, distinct rows (priced rows only)."""
    order = F.struct("fetched_at", "matchedPrice")
    return (rows.where(F.col("matchedPrice") > 0)
            .withColumn("minute", TM.truncate_minute(F.col("fetched_at")))
            .groupBy("stockSymbol", "exchange", "minute").agg(
                F.min_by("matchedPrice", order).alias("open"), F.max("matchedPrice").alias("high"),
                F.min("matchedPrice").alias("low"), F.max_by("matchedPrice", order).alias("close"),
                F.max("nmTotalTradedQty").alias("traded_qty"), F.count(F.lit(1)).alias("n_rows")))


class MinuteBarStream:
    """foreachBatch body: set late rows aside, keep on-time rows, emit closed bars.

    A row is late when its fetch is more than 10 minutes before the latest
    fetch among rows that landed strictly earlier (earlier micro-batches, or
    earlier arrivals in this one). On-time rows are stored per micro-batch;
    bars of the minutes this batch touched are recomputed from the stored rows
    of those minutes, and a bar is emitted once no on-time row can still reach
    it (its minute ended more than 10 minutes before the latest fetch).
    """

    def __init__(self, spark: SparkSession, state_root: str) -> None:
        self.spark = spark
        self.root = state_root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __call__(self, raw: DataFrame, batch_id: int) -> None:
        raw = spread(raw)
        progress = read_or_empty(self.spark, self.path("progress"), _PROGRESS).where(F.col(BATCH) < batch_id)
        before = progress.agg(F.max("max_fetched_at")).scalar()
        # Latest fetch among strictly earlier arrivals. Rows are first reduced to one
        # per arrival time, however many landed at once; running maxima over these,
        # within each second and over the seconds before, are then joined back.
        rows = raw.withColumn("_landed", F.unix_micros("landed_at"))
        second = F.floor(F.col("_landed") / F.lit(TM.MICROS_PER_SECOND))
        arrivals = rows.groupBy("_landed").agg(F.max("fetched_at").alias("latest")).withColumn("_second", second)
        prior = arrivals.groupBy("_second").agg(F.max("latest").alias("second_max")).select(
            "_second", F.max("second_max").over(Window.orderBy("_second")
                                                .rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max"))
        within = Window.partitionBy("_second").orderBy("_landed").rowsBetween(Window.unboundedPreceding, -1)
        bounds = (arrivals.withColumn("within_max", F.max("latest").over(within)).join(prior, "_second")
                  .select("_landed", F.greatest("within_max", "prior_max").alias("bound")))
        bound = F.unix_micros(F.greatest(F.col("bound"), before))
        judged = (rows.join(bounds, "_landed")
                  .withColumn("late", F.coalesce(F.unix_micros("fetched_at") < bound - F.lit(LATE_AFTER_MICROS),
                                                 F.lit(False)))
                  .drop("_landed", "bound"))
        # Both the side table and the on-time table read the judgement; keep it
        # for this micro-batch only (it is never written to a path it reads).
        judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        tag = F.lit(batch_id).cast("bigint")
        late = judged.where("late").drop("late")
        overwrite_partitions(late.select(*_LATE.fieldNames()[:-1]).withColumn(BATCH, tag),
                             self.path("late_rows"), [BATCH])
        ontime = judged.where(~F.col("late")).drop("late")
        overwrite_partitions(narrow_rows(ontime).withColumn(BATCH, tag), self.path("ontime"), [BATCH])
        latest = F.greatest(judged.agg(F.max("fetched_at")).scalar(), before)
        overwrite_partitions(self.spark.range(1).select(latest.alias("max_fetched_at"), tag.alias(BATCH)),
                             self.path("progress"), [BATCH])
        judged.unpersist()
        self.emit(batch_id)

    def ontime_rows(self, upto_batch: int, recent: Column) -> DataFrame:
        """Stored on-time rows that meet ``recent``, one per delivery.

        Copies of a delivery share their fetch time, so the filter comes first
        and only recent rows are shuffled.
        """
        stored = read_or_empty(self.spark, self.path("ontime"), _ONTIME).where(F.col(BATCH) <= upto_batch)
        return stored.where(recent).dropDuplicates(["delivery_id"]).drop(BATCH, "delivery_id")

    def emit(self, batch_id: int, flush: bool = False) -> None:
        """Write the bars that closed with this batch; with ``flush``, the bars still open instead.

        Open bars have a table of their own, since a later run may still change
        them: it must find them absent from the closed ones.

        A bar is closed once its minute ended at least 10 minutes before the
        latest fetch: later on-time rows are fetched after that. On-time rows
        never fall in a minute closed by an earlier batch, so only rows from
        the previous closing horizon on are read.
        """
        progress = read_or_empty(self.spark, self.path("progress"), _PROGRESS)
        reach = F.lit(LATE_AFTER_MICROS + TM.MICROS_PER_MINUTE)
        previous = progress.where(F.col(BATCH) < batch_id).agg(F.max("max_fetched_at")).scalar()
        recent = F.coalesce(F.unix_micros("fetched_at") >= F.unix_micros(previous) - reach
                            - F.lit(TM.MICROS_PER_MINUTE), F.lit(True))
        bars = bars_of(self.ontime_rows(batch_id, recent))
        emitted = read_or_empty(self.spark, self.path("bars"), _EMITTED).where(F.col(BATCH) != batch_id)
        bars = bars.join(emitted.select("stockSymbol", "exchange", "minute"),
                         ["stockSymbol", "exchange", "minute"], "left_anti")
        if not flush:
            latest = progress.where(F.col(BATCH) <= batch_id).agg(F.max("max_fetched_at")).scalar()
            bars = bars.where(F.unix_micros("minute") <= F.unix_micros(latest) - reach)
        overwrite_partitions(bars.withColumn(BATCH, F.lit(batch_id).cast("bigint")),
                             self.path("open_bars" if flush else "bars"), [BATCH])


# Partition id of the open bars, which every flush replaces.
FLUSH_BATCH = 2 ** 62


def run_minute_bar_stream(spark: SparkSession, landing: str, state_root: str,
                          max_files: int | None = None, flush: bool = True) -> MinuteBarStream:
    """Run the bar stream until caught up; ``flush`` then emits the bars still open."""
    job = MinuteBarStream(spark, state_root)
    run_available(table_stream(spark, landing, "board_snapshots", max_files), job, f"{state_root}/checkpoint")
    if flush:
        job.emit(FLUSH_BATCH, flush=True)
    return job


def stored_bars(spark: SparkSession, state_root: str) -> DataFrame:
    """Closed bars, and of the bars open at the last flush those that have not closed since."""
    closed = read_or_empty(spark, f"{state_root}/bars", _EMITTED).drop(BATCH)
    still_open = read_or_empty(spark, f"{state_root}/open_bars", _EMITTED).drop(BATCH)
    return closed.unionByName(still_open.join(closed, ["stockSymbol", "exchange", "minute"], "left_anti"))
