"""Raw board jobs: landing pointers, delivery checks and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import board as B
from tickerflow.operators.configs import POINTER_TOPIC, decode_pointers, parse_configs, resolve_pointers
from tickerflow.plans.sqlparts import market_date
from tickerflow.schemas import BOARD_PAYLOAD_FIELDS, BOARD_TEXT_FIELDS
from tickerflow.functions.numbers import NUMBER_PATTERN
from tickerflow.session import state_folder
from tickerflow.sinks.clean_store import raw_store
from tickerflow.sinks.files import publish_messages
from tickerflow.sinks.jobs import pointer_messages, write_configs
from tickerflow.sources.tables import read_table


def land_board_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The pointers landing publishes: one per trading-hours snapshot, with its row count."""
    landed = B.landed_rows(read_table(spark, root, "board_snapshots"))
    return B.snapshot_pointers(landed, read_table(spark, root, "source_configs"))


def land_board(spark: SparkSession, root: str) -> DataFrame:
    """Land the rows fetched in trading hours by snapshot, publish a message for each; return the pointers."""
    state = state_folder(spark, "landed_board")
    store = raw_store(spark, state)
    store.land(B.landed_rows(read_table(spark, root, "board_snapshots")))
    pointers = B.snapshot_pointers(store.read(), read_table(spark, root, "source_configs"))
    publish_messages(pointer_messages(pointers), f"{state}/messages", POINTER_TOPIC, [])
    return pointers


def quote_field_quality(spark: SparkSession, root: str) -> DataFrame:
    return B.quote_field_quality(read_table(spark, root, "board_snapshots"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return B.late_arrivals(read_table(spark, root, "board_snapshots"))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return B.duplicate_deliveries(read_table(spark, root, "board_snapshots"))


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return B.snapshot_gaps(read_table(spark, root, "board_snapshots"))


def approx_active_symbols_hourly(spark: SparkSession, root: str) -> DataFrame:
    return B.approx_active_symbols_hourly(read_table(spark, root, "board_snapshots"))


def publish_configs(spark: SparkSession, root: str) -> DataFrame:
    """Accepted crawl configurations (bodies holding exactly one JSON object), flattened."""
    return parse_configs(read_table(spark, root, "source_configs")).where("accepted").drop("accepted")


def republish_configs(spark: SparkSession, root: str) -> DataFrame:
    """Write accepted configurations as JSON lines beside a list of the rejected files; return what was written."""
    state = state_folder(spark, "configs")
    configs = parse_configs(read_table(spark, root, "source_configs"))
    accepted = configs.where("accepted").drop("accepted")
    write_configs(accepted, f"{state}/accepted")
    write_configs(configs.where(~F.col("accepted")).select("config_dir"), f"{state}/rejected")
    return spark.read.schema(accepted.schema).json(f"{state}/accepted")


def resolve_snapshot_pointers(spark: SparkSession, root: str) -> DataFrame:
    pointers = decode_pointers(read_table(spark, root, "bus_messages"))
    return resolve_pointers(pointers, read_table(spark, root, "source_configs"))


def lost_snapshot_pointers(spark: SparkSession, root: str) -> DataFrame:
    """Pointers of landed snapshots that no accepted message on the log names."""
    return B.lost_pointers(land_board_snapshots(spark, root), resolve_snapshot_pointers(spark, root))


def republish_lost_pointers(spark: SparkSession, root: str) -> DataFrame:
    """Store the pointers that were lost, publish one message for each, and return what was stored."""
    state = state_folder(spark, "lost_pointers")
    lost = lost_snapshot_pointers(spark, root)
    lost.write.parquet(f"{state}/pointers")
    stored = spark.read.schema(lost.schema).parquet(f"{state}/pointers")
    publish_messages(pointer_messages(stored), f"{state}/messages", POINTER_TOPIC, [])
    return stored


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating the expected results of the jobs above.

_TOD = "((epoch_us(fetched_at) + 25200000000) % 86400000000)"
_IN_HOURS = (f"({_TOD} BETWEEN 32400000000 AND 41400000000 OR {_TOD} BETWEEN 46800000000 AND 54000000000)")

# Configurations whose body is exactly one JSON object, flattened.
_CONFIGS = """
SELECT config_dir,
       json_extract_string(body, '$.data') AS data,
       json_extract_string(body, '$.source.url') AS url,
       json_extract_string(body, '$.source.method') AS method,
       json_extract_string(body, '$.source.body.operationName') AS operation,
       json_extract_string(body, '$.source.body.variables.exchange') AS exchange,
       json_extract_string(body, '$.hadoop_dir') AS hadoop_dir,
       json_extract_string(body, '$.hadoop_clean_dir') AS hadoop_clean_dir
FROM source_configs
WHERE json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
"""

PUBLISH_CONFIGS_SQL = _CONFIGS

LAND_BOARD_SNAPSHOTS_SQL = f"""
WITH kept AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM board_snapshots WHERE {_IN_HOURS}),
snaps AS (SELECT request_exchange, snapshot_stamp, count(*) AS n_rows FROM kept GROUP BY ALL),
cfg AS (SELECT * FROM ({_CONFIGS}) WHERE data = 'board_quote_api' AND exchange IS NOT NULL)
SELECT s.request_exchange, s.snapshot_stamp, c.config_dir, c.hadoop_dir || s.snapshot_stamp || '.parquet' AS data_dir,
       s.snapshot_stamp AS time_stamp, s.n_rows
FROM snaps s LEFT JOIN cfg c ON c.exchange = s.request_exchange
"""

_TEXT_FIELDS = ", ".join(f"'{f}'" for f in BOARD_TEXT_FIELDS)
_PAYLOAD = ", ".join(f'"{f}"' for f in BOARD_PAYLOAD_FIELDS)

QUOTE_FIELD_QUALITY_SQL = f"""
WITH u AS (SELECT field, v FROM board_snapshots UNPIVOT INCLUDE NULLS (v FOR field IN ({_PAYLOAD})))
SELECT field, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v = '') AS n_blank,
       count(*) FILTER (WHERE field NOT IN ({_TEXT_FIELDS}) AND v <> ''
                        AND NOT regexp_matches(v, '{NUMBER_PATTERN}')) AS n_unreadable
FROM u GROUP BY field
"""

LATE_ARRIVALS_SQL = f"""
SELECT {market_date('fetched_at')} AS market_date, count(*) AS n_rows,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 > 300) AS n_late,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6) AS max_lag_seconds
FROM board_snapshots GROUP BY ALL
"""

DUPLICATE_DELIVERIES_SQL = f"""
WITH d AS (SELECT request_exchange, snapshot_stamp, count(*) AS cnt, max(landed_at) AS last_landed_at
           FROM board_snapshots GROUP BY request_exchange, snapshot_stamp, fetched_at, {_PAYLOAD})
SELECT request_exchange, snapshot_stamp, sum(cnt)::BIGINT AS n_rows, count(*) AS n_distinct,
       (sum(cnt) - count(*))::BIGINT AS extra_rows, max(last_landed_at) AS last_landed_at
FROM d GROUP BY request_exchange, snapshot_stamp HAVING sum(cnt) > count(*)
"""

SNAPSHOT_GAPS_SQL = f"""
WITH s AS (
  SELECT request_exchange, snapshot_stamp FROM board_snapshots
  WHERE {_IN_HOURS} AND stockSymbol IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT stockSymbol) >= 2),
i AS (SELECT request_exchange, try_strptime(snapshot_stamp, '%m-%d-%Y-%H-%M-%S') AS instant FROM s),
t AS (SELECT *, CAST(instant + INTERVAL 7 HOUR AS DATE) AS md,
             CASE WHEN CAST(instant + INTERVAL 7 HOUR AS TIME) BETWEEN TIME '09:00:00' AND TIME '11:30:00' THEN 'm'
                  WHEN CAST(instant + INTERVAL 7 HOUR AS TIME) BETWEEN TIME '13:00:00' AND TIME '15:00:00' THEN 'a'
             END AS sess
      FROM i WHERE instant IS NOT NULL),
g AS (SELECT request_exchange, instant,
             lead(instant) OVER (PARTITION BY request_exchange, md, sess ORDER BY instant) AS nxt FROM t)
SELECT request_exchange, strftime(instant, '%Y-%m-%dT%H:%M:%S') AS gap_start,
       strftime(nxt, '%Y-%m-%dT%H:%M:%S') AS gap_end, CAST(epoch(nxt) - epoch(instant) AS BIGINT) AS gap_seconds
FROM g WHERE epoch(nxt) - epoch(instant) > 120
"""

RESOLVE_SNAPSHOT_POINTERS_SQL = f"""
WITH p AS (
  SELECT msg_id, decode(value) AS v FROM bus_messages WHERE topic = 'crawl_data'),
f AS (
  SELECT msg_id,
         CASE WHEN json_valid(v) AND (CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT'
              THEN json_extract_string(v, '$.data_dir') END AS data_dir,
         CASE WHEN json_valid(v) AND (CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT'
              THEN json_extract_string(v, '$.config_dir') END AS config_dir,
         CASE WHEN json_valid(v) AND (CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT'
              THEN json_extract_string(v, '$.time_stamp') END AS time_stamp
  FROM p)
SELECT f.msg_id, f.data_dir, f.config_dir, f.time_stamp, c.data, c.exchange, c.hadoop_clean_dir,
       coalesce(f.data_dir IS NOT NULL AND f.config_dir IS NOT NULL AND f.time_stamp IS NOT NULL
                AND c.data = 'board_quote_api' AND c.exchange IS NOT NULL, false) AS accepted
FROM f LEFT JOIN ({_CONFIGS}) c ON c.config_dir = f.config_dir
"""

REPUBLISH_LOST_POINTERS_SQL = f"""
SELECT l.* FROM ({LAND_BOARD_SNAPSHOTS_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM ({RESOLVE_SNAPSHOT_POINTERS_SQL}) p
                  WHERE p.accepted AND p.exchange = l.request_exchange AND p.time_stamp = l.snapshot_stamp)
"""
