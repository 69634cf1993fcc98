"""Company dimension jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import companies as C
from tickerflow.operators import company_refresh as R
from tickerflow.schemas import COMPANY_PROFILE_FIELDS, COMPANY_STATISTICS_FIELDS
from tickerflow.session import state_folder
from tickerflow.sinks.jobs import write_company_version
from tickerflow.sources.tables import read_table


def company_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The dimension after the last refresh: each key's latest version, carried keys marked."""
    return C.latest_dimension(read_table(spark, root, "company_profiles"))


def company_document(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current dimension as one keyed JSON document and return the companies read back from it."""
    path = f"{state_folder(spark, 'company_document')}/companies"
    R.write_company_document(company_refresh(spark, root), path)
    return R.scan_company_document(spark, path)


def refresh_from_responses(boards: DataFrame, profiles: DataFrame, previous: DataFrame | None, refresh_at: datetime,
                           store: str) -> DataFrame:
    """One refresh run: build the dimension from landed responses, store it as a version and return what was stored.

    ``boards`` holds a response per exchange and ``profiles`` one per symbol, as
    ``sources.fetch`` lands them; ``previous`` is the version before, if any.
    """
    listed = R.attach_profiles(R.decode_listings(boards), R.decode_profiles(profiles))
    return write_company_version(R.refresh_dimension(listed, previous, refresh_at), store,
                                 refresh_at.strftime("%Y%m%dT%H%M%S"))


def company_dimension_fold(spark: SparkSession, root: str) -> DataFrame:
    return C.dimension_fold(read_table(spark, root, "company_profiles"))


def company_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.company_changes(read_table(spark, root, "company_profiles"))


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.listing_changes(read_table(spark, root, "company_profiles"))


def stale_company_check(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Whether the dimension is stale at ``as_of`` (default: the latest board fetch).

    ``as_of`` may be a Python datetime or a DataFrame with an ``as_of`` column.
    """
    profiles = read_table(spark, root, "company_profiles")
    if as_of is None:
        instants = read_table(spark, root, "board_snapshots").agg(F.max("fetched_at").alias("as_of"))
    elif hasattr(as_of, "columns"):
        instants = as_of
    else:
        instants = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"))
    return C.stale_check(profiles, instants)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating the expected results of the jobs above.

_VERSIONS = """
SELECT * FROM company_profiles
QUALIFY row_number() OVER (PARTITION BY stockSymbol, exchange, refresh_at ORDER BY list_pos DESC) = 1
"""

COMPANY_DIMENSION_FOLD_SQL = f"""
WITH runs AS (SELECT DISTINCT refresh_at FROM company_profiles),
v AS ({_VERSIONS}),
k AS (SELECT stockSymbol, exchange, min(refresh_at) AS first_at FROM v GROUP BY ALL),
pairs AS (SELECT r.refresh_at, k.stockSymbol, k.exchange FROM runs r JOIN k ON k.first_at <= r.refresh_at)
SELECT p.refresh_at, p.stockSymbol, p.exchange, v.refresh_at AS source_refresh_at, v.list_pos AS source_list_pos,
       v.refresh_at <> p.refresh_at AS carried
FROM pairs p JOIN v ON v.stockSymbol = p.stockSymbol AND v.exchange = p.exchange AND v.refresh_at <= p.refresh_at
QUALIFY row_number() OVER (PARTITION BY p.refresh_at, p.stockSymbol, p.exchange ORDER BY v.refresh_at DESC) = 1
"""

LISTING_CHANGES_SQL = """
WITH runs AS (SELECT refresh_at, row_number() OVER (ORDER BY refresh_at) AS n FROM (SELECT DISTINCT refresh_at FROM company_profiles)),
p AS (SELECT DISTINCT c.stockSymbol, c.exchange, r.n FROM company_profiles c JOIN runs r USING (refresh_at))
SELECT cur.stockSymbol, cur.exchange, r.refresh_at, 'added' AS event
FROM p cur JOIN runs r ON r.n = cur.n
WHERE cur.n > 1 AND NOT EXISTS (SELECT 1 FROM p prev WHERE prev.n = cur.n - 1 AND prev.stockSymbol = cur.stockSymbol
                                AND prev.exchange = cur.exchange)
UNION ALL
SELECT prev.stockSymbol, prev.exchange, r.refresh_at, 'dropped' AS event
FROM p prev JOIN runs r ON r.n = prev.n + 1
WHERE NOT EXISTS (SELECT 1 FROM p cur WHERE cur.n = prev.n + 1 AND cur.stockSymbol = prev.stockSymbol
                  AND cur.exchange = prev.exchange)
"""

STALE_COMPANY_CHECK_SQL = """
WITH a AS (SELECT max(fetched_at) AS as_of FROM board_snapshots),
l AS (SELECT a.as_of, max(c.refresh_at) AS latest_refresh_at FROM a LEFT JOIN company_profiles c
      ON c.refresh_at <= a.as_of GROUP BY a.as_of),
e AS (SELECT *, CAST(CAST(make_timestamp(epoch_us(latest_refresh_at) + 25200000000) AS DATE) AS TIMESTAMP)
                + INTERVAL 86399 SECOND AS expiry FROM l)
SELECT as_of, latest_refresh_at, strftime(expiry, '%Y-%m-%dT%H:%M:%S') AS expires_at,
       latest_refresh_at IS NULL OR make_timestamp(epoch_us(as_of) + 25200000000) > expiry AS stale
FROM e
"""

COMPANY_REFRESH_SQL = """
WITH v AS (SELECT * FROM company_profiles
           QUALIFY row_number() OVER (PARTITION BY stockSymbol, exchange ORDER BY refresh_at DESC, list_pos DESC) = 1),
last AS (SELECT max(refresh_at) AS r FROM company_profiles),
e AS (SELECT CAST(CAST(make_timestamp(epoch_us(r) + 25200000000) AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND AS x
      FROM last)
SELECT stockSymbol, exchange, refresh_at AS source_refresh_at, list_pos AS source_list_pos,
       companyProfile, companyStatistics, refresh_at <> (SELECT r FROM last) AS carried,
       strftime((SELECT x FROM e), '%Y-%m-%dT%H:%M:%S') AS expires_at
FROM v
"""


COMPANY_DOCUMENT_SQL = f"""
SELECT stockSymbol, exchange, companyProfile, companyStatistics, expires_at FROM ({COMPANY_REFRESH_SQL})
"""


def _changed_fields_sql() -> str:
    def leaves(struct: str, fields: list[str]) -> str:
        items = ", ".join(f"CASE WHEN p.{struct}.{f} IS DISTINCT FROM c.{struct}.{f} THEN '{struct}.{f}' END"
                          for f in fields)
        return (f"CASE WHEN p.{struct} IS NULL AND c.{struct} IS NULL THEN []::VARCHAR[] "
                f"WHEN p.{struct} IS NULL OR c.{struct} IS NULL THEN ['{struct}'] "
                f"ELSE list_filter([{items}], lambda x: x IS NOT NULL) END")
    return (f"list_sort(list_concat({leaves('companyProfile', COMPANY_PROFILE_FIELDS)}, "
            f"{leaves('companyStatistics', COMPANY_STATISTICS_FIELDS)}))")


COMPANY_CHANGES_SQL = f"""
WITH v AS ({_VERSIONS}),
o AS (SELECT *, lag(refresh_at) OVER (PARTITION BY stockSymbol, exchange ORDER BY refresh_at) AS prev_refresh_at FROM v),
j AS (SELECT c.stockSymbol, c.exchange, c.prev_refresh_at, c.refresh_at, {_changed_fields_sql()} AS changed_fields
      FROM o c JOIN v p ON p.stockSymbol = c.stockSymbol AND p.exchange = c.exchange AND p.refresh_at = c.prev_refresh_at)
SELECT * FROM j WHERE len(changed_fields) > 0
"""
