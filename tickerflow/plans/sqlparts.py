"""Shared DuckDB SQL fragments for the expected-result SQL of the jobs.

The expected-result SQL states each job's expected result over the landed tables,
registered as DuckDB views under their table names. These fragments spell
the jobs' column rules (lenient number reading, market dates, stamp text) in
DuckDB so that each statement stays readable. Timestamps are handled through
epoch microseconds, so the DuckDB session zone does not matter.
"""

from __future__ import annotations

from tickerflow.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN


def num(x: str) -> str:
    """Double value of number text, or NULL when unreadable."""
    return f"(CASE WHEN regexp_matches({x}, '{NUMBER_PATTERN}') THEN TRY_CAST({x} AS DOUBLE) END)"


def dbl0(x: str) -> str:
    return f"coalesce({num(x)}, 0.0)"


def lng(x: str) -> str:
    """Bigint value of number text truncated toward zero, or NULL when unreadable."""
    return (f"(CASE WHEN regexp_matches({x}, '{INTEGER_PATTERN}') THEN TRY_CAST({x} AS BIGINT) "
            f"WHEN regexp_matches({x}, '{NUMBER_PATTERN}') THEN TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS BIGINT) END)")


def lng0(x: str) -> str:
    return f"coalesce({lng(x)}, 0)"


def market_date(ts: str) -> str:
    """UTC+7 calendar date of a timestamp with time zone."""
    return f"CAST(make_timestamp(epoch_us({ts}) + 25200000000) AS DATE)"


def stamp_iso(stamp: str) -> str:
    """Snapshot stamp MM-dd-yyyy-HH-mm-ss as yyyy-MM-ddTHH:mm:ss."""
    return f"strftime(try_strptime({stamp}, '%m-%d-%Y-%H-%M-%S'), '%Y-%m-%dT%H:%M:%S')"


def iso_market_date(iso: str) -> str:
    """UTC+7 date of yyyy-MM-ddTHH:mm:ss UTC text."""
    return f"CAST(try_strptime({iso}, '%Y-%m-%dT%H:%M:%S') + INTERVAL 7 HOUR AS DATE)"
