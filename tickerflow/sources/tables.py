"""Read the landed tables with their declared schemas.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Declaring the
schema avoids inference and lets Catalyst prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.schemas import TABLE_SCHEMAS
from tickerflow.sinks.files import read_or_empty


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; project tables use their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The article archive with its declared schema; only a path that does not exist reads as empty.

    Any other read failure is raised, so a broken archive never lets already
    stored articles through as new.
    """
    return read_or_empty(spark, path, TABLE_SCHEMAS["article_archive"])
