"""File sinks shared by batch and streaming jobs.

Every writer replaces exactly the partitions its input touches (dynamic
partition overwrite), so replaying a snapshot or a micro-batch rewrites the
same files instead of adding copies.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions present in it."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def few_files(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of a partition brought together, so that writing it makes one file, or more if it is large.

    Without this, each task leaves a file in every partition that it has rows of.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by these sinks; a path that does not exist yet is an empty table.

    Only a missing path counts as empty: any other read error is raised.
    """
    try:
        return spark.read.schema(schema).format(fmt).option("basePath", path).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc.getCondition() or "") or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def publish_messages(values: DataFrame, path: str, topic: str, partition_by: list[str]) -> None:
    """Write (topic, value) messages as JSON lines, replacing the partitions they belong to."""
    overwrite_partitions(values.withColumn("topic", F.lit(topic)), path, partition_by, fmt="json")


def write_with_connector(df: DataFrame, fmt: str, options: dict[str, str], mode: str = "append") -> None:
    """Write through an external connector (search index, document store).

    For a search index, pass the document id column in the connector's id
    option (for example ``es.mapping.id``) so a replayed write updates the same
    documents; for a document store, the store's id field. The connector jar
    must be on the session's classpath.
    """
    df.write.format(fmt).options(**options).mode(mode).save()


def documents_with_ids(df: DataFrame, key_cols: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Search documents with deterministic ids, serialising each row once.

    The id is the key columns, the first 16 hex digits of the SHA-256 of the
    document body and the copy number among rows with the same body, so
    replaying the same rows gives the same ids and identical rows keep
    separate documents. ``keep`` columns travel next to the document.
    """
    fields = [F.col(c) for c in df.columns if c not in keep]
    carried = [F.col(c) for c in dict.fromkeys(list(key_cols) + list(keep))]
    with_body = df.select(*carried, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("document"))
    digest = F.sha2(F.col("document"), 256)
    hashed = with_body.withColumn("_digest", digest)
    copy_no = F.row_number().over(Window.partitionBy(*key_cols, "_digest").orderBy("_digest"))
    doc_id = F.concat_ws("-", *[F.col(c).cast("string") for c in key_cols], F.substring("_digest", 1, 16),
                         copy_no.cast("string"))
    return hashed.select(doc_id.alias("doc_id"), "document", *keep)
