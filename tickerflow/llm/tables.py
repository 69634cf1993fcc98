"""Reading corpus tables, keeping intermediate results in shared storage, and carrying columns along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.session import state_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Corpus table ``name`` (a Parquet dataset ``<name>.parquet``) of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to a new folder under the checkpoint folder and read it back.

    Later steps then start from files that outlive executors instead of
    computing ``frame`` again.
    """
    path = state_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def named(name: str) -> Column:
    """The column called ``name``, whatever characters that holds."""
    return F.col("`" + name.replace("`", "``") + "`")


class Bundle:
    """Documents with the columns an operator ``uses``, and all others in one struct, ``_others``.

    The operator can then name its working columns as it likes. ``added`` are its
    results, which replace columns of the same names.
    """

    def __init__(self, documents: DataFrame, uses: tuple[str, ...], added: tuple[str, ...] = ()) -> None:
        self.uses, self.added = uses, added
        self.names = [c for c in documents.columns if c not in added]
        others = [named(c) for c in self.names if c not in uses]
        self.rows = documents.select(*uses, F.struct(F.lit(True).alias("_"), *others).alias("_others"))

    def restored(self) -> list[Column]:
        """All columns of the documents, in their order, then the results."""
        return [F.col(c) if c in self.uses else F.col("_others").getField(c).alias(c) for c in self.names] + [
            F.col(c) for c in self.added]
