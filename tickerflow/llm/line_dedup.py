"""Remove lines that a site repeats on many of its pages: menus, notices, footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.site_lines import RATIO, SPACE, boilerplate_lines, line_key, lines_of
from tickerflow.llm.tables import Bundle


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACE))


def drop_site_boilerplate(documents: DataFrame, ratio: float = RATIO, least_pages: int = 5) -> DataFrame:
    """Drop each line that over ``ratio`` of its site's pages carry, if more than ``least_pages`` do.

    ``documents`` has text and source (the site); all its columns are returned
    with the new text, plus n_lines and n_removed_lines (replacing columns of
    those names). Exact copies of a text are one page of their site. Lines are
    compared without surrounding white space and blank lines stay. Texts without
    such lines, null texts and documents without a source stay as they are;
    repeated rows are kept.
    """
    common = boilerplate_lines(documents, trimmed, ratio, least_pages)
    bundle = Bundle(documents, ("text", "source"), ("n_lines", "n_removed_lines"))
    lines = bundle.rows.withColumn("_lines", lines_of(F.col("text")))
    joined = lines.join(common, F.col("source") == F.col("_site"), "left")
    left = F.when(F.col("_common").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda line: ~F.coalesce(
            F.array_contains(F.col("_common"), line_key(line, trimmed)), F.lit(False))))
    result = joined.select("text", "source", "_others", "_lines", left.alias("_left"))
    removed = F.size("_lines") - F.size("_left")
    counted = result.select(
        "source", "_others", F.when(removed > 0, F.array_join("_left", "\n")).otherwise(F.col("text")).alias("text"),
        F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
        F.when(F.col("_lines").isNull(), 0).otherwise(removed).cast("long").alias("n_removed_lines"))
    return counted.select(*bundle.restored())
