"""How many pages of a site carry each line, and the boilerplate lines of a site.

Built from DataFrame functions alone. Exact copies of a text within a site are
one page.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.tables import kept

#: ASCII white space.
SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Share of a site's pages above which a line is boilerplate. Menus and notices
#: are on a tenth of the pages or more; lines that some near copies of an article
#: share stay below a twentieth.
RATIO = 0.08


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_key(line: Column, normal: Callable[[Column], Column]) -> Column:
    """A 64-bit key of a normalised line; null for a line without words."""
    return F.when(F.btrim(line, F.lit(SPACE)) != "", F.xxhash64(normal(line)))


def boilerplate_lines(documents: DataFrame, normal: Callable[[Column], Column], ratio: float,
                      least_pages: int) -> DataFrame:
    """Lines that more than ``ratio`` of a site's pages and over ``least_pages`` pages carry.

    ``documents`` has text and source (the site). Returns one row per site that
    has such lines: _site and _common, the array of their keys. With p distinct
    lines on a site's average page, that array holds fewer than p / ratio keys,
    however many pages there are. Pages without a site have no boilerplate.
    """
    keys = F.array_distinct(F.filter(F.transform(lines_of(F.col("text")), lambda line: line_key(line, normal)),
                                     lambda key: key.isNotNull()))
    pages = (documents.where(F.col("source").isNotNull() & F.col("text").isNotNull())
             .select(F.col("source").alias("_site"), F.xxhash64("text").alias("_page"), keys.alias("_keys")).distinct())
    # The null key counts the site's pages.
    counts = (pages.select("_site", F.explode(F.concat("_keys", F.array(F.lit(None).cast("long")))).alias("_key"))
              .groupBy("_site", "_key").agg(F.count(F.lit(1)).alias("_pages"))
              .where(F.col("_key").isNull() | (F.col("_pages") > least_pages)))
    counts = kept(counts, "site-lines")
    totals = counts.where(F.col("_key").isNull()).select("_site", F.col("_pages").alias("_total"))
    common = (counts.where(F.col("_key").isNotNull()).join(totals, "_site")
              .where(F.col("_pages") > F.lit(ratio) * F.col("_total"))
              .groupBy("_site").agg(F.collect_list("_key").alias("_common")))
    # Written out, so that a join with the pages shuffles both sides and can split a large site.
    return kept(common, "site-boilerplate")
