"""Company dimension: versions per refresh, validity ranges, fold, changes and staleness.

``company_profiles`` holds one row per listed (stockSymbol, exchange) per
refresh run. When a listing names a key twice, the row with the greatest
``list_pos`` is that refresh's version. A key keeps its latest version until a
later refresh lists it again (whole-row upsert; delisted keys are carried
forward, nothing is deleted).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import numbers as N
from tickerflow.functions import times as TM
from tickerflow.schemas import (COMPANY_DOUBLE_PROFILE, COMPANY_DOUBLE_STATISTICS, COMPANY_LONG_PROFILE,
                                COMPANY_PROFILE_FIELDS, COMPANY_STATISTICS_FIELDS, COMPANY_STRING)

KEY = ["stockSymbol", "exchange"]


def company_versions(profiles: DataFrame) -> DataFrame:
    """One row per (stockSymbol, exchange, refresh_at): the listing row with the greatest list_pos.

    Project ``profiles`` to the struct fields a job needs before calling this:
    the aggregate carries whole structs, which stops nested-field pruning at
    the scan.
    """
    latest = F.max_by(F.struct("list_pos", "fetched_at", "companyProfile", "companyStatistics"), "list_pos")
    return (profiles.groupBy(*KEY, "refresh_at").agg(latest.alias("v"))
            .select(*KEY, "refresh_at", "v.list_pos", "v.fetched_at", "v.companyProfile", "v.companyStatistics"))


def pruned_profiles(profiles: DataFrame, profile_fields: list[str], statistics_fields: list[str]) -> DataFrame:
    """``profiles`` with only the named struct fields kept (a null struct stays null)."""
    def keep(struct: str, fields: list[str]):
        c = F.col(struct)
        return F.when(c.isNotNull(), F.struct(*[c[f].alias(f) for f in fields])).alias(struct)
    return profiles.select(*KEY, "refresh_at", "list_pos", "fetched_at",
                           keep("companyProfile", profile_fields), keep("companyStatistics", statistics_fields))


def refresh_runs(profiles: DataFrame) -> DataFrame:
    """Distinct refresh instants with their 1-based order ``refresh_no``.

    The run list has one row per refresh (about one a day), so ordering it in a
    single window is cheap at any data size.
    """
    runs = profiles.select("refresh_at").distinct()
    return runs.withColumn("refresh_no", F.row_number().over(Window.orderBy("refresh_at")))


def with_validity(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``: the key's next refresh_at (null for its latest version)."""
    w = Window.partitionBy(*KEY).orderBy("refresh_at")
    return versions.withColumn("valid_to", F.lead("refresh_at").over(w))


def enrichment_attributes(profile: Column, statistics: Column) -> list[Column]:
    """The 11 company columns of the clean quote table, parsed and defaulted."""
    cols = [F.coalesce(profile[f], F.lit("undefined")).alias(f) for f in COMPANY_STRING]
    cols += [N.double_or_zero(profile[f]).alias(f) for f in COMPANY_DOUBLE_PROFILE]
    cols += [N.long_or_zero(profile[f]).alias(f) for f in COMPANY_LONG_PROFILE]
    cols += [N.double_or_zero(statistics[f]).alias(f) for f in COMPANY_DOUBLE_STATISTICS]
    return cols


def latest_dimension(profiles: DataFrame) -> DataFrame:
    """The dimension after every refresh: each key's latest version, with its expiry.

    ``carried`` marks keys absent from the last refresh; ``expires_at`` is
    23:59:59 market time on the market date of the last refresh.
    """
    versions = company_versions(profiles)
    last_refresh_at = profiles.agg(F.max("refresh_at")).scalar()
    latest = F.max_by(F.struct("refresh_at", "list_pos", "companyProfile", "companyStatistics"), "refresh_at")
    dim = versions.groupBy(*KEY).agg(latest.alias("v")).withColumn("last_refresh_at", last_refresh_at)
    return (dim
            .select(*KEY,
                    F.col("v.refresh_at").alias("source_refresh_at"),
                    F.col("v.list_pos").alias("source_list_pos"),
                    F.col("v.companyProfile").alias("companyProfile"),
                    F.col("v.companyStatistics").alias("companyStatistics"),
                    (F.col("v.refresh_at") != F.col("last_refresh_at")).alias("carried"),
                    expiry_text(F.col("last_refresh_at")).alias("expires_at")))


def expiry_micros(refresh_at: Column) -> Column:
    """Epoch micros of 23:59:59 market time on the market date of ``refresh_at``, as a market wall clock."""
    day_start = F.floor(TM.shifted_micros(refresh_at) / F.lit(TM.MICROS_PER_DAY)) * F.lit(TM.MICROS_PER_DAY)
    return day_start + F.lit(TM.MICROS_PER_DAY - TM.MICROS_PER_SECOND)


def expiry_text(refresh_at: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` market-time expiry of a dimension refreshed at ``refresh_at``."""
    return TM.iso_from_micros(expiry_micros(refresh_at))


def stale_check(profiles: DataFrame, as_of: DataFrame) -> DataFrame:
    """Whether the dimension needs a refresh at each ``as_of`` instant.

    The dimension at an instant is built from refreshes at or before it. It is
    stale when there is none, or when the instant in market time is strictly
    later than 23:59:59 market time on the market date of its latest refresh.
    ``as_of`` is a DataFrame with one timestamp column ``as_of``.
    """
    runs = profiles.select("refresh_at").distinct()
    latest = (as_of.join(runs, F.col("refresh_at") <= F.col("as_of"), "left")
              .groupBy("as_of").agg(F.max("refresh_at").alias("latest_refresh_at")))
    expiry = expiry_micros(F.col("latest_refresh_at"))
    return latest.select(
        "as_of", "latest_refresh_at",
        TM.iso_from_micros(expiry).alias("expires_at"),
        (F.col("latest_refresh_at").isNull() | (TM.shifted_micros(F.col("as_of")) > expiry)).alias("stale"),
    )


def dimension_fold(profiles: DataFrame) -> DataFrame:
    """The dimension as it stood after each refresh, one row per refresh and key.

    Each version is in effect from its refresh up to (excluding) the key's next
    refresh, or to the last refresh. Rather than pairing every version with
    every refresh, each version expands to exactly the refresh numbers it
    covers (``sequence``), which are then named by an equi-join on the small
    refresh list.
    """
    runs = refresh_runs(profiles)
    n_refreshes = runs.agg(F.max("refresh_no")).scalar()
    versions = with_validity(company_versions(profiles).select(*KEY, "refresh_at", "list_pos"))
    numbered = (versions
                .join(runs, "refresh_at")
                .join(runs.select(F.col("refresh_at").alias("valid_to"), F.col("refresh_no").alias("next_no")),
                      "valid_to", "left"))
    last_no = F.coalesce(F.col("next_no") - 1, n_refreshes)
    spans = numbered.select(*KEY, F.col("refresh_at").alias("source_refresh_at"),
                            F.col("list_pos").alias("source_list_pos"),
                            F.explode(F.sequence(F.col("refresh_no"), last_no)).alias("refresh_no"))
    return (spans.join(runs, "refresh_no")
            .select("refresh_at", *KEY, "source_refresh_at", "source_list_pos",
                    (F.col("source_refresh_at") != F.col("refresh_at")).alias("carried")))


def _leaf_changes(struct_name: str, fields: list[str]) -> Column:
    prev, cur = F.col(f"prev_{struct_name}"), F.col(struct_name)
    names = [F.when(~prev[f].eqNullSafe(cur[f]), F.lit(f"{struct_name}.{f}")) for f in fields]
    whole = F.array(F.lit(struct_name))
    return (F.when(prev.isNull() & cur.isNull(), F.array().cast("array<string>"))
            .when(prev.isNull() | cur.isNull(), whole)
            .otherwise(F.filter(F.array(*names), lambda x: x.isNotNull())))


def company_changes(profiles: DataFrame) -> DataFrame:
    """Field-level differences between consecutive refreshes that list a key."""
    versions = company_versions(profiles)
    w = Window.partitionBy(*KEY).orderBy("refresh_at")
    paired = (versions
              .withColumn("prev_refresh_at", F.lag("refresh_at").over(w))
              .withColumn("prev_companyProfile", F.lag("companyProfile").over(w))
              .withColumn("prev_companyStatistics", F.lag("companyStatistics").over(w))
              .where(F.col("prev_refresh_at").isNotNull()))
    changed = F.array_sort(F.concat(_leaf_changes("companyProfile", COMPANY_PROFILE_FIELDS),
                                    _leaf_changes("companyStatistics", COMPANY_STATISTICS_FIELDS)))
    return (paired.select(*KEY, "prev_refresh_at", "refresh_at", changed.alias("changed_fields"))
            .where(F.size("changed_fields") > 0))


def listing_changes(profiles: DataFrame) -> DataFrame:
    """Keys added to or dropped from the listings between consecutive refreshes."""
    runs = refresh_runs(profiles)
    present = (profiles.select(*KEY, "refresh_at").distinct()
               .join(runs, "refresh_at"))
    nxt = present.select(*KEY, (F.col("refresh_no") - 1).alias("refresh_no"), F.lit(True).alias("in_next"))
    cur = present.select(*KEY, "refresh_no", F.lit(True).alias("in_cur"))
    both = cur.join(nxt, KEY + ["refresh_no"], "full_outer")
    # A change is reported at refresh n + 1; the inner join with the run list
    # drops changes past the last refresh and before the first.
    added = (both.where(F.col("in_cur").isNull())
             .select(*KEY, (F.col("refresh_no") + 1).alias("refresh_no"), F.lit("added").alias("event")))
    dropped = (both.where(F.col("in_next").isNull())
               .select(*KEY, (F.col("refresh_no") + 1).alias("refresh_no"), F.lit("dropped").alias("event")))
    return (added.where(F.col("refresh_no") >= 2).unionByName(dropped)
            .join(runs, "refresh_no")
            .select(*KEY, "refresh_at", "event"))


def merge_companies(fresh: DataFrame, previous: DataFrame) -> DataFrame:
    """Whole-row upsert of the dimension: fresh rows win (even where null), old-only keys stay.

    Nothing is deleted: keys absent from the fresh listing are carried forward.
    """
    carried = previous.join(fresh.select(*KEY), KEY, "left_anti")
    return fresh.unionByName(carried.select(*fresh.columns))
