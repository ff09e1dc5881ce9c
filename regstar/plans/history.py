"""Change tracking across register snapshots and weekly notice exports.

Snapshots and exports are full listings, so what changed between two
consecutive ones is found by comparing each key's state in both.  A key's
state in one listing is the sorted set of its distinct rows, compared
exactly (NULLs equal).

All comparisons follow one pattern: one aggregation per (key, listing date)
builds the states, then a single window partitioned by key looks at the
key's previous and next appearance.  A tiny table of consecutive listing
dates (one row per listing, bounded by the delivery calendar) tells whether
that appearance was in the adjacent listing.  Only the state rows are
shuffled, once, by key; no listing is ever joined to another listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstar.functions.dates import dated_end, end_kind
from regstar.functions.text import clean_cell, is_missing, strip_ws
from regstar.operators.joins import spread_join
from regstar.operators.listings import consecutive_changes, keyed_states, listing_pairs
from regstar.plans.notices import activity_columns, company_codes, keyed_rows, version_ranges
from regstar.plans.register import TRACKED_ATTRIBUTES, county_of
from regstar.sources.exports import NOTICE_FIELDS


# ---------------------------------------------------------------- register
def register_snapshot_changes(cleaned: DataFrame) -> DataFrame:
    """Companies new, removed, changed and unchanged per register snapshot."""
    rows = cleaned.where(F.col("registry_code").isNotNull())
    states = keyed_states(rows, "registry_code", "snapshot_date", [*TRACKED_ATTRIBUTES, "status_code"])
    return consecutive_changes(states, "registry_code", "snapshot_date")


def company_name_changes(cleaned: DataFrame) -> DataFrame:
    """Every name of codes that held more than one name, with when it was seen."""
    per_name = cleaned.where(F.col("registry_code").isNotNull() & F.col("company_name").isNotNull()).groupBy(
        "registry_code", "company_name"
    ).agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count_distinct("snapshot_date").alias("snapshot_count"),
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("registry_code"))
    return per_name.withColumn("_names", names).where(F.col("_names") > 1).drop("_names")


def status_transitions(cleaned: DataFrame) -> DataFrame:
    """Status changes between consecutive snapshots, counted per status pair.

    Per snapshot only codes with exactly one distinct status take part.
    """
    per = cleaned.where(F.col("registry_code").isNotNull() & F.col("status_code").isNotNull()).groupBy(
        "registry_code", "snapshot_date"
    ).agg(F.min("status_code").alias("status"), F.max("status_code").alias("_hi")).where(
        F.col("status") == F.col("_hi")
    )
    dates = cleaned.select("snapshot_date").distinct()
    pairs = F.broadcast(listing_pairs(dates, "snapshot_date"))
    by_key = Window.partitionBy("registry_code").orderBy("snapshot_date")
    seen = per.select(
        "registry_code", "snapshot_date", "status",
        F.lag("snapshot_date").over(by_key).alias("_prev_seen"),
        F.lag("status").over(by_key).alias("from_status"),
    ).join(pairs, "snapshot_date")
    moved = seen.where(
        (F.col("_prev_seen") == F.col("_prev_listing")) & (F.col("from_status") != F.col("status"))
    )
    return moved.groupBy(
        F.col("_prev_listing").alias("previous_date"), "snapshot_date", "from_status",
        F.col("status").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("company_count"))


def county_churn(cleaned: DataFrame) -> DataFrame:
    """Companies that appear in, leave and move between counties, per register snapshot.

    Each company's county in a snapshot is compared with the one before: a row goes out
    for its own snapshot and one for the next, and both meet by company and snapshot.
    A company whose rows name several counties, or none, counts under no county.
    """
    place = county_of(F.col("asukoha_ehak_tekstina"))
    counties = cleaned.where(F.col("registry_code").isNotNull()).groupBy("registry_code", "snapshot_date").agg(
        F.when(F.min(place) == F.max(place), F.min(place)).alias("county")
    )
    pairs = F.broadcast(listing_pairs(cleaned.select("snapshot_date").distinct(), "snapshot_date"))
    now = F.struct(F.col("snapshot_date").alias("day"), F.lit(True).alias("is_now"))
    then = F.struct(F.col("_next_listing").alias("day"), F.lit(False).alias("is_now"))
    sides = counties.join(pairs, "snapshot_date").select("registry_code", "county", F.inline(F.array(now, then)))
    both = sides.where(F.col("day").isNotNull()).groupBy("registry_code", "day").agg(
        F.max(F.when(F.col("is_now"), F.struct("county"))).alias("now"),
        F.max(F.when(~F.col("is_now"), F.struct("county"))).alias("then"),
    )
    here, there = F.col("now").isNotNull(), F.col("then").isNotNull()
    stayed = here & there & F.col("now.county").eqNullSafe(F.col("then.county"))
    arrival = F.when(here, F.struct(
        F.col("now.county").alias("county"), F.lit(1).alias("company"), (~there).cast("int").alias("new"),
        F.lit(0).alias("removed"), (there & ~stayed).cast("int").alias("moved_in"), F.lit(0).alias("moved_out"),
    ))
    departure = F.when(there & ~stayed, F.struct(
        F.col("then.county").alias("county"), F.lit(0).alias("company"), F.lit(0).alias("new"),
        (~here).cast("int").alias("removed"), F.lit(0).alias("moved_in"), here.cast("int").alias("moved_out"),
    ))
    steps = both.select("day", F.inline(F.array_compact(F.array(arrival, departure))))
    counts = ["company", "new", "removed", "moved_in", "moved_out"]
    totals = steps.groupBy(F.col("day").alias("snapshot_date"), "county").agg(
        *[F.sum(c).alias(f"{c}_count") for c in counts]
    )
    return totals.join(pairs.where(F.col("_prev_listing").isNotNull()), "snapshot_date").select(
        "snapshot_date", F.col("_prev_listing").alias("previous_date"), "county", *[f"{c}_count" for c in counts]
    )


# ----------------------------------------------------------------- notices
def notice_export_changes(current: DataFrame) -> DataFrame:
    """Notices added, removed, changed and unchanged per weekly export."""
    states = keyed_states(current, "number", "export_date", NOTICE_FIELDS)
    out = consecutive_changes(states, "number", "export_date")
    return out.select(
        "export_date", "previous_date",
        F.col("new_count").alias("added_count"), "removed_count", "changed_count", "unchanged_count",
    )


def notice_churn_by_sector(current: DataFrame) -> DataFrame:
    """Notices added and removed per activity area between consecutive exports.

    A notice's area in one export is the smallest normalised area among its
    rows there.  An added notice counts under its area in the new export, a
    removed one under its area in the export that last listed it.  One
    window per notice number finds both; the counts then aggregate per
    (export, area).
    """
    keyed = activity_columns(current.select("number", "export_date", "tegevusala", "tegevusala_liik", "lisainfo"))
    per = keyed.groupBy("number", "export_date").agg(F.min("activity_area").alias("activity_area"))
    dates = current.select("export_date").distinct()
    pairs = F.broadcast(listing_pairs(dates, "export_date"))
    by_key = Window.partitionBy("number").orderBy("export_date")
    seen = per.select(
        "number", "export_date", "activity_area",
        F.lag("export_date").over(by_key).alias("_prev_seen"),
        F.lead("export_date").over(by_key).alias("_next_seen"),
    ).join(pairs, "export_date")
    added = seen.where(
        F.col("_prev_listing").isNotNull() & ~F.col("_prev_seen").eqNullSafe(F.col("_prev_listing"))
    ).select("export_date", "activity_area", F.lit(1).alias("a"), F.lit(0).alias("r"))
    removed = seen.where(
        F.col("_next_listing").isNotNull() & ~F.col("_next_seen").eqNullSafe(F.col("_next_listing"))
    ).select(F.col("_next_listing").alias("export_date"), "activity_area", F.lit(0).alias("a"), F.lit(1).alias("r"))
    counts = added.unionByName(removed).groupBy("export_date", "activity_area").agg(
        F.sum("a").cast("bigint").alias("added_count"), F.sum("r").cast("bigint").alias("removed_count")
    )
    previous = pairs.select("export_date", F.col("_prev_listing").alias("previous_date"))
    return counts.join(previous, "export_date").select(
        "export_date", "previous_date", "activity_area", "added_count", "removed_count"
    )


def latest_export_date(current: DataFrame, on_or_before: dt.date | None = None) -> dt.date | None:
    """The newest export date (on or before a day, when given).

    A single aggregate over the narrow date column; only the date itself
    reaches the driver, and filtering on it afterwards lets the scan skip
    every other export's row groups.
    """
    dates = current.select("export_date")
    if on_or_before is not None:
        dates = dates.where(F.col("export_date") <= F.lit(on_or_before))
    return dates.agg(F.max("export_date")).first()[0]


def notices_as_of(current: DataFrame, as_of: dt.date) -> DataFrame:
    """The distinct rows of the latest export on or before ``as_of``."""
    day = latest_export_date(current, as_of)
    cols = ["export_date", *NOTICE_FIELDS]
    if day is None:
        return current.select(*cols).limit(0)
    return current.where(F.col("export_date") == F.lit(day)).select(*cols).distinct()


def late_deliveries(exports: DataFrame) -> DataFrame:
    """Every delivery with its arrival, flagged late or replaced.

    Deliveries are first reduced to one row each; the two flags are windows
    over that small table (one row per delivered file).
    """
    per = exports.groupBy("source_file", "delivery").agg(
        F.max("export_date").alias("export_date"),
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("row_count"),
    ).withColumn("_day", F.datediff("export_date", F.lit("1970-01-01")))
    later_files = Window.orderBy(F.col("_day").desc()).rangeBetween(Window.unboundedPreceding, -1)
    first_later = F.min("received_at").over(later_files)
    same_file = Window.partitionBy("source_file")
    return per.select(
        "source_file", "delivery", "export_date",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        "row_count",
        F.coalesce(first_later < F.col("received_at"), F.lit(False)).alias("is_late"),
        (F.max("received_at").over(same_file) > F.col("received_at")).alias("is_replaced"),
    )


def _newest_keyed(current: DataFrame) -> DataFrame:
    day = latest_export_date(current)
    rows = current.where(F.col("export_date") == F.lit(day)) if day is not None else current.limit(0)
    return rows.where(~is_missing("registrikood")).withColumn("registry_code", strip_ws("registrikood"))


def stale_active_notices(current: DataFrame) -> DataFrame:
    """Newest-export notices whose validity flag contradicts their end date."""
    rows = _newest_keyed(current)
    flag = F.lower(strip_ws("kehtiv"))
    kind = end_kind("kehtivuse_lopp")
    end = dated_end("kehtivuse_lopp")
    past = (kind == "dated") & (end < F.col("export_date"))
    running = (kind == "open") | ((kind == "dated") & (end >= F.col("export_date")))
    stale = ((flag == "aktiivne") & past) | ((flag == "kehtetu") & running)
    return rows.where(F.coalesce(stale, F.lit(False))).select(
        "number", "registry_code", "kehtiv", end.alias("valid_to"), "export_date"
    ).distinct()


def notice_name_mismatch(current: DataFrame, versions: DataFrame) -> DataFrame:
    """Newest-export notices naming their company differently from the
    company version in force on the export date.

    Each notice meets one row with all versions of its company, and a company with
    very many notices is spread over several tasks.
    """
    rows = _newest_keyed(current).select(
        "number", "registry_code", clean_cell("ettevotja_nimi").alias("notice_name"), "export_date"
    ).where(F.col("notice_name").isNotNull()).distinct()
    joined = spread_join(rows, version_ranges(versions, "company_name"), "registry_code", company_codes(keyed_rows(current)))
    started = F.filter("versions", lambda v: v["valid_from"] <= F.col("export_date").cast("timestamp_ntz"))
    named = joined.withColumn("started", started).withColumn("register_name", F.get("started", F.size("started") - 1)["company_name"])
    return named.where(F.col("notice_name") != F.col("register_name")).select(
        "number", "registry_code", "notice_name", "register_name"
    ).distinct()


def notice_history(current: DataFrame) -> DataFrame:
    """Every state of each notice with the first and last export of each run that lists it.

    A state is a distinct row over the nine notice fields.  Its exports are gathered
    in one aggregation, at most one entry per export; a run starts at an export whose
    predecessor lacks the state and ends at one whose successor does.
    """
    pairs = listing_pairs(current.select("export_date").distinct(), "export_date")
    listed = current.join(F.broadcast(pairs), "export_date").groupBy(*NOTICE_FIELDS).agg(
        F.array_sort(F.collect_set(F.struct("export_date", "_prev_listing", "_next_listing"))).alias("seen")
    )
    dates = F.col("seen.export_date")

    def edges(neighbour: str):
        alone = F.filter("seen", lambda x: ~F.coalesce(F.array_contains(dates, x[neighbour]), F.lit(False)))
        return F.transform(alone, lambda x: x["export_date"])

    runs = F.arrays_zip(edges("_prev_listing").alias("first_export"), edges("_next_listing").alias("last_export"))
    return listed.select(*NOTICE_FIELDS, F.inline(runs).alias("first_export", "last_export"))
