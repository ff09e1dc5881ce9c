"""Operators over full listings: consecutive-listing pairs and key-state diffs.

A full listing (a register snapshot, a weekly export) names every key it
knows.  What changed between two consecutive listings is found from each
key's state in both: one aggregation builds a state per (key, listing), a
single window partitioned by key finds the key's previous and next
appearance, and a table with one row per listing date tells whether that
appearance was in the adjacent listing.  Only the state rows are shuffled,
once, by key; no listing is joined to another listing, and no key pairs
with more than its own appearances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listing_pairs(dates: DataFrame, date: str) -> DataFrame:
    """Each listing date with the previous and next listing date.

    ``dates`` holds one row per listing, so the window without partitioning
    sorts only as many rows as there are listings.
    """
    order = Window.orderBy(date)
    return dates.select(
        date,
        F.lag(date).over(order).alias("_prev_listing"),
        F.lead(date).over(order).alias("_next_listing"),
    )


def keyed_states(rows: DataFrame, key: str, date: str, fields: list[str]) -> DataFrame:
    """One row per (key, date): the sorted set of distinct rows over ``fields``."""
    return rows.groupBy(key, date).agg(
        F.array_sort(F.collect_set(F.struct(*fields))).alias("state")
    )


def consecutive_changes(states: DataFrame, key: str, date: str) -> DataFrame:
    """Counts per listing of keys new, removed, changed and unchanged since the
    previous listing.  ``states`` has one row per (key, date) with ``state``."""
    dates = states.select(date).distinct()
    pairs = F.broadcast(listing_pairs(dates, date))
    by_key = Window.partitionBy(key).orderBy(date)
    seen = states.select(
        key, date, "state",
        F.lag(date).over(by_key).alias("_prev_seen"),
        F.lag("state").over(by_key).alias("_prev_state"),
        F.lead(date).over(by_key).alias("_next_seen"),
    ).join(pairs, date)
    in_prev = F.col("_prev_seen").eqNullSafe(F.col("_prev_listing")) & F.col("_prev_listing").isNotNull()
    same = F.col("state") == F.col("_prev_state")
    here = seen.where(F.col("_prev_listing").isNotNull()).groupBy(date).agg(
        F.count_if(~in_prev).alias("new_count"),
        F.count_if(in_prev & ~same).alias("changed_count"),
        F.count_if(in_prev & same).alias("unchanged_count"),
    )
    gone = seen.where(
        F.col("_next_listing").isNotNull() & ~F.col("_next_seen").eqNullSafe(F.col("_next_listing"))
    ).groupBy(F.col("_next_listing").alias(date)).agg(F.count(F.lit(1)).alias("removed_count"))
    listed = pairs.where(F.col("_prev_listing").isNotNull())
    out = listed.join(here, date, "left").join(gone, date, "left")
    counts = ["new_count", "removed_count", "changed_count", "unchanged_count"]
    return out.select(
        date, F.col("_prev_listing").alias("previous_date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
