"""Patterns in the notices of companies: lifetimes, combined areas, changing activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstar.functions.dates import dated_end, end_kind, parse_date_text
from regstar.functions.text import strip_ws
from regstar.plans.notices import activity_columns, keyed_rows
from regstar.plans.star import Star


def notice_survival(star: Star, as_of: dt.date | str | None = None) -> DataFrame:
    """Kaplan-Meier estimate of how long notices last, per activity area.

    A notice still in force on ``as_of`` counts as at risk up to its present age.
    The windows run over one row per area and lifetime in days, not over notices.
    """
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    start, end, kind = F.col("valid_from"), F.col("valid_to"), F.col("end_kind")
    ended = F.coalesce((kind == "dated") & (end < day), F.lit(False))
    spans = star.notice_candidates.where(
        (start <= day) & ((kind == "open") | ((kind == "dated") & (end >= start)))
    ).select(
        "registry_code", "activity_area", ended.alias("ended"),
        F.datediff(F.when(ended, end).otherwise(day), start).alias("lifetime_days"),
    )
    per_company = spans.groupBy("registry_code", "activity_area", "lifetime_days").agg(
        F.count(F.lit(1)).alias("notices"), F.count_if("ended").alias("ended")
    )
    lifetimes = star.of_known_companies(per_company).groupBy("activity_area", "lifetime_days").agg(
        F.sum("notices").alias("notices"), F.sum("ended").alias("ended_count")
    )
    by_area = Window.partitionBy("activity_area")
    longest_first = by_area.orderBy(F.desc("lifetime_days")).rowsBetween(Window.unboundedPreceding, 0)
    shortest_first = by_area.orderBy("lifetime_days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lifetimes.withColumn("at_risk", F.sum("notices").over(longest_first)).where("ended_count > 0")
    surviving = F.product(1 - F.col("ended_count") / F.col("at_risk")).over(shortest_first)
    return at_risk.select(
        "activity_area", "lifetime_days", "at_risk", "ended_count", surviving.alias("survival")
    )


def activity_area_pairs(star: Star) -> DataFrame:
    """Pairs of areas that companies hold together, with their lift over chance.

    Companies with the same set of areas are counted first, so pairs are formed once
    per distinct set.  A set holds at most the area vocabulary.
    """
    held = star.notice_candidates.where(F.col("activity_area").isNotNull()).select("registry_code", "activity_area")
    areas = star.of_known_companies(held.distinct()).groupBy("registry_code").agg(
        F.array_sort(F.collect_set("activity_area")).alias("areas")
    )
    sets = areas.groupBy("areas").agg(F.count(F.lit(1)).alias("companies"))
    holders = sets.select(F.explode("areas").alias("area"), "companies").groupBy("area").agg(
        F.sum("companies").alias("holders")
    )
    later = F.transform(
        "areas",
        lambda a, i: F.transform(
            F.slice("areas", i + 2, F.size("areas")), lambda b: F.struct(a.alias("area_a"), b.alias("area_b"))
        ),
    )
    pairs = sets.select(F.inline(F.flatten(later)), "companies").groupBy("area_a", "area_b").agg(
        F.sum("companies").alias("company_count")
    )
    everyone = sets.agg(F.sum("companies")).scalar()
    first = holders.select(F.col("area").alias("area_a"), F.col("holders").alias("holders_a"))
    second = holders.select(F.col("area").alias("area_b"), F.col("holders").alias("holders_b"))
    lift = F.col("company_count") * everyone / (F.col("holders_a") * F.col("holders_b"))
    return pairs.join(first, "area_a").join(second, "area_b").select(
        "area_a", "area_b", "company_count", lift.alias("lift")
    )


def company_notice_timeline(current: DataFrame) -> DataFrame:
    """Per company and weekly export, the notices in force and the areas they cover.

    Every company of any export has a row for every export.  Notices are reduced to one
    row per number before they are counted per company.
    """
    day = F.col("export_date")
    end, kind = dated_end("kehtivuse_lopp"), end_kind("kehtivuse_lopp")
    running = (parse_date_text("kehtivuse_algus") <= day) & ((kind == "open") | ((kind == "dated") & (end >= day)))
    keyed = keyed_rows(current).withColumn("registry_code", strip_ws("registrikood"))
    in_force = activity_columns(keyed.where(running).select(
        "registry_code", "export_date", "number", "tegevusala", "tegevusala_liik", "lisainfo"
    ))
    key = ["registry_code", "export_date"]
    counts = in_force.select(*key, "number").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("notices"))
    areas = in_force.groupBy(*key).agg(F.array_sort(F.collect_set("activity_area")).alias("areas"))
    # One date per weekly export: a short list, made once and given to every company.
    exports = current.agg(F.collect_set("export_date")).scalar()
    calendar = keyed.select("registry_code").distinct().select("registry_code", F.explode(exports).alias("export_date"))
    return calendar.join(counts, key, "left").join(areas, key, "left").select(
        *key,
        F.coalesce("notices", F.lit(0)).cast("bigint").alias("notice_count"),
        F.coalesce("areas", F.array().cast("array<string>")).alias("activity_areas"),
    )
