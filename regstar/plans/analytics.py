"""Business questions and KPIs over the star schema.

Notice counts are heavily skewed: one company can hold a large share of all
notices.  Queries therefore aggregate the accepted notices per company (and per
group column) first, which collapses a hot company to a handful of rows before
the shuffle, and only then keep known companies and join their attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstar.functions.dates import month_end_on_or_after, month_end_on_or_before
from regstar.functions.numbers import ratio_half_up
from regstar.plans.notices import with_company_version
from regstar.plans.register import DIM_COMPANY_COLUMNS
from regstar.plans.star import Star


def _as_of(as_of: dt.date | str | None) -> Column:
    """The report day; the current date when none is given."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def _expired(as_of: Column) -> Column:
    return (F.col("end_kind") == "dated") & (F.col("valid_to") < as_of)


def _in_force(day: Column) -> Column:
    started = F.col("valid_from") <= day
    running = (F.col("end_kind") == "open") | ((F.col("end_kind") == "dated") & (F.col("valid_to") >= day))
    return F.coalesce(started & running, F.lit(False))


def _duration() -> Column:
    return F.datediff("valid_to", "valid_from")


# ---------------------------------------------------------------- counts
def multi_sector_companies(star: Star) -> DataFrame:
    """Companies holding more than one notice and more than one activity member."""
    per_code = star.notice_candidates.groupBy("registry_code").agg(
        F.count_distinct("dim_activity_id").alias("members"), F.count(F.lit(1)).alias("notices")
    )
    hits = star.of_known_companies(per_code.where((F.col("members") > 1) & (F.col("notices") > 1)))
    return hits.agg(F.count(F.lit(1)).alias("company_count"))


def multi_area_companies(star: Star) -> DataFrame:
    """As :func:`multi_sector_companies`, counting distinct activity areas."""
    per_code = star.notice_candidates.groupBy("registry_code").agg(
        F.count_distinct("activity_area").alias("areas"), F.count(F.lit(1)).alias("notices")
    )
    hits = star.of_known_companies(per_code.where((F.col("areas") > 1) & (F.col("notices") > 1)))
    return hits.agg(F.count(F.lit(1)).alias("company_count"))


def same_year_registration(star: Star) -> DataFrame:
    """Companies with a notice starting in their first-registration year.

    The notice is joined to the company version its ``dim_companies_id``
    names.  Notices are first reduced to the distinct start days of each company.
    """
    starts = star.dated_notices.where(F.col("valid_from").isNotNull()).select("registry_code", "valid_from").distinct()
    keys = with_company_version(starts, star.dim_companies).select(
        "registry_code", "dim_companies_id", F.year("valid_from").alias("start_year")
    ).distinct()
    versions = star.dim_companies.select(
        F.col("id").alias("dim_companies_id"), F.year("initial_registration_date").alias("reg_year")
    )
    hits = keys.join(versions, "dim_companies_id").where(F.col("start_year") == F.col("reg_year"))
    return hits.agg(F.count_distinct("registry_code").alias("same_year_company_count"))


def terminated_companies(star: Star, as_of: dt.date | str | None = None) -> DataFrame:
    """Companies with at least one notice expired before ``as_of``."""
    day = _as_of(as_of)
    hits = star.of_known_companies(star.dated_notices.where(_expired(day)).select("registry_code").distinct())
    return hits.agg(F.count(F.lit(1)).alias("terminated_company_count"))


def avg_notice_duration(star: Star) -> DataFrame:
    """Mean days from start to end over notices with both dates."""
    agg = _durations(star, star.dated_notices).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return agg.select(ratio_half_up(F.col("s"), F.col("n")).alias("avg_notice_duration_days"))


def _durations(star: Star, notices: DataFrame, *group: str) -> DataFrame:
    """Count, sum, shortest and longest duration per (registry_code, *group) of known companies,
    over notices with both dates."""
    both = notices.where(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull())
    return star.of_known_companies(both.groupBy("registry_code", *group).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_duration().cast("long")).alias("s"),
        F.min(_duration()).alias("min_days"), F.max(_duration()).alias("max_days"),
    ))


def _latest_end(star: Star) -> DataFrame:
    open_end = F.lit(dt.date(9999, 12, 31))
    end = F.when(F.col("end_kind") == "open", open_end).when(F.col("end_kind") == "dated", F.col("valid_to"))
    return star.of_known_companies(
        star.dated_notices.groupBy("registry_code").agg(F.max(end).alias("latest_end"))
    )


def all_expired_share(star: Star, as_of: dt.date | str | None = None) -> DataFrame:
    """Percentage of companies with a notice whose every notice has expired."""
    day = _as_of(as_of)
    per_code = _latest_end(star)
    agg = per_code.agg(
        F.count_if(F.col("latest_end") < day).alias("expired"), F.count(F.lit(1)).alias("companies")
    )
    return agg.select(ratio_half_up(F.col("expired") * 100, F.col("companies")).alias("percentage_expired_companies"))


def expired_share(star: Star, as_of: dt.date | str | None = None) -> DataFrame:
    """KPI: percentage of companies with a notice holding an expired notice."""
    day = _as_of(as_of)
    per_code = star.of_known_companies(
        star.dated_notices.groupBy("registry_code").agg(F.max(_expired(day)).alias("any_expired"))
    )
    agg = per_code.agg(
        F.count_if(F.col("any_expired")).alias("expired"), F.count(F.lit(1)).alias("companies")
    )
    return agg.select(ratio_half_up(F.col("expired") * 100, F.col("companies")).alias("expired_company_pct"))


def notices_per_company(star: Star) -> DataFrame:
    """KPI: distinct notices per company holding at least one.

    Notice numbers are the fact's key, so a row count equals the distinct
    count and combines map-side even for the hottest company.
    """
    return star.of_known_companies(
        star.dated_notices.groupBy("registry_code").agg(F.count(F.lit(1)).alias("notice_count"))
    )


def notice_count_histogram(star: Star) -> DataFrame:
    """How many companies hold exactly n notices, per n."""
    return notices_per_company(star).groupBy("notice_count").agg(F.count(F.lit(1)).alias("company_count"))


def top_notice_holders(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` companies holding the most notices, with their current name.

    The ranking is a map-side top-k (``orderBy(...).limit``); only ``n`` rows
    meet the company names, so they are broadcast.  Every fact company has an
    open version, so the inner join keeps all ``n``.
    """
    top = notices_per_company(star).orderBy(F.desc("notice_count"), F.asc("registry_code")).limit(n)
    names = star.dim_companies.where(F.col("valid_to").isNull()).select("registry_code", "company_name")
    ranked = names.join(F.broadcast(top), "registry_code")
    order = Window.orderBy(F.desc("notice_count"), F.asc("registry_code"))
    return ranked.select(
        F.row_number().over(order).alias("rank"), "registry_code", "company_name", "notice_count"
    )


# --------------------------------------------------------------- trends
def sector_trends(star: Star) -> DataFrame:
    """Notices and distinct companies per activity area and start year."""
    per = _per_company(star, star.notice_candidates, "activity_area", F.year("valid_from").alias("start_year"))
    return per.groupBy("activity_area", "start_year").agg(
        F.sum("n").alias("notice_count"), F.count(F.lit(1)).alias("company_count")
    )


def _per_company(star: Star, notices: DataFrame, *group: Column | str) -> DataFrame:
    """Notice counts per (registry_code, *group) of known companies."""
    return star.of_known_companies(notices.groupBy("registry_code", *group).agg(F.count(F.lit(1)).alias("n")))


def regional_activity(star: Star) -> DataFrame:
    """Notices and distinct companies per county and activity area."""
    per = _per_company(star, star.notice_candidates, "activity_area").join(star.counties, "registry_code", "left")
    return per.groupBy("county", "activity_area").agg(
        F.sum("n").alias("notice_count"), F.count(F.lit(1)).alias("company_count")
    )


def regional_trends(star: Star) -> DataFrame:
    """Notices and distinct companies per county and notice start year."""
    years = _per_company(star, star.dated_notices, F.year("valid_from").alias("start_year"))
    per = years.join(star.counties, "registry_code", "left")
    return per.groupBy("county", "start_year").agg(
        F.sum("n").alias("notice_count"), F.count(F.lit(1)).alias("company_count")
    )


def top_sectors_by_county(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` activity areas with the most notices in each county.

    The window runs over the (county, area) aggregate, which has one row per
    pair, so no county can be hot.
    """
    counts = regional_activity(star).where(F.col("county").isNotNull())
    order = Window.partitionBy("county").orderBy(F.desc("notice_count"), F.asc_nulls_last("activity_area"))
    ranked = counts.select("county", F.row_number().over(order).alias("rank"), "activity_area", "notice_count")
    return ranked.where(F.col("rank") <= n)


def activity_profile(star: Star, as_of: dt.date | str | None = None) -> DataFrame:
    """Per company: notices, areas, first start and notices expired on ``as_of``."""
    day = _as_of(as_of)
    return star.of_known_companies(star.notice_candidates.groupBy("registry_code").agg(
        F.count(F.lit(1)).alias("notice_count"),
        F.count_distinct("activity_area").alias("sector_count"),
        F.min("valid_from").alias("first_start"),
        F.count_if(_expired(day)).alias("expired_count"),
    ))


def approx_distinct_companies_by_sector(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per activity area."""
    return _per_company(star, star.notice_candidates, "activity_area").groupBy("activity_area").agg(
        F.approx_count_distinct("registry_code", rsd).alias("approx_company_count")
    )


def approx_duration_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of durations per activity area.

    A company's equal durations come to the company join as one row with their count.
    """
    both = star.notice_candidates.where(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull())
    equal = _per_company(star, both, "activity_area", _duration().alias("days"))
    each = equal.select("activity_area", F.explode(F.array_repeat("days", F.col("n").cast("int"))).alias("days"))
    agg = each.groupBy("activity_area").agg(
        F.count(F.lit(1)).alias("notice_count"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "activity_area", "notice_count",
        F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days"),
    )


def notice_duration_by_sector(star: Star) -> DataFrame:
    """Count, mean, shortest and longest duration per activity area."""
    agg = _durations(star, star.notice_candidates, "activity_area").groupBy("activity_area").agg(
        F.sum("n").alias("notice_count"), F.sum("s").alias("s"),
        F.min("min_days").alias("min_days"), F.max("max_days").alias("max_days"),
    )
    return agg.select(
        "activity_area", "notice_count", ratio_half_up(F.col("s"), F.col("notice_count")).alias("avg_days"),
        "min_days", "max_days",
    )


def upcoming_expiries(star: Star, as_of: dt.date | str | None = None, horizon_days: int = 90) -> DataFrame:
    """Companies with dated notices ending in ``[as_of, as_of + horizon)``."""
    day = _as_of(as_of)
    soon = star.dated_notices.where(
        (F.col("end_kind") == "dated") & (F.col("valid_to") >= day) & (F.col("valid_to") < F.date_add(day, horizon_days))
    )
    return star.of_known_companies(soon.groupBy("registry_code").agg(
        F.count(F.lit(1)).alias("expiring_count"), F.min("valid_to").alias("first_expiry")
    ))


def active_notices_monthly(
    star: Star, first_month_end: dt.date | str = dt.date(2020, 1, 31), last_month_end: dt.date | str = dt.date(2024, 9, 30)
) -> DataFrame:
    """Notices in force at each month end per activity area.

    Each notice contributes +1 at the first month end it covers and -1 after
    the last one; per area the running sum over these change points gives
    the count, and each change point is expanded only up to the next one.
    The work grows with the notices, not with notices times months, and no
    calendar is cross-joined.
    """
    lo = F.lit(first_month_end).cast("date")
    hi = F.lit(last_month_end).cast("date")
    f = star.notice_candidates.where(
        F.col("valid_from").isNotNull() & F.col("end_kind").isin("open", "dated")
    )
    first = F.greatest(month_end_on_or_after(F.col("valid_from")), lo)
    last_end = F.when(F.col("end_kind") == "open", hi).otherwise(month_end_on_or_before(F.col("valid_to")))
    last = F.least(last_end, hi)
    spans = f.select("registry_code", "activity_area", first.alias("first"), last.alias("last"))
    # A company's notices over the same months come to the company join as one row.
    spans = _per_company(star, spans.where(F.col("first") <= F.col("last")), "activity_area", "first", "last")
    events = spans.select(
        "activity_area",
        F.explode(F.array(
            F.struct(F.col("first").alias("m"), F.col("n").alias("delta")),
            F.struct(F.last_day(F.add_months(F.col("last"), 1)).alias("m"), (-F.col("n")).alias("delta")),
        )).alias("e"),
    ).select("activity_area", "e.m", "e.delta")
    changes = events.groupBy("activity_area", "m").agg(F.sum("delta").alias("delta"))
    by_area = Window.partitionBy("activity_area").orderBy("m")
    running = changes.select(
        "activity_area", "m",
        F.sum("delta").over(by_area.rowsBetween(Window.unboundedPreceding, 0)).alias("active_count"),
        F.lead("m").over(by_area).alias("next_m"),
    ).where((F.col("active_count") > 0) & (F.col("m") <= hi))
    stop = F.least(F.coalesce(F.col("next_m"), F.last_day(F.add_months(hi, 1))), F.last_day(F.add_months(hi, 1)))
    months = F.sequence(F.lit(0), F.months_between(stop, F.col("m")).cast("int") - 1)
    expanded = running.select(
        "activity_area", "active_count", F.explode(months).alias("k"), "m"
    ).select(F.last_day(F.add_months("m", F.col("k"))).alias("month_end"), "activity_area", "active_count")
    return expanded.where(F.col("month_end") <= hi).select(
        "month_end", "activity_area", F.col("active_count").cast("bigint").alias("active_count")
    )


# ------------------------------------------------------ register × notices
def _company_states(star: Star) -> DataFrame:
    """Company fact with status code, legal form and county (one row per code)."""
    return star.fact_companies_wide.join(star.counties, "registry_code", "left")


def companies_by_county(star: Star) -> DataFrame:
    """Companies per county and current register status."""
    return _company_states(star).groupBy("county", "status_code").agg(F.count(F.lit(1)).alias("company_count"))


def companies_without_notices(star: Star, status_code: str = "R") -> DataFrame:
    """Registered companies holding no notice, per county."""
    holders = star.of_known_companies(star.dated_notices.select("registry_code").distinct())
    idle = _company_states(star).where(F.col("status_code") == status_code).join(holders, "registry_code", "left_anti")
    return idle.groupBy("county").agg(F.count(F.lit(1)).alias("company_count"))


def legal_form_activity(star: Star) -> DataFrame:
    """Per legal form: companies, those holding a notice, and their notices."""
    counts = notices_per_company(star)
    per = star.fact_companies_wide.select("registry_code", "legal_form").join(counts, "registry_code", "left")
    return per.groupBy("legal_form").agg(
        F.count(F.lit(1)).alias("company_count"),
        F.count("notice_count").alias("companies_with_notice"),
        F.coalesce(F.sum("notice_count"), F.lit(0)).cast("bigint").alias("notice_count"),
    )


def registrations_by_year(star: Star) -> DataFrame:
    """Companies per first-registration year and legal form."""
    versions = star.dim_companies.select(
        F.col("id").alias("dim_companies_id"), F.year("initial_registration_date").alias("registration_year")
    )
    per = star.fact_companies_wide.select("dim_companies_id", "legal_form").join(versions, "dim_companies_id", "left")
    return per.groupBy("registration_year", "legal_form").agg(F.count(F.lit(1)).alias("company_count"))


def first_notice_lag(star: Star) -> DataFrame:
    """Days from first registration to the start of the first notice."""
    first_start = star.dated_notices.where(F.col("valid_from").isNotNull()).groupBy("registry_code").agg(
        F.min("valid_from").alias("first_start")
    )
    first_version = star.dim_companies.groupBy("registry_code").agg(
        F.min(F.struct("valid_from", "initial_registration_date")).alias("v")
    ).select("registry_code", F.col("v.initial_registration_date").cast("date").alias("registration_date"))
    joined = first_start.join(first_version, "registry_code").where(F.col("registration_date").isNotNull())
    return joined.select(
        "registry_code", "registration_date", "first_start",
        F.datediff("first_start", "registration_date").alias("lag_days"),
    )


def inactive_companies_with_notices(
    star: Star, as_of: dt.date | str | None = None, statuses: tuple[str, ...] = ("L", "N", "K")
) -> DataFrame:
    """Companies in liquidation, bankruptcy or deleted that hold notices in force."""
    day = _as_of(as_of)
    live = star.of_known_companies(star.dated_notices.where(_in_force(day)).groupBy("registry_code").agg(
        F.count(F.lit(1)).alias("in_force_count")
    ))
    inactive = star.fact_companies_wide.where(F.col("status_code").isin(*statuses)).select("registry_code", "status_code")
    return inactive.join(live, "registry_code").select("registry_code", "status_code", "in_force_count")


def companies_as_of(star: Star, as_of: dt.datetime | str) -> DataFrame:
    """Each company's register state as of a moment, from the versions."""
    at = F.lit(as_of).cast("timestamp_ntz")
    d = star.dim_companies
    live = (d.valid_from <= at) & (d.valid_to.isNull() | (at < d.valid_to))
    return d.where(live).select(*DIM_COMPANY_COLUMNS)


def flatten_star(star: Star) -> DataFrame:
    """Every notice with its activity, its company at that time and the company's current state."""
    company = ["company_name", "vat_code", "initial_registration_date", "normalized_address"]
    notices = with_company_version(star.notice_candidates, star.dim_companies, *company, counted=star.company_codes)
    states = star.fact_companies_wide.join(star.dim_status.select("status_code", "status_name"), "status_code", "left")
    state = ["legal_form", "legal_form_subtype", "status_code", "status_name"]
    known = notices.where(F.col("dim_companies_id").isNotNull())
    return known.join(states.select("registry_code", *state), "registry_code", "left").select(
        "mtr_registry_code", "registry_code", "valid_from", "valid_to", "end_kind",
        "activity_area", "activity_type", "additional_info", *company, *state,
    )
