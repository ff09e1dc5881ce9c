"""Entry points: one function per report or job, called as ``f(spark, data_dir)``.

``data_dir`` is the folder holding the export tables as Parquet
(``register_rows``, ``register_lines``, ``mtr_export_rows``,
``mtr_raw_lines``).  Each function returns a DataFrame; jobs that write
tables do so under the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote.

Reports that depend on a day take ``as_of``.  Its default is
:data:`REPORT_DAY`, a fixed day, so that a report is repeatable; pass
``as_of=None`` to report on the current date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar import jobs, weekly
from regstar.plans import analytics as A
from regstar.plans import coverage as C
from regstar.plans import history as H
from regstar.plans import integrity as S
from regstar.plans import ingest as I
from regstar.plans import patterns as P
from regstar.plans import quality as Q
from regstar.plans.star import Star
from regstar.session import run_dir
from regstar.plans.register import DIM_COMPANY_COLUMNS
from regstar.sources.exports import notice_exports, notice_raw_lines, register_lines, register_snapshots
from regstar.streaming.register import merge_new_snapshots
from regstar.tables import Tables

# Fixed reporting day: the day after the last monthly register snapshot.
REPORT_DAY = dt.date(2024, 10, 1)
# Moment of the register state returned by ``companies_as_of`` by default.
STATE_MOMENT = dt.datetime(2024, 8, 15)
# Day of the notice register returned by ``notices_as_of`` by default.
NOTICE_DAY = dt.date(2024, 9, 5)
# What arrived before this moment fills the star that ``refresh_stored_star`` then refreshes.
FIRST_UNTIL = dt.datetime(2024, 9, 10)


def _star(spark: SparkSession, data_dir: str) -> Star:
    return Star.from_tables(spark, data_dir)


def _tables(spark: SparkSession, job: str, base: str | None) -> Tables:
    """The tables kept under ``base``, or under a new folder of the shared storage."""
    return Tables(spark, base or run_dir(spark, job))


# ----------------------------------------------------------------- star
def build_dim_companies(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Store the company dimension and the conflicts it leaves out."""
    return jobs.build_dim_companies(_star(spark, data_dir), _tables(spark, "dim_companies", base))


def build_dim_legal(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    return jobs.grow_dimension(_star(spark, data_dir), "dim_legal", _tables(spark, "dim_legal", base))


def build_dim_status(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    return jobs.grow_dimension(_star(spark, data_dir), "dim_status", _tables(spark, "dim_status", base))


def build_dim_activity(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    return jobs.grow_dimension(_star(spark, data_dir), "dim_activity", _tables(spark, "dim_activity", base))


def build_fact_mtr(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Store the notice fact, and the notices it rejects with a reason."""
    return jobs.build_fact_mtr(_star(spark, data_dir), _tables(spark, "fact_mtr", base))


def build_fact_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).fact_companies


def companies_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = STATE_MOMENT) -> DataFrame:
    return A.companies_as_of(_star(spark, data_dir), as_of)


# ------------------------------------------------------------- analytics
def multi_sector_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.multi_sector_companies(_star(spark, data_dir))


def multi_area_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.multi_area_companies(_star(spark, data_dir))


def same_year_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.same_year_registration(_star(spark, data_dir))


def terminated_companies(spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_DAY) -> DataFrame:
    return A.terminated_companies(_star(spark, data_dir), as_of)


def avg_notice_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.avg_notice_duration(_star(spark, data_dir))


def all_expired_share(spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_DAY) -> DataFrame:
    return A.all_expired_share(_star(spark, data_dir), as_of)


def expired_share(spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_DAY) -> DataFrame:
    return A.expired_share(_star(spark, data_dir), as_of)


def notices_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.notices_per_company(_star(spark, data_dir))


def notice_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.notice_count_histogram(_star(spark, data_dir))


def top_notice_holders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return A.top_notice_holders(_star(spark, data_dir), n)


def sector_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sector_trends(_star(spark, data_dir))


def regional_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.regional_activity(_star(spark, data_dir))


def regional_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.regional_trends(_star(spark, data_dir))


def top_sectors_by_county(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return A.top_sectors_by_county(_star(spark, data_dir), n)


def activity_profile(spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_DAY) -> DataFrame:
    return A.activity_profile(_star(spark, data_dir), as_of)


def approx_distinct_companies_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_companies_by_sector(_star(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_duration_quantiles(_star(spark, data_dir))


def notice_duration_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.notice_duration_by_sector(_star(spark, data_dir))


def upcoming_expiries(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_DAY, horizon_days: int = 90
) -> DataFrame:
    return A.upcoming_expiries(_star(spark, data_dir), as_of, horizon_days)


def active_notices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.active_notices_monthly(_star(spark, data_dir))


def companies_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.companies_by_county(_star(spark, data_dir))


def companies_without_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.companies_without_notices(_star(spark, data_dir))


def legal_form_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.legal_form_activity(_star(spark, data_dir))


def registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.registrations_by_year(_star(spark, data_dir))


def first_notice_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_notice_lag(_star(spark, data_dir))


def inactive_companies_with_notices(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_DAY
) -> DataFrame:
    return A.inactive_companies_with_notices(_star(spark, data_dir), as_of)


# ------------------------------------------------------------- ingestion
def _register_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_lines(spark, data_dir)


def clean_register_export(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Write the clean CSV of every register file under ``base/clean_register`` and return its rows."""
    lines = _register_lines(spark, data_dir)
    jobs.clean_register_export(lines, f"{base or run_dir(spark, 'clean_register_export')}/clean_register")
    return I.clean_register_export(lines)


def register_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.register_line_rejects(_register_lines(spark, data_dir))


def load_register_seed(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Replace the seed table ``base/seed``; files whose header isn't the declared one are refused by name."""
    return jobs.load_register_seed(_register_lines(spark, data_dir), f"{base or run_dir(spark, 'register_seed')}/seed")


def load_company_register(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Append the typed rows of all register files to the company table ``base/companies`` and return that."""
    return jobs.load_company_register(_register_lines(spark, data_dir), f"{base or run_dir(spark, 'company_register')}/companies")


def validate_notice_export(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Write a dated snapshot of each file's valid rows under ``base/snapshots``, report the others in
    ``base/rejected_notice_rows`` (their count per file and five of them) and return the valid rows."""
    raw, base = notice_raw_lines(spark, data_dir), base or run_dir(spark, "validate_notice_export")
    jobs.validate_notice_export(raw, f"{base}/snapshots").write.mode("overwrite").parquet(f"{base}/rejected_notice_rows")
    return I.validate_notice_export(raw)


def raw_notice_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.raw_notice_line_rejects(notice_raw_lines(spark, data_dir))


def scan_notices_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.scan_notices_inferred(notice_raw_lines(spark, data_dir))


def load_bronze_notices(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Load every file's latest delivery into the table ``bronze``, in place of its earlier rows."""
    tables = _tables(spark, "bronze", base)
    jobs.load_bronze(notice_exports(spark, data_dir), tables, dt.date.today())
    return tables.read("bronze").select(*I.BRONZE_COLUMNS)


def build_silver_notices(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Load bronze and replace the table ``silver``."""
    tables = _tables(spark, "silver", base)
    jobs.load_bronze(notice_exports(spark, data_dir), tables, dt.date.today())
    return jobs.build_silver(tables)


def bronze_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.bronze_file_counts(I.load_bronze_notices(notice_exports(spark, data_dir)))


def silver_unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.silver_unique_violations(I.build_silver_notices(I.load_bronze_notices(notice_exports(spark, data_dir))))


def weekly_refresh(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Load bronze, rebuild silver (both written under the shared folder) and
    return silver's three data tests."""
    return jobs.weekly_refresh(spark, notice_exports(spark, data_dir), run_dir(spark, "weekly_refresh"),
                               run_date or dt.date.today())


def missing_key_report(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Count rejected rows per delivered file, and write five of each under ``base/rejected_samples``."""
    exports = notice_exports(spark, data_dir)
    path = f"{base or run_dir(spark, 'missing_key_report')}/rejected_samples"
    I.missing_key_samples(exports).write.mode("overwrite").parquet(path)
    return I.missing_key_report(exports)


# ----------------------------------------------------------- data quality
def invalid_vat_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.invalid_vat_codes(_star(spark, data_dir).cleaned_register)


def malformed_registry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.malformed_registry_codes(_star(spark, data_dir).current_exports)


def duplicate_notice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_notice_numbers(_star(spark, data_dir).current_exports)


def orphan_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    return Q.orphan_notices(star.current_exports, star.cleaned_register)


def date_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.date_parse_quality(_star(spark, data_dir).current_exports)


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    return Q.overlong_values(star.cleaned_register, star.listings.where(~F.col("is_conflict")))


def conflicting_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conflicting_register_rows(_star(spark, data_dir).cleaned_register)


def activity_area_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.activity_area_variants(_star(spark, data_dir).current_exports)


# ---------------------------------------------------------- change history
def register_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.register_snapshot_changes(_star(spark, data_dir).cleaned_register)


def company_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.company_name_changes(_star(spark, data_dir).cleaned_register)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.status_transitions(_star(spark, data_dir).cleaned_register)


def notice_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.notice_export_changes(_star(spark, data_dir).current_exports)


def notices_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = NOTICE_DAY) -> DataFrame:
    return H.notices_as_of(_star(spark, data_dir).current_exports, as_of)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.late_deliveries(notice_exports(spark, data_dir))


def stale_active_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.stale_active_notices(_star(spark, data_dir).current_exports)


def notice_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    return H.notice_name_mismatch(star.current_exports, star.dim_companies)


# ------------------------------------------------------------- star jobs
def star_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star under a new folder of the shared storage and check its declared keys there."""
    tables = _tables(spark, "star_integrity", None)
    tables.switch(jobs.write_star(_star(spark, data_dir), tables))
    return S.star_integrity_checks(tables.read)


def refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the whole star schema under a new folder in the shared storage and
    return each table's row count."""
    return jobs.refresh_star(_star(spark, data_dir), run_dir(spark, "refresh_star"))


def upsert_dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the register snapshots one file at a time, in arrival order, into
    a company dimension kept under the shared folder; return the result."""
    rows = register_snapshots(spark, data_dir)
    return merge_new_snapshots(spark, rows, run_dir(spark, "upsert_dim_companies")).select(
        *DIM_COMPANY_COLUMNS
    )


def notice_churn_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.notice_churn_by_sector(_star(spark, data_dir).current_exports)


# -------------------------------------------------------------- patterns
def notice_survival(spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_DAY) -> DataFrame:
    return P.notice_survival(_star(spark, data_dir), as_of)


def activity_area_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.activity_area_pairs(_star(spark, data_dir))


def company_notice_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.company_notice_timeline(_star(spark, data_dir).current_exports)


def county_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.county_churn(_star(spark, data_dir).cleaned_register)


def implausible_notice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    return Q.implausible_notice_dates(star.dated_notices, star.dim_companies, counted=star.company_codes)


def flatten_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.flatten_star(_star(spark, data_dir))


def recover_registry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _star(spark, data_dir)
    return Q.recovered_registry_codes(star.current_exports, star.cleaned_register)


# ------------------------------------------------------- from files to tables
def build_notice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all notices under the shared folder and return it."""
    history = H.notice_history(_star(spark, data_dir).current_exports)
    return jobs.write_notice_history(history, run_dir(spark, "notice_history"))


def raw_files_to_silver(spark: SparkSession, data_dir: str, base: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Validate raw notice files and load them through bronze to silver.

    Tables go under ``base``, where a later run finds them; by default a new folder.
    """
    base = base or run_dir(spark, "raw_files_to_silver")
    return jobs.raw_files_to_silver(notice_raw_lines(spark, data_dir), base, run_date or dt.date.today())


def raw_files_to_star(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Bring raw register and notice files into the star, on top of all earlier data."""
    lines, raw = register_lines(spark, data_dir), notice_raw_lines(spark, data_dir)
    return jobs.raw_files_to_star(lines, raw, _star(spark, data_dir), base or run_dir(spark, "raw_files_to_star"))


def refresh_stored_star(
    spark: SparkSession, data_dir: str, base: str | None = None, first_until: dt.datetime = FIRST_UNTIL
) -> DataFrame:
    """Fill a star from what arrived before ``first_until``, refresh it with everything and count what changed."""
    base, everything = base or run_dir(spark, "stored_star"), _star(spark, data_dir)
    early = F.col("received_at") < F.lit(first_until.isoformat(" ")).cast("timestamp_ntz")
    jobs.refresh_star(Star(everything.exports.where(early), everything.register_rows.where(early)), base)
    return jobs.refresh_stored_star(everything, base, run_dir(spark, "stored_star_report"))


# ------------------------------------------------------------- weekly operation
def catch_up_weekly_runs(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Catch up on all weekly runs and return their log.

    This takes two sittings: the first ends after four steps, between bronze and silver of
    the second run, and the second goes on from there.
    """
    tables = _tables(spark, "weekly_runs", base)
    weekly.catch_up(notice_exports(spark, data_dir), tables, max_steps=4)
    return weekly.catch_up(notice_exports(spark, data_dir), tables)


def withdraw_export(
    spark: SparkSession, data_dir: str, source_file: str = "MTR_2024-09-29.csv", base: str | None = None
) -> DataFrame:
    """Store bronze, silver and the star, take one notice file back out and return the notices that changed."""
    star, tables = _star(spark, data_dir), _tables(spark, "withdraw_export", base)
    jobs.load_bronze(star.exports, tables, dt.date.today())
    jobs.build_silver(tables)
    tables.switch(jobs.write_star(star, tables))
    return weekly.withdraw_export(_star(spark, data_dir), source_file, tables)


# ------------------------------------------------------------ whole companies
def kpis_by_slice(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = REPORT_DAY, path: str | None = None
) -> DataFrame:
    """Write both KPIs of every slice as a table, by default to a new folder, and return it."""
    path = path or run_dir(spark, "kpis_by_slice")
    C.kpis_by_slice(_star(spark, data_dir), as_of).write.parquet(path)
    return spark.read.parquet(path)


def activity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.activity_periods(_star(spark, data_dir))


def company_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the documents of all companies, by default to a new folder, and return them."""
    return C.write_documents(C.company_documents(_star(spark, data_dir)), path or run_dir(spark, "company_documents"))
