"""The star schema: five dimensions and two facts, built from the exports.

``Star`` assembles lazily defined DataFrames.  Nothing runs until an action;
every table is one logical plan over the source tables, so Catalyst prunes
columns and pushes filters down to the Parquet scans, and a query that uses
several tables shares their common sub-plans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar.plans import notices as N
from regstar.plans import register as R
from regstar.sources.exports import current_rows, notice_exports, register_snapshots

DIM_DATE_START = dt.date(1900, 1, 1)
DIM_DATE_END = dt.date(2100, 12, 31)


def date_members(spark: SparkSession, start: dt.date = DIM_DATE_START, end: dt.date = DIM_DATE_END) -> DataFrame:
    """The calendar dimension: one row per day, id ``yyyymmdd``.

    The day range is split into one slice per year before expanding, so the
    rows are generated in parallel rather than by one task.
    """
    years = spark.range(start.year, end.year + 1).select(F.col("id").cast("int").alias("y"))
    first = F.greatest(F.make_date("y", F.lit(1), F.lit(1)), F.lit(start))
    last = F.least(F.make_date("y", F.lit(12), F.lit(31)), F.lit(end))
    days = years.select(F.explode(F.sequence(first, last)).alias("d"))
    return days.select(
        (F.year("d") * 10000 + F.month("d") * 100 + F.dayofmonth("d")).cast("bigint").alias("id"),
        F.year("d").alias("year"), F.month("d").alias("month"), F.dayofmonth("d").alias("day"),
    )


class Star:
    """Lazily built star schema over notice exports and register snapshots."""

    def __init__(self, exports: DataFrame, register_rows: DataFrame):
        self.exports = exports
        self.register_rows = register_rows

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Star":
        return cls(notice_exports(spark, data_dir), register_snapshots(spark, data_dir))

    # register side -----------------------------------------------------
    @cached_property
    def cleaned_register(self) -> DataFrame:
        return R.clean_register(self.register_rows)

    @cached_property
    def register_states(self) -> DataFrame:
        return R.snapshot_states(self.cleaned_register)

    @cached_property
    def _versions(self) -> tuple[DataFrame, DataFrame]:
        return R.company_versions(self.register_states)

    @property
    def dim_companies(self) -> DataFrame:
        return self._versions[0]

    @property
    def company_conflicts(self) -> DataFrame:
        return self._versions[1]

    @cached_property
    def dim_legal(self) -> DataFrame:
        return R.legal_members(self.cleaned_register)

    @cached_property
    def dim_status(self) -> DataFrame:
        return R.status_members(self.cleaned_register)

    @cached_property
    def fact_companies_wide(self) -> DataFrame:
        """Company fact with its legal form, subtype and status values kept."""
        return R.company_facts(self.register_states, self.dim_companies)

    @property
    def fact_companies(self) -> DataFrame:
        return self.fact_companies_wide.select(
            "fact_company_id", "registry_code", "dim_companies_id", "dim_legal_form_id", "dim_status_id"
        )

    @cached_property
    def counties(self) -> DataFrame:
        return R.company_counties(self.register_states)

    def of_known_companies(self, per_company: DataFrame) -> DataFrame:
        """Rows whose registry code has a company version.

        Reports aggregate notices per company before this join, so a company with a
        large share of all notices comes to it as a few rows.  Versions themselves aren't
        built for this: a code has one as soon as one of its snapshots agrees.
        """
        return per_company.join(R.versioned_codes(self.register_states), "registry_code", "left_semi")

    # notice side -------------------------------------------------------
    @cached_property
    def current_exports(self) -> DataFrame:
        return current_rows(self.exports)

    @property
    def company_codes(self) -> DataFrame:
        """The registry code of every current export row, to find companies with very many notices."""
        return N.company_codes(N.keyed_rows(self.current_exports))

    @cached_property
    def listings(self) -> DataFrame:
        return N.latest_listings(N.keyed_rows(self.current_exports))

    @cached_property
    def dated_notices(self) -> DataFrame:
        """Accepted notices of any company, known or not, without activity members."""
        return N.dated_notices(self.listings)

    @cached_property
    def notice_candidates(self) -> DataFrame:
        """Accepted notices of any company, known or not, with activity members."""
        return N.notice_candidates(self.dated_notices, N.area_spellings(self.current_exports))

    @cached_property
    def dim_activity(self) -> DataFrame:
        return N.activity_members(self.notice_candidates)

    @cached_property
    def _facts(self) -> tuple[DataFrame, DataFrame]:
        return N.notice_facts(self.notice_candidates, self.dim_companies, self.company_codes)

    @property
    def fact_mtr_wide(self) -> DataFrame:
        """Notice fact with its activity area and type kept, for reports."""
        return self._facts[0]

    @property
    def fact_mtr(self) -> DataFrame:
        return self.fact_mtr_wide.select(*N.FACT_MTR_COLUMNS)

    @property
    def notice_rejects(self) -> DataFrame:
        return N.conflict_rejects(self.listings).unionByName(self._facts[1])

    def table(self, name: str) -> DataFrame:
        """A dimension or fact by its name."""
        return self.dim_date() if name == "dim_date" else getattr(self, name)

    def dim_date(self, spark: SparkSession | None = None) -> DataFrame:
        return date_members(spark or self.exports.sparkSession)
