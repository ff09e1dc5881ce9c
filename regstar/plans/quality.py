"""Data-quality reports over the register snapshots and notice exports.

Each report is one aggregation keyed by what it reports on (a file, a code,
a value), so partial aggregation collapses repeated rows map-side and the
hot company of the notices reaches the shuffle as a handful of partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstar.functions.dates import end_kind, parse_date_text
from regstar.functions.text import clean_cell, is_missing, strip_ws
from regstar.plans.notices import activity_columns, with_company_version
from regstar.plans.star import DIM_DATE_END, DIM_DATE_START
from regstar.sources.exports import NOTICE_FIELDS, REGISTER_FIELDS

# Patterns end in \z, since $ would also accept a final line break.
# Valid VAT number: 'EE' and nine ASCII digits, case-sensitive.
VAT_PATTERN = r"^EE[0-9]{9}\z"
# Valid registry code: exactly eight ASCII digits.
CODE_PATTERN = r"^[0-9]{8}\z"

# Declared text limits of the star schema: (table, column) -> characters.
TEXT_LIMITS = {
    ("dim_companies", "company_name"): 255,
    ("dim_companies", "registry_code"): 20,
    ("dim_companies", "vat_code"): 20,
    ("dim_companies", "normalized_address"): 500,
    ("dim_companies", "postal_code"): 10,
    ("dim_companies", "adr_id"): 50,
    ("fact_mtr", "mtr_registry_code"): 50,
    ("dim_activity", "activity_area"): 255,
    ("dim_activity", "activity_type"): 100,
}


def invalid_vat_codes(cleaned: DataFrame) -> DataFrame:
    """Cleaned VAT numbers that are not 'EE' and nine digits, per code."""
    bad = cleaned.where(F.col("vat_code").isNotNull() & ~F.col("vat_code").rlike(VAT_PATTERN))
    return bad.groupBy("registry_code", "vat_code").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count(F.lit(1)).alias("row_count"),
    )


def malformed_registry_codes(current: DataFrame) -> DataFrame:
    """Raw notice registry codes that are not exactly eight digits."""
    code = F.col("registrikood")
    bad = current.where(code.isNull() | ~code.rlike(CODE_PATTERN))
    per = bad.groupBy(code.alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return per.select("raw_value", "row_count", strip_ws("raw_value").rlike(CODE_PATTERN).alias("trimmed_ok"))


def duplicate_notice_numbers(current: DataFrame) -> DataFrame:
    """Numbers listed more than once in one file, with their distinct rows.

    Distinct rows are counted over a struct of the nine fields, so NULLs in
    the same places compare equal.
    """
    row = F.struct(*NOTICE_FIELDS)
    per = current.groupBy("source_file", "number").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(row).alias("distinct_count")
    )
    return per.where(F.col("row_count") > 1)


def orphan_notices(current: DataFrame, cleaned_register: DataFrame) -> DataFrame:
    """Trimmed notice codes that no register snapshot lists.

    The notice side is reduced to one row per code before the anti join, so
    the hot company's rows never reach the join.
    """
    keyed = current.where(~is_missing("registrikood")).select(
        strip_ws("registrikood").alias("registry_code"), "number", "export_date"
    )
    per = keyed.groupBy("registry_code").agg(
        F.count_distinct("number").alias("notice_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("export_date").alias("first_export"),
        F.max("export_date").alias("last_export"),
    )
    known = cleaned_register.where(F.col("registry_code").isNotNull()).select("registry_code").distinct()
    return per.join(known, "registry_code", "left_anti")


def date_parse_quality(current: DataFrame) -> DataFrame:
    """Per source file: start dates that do not parse, and end kinds."""
    kind = end_kind("kehtivuse_lopp")
    return current.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(parse_date_text("kehtivuse_algus").isNull()).alias("start_unknown"),
        F.count_if(kind == "open").alias("end_open"),
        F.count_if(kind == "dated").alias("end_dated"),
        F.count_if(kind == "unknown").alias("end_unknown"),
    )


def _limit_violations(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """(table, column, value) triples of values over their declared limit, in one pass."""
    cells = F.array(*(
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(TEXT_LIMITS[t, c]).alias("limit"))
        for t, c in columns
    ))
    return df.select(F.inline(F.filter(cells, lambda cell: F.char_length(cell["value"]) > cell["limit"]))).drop("limit")


def overlong_values(cleaned_register: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct values longer than the star schema's declared text limits.

    ``listings`` are the notice rows the notice fact is built from.
    """
    of_companies = [place for place in TEXT_LIMITS if place[0] == "dim_companies"]
    notices = activity_columns(listings.select(F.col("number").alias("mtr_registry_code"), "tegevusala", "tegevusala_liik", "lisainfo"))
    others = [place for place in TEXT_LIMITS if place not in of_companies]
    values = _limit_violations(cleaned_register, of_companies).unionByName(_limit_violations(notices, others)).distinct()
    return values.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("violation_count"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )


def conflicting_register_rows(cleaned: DataFrame) -> DataFrame:
    """(snapshot, code) pairs listed with different cleaned content."""
    row = F.struct(*REGISTER_FIELDS)
    per = cleaned.where(F.col("registry_code").isNotNull()).groupBy("snapshot_date", "registry_code").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(row).alias("distinct_count")
    )
    return per.where(F.col("distinct_count") > 1)


def activity_area_variants(current: DataFrame) -> DataFrame:
    """Raw activity-area spellings whose normalised form has other spellings.

    Raw values are first reduced to one row per spelling, so normalisation
    (the one Python step, NFC) runs once per distinct spelling, not per row.
    """
    spellings = current.where(F.col("tegevusala").isNotNull()).groupBy(
        F.col("tegevusala")
    ).agg(F.count(F.lit(1)).alias("row_count"))
    normal = activity_columns(spellings.select(
        "tegevusala", "row_count", F.lit(None).cast("string").alias("tegevusala_liik"),
        F.lit(None).cast("string").alias("lisainfo"),
    )).select("activity_area", F.col("tegevusala").alias("raw_value"), "row_count")
    shared = normal.groupBy("activity_area").agg(F.count(F.lit(1)).alias("spellings")).where(
        F.col("spellings") > 1
    ).select("activity_area")
    return normal.join(shared, "activity_area", "left_semi")


def implausible_notice_dates(
    notices: DataFrame, versions: DataFrame, first_year: int = DIM_DATE_START.year, last_year: int = DIM_DATE_END.year,
    counted: DataFrame | None = None,
) -> DataFrame:
    """One row per notice and problem with its dates.

    The calendar must hold both dates, the end may not precede the start, and the start
    may not precede the company's first registration.  Missing dates are no problem.
    """
    dated = with_company_version(notices, versions, "initial_registration_date", counted=counted).where(
        F.col("dim_companies_id").isNotNull()
    ).withColumn("registration_date", F.col("initial_registration_date").cast("date"))
    start, end = F.col("valid_from"), F.col("valid_to")
    outside = [~F.year(d).between(first_year, last_year) for d in (start, end)]
    problems = F.array_compact(F.array(
        F.when(outside[0] | outside[1], "outside_calendar"),
        F.when(end < start, "end_before_start"),
        F.when(start < F.col("registration_date"), "before_registration"),
    ))
    return dated.select(
        "mtr_registry_code", F.explode(problems).alias("problem"),
        "registry_code", "valid_from", "valid_to", "registration_date",
    )


def _only_code(rows: DataFrame, key: str, alias: str) -> DataFrame:
    """Each ``key`` whose rows all have one registry code, with that code."""
    codes = rows.groupBy(key).agg(F.min("registry_code").alias(alias), F.max("registry_code").alias("_last"))
    return codes.where(F.col(alias) == F.col("_last")).drop("_last")


def recovered_registry_codes(current: DataFrame, cleaned_register: DataFrame) -> DataFrame:
    """Notices without a registry code, with the code that their other listings or their company's name give.

    A number listed elsewhere with exactly one code takes that one; otherwise a name
    that exactly one company has ever had, ignoring case, gives it.
    """
    rejected = current.where(is_missing("registrikood")).select(
        "source_file", "number", clean_cell("ettevotja_nimi").alias("notice_name")
    ).distinct()
    coded = current.where(~is_missing("registrikood")).select("number", strip_ws("registrikood").alias("registry_code"))
    named = cleaned_register.where("company_name is not null and registry_code is not null").select(
        F.lower("company_name").alias("_name"), "registry_code"
    )
    found = rejected.withColumn("_name", F.lower("notice_name")).join(
        _only_code(coded, "number", "_by_number"), "number", "left"
    ).join(_only_code(named, "_name", "_by_name"), "_name", "left")
    return found.select(
        "source_file", "number", "notice_name", F.coalesce("_by_number", "_by_name").alias("registry_code"),
        F.when(F.col("_by_number").isNotNull(), "number").when(F.col("_by_name").isNotNull(), "name").alias("found_by"),
    )
