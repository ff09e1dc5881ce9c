"""Declared-key checks over the star schema.

The rules are data.  Each table is grouped once, by its key, which gives all counts
about its own rows.  Each foreign key takes one join of its distinct values with
their dimension, so a member that very many rows name comes to that as one row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Rules(NamedTuple):
    """What holds for a table: its unique key, columns that are never null, and for each
    foreign key the dimension whose ids it holds.  Names are those of the checks."""

    key: str
    required: dict[str, str] = {}
    foreign: dict[str, tuple[str, str]] = {}


RULES = {
    "fact_mtr": Rules("mtr_registry_code", foreign={
        "fk_fact_mtr_company": ("dim_companies_id", "dim_companies"), "fk_fact_mtr_activity": ("dim_activity_id", "dim_activity"),
    }),
    "fact_companies": Rules("fact_company_id", foreign={
        "fk_fact_companies_company": ("dim_companies_id", "dim_companies"),
        "fk_fact_companies_legal": ("dim_legal_form_id", "dim_legal"), "fk_fact_companies_status": ("dim_status_id", "dim_status"),
    }),
    "dim_companies": Rules("id", required={"not_null_registry_code": "registry_code"}),
    "dim_legal": Rules("id"),
    "dim_status": Rules("id"),
    "dim_date": Rules("id"),
    "dim_activity": Rules("id"),
}


def _one(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("check_name"), F.col("failures").cast("bigint")
    )


def row_failures(table: DataFrame, name: str, rules: Rules) -> DataFrame:
    """Rows whose key is NULL or shared with another row, and rows that lack a required value."""
    checks = {f"pk_{name}": F.when(F.col(rules.key).isNull() | (F.col("_n") > 1), F.col("_n"))}
    checks |= {check: F.col(check) for check in rules.required}
    lacking = (F.count_if(F.col(column).isNull()).alias(check) for check, column in rules.required.items())
    counts = table.groupBy(rules.key).agg(F.count(F.lit(1)).alias("_n"), *lacking)
    sums = counts.agg(*(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias(check) for check, bad in checks.items()))
    return sums.select(F.inline(F.array(*(F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failures")) for c in checks))))


def foreign_key_failures(table: DataFrame, fk: str, dim: DataFrame, name: str) -> DataFrame:
    """Rows whose foreign key is NULL or matches no dimension id."""
    values = table.groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
    dangling = values.join(dim.select(F.col("id").alias(fk)), fk, "left_anti")
    return dangling.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures")).select(F.lit(name).alias("check_name"), "failures")


def version_overlaps(versions: DataFrame) -> DataFrame:
    """Company versions overlapping another version of the same code.

    Versions of one code are ordered by start; with half-open ranges two
    versions overlap exactly when one starts before its predecessor ends
    (an open end is infinite), so comparing each version with the running
    latest end of those before it finds every overlapping row.
    """
    by_code = Window.partitionBy("registry_code").orderBy("valid_from", "id")
    before = by_code.rowsBetween(Window.unboundedPreceding, -1)
    end = F.coalesce(F.col("valid_to"), F.lit("9999-12-31").cast("timestamp_ntz"))
    marked = versions.select(
        "registry_code", "id", "valid_from", end.alias("_end"),
        F.max(end).over(before).alias("_prev_end"),
        F.lead("valid_from").over(by_code).alias("_next_start"),
    )
    hits = marked.where(
        (F.col("_prev_end") > F.col("valid_from")) | (F.col("_next_start") < F.col("_end"))
    )
    return _one(hits.where(F.col("registry_code").isNotNull()), "scd_overlap")


def star_integrity_checks(read: Callable[[str], DataFrame]) -> DataFrame:
    """One row per declared check with its count of violating rows.

    ``read`` gives a star table by name, best a stored one.
    """
    checks = [row_failures(read(name), name, rules) for name, rules in RULES.items()]
    checks += [
        foreign_key_failures(read(name), column, read(dim), check)
        for name, rules in RULES.items() for check, (column, dim) in rules.foreign.items()
    ]
    return reduce(DataFrame.unionByName, [*checks, version_overlaps(read("dim_companies"))])


def impossible_calendar_days(dates: DataFrame) -> DataFrame:
    """Calendar members whose year, month or day is missing or out of its declared range."""
    fits = F.col("year").between(1900, 2100) & F.col("month").between(1, 12) & F.col("day").between(1, 31)
    return dates.where(~F.coalesce(fits, F.lit(False)))
