"""Notice plans: latest listings, the notice fact and the activity dimension.

Every weekly export lists every known notice, so a notice number appears once
per export.  The fact keeps each number's latest listing, rejects numbers
whose latest rows disagree, and links the notice to the company version in
force when it started.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar.functions.dates import dated_end, end_kind, parse_date_text
from regstar.functions.keys import surrogate_key
from regstar.functions.text import is_missing, nfc, normalize_area, strip_ws, trim_to_null
from regstar.operators.joins import lookup_join, spread_join
from regstar.sources.exports import NOTICE_FIELDS

PAYLOAD = [c for c in NOTICE_FIELDS if c != "number"]

FACT_MTR_COLUMNS = [
    "mtr_registry_code", "registry_code", "dim_companies_id", "valid_from",
    "valid_to", "end_kind", "dim_activity_id",
]


def keyed_rows(current: DataFrame) -> DataFrame:
    """Rows whose registry code is present (validation drops the others)."""
    return current.where(~is_missing("registrikood"))


def latest_listings(keyed: DataFrame) -> DataFrame:
    """One row per notice number from its latest export, with a conflict flag.

    Every export lists every notice again, so the latest date of each number is
    found first, from these two columns alone.  Only rows of that date are then
    compared, by their largest and smallest row: the listings conflict when the two
    differ.  No key is hot: one number is one notice.  The dates are looked up by
    hashing, so earlier listings are never sorted.
    """
    last = keyed.groupBy(F.col("number").alias("_number")).agg(F.max("export_date").alias("_last"))
    is_last = F.col("number").eqNullSafe(F.col("_number")) & F.col("export_date").eqNullSafe(F.col("_last"))
    rows = keyed.join(last.hint("shuffle_hash"), is_last, "left_semi")
    hi = F.max(F.struct(F.col("export_date"), *PAYLOAD)).alias("hi")
    lo = F.min(F.struct(*PAYLOAD)).alias("lo")
    agg = rows.groupBy("number").agg(hi, lo)
    same = F.struct(*[F.col("hi")[c] for c in PAYLOAD]).eqNullSafe(
        F.struct(*[F.col("lo")[c] for c in PAYLOAD])
    )
    return agg.select(
        "number",
        F.col("hi.export_date").alias("export_date"),
        *[F.col("hi")[c].alias(c) for c in PAYLOAD],
        (~same).alias("is_conflict"),
    )


def area_spellings(notices: DataFrame) -> DataFrame:
    """Each distinct raw activity-area spelling with its NFC form.

    Normalisation (the one Python step) runs once per spelling, not once
    per notice: the spellings are a small vocabulary however many notices
    there are.
    """
    spellings = notices.select("tegevusala").where(F.col("tegevusala").isNotNull()).distinct()
    return spellings.select("tegevusala", nfc(F.col("tegevusala")).alias("_area_nfc"))


def activity_columns(notices: DataFrame, spellings: DataFrame | None = None) -> DataFrame:
    """Adds the normalised activity member and its key to notice rows.

    The NFC forms come from :func:`area_spellings`, joined back on the raw
    spelling, so the notice rows stay in the JVM.  The spellings are broadcast
    within a checked size: areas are few and some are very common, so notices
    with their long texts should not be shuffled by area.

    ``spellings`` may hold a superset of the spellings, already normalised,
    taken from a cheaper source than ``notices`` (such as the raw rows the
    notices were chosen from).
    """
    vocabulary = spellings if spellings is not None else area_spellings(notices)
    with_nfc = lookup_join(notices, vocabulary, "tegevusala", "left")
    info = F.col("lisainfo")
    return with_nfc.select(
        "*",
        normalize_area("tegevusala", F.col("_area_nfc")).alias("activity_area"),
        trim_to_null("tegevusala_liik").alias("activity_type"),
        F.when(strip_ws(info) != "", info).alias("additional_info"),
    ).drop("_area_nfc")


def dated_notices(listings: DataFrame) -> DataFrame:
    """Accepted listings with typed dates, end kind and the raw activity fields."""
    return listings.where(~F.col("is_conflict")).select(
        F.col("number").alias("mtr_registry_code"),
        strip_ws("registrikood").alias("registry_code"),
        parse_date_text("kehtivuse_algus").alias("valid_from"),
        dated_end("kehtivuse_lopp").alias("valid_to"),
        end_kind("kehtivuse_lopp").alias("end_kind"),
        "tegevusala", "tegevusala_liik", "lisainfo",
    )


def notice_candidates(dated: DataFrame, spellings: DataFrame | None = None) -> DataFrame:
    """Dated notices with their activity member and its key."""
    members = activity_columns(dated, spellings)
    return members.withColumn(
        "dim_activity_id", surrogate_key("activity_area", "activity_type", "additional_info")
    )


def activity_members(candidates: DataFrame) -> DataFrame:
    """Distinct activity members: (activity_area, activity_type, additional_info)."""
    return candidates.select(
        F.col("dim_activity_id").alias("id"), "activity_area", "activity_type", "additional_info"
    ).distinct()


def version_ranges(versions: DataFrame, *attributes: str) -> DataFrame:
    """Per registry code, its versions as an array sorted by ``valid_from``.

    A code has at most one version per snapshot, so each array is bounded by
    the number of snapshots.
    """
    return versions.groupBy("registry_code").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "id", *attributes))).alias("versions")
    )


def version_at(versions: Column, at: Column) -> Column:
    """The version in force at ``at``; the first version when ``at`` is
    NULL or earlier than every version.  Versions are contiguous, so the one
    in force is the last one starting on or before ``at``."""
    started = F.filter(versions, lambda v: v["valid_from"] <= at)
    return F.when(F.size(started) > 0, F.element_at(started, -1)).otherwise(
        F.element_at(versions, 1)
    )


def company_codes(keyed: DataFrame) -> DataFrame:
    """The registry code of every export row: one narrow column to count companies in."""
    return keyed.select(strip_ws("registrikood").alias("registry_code"))


def with_company_version(
    rows: DataFrame, versions: DataFrame, *attributes: str, counted: DataFrame | None = None
) -> DataFrame:
    """Rows with the id and ``attributes`` of their company's version in force at ``valid_from``.

    Rows of a company without any version keep a NULL ``dim_companies_id``.  A company
    that holds a large share of all notices is spread over several tasks; ``counted``
    may name a cheaper table to find such companies in.
    """
    at = F.col("valid_from").cast("timestamp_ntz")
    joined = spread_join(rows, version_ranges(versions, *attributes), "registry_code", counted)
    found = joined.withColumn("version", version_at(F.col("versions"), at))
    return found.select(
        *rows.columns, F.col("version.id").alias("dim_companies_id"), *[f"version.{a}" for a in attributes]
    )


def notice_facts(
    candidates: DataFrame, versions: DataFrame, counted: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The notice fact and the notices rejected for an unknown company.

    The join is many-to-one (one version array per code), so no notice is paired
    with more than its own code's versions.
    """
    joined = with_company_version(candidates, versions, counted=counted)
    known = F.col("dim_companies_id").isNotNull()
    facts = joined.where(known).select(
        "mtr_registry_code", "registry_code", "dim_companies_id",
        "valid_from", "valid_to", "end_kind", "dim_activity_id",
        "activity_area", "activity_type",
    )
    unknown = joined.where(~known).select(
        "mtr_registry_code", "registry_code", F.lit("unknown company").alias("reason")
    )
    return facts, unknown


def conflict_rejects(listings: DataFrame) -> DataFrame:
    """Notice numbers whose latest listings disagree."""
    return listings.where(F.col("is_conflict")).select(
        F.col("number").alias("mtr_registry_code"),
        strip_ws("registrikood").alias("registry_code"),
        F.lit("conflict").alias("reason"),
    )
