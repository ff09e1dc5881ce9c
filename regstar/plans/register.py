"""Company-register plans: cleaning, per-snapshot states and register dimensions.

Register snapshots are full monthly exports.  A company can be listed twice in
one snapshot (sometimes with different content), and snapshots can arrive out
of order, so every rule below orders by ``snapshot_date``, never by arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstar.functions.dates import parse_date_text
from regstar.functions.keys import surrogate_key
from regstar.functions.text import clean_cell, strip_ws
from regstar.sources.exports import REGISTER_FIELDS

# Tracked company attributes of the versioned dimension and their sources.
TRACKED_ATTRIBUTES = [
    "company_name", "vat_code", "initial_registration_date",
    "normalized_address", "postal_code", "adr_id",
]

DIM_COMPANY_COLUMNS = [
    "id", "registry_code", "company_name", "vat_code", "initial_registration_date",
    "valid_from", "valid_to", "normalized_address", "postal_code", "adr_id",
]

# The stored company dimension.
DIM_COMPANY_FIELDS = (
    "id bigint, registry_code string, company_name string, vat_code string, initial_registration_date timestamp_ntz, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, normalized_address string, postal_code string, adr_id string"
)


def clean_register(rows: DataFrame) -> DataFrame:
    """Every register field with quotes deleted, whitespace trimmed, '' as NULL.

    Adds ``registry_code`` (the cleaned ``ariregistri_kood``) and the typed
    company attributes used by the dimensions.
    """
    cleaned = rows.select(
        "source_file", "snapshot_date", "received_at",
        *[clean_cell(c).alias(c) for c in REGISTER_FIELDS],
    )
    return cleaned.select(
        "*",
        F.col("ariregistri_kood").alias("registry_code"),
        F.col("nimi").alias("company_name"),
        F.col("kmkr_nr").alias("vat_code"),
        parse_date_text("ettevotja_esmakande_kpv").cast("timestamp_ntz").alias("initial_registration_date"),
        F.col("ads_normaliseeritud_taisaadress").alias("normalized_address"),
        F.col("indeks_ettevotja_aadressis").alias("postal_code"),
        F.col("ads_adr_id").alias("adr_id"),
        F.col("ettevotja_oiguslik_vorm").alias("legal_form"),
        F.col("ettevotja_oigusliku_vormi_alaliik").alias("legal_form_subtype"),
        F.col("ettevotja_staatus").alias("status_code"),
        F.col("ettevotja_staatus_tekstina").alias("status_name"),
    )


def _agree(lo: str, hi: str) -> Column:
    return F.col(lo).eqNullSafe(F.col(hi))


def snapshot_states(cleaned: DataFrame) -> DataFrame:
    """One row per (registry_code, snapshot_date) with the smallest and largest
    value of each tracked group over that snapshot's rows.

    A group agrees within a snapshot when its smallest and largest values are
    equal (NULLs equal).  One aggregation serves the versioned dimension, the
    legal form and status choice and the county choice.  Rows go to their company's
    task first: few share a company and date, so combining them before would only sort them
    twice.  The versions' windows find them there, in order.
    """
    attrs = F.struct(*TRACKED_ATTRIBUTES)
    legal = F.struct("legal_form", "legal_form_subtype", "status_code")
    place = F.struct("asukoha_ehak_tekstina")
    return (
        cleaned.where(F.col("registry_code").isNotNull())
        .repartition("registry_code")
        .groupBy("registry_code", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(attrs).alias("attrs_lo"), F.max(attrs).alias("attrs_hi"),
            F.min(legal).alias("legal_lo"), F.max(legal).alias("legal_hi"),
            F.min(place).alias("place_lo"), F.max(place).alias("place_hi"),
        )
    )


def store_states(states: DataFrame, path: str) -> DataFrame:
    """Write the states of :func:`snapshot_states` to a new folder and read them back.

    Nearly all groups agree, so their largest value is written only where it differs
    from the smallest.
    """
    groups = ("attrs", "legal", "place")
    differing = {f"{g}_hi": F.when(~_agree(f"{g}_lo", f"{g}_hi"), F.col(f"{g}_hi")) for g in groups}
    states.withColumns(differing).write.parquet(path)
    return states.sparkSession.read.parquet(path).withColumns({f"{g}_hi": F.coalesce(f"{g}_hi", f"{g}_lo") for g in groups})


def company_versions(states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """SCD type 2 versions of the tracked attributes, plus skipped conflicts.

    A snapshot holding two different attribute rows for a code is skipped for
    that code.  A version starts at the code's first used snapshot and
    wherever the attributes differ from the previous used snapshot; it ends
    where the next version starts.  Absence from a snapshot closes nothing.
    Both windows share one partitioning by code, so only one shuffle runs.
    """
    conflicts = states.where(~_agree("attrs_lo", "attrs_hi")).select(
        "registry_code", "snapshot_date", "row_count", F.lit("conflicting rows").alias("reason")
    )
    used = states.where(_agree("attrs_lo", "attrs_hi")).select(
        "registry_code", "snapshot_date", F.col("attrs_lo").alias("attrs")
    )
    by_code = Window.partitionBy("registry_code").orderBy("snapshot_date")
    starts = used.withColumn("prev", F.lag("attrs").over(by_code)).where(
        F.col("prev").isNull() | ~F.col("attrs").eqNullSafe(F.col("prev"))
    )
    versions = starts.select(
        "registry_code", "attrs",
        F.col("snapshot_date").cast("timestamp_ntz").alias("valid_from"),
        F.lead(F.col("snapshot_date").cast("timestamp_ntz")).over(by_code).alias("valid_to"),
    )
    dim = versions.select(
        surrogate_key("registry_code", "valid_from").alias("id"),
        "registry_code",
        *[F.col("attrs")[a].alias(a) for a in TRACKED_ATTRIBUTES[:3]],
        "valid_from", "valid_to",
        *[F.col("attrs")[a].alias(a) for a in TRACKED_ATTRIBUTES[3:]],
    )
    return dim.select(*DIM_COMPANY_COLUMNS), conflicts


def versioned_codes(states: DataFrame) -> DataFrame:
    """The registry codes that :func:`company_versions` gives a version, once for each snapshot used."""
    return states.where(_agree("attrs_lo", "attrs_hi")).select("registry_code")


def latest_agreeing(states: DataFrame, lo: str, hi: str) -> DataFrame:
    """Per code, the value group of its latest snapshot in which all rows agree."""
    return (
        states.where(_agree(lo, hi))
        .groupBy("registry_code")
        .agg(F.max(F.struct("snapshot_date", F.col(lo).alias("v"))).alias("latest"))
        .select("registry_code", F.col("latest.snapshot_date").alias("snapshot_date"), F.col("latest.v").alias("v"))
    )


def county_of(location: Column) -> Column:
    """County: the text after the last comma, trimmed; NULL without a comma."""
    tail = strip_ws(F.substring_index(location, ",", -1))
    return F.when(location.contains(",") & (tail != ""), tail)


def company_counties(states: DataFrame) -> DataFrame:
    """registry_code, county from the latest snapshot agreeing on location."""
    latest = latest_agreeing(states, "place_lo", "place_hi")
    return latest.select("registry_code", county_of(F.col("v.asukoha_ehak_tekstina")).alias("county"))


def member_rows(cleaned: DataFrame) -> DataFrame:
    """The distinct values that :func:`legal_members` and :func:`status_members` choose from."""
    return cleaned.select("legal_form", "legal_form_subtype", "status_code", "status_name", "snapshot_date").distinct()


def legal_members(cleaned: DataFrame) -> DataFrame:
    """Distinct (legal_form, legal_form_subtype) pairs with a legal form."""
    return (
        cleaned.where(F.col("legal_form").isNotNull())
        .select("legal_form", "legal_form_subtype")
        .distinct()
        .select(surrogate_key("legal_form", "legal_form_subtype").alias("id"), "legal_form", "legal_form_subtype")
    )


def status_members(cleaned: DataFrame) -> DataFrame:
    """One member per status code with the text of its earliest snapshot.

    Within that snapshot the smallest text by code point wins, NULLs last.
    """
    first = F.min(F.struct("snapshot_date", F.col("status_name").isNull().alias("missing"), "status_name"))
    return (
        cleaned.where(F.col("status_code").isNotNull())
        .groupBy("status_code")
        .agg(first.alias("first"))
        .select(surrogate_key("status_code").alias("id"), "status_code", F.col("first.status_name").alias("status_name"))
    )


def company_facts(states: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per versioned company: open version, legal form and status keys.

    Values come from the code's latest snapshot whose rows all agree on legal
    form, subtype and status; codes whose chosen legal form or status is NULL
    are left out.  Keys are computed from the natural values, so no join with
    the legal or status dimension is needed.
    """
    chosen = latest_agreeing(states, "legal_lo", "legal_hi").select(
        "registry_code",
        F.col("v.legal_form").alias("legal_form"),
        F.col("v.legal_form_subtype").alias("legal_form_subtype"),
        F.col("v.status_code").alias("status_code"),
    ).where(F.col("legal_form").isNotNull() & F.col("status_code").isNotNull())
    open_versions = versions.where(F.col("valid_to").isNull()).select(
        "registry_code", F.col("id").alias("dim_companies_id")
    )
    return chosen.join(open_versions, "registry_code").select(
        surrogate_key("registry_code").alias("fact_company_id"),
        "registry_code",
        "dim_companies_id",
        surrogate_key("legal_form", "legal_form_subtype").alias("dim_legal_form_id"),
        surrogate_key("status_code").alias("dim_status_id"),
        "legal_form", "legal_form_subtype", "status_code",
    )
