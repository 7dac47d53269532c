"""Column expressions for the cleaned fields of a report document.

These expressions expect the document's top-level fields as columns, as in both the typed
corpus and the raw records after ``parse_reports``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    get,
    struct,
    transform,
    trim,
    upper,
    when,
    year,
)

from caselake import domain
from caselake.functions.cleaning import compact_date, label, product_name, whole_number

ATTRIBUTE_PATHS = (
    "safetyreportid",
    "receivedate",
    "primarysourcecountry",
    "serious",
    "patient.patientonsetage",
    "patient.patientsex",
)
PRODUCT_PATH = "patient.drug.medicinalproduct"
DRUG_PATHS = (PRODUCT_PATH, "patient.drug.drugindication", "patient.drug.openfda")
TERM_PATH = "patient.reaction.reactionmeddrapt"


def receive_date() -> Column:
    """Return the date the report was received, or null if it cannot be parsed."""
    return compact_date(col("receivedate"))


def report_attributes() -> dict[str, Column]:
    """Return the report-level warehouse columns, keyed by name."""
    return {
        "safety_report_id": col("safetyreportid"),
        "receive_date": receive_date(),
        "receive_year": year(receive_date()),
        "source_country": col("primarysourcecountry"),
        "seriousness": label(col("serious"), domain.SERIOUSNESS_LABELS),
        "patient_age": whole_number(col("patient.patientonsetage")),
        "patient_sex": label(col("patient.patientsex"), domain.SEX_LABELS),
    }


def drug_attributes(entry: Column) -> dict[str, Column]:
    """Return the warehouse columns derived from one ``patient.drug`` element, keyed by name."""
    return {
        "drug_name": product_name(entry["medicinalproduct"]),
        "drug_indication": entry["drugindication"],
        "generic_name": get(entry["openfda"]["generic_name"], 0),
        "manufacturer_name": get(entry["openfda"]["manufacturer_name"], 0),
    }


def drug_entries(*fields: str) -> Column:
    """Select only the given fields of ``patient.drug``, enabling nested column pruning."""
    return arrays_zip(*(col("patient.drug")[name].alias(name) for name in fields))


def drug_entry_names() -> Column:
    """Return the cleaned name of every drug entry, including duplicates and nulls."""
    return transform(PRODUCT_PATH, product_name)


def products() -> Column:
    """Return the distinct cleaned, non-empty product names. Never null."""
    return _distinct_non_null(array_remove(drug_entry_names(), ""))


def terms() -> Column:
    """Return the distinct reaction terms, without normalization. Never null."""
    return _distinct_non_null(col(TERM_PATH))


def indications() -> Column:
    """Return the distinct drug indications, trimmed and upper-cased. Never null."""
    cleaned = transform("patient.drug.drugindication", lambda text: upper(trim(text)))
    return _distinct_non_null(array_remove(cleaned, ""))


def is_serious() -> Column:
    """Check whether the report is coded as serious. Never null."""
    return col("serious").eqNullSafe(domain.SERIOUS)


def serious_flag() -> Column:
    """Return 1 for a serious report, 0 for a non-serious one, or null if the code is invalid."""
    code = col("serious")
    return when(code == domain.SERIOUS, 1).when(code == domain.NON_SERIOUS, 0)


def valid_sex_code() -> Column:
    """Return the sex code if it is valid, otherwise null."""
    code = col("patient.patientsex")
    return when(code.isin(*domain.SEX_LABELS), code)


def age_in_years() -> Column:
    """Return the age if it is reported as a plausible integer number of years, otherwise null.

    Used for statistics. The warehouse's ``patient_age`` instead accepts any number in any unit.
    """
    raw_age = col("patient.patientonsetage")
    is_in_years = col("patient.patientonsetageunit") == domain.AGE_UNIT_YEARS
    age = when(is_in_years & raw_age.rlike(r"\A[0-9]{1,3}\z"), raw_age.try_cast("int"))
    return when(age.between(*domain.PLAUSIBLE_AGES), age)


def precedence() -> Column:
    """Return the sort key for a report's corpus rows: version (nulls first), then arrival order."""
    return struct("safetyreportversion", "record_id")


def _distinct_non_null(texts: Column) -> Column:
    return coalesce(array_distinct(array_compact(texts)), array().cast("array<string>"))
