"""Schemas for the input tables and every storage layer."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(data_type: DataType, paths: Iterable[str]) -> DataType:
    """Prune a nested type to the fields named by the dotted ``paths``, descending into arrays."""
    paths = list(paths)
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        subpaths.setdefault(name, []).append(rest)
    return record(
        **{
            name: prune_schema(data_type[name].dataType, rest)
            for name, rest in subpaths.items()
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to its types."""
    return df.select([col(field.name).cast(field.dataType) for field in schema])


REPORT_DOCUMENT = record(
    safetyreportid=TEXT,
    safetyreportversion=INT,
    receivedate=TEXT,
    primarysourcecountry=TEXT,
    serious=TEXT,
    senderorganization=TEXT,
    companynumb=TEXT,
    duplicatenumb=ArrayType(TEXT),
    patient=record(
        patientonsetage=TEXT,
        patientonsetageunit=TEXT,
        patientsex=TEXT,
        narrative=TEXT,
        drug=ArrayType(
            record(
                medicinalproduct=TEXT,
                drugcharacterization=TEXT,
                drugindication=TEXT,
                drugstartdate=TEXT,
                drugdosagetext=TEXT,
                openfda=record(
                    generic_name=ArrayType(TEXT), manufacturer_name=ArrayType(TEXT)
                ),
            )
        ),
        reaction=ArrayType(record(reactionmeddrapt=TEXT, reactionoutcome=TEXT)),
    ),
)

SAFETY_REPORTS = StructType(
    [
        StructField("record_id", BIGINT),
        *REPORT_DOCUMENT,
        StructField("published_at", TIMESTAMP),
    ]
)
RESPONSE_PAGES = record(
    pull_id=BIGINT,
    search_term=TEXT,
    page_skip=INT,
    http_status=INT,
    body=TEXT,
    fetched_at=TIMESTAMP,
)
ARCHIVE_FILES = record(file_path=TEXT, content=TEXT, saved_at=TIMESTAMP)
PRODUCT_CATALOG = record(
    product_id=BIGINT, brand_name=TEXT, generic_name=TEXT, manufacturer_name=TEXT
)
REACTION_TERMS = record(term_id=BIGINT, term_name=TEXT, parent_id=BIGINT)

RAW = record(record_json=TEXT, loaded_at=TIMESTAMP)
WAREHOUSE = record(
    safety_report_id=TEXT,
    receive_date=DATE,
    receive_year=BIGINT,
    source_country=TEXT,
    seriousness=TEXT,
    patient_age=INT,
    patient_sex=TEXT,
    drug_name=TEXT,
    drug_indication=TEXT,
    generic_name=TEXT,
    manufacturer_name=TEXT,
    reaction_term=TEXT,
    loaded_at=TIMESTAMP,
)

GOLD_DRUGS = record(
    drug_id=INT, drug_name=TEXT, generic_name=TEXT, manufacturer_name=TEXT
)
GOLD_REPORTS = record(
    safety_report_id=TEXT,
    receive_date=DATE,
    receive_year=INT,
    source_country=TEXT,
    seriousness=TEXT,
    patient_age=INT,
    patient_sex=TEXT,
)
GOLD_REACTIONS = record(
    reaction_id=BIGINT,
    safety_report_id=TEXT,
    drug_id=INT,
    reaction_term=TEXT,
    drug_indication=TEXT,
)

STAGED_DRUGS = record(
    drug_id=BIGINT, drug_name=TEXT, generic_name=TEXT, manufacturer_name=TEXT
)
STAGED_REACTIONS = record(
    reaction_id=BIGINT,
    safety_report_id=TEXT,
    drug_id=BIGINT,
    reaction_term=TEXT,
    drug_indication=TEXT,
)

INPUT_TABLES = {
    "raw_adverse_events": RAW,
    "response_pages": RESPONSE_PAGES,
    "archive_files": ARCHIVE_FILES,
    "safety_reports": SAFETY_REPORTS,
    "staged_drugs": STAGED_DRUGS,
    "staged_reports": GOLD_REPORTS,
    "staged_reactions": STAGED_REACTIONS,
    "product_catalog": PRODUCT_CATALOG,
    "reaction_terms": REACTION_TERMS,
}
