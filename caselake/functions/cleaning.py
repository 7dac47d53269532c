"""Lenient cleaning of free-text report fields: bad input gives null or Unknown, never an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    substring_index,
    transform,
    trim,
    try_to_date,
    upper,
    when,
)

from caselake.domain import UNKNOWN_LABEL

_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_SMALL_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
_DECIMAL_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WORD_PATTERN = "[A-Za-z0-9]+"


def product_name(text: Column) -> Column:
    """Normalize a product name: take the text before the first space, trim dots and upper-case.

    ``"xyrem. 500MG"`` becomes ``XYREM``. Tabs are not delimiters, commas are preserved, and a
    leading space yields an empty string.
    """
    return upper(btrim(substring_index(text, " ", 1), lit(".")))


def words(text: Column) -> Column:
    """Tokenize ``text`` into upper-cased ASCII alphanumeric words."""
    return transform(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0), lambda word: upper(word)
    )


def compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date, ignoring surrounding spaces. Invalid dates become null."""
    trimmed = trim(text)
    return when(trimmed.rlike(_COMPACT_DATE_PATTERN), try_to_date(trimmed, "yyyyMMdd"))


def whole_number(text: Column) -> Column:
    """Parse a number such as ``44.5`` or ``1e2`` as a 32-bit int, rounding half away from zero.

    Malformed and out-of-range values become null. Rounding uses decimals, which represent halves
    exactly. The magnitude is checked first because the decimal cast raises on extreme exponents.
    """
    trimmed = trim(text)
    magnitude = F.abs(trimmed.try_cast("double"))
    return (
        when(trimmed.rlike(_SMALL_INTEGER_PATTERN), trimmed.try_cast("int"))
        .when(~trimmed.rlike(_DECIMAL_NUMBER_PATTERN), None)
        .when(magnitude < 0.25, 0)
        .when(magnitude < 1e10, trimmed.try_cast("decimal(38,0)").try_cast("int"))
    )


def label(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label by exact match. Unmatched and null codes map to Unknown."""
    matches = [when(code == known_code, text) for known_code, text in labels.items()]
    return coalesce(*matches, lit(UNKNOWN_LABEL))
