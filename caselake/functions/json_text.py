"""Parsing of JSON strings that may not match the expected schema.

``from_json`` is fast because it skips fields outside the schema, but a single scalar in an array
of objects makes it drop the whole array. Every string therefore goes through the fast path first,
and only the few that do not match the schema fall back to recursive, level-by-level parsing. Both
paths use the same parser, so they interpret values identically.

When the target type is string, the parser returns JSON strings unquoted and any other value as
raw JSON. To distinguish the two, the fallback path first prefixes string values with a marker.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from caselake.functions.expressions import let_bind
from caselake.schemas import TEXT, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "irregular",
}

# Random sentinels, so accidental or crafted input cannot collide. They never appear in the output.
_OPEN, _CLOSE, _STRING_MARK, _NUMBER_MARK = (
    f"m{uuid.uuid4().hex[-15:]}" for _ in range(4)
)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_BODY_PATTERN}"(?=\s*+:))*+")({_STRING_BODY_PATTERN}")'
)
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN}")*+)([0-9eE.+-]++)'
# The parser reads non-integers as doubles, so numbers matching this pattern may lose precision.
_LOSSY_NUMBER_PATTERN = r"[0-9](?:[eE][-+]?[0-9]|[0-9.]{15})"


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value of any type. Never null."""
    return _parse_strict(text, TEXT).isNotNull()


def decode(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, which may consist of structs, arrays and strings.

    Returns null unless the text is exactly one valid JSON value of the expected top-level type.
    Numbers are read as strings, a field or element of the wrong type becomes null without
    affecting the others, and the last value is used for duplicate keys.
    """
    fallback = _parse_recursively(
        _parse_strict(_mark_string_values(text), TEXT)[0], data_type
    )
    return coalesce(_parse_strict(text, data_type), array(fallback))[0]


def split_json_array(
    text: Column, decoded: Column, field_name: str | None = None
) -> Column:
    """Split the JSON array in ``text``, or in its ``field_name``, into single-line JSON strings.

    Each string equals its element as a JSON value, with full numeric precision. ``decoded`` is the
    same array parsed by :func:`decode` with struct elements. Its nulls identify non-object
    elements, which the fast path would return unquoted.
    """

    def parse_elements(source: Column) -> Column:
        if field_name:
            return _parse_strict(source, record(**{field_name: ArrayType(TEXT)}))[0][
                field_name
            ]
        return _parse_strict(source, ArrayType(TEXT))[0]

    def restore_json(element: Column) -> Column:
        unmarked = regexp_replace(element, f'"?{_NUMBER_MARK}"?|{_STRING_MARK}', "")
        quoted = regexp_replace(to_json(array(unmarked)), r"\A\[|\]\z", "")
        is_string = element.startswith(_STRING_MARK)
        return (
            when(element.isNull(), "null").when(is_string, quoted).otherwise(unmarked)
        )

    number_replacement = f'$1"{_NUMBER_MARK}$2{_NUMBER_MARK}"'
    marked = regexp_replace(
        _mark_string_values(text), _NEXT_NUMBER_PATTERN, number_replacement
    )
    use_fast_path = forall(decoded, lambda x: x.isNotNull()) & ~text.rlike(
        _LOSSY_NUMBER_PATTERN
    )
    return when(use_fast_path, parse_elements(text)).when(
        decoded.isNotNull(), transform(parse_elements(marked), restore_json)
    )


def _parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` into a one-element array, or null if it is invalid or violates the schema.

    The parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an envelope object that must parse to exactly its two sentinel keys.
    """
    wrapped = concat(
        lit(f'{{"members":{{"{_OPEN}":'), text, lit(f',"{_CLOSE}":null}}}}')
    )
    envelope_schema = record(members=MapType(TEXT, data_type), irregular=TEXT)

    def unwrap(parsed: Column) -> Column:
        keys_match = map_keys(parsed["members"]) == lit([_OPEN, _CLOSE])
        return when(
            parsed["irregular"].isNull() & keys_match, array(parsed["members"][_OPEN])
        )

    return let_bind(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def _mark_string_values(text: Column) -> Column:
    return regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, f"$1{_STRING_MARK}$2")


def _parse_recursively(marked: Column, data_type: DataType) -> Column:
    """Parse marked JSON by splitting each object or array into strings and recursing on them."""

    def parse_level(bracket: str, schema: DataType) -> Column:
        return when(
            marked.startswith(bracket), from_json(marked, schema, _STRICT_JSON_OPTIONS)
        )

    def build_struct(raw_fields: Column) -> Column:
        fields = (
            _parse_recursively(raw_fields[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return when(raw_fields.isNotNull(), struct(*fields))

    if isinstance(data_type, StructType):
        return let_bind(
            parse_level("{", record(**dict.fromkeys(data_type.names, TEXT))),
            build_struct,
        )
    if isinstance(data_type, ArrayType):
        elements = parse_level("[", ArrayType(TEXT))
        return transform(
            elements, lambda x: _parse_recursively(x, data_type.elementType)
        )
    return replace(marked, lit(_STRING_MARK))
