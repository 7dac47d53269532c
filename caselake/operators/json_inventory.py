"""Profiling of the paths and types in a column of JSON documents with an unknown schema.

Each document is traversed breadth-first within its own row, entirely in the JVM. Only the counts
per path and type are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    parse_json,
    regexp_extract_all,
    schema_of_variant,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_variant_get,
    when,
)

from caselake.functions.expressions import let_bind

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"


def build_path_inventory(df: DataFrame, json_col: str, seen_at: str) -> DataFrame:
    """Return one row per ``path``, such as ``$.a[].b``, and ``json_type``, excluding the root.

    Each row has the number of ``occurrences``, the number of ``documents`` containing it, and their
    minimum and maximum ``seen_at`` as ``first_seen`` and ``last_seen``. Null documents are ignored.
    """

    def flag_first_occurrences(sorted_paths: Column) -> Column:
        def add_flag(typed_path: Column, index: Column) -> Column:
            is_first = ~typed_path.eqNullSafe(get(sorted_paths, index - 1))
            return struct(typed_path.alias("sighting"), is_first.alias("is_first"))

        return transform(sorted_paths, add_flag)

    paths = let_bind(
        sort_array(_collect_typed_paths(col(json_col))), flag_first_occurrences
    )
    by_typed_path = df.select(inline(paths), col(seen_at).alias("at")).groupBy(
        "sighting"
    )
    stats = by_typed_path.agg(
        count("*").alias("occurrences"),
        count_if("is_first").alias("documents"),
        F.min("at").alias("first_seen"),
        F.max("at").alias("last_seen"),
    )
    parts = split("sighting", " ", 2)
    return stats.select(
        parts[1].alias("path"), parts[0].alias("json_type"), *stats.columns[1:]
    )


def _collect_typed_paths(document: Column) -> Column:
    """Return an array with a ``<type> <path>`` string for every value below the root."""

    def make_state(containers: Column, paths: Column) -> Column:
        return struct(containers.alias("containers"), paths.alias("found"))

    def expand_level(acc: Column, _: Column) -> Column:
        def visit(nodes: Column) -> Column:
            paths = transform(
                nodes, lambda node: concat_ws(" ", _json_type(node), node["path"])
            )
            return make_state(
                F.filter(nodes, _is_container), concat(acc["found"], paths)
            )

        next_state = let_bind(flatten(transform(acc["containers"], _children)), visit)
        return when(size(acc["containers"]) > 0, next_state).otherwise(acc)

    root = let_bind(parse_json(document), lambda value: _make_node(lit("$"), value))
    initial = make_state(
        F.filter(array(root), _is_container), array().cast("array<string>")
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    levels = regexp_extract_all(document, lit(r"[\[{]"), 0)
    return aggregate(levels, initial, expand_level)["found"]


def _make_node(path: Column, value: Column) -> Column:
    return struct(
        path.alias("path"),
        value.alias("value"),
        try_variant_get(value, "$", _OBJECT).alias("members"),
        try_variant_get(value, "$", _ARRAY).alias("elements"),
    )


def _is_container(node: Column) -> Column:
    return node["members"].isNotNull() | node["elements"].isNotNull()


def _children(node: Column) -> Column:
    def make_member_node(entry: Column) -> Column:
        return _make_node(concat_ws(".", node["path"], entry["key"]), entry["value"])

    def make_element_node(value: Column) -> Column:
        return _make_node(concat(node["path"], lit("[]")), value)

    members = transform(map_entries(node["members"]), make_member_node)
    return coalesce(members, transform(node["elements"], make_element_node))


def _json_type(node: Column) -> Column:
    type_names = map_from_arrays(
        lit(["STRING", "BOOLEAN", "VOID"]), lit(["string", "boolean", "null"])
    )
    return (
        when(node["members"].isNotNull(), "object")
        .when(node["elements"].isNotNull(), "array")
        .otherwise(
            coalesce(type_names[schema_of_variant(node["value"])], lit("number"))
        )
    )
