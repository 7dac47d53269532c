"""Helpers for running reference SQL in DuckDB and comparing the result with a job's output."""

import importlib
import importlib.util
import json
import math
from pathlib import Path

import duckdb

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "VARCHAR[]": "array<string>",
}


def load_reference_sql(job):
    """Load a job's reference SQL from its ``_sql`` module, or None if it has no SQL equivalent."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), f"{job.__name__.upper()}_SQL", None)


def run_sql(data_dir, sql):
    """Query the tables in ``data_dir`` and return the (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        result = connection.sql(sql)
        types = [SPARK_TYPES.get(str(data_type)) for data_type in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def same_json(text):
    """Normalise a JSON string so that formatting and key order do not affect comparison."""
    return json.dumps(json.loads(text), sort_keys=True)


def same_json_but_for_nulls(text):
    """Normalise a JSON string's formatting and key order, and drop its null fields."""
    non_null = json.loads(
        text, object_hook=lambda o: {k: v for k, v in o.items() if v is not None}
    )
    return json.dumps(non_null, sort_keys=True)


def assert_matches_sql(result, data_dir, sql, json_form=str):
    """Assert that the DataFrame's schema and rows match the SQL result, within float tolerance."""
    columns, expected = run_sql(data_dir, sql)
    assert result.dtypes == columns

    def normalize_and_sort(rows):
        normalized = [
            [
                json_form(v) if name == "record_json" else v
                for v, (name, _) in zip(row, columns)
            ]
            for row in rows
        ]
        return sorted(
            normalized,
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )

    actual_rows = normalize_and_sort(result.collect())
    expected_rows = normalize_and_sort(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_equal, row, expected_row)
        ), f"in {data_dir}: {row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"in {data_dir}: {len(actual_rows)} rows, not {len(expected_rows)}"
    return len(actual_rows)


def _equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
