"""Builders for small test inputs. All reports are synthetic."""

import json
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caselake.schemas import INPUT_TABLES

DEFAULT_LOADED_AT = datetime(2024, 1, 1)


def cluster_like_session(spark):
    """Create a non-UTC session without auto-broadcast or AQE coalescing, to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


def report(report_id, drugs=("XYREM",), terms=("Nausea",), patient=None, **members):
    """Build a report document. Each drug is either a name or a full entry."""
    return {
        "safetyreportid": report_id,
        "receivedate": "20200115",
        "serious": "1",
        **members,
        "patient": {
            "drug": [
                {"medicinalproduct": d} if isinstance(d, str) else d for d in drugs
            ],
            "reaction": [{"reactionmeddrapt": term} for term in terms],
            **(patient or {}),
        },
    }


def make_patient(age, sex="2"):
    """Build the patient fields for an age in years."""
    return {
        "patientonsetage": str(age),
        "patientonsetageunit": "801",
        "patientsex": sex,
    }


def make_raw_rows(documents, loaded_at=DEFAULT_LOADED_AT):
    """Build raw rows by serialising documents to JSON. Strings are passed through unchanged."""
    texts = [d if isinstance(d, str) else json.dumps(d) for d in documents]
    return [{"record_json": text, "loaded_at": loaded_at} for text in texts]


def make_corpus_rows(documents, first_id=1):
    """Build corpus rows with sequential record ids in input order."""
    return [
        {
            "record_id": record_id,
            "safetyreportversion": 1,
            "published_at": DEFAULT_LOADED_AT,
            **document,
        }
        for record_id, document in enumerate(documents, start=first_id)
    ]


def page(skip, results=None, status=200, pull=1, term="XYREM", body=None):
    """Build a response page from ``results``, or from the raw ``body`` if ``results`` is None."""
    return {
        "pull_id": pull,
        "search_term": term,
        "page_skip": skip,
        "http_status": status,
        "body": body if results is None else json.dumps({"results": results}),
        "fetched_at": DEFAULT_LOADED_AT,
    }


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. ``schema`` is DDL or the name of an input table."""
    schema = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_raw_df(spark, documents, loaded_at=DEFAULT_LOADED_AT):
    return make_df(spark, "raw_adverse_events", make_raw_rows(documents, loaded_at))


def make_corpus_df(spark, documents):
    return make_df(spark, "safety_reports", make_corpus_rows(documents))


def write_table(data_dir, name, rows):
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(INPUT_TABLES[name], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def _to_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def count_rows(df, *columns):
    """Collect a DataFrame into a Counter of row tuples, or of values for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def get_file_mtimes(directory):
    """Map every file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
