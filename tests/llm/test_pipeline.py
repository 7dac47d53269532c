"""End-to-end tests for the corpus pipeline. All PII in this module is synthetic."""

import os
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import numpy as np

import corpus_pipeline
from tests.builders import count_rows, make_df
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text, add_conflicting_columns


def write_documents(spark, data_dir, rows):
    add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    english_text = generate_text(1, 200)
    german_text = generate_text(2, 150, "de")
    passage = generate_text(3, 60)
    texts = {
        1: f"{english_text}\n{passage}",
        2: f"{english_text}\n{passage} and a little more",
        3: f"{german_text}|{passage}",
        4: f"{generate_text(4, 30)} ann@example.org",
        5: "12345 ...",
        6: None,
        None: generate_text(5, 3000),
    }
    rows = [
        (doc_id, text, "de" if doc_id == 3 else "en", None, None)
        for doc_id, text in texts.items()
    ]
    pieces = corpus_pipeline.run(
        spark, write_documents(spark, tmp_path, rows + rows[:1])
    )
    tokens_by_doc = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == {
        1: texts[1],
        3: f"{german_text}|",
        4: f"{generate_text(4, 30)} [EMAIL]",
        None: texts[None],
    }


def test_text_transform_stages_preserve_schema_and_null_texts(spark):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "s", 0),
        (None, "at a@b.cd", "en", "s", 9),
    ]
    docs = add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        result = stage(spark, docs, "")
        transformed_rows = (
            [(None, "at [EMAIL]", "en", "s", 10)] if name == "pii" else rows[2:]
        )
        assert result.dtypes == docs.dtypes[:5]
        assert count_rows(result) == dict.fromkeys(rows[:2] + transformed_rows, 1)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )


def test_cli_runs_when_package_is_not_on_executor_pythonpath(spark, tmp_path):
    rows = [(7, "Released under the MIT License", None, None, None)]
    data_dir = write_documents(spark, tmp_path, rows)
    repo_root = str(Path(corpus_pipeline.__file__).parent)
    script = f"import runpy, sys; sys.path.append({repo_root!r})\n"
    script += "runpy.run_module('caselake.llm', run_name='__main__')"
    command = [
        sys.executable,
        "-c",
        script,
        "license_matches",
        data_dir,
        "--master",
        "local[1]",
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    process = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=300
    )
    assert b"MIT|permissive" in process.stdout, process.stderr.decode()
