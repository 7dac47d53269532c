"""Tests for the CLI, from restoring backup files to running a SQL query."""

import json

import pytest

from caselake import cli, jobs
from tests.builders import DEFAULT_LOADED_AT, count_rows, make_raw_df, report
from tests.edge_reports import EDGE_REPORTS


def test_every_job_has_a_documented_subcommand():
    parser = cli.build_cli_parser()
    assert parser.format_help()
    for name in jobs.__all__:
        assert parser.parse_args([name, "data"]).run is getattr(jobs, name)


@pytest.mark.parametrize(
    "line, option, value",
    [
        ("reaction_profile d --products A B --k 3", "products", ["A", "B"]),
        ("ingest_reports d --cap 7", "cap", 7),
        ("signal_first_detection d --years 2010 2020", "years", [2010, 2020]),
        (
            "archive_overwrite_by_term d --later-runs A --later-runs",
            "later_runs",
            [["A"], []],
        ),
        ("lake gold d --strict", "strict", True),
    ],
)
def test_options_are_parsed_according_to_type_annotations(line, option, value):
    assert getattr(cli.build_cli_parser().parse_args(line.split()), option) == value


def test_layers_can_be_built_with_separate_commands(spark, tmp_path, capsys):
    backup_dir = tmp_path / "backups"
    lake_dir = str(tmp_path / "lake")
    output_dir = str(tmp_path / "result")
    backup_dir.mkdir()
    (backup_dir / "XYREM.json").write_text(json.dumps(EDGE_REPORTS, indent=2))

    cli.main(["lake", "restore", lake_dir, "--backup-dir", str(backup_dir)])
    cli.main(["lake", "warehouse", lake_dir, "--products", "ASPIRIN"])
    cli.main(["lake", "warehouse", lake_dir])
    cli.main(["lake", "gold", lake_dir, "--strict"])
    assert "GEN-B" in capsys.readouterr().out
    cli.main(["lake", "superseded", lake_dir, "--output", f"{output_dir}-old"])
    assert spark.read.parquet(f"{output_dir}-old").count() == 1

    query = "SELECT drug_name FROM gold_analysis_view WHERE reaction_term = 'Headache'"
    cli.main(["lake", "sql", lake_dir, query, "--output", output_dir])
    assert count_rows(spark.read.parquet(output_dir)) == {"XYREM": 2, "WAKIX": 1}


def test_failures_exit_with_a_short_message(spark, lake):
    with pytest.raises(SystemExit, match="nothing is published"):
        cli.main(["lake", "gold", lake.root])
    with pytest.raises(SystemExit, match="PATH_NOT_FOUND"):
        cli.main(["reaction_profile", lake.root])

    lake.raw.replace(
        make_raw_df(spark, [report("twice"), report("twice", serious="2")])
    )
    cli.main(["lake", "warehouse", lake.root])
    with pytest.raises(SystemExit, match="twice"):
        cli.main(["lake", "gold", lake.root, "--strict"])


def test_pull_loads_raw_table_and_aborts_on_http_error(lake, monkeypatch):
    fetched_at = DEFAULT_LOADED_AT

    def fake_transport(term, skip, limit):
        status = 503 if term == "DOWN" else 404 if skip else 200
        return status, json.dumps({"results": [{"safetyreportid": term}]}), fetched_at

    monkeypatch.setattr(
        "caselake.maintenance.HttpTransport", lambda url: fake_transport
    )
    command = ["lake", "pull", lake.root, "https://service.invalid", "--terms"]
    cli.main([*command, "A", "B"])
    with pytest.raises(SystemExit, match="DOWN ended with http_error"):
        cli.main([*command, "C", "DOWN"])
    assert lake.raw.read().count() == lake.archive.records().count() == 2
