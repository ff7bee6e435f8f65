"""End-to-end CLI tests, from generating sample events to running lookups."""

import json

from spendlake.cli import main
from tests.support import HEADER


def test_demo_then_lookups(spark, tmp_path, paths, capsys):
    def run_cli(*args: str):
        assert main(args) == 0
        return json.loads(capsys.readouterr().out)

    table_args = ("--table", paths.table)
    path_args = (
        "--input",
        str(tmp_path / "raw"),
        *table_args,
        "--quarantine",
        paths.quarantine,
        "--report",
        paths.report,
    )
    summary = run_cli("demo", *path_args, "--rows", "300")
    assert summary["total_sources"] == 4 and run_cli("summary", *table_args) == summary
    assert run_cli("ingest", *path_args)["records_inserted"] == 0
    top_entities = run_cli(
        "entities",
        *table_args,
        "--source",
        "search",
        "--limit",
        "2",
        "--dates",
        "2025-01-01",
        "2025-01-15",
    )
    assert [row["source"] for row in top_entities] == ["search"] * 2 and top_entities[
        0
    ]["total_cost"] >= top_entities[1]["total_cost"]
    assert main(["entities", *table_args, "--limit", "0"]) == 1


def test_load_accepts_dialect_options(spark, tmp_path, paths, capsys):
    export_path = tmp_path / "export.csv"
    export_path.write_text(f"{HEADER}\na,NA,search,view,NO,100,10,20,13.04.2026\n")
    output_args = (
        "--table",
        paths.table,
        "--quarantine",
        paths.quarantine,
        "--report",
        paths.report,
    )
    assert main(["validate", "--input", str(export_path)]) == 1
    assert (
        main(
            [
                "load",
                "--input",
                str(export_path),
                *output_args,
                "--lenient-timestamps",
                "--missing-tokens",
                "",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["total_entities"] == 1


def test_missing_table_error_suggests_running_ingest(spark, paths, capsys):
    assert main(["summary", "--table", paths.table]) == 1
    assert "run ingest first" in capsys.readouterr().err


def test_plans_are_listed_with_descriptions(capsys):
    assert main(["plans"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 100 and all(line.endswith(".") for line in lines)
