"""End-to-end tests for the CLI, from argument parsing to exit code."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import fieldatlas
from fieldatlas.cli import main
from fieldatlas.plans.refresh import IncrementalInventory
from fieldatlas.plans.resume import ResumableExtraction
from fieldatlas.sources.sinks import read_inventory
from tests.builders import (
    baseline,
    make_document,
    field,
    model,
    make_response,
    make_snapshot,
    spec,
    stored,
    write_file,
    write_tables,
)
from tests.comparing import collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        model_listing=[model(0, "sales", "orders", "returns")],
        explore_docs=[
            make_response(
                1,
                "sales",
                "orders",
                make_document("orders", field("v.a"), field("v.b")),
            ),
            make_response(
                2,
                "sales",
                "returns",
                make_document("returns", field("v.a", label=None)),
            ),
        ],
        api_specs=[make_snapshot(1, "main", spec(explore={"label": None}))],
        spec_baseline=baseline(),
    )
    return lambda *args: main([*map(str, args), "--data", data_dir])


def test_extract_then_verify(run, tmp_path, capsys):
    output_args = ("--output", tmp_path / "fields", "--format", "Parquet")
    assert run("extract", *output_args) == 0
    assert "1 of 2 explores failed" in capsys.readouterr().out
    assert run("verify", "sales", "orders", *output_args) == 0
    assert run("verify", "sales", "returns", *output_args) == 1
    assert run("verify-all", "--report", tmp_path / "report", *output_args) == 0
    assert run("extract", "--lenient", *output_args) == 0
    assert "3 rows of 2 definitions" in capsys.readouterr().out


def test_compressed_output_can_be_verified(run, tmp_path):
    output_args = ("--output", tmp_path / "fields")
    assert run("extract", "--compression", "zstd", *output_args) == 0
    assert {part.suffix for part in tmp_path.glob("fields/part-*")} == {".zstd"}
    assert run("verify", "sales", "orders", *output_args) == 0


def test_info_and_check_specs(run, tmp_path, capsys):
    assert run("info") == 0
    assert "1 models with 2 explores" in capsys.readouterr().out
    assert run("check-specs", "--report", tmp_path / "report") == 1
    assert "explore_label" in capsys.readouterr().out


def test_refresh_and_resume_persist_state(spark, run, tmp_path):
    existing_path = tmp_path / "earlier.parquet"
    write_file(existing_path, "stored_fields", [stored("sales", "returns", "v.kept")])
    adopt_args = ("--adopt", existing_path, "--format", "parquet")
    assert run("refresh", "--folder", tmp_path / "kept", *adopt_args) == 0
    assert IncrementalInventory(spark, str(tmp_path / "kept")).read().count() == 3
    assert run("resume", "--folder", tmp_path / "sliced", "--slices", 2) == 0
    assert ResumableExtraction(spark, str(tmp_path / "sliced")).records().count() == 2


@pytest.mark.parametrize(
    ("job", "result", "n_rows"),
    [("health", "counts/*", 2), ("verify", "verdicts/*", 1), ("drift", "alerts", 1)],
)
def test_stream_processes_available_data_and_terminates(
    spark, run, tmp_path, job, result, n_rows
):
    assert run("stream", job, "--folder", tmp_path / job) == 0
    assert spark.read.parquet(str(tmp_path / job / result)).count() == n_rows


def test_salvage_quarantines_truncated_line(spark, tmp_path):
    # Synthetic export with a truncated last line.
    export_path, output_path, quarantine_path = (
        str(tmp_path / name) for name in ("old.jsonl", "new", "bad")
    )
    Path(export_path).write_text(json.dumps(stored("m", "e", "v.a")) + '\n{"project_na')
    assert (
        main(
            [
                "salvage",
                export_path,
                "--output",
                output_path,
                "--quarantine",
                quarantine_path,
            ]
        )
        == 0
    )
    assert collect_tuples(
        read_inventory(spark, output_path), "field_name", "seen_models"
    ) == [("v.a", [])]
    assert collect_tuples(spark.read.parquet(quarantine_path), "line_no") == [(2,)]


def test_query_writes_parquet_output(spark, run, tmp_path):
    assert run("query", "extraction_status", "--output", tmp_path / "status") == 0
    assert spark.read.parquet(str(tmp_path / "status")).count() == 2


def test_unknown_format_is_usage_error(run, tmp_path):
    with pytest.raises(SystemExit):
        run("extract", "--output", tmp_path / "fields", "--format", "xml")


def test_job_fails_when_jvm_charset_is_not_utf8(awkward_dir):
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "fieldatlas",
            "query",
            "explore_profile",
            "--data",
            awkward_dir,
        ],
        cwd=Path(fieldatlas.__file__).parents[1],
        env=os.environ | {"JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        capture_output=True,
        timeout=300,
    )
    assert result.returncode != 0
    assert b"default charset is not UTF-8" in result.stderr
