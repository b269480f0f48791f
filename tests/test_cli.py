"""End-to-end CLI tests, from CSV ingestion to reports and lookups."""

import json
from collections import defaultdict

import pytest

from stayflow.cli import main
from stayflow.operators.history import cast_valid_to_as_string
from stayflow.queries import files_sql
from tests.comparison import assert_matches_sql
from tests.samples import build_messy_csv_lines


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    file_contents = defaultdict(str)
    for source in ("bookings", "listings", "hosts"):
        for name, _, line in build_messy_csv_lines(source):
            file_contents[name] += f"{line}\n"
    for name, text in file_contents.items():
        (input_dir / name).write_text(text, encoding="utf-8")
    return input_dir


@pytest.fixture(scope="module")
def warehouse(spark, files, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("warehouse"))
    main(["refresh", root, "--files", str(files), "--run-date", "2025-01-01"])
    return root


def read_saved_records(output_dir, *cli_args: str) -> list[dict]:
    main(["--save", str(output_dir / "result"), "--format", "json", *cli_args])
    part_files = sorted((output_dir / "result").glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def test_refresh_builds_fact_table_from_csv_files(
    spark, warehouse, messy_dir, tmp_path
):
    main(["--save", f"{tmp_path}/fact", "table", warehouse, "fact"])
    assert_matches_sql(
        cast_valid_to_as_string(spark.read.parquet(f"{tmp_path}/fact")),
        files_sql.FILES_TO_FACT,
        messy_dir,
    )


def test_lookup_accepts_parameters_as_options(warehouse, tmp_path):
    recommendations = read_saved_records(
        tmp_path, "ask", warehouse, "recommend", "--listing-id", "7", "--top-n", "2"
    )
    assert [row["rank"] for row in recommendations] == [1, 2]


def test_vertex_command_returns_incident_edges(warehouse, tmp_path):
    edges = read_saved_records(tmp_path, "vertex", warehouse, "Listing", "7")
    assert {(row["vertex_id"], row["neighbour_label"]) for row in edges} == {
        ("7", "Guest"),
        ("7", "Host"),
    }


def test_second_delivery_can_reuse_file_name(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"day{day}").mkdir()
        (tmp_path / f"day{day}" / "hosts.csv").write_text(
            f"header\n{day},Ana,,,,2024-01-0{day} 00:00:00\ndamaged\n"
        )
        main(
            [
                "refresh",
                f"{tmp_path}/warehouse",
                "--files",
                *map(str, tmp_path.glob("day*")),
            ]
        )
    file_stats = read_saved_records(tmp_path, "files", f"{tmp_path}/warehouse")
    assert sorted(
        (row["file_name"][-14:], row["run_no"], row["n_rejected"], row["n_current"])
        for row in file_stats
    ) == [
        ("day1/hosts.csv", 1, 1, 1),
        ("day2/hosts.csv", 2, 1, 1),
    ]


def test_report_command_accepts_flags(warehouse, tmp_path):
    tiers = {
        row["host_tier"]
        for row in read_saved_records(
            tmp_path, "report", warehouse, "dice", "--no-superhost"
        )
    }
    assert tiers and tiers <= {"PROFESSIONAL", "STANDARD"}


def test_job_command_prints_result(spark, messy_dir, capsys):
    main(["job", messy_dir, "staging_key_check"])
    assert "max_rows_per_key" in capsys.readouterr().out


def test_stream_command_processes_available_data_and_terminates(spark, tmp_path):
    (tmp_path / "hosts").mkdir()
    (tmp_path / "hosts" / "hosts.csv").write_text("header\n1,Ana,,,,\n")
    bronze = read_saved_records(
        tmp_path, "stream", "csv", str(tmp_path), f"{tmp_path}/job", "--source", "hosts"
    )
    assert bronze == [{"host_id": 1, "host_name": "Ana"}]
