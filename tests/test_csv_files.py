"""Test strict CSV parsing, line numbering and loading. All malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from stayflow.plans.loading import ChangedFileError, FileLoader
from stayflow.sources.csv_files import (
    accepted_records,
    validate_lines,
    load_csv,
    read_lines,
    rejected_lines,
)
from stayflow.sources.schemas import LINE_SCHEMA
from tests.comparison import assert_same_rows, rows_of
from tests.samples import make_df, build_messy_csv_lines, utc

SCHEMA_DDL = (
    "name string, n int, price decimal(12,2), flag boolean, day date, at timestamp"
)


def validate_csv_lines(spark, lines):
    numbered_lines = [
        ("f", line_no, line)
        for line_no, line in enumerate(["a header", *lines], start=1)
    ]
    return validate_lines(
        make_df(spark, numbered_lines, LINE_SCHEMA), StructType.fromDDL(SCHEMA_DDL)
    )


def test_parses_valid_lines(spark):
    long_text = 'a"' * 50_000
    valid_lines = {
        "x,-007,120.5,TRUE,2024-02-29,2024-03-09 23:59:59": (
            "x",
            -7,
            Decimal("120.50"),
            True,
            date(2024, 2, 29),
            utc("2024-03-09 23:59:59"),
        ),
        '"a, ""b""","2147483647","",fAlSe,,': (
            'a, "b"',
            2**31 - 1,
            None,
            False,
            None,
            None,
        ),
        " 😀 ,,9999999999.99,,0001-01-01,": (
            " 😀 ",
            None,
            Decimal("9999999999.99"),
            None,
            date(1, 1, 1),
            None,
        ),
        '"""",,,,,': ('"', None, None, None, None, None),
        ",,,,,": (None,) * 6,
        '"'
        + long_text.replace('"', '""')
        + '",,,,,': (long_text, None, None, None, None, None),
    }
    validated_df = validate_csv_lines(spark, [*valid_lines, ""])
    assert_same_rows(
        rows_of(accepted_records(validated_df).drop("file_name")),
        list(valid_lines.values()),
    )
    assert rejected_lines(validated_df).isEmpty()


def test_rejects_malformed_lines_with_first_applicable_reason(spark):
    invalid_values = {
        "n": ["2147483648", "+1", " 1", "1.0", "١", "-", "1 "],
        "price": ["1.234", "1.", ".5", "1e2", "$1", "10000000000"],
        "flag": ["yes", "1", "t", "falſe"],
        "day": ["2023-02-29", "2024-3-9", "0000-01-01", "2024-01-01 00:00:00"],
        "at": [
            "2024-01-01",
            "2024-01-01 24:00:00",
            "2024-01-01 00:00:60",
            "2024-01-01T00:00:00",
        ],
    }
    malformed_lines = {
        line: ("quoting", None)
        for line in ('"open,,,,,', 'in"side,,,,,', '"a"b,,,,,', ' "a",,,,,', '"')
    }
    malformed_lines |= {
        line: ("field_count", None) for line in (",x,,,", ",,,,,,", " ", '",,,,,"')
    }
    malformed_lines[",x,x,x,x,x"] = ("value", "n")
    for column, values in invalid_values.items():
        malformed_lines |= {
            ",".join(
                ["", *(value if name == column else "" for name in invalid_values)]
            ): ("value", column)
            for value in values
        }

    rejected_df = rejected_lines(validate_csv_lines(spark, malformed_lines))
    assert {
        row.line_text: (row.reason, row.bad_column) for row in rejected_df.collect()
    } == malformed_lines


def test_preserves_line_numbers_across_file_splits(spark, setting, tmp_path):
    files = {
        f"part +{n_lines}%.csv": [
            f"line {line_no}" if line_no % 7 else ""
            for line_no in range(1, n_lines + 1)
        ]
        for n_lines in (3, 400)
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    setting("spark.sql.files.maxPartitionBytes", "300")
    setting("spark.sql.files.openCostInBytes", "0")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(
        rows_of(read_lines(spark, str(tmp_path)).select(*LINE_SCHEMA.fieldNames())),
        expected,
    )


def test_always_skips_first_line_as_header(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("1\n2\nthree\n\n4")
    assert sorted(
        rows_of(load_csv(spark, str(tmp_path), StructType.fromDDL("n int")))
    ) == [(2,), (4,)]


def test_load_is_idempotent_and_line_counts_reconcile(spark, tmp_path):
    lines = [
        *build_messy_csv_lines("hosts"),
        ("only damage.csv", 1, "header"),
        ("only damage.csv", 2, "damage"),
    ]
    first_file_lines = [line for line in lines if line[0] == lines[0][0]]
    for batch in (first_file_lines, lines, lines):
        loader = FileLoader(spark, str(tmp_path), "hosts")
        loader.load(make_df(spark, batch, LINE_SCHEMA))
        n_skipped = sum(line_no == 1 or text == "" for _, line_no, text in batch)
        assert (
            loader.records().count() + loader.quarantine.read().count() + n_skipped
            == len(batch)
        )


def test_file_modified_in_place_raises_and_is_not_reloaded(spark, tmp_path):
    csv_path = tmp_path / "hosts.csv"
    loader = FileLoader(spark, f"{tmp_path}/warehouse", "hosts")
    csv_path.write_text("header\n1,Ana,,,,\n")
    for _ in range(2):
        loader.load(read_lines(spark, str(csv_path)))
    csv_path.write_text("header\n1,Ana,,,,\n2,Bo,,,,\n")
    with pytest.raises(ChangedFileError, match="hosts.csv was loaded with 17 bytes"):
        loader.load(read_lines(spark, str(csv_path)))
    assert loader.records().count() == loader.register.read().count() == 1
