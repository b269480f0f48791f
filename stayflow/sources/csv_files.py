"""Strict CSV parsing that reports the file, line number and reason for every rejected line.

Spark's CSV reader is lenient: it accepts stray quotes, a third decimal place and ``2024-3-9``. Data producers can only
fix errors that are reported, so lines are validated here with native regular expressions and casts instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType, StructType

from stayflow.operators.ranking import number_runs
from stayflow.scratch import materialize
from stayflow.session import configure

# Columns that identify a line's source file. Lines that were not read from storage have no path.
FILE_COLUMNS = ("file_path", "file_name")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The required format for each data type. Invalid and out-of-range values are caught by the cast.
_TYPE_PATTERNS = {
    "integer": "-?[0-9]++",
    "long": "-?[0-9]++",
    "decimal": r"-?[0-9]++(?:\.[0-9]{1,2})?",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add source file metadata and the file split offset to each line of a batch or streaming text source."""
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    version_expr = "concat(_metadata.file_size, ' bytes of ', _metadata.file_modification_time) AS file_version"
    split_columns = "_metadata.file_path", "_metadata.file_block_start"
    return text_df.selectExpr(
        file_name_expr, version_expr, *split_columns, "value AS line_text"
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` to freshly scanned ``with_file_metadata`` rows, keeping the file, version and text."""
    numbered_df = number_runs(lines_df, ["file_path"], "file_block_start", "line_no")
    return numbered_df.select(*FILE_COLUMNS, "file_version", "line_no", "line_text")


def scan_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read lines with file metadata from files or folders. Large files are split across multiple tasks."""
    return with_file_metadata(
        configure(spark).read.schema("value string").text(list(paths))
    )


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read lines from files or folders and number them within each file."""
    return number_lines(scan_lines(spark, *paths))


def _file_columns(lines_df: DataFrame) -> list[str]:
    return [name for name in FILE_COLUMNS if name in lines_df.columns]


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_QUOTING_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    if data_type.typeName() == "string":
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type.typeName()]}\z"),
        text.try_cast(data_type.simpleString()),
    )


def validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse and validate non-empty, non-header lines, for use with ``accepted_records`` and ``rejected_lines``.

    The rejection reason is the first failed check: ``quoting``, ``field_count``, or ``value`` (invalid for its type).
    """
    column_names = schema.fieldNames()
    fields = col("_fields")
    parsed_df = (
        lines_df.where("line_no != 1 AND line_text != ''")
        .withColumn("_fields", _split_fields(col("line_text")))
        .withColumns(
            {
                f"_text_{name}": _unquote(get(fields, index))
                for index, name in enumerate(column_names)
            }
        )
        .withColumns(
            {
                column.name: _cast_field(col(f"_text_{column.name}"), column.dataType)
                for column in schema
            }
        )
    )
    cast_failures = [
        when(expr(f"_text_{name} IS NOT NULL AND {name} IS NULL"), name)
        for name in column_names
    ]
    field_count_matches = size(fields) == len(column_names)
    reason = (
        when(fields.isNull(), "quoting")
        .when(~field_count_matches, "field_count")
        .when(isnotnull("bad_column"), "value")
    )
    validated_df = parsed_df.withColumn(
        "bad_column", when(field_count_matches, coalesce(*cast_failures))
    ).withColumn("reason", reason)
    rejected_text = when(isnotnull("reason"), col("line_text")).alias("line_text")
    return validated_df.select(
        *_file_columns(lines_df),
        "line_no",
        "reason",
        "bad_column",
        rejected_text,
        *column_names,
    )


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation, with their source file columns."""
    return validated_df.where(isnull("reason")).drop(
        "line_no", "reason", "bad_column", "line_text"
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their file, line number, rejection reason and raw text."""
    rejected_df = validated_df.where(isnotnull("reason"))
    return rejected_df.select(
        *_file_columns(validated_df), "line_no", "reason", "bad_column", "line_text"
    )


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read valid CSV records for ad hoc analysis. Use ``plans.loading`` to persist them and retain rejected lines."""
    return accepted_records(
        materialize(validate_lines(read_lines(spark, path), schema))
    ).drop(*FILE_COLUMNS)
