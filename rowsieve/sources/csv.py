"""Read and write CSV while preserving the data quality issues that validation should detect.

External exports are parsed line by line with a strict grammar, so a stray quote corrupts only its
own line and files of any size are splittable across tasks. Columns are resolved from each file's
header. Values with line breaks require ``multiline`` mode, which reads each file in a single task.
Use ``read_csv`` for files written by ``write_csv``.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    concat,
    count,
    equal_null,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    size,
    split,
    substr,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from rowsieve.functions.columns import array_of
from rowsieve.functions.text import matches
from rowsieve.operators.skew import broadcast_if_small
from rowsieve.sources.files import get_current_version_path, resolve_output_path
from rowsieve.sources.workspace import Materializer

# Strings that commonly represent null in CSV exports.
NULL_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
BYTE_ORDER_MARK = "\ufeff"

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which would be dropped from some values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ParsedFiles(NamedTuple):
    """Parsed ``records``, plus the ``file_name`` and ``problem`` of each ``unusable`` file."""

    records: DataFrame
    unusable: DataFrame


def write_csv(
    df: DataFrame, folder: str, replace: bool = False, quote_all: bool = False
) -> None:
    """Write UTF-8 CSV files with a header, escaping embedded quotes by doubling them.

    Whitespace and line breaks are preserved. Nulls and empty strings both become empty fields.
    With ``replace``, write a new version that supersedes the previous export for ``read_csv``.
    """
    output_path = resolve_output_path(df.sparkSession, folder, replace)
    df.write.options(**_CSV_OPTIONS, emptyValue="", quoteAll=quote_all).csv(
        output_path, mode="append"
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv``, failing on records that don't match the schema."""
    options = {**_CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST"}
    return spark.read.options(**options).csv(
        get_current_version_path(spark, folder), schema
    )


def parse_lines(
    lines: DataFrame, columns: Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse ``line_text`` into string ``columns`` and a ``malformed`` flag.

    Headers and empty lines are skipped. A quoted field may contain commas and doubled quotes, and
    must close right before a comma or the end of the line. Quotes elsewhere are literal. Short
    lines are padded with nulls. Lines with invalid quoting or too many fields are malformed and
    have null columns. Only malformed lines retain their ``line_text``.
    """
    records = _with_fields(lines.filter(_is_record(columns)))
    field_indices = {column: lit(index) for index, column in enumerate(columns)}
    return _map_fields_to_columns(
        records, field_indices, lit(len(columns)), null_tokens
    )


def read_headers(
    spark: SparkSession, path: str, columns: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return the ``file_path``, ``header`` and any validation ``problem`` of each non-empty file.

    A header must contain the ``required`` columns and must not duplicate any of ``columns``. Name
    matching ignores quotes, surrounding spaces and case.
    """
    first_blocks = _read_lines(spark, path, "_metadata.file_block_start = 0").groupBy(
        "file_path"
    )
    first_lines = first_blocks.agg(min_by("line_text", "_position").alias("line_text"))
    headers = _with_fields(first_lines).select(
        "file_path",
        col("_fields").alias("header"),
        transform("_fields", lambda name: lower(trim(name))).alias("names"),
    )
    names = col("names")
    expected = array_of(columns)
    missing = array_join(array_except(array_of(required), names), ", ")
    matched = F.filter(names, lambda name: array_contains(expected, name))
    header_error = (
        when(names.isNull(), "the header is malformed")
        .when(missing != "", concat(lit("the header lacks "), missing))
        .when(size(matched) == 0, "the header names none of the columns")
        .when(
            size(matched) > size(array_distinct(matched)), "the header repeats a column"
        )
    )
    field_indices = transform(
        expected, lambda column: (array_position(names, column) - 1).cast("int")
    )
    return headers.select(
        "file_path",
        "header",
        field_indices.alias("places"),
        header_error.alias("problem"),
    )


def parse_files(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    materialize: Materializer,
    required: Sequence[str] = (),
    multiline: bool = False,
) -> ParsedFiles:
    """Parse a file or folder like ``parse_lines``, resolving columns from each file's header.

    Extra columns are ignored and missing columns are null. If a header is invalid, all data lines
    in that file are malformed. With ``multiline``, Spark's more lenient parser splits the records.

    ``line_no`` is the 1-based record number within a file; ``line_id`` spans all files in name
    order. Each task numbers its own file block, and offsets are derived from the block sizes. Those
    numbers aren't stable across evaluations, so the parsed lines are materialized first.
    """
    headers = materialize(read_headers(spark, path, columns, required))
    if multiline:
        tokenized = _read_multiline_records(spark, path, headers)
    else:
        tokenized = _with_fields(_read_lines(spark, path))
    lines = tokenized.join(broadcast_if_small(headers), "file_path")
    is_header_or_empty = equal_null("_fields", "header") | equal_null(
        "_fields", array(lit(""))
    )
    field_indices = {
        column: col("places")[index] for index, column in enumerate(columns)
    }
    max_fields = when(isnull("problem"), size("header"))
    mapped = _map_fields_to_columns(
        lines.withColumn("_is_record", ~is_header_or_empty),
        field_indices,
        max_fields,
        NULL_TOKENS,
    )
    parsed = materialize(mapped.drop("header", "places", "problem"))
    offsets = broadcast_if_small(materialize(_compute_block_offsets(parsed)))
    records = parsed.filter("_is_record").join(offsets, ["file_path", "_block"])
    numbered = records.select(
        expr("_position + _id_offset AS line_id"),
        "file_name",
        expr("_position + _no_offset AS line_no"),
        "line_text",
        "malformed",
        *columns,
    )
    invalid_files = headers.filter("problem IS NOT NULL").select(
        _file_name(), "problem"
    )
    return ParsedFiles(numbered.filter("line_no > 1"), invalid_files)


def _select_with_file_position(df: DataFrame, *columns: Column) -> DataFrame:
    return df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_position"),
        *columns,
    )


def _read_lines(
    spark: SparkSession, path: str, block_filter: str = "true"
) -> DataFrame:
    df = spark.read.text(path, lineSep="\n").filter(block_filter)
    return _select_with_file_position(df, col("value").alias("line_text"))


def _read_multiline_records(
    spark: SparkSession, path: str, headers: DataFrame
) -> DataFrame:
    """Read one more field than the widest header to detect records with too many fields."""
    (max_fields,) = headers.agg(F.max(size("header"))).first()
    names = [f"_c{index}" for index in range((max_fields or 0) + 1)]
    options = {
        key: value
        for key, value in _CSV_OPTIONS.items()
        if key not in ("header", "lineSep")
    }
    reader = spark.read.options(**options, multiLine=True)
    df = reader.csv(path, ", ".join(f"{name} string" for name in names))
    non_null_positions = (
        when(isnotnull(name), position) for position, name in enumerate(names, start=1)
    )
    fields = F.slice(array(*names), 1, greatest(lit(0), *non_null_positions))
    return _select_with_file_position(
        df, array_join(fields, ",", "").alias("line_text"), fields.alias("_fields")
    )


def _file_name() -> Column:
    name = F.replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    return url_decode(name).alias("file_name")


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute line offsets per input split. One row per split is few enough to sort in one task."""
    blocks = lines.groupBy("file_path", "_block").agg(
        count("*").alias("size"), F.max("_position").alias("end")
    )
    global_window = Window.orderBy("file_path", "_block")
    file_window = Window.partitionBy("file_path").orderBy("_block")
    return blocks.select(
        "file_path",
        "_block",
        _file_name(),
        (F.sum("size").over(global_window) - col("end")).alias("_id_offset"),
        (F.sum("size").over(file_window) - col("end")).alias("_no_offset"),
    )


def _is_record(columns: Sequence[str]) -> Column:
    ignored_lines = product(["", BYTE_ORDER_MARK], ["", ",".join(columns)], ["", "\r"])
    return ~col("line_text").isin(*map("".join, ignored_lines))


def _with_fields(lines: DataFrame) -> DataFrame:
    text, line = col("line_text"), col("_line")
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    stripped = lines.withColumn("_line", without_bom).withColumn("_line", without_cr)
    return stripped.withColumn("_fields", _split_fields(line)).drop("_line")


def _map_fields_to_columns(
    lines: DataFrame,
    field_indices: Mapping[str, Column],
    max_fields: Column,
    null_tokens: Sequence[str],
) -> DataFrame:
    """Extract each column by field index. Lines exceeding ``max_fields`` are marked malformed."""
    max_token_bytes = max((len(token.encode()) for token in null_tokens), default=0)
    values = transform(
        "_fields",
        lambda field: when(
            (octet_length(field) > max_token_bytes) | ~field.isin(*null_tokens), field
        ),
    )
    is_malformed = isnull("_values")
    data_columns = {
        column: get("_values", index) for column, index in field_indices.items()
    }
    status_columns = {
        "line_text": when(is_malformed, col("line_text")),
        "malformed": is_malformed,
    }
    return (
        lines.withColumn("_values", when(array_size("_fields") <= max_fields, values))
        .withColumns(status_columns | data_columns)
        .drop("_fields", "_values")
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is invalid."""

    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        unescaped = F.replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated = concat(line, lit(","))
    fields = transform(
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1), unquote
    )
    is_well_formed = matches(terminated, f"(?:(?:{_FIELD_PATTERN}),)++")
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)
