"""Test CSV parsing against a character-level reference parser, and check lossless round trips.

The malformed lines and values are synthetic test data.
"""

import gzip
import random

import pytest

from rowsieve.sources import csv
from rowsieve.sources.workspace import Scratch
from tests.datasets import BOM, EDGE_CASE_LINES
from tests.support import make_df, collect_sorted_rows

COLUMNS = ("a", "b", "c")


def read_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def expected_records(lines):
    for line_id, raw_line in enumerate(lines):
        line = raw_line.removeprefix(BOM).removesuffix("\r")
        if line in ("", "a,b,c"):
            continue
        fields = read_fields(line)
        malformed = fields is None or len(fields) > 3
        values = (
            [] if malformed else [None if f in csv.NULL_TOKENS else f for f in fields]
        )
        yield line_id, malformed, *[*values, None, None, None][:3]


def test_parse_lines_matches_reference_parser(spark):
    rng = random.Random(19)
    fragments = ['"', '"', '""', ",", ",", "x", " ", "\\", "\r", "NA", "🍁", BOM]
    fuzzed_lines = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(8000)
    ]
    lines = [*EDGE_CASE_LINES, f"{BOM}a,b,c\r", *fuzzed_lines]
    parsed_df = csv.parse_lines(
        make_df(spark, "id int, line_text string", enumerate(lines)), COLUMNS
    )
    assert collect_sorted_rows(parsed_df, "id", "malformed", *COLUMNS) == list(
        expected_records(lines)
    )


def test_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(23)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "x",
        "#",
        "\0",
        "é🍁",
        BOM,
        "NaN",
        "null",
        "a",
    ]

    def generate_value():
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    rows = [
        (n, generate_value(), generate_value(), generate_value()) for n in range(6000)
    ]
    rows += [
        (6000, None, None, None),
        (6001, "a", "b", "c"),
        (6002, "y" * 3_000_000, "", None),
    ]
    df = make_df(spark, "id int, a string, b string, c string", rows).repartition(3)
    csv.write_csv(df, str(tmp_path / "out"))
    reloaded_df = csv.read_csv(spark, str(tmp_path / "out"), df.schema)
    assert collect_sorted_rows(reloaded_df) == [
        (n, *(text or None for text in texts)) for n, *texts in rows
    ]


def test_rerun_replaces_files_and_escapes_embedded_quotes(spark, tmp_path):
    for rows in [(1, "old"), (2, "older")], [(3, 'a "b"')]:
        df = make_df(spark, "id int, a string", rows).coalesce(1)
        csv.write_csv(df, str(tmp_path / "out"), replace=True)
    contents = [file.read_text() for file in tmp_path.glob("out/version-2/*.csv")]
    assert contents == ['id,a\n3,"a ""b"""\n']
    assert collect_sorted_rows(
        csv.read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == [(3, 'a "b"')]


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in tmp_path, tmp_path / "notes.txt":
        with pytest.raises(FileExistsError, match="notes.txt"):
            csv.write_csv(spark.range(1), str(target), replace=True)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, small_splits):
    contents = {
        "a 1+.csv": [
            "a,b,c",
            *(f"{n},long\rline\r" if n % 9 else "" for n in range(1, 3000)),
        ],
        "b.csv": ["a,b,c"],
        "c.csv.gz": [f"{BOM}a,b,c", "packed", "lines"],
    }
    for name, lines in contents.items():
        data = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    numbered_lines = [
        (name, line_no, line.split(",")[0])
        for name, lines in contents.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    expected = [
        (line_id, name, line_no, value)
        for line_id, (name, line_no, value) in enumerate(numbered_lines, start=1)
        if line_no > 1 and value
    ]
    with Scratch(spark, "test") as scratch:
        parsed_df = csv.parse_files(
            spark, str(tmp_path), COLUMNS, scratch.materialize
        ).records
        assert (
            collect_sorted_rows(parsed_df, "line_id", "file_name", "line_no", "a")
            == expected
        )


@pytest.mark.parametrize("multiline", [False, True])
def test_columns_are_resolved_from_each_file_header(spark, tmp_path, multiline):
    contents = {
        "1.csv": f'{BOM}"c",x, A \r\n"3,3",9,1\r\n"c",x, A \r\n6,9,4,too many\r\n',
        "2.csv": "b,a\n8,7\nNA\n",
        "3.csv": "b,c\n1,2\n",
        "4.csv": "a,a\n1,2\n",
        "5.csv": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    with Scratch(spark, "test") as scratch:
        parsed = csv.parse_files(
            spark, str(tmp_path), COLUMNS, scratch.materialize, ["a"], multiline
        )
        assert collect_sorted_rows(
            parsed.records, "file_name", "line_no", "malformed", *COLUMNS
        ) == [
            ("1.csv", 2, False, "1", None, "3,3"),
            ("1.csv", 4, True, None, None, None),
            ("2.csv", 2, False, "7", "8", None),
            ("2.csv", 3, False, None, None, None),
            ("3.csv", 2, True, None, None, None),
            ("4.csv", 2, True, None, None, None),
        ]
        expected_errors = [
            ("3.csv", "the header lacks a"),
            ("4.csv", "the header repeats a column"),
        ]
        assert collect_sorted_rows(parsed.unusable) == expected_errors


def test_multiline_mode_preserves_values_exactly(spark, tmp_path):
    rng = random.Random(43)
    fragments = ['"', ",", "\\", "\n", "\r", " ", "x", "#", "\0", "é🍁", BOM]
    rows = [
        (f"{n:04d}", *("".join(rng.choices(fragments, k=3)) for _ in "bc"))
        for n in range(4000)
    ]
    csv.write_csv(
        make_df(spark, "a string, b string, c string", rows).repartition(2),
        str(tmp_path),
    )
    with Scratch(spark, "test") as scratch:
        parsed = csv.parse_files(
            spark, str(tmp_path), COLUMNS, scratch.materialize, multiline=True
        )
        assert collect_sorted_rows(parsed.records, *COLUMNS) == rows
