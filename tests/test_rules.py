"""Test the rule engine and vocabularies independently of the sales schema."""

import pytest
from pyspark.sql.functions import col, lit

from rowsieve.jobs.declared_rules import check_declared_rules
from rowsieve.operators import checks, profile, reports, rule_table, vocabulary
from rowsieve.operators.flagging import (
    Issue,
    Rule,
    Severity,
    flag_rows,
    has_issue,
    passes,
)
from tests.support import collect_column, make_df, collect_sorted_rows

COLD = Issue("COLD", Severity.INFO, "Temperature")
VERY_COLD = Issue("VERY_COLD", Severity.CRITICAL, "Temperature")
REPEAT = Issue("REPEAT", Severity.WARNING, "Repeats")
NO_STATION = Issue("NO_STATION", Severity.CRITICAL, "Stations")


@pytest.fixture
def readings(spark):
    rows = [
        (1, "a", 5.0),
        (2, "a", -5.0),
        (3, "b", -50.0),
        (4, "z", None),
        (5, None, -1.0),
    ]
    return make_df(spark, "row_id int, station string, degrees double", rows)


@pytest.fixture
def flagged(spark, readings):
    stations_df = make_df(spark, "code string", [("a",), ("a",), ("b",), (None,)])
    rules = [
        Rule(COLD, col("degrees") < 0),
        checks.check_duplicate(REPEAT, ["station"], "row_id"),
        checks.check_parent(NO_STATION, "station", stations_df, "code"),
        checks.check_range(VERY_COLD, "degrees", -40, 60),
    ]
    return flag_rows(readings, rules)


def test_flag_rows_lists_codes_in_rule_order_with_highest_severity(readings, flagged):
    assert flagged.columns == [*readings.columns, "issues", "severity"]
    assert collect_sorted_rows(flagged, "row_id", "issues", "severity") == [
        (1, "", ""),
        (2, "COLD|REPEAT", "WARNING"),
        (3, "COLD|VERY_COLD", "CRITICAL"),
        (4, "NO_STATION", "CRITICAL"),
        (5, "COLD", "INFO"),
    ]


def test_check_summary_sums_issues_and_reports_highest_severity(flagged):
    summary_df = reports.check_summary(flagged, [COLD, VERY_COLD, REPEAT, NO_STATION])
    assert [tuple(row) for row in summary_df.collect()] == [
        ("Temperature", "CRITICAL", 4),
        ("Repeats", "WARNING", 1),
        ("Stations", "CRITICAL", 1),
    ]


def test_has_issue_does_not_match_substrings(spark):
    df = make_df(spark, "issues string", [("VERY_COLD",), ("COLDER",), ("X|COLD|Y",)])
    assert collect_sorted_rows(df.filter(has_issue(COLD))) == [("X|COLD|Y",)]


def test_empty_rule_set_flags_no_rows(readings):
    assert set(collect_sorted_rows(flag_rows(readings, []), "issues", "severity")) == {
        ("", "")
    }


def test_row_passes_when_rule_condition_is_null(readings):
    valid_df = readings.filter(passes([Rule(COLD, col("degrees") < 0)]))
    assert collect_sorted_rows(valid_df, "row_id") == [(1,), (4,)]


def test_rejects_issue_code_containing_separator():
    with pytest.raises(ValueError, match="issue code"):
        Issue("A|B", Severity.INFO, "Both")


def test_weighted_score_is_clamped_at_zero(spark):
    df = make_df(spark, "issues string", [("COLD|VERY_COLD",), ("",)])
    assert collect_sorted_rows(reports.weighted_score(df, [COLD, VERY_COLD])) == [
        (2, 2.1, 0.0)
    ]


@pytest.mark.parametrize("inline_limit", [100, 1], ids=["inline", "joined"])
def test_inline_and_joined_vocabularies_resolve_identically(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_ENTRIES", inline_limit)
    canonical_df = make_df(spark, "name string", [("red",), ("rose",)])
    aliases_df = make_df(
        spark, "other string, name string", [("R", "red"), ("rose", "red")]
    )
    input_df = make_df(
        spark, "row_id int, text string", enumerate(["R", "rose", "r", None])
    )
    resolved_df = vocabulary.Vocabulary(canonical_df, aliases_df).resolve(
        input_df, "text", "colour"
    )
    assert resolved_df.columns == ["row_id", "text", "colour"]
    assert collect_column(resolved_df, "colour") == ["red", "rose", None, None]


def test_declared_rules_report_each_violating_row(spark, monkeypatch):
    monkeypatch.setattr(rule_table, "RULES_PER_SCAN", 1)
    schema = (
        "rule_id bigint, kind string, min_value double, regex string, max_value double, "
        "allowed array<string>"
    )
    rule_rows = [
        (1, "required"),
        (2, "unique"),
        (3, "range", 2.0),
        (4, "pattern", None, "("),
    ]
    rules_df = make_df(spark, schema, rule_rows).selectExpr(
        "*", "'n' AS column_name", "true AS enabled"
    )
    df = make_df(
        spark, "row_id int, n string", enumerate(["2", "2", None, None, "1", "x"])
    )
    batches = rule_table.DeclaredRules.pages(rules_df, ["n"])
    violations = [
        row
        for batch in batches
        for row in collect_sorted_rows(batch.violations(df, "row_id"))
    ]
    assert sorted(violations) == [(1, 2), (2, 1), (3, 1), (4, 3), (5, 3)]


def test_evaluates_all_declared_rules_in_batches(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(rule_table, "RULES_PER_SCAN", 2)
    constants = {
        "column_name": "n",
        "kind": "range",
        "enabled": True,
        "code": "",
        "severity": "",
    }
    rules_df = spark.range(5).selectExpr(
        "id rule_id", "double(id) min_value", "9d max_value"
    )
    rules_df = rules_df.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    df = make_df(spark, "row_id int, n int", enumerate(range(4)))
    result_df = check_declared_rules(df, rules_df, ["n"], "row_id", str(tmp_path))
    assert collect_sorted_rows(result_df, "rule_id", "n_violations") == [
        (n, n) for n in range(5)
    ]


def test_null_counts_supports_arbitrary_columns(spark):
    df = make_df(spark, "a int, b string, c string", [(1, None, ""), (None, None, " ")])
    assert profile.null_counts(df, df.columns).collect() == [
        ("b", 2),
        ("a", 1),
        ("c", 0),
    ]
