"""End-to-end CLI tests, from argument parsing to written output."""

import re
import shutil

import pytest

from rowsieve.cli import main
from rowsieve.plans.provinces import Provinces
from rowsieve.sources.tables import read_stored_table
from tests.datasets import VALID_SALE
from tests.support import collect_sorted_rows


def test_builtin_province_aliases_match_lookup_table(spark, provinces):
    assert collect_sorted_rows(
        Provinces.standard(spark).aliases
    ) == collect_sorted_rows(provinces.aliases)


def test_generates_validates_and_audits_dataset(spark, tmp_path, capsys):
    main(f"dirty-set --rows 300 --output {tmp_path}/set".split())
    validate_cmd = f"validate --min-score 95 --output {tmp_path}/validated --exports {tmp_path}/set"
    main(f"{validate_cmd}/clean".split())
    assert "|300    |0        |300    |100.0|" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="short of 95"):
        main(f"{validate_cmd}/dirty".split())
    audit_cmd = f"audit --input {tmp_path}/set/dirty --output {tmp_path}/audit --sections summary"
    main(f"{audit_cmd} --table-prefix from_the_command_line".split())
    assert (
        read_stored_table(spark, f"{tmp_path}/audit/audit_dashboard")
        .filter("affected = 0")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "quality-run --input {sales} --stop-after flagged",
        "release --input {sales} --corrections {data}/sales_corrections.parquet",
        "publish --input {sales} --lookups {data} --cutoff 2024-01-01",
        "reconcile --feed {inbox} --day 2024-06-03",
        "load-orders --input {sales} --feed {inbox}",
        "upsert-orders --input {sales} --feed {inbox}",
        "stream-route --feed {inbox} --input {sales}",
        "stream-dedupe --feed {inbox} --spread-copies",
        "stream-dashboard --feed {inbox}",
        "stream-conflicts --feed {inbox}",
        "stream-orphans --feed {inbox} --customers {data}/crm_customers.parquet",
    ],
    ids=lambda arguments: arguments.split()[0],
)
def test_job_commits_to_output_directory(small, store, tmp_path, arguments):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(f"{small}/sales_feed.parquet", inbox)
    command = arguments.format(
        data=small, sales=f"{small}/sales_raw.parquet", inbox=inbox
    )
    main([*command.split(), "--output", store.folder])
    assert store.batches()


@pytest.mark.parametrize(
    ("arguments", "reported"),
    [
        ("recall --trusted {0}/sales_trusted.parquet", "bad_email"),
        (
            "profile --input {0}/sales_raw.parquet",
            "(?s)n_missing.*bin_no.*whisker_lo.*n_after",
        ),
        (
            "triage --input {0}/sales_raw.parquet --verdicts {0}/review_labels.parquet",
            "roc_auc",
        ),
        (
            "check-rules --table {0}/sales_trusted.parquet --id-column sale_id "
            "--rules {0}/quality_rules.parquet",
            "PRICE_FLOOR +.CRITICAL.passed",
        ),
        ("repair-trail --input {0}/sales_raw.parquet", "strip_name"),
        (
            "backfill --input {0}/sales_raw.parquet --customers {0}/crm_customers.parquet",
            "phone",
        ),
        ("repair-accuracy --rows 300", "n_restored"),
    ],
    ids=lambda value: value.split()[0] if " --" in value else "",
)
def test_job_prints_report(spark, small, tmp_path, capsys, arguments, reported):
    main([*arguments.format(small).split(), "--output", str(tmp_path)])
    assert re.search(reported, capsys.readouterr().out)


def test_validates_exports_with_different_column_order_and_date_format(
    spark, tmp_path, capsys
):
    reordered_sale = {
        **dict(reversed(VALID_SALE.items())),
        "order_date": "2024-01-10 08:30:00",
    }
    lines = [
        reordered_sale,
        *(
            (reordered_sale | {"ship_date": f"2024-01-{d} 00:00:00"}).values()
            for d in ("09", "12")
        ),
    ]
    exports_dir = tmp_path / "exports"
    date_format = "yyyy-MM-dd HH:mm:ss"
    exports_dir.mkdir()
    (exports_dir / "good.csv").write_text(
        "\n".join(",".join(f'"{v}"' for v in line) for line in lines)
    )
    (exports_dir / "bad.csv").write_text("order_id,total\nORD9,1\n")

    main(
        [
            *f"validate --exports {exports_dir} --output {tmp_path}/checked --date-layout".split(),
            date_format,
        ]
    )
    flagged_df = spark.read.csv(f"{tmp_path}/checked/version-1/flagged", header=True)
    assert collect_sorted_rows(flagged_df, "issues") == [
        ("DUPLICATE",),
        ("SHIP_BEFORE_ORDER",),
    ]
    assert "the header lacks customer_id" in capsys.readouterr().out

    main(
        [
            *f"consolidate --output {tmp_path}/intake --source {exports_dir}".split(),
            date_format,
        ]
    )
    landed_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/intake/landed"), "ship_date", "issues"
    )
    assert landed_rows == [
        ("2024-01-09", "SHIP_BEFORE_ORDER"),
        ("2024-01-12", "DUPLICATE"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/intake/set_aside")) == [
        (0, "bad.csv", 2, "ORD9,1")
    ]


def test_query_saves_full_result(spark, small, tmp_path):
    main(f"query null_counts --data {small} --save {tmp_path}/result".split())
    assert spark.read.parquet(f"{tmp_path}/result").count() == 7
