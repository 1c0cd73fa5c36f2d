"""Check how many times each query scans its input, including jobs run while building the plan."""

import json
import multiprocessing
from collections import Counter
from pathlib import Path

import pytest

from rowsieve.queries import all_queries
from rowsieve.session import build_session
from rowsieve.sources.tables import read_table

# Maximum ratio of rows read by all tasks (including intermediate tables) to rows in sales_raw.
SCAN_BUDGETS = {
    "null_counts": 1,
    "reconcile_revenue": 1,
    "remediate": 1.1,
    "sampled_quality_score": 2.5,
    "flag_rows": 4.1,
    "audit_sales_table": 12,
}


def run_logged(data_dir: str, folder: Path) -> int:
    """Run each query in its own job group with event logging and return the sales_raw row count."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("passes", spark_conf) as spark:
        n_rows = read_table(spark, data_dir, "sales_raw").count()
        for name in SCAN_BUDGETS:
            spark.sparkContext.setJobGroup(name, name)
            all_queries()[name](spark, data_dir).write.format("noop").mode(
                "append"
            ).save()
    return n_rows


@pytest.fixture(scope="module")
def passes(medium, tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("events")
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        n_rows = pool.apply(run_logged, (medium, log_dir))
    (event_log,) = log_dir.glob("local-*")
    job_group_by_stage, records_read = {}, Counter()
    for event in map(json.loads, event_log.read_text().split("\n")[:-1]):
        if event["Event"] == "SparkListenerJobStart":
            job_group = event["Properties"].get("spark.jobGroup.id")
            job_group_by_stage |= dict.fromkeys(event["Stage IDs"], job_group)
        elif event["Event"] == "SparkListenerTaskEnd":
            metrics = event["Task Metrics"]["Input Metrics"]
            records_read[job_group_by_stage[event["Stage ID"]]] += metrics[
                "Records Read"
            ]
    return {name: n_read / n_rows for name, n_read in records_read.items()}


@pytest.mark.parametrize("name", SCAN_BUDGETS)
def test_query_stays_within_scan_budget(passes, name):
    assert 1 <= passes[name] <= SCAN_BUDGETS[name]
