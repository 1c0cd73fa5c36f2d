"""Publish weekly data quality scores and the audit dashboard for BI tools."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trunc, unix_date, when

from rowsieve.operators import reports
from rowsieve.plans import audit, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF
from rowsieve.session import run_concurrently
from rowsieve.sources.batches import BatchStore, Table
from rowsieve.sources.workspace import Scratch

TARGET_SCORE = 95

HISTORY = Table(
    "score_history",
    "week_start date, n_rows bigint, n_flagged bigint, score double, on_target boolean, "
    "score_change double",
    keys=("week_start",),
)
DASHBOARD = Table(
    "dashboard",
    "check_name string, severity string, affected bigint, pct_of_total double",
)


def compute_weekly_scores(
    flagged: DataFrame, target: float = TARGET_SCORE
) -> DataFrame:
    """Return the quality score and its week-over-week change for each order week.

    Rows with unparseable order dates are grouped under a null week.
    """
    with_week = flagged.withColumn("week_start", trunc("order_dt", "week"))
    score = col("score")
    # An unpartitioned window is safe here because there is only one row per calendar week.
    previous_week = Window.orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    score_change = when(
        isnotnull("week_start"), F.round(score - F.max(score).over(previous_week), 1)
    )
    return reports.quality_score(with_week, ["week_start"]).select(
        "week_start",
        col("n_total").alias("n_rows"),
        "n_flagged",
        "score",
        (score > target).alias("on_target"),
        score_change.alias("score_change"),
    )


@dataclass(frozen=True)
class ScoreReport:
    """Weekly scores and dashboard metrics from one run, ready to publish."""

    weeks: DataFrame
    dashboard: DataFrame

    @classmethod
    def measure(
        cls,
        sales: DataFrame,
        provinces: Provinces,
        scratch: Scratch,
        cutoff: date = DEFAULT_CUTOFF,
    ) -> "ScoreReport":
        """Build the report by validating the full table, so duplicates are detected across weeks."""

        def build_weekly_scores() -> DataFrame:
            flagged = validation.flag_sales(sales, provinces, cutoff)
            return scratch.materialize(compute_weekly_scores(flagged))

        def build_dashboard() -> DataFrame:
            return scratch.materialize(audit.dashboard(sales, cutoff))

        return cls(
            *run_concurrently(
                sales.sparkSession, [build_weekly_scores, build_dashboard]
            )
        )

    def publish(self, store: BatchStore) -> bool:
        """Upsert the changed weeks and replace the dashboard, leaving other weeks unchanged.

        Returns False without writing if the store is already up to date.
        """
        changed_weeks = self.weeks.subtract(store.read(HISTORY))
        changed_checks = self.dashboard.subtract(store.read(DASHBOARD))
        if all(
            run_concurrently(
                store.spark, [changed_weeks.isEmpty, changed_checks.isEmpty]
            )
        ):
            return False
        store.commit(
            "publication", {HISTORY: changed_weeks}, {DASHBOARD: self.dashboard}
        )
        store.compact(HISTORY)
        return True
