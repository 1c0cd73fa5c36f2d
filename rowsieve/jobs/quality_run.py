"""Run validation followed by the audit's cleaning step as a single resumable job."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from rowsieve.operators import reports
from rowsieve.plans import audit, repair, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, RAW_COLUMNS
from rowsieve.sources.batches import BatchStore, Table
from rowsieve.sources.tables import require_columns

FLAGGED = Table("flagged", validation.FLAGGED_SCHEMA)
REMEDIATED = Table("remediated", repair.REMEDIATED_SCHEMA)
QUARANTINED = Table("quarantined", repair.QUARANTINED_SCHEMA)
CHECK_RESULTS = Table(
    "check_results", "check_name string, severity string, affected bigint"
)
CLEAN = Table("clean", f"row_id bigint, {audit.CLEAN_SCHEMA}")
OUTPUTS = (FLAGGED, REMEDIATED, QUARANTINED, CHECK_RESULTS, CLEAN)

_ATTEMPT_PREFIX = "attempt-with-cutoff-"


def run_attempt(
    sales: DataFrame,
    provinces: Provinces,
    store: BatchStore,
    cutoff: date = DEFAULT_CUTOFF,
    stop_after: Table | None = None,
) -> None:
    """Write the outputs in order through ``stop_after``, skipping those already completed.

    Only ``flagged`` reads the input. The other outputs are derived from the stored ``flagged``
    table, so all five stay consistent even if the input changes between attempts.
    """
    require_columns(sales, RAW_COLUMNS)
    attempt_name = f"{_ATTEMPT_PREFIX}{cutoff.isoformat()}"
    committed_batches = store.batches()
    if committed_batches and committed_batches[0] != attempt_name:
        raise ValueError(
            f"{store.folder} holds a run with another cutoff: {committed_batches[0]}"
        )
    requested_tables = (
        OUTPUTS[: OUTPUTS.index(stop_after) + 1] if stop_after else OUTPUTS
    )
    pending_tables = [
        table for table in requested_tables if table.name not in committed_batches
    ]
    if not pending_tables:
        return

    def route_flagged_rows() -> DataFrame:
        return repair.with_disposition(store.read(FLAGGED))

    builders = {
        FLAGGED: lambda: validation.flag_for_storage(sales, provinces, cutoff),
        REMEDIATED: lambda: repair.get_repaired_rows(route_flagged_rows()),
        QUARANTINED: lambda: repair.get_quarantined_rows(route_flagged_rows()),
        CHECK_RESULTS: lambda: reports.check_summary(
            store.read(FLAGGED), validation.ISSUES
        ),
        CLEAN: lambda: audit.clean_table(store.read(FLAGGED), provinces, cutoff),
    }
    store.commit(attempt_name)
    for table in pending_tables:
        store.commit(table.name, {table: builders[table]()})


def get_completed_outputs(store: BatchStore) -> dict[str, int]:
    """Map each output in the commit log to the 1-based number of the attempt that completed it."""
    completed, attempt = {}, 0
    for batch_name in store.batches():
        if batch_name.startswith(_ATTEMPT_PREFIX):
            attempt += 1
        else:
            completed[batch_name] = attempt
    return completed


def describe_outputs(store: BatchStore) -> DataFrame:
    """Return the row count, distinct order count and attempt number of each completed output."""
    attempt_by_output = get_completed_outputs(store)
    if not attempt_by_output:
        raise ValueError(f"{store.folder} holds no completed output")

    def describe_table(table: Table) -> DataFrame:
        df = store.read(table)
        n_orders = count_distinct("order_id") if "order_id" in df.columns else lit(None)
        return df.agg(
            lit(table.name).alias("output_name"),
            count("*").alias("n_rows"),
            n_orders.cast("bigint").alias("n_orders"),
            lit(attempt_by_output[table.name]).alias("attempt"),
        )

    return reduce(
        DataFrame.union,
        (describe_table(t) for t in OUTPUTS if t.name in attempt_by_output),
    )
