"""Quarantine rows that can't be repaired safely, and release them once they are corrected."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, inline, lit, struct, when

from rowsieve.operators.corrections import apply_corrections
from rowsieve.operators.flagging import flag_rows, is_flagged
from rowsieve.plans import repair, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, RAW_COLUMNS, SALES_COLUMNS
from rowsieve.sources.batches import BatchStore, Table
from rowsieve.sources.tables import require_columns
from rowsieve.sources.workspace import Scratch

# Partitioned by disposition, so all rows are written in a single pass. The kept partition holds
# repaired rows and serves as the remediated table. Released rows are appended to it.
ROUTED = Table(
    "routed",
    f"{validation.FLAGGED_SCHEMA}, disposition string",
    partition_by=("disposition",),
)
# Rows awaiting correction. Corrections update a row's values, not its original validation results.
QUARANTINE = Table("quarantine", validation.FLAGGED_SCHEMA)
CORRECTION_LOG = Table(
    "correction_log",
    "row_id bigint, correction_id bigint, column_name string, old_value string, new_value string",
)
RECHECKS = Table(
    "rechecks",
    "row_id bigint, n_corrected bigint, unit_price string, order_date string, ship_date string, "
    "remaining string, released boolean",
    keys=("row_id",),
)


def route_sales(
    sales: DataFrame,
    provinces: Provinces,
    store: BatchStore,
    cutoff: date = DEFAULT_CUTOFF,
) -> None:
    """Write each row as kept, quarantined or duplicate, skipping steps that are already committed.

    The quarantine table is populated for corrections only if the stored and input row counts match.
    """
    require_columns(sales, RAW_COLUMNS)
    committed_batches = store.batches()
    if ROUTED.name not in committed_batches:
        routed = repair.with_disposition(
            validation.flag_for_storage(sales, provinces, cutoff)
        )
        store.commit(ROUTED.name, {ROUTED: _repair_kept(routed)})
    if QUARANTINE.name not in committed_batches:
        stored = store.read(ROUTED)
        if (n_stored := stored.count()) != (n_input := sales.count()):
            raise RuntimeError(
                f"the input has {n_input} rows but {store.folder} has {n_stored}"
            )
        store.commit(QUARANTINE.name, {QUARANTINE: repair.get_quarantined_rows(stored)})


def remediated(store: BatchStore) -> DataFrame:
    """Return the remediated table: rows kept initially plus rows released from quarantine."""
    kept_rows = store.read(ROUTED).filter(col("disposition") == repair.KEPT)
    return kept_rows.select(*RAW_COLUMNS).withColumn(
        "quantity", col("quantity").cast("bigint")
    )


def release_corrected(
    corrections: DataFrame,
    provinces: Provinces,
    store: BatchStore,
    cutoff: date = DEFAULT_CUTOFF,
) -> None:
    """Correct and revalidate quarantined rows, moving those that pass to the remediated table.

    A row is released and removed from quarantine in the same commit, so a later run can't release
    it again. Duplicate checks are not rerun.
    """
    with Scratch(store.spark, "release") as scratch:
        revalidated = scratch.materialize(
            _revalidate(store.read(QUARANTINE), corrections, cutoff)
        )
        flattened = revalidated.select(*RAW_COLUMNS, "evidence.*", "released")
        released = validation.with_province(flattened.filter("released"), provinces)
        applied_corrections = revalidated.select("row_id", inline("edits"))
        logged_ids = store.read(CORRECTION_LOG).select("correction_id")
        store.commit(
            "release",
            changes={
                ROUTED: _repair_kept(
                    released.withColumn("disposition", lit(repair.KEPT))
                ),
                CORRECTION_LOG: applied_corrections.join(
                    logged_ids, "correction_id", "left_anti"
                ),
                RECHECKS: revalidated,
            },
            replacements={QUARANTINE: flattened.filter("NOT released")},
        )
    store.compact(RECHECKS)


def _revalidate(
    quarantined: DataFrame, corrections: DataFrame, cutoff: date
) -> DataFrame:
    """Return corrected rows with their ``remaining`` blocking issues and original ``evidence``."""
    validation_results = struct(
        *(column for column in quarantined.columns if column not in RAW_COLUMNS)
    )
    nested = quarantined.select(*RAW_COLUMNS, validation_results.alias("evidence"))
    corrected = apply_corrections(nested, corrections, SALES_COLUMNS)
    flagged = flag_rows(
        validation.with_parsed_values(corrected), validation.blocking_rules(cutoff)
    )
    return flagged.select(
        *corrected.columns,
        array_size("edits").alias("n_corrected"),
        col("issues").alias("remaining"),
        (~is_flagged()).alias("released"),
    )


def _repair_kept(routed: DataFrame) -> DataFrame:
    is_kept = col("disposition") == repair.KEPT
    return routed.withColumns(
        {
            column: when(is_kept, repair_expr.cast("string")).otherwise(col(column))
            for column, repair_expr in repair.repair_expressions().items()
        }
    )
