"""Validate incoming orders and route each exactly once to the repaired output or quarantine."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from rowsieve.plans import repair, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, deduplicate_messages, sales_schema
from rowsieve.sources.batches import BatchStore, Table
from rowsieve.streaming.feed import StreamOptions, write_derived

_VALIDATION_RESULT_SCHEMA = (
    "message_id bigint, received_at timestamp_ntz, issues string, severity string"
)
ACCEPTED = Table(repair.KEPT, f"{_VALIDATION_RESULT_SCHEMA}, {repair.REPAIRED_SCHEMA}")
QUARANTINED = Table(
    repair.QUARANTINED, f"{_VALIDATION_RESULT_SCHEMA}, {sales_schema()}"
)


def start(
    feed: DataFrame,
    store: BatchStore,
    provinces: Provinces,
    price_ceiling: float | None,
    cutoff: date = DEFAULT_CUTOFF,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start routing. ``price_ceiling`` is fixed, so results don't depend on batch boundaries."""

    def route_batch(messages: DataFrame) -> dict[Table, DataFrame]:
        routed = repair.with_disposition(messages)
        return {
            ACCEPTED: repair.get_repaired_rows(routed),
            QUARANTINED: repair.get_quarantined_rows(routed),
        }

    messages = deduplicate_messages(feed)
    flagged = validation.flag_stateless(messages, provinces, cutoff, price_ceiling)
    return write_derived(flagged, store, route_batch, "append", options)


def result(store: BatchStore) -> DataFrame:
    """Return each routed message with its validation result, plus repaired values if accepted."""

    def read_routed(table: Table, *repaired_columns: str) -> DataFrame:
        route = lit(table.name).alias("route")
        result_columns = ("message_id", "order_id", route, "issues", "severity")
        return store.read(table).select(*result_columns, *repaired_columns)

    accepted = read_routed(ACCEPTED, "customer_name", "province", "quantity")
    return accepted.unionByName(read_routed(QUARANTINED), allowMissingColumns=True)
