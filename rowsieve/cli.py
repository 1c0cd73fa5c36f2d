"""Command-line interface with one subcommand per job, each a thin wrapper around the library."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions.parsing import ISO_DATE_FORMAT
from rowsieve.jobs import (
    audit_table,
    backfill,
    consolidate,
    declared_rules,
    dirty_set,
    order_load,
    order_upsert,
    profile_sales,
    quality_run,
    quarantine,
    reconciliation,
    repair_reports,
    validate_files,
    weekly_score,
)
from rowsieve.jobs.inputs import ExportFormat, read_sales
from rowsieve.learning import triage
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF
from rowsieve.plans.sales_faults import DEFAULT_SEED
from rowsieve.plans.synthetic import synthesize_sales
from rowsieve.plans.validation import price_ceiling
from rowsieve.queries import all_queries
from rowsieve.session import build_session
from rowsieve.sources.batches import BatchStore
from rowsieve.sources.workspace import Scratch
from rowsieve.streaming import dashboard, dedupe, identity, orphans, routing
from rowsieve.streaming.feed import StreamOptions, read_feed

MAX_DISPLAY_ROWS = 50
RUN_OUTPUTS = {table.name: table for table in quality_run.OUTPUTS}

OPTIONS = {
    "--input": dict(
        required=True, help="raw sales: a .parquet table, or a CSV file or folder"
    ),
    "--exports": dict(
        required=True, help="a CSV file or folder, or a .parquet table of its lines"
    ),
    "--date-layout": dict(
        default=ISO_DATE_FORMAT, help="the input's dates, as a Spark pattern"
    ),
    "--multiline": dict(
        action="store_true", help="quoted CSV values may hold line breaks"
    ),
    "--source": dict(
        required=True,
        nargs=2,
        action="append",
        metavar=("FOLDER", "DATE_LAYOUT"),
        help="repeatable",
    ),
    "--output": dict(required=True, help="the job's folder"),
    "--lookups": dict(
        help="a folder with the province tables; by default the built-in list"
    ),
    "--cutoff": dict(
        type=date.fromisoformat, default=DEFAULT_CUTOFF, help="the last order day"
    ),
    "--min-score": dict(type=float, help="end with an error if the score is lower"),
    "--sections": dict(
        nargs="+", choices=audit_table.SECTIONS, default=audit_table.SECTIONS
    ),
    "--table-prefix": dict(
        default="sales", help="starts the names of the raw and clean tables"
    ),
    "--stop-after": dict(
        choices=list(RUN_OUTPUTS), help="end the attempt after this output"
    ),
    "--trusted": dict(help="a table of typed orders; by default they are synthesized"),
    "--rows": dict(type=int, default=5000, help="how many orders to synthesize"),
    "--seed": dict(type=int, default=DEFAULT_SEED),
    "--feed": dict(required=True, help="the Parquet files of order messages"),
    "--day": dict(
        required=True, type=date.fromisoformat, help="the day, or the first of a range"
    ),
    "--last-day": dict(type=date.fromisoformat, help="the last day of a range"),
    "--batches": dict(
        type=int, default=1, help="into how many batches to cut the new messages"
    ),
    "--corrections": dict(required=True, help="a table of cell edits"),
    "--table": dict(required=True, help="any Parquet table"),
    "--rules": dict(required=True, help="a table of declared rules"),
    "--id-column": dict(
        default="row_id", help="a unique column that orders the table's rows"
    ),
    "--verdicts": dict(required=True, help="a table of accepted and rejected rows"),
    "--split-day": dict(
        type=date.fromisoformat,
        default=triage.DEFAULT_SPLIT_DAY,
        help="test on verdicts from here",
    ),
    "--customers": dict(required=True, help="the customer master table"),
    "--files-per-batch": dict(type=int, default=1000),
    "--interval": dict(
        help="keep running, such as '1 minute'; by default stop when caught up"
    ),
    "--state-partitions": dict(
        type=int, help="fixed at the first start; by default as shuffles"
    ),
    "--spread-copies": dict(
        action="store_true", help="salt messages that are redelivered a lot"
    ),
    "name": dict(
        choices=sorted(all_queries()), metavar="NAME", help="one of: %(choices)s"
    ),
    "--data": dict(required=True, help="a folder with one <name>.parquet per table"),
    "--save": dict(help="write the whole result to this new folder as Parquet"),
}
# Options added automatically whenever their parent option is used.
DEPENDENT_OPTIONS = dict.fromkeys(
    ("--input", "--exports"), ("--date-layout", "--multiline")
)
STREAM_OPTIONS = (
    "--feed",
    "--output",
    "--files-per-batch",
    "--interval",
    "--state-partitions",
    "--spread-copies",
)

Handler = Callable[[SparkSession, Namespace], Iterable[DataFrame]]
COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Handler], Handler]:
    """Register a subcommand. Its handler returns the reports to print."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("validate", "--exports", "--output", "--lookups", "--cutoff", "--min-score")
def _validate(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Validate, score, repair and quarantine CSV exports."""
    outputs = validate_files.validate_exports(
        spark,
        args.exports,
        _load_provinces(spark, args),
        args.output,
        args.cutoff,
        _get_export_format(args),
    )
    yield from map(outputs.read, validate_files.REPORTS)
    score = outputs.read("score").first().score
    if args.min_score is not None and (score is None or score < args.min_score):
        raise SystemExit(f"the quality score is {score}, short of {args.min_score}")


@command("consolidate", "--source", "--output", "--lookups", "--cutoff")
def _consolidate(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Ingest CSV exports from multiple source systems into one validated table."""
    sources = [consolidate.ExportSource(*source) for source in args.source]
    provinces = _load_provinces(spark, args)
    outputs = consolidate.consolidate_exports(
        spark, sources, provinces, args.output, args.cutoff
    )
    return [
        outputs.landed.groupBy("source_no", "severity").count(),
        outputs.unusable_files,
    ]


@command(
    "audit",
    "--input",
    "--output",
    "--lookups",
    "--cutoff",
    "--sections",
    "--table-prefix",
)
def _audit(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Run the audits, build the clean table and verify it."""
    sales_df = _load_sales(spark, args)
    provinces = _load_provinces(spark, args)
    row_counts_df = audit_table.run_audit(
        sales_df, provinces, args.output, args.table_prefix, args.sections, args.cutoff
    )
    return [row_counts_df]


@command("profile", "--input", "--output", "--lookups", "--cutoff")
def _profile(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Profile missing values, province spellings, prices and the impact of repair."""
    sales_df = _load_sales(spark, args)
    provinces = _load_provinces(spark, args)
    return profile_sales.write_profiles(
        sales_df, provinces, args.output, args.cutoff
    ).values()


@command("quality-run", "--input", "--output", "--lookups", "--cutoff", "--stop-after")
def _quality_run(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Validate and clean sales data in a single resumable run."""
    sales_df = _load_sales(spark, args)
    store = BatchStore(spark, args.output)
    stop_after = RUN_OUTPUTS.get(args.stop_after)
    quality_run.run_attempt(
        sales_df, _load_provinces(spark, args), store, args.cutoff, stop_after
    )
    return [quality_run.describe_outputs(store)]


@command("check-rules", "--table", "--rules", "--output", "--id-column")
def _check_rules(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Validate any table against a table of declarative rules."""
    df = spark.read.parquet(args.table)
    rules_df = spark.read.parquet(args.rules)
    columns = df.drop(args.id_column).columns
    return [
        declared_rules.check_declared_rules(
            df, rules_df, columns, args.id_column, args.output
        )
    ]


@command(
    "triage",
    "--input",
    "--verdicts",
    "--output",
    "--lookups",
    "--split-day",
    "--cutoff",
)
def _triage(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Score each row by its probability of being rejected in review."""
    sales_df = _load_sales(spark, args)
    verdicts_df = spark.read.parquet(args.verdicts)
    _, metrics_df = triage.triage_rows(
        sales_df,
        verdicts_df,
        _load_provinces(spark, args),
        args.output,
        args.split_day,
        args.cutoff,
    )
    return [metrics_df]


@command("release", "--input", "--corrections", "--output", "--lookups", "--cutoff")
def _release(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Apply corrections to quarantined rows and release those that now pass."""
    provinces = _load_provinces(spark, args)
    store = BatchStore(spark, args.output)
    quarantine.route_sales(_load_sales(spark, args), provinces, store, args.cutoff)
    corrections_df = spark.read.parquet(args.corrections)
    quarantine.release_corrected(corrections_df, provinces, store, args.cutoff)
    return [store.read(quarantine.RECHECKS).groupBy("released", "remaining").count()]


@command("repair-trail", "--input", "--output", "--lookups", "--cutoff")
def _repair_trail(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Write an audit trail of the rows removed and values changed by repair."""
    sales_df = _load_sales(spark, args)
    provinces = _load_provinces(spark, args)
    trail_df = repair_reports.write_repair_trail(
        sales_df, provinces, args.output, args.cutoff
    )
    return [trail_df.groupBy("action").count()]


@command("backfill", "--input", "--customers", "--output", "--lookups", "--cutoff")
def _backfill(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Backfill missing or invalid contact fields in the repaired table from the customer master."""
    sales_df = _load_sales(spark, args)
    customers_df = spark.read.parquet(args.customers)
    provinces = _load_provinces(spark, args)
    outputs = backfill.backfill_contacts(
        sales_df, customers_df, provinces, args.output, args.cutoff
    )
    return [outputs.fills.groupBy("column_name").count()]


@command("publish", "--input", "--output", "--lookups", "--cutoff")
def _publish(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Publish the weekly quality scores and the dashboard."""
    sales_df = _load_sales(spark, args)
    store = BatchStore(spark, args.output)
    provinces = _load_provinces(spark, args)
    with Scratch(spark, "score-report") as scratch:
        weekly_score.ScoreReport.measure(
            sales_df, provinces, scratch, args.cutoff
        ).publish(store)
    history_df = store.read(weekly_score.HISTORY).orderBy("week_start", ascending=False)
    return [history_df, store.read(weekly_score.DASHBOARD)]


@command("reconcile", "--feed", "--output", "--day", "--last-day")
def _reconcile(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Recompute revenue for messages from a single day or a date range."""
    store = BatchStore(spark, args.output)
    last_day = args.last_day or args.day
    reconciliation.reconcile_days(
        spark.read.parquet(args.feed), store, args.day, last_day
    )
    return [
        reconciliation.get_daily_summary(store).orderBy("received_day", ascending=False)
    ]


@command("load-orders", "--input", "--feed", "--output", "--lookups", "--batches")
def _load_orders(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Insert new orders from the feed and reject duplicates."""
    provinces = _load_provinces(spark, args)
    store = BatchStore(spark, args.output)
    order_load.initialize_orders(_load_sales(spark, args), provinces, store)
    order_load.load_feed(spark.read.parquet(args.feed), provinces, store, args.batches)
    return [store.read(order_load.ARRIVALS).groupBy("outcome").count()]


@command(
    "upsert-orders",
    "--input",
    "--feed",
    "--output",
    "--lookups",
    "--cutoff",
    "--batches",
)
def _upsert_orders(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Upsert new and updated orders from the feed into the clean table."""
    provinces = _load_provinces(spark, args)
    store = BatchStore(spark, args.output)
    order_upsert.initialize_clean_table(
        _load_sales(spark, args), provinces, store, args.cutoff
    )
    feed_df = spark.read.parquet(args.feed)
    order_upsert.merge_feed(feed_df, provinces, store, args.batches, args.cutoff)
    batch_counts_df = store.history(order_upsert.CLEAN).groupBy("batch").count()
    return [batch_counts_df.orderBy("batch", ascending=False)]


@command("dirty-set", "--trusted", "--rows", "--seed", "--output", "--lookups")
def _dirty_set(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Write a dataset with injected faults, along with its clean copy."""
    aliases = _load_provinces(spark, args).aliases
    dirty_df = dirty_set.write_dirty_dataset(
        _load_trusted_orders(spark, args), aliases, args.output, args.seed
    )
    return [dirty_set.fault_counts(dirty_df)]


@command("recall", "--trusted", "--rows", "--seed", "--output", "--lookups", "--cutoff")
def _recall(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Measure the recall of the validation rules on injected faults."""
    trusted_df = _load_trusted_orders(spark, args)
    provinces = _load_provinces(spark, args)
    return [
        dirty_set.measure_recall(
            trusted_df, provinces, args.output, args.seed, args.cutoff
        )
    ]


@command(
    "repair-accuracy",
    "--trusted",
    "--rows",
    "--seed",
    "--output",
    "--lookups",
    "--cutoff",
)
def _repair_accuracy(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Measure which injected faults are corrected, removed or left incorrect by repair."""
    trusted_df = _load_trusted_orders(spark, args)
    provinces = _load_provinces(spark, args)
    return [
        repair_reports.measure_repair(
            trusted_df, provinces, args.output, args.seed, args.cutoff
        )
    ]


@command("stream-route", *STREAM_OPTIONS, "--input", "--lookups", "--cutoff")
def _stream_route(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Validate and route streaming orders, using a price ceiling computed from the input."""
    feed_df, store = _open_stream(spark, args)
    provinces = _load_provinces(spark, args)
    ceiling = price_ceiling(_load_sales(spark, args))
    routing.start(
        feed_df, store, provinces, ceiling, args.cutoff, _get_stream_options(args)
    ).awaitTermination()
    return []


@command("stream-dedupe", *STREAM_OPTIONS)
def _stream_dedupe(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Deduplicate streaming orders by order key."""
    dedupe.start(
        *_open_stream(spark, args), options=_get_stream_options(args)
    ).awaitTermination()
    return []


@command("stream-dashboard", *STREAM_OPTIONS, "--cutoff")
def _stream_dashboard(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Update the dashboard's daily counts from the order stream."""
    dashboard.start(
        *_open_stream(spark, args), args.cutoff, options=_get_stream_options(args)
    ).awaitTermination()
    return []


@command("stream-conflicts", *STREAM_OPTIONS)
def _stream_conflicts(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Emit an alert when an email address is used by a second customer."""
    identity.start(
        *_open_stream(spark, args), options=_get_stream_options(args)
    ).awaitTermination()
    return []


@command("stream-orphans", *STREAM_OPTIONS, "--customers")
def _stream_orphans(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Report streaming orders that reference unknown customers."""
    customers_df = spark.read.parquet(args.customers)
    orphans.start(
        *_open_stream(spark, args), customers_df, options=_get_stream_options(args)
    ).awaitTermination()
    return []


@command("query", "name", "--data", "--save")
def _query(spark: SparkSession, args: Namespace) -> Iterable[DataFrame]:
    """Run a built-in query against a data folder."""
    result_df = all_queries()[args.name](spark, args.data)
    if not args.save:
        return [result_df]
    result_df.write.parquet(args.save)
    return []


def _load_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_sales(spark, args.input, _get_export_format(args))


def _get_export_format(args: Namespace) -> ExportFormat:
    return ExportFormat(args.date_layout, args.multiline)


def _load_provinces(spark: SparkSession, args: Namespace) -> Provinces:
    return (
        Provinces.read(spark, args.lookups)
        if args.lookups
        else Provinces.standard(spark)
    )


def _load_trusted_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.trusted:
        return spark.read.parquet(args.trusted)
    orders_df = synthesize_sales(spark.range(args.rows), "id", args.seed)
    return orders_df.withColumnRenamed("source_key", "sale_id")


def _open_stream(spark: SparkSession, args: Namespace) -> tuple[DataFrame, BatchStore]:
    feed_df = read_feed(spark, args.feed, args.files_per_batch, args.spread_copies)
    return feed_df, BatchStore(spark, args.output)


def _get_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(args.interval, args.state_partitions)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(
        "rowsieve", description="Data quality jobs on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, (handler, options) in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            for arg_name in (option, *DEPENDENT_OPTIONS.get(option, ())):
                subparser.add_argument(arg_name, **OPTIONS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of each report."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rowsieve").setLevel(logging.INFO)
    for report_df in args.handler(build_session(f"rowsieve {args.command}"), args):
        report_df.show(MAX_DISPLAY_ROWS, truncate=False)
