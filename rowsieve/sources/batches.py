"""Crash-safe Parquet tables that a job writes incrementally in atomic batches.

A batch writes a new subdirectory (a part) in each table it modifies, then one commit marker::

    <folder>/<table>/batch=000000002-<attempt>-<name>/part-*.parquet
    <folder>/_committed/000/000/002-<name>

The latest marker lists the active parts, so a batch commits atomically across its tables and
output from an interrupted attempt is never read. Finding that marker takes three small directory
listings, regardless of history length. Files are never overwritten or deleted. Each store supports
only one writer at a time.
"""

import json
import logging
import re
import secrets
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from rowsieve.operators.duplicates import keep_first
from rowsieve.operators.skew import null_safe_join
from rowsieve.session import run_concurrently
from rowsieve.sources import files
from rowsieve.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

COMPACTION_THRESHOLD = 30
# Compaction rewrites a table's base part only once the deltas reach this fraction of its rows.
REWRITE_FRACTION = 0.2
NUM_KEY_BUCKETS = 32


@dataclass(frozen=True)
class Table:
    """The definition of a table in a batch store.

    Without ``keys``, batches append rows. With ``keys``, batches are upserts and must hold one row
    per key. ``section`` is a SQL expression with a bounded number of integer values, such as a
    month. Each value is written to its own partition, so lookups can use partition pruning.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    section: str = ""


def key_bucket(column: str) -> str:
    """Build a hash-bucket ``section`` expression for a lookup key with no time ordering."""
    return f"pmod(xxhash64({column}), {NUM_KEY_BUCKETS})"


class Snapshot(NamedTuple):
    """Commit marker contents: commit number, the job's last batch and each table's active parts."""

    number: int
    last_batch: str | None
    parts: dict[str, list[str]]


class _TableWrite(NamedTuple):
    """A pending write: a table's new rows and the slice of its existing parts to retain."""

    table: Table
    rows: DataFrame
    kept: slice


class BatchStore:
    """The tables and commit log of a single job."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if there are no commits."""
        for marker in self._markers(f"{self.folder}/_committed"):
            return Snapshot(**json.loads(files.read_text(self.spark, marker)))
        return Snapshot(0, None, {})

    def batches(self) -> list[str]:
        """Return all committed batch names, oldest first. This lists the entire commit log."""
        markers = self._markers(f"{self.folder}/_committed")
        return [marker.rpartition("/")[2].partition("-")[2] for marker in markers][::-1]

    def commit(
        self,
        name: str,
        changes: Mapping[Table, DataFrame] | None = None,
        replacements: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Atomically append or upsert ``changes`` and overwrite the tables in ``replacements``."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
            raise ValueError(
                f"a batch name holds letters, digits, '_' and '-', not {name!r}"
            )
        writes = [
            _TableWrite(*change, slice(None)) for change in (changes or {}).items()
        ]
        writes += [
            _TableWrite(*overwrite, slice(0))
            for overwrite in (replacements or {}).items()
        ]
        self._commit(name, writes, self.snapshot()._replace(last_batch=name))

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, as of this call."""
        parts = self._parts(table)
        if not table.keys or len(parts) < 2:
            return self._scan(table, parts).drop("batch")
        # The oldest (base) part holds most of the rows, so only anti-join it on the changed keys.
        base_df = self._scan(table, parts[:1])
        delta_df = self._scan(table, parts[1:])
        unchanged_df = null_safe_join(
            base_df, delta_df.select(*table.keys), table.keys, "left_anti"
        )
        return unchanged_df.unionByName(_get_latest_records(delta_df, table)).drop(
            "batch"
        )

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which holds a subset of the key columns.

        Only the ``section`` partitions that occur in ``keys_df`` are read, so it must include the
        columns used by the ``section`` expression.
        """
        sections = None
        if table.section:
            sections = [
                row[0] for row in keys_df.selectExpr(table.section).distinct().collect()
            ]
        stored_df = self._scan(table, self._parts(table), sections)
        matched_df = null_safe_join(stored_df, keys_df, keys_df.columns, "left_semi")
        return _get_latest_records(matched_df, table).drop("batch")

    def history(self, table: Table) -> DataFrame:
        """Return every row version in the table's active parts, with its ``batch``."""
        return self._scan(table, self._parts(table))

    def compact(self, table: Table, max_parts: int = COMPACTION_THRESHOLD) -> None:
        """Compact a table if it has more than ``max_parts`` active parts."""
        snapshot = self.snapshot()
        if len(parts := snapshot.parts.get(table.name, [])) <= max_parts:
            return
        base_df = self._scan(table, parts[:1])
        delta_df = self._scan(table, parts[1:])
        if delta_df.count() < REWRITE_FRACTION * base_df.count():
            write = _TableWrite(table, _get_latest_records(delta_df, table), slice(1))
        else:
            write = _TableWrite(table, self.read(table), slice(0))
        self._commit(f"compact-{table.name}", [write], snapshot)

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded and uncommitted directories, safe to delete while no job is running."""
        root = f"{self.folder}/{table.name}"
        active_parts = set(self._parts(table))
        names = files.list_names(self.spark, root)
        return [f"{root}/{name}" for name in names if name not in active_parts]

    def _commit(self, name: str, writes: list[_TableWrite], snapshot: Snapshot) -> None:
        version = f"{snapshot.number + 1:09d}"
        part = f"batch={version}-{secrets.token_hex(4)}-{name}"
        run_concurrently(
            self.spark, [partial(self._write, write, part) for write in writes]
        )
        parts = dict(snapshot.parts)
        for table, _, retained_slice in writes:
            parts[table.name] = [*parts.get(table.name, [])[retained_slice], part]
        new_snapshot = Snapshot(snapshot.number + 1, snapshot.last_batch, parts)
        marker = f"{self.folder}/_committed/{version[:3]}/{version[3:6]}/{version[6:]}-{name}"
        files.create_marker(self.spark, marker, json.dumps(new_snapshot._asdict()))
        log.info("committed %s in %s", name, self.folder)

    def _markers(self, folder: str, depth: int = 3) -> Iterator[str]:
        """Yield commit marker paths, newest first, listing each directory lazily."""
        for name in reversed(files.list_names(self.spark, folder)):
            if name[0].isdigit():
                path = f"{folder}/{name}"
                yield from self._markers(path, depth - 1) if depth > 1 else [path]

    def _parts(self, table: Table) -> list[str]:
        return self.snapshot().parts.get(table.name, [])

    def _scan(
        self, table: Table, parts: list[str], sections: list[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromDDL(f"{table.schema}, batch string")
        if not parts:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).filter(lit(False))
        root = f"{self.folder}/{table.name}"
        column_names = schema.fieldNames()
        reader = self.spark.read.schema(schema.add("section", "integer")).option(
            "basePath", root
        )
        df = reader.parquet(*(f"{root}/{part}" for part in parts))
        if sections is not None:
            df = df.filter(col("section").isin(sections))
        return df.select(*column_names)

    def _write(self, write: _TableWrite, part: str) -> None:
        table = write.table
        df = conform_to_schema(write.rows, table.schema)
        partition_cols = list(table.partition_by)
        if table.section:
            partition_cols.append("section")
            df = df.withColumn("section", expr(table.section)).hint(
                "rebalance", *partition_cols
            )
        df.write.parquet(
            f"{self.folder}/{table.name}/{part}", partitionBy=partition_cols or None
        )


def _get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    return keep_first(df, table.keys, [desc("batch")]) if table.keys else df
