"""Shared helpers for load jobs: incremental ingestion, load reports and logging."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from shelfspark.errors import LoadError
from shelfspark.functions.dates import utc_date
from shelfspark.scratch import (
    broadcast_if_small,
    materialize_with_metrics,
    estimate_size_bytes,
)
from shelfspark.sources.tables import LOG_DAY_COLUMN, Table

log = logging.getLogger(__name__)

# A table's metadata logs, committed together with the rows they describe.
LOADED_LOG = "loaded"
REJECTED_LOG = "rejected"
RUNS_LOG = "runs"
SKIPPED_LOG = "skipped"

OnEmpty = Literal["pass", "warn", "raise"]


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a load.

    Attributes:
        rows: the number of rows appended.
        details: a breakdown by run, retailer or problem, as documented by each job.
        errors: the number of errors that need attention.
    """

    rows: int
    details: DataFrame
    errors: int = 0


@dataclass(frozen=True)
class IngestionLog:
    """Tracks which source rows a table has already processed, by their numeric ``key``.

    The log ``name`` is partitioned by the UTC date of the ``time`` column, and a companion log
    stores a count and a checksum of each day's keys. Individual keys are compared only on days
    whose totals differ, so a load's shuffle size and log reads do not grow with the history.
    """

    name: str
    key: str
    time: str

    def entries(self, df: DataFrame) -> dict[str, DataFrame]:
        """Build the log entries that mark ``df`` as processed, keeping all of its columns."""
        dated = self._dated(df)
        return {self.name: dated, f"{self.name}_totals": self._totals(dated)}

    def unseen(self, source: DataFrame, table: Table) -> DataFrame:
        """Return the source rows that the table has not processed, without reading old payloads."""
        processed = table.read_log(
            self.name, f"{self.key} bigint, {LOG_DAY_COLUMN} date"
        )
        if processed is None:
            return source
        unmatched_totals = self._totals(self._dated(source))
        totals_log = table.read_log(f"{self.name}_totals", unmatched_totals.schema)
        if totals_log is not None:
            logged_totals = totals_log.groupBy("day").agg(
                F.sum("rows"), bit_xor("checksum")
            )
            unmatched_totals = unmatched_totals.subtract(logged_totals)
        days = [row.day for row in unmatched_totals.collect()]
        day_filter = col(LOG_DAY_COLUMN).isin(days) | col(LOG_DAY_COLUMN).isNull()
        keys = self._dated(source).where(day_filter).select(self.key)
        return build_key_filter(
            keys.join(processed.where(day_filter), self.key, "left_anti")
        )(source)

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(LOG_DAY_COLUMN, utc_date(self.time))

    def _totals(self, dated: DataFrame) -> DataFrame:
        checksum = bit_xor(xxhash64(self.key))
        by_day = dated.groupBy(col(LOG_DAY_COLUMN).alias("day"))
        return by_day.agg(F.count("*").alias("rows"), checksum.alias("checksum"))


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on the only column of ``keys``, with range predicate pushdown."""
    (key,) = keys.columns
    keys, metrics = materialize_with_metrics(
        keys.distinct(), low=F.min(key), high=F.max(key), size=estimate_size_bytes(keys)
    )
    in_range = col(key).between(metrics["low"], metrics["high"])
    key_lookup = broadcast_if_small(keys, metrics["size"])
    return lambda df: df.where(in_range).join(key_lookup, key, "left_semi")


def log_rows(level: int, template: str, summary: DataFrame) -> None:
    """Log one line per row of ``summary``, whose row count must not grow with the input."""
    for row in summary.hint("rebalance").toLocalIterator():
        log.log(level, template.format(**row.asDict()))


def log_total(
    level: int, count: int, description: str, table: Table, log_name: str
) -> None:
    """Log a nonzero ``count`` with its ``description`` and the path of the log with details."""
    if count:
        log.log(
            level, "%d %s; see %s", count, description, table.log_folder(log_name).path
        )


def report_row_count(row_count: int, table: Table, on_empty: OnEmpty) -> None:
    """Log the number of rows appended, handling an empty load according to ``on_empty``."""
    if row_count == 0 and on_empty == "raise":
        raise LoadError(f"there was nothing to append to {table.folder.path}")
    level = logging.WARNING if row_count == 0 and on_empty == "warn" else logging.INFO
    log.log(level, "appended %d rows to %s", row_count, table.folder.path)
