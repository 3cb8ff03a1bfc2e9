"""Store and archive price snapshots of the tracked basket."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size

from shelfspark.jobs.loading import (
    RUNS_LOG,
    IngestionLog,
    LoadReport,
    OnEmpty,
    log_total,
    report_row_count,
    build_key_filter,
)
from shelfspark.operators.basket import basket_runs, basket_snapshot, nest_payloads
from shelfspark.operators.responses import BASKET, filter_by_feed
from shelfspark.scratch import materialize
from shelfspark.sources.layouts import BASKET_ARCHIVE, BASKET_SNAPSHOTS
from shelfspark.sources.tables import Table

_SEARCH_LOG = IngestionLog("searches", "response_id", "run_ts")
_DETAIL_LOG = IngestionLog("details", "detail_id", "fetched_at")


def load_basket_snapshots(
    responses_df: DataFrame,
    details_df: DataFrame,
    tracked_df: DataFrame,
    table_path: str,
    archive_path: str,
    *,
    on_empty: OnEmpty = "warn",
) -> tuple[DataFrame, LoadReport]:
    """Compute and store basket prices for every run with a new search or detail response.

    The table's ingestion logs retain processed responses. The table and archive therefore match a
    single full load, however responses are split across loads and even if old input is removed.

    Returns the snapshot records for those runs, and a report with each run's record count and
    unmatched items. A run with no records counts as an error.
    """
    table = Table(responses_df.sparkSession, table_path, BASKET_SNAPSHOTS)
    searches_df = _SEARCH_LOG.unseen(filter_by_feed(responses_df, BASKET), table)
    details_df = _DETAIL_LOG.unseen(details_df, table)
    log_entries = _SEARCH_LOG.entries(searches_df) | _DETAIL_LOG.entries(details_df)
    searches_df, details_df = _union_previous_responses(searches_df, details_df, table)

    affected_runs_df = materialize(searches_df.select("run_id", "run_ts").distinct())
    scope_df = affected_runs_df.withColumnRenamed("run_ts", "snapshot_ts")
    snapshot_df = materialize(basket_snapshot(searches_df, details_df, tracked_df))
    run_summary_df = materialize(
        basket_runs(
            affected_runs_df.select("run_id").distinct(), snapshot_df, tracked_df
        )
    )

    # Write the table last: it tracks processed responses, so an interrupted load can be retried.
    archive_snapshot(snapshot_df, archive_path, scope_df)
    row_count = table.replace_groups(
        scope_df, ["run_id"], snapshot_df, logs=log_entries | {RUNS_LOG: run_summary_df}
    )

    error_count = _log_run_summary(run_summary_df, table)
    report_row_count(row_count, table, on_empty)
    return snapshot_df, LoadReport(row_count, run_summary_df, error_count)


def archive_snapshot(
    snapshot_df: DataFrame, archive_path: str, runs_df: DataFrame | None = None
) -> int:
    """Overwrite the snapshot's runs in a JSON Lines archive partitioned by UTC date.

    Args:
        runs_df: ``run_id`` and ``snapshot_ts`` of the runs to overwrite. Needed if some runs may
            have no records in ``snapshot_df``.
    """
    archive = Table(snapshot_df.sparkSession, archive_path, BASKET_ARCHIVE)
    scope_df = snapshot_df if runs_df is None else runs_df
    return archive.replace_groups(scope_df, ["run_id"], nest_payloads(snapshot_df))


def _log_run_summary(run_summary_df: DataFrame, table: Table) -> int:
    """Log run totals and return the number of runs with no records."""
    run_count, record_count, incomplete_count, empty_count = run_summary_df.agg(
        count("*"),
        F.sum("records"),
        count_if(size("missing_items") > 0),
        count_if(col("records") == 0),
    ).first()
    log_total(
        logging.INFO, run_count, f"basket runs: {record_count} records", table, RUNS_LOG
    )
    log_total(
        logging.WARNING,
        incomplete_count,
        "basket runs have items without a hit",
        table,
        RUNS_LOG,
    )
    log_total(
        logging.ERROR, empty_count, "basket runs have no hit at all", table, RUNS_LOG
    )
    return empty_count


def _union_previous_responses(
    searches_df: DataFrame, details_df: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Union new responses with previously ingested responses from the same runs."""
    previous_searches_df = table.read_log(_SEARCH_LOG.name, searches_df.schema)
    previous_details_df = table.read_log(_DETAIL_LOG.name, details_df.schema)
    if previous_searches_df is None:
        return searches_df, details_df
    filter_to_affected_runs = build_key_filter(
        searches_df.select("run_id").union(details_df.select("run_id"))
    )
    return (
        searches_df.unionByName(filter_to_affected_runs(previous_searches_df)),
        details_df.unionByName(filter_to_affected_runs(previous_details_df)),
    )
