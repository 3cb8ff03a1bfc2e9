"""Jobs that load landed search responses into the raw tables.

Each table tracks the responses it has processed, so every load can read the whole landing folder:
no response is appended twice, and late-arriving responses are still picked up.

One invalid response fails its entire run, and raw tables are append-only. A run is therefore loaded
only once ``settling_time`` has elapsed since its start, giving all of its responses time to arrive.
If an invalid response arrives after that, the load reports how many of the run's rows are already
stored.
"""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from shelfspark.jobs.loading import (
    LOADED_LOG,
    REJECTED_LOG,
    RUNS_LOG,
    IngestionLog,
    LoadReport,
    OnEmpty,
    log_total,
    report_row_count,
)
from shelfspark.operators.responses import (
    BROAD,
    HIT_LIMITS,
    SPEC,
    fatal_responses,
    broad_hits,
    is_fatal_response,
    listed_products,
    filter_by_feed,
    with_fault,
)
from shelfspark.operators.runs import EMPTY, with_outcome
from shelfspark.operators.specs import (
    ACCEPTED,
    filter_by_spec,
    flatten_spec_products,
    verdict_counts,
)
from shelfspark.scratch import prepare_lookup, materialize
from shelfspark.sources.layouts import SEARCH_HITS, SPEC_HITS
from shelfspark.sources.tables import Logs, Table

SETTLING_TIME = datetime.timedelta(hours=2)
# For input that is known to be complete.
NO_WAIT = datetime.timedelta()

_RESPONSE_LOG = IngestionLog(LOADED_LOG, "response_id", "run_ts")


def load_search_hits(
    responses: DataFrame,
    table_path: str,
    *,
    on_empty: OnEmpty = "pass",
    settling_time: datetime.timedelta = SETTLING_TIME,
    now: datetime.datetime | None = None,
) -> LoadReport:
    """Append the hits from new broad responses to the raw hit table, without deduplicating.

    A run with a client error or an unparseable body is skipped entirely. The report's details are
    those invalid responses, which are also written to the table's ``rejected`` log. Each includes
    ``rows_stored``, the number of rows that earlier loads stored for its run.
    """
    table = Table(responses.sparkSession, table_path, SEARCH_HITS)
    new_responses = _RESPONSE_LOG.unseen(
        _filter_settled_responses(filter_by_feed(responses, BROAD), settling_time, now),
        table,
    )
    hit_count = array_size(F.slice(listed_products(), 1, HIT_LIMITS[BROAD]))
    invalid_body = when(is_fatal_response(), col("body"))
    checked = materialize(
        with_fault(new_responses).withColumns(
            {"found": hit_count, "body": invalid_body}
        )
    )
    invalid = checked.where(is_fatal_response()).drop("found")
    failed_runs = _get_failed_runs(invalid, table)

    hits = broad_hits(new_responses.join(failed_runs, "run_id", "left_anti")).select(
        *SEARCH_HITS.columns
    )
    valid = checked.join(failed_runs, "run_id", "left_anti").fillna(0, ["found"])
    runs = valid.groupBy("run_id").agg(F.sum("found").alias("rows_inserted"))
    failures = _with_stored_row_counts(invalid, table)
    row_count = table.append(hits, logs=_build_load_logs(checked, failures, runs))
    error_count = _log_failure_summary(failures, table)
    report_row_count(row_count, table, on_empty)
    return LoadReport(row_count, failures, error_count)


def load_spec_hits(
    responses: DataFrame,
    tracked_products: DataFrame,
    table_path: str,
    *,
    on_empty: OnEmpty = "warn",
    settling_time: datetime.timedelta = SETTLING_TIME,
    now: datetime.datetime | None = None,
) -> LoadReport:
    """Append the hits from new spec responses that meet their product's spec.

    A run with any invalid response is skipped entirely. It is reported as an error, as is a run
    with no accepted hits. The report's details give each run's inserted and rejected row counts
    and its outcome.
    """
    table = Table(responses.sparkSession, table_path, SPEC_HITS)
    new_responses = _RESPONSE_LOG.unseen(
        _filter_settled_responses(filter_by_feed(responses, SPEC), settling_time, now),
        table,
    )
    invalid = materialize(fatal_responses(new_responses).hint("rebalance"))
    failed_runs = _get_failed_runs(invalid, table)
    valid = new_responses.join(failed_runs, "run_id", "left_anti")
    checked_hits = materialize(filter_by_spec(valid, tracked_products).drop("raw"))
    counts = (
        new_responses.select("run_id")
        .distinct()
        .join(failed_runs.withColumn("failed", lit(True)), "run_id", "left")
        .join(verdict_counts(checked_hits), "run_id", "left")
    )
    runs = materialize(with_outcome(counts.fillna(False)))
    failures = _with_stored_row_counts(invalid, table)
    accepted = flatten_spec_products(checked_hits.where(col("verdict") == ACCEPTED))
    row_count = table.append(
        accepted, logs=_build_load_logs(new_responses, failures, runs)
    )
    error_count = _log_spec_run_summary(runs, table) + _log_failure_summary(
        failures, table
    )
    report_row_count(row_count, table, on_empty)
    return LoadReport(row_count, runs, error_count)


def _filter_settled_responses(
    responses: DataFrame,
    settling_time: datetime.timedelta,
    now: datetime.datetime | None,
) -> DataFrame:
    if not settling_time:
        return responses
    cutoff = (now or datetime.datetime.now(datetime.UTC)) - settling_time
    return responses.where(coalesce(col("run_ts") <= cutoff, lit(True)))


def _get_failed_runs(invalid: DataFrame, table: Table) -> DataFrame:
    """Return the ids of runs with an invalid response in this load or an earlier one."""
    rejected_log = table.read_log(REJECTED_LOG, invalid.schema)
    all_invalid = invalid if rejected_log is None else invalid.union(rejected_log)
    return prepare_lookup(all_invalid.select("run_id").distinct())


def _with_stored_row_counts(invalid: DataFrame, table: Table) -> DataFrame:
    runs_log = table.read_log(RUNS_LOG, "run_id bigint, rows_inserted bigint")
    if runs_log is None:
        return invalid.withColumn("rows_stored", lit(0).cast("bigint"))
    stored_counts = runs_log.groupBy("run_id").agg(
        F.sum("rows_inserted").alias("rows_stored")
    )
    return invalid.join(stored_counts, "run_id", "left").fillna(0, ["rows_stored"])


def _build_load_logs(
    new_responses: DataFrame, failures: DataFrame, runs: DataFrame
) -> Logs:
    ingestion_logs = _RESPONSE_LOG.entries(
        new_responses.select("response_id", "run_ts")
    )
    return ingestion_logs | {REJECTED_LOG: failures, RUNS_LOG: runs}


def _log_spec_run_summary(runs: DataFrame, table: Table) -> int:
    """Log the run totals, and return the number of runs with no accepted hits."""
    is_empty = col("outcome") == EMPTY
    run_count, inserted, rejected, empty_run_count = runs.agg(
        count("*"), F.sum("rows_inserted"), F.sum("rows_rejected"), count_if(is_empty)
    ).first()
    description = f"runs: {inserted} inserted, {rejected} rejected"
    log_total(logging.INFO, run_count, description, table, RUNS_LOG)
    log_total(
        logging.ERROR, empty_run_count, "runs have no accepted hit", table, RUNS_LOG
    )
    return empty_run_count


def _log_failure_summary(failures: DataFrame, table: Table) -> int:
    """Log the invalid response counts by fault, and return the total."""
    by_fault = failures.groupBy("fault").agg(
        count("*").alias("responses"),
        count_distinct("run_id").alias("runs"),
        count_distinct(when(col("rows_stored") > 0, col("run_id"))).alias("stored"),
    )
    totals = sorted(by_fault.collect())
    for fault, response_count, run_count, stored_run_count in totals:
        description = f"responses ({fault}) failed {run_count} runs, of which {stored_run_count} already have stored rows"
        log_total(logging.ERROR, response_count, description, table, REJECTED_LOG)
    return sum(row.responses for row in totals)
