"""Jobs that maintain the curated table: the daily merge, and backfills after a rule change."""

import datetime
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, max_by, when

from shelfspark.jobs.loading import LoadReport
from shelfspark.jobs.searches import SETTLING_TIME, load_search_hits
from shelfspark.operators.catalog import Catalog, build_term_map, fingerprint
from shelfspark.operators.common.lanes import plan_partitions
from shelfspark.operators.curation import (
    curate_products,
    rescore_curated,
    scan_lookback,
)
from shelfspark.sources.layouts import CURATED_PRODUCTS, HIT_KEY, SEARCH_HITS
from shelfspark.sources.tables import Table

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 14

# One numbered row per merge since the daily job first ran, with the fingerprint of its rules.
# Merges by the daily job also record how many appends to each raw date have been curated.
MERGES_LOG = "merges"
_MERGE_LOG_SCHEMA = "merge_no bigint, rules bigint, appends map<string, bigint>"


@dataclass(frozen=True)
class DailyReport:
    """The daily job's load report and the dates it curated, in ISO format."""

    load: LoadReport
    dates: list[str]


def curate(
    hits: DataFrame, catalog: Catalog, table_path: str, *, nulls_match: bool = False
) -> int:
    """Curate ``hits``, upsert them into the table, and return the number of rows merged.

    An invalid catalog fails the job before anything is written. Rows are never deleted.

    Args:
        nulls_match: use null-safe key matching, so rows with a null product id are not inserted
            again on every run.
    """
    term_map = build_term_map(catalog)
    table = Table(hits.sparkSession, table_path, CURATED_PRODUCTS)
    return _merge(hits, term_map, table, nulls_match)


def run_daily_search(
    responses: DataFrame,
    catalog: Catalog,
    raw_path: str,
    curated_path: str,
    *,
    incremental: bool = False,
    nulls_match: bool = False,
    settling_time: datetime.timedelta = SETTLING_TIME,
    now: datetime.datetime | None = None,
) -> DailyReport:
    """Run the scheduled job: load newly landed searches, validate the catalog, then curate.

    A date is pending if it has new raw rows, or if the terms, categories or rules have changed
    since the last merge. Each merge records its progress, so the job can restart at any point
    without repeating an append or a merge, and without skipping a date.

    Args:
        incremental: curate only the pending dates, so the daily cost does not grow with the
            history. Otherwise all dates are curated whenever any date is pending.
        settling_time: see :func:`load_search_hits`.
    """
    spark = responses.sparkSession
    report = load_search_hits(responses, raw_path, settling_time=settling_time, now=now)
    term_map = build_term_map(catalog)

    raw = Table(spark, raw_path, SEARCH_HITS)
    curated = Table(spark, curated_path, CURATED_PRODUCTS)
    raw_counts = raw.append_counts()
    curated_counts = _get_curated_append_counts(curated, term_map)
    dates = [
        date for date, count in raw_counts.items() if curated_counts.get(date) != count
    ]
    if dates:
        dates = dates if incremental else list(raw_counts)
        _merge(raw.read(dates), term_map, curated, nulls_match, raw_counts)
    log.info("curated %d dates: %s", len(dates), ", ".join(dates))
    return DailyReport(report, dates)


def rebuild(
    hits: DataFrame,
    catalog: Catalog,
    table_path: str,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    all_dates: bool = False,
    dry_run: bool = False,
    today: datetime.date | None = None,
    nulls_match: bool = False,
) -> int:
    """Backfill recent dates, or all dates, after a rule change. Returns the number of rows merged.

    Rows that the new rules reject remain until :func:`purge_rejected_rows` deletes them. A dry run
    validates and counts without writing. ``today`` defaults to the current UTC date.
    """
    if not all_dates:
        today = today or datetime.datetime.now(datetime.UTC).date()
        hits = scan_lookback(hits, today, lookback_days)
    if not dry_run:
        return curate(hits, catalog, table_path, nulls_match=nulls_match)
    row_count = curate_products(hits, build_term_map(catalog)).count()
    log.info("a rebuild would merge %d rows into %s", row_count, table_path)
    return row_count


def purge_rejected_rows(catalog: Catalog, table_path: str) -> DataFrame:
    """Delete the rows that the current rules reject, and return them with a ``reason``.

    Only the affected dates are rewritten. Rows for terms no longer in the catalog are retained.
    """
    term_map = build_term_map(catalog)
    table = Table(term_map.sparkSession, table_path, CURATED_PRODUCTS)
    is_stale = col("reason").isNotNull()
    stale, dates = table.locate(rescore_curated(table.read(), term_map).where(is_stale))
    if dates:
        retained = rescore_curated(table.read(dates), term_map).where(~is_stale)
        table.replace(retained.drop("reason"), dates)
    log.info("purged stale rows from %d dates of %s", len(dates), table_path)
    return stale


def _merge(
    hits: DataFrame,
    term_map: DataFrame,
    table: Table,
    nulls_match: bool,
    append_counts: dict[str, int] | None = None,
) -> int:
    logs = {}
    merge_log = table.read_log(MERGES_LOG, _MERGE_LOG_SCHEMA)
    if append_counts is not None or merge_log is not None:
        logs[MERGES_LOG] = term_map.agg(
            lit(0 if merge_log is None else merge_log.count())
            .cast("bigint")
            .alias("merge_no"),
            fingerprint(term_map).alias("rules"),
            from_json(lit(json.dumps(append_counts)), "map<string, bigint>").alias(
                "appends"
            ),
        )
    partition_plan = plan_partitions(hits, table.buckets)
    curated = curate_products(hits, term_map, partition_plan)
    row_count = table.merge(
        curated,
        HIT_KEY,
        nulls_match=nulls_match,
        rebalance=not partition_plan,
        logs=logs,
    )
    log.info("merged %d rows into %s", row_count, table.folder.path)
    return row_count


def _get_curated_append_counts(curated: Table, term_map: DataFrame) -> dict[str, int]:
    """Return the number of appends per raw date already curated under the current rules."""
    merge_log = curated.read_log(MERGES_LOG, _MERGE_LOG_SCHEMA)
    if merge_log is None:
        return {}
    rules_changed = col("rules") != term_map.agg(fingerprint(term_map)).first()[0]
    relevant_merges = merge_log.where(rules_changed | col("appends").isNotNull())
    curated_counts = when(~rules_changed, col("appends"))
    return relevant_merges.agg(max_by(curated_counts, "merge_no")).first()[0] or {}
