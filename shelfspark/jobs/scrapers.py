"""Scraper jobs: issue scrape requests, then load and curate the scraped listings."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, when

from shelfspark.jobs.loading import (
    LOADED_LOG,
    SKIPPED_LOG,
    IngestionLog,
    LoadReport,
    OnEmpty,
    log_rows,
    report_row_count,
)
from shelfspark.operators.catalog import Catalog, build_term_map
from shelfspark.operators.collection import pending_collections, skipped_polls
from shelfspark.operators.listings import (
    conform_scraped,
    curate_scraped_listings,
    requested_listings,
)
from shelfspark.scratch import materialize, materialize_with_metrics
from shelfspark.sources.layouts import (
    CURATED_LISTINGS,
    ISSUED_REQUESTS,
    LISTING_KEY,
    REQUEST_KEY,
    SCRAPED_LISTINGS,
)
from shelfspark.sources.tables import Table

log = logging.getLogger(__name__)

_RECORD_LOG = IngestionLog(LOADED_LOG, "record_id", "run_ts")


def issue_scrape_requests(
    polls: DataFrame, records: DataFrame, issued_path: str
) -> DataFrame:
    """Issue and return the scrape requests that have not already been fulfilled or issued.

    Retailers whose polls have no zip code are written to the table's ``skipped`` log.
    """
    issued = Table(polls.sparkSession, issued_path, ISSUED_REQUESTS)
    new_requests = materialize(
        filter_unissued_requests(pending_collections(polls, records), issued)
    )
    skipped = materialize(skipped_polls(polls))
    issued.append(new_requests, logs={SKIPPED_LOG: skipped})
    log_rows(
        logging.WARNING, "skipped {retailer}: no zip codes in {polls} polls", skipped
    )
    return new_requests


def filter_unissued_requests(requests: DataFrame, issued: Table) -> DataFrame:
    """Return the requests not yet in ``issued``, reading only the partitions for their days."""
    if issued.is_new():
        return requests
    requests, days = issued.locate(requests)
    return requests.join(issued.read(days), list(REQUEST_KEY), "left_anti")


def load_scraped_listings(
    records: DataFrame,
    table_path: str,
    retailers: Sequence[str] = (),
    *,
    on_empty: OnEmpty = "warn",
) -> LoadReport:
    """Append new records for ``retailers`` (all by default) to the raw listings table.

    The report's details give the ``rows`` appended per ``retailer``. Logs a warning for each
    requested retailer with no new records.
    """
    table = Table(records.sparkSession, table_path, SCRAPED_LISTINGS)
    feeds = records.where(col("retailer").isin(*retailers)) if retailers else records
    new_records = _RECORD_LOG.unseen(requested_listings(feeds), table)
    logs = _RECORD_LOG.entries(new_records.select("record_id", "run_ts"))
    row_count = table.append(conform_scraped(new_records), logs=logs)

    retailer_counts, metrics = materialize_with_metrics(
        new_records.groupBy("retailer").agg(count("*").alias("rows")),
        named=collect_set(when(col("retailer").isin(*retailers), col("retailer"))),
    )
    log_rows(logging.INFO, "{retailer}: {rows} listings", retailer_counts)
    for retailer in sorted(set(retailers) - set(metrics["named"])):
        log.warning("%s: no new listings", retailer)
    report_row_count(row_count, table, on_empty)
    return LoadReport(row_count, retailer_counts)


def curate_listings(records: DataFrame, catalog: Catalog, table_path: str) -> int:
    """Curate scraped records and upsert the matching listings. Reruns are idempotent."""
    curated = curate_scraped_listings(records, build_term_map(catalog))
    table = Table(records.sparkSession, table_path, CURATED_LISTINGS)
    return table.merge(curated, LISTING_KEY, nulls_match=True)
