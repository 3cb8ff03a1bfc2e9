"""Queries that build the curated table and run the daily, rebuild or purge job on it."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_date

from shelfspark.jobs import curation as jobs
from shelfspark.jobs import quality
from shelfspark.jobs.searches import NO_WAIT
from shelfspark.operators import curation, matching
from shelfspark.operators.catalog import adopt_drafts
from shelfspark.plans.inputs import Inputs
from shelfspark.scratch import scratch_path
from shelfspark.sources.layouts import CURATED_PRODUCTS, HIT_KEY, SEARCH_HITS
from shelfspark.sources.tables import Table, read_table


def curate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new curated table with the latest matching hit per day, store, term and product."""
    return read_table(
        spark, _create_curated_table(spark, Inputs(spark, data_dir)), CURATED_PRODUCTS
    )


def daily_search_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table after the daily job has loaded the newly landed searches."""
    inputs = Inputs(spark, data_dir)
    table_paths = _create_raw_table(spark, inputs), _create_curated_table(spark, inputs)
    search_responses = inputs["search_responses"]
    jobs.run_daily_search(
        search_responses, inputs.catalog, *table_paths, settling_time=NO_WAIT
    )
    return _read_curated_summary(spark, table_paths[1]).drop("description_norm")


def incremental_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopt the draft rules, run the incremental job twice and return the curated table.

    The first run has no searches to load and only sees the new rules. ``date_was_due`` flags the
    dates that the second run, which loads the landed searches, had to curate.
    """
    inputs = Inputs(spark, data_dir)
    table_paths = _create_raw_table(spark, inputs), _create_curated_table(spark, inputs)
    search_responses = inputs["search_responses"]
    catalog = adopt_drafts(inputs.catalog)
    for batch in (search_responses.limit(0), search_responses):
        report = jobs.run_daily_search(
            batch,
            catalog,
            *table_paths,
            incremental=True,
            nulls_match=True,
            settling_time=NO_WAIT
        )
    was_due = col("snapshot_date").cast("string").isin(report.dates)
    return _read_curated_summary(spark, table_paths[1]).withColumn(
        "date_was_due", was_due
    )


def rebuild_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table after adopting the draft rules and rebuilding recent dates."""
    return _read_curated_summary(
        spark, _create_rebuilt_table(spark, Inputs(spark, data_dir))
    )


def verify_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancies between the :func:`rebuild_curated` table and the adopted rules."""
    inputs = Inputs(spark, data_dir)
    stored = read_table(spark, _create_rebuilt_table(spark, inputs), CURATED_PRODUCTS)
    return quality.verify_curated(inputs.hits, adopt_drafts(inputs.catalog), stored)


def purge_stale_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows purged from the curated table after adopting the draft rules."""
    inputs = Inputs(spark, data_dir)
    purged = jobs.purge_rejected_rows(
        adopt_drafts(inputs.catalog), _create_curated_table(spark, inputs)
    )
    return purged.select(*HIT_KEY, "description", "reason")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw hits across retried runs, including hits that do not match."""
    return curation.latest_per_key(Inputs(spark, data_dir).hits)


def scan_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw hits in the rebuild lookback window, as of the latest snapshot date."""
    hits = Inputs(spark, data_dir).hits
    return curation.scan_lookback(hits, _latest_snapshot_date(hits), jobs.LOOKBACK_DAYS)


def project_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all matching hits to the curated schema, including superseded versions."""
    inputs = Inputs(spark, data_dir)
    return curation.project_curated(matching.keep_matches(inputs.hits, inputs.term_map))


def _create_curated_table(spark: SparkSession, inputs: Inputs) -> str:
    path = scratch_path(spark, "curated_products")
    jobs.curate(inputs.hits, inputs.catalog, path)
    return path


def _create_raw_table(spark: SparkSession, inputs: Inputs) -> str:
    path = scratch_path(spark, "search_hits")
    Table(spark, path, SEARCH_HITS).append(inputs.hits)
    return path


def _create_rebuilt_table(spark: SparkSession, inputs: Inputs) -> str:
    path = _create_curated_table(spark, inputs)
    jobs.rebuild(
        inputs.hits,
        adopt_drafts(inputs.catalog),
        path,
        today=_latest_snapshot_date(inputs.hits),
    )
    return path


def _read_curated_summary(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CURATED_PRODUCTS).select(
        *HIT_KEY,
        "ingestion_ts",
        "description",
        "description_norm",
        "price",
        "bucket_key"
    )


def _latest_snapshot_date(hits: DataFrame) -> datetime.date:
    return hits.select(coalesce(F.max("snapshot_date"), current_date())).first()[0]
