"""Queries that replay stored input through a stream and return the final output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.inputs import Inputs
from shelfspark.scratch import scratch_path
from shelfspark.sources import layouts
from shelfspark.sources.tables import read_table
from shelfspark.streaming import curation, ingest, prices, sessions
from shelfspark.streaming.runner import StreamOptions, replay_table


def stream_ingest_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw hits from the broad search responses in micro-batches."""
    responses = _replay_input(spark, data_dir, "search_responses")
    path = scratch_path(spark, "streamed_hits")
    ingest.stream_ingest_hits(
        responses, path, _new_stream_options(spark)
    ).awaitTermination()
    return read_table(spark, path, layouts.STREAMED_HITS)


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search service's error and empty-result rates over sliding windows."""
    responses = _replay_input(spark, data_dir, "search_responses")
    path = scratch_path(spark, "response_health")
    ingest.stream_response_health(
        responses, path, _new_stream_options(spark)
    ).awaitTermination()
    return read_table(spark, path, layouts.RESPONSE_HEALTH)


def stream_once_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue one scrape request per retailer, zip code and day as polls arrive."""
    polls = _replay_input(spark, data_dir, "sensor_polls")
    path = scratch_path(spark, "issued_requests")
    ingest.stream_once_per_day(
        polls, path, _new_stream_options(spark)
    ).awaitTermination()
    return read_table(spark, path, layouts.ISSUED_REQUESTS).drop("first_polled_at")


def stream_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the curated table from each micro-batch of hits."""
    hits = _replay_input(spark, data_dir, "search_hits")
    catalog = Inputs(spark, data_dir).catalog
    path = scratch_path(spark, "curated_products")
    curation.stream_curate(
        hits, catalog, path, _new_stream_options(spark)
    ).awaitTermination()
    return read_table(spark, path, layouts.CURATED_PRODUCTS)


def stream_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live view of which catalog terms are collected and still yield true matches."""
    hits = _replay_input(spark, data_dir, "search_hits")
    catalog = Inputs(spark, data_dir).catalog
    path = scratch_path(spark, "term_coverage")
    curation.stream_term_coverage(
        hits, catalog, path, _new_stream_options(spark)
    ).awaitTermination()
    return read_table(spark, path, layouts.TERM_COVERAGE)


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's current and previous price per store."""
    hits = _replay_input(spark, data_dir, "search_hits")
    path = scratch_path(spark, "current_prices")
    prices.stream_current_prices(
        hits, path, _new_stream_options(spark)
    ).awaitTermination()
    return read_table(spark, path, layouts.CURRENT_PRICES).drop(
        "priced_at", "previous_priced_at"
    )


def stream_basket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join basket searches to the detail responses that provide their prices."""
    responses = _replay_input(spark, data_dir, "search_responses")
    details = _replay_input(spark, data_dir, "detail_responses")
    path = scratch_path(spark, "basket_prices")
    fetches_path = scratch_path(spark, "basket_fetches")
    prices.stream_basket_prices(
        responses, details, path, fetches_path, _new_stream_options(spark)
    ).awaitTermination()
    return read_table(spark, path, layouts.BASKET_PRICES).drop("searched_at", "run_id")


def stream_scrape_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize scraper activity by retailer and zip code."""
    records = _replay_input(spark, data_dir, "scraper_records")
    path = scratch_path(spark, "session_queries")
    sessions.stream_scrape_sessions(
        records, path, _new_stream_options(spark)
    ).awaitTermination()
    return sessions.summarize_scrape_sessions(
        read_table(spark, path, layouts.SESSION_QUERIES)
    )


def _replay_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_table(spark, table, Inputs(spark, data_dir).path(table))


def _new_stream_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(checkpoint=scratch_path(spark, "stream"))
