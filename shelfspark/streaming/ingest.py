"""Ingestion streams: load responses, monitor response health, and issue scrape requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, window
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.text import null_to_empty_array
from shelfspark.jobs.loading import REJECTED_LOG
from shelfspark.jobs.scrapers import filter_unissued_requests
from shelfspark.operators.collection import raised_requests
from shelfspark.operators.responses import (
    BROAD,
    CLIENT_ERROR,
    SERVER_ERROR,
    UNREADABLE,
    fatal_responses,
    broad_hits,
    listed_products,
    filter_by_feed,
    with_fault,
)
from shelfspark.sources.layouts import ISSUED_REQUESTS, RESPONSE_HEALTH, STREAMED_HITS
from shelfspark.sources.tables import Table
from shelfspark.streaming.runner import StreamOptions, for_each_batch

_ERROR_COLUMNS = ("server_errors", "client_errors", "unreadable")


def stream_ingest_hits(
    responses: DataFrame, table_path: str, options: StreamOptions
) -> StreamingQuery:
    """Append hits from broad-feed responses as they arrive.

    A stream cannot wait for a run to end, so each response is processed independently. Failed
    responses go to the table's ``rejected`` log with their ``fault``, without stopping the stream.
    """
    table = Table(responses.sparkSession, table_path, STREAMED_HITS)

    def append_hits(batch: DataFrame, change: str) -> None:
        hits = broad_hits(batch).select(*STREAMED_HITS.columns)
        table.append(hits, logs={REJECTED_LOG: fatal_responses(batch)}, change=change)

    return for_each_batch(filter_by_feed(responses, BROAD), append_hits, options)


def response_health(
    responses: DataFrame,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Count errors and empty results per feed in sliding windows over ``fetched_at``."""
    fault = col("fault")
    is_empty = fault.isNull() & (size(null_to_empty_array(listed_products())) == 0)
    return (
        with_fault(responses)
        .select("feed", "fetched_at", "fault", is_empty.alias("is_empty"))
        .groupBy("feed", window("fetched_at", window_duration, slide_duration))
        .agg(
            col("window.start").alias("window_start"),
            count("*").alias("responses"),
            count_if(fault == SERVER_ERROR).alias("server_errors"),
            count_if(fault == CLIENT_ERROR).alias("client_errors"),
            count_if(fault == UNREADABLE).alias("unreadable"),
            count_if("is_empty").alias("empty_results"),
        )
        .drop("window")
        .withColumn("error_rate", _error_rate())
    )


def stream_response_health(
    responses: DataFrame, table_path: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain :func:`response_health` by adding each batch's counts to the daily partitions.

    The table is the only state, and each partition has a few hundred rows per feed.
    """
    table = Table(responses.sparkSession, table_path, RESPONSE_HEALTH)

    def sum_counts(counts: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name)
            for name in ("responses", *_ERROR_COLUMNS, "empty_results")
        )
        windows = counts.groupBy("feed", "window_start").agg(*totals)
        return windows.withColumn("error_rate", _error_rate())

    def update_health(batch: DataFrame, change: str) -> None:
        table.fold(response_health(batch), sum_counts, change=change)

    return for_each_batch(responses, update_health, options)


def stream_once_per_day(
    polls: DataFrame, issued_path: str, options: StreamOptions
) -> StreamingQuery:
    """Issue one request per retailer, zip code and day, in the first batch that triggers it."""
    issued = Table(polls.sparkSession, issued_path, ISSUED_REQUESTS)

    def issue_requests(batch: DataFrame, change: str) -> None:
        issued.append(
            filter_unissued_requests(raised_requests(batch), issued), change=change
        )

    return for_each_batch(polls, issue_requests, options)


def _error_rate() -> Column:
    return sum(map(col, _ERROR_COLUMNS)) / col("responses")
