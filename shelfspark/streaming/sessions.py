"""Scrape sessions: periods of scraper activity per retailer and zip code, split by inactivity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.dates import add_seconds, parse_instant, time_bucket, utc_date
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.listings import listing_field, with_listing
from shelfspark.scratch import materialize
from shelfspark.sources.layouts import SESSION_QUERIES
from shelfspark.sources.tables import Table
from shelfspark.streaming.runner import StreamOptions, for_each_batch

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 5 * 60

_SCRAPER_KEY = ["retailer", "zipcode"]
_SPAN_COLUMNS = ["session_start", "session_end"]


def stream_scrape_sessions(
    records: DataFrame, table_path: str, options: StreamOptions
) -> StreamingQuery:
    """Incrementally maintain a table of record counts per session and query.

    Each incoming record is treated as a zero-length session and merged with the stored sessions,
    so a late record can bridge two of them. Stored sessions are split at midnight UTC so that a
    micro-batch only touches its own dates; :func:`summarize_scrape_sessions` merges them back.
    """
    table = Table(records.sparkSession, table_path, SESSION_QUERIES)
    timestamped_df = with_column_evaluated_once(
        with_listing(records), "time", parse_instant(listing_field("scraped_at"))
    )
    events_df = timestamped_df.where(col("time").isNotNull()).select(
        "retailer",
        col("run_zipcode").alias("zipcode"),
        *(col("time").alias(column) for column in _SPAN_COLUMNS),
        listing_field("query").alias("query"),
        lit(1).cast("bigint").alias("records"),
    )

    def sessionize_by_day(spans_df: DataFrame) -> DataFrame:
        dated_df = spans_df.withColumn("day", utc_date("session_start"))
        sessionized_df = _sessionize_spans(dated_df, [*_SCRAPER_KEY, "day"])
        return sessionized_df.groupBy(*_SCRAPER_KEY, *_SPAN_COLUMNS, "query").agg(
            F.sum("records").alias("records")
        )

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.fold(batch_df, sessionize_by_day, change=batch_name)

    return for_each_batch(events_df, merge_batch, options)


def summarize_scrape_sessions(sessions_df: DataFrame) -> DataFrame:
    """Aggregate the streamed table to one row per session, with record and distinct query counts."""
    return (
        _sessionize_spans(sessions_df, _SCRAPER_KEY)
        .groupBy(*_SCRAPER_KEY, *_SPAN_COLUMNS)
        .agg(
            F.sum("records").alias("records"), count_distinct("query").alias("queries")
        )
    )


def _sessionize_spans(spans_df: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each span the start and end time of its session.

    Spans that start in the same gap-sized time bucket always share a session, so they are
    pre-aggregated. The window functions then process one row per bucket regardless of record volume.
    """
    bounds_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
    bucket_col = time_bucket("session_start", SESSION_GAP_SECONDS).alias("slot")
    bucketed_df = materialize(
        spans_df.groupBy(*keys, bucket_col, "query").agg(
            *bounds_aggs, F.sum("records").alias("records")
        )
    )
    ordered_window = Window.partitionBy(*keys).orderBy("slot")
    prev_max_end = F.max("session_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(*keys, "session_no")
    session_bounds_df = (
        bucketed_df.groupBy(*keys, "slot")
        .agg(*bounds_aggs)
        .withColumn(
            "after_gap",
            col("session_start") > add_seconds(prev_max_end, SESSION_GAP_SECONDS),
        )
        .withColumn("session_no", count_if("after_gap").over(ordered_window))
        .select(
            *keys,
            "slot",
            F.min("session_start").over(session_window).alias("session_start"),
            F.max("session_end").over(session_window).alias("session_end"),
        )
    )
    return bucketed_df.drop(*_SPAN_COLUMNS).join(session_bounds_df, [*keys, "slot"])
