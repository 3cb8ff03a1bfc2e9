"""Tests for streaming queries with late data, restarts and replayed batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfspark.errors import CatalogError
from shelfspark.jobs.loading import REJECTED_LOG
from shelfspark.plans.statements import build_statement
from shelfspark.plans.streams import queries
from shelfspark.sources import layouts, staging
from shelfspark.sources.tables import BUCKETS_SETTING, Table, read_table
from shelfspark.streaming import runner
from shelfspark.streaming.curation import stream_curate, stream_term_coverage
from shelfspark.streaming.ingest import (
    stream_ingest_hits,
    stream_once_per_day,
    stream_response_health,
)
from shelfspark.streaming.prices import stream_basket_prices, stream_current_prices
from shelfspark.streaming.runner import StreamOptions, read_stream
from shelfspark.streaming.sessions import (
    summarize_scrape_sessions,
    stream_scrape_sessions,
)
from tests.builders import (
    at,
    catalog,
    day,
    make_detail_response,
    make_df,
    hit,
    make_scraper_record,
    response,
    count_written_rows,
    unreadable,
    values,
)
from tests.comparing import assert_equals_sql


class CrashingStreamHarness:
    """Run a stream over landing directories, crashing it between write and checkpoint commit."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.table = str(folder / "table")
        self.options = StreamOptions(str(folder / "position"))

    def stream(self, name):
        (self.folder / name).mkdir(exist_ok=True)
        return read_stream(self.spark, name, self.folder / name)

    def land(self, **tables):
        for name, rows in tables.items():
            make_df(self.spark, name, rows).coalesce(1).write.mode("append").parquet(
                str(self.folder / name)
            )

    def deliver(self, start_query, **tables):
        """Write the input rows, fail the stream after its first table write, then restart it."""
        self.land(**tables)
        original_publish = staging.publish

        def publish_then_fail(*args):
            original_publish(*args)
            raise OSError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(staging, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    def read(self, layout):
        return read_table(self.spark, self.table, layout)


@pytest.fixture
def landing(spark, tmp_path):
    return CrashingStreamHarness(spark, tmp_path)


def test_stored_table_is_replayed_in_multiple_batches(spark, tmp_path):
    make_df(spark, "search_hits", [hit()] * 50).coalesce(1).write.parquet(
        str(tmp_path / "hits")
    )
    batch_sizes = []
    stream = runner.replay_table(spark, "search_hits", str(tmp_path / "hits"))
    runner.for_each_batch(
        stream,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        StreamOptions(str(tmp_path / "position")),
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 50)


def test_late_hits_never_replace_newer_curated_rows(spark, landing):
    def start_query(rule=None):
        return stream_curate(
            landing.stream("search_hits"),
            catalog(spark, {"milk": rule or {}}),
            landing.table,
            landing.options,
        )

    with pytest.raises(CatalogError):
        start_query({"strategy": "fuzzy"})
    landing.deliver(
        start_query,
        search_hits=[hit(price=1.0, ingestion_ts=at(1, 9)), hit(product_id=None)],
    )
    late_hits = [
        hit(price=9.0),
        hit(price=9.0, ingestion_ts=at(1, 12), description="Soap"),
        hit(price=3.0, ingestion_ts=at(1, 12), product_id=None),
        hit(price=4.0, snapshot_date=day(-400)),
    ]
    landing.deliver(start_query, search_hits=late_hits)
    assert values(landing.read(layouts.CURATED_PRODUCTS), "price") == [1.0, 3.0, 4.0]


def test_term_coverage_counts_each_batch_once(spark, landing):
    def start_query():
        terms = catalog(spark, {"milk": {}, "tea": {}})
        return stream_term_coverage(
            landing.stream("search_hits"), terms, landing.table, landing.options
        )

    def read_coverage():
        return values(
            landing.read(layouts.TERM_COVERAGE),
            "term",
            "hits",
            "last_hit_date",
            "status",
        )

    landing.deliver(
        start_query, search_hits=[hit(description="Soap", snapshot_date=day(5))]
    )
    assert read_coverage() == [
        ("milk", 1, day(5), "lost"),
        ("tea", 0, None, "never_collected"),
    ]
    landing.deliver(start_query, search_hits=[hit(search_term=" MILK")])
    assert read_coverage() == [
        ("milk", 2, day(5), "curated"),
        ("tea", 0, None, "never_collected"),
    ]


def test_bad_responses_are_quarantined_without_aborting_their_runs(spark, landing):
    def start_query():
        return stream_ingest_hits(
            landing.stream("search_responses"), landing.table, landing.options
        )

    landing.deliver(
        start_query,
        search_responses=[
            response(1, "a", "a"),
            response(2, status=404),
            response(3, status=500),
        ],
    )
    landing.deliver(
        start_query, search_responses=[response(4, "b"), response(5, body=None)]
    )
    assert values(landing.read(layouts.STREAMED_HITS), "product_id") == ["a", "a", "b"]
    rejected_df = Table(spark, landing.table, layouts.STREAMED_HITS).read_log(
        REJECTED_LOG, "fault string"
    )
    assert values(rejected_df, "fault") == ["client_error", "unreadable"]


def test_late_responses_still_count_in_their_windows(landing):
    def start_query():
        return stream_response_health(
            landing.stream("search_responses"), landing.table, landing.options
        )

    landing.deliver(
        start_query,
        search_responses=[
            response(1, fetched_at=at(1, 0, 4, 59)),
            response(2, "a", fetched_at=at(20)),
        ],
    )
    landing.deliver(
        start_query, search_responses=[response(3, fetched_at=at(1, 0, 5), status=500)]
    )
    windows = values(
        landing.read(layouts.RESPONSE_HEALTH),
        "window_start",
        "responses",
        "empty_results",
        "error_rate",
    )
    assert windows[:3] == [
        (at(1, 0, -5), 1, 1, 0.0),
        (at(1), 2, 1, 0.5),
        (at(1, 0, 5), 1, 0, 1.0),
    ]


def test_request_deduplication_keeps_first_processed_poll(landing):
    def start_query():
        return stream_once_per_day(
            landing.stream("sensor_polls"), landing.table, landing.options
        )

    landing.deliver(
        start_query,
        sensor_polls=[
            (5, "corner", at(20, 23), ["01", "01", None]),
            (6, "idle", at(20), None),
        ],
    )
    landing.deliver(
        start_query,
        sensor_polls=[(1, "corner", at(1), ["01"]), (4, "corner", at(20), ["01"])],
    )
    issued_requests = values(
        landing.read(layouts.ISSUED_REQUESTS), "run_key", "poll_id"
    )
    assert issued_requests == [("corner_01_2025-03-01", 1), ("corner_01_2025-03-20", 5)]


def test_stream_issues_each_request_exactly_once(spark, data_dir):
    expected_sql = f"SELECT * EXCLUDE (first_polled_at) FROM ({build_statement('raised_requests')})"
    assert_equals_sql(
        queries.stream_once_per_day(spark, data_dir).drop("poll_id"),
        data_dir,
        expected_sql,
    )


def test_late_hit_updates_only_previous_price(landing):
    def start_query():
        return stream_current_prices(
            landing.stream("search_hits"), landing.table, landing.options
        )

    def make_hit(day_number, hour, price):
        return hit(
            snapshot_date=day(day_number),
            ingestion_ts=at(day_number, hour),
            price=price,
        )

    landing.deliver(
        start_query,
        search_hits=[make_hit(1, 6, 1.0), make_hit(9, 6, 5.0), make_hit(10, 6, 0.0)],
    )
    landing.deliver(
        start_query,
        search_hits=[make_hit(9, 5, 4.0), make_hit(5, 6, 3.0), make_hit(5, 6, 2.5)],
    )
    current_prices = values(
        landing.read(layouts.CURRENT_PRICES),
        "price_date",
        "price",
        "previous_date",
        "previous_price",
    )
    assert current_prices == [(day(9), 5.0, day(5), 2.5)]


def run_pruning_scenario(landing, start_query, *batch_rows):
    """Stream two days of 50 products in 40 stores, then a batch of updates for store 007.

    Files in the first day's partition and in other store buckets are unreadable during that batch.
    Return the number of rows the batch wrote and the table read as plain Parquet.
    """
    seed_rows = [
        hit(
            snapshot_date=day(day_number),
            location_id=f"{store:03}",
            product_id=str(product),
        )
        for day_number in (1, 2)
        for store in range(40)
        for product in range(50)
    ]
    landing.land(search_hits=seed_rows)
    start_query().awaitTermination()
    initial_count = count_written_rows(landing.table)
    parquet_df = landing.spark.read.parquet(landing.table)
    bucket_dir = f"store_bucket={parquet_df.where(parquet_df['location_id'] == '007').first()['store_bucket']}"
    files = Path(landing.table).glob("*=*/**/part-*")
    with unreadable(
        file
        for file in files
        if file.parent.name != bucket_dir or "03-01/" in str(file)
    ):
        landing.deliver(start_query, search_hits=batch_rows)
    return count_written_rows(
        landing.table
    ) - initial_count, landing.spark.read.parquet(landing.table)


def filter_to_store_bucket(df):
    return df.join(df.where("location_id = '007'"), "store_bucket", "left_semi")


def test_curation_batch_reads_and_writes_only_affected_store_buckets(
    spark, landing, configure
):
    def start_query():
        terms = catalog(spark, {"milk": {}})
        return stream_curate(
            landing.stream("search_hits"), terms, landing.table, landing.options
        )

    configure(BUCKETS_SETTING, 10)
    stale_hit = hit(snapshot_date=day(2), product_id="7", price=9.0, ingestion_ts=at(1))
    updated_hit = hit(
        snapshot_date=day(2), product_id="8", price=3.0, ingestion_ts=at(2)
    )
    new_hit = hit(snapshot_date=day(2), product_id="new", price=4.0)
    rows_written, parquet_df = run_pruning_scenario(
        landing, start_query, stale_hit, updated_hit, new_hit
    )
    assert (
        rows_written
        == filter_to_store_bucket(parquet_df)
        .where(f"snapshot_date = '{day(2)}'")
        .count()
        < 400
    )
    assert values(parquet_df, "price") == [2.0] * 3999 + [3.0, 4.0]


def test_price_table_has_one_row_per_key_when_read_as_plain_parquet(landing, configure):
    def start_query():
        return stream_current_prices(
            landing.stream("search_hits"), landing.table, landing.options
        )

    configure(BUCKETS_SETTING, 10)
    price_increase = hit(product_id="7", snapshot_date=day(3), price=3.0)
    rows_written, parquet_df = run_pruning_scenario(
        landing, start_query, price_increase
    )
    assert rows_written == filter_to_store_bucket(parquet_df).count() < 400
    assert values(parquet_df, "price", "previous_price") == [(2.0, 2.0)] * 1999 + [
        (3.0, 2.0)
    ]


def test_running_stream_reads_appends_to_initially_empty_raw_table(spark, landing):
    raw_table = Table(spark, landing.folder / "search_hits", layouts.SEARCH_HITS)
    interval_options = StreamOptions(
        landing.options.checkpoint, interval="100 milliseconds"
    )
    query = stream_current_prices(
        landing.stream("search_hits"), landing.table, interval_options
    )
    try:
        raw_table.append(make_df(spark, "search_hits", [hit()]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(landing.read(layouts.CURRENT_PRICES), "price_date", "price") == [
        (day(1), 2.0)
    ]


def test_searches_and_details_join_regardless_of_arrival_order(landing):
    def start_query():
        input_streams = landing.stream("search_responses"), landing.stream(
            "detail_responses"
        )
        return stream_basket_prices(
            *input_streams,
            landing.table,
            str(landing.folder / "fetches"),
            landing.options,
        )

    def read_basket_prices():
        return values(
            landing.read(layouts.BASKET_PRICES), "response_id", "detail_id", "price"
        )

    landing.deliver(
        start_query,
        search_responses=[response(1, "001", feed="basket", fetched_at=at(1, 23, 55))],
        detail_responses=[make_detail_response(1, 0, 1.5, fetched_at=at(5, 12))],
    )
    assert read_basket_prices() == [(1, None, None)]
    landing.deliver(
        start_query,
        search_responses=[response(2, "001", feed="basket", fetched_at=at(5, 12))],
        detail_responses=[
            make_detail_response(2, 2.0, fetched_at=at(2, 0, 5)),
            make_detail_response(3, 9.0, fetched_at=at(2, 0, 5, 0.001)),
        ],
    )
    assert read_basket_prices() == [(1, 2, 2.0), (2, 1, 1.5)]


def test_late_record_merges_two_sessions_across_midnight(landing):
    def start_query():
        return stream_scrape_sessions(
            landing.stream("scraper_records"), landing.table, landing.options
        )

    def make_record(scraped_at, query):
        return make_scraper_record(
            0, {"scraped_at": scraped_at.isoformat(), "query": query}
        )

    def read_sessions():
        return values(
            summarize_scrape_sessions(landing.read(layouts.SESSION_QUERIES)),
            "session_start",
            "session_end",
            "records",
            "queries",
        )

    first_ts = at(1, 23, 53)
    late_ts = at(1, 23, 58)
    second_ts = at(2, 0, 3)
    isolated_ts = at(2, 0, 8, 0.001)
    landing.deliver(
        start_query,
        scraper_records=[
            make_record(first_ts, "tea"),
            make_record(second_ts, "tea"),
            make_record(isolated_ts, None),
            make_scraper_record(0, {}),
        ],
    )
    assert len(read_sessions()) == 3
    landing.deliver(start_query, scraper_records=[make_record(late_ts, "Tea")] * 2)
    assert read_sessions() == [
        (first_ts, second_ts, 4, 2),
        (isolated_ts, isolated_ts, 1, 0),
    ]
