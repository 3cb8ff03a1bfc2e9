"""Tests for the batch load jobs. The truncated and malformed response bodies are synthetic."""

import json
import logging

import pytest
from pyspark.errors import PySparkException

from shelfspark.errors import LoadError
from shelfspark.jobs.basket import load_basket_snapshots
from shelfspark.jobs.dimensions import load_locations, load_products
from shelfspark.jobs.loading import REJECTED_LOG, RUNS_LOG
from shelfspark.jobs.scrapers import (
    curate_listings,
    issue_scrape_requests,
    load_scraped_listings,
)
from shelfspark.jobs.searches import load_search_hits, load_spec_hits
from shelfspark.operators.basket import basket_cost, extract_price
from shelfspark.operators.responses import scan_search_responses
from shelfspark.operators.specs import filter_by_spec
from shelfspark.sources import layouts
from shelfspark.sources.tables import Table, read_table
from tests.builders import (
    at,
    catalog,
    list_data_files,
    day,
    make_detail_response,
    make_df,
    hit,
    hits,
    make_scraper_record,
    response,
    values,
)

TRUNCATED_JSON = '{"data": [{"productId": "001"}], "meta": {"to'


def responses(spark, *rows):
    return make_df(spark, "search_responses", rows)


def test_load_flattens_payload_and_preserves_raw_json(spark, tmp_path):
    full_product = {
        "productId": "001",
        "categories": ["Pasta, Sauces", "Dairy"],
        "items": [{"price": {"regular": 0, "promo": 3}}, {"price": {"regular": 9}}],
        "unknown": {"deep": ["é\n", None]},
    }
    sparse_products = [
        {"productId": "002", "items": []},
        {"productId": "003", "items": [{"price": None}]},
    ]
    load_search_hits(
        responses(spark, response(1, full_product, *sparse_products)), tmp_path
    )
    stored_df = read_table(spark, tmp_path, layouts.SEARCH_HITS)
    assert values(stored_df, "product_id", "price", "categories", "snapshot_date") == [
        ("001", 0.0, "Pasta, Sauces,Dairy", day(1)),
        ("002", None, "", day(1)),
        ("003", None, "", day(1)),
    ]
    assert list(map(json.loads, values(stored_df, "raw"))) == [
        full_product,
        *sparse_products,
    ]


def test_bad_response_fails_entire_run_and_is_reported(spark, tmp_path, caplog):
    responses_df = responses(
        spark,
        response(1, *["kept"] * 30),
        response(2, "server error", status=503),
        response(3, body='{"data": null}'),
        response(4, "spoilt", run_id=2),
        response(5, run_id=2, status=429),
        response(6, run_id=3, body=TRUNCATED_JSON),
        response(7, "other feed", run_id=4, feed="spec"),
    )
    report = load_search_hits(responses_df, tmp_path)
    assert (
        values(read_table(spark, tmp_path, layouts.SEARCH_HITS), "product_id")
        == ["kept"] * 25
    )
    assert (report.rows, report.errors) == (25, 2)
    assert values(report.details, "response_id", "fault") == [
        (5, "client_error"),
        (6, "unreadable"),
    ]
    assert "1 responses (client_error) failed 1 runs" in caplog.text
    assert "1 responses (unreadable) failed 1 runs" in caplog.text
    rejected_df = Table(spark, tmp_path, layouts.SEARCH_HITS).read_log(
        REJECTED_LOG, report.details.schema
    )
    assert values(rejected_df, "run_id", "response_id", "status") == [
        (2, 5, 429),
        (3, 6, 200),
    ]


def test_outage_logs_one_summary_and_records_all_rejected_responses(
    spark, tmp_path, caplog
):
    load_search_hits(responses(spark, response(900, "a", run_id=0)), tmp_path)
    failed_df = responses(
        spark, *(response(n, run_id=n // 2, status=403) for n in range(300))
    )
    report = load_search_hits(failed_df, tmp_path)
    (message,) = [
        record.message for record in caplog.records if record.levelno == logging.ERROR
    ]
    table = Table(spark, tmp_path, layouts.SEARCH_HITS)
    assert report.errors == 300
    assert message.startswith(
        "300 responses (client_error) failed 150 runs, of which 1 already"
    )
    assert message.endswith(table.log_folder(REJECTED_LOG).path)
    rejected_df = table.read_log(REJECTED_LOG, report.details.schema)
    assert values(rejected_df, "response_id", "rows_stored") == [
        (n, int(n < 2)) for n in range(300)
    ]


def test_rerun_loads_only_new_responses(spark, tmp_path):
    initial_rows = [response(2, "a"), response(3, run_id=2, status=401)]
    late_rows = [response(1, "b"), response(4, "of the failed run", run_id=2)]
    counts = [
        load_search_hits(responses(spark, *batch), tmp_path).rows
        for batch in (initial_rows, initial_rows, initial_rows + late_rows)
    ]
    assert counts == [1, 0, 1]
    assert values(read_table(spark, tmp_path, layouts.SEARCH_HITS), "product_id") == [
        "a",
        "b",
    ]


def test_run_is_loaded_only_after_grace_period_for_late_errors(spark, tmp_path):
    valid_rows = [response(1, "a", "b"), response(2, "c", run_id=2)]
    assert (
        load_search_hits(responses(spark, *valid_rows), tmp_path, now=at(2, 0, 59)).rows
        == 0
    )
    with_error_df = responses(spark, *valid_rows, response(3, status=429))
    report = load_search_hits(with_error_df, tmp_path, now=at(2, 1))
    assert values(read_table(spark, tmp_path, layouts.SEARCH_HITS), "product_id") == [
        "c"
    ]
    assert values(report.details, "run_id", "rows_stored") == [(1, 0)]

    late_report = load_search_hits(
        responses(spark, response(4, run_id=2, status=401)), tmp_path
    )
    assert values(late_report.details, "run_id", "rows_stored") == [(2, 1)]


def test_empty_load_follows_on_empty_policy(spark, tmp_path, caplog):
    load_search_hits(responses(spark), tmp_path / "a")
    assert "WARNING" not in caplog.text
    load_scraped_listings(make_df(spark, "scraper_records", []), tmp_path / "b")
    assert "WARNING" in caplog.text
    with pytest.raises(LoadError, match="nothing to append"):
        load_search_hits(responses(spark), tmp_path / "a", on_empty="raise")


def test_strict_scan_raises_on_configured_error_types(spark):
    responses_df = responses(
        spark, response(1, "a"), response(2, status=503), response(3)
    )
    assert values(scan_search_responses(responses_df, strict=True), "outcome") == [
        "empty",
        "hit",
        "server_error",
    ]
    with pytest.raises(LoadError, match="server_error"):
        scan_search_responses(responses_df, strict=True, fail_on_server_error=True)
    with pytest.raises(LoadError, match="unreadable"):
        scan_search_responses(
            responses(spark, response(1, body=TRUNCATED_JSON)), strict=True
        )


def make_candidate(**overrides):
    return {
        "categories": ["DAIRY."],
        "temperature": {"indicator": "Keep frozen"},
        "snapEligible": True,
        **overrides,
    }


@pytest.fixture
def tracked(spark):
    rows = [
        (1, "spec", "milk", None, " Dairy", "FROZEN", True),
        (2, "basket", "milk", "MILK"),
        (3, "basket", "tea", "TEA"),
    ]
    return make_df(spark, "tracked_products", rows)


def test_candidate_verdict_is_first_failed_check(spark, tracked):
    products = [
        make_candidate(),
        make_candidate(categories=["Dairy & Eggs"], snapEligible=False),
        make_candidate(categories=None),
        make_candidate(temperature=None, snapEligible=False),
        make_candidate(snapEligible=None),
    ]
    result_df = filter_by_spec(
        responses(spark, response(1, *products, feed="spec")), tracked
    )
    verdicts = [
        "accepted",
        "wrong_category",
        "wrong_category",
        "wrong_temperature",
        "wrong_snap",
    ]
    assert values(result_df, "hit_pos", "verdict") == list(enumerate(verdicts))


def test_spec_runs_fail_on_any_error_and_empty_runs_count_as_errors(
    spark, tmp_path, tracked
):
    responses_df = responses(
        spark,
        response(1, make_candidate(), make_candidate(snapEligible=False), feed="spec"),
        response(2, make_candidate(), feed="spec", run_id=2),
        response(3, feed="spec", run_id=2, status=500),
        response(4, make_candidate(categories=[]), feed="spec", run_id=3),
    )
    report = load_spec_hits(responses_df, tracked, tmp_path)
    runs = values(report.details, "run_id", "rows_inserted", "rows_rejected", "outcome")
    assert runs == [(1, 1, 1, "loaded"), (2, 0, 0, "failed"), (3, 0, 1, "empty")]
    assert (report.rows, report.errors) == (1, 2)
    assert load_spec_hits(responses_df, tracked, tmp_path).rows == 0


def test_price_falls_back_to_promo_when_regular_is_missing_or_zero(spark):
    price_pairs = [(3, 2), (0, 2), (0, None), (None, 0)]
    rows = [
        make_detail_response(detail_id, *pair)
        for detail_id, pair in enumerate(price_pairs)
    ]
    rows += [
        make_detail_response(4, 3, status=500),
        make_detail_response(5, 3, body=make_detail_response(5, 3)["body"][:-1]),
        make_detail_response(6, 3, body='{"data": []}'),
    ]
    actual = values(
        extract_price(make_df(spark, "detail_responses", rows)), "detail_id", "price"
    )
    assert [price for _, price in actual] == [3.0, 2.0, None, 0.0, None, None, None]


@pytest.fixture
def basket_inputs(spark, tracked):
    searches_df = responses(
        spark,
        response(1, "replaced", feed="basket", fetched_at=at(2, 0)),
        response(2, "001", "second hit", feed="basket"),
        response(3, feed="basket", search_term="tea"),
        response(4, feed="basket", run_id=2, status=500),
    )
    details_df = make_df(
        spark,
        "detail_responses",
        [
            make_detail_response(1, 1.0),
            make_detail_response(2, 2.5),
            make_detail_response(3, 9.0, status=503),
        ],
    )
    return searches_df, details_df, tracked


def test_basket_load_writes_table_and_archive_and_reports_runs(
    spark, tmp_path, basket_inputs
):
    _, report = load_basket_snapshots(
        *basket_inputs, tmp_path / "table", tmp_path / "archive"
    )
    assert values(report.details, "run_id", "records", "missing_items") == [
        (1, 1, ["TEA"]),
        (2, 0, ["MILK", "TEA"]),
    ]
    assert report.errors == 1
    stored_df = read_table(spark, tmp_path / "table", layouts.BASKET_SNAPSHOTS)
    assert values(stored_df, "product_id", "price", "categories", "raw") == [
        ("001", 2.5, None, None)
    ]
    (file,) = (tmp_path / "archive" / "snapshot_date=2025-03-01").glob("*.json")
    archived = json.loads(file.read_text())
    assert (archived["brand"], archived["raw_search"]) == (None, {"productId": "001"})
    assert archived["raw_details"] == json.loads(make_detail_response(2, 2.5)["body"])


def test_basket_load_handles_responses_split_across_batches(spark, tmp_path, tracked):
    def make_search(response_id, *products, **overrides):
        return response(response_id, *products, feed="basket", **overrides)

    batches = [
        (
            [make_search(1, "001"), make_search(2, "gone", run_id=2)],
            [make_detail_response(1, 4.0, product_id="002")],
        ),
        ([make_search(3, "002", search_term="tea"), make_search(4, run_id=2)], []),
        ([], [make_detail_response(2, 2.5)]),
    ]
    table_path = tmp_path / "table"
    archive_path = tmp_path / "archive"
    for searches, details in batches:
        response_dfs = responses(spark, *searches), make_df(
            spark, "detail_responses", details
        )
        load_basket_snapshots(*response_dfs, tracked, table_path, archive_path)
    stored_df = read_table(spark, table_path, layouts.BASKET_SNAPSHOTS)
    for df in (stored_df, read_table(spark, archive_path, layouts.BASKET_ARCHIVE)):
        assert values(df, "run_id", "product_id", "price") == [
            (1, "001", 2.5),
            (1, "002", 4.0),
        ]
    assert values(basket_cost(stored_df, tracked), "total_cost", "complete") == [
        (6.5, True)
    ]


def test_large_basket_load_reports_every_run(spark, tmp_path, tracked, caplog):
    caplog.set_level(logging.INFO, "shelfspark")
    searches_df = responses(
        spark, *(response(n, "001", feed="basket", run_id=n) for n in range(600))
    )
    details_df = make_df(spark, "detail_responses", [])
    load_basket_snapshots(
        searches_df, details_df, tracked, tmp_path / "table", tmp_path / "archive"
    )
    assert [
        line.partition(";")[0] for line in caplog.messages if "basket run" in line
    ] == [
        "600 basket runs: 600 records",
        "600 basket runs have items without a hit",
    ]
    table = Table(spark, tmp_path / "table", layouts.BASKET_SNAPSHOTS)
    runs_df = table.read_log(
        RUNS_LOG, "run_id bigint, records bigint, missing_items array<string>"
    )
    assert values(runs_df, *runs_df.columns) == [(n, 1, ["TEA"]) for n in range(600)]


def test_retry_after_partial_load_does_not_duplicate_archive_rows(
    spark, tmp_path, basket_inputs
):
    load_basket_snapshots(
        *basket_inputs, tmp_path / "never published", tmp_path / "archive"
    )
    _, report = load_basket_snapshots(
        *basket_inputs, tmp_path / "table", tmp_path / "archive"
    )
    assert report.rows == 1
    assert read_table(spark, tmp_path / "archive", layouts.BASKET_ARCHIVE).count() == 1


def test_basket_item_requires_canonical_product_id(spark, tmp_path, basket_inputs):
    null_id_df = make_df(spark, "tracked_products", [(1, "basket", "milk", None)])
    with pytest.raises(PySparkException, match="null_canonical_product_id"):
        load_basket_snapshots(
            *basket_inputs[:2], null_id_df, tmp_path / "table", tmp_path / "archive"
        )


def test_retailers_load_individually_or_together_without_duplicates(
    spark, tmp_path, caplog
):
    rows = [
        make_scraper_record(
            1, {"name": None, "zipcode": "00123", "scraped_at": "just now"}
        ),
        make_scraper_record(2, {"price": "$1"}, retailer="other"),
        make_scraper_record(3, {"name": "beyond the limit"}, hit_pos=20),
    ]
    records_df = make_df(spark, "scraper_records", rows)
    for retailers, expected_retailer in ((["other", "idle"], "other"), ([], "corner")):
        report = load_scraped_listings(records_df, tmp_path, retailers)
        assert values(report.details, "retailer", "rows") == [(expected_retailer, 1)]
    assert "idle: no new listings" in caplog.text
    stored_df = read_table(spark, tmp_path, layouts.SCRAPED_LISTINGS)
    assert values(stored_df, "product_name", "zipcode", "price", "scraped_at") == [
        (None, "00123", None, None),
        ("", "", "$1", None),
    ]


def test_curate_listings_is_idempotent_even_without_urls(spark, tmp_path):
    listing = {"query": "Milk", "name": "Acme Milk"}
    records_df = make_df(
        spark,
        "scraper_records",
        [
            make_scraper_record(1, listing),
            make_scraper_record(2, listing | {"price": "2 for $5"}),
        ],
    )
    for _ in range(2):
        curate_listings(records_df, catalog(spark, {"milk": {}}), tmp_path)
        stored_df = read_table(spark, tmp_path, layouts.CURATED_LISTINGS)
        assert values(stored_df, "record_id", "amount") == [(2, 2.5)]


def test_scrape_request_is_issued_once_unless_already_fulfilled(
    spark, tmp_path, caplog
):
    rows = [
        (1, "corner", at(1, 23), ["00123", "00999", "00999", None]),
        (2, "idle", at(1), None),
    ]
    records_df = make_df(spark, "scraper_records", [make_scraper_record(1, {})])
    requests_df = issue_scrape_requests(
        make_df(spark, "sensor_polls", rows), records_df, tmp_path
    )
    assert values(requests_df, "run_key") == ["corner_00999_2025-03-01"]
    assert "skipped idle" in caplog.text
    later_polls_df = make_df(
        spark, "sensor_polls", [*rows, (3, "corner", at(2), ["00123"])]
    )
    assert values(
        issue_scrape_requests(later_polls_df, records_df, tmp_path), "run_key"
    ) == ["corner_00123_2025-03-02"]


def test_null_product_ids_are_rejected_or_raise_in_strict_mode(spark, tmp_path):
    raw_df = hits(spark, hit(ingestion_ts=at(4, 23)), hit(product_id=None))
    with pytest.raises(LoadError, match="null_product_id"):
        load_products(raw_df, tmp_path / "strict", strict=True)
    assert not (tmp_path / "strict").exists()

    report = load_products(raw_df, tmp_path)
    assert (report.rows, list(list_data_files(tmp_path))) == (
        1,
        ["ingestion_date=2025-03-04"],
    )
    rejected_df = Table(spark, tmp_path, layouts.PRODUCTS).read_log(
        REJECTED_LOG, "problem string"
    )
    assert values(rejected_df, "problem") == ["null_product_id"]


def test_rejected_locations_report_first_validation_error(spark, tmp_path):
    rows = [
        ("007", at(1), "{}"),
        ("a", None, None),
        ("b", at(1), None),
        ("c", at(1), TRUNCATED_JSON),
    ]
    stores_df = make_df(
        spark, "location_id string, snapshot_ts timestamp, raw_payload string", rows
    )
    rejected = values(
        load_locations(stores_df, tmp_path).details, "location_id", "problem"
    )
    assert rejected == [
        ("a", "null_snapshot_ts"),
        ("b", "null_raw_payload"),
        ("c", "invalid_json"),
    ]
    assert values(read_table(spark, tmp_path, layouts.LOCATIONS), "location_id") == [
        "007"
    ]
