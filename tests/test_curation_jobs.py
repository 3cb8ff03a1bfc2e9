"""Tests that the curated table and its derived tables stay correct across repeated runs."""

import pytest

from shelfspark.errors import CatalogError, SettingError
from shelfspark.jobs import marts
from shelfspark.jobs.curation import (
    curate,
    purge_rejected_rows,
    rebuild,
    run_daily_search,
)
from shelfspark.jobs.quality import (
    check_coverage,
    quarantine_false_positives,
    verify_curated,
)
from shelfspark.sources import layouts
from shelfspark.sources.tables import read_table
from tests.builders import (
    at,
    catalog,
    list_data_files,
    day,
    make_df,
    hit,
    hits,
    response,
    values,
)


@pytest.fixture
def milk(spark):
    return catalog(spark, {"milk": {}})


@pytest.fixture
def invalid(spark):
    return catalog(spark, {"milk": {"strategy": "fuzzy"}})


def stored(spark, path, column="product_id"):
    return values(read_table(spark, path, layouts.CURATED_PRODUCTS), column)


def test_invalid_catalog_fails_curation_before_writing(spark, tmp_path, invalid):
    with pytest.raises(CatalogError):
        curate(hits(spark, hit()), invalid, tmp_path / "curated")
    assert not (tmp_path / "curated").exists()


def test_upsert_duplicates_only_null_product_ids_unless_nulls_match(
    spark, tmp_path, milk
):
    raw_df = hits(spark, hit(), hit(product_id=None))
    for nulls_match in (False, False, True):
        assert curate(raw_df, milk, tmp_path, nulls_match=nulls_match) == 2
    assert stored(spark, tmp_path) == [None, None, "001"]


def test_daily_job_resumes_idempotently_after_failure(spark, tmp_path, milk, invalid):
    product = {"description": "Milk", "categories": ["Dairy"]}
    responses_df = make_df(
        spark,
        "search_responses",
        [response(1, product, product | {"productId": "001"})],
    )
    raw_path = tmp_path / "raw"
    curated_path = tmp_path / "curated"
    with pytest.raises(CatalogError):
        run_daily_search(responses_df, invalid, raw_path, curated_path)
    for _ in range(2):
        run_daily_search(responses_df, milk, raw_path, curated_path)
        assert read_table(spark, raw_path, layouts.SEARCH_HITS).count() == 2
        assert stored(spark, curated_path) == [None, "001"]


def test_incremental_daily_job_processes_only_partitions_with_new_hits(
    spark, tmp_path, milk
):
    product = {"description": "Milk", "categories": ["Dairy"]}
    response_rows = [response(1, product), response(2, product, run_id=2, run_ts=at(2))]
    raw_path = tmp_path / "raw"
    curated_path = tmp_path / "curated"
    files_per_run = []
    for batch in (response_rows[:1], response_rows):
        run_daily_search(
            make_df(spark, "search_responses", batch),
            milk,
            raw_path,
            curated_path,
            incremental=True,
        )
        files_per_run.append(list_data_files(curated_path)["snapshot_date=2025-03-01"])
        # Add a corrupt file so that any later run that reads the first date partition fails.
        (raw_path / "snapshot_date=2025-03-01" / "broken.parquet").write_text(
            "not Parquet"
        )
    assert files_per_run[0] == files_per_run[1]
    assert stored(spark, curated_path, "snapshot_date") == [day(1), day(2)]


def test_daily_job_detects_rule_changes_without_new_hits(
    spark, tmp_path, milk, invalid
):
    product = {"productId": "001", "description": "Oat Milk", "categories": ["Dairy"]}
    responses_df = make_df(spark, "search_responses", [response(1, product)])
    no_oat_catalog = catalog(spark, {"milk": {"none_of": ["oat"]}})
    raw_path = tmp_path / "raw"
    curated_path = tmp_path / "curated"

    def run_incremental(term_catalog):
        return run_daily_search(
            responses_df, term_catalog, raw_path, curated_path, incremental=True
        ).dates

    assert (run_incremental(no_oat_catalog), stored(spark, curated_path)) == (
        ["2025-03-01"],
        [],
    )
    assert (run_incremental(milk), stored(spark, curated_path)) == (
        ["2025-03-01"],
        ["001"],
    )
    assert run_incremental(milk) == []
    with pytest.raises(CatalogError):
        run_incremental(invalid)
    curate(hits(spark, hit(product_id="002")), no_oat_catalog, curated_path)
    assert run_incremental(milk) == ["2025-03-01"]


def test_verification_reports_first_problem_per_key(spark, tmp_path, milk):
    unchanged_hits = [hit(product_id="fine"), hit(product_id=None)]
    for _ in range(2):
        curate(
            hits(spark, *unchanged_hits, hit(), hit(product_id="gone")), milk, tmp_path
        )
    raw_df = hits(
        spark, *unchanged_hits, hit(price=None, brand="Acme"), hit(product_id="new")
    )
    problems_df = verify_curated(
        raw_df, milk, read_table(spark, tmp_path, layouts.CURATED_PRODUCTS)
    )
    assert values(
        problems_df, "product_id", "problem", "stored_rows", "changed_columns"
    ) == [
        (None, "repeated", 2, []),
        ("001", "outdated", 1, ["brand", "price", "raw"]),
        ("gone", "obsolete", 1, []),
        ("new", "missing", 0, []),
    ]


def test_reviews_move_rows_in_and_out_of_quarantine(spark, tmp_path, milk):
    raw_df = hits(
        spark, hit(search_term="MILK"), hit(product_id="002", description="Milk Soap")
    )
    curate(raw_df, milk, tmp_path / "curated")
    curated_df = read_table(spark, tmp_path / "curated", layouts.CURATED_PRODUCTS)
    item = {"idx": 0, "description": "Acme Milk", "categories": "Dairy"}
    judge_response = '{"results": [{"idx": 0, "label": "FAIL"}]}'
    calls_df = make_df(
        spark, "judge_calls", [(1, 1, "milk", 0, 1, at(9), [item], judge_response)]
    )

    def apply_reviews(*reviews):
        labels = [
            (n, "milk", text, "Dairy", label, at(n)) for n, text, label in reviews
        ]
        output_paths = tmp_path / "published", tmp_path / "quarantine"
        inputs = curated_df, make_df(spark, "match_labels", labels), calls_df
        routed_df = quarantine_false_positives(*inputs, *output_paths)
        return values(routed_df, "product_id", "decided_by", "destination")

    assert apply_reviews() == [
        ("001", "judge", "quarantine"),
        ("002", None, "published"),
    ]
    reviews = (
        (1, "Acme Milk", "PASS"),
        (2, "Acme Milk", "UNCLEAR"),
        (3, "Milk Soap", "FAIL"),
    )
    assert apply_reviews(*reviews) == [
        ("001", "human", "published"),
        ("002", "human", "quarantine"),
    ]


def test_rebuild_upserts_lookback_window_without_deleting_rows(spark, tmp_path, milk):
    initial_df = hits(
        spark, hit(price=1.0), hit(snapshot_date=day(2), product_id="stale", price=2.0)
    )
    curate(initial_df, milk, tmp_path)
    files_before = list_data_files(tmp_path)
    raw_df = hits(
        spark, *(hit(snapshot_date=day(n), price=100.0 + n) for n in (1, 2, 20))
    )

    assert rebuild(raw_df, milk, tmp_path, today=day(16), dry_run=True) == 2
    assert list_data_files(tmp_path) == files_before
    rebuild(raw_df, milk, tmp_path, today=day(16))
    assert stored(spark, tmp_path, "price") == [1.0, 2.0, 102.0, 120.0]
    assert (
        list_data_files(tmp_path)["snapshot_date=2025-03-01"]
        == files_before["snapshot_date=2025-03-01"]
    )


def test_lookback_must_be_positive_unless_all_dates_are_rebuilt(spark, tmp_path, milk):
    with pytest.raises(SettingError):
        rebuild(hits(spark, hit()), milk, tmp_path, lookback_days=0)
    assert (
        rebuild(hits(spark, hit()), milk, tmp_path, lookback_days=0, all_dates=True)
        == 1
    )


def test_purge_rewrites_only_partitions_with_rejected_rows(spark, tmp_path):
    raw_df = hits(
        spark,
        hit(product_id="fine"),
        hit(snapshot_date=day(2), product_id="survivor"),
        hit(snapshot_date=day(2), product_id="term retired", search_term="acme"),
        hit(snapshot_date=day(2), product_id=None, description="Acme Milk Soap"),
        hit(snapshot_date=day(3), description="Milkweed"),
    )
    curate(raw_df, catalog(spark, {"milk": {}, "acme": {}}), tmp_path)
    unaffected_files = list_data_files(tmp_path)["snapshot_date=2025-03-01"]
    stricter_catalog = catalog(
        spark, {"milk": {"strategy": "any_of", "any_of": ["acme"], "none_of": ["soap"]}}
    )

    assert values(
        purge_rejected_rows(stricter_catalog, tmp_path), "product_id", "reason"
    ) == [
        (None, "vetoed"),
        ("001", "no_text_match"),
    ]
    assert stored(spark, tmp_path) == ["fine", "survivor", "term retired"]
    files_after = list_data_files(tmp_path)
    assert (
        files_after["snapshot_date=2025-03-01"],
        files_after["snapshot_date=2025-03-03"],
    ) == (unaffected_files, [])
    assert purge_rejected_rows(stricter_catalog, tmp_path).isEmpty()
    assert list_data_files(tmp_path) == files_after


def test_rewriting_price_facts_creates_no_duplicates(spark, tmp_path, milk):
    curate(
        hits(spark, hit(), hit(search_term="Milk", price=0.0)),
        milk,
        tmp_path / "curated",
    )
    for _ in range(2):
        curated_df = read_table(spark, tmp_path / "curated", layouts.CURATED_PRODUCTS)
        marts.write_price_facts(curated_df, tmp_path / "facts")
    facts_df = read_table(spark, tmp_path / "facts", layouts.PRICE_FACTS)
    assert values(facts_df, "price", "terms") == [(2.0, ["milk"])]


def test_product_history_is_fully_overwritten(spark, tmp_path):
    size_by_day = {1: None, 2: None, 5: "1 l", 9: None}
    raw_df = hits(
        spark,
        *(
            hit(snapshot_date=day(day_num), size=size)
            for day_num, size in size_by_day.items()
        )
    )
    marts.write_product_history(raw_df, tmp_path)
    periods = values(
        read_table(spark, tmp_path, layouts.PRODUCT_HISTORY), "valid_from", "valid_to"
    )
    assert periods == [(day(1), day(5)), (day(5), day(9)), (day(9), None)]
    marts.write_product_history(hits(spark, hit()), tmp_path)
    assert read_table(spark, tmp_path, layouts.PRODUCT_HISTORY).count() == 1


def test_coverage_log_truncates_term_lists_but_reports_full_counts(spark, caplog):
    buckets_df = catalog(
        spark, dict.fromkeys(["Milk", "tea", "padded", "unseen"], {})
    ).buckets
    raw_df = hits(
        spark, *(hit(search_term=term) for term in ("MILK", "tea", " padded", None))
    )
    report = check_coverage(buckets_df, raw_df, hits(spark, hit()), limit=1)
    assert values(report, "term", "status", "list_pos") == [
        ("milk", "curated", 1),
        ("padded", "never_collected", 1),
        ("tea", "lost", 1),
        ("unseen", "never_collected", 2),
    ]
    assert "never_collected 1 of 2: padded" in caplog.text
    assert "unseen" not in caplog.text
    with pytest.raises(CatalogError):
        check_coverage(catalog(spark, {}).buckets, raw_df, raw_df)
