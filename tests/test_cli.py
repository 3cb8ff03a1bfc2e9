"""Tests for the CLI, invoked the way a scheduler would call it."""

import pytest

from shelfspark import cli
from tests.builders import catalog, make_df, response, values


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory with a catalog and search responses."""
    term_catalog = catalog(spark, {"milk": {}, "tea": {}})
    tables = {
        "term_buckets": term_catalog.buckets,
        "bucket_categories": term_catalog.categories,
        "term_rules": term_catalog.rules,
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    product = {"productId": "001", "description": "Milk", "categories": ["Dairy"]}
    response_rows = [response(1, product), response(2, run_id=2, status=403)]
    make_df(spark, "search_responses", response_rows).write.json(f"{tmp_path}/landed")
    return lambda command: cli.main(command.replace("@", str(tmp_path)).split(), spark)


def test_daily_pipeline_runs_from_ingestion_to_audit(spark, tmp_path, run, caplog):
    table_args = (
        "--catalog @ --raw @/search_hits.parquet --curated @/curated_products.parquet"
    )
    daily_cmd = f"daily --responses @/landed --format json {table_args}"
    assert [run(daily_cmd), run(daily_cmd)] == [cli.PARTLY_FAILED, 0]
    assert run(f"rebuild {table_args} --lookback-days 0") == cli.REFUSED
    assert run(f"coverage {table_args}") == 0
    assert "never_collected 1 of 1: tea" in caplog.text
    assert run(f"verify {table_args} --out @/problems") == 0

    audit_cmd = (
        "audit --curated @/curated_products.parquet --all-terms @ --out @/audits"
    )
    with pytest.raises(SystemExit):
        run(audit_cmd)
    assert [run(f"{audit_cmd} --judge {judge}") for judge in ("chat", "phrase")] == [
        cli.REFUSED,
        0,
    ]
    assert values(spark.read.json(f"{tmp_path}/audits/2*/*/*/*/jsonl"), "label") == [
        "PASS"
    ]
    assert run("query --name curation_funnel --data @ --out @/funnel") == 0
    assert values(spark.read.parquet(f"{tmp_path}/funnel"), "term", "curated") == [
        ("milk", 1)
    ]


def test_stream_processes_available_files_and_terminates(spark, tmp_path, run):
    source_args = "--responses @/landed --format json"
    assert (
        run(f"stream-searches {source_args} --table @/raw --checkpoint @/position") == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/raw"), "location_id") == ["007"]


def test_repeated_polls_issue_one_request_per_zip_code_per_day(spark, tmp_path, run):
    pytest.importorskip("yaml")
    (tmp_path / "retailers.yaml").write_text('retailers: {corner: ["00123"], idle: }')
    (tmp_path / "scraped").mkdir()
    for _ in range(2):
        assert run("poll-retailers --catalog @ --polls @/polls") == 0
        assert (
            run("issue-scrapes --polls @/polls --records @/scraped --table @/issued")
            == 0
        )
    daily_counts = (
        spark.read.parquet(f"{tmp_path}/issued")
        .groupBy("zipcode", "request_date")
        .count()
    )
    assert set(values(daily_counts, "zipcode", "count")) == {("00123", 1)}
