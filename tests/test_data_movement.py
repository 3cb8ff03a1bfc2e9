"""Tests the curation jobs' shuffle counts and that shuffle optimizations preserve results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from shelfspark.jobs import quality
from shelfspark.jobs.curation import curate
from shelfspark.operators.catalog import build_term_map
from shelfspark.operators.common import upsert
from shelfspark.operators.common.columns import join_null_safe
from shelfspark.operators.common.lanes import PARTITION_ROWS_SETTING, plan_partitions
from shelfspark.operators.curation import curate_products
from shelfspark.scratch import BROADCAST_SETTING, CODEC_SETTING, materialize
from shelfspark.sources.layouts import CURATED_PRODUCTS, SEARCH_HITS
from shelfspark.sources.tables import Table, read_table
from shelfspark.streaming.curation import stream_curate
from shelfspark.streaming.runner import StreamOptions, read_stream
from tests.builders import at, catalog, list_data_files, day, make_df, hit, hits, values


@pytest.fixture
def milk(spark):
    return catalog(spark, {"milk": {}})


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of each table write."""
    plans, original_save = [], DataFrameWriter.save

    def save_spy(writer, *args, **options):
        plans.append(physical_plan(writer._df))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return plans


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def versions(hours=(6, 9)):
    """Build one hit per given hour for each of 120 keys, using the hour as the price."""
    return [
        hit(
            snapshot_date=day(day_num),
            location_id=str(store_id),
            product_id=product_id,
            ingestion_ts=at(day_num, hour),
            price=float(hour),
        )
        for day_num in (1, 8)
        for store_id in range(20)
        for product_id in ("001", "002", None)
        for hour in hours
    ]


def test_curate_shuffles_hits_once(spark, tmp_path, milk, write_plans):
    assert curate(hits(spark, *versions()), milk, tmp_path) == 120
    assert [shuffles(plan) for plan in write_plans] == [1]
    assert [len(files) for files in list_data_files(tmp_path).values()] == [4, 4]


@pytest.mark.parametrize("lane_rows", [5, 12])
def test_partition_size_does_not_affect_curated_rows(
    spark, tmp_path, milk, configure, lane_rows
):
    configure(PARTITION_ROWS_SETTING, lane_rows)
    raw_df = hits(spark, *versions())
    for _ in range(2):
        curate(raw_df, milk, tmp_path, nulls_match=True)
    expected = values(
        curate_products(raw_df, build_term_map(milk)), *CURATED_PRODUCTS.columns
    )
    stored_df = read_table(spark, tmp_path, CURATED_PRODUCTS)
    assert values(stored_df, *CURATED_PRODUCTS.columns) == expected


def test_large_date_partition_is_split_across_tasks(spark, configure):
    configure(PARTITION_ROWS_SETTING, 1000)
    df = spark.range(20_000).select(
        lit(day(1)).alias("snapshot_date"),
        (col("id") % 2000).cast("string").alias("location_id"),
        col("id").cast("string").alias("product_id"),
    )
    rows_per_task = (
        plan_partitions(df, 4).deal(df).groupBy(spark_partition_id()).count()
    )
    assert max(values(rows_per_task, "count")) < 1500


def test_skewed_key_is_deduplicated_before_shuffle(
    spark, tmp_path, milk, configure, write_plans
):
    configure(PARTITION_ROWS_SETTING, 10)
    assert curate(hits(spark, *[hit()] * 50), milk, tmp_path) == 1
    assert (
        "row_number(), 1, Partial"
        in write_plans[0].split("Exchange hashpartitioning")[-1]
    )


def test_upsert_prefilters_target_when_keys_exceed_broadcast_limit(
    spark, configure, monkeypatch
):
    def join_spy(left, *args):
        left_row_counts.append(left.count())
        return join_null_safe(left, *args)

    left_row_counts = []
    monkeypatch.setattr(upsert, "join_null_safe", join_spy)
    configure(BROADCAST_SETTING, 4000)
    target_df = spark.range(5000).select(nullif("id", lit(0)).cast("int").alias("id"))
    unmatched_df = upsert.unmatched_target_rows(
        target_df, spark.range(200, 5000), ["id"]
    )
    assert values(unmatched_df, "id") == [None, *range(1, 200)]
    assert left_row_counts[0] < 500


def test_raw_hits_sort_by_product_before_shuffle_and_by_location_on_write(
    spark, tmp_path, write_plans
):
    table = Table(spark, tmp_path, SEARCH_HITS)
    table.append(
        hits(spark, hit(location_id="2"), hit(location_id="1", product_id="002"))
    )
    _, pre_shuffle_plan = write_plans[0].split("Exchange")
    assert "Sort [product_id" in pre_shuffle_plan
    assert [row.location_id for row in table.read().collect()] == ["1", "2"]


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_codec_defaults_to_zstd_and_is_configurable(
    spark, tmp_path, configure, chosen, used
):
    if chosen:
        configure(CODEC_SETTING, chosen)
    Table(spark, tmp_path, SEARCH_HITS).append(hits(spark, hit()))
    (file,) = tmp_path.glob("*=*/part-*")
    assert pq.read_metadata(file).row_group(0).column(0).compression == used


def test_micro_batch_is_shuffled_once_and_not_checkpointed(
    spark, tmp_path, milk, write_plans
):
    landing_path = str(tmp_path / "landing")
    table_path = tmp_path / "table"
    unmatched_hits = [hit(description="Soap")]
    for batch in (
        unmatched_hits,
        versions([7]),
        versions([6, 9]),
        unmatched_hits,
        versions([8]),
    ):
        hits(spark, *batch).coalesce(1).write.parquet(landing_path, mode="append")
    stream_df = read_stream(spark, "search_hits", landing_path, files_per_batch=1)
    stream_curate(
        stream_df, milk, table_path, StreamOptions(tmp_path / "position")
    ).awaitTermination()
    assert (
        values(read_table(spark, table_path, CURATED_PRODUCTS), "price") == [9.0] * 120
    )
    assert [shuffles(write_plans[batch]) for batch in (1, 2, 4)] == [1, 1, 1]
    assert not any("ExistingRDD" in plan for plan in write_plans)


def test_verification_does_not_hash_partition_payloads(
    spark, tmp_path, milk, monkeypatch
):
    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    plans = []
    monkeypatch.setattr(quality, "materialize", materialize_spy)
    curate(
        hits(spark, *versions(), hit(brand="Acme"), hit(product_id="gone")),
        milk,
        tmp_path,
    )
    raw_df = hits(spark, *versions(), hit(upc="Acme"), hit(product_id="new"))
    problems_df = quality.verify_curated(
        raw_df, milk, read_table(spark, tmp_path, CURATED_PRODUCTS)
    )
    assert values(problems_df, "product_id", "problem", "changed_columns") == [
        ("001", "outdated", ["brand", "upc"]),
        ("gone", "obsolete", []),
        ("new", "missing", []),
    ]
    assert "hashpartitioning" not in plans[0]
    assert shuffles(plans[0]) == plans[0].count("Sort [product_id") == 2


def publish_with_reviews(spark, output_dir, *rows):
    """Publish curated rows from a single partition with synthetic reviews of three descriptions."""
    reviews = [("Acme Milk", "PASS"), ("Milk Soap", "FAIL"), ("", "FAIL")]
    labels = [
        (n, "milk", text, "Dairy", label, at(1))
        for n, (text, label) in enumerate(reviews)
    ]
    return quality.quarantine_false_positives(
        materialize(make_df(spark, CURATED_PRODUCTS.ddl, rows).coalesce(1)),
        make_df(spark, "match_labels", labels),
        make_df(spark, "judge_calls", []),
        output_dir / "published",
        output_dir / "quarantine",
    )


def test_published_rows_are_written_without_a_shuffle(spark, tmp_path, write_plans):
    assert publish_with_reviews(spark, tmp_path, *versions([6])).count() == 120
    assert [shuffles(plan) for plan in write_plans] == [0, 1]


def test_reviews_too_large_to_broadcast_are_joined_once(
    spark, tmp_path, write_plans, as_if_large
):
    assert publish_with_reviews(spark, tmp_path, *versions([6])).count() == 120
    assert ["Join" in plan for plan in write_plans] == [False, False]


def test_rows_spanning_many_dates_are_repartitioned_before_write(
    spark, tmp_path, write_plans
):
    rows = [hit(snapshot_date=day(day_num)) for day_num in range(101)]
    assert publish_with_reviews(spark, tmp_path, *rows).count() == 101
    assert shuffles(write_plans[0]) == 1


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000])
def test_quarantine_handles_nulls_and_duplicates(
    spark, tmp_path, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    routed_df = publish_with_reviews(
        spark,
        tmp_path,
        *[hit(), hit(product_id="002", description="Milk Soap")] * 2,
        hit(product_id=None, snapshot_date=None, location_id=None),
        hit(product_id="003", description=None),
        hit(product_id="004", description="Milk Soap", search_term=None),
    )
    assert values(routed_df, "product_id", "description", "label", "destination") == [
        (None, "Acme Milk", "PASS", "published"),
        *[("001", "Acme Milk", "PASS", "published")] * 2,
        *[("002", "Milk Soap", "FAIL", "quarantine")] * 2,
        ("003", None, "FAIL", "quarantine"),
        ("004", "Milk Soap", None, "published"),
    ]
    assert publish_with_reviews(spark, tmp_path).isEmpty()
