"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, when

from shelfspark.errors import SettingError
from shelfspark.operators.catalog import build_term_map
from shelfspark.operators.curation import curate_products, scan_lookback
from shelfspark.operators.price_series import price_changes, price_outliers
from shelfspark.plans import all_queries
from shelfspark.scratch import scratch_path, get_scratch_root
from shelfspark.sources.layouts import SEARCH_HITS
from shelfspark.sources.tables import Table
from tests.builders import at, catalog, list_data_files, day, hit, hits


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def raw(spark, tmp_path):
    table = Table(spark, tmp_path / "raw", SEARCH_HITS)
    table.append(hits(spark, hit(), hit(snapshot_date=day(20))))
    return table.read()


@pytest.fixture
def skewed(spark, configure):
    """Return one day of hits, a third for one product, and lower the AQE skew thresholds to match."""
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    row_id = col("id")
    return spark.range(0, 60_000, 1, 8).select(
        lit(day(1)).alias("snapshot_date"),
        row_id.cast("string").alias("location_id"),
        when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 1000).cast("string"))
        .alias("product_id"),
        when(row_id == 3, 90.0).otherwise(1 + row_id % 7 / 10).alias("price"),
        lit(at(1)).alias("ingestion_ts"),
    )


def test_curation_shuffles_once_after_map_side_deduplication(spark, raw, plan_of):
    plan = plan_of(curate_products(raw, build_term_map(catalog(spark, {"milk": {}}))))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "row_number(), 1, Partial" in before_shuffle
    assert "BroadcastHashJoin" in before_shuffle
    assert "Python" not in plan


def test_term_map_over_size_threshold_is_not_broadcast(
    spark, raw, plan_of, as_if_large
):
    assert "Broadcast" not in plan_of(
        curate_products(raw, build_term_map(catalog(spark, {"milk": {}})))
    )


def test_scans_prune_partitions_and_columns(raw, plan_of):
    plan = plan_of(price_changes(scan_lookback(raw, day(20), 14)))
    assert (
        ">= 2025-03-06" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    )
    assert "raw#" not in plan


def test_flattening_avoids_shuffles_and_redundant_json_parsing(
    spark, data_dir, plan_of
):
    plan = plan_of(all_queries()["flatten_products"](spark, data_dir))
    assert "Exchange" not in plan
    assert "EqualTo(feed,broad)" in plan
    # One call validates the body, one splits it into products, and one parses each product.
    assert plan.count("from_json(") == 3


@pytest.mark.parametrize(
    ("name", "shuffles"), [("score_matches", 0), ("latest_per_key", 1)]
)
@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_shuffle_count_does_not_depend_on_file_size(
    spark, data_dir, plan_of, name, shuffles, size
):
    plan = plan_of(all_queries()[name](spark, str(Path(data_dir).with_name(size))))
    assert plan.count("- Exchange") == shuffles


def test_median_join_splits_skewed_product_partition(skewed, plan_of, as_if_large):
    outliers_df = price_outliers(skewed)
    assert [(row.price, row.observations) for row in outliers_df.collect()] == [
        (90.0, 20_000)
    ]
    assert "skew=true" in plan_of(outliers_df)


def test_large_date_partition_is_written_by_multiple_tasks(spark, tmp_path, skewed):
    assert Table(spark, tmp_path, SEARCH_HITS).append(skewed) == 60_000
    assert len(list_data_files(tmp_path)["snapshot_date=2025-03-01"]) == 8


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "anything")


def test_cluster_without_checkpoint_dir_raises_setting_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
