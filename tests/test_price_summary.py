"""Tests for the daily price summary, covering single-task and distributed market aggregation."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from shelfspark.operators import price_reports
from shelfspark.operators.price_reports import term_price_summary
from tests.builders import day, make_df, hit, hits, values


@pytest.fixture
def stores(spark):
    rows = [
        ("007", "Ash"),
        ("008", "Ash"),
        ("009", None),
        ("010", "Elm"),
        ("010", "Elm"),
    ]
    return make_df(spark, "location_id string, city string", rows)


@pytest.mark.parametrize("gathered", [0, 3, 100])
def test_edge_cases_aggregate_identically_in_small_and_large_markets(
    spark, stores, monkeypatch, gathered
):
    monkeypatch.setattr(price_reports, "GATHERED_OFFERS", gathered)
    curated_df = hits(
        spark,
        *[hit(price=1.0)] * 2,
        hit(search_term=" MILK", location_id="008", price=2.0),
        hit(product_id=None, price=8.0),
        hit(price=None),
        hit(price=0.0),
        hit(location_id="009", product_id=None, price=9.0),
        hit(location_id="unlisted", product_id=None, price=1.0),
        hit(location_id=None, product_id=None, price=2.0),
        hit(snapshot_date=None, search_term=None, location_id="010", price=math.inf),
    )
    summary_df = term_price_summary(curated_df, stores).orderBy("snapshot_date", "city")
    assert summary_df.collect() == [
        (None, "Elm", "", 2, 1, 1, *[math.inf] * 4),
        (day(1), None, "milk", 3, 2, 0, 1.0, 2.0, 4.0, 9.0),
        (day(1), "Ash", "milk", 4, 2, 1, 1.0, 1.5, 3.0, 8.0),
    ]


def test_summary_is_empty_without_priced_rows(spark, stores):
    assert term_price_summary(hits(spark, hit(price=None)), stores).isEmpty()
    assert term_price_summary(hits(spark), stores).isEmpty()


def test_only_large_markets_use_distributed_median(spark, stores, monkeypatch):
    def exact_medians_spy(df, *args):
        distributed_counts.extend(values(df.groupBy("term").count(), "term", "count"))
        return exact_medians(df, *args)

    distributed_counts = []
    exact_medians = price_reports.exact_medians
    monkeypatch.setattr(price_reports, "exact_medians", exact_medians_spy)
    row_id = col("id")
    curated_df = spark.range(1, 20_004).select(
        lit(day(1)).alias("snapshot_date"),
        lit("007").alias("location_id"),
        when(row_id > 3, "milk").otherwise("tea").alias("search_term"),
        row_id.cast("string").alias("product_id"),
        row_id.cast("double").alias("price"),
    )
    actual = values(
        term_price_summary(curated_df, stores), "term", "products", "median_price"
    )
    assert actual == [("milk", 20_000, 10_003.5), ("tea", 3, 2.0)]
    assert distributed_counts == [("milk", 20_000)]
