"""Tests for publishing the price fact table with its product and store dimensions."""

import itertools

import pytest

from shelfspark.errors import CatalogError, LoadError
from shelfspark.jobs.marts import publish_price_mart, read_price_mart
from shelfspark.operators.price_mart import PriceMart
from shelfspark.sources import staging
from tests.builders import catalog, day, make_df, hit, hits, values

STORE = {"location_id": "007", "zipcode": "00123", "city": "Millbrook"}


@pytest.fixture
def publish(spark, tmp_path):
    raw_df = hits(
        spark,
        hit(description=None, upc="1"),
        hit(snapshot_date=day(2), size="1 l"),
        hit(snapshot_date=day(3), description="", price=0.0),
        hit(snapshot_date=day(4), size="2 l"),
        hit(snapshot_date=day(4), product_id="002", upc="1", location_id="08"),
    )

    def publish_mart(*stores, strategy="none_of"):
        rules = catalog(spark, {"milk": {"strategy": strategy, "none_of": ["soap"]}})
        publish_price_mart(
            raw_df, make_df(spark, "store_locations", stores), rules, tmp_path / "mart"
        )

    return publish_mart


def test_facts_reference_point_in_time_version_after_interrupted_publish(
    spark, tmp_path, publish
):
    call_counter = itertools.count()
    original_publish = staging.publish

    def fail_on_second_publish(*args):
        if next(call_counter) == 1:
            raise OSError("stopped on purpose")
        original_publish(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="on purpose"
    ):
        patch.setattr(staging, "publish", fail_on_second_publish)
        publish(STORE, {"location_id": "closed"})
    publish(STORE)

    mart = read_price_mart(spark, tmp_path / "mart")
    columns = (
        "snapshot_date",
        "product_id",
        "group_id",
        "price",
        "version_no",
        "size",
        "city",
    )
    assert values(mart.flattened(), *columns) == [
        (day(1), "001", "001", 2.0, None, None, "Millbrook"),
        (day(2), "001", "001", 2.0, 1, "1 l", "Millbrook"),
        (day(3), "001", "001", None, 1, "1 l", "Millbrook"),
        (day(4), "001", "001", 2.0, 2, "2 l", "Millbrook"),
        (day(4), "002", "001", 2.0, 1, None, None),
    ]
    assert values(mart.stores, "location_id", "zipcode") == [
        ("007", "00123"),
        ("08", None),
    ]


def test_failed_validation_or_invalid_catalog_publishes_nothing(tmp_path, publish):
    with pytest.raises(CatalogError):
        publish(STORE, strategy="fuzzy")
    with pytest.raises(LoadError, match="1 repeated_store"):
        publish(STORE, STORE)
    assert not (tmp_path / "mart").exists()


def test_counts_every_violation_type(spark):
    facts = [(day(1), "a", "p", 1)] * 2 + [
        (day(1), "b", "p", 2),
        (day(1), "a", "q", None),
    ]
    version_schema = "product_id string, version_no int"
    mart = PriceMart(
        make_df(
            spark, f"snapshot_date date, location_id string, {version_schema}", facts
        ),
        make_df(spark, version_schema, [("p", 1)] * 3),
        make_df(spark, "location_id string", [("a",)] * 2),
    )
    assert values(mart.violations(), "keys") == [1] * 5
