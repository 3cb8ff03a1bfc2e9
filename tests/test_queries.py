"""Tests comparing each built-in query with its independent reference SQL."""

from pathlib import Path

import pytest

from shelfspark.jobs.curation import curate
from shelfspark.plans.inputs import CURATED_SETTING
from shelfspark.plans.prices.queries import unit_prices
from shelfspark.plans.statements import build_statement
from tests.builders import catalog, hit, hits, write_input_tables, values
from tests.roughening import copy_with_noisy_duplicates


@pytest.fixture(scope="module")
def rough_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    copy_with_noisy_duplicates(Path(data_dir), output_dir)
    return str(output_dir)


def test_reports_read_stored_curated_table_only_when_configured(
    spark, tmp_path, configure
):
    catalog_tables = {
        "term_buckets": [(0, "shelf", ["milk"])],
        "bucket_categories": [("shelf", "dairy")],
    }
    write_input_tables(
        tmp_path, search_hits=[hit(size="1 qt", price=16.0)], **catalog_tables
    )
    curated_path = str(tmp_path / "curated_products.parquet")
    curate(
        hits(spark, hit(size="1 qt", price=8.0)),
        catalog(spark, {"milk": {}}),
        curated_path,
    )
    assert values(unit_prices(spark, str(tmp_path)), "unit_price") == [0.5]
    configure(CURATED_SETTING, curated_path)
    assert values(unit_prices(spark, str(tmp_path)), "unit_price") == [0.25]
