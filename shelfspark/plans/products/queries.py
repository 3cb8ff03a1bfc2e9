"""Queries on products and assortments."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs.marts import write_product_history, write_product_sketches
from shelfspark.operators import assortment, products, store_choice
from shelfspark.plans.inputs import Inputs
from shelfspark.scratch import scratch_path
from shelfspark.sources.layouts import PRODUCT_HISTORY, PRODUCT_SKETCHES
from shelfspark.sources.tables import read_table


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new product dimension with a version for every attribute change (SCD Type 2)."""
    path = scratch_path(spark, "product_history")
    write_product_history(Inputs(spark, data_dir).hits, path)
    return read_table(spark, path, PRODUCT_HISTORY)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs that refer to the same item, based on shared or transferred barcodes."""
    return products.product_identity_groups(Inputs(spark, data_dir).hits)


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true matches added to and removed from each store's results between snapshots."""
    return assortment.assortment_churn(Inputs(spark, data_dir).curated_keys)


def breadth_drilldown_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each drilldown term finds products that the breadth terms miss."""
    inputs = Inputs(spark, data_dir)
    return assortment.breadth_drilldown_overlap(
        inputs.curated_keys, inputs["term_buckets"]
    )


def stores_worth_searching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new curated products each additional store contributes, per city and zip code."""
    inputs = Inputs(spark, data_dir)
    return store_choice.stores_worth_searching(
        inputs.curated_keys, inputs["store_locations"]
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per term, weekly and overall, using only stored daily sketches."""
    path = scratch_path(spark, "product_sketches")
    write_product_sketches(Inputs(spark, data_dir).hits, path)
    return assortment.approx_distinct_products(
        read_table(spark, path, PRODUCT_SKETCHES)
    )
