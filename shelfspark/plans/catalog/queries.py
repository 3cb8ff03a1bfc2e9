"""Queries on the term catalog and its rules."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import catalog, collection
from shelfspark.plans.inputs import Inputs


def flatten_term_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated search terms in catalog order."""
    return catalog.flatten_term_catalog(Inputs(spark, data_dir)["term_buckets"])


def assign_term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each normalized catalog term to the last bucket that lists it."""
    return catalog.term_buckets(Inputs(spark, data_dir)["term_buckets"])


def normalize_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active rule for each term that has one, normalized for matching."""
    return catalog.get_active_rules(Inputs(spark, data_dir).catalog)


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation issues in the catalog, its categories and rules, including drafts."""
    return catalog.validate_catalog(Inputs(spark, data_dir).catalog)


def build_term_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table used for matching: each term's bucket, category and active rule."""
    return Inputs(spark, data_dir).term_map


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search requests that make up one snapshot."""
    inputs = Inputs(spark, data_dir)
    return collection.request_grid(
        inputs["store_locations"], inputs["term_buckets"], inputs["tracked_products"]
    )
