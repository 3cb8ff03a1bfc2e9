"""Queries that check collection completeness and raw data quality."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs.quality import check_coverage
from shelfspark.operators import collection, coverage, raw_quality
from shelfspark.operators import missed_matches as missed
from shelfspark.plans.inputs import Inputs


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each catalog term as never collected, lost in curation, or curated."""
    inputs = Inputs(spark, data_dir)
    return check_coverage(inputs["term_buckets"], inputs.hits, inputs.curated_keys)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six summary counts for term coverage."""
    return coverage.coverage_summary(_presence(spark, data_dir))


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms in the raw table."""
    return coverage.distinct_terms(Inputs(spark, data_dir).hits)


def terms_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog terms that have raw hits."""
    inputs = Inputs(spark, data_dir)
    return coverage.terms_collected(inputs["term_buckets"], inputs.hits)


def terms_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog terms that have raw hits but no curated rows."""
    return coverage.terms_lost(_presence(spark, data_dir))


def terms_never_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog terms that have no raw hits."""
    inputs = Inputs(spark, data_dir)
    return coverage.terms_never_collected(inputs["term_buckets"], inputs.hits)


def list_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lists of lost and never-collected terms printed by the coverage check."""
    return coverage.list_terms(coverage.coverage_report(_presence(spark, data_dir)))


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search terms missing from the catalog, each with the likely intended term."""
    inputs = Inputs(spark, data_dir)
    return coverage.unknown_terms(inputs.hits, inputs["term_buckets"])


def request_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the planned searches received a response, per store and day."""
    inputs = Inputs(spark, data_dir)
    return collection.request_completeness(
        inputs["search_responses"], inputs["store_locations"], inputs["term_buckets"]
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges with no hits, per store and term."""
    return collection.collection_gaps(Inputs(spark, data_dir).hits)


def retry_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplicates in the raw table and how often their prices conflict."""
    return raw_quality.retry_repeats(Inputs(spark, data_dir).hits)


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload schema drift: fields, their types, and when they appeared or disappeared."""
    return raw_quality.payload_drift(Inputs(spark, data_dir).hits)


def _presence(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return coverage.term_presence(
        inputs["term_buckets"], inputs.hits, inputs.curated_keys
    )


def missed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products at a store that match a term's rule but were never returned for it there."""
    inputs = Inputs(spark, data_dir)
    return missed.missed_matches(inputs.hits, inputs.term_map)
