"""Queries that show each step of matching on the raw hits, to trace why a hit is kept or not."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, size, when

from shelfspark.functions import rules, text
from shelfspark.operators import matching
from shelfspark.plans.inputs import Inputs
from shelfspark.sources.layouts import HIT_KEY

_HIT_COLUMNS = (*HIT_KEY, "ingestion_ts", "description")
_TEXT_COLUMNS = ("search_term", "description", "categories")


def score_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw hit passes its term's text rule, category check and vetoes."""
    flags = ("matched_all_tokens", "matched_category", "passed_none_of")
    return Inputs(spark, data_dir).scored.select(
        *_HIT_COLUMNS, "match_strategy", *flags
    )


def keep_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw hits that are true matches, including duplicates."""
    inputs = Inputs(spark, data_dir)
    return matching.keep_matches(inputs.hits, inputs.term_map).select(
        *_HIT_COLUMNS, "price"
    )


def join_term_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw hit to the catalog term, bucket and strategy used to evaluate it."""
    inputs = Inputs(spark, data_dir)
    joined = matching.join_term_map(inputs.hits, inputs.term_map)
    return joined.select(
        *_HIT_COLUMNS, "term", "bucket_key", "expected_category", "match_strategy"
    )


def normalize_hit_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized text columns used for matching, for each distinct hit text."""
    return _get_normalized_texts(spark, data_dir).select(
        *_TEXT_COLUMNS,
        col("term").alias("search_term_norm"),
        "term_tokens",
        "description_norm",
        text.split_categories("categories").alias("categories_norm"),
    )


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct search term with its normalized lookup key."""
    search_terms = _count_hits_by(spark, data_dir, "search_term")
    return search_terms.withColumn("term", text.normalize_term("search_term"))


def tokenize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct search term with the tokens that a match requires by default."""
    search_terms = _count_hits_by(spark, data_dir, "search_term")
    return search_terms.withColumn("term_tokens", text.tokenize("search_term"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct product description with the normalized text that rules match on."""
    descriptions = _count_hits_by(spark, data_dir, "description")
    return descriptions.withColumn("plain_text", text.normalize_text("description"))


def split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct category string with the array that the curated table stores for it."""
    categories = _count_hits_by(spark, data_dir, "categories")
    return categories.withColumn("categories_norm", text.split_categories("categories"))


def strip_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized descriptions for terms whose rule strips phrases."""
    stripped_texts = _get_normalized_texts(spark, data_dir).where(
        size("strip_tokens") > 0
    )
    return stripped_texts.select(
        "term", "strip_tokens", "description", "description_norm"
    ).distinct()


def match_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category check result and hit count for each term and category string."""
    grouped = Inputs(spark, data_dir).scored.groupBy(
        "term", "expected_category", "categories", "matched_category"
    )
    return grouped.agg(count("*").alias("hits"))


def match_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each description contains all of its term's tokens, regardless of the rule."""
    return _evaluate_match_check(
        spark, data_dir, rules.match_all_tokens(col("description_norm"), "term_tokens")
    )


def match_any_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each description contains any alternative phrase of its term's strategy.

    Only the strategies ``any_of`` and ``require_any_of`` have alternatives.
    """
    strategy = col("match_strategy")
    phrases = (
        when(strategy == "any_of", col("any_of_tokens"))
        .when(strategy == "require_any_of", col("require_any_of_tokens"))
        .otherwise(array().cast("array<string>"))
    )
    return _evaluate_match_check(
        spark, data_dir, rules.match_any_of(col("description_norm"), phrases)
    )


def match_require_all_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per term and description, that the rule has required phrases and all are present."""
    condition = rules.match_require_all_of(
        col("description_norm"), "require_all_of_tokens"
    )
    return _evaluate_match_check(spark, data_dir, condition)


def match_none_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each description contains none of its term's veto phrases."""
    return _evaluate_match_check(
        spark, data_dir, rules.match_none_of(col("description_norm"), "none_of_tokens")
    )


def _count_hits_by(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return Inputs(spark, data_dir).hits.groupBy(column).agg(count("*").alias("hits"))


def _get_normalized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return matching.normalize_hit_text(
        inputs.hits.select(*_TEXT_COLUMNS).distinct(), inputs.term_map
    )


def _evaluate_match_check(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    texts = _get_normalized_texts(spark, data_dir)
    return texts.select(
        "term", "description", "match_strategy", condition.alias("passes")
    ).distinct()
