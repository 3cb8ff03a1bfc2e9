"""Queries for tuning the matching rules."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import reviews, rule_tuning, veto_words
from shelfspark.operators.catalog import adopt_drafts, build_term_map
from shelfspark.plans.inputs import Inputs


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drop-off in hits at each curation stage, per day and term."""
    return rule_tuning.curation_funnel(Inputs(spark, data_dir).scored)


def veto_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hits that each veto phrase excludes."""
    inputs = Inputs(spark, data_dir)
    return rule_tuning.veto_impact(inputs.scored, inputs.term_map)


def draft_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that the draft rules would add to or remove from the curated table."""
    inputs = Inputs(spark, data_dir)
    draft_term_map = build_term_map(adopt_drafts(inputs.catalog))
    return rule_tuning.draft_rule_impact(inputs.hits, inputs.term_map, draft_term_map)


def substring_only_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated rows that match only because a term token is a substring of a longer word."""
    inputs = Inputs(spark, data_dir)
    return rule_tuning.substring_only_matches(inputs.curated, inputs.term_map)


def category_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories in which each term's text matches are rejected."""
    return rule_tuning.category_rejections(Inputs(spark, data_dir).scored)


def frequent_rejected_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in hits that pass the category check but fail the text rule."""
    return rule_tuning.frequent_rejected_words(Inputs(spark, data_dir).scored)


def rule_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the active rules on manually labeled hits."""
    inputs = Inputs(spark, data_dir)
    return reviews.rule_regression(inputs["match_labels"], inputs.term_map)


def suggest_veto_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new veto words that remove labeled false positives while losing few true matches."""
    inputs = Inputs(spark, data_dir)
    return veto_words.suggest_veto_words(inputs["match_labels"], inputs.term_map)
