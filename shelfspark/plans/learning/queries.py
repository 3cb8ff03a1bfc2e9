"""Queries that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs.quality import train_match_judge
from shelfspark.models import bucket_predictor, match_judge, price_estimator, variants
from shelfspark.plans.inputs import Inputs
from shelfspark.scratch import scratch_path


def learned_match_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week of manual labels with a classifier trained on the earlier labels."""
    labels = Inputs(spark, data_dir)["match_labels"]
    scored, _ = train_match_judge(labels, scratch_path(spark, "match_judge"))
    return scored.select("label_id", "label", "pass_probability", "predicted_label")


def rank_suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each term's most likely false positives among unreviewed curated products."""
    inputs = Inputs(spark, data_dir)
    labels = inputs["match_labels"]
    classifier = match_judge.MatchJudge.train(
        labels, scratch_path(spark, "match_judge")
    )
    return match_judge.rank_suspect_matches(inputs.curated, labels, classifier)


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a bucket from the product name for products that are new or have no known bucket."""
    inputs = Inputs(spark, data_dir)
    return bucket_predictor.predict_missing_category(
        inputs.hits, inputs["bucket_categories"]
    )


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every hit in the last week, using only earlier prices."""
    return price_estimator.estimate_missing_prices(Inputs(spark, data_dir).hits)


def product_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each breadth term's products into comparable variants and suggest narrower terms."""
    inputs = Inputs(spark, data_dir)
    return variants.product_variant_clusters(inputs.curated, inputs["term_buckets"])
