"""Predict a product's bucket from its description when it has no usable category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    mode,
    size,
    sort_array,
    struct,
    unix_micros,
)

from shelfspark.functions.rules import match_category
from shelfspark.functions.text import normalize_text, null_to_empty_array, tokenize
from shelfspark.models import is_held_out
from shelfspark.operators.common.expand import cross_join_salted
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.curation import latest_date
from shelfspark.operators.products import filter_described_hits
from shelfspark.scratch import prepare_lookup, materialize

# Smoothing pseudo-count added to each word's total, so that rare words carry little weight.
WORD_PRIOR = 2


def with_known_buckets(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the sorted ``known_buckets``: those whose category check the product would pass."""
    expected_categories = categories.where(col("expected_category") != "").select(
        "bucket_key", normalize_text("expected_category").alias("expected")
    )
    normalized = products.withColumn("shelf", normalize_text("categories"))
    buckets_by_category = (
        cross_join_salted(normalized.select("shelf").distinct(), expected_categories)
        .where(match_category(col("shelf"), col("expected")))
        .groupBy("shelf")
        .agg(sort_array(collect_list("bucket_key")).alias("known_buckets"))
    )
    return (
        normalized.join(prepare_lookup(buckets_by_category), "shelf", "left")
        .withColumn("known_buckets", null_to_empty_array("known_buckets"))
        .drop("shelf")
    )


def predict_missing_category(hits: DataFrame, categories: DataFrame) -> DataFrame:
    """Return a ``predicted_bucket`` for products new in the last week or with no known bucket.

    The model is trained on the descriptions of the other products. New products that do have
    ``known_buckets`` serve as an evaluation set. Without training data, the prediction is null.
    """
    recency_key = struct(
        -unix_micros("ingestion_ts"), "raw", "description", "categories"
    )
    latest = (
        filter_described_hits(hits)
        .groupBy("product_id")
        .agg(
            F.min(recency_key).alias("newest"),
            F.min("snapshot_date").alias("first_date"),
        )
        .select(
            "product_id",
            "newest.description",
            "newest.categories",
            is_held_out(col("first_date"), latest_date(hits)).alias("is_new"),
        )
    )
    is_training = ~col("is_new") & (size("known_buckets") > 0)
    words = array_distinct(tokenize("description"))
    products = with_known_buckets(
        materialize(latest.withColumn("words", words)), categories
    )
    predictions = _predict_by_word_votes(
        products.where(is_training), products.where(~is_training)
    )
    return predictions.select(
        "product_id", "description", "known_buckets", "predicted_bucket"
    )


def _predict_by_word_votes(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Predict each product's bucket by weighted voting over the words in its description.

    A vote's weight is the cube of the word's share in that bucket in the training data, so one
    specific word such as "kefir" outweighs brand and marketing words that occur in all buckets.
    Products with no known words fall back to the most frequent bucket.
    """
    train_words = train_df.withColumn("word", explode("words"))
    word_totals = train_words.groupBy("word").agg(count("*").alias("total"))
    share = col("count") / (col("total") + WORD_PRIOR)
    votes = (
        train_words.select("word", explode("known_buckets").alias("bucket_key"))
        .groupBy("word", "bucket_key")
        .count()
        .join(word_totals, "word")
        .select("word", "bucket_key", (share**3).cast("decimal(18, 15)").alias("vote"))
    )
    bucket_scores = (
        products.select("product_id", explode("words").alias("word"))
        .join(prepare_lookup(votes), "word")
        .groupBy("product_id", "bucket_key")
        .agg(F.sum("vote").alias("votes"))
    )
    top_buckets = first_per_key(
        bucket_scores, ["product_id"], [desc("votes"), "bucket_key"]
    )
    buckets = train_df.select(explode("known_buckets").alias("bucket"))
    most_frequent_bucket = buckets.select(mode("bucket", deterministic=True)).scalar()
    return products.join(top_buckets, "product_id", "left").withColumn(
        "predicted_bucket", coalesce("bucket_key", most_frequent_bucket)
    )
