"""Assortment metrics per search term: distinct product counts, churn and overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from shelfspark.functions.dates import week_start
from shelfspark.operators.catalog import assign_term_buckets
from shelfspark.operators.curation import with_term
from shelfspark.scratch import prepare_lookup

# A sketch retains about 2^14 hashes. Counts are exact below that, with about 0.8% error above.
SKETCH_LOG_SIZE = 14


def assortment_churn(curated: DataFrame) -> DataFrame:
    """Count the products added and dropped per store and term since the previous snapshot.

    Assortments are never collected into sets. A product is retained if it was last seen on the
    previous snapshot date, so every window only spans dates.
    """
    series_key = ["location_id", "term"]
    observations = (
        _filter_identified_products(curated)
        .select(*series_key, "product_id", "snapshot_date")
        .distinct()
    )
    product_window = Window.partitionBy(*series_key, "product_id").orderBy(
        "snapshot_date"
    )
    prior_days_window = (
        Window.partitionBy(*series_key)
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    retained_count = when(
        col("last_seen") == col("previous_date"), col("count")
    ).otherwise(0)
    previous_count = lag("products").over(
        Window.partitionBy(*series_key).orderBy("snapshot_date")
    )
    return (
        observations.withColumn("last_seen", lag("snapshot_date").over(product_window))
        .groupBy(*series_key, "snapshot_date", "last_seen")
        .count()
        .withColumn("previous_date", F.max("snapshot_date").over(prior_days_window))
        .groupBy(*series_key, "snapshot_date", "previous_date")
        .agg(F.sum("count").alias("products"), F.sum(retained_count).alias("stayed"))
        .withColumn("added", col("products") - col("stayed"))
        .withColumn("dropped", previous_count - col("stayed"))
        .where(col("previous_date").isNotNull())
        .drop("stayed")
    )


def breadth_drilldown_overlap(curated: DataFrame, buckets: DataFrame) -> DataFrame:
    """Compute the product overlap between each drilldown term and its bucket's breadth terms."""
    terms = assign_term_buckets(buckets)
    is_drilldown = col("tier") == "drilldown"
    counts = (
        _filter_identified_products(curated)
        .select("term", "product_id")
        .join(prepare_lookup(terms), "term")
        .groupBy("bucket_key", "product_id")
        .agg(
            collect_set(when(is_drilldown, col("term"))).alias("narrow_terms"),
            bool_or(~is_drilldown).alias("shared"),
        )
        .withColumn("term", explode("narrow_terms"))
        .groupBy("term")
        .agg(count("*").alias("products"), count_if("shared").alias("shared_products"))
    )
    return (
        terms.where(is_drilldown)
        .select("term", "bucket_key")
        .join(counts, "term", "left")
        .fillna(0)
        .withColumn("own_products", col("products") - col("shared_products"))
        .withColumn("own_share", try_divide("own_products", "products"))
    )


def daily_product_sketches(hits: DataFrame) -> DataFrame:
    """Build a bounded-size theta sketch of the product IDs for each term and day.

    A union of theta sketches depends only on the set of products, not on order or duplicates.
    """
    valid_hits = _filter_identified_products(hits).where(col("term") != "")
    # Hash the IDs first: sketches ignore the empty string, which is a valid product ID here.
    sketch = theta_sketch_agg(xxhash64("product_id"), SKETCH_LOG_SIZE)
    return valid_hits.groupBy("snapshot_date", "term").agg(
        count("*").alias("hits"), sketch.alias("sketch")
    )


def approx_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate each term's distinct products per week and overall (null ``week_start``)."""
    periods = explode(array(week_start("snapshot_date"), lit(None)))
    approx_count = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_LOG_SIZE))
    return (
        sketches.withColumn("week_start", periods)
        .groupBy("term", "week_start")
        .agg(F.sum("hits").alias("hits"), approx_count.alias("products"))
    )


def _filter_identified_products(df: DataFrame) -> DataFrame:
    return with_term(df.where(col("product_id").isNotNull()))
