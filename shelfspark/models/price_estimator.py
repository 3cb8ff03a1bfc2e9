"""Estimate a product's price at a store, for hits with a missing price."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    exp,
    greatest,
    least,
    lit,
    ln,
    log2,
    when,
)

from shelfspark.functions.amounts import parse_pack_size, normalize_label
from shelfspark.functions.text import normalize_phrase, split_categories, tokenize
from shelfspark.models import fit_linear, is_held_out, prefix_values
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.common.medians import exact_medians
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.price_series import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    latest_price_order,
)
from shelfspark.scratch import prepare_lookup, materialize, materialize_with_metrics

NUM_FEATURES = 1 << 15

# A log price further than this from the product's expected value is treated as a data entry error.
MAX_LOG_DEVIATION = 1.0

# Shrinks a store's price offset toward zero, as if it had this many extra products priced exactly
# as expected.
STORE_PRIOR = 5


def estimate_missing_prices(
    hits: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Estimate the price for every store, product and day of the last week from earlier prices.

    ``history`` indicates which price history was available, and so how the estimate is made:

    ``store``    the product's last plausible price at that store;
    ``product``  its median over other stores, adjusted to this store's price level;
    ``none``     a ridge regression on its description, brand, category and size, adjusted likewise.

    ``actual_price`` is included for comparison only and does not affect the estimate.
    """
    max_date = lit(hits.select(F.max("snapshot_date")).first()[0]).cast("date")
    is_recent = is_held_out(col("snapshot_date"), max_date)
    hits_with_id = hits.where(col("product_id").isNotNull())
    daily_prices = materialize(_daily_log_prices(hits_with_id))
    historical_prices = daily_prices.where(~is_recent & col("log_price").isNotNull())

    products = prepare_lookup(
        _expected_prices(
            _product_features(hits_with_id, num_features), historical_prices
        )
    )
    last_prices = materialize(
        _last_prices(historical_prices.join(products, "product_id"))
    )
    price_offset = F.sum("deviation") / (count("deviation") + STORE_PRIOR)
    store_offsets = prepare_lookup(
        last_prices.groupBy("location_id").agg(price_offset.alias("level"))
    )

    history = (
        when(col("last").isNotNull(), "store")
        .when(col("median").isNotNull(), "product")
        .otherwise("none")
    )
    log_estimate = coalesce("last", col("expected") + coalesce("level", lit(0.0)))
    return (
        daily_prices.where(is_recent)
        .join(products, "product_id")
        .join(store_offsets, "location_id", "left")
        .join(last_prices, list(SERIES_KEY), "left")
        .select(
            *SERIES_DAY_KEY,
            history.alias("history"),
            col("price").alias("actual_price"),
            exp(log_estimate).alias("estimated_price"),
        )
    )


def _daily_log_prices(hits: DataFrame) -> DataFrame:
    """Return one row per day, store and product, with a null price if no hit had a positive one."""
    cleaned = hits.withColumn("price", when(col("price") > 0, col("price")))
    daily_prices = first_per_key(
        cleaned, SERIES_DAY_KEY, [col("price").isNull(), *latest_price_order()]
    )
    return daily_prices.select(*SERIES_DAY_KEY, "price", ln("price").alias("log_price"))


def _product_features(hits: DataFrame, num_features: int) -> DataFrame:
    """Build hashed features from each product's latest hit, preferring hits with a description."""
    attributes = ["description", "brand", "categories", "size"]
    order = [col("description").isNull(), desc("ingestion_ts"), *attributes]
    latest = first_per_key(hits, ["product_id"], order).withColumn(
        "size", normalize_label("size")
    )
    with_pack_size = with_column_evaluated_once(
        latest, "pack", parse_pack_size(col("size"))
    )
    size_bin = concat_ws(" ", "pack.base_unit", F.round(log2("pack.quantity")))
    feature_tokens = concat(
        prefix_values(
            array_except(tokenize("description"), tokenize("brand")), lit("word")
        ),
        prefix_values(array(normalize_phrase("brand")), lit("brand")),
        prefix_values(split_categories("categories"), lit("shelf")),
        prefix_values(array("size", size_bin), lit("size")),
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(
        with_pack_size.withColumn("clues", feature_tokens)
    ).select("product_id", "features")


def _expected_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each product's ``expected`` log price: its ``median``, else a regression estimate."""
    medians = exact_medians(prices, ["product_id"], "log_price")
    products, bounds = materialize_with_metrics(
        products.join(medians, "product_id", "left"),
        low=F.min("median"),
        high=F.max("median"),
    )
    if bounds["low"] == bounds["high"]:
        fallback = lit(bounds["low"] or 0.0)
    else:
        estimator = LinearRegression(
            labelCol="median", regParam=1e-3, standardization=False, solver="l-bfgs"
        )
        model = fit_linear(estimator, products.where(col("median").isNotNull()))
        products = model.transform(products)
        fallback = least(
            greatest("prediction", lit(bounds["low"])), lit(bounds["high"])
        )
    return products.select(
        "product_id", "median", coalesce("median", fallback).alias("expected")
    )


def _last_prices(prices: DataFrame) -> DataFrame:
    """Return the ``last`` log price and its ``deviation`` from expected, per store and product."""
    deviation = col("log_price") - col("expected")
    is_plausible = F.abs(deviation) <= MAX_LOG_DEVIATION
    return first_per_key(
        prices, SERIES_KEY, [is_plausible.desc(), desc("snapshot_date")]
    ).select(
        *SERIES_KEY,
        col("log_price").alias("last"),
        when(is_plausible, deviation).alias("deviation"),
    )
