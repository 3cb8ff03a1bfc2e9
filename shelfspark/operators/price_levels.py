"""Price indices and store price levels that control for differences in product mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lag,
    lit,
    ln,
    median,
    unix_date,
    when,
)

from shelfspark.operators.common.effects import fit_effects
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.price_series import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    daily_prices,
    latest_price_order,
    filter_priced_hits,
)
from shelfspark.scratch import materialize


def chained_price_index(curated: DataFrame) -> DataFrame:
    """Compute a daily chained Jevons index per bucket, starting at 100.

    A day's ``link`` is the geometric mean of the price ratios of the store and product pairs
    that were also priced on the bucket's previous day. Log ratios are pre-aggregated by date pair,
    so the per-bucket window scales with the number of date pairs rather than prices.
    """
    daily = first_per_key(
        filter_priced_hits(curated),
        ["bucket_key", *SERIES_DAY_KEY],
        latest_price_order(),
    )
    series_window = Window.partitionBy("bucket_key", *SERIES_KEY).orderBy(
        "snapshot_date"
    )
    bucket_window = Window.partitionBy("bucket_key").orderBy(unix_date("snapshot_date"))
    previous_date = F.max("snapshot_date").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    pair_count, log_ratio_sum = (
        F.sum(when(col("consecutive"), col(name)).otherwise(0))
        for name in ("pairs", "log_ratios")
    )
    return (
        daily.withColumn("last_priced", lag("snapshot_date").over(series_window))
        .withColumn("log_ratio", ln(col("price") / lag("price").over(series_window)))
        .groupBy("bucket_key", "snapshot_date", "last_priced")
        .agg(count("*").alias("pairs"), F.sum("log_ratio").alias("log_ratios"))
        .withColumn("consecutive", col("last_priced") == previous_date)
        .groupBy("bucket_key", "snapshot_date")
        .agg(
            pair_count.alias("pairs"),
            (log_ratio_sum / greatest(pair_count, lit(1))).alias("log_link"),
        )
        .withColumn("link", exp("log_link"))
        .withColumn("price_index", 100 * exp(F.sum("log_link").over(bucket_window)))
        .drop("log_link")
    )


def store_price_levels(hits: DataFrame) -> DataFrame:
    """Estimate each store's price multiplier relative to other stores selling the same products.

    Fits store and product fixed effects to log prices by least squares. Levels are only
    comparable within a ``group_id``, a connected component of stores linked by shared products.
    The levels in each group have a geometric mean of 1.
    """
    log_median_price = ln(median("price")).alias("log_price")
    log_prices = materialize(
        daily_prices(hits).groupBy(*SERIES_KEY).agg(log_median_price)
    )
    effects = fit_effects(
        log_prices, unit="location_id", control="product_id", value="log_price"
    )
    product_count = col("cells").alias("products")
    price_level = exp("effect").alias("price_level")
    return effects.select("location_id", "group_id", product_count, price_level)
