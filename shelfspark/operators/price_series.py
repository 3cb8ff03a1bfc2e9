"""Price time series per store and product.

Hits are first deduplicated to one row per store, product and day, both map-side and after the
shuffle. Downstream windows therefore hold one row per day, regardless of a product's hit count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    unix_date,
    unix_micros,
    when,
)

from shelfspark.functions.products import first_item, parse_product
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.common.medians import exact_medians
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.curation import latest_date, latest_version_order, with_term
from shelfspark.scratch import prepare_lookup, materialize

SERIES_KEY = ("location_id", "product_id")
SERIES_DAY_KEY = ("snapshot_date", *SERIES_KEY)


def filter_priced_hits(hits: DataFrame) -> DataFrame:
    """Keep hits with a product id and a positive price. The service sends 0 for unknown prices."""
    return hits.where(col("product_id").isNotNull() & (col("price") > 0))


def latest_price_order() -> list[Column]:
    """Return the sort order for a day's prices: latest run first, ties broken by lowest price."""
    return [desc("ingestion_ts"), asc("price")]


def daily_prices(hits: DataFrame) -> DataFrame:
    """Deduplicate hits to one ``price`` per day, store and product, across all search terms."""
    daily = first_per_key(
        filter_priced_hits(hits), SERIES_DAY_KEY, latest_price_order()
    )
    return daily.select(*SERIES_DAY_KEY, "price", "ingestion_ts")


def daily_price_facts(curated: DataFrame) -> DataFrame:
    """Build one fact per day, store and product, with all its matching terms and buckets."""
    sort_key = when(col("price") > 0, struct(-unix_micros("ingestion_ts"), "price"))
    return (
        with_term(curated.where(col("product_id").isNotNull()))
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            min_by("price", sort_key).alias("price"),
            sort_array(collect_set("term")).alias("terms"),
            sort_array(collect_set("bucket_key")).alias("bucket_keys"),
            F.max("ingestion_ts").alias("last_seen_at"),
        )
    )


def price_changes(hits: DataFrame) -> DataFrame:
    """Return each daily price change, with the number of days the previous price was in effect."""
    series_window = _series_window("snapshot_date")
    return (
        daily_prices(hits)
        .withColumn("previous_date", lag("snapshot_date").over(series_window))
        .withColumn("previous_price", lag("price").over(series_window))
        .where(~col("price").eqNullSafe(col("previous_price")))
        .select(
            *SERIES_KEY,
            "snapshot_date",
            "price",
            "previous_date",
            "previous_price",
            (col("price") / col("previous_price")).alias("price_ratio"),
            datediff("snapshot_date", lag("snapshot_date").over(series_window)).alias(
                "days_held"
            ),
        )
        .where(col("previous_price").isNotNull())
    )


def price_calendar(hits: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Forward-fill daily prices for up to ``max_age_days`` and add a 7-day rolling mean."""
    next_observed = lead("snapshot_date").over(_series_window("snapshot_date"))
    valid_until = least(
        date_add("snapshot_date", max_age_days),
        date_sub("next_observed", 1),
        latest_date(hits),
    )
    rolling_window = _series_window(unix_date("price_date")).rangeBetween(-6, 0)
    return (
        daily_prices(hits)
        .withColumn("next_observed", next_observed)
        .withColumn("max_age", datediff(valid_until, "snapshot_date"))
        .withColumn("age_days", explode(sequence(lit(0), "max_age")))
        .withColumn("price_date", date_add("snapshot_date", "age_days"))
        .select(
            *SERIES_KEY,
            "price_date",
            "price",
            "age_days",
            avg("price").over(rolling_window).alias("mean_7d"),
        )
    )


def price_outliers(
    hits: DataFrame, factor: float = 4, min_observations: int = 5
) -> DataFrame:
    """Find daily prices more than ``factor`` times above or below the product's overall median."""
    daily = materialize(daily_prices(hits).drop("ingestion_ts"))
    product_medians = exact_medians(daily, ["product_id"], "price")
    price, median = col("price"), col("median")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        daily.join(
            prepare_lookup(
                product_medians.where(col("observations") >= min_observations)
            ),
            "product_id",
        )
        .where(direction.isNotNull())
        .select(
            *SERIES_DAY_KEY,
            "price",
            median.alias("median_price"),
            "observations",
            (price / median).alias("price_ratio"),
            direction.alias("direction"),
        )
    )


def promo_spells(hits: DataFrame) -> DataFrame:
    """Extract promotion periods (consecutive observed days with a discount) from the payloads."""
    daily = first_per_key(
        filter_priced_hits(hits), SERIES_DAY_KEY, [*latest_version_order(), "price"]
    )
    promo_price = col("promo")
    on_promotion = ((promo_price > 0) & (promo_price < col("price"))).eqNullSafe(True)
    # Gaps and islands: regular-price days separate periods, so their running count is a period id.
    period_id = count_if(~on_promotion).over(_series_window("snapshot_date"))
    return (
        with_column_evaluated_once(
            daily, "promo", first_item(parse_product("raw"))["price"]["promo"]
        )
        .withColumn("spell", period_id)
        .where(on_promotion)
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            count("*").alias("observed_days"),
            F.min(promo_price).alias("lowest_promo"),
            F.max(1 - promo_price / col("price")).alias("deepest_cut"),
        )
        .drop("spell")
    )


def _series_window(order: Column | str) -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy(order)
