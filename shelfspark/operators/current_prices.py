"""Pivot the two latest daily prices into one row per store and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, struct, when

from shelfspark.operators.common.ranking import first_per_key, top_per_key

_SERIES_KEY = ("location_id", "product_id")
# Output columns for the latest price (rank 1) and the previous price (rank 2).
_COLUMNS_BY_RANK = {
    1: ("price_date", "price", "priced_at"),
    2: ("previous_date", "previous_price", "previous_priced_at"),
}


def observed_prices(priced_hits: DataFrame) -> DataFrame:
    """Return the two latest daily prices. Every input hit must have a product ID and a price."""
    observations = priced_hits.select(
        *_SERIES_KEY, "snapshot_date", "price", "ingestion_ts"
    )
    return _pivot_latest_two_prices(
        observations.toDF(*_SERIES_KEY, *_COLUMNS_BY_RANK[1])
    )


def combine_prices(rows: DataFrame) -> DataFrame:
    """Merge prices into one row per store and product, regardless of input order or duplicates."""
    price_structs = (
        struct(
            *(
                col(source).alias(name)
                for source, name in zip(columns, _COLUMNS_BY_RANK[1])
            )
        )
        for columns in _COLUMNS_BY_RANK.values()
    )
    prices = rows.select(*_SERIES_KEY, inline(array(*price_structs)))
    return _pivot_latest_two_prices(prices.where(col("price").isNotNull()))


def _pivot_latest_two_prices(prices: DataFrame) -> DataFrame:
    daily = first_per_key(
        prices, [*_SERIES_KEY, "price_date"], [desc("priced_at"), "price"]
    )
    pivot_aggs = (
        F.max(when(col("place") == rank, col(name))).alias(output_name)
        for rank, columns in _COLUMNS_BY_RANK.items()
        for output_name, name in zip(columns, _COLUMNS_BY_RANK[1])
    )
    latest = top_per_key(
        daily, _SERIES_KEY, [desc("price_date")], len(_COLUMNS_BY_RANK)
    )
    return latest.groupBy(*_SERIES_KEY).agg(*pivot_aggs)
