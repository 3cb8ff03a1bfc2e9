"""Queries on prices: facts, series, summaries and indices."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs import marts
from shelfspark.operators import basket, price_levels, price_reports, price_series
from shelfspark.operators.listings import curate_scraped_listings
from shelfspark.plans.inputs import Inputs
from shelfspark.scratch import scratch_path
from shelfspark.sources.layouts import PRICE_FACTS
from shelfspark.sources.tables import read_table


def daily_price_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new fact table with one price per day, store and curated product."""
    path = scratch_path(spark, "price_facts")
    marts.write_price_facts(Inputs(spark, data_dir).curated, path)
    return read_table(spark, path, PRICE_FACTS)


def publish_price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new mart and return each price with its store and that day's product version."""
    inputs = Inputs(spark, data_dir)
    mart_dir = scratch_path(spark, "price_mart")
    marts.publish_price_mart(
        inputs.hits, inputs["store_locations"], inputs.catalog, mart_dir
    )
    return marts.read_price_mart(spark, mart_dir).flattened()


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in a product's regular price at a store."""
    return price_series.price_changes(Inputs(spark, data_dir).hits)


def price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price series with short gaps filled and a weekly moving average."""
    return price_series.price_calendar(Inputs(spark, data_dir).hits)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers from each product's typical price that are likely data entry errors."""
    return price_series.price_outliers(Inputs(spark, data_dir).hits)


def promo_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and discount depth of each promotion at a store."""
    return price_series.promo_spells(Inputs(spark, data_dir).hits)


def term_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the prices of each term's true matches by day and city."""
    inputs = Inputs(spark, data_dir)
    return price_reports.term_price_summary(inputs.curated, inputs["store_locations"])


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price and assortment metrics by week, bucket and city, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return price_reports.price_rollup(inputs.curated, inputs["store_locations"])


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each curated product's price per ounce, fluid ounce or piece."""
    return price_reports.unit_prices(Inputs(spark, data_dir).curated)


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest true matches per term, day and city."""
    inputs = Inputs(spark, data_dir)
    return price_reports.cheapest_offers(inputs.curated, inputs["store_locations"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper price quantiles per term and week."""
    return price_reports.approx_price_quantiles(Inputs(spark, data_dir).curated)


def retailer_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scraped retailer's prices with the searched chain's in the same zip code."""
    inputs = Inputs(spark, data_dir)
    listings = curate_scraped_listings(inputs["scraper_records"], inputs.term_map)
    return price_reports.retailer_price_gaps(
        listings, inputs.curated, inputs["store_locations"]
    )


def basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tracked basket's cost and index per store and day."""
    inputs = Inputs(spark, data_dir)
    tracked_products = inputs["tracked_products"]
    snapshot = basket.basket_snapshot(
        inputs["search_responses"], inputs["detail_responses"], tracked_products
    )
    return basket.basket_cost(snapshot, tracked_products)


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained price index per bucket from matched product-store pairs."""
    return price_levels.chained_price_index(Inputs(spark, data_dir).curated)


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's relative price level on like-for-like products."""
    return price_levels.store_price_levels(Inputs(spark, data_dir).hits)
