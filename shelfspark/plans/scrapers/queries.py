"""Queries on scrape requests and on the listings of other retailers."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs.scrapers import (
    curate_listings,
    issue_scrape_requests,
    load_scraped_listings,
)
from shelfspark.operators import linking, listings
from shelfspark.plans.inputs import Inputs
from shelfspark.scratch import scratch_path
from shelfspark.sources import layouts
from shelfspark.sources.tables import read_table


def pending_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scrape requests to issue: one per retailer, zip code and day not yet collected."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "issued_requests")
    issued_requests = issue_scrape_requests(
        inputs["sensor_polls"], inputs["scraper_records"], path
    )
    return issued_requests.drop("poll_id")


def ingest_scraped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every retailer's records into a new raw listings table."""
    path = scratch_path(spark, "scraped_listings")
    load_scraped_listings(Inputs(spark, data_dir)["scraper_records"], path)
    return read_table(spark, path, layouts.SCRAPED_LISTINGS)


def conform_scraped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all scraped records to the shared listing schema, even those over the query limit."""
    return listings.conform_scraped(Inputs(spark, data_dir)["scraper_records"])


def parse_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped price string into a number."""
    return listings.parse_listing_prices(Inputs(spark, data_dir)["scraper_records"])


def curate_scraped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new table of scraped listings that are true matches, deduplicated by page and day."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "curated_listings")
    curate_listings(inputs["scraper_records"], inputs.catalog, path)
    return read_table(spark, path, layouts.CURATED_LISTINGS)


def link_listings_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each scraped name to the most similar known product."""
    inputs = Inputs(spark, data_dir)
    return linking.link_listings_to_products(inputs["scraper_records"], inputs.hits)
