"""Parse and curate listings scraped from other retailers' websites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, from_json, lit, map_contains_key, when

from shelfspark.functions.amounts import parse_unit_price, price_form, normalize_label
from shelfspark.functions.dates import parse_instant, utc_date
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.matching import is_text_match, score_matches
from shelfspark.operators.responses import with_snapshot_date
from shelfspark.sources.layouts import CURATED_LISTINGS, LISTING_KEY, SCRAPED_LISTINGS

# Number of listings requested from a scraper per query.
LISTINGS_PER_QUERY = 20

# Maps each column to its payload field. These columns default to '' when the field is missing.
_DEFAULTED_FIELDS = {
    "site": "site",
    "zipcode": "zipcode",
    "category": "category",
    "search_term": "query",
    "product_name": "name",
    "product_url": "url",
}


def with_listing(records: DataFrame) -> DataFrame:
    """Parse the payload into a ``listing`` map, which distinguishes missing from null fields."""
    return with_column_evaluated_once(
        records, "listing", from_json("payload", "map<string, string>")
    )


def listing_field(name: str) -> Column:
    """Return a field from the map added by :func:`with_listing`, or null if it is missing."""
    return col("listing")[name]


def conform_scraped(records: DataFrame) -> DataFrame:
    """Conform records to the raw listings table schema. Prices remain strings."""
    defaulted = {
        column: when(
            map_contains_key("listing", field), listing_field(field)
        ).otherwise("")
        for column, field in _DEFAULTED_FIELDS.items()
    }
    remaining = {
        "price": listing_field("price"),
        "store_name": listing_field("store_name"),
        "scraped_at": parse_instant(listing_field("scraped_at")),
        "raw": col("payload"),
    }
    conformed = with_snapshot_date(with_listing(records)).withColumns(
        defaulted | remaining
    )
    return conformed.select(*SCRAPED_LISTINGS.columns)


def requested_listings(records: DataFrame) -> DataFrame:
    """Return the records within the per-query listing limit."""
    return records.where(col("hit_pos") < LISTINGS_PER_QUERY)


def union_retailer_feeds(df: DataFrame, *other_feeds: DataFrame) -> DataFrame:
    """Union separately landed feeds by column name, keeping duplicates."""
    for feed in other_feeds:
        df = df.unionByName(feed, allowMissingColumns=True)
    return df


def parse_listing_prices(records: DataFrame) -> DataFrame:
    """Return each record's ``price_text`` with its parsed ``price_form`` and ``amount``."""
    prices = with_listing(records).select(
        "record_id", listing_field("price").alias("price_text")
    )
    return _with_amount(prices)


def curate_scraped_listings(records: DataFrame, term_map: DataFrame) -> DataFrame:
    """Return the latest true match and price per date, retailer, zip code, term and product URL.

    Retailer websites do not expose shelf categories, so only the text rules apply.
    """
    hits = with_listing(records).select(
        "record_id",
        "retailer",
        "run_ts",
        utc_date("run_ts").alias("snapshot_date"),
        col("run_zipcode").alias("zipcode"),
        listing_field("query").alias("search_term"),
        listing_field("name").alias("description"),
        lit("").alias("categories"),
        listing_field("url").alias("product_url"),
        listing_field("price").alias("price_text"),
    )
    matches = score_matches(hits, term_map).where(is_text_match())
    latest = first_per_key(matches, LISTING_KEY, [desc("run_ts"), desc("record_id")])
    renamed = latest.withColumnRenamed("description", "product_name")
    return _with_amount(renamed).select(*CURATED_LISTINGS.columns)


def _with_amount(df: DataFrame) -> DataFrame:
    label = col("label")
    normalized = with_column_evaluated_once(df, "label", normalize_label("price_text"))
    classified = with_column_evaluated_once(normalized, "price_form", price_form(label))
    return classified.withColumn(
        "amount", parse_unit_price(label, col("price_form"))
    ).drop("label")
