"""Queries that ingest search and detail responses into raw tables, end to end or step by step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, nullif, to_json

from shelfspark.functions import products as payloads
from shelfspark.functions import text
from shelfspark.jobs.basket import archive_snapshot, load_basket_snapshots
from shelfspark.jobs.dimensions import load_locations, load_products
from shelfspark.jobs.searches import NO_WAIT, load_search_hits, load_spec_hits
from shelfspark.operators import basket, products, responses, runs, specs
from shelfspark.operators.common import conform
from shelfspark.operators.responses import BROAD, HIT_LIMITS, SPEC
from shelfspark.plans.inputs import Inputs
from shelfspark.scratch import materialize, scratch_path
from shelfspark.sources import layouts
from shelfspark.sources.files import read_input, write_json_lines
from shelfspark.sources.tables import Table, read_table


def ingest_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed broad searches into a new raw hit table."""
    path = scratch_path(spark, "search_hits")
    load_search_hits(
        Inputs(spark, data_dir)["search_responses"], path, settling_time=NO_WAIT
    )
    return read_table(spark, path, layouts.SEARCH_HITS)


def ingest_spec_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hits that meet their tracked product's spec into a new table."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "spec_hits")
    search_responses = inputs["search_responses"]
    tracked_products = inputs["tracked_products"]
    load_spec_hits(search_responses, tracked_products, path, settling_time=NO_WAIT)
    return read_table(spark, path, layouts.SPEC_HITS)


def basket_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, archive and return the priced items of every basket run."""
    inputs = Inputs(spark, data_dir)
    snapshot, _ = load_basket_snapshots(
        inputs["search_responses"],
        inputs["detail_responses"],
        inputs["tracked_products"],
        scratch_path(spark, "basket_snapshots"),
        scratch_path(spark, "basket_archive"),
    )
    return snapshot


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new product table by reparsing the payloads stored with the raw hits."""
    path = scratch_path(spark, "products")
    load_products(Inputs(spark, data_dir).hits, path)
    return read_table(spark, path, layouts.PRODUCTS)


def conform_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new location table and return its rows plus the rejected records with reasons."""
    path = scratch_path(spark, "locations")
    report = load_locations(Inputs(spark, data_dir)["store_locations"], path)
    stored = read_table(spark, path, layouts.LOCATIONS)
    return stored.unionByName(report.details, allowMissingColumns=True)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each search run fetched, inserted and rejected."""
    inputs = Inputs(spark, data_dir)
    return runs.ingest_summary(inputs["search_responses"], inputs["tracked_products"])


def scan_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits in responses landed as JSON Lines, and the outcome of those with no hits."""
    landing_path = scratch_path(spark, "landed_responses")
    write_json_lines(Inputs(spark, data_dir)["search_responses"], landing_path)
    return responses.scan_search_responses(
        read_input(spark, "search_responses", landing_path, "json")
    )


def filter_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked-product search candidate with its first failed check, if any."""
    inputs = Inputs(spark, data_dir)
    return specs.filter_by_spec(
        inputs["search_responses"], inputs["tracked_products"]
    ).select(
        "response_id",
        "hit_pos",
        "entry_id",
        "product_id",
        "categories_norm",
        "temperature",
        "verdict",
    )


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the usable price and its source from each detail response."""
    priced = basket.extract_price(Inputs(spark, data_dir)["detail_responses"])
    return priced.select(
        "detail_id", "product_id", "location_id", "price", "price_source"
    )


def top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked hits of each broad search, up to the requested limit."""
    return _get_feed_hits(spark, data_dir, BROAD).select(
        "response_id",
        "hit_pos",
        "search_term",
        col("product.productId").alias("product_id"),
    )


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the product fields of every broad hit, including runs that a load would reject."""
    fields = payloads.flatten_product(col("product"))
    flattened = responses.flatten_products(_get_feed_hits(spark, data_dir, BROAD))
    return flattened.select("response_id", "hit_pos", *fields)


def flatten_spec_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all tracked-product search candidates to the spec hit schema, before validation."""
    return specs.flatten_spec_products(_get_feed_hits(spark, data_dir, SPEC))


def stamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's assigned snapshot alongside its actual fetch time."""
    dated_responses = responses.with_snapshot_date(
        Inputs(spark, data_dir)["search_responses"]
    )
    return dated_responses.select(
        "response_id", "run_id", "fetched_at", "ingestion_ts", "snapshot_date"
    )


def classify_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature indicator in the raw hits with its class and hit count."""
    temperature_counts = (
        Inputs(spark, data_dir)
        .hits.groupBy("temperature")
        .agg(count("*").alias("hits"))
    )
    return temperature_counts.withColumn(
        "temperature_class", payloads.classify_temperature("temperature")
    )


def normalize_category_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category array in the raw payloads with its normalized form for spec checks."""
    categories = payloads.parse_product("raw")["categories"].alias("categories")
    category_counts = (
        Inputs(spark, data_dir).hits.groupBy(categories).agg(count("*").alias("hits"))
    )
    return category_counts.withColumn(
        "categories_norm", text.normalize_category_array("categories")
    )


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the product load, returning each conformed row and the rule it violates, if any."""
    reparsed = products.reparse_payloads(Inputs(spark, data_dir).hits)
    return conform.conform_table(reparsed, layouts.PRODUCTS.schema)


def append_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw hits to a new date-partitioned table and read them back."""
    table = Table(spark, scratch_path(spark, "search_hits"), layouts.SEARCH_HITS)
    table.append(Inputs(spark, data_dir).hits)
    return table.read()


def archive_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the basket records to a new JSON Lines archive and read them back."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "basket_archive")
    snapshot = basket.basket_snapshot(
        inputs["search_responses"],
        inputs["detail_responses"],
        inputs["tracked_products"],
    )
    archive_snapshot(materialize(snapshot), path)
    archived = read_table(spark, path, layouts.BASKET_ARCHIVE)
    return archived.withColumns(
        {
            name: nullif(to_json(name), lit("null"))
            for name in ("raw_search", "raw_details")
        }
    )


def _get_feed_hits(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    feed_responses = responses.filter_by_feed(
        Inputs(spark, data_dir)["search_responses"], feed
    )
    return responses.top_hits(feed_responses, HIT_LIMITS[feed])
