"""Price a fixed basket of goods at each store from search and product detail responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    sort_array,
    try_parse_json,
    when,
)

from shelfspark.functions.dates import utc_date
from shelfspark.functions.json_text import is_json
from shelfspark.functions.products import parse_detail_prices, resolve_price
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.common.expand import cross_join_salted
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.responses import BASKET, HIT_LIMITS, filter_by_feed, top_hits

# Join key between a detail response and the search that triggered it.
LOOKUP_KEY = ("run_id", "location_id", "product_id")


def is_successful() -> Column:
    """Return whether a search or detail request succeeded with HTTP 200."""
    return col("status") == 200


def extract_price(details: DataFrame) -> DataFrame:
    """Add each response's usable ``price`` and ``price_source``, tolerating malformed bodies."""
    parsed = with_column_evaluated_once(
        details, "prices", when(is_successful(), parse_detail_prices("body"))
    )
    return parsed.withColumns(resolve_price(col("prices"))).drop("prices")


def first_hits(searches: DataFrame) -> DataFrame:
    """Return the top hit and its ``product_id`` for each search with results."""
    hits = top_hits(searches, HIT_LIMITS[BASKET])
    return hits.withColumn("product_id", col("product.productId"))


def basket_snapshot(
    responses: DataFrame, details: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Return one row per basket run and item, with its top search hit and store price.

    Repeated requests are deduplicated to the latest successful response. Items without a hit are
    dropped; items with missing or unusable details are kept with a null price.
    """
    latest_searches = first_per_key(
        filter_by_feed(responses, BASKET).where(is_successful()),
        ["run_id", "search_term"],
        [desc("fetched_at"), desc("response_id")],
    )
    latest_details = first_per_key(
        details.where(is_successful()),
        LOOKUP_KEY,
        [desc("fetched_at"), desc("detail_id")],
    )
    prices = extract_price(latest_details).select(
        *LOOKUP_KEY, "price", when(is_json("body"), col("body")).alias("raw_details")
    )
    return (
        first_hits(latest_searches)
        .join(_basket_items(tracked), "search_term")
        .join(prices, list(LOOKUP_KEY), "left")
        .select(
            "run_id",
            col("run_ts").alias("snapshot_ts"),
            "canonical_product_id",
            "search_term",
            "product_id",
            "location_id",
            "price",
            "product.brand",
            "product.description",
            col("raw").alias("raw_search"),
            "raw_details",
        )
    )


def basket_runs(
    run_ids: DataFrame, snapshot: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Count each run's ``records`` and list its ``missing_items`` (items without a hit)."""
    item_col = "canonical_product_id"
    missing_items = collect_list(when(col("snapshot_ts").isNull(), col(item_col)))
    return (
        cross_join_salted(run_ids, _basket_items(tracked).select(item_col))
        .join(snapshot, ["run_id", item_col], "left")
        .groupBy("run_id")
        .agg(
            count("snapshot_ts").alias("records"),
            sort_array(missing_items).alias("missing_items"),
        )
    )


def nest_payloads(snapshot: DataFrame) -> DataFrame:
    """Parse the raw payload strings as variants so that they are written as nested JSON."""
    return snapshot.withColumns(
        {
            name: coalesce(try_parse_json(name), col(name).cast("variant"))
            for name in ("raw_search", "raw_details")
        }
    )


def basket_cost(snapshot: DataFrame, tracked: DataFrame) -> DataFrame:
    """Compute the basket cost per store and day, and an index relative to the store's first day.

    The index only compares items priced on both days, so missing data is not read as a price drop.
    """
    item_prices = first_per_key(
        snapshot.where(col("price") > 0).withColumn(
            "snapshot_date", utc_date("snapshot_ts")
        ),
        ["location_id", "snapshot_date", "canonical_product_id"],
        [desc("snapshot_ts"), desc("run_id")],
    )
    store_window = Window.partitionBy("location_id")
    store_item_window = Window.partitionBy("location_id", "canonical_product_id")
    base_date_price = when(col("snapshot_date") == col("base_date"), col("price"))
    comparable_price = when(col("base_price").isNotNull(), col("price"))
    basket_size = _basket_items(tracked).select(count("*")).scalar()
    return (
        item_prices.withColumn("base_date", F.min("snapshot_date").over(store_window))
        .withColumn("base_price", F.max(base_date_price).over(store_item_window))
        .groupBy("location_id", "snapshot_date", "base_date")
        .agg(
            count("*").alias("priced_items"),
            F.sum("price").alias("total_cost"),
            (F.sum(comparable_price) / F.sum("base_price") * 100).alias("cost_index"),
        )
        .select(
            "location_id",
            "snapshot_date",
            "priced_items",
            "total_cost",
            (col("priced_items") == basket_size).alias("complete"),
            "base_date",
            "cost_index",
        )
    )


def _basket_items(tracked: DataFrame) -> DataFrame:
    return filter_by_feed(tracked, BASKET).select("canonical_product_id", "search_term")
