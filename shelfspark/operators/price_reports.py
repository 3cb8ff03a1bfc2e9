"""Price reports for curated matches by term, location and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count_distinct,
    date_add,
    desc,
    explode,
    floor,
    grouping_id,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from shelfspark.functions.amounts import parse_pack_size, normalize_label
from shelfspark.functions.dates import week_start
from shelfspark.operators.common.columns import (
    join_null_safe,
    with_column_evaluated_once,
)
from shelfspark.operators.common.medians import exact_medians
from shelfspark.operators.common.ranking import first_per_key, top_per_key
from shelfspark.operators.curation import with_term
from shelfspark.operators.price_series import filter_priced_hits
from shelfspark.scratch import prepare_lookup, materialize
from shelfspark.sources.layouts import HIT_KEY

# A market is one term on one day in one city.
MARKET_KEY = ("snapshot_date", "city", "term")
# Maximum number of offers per market to aggregate in memory in a single task.
GATHERED_OFFERS = 10_000

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def offers(curated: DataFrame) -> DataFrame:
    """Return the curated rows with a positive price, adding the normalized ``term``."""
    return with_term(curated.where(col("price") > 0))


def with_store_attribute(
    rows: DataFrame, stores: DataFrame, attribute: str
) -> DataFrame:
    """Left join a store attribute onto each row; null if the store is not in ``stores``."""
    return rows.join(stores.select("location_id", attribute), "location_id", "left")


def term_price_summary(curated: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the count, range, exact median and mean of prices per term, day and city.

    Markets with up to ``GATHERED_OFFERS`` offers are shuffled once, each to a single task. Larger
    markets use a distributed aggregation.
    """
    city_offers = with_store_attribute(offers(curated), stores, "city")
    city_offers = materialize(
        city_offers.select(*MARKET_KEY, "location_id", "product_id", "price")
    )
    market_sizes = city_offers.groupBy(*MARKET_KEY).count()
    skewed_keys = prepare_lookup(
        market_sizes.where(col("count") > GATHERED_OFFERS).select(*MARKET_KEY)
    )
    small_markets = join_null_safe(city_offers, skewed_keys, MARKET_KEY, "left_anti")
    large_markets = join_null_safe(city_offers, skewed_keys, MARKET_KEY, "left_semi")
    return _summarize_in_memory(small_markets).unionByName(
        _summarize_distributed(large_markets)
    )


def _summarize_in_memory(city_offers: DataFrame) -> DataFrame:
    """Summarize markets whose offers fit in memory."""
    # The built-in median gives the same result but is slower over many small groups.
    prices = sort_array(collect_list("price"))
    count = F.count("*")
    lower = prices[floor((count - 1) / 2)]
    upper = prices[floor(count / 2)]
    # Repartition first: partial aggregates would hold nearly every offer and shuffle more data.
    by_market = city_offers.repartition(*MARKET_KEY).groupBy(*MARKET_KEY)
    return by_market.agg(
        count.alias("offers"),
        size(collect_set("location_id")).cast("bigint").alias("stores"),
        size(collect_set("product_id")).cast("bigint").alias("products"),
        F.min("price").alias("min_price"),
        ((lower + upper) / 2).alias("median_price"),
        avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )


def _summarize_distributed(city_offers: DataFrame) -> DataFrame:
    """Summarize markets of any size, distributing each across multiple tasks."""
    summary = city_offers.groupBy(*MARKET_KEY).agg(
        F.count("*").alias("offers"),
        count_distinct("location_id").alias("stores"),
        count_distinct("product_id").alias("products"),
        F.min("price").alias("min_price"),
        avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )
    medians = exact_medians(city_offers, MARKET_KEY, "price").withColumnRenamed(
        "median", "median_price"
    )
    return join_null_safe(summary, medians, MARKET_KEY).select(
        *MARKET_KEY,
        "offers",
        "stores",
        "products",
        "min_price",
        "median_price",
        "mean_price",
        "max_price",
    )


def price_rollup(curated: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate by week, bucket and city, including all subtotals.

    ``rolled_up`` is a bitmask of the omitted dimensions, which distinguishes a subtotal from a null
    city. Rows are pre-aggregated by product so that the cube expands products rather than hits.
    """
    dimensions = ["week_start", "bucket_key", "city"]
    price = when(col("price") > 0, col("price"))
    return (
        with_store_attribute(curated, stores, "city")
        .withColumn("week_start", week_start("snapshot_date"))
        .groupBy(*dimensions, "product_id")
        .agg(
            F.count("*").alias("rows"),
            F.count(price).alias("prices"),
            F.sum(price).alias("spent"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("rows").alias("curated_rows"),
            F.sum("prices").alias("priced_rows"),
            count_distinct("product_id").alias("products"),
            try_divide(F.sum("spent"), F.sum("prices")).alias("mean_price"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "curated_rows",
            "priced_rows",
            "products",
            "mean_price",
        )
    )


def unit_prices(curated: DataFrame) -> DataFrame:
    """Compute each row's price per ounce, fluid ounce or piece, where its size can be parsed."""
    normalized = with_column_evaluated_once(curated, "label", normalize_label("size"))
    unit_price = when(col("price") > 0, col("price") / col("pack.quantity"))
    return with_column_evaluated_once(
        normalized, "pack", parse_pack_size(col("label"))
    ).select(
        *HIT_KEY,
        "size",
        "price",
        "pack.base_unit",
        "pack.quantity",
        unit_price.alias("unit_price"),
    )


def cheapest_offers(curated: DataFrame, stores: DataFrame, top: int = 3) -> DataFrame:
    """Return the ``top`` cheapest store and product pairs per term, day and city."""
    min_prices = (
        with_store_attribute(with_term(filter_priced_hits(curated)), stores, "city")
        .where(col("city").isNotNull())
        .groupBy(*MARKET_KEY, "location_id", "product_id")
        .agg(F.min("price").alias("price"))
    )
    ranked = top_per_key(
        min_prices, MARKET_KEY, ["price", "location_id", "product_id"], top
    )
    return ranked.select(*MARKET_KEY, "place", "location_id", "product_id", "price")


def approx_price_quantiles(curated: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate weekly price quantiles per term, with relative rank error up to 1 / ``accuracy``."""
    estimates = percentile_approx("price", list(QUANTILES.values()), accuracy)
    return (
        offers(curated)
        .groupBy("term", week_start("snapshot_date").alias("week_start"))
        .agg(F.count("*").alias("offers"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def retailer_price_gaps(
    listings: DataFrame, curated: DataFrame, stores: DataFrame, max_age_days: int = 3
) -> DataFrame:
    """Compare each retailer's median price to the searched chain's latest, by zip code and term.

    Each chain median is forward-filled for up to ``max_age_days``, which turns the as-of join
    into an equi-join.
    """
    zip_term_key = ["zipcode", "term"]
    retailer_medians = exact_medians(
        listings.where(col("amount") > 0),
        ["snapshot_date", "retailer", *zip_term_key],
        "amount",
    ).withColumnsRenamed({"median": "listing_median", "observations": "listings"})

    zip_offers = with_store_attribute(offers(curated), stores, "zipcode")
    day_offsets = explode(sequence(lit(0), lit(max_age_days)))
    join_key = ["snapshot_date", *zip_term_key]
    chain_medians = (
        exact_medians(zip_offers, join_key, "price")
        .withColumnsRenamed({"snapshot_date": "chain_date", "median": "chain_median"})
        .withColumn("age_days", day_offsets)
        .withColumn("snapshot_date", date_add("chain_date", "age_days"))
    )
    latest_chain_medians = first_per_key(chain_medians, join_key, [desc("chain_date")])
    return retailer_medians.join(latest_chain_medians, join_key, "left").select(
        "snapshot_date",
        "retailer",
        *zip_term_key,
        "listings",
        "listing_median",
        "chain_date",
        "chain_median",
        (col("listing_median") / col("chain_median")).alias("price_ratio"),
    )
