"""Rank the stores to search in each area using greedy set cover over the area's products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    row_number,
    struct,
    try_divide,
)

from shelfspark.operators.common.alike import deduplicate_sets
from shelfspark.scratch import (
    prepare_lookup,
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)

_AREA_KEY = ["area_type", "area"]
_STORE_KEY = [*_AREA_KEY, "location_id"]


def stores_worth_searching(curated: DataFrame, stores: DataFrame) -> DataFrame:
    """Greedily rank the stores in each city and zip code by how many uncovered products they add.

    Ties are broken by the smallest store id. ``new_products`` is a store's marginal gain, and
    ``covered_share`` is the cumulative share of the area's products, or null if it has none.
    """
    area_by_type = create_map(lit("city"), "city", lit("zipcode"), "zipcode")
    areas = (
        stores.select(explode(area_by_type).alias(*_AREA_KEY), "location_id")
        .dropna()
        .distinct()
    )
    areas = prepare_lookup(areas)
    products = curated.select("location_id", "product_id").dropna().distinct()
    store_products = materialize(products.join(areas, "location_id"))

    partial_counts = (
        areas.unionByName(
            store_products.groupBy(*_STORE_KEY).agg(count("*").alias("products")), True
        )
        .unionByName(
            _greedy_gains(
                deduplicate_sets(store_products, "location_id", "product_id", _AREA_KEY)
            ),
            True,
        )
        .fillna(0)
    )
    totals = (F.sum(name).alias(name) for name in ("products", "new_products"))
    # Marginal gains are non-increasing, so sorting by gain recovers the selection order.
    area_window = Window.partitionBy(*_AREA_KEY)
    gain_sum = F.sum("new_products")
    rank_window = area_window.orderBy(desc("new_products"), "location_id")
    store_counts = partial_counts.groupBy(*_STORE_KEY).agg(*totals)
    return store_counts.select(
        *_STORE_KEY,
        row_number().over(rank_window).alias("place"),
        "products",
        "new_products",
        try_divide(gain_sum.over(rank_window), gain_sum.over(area_window)).alias(
            "covered_share"
        ),
    )


def _greedy_gains(uncovered: DataFrame) -> DataFrame:
    """Return rows whose ``new_products`` sum to each store's marginal gain when it is selected.

    A store that outranks every store it shares an uncovered product with will be selected before
    all of them, at its current gain. Each iteration therefore selects all such stores in all areas.
    Common products are covered first, after which few stores overlap and the loop converges fast.
    """
    store_window = Window.partitionBy(*_STORE_KEY)
    product_window = Window.partitionBy(*_AREA_KEY, "product_id")
    sort_key = struct((-col("gain")).alias("order"), "location_id")
    gains = None
    while True:
        scored = (
            uncovered.withColumn("gain", F.sum("weight").over(store_window))
            .withColumn("wins", sort_key == F.min(sort_key).over(product_window))
            .withColumn("picked", bool_and("wins").over(store_window))
            .withColumn("covered", bool_or("picked").over(product_window))
        )
        scored, uncovered_metrics = materialize_with_metrics(
            scored, materialize_as_table, rows=count_if(~col("covered"))
        )
        selected = scored.where("picked").select(
            *_STORE_KEY, col("weight").alias("new_products")
        )
        gains = selected if gains is None else gains.union(selected)
        if not uncovered_metrics["rows"]:
            return gains
        uncovered = scored.where(~col("covered")).select(*uncovered.columns)
