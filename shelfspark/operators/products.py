"""The product dimension: payload attributes, version history and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    struct,
)

from shelfspark.functions.products import parse_product, flatten_product
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.common.components import find_connected_components
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.curation import latest_version_order
from shelfspark.scratch import prepare_lookup, materialize
from shelfspark.sources.layouts import PRODUCTS

TRACKED_ATTRIBUTES = ("upc", "brand", "description", "categories", "size")


def filter_described_hits(hits: DataFrame) -> DataFrame:
    """Keep hits with a product id and a non-empty description."""
    return hits.where(col("product_id").isNotNull() & (col("description") != ""))


def reparse_payloads(hits: DataFrame) -> DataFrame:
    """Rebuild the product table's columns from each hit's raw payload."""
    fields = flatten_product(col("product"))
    return with_column_evaluated_once(hits, "product", parse_product("raw")).select(
        "ingestion_ts",
        lit("search").alias("source"),
        "search_term",
        "raw",
        *(
            field.alias(name)
            for name, field in fields.items()
            if name in PRODUCTS.columns
        ),
    )


def product_history(hits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a tracked attribute changes.

    ``valid_to`` is exclusive, and null for the current version. Hits are first deduplicated by
    product and day, which keeps window partitions small even for widely sold products.
    """
    order = [*latest_version_order(), "location_id", "search_term"]
    daily = first_per_key(
        filter_described_hits(hits), ["product_id", "snapshot_date"], order
    )
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    attributes = struct(*TRACKED_ATTRIBUTES)
    return (
        daily.withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(product_window))
        )
        .where("changed")
        .select(
            "product_id",
            row_number().over(product_window).alias("version_no"),
            col("snapshot_date").alias("valid_from"),
            lead("snapshot_date").over(product_window).alias("valid_to"),
            *TRACKED_ATTRIBUTES,
        )
    )


def product_identity_groups(hits: DataFrame) -> DataFrame:
    """Group product ids into connected components linked by shared UPCs."""
    product_hits = hits.where(col("product_id").isNotNull())
    upc = nullif("upc", lit("")).alias("upc")
    product_upcs = materialize(product_hits.select("product_id", upc).distinct())
    groups = find_connected_components(product_upcs, member="product_id", link="upc")
    group_sizes = (
        product_upcs.join(groups, "product_id")
        .groupBy("group_id")
        .agg(
            count_distinct("product_id").alias("group_size"),
            count_distinct("upc").alias("group_codes"),
        )
    )
    return groups.join(prepare_lookup(group_sizes), "group_id").select(
        "product_id", *group_sizes.columns
    )
