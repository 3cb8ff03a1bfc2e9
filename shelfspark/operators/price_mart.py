"""Star schema for analytics: a price fact table with product and store dimensions."""

import functools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from shelfspark.operators.price_series import SERIES_DAY_KEY, daily_price_facts
from shelfspark.operators.products import product_history, product_identity_groups
from shelfspark.scratch import prepare_lookup, materialize_as_table

_VERSION_KEY = ["product_id", "version_no"]


class PriceMart(NamedTuple):
    """A fact table at day, store and product grain, and its two dimension tables."""

    facts: DataFrame
    products: DataFrame
    stores: DataFrame

    def flattened(self) -> DataFrame:
        """Denormalize the facts by joining each to its point-in-time product version and store."""
        return (
            self.facts.join(self.products, _VERSION_KEY, "left")
            .join(self.stores, "location_id")
            .select(
                *(*SERIES_DAY_KEY, "price", "bucket_keys", "group_id", "version_no"),
                *("brand", "description", "size", "zipcode", "city"),
            )
        )

    def violations(self) -> DataFrame:
        """Count the ``keys`` that violate uniqueness or referential integrity, by ``problem``."""

        def find_duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
            return df.groupBy(*key).count().where(col("count") > 1)

        def find_orphan_keys(dimension: DataFrame, *key: str) -> DataFrame:
            return (
                self.facts.select(*key)
                .distinct()
                .join(dimension, list(key), "left_anti")
            )

        invalid_keys = {
            "repeated_fact": find_duplicate_keys(self.facts, *SERIES_DAY_KEY),
            "repeated_version": find_duplicate_keys(self.products, *_VERSION_KEY),
            "repeated_store": find_duplicate_keys(self.stores, "location_id"),
            "unknown_version": find_orphan_keys(self.products, *_VERSION_KEY).dropna(
                subset="version_no"
            ),
            "unknown_store": find_orphan_keys(self.stores, "location_id"),
        }
        tagged = (
            keys.select(lit(problem).alias("problem"))
            for problem, keys in invalid_keys.items()
        )
        all_violations = functools.reduce(DataFrame.union, tagged)
        return all_violations.groupBy("problem").agg(count("*").alias("keys"))


def build_price_mart(
    hits: DataFrame, curated: DataFrame, locations: DataFrame
) -> PriceMart:
    """Build and materialize the fact and dimension tables without publishing them.

    Each fact references its product identity group (``group_id``) and the product version valid on
    its date (``version_no``). Later versions are never backfilled, so ``version_no`` is null before
    a product's first description. Stores that have facts but are missing from ``locations`` are
    added with a null address.
    """
    products = materialize_as_table(product_history(hits))
    prices = materialize_as_table(daily_price_facts(curated))

    # Look up versions once per product and day to avoid repeating the lookup for every store.
    is_valid = (
        "valid_from <= snapshot_date AND (valid_to IS NULL OR valid_to > snapshot_date)"
    )
    product_days = prices.select("product_id", "snapshot_date").distinct()
    versions = (
        product_days.join(products, "product_id")
        .where(is_valid)
        .select(*product_days.columns, "version_no")
    )
    identity_groups = product_identity_groups(hits).select("product_id", "group_id")
    facts = prices.join(prepare_lookup(identity_groups), "product_id")
    facts = facts.join(prepare_lookup(versions), product_days.columns, "left")

    known_stores = locations.select("location_id", "zipcode", "city")
    stores = known_stores.join(
        prices.select("location_id").distinct(), "location_id", "full"
    )
    return PriceMart(
        materialize_as_table(facts), products, materialize_as_table(stores)
    )
