"""Derived tables for analysts. Each job is idempotent, recomputing the data its input covers."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.errors import LoadError
from shelfspark.operators.assortment import daily_product_sketches
from shelfspark.operators.catalog import Catalog, build_term_map
from shelfspark.operators.curation import curate_products
from shelfspark.operators.price_mart import PriceMart, build_price_mart
from shelfspark.operators.price_series import daily_price_facts
from shelfspark.operators.products import product_history
from shelfspark.sources.layouts import (
    MART_FACTS,
    MART_STORES,
    PRICE_FACTS,
    PRODUCT_HISTORY,
    PRODUCT_SKETCHES,
)
from shelfspark.sources.tables import Table, read_table

# Mart tables by folder, in write order: dimensions before the facts that reference them.
_MART_LAYOUTS = {
    "stores": MART_STORES,
    "products": PRODUCT_HISTORY,
    "facts": MART_FACTS,
}


def write_product_history(hits: DataFrame, table_path: str) -> int:
    """Rebuild the whole product dimension from all raw hits."""
    return Table(hits.sparkSession, table_path, PRODUCT_HISTORY).overwrite(
        product_history(hits)
    )


def write_price_facts(curated: DataFrame, table_path: str) -> int:
    """Rebuild the price facts for the dates in ``curated``. Each date must be complete."""
    return Table(curated.sparkSession, table_path, PRICE_FACTS).replace(
        daily_price_facts(curated)
    )


def write_product_sketches(hits: DataFrame, table_path: str) -> int:
    """Rebuild the product sketches for the dates in ``hits``. Each date must be complete."""
    table = Table(hits.sparkSession, table_path, PRODUCT_SKETCHES)
    return table.replace(daily_product_sketches(hits))


def publish_price_mart(
    hits: DataFrame, stores: DataFrame, catalog: Catalog, folder: str
) -> int:
    """Rebuild the tables ``facts``, ``products`` and ``stores``, and return the number of facts.

    All three are computed from the raw hits and checked for integrity before any is written. Each
    is then fully overwritten, so a rerun produces the same tables, even after an interruption.

    Raises:
        CatalogError: if the catalog or an active rule is invalid.
        LoadError: if a key is duplicated, or a fact references a missing store or product version.
    """
    mart = build_price_mart(
        hits, curate_products(hits, build_term_map(catalog)), stores
    )
    if violations := sorted(mart.violations().collect()):
        summary = ", ".join(
            f"{key_count} {problem}" for problem, key_count in violations
        )
        raise LoadError(f"the price mart was not published: {summary}")
    row_counts = {
        name: Table(hits.sparkSession, f"{folder}/{name}", layout).overwrite(
            getattr(mart, name)
        )
        for name, layout in _MART_LAYOUTS.items()
    }
    return row_counts["facts"]


def read_price_mart(spark: SparkSession, folder: str) -> PriceMart:
    """Read the tables that :func:`publish_price_mart` wrote to ``folder``."""
    tables = {
        name: read_table(spark, f"{folder}/{name}", layout)
        for name, layout in _MART_LAYOUTS.items()
    }
    return PriceMart(**tables)
