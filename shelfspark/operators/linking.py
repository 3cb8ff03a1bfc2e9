"""Record linkage between scraped listings, which have no IDs, and the searched chain's products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, size, sort_array

from shelfspark.functions.text import tokenize
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.common.similarity import most_similar
from shelfspark.operators.listings import listing_field, with_listing


def link_listings_to_products(
    records: DataFrame, hits: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Match each listing name to the product with the most similar description.

    Uses Jaccard similarity over token sets, which ignores case, punctuation and word order. Names
    with no match at or above ``threshold`` are dropped.
    """
    names = (
        with_listing(records)
        .select(listing_field("name").alias("product_name"))
        .distinct()
    )
    hits_with_id = hits.where(col("product_id").isNotNull()).select(
        "product_id", "description"
    )
    products = _with_words(hits_with_id.distinct(), "description")
    deduplicated_products = first_per_key(
        products, ["words"], ["product_id", "description"]
    )
    return most_similar(
        _with_words(names, "product_name"), deduplicated_products, threshold
    )


def _with_words(df: DataFrame, column: str) -> DataFrame:
    tokens = sort_array(array_distinct(tokenize(column)))
    return with_column_evaluated_once(df, "words", tokens).where(size("words") > 0)
