"""Extract fields from the product payloads returned by the search and detail services."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, get, lower, when

from shelfspark.functions import ColumnOrName
from shelfspark.functions.json_text import is_json_object

_PRICE_SCHEMA = "struct<regular: double, promo: double>"

# The subset of payload fields to parse. Any of them may be missing or null.
PRODUCT_PAYLOAD_SCHEMA = f"""
    productId string, upc string, brand string, categories array<string>, countryOrigin string,
    description string, receiptDescription string, snapEligible boolean,
    items array<struct<price: {_PRICE_SCHEMA}, size: string, soldBy: string>>,
    itemInformation struct<grossWeight: string, netWeight: string>,
    temperature struct<indicator: string>,
    nutritionInformation array<struct<ingredientStatement: string>>
"""

# Storage classes and the word stem that identifies each, in order of precedence.
TEMPERATURE_STEMS = {
    "FROZEN": "frozen",
    "REFRIGERATED": "refriger",
    "AMBIENT": "ambient",
}


def parse_search_results(body: ColumnOrName) -> Column:
    """Extract the products from a search response as compact JSON strings, in rank order."""
    return from_json(body, "data array<string>")["data"]


def parse_product(payload: ColumnOrName) -> Column:
    """Parse a JSON product payload into a struct."""
    return from_json(payload, PRODUCT_PAYLOAD_SCHEMA)


def first_item(product: Column) -> Column:
    """Return the first item (pack variant) of a parsed product, or null if it has none."""
    return get(product["items"], 0)


def flatten_product(product: Column) -> dict[str, Column]:
    """Flatten a parsed product into columns keyed by name. ``categories`` remains an array."""
    item = first_item(product)
    return {
        "product_id": product["productId"],
        "upc": product["upc"],
        "brand": product["brand"],
        "categories": product["categories"],
        "country_of_origin": product["countryOrigin"],
        "description": product["description"],
        "receipt_description": product["receiptDescription"],
        "snap_eligible": product["snapEligible"],
        "price": item["price"]["regular"],
        "size": item["size"],
        "sold_by": item["soldBy"],
        "gross_weight": product["itemInformation"]["grossWeight"],
        "net_weight": product["itemInformation"]["netWeight"],
        "temperature": product["temperature"]["indicator"],
        "ingredient_statement": get(product["nutritionInformation"], 0)[
            "ingredientStatement"
        ],
    }


def classify_temperature(indicator: ColumnOrName) -> Column:
    """The storage class named in a free text such as "Keep Refrigerated"; null if none is."""
    text = lower(indicator)
    return coalesce(
        *(when(text.contains(stem), name) for name, stem in TEMPERATURE_STEMS.items())
    )


def parse_detail_prices(body: ColumnOrName) -> Column:
    """Parse regular and promo prices from a detail response; null if truncated or malformed."""
    response = from_json(
        body, f"data struct<items: array<struct<price: {_PRICE_SCHEMA}>>>"
    )
    return when(is_json_object(body), first_item(response["data"])["price"])


def resolve_price(prices: Column) -> dict[str, Column]:
    """Return ``price`` and ``price_source``, falling back to promo if regular is null or 0."""
    has_regular = prices["regular"] != 0
    return {
        "price": when(has_regular, prices["regular"]).otherwise(prices["promo"]),
        "price_source": when(has_regular, "regular")
        .when(prices["promo"].isNotNull(), "promo")
        .otherwise("none"),
    }
