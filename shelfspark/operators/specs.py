"""Validate tracked-product search hits against their required attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
)

from shelfspark.functions.products import classify_temperature, flatten_product
from shelfspark.functions.text import normalize_category_array, normalize_phrase
from shelfspark.operators.responses import (
    HIT_LIMITS,
    SPEC,
    filter_by_feed,
    with_snapshot_date,
    top_hits,
)
from shelfspark.sources.layouts import SPEC_HITS

ACCEPTED = "accepted"


def filter_by_spec(responses: DataFrame, tracked_products: DataFrame) -> DataFrame:
    """Validate every spec search candidate against each spec for its term.

    ``verdict`` is ``accepted`` or the name of the first failed check; a null on either side fails
    the check. Unlike in curation, the category must match an entire label.
    """
    category = when(col("category").isNotNull(), normalize_phrase("category"))
    specs = filter_by_feed(tracked_products, SPEC).select(
        "search_term",
        "entry_id",
        struct(category.alias("category"), "temperature", "snap_eligible").alias(
            "spec"
        ),
    )
    candidates = top_hits(
        filter_by_feed(responses, SPEC), HIT_LIMITS[SPEC]
    ).withColumns(
        {
            "categories_norm": normalize_category_array("product.categories"),
            "temperature": classify_temperature("product.temperature.indicator"),
            "product_id": col("product.productId"),
        }
    )
    checks = {
        "wrong_category": array_contains("categories_norm", col("spec.category")),
        "wrong_temperature": col("temperature") == col("spec.temperature"),
        "wrong_snap": col("product.snapEligible") == col("spec.snap_eligible"),
    }
    failures = (
        when(~condition.eqNullSafe(True), name) for name, condition in checks.items()
    )
    verdict = coalesce(*failures, lit(ACCEPTED))
    return (
        candidates.join(specs, "search_term")
        .withColumn("verdict", verdict)
        .drop("spec")
    )


def flatten_spec_products(candidates: DataFrame) -> DataFrame:
    """Flatten candidates to the spec hit schema, mapping each temperature to its class."""
    fields = flatten_product(col("product"))
    fields["temperature"] = classify_temperature(fields["temperature"])
    fields["raw_product_id"] = fields["product_id"]
    return with_snapshot_date(candidates.withColumns(fields)).select(*SPEC_HITS.columns)


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Count the accepted and rejected candidates per run."""
    return verdicts.groupBy("run_id").agg(
        count_if(col("verdict") == ACCEPTED).alias("accepted"),
        count_if(col("verdict") != ACCEPTED).alias("rejected"),
    )
