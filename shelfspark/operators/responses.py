"""Parse landed search responses into ranked hits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    posexplode,
    posexplode_outer,
    when,
)

from shelfspark.errors import LoadError
from shelfspark.functions.dates import utc_date
from shelfspark.functions.json_text import is_json_object
from shelfspark.functions.products import (
    parse_product,
    flatten_product,
    parse_search_results,
)
from shelfspark.operators.common.columns import with_column_evaluated_once

BROAD, SPEC, BASKET = "broad", "spec", "basket"

# Number of hits each feed requests. The service sometimes returns extra hits, which are ignored.
HIT_LIMITS = {BROAD: 25, SPEC: 10, BASKET: 1}

SERVER_ERROR = "server_error"
CLIENT_ERROR = "client_error"
UNREADABLE = "unreadable"


def filter_by_feed(df: DataFrame, feed: str) -> DataFrame:
    """Filter responses or tracked products to a single feed."""
    return df.where(col("feed") == feed)


def with_fault(responses: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the response's error type, or null if it is valid."""
    fault = (
        when(col("status") >= 500, SERVER_ERROR)
        .when(col("status") >= 400, CLIENT_ERROR)
        .when(~is_json_object("body"), UNREADABLE)
    )
    return with_column_evaluated_once(responses, "fault", fault)


def is_fatal_response() -> Column:
    """Return whether a response fails its entire run. Requires the ``fault`` column.

    Broad runs have enough coverage to tolerate server errors. Spec runs must be complete.
    """
    is_tolerated = (col("fault") == SERVER_ERROR) & (col("feed") == BROAD)
    return col("fault").isNotNull() & ~is_tolerated


def fatal_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that fail their run, each with its ``fault``."""
    return with_fault(responses).where(is_fatal_response())


def listed_products() -> Column:
    """Return the product payloads in the body, or null on error. Requires the ``fault`` column."""
    return when(col("fault").isNull(), parse_search_results("body"))


def top_hits(responses: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` products of each valid response.

    Each row has all response columns except ``body``, plus the zero-based ``hit_pos``, the ``raw``
    payload and the parsed ``product``.
    """
    metadata_columns = [column for column in responses.columns if column != "body"]
    ranked = posexplode(F.slice(listed_products(), 1, limit)).alias("hit_pos", "raw")
    hits = with_fault(responses).select(*metadata_columns, ranked)
    return with_column_evaluated_once(hits, "product", parse_product("raw"))


def scan_search_responses(
    responses: DataFrame, *, strict: bool = False, fail_on_server_error: bool = False
) -> DataFrame:
    """Return one row per hit, plus one row with the ``outcome`` of each response without hits.

    Raises:
        LoadError: if ``strict`` and there is a client error or a malformed body, or if
            ``fail_on_server_error`` and there is a server error.
    """
    checked = with_fault(responses)
    raise_on = {
        CLIENT_ERROR: strict,
        UNREADABLE: strict,
        SERVER_ERROR: fail_on_server_error,
    }
    if faults := [fault for fault, should_raise in raise_on.items() if should_raise]:
        if failed := checked.where(col("fault").isin(faults)).drop("body").head():
            raise LoadError(
                f"response {failed.response_id} has status {failed.status}: {failed.fault}"
            )

    hits = checked.select(
        "*", posexplode_outer(listed_products()).alias("hit_pos", "raw")
    )
    hit_outcome = when(col("hit_pos").isNull(), "empty").otherwise("hit")
    return hits.withColumn("product", parse_product("raw")).select(
        "response_id",
        "hit_pos",
        "feed",
        "search_term",
        "location_id",
        coalesce("fault", hit_outcome).alias("outcome"),
        col("product.productId").alias("product_id"),
        "product.description",
    )


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Derive ``ingestion_ts`` and ``snapshot_date`` from ``run_ts``.

    Using the run timestamp keeps a run that spans midnight in a single snapshot.
    """
    return df.withColumns(
        {"ingestion_ts": col("run_ts"), "snapshot_date": utc_date("run_ts")}
    )


def flatten_products(hits: DataFrame) -> DataFrame:
    """Flatten the parsed ``product`` struct into the columns of the raw hit table."""
    fields = flatten_product(col("product"))
    joined_categories = concat_ws(",", fields["categories"])
    return hits.withColumns(fields | {"categories": joined_categories}).drop("product")


def broad_hits(responses: DataFrame) -> DataFrame:
    """Extract raw hits from valid broad-feed responses without a shuffle."""
    return with_snapshot_date(
        flatten_products(top_hits(filter_by_feed(responses, BROAD), HIT_LIMITS[BROAD]))
    )
