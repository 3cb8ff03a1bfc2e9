"""Streams that keep the price tables up to date."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.dates import add_seconds, time_bucket
from shelfspark.operators.basket import (
    LOOKUP_KEY,
    extract_price,
    first_hits,
    is_successful,
)
from shelfspark.operators.common.columns import join_null_safe
from shelfspark.operators.current_prices import combine_prices, observed_prices
from shelfspark.operators.price_series import filter_priced_hits
from shelfspark.operators.responses import BASKET, filter_by_feed
from shelfspark.scratch import prepare_lookup, materialize
from shelfspark.sources.layouts import BASKET_FETCHES, BASKET_PRICES, CURRENT_PRICES
from shelfspark.sources.tables import Table
from shelfspark.streaming.runner import StreamOptions, for_each_batch

# A detail reply matches a search if it was fetched at most this long after the search.
JOIN_WINDOW_SECONDS = 10 * 60


def stream_current_prices(
    hits: DataFrame, table_path: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain one row per store and product, with the prices from its two latest dates.

    Each batch is pre-aggregated to that grain, then merged into the affected store buckets. The
    table does not grow with the number of days.
    """
    table = Table(hits.sparkSession, table_path, CURRENT_PRICES)

    def update_prices(batch: DataFrame, change: str) -> None:
        table.fold(observed_prices(batch), combine_prices, change=change)

    columns = ("location_id", "product_id", "snapshot_date", "price", "ingestion_ts")
    return for_each_batch(
        filter_priced_hits(hits).select(*columns), update_prices, options
    )


def stream_basket_prices(
    responses: DataFrame,
    details: DataFrame,
    table_path: str,
    fetches_path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Join each basket search to the detail replies fetched shortly after it.

    A search is written immediately with a null price, and updated when its details arrive, however
    late. Both sides are stored without their bodies in the table at ``fetches_path``, and each batch
    recomputes the join only for the runs and products that it contains.
    """
    spark = responses.sparkSession
    fetches = Table(spark, fetches_path, BASKET_FETCHES)
    prices = Table(spark, table_path, BASKET_PRICES)
    searches = first_hits(filter_by_feed(responses, BASKET).where(is_successful()))
    replies = extract_price(
        details.where(is_successful() & col("product_id").isNotNull())
    )
    incoming = searches.unionByName(replies, allowMissingColumns=True)
    window_bounds = explode(
        array("fetched_at", add_seconds("fetched_at", -JOIN_WINDOW_SECONDS))
    )

    def update_prices(batch: DataFrame, change: str) -> None:
        batch = materialize(batch)
        fetches.append(batch, change=change)
        scope, days = prices.locate(
            batch.select(*LOOKUP_KEY, window_bounds.alias("searched_at"))
        )
        lookup_keys = prepare_lookup(scope.select(*LOOKUP_KEY).distinct())

        def read_side(id_column: str, days: set[datetime.date]) -> DataFrame:
            existing = fetches.read(days).where(col(id_column).isNotNull())
            return join_null_safe(existing, lookup_keys, LOOKUP_KEY, "left_semi")

        reply_days = {*days, *(day + datetime.timedelta(days=1) for day in days)}
        joined = join_searches_to_replies(
            read_side("response_id", {*days}), read_side("detail_id", reply_days)
        )
        prices.replace_groups(scope, LOOKUP_KEY, joined, change=change)

    return for_each_batch(
        incoming.select(*BASKET_FETCHES.columns), update_prices, options
    )


def join_searches_to_replies(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Left-join searches to replies for their product fetched up to ``JOIN_WINDOW_SECONDS`` later.

    The join key includes a time bucket, so for a product that is fetched all day, each search is
    compared only with replies in the same or the next bucket.
    """
    slot = time_bucket("fetched_at", JOIN_WINDOW_SECONDS)
    search_side = searches.withColumn("slot", slot).alias("search")
    reply_side = replies.withColumn("slot", explode(array(slot, slot - 1))).alias(
        "reply"
    )
    keys_match = [
        col(f"search.{key}") == col(f"reply.{key}") for key in (*LOOKUP_KEY, "slot")
    ]
    start = col("search.fetched_at")
    in_window = col("reply.fetched_at").between(
        start, add_seconds(start, JOIN_WINDOW_SECONDS)
    )
    return search_side.join(reply_side, [*keys_match, in_window], "left").select(
        "search.response_id",
        "reply.detail_id",
        "search.search_term",
        "search.location_id",
        "search.product_id",
        "reply.price",
        start.alias("searched_at"),
        "search.run_id",
    )
