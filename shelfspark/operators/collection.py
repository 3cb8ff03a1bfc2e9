"""Plan collection requests and reconcile them with the data received."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    size,
)

from shelfspark.functions.dates import utc_date
from shelfspark.functions.text import null_to_empty_array
from shelfspark.operators.catalog import catalog_entries, catalog_terms
from shelfspark.operators.common.expand import cross_join_salted
from shelfspark.operators.curation import with_term
from shelfspark.operators.responses import (
    BROAD,
    HIT_LIMITS,
    SPEC,
    filter_by_feed,
    with_fault,
)
from shelfspark.scratch import prepare_lookup
from shelfspark.sources.layouts import REQUEST_KEY


def request_grid(
    stores: DataFrame, buckets: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Build one snapshot's requests: every catalog term and tracked spec, at every store."""
    broad_terms, spec_terms = (
        terms.select(
            lit(feed).alias("feed"),
            "search_term",
            lit(HIT_LIMITS[feed]).alias("hit_limit"),
        )
        for feed, terms in (
            (BROAD, catalog_entries(buckets)),
            (SPEC, filter_by_feed(tracked, SPEC)),
        )
    )
    grid = cross_join_salted(
        stores.select("location_id"), broad_terms.union(spec_terms).distinct()
    )
    return grid.select("feed", "location_id", "search_term", "hit_limit")


def request_completeness(
    responses: DataFrame, stores: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Count the planned terms that were answered, failed or never requested, per day and store."""
    planned_terms = catalog_terms(buckets)
    broad_responses = filter_by_feed(responses, BROAD).withColumn(
        "snapshot_date", utc_date("run_ts")
    )
    store_day_key = ["snapshot_date", "location_id"]
    outcomes = (
        with_fault(
            with_term(broad_responses).join(
                prepare_lookup(planned_terms), "term", "left_semi"
            )
        )
        .groupBy(*store_day_key, "term")
        .agg(bool_or(col("fault").isNull()).alias("readable"))
        .groupBy(*store_day_key)
        .agg(
            count_if("readable").alias("answered"),
            count_if(~col("readable")).alias("failed"),
        )
    )
    expected = cross_join_salted(
        stores.select("location_id"), broad_responses.select("snapshot_date").distinct()
    )
    return (
        expected.join(outcomes, store_day_key, "left")
        .fillna(0, ["answered", "failed"])
        .withColumn("planned", planned_terms.select(count("*")).scalar())
        .withColumn("missing", col("planned") - col("answered") - col("failed"))
        .select(*store_day_key, "planned", "answered", "failed", "missing")
    )


def collection_gaps(hits: DataFrame) -> DataFrame:
    """Find the date ranges with no hits between observed dates, per store and term."""
    series_key = ["location_id", "term"]
    observed = with_term(
        hits.select("location_id", "search_term", "snapshot_date").distinct()
    )
    previous_date = lag("snapshot_date").over(
        Window.partitionBy(*series_key).orderBy("snapshot_date")
    )
    return (
        observed.where(col("term") != "")
        .select(
            *series_key,
            date_add(previous_date, 1).alias("gap_start"),
            date_sub("snapshot_date", 1).alias("gap_end"),
        )
        .withColumn("missing_days", datediff("gap_end", "gap_start") + 1)
        .where(col("missing_days") > 0)
    )


def raised_requests(polls: DataFrame) -> DataFrame:
    """Deduplicate sensor polls into one scrape request per retailer, zip code and UTC day."""
    return (
        polls.withColumn("request_date", utc_date("polled_at"))
        .withColumn("zipcode", explode("zipcodes"))
        .where(col("zipcode").isNotNull())
        .groupBy(*REQUEST_KEY)
        .agg(
            concat_ws("_", *REQUEST_KEY).alias("run_key"),
            F.min("polled_at").alias("first_polled_at"),
            F.min("poll_id").alias("poll_id"),
        )
    )


def pending_collections(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Return the scrape requests that have no matching scraped records."""
    fulfilled = records.select(
        "retailer",
        col("run_zipcode").alias("zipcode"),
        utc_date("run_ts").alias("request_date"),
    )
    return raised_requests(polls).join(
        fulfilled.distinct(), list(REQUEST_KEY), "left_anti"
    )


def skipped_polls(polls: DataFrame) -> DataFrame:
    """Count the sensor polls that returned no zip codes, per retailer."""
    skipped = polls.where(size(array_compact(null_to_empty_array("zipcodes"))) == 0)
    return skipped.groupBy("retailer").agg(
        count_distinct("poll_id").alias("polls"),
        F.max("polled_at").alias("last_polled_at"),
    )
