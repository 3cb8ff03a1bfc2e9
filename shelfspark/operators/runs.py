"""Ingestion metrics and load outcomes for search runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    size,
    when,
)

from shelfspark.functions.text import null_to_empty_array
from shelfspark.operators.responses import (
    BROAD,
    HIT_LIMITS,
    SPEC,
    is_fatal_response,
    listed_products,
    with_fault,
)
from shelfspark.operators.specs import filter_by_spec, verdict_counts

LOADED = "loaded"
EMPTY = "empty"
FAILED = "failed"


def with_outcome(runs: DataFrame) -> DataFrame:
    """Replace ``failed``, ``accepted`` and ``rejected`` with load row counts and an ``outcome``.

    A failed run loads no rows, even if some of its responses are valid.
    """
    rows_inserted, rows_rejected = (
        coalesce(when(~col("failed"), col(name)), lit(0))
        for name in ("accepted", "rejected")
    )
    outcome = (
        when(col("failed"), FAILED).when(rows_inserted == 0, EMPTY).otherwise(LOADED)
    )
    return runs.withColumns(
        {
            "rows_inserted": rows_inserted,
            "rows_rejected": rows_rejected,
            "outcome": outcome,
        }
    ).drop("failed", "accepted", "rejected")


def ingest_summary(responses: DataFrame, tracked_products: DataFrame) -> DataFrame:
    """Summarize each broad or spec run with its response count, candidate count and outcome."""
    is_broad = col("feed") == BROAD
    limit = when(is_broad, HIT_LIMITS[BROAD]).otherwise(HIT_LIMITS[SPEC])
    candidate_count = least(size(null_to_empty_array(listed_products())), limit)
    runs = (
        with_fault(responses.where(col("feed").isin(BROAD, SPEC)))
        .groupBy("run_id", "feed", "location_id", "search_term")
        .agg(
            count("*").alias("responses"),
            F.sum(candidate_count).alias("candidates"),
            bool_or(is_fatal_response()).alias("failed"),
        )
        .groupBy("run_id", "feed")
        .agg(
            F.sum("responses").alias("responses"),
            count_distinct("location_id").alias("stores"),
            count_distinct("search_term").alias("terms"),
            F.sum("candidates").alias("candidates"),
            bool_or("failed").alias("failed"),
        )
    )
    summary = runs.join(
        verdict_counts(filter_by_spec(responses, tracked_products)), "run_id", "left"
    )
    accepted_count = when(is_broad, col("candidates")).otherwise(col("accepted"))
    return with_outcome(summary.withColumn("accepted", accepted_count))
