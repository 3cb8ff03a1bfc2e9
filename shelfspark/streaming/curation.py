"""Streams that apply the matching rules to incoming hits. The rules are read once, at startup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from shelfspark.operators.catalog import Catalog, build_term_map
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.coverage import coverage_status
from shelfspark.operators.curation import newest_per_key, project_curated
from shelfspark.operators.matching import is_match, keep_matches, score_matches
from shelfspark.sources.layouts import CURATED_PRODUCTS, TERM_COVERAGE
from shelfspark.sources.tables import Table
from shelfspark.streaming.runner import StreamOptions, for_each_batch, for_each_result


def stream_curate(
    hits: DataFrame, catalog: Catalog, table_path: str, options: StreamOptions
) -> StreamingQuery:
    """Curate hits incrementally, with the same result as a batch run regardless of arrival order.

    Each batch's matches are deduplicated against existing rows, keeping the latest per key. A late
    hit never overwrites a newer one, and rows with a null product id do not accumulate. For each
    date, a batch reads and writes only the store buckets that contain its matches, once each.
    """
    matches = project_curated(keep_matches(hits, build_term_map(catalog)))
    table = Table(hits.sparkSession, table_path, CURATED_PRODUCTS)

    def upsert(batch: DataFrame, change: str) -> None:
        table.fold_in_lanes(batch, newest_per_key, change=change)

    return for_each_batch(matches, upsert, options)


def stream_term_coverage(
    hits: DataFrame, catalog: Catalog, table_path: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain hit and match counts, and the latest date of each, for every catalog term."""
    term_map = build_term_map(catalog)
    terms = term_map.select(col("search_term_norm").alias("term"))
    table = Table(hits.sparkSession, table_path, TERM_COVERAGE)
    counts = (
        with_column_evaluated_once(score_matches(hits, term_map), "passes", is_match())
        .groupBy("term")
        .agg(
            count("*").alias("hits"),
            count_if("passes").alias("passing_hits"),
            F.max("snapshot_date").alias("last_hit_date"),
            F.max(when(col("passes"), col("snapshot_date"))).alias("last_passing_date"),
        )
    )
    status = coverage_status(col("hits") > 0, col("passing_hits") > 0)

    def write_coverage(all_counts: DataFrame) -> None:
        per_term = terms.join(all_counts, "term", "left").fillna(0)
        table.overwrite(per_term.withColumn("status", status))

    return for_each_result(counts, "complete", write_coverage, options)
