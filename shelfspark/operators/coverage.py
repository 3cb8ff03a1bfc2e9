"""Report catalog term coverage in the raw and curated tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    trim,
    when,
)

from shelfspark.functions.text import fold_term
from shelfspark.operators.catalog import catalog_terms
from shelfspark.operators.common.ranking import running_totals
from shelfspark.operators.common.spelling import closest_spellings
from shelfspark.operators.curation import with_term
from shelfspark.scratch import prepare_lookup, materialize

NEVER_COLLECTED = "never_collected"
LOST = "lost"
CURATED = "curated"


def distinct_terms(df: DataFrame) -> DataFrame:
    """Return a table's distinct search terms, lowercased but not trimmed.

    A term stored only with surrounding whitespace is therefore reported as missing, which exposes
    the collector that adds the whitespace.
    """
    search_terms = df.select("search_term").distinct()
    terms = search_terms.select(fold_term("search_term").alias("term"))
    return terms.where(trim("term") != "").distinct()


def term_presence(buckets: DataFrame, hits: DataFrame, curated: DataFrame) -> DataFrame:
    """Return all terms in any input, with ``in_catalog``, ``in_raw`` and ``in_curated`` flags."""
    sources = {
        "in_catalog": catalog_terms(buckets),
        "in_raw": distinct_terms(hits),
        "in_curated": distinct_terms(curated),
    }
    catalog_df, raw_df, curated_df = (
        df.withColumn("place", lit(name)) for name, df in sources.items()
    )
    flags = (bool_or(col("place") == name).alias(name) for name in sources)
    return catalog_df.union(raw_df).union(curated_df).groupBy("term").agg(*flags)


def coverage_status(is_collected: Column, is_curated: Column) -> Column:
    """Classify a catalog term as never collected, lost in curation, or curated."""
    return (
        when(~is_collected, NEVER_COLLECTED).when(~is_curated, LOST).otherwise(CURATED)
    )


def terms_collected(buckets: DataFrame, hits: DataFrame) -> DataFrame:
    """Return catalog terms that have raw hits."""
    return catalog_terms(buckets).join(distinct_terms(hits), "term", "left_semi")


def terms_lost(presence: DataFrame) -> DataFrame:
    """Return collected terms whose hits were all rejected, indicating a wrong rule or category."""
    return _statuses(presence).where(col("status") == LOST).select("term")


def terms_never_collected(buckets: DataFrame, hits: DataFrame) -> DataFrame:
    """Return catalog terms that have no raw hits."""
    return catalog_terms(buckets).join(distinct_terms(hits), "term", "left_anti")


def coverage_report(presence: DataFrame) -> DataFrame:
    """Return each catalog term's status, sorted position within that status, and group size."""
    numbered = running_totals(_statuses(presence), ["status"], ["term"], lit(1))
    return numbered.withColumnsRenamed(
        {"so_far": "list_pos", "total": "list_size"}
    ).select("term", "status", "list_pos", "list_size")


def list_terms(report: DataFrame, limit: int = 500) -> DataFrame:
    """Return the first ``limit`` terms per uncurated status, keeping the full ``list_size``."""
    truncated = report.where((col("status") != CURATED) & (col("list_pos") <= limit))
    return truncated.orderBy("status", "list_pos")


def coverage_summary(presence: DataFrame) -> DataFrame:
    """Return the six summary coverage counts as a single row."""
    status = when(col("in_catalog"), coverage_status(col("in_raw"), col("in_curated")))
    return presence.agg(
        count_if("in_raw").alias("raw_terms"),
        count_if("in_curated").alias("curated_terms"),
        count_if("in_catalog").alias("catalog_terms"),
        count_if(status != NEVER_COLLECTED).alias("collected"),
        count_if(status == LOST).alias("lost"),
        count_if(status == NEVER_COLLECTED).alias("never_collected"),
    )


def unknown_terms(
    hits: DataFrame, buckets: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return search terms missing from the catalog, with the closest catalog term as a suggestion.

    Curation silently drops hits for these terms, so they are only reported here.
    """
    vocabulary = catalog_terms(buckets)
    unknown = materialize(
        with_term(hits)
        .join(prepare_lookup(vocabulary), "term", "left_anti")
        .groupBy("term")
        .agg(
            count("*").alias("hits"),
            count_distinct("location_id").alias("stores"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )
    nonempty_terms = unknown.select("term").where(col("term") != "")
    return unknown.join(
        closest_spellings(nonempty_terms, vocabulary, max_distance), "term", "left"
    )


def _statuses(presence: DataFrame) -> DataFrame:
    status = coverage_status(col("in_raw"), col("in_curated"))
    return presence.where("in_catalog").select("term", status.alias("status"))
