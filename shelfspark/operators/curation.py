"""Curate raw hits: filter to true matches and deduplicate by date, store, term and product."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    asc,
    col,
    count,
    desc,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from shelfspark.errors import SettingError
from shelfspark.functions.text import normalize_term, split_categories
from shelfspark.operators.common.lanes import PartitionPlan
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.matching import keep_matches, score_matches
from shelfspark.sources.layouts import CURATED_PRODUCTS, HIT_KEY


def latest_version_order() -> list[Column]:
    """Return the latest-first sort order. A run shares one timestamp, so ``raw`` breaks ties."""
    return [desc("ingestion_ts"), asc("raw")]


def with_term(rows: DataFrame) -> DataFrame:
    """Add ``term``, the normalized ``search_term`` used to group its variants in reports."""
    return rows.withColumn("term", normalize_term("search_term"))


def latest_date(rows: DataFrame) -> Column:
    """Return a table's latest ``snapshot_date`` as a scalar subquery."""
    return rows.select(F.max("snapshot_date")).scalar()


def scan_lookback(hits: DataFrame, today: datetime.date, days: int) -> DataFrame:
    """Return hits dated on or after ``today`` minus ``days``. Earlier partitions are pruned."""
    if days <= 0:
        raise SettingError(f"the lookback must be at least one day, not {days}")
    return hits.where(col("snapshot_date") >= today - datetime.timedelta(days))


def latest_per_key(hits: DataFrame) -> DataFrame:
    """Return the latest row for each hit key, with the key's row count as ``versions``."""
    value_columns = [column for column in hits.columns if column not in HIT_KEY]
    age = struct(-unix_micros("ingestion_ts"), "raw")
    return (
        hits.groupBy(*HIT_KEY)
        .agg(
            min_by(struct(*value_columns), age).alias("newest"),
            count("*").alias("versions"),
        )
        .select(*HIT_KEY, "newest.*", "versions")
        .select(*hits.columns, "versions")
    )


def project_curated(matches: DataFrame) -> DataFrame:
    """Project scored true matches onto the curated table schema."""
    return matches.withColumns(
        {
            "categories_norm": split_categories("categories"),
            "canonical_category": col("expected_category"),
            **dict.fromkeys(
                ("matched_all_tokens", "matched_category", "kept"), lit(True)
            ),
        }
    ).select(*CURATED_PRODUCTS.columns)


def newest_per_key(rows: DataFrame, lanes: PartitionPlan | None = None) -> DataFrame:
    """Deduplicate to the latest row per hit key, partitioned by the ``lanes`` plan if provided."""
    if lanes is None:
        return first_per_key(rows, HIT_KEY, latest_version_order())
    partitioned = lanes.deal(rows).withColumn("_task", lanes.task())
    return first_per_key(partitioned, [*HIT_KEY, "_task"], latest_version_order()).drop(
        "_task"
    )


def curate_products(
    hits: DataFrame, term_map: DataFrame, lanes: PartitionPlan | None = None
) -> DataFrame:
    """Return the latest true match per hit key, partitioned by the ``lanes`` plan if provided.

    Matching runs before deduplication, so an older hit that passes is kept over a newer one that
    fails. The key uses the original search term, so ``Milk`` and ``milk`` remain distinct.
    """
    return project_curated(newest_per_key(keep_matches(hits, term_map), lanes))


def rescore_curated(curated: DataFrame, term_map: DataFrame) -> DataFrame:
    """Rescore stored rows against ``term_map`` and add a rejection ``reason``, or null if none."""
    texts = curated.select(
        "search_term", "description", "categories", struct("*").alias("row")
    )
    reason = when(~col("matched_all_tokens"), "no_text_match").when(
        ~(col("passed_none_of") & col("matched_category")), "vetoed"
    )
    return score_matches(texts, term_map, "left").select(
        "row.*", reason.alias("reason")
    )


def compare_curated(
    actual: DataFrame, expected: DataFrame, lanes: PartitionPlan | None = None
) -> DataFrame:
    """Return the keys where the actual and expected curated rows differ, using null-safe equality.

    ``problem`` is the first applicable value of ``missing``, ``obsolete``, ``repeated`` and
    ``outdated``. ``changed_columns`` is populated only for ``outdated`` rows. If provided, the
    ``lanes`` plan co-partitions both inputs.
    """
    columns = sorted(set(CURATED_PRODUCTS.columns) - set(HIT_KEY))
    actual_row = col("have")
    expected_row = col("want")
    combined = actual.select(*HIT_KEY, struct(*columns).alias("have")).unionByName(
        expected.select(*HIT_KEY, struct(*columns).alias("want")),
        allowMissingColumns=True,
    )
    keys = list(HIT_KEY)
    if lanes:
        combined = lanes.deal(combined)
        keys = [*keys, lanes.task()]
    diff_type = (
        when(actual_row.isNull(), "missing")
        .when(expected_row.isNull(), "obsolete")
        .when(col("stored_rows") > 1, "repeated")
        .when(~actual_row.eqNullSafe(expected_row), "outdated")
    )
    is_outdated = col("problem") == "outdated"
    changed = (
        when(is_outdated & ~actual_row[c].eqNullSafe(expected_row[c]), c)
        for c in columns
    )
    row_aggs = (any_value(side, True).alias(side) for side in ("have", "want"))
    return (
        combined.groupBy(*keys)
        .agg(count("have").alias("stored_rows"), *row_aggs)
        .withColumn("problem", diff_type)
        .where(col("problem").isNotNull())
        .withColumn("changed_columns", array_compact(array(*changed)))
        .select(*HIT_KEY, "problem", "stored_rows", "changed_columns")
    )
