"""Sample curated products for audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sha2,
    split,
    to_json,
)

from shelfspark.errors import SettingError
from shelfspark.functions.text import normalize_term
from shelfspark.operators.catalog import catalog_terms
from shelfspark.operators.common.ranking import number_rows, top_per_key
from shelfspark.operators.curation import with_term
from shelfspark.scratch import materialize, materialize_with_metrics

BATCH_SIZE = 25
LIMIT_PER_TERM = 1000

# Common terms for a quick audit, used when none are specified.
DEFAULT_TERMS = "fat free milk, yogurt, oat milk, fish, bread, soda, cheese, oranges"

# Product columns shown to a judge or a human reviewer.
JUDGE_INPUT_COLUMNS = ("description", "categories")


def select_audit_terms(
    spark: SparkSession,
    buckets: DataFrame | None = None,
    terms: str = "",
    default_terms: str = DEFAULT_TERMS,
) -> DataFrame:
    """Return the normalized terms to audit in a ``search_term`` column.

    Uses the full catalog if ``buckets`` is given, otherwise the comma-separated ``terms``,
    falling back to ``default_terms``.

    Raises:
        SettingError: if no terms are selected.
    """
    if buckets is not None:
        audit_terms = catalog_terms(buckets).toDF("search_term")
    else:
        terms_csv = terms if terms.replace(",", "").strip() else default_terms
        raw_terms = spark.range(1).select(
            explode(split(lit(terms_csv), ",")).alias("piece")
        )
        normalized = raw_terms.select(normalize_term("piece").alias("search_term"))
        audit_terms = normalized.where(col("search_term") != "").distinct()
    if audit_terms.isEmpty():
        raise SettingError("there is no term to audit")
    return audit_terms


def audit_candidates(curated: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the distinct products whose ``search_term`` exactly matches one of ``terms``."""
    return (
        curated.select("search_term", *JUDGE_INPUT_COLUMNS)
        .distinct()
        .join(terms, "search_term", "left_semi")
    )


def number_and_batch(
    candidates: DataFrame, batch_size: int = BATCH_SIZE, limit: int | None = None
) -> DataFrame:
    """Assign each term's products a zero-based index in sort order and a batch number.

    Batches never span terms. Nulls sort first and are replaced with '' only after sorting.
    """
    if batch_size < 1:
        raise SettingError(f"a batch must hold at least one item, not {batch_size}")
    if limit is None:
        numbered = number_rows(candidates, ["search_term"], JUDGE_INPUT_COLUMNS)
    else:
        numbered = top_per_key(candidates, ["search_term"], JUDGE_INPUT_COLUMNS, limit)
    idx = col("place").cast("bigint") - 1
    batch_no = floor(idx / batch_size).alias("batch_no")
    return numbered.select(
        "search_term", idx.alias("idx"), batch_no, *JUDGE_INPUT_COLUMNS
    ).fillna("")


def audit_sample(
    curated: DataFrame,
    terms: DataFrame,
    limit: int | None = LIMIT_PER_TERM,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Number and batch the first ``limit`` distinct products per term, or all if it is None."""
    return number_and_batch(audit_candidates(curated, terms), batch_size, limit)


def audit_summary(
    curated: DataFrame,
    terms: DataFrame,
    limit: int | None = LIMIT_PER_TERM,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Estimate audit cost as rows and judge calls per term, with overall totals on every row."""
    term_counts = audit_candidates(curated, terms).groupBy("search_term").count()
    distinct_rows = coalesce("count", lit(0))
    sampled_rows = least(distinct_rows, lit(limit))
    per_term, totals = materialize_with_metrics(
        terms.join(term_counts, "search_term", "left").select(
            "search_term",
            distinct_rows.alias("distinct_rows"),
            sampled_rows.alias("sampled_rows"),
            ceil(sampled_rows / batch_size).alias("batches"),
        ),
        total_rows=F.sum("sampled_rows"),
        empty_terms=count_if(col("sampled_rows") == 0),
    )
    return per_term.withColumns(
        {name: lit(total).cast("bigint") for name, total in totals.items()}
    )


def random_audit_sample(
    curated: DataFrame, size: int = BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Sample each term's distinct products uniformly, avoiding alphabetical bias.

    Products are selected by a seeded hash of their text, so the sample is deterministic regardless
    of partitioning or task retries. ``weight`` is the number of products each row represents.
    """
    judge_inputs = with_term(curated).select("term", *JUDGE_INPUT_COLUMNS).fillna("")
    population = materialize(judge_inputs.distinct())
    sample_hash = sha2(
        to_json(array(lit(str(seed)), "term", *JUDGE_INPUT_COLUMNS)), 256
    )
    sampled = top_per_key(
        population.withColumn("lot", sample_hash), ["term"], ["lot"], size
    )
    term_counts = population.groupBy("term").agg(count("*").alias("population"))
    weight = col("population") / least("population", lit(size))
    return sampled.join(term_counts, "term").select(
        "term", *JUDGE_INPUT_COLUMNS, "population", weight.alias("weight")
    )
