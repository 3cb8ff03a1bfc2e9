"""The term catalog: search terms, their buckets and categories, and their matching rules."""

import functools
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfspark.errors import CatalogError
from shelfspark.functions.text import (
    normalize_phrases,
    normalize_term,
    null_to_empty_string,
    null_to_empty_array,
)
from shelfspark.operators.common.ranking import first_per_key, number_rows
from shelfspark.scratch import materialize_with_metrics

ALL_TOKENS = "all_tokens"

# Strategies that match against a phrase list. Each reads the rule's list of the same name.
LIST_STRATEGIES = ("any_of", "require_any_of", "require_all_of", "none_of")

# Maps each of a rule's phrase lists to the term map column that holds its normalized form.
TOKEN_COLUMNS = {
    **{name: f"{name}_tokens" for name in LIST_STRATEGIES},
    "strip_tokens": "strip_tokens",
}


@dataclass(frozen=True)
class Catalog:
    """The three tables that configure collection and curation.

    Attributes:
        buckets: groups of general (``breadth``) and narrow (``drilldown``) search terms.
        categories: the expected shelf category for each bucket's products.
        rules: active and draft rules for matching terms against product names.
        default_strategy: the fallback for terms without a rule and rules without a strategy.
        drafts_adopted: whether valid drafts take precedence over active rules.
    """

    buckets: DataFrame
    categories: DataFrame
    rules: DataFrame
    default_strategy: str = ALL_TOKENS
    drafts_adopted: bool = False

    def __post_init__(self) -> None:
        if self.default_strategy not in (ALL_TOKENS, *LIST_STRATEGIES):
            raise CatalogError(f"unknown default strategy {self.default_strategy!r}")


def catalog_entries(buckets: DataFrame) -> DataFrame:
    """Explode buckets into one row per raw term, with its bucket, tier and ``entry_pos``."""
    breadth = null_to_empty_array("breadth")
    all_terms = concat(breadth, null_to_empty_array("drilldown"))
    tier = when(col("entry_pos") < col("breadth_size"), "breadth").otherwise(
        "drilldown"
    )
    return (
        buckets.withColumn("breadth_size", size(breadth))
        .select("*", posexplode(all_terms).alias("entry_pos", "search_term"))
        .where(col("search_term").isNotNull())
        .select(
            "search_term", "bucket_pos", "entry_pos", "bucket_key", tier.alias("tier")
        )
    )


def flatten_term_catalog(buckets: DataFrame) -> DataFrame:
    """Return the distinct raw search terms, numbered from 0 in order of first appearance."""
    order_by = ["bucket_pos", "entry_pos"]
    deduplicated = first_per_key(catalog_entries(buckets), ["search_term"], order_by)
    return number_rows(deduplicated, [], order_by).select(
        "search_term", (col("place") - 1).alias("term_pos"), "bucket_key", "tier"
    )


def assign_term_buckets(buckets: DataFrame) -> DataFrame:
    """Assign each normalized ``term`` its bucket and tier from the last bucket that lists it.

    A term in both of that bucket's lists counts as a breadth term.
    """
    precedence = [desc("bucket_pos"), "entry_pos"]
    return first_per_key(_non_empty_entries(buckets), ["term"], precedence).select(
        "term", "bucket_key", "tier"
    )


def catalog_terms(buckets: DataFrame) -> DataFrame:
    """Return the catalog's distinct normalized terms in a ``term`` column."""
    return _non_empty_entries(buckets).select("term").distinct()


def normalize_rules(catalog: Catalog) -> DataFrame:
    """Normalize the rules with a non-empty term, recording any validation error in ``problem``."""
    strategy = normalize_term(coalesce("strategy", lit(catalog.default_strategy)))
    return (
        catalog.rules.select(
            normalize_term("term").alias("term"),
            "rule_pos",
            "draft",
            strategy.alias("match_strategy"),
            *(
                normalize_phrases(name).alias(column)
                for name, column in TOKEN_COLUMNS.items()
            ),
        )
        .where(col("term") != "")
        .withColumn("problem", _rule_problem())
    )


def term_buckets(buckets: DataFrame) -> DataFrame:
    """Map each ``search_term_norm`` to the ``bucket_key`` used to evaluate its hits.

    Raises:
        CatalogError: if the catalog has no terms.
    """
    terms = (
        assign_term_buckets(buckets)
        .withColumnRenamed("term", "search_term_norm")
        .drop("tier")
    )
    if terms.isEmpty():
        raise CatalogError("invalid catalog: no_terms")
    return terms


def get_active_rules(catalog: Catalog) -> DataFrame:
    """Return the latest non-draft rule for each ``search_term_norm``, normalized for matching.

    Raises:
        CatalogError: if any non-draft rule is invalid, even if a later rule supersedes it.
    """
    active = normalize_rules(catalog).where(~col("draft"))
    _raise_on_violations(
        active.where(col("problem").isNotNull()).withColumnRenamed("term", "subject")
    )
    return first_per_key(active, ["term"], [desc("rule_pos")]).select(
        col("term").alias("search_term_norm"), "match_strategy", *TOKEN_COLUMNS.values()
    )


def validate_catalog(catalog: Catalog) -> DataFrame:
    """Return one row per catalog violation, including those in draft rules."""
    used_buckets = assign_term_buckets(catalog.buckets).select("bucket_key").distinct()
    missing_category = used_buckets.join(catalog.categories, "bucket_key", "left_anti")
    blank_category = catalog.categories.where(
        null_to_empty_string("expected_category") == ""
    )
    invalid_rules = normalize_rules(catalog).where(col("problem").isNotNull())
    findings = [
        invalid_rules.select(
            "problem", col("term").alias("subject"), "rule_pos", "draft"
        ),
        _bucket_findings(missing_category, "bucket_without_category"),
        _bucket_findings(blank_category, "missing_expected_category"),
        _finding_if_empty(_non_empty_entries(catalog.buckets), "no_terms"),
        _finding_if_empty(catalog.categories, "no_categories"),
    ]
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), findings
    )


def check_catalog(catalog: Catalog) -> None:
    """Raise a :class:`CatalogError` listing any violations outside draft rules."""
    _raise_on_violations(
        validate_catalog(catalog).where(~col("draft").eqNullSafe(True))
    )


def adopt_drafts(catalog: Catalog) -> Catalog:
    """Return a copy of the catalog in which each term's latest valid draft overrides its rule."""
    return replace(catalog, drafts_adopted=True)


def build_term_map(catalog: Catalog) -> DataFrame:
    """Compile the catalog into one row per term: its bucket, category and latest rule.

    Raises:
        CatalogError: if the catalog or an active rule is invalid.
    """
    is_invalid = col("problem").isNotNull()
    is_draft = col("draft")
    is_active = ~is_draft | (lit(catalog.drafts_adopted) & ~is_invalid)
    precedence = [is_invalid.desc(), is_draft.desc(), desc("rule_pos")]
    rules = first_per_key(
        normalize_rules(catalog).where(is_active), ["term"], precedence
    )

    # Full outer joins expose every violation to the metrics, so a valid catalog needs one pass.
    has_bucket = col("bucket_key").isNotNull()
    is_term = has_bucket & col("term").isNotNull()
    joined, metrics = materialize_with_metrics(
        assign_term_buckets(catalog.buckets)
        .join(rules, "term", "full")
        .join(catalog.categories, "bucket_key", "full"),
        terms=count_if(is_term),
        faults=count_if(
            is_invalid
            | (has_bucket & (null_to_empty_string("expected_category") == ""))
        ),
    )
    if metrics["faults"] or not metrics["terms"]:
        check_catalog(catalog)
    return joined.where(is_term).select(
        col("term").alias("search_term_norm"),
        "bucket_key",
        "expected_category",
        coalesce("match_strategy", lit(catalog.default_strategy)).alias(
            "match_strategy"
        ),
        *(
            null_to_empty_array(column).alias(column)
            for column in TOKEN_COLUMNS.values()
        ),
    )


def fingerprint(term_map: DataFrame) -> Column:
    """Return an aggregate hash for detecting changes to any term, bucket, category or rule."""
    return bit_xor(xxhash64(to_json(struct(*term_map.columns))))


def _non_empty_entries(buckets: DataFrame) -> DataFrame:
    entries = catalog_entries(buckets).withColumn("term", normalize_term("search_term"))
    return entries.where(col("term") != "")


def _rule_problem() -> Column:
    strategy = col("match_strategy")
    strategy_tokens = coalesce(
        *(when(strategy == name, col(TOKEN_COLUMNS[name])) for name in LIST_STRATEGIES)
    )
    is_unknown = ~strategy.isin(ALL_TOKENS, *LIST_STRATEGIES)
    return when(is_unknown, "unknown_strategy").when(
        size(strategy_tokens) == 0, "empty_list"
    )


def _bucket_findings(buckets: DataFrame, problem: str) -> DataFrame:
    return buckets.select(
        lit(problem).alias("problem"), col("bucket_key").alias("subject")
    )


def _finding_if_empty(df: DataFrame, problem: str) -> DataFrame:
    return (
        df.groupBy()
        .count()
        .where(col("count") == 0)
        .select(lit(problem).alias("problem"))
    )


def _raise_on_violations(findings: DataFrame) -> None:
    if violations := findings.collect():
        raise CatalogError(
            "invalid catalog: " + "; ".join(sorted(map(_format_violation, violations)))
        )


def _format_violation(violation: Row) -> str:
    subject = "" if violation.subject is None else f" {violation.subject!r}"
    rule = "" if violation.rule_pos is None else f" (rule {violation.rule_pos})"
    return violation.problem + subject + rule
