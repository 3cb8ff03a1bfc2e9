"""Tests for term catalog validation and compilation."""

import dataclasses

import pytest

from shelfspark.errors import CatalogError
from shelfspark.operators.catalog import (
    Catalog,
    adopt_drafts,
    assign_term_buckets,
    build_term_map,
    flatten_term_catalog,
    get_active_rules,
    term_buckets,
    validate_catalog,
)
from shelfspark.sources.catalog_files import read_catalog
from tests.builders import catalog, make_df, values


def make_rule(position, term, draft=False, **overrides):
    return {"rule_pos": position, "term": term, "draft": draft, **overrides}


def test_duplicate_term_keeps_first_position_but_is_assigned_to_last_bucket(spark):
    buckets = make_df(
        spark,
        "term_buckets",
        [(5, "b", None, ["tea", "Tea", None]), (2, "a", ["tea", ""], ["mate"])],
    )
    flattened = values(
        flatten_term_catalog(buckets), "term_pos", "search_term", "bucket_key"
    )
    assert flattened == [
        (0, "tea", "a"),
        (1, "", "a"),
        (2, "mate", "a"),
        (3, "Tea", "b"),
    ]
    assert values(assign_term_buckets(buckets), "term", "bucket_key") == [
        ("mate", "a"),
        ("tea", "b"),
    ]


def test_normalizes_terms_and_rejects_catalog_without_terms(spark):
    rows = [
        (1, "a", [" Crème\u00a0 FRAÎCHE", "2% Milk"], None),
        (2, "b", [], ["2%\tmilk "]),
    ]
    terms_df = term_buckets(make_df(spark, "term_buckets", rows))
    assert values(terms_df, *terms_df.columns) == [
        ("2% milk", "b"),
        ("crème fraîche", "a"),
    ]
    for blank_rows in ([], [(1, "a", [None, " \t"], None)]):
        with pytest.raises(CatalogError, match="no_terms"):
            term_buckets(make_df(spark, "term_buckets", blank_rows))


def make_catalog_with_rules(spark, *rules):
    return dataclasses.replace(
        catalog(spark, {"tea": {}}), rules=make_df(spark, "term_rules", rules)
    )


def test_latest_active_rule_replaces_earlier_rules_and_is_normalized_for_matching(
    spark,
):
    phrases = ["Café-Crème!", None, " 1% ", "®", "1"]
    term_catalog = make_catalog_with_rules(
        spark,
        make_rule(1, "tea", strategy="none_of", none_of=["soap"], strip_tokens=["oz"]),
        make_rule(
            7,
            " TEA\u2003",
            strategy=" Any_Of ",
            any_of=phrases,
            require_all_of=["B", "a"],
        ),
        make_rule(9, "tea", draft=True, strategy="fuzzy"),
        make_rule(2, "Not  in the catalog, 2%"),
        make_rule(3, None, strategy="fuzzy"),
        make_rule(4, " ", strategy="any_of"),
    )
    active_rules = get_active_rules(term_catalog)
    tea_rule = ("tea", "any_of", ["caf cr me", "1", "1"], [], ["b", "a"], [], [])
    unlisted_rule = ("not in the catalog, 2%", "all_tokens", [], [], [], [], [])
    assert values(active_rules, *active_rules.columns) == [unlisted_rule, tea_rule]
    assert values(build_term_map(term_catalog), *active_rules.columns) == [tea_rule]


@pytest.mark.parametrize(
    ("given", "problem"),
    [
        ({"strategy": "fuzzy"}, "unknown_strategy"),
        (
            {"strategy": "any_of", "any_of": ["®", None], "none_of": ["soap"]},
            "empty_list",
        ),
    ],
)
def test_rejects_invalid_non_draft_rule_even_if_superseded(spark, given, problem):
    with pytest.raises(CatalogError, match=rf"{problem} 'mate' \(rule 1\)"):
        get_active_rules(
            make_catalog_with_rules(
                spark, make_rule(1, "Mate", **given), make_rule(2, "mate")
            )
        )


@pytest.mark.parametrize(
    ("table", "rows", "problems"),
    [
        ("buckets", [(0, "shelf", [" ", None], None)], ["no_terms"]),
        ("categories", [], ["bucket_without_category", "no_categories"]),
        ("categories", [("other", "toys")], ["bucket_without_category"]),
        (
            "categories",
            [("shelf", "dairy"), ("unused", "")],
            ["missing_expected_category"],
        ),
        (
            "rules",
            [make_rule(0, "milk", strategy=""), make_rule(1, "milk")],
            ["unknown_strategy"],
        ),
        (
            "rules",
            [make_rule(0, "unlisted", strategy="any_of", any_of=["%"])],
            ["empty_list"],
        ),
    ],
)
def test_every_violation_is_reported_and_fails_term_map_build(
    spark, table, rows, problems
):
    valid_catalog = catalog(spark, {"milk": {}})
    schema = getattr(valid_catalog, table).schema.toDDL()
    invalid_catalog = dataclasses.replace(
        valid_catalog, **{table: make_df(spark, schema, rows)}
    )
    assert values(validate_catalog(invalid_catalog), "problem") == problems
    with pytest.raises(CatalogError, match=".*".join(problems)):
        build_term_map(invalid_catalog)


def test_latest_rule_takes_precedence_and_only_valid_drafts_are_adopted(spark):
    rules = [
        make_rule(0, "milk", none_of=["old"]),
        make_rule(1, "milk", draft=True, none_of=["Face-Mask", "®", None]),
        make_rule(2, " MILK", none_of=["new"]),
        make_rule(3, "milk", draft=True, strategy="fuzzy"),
        make_rule(4, None, strategy="ignored with its blank term"),
    ]
    term_catalog = dataclasses.replace(
        catalog(spark, {"milk": {}}), rules=make_df(spark, "term_rules", rules)
    )
    assert values(build_term_map(term_catalog), "none_of_tokens") == [["new"]]
    assert values(build_term_map(adopt_drafts(term_catalog)), "none_of_tokens") == [
        ["face mask"]
    ]


def test_rejects_unknown_default_strategy():
    with pytest.raises(CatalogError, match="fuzzy"):
        Catalog(None, None, None, default_strategy="fuzzy")


def test_reads_catalog_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "terms.yaml").write_text(
        "search_terms:\n  cold:\n    breadth: [Milk]\n    drilldown: [2% milk]\n  unused:\n"
        "categories:\n  cold: {expected_category: Dairy}\n"
    )
    (tmp_path / "rules.yml").write_text(
        "defaults: {strategy: Any_Of}\nrules:\n  2% milk: {any_of: reduced, strip_tokens: [12]}\n"
    )
    term_map = build_term_map(read_catalog(spark, str(tmp_path)))
    columns = ("search_term_norm", "match_strategy", "any_of_tokens", "strip_tokens")
    assert values(term_map, *columns) == [
        ("2% milk", "any_of", ["reduced"], ["12"]),
        ("milk", "any_of", [], []),
    ]
