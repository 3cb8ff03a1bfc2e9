"""Tests for matching hits to search terms and deduplicating them by key."""

import random
import re

from shelfspark.operators.catalog import LIST_STRATEGIES, build_term_map
from shelfspark.operators.curation import curate_products, latest_per_key
from shelfspark.operators.matching import keep_matches, score_matches
from tests.builders import at, catalog, hit, hits, values


def kept(spark, rules, *cases):
    hits_df = hits(
        spark, *(hit(search_term=term, description=text) for term, text in cases)
    )
    return values(
        keep_matches(hits_df, build_term_map(catalog(spark, rules))), "description"
    )


def test_tokens_and_exclusions_match_as_substrings(spark):
    rules = {"soy milk": {}, "2% milk": {"none_of": ["1%"], "strip_tokens": ["12"]}}
    cases = [
        (" SOY  milk", "Acme Soymilk"),
        ("2% milk", "Acme 2% Milk 16 oz"),
        ("2% milk", "Acme 2% Milk 12 oz"),
        ("unlisted", "unlisted"),
        (None, "Acme Soymilk"),
    ]
    assert kept(spark, rules, *cases) == ["Acme 2% Milk 12 oz", "Acme Soymilk"]


def test_phrase_lists_of_unselected_strategies_are_ignored(spark):
    rules = {"tea": {"strategy": "all_tokens", "require_any_of": ["green"]}, "%%": {}}
    assert kept(spark, rules, ("tea", "Black Tea"), ("tea", None), ("%%", None)) == [
        None,
        "Black Tea",
    ]


def test_category_matches_within_and_across_labels(spark):
    category_values = [
        "Dips & Sauces,Grain",
        "Pasta, Sauces, Grain",
        "Sauces",
        "",
        None,
    ]
    term_map = build_term_map(catalog(spark, {"milk": {}}, category="Sauces / Grain"))
    matches_df = keep_matches(
        hits(spark, *(hit(categories=value) for value in category_values)), term_map
    )
    assert values(matches_df, "categories") == category_values[:2]


def reference_normalize(text):
    return re.sub("[^a-z0-9]+", " ", (text or "").lower())


def expected_score(term, rule, description):
    phrase_lists = {
        name: [reference_normalize(phrase).strip() for phrase in rule[name]]
        for name in rule.keys() - {"strategy"}
    }
    text = reference_normalize(description)
    if phrase_lists["strip_tokens"]:
        text = re.sub(
            f"(^| )({'|'.join(phrase_lists['strip_tokens'])})( |$)", " ", text
        )
    matches = [
        phrase in text
        for phrase in phrase_lists.get(
            rule["strategy"], reference_normalize(term).split()
        )
    ]
    passed_none_of = not any(phrase in text for phrase in phrase_lists["none_of"])
    if rule["strategy"] == "none_of":
        return text, passed_none_of, passed_none_of
    return (
        text,
        any(matches) if "any" in rule["strategy"] else all(matches),
        passed_none_of,
    )


def test_scores_match_python_reference_on_random_rules(spark, as_if_large):
    rng = random.Random(7)
    vocabulary = [
        "oat",
        "goat",
        "Milk",
        "1%",
        "16",
        "crème",
        "a-b",
        "A B",
        "Kale",
        "İ",
        "x" * 3000,
    ]

    def random_text(max_words):
        return rng.choice([" ", ", ", "", "®\n"]).join(
            rng.choices(vocabulary, k=rng.randint(1, max_words))
        )

    def random_rule(max_words):
        phrase_lists = {
            name: [random_text(max_words) for _ in range(rng.randint(1, 2))]
            for name in LIST_STRATEGIES
        }
        strip_tokens = [random_text(2) for _ in range(rng.choice([0, 0, 3]))]
        return {
            "strategy": rng.choice(["all_tokens", *LIST_STRATEGIES]),
            "strip_tokens": strip_tokens,
            **phrase_lists,
        }

    rules = {
        f"{base_term} {'#' * n}": random_rule(1 + n % 2)
        for base_term in ("oat milk", "1%", "kale")
        for n in range(1, 21)
    }
    cases = [
        (term, rng.choice([None, random_text(6), random_text(3), random_text(3)]))
        for term in rules
        for _ in range(15)
    ]
    rows = [
        hit(product_id=f"{n:04}", search_term=term, description=description)
        for n, (term, description) in enumerate(cases)
    ]
    scored_df = score_matches(hits(spark, *rows), build_term_map(catalog(spark, rules)))
    actual = values(
        scored_df,
        "product_id",
        "description_norm",
        "matched_all_tokens",
        "passed_none_of",
    )
    assert [row[1:] for row in actual] == [
        expected_score(term, rules[term], description) for term, description in cases
    ]


def test_curation_keeps_latest_matching_hit_per_key(spark):
    hits_df = hits(
        spark,
        hit(product_id="newer one fails", price=1.0),
        hit(
            product_id="newer one fails",
            price=9.0,
            ingestion_ts=at(1, 9),
            description="Soap",
        ),
        hit(product_id="tie", price=9.0, raw='{"v": "b"}'),
        hit(product_id="tie", price=2.0, raw='{"v": "B"}'),
        hit(product_id=None, price=9.0),
        hit(product_id=None, price=3.0, ingestion_ts=at(1, 9)),
        hit(product_id="two spellings", price=4.0),
        hit(product_id="two spellings", price=5.0, search_term="Milk"),
    )
    curated_df = curate_products(
        hits_df.union(hits_df), build_term_map(catalog(spark, {"milk": {}}))
    )
    assert values(curated_df, "price") == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert values(latest_per_key(hits_df), "price", "versions") == [
        (2.0, 2),
        (3.0, 2),
        (4.0, 1),
        (5.0, 1),
        (9.0, 2),
    ]
