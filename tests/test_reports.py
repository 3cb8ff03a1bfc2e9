"""Tests for reports with no SQL equivalent: brute-force checks, error bounds and edge cases."""

import bisect
import collections
import json
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit

from shelfspark.operators.assortment import (
    approx_distinct_products,
    daily_product_sketches,
)
from shelfspark.operators.catalog import build_term_map
from shelfspark.operators.linking import link_listings_to_products
from shelfspark.operators.price_levels import chained_price_index, store_price_levels
from shelfspark.operators.price_reports import approx_price_quantiles
from shelfspark.operators.raw_quality import payload_drift
from shelfspark.operators.veto_words import suggest_veto_words
from shelfspark.plans import all_queries
from shelfspark.plans.statements import build_statement
from tests.builders import (
    at,
    catalog,
    day,
    make_df,
    hit,
    hits,
    make_scraper_record,
    values,
)
from tests.comparing import assert_equals_sql, sql_records

QUERIES = all_queries()


def fit_dense_store_levels(prices, group_by_store):
    """Fit store price levels by dense least squares, given a price list per (store, product)."""
    effects = sorted({(axis, key[axis]) for key in prices for axis in (0, 1)})
    design_matrix = np.array(
        [[key[axis] == name for axis, name in effects] for key in prices], float
    )
    log_medians = np.log([statistics.median(series) for series in prices.values()])
    coefficients = dict(zip(effects, np.linalg.lstsq(design_matrix, log_medians)[0]))
    group_coefficients = collections.defaultdict(list)
    for store, group in group_by_store.items():
        group_coefficients[group].append(coefficients[0, store])
    return {
        store: math.exp(coefficients[0, store] - np.mean(group_coefficients[group]))
        for store, group in group_by_store.items()
    }


def test_store_levels_match_dense_fit_for_chained_and_disconnected_stores(spark):
    rng = random.Random(5)
    assortments = {f"a{n}": [f"p{n + offset}" for offset in range(3)] for n in range(8)}
    assortments |= {
        "b0": ["q0", "q1", "q2"],
        "b1": ["q0", "q1"],
        "c0": ["sold nowhere else"],
    }
    prices = {
        (store, product): [rng.uniform(1, 9) for _ in range(rng.randint(1, 4))]
        for store, products in assortments.items()
        for product in products
    }
    rows = [
        hit(location_id=store, product_id=product, snapshot_date=day(n), price=price)
        for (store, product), series in prices.items()
        for n, price in enumerate(series)
    ]
    ignored = [hit(product_id=None), hit(price=None), hit(location_id="a0", price=0.0)]
    group_by_store = {store: f"{store[0]}0" for store in assortments}

    levels_df = store_price_levels(hits(spark, *rows, *ignored))
    expected_counts = [
        (store, group_by_store[store], len(products))
        for store, products in assortments.items()
    ]
    assert values(levels_df, "location_id", "group_id", "products") == expected_counts
    actual = dict(values(levels_df, "location_id", "price_level"))
    assert actual == pytest.approx(
        fit_dense_store_levels(prices, group_by_store), rel=1e-8
    )


def test_store_levels_match_dense_fit_on_sample_tables(spark, data_dir):
    prices = collections.defaultdict(list)
    for row in sql_records(data_dir, build_statement("daily_prices")):
        prices[row["location_id"], row["product_id"]].append(row["price"])
    levels_df = QUERIES["store_price_levels"](spark, data_dir)
    expected = fit_dense_store_levels(
        prices, dict(values(levels_df, "location_id", "group_id"))
    )
    assert dict(values(levels_df, "location_id", "price_level")) == pytest.approx(
        expected, rel=1e-8
    )


def test_stores_with_equal_prices_all_have_level_one(spark, as_if_large):
    hits_df = hits(spark, *(hit(location_id=store, price=0.7) for store in "abc"))
    assert values(store_price_levels(hits_df), "price_level") == [1.0, 1.0, 1.0]


def test_chained_index_ignores_product_churn(spark):
    prices = [
        (1, "a", 1.0),
        (1, "b", 5.0),
        (2, "a", 2.0),
        (4, "b", 9.0),
        (5, "b", 4.5),
        (5, "c", 99.0),
    ]
    hits_df = hits(
        spark,
        *(
            hit(snapshot_date=day(n), product_id=name, price=price)
            for n, name, price in prices
        ),
    )
    index_df = chained_price_index(hits_df.withColumn("bucket_key", lit("shelf")))
    actual = [
        row[1:] for row in values(index_df, "snapshot_date", "pairs", "price_index")
    ]
    assert actual == [
        pytest.approx(expected) for expected in [(0, 100), (1, 200), (0, 200), (1, 100)]
    ]


def greedy_vetoes(term, cases):
    candidates = sorted(
        {
            word
            for text, label in cases
            if label == "FAIL"
            for word in text.split()
            if len(word) >= 3
        }
    )
    for rank in range(1, 6):
        blocked = {
            word: collections.Counter(label for text, label in cases if word in text)
            for word in candidates
        }
        word = max(
            candidates,
            key=lambda word: blocked[word]["FAIL"] - blocked[word]["PASS"],
            default=None,
        )
        if word is None or blocked[word]["FAIL"] <= blocked[word]["PASS"]:
            return
        cases = [(text, label) for text, label in cases if word not in text]
        remaining_fails = sum(label == "FAIL" for _, label in cases)
        yield term, rank, word, blocked[word]["FAIL"], blocked[word][
            "PASS"
        ], remaining_fails


def test_veto_words_match_reference_greedy_search(spark):
    rng = random.Random(6)
    words = [
        "oat",
        "goat",
        "goatee",
        "soap",
        "soapy",
        "of",
        "bar",
        "barley",
        "kit",
        "mix",
        "jug",
        "tin",
        "mug",
    ]
    cases = {
        "#"
        * n: {
            " ".join(rng.sample(words, rng.randint(0, 2))): rng.choice(
                ["PASS", *["FAIL"] * (n - 1)]
            )
            for _ in range(60)
        }
        for n in range(1, 7)
    }
    reviews = [
        (term, text or None, "Dairy", label, at(2))
        for term in cases
        for text, label in cases[term].items()
    ]
    superseded = [(*review[:3], "FAIL", at(1)) for review in reviews]
    ignored = [
        ("#", "wrong shelf", "Toys", "FAIL", at(2)),
        ("#", "in doubt", "Dairy", "UNCLEAR", at(2)),
    ]
    labels_df = make_df(
        spark,
        "match_labels",
        [(n, *review) for n, review in enumerate(reviews + superseded + ignored)],
    )

    suggestions_df = suggest_veto_words(
        labels_df, build_term_map(catalog(spark, dict.fromkeys(cases, {})))
    )
    expected = [
        veto
        for term in cases
        for veto in greedy_vetoes(term, list(cases[term].items()))
    ]
    assert max(veto[1] for veto in expected) == 5
    assert values(suggestions_df, *suggestions_df.columns) == expected


def test_veto_words_match_reference_greedy_search_on_sample_tables(spark, data_dir):
    cases = collections.defaultdict(list)
    for case in sql_records(
        data_dir, f"FROM ({build_statement('scored_cases')}) WHERE kept"
    ):
        cases[case["term"]].append((case["description_norm"], case["label"]))
    suggestions_df = QUERIES["suggest_veto_words"](spark, data_dir)
    expected = sorted(
        veto for term in cases for veto in greedy_vetoes(term, cases[term])
    )
    assert values(suggestions_df, *suggestions_df.columns) == expected != []


def test_every_linkable_name_gets_its_best_similarity(spark, data_dir):
    linked_df = QUERIES["link_listings_to_products"](spark, data_dir)
    similarities_df = linked_df.select("product_name", "similarity")
    assert_equals_sql(similarities_df, data_dir, build_statement("best_similarities"))


def test_listings_link_regardless_of_case_order_and_punctuation(spark):
    names = ["MILK, oat: Acme!", "a b c d e f g", "a b c d e f", "®", None, "orphan"]
    listings_df = make_df(
        spark,
        "scraper_records",
        [make_scraper_record(n, {"name": name}) for n, name in enumerate(names * 2)],
    )
    descriptions = [
        ("2", "Acme Oat Milk"),
        ("1", "acme oat oat milk"),
        ("3", "a b c d e f g h i j"),
        (None, "orphan"),
        ("4", None),
    ]
    products_df = hits(
        spark,
        *(hit(product_id=product, description=text) for product, text in descriptions),
    )
    links = values(
        link_listings_to_products(listings_df, products_df),
        "product_name",
        "product_id",
        "similarity",
    )
    assert links == [(names[0], "1", 1.0), (names[1], "3", 0.7)]


def test_stored_sketch_counts_are_exact_at_low_cardinality(spark, data_dir):
    expected_sql = build_statement("weekly_products")
    assert_equals_sql(
        QUERIES["approx_distinct_products"](spark, data_dir), data_dir, expected_sql
    )


def test_high_cardinality_counts_are_within_tolerance_and_ignore_duplicates(spark):
    hits_df = spark.range(200_000).select(
        lit("milk").alias("search_term"),
        date_add(lit(day(3)), (col("id") % 2).cast("int")).alias("snapshot_date"),
        col("id").cast("string").alias("product_id"),
    )
    counts, counts_with_duplicates = (
        values(approx_distinct_products(daily_product_sketches(df)), "products")
        for df in (hits_df, hits_df.union(hits_df).repartition(3))
    )
    assert counts == counts_with_duplicates == [pytest.approx(200_000, rel=0.03)] * 2


def test_price_quantiles_are_observed_prices_within_one_percent_rank_error(spark):
    rng = random.Random(8)
    prices = {
        "one": [3.0],
        "spread": sorted(rng.lognormvariate(0, 1) for _ in range(20_000)),
    }
    rows = [
        hit(search_term=term, price=price)
        for term in prices
        for price in [*prices[term], 0.0, None]
    ]
    quantiles_df = approx_price_quantiles(hits(spark, *rows).repartition(8))
    for term, offers, *estimates in values(
        quantiles_df, "term", "offers", "p10", "p50", "p90"
    ):
        assert offers == len(prices[term])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            rank = bisect.bisect_left(prices[term], estimate)
            assert prices[term][rank] == estimate
            assert abs(rank - quantile * offers) <= 0.01 * offers + 1


def test_price_quantiles_cover_every_term_and_week(spark, data_dir):
    groups_df = QUERIES["approx_price_quantiles"](spark, data_dir).drop(
        "p10", "p50", "p90"
    )
    assert_equals_sql(groups_df, data_dir, build_statement("weekly_offers"))


def test_random_sample_has_expected_size_per_stratum(spark, data_dir):
    strata = QUERIES["random_audit_sample"](spark, data_dir).groupBy(
        "term", "population", "weight"
    )
    assert_equals_sql(strata.count(), data_dir, build_statement("sample_sizes"))


def iter_json_paths(value, path=None):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    if path is not None:
        yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_json_paths(
                member, name if path is None else f"{path}.{name}"
            )
    elif isinstance(value, list):
        for element in value:
            yield from iter_json_paths(element, f"{path}[]")


def test_payload_drift_ignores_json_syntax_inside_strings(spark):
    payloads = [
        {},
        {
            "a": '{"b": 1}',
            "n": "0",
            "t": "true",
            "q": 'say "x": \\',
            "long": '\\"' * 20_000,
        },
        {
            "a": {"b": -1.5e-30},
            "n": 0,
            "t": False,
            'odd "key" 7-up\\': None,
            "": {"é": ""},
        },
        {"a": [[1, 2], ["x", ":", None], [], {"b": [{"c": {"d": [True]}}]}]},
    ]
    json_strings = [
        json.dumps(payload, indent=indent)
        for payload in payloads
        for indent in (None, 1)
    ]
    expected = collections.Counter(
        typed_path
        for payload in payloads * 2
        for typed_path in set(iter_json_paths(payload))
    )
    drift_df = payload_drift(hits(spark, *(hit(raw=text) for text in json_strings)))
    assert values(drift_df, "path", "json_type", "share") == sorted(
        (*typed_path, count / 8) for typed_path, count in expected.items()
    )
