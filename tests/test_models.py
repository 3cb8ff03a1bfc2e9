"""Tests for the ML models: holdout accuracy, data leakage and degenerate training data."""

import collections
import math
import statistics

import pytest
from pyspark.sql import functions as F

from shelfspark.jobs.quality import train_match_judge
from shelfspark.models.bucket_predictor import predict_missing_category
from shelfspark.models.match_judge import (
    MatchJudge,
    area_under_curve,
    rank_suspect_matches,
)
from shelfspark.models.price_estimator import estimate_missing_prices
from shelfspark.models.variants import product_variant_clusters
from shelfspark.plans.learning import queries
from shelfspark.plans.statements import build_statement
from tests.builders import at, day, make_df, hit, hits, values
from tests.comparing import assert_equals_sql


def make_reviews(spark, flip_last_week=False):
    cases = [(f"Brand{n} Milk", "PASS", 1) for n in range(20)] + [
        (f"Brand{n} Milk Soap", "FAIL", 13) for n in range(20)
    ]
    holdout_labels = ["PASS", "FAIL"] if flip_last_week else ["FAIL", "PASS"]
    cases += [
        ("New Milk Soap", holdout_labels[0], 14),
        ("NEW MILK", holdout_labels[1], 20),
        (None, holdout_labels[0], 20),
        ("?", "UNCLEAR", 20),
    ]
    return make_df(
        spark,
        "match_labels",
        [
            (n, "milk", text, "Dairy", label, at(day_number, 23))
            for n, (text, label, day_number) in enumerate(cases)
        ],
    )


def test_match_judge_meets_auc_threshold_on_holdout(spark, data_dir):
    scored_df = queries.learned_match_judge(spark, data_dir)
    assert_equals_sql(
        scored_df.select("label_id", "label"),
        data_dir,
        build_statement("held_out_reviews"),
    )
    assert area_under_curve(scored_df) >= 0.9


def test_holdout_labels_do_not_leak_into_match_judge_training(spark, tmp_path):
    scored_df, auc = train_match_judge(make_reviews(spark), tmp_path / "a")
    flipped_df, flipped_auc = train_match_judge(
        make_reviews(spark, flip_last_week=True), tmp_path / "b"
    )
    assert values(scored_df, "label_id", "predicted_label")[:2] == [
        (40, "FAIL"),
        (41, "PASS"),
    ]
    assert values(flipped_df, "pass_probability") == pytest.approx(
        values(scored_df, "pass_probability")
    )
    assert (auc, flipped_auc) == (1, 0)


def test_unreviewed_suspect_matches_are_ranked_first(spark, tmp_path):
    judge = MatchJudge.train(make_reviews(spark), tmp_path / "judge")
    names = ["Fresh Milk", "Fancy Milk Soap", "Brand3 Milk Soap", "Fancy Milk Soap"]
    ranked_df = rank_suspect_matches(
        hits(spark, *(hit(description=name) for name in names)),
        make_reviews(spark),
        judge,
    )
    assert values(ranked_df, "place", "description", "curated_rows") == [
        (1, "Fancy Milk Soap", 2),
        (2, "Fresh Milk", 1),
    ]


def test_match_judge_predicts_half_probability_without_training_data(spark, tmp_path):
    judge = MatchJudge.train(make_df(spark, "match_labels", []), tmp_path / "judge")
    assert values(judge.score(hits(spark, hit())), "pass_probability") == [
        pytest.approx(0.5)
    ]


def test_bucket_predictor_meets_accuracy_threshold_on_new_products(spark, data_dir):
    predictions_df = queries.predict_missing_category(spark, data_dir)
    assert_equals_sql(
        predictions_df.drop("predicted_bucket"),
        data_dir,
        build_statement("products_to_place"),
    )
    labeled_df = predictions_df.where(F.size("known_buckets") > 0)
    outcomes = values(labeled_df, "predicted_bucket", "known_buckets")
    assert statistics.mean(predicted in known for predicted, known in outcomes) >= 0.75


def test_bucket_predictor_trains_on_older_products_only(spark):
    bucket_categories_df = make_df(
        spark,
        "bucket_categories",
        [("cold", "Dairy"), ("hot", "tea"), ("new", "toys"), ("blank", "")],
    )
    products = [
        (1, "Acme Milk", "Dairy"),
        (1, "Best Milk", "Dairy"),
        (1, "Acme Tea", "Teas"),
        (1, "GREEN TEA", None),
        (9, "Robot", "Toys"),
    ]
    rows = [
        hit(
            snapshot_date=day(day_number),
            product_id=name,
            description=name,
            categories=category,
        )
        for day_number, name, category in products
    ]
    predictions_df = predict_missing_category(
        hits(spark, *rows, hit(description="")), bucket_categories_df
    )
    assert values(
        predictions_df, "product_id", "known_buckets", "predicted_bucket"
    ) == [
        ("GREEN TEA", [], "hot"),
        ("Robot", ["new"], "cold"),
    ]


def test_price_estimates_are_within_tolerance_for_each_history_type(spark, data_dir):
    estimates_df = queries.estimate_missing_prices(spark, data_dir)
    assert_equals_sql(
        estimates_df.drop("estimated_price"),
        data_dir,
        build_statement("prices_to_estimate"),
    )
    relative_errors = collections.defaultdict(list)
    for history, actual, estimate in values(
        estimates_df, "history", "actual_price", "estimated_price"
    ):
        assert 0 < estimate < math.inf
        if actual:
            relative_errors[history].append(abs(estimate / actual - 1))
    for history, tolerance in {"store": 0.05, "product": 0.2, "none": 0.3}.items():
        assert statistics.median(relative_errors[history]) <= tolerance


def test_price_estimates_ignore_recent_prices_and_outliers(spark):
    training_rows = [
        hit(snapshot_date=day(n), price=price)
        for n, price in enumerate([2.0, 2.0, 2.0, 200.0])
    ]
    recent_fields = [
        {"price": None},
        {"location_id": "new", "price": 50.0},
        {"product_id": "new", "description": None, "price": 70.0},
    ]
    estimates_df = estimate_missing_prices(
        hits(
            spark,
            *training_rows,
            *(hit(snapshot_date=day(20), **fields) for fields in recent_fields),
        )
    )
    assert values(estimates_df, "history", "actual_price") == [
        ("none", 70.0),
        ("product", 50.0),
        ("store", None),
    ]
    assert values(estimates_df, "estimated_price") == pytest.approx([2.0] * 3)


def test_clustering_recovers_and_names_synthetic_variants(spark):
    variant_specs = {
        "goat": ("1 qt", 6.0, 8),
        "oat": ("1 gal", 3.0, 6),
        "chocolate": ("8 fl oz", 1.0, 4),
    }
    rows = [
        hit(
            product_id=f"{variant} {n}",
            brand=f"Maker {n}",
            description=f"Maker {n} {variant} Milk",
            size=size,
            price=price + n / 50,
        )
        for variant, (size, price, count) in variant_specs.items()
        for n in range(count)
    ]
    edge_cases = [
        hit(product_id="goat 99", description="GOAT milk", price=None),
        hit(product_id=None),
        hit(search_term="oat milk"),
    ]
    singleton_row = hit(
        search_term="tea", description="Tea", size="assorted", price=0.0
    )
    buckets_df = make_df(
        spark, "term_buckets", [(0, "shelf", ["milk", "tea"], ["oat milk"])]
    )
    clusters_df = product_variant_clusters(
        hits(spark, *rows, *edge_cases, singleton_row), buckets_df
    )
    variants = values(
        clusters_df,
        "term",
        "variant_no",
        "variant_products",
        "suggested_term",
        "in_catalog",
    )
    assert collections.Counter(variants) == {
        ("milk", 1, 9, "goat milk", False): 9,
        ("milk", 2, 6, "oat milk", True): 6,
        ("milk", 3, 4, "chocolate milk", False): 4,
        ("tea", 1, 1, None, False): 1,
    }
