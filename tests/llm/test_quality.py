"""Tests for the quality classifier's features, boosted trees and held-out accuracy."""

import zlib

import numpy as np
import pytest

from shelfspark.llm import queries
from shelfspark.llm.boosting import fit_forest
from shelfspark.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    score_quality,
)
from tests.comparing import records
from tests.llm.corpora import collect_by_id, documents, table

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, data_dir):
    labels = collect_by_id(queries.read_table(spark, data_dir, "labels"))
    scored = records(queries.quality_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in scored
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scored)
    held_out = [row for row in scored if row["held_out"] and row["doc_id"] in labels]
    for quality in (0, 1):
        predictions = [
            row["predicted"]
            for row in held_out
            if labels[row["doc_id"]]["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_document_statistics_match_hand_computed_values():
    rows = document_statistics([b"", "Ée go!!\nÉe go!!\n\n12".encode(), b" "])
    actual = dict(zip(STATISTICS, rows[1]))
    expected = {
        "uppercase_share": 2 / 19,
        "symbol_share": 4 / 19,
        "doubled_character_share": 3 / 19,
        "words": 5,
        "distinct_1_gram_share": 3 / 5,
        "top_2_gram_share": 2 / 4,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not rows[0].any()


def test_forest_learns_interaction_and_matches_naive_traversal():
    rows = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(float)
    forest = fit_forest(
        rows[:2000], labels[:2000], trees=30, depth=3, learning_rate=0.3
    )
    probs = forest.probabilities(rows[2000:])
    assert ((probs > 0.5) == labels[2000:]).mean() > 0.95

    for row, prob in zip(rows[2000:2020], probs):
        log_odds = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert prob == pytest.approx(1 / (1 + np.exp(-log_odds)))


def brute_force_tree_predictions(rows, gradients, hessians, depth):
    """Return each row's leaf value from a tree fitted by exhaustive split search."""

    def node_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    splits = [column <= value for column in rows.T for value in np.unique(column)]
    splits = [
        left
        for left in splits
        if min(hessians[left].sum(), hessians[~left].sum()) >= 0.25
    ]
    left = max(
        splits, key=lambda mask: node_score(mask) + node_score(~mask), default=None
    )
    leaf_values = np.full(len(rows), -gradients.sum() / (hessians.sum() + 1))
    if (
        depth
        and left is not None
        and node_score(left) + node_score(~left) > node_score(left | ~left)
    ):
        for mask in (left, ~left):
            leaf_values[mask] = brute_force_tree_predictions(
                rows[mask], gradients[mask], hessians[mask], depth - 1
            )
    return leaf_values


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 12, (900, 4)).astype(float)
    labels = (
        rng.random(900) < 0.2 + 0.6 * ((rows[:, 0] > 4) ^ (rows[:, 2] > 7))
    ).astype(float)
    forest = fit_forest(rows, labels, trees=6, depth=3, learning_rate=0.5)

    log_odds = np.full(len(rows), forest.bias)
    for _ in range(6):
        probs = 1 / (1 + np.exp(-log_odds))
        log_odds += 0.5 * brute_force_tree_predictions(
            rows, probs - labels, probs * (1 - probs), 3
        )
    assert forest.probabilities(rows) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_handles_edge_case_documents_and_labels(spark):
    # The all-caps text is a synthetic spam example.
    good = "A calm and ordinary sentence."
    spam = "BUY!! NOW!! $$$"
    rows = [(doc_id, spam if doc_id % 2 else good) for doc_id in range(40)]
    rows += [rows[0], (None, good), (50, None), (51, ""), (52, f"{good}\n" * 40_000)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)]
    labels += [(0, 1), (1, 1), (2, None), (3, 7), (None, 0), (99, 0)]
    docs = documents(spark, rows)
    scored = records(
        score_quality(
            docs, fit_quality_model(docs, table(spark, LABELS_SCHEMA, labels))
        )
    )
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[None] > 0.7 > scores[1] and scores[50] == scores[51]


def test_score_defaults_to_one_half_without_labels(spark):
    forest = fit_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert not records(score_quality(documents(spark, []), forest))
    assert score_quality(documents(spark, [(1, "text")]), forest).first().score == 0.5
