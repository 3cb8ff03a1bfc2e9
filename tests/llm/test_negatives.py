"""Tests for hard-negative mining against a brute-force Python reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfspark.errors import SettingError
from shelfspark.llm.negatives import (
    bit_planes,
    inner_products,
    mine_hard_negatives,
    subset_sums,
)
from tests.comparing import records
from tests.llm.corpora import table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_negatives(rows, anchor_stride):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    for anchor, _, label in (row for row in rows if row[0] % anchor_stride == 0):
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(vectors[anchor], vectors[other_id])),
                other_id,
                other_label == label,
            )
            for other_id, _, other_label in rows
            if other_id != anchor
        )
        for positive_score, positive in [
            (-negated_score, other_id)
            for negated_score, other_id, same_label in ranked
            if same_label
        ][:5]:
            in_band = [
                (other_id, -negated_score)
                for negated_score, other_id, same_label in ranked
                if not same_label
                and 30 * positive_score <= -100 * negated_score <= 90 * positive_score
            ]
            for rank, (negative, score) in enumerate(in_band[:10], 1):
                yield anchor, positive, rank, negative, positive_score, score


def run_negative_mining(spark, rows, anchor_stride, **settings):
    embeddings = with_conflicting_columns(table(spark, SCHEMA, rows)).withColumn(
        "vector", lit(1)
    )
    negatives_df = mine_hard_negatives(
        embeddings, col("vec_id") % anchor_stride == 0, **settings
    )
    return sorted(tuple(row.values()) for row in records(negatives_df))


@pytest.mark.parametrize("bits", [1, 2, 9, 13, 17, 28])
def test_lookup_table_inner_products_are_exact(bits):
    rng = np.random.default_rng(bits)
    limit = 2 ** (bits - 1)
    anchors, candidates = (
        rng.integers(-limit, limit, (n_rows, 24)) for n_rows in (7, 2500)
    )
    anchors[0], candidates[0], candidates[1] = -limit, -limit, limit - 1
    scores = inner_products(subset_sums(anchors), bit_planes(candidates, bits))
    assert (scores == anchors @ candidates.T).all()


def test_matches_brute_force_with_blocks_ties_and_edge_cases(spark, as_if_large):
    rng = random.Random(4)
    # Coarsely quantized components produce many tied scores and many exactly on a band boundary.
    rows = [
        (
            vec_id,
            [rng.randrange(-2, 4) / 256 for _ in range(11)],
            rng.choice([0, 0, 0, 1, 2, 3]),
        )
        for vec_id in range(-30, 300)
    ]
    rows += [(vec_id, rows[30][1], vec_id % 3) for vec_id in range(300, 450)]
    rows += [
        (500, [], 1),
        (501, [0.0] * 11, 0),
        (510, [0.02], 2),
        (520, [0.01] * 5000, 3),
    ]
    rows += [
        (530, rows[0][1], 99),
        (540, [-1e-9, 40_000.0] * 5, 0),
        (541, [0.0, 0.006] * 5, 1),
    ]
    invalid_rows = [
        (600, None, 1),
        (610, [1.0, None], 1),
        (620, [math.nan], 1),
        (630, [math.inf], 1),
    ]
    invalid_rows += [
        (640, [1.0], None),
        (None, [1.0], 1),
        (650, [1e300], 1),
        (660, [1e9] * 11, 2),
    ]
    duplicate_id_rows = [rows[0], rows[40], (rows[50][0], [1.0] * 11, 7)]

    expected = sorted(brute_force_negatives(rows, 10))
    assert len(expected) > 1500
    all_rows = rows + invalid_rows + duplicate_id_rows
    assert (
        run_negative_mining(spark, all_rows, 10, block_rows=100, block_anchors=16)
        == expected
    )
    assert run_negative_mining(spark, all_rows, 10) == expected


def test_returns_empty_without_rows_anchors_or_other_labels(spark):
    single_label_rows = [(vec_id, [0.5, vec_id / 10], 1) for vec_id in range(1, 9)]
    assert (
        run_negative_mining(spark, [], 1)
        == run_negative_mining(spark, single_label_rows, 100)
        == run_negative_mining(spark, single_label_rows, 1)
        == []
    )
    with pytest.raises(SettingError):
        run_negative_mining(spark, [], 1, band=(0.9, 0.3))
