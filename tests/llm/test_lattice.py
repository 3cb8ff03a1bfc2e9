"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np

from shelfspark.llm import queries
from shelfspark.llm.lattice import embedding_duplicates
from shelfspark.llm.vectors import e8_neighbours, link_tiles, nearest_e8
from tests.comparing import records
from tests.llm.corpora import (
    collect_by_id,
    connected_components,
    table,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = nearest_e8(points)
    offsets = e8_neighbours()
    assert offsets.shape == (240, 8) and ((offsets**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ offsets.T <= 1 + 1e-9).all()


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(1000, 64)))
    perturbed = [
        *make_vectors_at_cosine(rng, originals[:500], 0.9301),
        *make_vectors_at_cosine(rng, originals[500:], 0.9299),
    ]
    rows = [
        (vec_id, (vector * (1 + vec_id)).tolist(), 1)
        for vec_id, vector in enumerate([*originals, *perturbed])
    ]
    result = collect_by_id(
        embedding_duplicates(table(spark, SCHEMA, rows), within="label"), "vec_id"
    )
    assert sum(result[vec_id]["n_links"] for vec_id in range(500)) >= 0.97 * 500
    assert not any(result[vec_id]["n_links"] for vec_id in range(500, 1000))


def test_large_clusters_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(2)
    centre = np.tile(unit(rng.normal(size=32)), (60, 1))
    perturbed = [
        make_vectors_at_cosine(rng, centre, cosine) for cosine in (0.999, 0.99, 0.965)
    ]
    vectors = np.concatenate([centre, *perturbed, unit(rng.normal(size=(60, 32)))])
    vectors = rng.permutation(vectors)
    labels = rng.choice(2, 300, p=(0.9, 0.1))
    rows = list(zip(range(300), vectors.tolist(), labels.tolist()))
    invalid = [
        None,
        [],
        [0.0] * 32,
        [None] + [1.0] * 31,
        [math.nan] * 32,
        [math.inf] + [1.0] * 31,
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(invalid + invalid)]
    valid = centre[0].tolist()
    rows += [
        (2000, valid, None),
        (2001, valid, None),
        (2002, valid[:31], 0),
        (None, valid, 0),
    ]
    rows += [rows[0], (1, None, 0)]

    embeddings = with_conflicting_columns(table(spark, SCHEMA, rows))
    settings = {"within": "label", "recall": 1 - 1e-7, "block_size": 32}
    result = records(embedding_duplicates(embeddings, **settings))

    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    component_ids = connected_components(range(300), np.argwhere(adjacency).tolist())
    expected = {vec_id: (0, vec_id, True) for vec_id, _, _ in rows}
    expected |= {
        i: (adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(300)
    }
    assert len(result) == len(expected)
    assert {
        vec_id: tuple(rest) for vec_id, *rest in (row.values() for row in result)
    } == expected


def test_cost_scales_near_linearly_for_anisotropic_embeddings(spark, monkeypatch):
    tile_row_count = spark.sparkContext.accumulator(0)
    totals = []

    def link_tiles_spy(rows, threshold):
        tile_row_count.add(len(rows))
        return link_tiles(rows, threshold)

    for module in ("lattice", "crowds"):
        monkeypatch.setattr(f"shelfspark.llm.{module}.link_tiles", link_tiles_spy)
    rng = np.random.default_rng(3)
    for n_vectors in (2000, 4000):
        # Cosine is about 0.7 for unrelated pairs and just above threshold for 300 injected pairs.
        residuals = unit(rng.normal(size=(n_vectors - 300, 63)))
        residuals = np.concatenate(
            [
                residuals,
                make_vectors_at_cosine(rng, residuals[:300], (0.9301 - 0.7) / 0.3),
            ]
        )
        vectors = np.column_stack(
            [np.full(n_vectors, math.sqrt(0.7)), math.sqrt(0.3) * residuals]
        )
        rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
        result = collect_by_id(
            embedding_duplicates(table(spark, SCHEMA, rows), block_size=40), "vec_id"
        )
        n_links = np.array([result[vec_id]["n_links"] for vec_id in range(n_vectors)])
        n_true_links = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
        assert (
            n_links <= n_true_links
        ).all() and n_links.sum() >= 0.97 * n_true_links.sum() > 0
        totals.append(tile_row_count.value - sum(totals))
    assert totals[1] < 2.3 * totals[0] < 2.3 * 40 * 2000


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(table(spark, SCHEMA, [])).count() == 0


def test_query_finds_duplicates_injected_into_sample_data(spark, data_dir, tmp_path):
    rng = np.random.default_rng(5)
    sample_rows = records(queries.read_table(spark, data_dir, "embeddings"))
    vectors = unit(np.array([row["embedding"] for row in sample_rows]))
    labels = np.array([row["label"] for row in sample_rows])
    neighbours = make_vectors_at_cosine(rng, vectors[:60], 0.96)
    injected = [
        neighbours,
        make_vectors_at_cosine(rng, neighbours, 0.96),
        make_vectors_at_cosine(rng, vectors[:60], 0.92),
        vectors[:60],
    ]
    vectors = np.concatenate([vectors, *injected])
    labels = np.concatenate([labels, *[labels[:60]] * 3, labels[:60] + 1])
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    table(spark, SCHEMA, rows).write.parquet(str(tmp_path / "embeddings.parquet"))

    result_df = queries.embedding_dedup(spark, str(tmp_path))
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert sorted(tuple(row.values()) for row in records(result_df)) == expected
