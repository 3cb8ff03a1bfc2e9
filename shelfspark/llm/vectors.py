"""Executor-side embedding operations: E8 lattice quantization and similarity search in tiles."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.arrays import merge_components, run_starts

LINKS_SCHEMA = "item long, links long, root long"

_BATCH_ROWS = 256


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize non-zero vectors of equal dimension into the rows of a float64 matrix."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_indices(keys: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return the row indices for each distinct integer key."""
    keys = keys.to_numpy()
    sorted_indices = np.argsort(keys, kind="stable")
    return np.split(sorted_indices, run_starts(keys[sorted_indices]))[1:]


def e8_neighbours() -> np.ndarray:
    """Return the 240 offsets from an E8 point to the points with adjacent Voronoi cells."""
    integer_offsets = [
        offset
        for offset in itertools.product((-1, 0, 1), repeat=8)
        if offset.count(0) == 6
    ]
    half_integer_offsets = [
        offset
        for offset in itertools.product((-0.5, 0.5), repeat=8)
        if sum(offset) % 2 == 0
    ]
    return np.array(integer_offsets + half_integer_offsets)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: the closer of its nearest in D8 and in D8 + 1/2."""
    integer_points = _nearest_d8(points)
    half_integer_points = _nearest_d8(points - 0.5) + 0.5
    is_integer_closer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer_points, half_integer_points)


def link_tiles(rows: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and component root of each row with similar rows in its ``tile``.

    A tile compares one ``block`` with itself if ``is_home`` is set, and two blocks otherwise. Pairs
    whose ``clans`` match at any index are skipped because they are handled elsewhere. Each link is
    weighted by the other row's ``copies``.
    """
    rows = rows.sort_by([("tile", "ascending"), ("block", "ascending")])
    by_dimension = group_indices(pc.list_value_length(rows["vector"]))
    return pa.concat_tables(
        _link_same_dimension(rows.take(indices), threshold) for indices in by_dimension
    )


def _link_same_dimension(rows: pa.Table, threshold: float) -> pa.Table:
    names = ("item", "copies", "tile", "block", "is_home")
    ids, copies, tiles, blocks, is_diagonal = (rows[name].to_numpy() for name in names)
    normalized = unit_vectors(rows["vector"])
    clusters = pc.list_flatten(rows["clans"]).to_numpy().reshape(len(rows), -1)
    link_counts = np.zeros_like(ids)
    roots = ids.copy()

    for start, stop in itertools.pairwise([*run_starts(tiles).tolist(), len(rows)]):
        tile = slice(start, stop)
        components = np.arange(stop - start)
        split_idx = (
            None
            if is_diagonal[start]
            else np.searchsorted(blocks[tile], blocks[start], "right")
        )
        for left_idx, right_idx in _similar_pairs(
            normalized[tile], split_idx, threshold
        ):
            for cluster_ids in clusters[tile].T:
                is_cross_cluster = cluster_ids[left_idx] != cluster_ids[right_idx]
                left_idx = left_idx[is_cross_cluster]
                right_idx = right_idx[is_cross_cluster]
            np.add.at(link_counts[tile], left_idx, copies[tile][right_idx])
            np.add.at(link_counts[tile], right_idx, copies[tile][left_idx])
            components = merge_components(components, left_idx, right_idx)
            roots[tile] = ids[tile][components]
    return pa.table({"item": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _similar_pairs(
    normalized: np.ndarray, split_idx: int | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of similar pairs across ``split_idx``, or among all rows if it is None."""
    left = normalized[:split_idx]
    for start in range(0, len(left), _BATCH_ROWS):
        right_start = start + 1 if split_idx is None else split_idx
        left_idx, right_idx = np.nonzero(
            left[start : start + _BATCH_ROWS] @ normalized[right_start:].T >= threshold
        )
        if (in_upper_triangle := left_idx + start < right_idx + right_start).any():
            yield left_idx[in_upper_triangle] + start, right_idx[
                in_upper_triangle
            ] + right_start


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each row to the nearest integer point with an even coordinate sum.

    If the sum is odd, the coordinate with the largest rounding error is rounded the other way.
    """
    nearest = np.rint(points)
    odd_rows = np.flatnonzero(nearest.sum(axis=1) % 2)
    errors = points[odd_rows] - nearest[odd_rows]
    max_error_idx = np.abs(errors).argmax(axis=1)
    nearest[odd_rows, max_error_idx] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_idx]
    )
    return nearest
