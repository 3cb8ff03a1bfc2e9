"""Hard negative mining for contrastive training, with exact scoring by the Four Russians method.

Vectors are quantized to integers. Each candidate is stored as bit planes, with eight dimensions per
byte. Each anchor gets one lookup table per eight dimensions, holding the sums of all 256 subsets of
those components. A table lookup on a candidate's byte then replaces eight multiplications, and
shifting and adding the per-plane sums gives the full inner product (Arlazarov et al., "On
Economical Construction of the Transitive Closure of a Directed Graph", 1970).

Anchors and candidates are hash-partitioned into blocks, and each task scores one anchor block
against one candidate block. Tasks emit only their top-k rows, so the full score matrix is never
shuffled. The first pass finds the positives, whose scores bound the negatives in the second pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrow_udf,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from shelfspark.errors import SettingError
from shelfspark.llm.arrays import expand_run_lengths, counts_to_offsets
from shelfspark.operators.common.ranking import first_per_key, top_per_key
from shelfspark.scratch import materialize_as_table, materialize_with_metrics

_LONG_RANGE = (-(2**63), 2**63 - 1)
# Inner products of vectors with squared norms below this limit cannot overflow a long.
_MAX_SQUARED_LENGTH = 2.0**62
# Scoring batch sizes, chosen to keep the lookup tables and sums in the CPU cache.
_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 1024
_RESULT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[float, float] = (0.3, 0.9),
    scale: int = 256,
    block_rows: int = 65_536,
    block_anchors: int = 4096,
) -> DataFrame:
    """Return the top rows with a different label in the score band of each anchor-positive pair.

    Each component x of an ``embedding`` is quantized to ``floor(scale * x)``. A row's score is its
    inner product with the anchor. Rows are ranked by descending score, with ties broken by the
    smaller ``vec_id``. The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is dropped if its id, ``label`` or vector is null, if a component is null or non-finite,
    or if the vector is so large that a score could overflow 64 bits. Shorter or empty vectors are
    zero-padded. Rows are deduplicated by id, keeping the first when ordered by label and vector.
    Identical vectors with different ids are all kept. Empty input returns no rows. Other columns
    are used only by ``is_anchor``.

    Args:
        is_anchor: a predicate that selects the anchor rows of ``embeddings``.
        positives: the number of top-scoring other rows with the anchor's label to use as positives.
        negatives: the maximum number of negatives returned per positive.
        band: the minimum and maximum score of a negative, as fractions of the positive's score.
            Rows above the band are likely mislabelled, and those below it are too easy.
        block_rows: the approximate number of candidates per task.
        block_anchors: the approximate number of anchors per task.
    """
    if min(positives, negatives, scale, block_rows, block_anchors) < 1:
        raise SettingError("counts, sizes and the scale must be 1 or more")
    if not 0 <= band[0] <= band[1] <= 1:
        raise SettingError("the band must be two ascending shares from 0 to 1")
    search = _Search.over(
        _quantize_embeddings(embeddings, is_anchor, scale), block_rows, block_anchors
    )

    unbounded = array(_band_struct(lit(0), lit(0), *map(lit, _LONG_RANGE)))
    positives_df = search.best(
        search.anchors.withColumn("bands", unbounded), positives, same_label=True
    )

    score = col("score")
    bounds = -_floor_fraction(-score, band[0]), _floor_fraction(score, band[1])
    bands_df = positives_df.groupBy("anchor_id").agg(
        collect_list(_band_struct(col("vec_id"), score, *bounds)).alias("bands")
    )
    return search.best(
        search.anchors.join(bands_df, "anchor_id"), negatives, same_label=False
    ).select(
        "anchor_id",
        "positive_id",
        col("place").alias("rank"),
        col("vec_id").alias("negative_id"),
        "positive_score",
        score.alias("negative_score"),
    )


def bit_planes(vectors: np.ndarray, num_planes: int) -> np.ndarray:
    """Pack integer vectors into two's complement bit planes, indexed by (row, plane, byte)."""
    plane_bits = (
        (vectors >> plane & 1).astype(np.uint8) for plane in range(num_planes)
    )
    return np.stack(
        [np.packbits(bits, axis=1, bitorder="little") for bits in plane_bits], axis=1
    )


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build subset-sum lookup tables, indexed by (group of eight dimensions, bitmask, anchor)."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    tables = np.zeros((len(groups), 1, len(anchors)), np.int64)
    for bit in range(8):
        tables = np.concatenate([tables, tables + groups[:, bit, None]], axis=1)
    return tables.astype(_smallest_int_dtype(np.abs(anchors).sum(axis=1).max()))


def inner_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute the (anchor, candidate) scores from :func:`subset_sums` and :func:`bit_planes`."""
    dtype = _smallest_int_dtype(int(np.iinfo(tables.dtype).max) << planes.shape[1])
    scores = np.empty((tables.shape[2], len(planes)), dtype)
    for start in range(0, len(planes), _CANDIDATES_AT_ONCE):
        batch = planes[start : start + _CANDIDATES_AT_ONCE]
        total = None
        for plane in batch.transpose(1, 2, 0)[::-1].astype(np.intp):
            sums = tables[0].take(plane[0], axis=0)
            for table, bitmasks in zip(tables[1:], plane[1:]):
                sums += table.take(bitmasks, axis=0)
            # The most significant plane holds the sign bits, so its weight is negative.
            total = -sums.astype(dtype) if total is None else (total << 1) + sums
        scores[:, start : start + len(batch)] = total.T
    return scores


@dataclass(frozen=True)
class _Search:
    """Materialized anchors and bit-packed candidates, with the number of blocks for each."""

    anchors: DataFrame
    candidates: DataFrame
    anchor_blocks: int
    row_blocks: int
    width: int

    @classmethod
    def over(cls, df: DataFrame, block_rows: int, block_anchors: int) -> "_Search":
        df, metrics = materialize_with_metrics(
            df,
            materialize_as_table,
            rows=count("*"),
            anchors=count_if("is_anchor"),
            dimensions=F.max(size("vector")),
            largest=F.max(greatest(array_max("vector"), -array_min("vector") - 1)),
        )
        width = 8 * math.ceil((metrics["dimensions"] or 1) / 8)
        num_planes = (metrics["largest"] or 0).bit_length() + 1

        def pack(vectors: pa.Array) -> pa.Array:
            packed = bit_planes(_to_padded_matrix(vectors, width), num_planes)
            return pa.array([row.tobytes() for row in packed], pa.binary())

        packed = arrow_udf(pack, "binary")("vector").alias("planes")
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        anchor_blocks = math.ceil(metrics["anchors"] / block_anchors) or 1
        return cls(
            df.where("is_anchor").select(
                col("vec_id").alias("anchor_id"), "label", "vector"
            ),
            materialize_as_table(df.select("vec_id", "label", packed)),
            anchor_blocks,
            math.ceil(max(metrics["rows"] / block_rows, parallelism / anchor_blocks)),
            width,
        )

    def best(self, anchors: DataFrame, limit: int, *, same_label: bool) -> DataFrame:
        """Return the top ``limit`` candidates per anchor and band, with their rank in ``place``."""
        width = self.width
        num_tiles = self.anchor_blocks * self.row_blocks
        first_tile = (
            pmod(xxhash64("anchor_id"), lit(self.anchor_blocks)) * self.row_blocks
        )
        anchor_tiles = sequence(first_tile, first_tile + self.row_blocks - 1)
        first_tile = pmod(xxhash64("vec_id"), lit(self.row_blocks))
        candidate_tiles = sequence(first_tile, lit(num_tiles - 1), lit(self.row_blocks))
        grouped_anchors, grouped_candidates = (
            df.withColumn("tile", explode(tile_ids.cast("array<int>")))
            .repartitionById(num_tiles, "tile")
            .groupBy("tile")
            for df, tile_ids in (
                (anchors, anchor_tiles),
                (self.candidates, candidate_tiles),
            )
        )
        tile_results = grouped_anchors.cogroup(grouped_candidates).applyInArrow(
            lambda left, right: _top_k_in_tile(left, right, width, limit, same_label),
            ", ".join(f"{name} long" for name in _RESULT_COLUMNS),
        )
        return top_per_key(
            tile_results, ["anchor_id", "positive_id"], [desc("score"), "vec_id"], limit
        )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows, quantize each embedding to an integer ``vector`` and deduplicate by id."""
    scaled = transform("embedding", lambda value: value.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, value: acc + value * value)
    # This also drops null or non-finite components, which make the norm null, infinite or NaN.
    valid_df = embeddings.where(squared_norm < _MAX_SQUARED_LENGTH)
    quantized_df = valid_df.where(
        col("vec_id").isNotNull() & col("label").isNotNull()
    ).select(
        col("vec_id").cast("long"),
        col("label").cast("string"),
        transform(scaled, lambda value: floor(value)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    return first_per_key(
        quantized_df, ["vec_id"], ["label", "vector", desc("is_anchor")]
    )


def _band_struct(*values: Column) -> Column:
    names = ("positive_id", "positive_score", "low", "high")
    return struct(
        *(value.cast("long").alias(name) for name, value in zip(names, values))
    )


def _floor_fraction(score: Column, fraction: float) -> Column:
    """Compute ``floor(fraction * score)`` without floating-point rounding error."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10**6).as_integer_ratio()
    )
    product = score.cast("decimal(19)") * numerator
    return call_function(
        "div", product - pmod(product, lit(denominator)), lit(denominator)
    )


def _top_k_in_tile(
    anchors: pa.Table, candidates: pa.Table, width: int, limit: int, same_label: bool
) -> pa.Table:
    """Return the top ``limit`` candidates per anchor and band within a single tile."""
    results = [np.empty((0, len(_RESULT_COLUMNS)), np.int64)]
    if len(anchors) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        anchor_ids = anchors["anchor_id"].to_numpy()
        bands = np.column_stack(pc.list_flatten(anchors["bands"]).flatten())
        offsets = counts_to_offsets(pc.list_value_length(anchors["bands"]).to_numpy())
        for anchor, indices, scores in _score_candidates(
            anchors, candidates, width, same_label
        ):
            for *positive, low, high in bands[
                offsets[anchor] : offsets[anchor + 1]
            ].tolist():
                top_k = _top_k_in_band(scores, low, high, limit)
                pair_columns = np.tile([anchor_ids[anchor], *positive], (len(top_k), 1))
                results.append(
                    np.column_stack([pair_columns, ids[indices[top_k]], scores[top_k]])
                )
    return pa.table(dict(zip(_RESULT_COLUMNS, np.concatenate(results).T)))


def _score_candidates(
    anchors: pa.Table, candidates: pa.Table, width: int, same_label: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's index with the indices and scores of its eligible candidates.

    With ``same_label``, these are the other rows with the anchor's label. Otherwise, they are the
    rows with a different label.
    """
    vectors = _to_padded_matrix(anchors["vector"], width)
    planes = np.frombuffer(b"".join(candidates["planes"].to_pylist()), np.uint8)
    planes = planes.reshape(len(candidates), -1, width // 8)
    ids = candidates["vec_id"].to_numpy()
    anchor_ids = anchors["anchor_id"].to_numpy()
    unique_labels = pc.unique(anchors["label"])
    anchor_labels, candidate_labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (anchors, candidates)
    )

    def iter_comparison_groups() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not same_label:
            yield np.arange(len(anchor_labels)), np.arange(len(candidate_labels))
            return
        for label in range(len(unique_labels)):
            yield np.flatnonzero(anchor_labels == label), np.flatnonzero(
                candidate_labels == label
            )

    for anchor_indices, candidate_indices in iter_comparison_groups():
        for batch in np.array_split(
            anchor_indices, math.ceil(len(anchor_indices) / _ANCHORS_AT_ONCE)
        ):
            scores = inner_products(
                subset_sums(vectors[batch]), planes[candidate_indices]
            )
            for anchor, anchor_scores in zip(batch, scores):
                mask = (
                    ids[candidate_indices] != anchor_ids[anchor]
                    if same_label
                    else candidate_labels != anchor_labels[anchor]
                )
                yield anchor, candidate_indices[mask], anchor_scores[mask]


def _top_k_in_band(scores: np.ndarray, low: int, high: int, limit: int) -> np.ndarray:
    """Return the indices of the top scores in ``[low, high]``, breaking ties by lowest index."""
    in_band = np.flatnonzero((scores >= low) & (scores <= high))
    if len(in_band) > limit:
        in_band = in_band[
            scores[in_band] >= np.partition(scores[in_band], -limit)[-limit]
        ]
    return in_band[np.argsort(-scores[in_band], kind="stable")[:limit]]


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to a zero-padded matrix with one row per vector."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[expand_run_lengths(pc.list_value_length(vectors).to_numpy())] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _smallest_int_dtype(magnitude: int) -> type:
    """Return the smallest of int16, int32 and int64 that fits ``magnitude``, or else int64.

    Intermediate sums beyond 64 bits wrap around, but the final result is still correct.
    """
    dtypes = (
        dtype for dtype in (np.int16, np.int32) if magnitude <= np.iinfo(dtype).max
    )
    return next(dtypes, np.int64)
