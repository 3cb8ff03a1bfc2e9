"""Near-duplicate detection for embeddings using E8 lattice locality-sensitive hashing (LSH).

Each hash table randomly projects a unit vector to a few eight-dimensional blocks and quantizes
each block to its nearest E8 point (Jégou et al., "Query-Adaptive Locality Sensitive Hashing",
2008). The vector is assigned to that cell and to its closest neighbouring cells (multi-probe LSH).
Vectors that share a cell are candidate pairs, which are verified by cosine similarity in tiles.

This handles vectors with few neighbours. Vectors in dense clusters are centred and rehashed by
:mod:`~shelfspark.llm.crowds`.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    forall,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from shelfspark.errors import SettingError
from shelfspark.llm import tiles
from shelfspark.llm.arrays import mix
from shelfspark.llm.crowds import DenseClusterLinker
from shelfspark.llm.frames import get_shuffle_partitions
from shelfspark.llm.vectors import (
    LINKS_SCHEMA,
    e8_neighbours,
    link_tiles,
    nearest_e8,
    group_indices,
    unit_vectors,
)
from shelfspark.operators.common.components import component_roots
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.scratch import (
    prepare_lookup,
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)

# Lattice scale, as a multiple of the distance between two vectors at the similarity threshold.
_CELL_SCALE = 5.9
# Each additional eight-dimensional block reduces random collisions by about this factor.
_GAIN_PER_LATTICE = 60
_PROBES_PER_LATTICE = 2
# A vector belongs to a dense cluster if it collides with more than about this many others.
_DENSE_CELL_THRESHOLD = 16
# Small tiles are sent to tasks in bundles. One bundle is added per this many candidate vectors.
_VECTORS_PER_BUNDLE = 2048


def embedding_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.99,
    block_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicates and return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is
    at least ``threshold``. The smallest id in each connected component is its ``component_id`` and
    is the one kept.

    Null, empty and zero vectors, vectors with null or non-finite elements, and rows with a null id
    are never linked. Vectors of different dimensions are never linked to each other. Rows that
    share an id are deduplicated to one, preferring linkable rows and breaking ties by hash.
    Identical vectors are linked. Other columns are not read. Empty input returns an empty DataFrame.

    Args:
        within: a column that must be equal and not null in linked rows.
        recall: the target recall for pairs exactly at the threshold; more similar pairs have
            higher recall. Determines the number of hash tables.
        block_size: approximate number of vectors per block in a dense cluster, where a task
            compares one block against another.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1:
        raise SettingError("the threshold and the recall must lie between 0 and 1")
    prepared_df = tiles.with_representative(
        _prepare_embeddings(embeddings, within), "vec_id"
    )
    is_representative = col("fingerprint").isNotNull() & (col("vec_id") == col("item"))
    vectors_df = prepared_df.where(is_representative).select(
        "item", "space", "copies", "vector"
    )

    max_space_size = vectors_df.groupBy("space").count().agg(F.max("count")).first()[0]
    hasher = LatticeHasher(threshold, recall, max_space_size or 1, seed)
    buckets_df = vectors_df.mapInArrow(hasher.enter_cells, "bucket long, item long")
    members_df = tiles.filter_shared_buckets(buckets_df.withColumn("weight", lit(1)))
    items_df, metrics = materialize_with_metrics(
        _assign_blocks(members_df), items=count("*"), crowded=count_if("crowded")
    )

    bundle_id = pmod(
        "tile",
        metrics["items"] // _VECTORS_PER_BUNDLE + get_shuffle_partitions(items_df),
    )
    bundles = vectors_df.join(
        prepare_lookup(_build_sparse_tiles(members_df, items_df)), "item"
    ).groupBy(bundle_id)
    links_df = bundles.applyInArrow(
        lambda bundle: link_tiles(bundle, threshold), LINKS_SCHEMA
    )
    if metrics["crowded"]:
        dense_ids_df = prepare_lookup(items_df.where("crowded").select("item"))
        dense_df = materialize_as_table(vectors_df.join(dense_ids_df, "item"))
        links_df = links_df.union(
            DenseClusterLinker(threshold, recall, block_size, seed).links(dense_df)
        )
    links_df = materialize(links_df)

    link_counts_df = links_df.groupBy("item").agg(F.sum("links").alias("links"))
    edge_cols = greatest("item", "root").alias("high"), least("item", "root").alias(
        "low"
    )
    roots_df = component_roots(links_df.select(*edge_cols))
    components_df = (
        prepared_df.join(prepare_lookup(link_counts_df), "item", "left")
        .join(roots_df, col("item") == col("node"), "left")
        .select(
            "vec_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("least", "item").alias("component_id"),
        )
    )
    null_ids_df = embeddings.where(col("vec_id").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id"))
    return components_df.union(null_ids_df).withColumn("kept", is_kept)


def _prepare_embeddings(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Deduplicate embeddings by id and materialize the result.

    Linkable rows get a ``fingerprint`` and are only compared within the same ``space``.
    """
    vector = col("embedding")
    group_key = col(within) if within else lit(0)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_linkable = (
        is_finite & exists(vector, lambda value: value != 0) & group_key.isNotNull()
    )
    digest = struct(
        *(xxhash64(lit(salt), group_key, vector).alias(salt) for salt in "ab")
    )
    fingerprinted_df = embeddings.where(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        xxhash64(group_key, size(vector)).alias("space"),
        when(is_linkable, digest).alias("fingerprint"),
        vector.alias("vector"),
    )
    order_by = [col("fingerprint").asc_nulls_last()]
    return materialize_as_table(first_per_key(fingerprinted_df, ["vec_id"], order_by))


def _assign_blocks(members_df: DataFrame) -> DataFrame:
    """Set each item's ``block`` to the smallest id in its buckets; flag dense items ``crowded``."""
    approx_neighbours = greatest(F.max("bucket_size"), count_distinct("first_item"))
    return members_df.groupBy("item").agg(
        F.min("first_item").alias("block"),
        (approx_neighbours > _DENSE_CELL_THRESHOLD).alias("crowded"),
    )


def _build_sparse_tiles(members_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Build tiles that compare each pair sharing a bucket once, unless both are ``crowded``."""
    small_buckets_df = members_df.where(col("bucket_size") <= _DENSE_CELL_THRESHOLD)
    bucket_items_df = small_buckets_df.select("bucket", "item").join(items_df, "item")
    bucket_blocks_df = bucket_items_df.groupBy(
        "bucket", col("block").alias("host")
    ).agg(count("*").alias("present"), bool_and("crowded").alias("all_crowded"))
    return (
        bucket_items_df.join(bucket_blocks_df, "bucket")
        .where("(block != host OR present > 1) AND NOT (crowded AND all_crowded)")
        .select(
            *("item", "block", "crowded"),
            xxhash64(least("block", "host"), greatest("block", "host")).alias("tile"),
            (col("block") == col("host")).alias("is_home"),
        )
        .distinct()
        .withColumn("clans", array(xxhash64(when(~col("crowded"), col("item")))))
    )


class LatticeHasher:
    """E8 LSH tables sized for a similarity threshold, target recall and comparable vector count.

    Hash length grows logarithmically with the vector count, so that each vector collides with fewer
    than one unrelated vector on average. The number of tables is estimated by simulating one table.
    """

    def __init__(
        self, threshold: float, recall: float, num_vectors: int, seed: int
    ) -> None:
        self._seed = seed
        self._unit = _CELL_SCALE * math.sqrt(2 - 2 * threshold)
        self._neighbours = e8_neighbours()
        self.lattices = max(3, math.ceil(math.log(6 * num_vectors, _GAIN_PER_LATTICE)))

        rng = np.random.default_rng(seed)
        self._place_values = rng.integers(0, 2**63, (self.lattices, 8)) | 1
        points = rng.uniform(0, 2, (4096, self.lattices * 8))
        perturbed_points = points + rng.normal(0, 1 / _CELL_SCALE, points.shape)
        collisions = (
            self.cells(points)[:, :, None] == self.cells(perturbed_points)[:, None, :]
        )
        self.tables = math.ceil(
            math.log(1 - recall) / math.log(1 - collisions.any(axis=(1, 2)).mean())
        )

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return hashes of each projected point's cell and of the neighbouring cells it probes."""
        cell_hashes, probe_offsets = np.zeros(len(points), np.int64), []
        for block, hash_coeffs in zip(
            np.hsplit(points, self.lattices), self._place_values
        ):
            nearest = nearest_e8(block)
            cell_hashes += (2 * nearest).astype(np.int64) @ hash_coeffs
            neighbour_offsets = (2 * self._neighbours).astype(np.int64) @ hash_coeffs
            probe_scores = (block - nearest) @ self._neighbours.T
            for _ in range(_PROBES_PER_LATTICE):
                closest = probe_scores.argmax(axis=1)
                probe_scores[np.arange(len(points)), closest] = -np.inf
                probe_offsets.append(neighbour_offsets[closest])
        return np.stack(
            [cell_hashes, *(cell_hashes + offset for offset in probe_offsets)], axis=1
        )

    def enter_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit a (``bucket``, ``item``) row for every cell a vector hashes to in each table."""
        for batch in batches:
            for rows in map(
                batch.take, group_indices(pc.list_value_length(batch["vector"]))
            ):
                vectors = unit_vectors(rows["vector"])
                spaces = rows["space"].to_numpy()
                for table_index in range(self.tables):
                    cells = self.cells(self._project(vectors, table_index))
                    buckets = (mix(cells) ^ mix(spaces + table_index)[:, None]).view(
                        np.int64
                    )
                    ids = np.repeat(rows["item"].to_numpy(), cells.shape[1])
                    yield pa.record_batch({"bucket": buckets.ravel(), "item": ids})

    def _project(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        rng = np.random.default_rng([self._seed, table_index + 1])
        projection_matrix = rng.normal(size=(vectors.shape[1], self.lattices * 8))
        return vectors @ projection_matrix / self._unit + rng.uniform(
            0, 2, self.lattices * 8
        )
