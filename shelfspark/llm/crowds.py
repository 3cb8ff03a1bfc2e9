"""Link similar embeddings in oversized lattice cells, such as those sharing a common direction.

Each dense cluster is mean-centred and rehashed. A vector's residual is randomly projected to eight
dimensions and quantized to the nearest of the 240 shortest E8 vectors. This hash depends only on
the direction from the centroid, and those directions are well spread out. A sample of each cluster
estimates the collision rate of unrelated pairs. The hash tables are then sized so that even the
worst-case pair at the similarity threshold is found with the target recall.

Three cases are handled exactly instead: vectors too close to the centroid for their direction to
be informative, clusters where hashing would shuffle more vectors than blockwise comparison, and
the *cores* of tight groups, whose members are known to be linked without pairwise comparison.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shelfspark.llm.frames import bounded_sample
from shelfspark.llm.vectors import (
    LINKS_SCHEMA,
    e8_neighbours,
    link_tiles,
    group_indices,
    unit_vectors,
)
from shelfspark.operators.common.ranking import top_per_key
from shelfspark.scratch import prepare_lookup, materialize, materialize_as_table

# Number of vectors sampled to find the centroids of tight groups.
_CENTROID_SAMPLE_SIZE = 1024
_MIN_CENTROID_SUPPORT = 4
# Per-cluster sample size and parameter grid for planning the hash tables.
_PLAN_SAMPLE_SIZE = 512
_INNER_FRACTIONS = (0.002, 0.01, 0.05)
_LATTICE_COUNTS = range(1, 6)
_PLAN_SCHEMA = (
    "space long, centre array<double>, inner double, lattices long, tables long"
)
# Sentinel ids for the "side" column: vectors outside any core, and hashed vectors.
_LOOSE, _HASHED = -(2**63), 1 - 2**63


@dataclass(frozen=True)
class DenseClusterLinker:
    """The settings of :func:`~shelfspark.llm.lattice.embedding_duplicates`, applied to crowds."""

    threshold: float
    recall: float
    block_size: int
    seed: int = 0

    def links(self, embeddings: DataFrame) -> DataFrame:
        """Return rows of ``item``, a partial count of its ``links``, and a connected ``root``.

        Args:
            embeddings: materialized rows of ``item``, ``space``, ``copies`` and ``vector``.
        """
        sizes = embeddings.groupBy("space").agg(count("*").alias("size"))
        large_spaces = prepare_lookup(sizes.where(col("size") > self.block_size))
        if large_spaces.isEmpty():
            empty_cols = {
                "core": lit(None).cast("long"),
                "codes": array().cast("array<long>"),
            }
            return self._compare(embeddings.withColumns(empty_cols))
        cores = _find_cluster_cores(embeddings, self.threshold)
        embeddings = embeddings.join(
            cores.select("item", col("root").alias("core")), "item", "left"
        )
        return self._compare(
            materialize_as_table(self._with_codes(embeddings, large_spaces))
        ).union(cores)

    def tiles(self, encoded: DataFrame) -> DataFrame:
        """Replicate each vector into one row per comparison tile it is assigned to.

        Besides its cell in each hash table, every vector goes to one cluster-wide cell. There, all
        hashed vectors share a ``side``, as the members of a core do in any cell. Pairs within a
        side are not compared, unless that side is ``_LOOSE``.
        """
        is_hashed = size("codes") > 0
        side = coalesce("core", lit(_LOOSE))
        table = col("table")
        in_table = col("table") >= 0
        previous_codes = when(in_table, F.slice("codes", 1, table)).otherwise(
            array(when(is_hashed, _HASHED).otherwise(col("item")))
        )
        entries = encoded.withColumn(
            "table", explode(sequence(lit(-1), size("codes") - 1))
        )
        entries = entries.select(
            "item",
            "copies",
            "vector",
            xxhash64("space", table, get("codes", table)).alias("cell"),
            when(is_hashed & ~in_table, _HASHED).otherwise(side).alias("side"),
            array_prepend(previous_codes, coalesce("core", "item")).alias("clans"),
        )
        block_counts = (
            entries.groupBy("cell", "side")
            .agg(ceil(count("*") / self.block_size).alias("parts"))
            .groupBy("cell")
            .agg(map_from_entries(collect_list(struct("side", "parts"))).alias("sides"))
        )
        block = xxhash64("side", pmod(xxhash64("item"), col("sides")[col("side")]))
        target_block = xxhash64("host_side", "host_part")
        return (
            entries.join(prepare_lookup(block_counts), "cell")
            .select("*", explode("sides").alias("host_side", "host_parts"))
            .where((col("side") == _LOOSE) | (col("side") != col("host_side")))
            .withColumn("host_part", explode(sequence(lit(0), col("host_parts") - 1)))
            .select(
                *("item", "copies", "vector", "clans"),
                xxhash64(
                    "cell", least(block, target_block), greatest(block, target_block)
                ).alias("tile"),
                block.alias("block"),
                (block == target_block).alias("is_home"),
            )
        )

    def _compare(self, encoded: DataFrame) -> DataFrame:
        by_tile = self.tiles(encoded).groupBy("tile")
        return by_tile.applyInArrow(
            lambda tile: link_tiles(tile, self.threshold), LINKS_SCHEMA
        )

    def _with_codes(self, embeddings: DataFrame, large_spaces: DataFrame) -> DataFrame:
        """Add ``codes``, each vector's cell in every hash table. Empty for unhashed vectors."""
        curve = _collision_probability_curve()
        with_sizes = embeddings.join(large_spaces, "space")
        sample = top_per_key(
            with_sizes, ["space"], [xxhash64("item")], _PLAN_SAMPLE_SIZE
        )
        plans = sample.groupBy("space").applyInArrow(
            lambda group: self._plan(group, curve), _PLAN_SCHEMA
        )

        def encode(rows: pa.Array) -> pa.Array:
            return self._encode(pa.RecordBatch.from_struct_array(rows))

        codes = arrow_udf(encode, "array<long>")(struct("vector", *plans.columns))
        with_plans = embeddings.join(prepare_lookup(plans), "space", "left")
        return with_plans.select(*embeddings.columns, codes.alias("codes"))

    def _plan(self, sample: pa.Table, curve: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        """Return the hashing plan with the least replication; empty if blockwise comparison is best."""
        unit_vecs = unit_vectors(sample.sort_by("item")["vector"])
        num_blocks = sample["size"][0].as_py() / self.block_size
        centroid = unit_vecs.mean(axis=0)
        radii = np.linalg.norm(unit_vecs - centroid, axis=1).clip(1e-9)
        directions = (unit_vecs - centroid) / radii[:, None]

        def collision_probability(cosines: np.ndarray) -> np.ndarray:
            return np.exp(
                np.interp(np.arccos(cosines.clip(-1, 1)), *curve, right=-np.inf)
            )

        pair_probs = collision_probability(
            (directions @ directions.T)[np.triu_indices(len(unit_vecs), 1)]
        )
        candidates = [(num_blocks, 0.0, 0, 0)]
        for fraction in _INNER_FRACTIONS:
            # The angle between the residuals of linked vectors is largest when both are at this radius.
            inner_radius = np.quantile(radii, fraction)
            worst_case_prob = collision_probability(
                1 - (1 - self.threshold) / inner_radius**2
            )
            for num_lattices in _LATTICE_COUNTS if worst_case_prob else ():
                num_tables = math.ceil(
                    math.log(1 - self.recall)
                    / math.log1p(-(worst_case_prob**num_lattices))
                )
                hashing_cost = num_tables * max(
                    num_blocks * np.mean(pair_probs**num_lattices), 1
                )
                candidates.append(
                    (
                        hashing_cost + 2 * fraction * num_blocks + 1,
                        inner_radius,
                        num_lattices,
                        num_tables,
                    )
                )
        _, inner_radius, num_lattices, num_tables = min(candidates)
        plan = {
            "centre": [centroid],
            "inner": [inner_radius],
            "lattices": [num_lattices],
            "tables": [num_tables],
        }
        return pa.table({"space": sample["space"][:1], **plan}).filter([num_tables > 0])

    def _encode(self, batch: pa.RecordBatch) -> pa.Array:
        codes = [[]] * len(batch)
        e8_roots = e8_neighbours()
        for indices in group_indices(batch["space"]):
            (plan,) = batch.slice(indices[0], 1).to_pylist()
            if not plan["tables"]:
                continue
            residuals = unit_vectors(batch["vector"].take(indices)) - plan["centre"]
            cells = np.zeros((len(residuals), plan["tables"]), np.int64)
            for table, lattice in np.ndindex(plan["tables"], plan["lattices"]):
                rng = np.random.default_rng([self.seed, table, lattice])
                nearest = (
                    residuals @ rng.normal(size=(residuals.shape[1], 8)) @ e8_roots.T
                ).argmax(axis=1)
                cells[:, table] += nearest * len(e8_roots) ** lattice
            is_outer = np.linalg.norm(residuals, axis=1) >= plan["inner"]
            for row_idx, row_codes in zip(indices[is_outer], cells[is_outer]):
                codes[row_idx] = row_codes
        return pa.array(codes, pa.list_(pa.int64()))


@functools.cache
def _collision_probability_curve() -> tuple[np.ndarray, np.ndarray]:
    """Return a grid of angles between two vectors and the simulated log collision probabilities."""
    base, orthogonal = (
        np.random.default_rng(0).normal(size=(2, 20_000, 8)) @ e8_neighbours().T
    )
    angles = np.linspace(0, math.pi / 2, 13)
    nearest = [
        (math.cos(angle) * base + math.sin(angle) * orthogonal).argmax(1)
        for angle in angles
    ]
    return angles, np.log([np.mean(codes == nearest[0]) for codes in nearest])


def _find_cluster_cores(embeddings: DataFrame, threshold: float) -> DataFrame:
    """Link the core members of large, tight groups in linear time.

    Vectors within half the threshold angle of a centroid are all linked to each other. Returns each
    such ``item``, its ``links`` within that core, and the core's smallest item as ``root``. The
    choice of centroids affects only the cost, since all other pairs are handled by the tiles.
    """
    sample = (
        bounded_sample(embeddings, ["item"], _CENTROID_SAMPLE_SIZE)
        .toArrow()
        .sort_by("item")
    )
    centroids = {
        space: _find_dense_centroids(unit_vecs, threshold)
        for space, _, unit_vecs in _iter_spaces(sample)
    }
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-12

    def assign_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, rows, unit_vecs in _iter_spaces(batch):
                if len(centroids.get(space, ())):
                    in_core = unit_vecs @ centroids[space].T >= min_cosine
                    rows = rows.select(["item", "space", "copies"])
                    yield rows.append_column("core", in_core.argmax(1)).filter(
                        in_core.any(axis=1)
                    )

    schema = "item long, space long, copies long, core long"
    assignments = materialize(embeddings.mapInArrow(assign_cores, schema))
    core_stats = assignments.groupBy("space", "core").agg(
        F.min("item").alias("root"), F.sum("copies").alias("size")
    )
    links = (col("size") - col("copies")).alias("links")
    members = assignments.join(prepare_lookup(core_stats), ["space", "core"])
    return prepare_lookup(members.select("item", links, "root"))


def _find_dense_centroids(unit_vecs: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of dense groups of unit vectors, densest first."""
    is_similar = unit_vecs @ unit_vecs.T >= threshold
    centroids = []
    while (support := is_similar.sum(axis=1)).max() >= _MIN_CENTROID_SUPPORT:
        in_group = is_similar[support.argmax()].copy()
        mean = unit_vecs[in_group].mean(axis=0)
        centroids.append(mean / np.linalg.norm(mean))
        is_similar[:, in_group] = False
    return np.array(centroids)


def _iter_spaces(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Group ``rows`` by ``space`` and yield each space's id, rows and unit vectors."""
    for group in map(rows.take, group_indices(rows["space"])):
        yield group["space"][0].as_py(), group, unit_vectors(group["vector"])
