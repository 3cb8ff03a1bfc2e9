"""Near-duplicate detection using MinHash LSH banding with sequential Bayesian verification.

Documents whose signatures match on a band form a candidate pair. Signatures are compared in
batches, and a pair is pruned once its posterior probability of reaching the threshold is
negligible (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012). The remaining pairs are verified on their full shingle sets.

Candidates are compared within tiles, so pairs are never shuffled. Pruning uses the materialized
signatures, and texts are joined in only for the remaining candidates. A first, linear pass connects
most of each group. A second pass checks every candidate pair that still spans two components. For
hot buckets, :mod:`~shelfspark.llm.rare_shingles` first filters out pairs that cannot match.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfspark.errors import SettingError
from shelfspark.llm import tiles
from shelfspark.llm.arrays import (
    expand_run_lengths,
    ngram_hashes,
    merge_components,
    map_texts,
    mix,
    counts_to_offsets,
    run_starts,
    split_words,
    text_chunks,
)
from shelfspark.llm.frames import temp_column_name, join_and_derive_columns
from shelfspark.llm.rare_shingles import rare_shingle_buckets
from shelfspark.operators.common.components import component_roots
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.scratch import (
    prepare_lookup,
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)

_NUM_HASHES = 256
_BATCH_SIZE = 32
# Signatures store one byte per minimum, so different minima collide with this probability.
_RANDOM_COLLISION_PROBABILITY = 1 / 256
# A document's weight in its block increases by one per this many bytes of text.
_BYTES_PER_WEIGHT = 6 * 1024
# A document is hot if any of its buckets has more members than this.
_HOT_BUCKET_THRESHOLD = 32
# ``partners`` is a bitmask with one bit for each earlier row index (``place``) in the tile.
_CANDIDATE_SCHEMA = (
    "low_block long, high_block long, item long, version long, clan long,"
    " place long, partners binary"
)


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each document is represented by its set of shingles of ``shingle_words`` words, with A-Z
    lowercased. A shorter document has one shingle. Two documents match if the Jaccard similarity
    of their sets is at least ``threshold``. Each connected component of matches is identified by
    its smallest id, which is the document that is kept.

    Rows with a null text, no words or a null id match nothing and are kept. Rows that share an id
    are treated as one document with the matches of all its texts. Texts are compared in full,
    regardless of length. Other columns are not read. Empty input produces empty output.

    Args:
        miss_probability: the false negative rate for a pair exactly at the threshold, split
            between banding and pruning. Pairs below the threshold never match.
        block_size: the approximate number of short documents per group that a task compares at once.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise SettingError(
            "need a shingle width, and a threshold and a miss chance from 0 to 1"
        )
    hasher = MinHasher(shingle_words, threshold, miss_probability, seed)
    if not hasher.band_width:
        raise SettingError("the threshold is too low for so small a miss probability")
    texts = docs.select(col("doc_id").cast("long").alias("item"), "text")
    sketches = tiles.with_representative(_compute_sketches(texts, hasher), "doc_id")
    distinct = sketches.where(
        col("fingerprint").isNotNull() & (col("doc_id") == col("item"))
    )
    members = tiles.filter_shared_buckets(_assign_band_buckets(distinct, hasher))
    blocks = prepare_lookup(
        tiles.assign_blocks(materialize(tiles.assign_anchors(members)), block_size)
    )
    signatures = distinct.join(blocks, "item", "left_semi").select(
        "item", "version", "signature"
    )
    signatures = materialize_as_table(signatures.distinct())

    def prune_candidates(tiled: DataFrame) -> DataFrame:
        grouped = signatures.join(tiled, "item").groupBy(*tiles.TILE_KEY)
        return materialize(
            grouped.applyInArrow(lambda tile: hasher.prune(tile), _CANDIDATE_SCHEMA)
        )

    # Fetch all texts that either pass could need, so the corpus is joined only once.
    local_candidates = prune_candidates(tiles.build_local_tiles(blocks))
    cross_block = _filter_mixed_buckets(members, blocks, "block")
    candidate_ids = prepare_lookup(
        local_candidates.select("item").union(cross_block.select("item")).distinct()
    )
    candidate_texts = materialize_as_table(
        texts.join(candidate_ids, "item").withColumn("version", _text_version())
    )

    def build_edges(candidates: DataFrame) -> DataFrame:
        grouped = candidate_texts.join(candidates, ["item", "version"]).groupBy(
            *tiles.TILE_KEY
        )
        return grouped.applyInArrow(
            lambda tile: hasher.link(tile), "high long, low long"
        )

    roots = component_roots(
        build_edges(local_candidates).union(_edges_within_ids(sketches))
    )
    result = _with_component_root(sketches, "item", roots, "component_id")

    items = _with_component_root(blocks, "item", roots, "clan")
    unresolved = _rebucket_hot_items(
        _filter_mixed_buckets(cross_block, items, "clan"),
        items,
        candidate_texts,
        hasher,
    )
    if not unresolved.isEmpty():
        items = items.select("item", "anchor", "weight", "clan")
        items = materialize(items.join(unresolved, "item", "left_semi"))
        tiled = tiles.build_covering_tiles(unresolved, items, block_size)
        roots = component_roots(build_edges(prune_candidates(tiled)))
        result = _with_component_root(result, "component_id", roots, "component_id")

    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return result.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, **settings: Any) -> DataFrame:
    """Deduplicate ``docs`` to one full row per :func:`find_near_duplicates` component.

    Among rows sharing a kept id, the one whose text sorts first is kept. All null-id rows are kept.
    """
    kept_counts = prepare_lookup(
        find_near_duplicates(docs, **settings)
        .groupBy("doc_id")
        .agg(count_if("kept").alias("kept_rows"))
        .where(col("kept_rows") != 1)
    )
    count_col = temp_column_name()
    with_counts = join_and_derive_columns(
        docs,
        kept_counts,
        {"doc_id": col("doc_id")},
        lambda lookup: struct(coalesce(lookup["kept_rows"], lit(1)).alias(count_col)),
    )
    unique_docs = with_counts.where(col(count_col) == 1).drop(count_col)
    if kept_counts.where(col("doc_id").isNotNull() & (col("kept_rows") > 1)).isEmpty():
        return unique_docs
    duplicates = with_counts.where(col(count_col) > 1).drop(count_col)
    packed = duplicates.select("doc_id", struct("*").alias("row"))
    order = [col("row.text").asc_nulls_last(), col("row").cast("string")]
    return unique_docs.union(first_per_key(packed, ["doc_id"], order).select("row.*"))


def _compute_sketches(texts: DataFrame, hasher: "MinHasher") -> DataFrame:
    schema = "n_shingles long, fingerprint binary, signature binary"
    sketch = map_texts(hasher.sketch, schema, col("text"))
    columns = ("doc_id", "version", "weight")
    weight = 1 + floor(octet_length("text") / _BYTES_PER_WEIGHT)
    df = texts.select("item", _text_version(), weight, sketch).toDF(*columns, "sketch")
    fingerprint = when(col("doc_id").isNotNull(), col("fingerprint"))
    sketches = df.select(*columns, "sketch.*").withColumn("fingerprint", fingerprint)
    return materialize_as_table(sketches)


def _text_version() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return xxhash64("text")


def _edges_within_ids(sketches: DataFrame) -> DataFrame:
    """Return edges connecting the representative items of texts that share an id."""
    multi_item_ids = (
        sketches.groupBy("doc_id")
        .agg(F.min("item").alias("low"), F.max("item").alias("last"))
        .where(col("low") != col("last"))
    )
    return sketches.join(prepare_lookup(multi_item_ids), "doc_id").select(
        col("item").alias("high"), "low"
    )


def _assign_band_buckets(sketches: DataFrame, hasher: "MinHasher") -> DataFrame:
    """Explode each sketch into one row per band, with that band's LSH bucket."""
    band = substring(
        "signature", col("band") * hasher.band_width + 1, hasher.band_width
    )
    banded = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(hasher.bands - 1)))
    )
    return banded.select(xxhash64("band", band).alias("bucket"), "item", "weight")


def _filter_mixed_buckets(
    members: DataFrame, items: DataFrame, column: str
) -> DataFrame:
    """Materialize the members of buckets whose ``items`` have more than one ``column`` value."""
    members = members.select("bucket", "item")
    buckets = (
        members.join(items.select("item", column), "item")
        .groupBy("bucket")
        .agg((F.min(column) != F.max(column)).alias("spans"))
        .where("spans")
    )
    return materialize_as_table(
        members.join(prepare_lookup(buckets.select("bucket")), "bucket")
    )


def _rebucket_hot_items(
    members: DataFrame, items: DataFrame, texts: DataFrame, hasher: "MinHasher"
) -> DataFrame:
    """Rebucket hot items by rare shingles, keeping only band buckets that have a non-hot item."""
    is_hot = col("bucket_size") > _HOT_BUCKET_THRESHOLD
    hot_items = items.where(is_hot).join(members, "item", "left_semi")
    hot_items, metrics = materialize_with_metrics(
        hot_items.select("item", "block", "clan"), rows=F.count("*")
    )
    if not metrics["rows"]:
        return members
    hot_items = materialize_as_table(texts.join(hot_items, "item"))
    small_buckets = (
        members.join(items.where(~is_hot), "item").select("bucket").distinct()
    )
    band_members = members.join(prepare_lookup(small_buckets), "bucket")
    shingle_members = rare_shingle_buckets(hot_items, hasher.sets_of, hasher.threshold)
    return materialize_as_table(band_members.unionByName(shingle_members))


def _with_component_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component root of ``node_col``; an isolated node is its own root."""
    joined = df.join(roots, col(node_col) == col("node"), "left")
    return joined.withColumn(output_col, coalesce("least", node_col)).drop(
        "node", "least"
    )


def posterior_tail_probability(
    matches: int, num_compared: int, match_rate: float
) -> float:
    """Return the posterior probability that the true hash match rate is at least ``match_rate``.

    Under a uniform prior the rate follows a beta distribution, whose tail is a binomial sum.
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, count)
        * match_rate**count
        * (1 - match_rate) ** (trials - count)
        for count in range(matches + 1)
    )


class MinHasher:
    """Executor-side logic for sketching texts and for pruning and verifying a tile's candidates."""

    def __init__(
        self, shingle_words: int, threshold: float, miss_probability: float, seed: int
    ) -> None:
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.multipliers = (
            np.random.default_rng(seed).integers(0, 2**32, _NUM_HASHES, np.uint32) | 1
        )

        def band_miss_rate(width: int) -> float:
            return (1 - threshold**width) ** (_NUM_HASHES // width)

        valid_widths = [
            width
            for width in range(1, 9)
            if band_miss_rate(width) <= miss_probability / 2
        ]
        self.band_width = max(valid_widths, default=0)
        self.bands = _NUM_HASHES // max(self.band_width, 1)

        match_rate = threshold + (1 - threshold) * _RANDOM_COLLISION_PROBABILITY
        batch_miss_budget = miss_probability / 2 / (_NUM_HASHES // _BATCH_SIZE)
        self.least_matches = [
            next(
                (
                    m
                    for m in range(n)
                    if posterior_tail_probability(m, n, match_rate) >= batch_miss_budget
                ),
                n,
            )
            for n in range(_BATCH_SIZE, _NUM_HASHES + 1, _BATCH_SIZE)
        ]

    def sketch(self, texts: Sequence[bytes]) -> dict[str, list]:
        """Return each text's shingle count and, if nonzero, its 128-bit digest and signature."""
        sets = self.shingle_sets(texts)
        non_empty = [shingles for shingles in sets if len(shingles)]
        signatures = iter(self.signatures(non_empty))
        digests = iter(_hash_sets(non_empty))
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                next(digests).tobytes() if len(shingles) else None for shingles in sets
            ],
            "signature": [
                next(signatures).tobytes() if len(shingles) else None
                for shingles in sets
            ],
        }

    def prune(self, tile: pa.Table) -> pa.Table:
        """Return the tile's items that are still in a candidate pair after signature pruning."""
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        signatures = signatures.reshape(len(tile), _NUM_HASHES)
        bands = self._band_keys(signatures)
        components = tile["clan"].to_numpy()
        blocks = tile["block"].to_numpy()
        within_block = tile["low_block"].equals(tile["high_block"])

        pair_mask = np.zeros((len(tile), len(tile)), bool)
        for i in range(1, len(tile)):
            is_eligible = (blocks[:i] != blocks[i]) | within_block
            candidates = np.flatnonzero(is_eligible & (components[:i] != components[i]))
            candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
            pair_mask[i, self.survivors(signatures, i, candidates)] = True
        columns = {
            name: tile[name] for name in (*tiles.TILE_KEY, "item", "version", "clan")
        }
        columns["place"] = np.arange(len(tile))
        columns["partners"] = [row.tobytes() for row in np.packbits(pair_mask, axis=1)]
        return pa.table(columns).filter(pair_mask.any(axis=0) | pair_mask.any(axis=1))

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify candidates by exact Jaccard and return spanning edges merging their components."""
        sets = self.sets_of(tile)
        positions = tile["place"].to_numpy()
        sizes = np.array([len(shingles) for shingles in sets])
        bitsets = _encode_shared_bitsets(sets)
        components, labels = np.unique(tile["clan"].to_numpy(), return_inverse=True)

        roots = np.arange(len(components))
        for i, bitmask in enumerate(tile["partners"].to_pylist()):
            is_candidate = np.unpackbits(np.frombuffer(bitmask, np.uint8))[positions]
            candidates = np.flatnonzero(
                is_candidate & (roots[labels] != roots[labels[i]])
            )
            nonzero_words = np.flatnonzero(bitsets[i])
            common_bits = (
                bitsets[np.ix_(candidates, nonzero_words)] & bitsets[i, nonzero_words]
            )
            intersection = np.bitwise_count(common_bits).sum(axis=1, dtype=np.int64)
            union = sizes[i] + sizes[candidates] - intersection
            matches = candidates[
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            ]
            roots = merge_components(
                roots, np.full_like(matches, labels[i]), labels[matches]
            )
        return pa.table({"high": components, "low": components[roots]}).filter(
            components != components[roots]
        )

    def sets_of(self, table: pa.Table) -> list[np.ndarray]:
        """Return the :meth:`shingle_sets` of a table's ``text`` column."""
        chunks = (
            texts for batch in table.to_batches() for _, texts in text_chunks(batch)
        )
        return [shingles for texts in chunks for shingles in self.shingle_sets(texts)]

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = split_words([text.lower() for text in texts])
        width = self.shingle_words
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded = np.insert(words.hashes, np.repeat(np.cumsum(words.counts), padding), 0)
        shingles = ngram_hashes(padded, width)
        counts = words.counts + padding
        sorted_hashes = (
            np.sort(shingles[start : start + max(count - width + 1, 0)])
            for start, count in zip(counts_to_offsets(counts), counts)
        )
        return [hashes[run_starts(hashes)] for hashes in sorted_hashes]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's MinHash signature as a row of bytes. Every set must be non-empty."""
        if not sets:
            return np.empty((0, _NUM_HASHES), np.uint8)
        values = np.concatenate(sets).astype(np.uint32) | 1
        starts = counts_to_offsets([len(shingles) for shingles in sets])[:-1]
        step = max(1, 2**17 // len(values))
        minima = [
            np.minimum.reduceat(
                self.multipliers[i : i + step, None] * values, starts, axis=1
            )
            for i in range(0, _NUM_HASHES, step)
        ]
        return mix(np.concatenate(minima)).T.astype(np.uint8, order="C")

    def survivors(
        self, signatures: np.ndarray, index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` for row ``index`` that pass pruning after every hash batch."""
        matches = np.zeros(len(candidates), np.int64)
        for start, min_matches in zip(
            range(0, _NUM_HASHES, _BATCH_SIZE), self.least_matches
        ):
            if not len(candidates):
                break
            batch = signatures[:, start : start + _BATCH_SIZE]
            matches += (batch[candidates] == batch[index]).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        band_bytes = signatures[:, : self.bands * self.band_width].astype(np.uint64)
        place_values = 256 ** np.arange(self.band_width, dtype=np.uint64)
        return band_bytes.reshape(-1, self.bands, self.band_width) @ place_values


def _encode_shared_bitsets(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset of 64-bit words over the shingles that occur in multiple sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    row = expand_run_lengths(np.array([len(shingles) for shingles in sets]))[0][
        is_shared
    ]
    bit = np.cumsum(counts > 1, dtype=np.uint64)[shingle_ids[is_shared]]
    bitsets = np.zeros((len(sets), bit.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(bitsets, (row, bit // 64), np.uint64(1) << bit % 64)
    return bitsets


def _hash_sets(sets: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.concatenate([np.empty(0, np.uint64), *sets])
    starts = counts_to_offsets([len(shingles) for shingles in sets])[:-1]
    return np.stack(
        [np.add.reduceat(half, starts) for half in (hashes, mix(hashes))], axis=1
    )
