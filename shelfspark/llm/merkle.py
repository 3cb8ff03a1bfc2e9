"""Merkle manifest for a dataset: one root hash covering all rows, and an inclusion proof per row.

Each source has its own tree, and a top-level tree combines their subroots. Each level is a table
of indexed nodes that is self-joined on computed sibling indexes. The first node of each sibling
group then emits the parent. Proofs are propagated down the same levels, from parent to children.
Rows per join key are bounded by the arity, so large sources do not cause join skew.

All hashes are SHA-256. A parent is the hash of its children's concatenated lowercase hex digests.
Digests are stored and shuffled as binary, which halves their size.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from shelfspark.errors import SettingError
from shelfspark.operators.common.ranking import number_rows
from shelfspark.scratch import (
    prepare_lookup,
    materialize_as_table,
    materialize_with_metrics,
)

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level, holding the sibling digests before and after the node.
_EMPTY_PROOF = "cast(array() as array<struct<before: binary, after: binary>>)"
_NODE_KEYS = ["tree", "place"]
# Levels shrink quickly, so each is coalesced to at most about one task per this many nodes.
_NODES_PER_TASK = 16_384


@dataclass(frozen=True)
class Manifest:
    """Materialized levels of the per-source trees and the top-level tree, leaves first."""

    source_levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]

    @property
    def root(self) -> str | None:
        """The root hash of the dataset, or None if the dataset is empty."""
        root_row = self.top_levels[-1].select(_hex(col("digest"))).first()
        return root_row and root_row[0]

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` of each ``source``. Compare these to find changed sources."""
        return self.top_levels[0].select(
            col("name.source"), _hex(col("digest")).alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` per row.

        The proof lists the siblings ``before`` and ``after`` each node on the path from leaf to
        root. Store the result alongside the data; :func:`verify_rows` needs nothing else.
        """
        top_root = _get_roots(self.top_levels).select(
            "tree", col("digest").alias("root"), expr(_EMPTY_PROOF).alias("proof")
        )
        subroots = _propagate_proofs(self.top_levels, top_root).select(
            col("name").alias("tree"), col("digest").alias("subroot"), "root", "proof"
        )
        return _propagate_proofs(self.source_levels, subroots).select(
            col("name").alias("doc_id"),
            "tree.source",
            _hex(col("digest")).alias("leaf"),
            *(_hex(col(name)).alias(name) for name in ("subroot", "root")),
            transform(
                "proof",
                lambda step: struct(
                    *(_hex(step[side]).alias(side) for side in ("before", "after"))
                ),
            ).alias("proof"),
        )


def build_manifest(
    docs: DataFrame, *, fields: Sequence[str] = DOCUMENT_FIELDS, arity: int = 2
) -> Manifest:
    """Build a Merkle tree for each ``source`` in ``docs`` and combine them under one root.

    Leaves are sorted by ``doc_id`` and subroots by the UTF-8 bytes of their source, ascending with
    nulls first. Each group of ``arity`` consecutive nodes is hashed into a parent until one node
    remains. A partial last group is hashed too, even if it has only one node. In a single-leaf
    tree, the leaf is the subroot.

    Null is a valid source or id and is distinct from an empty string. Texts are hashed in full.
    Every row becomes a leaf, including duplicates; ties on source and id are broken by ascending
    digest. An empty table has no root and no proofs. Columns outside ``fields`` are not read.

    Args:
        fields: the columns included in each leaf hash; see :func:`leaf_digest`.
    """
    return build_manifest_from_leaves(hash_rows(docs, fields), arity=arity)


def hash_rows(docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``leaf`` hash, the only inputs to a manifest."""
    if not fields:
        raise SettingError("a manifest needs a field")
    return docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"))


def build_manifest_from_leaves(leaves: DataFrame, *, arity: int = 2) -> Manifest:
    """Like :func:`build_manifest`, but takes :func:`hash_rows` output or stored proofs.

    Stored proofs reproduce the published root only if they are complete. This detects a row that
    was removed along with its proof, which verifying individual proofs cannot.
    """
    if arity < 2:
        raise SettingError("a manifest needs an arity of 2 or more")
    nodes = leaves.select(
        struct("source").alias("tree"),
        col("doc_id").alias("name"),
        unhex("leaf").alias("digest"),
    )
    source_levels = _build_tree_levels(nodes, arity)
    subroots = _get_roots(source_levels).select(
        lit(0).alias("tree"), col("tree").alias("name"), "digest"
    )
    return Manifest(source_levels, _build_tree_levels(subroots, arity))


def verify_rows(
    docs: DataFrame,
    proofs: DataFrame,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    root: str | None = None,
) -> DataFrame:
    """Verify the rows of a dataset against its :meth:`Manifest.proofs`.

    Returns ``proofs`` with ``n_rows`` (the row count for that ``doc_id``), ``folded_root`` (the
    root recomputed from the row and its proof) and ``verified`` (whether it matches the root).
    ``folded_root`` is null for a missing row, and for an added id, which appears without a proof.

    Ids are matched null-safely. If several rows share an id, each proof is checked against its
    original row if present, and otherwise against the row with the smallest digest.

    Args:
        root: the published root, overriding the one stored with each proof. Pass it unless the
            proofs are trusted, since anyone who can modify a row and its proof can make them match.
    """
    if root is not None:
        proofs = proofs.withColumn("root", lit(root.lower()))
    actual_leaves = materialize_as_table(
        docs.select("doc_id", leaf_digest(fields).alias("leaf"))
    )
    id_stats = actual_leaves.groupBy(struct("doc_id").alias("id")).agg(
        F.min("leaf").alias("least"), count("*").alias("n_rows")
    )
    extra_leaves = actual_leaves.join(id_stats, struct("doc_id") == col("id")).where(
        "leaf != least"
    )
    extra_leaves = prepare_lookup(
        extra_leaves.select(col("leaf").alias("own")).distinct()
    )
    return (
        proofs.join(id_stats, struct("doc_id") == col("id"), "full")
        .join(extra_leaves, col("leaf") == col("own"), "left")
        .withColumn("doc_id", coalesce("doc_id", "id.doc_id"))
        .withColumn(
            "folded_root",
            compute_root_from_proof(coalesce("own", "least"), col("proof")),
        )
        .select(
            *proofs.columns, coalesce("n_rows", lit(0)).alias("n_rows"), "folded_root"
        )
        .withColumn("verified", (col("folded_root") == col("root")).eqNullSafe(True))
    )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = (col(field).cast("string") for field in fields)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and the sibling digests in its proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and left to right."""
    steps = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(steps, ""), 256)


def _build_tree_levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """Build and materialize the levels of each ``tree`` from leaves with ``name`` and ``digest``.

    A level holds each node's index (``place``), its ``parent`` index and its sibling digests. A
    tree ends at the level where it has a single node.
    """
    leaves, metrics = materialize_with_metrics(
        leaves, materialize_as_table, nodes=count("*")
    )
    numbered = number_rows(leaves, ["tree"], ["name", "digest"])
    nodes = materialize_as_table(numbered.withColumn("place", col("place") - 1))

    levels = []
    emits_parent = (col("place") % arity == 0) & ~_is_root()
    while not levels or metrics["nodes"]:
        level = _with_siblings(nodes, arity).coalesce(
            metrics["nodes"] // _NODES_PER_TASK + 1
        )
        level, metrics = materialize_with_metrics(
            level, materialize_as_table, nodes=count_if(emits_parent)
        )
        levels.append(level)
        digest = unhex(sha2(_hex(concat("digest", "after")), 256))
        parents = level.where(emits_parent).withColumns(
            {"place": col("parent"), "digest": digest}
        )
        nodes = parents.select(*nodes.columns)
    return levels


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add sibling digests with one self-join per sibling offset (index XOR 1 for arity 2)."""
    slot = col("place") % arity
    joined = nodes
    siblings = {}
    for offset in range(1, arity):
        name = siblings[offset] = f"sibling_{offset}"
        target_index = col("place") - slot + pmod(slot - offset, lit(arity))
        shifted = nodes.select("tree", target_index, "digest").toDF(*_NODE_KEYS, name)
        joined = joined.join(shifted.hint("merge"), _NODE_KEYS, "left")

    def concat_siblings(wrapped: bool) -> Column:
        digests = (
            when((slot + i >= arity) == wrapped, col(siblings[i])) for i in siblings
        )
        return concat(*(coalesce(digest, lit(b"")) for digest in digests))

    return joined.select(
        *nodes.columns,
        expr(f"place div {arity}").alias("parent"),
        concat_siblings(wrapped=True).alias("before"),
        concat_siblings(wrapped=False).alias("after"),
    )


def _propagate_proofs(levels: Sequence[DataFrame], root_proofs: DataFrame) -> DataFrame:
    """Propagate each tree's ``root_proofs`` row to its leaves, extending ``proof`` per level."""
    inherited = [name for name in root_proofs.columns if name not in ("tree", "proof")]
    columns = [*_NODE_KEYS, "name", "digest", *inherited]
    step = array(struct("before", "after"))
    roots = materialize_as_table(
        _get_roots(levels).join(root_proofs, "tree").hint("rebalance")
    )
    propagated = None
    for height, level in reversed(list(enumerate(levels))):
        nodes = roots.where(col("height") == height).select(*columns, "proof")
        if propagated is not None:
            parents = propagated.select(
                "tree", col("place").alias("parent"), *inherited, "proof"
            )
            children = level.join(parents.hint("merge"), ["tree", "parent"])
            nodes = nodes.union(children.select(*columns, concat(step, "proof")))
        propagated = nodes
    return propagated


def _get_roots(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the root node of each tree, with the ``height`` of its level."""
    nodes = (
        level.withColumn("height", lit(height)) for height, level in enumerate(levels)
    )
    return functools.reduce(DataFrame.union, nodes).where(_is_root())


def _is_root() -> Column:
    return (col("place") == 0) & (col("after") == lit(b""))


def _hex(digests: Column) -> Column:
    return lower(F.hex(digests))
