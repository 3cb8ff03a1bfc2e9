"""Co-locate items that share a hash bucket, without enumerating candidate pairs.

Each item is assigned to one *block* of bounded size, together with its likely neighbours. A *tile*
is a pair of blocks, and holds the items that share a bucket across that pair. One task compares a
tile in memory and emits at most one row per item. A small group of duplicates is therefore shuffled
once, and a bucket of any size is spread over as many tasks as it needs.

A *cluster* (the ``clan`` column) is a set of items that need not be compared with each other,
because the caller already knows how they relate. A bucket that holds a single cluster requires no
comparisons, regardless of its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfspark.scratch import prepare_lookup, materialize

TILE_KEY = ("low_block", "high_block")

_PROBES_PER_ANCHOR = 16


def with_representative(df: DataFrame, id_column: str) -> DataFrame:
    """Add the minimum id (``item``) and row count (``copies``) of each ``fingerprint`` group.

    A row with a null fingerprint represents itself. ``df`` is read twice, so materialize it first.
    """
    duplicate_groups = (
        df.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min(id_column).alias("item"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return df.join(prepare_lookup(duplicate_groups), "fingerprint", "left").withColumns(
        {"item": coalesce("item", id_column), "copies": coalesce("copies", lit(1))}
    )


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep the rows of ``bucket``, ``item`` and ``weight`` whose bucket has more than one item."""
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("bucket_size"), F.min("item").alias("first_item"))
        .where(col("bucket_size") > 1)
    )
    return materialize(members.join(prepare_lookup(shared_buckets), "bucket"))


def assign_anchors(members: DataFrame) -> DataFrame:
    """Assign each item in a shared bucket an ``anchor``: the first item of its largest bucket.

    Similar items usually get the same anchor. ``bucket_size`` is the size of the largest bucket.
    """
    largest_bucket = F.min(struct(-col("bucket_size"), "first_item"))
    return members.groupBy("item").agg(
        largest_bucket["first_item"].alias("anchor"),
        F.max("weight").alias("weight"),
        F.max("bucket_size").alias("bucket_size"),
    )


def assign_blocks(items: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each anchor's items into ``parts`` blocks of weight about ``block_size``."""
    oversized_anchors = (
        items.groupBy("anchor")
        .agg(
            ceil(F.sum("weight") / block_size).alias("parts"), count("*").alias("crowd")
        )
        .where(col("parts") > 1)
    )
    return (
        items.join(prepare_lookup(oversized_anchors), "anchor", "left")
        .fillna(1, ["parts", "crowd"])
        .withColumn("block", xxhash64("anchor", pmod(xxhash64("item"), col("parts"))))
    )


def build_local_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile per block from :func:`assign_blocks`, which keeps the total work linear.

    The anchor and a few probe items are replicated to all blocks of their anchor, so components
    that are connected within each block are nearly always connected across blocks too.
    """
    is_probe = pmod(xxhash64("item", "anchor"), col("crowd")) < _PROBES_PER_ANCHOR
    anchor_blocks = transform(
        sequence(lit(0), col("parts") - 1), lambda part: xxhash64("anchor", part)
    )
    target_blocks = when(is_probe | (col("item") == col("anchor")), anchor_blocks)
    return blocks.select(
        "item",
        col("item").alias("clan"),
        explode(target_blocks.otherwise(array("block"))).alias("block"),
    ).withColumns(dict.fromkeys(TILE_KEY, col("block")))


def build_covering_tiles(
    members: DataFrame, items: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles that compare every same-bucket, cross-cluster pair of items exactly once.

    Two items in a tile are compared if their blocks differ, or if the tile pairs a block with
    itself. A bucket's cost is proportional to its size times its items outside its largest cluster.

    Args:
        members: materialized rows of ``bucket`` and ``item``.
        items: materialized rows of ``item``, ``anchor``, ``weight`` and ``clan``.
    """
    large_clusters = (
        items.groupBy("clan").count().where(col("count") > max(block_size // 8, 1))
    )
    blocking_key = when(col("count").isNotNull(), xxhash64("clan")).otherwise(
        col("anchor")
    )
    items = items.join(prepare_lookup(large_clusters), "clan", "left").withColumn(
        "anchor", blocking_key
    )
    block_item_count = count("*").over(Window.partitionBy("block")).alias("in_block")
    blocks = prepare_lookup(
        assign_blocks(items, block_size).select(
            "item", "block", "clan", block_item_count
        )
    )
    members_with_block = members.select("bucket", "item").join(blocks, "item")

    mixed_buckets = (
        members_with_block.groupBy("bucket", "clan")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "clan"))["clan"].alias("largest"),
            count("*").alias("clans"),
        )
        .where(col("clans") > 1)
    )
    mixed_members = members_with_block.join(
        prepare_lookup(mixed_buckets), "bucket"
    ).withColumn("outsider", col("clan") != col("largest"))
    comparisons = prepare_lookup(_plan_block_comparisons(mixed_members))
    low = least("block", "host").alias(TILE_KEY[0])
    high = greatest("block", "host").alias(TILE_KEY[1])
    whole_block_rows = blocks.join(comparisons.where("whole_block"), "block")
    per_bucket_rows = mixed_members.join(
        comparisons.where(~col("whole_block")), ["bucket", "block", "outsider"]
    )
    columns = "item", "clan", "block", low, high
    return whole_block_rows.select(*columns).union(
        per_bucket_rows.select(*columns).distinct()
    )


def _plan_block_comparisons(mixed_members: DataFrame) -> DataFrame:
    """Plan which members of each ``block`` to compare with each target block (``host``).

    Members are selected by ``bucket`` and ``outsider`` (not in the bucket's largest cluster).
    Similar items share most of their buckets, and each bucket would request them again. Once the
    requests reach a block's item count, a single row selects the ``whole_block`` instead.
    """
    member_counts = prepare_lookup(
        mixed_members.groupBy("bucket", "block", "in_block").agg(
            count("*").alias("present"), count_if("outsider").alias("outsiders")
        )
    ).withColumn("outsider", explode(lit([True, False])))
    is_minority = col("outsider")
    minority_count = col("outsiders")
    requested_count = (
        when(is_minority, minority_count)
        .otherwise(col("present") - minority_count)
        .alias("called")
    )
    sources = member_counts.select(
        "bucket", "outsider", "block", "in_block", requested_count
    ).where("called > 0")
    # Items of minority clusters are compared with every block in their bucket; the largest cluster
    # is compared only with blocks that contain minority items.
    targets = member_counts.where(is_minority | (minority_count > 0))
    targets = targets.select(
        "bucket", "outsider", col("block").alias("host"), "present"
    )

    requests = sources.join(targets, ["bucket", "outsider"])
    requests = requests.where((col("block") != col("host")) | (col("present") > 1))
    use_whole_block = (F.sum("called") >= F.max("in_block")).alias("whole_block")
    whole_block_pairs = prepare_lookup(
        requests.groupBy("block", "host").agg(use_whole_block).where("whole_block")
    )
    per_bucket_pairs = requests.join(
        whole_block_pairs, ["block", "host"], "left_anti"
    ).select("bucket", "outsider", "block", "host", lit(False).alias("whole_block"))
    return per_bucket_pairs.unionByName(whole_block_pairs, allowMissingColumns=True)
