"""Tests that tiles cover each bucket's pairs and stay small regardless of bucket size."""

import itertools
import random
from collections import Counter, defaultdict

from shelfspark.llm.tiles import build_covering_tiles
from tests.comparing import records
from tests.llm.corpora import table


def test_covers_cross_cluster_pairs_once_at_linear_cost_for_large_cluster(spark):
    rng = random.Random(4)
    cluster_by_item = {item: 0 if item < 3000 else item for item in range(3060)}
    buckets = [range(3003), *(rng.sample(range(2990, 3060), 6) for _ in range(30))]
    members = [(bucket, item) for bucket, items in enumerate(buckets) for item in items]
    items = [
        (item, item % 2, 1, cluster_id) for item, cluster_id in cluster_by_item.items()
    ]
    tiles_df = build_covering_tiles(
        table(spark, "bucket long, item long", members),
        table(spark, "item long, anchor long, weight long, clan long", items),
        block_size=20,
    )

    tiles, pair_counts = defaultdict(list), Counter()
    for row in records(tiles_df):
        tiles[row["low_block"], row["high_block"]].append((row["item"], row["block"]))
    for (low, high), rows in tiles.items():
        pairs = itertools.combinations(sorted(rows), 2)
        pair_counts.update(
            (a[0], b[0]) for a, b in pairs if low == high or a[1] != b[1]
        )
    for bucket in buckets:
        singletons = [item for item in bucket if cluster_by_item[item]]
        assert all(
            pair_counts[left, right] == 1
            for left in bucket
            for right in singletons
            if left < right
        )
    assert max(map(len, tiles.values())) < 80
    assert sum(map(len, tiles.values())) < 5 * len(cluster_by_item)
