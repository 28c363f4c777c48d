"""Linking 64-bit fingerprints that differ in few bits.

If two fingerprints differ in at most ``radius`` bits and are cut into
``blocks`` blocks, at least ``blocks - radius`` blocks agree.  So each
fingerprint goes to one shard for every choice of that many blocks, and each
shard links its own with a BK-tree, whose children are keyed by their distance
to the parent; a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BkTree:
    """A BK-tree over distinct unsigned 64-bit values, searched for many values at once."""

    def __init__(self, values: np.ndarray):
        """Place all values level by level; a node's first comer becomes the child."""
        n = len(values)
        self.values = values
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        waiting, at = np.arange(1, n), np.zeros(max(0, n - 1), np.int64)
        while len(waiting):
            distance = np.bitwise_count(values[waiting] ^ values[at]).astype(np.int64)
            _, first, slot = np.unique(at * 65 + distance, return_index=True, return_inverse=True)
            child = waiting[first]
            parent[child], edge[child] = at[first], distance[first]
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            waiting, at = waiting[rest], child[slot[rest]]
        self.order = np.lexsort((edge, parent))[1:] if n > 1 else np.empty(0, np.int64)
        self.keys = parent[self.order] * 65 + edge[self.order]

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query's number, value's number) within ``radius``, a tree level at a time."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), "right")
            count = high - low
            query = np.repeat(query, count)
            skip = np.repeat(np.cumsum(count) - count, count)
            node = self.order[np.repeat(low, count) + np.arange(len(query)) - skip]


def group_near(values: np.ndarray, radius: int, block: int = 256) -> np.ndarray:
    """For each value, the number of the first one it is linked to, directly or through others."""
    tree, label = BkTree(values), np.arange(len(values))
    for start in range(0, len(values), block):
        for query, node in tree.search(values[start : start + block], radius):
            a, b = label[query + start], label[node]
            apart = a != b
            if not apart.any():
                continue
            merged = np.arange(len(values))
            for x, y in np.unique(np.stack([a[apart], b[apart]], 1), axis=0).tolist():
                while merged[x] != x:
                    x = merged[x]
                while merged[y] != y:
                    y = merged[y]
                merged[max(x, y)] = min(x, y)
            while (merged[merged] != merged).any():
                merged = merged[merged]
            label = merged[label]
    return label


def _link_shards(radius: int):
    def link(shard: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        ends = np.r_[new[1:], len(shard)]
        a, b = [], []
        sizes = ends - new
        pairs = new[sizes == 2]  # most shards that link anything hold two
        pairs = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= radius]
        a.append(value[pairs]), b.append(value[pairs + 1])
        for low, high in zip(new[sizes > 2].tolist(), ends[sizes > 2].tolist()):
            own = value[low:high]
            label = group_near(own, radius)
            linked = label != np.arange(len(own))
            a.append(own[linked]), b.append(own[label[linked]])
        return pa.RecordBatch.from_pydict({
            "a": pa.array(np.concatenate(a).view(np.int64)), "b": pa.array(np.concatenate(b).view(np.int64))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # of the shard that the last batch ended in
        for batch in batches:
            if not len(batch):
                continue
            shard, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            value = value.view(np.uint64)
            last = int(np.searchsorted(shard, shard[-1]))
            if not held or held[0][0][0] != shard[-1]:
                whole = [*held, (shard[:last], value[:last])]
                if sum(len(x) for x, _ in whole):
                    yield link(*(np.concatenate(x) for x in zip(*whole)))
                held = []
            held.append((shard[last:], value[last:]))
        if held:
            yield link(*(np.concatenate(x) for x in zip(*held)))
    return run


def blocks_for(prints: int, radius: int = 4, shard: int = 32) -> int:
    """The fewest blocks with which a shard of so many random fingerprints holds about ``shard`` at most."""
    blocks = radius + 2
    while blocks < 64 and prints >> (64 * (blocks - radius) // blocks) > shard:
        blocks += 1
    return blocks


def near_links(prints: DataFrame, radius: int = 4, blocks: int = 6) -> DataFrame:
    """Links between 64-bit fingerprints that join all within ``radius`` bits.

    ``prints`` has one bigint column of distinct, non-null fingerprints.
    Returns pairs ``a, b``: not every near pair, but enough that whatever is
    linked directly or through others stays linked.  More ``blocks`` make
    smaller shards and more of them.
    """
    if not radius < blocks <= 64:
        raise ValueError("blocks must be more than radius and at most 64")
    value = F.col(prints.columns[0])
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards = F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m).cast("bigint")))
                       for i, m in enumerate(masks)])
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (prints.select(F.explode(shards).alias("shard"), value.alias("value"))
            .repartition(partitions, "shard").sortWithinPartitions("shard")
            .mapInArrow(_link_shards(radius), "a bigint, b bigint").distinct())
