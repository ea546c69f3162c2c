"""Near-duplicate texts by SimHash fingerprints, linked with BK-trees.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
hashes of the text's word shingles.  Texts whose fingerprints differ in at most
``radius`` bits are linked, and linked texts form a component.

Equal fingerprints are one node.  If two fingerprints differ in at most
``radius`` of 64 bits, then of any ``radius + 2`` blocks of bits at least two
are equal, so nodes meet in a shard for each pair of blocks.  A shard holds a
BK-tree: children are keyed by their Hamming distance to the parent, and a
search follows only the edges within the radius.  Only a link from each node to
the smallest of its shard's component leaves a shard, never all pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns, whole_groups
from paddock.llm.components import connected_components

# Nodes of one shard above which it is split; each pair of its parts gets a tree.
SHARD_NODES = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over XXH64 (seed 42) of the lower-cased word shingles, repeats included."""
    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return 0
    n = min(shingle, len(found))
    joined = map(b" ".join, zip(*(found[k:len(found) - n + 1 + k] for k in range(n))))
    hashed = np.fromiter(map(xxh64_intdigest, joined, repeat(42)), "<u8", len(found) - n + 1)
    bits = np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashed)
    return int(np.packbits(over_half, bitorder="little").view("<i8")[0])


def add_fingerprint(df: DataFrame, text: str = "text", shingle: int = 3,
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (bigint).  Words are split at ASCII white space; without words it is 0."""
    def compute():
        def run(part):
            column = part.column(text).cast(pa.binary())
            return [np.array([fingerprint(t or b"", shingle) for t in column.to_pylist()], np.int64)]
        return run

    return add_columns(df, text, "fingerprint bigint", compute, keep)


class BKTree:
    """A BK-tree over an array of 64-bit values, searched for many queries at once."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: list[list[tuple[int, int]]] = [[] for _ in values]
        below = [(0, np.arange(1, len(values)))]  # node, values that belong under it
        while below:
            node, rest = below.pop()
            distance = np.bitwise_count(values[rest] ^ values[node])
            for d in np.unique(distance):
                group = rest[distance == d]
                self.children[node].append((int(d), int(group[0])))
                if len(group) > 1:
                    below.append((int(group[0]), group[1:]))

    def within(self, queries: np.ndarray, radius: int):
        """Yield each node that some queries are near to, with the numbers of these queries."""
        open_ = [(0, np.arange(len(queries)))]
        while open_:
            node, asked = open_.pop()
            distance = np.bitwise_count(queries[asked] ^ self.values[node]).astype(np.int16)
            near = asked[distance <= radius]
            if len(near):
                yield node, near
            for d, child in self.children[node]:
                follow = asked[np.abs(distance - d) <= radius]
                if len(follow):
                    open_.append((child, follow))


def smallest_linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value the first index of its component, where values within the radius are linked."""
    parent = np.arange(len(values))

    def roots(of: np.ndarray) -> np.ndarray:
        found = parent[of]
        while (parent[found] != found).any():
            found = parent[found]
        parent[of] = found
        return found

    for node, near in BKTree(values).within(values, radius):
        joined = roots(np.append(near, node))
        parent[joined] = joined.min()
    return roots(np.arange(len(values)))


def _shard_links(radius: int):
    def run(batches):
        for table, cuts in whole_groups(batches, ["pair", "bits", "part"]):
            node = table.column("node").to_numpy()
            value = table.column("fingerprint").to_numpy().view(np.uint64)
            root = np.arange(len(node))
            for a, b in zip(cuts, cuts[1:]):
                if b > a + 1:
                    root[a:b] = a + smallest_linked(value[a:b], radius)
            linked = np.flatnonzero(root != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])
    return run


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of ``nodes`` (node, fingerprint) within ``radius`` bits."""
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << edges[k + 1]) - (1 << edges[k])) for k in range(blocks)]
    pairs = [masks[a] | masks[b] for a, b in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    meets = F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")).alias("bits"))
        for k, m in enumerate(signed)])).alias("shard")
    rows = nodes.select("node", "fingerprint", meets).select("node", "fingerprint", "shard.*")
    sizes = rows.groupBy("pair", "bits").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / SHARD_NODES).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    rows = (rows.join(sizes, ["pair", "bits"])
            .select("node", "fingerprint", "pair", "bits", own.alias("own"),
                    F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
            .select("node", "fingerprint", "pair", "bits",
                    (F.greatest("own", "other") * 1_000_000 + F.least("own", "other")).alias("part")))
    return (rows.repartition("pair", "bits", "part").sortWithinPartitions("pair", "bits", "part", "node")
            .mapInArrow(_shard_links(radius), "a bigint, b bigint"))


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` and ``component_id``, the smallest id reachable.

    Rows without words have fingerprint 0 and are linked like any other.  Rows
    without an id are returned without a component unless an equal fingerprint
    has an id.
    """
    prints = (add_fingerprint(df.select(F.col(id_column).alias("id"), F.col(text).alias("text")),
                              shingle=shingle, keep=["id"]).checkpoint())
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node is not null").checkpoint()
    components = connected_components(near_links(nodes, radius))
    return (prints.join(nodes.join(components, "node", "left")
                        .select("fingerprint", F.coalesce("component", "node").alias("component_id")),
                        "fingerprint", "left")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))
