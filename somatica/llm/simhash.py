"""Near-duplicate documents by the Hamming distance of SimHash fingerprints.

The 64 bits are cut into one block more than bits may differ, so two near
fingerprints agree on at least one block.  The values of each block form a
vantage-point tree: a node splits them by their distance to a chosen value,
and the triangle inequality tells which leaves a search must visit.  With
the default blocks the search radius within a block is zero and each
fingerprint visits one leaf per block; with fewer blocks it also visits the
leaves whose boundary lies within the radius.

A leaf that holds too many fingerprints, because a table is large or a block
value common, is split further by a vantage-point tree over all 64 bits.
There the search radius is the distance itself: a fingerprint lives in one
room of the leaf and visits the rooms that the triangle inequality cannot
rule out, and rooms compare their own fingerprints with all visitors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from somatica.llm.components import connected_components
from somatica.session import cut_lineage

BITS = 64
SEED = 42
#: Fingerprints that a leaf should hold, and that half a comparison may hold.
LEAF_ROWS = 1024
#: Fingerprints that vantage points of full leaves are chosen from, and the depth of their tree.
#: Both decide how evenly leaves are split, not which links are found.
SAMPLED_PRINTS = 1 << 14
LEVELS = 10
#: Shingles whose bits are counted at once; bounds the memory for long texts.
COUNTED_SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's lower-case word shingles, repeats included."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)]
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), COUNTED_SHINGLES):
        part = np.array(hashes[first : first + COUNTED_SHINGLES], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``fingerprint``, 64 bits held in a signed long.

    Words are separated by ASCII white space and A-Z are lower-cased.  Texts
    with fewer words than a shingle count as one; those without words, null
    included, have fingerprint zero.
    """
    kept = [c for c in df.columns if c not in (text, "fingerprint")]
    schema = StructType([*[df.schema[c] for c in kept], StructField("fingerprint", LongType())])

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(len(kept))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(prints.view(np.int64))], [*kept, "fingerprint"])

    return df.select(*[F.col(f"`{c}`") for c in kept], text).mapInArrow(hash_texts, schema)


def blocks_of(max_bits: int, blocks: int | None = None) -> tuple[list[tuple[int, int]], int]:
    """Shift and width of each block, and the radius to search in it."""
    count = blocks or max(4, max_bits + 1)
    edges = [BITS * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)], max_bits // count


def plant_tree(values: np.ndarray, rows: np.ndarray, radius: int, leaf_rows: int = LEAF_ROWS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Leaves of a vantage-point tree: the values at home and those visiting.

    A node takes, of a few candidates, the vantage point that splits its rows
    most evenly, and parts its values at the median distance.  A value within
    ``radius`` of the boundary also searches the other side.
    """
    leaves, pending = [], [(np.arange(len(values)), np.zeros(0, np.int64))]
    while pending:
        home, guests = pending.pop()
        best = None
        if rows[home].sum() > leaf_rows:
            for vantage in values[home[:: max(1, len(home) // 8)]]:
                distance = np.bitwise_count(values[home] ^ vantage).astype(int)
                share = np.cumsum(np.bincount(distance, weights=rows[home])) / rows[home].sum()
                cut = int(np.abs(share[:-1] - 0.5).argmin()) if len(share) > 1 else 0
                if len(share) > 1 and (best is None or abs(share[cut] - 0.5) < best[0]):
                    best = (abs(share[cut] - 0.5), vantage, cut)
        if best is None:
            leaves.append((home, guests))
            continue
        _, vantage, cut = best
        near, far = (np.bitwise_count(values[part] ^ vantage).astype(int) for part in (home, guests))
        inner, outer = near <= cut, near > cut
        pending.append((home[inner], np.concatenate([home[outer & (near - radius <= cut)], guests[far - radius <= cut]])))
        pending.append((home[outer], np.concatenate([home[inner & (near + radius > cut)], guests[far + radius > cut]])))
    return leaves


def choose_vantages(sample: np.ndarray, radius: int, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """Vantage point and boundary of each node; node n has children 2n and 2n+1.

    A node takes, of a few candidates, the one with the fewest fingerprints
    within ``radius`` of its median distance, as these must search both sides.
    """
    vantages, cuts = np.zeros(1 << levels, np.uint64), np.full(1 << levels, BITS)
    members = {1: sample}
    for node in range(1, 1 << levels):
        own = members.pop(node, sample[:0])
        if len(own) < 2:
            continue
        distance = np.bitwise_count(own[:: max(1, len(own) // 16)][:, None] ^ own).astype(int)
        middle = np.median(distance, axis=1).astype(int)
        near = (np.abs(distance - middle[:, None]) <= radius).sum(axis=1)
        best = int(near.argmin())
        vantages[node], cuts[node] = own[:: max(1, len(own) // 16)][best], middle[best]
        members[2 * node], members[2 * node + 1] = own[distance[best] <= middle[best]], own[distance[best] > middle[best]]
    return vantages, cuts


def rooms_of(prints: np.ndarray, depth: np.ndarray, tree: tuple[np.ndarray, np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, node and whether the row lives there, for all rooms it must search."""
    vantages, cuts = tree
    rows, nodes, home = np.arange(len(prints)), np.ones(len(prints), np.int64), np.ones(len(prints), bool)
    for level in range(int(depth.max(initial=0))):
        deeper = depth[rows] > level
        distance = np.bitwise_count(prints[rows] ^ vantages[nodes]).astype(int)
        inner = distance <= cuts[nodes]
        near = deeper & (distance - radius <= cuts[nodes])
        far = deeper & (distance + radius > cuts[nodes])
        rows = np.concatenate([rows[~deeper], rows[near], rows[far]])
        home = np.concatenate([home[~deeper], (home & inner)[near], (home & ~inner)[far]])
        nodes = np.concatenate([nodes[~deeper], 2 * nodes[near], 2 * nodes[far] + 1])
    return rows, nodes, home


def split_full_leaves(placed: DataFrame, max_bits: int, leaf_rows: int) -> DataFrame:
    """Give the fingerprints of full leaves their rooms; ``chunks`` then tells how full each room is."""
    sample = placed.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLED_PRINTS).toArrow()
    tree = choose_vantages(np.unique(np.asarray(sample["fingerprint"])).view(np.uint64), max_bits)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, leaf, depth = (np.asarray(c) for c in batch.columns)
            rows, nodes, home = rooms_of(prints.view(np.uint64), depth, tree, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (prints[rows], leaf[rows], nodes, home)], ["fingerprint", "leaf", "node", "home"])

    depth = F.least(F.ceil(F.log2("chunks")).cast("int"), F.lit(LEVELS)).alias("depth")
    visits = placed.select("fingerprint", "leaf", depth).mapInArrow(visit, "fingerprint long, leaf long, node long, home boolean")
    sizes = visits.groupBy("leaf", "node").agg(F.ceil(F.count(F.lit(1)) / leaf_rows).alias("chunks"))
    return visits.join(sizes, ["leaf", "node"])


def near_links(prints: DataFrame, max_bits: int = 4, blocks: int | None = None, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits``.

    ``prints`` has distinct longs in ``fingerprint``.  Every pair within the
    distance is compared; a group gets enough links to hold it together, not
    one for each pair.  The driver receives only how often each value of a
    block (at most 16 bits) occurs.
    """
    spark = prints.sparkSession
    parts, radius = blocks_of(max_bits, blocks)
    value = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << w) - 1)).cast("int") for a, w in parts]
    entries = prints.select("fingerprint", F.posexplode(F.array(*value)).alias("block", "value"))
    counted = entries.groupBy("block", "value").count().toArrow()
    block, values, rows = (np.asarray(c).astype(np.int64) for c in counted.columns)
    places, number = [], 0
    for own in (np.flatnonzero(block == k) for k in range(len(parts))):
        for home, guests in plant_tree(values[own], rows[own], radius, leaf_rows) if len(own) else []:
            members = own[np.concatenate([home, guests])]
            chunks = -(-int(rows[members].sum()) // leaf_rows)
            places.append(np.stack([block[members], values[members], *np.full((2, len(members)), [[number], [chunks]])]))
            number += 1
    table = pa.table(list(np.concatenate(places, axis=1)) if places else [np.zeros(0, np.int64)] * 4, ["block", "value", "leaf", "chunks"])
    leaves = spark.createDataFrame(table)

    placed = entries.join(F.broadcast(leaves), ["block", "value"]).select("fingerprint", "leaf", "chunks")
    rooms = placed.filter("chunks = 1").select("*", F.lit(1).cast("long").alias("node"), F.lit(True).alias("home"))
    if max(table["chunks"].to_pylist(), default=1) > 1:
        rooms = rooms.unionByName(split_full_leaves(placed.filter("chunks > 1"), max_bits, leaf_rows))

    # A room that is still too full is compared in pairs of chunks.
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    shards = rooms.select(
        "fingerprint", "home", "leaf", "node", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other")
    ).select("fingerprint", "home", "leaf", "node", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        links = spanning_links(np.asarray(shard["fingerprint"]), np.asarray(shard["home"]), max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], ["a", "b"])

    return shards.groupBy("leaf", "node", "low", "high").applyInArrow(compare, "a long, b long")


def spanning_links(prints: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what chains of near fingerprints connect.

    Fingerprints at ``home`` look for neighbours.  The others only visit: each
    gets one link to every chain that it touches.
    """
    values, ends = prints.view(np.uint64), ([], [])
    left, visitors = values[home], values[~home]
    waiting: list[np.uint64] = []
    while len(left) or waiting:
        if not waiting:
            waiting, left, unmet = [left[0]], left[1:], visitors
        current = waiting.pop()
        near, met = (np.bitwise_count(others ^ current) <= max_bits for others in (left, unmet))
        found = np.concatenate([left[near], unmet[met]])
        if len(found):
            waiting.extend(left[near])
            left, unmet = left[~near], unmet[~met]
            ends[0].append(np.full(len(found), current))
            ends[1].append(found)
    return tuple(np.concatenate([np.zeros(0, np.uint64), *end]).view(np.int64) for end in ends)


def with_groups(prints: DataFrame, key: str = "doc_id", max_bits: int = 4) -> DataFrame:
    """Add or replace ``component_id``: the smallest ``key`` that links lead to.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    equal fingerprints always are.  Null keys never name a group unless all
    of its keys are null.  ``prints`` is computed once and checkpointed.
    """
    stored = cut_lineage(prints.drop("component_id"))
    smallest = stored.groupBy("fingerprint").agg(F.min(key).alias("smallest"))
    distinct = cut_lineage(smallest)
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return stored.join(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint")
