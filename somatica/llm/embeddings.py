"""Near-duplicate vectors by sorted passes over random hashes.

Each pass gives every vector a key of several random hashes and sorts the
vectors by it.  A hash is the nearest of some vectors drawn from the table,
so crowded regions are split as finely as empty ones.  Neighbours in this
order are compared within a window, on codes of one byte a dimension whose
rounding error is known; no pair at the threshold is missed by rounding.

The pairs of all passes are united into groups of candidates.  Inside a group
every pair is then compared in double precision, so links, and the counts of
them, are those of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somatica.llm.components import connected_components
from somatica.session import cut_lineage, store_table

#: Vectors of each length that are drawn as centres, and how many each hash uses.
DRAWN_ROWS, CENTRES = 4096, 128
#: Hashes in a key: 21 bits, which part a billion rows into windows.
HASHES = 3
#: Each vector is compared with at least so many on either side.
WINDOW_ROWS = 2048
#: Sorted rows of a task; far more than a window, as windows at the borders are compared apart.
TASK_ROWS = 1 << 17
#: Cosine with the nearest centre from which a vector counts as crowded.
CROWDED = 0.6
#: Vectors whose pairs, or half of whose pairs, are compared at once.
BLOCK_ROWS = 1024


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as double-precision unit vectors."""
    flat = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null, no infinity, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def with_near_links(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
    passes: int = 16, crowded_passes: int = 40,
) -> DataFrame:
    """Replace ``vector`` by ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine is at least ``threshold``.  Rows are
    counted one by one, even if they repeat a key or a vector.  A group is
    named by its smallest key, whose row is ``kept``.  Vectors that are null
    or zero or hold null, NaN or infinity link with nothing, and vectors of
    different lengths never link.

    Every vector is copied ``passes`` times, or ``crowded_passes`` times where
    many others point the same way, however long the table is.  More passes
    find more of the links right at the threshold.
    """
    kept = [c for c in df.columns if c not in (vector, "n_links", "component_id", "kept")]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.when(usable(vector), F.col(vector)).alias("_vector"))
    # Equal vectors are compared once, however many there are.
    distinct = rows.filter("_vector is not null").groupBy("_vector").agg(F.min(key).alias("smallest"), F.count("*").alias("copies"))
    classes = cut_lineage(distinct.withColumn("class", F.monotonically_increasing_id()))
    vectors = classes.select("class", "copies", F.col("_vector").alias("vector"), F.size("_vector").alias("length"))
    candidates = connected_components(neighbour_links(vectors, threshold, passes, crowded_passes))
    compared = compare_groups(vectors, cut_lineage(candidates.select(F.col("node").alias("class"), F.col("component").alias("group"))), threshold)
    linked = compared.groupBy("class").agg(F.sum("linked").alias("linked"))
    # A group compared at once already knows its parts; only those of larger ones have to be joined.
    parts = connected_components(compared.filter("not whole").select(F.col("class").alias("a"), F.col("first").alias("b")))
    groups = compared.filter("whole").select("class", F.col("first").alias("group")).union(parts.select("node", "component"))
    named = cut_lineage(classes.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class")))
    names = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    known = named.join(names, "group").join(linked, "class", "left")
    known = known.select("_vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    return (
        rows.join(known, "_vector", "left")
        .select(*[F.col(f"`{c}`") for c in kept], F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", key).alias("component_id"))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )


def sort_keys(units: np.ndarray, drawn: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's key in a pass, and its greatest cosine with a centre of the first hash."""
    random = np.random.default_rng([drawn.shape[1], number])
    hashes = [units @ drawn[random.integers(0, len(drawn), CENTRES)].T for _ in range(HASHES)]
    keys = np.zeros(len(units), np.int64)
    for cosines in hashes:
        keys = keys * CENTRES + cosines.argmax(axis=1)
    return keys, hashes[0].max(axis=1)


def rounded(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of one byte a dimension, and how far their direction is from the vector."""
    codes = np.rint(units * (127 / np.abs(units).max(axis=1, keepdims=True))).astype(np.int8)
    return codes, np.linalg.norm(units - unit_codes(codes), axis=1).astype(np.float32)


def unit_codes(codes: np.ndarray) -> np.ndarray:
    flat = codes.astype(np.float32)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def binary_rows(codes: np.ndarray) -> pa.Array:
    offsets = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(codes))])


def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of ``WINDOW_ROWS``; the last may be shorter."""
    waiting, missing = [], WINDOW_ROWS
    for batch in batches:
        while batch.num_rows:
            waiting.append(batch.slice(0, missing))
            batch, missing = batch.slice(missing), missing - waiting[-1].num_rows
            if not missing:
                yield pa.Table.from_batches(waiting)
                waiting, missing = [], WINDOW_ROWS
    if waiting:
        yield pa.Table.from_batches(waiting)


def window_links(earlier: pa.Table | None, later: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among the rows of ``later`` and from them to those of ``earlier``.

    Only rows of the same run, that is of one pass and one length, are compared.
    """
    for run in pa.compute.unique(later["run"]):
        parts = [table.filter(pa.compute.equal(table["run"], run)) for table in (later, earlier) if table is not None]
        names = np.concatenate([np.asarray(part["class"]) for part in parts])
        errors = np.concatenate([np.asarray(part["error"]) for part in parts])
        codes = np.frombuffer(b"".join(code for part in parts for code in part["code"].to_pylist()), np.int8)
        units, own = unit_codes(codes.reshape(len(names), -1)), parts[0].num_rows
        # Rounding can lower a cosine by both errors, single precision by a little more.
        reach = np.float32(threshold - 1e-5) - errors
        near = units[:own] @ units.T
        near += errors[:own, None]
        left, right = np.nonzero(near >= reach)
        yield spanning_links(names, left[left < right], right[left < right])


def neighbour_links(vectors: DataFrame, threshold: float, passes: int, crowded_passes: int) -> DataFrame:
    """Links ``a``, ``b`` between vectors that are near each other in the order of any pass.

    A pair may lie below the threshold by the rounding error of its codes.
    """
    counts = vectors.groupBy("length").agg(F.count("*").alias("rows"))
    drawn = vectors.join(F.broadcast(counts), "length").filter(F.pmod(F.xxhash64("class"), "rows") < DRAWN_ROWS)
    table = drawn.select("length", "rows", "vector").toArrow().combine_chunks()
    lengths = np.asarray(table["length"])
    centres = {
        int(length): unit_rows(table.filter(pa.array(lengths == length))["vector"].combine_chunks()).astype(np.float32)
        for length in np.unique(lengths)
    }
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch["length"])
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                names, units = np.asarray(part["class"]), unit_rows(part["vector"]).astype(np.float32)
                codes, errors = rounded(units)
                active = np.arange(len(names))
                for number in range(max(passes, crowded_passes)):
                    keys, cosines = sort_keys(units[active], shared.value.get(int(length), units), number)
                    if number == 0:
                        crowded = cosines >= CROWDED
                    runs = np.full(len(active), (int(length) << 16) + number)
                    columns = [*map(pa.array, (runs, keys, names[active], errors[active])), binary_rows(codes[active])]
                    yield pa.RecordBatch.from_arrays(columns, ["run", "key", "class", "error", "code"])
                    active = np.flatnonzero(np.where(crowded, crowded_passes, passes) > number + 1)

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = None
        for later in windows(batches):
            if earlier is None:
                yield from border_rows(later, 0)
            for a, b in window_links(earlier, later, threshold):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *(pa.nulls(len(a), f.type) for f in border)], columns)
            earlier, before = later, earlier
        if earlier is not None:
            # The last window may be short, so the one before goes along.
            tail = earlier if before is None else pa.concat_tables([before, earlier]).slice(earlier.num_rows)
            yield from border_rows(tail, 1)

    border = [pa.field("border", pa.int32()), pa.field("run", pa.int64()), pa.field("class", pa.int64()), pa.field("error", pa.float32()), pa.field("code", pa.binary())]
    columns = ["a", "b", *(f.name for f in border)]

    def border_rows(rows: pa.Table, after: int) -> Iterator[pa.RecordBatch]:
        numbers = pa.array(np.asarray(rows["part"]) + after, pa.int32())
        none = pa.nulls(rows.num_rows, pa.int64())
        table = pa.table([none, none, numbers, *(rows[f.name] for f in border[1:])], columns)
        yield from table.combine_chunks().to_batches()

    def join_border(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in window_links(None, pa.Table.from_batches(batches), threshold):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    rows = passes * sum(pa.compute.unique(table["rows"].filter(pa.array(lengths == length)))[0].as_py() for length in centres)
    placed = vectors.mapInArrow(project, "run long, key long, class long, error float, code binary")
    order = ["run", "key", "class"]
    ordered = placed.repartitionByRange(1 + rows // TASK_ROWS, *order).sortWithinPartitions(*order)
    ordered = ordered.select("run", "class", "error", "code", F.spark_partition_id().alias("part"))
    found = store_table(
        ordered.mapInArrow(slide, "a long, b long, border int, run long, class long, error float, code binary"), "neighbour_links"
    )
    across = found.filter("border is not null").groupBy("border").applyInArrow(join_border, "a long, b long")
    return found.filter("border is null").select("a", "b").union(across)


def first_members(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first of the rows that each row is connected with by pairs ``left``, ``right``."""
    first = np.arange(size)
    while True:
        lower = first.copy()
        np.minimum.at(lower, right, first[left])
        np.minimum.at(lower, left, first[right])
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def spanning_links(names: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each connected set to its first member."""
    first = first_members(len(names), left, right)
    moved = first != np.arange(len(names))
    return names[first[moved]], names[moved]


def compare_groups(vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """All pairs inside each group, compared in double precision.

    A group is compared in pairs of chunks, so no task holds a large group.
    For each of them, every ``class`` gets the number of rows of other classes
    that it is ``linked`` with, the ``first`` class that links lead to, and
    whether this was the ``whole`` group.
    """
    chunks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("chunks"))
    members = vectors.join(groups.join(chunks, "group"), "class").withColumn("chunk", F.pmod(F.xxhash64("class"), "chunks"))
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).select(
        "group", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "chunks", "class", "copies", "vector"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches).combine_chunks()
        names, chunk, low, high, copies = (np.asarray(cell[c]) for c in ("class", "chunk", "low", "high", "copies"))
        near = unit_rows(cell["vector"].combine_chunks())
        near = near @ near.T >= threshold
        np.fill_diagonal(near, False)
        if low[0] != high[0]:
            near &= chunk[:, None] != chunk[None, :]
        first = names[first_members(len(names), *np.nonzero(near))]
        whole = pa.compute.equal(cell["chunks"].combine_chunks(), 1)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(near @ copies), pa.array(first), whole], ["class", "linked", "first", "whole"])

    return cut_lineage(cells.groupBy("group", "low", "high").applyInArrow(compare, "class long, linked long, first long, whole boolean"))
