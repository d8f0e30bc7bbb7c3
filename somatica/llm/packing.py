"""Pack token sequences into training sequences of a fixed capacity.

Each document's ids end with an end-of-text id.  Documents that are longer
than a sequence are cut; everything else stays in one piece.  Pieces are
dealt at random into groups of a fixed mean size, and every group is packed
by best fit over three capacities: tokens, documents and attention cost (the
sum of squared piece lengths).  A group leaves about one sequence partly
filled, so groups of thousands of pieces waste well under a thousandth, and
the number of groups grows with the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.session import store_table

#: Mean number of pieces that are packed together in one group.
GROUP_PIECES = 4096


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much each measure counts in a fit.

    The default attention cost is that of a single piece of full length, so
    it never binds before the tokens do; lower it to keep short documents
    from sharing a sequence with long ones.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def cut_pieces(encoded: DataFrame, capacity: Capacity, end_id: int = 0, ids: str = "ids") -> DataFrame:
    """One row per piece: ``piece``, ``start``, ``length`` and its packed ids.

    ``encoded`` holds packed ids (see ``tokens``); null counts as no ids.
    All pieces but a document's first are full.  Other columns pass through;
    columns called ``piece``, ``start`` or ``length`` are replaced.
    """
    size = capacity.tokens
    kept = [F.col(f"`{c}`") for c in encoded.columns if c not in (ids, "piece", "start", "length", "_total")]
    end = F.lit(bytearray(end_id.to_bytes(4, "little")))
    ended = F.concat(F.coalesce(F.col(ids), F.lit(bytearray())), end)
    rows = encoded.select(*kept, ended.alias(ids)).withColumn("_total", (F.octet_length(ids) / 4).cast("long"))
    pieces = F.sequence(F.lit(0), (F.ceil(F.col("_total") / size) - 1).cast("int"))
    first = (F.col("_total") - 1) % size + 1
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * size)
    return (
        rows.select("*", F.explode(pieces).alias("piece"))
        .withColumn("start", start.cast("long"))
        .withColumn("length", F.when(F.col("piece") == 0, first).otherwise(size).cast("long"))
        .withColumn(ids, F.substring(F.col(ids), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))
        .drop("_total")
    )


def pack(pieces: DataFrame, capacity: Capacity, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    No sequence exceeds any capacity, and the pieces of a sequence follow
    each other without gaps.  Every length must be between 1 and the token
    capacity.  ``pieces`` is written once to the shared folder, so what made
    it does not run again if an executor is lost.
    """
    stored = store_table(pieces, "pieces")
    groups = max(1, -(-stored.count() // GROUP_PIECES))
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in stored.columns]), F.lit(groups))
    columns = [c for c in stored.columns if c not in ("sequence_id", "offset")]
    source = stored.select(*[F.col(f"`{c}`") for c in columns], spread.alias("_group"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.select(*columns).schema)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        sequence, offset = best_fit(np.asarray(table[length], dtype=np.int64), capacity)
        sequence += table["_group"][0].as_py() << 32
        packed = table.drop_columns("_group")
        packed = packed.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from packed.to_batches()

    return source.groupBy("_group").applyInArrow(fill, f"{schema}, sequence_id long, offset long")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its place there, longest pieces first.

    Among the bins with room by every measure, a piece takes the one whose
    weighted residual capacity has the smallest norm once the piece is in.
    A piece that exceeds a capacity by itself raises an error.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    longest = int(lengths.max(initial=0))
    if longest and (np.array([longest, 1, longest**2]) > limits).any():
        raise ValueError(f"A piece of {longest} tokens exceeds the capacity of a sequence; cut pieces shorter or raise it.")
    weights = np.array(capacity.weights)
    room = np.zeros((len(lengths) + 1, 3))
    bins = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    open_bins = np.zeros(0, dtype=np.int64)
    used = 0
    for item in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[item], 1, lengths[item] ** 2], dtype=np.float64)
        left = room[open_bins] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            norm = (weights * (left[fits] / limits) ** 2).sum(axis=1)
            chosen = open_bins[fits[norm.argmin()]]
        else:
            chosen, used = used, used + 1
            room[chosen] = limits
            open_bins = np.append(open_bins, chosen)
        bins[item], offsets[item] = chosen, capacity.tokens - room[chosen, 0]
        room[chosen] -= need
        if (room[chosen] <= 0).any():
            open_bins = open_bins[open_bins != chosen]
    return bins, offsets
