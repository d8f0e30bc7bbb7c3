"""Phrases whose words occur together more often than their parts explain.

Frequent phrases are found in two steps.  First, summaries find all phrases
that may be frequent: phrases are dealt to partitions by hash, and each
partition keeps a Misra-Gries summary whose error stays below the threshold,
so no frequent phrase is lost.  A phrase only takes part if its shorter
phrases passed.  Then the phrases that passed are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somatica.llm.words import Words, split_words, text_groups
from somatica.session import store_table

SPACES = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Slots of the table of phrases that passed.  Phrases that share a slot are counted in vain, none is lost.
FILTER_BITS = 26
#: Bits of one row when the table is put together.
ROW_BITS = 32768
#: Phrases that a map task adds up before it passes them on.
BUFFERED = 1 << 20
#: Phrases that a summary holds before it is cut.
SUMMARY_SIZE = 1 << 19
#: Phrases that tasks pass on at once.
BATCH_ROWS = 1 << 16
#: Bytes of a key that are shuffled.  Phrases whose keys agree in these are counted together, so none is lost.
KEY_BYTES = 6
KEY_MASK = np.uint64((1 << 8 * KEY_BYTES) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def packed(keys: np.ndarray, counts: np.ndarray, partitions: int) -> Iterator[pa.RecordBatch]:
    """Sorted keys and their counts, dealt to ``partitions`` and packed into rows.

    The keys' bytes are laid out by place, so that the leading ones, which
    change rarely, compress well.
    """
    part = (keys % np.uint64(partitions)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(partitions + 1))
    rows = [
        (p, order[first : min(first + BATCH_ROWS, edges[p + 1])])
        for p in range(partitions) for first in range(edges[p], edges[p + 1], BATCH_ROWS)
    ]
    for p, own in rows:
        planes = keys[own].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].T.tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([p], pa.int32()), pa.array([planes]), pa.array([counts[own].astype("<u4").tobytes()])], ["part", "keys", "counts"]
        )


def unpacked(planes: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = len(counts) // 4
    keys = np.zeros((size, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(planes, np.uint8).reshape(KEY_BYTES, size).T
    return keys.view("<u8").ravel(), np.frombuffer(counts, "<u4").astype(np.int64)


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


class Summary:
    """Misra-Gries counts of keys that may reach ``threshold``.

    A cut takes the same number off every count, so that at most ``size``
    stay above zero.  Each cut takes more than ``size`` times that number off
    the whole, so with ``size`` above all counts' sum divided by
    ``threshold``, ``error`` stays below ``threshold``.  Counts are too small
    by ``error`` at most.  A cut that would break this bound is not made.
    """

    def __init__(self, threshold: int, size: int = SUMMARY_SIZE):
        self.threshold, self.size, self.error = threshold, size, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge counts of further keys, or another summary's."""
        self.keys, self.counts = added_up(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(self.keys) > self.size:
            cut = int(np.partition(self.counts, -self.size - 1)[-self.size - 1])
            if self.error + cut < self.threshold:
                self.error += cut
                left = self.counts > cut
                self.keys, self.counts = self.keys[left], self.counts[left] - cut

    def candidates(self) -> np.ndarray:
        """All keys that may have reached the threshold."""
        return self.keys[self.counts + self.error >= self.threshold]


def hashes(values: pa.StringArray) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, values.to_pylist()), np.uint64, len(values))


def slot(keys: np.ndarray) -> np.ndarray:
    return ((keys * MIX) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def passed(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = slot(keys & KEY_MASK)
    return (table[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0


def phrase_keys(
    words: Words, groups: np.ndarray, longest: int, table: np.ndarray | None, tested: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size up to ``longest``, places and keys of the phrases whose shorter phrases all passed.

    ``groups`` is a number for each word's group that takes part in the key.
    ``table`` knows phrases of up to ``tested`` words; longer ones count as
    passed if their shorter phrases did.
    """
    own = hashes(words.values)[words.codes]
    places, keys = np.arange(len(own)), (own ^ (groups * MIX)) * MIX
    for size in range(1, longest + 1):
        yield size, places, keys
        if size == longest or not len(places):
            return
        if size <= tested:
            kept = passed(table, keys)
            places, keys = places[kept], keys[kept]
        # The phrase that starts one word later must have passed as well.
        follows = np.zeros(len(own) + 1, bool)
        follows[places] = True
        last = places + size
        inside = last < len(own)
        places, keys, last = places[inside], keys[inside], last[inside]
        joined = follows[places + 1] & (words.pieces[places] == words.pieces[last])
        places, keys, last = places[joined], keys[joined], last[joined]
        keys = (keys ^ (keys >> np.uint64(31))) * MIX + own[last]


def split_pieces(texts: pa.StringArray) -> Words:
    return split_words(texts, SPACES, BREAKS, lower=True)


def group_numbers(names: pa.StringArray) -> np.ndarray:
    encoded = names.dictionary_encode()
    return hashes(encoded.dictionary)[np.asarray(encoded.indices)]


def candidate_keys(source: DataFrame, least: int, sizes: range, table: np.ndarray | None, partitions: int) -> DataFrame:
    """``key`` of every phrase of the given sizes that may occur ``least`` times in its group."""
    shared = source.sparkSession.sparkContext.broadcast(table)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            return packed(*added_up(np.concatenate([k for k, _ in waiting]), np.concatenate([c for _, c in waiting])), partitions)

        for batch in batches:
            for first, last in text_groups(batch["text"]):
                words = split_pieces(batch["text"].slice(first, last - first))
                groups = group_numbers(batch["group"].slice(first, last - first))[words.rows]
                for size, _, keys in phrase_keys(words, groups, sizes[-1], shared.value, sizes[0] - 1):
                    if size in sizes:
                        waiting.append(np.unique(keys & KEY_MASK, return_counts=True))
                        held += len(waiting[-1][0])
                if held > BUFFERED:
                    yield from flush()
                    waiting, held = [], 0
        if held:
            yield from flush()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, waiting, held = Summary(least), [], 0
        for batch in batches:
            for planes, counts in zip(batch["keys"], batch["counts"]):
                waiting.append(unpacked(planes.as_py(), counts.as_py()))
                held += len(waiting[-1][0])
                if held > SUMMARY_SIZE // 2:
                    summary.add(*(np.concatenate(column) for column in zip(*waiting)))
                    waiting, held = [], 0
        if waiting:
            summary.add(*(np.concatenate(column) for column in zip(*waiting)))
        found = summary.candidates().view(np.int64)
        for first in range(0, len(found), BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(found[first : first + BATCH_ROWS])], ["key"])

    tallies = source.mapInArrow(tally, "part int, keys binary, counts binary")
    return tallies.repartitionById(partitions, "part").select("keys", "counts").mapInArrow(summarise, "key long")


def filter_table(keys: DataFrame) -> np.ndarray:
    """A bit for every key's slot; its size is fixed, however many keys there are."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(slot(np.asarray(batch["key"]).view(np.uint64)))], ["slot"])

    rows = (
        keys.mapInArrow(place, "slot long")
        .groupBy(F.expr(f"slot div {ROW_BITS}").alias("row"))
        .agg(F.bitmap_construct_agg(F.col("slot") % ROW_BITS).alias("bits"))
    )
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows.toLocalIterator():
        first = row["row"] * ROW_BITS // 8
        table[first : first + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


class Held:
    """Counts of phrases that a task adds up, with each phrase's text once."""

    def __init__(self) -> None:
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.named: list[tuple[np.ndarray, list[pa.Array]]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add counts of distinct keys; returns which of them are new."""
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        self.counts[place[known]] += counts[known]
        self.keys = np.insert(self.keys, place[~known], keys[~known])
        self.counts = np.insert(self.counts, place[~known], counts[~known])
        return ~known

    def name(self, keys: np.ndarray, texts: list[pa.Array]) -> None:
        self.named.append((keys, texts))

    def rows(self, columns: list[str]) -> Iterator[pa.RecordBatch]:
        for keys, texts in self.named:
            counts = pa.array(self.counts[np.searchsorted(self.keys, keys)])
            batch = pa.RecordBatch.from_arrays([*texts, counts], columns)
            for first in range(0, len(keys), BATCH_ROWS):
                yield batch.slice(first, BATCH_ROWS)


def counted(source: DataFrame, longest: int, table: np.ndarray) -> DataFrame:
    """``group``, ``phrase``, ``words`` and exact ``count`` of the phrases that passed.

    The empty phrase of no words stands for all words of a group.
    """
    shared = source.sparkSession.sparkContext.broadcast(table)
    columns = ["group", "phrase", "words", "count"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Held()
        for batch in batches:
            for first, last in text_groups(batch["text"]):
                words = split_pieces(batch["text"].slice(first, last - first))
                names = batch["group"].slice(first, last - first)
                groups = group_numbers(names)[words.rows]
                totals = pa.table({"group": names, "count": np.bincount(words.rows, minlength=last - first)})
                for total in totals.group_by("group").aggregate([("count", "sum")]).to_batches():
                    none = [pa.array([""] * total.num_rows), pa.array(np.zeros(total.num_rows, np.int32))]
                    yield pa.RecordBatch.from_arrays([total["group"], *none, total["count_sum"]], columns)
                for size, places, keys in phrase_keys(words, groups, longest, shared.value, longest):
                    kept = passed(shared.value, keys)
                    own, one, counts = np.unique(keys[kept], return_index=True, return_counts=True)
                    fresh = held.add(own, counts)
                    one = places[kept][one[fresh]]
                    members = words.codes[(one[:, None] + np.arange(size)).ravel()]
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.arange(len(one) + 1, dtype=np.int32) * size), words.values.take(pa.array(members))
                    )
                    sizes = pa.array(np.full(len(one), size, np.int32))
                    held.name(own[fresh], [names.take(pa.array(words.rows[one])), pa.compute.binary_join(lists, " "), sizes])
                if len(held.keys) > BUFFERED // 2:
                    yield from held.rows(columns)
                    held = Held()
        yield from held.rows(columns)

    found = source.mapInArrow(count, "group string, phrase string, words int, count long")
    return found.groupBy(*columns[:3]).agg(F.sum("count").alias("count"))


def frequent_phrases(df: DataFrame, text: str, group: Column, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a group, and each group's number of words.

    Texts are split into pieces at ``.,;:!?`` and line ends, A-Z become
    lower case, and a phrase is any stretch of words of a piece; overlapping
    occurrences all count.  Null texts count as empty, and null groups as the
    empty name.
    """
    source = df.select(F.coalesce(group.cast("string"), F.lit("")).alias("group"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    # Every other byte can start a word, so there are no more words than this.
    words = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2 + 1
    table = None
    for sizes in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if not sizes or sizes[-1] > longest:
            continue
        # A summary may hold twice the phrases that can be frequent among those dealt to it.
        partitions = 1 + 2 * len(sizes) * words // (least * SUMMARY_SIZE)
        own = filter_table(candidate_keys(source, least, sizes, table, partitions))
        table = own if table is None else table | own
    found = store_table(counted(source, longest, table).filter((F.col("count") >= least) | (F.col("words") == 0)), "frequent_phrases")
    return found.filter("words > 0"), found.filter("words = 0").select("group", F.col("count").alias("n"))


def collocations(phrases: DataFrame, totals: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group by ``floor(1000 * a * n / (l * r))``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its two parts at
    the cut with the lowest score (the first such cut), ``n`` the group's
    words.  Phrases that only occur inside one longer phrase are left out.
    Ties go to the greater count, then to the phrase that comes first in
    byte order.  ``phrases`` must hold the parts, too, as those of
    ``frequent_phrases`` do.
    """
    candidates = phrases.filter("words > 1").withColumn("each", F.split("phrase", " "))
    size = F.col("words")
    inner = F.explode(F.array(F.slice("each", F.lit(1), size - 1), F.slice("each", F.lit(2), size - 1)))
    longer = candidates.filter("words > 2").select("group", inner.alias("part"), "count")
    covered = longer.groupBy("group", F.array_join("part", " ").alias("phrase")).agg(F.max("count").alias("inside"))
    alone = candidates.join(covered, ["group", "phrase"], "left").filter("inside is null or inside < count")

    cuts = alone.select("group", "phrase", F.col("count").alias("a"), "each", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.select(
        "group", "phrase", "a", "k",
        F.array_join(F.slice("each", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("each", F.col("k") + 1, size - F.col("k")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(phrases.select("group", F.col("phrase").alias(side), F.col("count").alias(name)), ["group", side])
    # Products of counts can pass 64 bits, so they are made in decimals.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = (
        parts.join(F.broadcast(totals), "group")
        .groupBy("group", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # Each share of a group is ranked first, so that no task sorts a whole group.
    share = best.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = share.withColumn("rank", F.row_number().over(Window.partitionBy("group", "share").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("group", "rank", "phrase", "a", "l", "r", "n", "score")
