"""Periodic runs of words: passages that repeat themselves at once.

A run is a stretch of words with a smallest period ``q`` that covers at least
two periods and that no neighbour extends.  They are found with a dictionary
of basic factors: every stretch of 1, 2, 4, ... words gets a number that equal
stretches share.  Where a stretch occurs again within twice its length, the
distance is proposed as a period, and the same numbers extend the match to
both sides in steps of falling length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from somatica.llm.words import WHITE_SPACE, split_words, text_groups

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def basic_factors(words: np.ndarray, texts: np.ndarray) -> list[np.ndarray]:
    """Numbers of the stretches of 1, 2, 4, ... words at every place.

    Equal numbers at one level mean equal stretches of one text.  Stretches
    that occur once in their text get -1; longer ones that start with them
    occur once, too, so each level only has to sort what the last one left.
    """
    levels = []
    at = np.arange(len(words))
    key = texts.astype(np.int64) << 32 | words
    length = 1
    while len(at):
        _, name, count = np.unique(key, return_inverse=True, return_counts=True)
        again = count[name] > 1
        at, name = at[again], name[again]
        level = np.full(len(words), -1, np.int32)
        level[at] = name
        levels.append(level)
        # A stretch of twice the length needs both halves to occur again.
        inside = at + length < len(words)
        at, name = at[inside], name[inside]
        second = level[at + length]
        both = second >= 0
        at, key = at[both], name[both].astype(np.int64) << 32 | second[both]
        length *= 2
    return levels


def extended(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """Number of equal words from ``left`` and ``right`` on, ahead (``step`` 1) or back (-1)."""
    total = np.zeros(len(left), np.int64)
    size = len(levels[0]) if levels else 0
    for level in range(len(levels) - 1, -1, -1):
        length = 1 << level
        # The longest level may fit several times, each lower one once.
        open_ = np.arange(len(left))
        while len(open_):
            a = left[open_] + step * total[open_] - (length - 1 if step < 0 else 0)
            b = right[open_] + step * total[open_] - (length - 1 if step < 0 else 0)
            fits = (a >= 0) & (b >= 0) & (a < size) & (b < size)
            open_, a, b = open_[fits], a[fits], b[fits]
            same = (levels[level][a] == levels[level][b]) & (levels[level][a] >= 0)
            open_ = open_[same]
            total[open_] += length
            if level < len(levels) - 1:
                break
    return total


def proposals(names: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and the periods that equal stretches of ``length`` words suggest.

    ``at`` lists the places of each number in order.  Places at most half a
    length apart form an arithmetic progression, whose step is one period.
    Progressions lie further apart, so few begin or end within twice the
    length; the distances from each place to these are proposed as well.
    """
    if not len(at):
        return at, at
    same = names[at[1:]] == names[at[:-1]]
    gap = np.diff(at)
    near = same & (gap <= 2 * length)
    places, periods = [at[:-1][near]], [gap[near]]
    linked = same & (2 * gap <= length)
    number = np.append(0, np.cumsum(~linked))
    begins, ends = at[np.append(True, ~linked)], at[np.append(~linked, True)]
    for away in range(1, 5):
        before = np.flatnonzero(number + away < len(begins))
        after = np.flatnonzero(number >= away)
        for first, second in ((at[before], begins[number[before] + away]), (ends[number[after] - away], at[after])):
            distance = second - first
            near = (names[first] == names[second]) & (distance <= 2 * length)
            places.append(first[near])
            periods.append(distance[near])
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of ``least`` words or more.

    ``words`` holds numbers of words, ``texts`` the text of each; both may
    span many texts, and no run crosses from one into the next.  Runs are
    ordered by start, then period.
    """
    levels = basic_factors(words, texts)
    starts, ends, periods = [], [], []
    for level, names in enumerate(levels):
        length = 1 << level
        at = np.flatnonzero(names >= 0)
        place, period = proposals(names, at[np.argsort(names[at], kind="stable")], length)
        # Neighbouring places that propose the same period lie in one run.
        order = np.lexsort((place, period))
        place, period = place[order], period[order]
        fresh = np.ones(len(place), bool)
        fresh[1:] = (place[1:] != place[:-1] + 1) | (period[1:] != period[:-1])
        place, period = place[fresh], period[fresh]
        ahead = extended(levels, place, place + period, 1)
        back = extended(levels, place - 1, place + period - 1, -1)
        starts.append(place - back)
        ends.append(place + period + ahead)
        periods.append(period)
    if not starts:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    found = np.unique(np.stack([np.concatenate(starts), np.concatenate(ends), np.concatenate(periods)], axis=1), axis=0)
    start, end, period = found.T
    enough = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[enough], end[enough], period[enough]
    # A stretch also has the multiples of its period; the smallest comes first.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def with_runs(df: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    ``runs`` lists each run's start (number of its first word), length and
    period in words, by start, then period.  ``collapsed`` holds the words
    that no run repeats, joined by single spaces: of each run the first
    period stays.  Words are what white space separates.  Null and empty
    texts have no runs and collapse to the empty text.  Columns named like
    the new ones are replaced, all others stay.
    """
    kept = [c for c in df.columns if c not in ("runs", "collapsed")]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    schema = StructType([*[df.schema[c] for c in kept], StructField("runs", RUNS), StructField("collapsed", StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_groups(batch["_text"]):
                rows = batch.slice(first, last - first)
                words = split_words(rows["_text"], WHITE_SPACE)
                start, end, period = find_runs(words.codes, words.rows, least)
                text_of_run = words.rows[start]
                first_word = np.searchsorted(words.rows, np.arange(rows.num_rows + 1))

                # Words are dropped from each run's second period to its end.
                change = np.zeros(len(words.codes) + 1, np.int32)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                stays = np.cumsum(change[:-1]) == 0
                words_left = words.values.take(pa.array(words.codes[stays]))
                left = np.searchsorted(words.rows[stays], np.arange(rows.num_rows + 1)).astype(np.int32)
                joined = pa.compute.binary_join(pa.ListArray.from_arrays(pa.array(left), words_left), " ")

                runs = pa.StructArray.from_arrays(
                    [pa.array(start - first_word[text_of_run]), pa.array(end - start), pa.array(period)],
                    ["start", "length", "period"],
                )
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text_of_run, np.arange(rows.num_rows + 1)).astype(np.int32)), runs
                )
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], lists, joined], [*kept, "runs", "collapsed"])

    return source.mapInArrow(search, schema)
