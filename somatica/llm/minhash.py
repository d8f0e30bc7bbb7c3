"""Document fingerprints by MinHash with one permutation.

A text's shingle hashes are dealt once into bins by their top bits, and each
bin keeps its smallest hash.  An empty bin copies a filled one, chosen at
random but alike for all texts.  The low bits of each bin are stored, and the
share of equal bins, corrected for matches by chance, estimates the Jaccard
similarity.  All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Stored bits of each bin.
LOW_BITS = 8
SHINGLE_WORDS = 5


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, for use inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of the lower-case word shingles; shorter texts are one shingle."""
    hashed = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: F.xxhash64(w))

    def combine(own: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(own) - words, F.lit(0)))
        return F.transform(places, lambda k: F.xxhash64(*[F.get(own, k + n) for n in range(words)]))

    return bind(hashed, combine)


def signature(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The low bits of every bin's smallest hash, as an array of ``BINS`` ints.

    Equal texts have equal signatures.  Null counts as the empty text, whose
    only shingle is the empty word.
    """
    shift = 64 - BIN_BITS
    # The largest hash of each bin marks it as empty, so that every bin shows up.
    marks = F.array(*[F.lit((b << shift) + (1 << shift) - 1) for b in range(-BINS // 2, BINS // 2)])
    ordered = F.sort_array(F.concat(shingle_hashes(text, words), marks))

    def smallest(hashes: Column) -> Column:
        first = lambda h, k: (k == 0) | (F.shiftright(h, shift) != F.shiftright(F.get(hashes, k - 1), shift))
        return F.filter(hashes, first)

    is_mark = lambda h: h.bitwiseAND(F.lit((1 << shift) - 1)) == F.lit((1 << shift) - 1)

    def fill(least: Column) -> Column:
        filled = F.filter(least, lambda h: ~is_mark(h))

        def borrow(donors: Column) -> Column:
            chosen = lambda k: F.array_min(
                F.transform(donors, lambda h: F.struct(F.xxhash64(F.shiftright(h, shift), k).alias("order"), h.alias("hash")))
            )["hash"]
            return F.transform(least, lambda h, k: F.when(is_mark(h), chosen(k)).otherwise(h))

        return F.when(F.size(filled) == BINS, least).otherwise(bind(filled, borrow))

    # Hashed once more with the bin, so that copies of one hash do not all match by the same chance.
    low = lambda h, k: F.xxhash64(h, k).bitwiseAND(F.lit((1 << LOW_BITS) - 1)).cast("int")
    return F.transform(bind(bind(ordered, smallest), fill), low)


def packed(own: Column) -> Column:
    """A signature as a string of hexadecimal digits, two for each bin."""
    return F.lower(F.array_join(F.transform(own, lambda v: F.lpad(F.hex(v), LOW_BITS // 4, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two signatures, from 0 to 1."""
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / BINS
    chance = 2.0**-LOW_BITS
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
