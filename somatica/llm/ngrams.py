"""Byte n-grams of whole Arrow text columns, hashed to slots of a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Odd multipliers that spread an n-gram's bytes over the slots of a table.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Bytes handled at once; bounds the working memory for long texts.
CHUNK_BYTES = 1 << 18

#: Letters and bytes of other scripts stay, everything else becomes a space.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


def comparable(text: Column) -> Column:
    """The text in lower case with a space at both ends; null counts as empty."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))


def ngram_chunks(texts: pa.StringArray, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers and n-gram codes that cover every n-gram once.

    ``sizes`` are in bytes, up to 8, so a code holds its n-gram exactly; the
    size is not part of it.  No n-gram crosses from one text into the next.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for size in sizes:
        for first in range(offsets[0], offsets[-1], CHUNK_BYTES):
            end = min(first + CHUNK_BYTES + size - 1, offsets[-1])
            letters = LETTERS[data[first:end]]
            count = len(letters) - size + 1
            if count <= 0:
                continue
            codes = letters[:count].astype(np.uint64)
            for place in range(1, size):
                codes |= letters[place : place + count].astype(np.uint64) << np.uint64(8 * place)
            row = np.searchsorted(offsets, first, side="right") - 1
            last = np.searchsorted(offsets, first + count, side="left")
            sizes_here = np.diff(np.clip(offsets[row : last + 1], first, first + count))
            rows = np.repeat(np.arange(row, row + len(sizes_here)), sizes_here)
            # The last places of a text are too near to its end for an n-gram.
            ends = offsets[np.searchsorted(offsets, first, side="right") : np.searchsorted(offsets, first + count + size)] - first
            inside = np.ones(count, bool)
            for place in range(1, size):
                near = ends - place
                inside[near[(near >= 0) & (near < count)]] = False
            yield rows[inside], codes[inside]


def slots(codes: np.ndarray, multiplier: int, bits: int) -> np.ndarray:
    """The slot of each code in a table of ``2 ** bits`` entries."""
    return ((codes * np.uint64(multiplier)) >> np.uint64(64 - bits)).astype(np.int64)
