"""Words of whole Arrow text columns, numbered by value."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes, which bounds the working memory.
GROUP_BYTES = 1 << 21
#: White space in the sense of ``[\x20\x09-\x0D]``.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Words:
    """The words of some texts in order.

    ``codes`` numbers each word by its value in ``values``; ``rows`` is the
    text it stands in, and ``pieces`` rises wherever a text ends or a
    breaking character lies between two words.
    """

    codes: np.ndarray
    values: pa.StringArray
    rows: np.ndarray
    pieces: np.ndarray


def text_groups(texts: pa.StringArray) -> Iterator[tuple[int, int]]:
    """First and last-but-one row of groups of whole texts that fit ``GROUP_BYTES`` or are a single text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, int(offsets[first]) + GROUP_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def split_words(texts: pa.StringArray, spaces: bytes = WHITE_SPACE, breaks: bytes = b"", lower: bool = False) -> Words:
    """All words of ``texts``: the longest stretches without ``spaces`` and ``breaks``.

    Both are ASCII characters, so words keep every other character.  With
    ``lower``, A-Z become a-z and no other letter changes.  ``texts`` must
    have no nulls.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    ends = offsets - offsets[0]
    kinds = np.zeros(256, np.uint8)
    kinds[list(spaces)] = 1
    kinds[list(breaks)] = 2
    kind = kinds[data]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(data)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)

    letters = data[inside]
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[ord("A") : ord("Z") + 1] += 32
        letters = table[letters]
    before = np.cumsum(inside, dtype=np.int32)
    places = np.append(before[starts] - 1, len(letters)).astype(np.int32)
    array = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(letters))
    encoded = array.dictionary_encode()

    rows = np.searchsorted(ends, starts, side="right") - 1
    cut = np.zeros(len(starts), bool)
    if len(starts):
        cut[1:] = rows[1:] != rows[:-1]
        if breaks:
            passed = np.cumsum(kind == 2, dtype=np.int32)[starts]
            cut[1:] |= passed[1:] != passed[:-1]
    return Words(np.asarray(encoded.indices), encoded.dictionary, rows, np.cumsum(cut))
