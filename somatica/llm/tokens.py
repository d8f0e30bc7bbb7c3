"""Byte-pair encoding and decoding through a table of distinct words.

Spark splits every text into the tokenizer's words.  In each Arrow batch the
words are reduced to their distinct values, each of which is encoded once,
and the ids are joined back by position.  No row is shuffled: a table of
words for the whole corpus would have to move every occurrence of every word
to its ids and back.

Ids travel as packed little-endian unsigned 32-bit integers, the layout that
training jobs map into memory.  ``octet_length(ids) / 4`` is their number.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

SPACE = r"\p{IsWhite_Space}"

#: Words as a byte-level vocabulary defines them.
BYTE_LEVEL_WORDS = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|{SPACE}+(?![^{SPACE}])|{SPACE}+"
)
#: Words of a vocabulary that lower-cases text and marks where words end.
WORD_END_WORDS = rf"(?i:'s|'t|'re|'ve|'m|'ll|'d)|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"

#: Distinct words that the tokenizer gets at once; bounds its working memory.
ENCODE_BATCH = 20_000
#: Words of this many characters or more take the tokenizer itself.
LONG_WORD = 200


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON file and the way its texts fall into words.

    Texts that hold one of the ``special`` strings, or match ``unsafe``
    (characters that the JVM does not know yet, marks that normalisation may
    merge into a neighbour), are not split but encoded whole.
    """

    definition: str
    words: str
    special: tuple[str, ...]
    unsafe: str
    drops_space: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer definition on the driver; it is a few megabytes."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parsed = json.loads(definition)
    special = tuple(token["content"] for token in parsed["added_tokens"])
    if parsed.get("normalizer") is None:
        return Vocabulary(definition, BYTE_LEVEL_WORDS, special, r"\p{Cn}", drops_space=False)
    return Vocabulary(definition, WORD_END_WORDS, special, r"[\p{Cn}\p{M}İ]", drops_space=True)


def stays_whole(text: Column, vocabulary: Vocabulary) -> Column:
    return reduce(Column.__or__, [text.contains(s) for s in vocabulary.special], text.rlike(vocabulary.unsafe))


def with_token_ids(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by the packed token ids of the whole text.

    Null and empty texts get no ids.  Special strings inside a text become
    their special ids, as the tokenizer does by default; none are added.
    Every other column passes through; one already called ``ids`` is replaced.
    """
    kept = [c for c in df.columns if c not in (text, ids)]
    filled = F.coalesce(F.col(text), F.lit(""))
    whole = stays_whole(filled, vocabulary)
    source = df.select(
        *[F.col(f"`{c}`") for c in kept],
        F.when(~whole, F.regexp_extract_all(filled, F.lit(vocabulary.words), F.lit(0))).alias("words"),
        F.when(whole, filled).alias("whole"),
    )
    schema = StructType([*[df.schema[c] for c in kept], StructField(ids, BinaryType())])
    definition = vocabulary.definition

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        encode_word = word_encoder(tokenizer, definition)
        for batch in batches:
            words, texts = batch.columns[len(kept) :]
            packed = encode_words(encode_word, words)
            if texts.null_count < len(texts):
                encoded = [np.array(tokenizer.encode(t.as_py(), add_special_tokens=False).ids, "<u4").tobytes() if t.is_valid else None for t in texts]
                packed = pc.coalesce(pa.array(encoded, pa.binary()), packed)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], packed], [*kept, ids])

    return source.mapInArrow(encode, schema)


def word_encoder(tokenizer, definition: str) -> Callable[[list[str]], list[list[int]]]:
    """A function from words to their ids.

    Where ids follow the order of the merges, as in byte-level vocabularies,
    they serve as merge ranks for tiktoken, which encodes short words several
    times faster; long words and other vocabularies take the tokenizer itself.
    """

    def plain(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    parsed = json.loads(definition)
    ids = parsed["model"]["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in parsed["model"]["merges"]]
    if parsed.get("normalizer") is not None or merged != sorted(set(merged)):
        return plain
    import tiktoken

    added = {token["id"] for token in parsed["added_tokens"]}
    ranks = {piece: i for i, piece in enumerate(piece_bytes(definition)) if i not in added}
    fast = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def ranked(words: list[str]) -> list[list[int]]:
        return [fast.encode_ordinary(w) if len(w) < LONG_WORD else plain([w])[0] for w in words]

    return ranked


def encode_words(encode_word: Callable[[list[str]], list[list[int]]], words: pa.ListArray) -> pa.Array:
    """Packed ids of each list of words; each distinct word is encoded once."""
    starts = np.asarray(words.offsets, dtype=np.int64)
    coded = words.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
    distinct = coded.dictionary
    lengths, ids = [np.zeros(1, np.int64)], [np.zeros(0, "<u4")]
    for first in range(0, len(distinct), ENCODE_BATCH):
        part = encode_word(distinct.slice(first, ENCODE_BATCH).to_pylist())
        lengths.append(np.fromiter(map(len, part), np.int64, len(part)))
        ids.append(np.fromiter(chain.from_iterable(part), "<u4"))
    # Each word's ids as one binary value: taking them by position packs them.
    table = pa.Array.from_buffers(
        pa.large_binary(),
        len(distinct),
        [None, pa.py_buffer(4 * np.cumsum(np.concatenate(lengths))), pa.py_buffer(np.concatenate(ids))],
    )
    return join_pieces(table, coded.indices, starts - starts[0])


def join_pieces(table: pa.Array, positions: pa.Array, starts: np.ndarray) -> pa.Array:
    """Concatenate ``table[positions]`` between each two ``starts``."""
    taken = table.take(positions)
    _, offsets, data = taken.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(taken) + 1, 8 * taken.offset)
    joined = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(bounds[starts].copy()), data or pa.py_buffer(b"")]
    )
    return pc.cast(joined, pa.binary())


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace packed byte-level ids by the text they stand for.

    The ids of a batch are joined to the table of pieces by id.  Bytes that
    are not valid UTF-8 become replacement characters; null stays null.
    """
    kept = [c for c in df.columns if c not in (text, ids)]
    schema = StructType([*[df.schema[c] for c in kept], StructField(text, StringType())])
    pieces = piece_bytes(vocabulary.definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces, pa.large_binary())
        for batch in batches:
            packed = batch.column(len(kept)).cast(pa.large_binary())
            sizes = np.asarray(pc.fill_null(pc.binary_length(packed), 0), dtype=np.int64) // 4
            flat = np.frombuffer(b"".join(v.as_buffer() for v in packed if v.is_valid), np.uint32)
            joined = join_pieces(table, pa.array(flat), np.concatenate([[0], np.cumsum(sizes)]))
            try:
                texts = joined.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([v.as_py().decode("utf-8", "replace") for v in joined], pa.string())
            if packed.null_count:
                texts = pc.if_else(packed.is_valid(), texts, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts], [*kept, text])

    return df.select(*[F.col(f"`{c}`") for c in kept], ids).mapInArrow(decode, schema)


def piece_bytes(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, by id."""
    parsed = json.loads(definition)
    by_id = {i: piece for piece, i in parsed["model"]["vocab"].items()}
    by_id |= {token["id"]: token["content"] for token in parsed["added_tokens"]}
    # Printable bytes stand for themselves; the others follow from code point 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(hidden)}
    return [bytes(to_byte[c] for c in by_id.get(i, "")) for i in range(max(by_id) + 1)]
