"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds bit masks of languages, one for every 64.  The masks at an
n-gram's slots, combined with AND, name every language that has the n-gram.
A text is given the language with the most n-grams, after the hits that the
filter's density explains by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from somatica.llm.ngrams import MULTIPLIERS, comparable, ngram_chunks, slots

UNDETERMINED = "und"
#: N-grams of up to five bytes leave room for a text's number in one integer.
CODE_BITS = np.uint64(40)


@dataclass(frozen=True)
class Settings:
    """``sample_rows`` bounds the labelled texts of each language that a filter is learned from.

    An n-gram belongs to a language if at least ``least_share`` of the
    language's texts have it, and at least ``least_ratio`` of the share of the
    language that uses it most; this keeps foreign quotes out.
    """

    sizes: tuple[int, ...] = (3, 5)
    bits: int = 20
    sample_rows: int = 20_000
    least_share: float = 0.002
    least_ratio: float = 0.2
    #: Texts without the n-gram that are added to each language, so that a label with one text claims little.
    doubt: int = 10


@dataclass(frozen=True)
class LanguageFilter:
    languages: tuple[str, ...]
    masks: np.ndarray
    settings: Settings


def learn_languages(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", settings: Settings = Settings()
) -> LanguageFilter:
    """Learn a filter from texts whose language is known.

    Rows without text or language are ignored.  About ``sample_rows`` rows
    of each language, chosen by a hash of ``key``, are used, so rare languages
    are learned from all their texts; the counts are made in Spark, and
    the driver receives only the filter's slots.
    """
    usable = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    totals = {r[0]: r[1] for r in usable.groupBy(lang).count().collect()}
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageFilter((), np.zeros((0, 1 << settings.bits), np.uint64), settings)
    number = F.array_position(F.array(*map(F.lit, languages)), F.col(lang)) - 1
    limits = [F.lit(int(min(1.0, settings.sample_rows / totals[name]) * (1 << 40))).cast("long") for name in languages]
    chosen = F.shiftrightunsigned(F.xxhash64(F.col(key)), 24) < F.get(F.array(*limits), number.cast("int"))
    drawn = {r[0]: r[1] for r in usable.filter(chosen).groupBy(lang).count().collect()}
    sample = usable.filter(chosen).select(comparable(F.col(text)).alias("text"), number.cast("int").alias("lang"))
    sizes = settings.sizes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = np.asarray(batch["lang"])
            for language in np.unique(owner):
                texts = batch["text"].filter(pa.array(owner == language))
                for rows, codes in ngram_chunks(texts, sizes):
                    once = np.unique((rows.astype(np.uint64) << CODE_BITS) | codes) & ((np.uint64(1) << CODE_BITS) - np.uint64(1))
                    found, texts_with = np.unique(once.view(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(np.full(len(found), language, np.int64)), pa.array(texts_with)],
                        ["code", "lang", "texts"],
                    )

    counts = sample.mapInArrow(count, "code long, lang long, texts long").groupBy("code", "lang").agg(F.sum("texts").alias("texts"))
    sampled = [float(drawn.get(name, 0) + settings.doubt) for name in languages]
    share = F.col("texts") / F.element_at(F.array(*map(F.lit, sampled)), (F.col("lang") + 1).cast("int"))
    shares = counts.withColumn("share", share).groupBy("code").agg(
        F.max("share").alias("most"), F.collect_list(F.struct("lang", "share")).alias("each")
    )
    member = shares.select("code", "most", F.explode("each").alias("one")).filter(
        (F.col("one.share") >= settings.least_share) & (F.col("one.share") >= settings.least_ratio * F.col("most"))
    )
    bit = F.expr("shiftleft(1L, cast(one.lang % 64 as int))")
    owners = member.groupBy("code", F.expr("one.lang div 64").alias("part")).agg(F.bit_or(bit).alias("mask"))
    bits = settings.bits

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.asarray(batch["code"]).view(np.uint64)
            for multiplier in MULTIPLIERS:
                yield pa.RecordBatch.from_arrays([pa.array(slots(codes, multiplier, bits)), batch["part"], batch["mask"]], ["slot", "part", "mask"])

    filled = owners.mapInArrow(place, "slot long, part long, mask long").groupBy("slot", "part").agg(F.bit_or("mask").alias("mask")).toArrow()
    masks = np.zeros(((len(languages) + 63) // 64, 1 << bits), np.uint64)
    masks[np.asarray(filled["part"]), np.asarray(filled["slot"])] = np.asarray(filled["mask"]).view(np.uint64)
    return LanguageFilter(languages, masks, settings)


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(df: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, from the whole text.

    The score is the winner's part of all languages' corrected n-grams, from
    0 to 1.  Texts that are null or have no letter are ``und`` with score 0.
    Ties go to the language that comes first in the alphabet.
    """
    kept = [c for c in df.columns if c not in (text, "lang_pred", "score")]
    judged = F.when(has_letters(F.col(text)), comparable(F.col(text)))
    source = df.select(*[F.col(f"`{c}`") for c in kept], judged.alias("_text"))
    schema = StructType(
        [*[df.schema[c] for c in kept], StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    )
    languages, settings = np.array([*model.languages, UNDETERMINED], dtype=object), model.settings
    shared = df.sparkSession.sparkContext.broadcast(model.masks)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = shared.value
        chance = np.array([((masks[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() for k in range(len(languages) - 1)]) ** len(MULTIPLIERS)
        for batch in batches:
            texts = batch["_text"]
            hits, total = np.zeros((len(languages) - 1, len(texts))), np.zeros(len(texts))
            for rows, codes in ngram_chunks(texts, settings.sizes):
                total += np.bincount(rows, minlength=len(texts))
                places = [slots(codes, multiplier, settings.bits) for multiplier in MULTIPLIERS]
                for part, mask in enumerate(masks):
                    found = np.bitwise_and.reduce([mask[place] for place in places])
                    for k in range(64 * part, min(64 * part + 64, len(hits))):
                        hits[k] += np.bincount(rows[(found >> np.uint64(k % 64)) & np.uint64(1) > 0], minlength=len(texts))
            true = np.maximum(0, hits - chance[:, None] * total) / (1 - chance[:, None] + 1e-9)
            known = np.asarray(texts.is_valid()) & (len(hits) > 0)
            best = np.where(known, true.argmax(axis=0) if len(hits) else -1, -1)
            score = np.where(known, true.max(axis=0, initial=0) / np.maximum(true.sum(axis=0), 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(languages[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                [*kept, "lang_pred", "score"],
            )

    return source.mapInArrow(identify, schema)
