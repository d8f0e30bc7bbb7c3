"""Toxicity scores from character n-grams weighted by naive Bayes ratios.

A text's features are the byte n-grams that it has, whatever their number.
Each counts with the log of how much likelier toxic texts are to have it than
others, and a logistic regression over these values gives the final weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from somatica.llm.ngrams import MULTIPLIERS, comparable, ngram_chunks, slots

#: Texts whose n-grams are counted at once; bounds a task's memory.
COUNTED_TEXTS = 128
#: Slots that a task passes on at once.
SENT_SLOTS = 1 << 16


@dataclass(frozen=True)
class Settings:
    """``sample_rows`` bounds the labelled texts that a model is learned from.

    An n-gram becomes a feature if it is in ``least_texts`` sampled texts and
    its log-count ratio is ``least_deviations`` standard errors from zero.
    """

    sizes: tuple[int, ...] = (4, 6)
    bits: int = 20
    sample_rows: int = 20_000
    least_texts: int = 5
    least_deviations: float = 6.0
    regularisation: float = 1e-3
    iterations: int = 30


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    intercept: float
    settings: Settings


def present_slots(texts: pa.StringArray, settings: Settings, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows and slots of the distinct n-grams of each text (those ``wanted``)."""
    pairs = [np.zeros(0, np.int64)]
    for rows, codes in ngram_chunks(texts, settings.sizes):
        slot = slots(codes, MULTIPLIERS[0], settings.bits)
        if wanted is not None:
            keep = wanted[slot]
            rows, slot = rows[keep], slot[keep]
        pairs.append(np.unique((rows << settings.bits) | slot))
    found = np.unique(np.concatenate(pairs))
    return found >> settings.bits, found & ((1 << settings.bits) - 1)


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", settings: Settings = Settings()) -> ToxicityModel:
    """Learn a model from texts labelled 0 or 1; other rows are ignored.

    ``labelled`` should hold about ``settings.sample_rows`` rows at most.
    Without both labels the model gives every text the share of ones.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(
        comparable(F.col(text)).alias("text"), F.col(label).cast("int").alias("label")
    )
    size = 1 << settings.bits
    totals = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        certain = 12.0 * (1 if 1 in totals else -1)
        return ToxicityModel(np.zeros(size, np.float32), certain, settings)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = np.zeros((2, size), np.int64)
        for batch in (whole.slice(k, COUNTED_TEXTS) for whole in batches for k in range(0, whole.num_rows, COUNTED_TEXTS)):
            owner, slot = present_slots(batch["text"], settings)
            toxic = np.asarray(batch["label"])[owner] == 1
            for total, own in zip(each, (toxic, ~toxic)):
                found, texts = np.unique(slot[own], return_counts=True)
                total[found] += texts
        used = np.flatnonzero(each.any(axis=0))
        for first in range(0, len(used), SENT_SLOTS):
            some = used[first : first + SENT_SLOTS]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, each[0][some], each[1][some])], ["slot", "ones", "zeros"])

    counted = rows.mapInArrow(count, "slot long, ones long, zeros long").groupBy("slot").agg(F.sum("ones"), F.sum("zeros"))
    table = counted.toArrow()
    slot, ones, zeros = (np.asarray(c) for c in table.columns)
    in_toxic, in_clean = (ones + 1) / (totals[1] + 2), (zeros + 1) / (totals[0] + 2)
    ratio = np.log(in_toxic / in_clean)
    error = np.sqrt((1 - in_toxic) / (ones + 1) + (1 - in_clean) / (zeros + 1))
    chosen = (ones + zeros >= settings.least_texts) & (np.abs(ratio) >= settings.least_deviations * error)
    # Slots that nothing tells apart still leave a model: the share of ones.
    ratios = np.zeros(size, np.float32)
    ratios[slot[chosen]] = ratio[chosen]
    index = np.cumsum(ratios != 0) - 1
    width = int((ratios != 0).sum())
    if not width:
        return ToxicityModel(ratios, float(np.log(totals[1] / totals[0])), settings)
    shared = rows.sparkSession.sparkContext.broadcast((ratios, index))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, places = shared.value
        for batch in batches:
            owner, slot = present_slots(batch["text"], settings, values != 0)
            starts = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
            features = [pa.ListArray.from_arrays(starts, pa.array(x[slot].astype(t))) for x, t in ((places, np.int32), (values, float))]
            yield pa.RecordBatch.from_arrays([batch["label"], *features], ["label", "places", "values"])

    sparse = rows.mapInArrow(select, "label int, places array<int>, values array<double>")
    schema = StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])
    vectors = sparse.rdd.map(lambda r: (float(r[0]), SparseVector(width, r[1], r[2]))).toDF(schema).cache()
    fitted = LogisticRegression(
        regParam=settings.regularisation, maxIter=settings.iterations, standardization=False
    ).fit(vectors)
    vectors.unpersist()
    weights = ratios.copy()
    weights[ratios != 0] *= fitted.coefficients.toArray()
    return ToxicityModel(weights, float(fitted.intercept), settings)


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``score``, the chance from 0 to 1 that it is toxic.

    The whole text is read.  Null and empty texts have no n-gram and get the
    score of the intercept alone.
    """
    kept = [c for c in df.columns if c not in (text, "score")]
    source = df.select(*[F.col(f"`{c}`") for c in kept], comparable(F.col(text)).alias("_text"))
    schema = StructType([*[df.schema[c] for c in kept], StructField("score", DoubleType())])
    shared = df.sparkSession.sparkContext.broadcast(model.weights)
    intercept, settings = model.intercept, model.settings

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        wanted = weights != 0
        for batch in batches:
            owner, slot = present_slots(batch["_text"], settings, wanted)
            total = intercept + np.bincount(owner, weights[slot].astype(float), minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], [*kept, "score"]
            )

    return source.mapInArrow(score, schema)
