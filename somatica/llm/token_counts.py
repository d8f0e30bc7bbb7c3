"""Token counts that are computed once per distinct text and tokenizer.

Counts are stored under a digest of the text and of the tokenizer's
definition.  A run joins its texts to the stored counts by digest, encodes
one copy of each text that is missing and appends the new counts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somatica.llm.tokens import SPACE, Vocabulary, with_token_ids

CACHE_SCHEMA = "digest binary, n_tokens long"


def content_digest(text: Column, vocabulary: Vocabulary) -> Column:
    """Digest of a text and a tokenizer; equal digests mean equal counts.

    Vocabularies that drop white space count texts alike that differ only in
    the length of their gaps.
    """
    version = hashlib.sha256(vocabulary.definition.encode()).hexdigest()
    content = F.regexp_replace(text, f"{SPACE}+", " ") if vocabulary.drops_space else text
    return F.unhex(F.sha2(F.concat(F.lit(version), content), 256))


def with_token_counts(df: DataFrame, vocabulary: Vocabulary, cache: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    Null counts as the empty text, which has no tokens.  ``cache`` is a
    folder of Parquet files in shared storage; it is created when missing and
    may serve many tables and tokenizers.  Runs that add the same text at the
    same time leave equal rows, which count once.
    """
    spark = df.sparkSession
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    filled = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(f"`{c}`") for c in df.columns if c not in (text, "n_bytes", "n_tokens")]
    digest = content_digest(filled, vocabulary).alias("digest")

    known = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    # One copy of each text leaves a map task, however many there are.
    distinct = df.select(digest, filled.alias("text")).dropDuplicates(["digest"])
    misses = distinct.join(known, "digest", "left_anti")
    counted = with_token_ids(misses, vocabulary).select(
        "digest", (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    )
    counted.write.mode("append").parquet(cache)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    # The caller may have a column named digest, too.
    rows = df.select(*kept, F.octet_length(filled).cast("long").alias("n_bytes"), digest.alias("_text_digest"))
    return rows.join(counts.withColumnRenamed("digest", "_text_digest"), "_text_digest", "left").drop("_text_digest")
