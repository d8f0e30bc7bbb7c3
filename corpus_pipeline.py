"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them in
the same columns; the last returns the places of their tokens.  Every stage
is written as Parquet before the next one reads it, so a run that stops can
go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.llm import language, pii, queries, simhash, toxicity
from somatica.session import read_table, rows_at_once, store_table


def whole_rows(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, whatever its columns are called."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, tables_dir: str, languages: list[str] | None = None
) -> DataFrame:
    """Name every document's language in ``lang`` and drop those without a known one.

    Documents go that have no text or no letter, or none of the n-grams of
    the learned languages.  ``languages`` chooses the languages to keep; by
    default all stay.
    """
    judged = language.with_language(whole_rows(docs), queries.learned_languages(spark, tables_dir))
    known = judged.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") > 0))
    if languages is not None:
        known = known.filter(F.col("lang_pred").isin(languages))
    return known.select(F.col("row").withField("lang", F.col("lang_pred")).alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    judged = toxicity.with_toxicity(whole_rows(docs), queries.learned_toxicity(spark, tables_dir))
    return judged.filter("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents of merged sources may share an id, so a document goes by its id
    and its text.  Those without an id come last.  Of equal rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_key", key)
    prints = simhash.with_fingerprint(keyed.select("_key", "text"), shingle=4)
    kept = simhash.with_groups(prints, key="_key", max_bits=4).filter("_key = component_id")
    # Null ids are equal here, and plain columns join faster than structures.
    names = kept.select(F.coalesce("_key.id", F.lit(0)).alias("_id"), "_key.unnamed", F.col("_key.text").alias("_text")).distinct()
    places = {"_id": F.coalesce("doc_id", F.lit(0)), "unnamed": F.col("doc_id").isNull(), "_text": F.xxhash64("text")}
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[c.alias(n) for n, c in places.items()])
    return rows.dropDuplicates([*places]).join(names, [*places], "left_semi").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and correct the length."""
    masked = pii.with_masked_text(pii.with_personal_data(docs, spans="_spans"), spans="_spans")
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of every document into sequences of 2048."""
    return queries.pack_documents(docs)


#: Whole documents pass through Python beside the text that is judged, so few go at a time.
ROWS_AT_ONCE = 2_000

STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    with rows_at_once(spark, ROWS_AT_ONCE):
        for name, stage in STAGES:
            docs = store_table(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
