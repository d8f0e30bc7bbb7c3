"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.llm import collocations, embeddings, language, packing, pii, simhash, token_counts, tokens, toxicity, warc
from somatica.session import new_run_folder, read_table


def vocabulary_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = tokens.load_vocabulary(vocabulary_file("byte_bpe_50k.json"))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = tokens.with_token_ids(documents, vocabulary)
    digests = encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    return tokens.with_decoded_text(digests, vocabulary, text="decoded").select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_counts_of_documents(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit``.

    The counts go to a new cache, so the result owes nothing to earlier runs.
    """
    vocabulary = tokens.load_vocabulary(vocabulary_file("word_bpe_49k.json"))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(documents, vocabulary, new_run_folder(spark, "token_counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    vocabulary = tokens.load_vocabulary(vocabulary_file("byte_bpe_50k.json"))
    capacity = packing.Capacity()
    encoded = tokens.with_token_ids(documents.select("doc_id", "text"), vocabulary)
    pieces = packing.cut_pieces(encoded, capacity)
    return packing.pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learned_languages(spark: SparkSession, tables_dir: str) -> language.LanguageFilter:
    """The language filter of the training documents."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return language.learn_languages(documents.filter(~held_out(F.col("doc_id"))))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    documents = read_table(spark, tables_dir, "documents")
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return language.with_language(rows, learned_languages(spark, tables_dir))


def learned_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of the training documents' labels.

    At most ``sample_rows`` labels are drawn, so they are small enough to be
    sent to the documents instead of shuffling the texts.
    """
    settings = toxicity.Settings()
    labels = read_table(spark, tables_dir, "labels").filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(settings.sample_rows)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.learn_toxicity(documents.join(F.broadcast(drawn), "doc_id"), settings=settings)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, from its text alone."""
    documents = read_table(spark, tables_dir, "documents")
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    scored = toxicity.with_toxicity(rows, learned_toxicity(spark, tables_dir))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    grouped = simhash.with_groups(simhash.with_fingerprint(documents, shingle=4), max_bits=4)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return embeddings.with_near_links(vectors, threshold=0.9)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    base = [kind.name for kind in pii.KINDS[:4]]
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}") for name in base]
    return pii.with_personal_data(documents).select(
        "doc_id",
        *counts,
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        F.array_join(F.transform("spans", lambda s: F.round(s["score"], 1).cast("string")), ",").alias("scores"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read the archives back by their index."""
    pages = read_table(spark, tables_dir, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    folder = new_run_folder(spark, "archives")
    records = warc.read_records(warc.write_archives(warc.with_revisits(pages), folder), folder)
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select(
        F.col("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to"
    )


def phrases_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language's documents."""
    documents = read_table(spark, tables_dir, "documents")
    language_name = F.coalesce("lang", F.lit(language.UNDETERMINED))
    found, totals = collocations.frequent_phrases(documents, "text", language_name, least=100, longest=5)
    return collocations.collocations(found, totals, top=2000).withColumnRenamed("group", "lang")
