"""The corpus pipeline and its stages on made-up documents."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the quick brown fox jumps over the lazy dog and runs into the green forest number {}"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und läuft in den grünen wald nummer {}"


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    docs = [(k, (GERMAN if k % 3 == 0 else ENGLISH).format(" ".join(str(k * j) for j in range(9))), "de" if k % 3 == 0 else "en", "made up", 0) for k in range(60)]
    # Null, empty, wordless, very long and repeated texts, and one in a script that is not learned.
    docs += [(100, None, None, "a", None), (101, "", "en", "a", 0), (102, "123 !?", "en", "a", 0), (104, "ελληνικά", None, "a", 0),
             (103, " ".join(ENGLISH.format(k) for k in range(3_000)), "en", "a", 0), (105, docs[1][1], "en", "copy", 0)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 10 == 9)) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def documents(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", 0) for row in rows], SCHEMA)


def test_languages_are_named_and_unknown_ones_go(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("row", F.lit(1))
    found = {r.doc_id: r.lang for r in pipeline.keep_known_languages(spark, docs, tables_dir).collect()}
    assert set(found) == {*range(60), 103, 105}
    assert found[0] == "de" and found[1] == found[103] == "en"
    only = pipeline.keep_known_languages(spark, docs, tables_dir, languages=["de"])
    assert {r.doc_id for r in only.collect()} == {k for k, name in found.items() if name == "de"}
    assert only.columns == docs.columns


def test_texts_that_share_an_id_are_not_copies(spark, tables_dir):
    long = " ".join(f"word{k}" for k in range(200))
    rows = [(1, "one two three four five"), (1, "something else entirely is written here"), (2, "one two three four five"),
            (3, long), (4, long + " more"), (None, long), (None, "no id but a text of its own"), (5, None), (6, ""), (3, long)]
    kept = pipeline.drop_near_copies(spark, documents(spark, rows), tables_dir).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(1, rows[0][1]), (1, rows[1][1]), (3, long), (0, rows[6][1]), (5, "")]
    )


def test_many_finds_in_one_text_are_all_masked(spark, tables_dir):
    text = " ".join(f"a{k}@b.example é" for k in range(5_000))
    masked = pipeline.mask_personal_data(spark, documents(spark, [(1, text), (2, None), (3, "clean")]), tables_dir)
    found = {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}
    hidden = " ".join(["[EMAIL] é"] * 5_000)
    assert found == {1: (hidden, len(hidden)), 2: (None, 0), 3: ("clean", 5)}


def test_all_stages_take_what_the_one_before_kept(spark, tables_dir):
    placed = pipeline.run(spark, tables_dir).collect()
    ids = {r.doc_id for r in placed}
    assert 103 in ids and 105 not in ids and not ids & {100, 101, 102, 104}
    used = {}
    for row in placed:
        used[row.sequence_id] = used.get(row.sequence_id, 0) + row.length
    assert max(used.values()) <= 2048


def test_few_whole_documents_pass_through_python_at_once(spark, tables_dir, monkeypatch):
    def batch_sizes(spark, docs, tables_dir):
        return docs.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.num_rows])], ["rows"]) for b in batches), "rows long")

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    monkeypatch.setattr(pipeline, "STAGES", [("sizes", batch_sizes)])
    monkeypatch.setattr(pipeline, "ROWS_AT_ONCE", 7, raising=False)
    sizes = [row.rows for row in pipeline.run(spark, tables_dir).collect()]
    assert sum(sizes) == 66 and max(sizes) <= 7
    assert spark.conf.get(name) == before


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_an_empty_table(spark, tables_dir, name, stage):
    empty = spark.createDataFrame([], SCHEMA)
    assert stage(spark, empty, tables_dir).collect() == []
