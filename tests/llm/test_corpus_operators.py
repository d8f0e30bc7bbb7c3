"""Corpus operators against plain versions of the same rules, on made-up rows."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from somatica.llm import (
    embeddings, language, minhash, packing, pii, queries, simhash, token_counts, tokens, toxicity, warc,
)
from somatica.llm.components import connected_components

# Made-up texts: null, empty, blank, repeated, very long, special strings and other scripts.
TEXTS = [
    None, "", "  \n ", "One text, twice.", "One text, twice.", "word " * 20_000, "a<|endoftext|>b  c",
    "日本語 テスト 123", "It's DON'T we'll é İ", "Mail a@b.co or +1 (310) 555-4510 from 10.0.0.1.", "x" * 5_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns that clash with what the operators return."""
    rows = [(n, text, "kept", 7) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int")


@pytest.fixture(scope="module")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer(docs, tokenizer_file, name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file(name))
    vocabulary = tokens.load_vocabulary(tokenizer_file(name))
    encoded = tokens.with_token_ids(docs, vocabulary)
    for row in encoded.collect():
        expected = plain.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.source == "kept"
    if name.startswith("byte"):
        decoded = {r.doc_id: r.text for r in tokens.with_decoded_text(encoded, vocabulary).collect()}
        assert decoded == {n: text or "" for n, text in enumerate(TEXTS)}


def test_token_counts_come_from_the_cache_the_second_time(spark, docs, tokenizer_file, scratch):
    vocabulary = tokens.load_vocabulary(tokenizer_file("word_bpe_49k.json"))
    first = token_counts.with_token_counts(docs, vocabulary, f"{scratch}/cache").orderBy("doc_id").collect()
    stored = spark.read.parquet(f"{scratch}/cache").count()
    assert stored == len({re.sub(r"\s+", " ", t or "") for t in TEXTS})
    assert token_counts.with_token_counts(docs, vocabulary, f"{scratch}/cache").orderBy("doc_id").collect() == first
    assert spark.read.parquet(f"{scratch}/cache").count() == stored
    assert [r.n_bytes for r in first] == [len((t or "").encode()) for t in TEXTS]
    assert (first[0].n_tokens, first[3].n_tokens) == (0, 5)


def test_packing_is_gapless_and_nearly_full(docs, tokenizer_file):
    capacity = packing.Capacity(tokens=64, documents=64, attention=64**2)
    encoded = tokens.with_token_ids(docs.drop("n_tokens"), tokens.load_vocabulary(tokenizer_file("byte_bpe_50k.json")))
    placed = packing.pack(packing.cut_pieces(encoded, capacity).drop("ids"), capacity).collect()
    sequences = {}
    for row in placed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert len(sequences) <= sum(r.length for r in placed) / 64 + 2
    assert {r.length for r in placed if r.piece > 0} == {64}


def test_best_fit_holds_every_capacity():
    lengths = np.random.default_rng(5).integers(1, 100, 500)
    capacity = packing.Capacity(tokens=100, documents=3, attention=6_000)
    lengths = lengths[lengths**2 <= 6_000]
    bins, _ = packing.best_fit(lengths, capacity)
    for measure, most in ((lengths, 100), (np.ones_like(lengths), 3), (lengths**2, 6_000)):
        assert np.bincount(bins, measure).max() <= most


def test_pieces_beyond_a_capacity_are_refused():
    assert len(packing.best_fit(np.zeros(0, np.int64), packing.Capacity())[0]) == 0
    with pytest.raises(ValueError, match="90 tokens"):
        packing.best_fit(np.array([10, 90]), packing.Capacity(tokens=100, documents=3, attention=5_000))


def test_columns_named_like_working_columns(docs, tokenizer_file, scratch):
    named = docs.withColumn("digest", F.lit("own")).withColumn("component_id", F.lit(-1))
    vocabulary = tokens.load_vocabulary(tokenizer_file("word_bpe_49k.json"))
    counted = token_counts.with_token_counts(named, vocabulary, f"{scratch}/named").collect()
    assert len(counted) == len(TEXTS) and {r.digest for r in counted} == {"own"}
    groups = simhash.with_groups(simhash.with_fingerprint(named))
    assert groups.columns.count("component_id") == 1
    assert {r.doc_id: r.component_id for r in groups.collect()}[4] == 3


def luhn(number):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    found = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", match[0])
            fits = {
                "email": lambda: True,
                "ip": lambda: all(int(part) <= 255 for part in match[0].split(".")),
                "card": lambda: 14 <= len(number) <= 19 and luhn(number),
                "phone": lambda: 10 <= len(number) <= 15,
            }
            if fits[kind]():
                found.append((match.start(), order, match.end(), kind))
    return sorted(found)


def test_personal_data_matches_plain_search(spark):
    # Invented and random text; none of the numbers belongs to anyone.
    rng = np.random.default_rng(3)
    texts = [None, "", "😀 +1 (310) 555-4510 é a@b.co", "a@b.c.d@e.f_g@h.i", "1.2.3.4.5.6.7.8 00255.1.1.1 300.1.1.1", "4111 1111 1111 1111"]
    texts += [f"u{n}@x.org " * 700 for n in range(2)]
    texts += ["".join(rng.choice(list("a@.1+ -(5é4"), 80)) for _ in range(500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.with_personal_data(rows, kinds=pii.KINDS[:4]).collect():
        assert [tuple(s)[:4] for s in row.spans] == plain_spans(texts[row.doc_id] or "")


def test_account_numbers_need_their_checksum_and_masks_hide_spans(spark):
    # The published example number of the standard, then one with a wrong digit.
    rows = spark.createDataFrame([("iban GB82 WEST 1234 5698 7654 32.",), ("iban GB83 WEST 1234 5698 7654 32.",), (None,)], "text string")
    masked = [r.text for r in pii.with_masked_text(pii.with_personal_data(rows)).collect()]
    assert masked == ["iban [IBAN].", "iban GB83 WEST 1234 5698 7654 32.", None]


def test_words_nearby_raise_the_score(spark):
    # Made-up sentences around one example number.
    rows = spark.createDataFrame([("please call +1 310 555 4510",), ("part no +1 310 555 4510",)], "text string")
    found = [[round(s.score, 1) for s in r.spans] for r in pii.with_personal_data(rows).collect()]
    assert found == [[0.9], [0.7]]
    assert [len(r.spans) for r in pii.with_personal_data(rows, least_score=0.8).collect()] == [1, 0]


def test_account_numbers_end_before_the_next_word(spark):
    # Published example numbers in made-up sentences.
    texts = {
        "SE45 5000 0000 0583 9825 7466 SEK": "[IBAN] SEK",
        "BE68 5390 0754 7034 15 May": "[IBAN] 15 May",
        "BE68 5390 0754 7034 AT61 1904 3002 3457 3201": "[IBAN] [IBAN]",
        "QQ12 3456 7890 BE68539007547034 1500 EUR": "QQ12 3456 7890 [IBAN] 1500 EUR",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in pii.with_masked_text(pii.with_personal_data(rows, kinds=pii.KINDS[4:])).collect()] == [*texts.values()]


def components_of(size, near):
    names = np.arange(size)
    for _ in range(size):
        names = np.array([min(names[k], *names[near[k]]) if near[k].any() else names[k] for k in range(size)])
    return names.tolist()


@pytest.mark.parametrize("blocks", [None, 4])
def test_simhash_groups_match_all_pairs(spark, blocks):
    rng = np.random.default_rng(11)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(300)]
    prints = np.array([int(centres[n % 40]) ^ flip for n, flip in enumerate(flips)], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    rows = spark.createDataFrame([(n, int(p)) for n, p in enumerate(prints.view(np.int64))], "doc_id long, fingerprint long")
    expected = components_of(300, near)
    if blocks is None:
        assert [r.component_id for r in simhash.with_groups(rows).orderBy("doc_id").collect()] == expected
    links = simhash.near_links(rows.select("fingerprint").distinct(), 4, blocks)
    names = {r.node: r.component for r in connected_components(links).collect()}
    found = [names.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len({*zip(found, expected, strict=True)}) == len(set(expected)) == len(set(found))


def test_full_leaves_are_split_without_losing_links(spark):
    # Made-up fingerprints that agree on half of their bits, so that every leaf is full; many are near one another.
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**32, 300, dtype=np.uint64)
    prints = np.unique([int(centres[n % 300]) ^ sum(1 << int(b) for b in rng.choice(32, n % 6, replace=False)) for n in range(1500)]).astype(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    rows = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    names = {r.node: r.component for r in connected_components(simhash.near_links(rows, 4, leaf_rows=64)).collect()}
    found, expected = [names.get(int(p), int(p)) for p in prints], components_of(len(prints), near)
    assert len({*zip(found, expected, strict=True)}) == len(set(expected)) == len(set(found))


@pytest.mark.parametrize("shared", [0, 24])
def test_triangle_bounds_save_comparisons(shared):
    rng = np.random.default_rng(6)
    prints = rng.integers(0, 2**63, 20_000, dtype=np.uint64) >> np.uint64(shared)
    tree = simhash.choose_vantages(prints[:4000], 4)
    _, nodes, home = simhash.rooms_of(prints, np.full(len(prints), 8), tree, 4)
    assert home.sum() == len(prints)
    compared = (np.bincount(nodes[home], minlength=512) * np.bincount(nodes, minlength=512)).sum()
    assert compared < 0.5 * len(prints) ** 2


def test_simhash_of_odd_texts(docs):
    prints = {r.doc_id: r.fingerprint for r in simhash.with_fingerprint(docs).collect()}
    assert prints[0] == prints[1] == prints[2] == 0
    assert prints[3] == prints[4] != 0


def test_long_chain_is_one_component(spark):
    edges = spark.range(400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(edges).select("component").distinct().count() == 1
    assert connected_components(edges.limit(0)).count() == 0


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = [v + rng.normal(0, 0.1, 16) for v in rng.normal(0, 1, (30, 16)) for _ in range(6)]
    vectors += [vectors[0], vectors[0]]
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [], [None] * 16]
    rows = [(n, v if v is None else list(map(lambda x: x if x is None else float(x), v))) for n, v in enumerate([*vectors, *odd])]
    result = embeddings.with_near_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    count = len(vectors)
    assert [r.n_links for r in result] == [*near.sum(axis=1).tolist(), *[0] * len(odd)]
    assert [r.component_id for r in result] == [*components_of(count, near), *range(count, count + len(odd))]


def test_embedding_links_are_found_in_a_crowd(spark):
    # Made-up vectors: most have a mutual cosine of 0.8, and 1000 pairs among them one of about 0.91.
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    own, change = unit(rng.normal(size=(5000, 128))), unit(rng.normal(size=(1000, 128)))
    own = np.concatenate([own, unit(0.55 * own[:1000] + 0.835 * change)])
    units = unit(np.sqrt(0.8) * unit(rng.normal(size=(1, 128))) + np.sqrt(0.2) * own)
    links = (units @ units.T >= 0.9).sum() - len(units)
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(units)], "vec_id long, embedding array<double>")
    found = embeddings.with_near_links(rows).agg(F.sum("n_links")).first()[0]
    assert links > 1000 and 0.98 * links <= found <= links


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{n}" for n in range(600)]
    rows = [(" ".join(words), " ".join(words[k:] + [f"v{n}" for n in range(k)])) for k in (0, 150, 300, 600)] + [(None, "")]
    signed = spark.createDataFrame(rows, "a string, b string")
    near = signed.select(minhash.likeness(minhash.signature(F.col("a")), minhash.signature(F.col("b")))).collect()
    assert near[0][0] == near[4][0] == 1.0
    assert [r[0] for r in near[1:4]] == pytest.approx([446 / 746, 296 / 896, 0], abs=0.15)


def test_single_words_do_not_look_alike(spark):
    words = spark.range(2000).select(minhash.signature(F.concat(F.lit("w"), "id")).alias("one"), minhash.signature(F.concat(F.lit("v"), "id")).alias("other"))
    assert words.agg(F.max(minhash.likeness(F.col("one"), F.col("other")))).first()[0] < 0.1


def test_archives_give_back_every_page(spark, scratch):
    large = "<p>é</p>" * 300
    pages = [(1, "http://a/ b", large), (2, None, large), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short")]
    source = spark.createDataFrame(pages, "record_id long, url string, payload string")
    index = warc.write_archives(warc.with_revisits(source), f"{scratch}/warc")
    records = {r.record_id: r for r in warc.read_records(index, f"{scratch}/warc").collect()}
    assert {n: (r.record_type, r.refers_to) for n, r in records.items()} == {
        n: ("revisit", 2) if n == 1 else ("response", None) for n in range(1, 7)
    }
    assert records[2].payload.decode() == large
    assert all(r.payload_digest == hashlib.sha1((pages[n - 1][2] or "").encode()).hexdigest() for n, r in records.items())
    files = [r.file for r in index.select("file").distinct().collect()]
    assert sorted(warc.index_archives(spark, f"{scratch}/warc", files).collect()) == sorted(index.collect())


def test_languages_and_toxicity_hold_out(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    judged = queries.languages_of_documents(spark, tables).join(known, "doc_id").filter("held_out and lang_pred != 'und'")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter("toxic is not null").select("doc_id", "toxic")
    scored = queries.toxicity_of_documents(spark, tables).join(labels, "doc_id").filter("held_out")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_rare_languages_are_learned_from_large_tables(spark):
    # Made-up texts: 3000 of one language and 10 of another.
    rows = [(n, f"the house and the garden {n}", "en") for n in range(3000)] + [(n, "talo ja puutarha ovat", "fi") for n in range(3000, 3010)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(labelled, settings=language.Settings(sample_rows=50))
    judged = language.with_language(labelled.filter("doc_id >= 2990"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in judged] == [*["en"] * 10, *["fi"] * 10]


def test_more_languages_than_bits_in_a_mask(spark):
    # Made-up languages of random words.
    rng = np.random.default_rng(6)
    rows = [(n, " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(8)), f"l{n:03}") for n in range(130)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = language.with_language(labelled, language.learn_languages(labelled)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in judged] == [name for _, _, name in rows]


def test_models_without_examples_still_answer(spark, docs):
    labelled = docs.limit(0).withColumns({"lang": F.lit("en"), "toxic": F.lit(1)})
    assert {r.lang_pred for r in language.with_language(docs, language.learn_languages(labelled)).collect()} == {"und"}
    assert {r.score < 0.5 for r in toxicity.with_toxicity(docs, toxicity.learn_toxicity(labelled)).collect()} == {True}


def test_empty_tables_stay_empty(docs, tokenizer_file, scratch):
    none = docs.limit(0)
    vocabulary = tokens.load_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    assert token_counts.with_token_counts(none, vocabulary, f"{scratch}/cache").count() == 0
    assert simhash.with_groups(simhash.with_fingerprint(none)).count() == 0
    assert pii.with_personal_data(none).count() == 0
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert embeddings.with_near_links(vectors).count() == 0
    assert queries.pack_documents(none).count() == 0
