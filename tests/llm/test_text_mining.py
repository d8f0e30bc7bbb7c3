"""Periodic runs, collocations and main texts against plain versions, on made-up rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from somatica.llm import collocations, periodic


def plain_runs(words, least):
    """Every run by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


# Made-up texts of few words, so that they repeat in many ways; null, empty, blank and very long ones.
def repeating_texts():
    draw = random.Random(3)
    texts = [None, "", " \t\n ", "same " * 30_000, "a b " * 9 + "c " + "b a " * 9]
    for _ in range(150):
        words = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(1, 80))]
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    return texts + texts[-3:]


def test_runs_are_those_of_all_periods(spark):
    texts = repeating_texts()
    rows = [(n, text, "kept") for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, collapsed string")
    for row in periodic.with_runs(df, least=6).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.id] or "")
        expected = [(0, 30_000, 1)] if row.id == 3 else plain_runs(words, 6)
        assert [tuple(run) for run in row.runs] == expected
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for k, word in enumerate(words) if k not in dropped)
        assert row.text == texts[row.id]
    assert periodic.with_runs(df.limit(0)).collect() == []


def plain_collocations(rows, least, top):
    counts, words_of = {}, Counter()
    for text, group in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate({k: k + 32 for k in range(65, 91)})):
            words = re.findall("[^ \t]+", piece)
            words_of[group] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    counts.setdefault(group, Counter())[tuple(words[k : k + size])] += 1
    found = []
    for group, all_counts in counts.items():
        frequent = {phrase: a for phrase, a in all_counts.items() if a >= least}
        inside = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for k in range(len(phrase) - size + 1):
                    inside[phrase[k : k + size]] = max(inside[phrase[k : k + size]], a)
        scored = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and inside[phrase] < a:
                cuts = [(1000 * a * words_of[group] // (frequent[phrase[:k]] * frequent[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), frequent[phrase[:k]], frequent[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((group, rank, phrase.decode(), -a, l, r, words_of[group], -score))
    return sorted(found)


def test_collocations_are_those_of_all_counts(spark):
    draw = random.Random(5)
    rows = [(None, "x"), ("", "x"), ("One, TWO. É é", "y"), ("same " * 20_000, "z")]
    for _ in range(400):
        # "x" and "y" are words and groups at once, which keys must tell apart.
        words = [draw.choice(["x", "y", "Of", "the", "É", "in-spite", "of"]) + draw.choice(["", "", "", ","]) for _ in range(draw.randint(1, 40))]
        rows.append((draw.choice([" ", "  ", "\t"]).join(words), draw.choice("xyy")))
    df = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    phrases, totals = collocations.frequent_phrases(df, "text", F.col("lang"), least=10)
    found = collocations.collocations(phrases, totals, top=50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 10, 50)
    phrases, totals = collocations.frequent_phrases(df.limit(0), "text", F.col("lang"))
    assert collocations.collocations(phrases, totals).collect() == []


def test_summaries_keep_every_frequent_key():
    import numpy as np

    draw = np.random.default_rng(2)
    keys = np.concatenate([draw.integers(0, 50, 4_000), draw.integers(0, 1 << 40, 20_000)]).astype(np.uint64)
    draw.shuffle(keys)
    summary = collocations.Summary(threshold=60, size=2 * len(keys) // 60)
    for part in np.array_split(keys, 30):
        summary.add(*np.unique(part, return_counts=True))
    values, counts = np.unique(keys, return_counts=True)
    assert 0 < summary.error < 60
    assert len(summary.keys) <= summary.size
    assert set(values[counts >= 60]) <= set(summary.candidates())


# Made-up pages: a marked article, plain pages of one site, and broken markup.
FRAME = "<div>Home News Sport Weather Travel Shop Contact Help</div>"
LEGAL = "<div>All rights reserved by the owners of this made up site</div>"
PAGES = {
    1: """<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><a>Menu</a></nav>
          <article><header><h1>A  title</h1></header><p>Fish &amp;&nbsp;chips<br>for <b>all</b><p>Next.</p>
          <div class="user-comments"><p>First!</p></div></article><footer>End</footer>""",
    2: f"<body>{FRAME}<p>Only this page says so.</p>{LEGAL}</body>",
    3: f"<body>{FRAME}<p>Another page says something else.</p>{LEGAL}</body>",
    4: f"<body>{FRAME}<p>Another page says something else.</p>{LEGAL}</body>",
    5: None,
    6: "",
    7: "plain < text > and <unclosed",
    8: "<main><!-- gone --><p>Kept</p><aside>Not</aside></main><p>Outside</p>",
    9: "<article><p>" + "long " * 50_000 + "</p></article>",
}
EXPECTED = {
    1: "A title\nFish & chips for all\nNext.", 2: "Only this page says so.", 3: "Another page says something else.",
    4: "Another page says something else.", 5: "", 6: "", 7: "plain < text > and <unclosed", 8: "Kept", 9: ("long " * 50_000).strip(),
}
