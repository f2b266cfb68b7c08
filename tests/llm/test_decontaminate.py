"""FM-index search against plain window comparison."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import decontaminate
from tillroll.llm.decontaminate import FMIndex, find_benchmark, words


def brute_force(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            w = own[i : i + window]
            for j in range(len(doc) - len(w) + 1):
                if doc[j : j + len(w)] == w:
                    hit.update(range(j, j + len(w)))
                    found.add(item)
    return len(doc), len(hit), sorted(f for f in found if f is not None)


def test_index_finds_and_locates_every_occurrence():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 4, 3000)
    text[-1] = 0
    index = FMIndex(text)
    phrases = np.array([[0, 0, 1], [1, 2, 3], [0, 2, 2], [9, 1, 1], [3, 3, 3]])
    lengths = np.array([1, 3, 2, 3, 3])
    low, high = index.search(phrases, lengths)
    for p, n, a, b in zip(phrases, lengths, low, high, strict=True):
        want = [i for i in range(len(text) - n + 1) if (text[i : i + n] == p[3 - n :]).all()]
        assert sorted(index.locate(np.arange(a, max(a, b))).tolist()) == want


def test_windows_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    vocab = ["the", "of", "Éa", "x1", "zz"]
    say = lambda n: " ".join(rng.choice(vocab) for _ in range(n))
    items = [(1, say(12)), (2, say(30)), (3, "the of zz"), (None, say(11)), (4, None), (5, " .. "), (2, say(10)), (6, "unseen words")]
    texts = [say(40) + ". " + items[1][1].upper().replace("É", "é") + "!" for _ in range(20)] + [items[0][1], None, "", "the", items[3][1]]
    texts += [items[1][1].replace(" ", ", ") * 3] * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for words_at_once in (decontaminate.WORDS_AT_ONCE, 30):  # in one turn, then in several
        monkeypatch.setattr(decontaminate, "WORDS_AT_ONCE", words_at_once)
        for r in find_benchmark(docs, bench).collect():
            want = brute_force(r["text"], items)
            assert (r["found"]["n_words"], r["found"]["n_hit"], r["found"]["items"]) == want
            assert sum(s["end"] - s["start"] for s in r["found"]["spans"]) == want[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(docs, bench).select("found.n_hit").first()[0] == 0
    assert find_benchmark(docs.limit(0), bench.union(docs)).count() == 0
    assert find_benchmark(docs, bench.union(docs)).filter(F.size("found.items") == 1).count() == 1
