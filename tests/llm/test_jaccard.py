"""The Jaccard join against all pairs of whole shingle sets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm.jaccard import common, prefix, shingle_sets, similar_documents


def shingles(text, k=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def by_brute_force(rows, percent=80):
    """{doc_id: (shingles, smallest id reached)}"""
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}
    linked = [(a, b) for i, (a, s) in enumerate(sets) for b, t in sets[:i] if s and t and 100 * len(s & t) >= percent * len(s | t)]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(s), root[i]) for i, s in sets}


def found(spark, rows):
    docs = spark.createDataFrame([(t, i, "a clashing name") for i, t in rows], "text string, doc_id long, id string").repartition(5)
    got = similar_documents(docs).collect()
    assert len(got) == len(rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got}


def edited(rng, words, share):
    return [rng.choice("xyz") + str(rng.random()) if rng.random() < share else w for w in words]


def test_components_equal_all_pairs(spark):
    rng = random.Random(2)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for i in range(60):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([3, 20, 100, 300]))]
        if i % 3 == 0:
            words[5:5] = passage
        texts += [words] + [edited(rng, words, rng.choice([0, 0.01, 0.03, 0.05])) for _ in range(rng.choice([0, 0, 1, 5]))]
        texts += [words[: int(len(words) * rng.uniform(0.7, 1))]]
    crowd = [f"c{i}" for i in range(150)]
    texts += [edited(rng, crowd, 0.025) for _ in range(150)]
    rows = list(zip(rng.sample(range(10**6), len(texts)), [rng.choice([" ", "\n"]).join(t) for t in texts]))
    rows += [(10**7, None), (10**7 + 1, ""), (10**7 + 2, " \t"), (10**7 + 3, "Only Four WORDS here"), (10**7 + 4, "only four words\there"),
             (10**7 + 5, "only four words"), (10**7 + 6, "long " * 100_000), (10**7 + 7, "LONG " * 5), (10**7 + 8, "É É É É É"), (10**7 + 9, "é é é é é")]
    want = by_brute_force(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 150
    assert found(spark, rows) == want


def test_exactly_at_the_limit(spark):
    words = [f"w{i}" for i in range(13)]  # 9 shingles; one more word leaves 9 of 10, changed ends fewer
    rows = [(1, " ".join(words)), (2, " ".join(words[:-1])), (3, " ".join([*words[1:], "new"])), (4, " ".join(["x", *words[1:]]))]
    assert found(spark, rows) == by_brute_force(rows)


def test_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert got == [(1, 2, 1), (1, 2, 1), (None, 0, None), (None, 2, 1)]
    assert similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("cut", [1, 3])
def test_shingles_do_not_depend_on_neighbours(cut):
    texts = ["a b", "a b c d e f g", None, "a  b", "b", " a b c d e f g ", "a b c"]
    whole, ends = shingle_sets(pa.array(texts))
    parts = [shingle_sets(pa.array(texts).slice(i, cut)) for i in range(0, len(texts), cut)]
    assert np.concatenate([p[0] for p in parts]).tolist() == whole.tolist()
    assert np.diff(ends).tolist() == [1, 3, 0, 1, 1, 3, 1]


def test_prefixes_of_similar_sets_meet():
    rng = np.random.default_rng(1)
    frequent = np.arange(10, dtype=np.uint64)
    for _ in range(200):
        a = np.unique(rng.integers(0, 60, 40).astype(np.uint64))
        b = np.setdiff1d(a, rng.choice(a, rng.integers(0, 5)))
        both = np.concatenate([a, b])
        first = prefix(both, np.array([0, len(a), len(both)]), frequent, np.arange(10), 80)
        assert (100 * len(b) < 80 * len(a)) or set(both[: len(a)][first[: len(a)]]) & set(b[first[len(a) :]])
        assert common([a, b]).tolist() == [[len(a), len(b)], [len(b), len(b)]]
