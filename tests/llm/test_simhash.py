"""SimHash near-duplicates against all-pairs comparison and Spark's own hash."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.simhash import BLOCK, _manhattan, fingerprint, forest, links, near_duplicates


def by_brute_force(pairs, nodes):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_fingerprint_equals_the_definition(spark):
    text = "One two THREE four\tfive one two three É É É"
    words = text.replace("T", "t").replace("HREE", "hree").replace("O", "o").replace("\t", " ").split(" ")
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame([(g,) for g in grams], "g string").select(F.xxhash64("g")).collect()]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(text) == want
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("a b") == fingerprint("A  B ")


def test_bound_never_exceeds_the_bits():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 5000, np.uint64)
    b = a ^ (np.uint64(1) << rng.integers(0, 64, 5000).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 5000).astype(np.uint64))
    count = lambda x: x - ((x >> np.uint64(1)) & np.uint64(0x5555555555555555))
    bound = _manhattan(count(a), count(b))
    want = [sum(abs(bin(int(x) >> 2 * s & 3).count("1") - bin(int(y) >> 2 * s & 3).count("1")) for s in range(32)) for x, y in zip(a[:200], b[:200])]
    assert bound[:200].tolist() == want and (bound <= np.bitwise_count(a ^ b)).all()


def test_links_equal_all_pairs_even_in_crowded_cells(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    crowd = {centre ^ (1 << a) ^ (1 << b) ^ (1 << c) for a in range(0, 64, 2) for b in range(64) for c in (1, 33)}
    fps = sorted(crowd | {0, (1 << 64) - 1, 7} | {rng.getrandbits(64) for _ in range(1000)})
    assert len(fps) > BLOCK
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    found = links(spark.createDataFrame([(s,) for s in signed], "fp long"), 3)
    got = {r["node"]: r["root"] for r in components(found).collect()}
    arr = np.array(fps, np.uint64)
    pairs = [(signed[i], signed[j]) for i in range(len(fps)) for j in np.nonzero(np.bitwise_count(arr[i:i + 1] ^ arr[i + 1:]) <= 3)[0] + i + 1]
    want = by_brute_force(pairs, signed)
    assert {k: got.get(k, k) for k in signed} == want


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(100)] + [(500, 400), (7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 101)}, 500: 400}


def test_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(9, long, 1), (4, long + " extra", 2), (5, None, 3), (6, "", 4), (6, "", 4), (8, "only this text", 5)]
    got = sorted(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp int")).select("doc_id", "component_id").collect())
    assert got == [(4, 4), (5, 5), (6, 5), (6, 5), (8, 8), (9, 4)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_forest_spans_each_cell_alone():
    fp = np.array([0, 1, 3, 0, 255], np.uint64)
    a, b = forest(np.array([1, 1, 1, 2, 2]), fp, 1)
    assert sorted(zip(a.tolist(), b.tolist())) == [(1, 0), (3, 0)]
