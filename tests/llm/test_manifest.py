"""The Merkle manifest against a plain recursive tree."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm.manifest import fold, leaf_digest, merkle_manifest, with_folded_root
from tillroll.llm.places import places


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top of a list of digests, and the siblings of each on the way up."""
    if len(nodes) == 1:
        return nodes[0], [""]
    runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
    top, above = tree([hashed(*r) for r in runs])
    return top, ["".join(r[:i] + r[i + 1 :]) + above[n] for n, r in enumerate(runs) for i in range(len(r))]


def leaf_of(*values):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    """{(doc_id, leaf): (subroot, root, proof)} of rows (doc_id, source, text)."""
    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id, leaf_of(doc_id, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    found = {s: tree([leaf for _, leaf in sorted(groups[s])]) for s in names}
    root, above = tree([found[s][0] for s in names])
    return {(d, leaf): (found[s][0], root, found[s][1][i] + above[n])
            for n, s in enumerate(names) for i, (d, leaf) in enumerate(sorted(groups[s]))}


def manifest_of(spark, rows, band=7):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("a clashing name"))
    return merkle_manifest(docs.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text"))), "source", "doc_id", keep=("doc_id", "text"), band=band)


@pytest.mark.parametrize("band", [1, 2, 7])
def test_manifest_equals_plain_trees(spark, band):
    rng = random.Random(band)
    rows = [(i, rng.choice(["a", "a", "a", "é", "Z", None]), rng.choice([None, "", "x\ny", "long " * 5000, str(i)])) for i in range(100)]
    rows += [(500, "only one", "text")]
    rng.shuffle(rows)
    want, got = expected(rows), with_folded_root(manifest_of(spark, rows, band), "leaf").collect()
    assert {(r["doc_id"], r["leaf"]): (r["subroot"], r["root"], r["proof"]) for r in got} == want
    assert len(got) == len(rows) and all(r["folded_root"] == r["root"] for r in got)


def test_one_row_repeated_rows_and_none(spark):
    (only,) = manifest_of(spark, [(1, "a", "t")]).collect()
    assert only["leaf"] == only["subroot"] == only["root"] == leaf_of(1, "t") and only["proof"] == ""
    same = with_folded_root(manifest_of(spark, [(1, "a", "t")] * 5 + [(None, "a", None)]), "leaf").collect()
    assert len(same) == 6 and {r["folded_root"] for r in same} == {same[0]["root"]}
    assert manifest_of(spark, []).count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = manifest_of(spark, [(i, "ab"[i % 2], f"text {i}") for i in range(20)]).collect()
    assert all(fold(leaf_of(r["doc_id"], r["text"]), r["proof"], r["turns"]) == r["root"] for r in rows)
    assert all(fold(leaf_of(r["doc_id"], r["text"] + "."), r["proof"], r["turns"]) != r["root"] for r in rows)


def test_places_are_gapless_in_every_group(spark):
    rows = [(g, v) for g in ("a", None, "b") for v in [3, 1, None, 2, 2]]
    got = places(spark.createDataFrame(rows, "g string, v int").repartition(4), "g", ["v"]).collect()
    for g in ("a", None, "b"):
        own = sorted((r["place"], r["v"]) for r in got if r["g"] == g)
        assert own == [(0, None), (1, 1), (2, 2), (3, 2), (4, 3)] and {r["size"] for r in got} == {5}
