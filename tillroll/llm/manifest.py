"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Each row is hashed natively into a leaf. The leaves of a group form a tree whose
nodes hash up to three consecutive children, and the groups' tops form one more
tree up to the root. A row's proof holds the siblings on its way to the root, so
that anyone with the root can tell whether the row has changed.

Trees are evaluated by time-forward processing. Nodes are labelled (level, place),
so that parents come after their children. A priority queue ordered by label
carries each node's digest to the moment when its parent is made. A second sweep
runs backwards and carries each node's proof to its children, down to the leaves.
The queue is external: labels are cut into bands of a few levels, a task sweeps one
subtree of a band with a queue in memory, and what is addressed to another band waits in
a table, which Spark sorts by label on delivery. A group of any size is so spread over
many tasks, and no task sweeps more than 3^7 leaves at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.places import SMALL, places
from tillroll.sources.checkpoints import staged

FAN = 3
BAND = 7
HEX = 64  # characters of a digest

Runs = list[tuple[tuple[int, int], list[str]]]


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; ``-`` for null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def climb(leaves: list[str], levels: int) -> tuple[str, Runs]:
    """The digest on top of ``leaves``, at least ``levels`` above them, and the children of every node on the way."""
    queue = [((0, place), leaf) for place, leaf in enumerate(leaves)]
    runs = []
    while len(queue) > 1 or queue[0][0][0] < levels:
        level, place = queue[0][0]
        parent, run = (level + 1, place // FAN), []
        while queue and queue[0][0][0] == level and queue[0][0][1] // FAN == parent[1]:
            run.append(heappop(queue)[1])
        runs.append((parent, run))
        heappush(queue, (parent, digest(run)))
    return queue[0][1], runs


def descend(runs: Runs, proof: str, turns: str) -> list[tuple[str, str]]:
    """The proof and turns of every leaf, given those of the node on top."""
    top = runs[-1][0] if runs else (0, 0)
    queue = [((-top[0], -top[1]), proof, turns)]
    for (level, place), run in reversed(runs):
        _, proof, turns = heappop(queue)
        for i in range(len(run)):
            label = (1 - level, -(place * FAN + i))
            heappush(queue, (label, "".join(run[:i] + run[i + 1 :]) + proof, f"{i}{len(run) - 1 - i}{turns}"))
    return [q[1:] for q in sorted(queue, reverse=True)]


def fold(leaf: str, proof: str, turns: str) -> str:
    """The root that a leaf and its siblings lead to; ``turns`` has how many stand left and right on each level."""
    at = 0
    for left, right in zip(turns[::2], turns[1::2], strict=True):
        middle, end = at + HEX * int(left), at + HEX * (int(left) + int(right))
        leaf, at = digest([proof[at:middle], leaf, proof[middle:end]]), end
    return leaf


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of each subtree; they arrive together and in order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in groupby(rows, key=lambda r: (r["tree"], r["block"])):
        yield list(block)


def _levels(size: int, band: int) -> int:
    """Levels that a subtree climbs: the whole band if its tree has other subtrees."""
    return band if size > FAN**band else 0


def _dealt(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _with_block(nodes: DataFrame, band: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {FAN**band}"))


def bands(leaves: DataFrame, band: int = BAND) -> list[DataFrame]:
    """The nodes where each band begins, from ``leaves`` (``tree, place, size, digest``) to every tree's top.

    ``size`` counts the tree's nodes on that level.
    """

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            first = rows[0]
            top, _ = climb([r["digest"] for r in rows], _levels(first["size"], band))
            node = {"tree": first["tree"], "place": first["block"], "size": -(-first["size"] // FAN**band), "digest": top}
            yield pa.RecordBatch.from_pylist([node])

    found, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        nodes = _with_block(found[-1].select("tree", "place", "size", "digest"), band)
        found.append(staged(_dealt(nodes).mapInArrow(up, "tree long, place long, size long, digest string"), "tree-band"))
        largest = -(-largest // FAN**band)
    return found


def deliver(nodes: DataFrame, tops: DataFrame, band: int, keep: tuple[str, ...] = (), passed: tuple[str, ...] = ()) -> DataFrame:
    """One band of the reversed sweep: ``nodes`` with ``proof`` and ``turns``, from those of the nodes above the band.

    ``tops`` has ``tree, place, proof, turns``. ``keep`` names columns of the nodes that
    stay, ``passed`` columns that every node takes over from the one above it.
    """
    own, given = ["tree", "place", "size", "digest", *keep], ["proof", "turns", *passed]
    messages = tops.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), *given)
    rows = _with_block(nodes.select(*own), band).unionByName(messages, allowMissingColumns=True)
    schema = rows.select(*own, *given).schema
    types = to_arrow_schema(schema)

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for above, *below in _blocks(batches):
            _, runs = climb([r["digest"] for r in below], _levels(below[0]["size"], band))
            facts = {c: above[c] for c in passed}
            for row, (proof, turns) in zip(below, descend(runs, above["proof"], above["turns"]), strict=True):
                row.update(facts, proof=proof, turns=turns)
            yield pa.RecordBatch.from_pydict({c: [r[c] for r in below] for c in types.names}, types)

    return _dealt(rows).mapInArrow(down, schema)


def _proofs(levels: list[DataFrame], tops: DataFrame, band: int, keep: tuple[str, ...], passed: tuple[str, ...]) -> DataFrame:
    """Send what ``tops`` hold down through all bands to the leaves."""
    for nodes in reversed(levels[1:-1]):
        tops = staged(deliver(nodes, tops, band, passed=passed), "proof-band")
    return deliver(levels[0], tops, band, keep, passed)


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", keep: tuple[str, ...] = (),
                    band: int = BAND) -> DataFrame:
    """Each row's place in the manifest: ``leaf, subroot, root, proof, turns`` and the ``keep`` columns.

    ``leaf`` holds each row's digest as hexadecimal text (see :func:`leaf_digest`).
    Leaves ascend by ``order`` within their ``group``, then by digest; equal rows
    stand side by side. Groups ascend by name, null first. A group's only leaf is
    its ``subroot``, and an only group's subroot is the ``root``. ``proof`` holds the
    siblings from the leaf's level up to the root, and ``turns`` how many of them
    stand left and right of the way on each level; see :func:`fold`.
    """
    kept = {c: f"_keep{i}" for i, c in enumerate(keep)}
    hashed = rows.select(F.col(group).cast("string").alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
                         *(F.col(c).alias(k) for c, k in kept.items()))
    placed = staged(places(staged(hashed, "leaf-digests"), "group", ["order", "digest"]), "leaves")
    names = places(placed.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"])
    trees = staged(names.select(F.col("group").alias("name"), F.col("place").alias("tree"), F.col("size").alias("trees")), "trees")
    few = F.broadcast(trees) if trees.count() <= SMALL else trees
    leaves = placed.join(few, F.col("group").eqNullSafe(F.col("name"))).drop("name", "group", "order", "trees")
    levels = bands(leaves, band)

    subroots = levels[-1].join(trees, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("size"), "digest")
    upper = bands(staged(subroots, "subroots"), band)
    none = F.lit("")
    root = upper[-1].select("tree", "place", none.alias("proof"), none.alias("turns"), F.col("digest").alias("root"))
    tops = _proofs(upper, root, band, (), ("root",)).select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "turns", F.col("digest").alias("subroot"), "root")
    found = _proofs(levels, staged(tops, "subroot-proofs"), band, tuple(kept.values()), ("subroot", "root"))
    return found.select(*(F.col(k).alias(c) for c, k in kept.items()), F.col("digest").alias("leaf"), "subroot", "root", "proof", "turns")


def with_folded_root(rows: DataFrame, leaf: str, name: str = "folded_root") -> DataFrame:
    """Add the root that the digest in ``leaf`` and the row's proof lead to: the manifest's only if the row is unchanged."""
    schema = rows.withColumn(name, F.lit("")).schema
    types = to_arrow_schema(schema)
    at = [rows.columns.index(c) for c in (leaf, "proof", "turns")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = map(fold, *(batch[i].to_pylist() for i in at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.string())], schema=types)

    return rows.mapInArrow(scan, schema)
