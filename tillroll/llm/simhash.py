"""Near-duplicate documents by SimHash, linked at a few differing bits.

A document's fingerprint has a bit set where more than half of the XXH64 hashes
of its word shingles have it. Fingerprints are compared by way of their segments'
bit counts: with two bits to a segment, a fingerprint maps to 32 counts of 0, 1
or 2, and the Manhattan distance of two such vectors never exceeds the number of
differing bits. The segments are dealt into ``max_bits + 3`` groups. Vectors
within distance ``max_bits`` differ in at most that many groups, so they agree
in three whole groups at least: each choice of three groups is one grid, whose
cells hold equal counts. Pairs within a cell are checked by the bound, then by
the bits themselves, so no link is lost.

Each cell returns only a spanning forest of its links, and equal fingerprints
count once, so large groups of copies cost little. Cells of many different
fingerprints are cut into blocks that are compared two by two. Components are
then found by star contraction.

Null texts and texts without words have fingerprint 0 and link like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import by_size, let_go
from tillroll.llm.components import components
from tillroll.sources.checkpoints import staged

SEED = 42
SEGMENTS = 32  # of two bits
BLOCK = 2048  # fingerprints of one cell that a task compares with as many others
SMALL = 100_000  # rows of a table that may be broadcast


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(g), SEED) for g in grams], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp`` of every row; fp holds the 64 bits as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in by_size(batches, 1):
            found = np.array([fingerprint(t, shingle) for t in batch[1].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, fp long")


def segment_counts(fp: Column) -> Column:
    """The set bits of each two-bit segment, packed into the same two bits."""
    low, high = F.lit(0x5555555555555555), F.shiftrightunsigned(fp, 1)
    return fp.bitwiseXOR(high).bitwiseAND(low).bitwiseOR(F.shiftleft(fp.bitwiseAND(high).bitwiseAND(low), 1))


def grid_masks(max_bits: int) -> list[int]:
    """For each grid, the bits of the segments whose counts name its cells."""
    groups = np.array_split(np.arange(SEGMENTS), max_bits + 3)
    bits = [sum(3 << 2 * int(s) for s in g) for g in groups]
    masks = [sum(chosen) for chosen in combinations(bits, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def cells(fps: DataFrame, max_bits: int) -> DataFrame:
    """``cell, part, fp``: each fingerprint once for each grid; crowded cells in pairs of blocks."""
    counts = segment_counts(F.col("fp"))
    keys = F.array(*(F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(grid_masks(max_bits))))
    placed = fps.select("fp", F.explode(keys).alias("cell"))
    crowded = staged(placed.groupBy("cell").count().filter(F.col("count") > BLOCK), "crowded-cells")
    n = crowded.count()
    if not n:
        return placed.withColumn("part", F.lit(0).cast("long"))
    crowded = crowded.select("cell", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    pair = lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)
    parts = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), pair)
    return (
        placed.join(F.broadcast(crowded) if n <= SMALL else crowded, "cell", "left")
        .select("cell", "fp", F.explode(F.coalesce(parts, F.array(F.lit(0).cast("long")))).alias("part"))
    )


def forest(cell: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, smallest one of its component) among rows sorted by cell."""
    parent = np.arange(len(fp))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    counts = fp - ((fp >> np.uint64(1)) & np.uint64(0x5555555555555555))
    # Cells are contiguous: rows d apart share one while any cell has more than d rows.
    left, d = np.arange(len(fp)), 0
    while True:
        d += 1
        left = left[left < len(fp) - d]
        left = left[cell[left] == cell[left + d]]
        if not len(left):
            break
        near = left[_manhattan(counts[left], counts[left + d]) <= max_bits]
        near = near[np.bitwise_count(fp[near] ^ fp[near + d]) <= max_bits]
        near = near[parent[near] != parent[near + d]]
        for i in near.tolist():
            a, b = root(i), root(i + d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = parent
    while (roots[roots] != roots).any():
        roots = roots[roots]
    (linked,) = np.nonzero(roots != np.arange(len(fp)))
    return fp[linked], fp[roots[linked]]


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of packed two-bit counts of 0, 1 or 2: one differing bit for 1, the high bits for 2."""
    low, x = np.uint64(0x5555555555555555), a ^ b
    odd = x & low  # counts of different parity differ by one
    two = (x >> np.uint64(1)) & low & ~odd
    return np.bitwise_count(odd) + 2 * np.bitwise_count(two)


def links(fps: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that connect all fingerprints within ``max_bits`` of each other; fps are distinct."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def out(rows: np.ndarray) -> pa.RecordBatch:
            new = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)] if len(rows) else np.zeros(0, bool)
            a, b = forest(np.cumsum(new), rows[:, 2].copy().view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([batch[c].to_numpy() for c in ("cell", "part", "fp")])
            (ends,) = np.nonzero((rows[1:, :2] != rows[:-1, :2]).any(1))
            same = held and len(rows) and (held[-1][-1, :2] == rows[0, :2]).all()
            if held and not same:
                yield out(np.concatenate(held))
                held = []
            if len(ends):
                yield out(np.concatenate([*held, rows[: ends[-1] + 1]]))
                held, rows = [], rows[ends[-1] + 1 :]
            if len(rows):
                held.append(rows)
        if held:
            yield out(np.concatenate(held))

    placed = cells(fps, max_bits).repartition("cell", "part").sortWithinPartitions("cell", "part", "fp")
    return placed.select("cell", "part", "fp").mapInArrow(scan, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fp, component_id`` of every row: the smallest id that its links reach, its own included."""
    found = staged(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = staged(found.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    member = components(links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    placed = distinct.join(member, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = staged(placed.join(smallest, "root").select("fp", "component_id"), "fingerprint-components")
    return found.join(ids, "fp").select("doc_id", "fp", "component_id")
