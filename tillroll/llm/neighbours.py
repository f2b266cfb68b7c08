"""Nearest neighbours with a permutation index, checked to be the nearest.

A vector is described by the order in which it sees a set of pivots, nearest first.
Each pivot has an inverted file of the vectors that have it among their first few.
A query reads the files of its own first pivots, ranks the vectors there by footrule
distance, the sum of the differences between both ranks of each pivot, and computes
the exact cosine of the best of them.

What the index finds may not be the nearest, above all where vectors form no clusters.
So the k-th best cosine found is then checked against the vectors around each pivot, the
cell of those that see it first: by the triangle inequality of angles, a cell whose
vectors are too near to its pivot or too far from it holds nothing better and is left out.
Vectors of the other cells are compared exactly, as products of matrices, in blocks of
bounded size. Where vectors form no clusters, few cells can be left out.

Pivots are a bounded sample of the vectors; every vector is posted. Equal vectors
are posted once, with as many of their smallest ids as an answer can hold. Files of
many vectors are cut into parts that are searched apart.

Vectors that are null, zero, hold a null or a non-finite component, or are not of the
most common length take no part. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.sources.checkpoints import staged

PIVOTS = 256
POSTED = 4  # files that hold a vector
READ = 8  # files that a query reads
RERANKED = 0.1  # of the vectors a query finds in a file, those nearest by footrule
LEAST_RERANKED = 20
PART_VECTORS = 20_000
POSTING = "pivot int, place int, angle double"
BLOCK_COMPONENTS = 3_000_000  # of the vectors, and of the queries, that one task compares at once
SLACK = 1e-6  # radians, above the rounding of an angle


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / largest / np.linalg.norm(vectors / largest, axis=1, keepdims=True)


def ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The rank of each pivot as each vector sees them."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    out = np.empty(order.shape, np.int16)
    np.put_along_axis(out, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
    return out


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of each row of unit vectors with the same row of the other."""
    return np.einsum("ij,ij->i", a, np.broadcast_to(b, a.shape))


def angles(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.values.to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _post(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, files: int) -> Iterator[pa.RecordBatch]:
    """A row for each of a vector's first ``files`` pivots, with the pivot's rank and angle; all other columns are repeated."""
    for batch in batches:
        for few in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
            vectors = unit(_matrix(pa.concat_arrays([few["vector"]])))
            seen = ranks(vectors, pivots)
            row, pivot = np.nonzero(seen < files)
            again = few.take(pa.array(row))
            more = {"pivot": pivot.astype(np.int32), "place": seen[row, pivot].astype(np.int32), "angle": angles(cosines(vectors[row], pivots[pivot]))}
            yield pa.RecordBatch.from_arrays([*again.columns, *map(pa.array, more.values())], [*again.schema.names, *more])


def _search(queries: pa.Table, posted: pa.Table, pivots: np.ndarray, posted_in: int, k: int) -> pa.Table:
    """The best k of one file for each query: ``query_id, vec_id, score``."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and posted.num_rows:
        pivot = posted["pivot"][0].as_py()
        vectors = unit(_matrix(posted["vector"].combine_chunks()))
        seen = ranks(vectors, pivots)
        first = np.argsort(seen, axis=1, kind="stable")[:, :posted_in]
        ids = posted["ids"].to_pylist()
        asked = unit(_matrix(queries["vector"].combine_chunks()))
        for query_id, vector, rank in zip(queries["query_id"].to_pylist(), asked, ranks(asked, pivots), strict=True):
            # A vector that the query finds in several files counts in the one whose pivot is nearest to the query.
            here = np.nonzero(rank[first].min(axis=1) == rank[pivot])[0]
            footrule = np.abs(seen[here] - rank).sum(axis=1, dtype=np.int64)
            most = max(LEAST_RERANKED, int(np.ceil(RERANKED * len(here))))
            if len(here) > most:
                here = here[footrule <= np.partition(footrule, most - 1)[most - 1]]
            score = cosines(vectors[here], vector)
            if len(here) > k:
                here, score = (x[score >= np.partition(score, -k)[-k]] for x in (here, score))
            found = [(s, i) for h, s in zip(here, score, strict=True) for i in ids[h] if i != query_id]
            found = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
            out.append((np.full(len(found), query_id), np.array([i for _, i in found], np.int64), np.array([s for s, _ in found])))
    return _scores(out)


def _scores(out: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})


@dataclass(frozen=True)
class Cells:
    """The vectors that see each pivot first: the least and largest angle to it, and the blocks that hold them."""

    pivots: np.ndarray
    least: np.ndarray
    most: np.ndarray
    first_block: np.ndarray
    last_block: np.ndarray

    def may_hold(self, asked: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each query and cell, whether a vector there can have a cosine of ``bound`` or more."""
        apart = angles(asked @ self.pivots.T)
        return np.maximum(apart - self.most, self.least - apart) <= angles(bound)[:, None] + SLACK

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each block that a query has to be compared with."""
        blocks = np.arange(self.last_block.max() + 1)
        covers = (self.first_block[:, None] <= blocks) & (blocks <= self.last_block[:, None])
        for batch in batches:
            for few in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                held = self.may_hold(unit(_matrix(pa.concat_arrays([few["vector"]]))), few["bound"].to_numpy())
                row, block = np.nonzero(held.astype(np.float32) @ covers.astype(np.float32))
                again = few.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*again.columns, pa.array(block.astype(np.int64))], [*again.schema.names, "block"])

    def compare(self, queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
        """The best k of one block for each query, among those that reach its bound."""
        if not queries.num_rows or not block.num_rows:
            return _scores([])
        block = block.sort_by("pivot")
        vectors, ids = unit(_matrix(block["vector"].combine_chunks())), block["ids"].combine_chunks()
        asked, query_ids = unit(_matrix(queries["vector"].combine_chunks())), queries["query_id"].to_numpy()
        bound = queries["bound"].to_numpy().copy()
        held = self.may_hold(asked, bound)
        pivot, start = np.unique(block["pivot"].to_numpy(), return_index=True)
        out = []
        for p, i, j in zip(pivot, start, [*start[1:], len(vectors)], strict=True):
            rows = np.nonzero(held[:, p])[0]
            step = max(1, BLOCK_COMPONENTS // (j - i))
            for some in (rows[r : r + step] for r in range(0, len(rows), step)):
                score = asked[some] @ vectors[i:j].T
                if j - i > k + 1:  # one of them may be the query itself
                    bound[some] = np.maximum(bound[some], np.partition(score, -k - 1, axis=1)[:, -k - 1])
                row, found = np.nonzero(score >= bound[some, None] - 1e-12)
                row, found = some[row], found + i
                out.append((row, found, cosines(vectors[found], asked[row])))
        row, found, score = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 3
        copies = ids.take(pa.array(found))
        again = np.repeat(np.arange(len(found)), pc.list_value_length(copies).to_numpy(zero_copy_only=False))
        row, vec, score = row[again], copies.flatten().to_numpy(), score[again]
        order = np.lexsort((vec, -score, row))
        order = order[query_ids[row[order]] != vec[order]]
        order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
        return _scores([(query_ids[row[order]], vec[order], score[order])])


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest cosines for the rows of ``vectors`` where ``queries`` holds."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asked")).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("count"), F.count_if("asked").alias("asked")).orderBy(F.desc("count"), "length").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == common["length"])
    sample = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    pivots = unit(np.array([r["vector"] for r in sample]))

    # Equal vectors once: partial aggregation keeps only their k + 1 smallest ids, so a common vector stays small.
    smallest = Window.partitionBy("vector", "part").orderBy("id")
    parted = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(64)).alias("part"))
    distinct = (
        parted.withColumn("n", F.row_number().over(smallest)).filter(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.slice(F.array_sort(F.collect_set("id")), 1, k + 1).alias("ids"))
    )
    posted = staged(distinct.mapInArrow(lambda b: _post(b, pivots, POSTED), f"vector array<double>, ids array<long>, {POSTING}"), "postings")
    # One row for each pivot.
    in_cell = lambda c: F.when(F.col("place") == 0, c)
    files = posted.groupBy("pivot").agg(F.count("*").alias("size"), F.count(in_cell(F.lit(1))).alias("cell"), F.min(in_cell(F.col("angle"))).alias("least"),
                                        F.max(in_cell(F.col("angle"))).alias("most")).collect()
    sizes = {r["pivot"]: r["size"] for r in files}
    parts = F.array(*(F.lit(1 + sizes.get(p, 0) // PART_VECTORS) for p in range(len(pivots))))
    own = F.element_at(parts, F.col("pivot") + 1)
    posted = posted.withColumn("part", F.pmod(F.xxhash64("vector"), own).cast("int"))
    asked = rows.filter("asked").select(F.col("id").alias("query_id"), "vector").distinct()
    asking = asked.mapInArrow(lambda b: _post(b, pivots, READ), f"query_id long, vector array<double>, {POSTING}")
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0), own - 1)))
    found = (
        asking.groupBy("pivot", "part").cogroup(posted.groupBy("pivot", "part"))
        .applyInArrow(lambda q, v: _search(q, v, pivots, POSTED, k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda scores: (
        scores.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
    found = staged(ranked(found), "found-neighbours")

    # The check. Cells lie one after another in blocks of equal size.
    size = max(1, BLOCK_COMPONENTS // common["length"])
    least, most, held = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf), np.zeros(len(pivots), np.int64)
    for r in files:
        if r["cell"]:
            least[r["pivot"]], most[r["pivot"]], held[r["pivot"]] = r["least"], r["most"], r["cell"]
    start = np.cumsum(held) - held
    cells = Cells(pivots, least, most, start // size, (start + held - 1) // size)
    of_pivot = lambda values: F.element_at(F.array(*(F.lit(int(v)) for v in values)), F.col("pivot") + 1)
    place = of_pivot(start) + F.pmod(F.xxhash64("vector"), of_pivot(held))
    groups = 1 + common["asked"] // size
    bounds = found.filter(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    unsure = asked.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(-1.0)))
    unsure = unsure.mapInArrow(cells.ask, "query_id long, vector array<double>, bound double, block long")
    unsure = unsure.withColumn("share", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
    blocks = posted.filter("place = 0").select("vector", "ids", "pivot", F.floor(place / size).alias("block"),
                                               F.explode(F.array(*map(F.lit, range(groups)))).alias("share"))
    nearer = (
        unsure.groupBy("block", "share").cogroup(blocks.groupBy("block", "share"))
        .applyInArrow(lambda q, v: cells.compare(q, v, k), "query_id long, vec_id long, score double")
    )
    return ranked(found.select("query_id", "vec_id", "score").unionByName(nearer))
