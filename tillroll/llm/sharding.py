"""Deal documents into shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents of equal text are a group that stays together. Differencing begins with a
partial partition for each group, which holds the group in one shard and nothing in
the others. It takes the two partial partitions with the largest spread and adds them
up in opposite order, the fullest shard of one to the emptiest of the other, until
one is left.

Groups are dealt by hash into at most ``MOST_BUCKETS`` buckets and differenced there,
each bucket in a task of its own. What the buckets leave, a partial partition each,
is differenced in the same way: a table of a bounded number of rows. A group larger
than an even share fills a shard alone; the others then share the rest evenly.

Null and empty texts are one group.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.sources.checkpoints import staged

OVERHEAD = 16  # bytes that a document takes besides its text
BUCKET_GROUPS = 20_000
MOST_BUCKETS = 4096
SLOT_PARTS = 64  # parts of a shard that are numbered apart


def difference(sums: np.ndarray) -> np.ndarray:
    """Which final shard each column of each partial partition joins.

    ``sums`` has a row for each partial partition and a column for each shard.
    """
    n, shards = sums.shape
    order = np.argsort(sums, axis=1, kind="stable")  # columns of a partial partition, emptiest first
    sums = np.take_along_axis(sums, order, axis=1)
    heap = [(int(s[0] - s[-1]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    held = dict(enumerate(sums))
    merges: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        both = held.pop(a) + held.pop(b)[::-1]
        sort = np.argsort(both, kind="stable")
        held[n + len(merges)] = both = both[sort]
        heapq.heappush(heap, (int(both[0] - both[-1]), n + len(merges)))
        merges.append((a, b, sort))
    # From the last merge back: the final shard of each sorted column of what was merged.
    final = {n + len(merges) - 1: np.arange(shards)}
    out = np.empty((n, shards), np.int64)
    for i in range(len(merges) - 1, -1, -1):
        a, b, sort = merges[i]
        place = np.empty(shards, np.int64)
        place[sort] = final.pop(n + i)
        final[a], final[b] = place, place[::-1]
    for i, place in final.items():
        out[i, order[i]] = place
    return out


def _bucket(rows: pa.Table, shards: int) -> pa.Table:
    """Difference the groups of one bucket; each group stands in the last column of its row."""
    size = rows["size"].to_numpy()
    order = np.lexsort((rows["digest"].to_numpy(), -size))
    sums = np.zeros((len(size), shards), np.int64)
    sums[:, -1] = size[order]
    part = np.empty(len(size), np.int64)
    part[order] = difference(sums)[:, -1]
    return pa.table({"digest": rows["digest"], "bucket": rows["bucket"], "size": rows["size"], "part": pa.array(part)})


def shard_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``digest, shard`` for each row of ``groups``, which has distinct ``digest`` and ``size``."""
    buckets = int(min(MOST_BUCKETS, 1 + groups.count() // BUCKET_GROUPS))
    placed = staged(
        groups.select("digest", "size", F.pmod("digest", F.lit(buckets)).alias("bucket")).groupBy("bucket")
        .applyInArrow(lambda t: _bucket(t, shards), "digest long, bucket long, size long, part long"),
        "shard-parts",
    )
    sums = np.zeros((buckets, shards), np.int64)
    for r in placed.groupBy("bucket", "part").agg(F.sum("size").alias("size")).toLocalIterator():
        sums[r["bucket"], r["part"]] = r["size"]
    final = difference(sums)
    table = [(b, p, int(final[b, p])) for b in range(buckets) for p in range(shards)]
    joined = groups.sparkSession.createDataFrame(table, "bucket long, part long, shard int")
    return placed.join(F.broadcast(joined) if len(table) <= 100_000 else joined, ["bucket", "part"]).select("digest", "shard")


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; slots number a shard's rows from 0 without gaps."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(
        docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("digest")),
        "document-sizes",
    )
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    dealt = rows.join(staged(shard_groups(groups, shards), "shards"), "digest")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS))
    dealt = staged(dealt.withColumn("part", part), "sharded-documents")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (
        dealt.withColumn("own", own).join(F.broadcast(first), ["shard", "part"])  # at most SLOT_PARTS rows for each shard
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("own") - 1).alias("slot"))
    )
