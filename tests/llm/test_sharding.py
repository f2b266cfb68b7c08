"""Sharding: balance, whole groups and gapless slots."""

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.sharding import difference, shard_by_bytes


def test_differencing_by_hand():
    sums = np.zeros((5, 2), np.int64)
    sums[:, 1] = [8, 7, 6, 5, 4]
    shard = difference(sums)[:, 1]
    assert sorted(int(sums[shard == s, 1].sum()) for s in (0, 1)) == [14, 16]  # as differencing 8-7, 6-5, 4-1, 3-1 gives


def test_shards_hold_groups_whole_and_slots_have_no_gaps(spark):
    rows = [(i, "w" * (i * 37 % 900), "x") for i in range(2000)] + [(5000 + i, "copy " * 20, "y") for i in range(60)]
    rows += [(9001, None, None), (9002, "", "z"), (9002, "", "z")]
    got = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 7).toPandas()
    assert len(got) == len(rows) and (got["size"].sum() == sum(len(t or "") + 16 for _, t, _ in rows))
    assert got.groupby("text_crc32")["shard"].nunique().max() == 1
    total = got.groupby("shard")["size"].sum()
    assert len(total) == 7 and total.max() - total.min() <= 0.001 * total.mean()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_few_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert shard_by_bytes(docs, 40).select("slot").first()[0] == 0
    assert shard_by_bytes(docs.filter(F.lit(False)), 40).count() == 0
