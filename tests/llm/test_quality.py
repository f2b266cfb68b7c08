"""Quality classifier: features, odd rows and held-out accuracy."""

import os

from pyspark.sql import functions as F

from tillroll.llm.quality import features, learn_quality, score_quality


def test_features_count_words_pairs_and_runs():
    one, two = features("word"), features("word other")
    assert len(one) == 4 + 3 + 2 + 1 and len(two) == 10 + 9 + 8 + 2 + 1  # runs of 3, 4 and 5 bytes, words, pairs
    assert features("again again")[-1] == features("once once")[-1]  # repetitions share a vector
    assert len(features(None)) == len(features("")) == 0


def test_odd_rows_and_one_label(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "x", None)], "doc_id long, text string, quality int")
    got = score_quality(docs.withColumn("score", F.lit("x")), learn_quality(docs)).collect()
    assert len(got) == 3 and all(0 <= r["score"] <= 1 for r in got)
    assert score_quality(docs, learn_quality(docs.limit(0))).count() == 3


def test_held_out_accuracy(spark, data_dir):
    table = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet"))
    docs = table("documents").join(table("labels"), "doc_id")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    got = score_quality(docs.filter(fold), learn_quality(docs.filter(~fold)), keep=("quality",)).toPandas()
    assert ((got["score"] >= 0.7) == (got["quality"] == 1)).mean() > 0.95
