"""Toxicity lexicon: folding, exceptions and held-out accuracy. The insults are made up for the test."""

import os

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity


def test_folding_undoes_disguises():
    assert fold("Blörgѕ, bl0rg5! ВLОRGS…") == " blorgs blorgs blorgs "
    assert fold(None) == fold("") == "  "


def test_longest_match_counts_and_exceptions_silence():
    lexicon = Lexicon({" blorg": 2.0, " blorgita ": 5.0, " snark ": 3.0}, ["blorg park", "snark hunt"])
    assert lexicon.measure("a blorgs b")[0] == 2.0
    assert lexicon.measure("the blorgita")[0] == 5.0
    assert lexicon.measure("Blorg Park and snark hunt")[0] == 0.0
    assert lexicon.measure("blorg park snark")[0] == 3.0


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "x", None)], "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(docs)
    got = [r["score"] for r in score_toxicity(docs.withColumn("score", F.lit("x")), lexicon).orderBy("doc_id").collect()]
    assert len(got) == 3 and all(0 <= s < 0.7 for s in got)
    assert learn_lexicon(docs.limit(0)).weights == {}


def test_held_out_accuracy(spark, data_dir):
    table = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet"))
    docs = table("documents").join(table("labels"), "doc_id")
    fold_of = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    got = score_toxicity(docs.filter(fold_of), learn_lexicon(docs.filter(~fold_of)), keep=("toxic",)).toPandas()
    said = got["score"] >= 0.7
    assert (said & (got["toxic"] == 0)).mean() < 0.02
    assert said[got["toxic"] == 1].mean() > 0.7
    assert np.isfinite(got["score"]).all()
