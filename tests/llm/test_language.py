"""Language identification: hand-made languages, odd texts and held-out accuracy."""

import os

from pyspark.sql import functions as F

from tillroll.llm.language import Predictor, identify_languages, learn_languages

ROWS = [(i, t, lang) for i, (t, lang) in enumerate([
    ("the cat and the dog", "en"), ("the house and the tree", "en"), ("le chat et le chien", "fr"),
    ("la maison et le jardin", "fr"), (None, "en"), ("no language", None)] * 3)]


def test_words_then_runs_then_prior(spark):
    model = learn_languages(spark.createDataFrame(ROWS, "doc_id long, text string, lang string"))
    assert sorted(model.languages) == ["en", "fr"]
    known, unseen, foreign, *nothing = Predictor(model).predict(["THE dog, 12 the!", "chatte jardinier", "漢字", None, "", "12 34 !?_", "½ ² Ⅳ ③"])
    assert known[0] == "en" and unseen[0] == "fr"  # unseen words have known runs
    assert foreign[0] in ("en", "fr") and foreign[1] <= 0.6
    assert nothing == [("und", 0.0)] * 4


def test_columns_of_the_input_do_not_clash(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    model = learn_languages(docs)
    odd = docs.withColumn("lang_pred", F.lit("x")).withColumn("score", F.lit(1))
    assert identify_languages(odd, model).columns == ["doc_id", "lang_pred", "score"]
    assert identify_languages(odd.limit(0), model).count() == 0
    assert Predictor(learn_languages(docs.limit(0))).predict(["a word"])[0][0] == "und"


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = learn_languages(docs.filter(~fold))
    right = identify_languages(docs.filter(fold), model, keep=("lang",)).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
