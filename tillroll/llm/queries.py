"""The operators applied to a folder of tables, with the parameters of production runs.

Each function takes the session and the folder and returns a row for each input
row. Models are learned from two or three quarters of the labelled documents, as a
checksum of the id deals them out; ``held_out`` marks the rest, to measure on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontaminate, jaccard, language, mixing, neighbours, pages, quality, sharding, simhash, tokenfile, toxicity,
)
from tillroll.sources.checkpoints import fresh_folder
from tillroll.sources.inputs import read_table

TOKENIZER = "byte_bpe_50k.json"
LIKELY = 0.7  # score from which a label is predicted


def held_out(folds: int, fold: int) -> Column:
    """Whether the checksum of a document's id deals it to the fold that models never see."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def tokenizer_json(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents' token files and read back each one's place, length and checksum."""
    path = fresh_folder(spark, "token-files")
    tokenfile.write_token_files(docs, path, tokenizer_json())
    return tokenfile.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return token_digests(spark, read_table(spark, sf_dir, "documents"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out(3, 1))
    model = language.learn_languages(docs.filter("not held_out"))
    return language.identify_languages(docs, model, keep=("doc_id", "held_out"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents as often as training reads them, no source over twice as often as another."""
    docs = read_table(spark, sf_dir, "documents").withColumn("tokens", mixing.text_tokens(F.col("text")))
    return mixing.mix_sources(docs, F.col("tokens"), max_repeat=2.0).select("doc_id", "source", "tokens", "pass", "turn")


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out(3, 1))
    labelled = docs.filter("not held_out").join(read_table(spark, sf_dir, "labels").select("doc_id", "toxic"), "doc_id")
    scores = toxicity.score_toxicity(docs, toxicity.learn_lexicon(labelled), keep=("doc_id", "held_out"))
    return scores.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out(4, 2))
    labelled = docs.filter("not held_out").join(read_table(spark, sf_dir, "labels").select("doc_id", "quality"), "doc_id")
    scores = quality.score_quality(docs, quality.learn_quality(labelled), keep=("doc_id", "held_out"))
    return scores.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes."""
    dealt = sharding.shard_by_bytes(read_table(spark, sf_dir, "documents"), shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of documents that share four fifths of their word shingles."""
    return jaccard.similar_documents(read_table(spark, sf_dir, "documents"), shingle=5, percent=80)
