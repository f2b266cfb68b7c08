"""From raw documents to token files: the stages a training corpus goes through.

Each stage takes the session, the documents the stage before it kept, and the
folder of the tables; ``run`` writes each stage's result as Parquet to the shared
folder, so that a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, language, mixing, simhash
from tillroll.llm.queries import token_digests
from tillroll.sources.checkpoints import staged
from tillroll.sources.inputs import read_table

LEAST_CERTAIN = 0.5  # probability of a document's language
SMALL = 1_000_000  # ids that may be broadcast


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is uncertain."""
    model = language.learn_languages(docs)
    found = language.identify_languages(docs.withColumnsRenamed({"score": "_score", "lang_pred": "_lang_pred"}), model,
                                        keep=tuple({"score": "_score", "lang_pred": "_lang_pred"}.get(c, c) for c in docs.columns))
    kept = found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CERTAIN))
    return kept.drop("lang_pred", "score").toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of those that are repeated.

    A hash of id and text names each document, so that texts under one id are told apart.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed, shingle=3, max_bits=3, id_col="_key")
    few = lambda keys: F.broadcast(keys) if keys.count() <= SMALL else keys
    copies = staged(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("_key")).distinct(), "copies")
    kept = keyed.join(few(copies), "_key", "left_anti")
    repeated = groups.filter("doc_id = component_id").groupBy(F.col("doc_id").alias("_key")).count().filter("count > 1")
    repeated = staged(repeated.select("_key"), "repeated-rows")
    if not repeated.isEmpty():
        once = kept.join(few(repeated), "_key", "left_semi").dropDuplicates(["_key"])
        kept = kept.join(few(repeated), "_key", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a window of a benchmark item."""
    found = decontaminate.find_benchmark(docs, read_table(spark, sf_dir, "benchmark"), into="_found")
    return found.filter("_found.n_hit = 0").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice; every document stays."""
    return mixing.mix_sources(docs, mixing.text_tokens(F.col("text")), max_repeat=2.0).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return the place, length and checksum of each document in them."""
    return token_digests(spark, docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_documents),
    ("mixing", mix_by_source),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
