"""Every stage of the corpus pipeline on made-up documents with nulls, repeated rows and clashing ids."""

from collections import Counter

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the cat and the dog saw a house with many old trees in it", "fr": "le chat et le chien ont vu une maison avec des arbres dans la cour"}


def text(i, lang="en"):
    return " ".join(f"{w} {'ab'[i >> k & 1]}{k}" for k, w in enumerate(WORDS[lang].split()))


DOCS = [(i, text(i, lang), lang, "web", 1) for i, lang in enumerate(["en", "fr"] * 10)]
DOCS += [(3, DOCS[3][1], "fr", "web", 1), (3, DOCS[3][1], "fr", "web", 1)]  # repeated rows
DOCS += [(50, DOCS[4][1], "en", None, None), (5, "A text of its own under a known id, told by nobody else", "en", "books", 1)]
ODD = [(60, None, None, None, None), (61, "", "en", "web", 0), (62, "½ 12 !", "en", "web", 6)]


@pytest.fixture
def tables(spark, folder):
    spark.createDataFrame([(1, "saw a house with many old trees in it and more")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, stage, rows, tables):
    out = stage(spark, spark.createDataFrame(rows, SCHEMA), tables)
    assert out.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return sorted(map(tuple, out.collect()), key=str)


def test_documents_without_a_language_go(spark, tables):
    assert kept(spark, corpus_pipeline.keep_known_languages, DOCS + ODD, tables) == sorted(DOCS, key=str)


def test_one_row_of_each_group_stays(spark, tables):
    found = kept(spark, corpus_pipeline.drop_near_duplicates, DOCS + ODD, tables)
    texts = Counter(r[1] or "" for r in found)
    assert max(texts.values()) == 1 and set(found) <= set(DOCS + ODD)
    assert "A text of its own under a known id, told by nobody else" in texts


def test_documents_with_a_benchmark_window_go(spark, tables):
    leak = (70, "Before it: SAW a house with many old trees in it and more after it", "en", "web", 1)
    assert kept(spark, corpus_pipeline.drop_benchmark_documents, [*DOCS, *ODD, leak], tables) == sorted(DOCS + ODD, key=str)


def test_mixing_leaves_nothing_out(spark, tables):
    assert set(kept(spark, corpus_pipeline.mix_by_source, DOCS + ODD, tables)) == set(DOCS + ODD)


def test_empty_tables_pass_every_stage(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), tables).count() == 0
