"""Training samples: their size and what they are drawn from."""

from tillroll.llm import batches
from tillroll.llm.batches import held, sample
from tillroll.llm.decontaminate import Phrases, _finder


def test_samples_keep_their_size_whatever_repeats(spark):
    texts = [None] * 2000 + ["copied"] * 2000 + [f"text {i}" for i in range(2000)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(9999, "one row")] * 2000
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r["text"] for r in sample(docs, 400).collect()]
    assert None not in got and 300 < len(got) < 500
    assert 120 < got.count("copied") < 280 and got.count("one row") <= 1
    assert sample(docs, 5000).count() == 4001


def test_a_search_drops_the_model_of_an_earlier_step():
    held("model", object)
    assert list(_finder(Phrases([]), 0, 1)(iter([]))) == []
    assert not batches._held
