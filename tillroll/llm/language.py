"""Language identification by words first, then by ever shorter character runs.

A word the model knows is scored by its log frequency in each language. An
unseen word backs off: its five-character runs are looked up, then its
four-character runs, down to single letters, and the first length that finds
anything decides. A text's score is the sum over all its words.

Case does not matter and everything but letters separates words. A text that is
null or has no letter gets ``und`` and score 0. Texts whose letters the model has
never seen get its most common language with the share it had in training.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import by_size, held, sample
from tillroll.sources.checkpoints import staged

UNDETERMINED = "und"
LONGEST_RUN = 5
TRAINING_DOCS = 10_000  # labelled documents that a model is learned from, about, chosen by a hash of their text
KNOWN_WORDS = 30_000
KNOWN_RUNS = 50_000
CACHED_WORDS = 200_000
WORDS = re.compile(r"[^\W\d_]+")


def count_words(text: str) -> Counter:
    """How often a text has each word, in lower case. Numerals such as ½ are no letters and divide words."""
    counts = Counter(WORDS.findall(text.lower()))
    for word in [w for w in counts if not w.isalpha()]:
        n = counts.pop(word)
        for part in "".join(c if c.isalpha() else " " for c in word).split():
            counts[part] += n
    return counts


def runs(word: str, n: int) -> list[str]:
    """Character runs of length n of a word between two blanks."""
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """``words`` and ``grams`` number the rows of ``evidence``: log frequency per language, less the languages' mean."""

    def __init__(self, languages: list[str], prior: np.ndarray, words: dict[str, int], grams: dict[str, int],
                 evidence: np.ndarray):
        self.key = uuid.uuid4().hex
        self.languages, self.prior, self.words, self.grams, self.evidence = languages, prior, words, grams, evidence

    def backed_off(self, words: list[str]) -> np.ndarray:
        """Evidence of unseen words: the mean over their longest runs that are known."""
        total = np.zeros((len(words), len(self.languages)), np.float32)
        left = np.arange(len(words))
        for n in range(LONGEST_RUN, 0, -1):
            found = [runs(words[i], n) for i in left.tolist()]
            row = np.fromiter(map(self.grams.get, chain.from_iterable(found), repeat(-1)), np.int64)
            owner = np.repeat(left, np.fromiter(map(len, found), np.int64, len(found)))[row >= 0]
            np.add.at(total, owner, self.evidence[row[row >= 0]])
            times = np.bincount(owner, minlength=len(words))[left]
            total[left[times > 0]] /= times[times > 0, None]
            left = left[times == 0]
        return total


class Predictor:
    """Applies a model; remembers unseen words."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows, self.evidence = model, dict(model.words), [model.evidence[: len(model.words)]]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The most likely language of each text and its probability."""
        counts = [count_words(t or "") for t in texts]
        if len(self.rows) > len(self.model.words) + CACHED_WORDS:
            self.__init__(self.model)
        new = list(set().union(*counts).difference(self.rows))
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.evidence = [np.concatenate([*self.evidence, self.model.backed_off(new)])]
        return [self._decide(c) for c in counts]

    def _decide(self, counts: Counter) -> tuple[str, float]:
        if not counts:
            return UNDETERMINED, 0.0
        rows = np.fromiter(map(self.rows.__getitem__, counts), np.int64, len(counts))
        total = np.log(self.model.prior) + np.fromiter(counts.values(), float, len(counts)) @ self.evidence[0][rows]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and character runs of each language in a partition."""
    words: dict[str, Counter] = {}
    for batch in batches:
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            words.setdefault(lang, Counter()).update(count_words(text))
    for lang, counts in words.items():
        grams: Counter = Counter()
        for word, n in counts.items():
            for length in range(1, LONGEST_RUN + 1):
                for run in runs(word, length):
                    grams[run] += n
        for kind, found in (("word", counts), ("run", grams)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array([kind] * len(found), pa.string()),
                 pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                ["lang", "kind", "gram", "n"],
            )


def learn_languages(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows where either is null teach nothing.

    Above ``training_docs`` rows, a sample of about that size is used. The model
    keeps the words and runs that are most frequent in any one language, so its size
    is bounded too and small languages keep theirs.
    """
    docs = sample(docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"]), training_docs)
    counts = staged(docs.mapInArrow(_count, "lang string, kind string, gram string, n long"), "language-counts")
    sizes = counts.groupBy("kind", "lang").agg(F.sum("n").alias("total"))  # one row or two for each language
    by_gram = (
        counts.groupBy("kind", "gram", "lang").agg(F.sum("n").alias("n"))
        .join(F.broadcast(sizes), ["kind", "lang"])
        .groupBy("kind", "gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"),
                                     F.sum("n").alias("n"), F.max(F.col("n") / F.col("total")).alias("share"))
        .filter("n > 1")
    )
    top = {kind: by_gram.filter(F.col("kind") == kind).orderBy(F.desc("share"), "gram").limit(most).collect()
           for kind, most in (("word", KNOWN_WORDS), ("run", KNOWN_RUNS))}
    rows = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not rows:
        return LanguageModel([UNDETERMINED], np.ones(1), {}, {}, np.zeros((0, 1), np.float32))
    languages = [r["lang"] for r in rows]
    prior = np.array([r["count"] for r in rows], float)

    found = [*top["word"], *top["run"]]
    table = np.array([[r["by_lang"].get(x, 0) for x in languages] for r in found], float).reshape(-1, len(languages))
    # Frequencies are among the words, and among the runs of one length.
    group = np.array([0] * len(top["word"]) + [len(r["gram"]) for r in top["run"]], int)
    for g in np.unique(group):
        own = table[group == g] + 0.5
        log = np.log(own / own.sum(0))
        table[group == g] = log - log.mean(1, keepdims=True)
    number = lambda rows, first: {r["gram"]: i for i, r in enumerate(rows, first)}
    return LanguageModel(languages, prior / prior.sum(), number(top["word"], 0), number(top["run"], len(top["word"])),
                         table.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` (0 to 1) of each row's whole text."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            found = held(model.key, lambda: Predictor(model)).predict(batch[0].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch[i] for i in places), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                [*keep, "lang_pred", "score"],
            )

    rows = docs.select(text_col, *(c for c in keep if c != text_col))
    places = [rows.columns.index(c) for c in keep]
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema)
