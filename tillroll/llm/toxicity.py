"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: lower case without accents, with plain letters for the
look-alikes of other alphabets and for the digits and signs that stand in for
letters, and blanks for everything else. The lexicon holds word beginnings and
whole words, weighted by how much likelier a toxic document is to contain them. Of
the entries that match at a word, the longest counts. Exception phrases, one word
or several, weigh nothing and silence what matches inside them: those that harmless
documents contain are learned, and callers may add their own.

A logistic curve turns a text's heaviest match, its total weight and its length
into a score between 0 and 1, so that what long texts gather by chance counts for
less. It is fitted to documents that the lexicon was not learned from. Null texts
count as empty.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import by_size, sample

TRAINING_DOCS = 12_000  # labelled documents that a lexicon and its curve are learned from, about
ENTRIES = 5_000
LEAST_DOCS = 3  # documents that hold an entry
LEAST_WEIGHT = 1.5
LONGEST_STEM = 10

#: Letters of other alphabets that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x",
}
#: Digits and signs used in place of letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


class _Folding(dict):
    """Filled as characters come up."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code).lower())
        plain = "".join(LOOKALIKES.get(c, STAND_INS.get(c, c)) for c in plain)
        self[code] = "".join(c if c.isalpha() else " " for c in plain if not unicodedata.combining(c))
        return self[code]


FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Plain words, a blank before and after each."""
    return f" {' '.join((text or '').translate(FOLDING).split())} "


@dataclass
class Lexicon:
    """``weights`` of word beginnings (" stem") and whole words (" word "); ``curve``: of 1 and the measures."""

    weights: dict[str, float]
    exceptions: list[str]
    curve: np.ndarray | None = None

    def __post_init__(self):
        self.automaton = None

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def measure(self, text: str | None) -> tuple[float, float, float]:
        """The heaviest match, the logarithm of all weights together, that of the length in words."""
        if self.automaton is None:
            import ahocorasick

            self.automaton = ahocorasick.Automaton()
            for entry, weight in [("  ", 0.0), *self.weights.items(), *((fold(e), 0.0) for e in self.exceptions)]:
                self.automaton.add_word(entry, (len(entry), weight))
            self.automaton.make_automaton()
        folded = fold(text)
        longest = {end - n: (n, weight) for end, (n, weight) in self.automaton.iter(folded)}
        silent, found = -1, []
        for start, (n, weight) in sorted(longest.items()):
            if weight == 0:
                silent = max(silent, start + n - 1)  # the blank that ends a phrase begins the next word
            elif start >= silent:
                found.append(weight)
        return max(found, default=0.0), float(np.log1p(sum(found))), float(np.log1p(folded.count(" ")))

    def score(self, texts: list[str | None]) -> np.ndarray:
        measures = np.array([(1.0, *self.measure(t)) for t in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-(measures @ self.curve)))


def _features(text: str | None) -> set[str]:
    """Each word, and each beginning that another letter follows."""
    words = set(fold(text).split())
    return {f" {w[:n]}" for w in words for n in range(3, min(len(w) - 1, LONGEST_STEM) + 1)} | {f" {w} " for w in words}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of a partition hold each word and word beginning."""
    toxic: Counter = Counter()
    other: Counter = Counter()
    for batch in by_size(batches, 0):
        for text, label in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
            (toxic if label else other).update(_features(text))
    for found, columns in ((toxic, (1, 0)), (other, (0, 1))):
        counts = np.fromiter(found.values(), np.int64, len(found))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *(pa.array(counts * c) for c in columns)],
                                         ["entry", "toxic", "other"])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve by Newton's method, held back a little."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.05 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.05 * w)
    return w


def learn_lexicon(docs: DataFrame, exceptions: Iterable[str] = (), training_docs: int = TRAINING_DOCS) -> Lexicon:
    """Learn from the ``text`` and the label ``toxic`` (1 or 0) of ``docs``; rows without text or label teach nothing.

    Above ``training_docs`` rows, a sample of about that size is used. Two thirds
    teach the lexicon, the rest the curve.
    """
    docs = docs.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).filter("toxic is not null")
    docs = sample(docs, training_docs)
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), F.coalesce("text", F.lit(""))), F.lit(3)) == 0
    lexicon_docs = docs.filter(~for_curve)
    sizes = lexicon_docs.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("toxic").alias("all")).first()
    share = lambda column, n: F.log((F.col(column) + 0.5) / (n + 1))
    counts = (
        lexicon_docs.mapInArrow(_count, "entry string, toxic long, other long")
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .withColumn("weight", share("toxic", sizes["toxic"]) - share("other", sizes["all"] - sizes["toxic"]))
    ).cache()
    top = counts.filter((F.col("toxic") >= LEAST_DOCS) & (F.col("weight") >= LEAST_WEIGHT))
    weights = {r["entry"]: r["weight"] for r in top.orderBy(F.desc(F.col("weight") * F.col("toxic")), "entry").limit(ENTRIES).collect()}
    stems = [e for e in weights if not e.endswith(" ")]
    harmless = counts.filter((F.col("other") >= LEAST_DOCS) & (F.col("weight") < LEAST_WEIGHT) & F.col("entry").endswith(" "))
    begins = F.array(*(F.substring("entry", 1, n) for n in range(4, LONGEST_STEM + 2)))
    learned = harmless.filter(F.arrays_overlap(begins, F.array(*map(F.lit, stems)))) if stems else harmless.limit(0)
    learned = [r["entry"] for r in learned.orderBy(F.desc("other"), "entry").limit(ENTRIES).collect()]
    counts.unpersist()
    lexicon = Lexicon(weights, [*learned, *exceptions])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            found = np.array([lexicon.measure(t) for t in batch[0].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch[1], *map(pa.array, found.T)], ["toxic", "most", "total", "length"])

    fit = docs.filter(for_curve).mapInArrow(measure, "toxic int, most double, total double, length double").toPandas().to_numpy(float)
    # An empty text, harmless, and a text of nothing but toxic words hold the curve where data are few.
    heavy = max(weights.values(), default=1.0)
    fit = np.vstack([fit, [0, 0, 0, np.log(2)], [1, heavy, np.log1p(3 * heavy), np.log(5)]])
    lexicon.curve = _logistic(np.column_stack([np.ones(len(fit)), fit[:, 1:]]), fit[:, 0])
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row with the ``score`` (0 to 1) of its whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(lexicon.score(batch[0].to_pylist()))], [*keep, "score"])

    rows = docs.select(F.col(text_col).alias("_text"), *keep)
    return rows.mapInArrow(score, docs.select(*keep).schema.add("score", "double"))
