"""Benchmark decontamination with an FM-index over each shard of training documents.

A benchmark item is searched as its windows of ten consecutive words, an item of
fewer words as one window. Each task turns its documents into word numbers of the
benchmark's vocabulary, keeps the runs that are long enough to hold a window, and
builds an FM-index over them: the Burrows-Wheeler transform of the runs, a wavelet
matrix that counts a word before any position, and sampled suffix positions. All
windows are searched backwards at once; the rows they end at are walked to the
next sample to locate them, and overlapping finds are merged into spans.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A to Z
in lower case. Null texts have no words. The windows go to every task, at most
``WORDS_AT_ONCE`` words of them; larger benchmarks are searched in several turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import by_size, let_go

WINDOW = 10
SAMPLE = 8  # every so many positions of a run keep their suffix position
WORDS_AT_ONCE = 2_000_000  # of benchmark items
NO_ITEM = -(1 << 63)

#: Bytes that make words, A to Z in lower case; all others become blanks.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.LongType())),
])
HITS_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.int64())),
])


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class FMIndex:
    """Of runs of numbers from 1 up, each closed by a 0."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        closes = text == 0
        # Zeros get ranks of their own, so no comparison of suffixes goes beyond the end of a run.
        rank = np.where(closes, np.cumsum(closes) - 1, text + closes.sum()).astype(np.int64)
        step = 1
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[: max(0, n - step)] = rank[step:] + 1
            pair = rank * (n + int(text.max(initial=0)) + 2) + ahead
            suffixes = np.argsort(pair, kind="stable")
            new = np.r_[False, pair[suffixes][1:] != pair[suffixes][:-1]]
            rank = np.empty(n, np.int64)
            rank[suffixes] = np.cumsum(new)
            if rank.max(initial=0) == n - 1:
                break
            step *= 2
        last = text[suffixes - 1]
        self.first = np.searchsorted(np.sort(text), np.arange(int(text.max(initial=0)) + 2))
        begin = np.r_[True, closes[:-1]]
        at = np.arange(n) - np.maximum.accumulate(np.where(begin, np.arange(n), 0))
        self.sampled = (at % SAMPLE == 0)[suffixes]
        self.samples = suffixes[self.sampled]
        self.before = np.cumsum(self.sampled) - self.sampled
        # Wavelet matrix: for each bit, how many of the rows before have it set; rows are then split by it.
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(int(text.max(initial=0)).bit_length() - 1, -1, -1):
            on = (last >> bit) & 1
            ones = np.r_[0, np.cumsum(on)]
            self.levels.append((bit, ones, n - int(ones[-1])))
            last = np.concatenate([last[on == 0], last[on == 1]])
        self.base = self._down(np.arange(len(self.first) - 1), np.zeros(len(self.first) - 1, np.int64))

    def _down(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones[row]
            row = np.where((word >> bit) & 1, zeros + before, row - before)
        return row

    def back(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of word + suffix: the word's rows start at ``first``, and as many are before as there are in the transform."""
        return self.first[word] + self._down(word, row) - self.base[word]

    def word_at(self, row: np.ndarray) -> np.ndarray:
        """The word before each row's suffix."""
        word = np.zeros(len(row), np.int64)
        for bit, ones, zeros in self.levels:
            on = ones[row + 1] - ones[row]
            word |= on << bit
            row = np.where(on, zeros + ones[row], row - ones[row])
        return word

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows from low up to high of the suffixes that begin with each phrase; phrases are padded on the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled))
        known = phrases.max(axis=1, initial=0) < len(self.first) - 1
        high[~known] = 0
        for i in range(phrases.shape[1]):
            (left,) = np.nonzero((i < lengths) & (low < high))
            word = phrases[left, phrases.shape[1] - 1 - i]
            low[left], high[left] = self.back(word, low[left]), self.back(word, high[left])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows begin."""
        rows, steps, found = rows.copy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows[left]]
            ready = left[done]
            found[ready] = self.samples[self.before[rows[ready]]] + steps[ready]
            left = left[~done]
            rows[left] = self.back(self.word_at(rows[left]), rows[left])
            steps[left] += 1
        return found


class Phrases:
    """The windows of benchmark items as word numbers, and which items hold each."""

    def __init__(self, items: list[tuple[int, str]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            for i in range(max(1, len(found) - window + 1) if found else 0):
                holders.setdefault(tuple(found[i : i + window]), set()).add(item)
        self.lengths = np.array([len(p) for p in holders], np.int64)
        self.padded = np.array([(0,) * (window - len(p)) + p for p in holders], np.int64).reshape(-1, window)
        self.items = [np.array(sorted(s), np.int64) for s in holders.values()]

    def find(self, texts: list[str | None]) -> list[dict]:
        """For each text: words, words hit, merged spans of words hit and positions of the items found."""
        ids = [np.fromiter(map(self.numbers.get, words(t), repeat(0)), np.int64) for t in texts]
        begin = np.cumsum([0, *(len(x) + 1 for x in ids)])
        text = np.zeros(begin[-1], np.int64)
        for x, b in zip(ids, begin, strict=False):
            text[b : b + len(x)] = x
        hit, found = np.zeros(len(text) + 1, np.int64), np.zeros((0, 2), np.int64)
        where = self._runs(text)
        if len(where):
            index = FMIndex(text[where])
            low, high = index.search(self.padded, self.lengths)
            count = np.maximum(high - low, 0)
            phrase = np.repeat(np.arange(len(count)), count)
            row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
            start = where[index.locate(row)]
            np.add.at(hit, start, 1)
            np.add.at(hit, start + self.lengths[phrase], -1)
            doc = np.searchsorted(begin, start, side="right") - 1
            held = np.array([len(self.items[p]) for p in phrase], np.int64)
            items = np.concatenate([self.items[p] for p in phrase]) if len(phrase) else held
            found = np.unique(np.column_stack([np.repeat(doc, held), items]), axis=0)
        covered = np.r_[False, np.cumsum(hit)[:-1] > 0, False]
        (edges,) = np.nonzero(covered[1:] != covered[:-1])
        spans = edges.reshape(-1, 2)
        by_span, by_item = np.searchsorted(spans[:, 0], begin), np.searchsorted(found[:, 0], np.arange(len(begin)))
        return [
            {"n_words": len(x), "n_hit": int((own[:, 1] - own[:, 0]).sum()), "items": found[i:j, 1].tolist(),
             "spans": [{"start": int(a - b), "end": int(e - b)} for a, e in own]}
            for x, b, s, e, i, j in zip(ids, begin, by_span, by_span[1:], by_item, by_item[1:], strict=False)
            for own in [spans[s:e]]
        ]

    def _runs(self, text: np.ndarray) -> np.ndarray:
        """Positions of the runs of known words that can hold a window, each with the 0 that closes it."""
        if not len(self.lengths):
            return np.zeros(0, np.int64)
        zeros = np.nonzero(text == 0)[0]
        length = np.diff(zeros, prepend=-1)
        keep = np.repeat(length > self.lengths.min(), length)
        return np.nonzero(keep)[0]


def _merge(a: dict | None, b: dict) -> dict:
    """What two parts of a benchmark found in one text, together."""
    if a is None:
        return b
    spans: list[dict] = []
    for s in sorted(a["spans"] + b["spans"], key=lambda s: s["start"]):
        if spans and s["start"] <= spans[-1]["end"]:
            spans[-1] = {"start": spans[-1]["start"], "end": max(s["end"], spans[-1]["end"])}
        else:
            spans.append(s)
    return {"n_words": b["n_words"], "n_hit": sum(s["end"] - s["start"] for s in spans), "spans": spans,
            "items": sorted({*a["items"], *b["items"]})}


def _finder(phrases: Phrases, text: int, into: int):
    """Searches batches that hold texts and earlier finds at these columns."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in by_size(batches, text):
            found = phrases.find(batch[text].to_pylist())
            for row in found:
                row["items"] = [i for i in row["items"] if i != NO_ITEM]
            found = [_merge(a, b) for a, b in zip(batch[into].to_pylist(), found, strict=True)]
            columns = [pa.array(found, HITS_ARROW) if i == into else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return find


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text",
                   into: str = "found") -> DataFrame:
    """The rows of ``docs`` with a column ``into``: ``n_words, n_hit, spans, items``.

    ``benchmark`` has ``item_id`` and ``text``. ``spans`` are word positions from
    start up to end, merged and in order. ``items`` are the ids of items of which
    a window occurs, each once; an item with a null id hits words but is not listed.
    A column of the name ``into`` is replaced.
    """
    docs = docs.drop(into).withColumn(into, F.lit(None).cast(HITS))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    turns = 1 + int(size) // (2 * WORDS_AT_ONCE)  # a word takes two characters with its separator, at least
    for turn in range(turns):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
        phrases = Phrases([(NO_ITEM if r["item_id"] is None else r["item_id"], r["text"]) for r in part.toLocalIterator()], window)
        docs = docs.mapInArrow(_finder(phrases, docs.columns.index(text_col), docs.columns.index(into)), docs.schema)
    return docs
