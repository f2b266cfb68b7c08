"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact: all documents that reach each other over links of the given
similarity share a component. It works on a token-group matrix:

1. Documents with the same shingles count once. Those that agree in a pair of
   minima of their shingles' hashes are compared with the first of them and with
   those in the same block, and similar ones form a group. Most documents stay
   alone, but thousands of near copies end up in one group or in a few.
2. The matrix says which groups hold a shingle, so it has each group's union of
   shingles. Of similar documents, so many shingles are common that some must be
   among the first ``n - ceil(s n) + 1`` of each, in any one order. Only these are
   stored, with shingles met often last, so that passages shared by many documents
   are seldom looked up.
3. Each document looks up its first shingles. A group that has too few of them for
   any of its members to be similar stays closed. The others are opened: what is
   left of the document in the group's union is counted, and if that suffices, it is
   compared with the members.

Shingles are compared by 64-bit hashes. Texts are read again for the documents that
are compared, rather than storing the shingles of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import by_size
from tillroll.llm.components import components
from tillroll.sources.checkpoints import staged

SLICE = 4 << 20  # bytes of text whose shingles are made together
COUNTED = 4 << 20  # shingles that are counted together
OFTEN = 3  # times that a shingle is met among them to be remembered
FREQUENT = 500_000  # of these, so many have a place of their own at the end of the order
KEYS = 4  # pairs of minima
ROWS, TOKENS = 1024, 1 << 21  # documents and shingles that are compared in one block, about
SMALL = 1_000_000  # ids that may be broadcast
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)  # multipliers, any odd numbers


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, shingle: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, ascending within each, and where each text's begin and end.

    Words are divided by ASCII white space, and A-Z count as a-z. A text of fewer words is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, ends = words.flatten(), words.offsets.to_numpy() - words.offsets[0].as_py()
    real = pc.not_equal(pc.binary_length(flat), 0)
    ends = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))][ends]
    names = flat.filter(real).dictionary_encode()
    word = np.fromiter(map(xxh64_intdigest, names.dictionary.to_pylist()), np.uint64, len(names.dictionary))[names.indices.to_numpy()]
    count = np.diff(ends)
    text, first = np.repeat(np.arange(len(count)), count), np.repeat(ends[:-1], count)
    left = first + np.repeat(count, count) - np.arange(len(word))  # words from here to the text's end
    total = np.minimum(left, shingle).astype(np.uint64) * ODD[1]
    for i in range(min(shingle, len(word))):
        inside = left[: len(word) - i] > i
        total[: len(word) - i][inside] += word[i:][inside] * np.uint64(pow(int(ODD[0]), i + 1, 1 << 64))
    whole = (left >= shingle) | (np.arange(len(word)) == first)
    tokens, text = mixed(total[whole]), text[whole]
    order = np.lexsort((tokens, text))
    tokens, text = tokens[order], text[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    return tokens[new], np.r_[0, np.cumsum(np.bincount(text[new], minlength=len(count)))].astype(np.int64)


KEY_NAMES = [f"key{i}" for i in range(KEYS)]
SUMMARY = ["doc_id", "text_hash", "n", "a", "b", *KEY_NAMES]  # a and b are a digest of the set


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


def _summaries(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """``SUMMARY`` of each document, and ``a, n`` of shingles met often, without a text hash."""
    from xxhash import xxh3_128_digest

    held: list[np.ndarray] = []

    def often() -> pa.RecordBatch:
        token, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        token, n = token[n >= OFTEN], n[n >= OFTEN]
        held.clear()
        known, none = {"a": _signed(token), "n": pa.array(n, pa.int64())}, pa.nulls(len(token), pa.int64())
        return pa.RecordBatch.from_arrays([known.get(c, none) for c in SUMMARY], SUMMARY)

    for batch in by_size(batches, 2, SLICE):
        tokens, ends = shingle_sets(batch[2], shingle)
        n = np.diff(ends)
        digests = np.frombuffer(b"".join(xxh3_128_digest(tokens[a:b].tobytes()) for a, b in zip(ends, ends[1:])), np.uint64).reshape(-1, 2)
        keys = np.zeros((len(n), KEYS), np.uint64)
        if len(tokens):
            least = np.stack([np.minimum.reduceat(mixed(tokens * m), ends[:-1][n > 0]) for m in ODD[: 2 * KEYS]])
            keys[n > 0] = mixed(least[::2] * ODD[0] + least[1::2]).T
        columns = [*digests.T, *keys.T]
        yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(n, pa.int64()), *(_signed(c.copy()) for c in columns)], SUMMARY)
        held.append(tokens)
        if sum(map(len, held)) > COUNTED:
            yield often()
    yield often()


def prefix(tokens: np.ndarray, ends: np.ndarray, frequent: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """Which shingles are among the first of their text that any text of the given similarity must share one of."""
    n = np.diff(ends)
    late = np.zeros(len(tokens), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        late = np.where(frequent[at] == tokens, rank[at] + 1, 0)
    order = np.lexsort((tokens, late, np.repeat(np.arange(len(n)), n)))
    first = np.zeros(len(tokens), bool)
    first[order] = np.arange(len(tokens)) - np.repeat(ends[:-1], n) < np.repeat(n + percent * n // -100 + 1, n)
    return first


def common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common shingles of every two sets."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    tokens, row = tokens[order], row[order]
    new = np.r_[True, tokens[1:] != tokens[:-1]]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], np.cumsum(new[shared]) - 1
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part @ part.T
    total = total.astype(np.int64)
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two sets have at least ``percent`` hundredths of their union in common."""
    both, n = common(sets), np.array([len(s) for s in sets])
    return 100 * both >= percent * (n[:, None] + n - both)


def _gathered(ids: np.ndarray, sets: list[np.ndarray], visits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a block in which all are compared with each other: each set with the smallest it reaches."""
    near, root = similar(sets, percent), np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    while True:
        least = np.where(near, root, len(ids)).min(1)
        if (least == root).all():
            return ids, np.sort(ids)[root]
        root = least


def _opened(ids: np.ndarray, sets: list[np.ndarray], visits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of visiting sets to a member of the group that is similar."""
    members = np.nonzero(~visits)[0]
    union = np.unique(np.concatenate([sets[i] for i in members]))
    inside = [i for i in np.nonzero(visits)[0] if 100 * np.isin(sets[i], union, assume_unique=True).sum() >= percent * len(sets[i])]
    if not inside:
        return ids[:0], ids[:0]
    near = similar([sets[i] for i in [*inside, *members]], percent)[: len(inside), len(inside) :]
    linked = near.any(1)
    return ids[inside][linked], ids[members[near.argmax(1)]][linked]


def _few(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= SMALL else ids


class Corpus:
    """The texts of distinct shingle sets, read as often as needed; ``id`` is the smallest of the documents with a set."""

    def __init__(self, docs: DataFrame, copies: DataFrame, shingle: int):
        same = [docs[c].eqNullSafe(copies[f"_{c}"]) for c in ("doc_id", "text_hash")]
        self.docs, self.shingle = docs.join(copies, same, "left_anti").select("doc_id", "text"), shingle

    def first_shingles(self, frequent: np.ndarray, percent: int) -> DataFrame:
        """``id, n, token`` of the shingles that are looked up."""
        order = np.argsort(frequent["token"])
        known, rank, shingle = frequent["token"][order], order, self.shingle

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, 1, SLICE):
                tokens, ends = shingle_sets(batch[1], shingle)
                first, n = prefix(tokens, ends, known, rank, percent), np.diff(ends)
                doc = np.repeat(np.arange(len(n)), n)[first]
                yield pa.RecordBatch.from_arrays([batch[0].take(pa.array(doc)), pa.array(n[doc], pa.int64()), _signed(tokens[first])], ["id", "n", "token"])

        return self.docs.mapInArrow(scan, "id long, n long, token long")

    def sets(self, ids: DataFrame) -> DataFrame:
        """``id, tokens``: the whole sets of some documents."""
        shingle = self.shingle

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, 1, SLICE):
                tokens, ends = shingle_sets(batch[1], shingle)
                whole = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((8 * ends).astype("<i4")), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays([batch[0], whole], ["id", "tokens"])

        chosen = self.docs.join(_few(staged(ids.select(F.col("id").alias("doc_id")).distinct(), "compared")), "doc_id", "left_semi")
        return staged(chosen.mapInArrow(scan, "id long, tokens binary"), "shingle-sets")


def _blocks(total: Column, rows: Column) -> Column:
    """How many blocks documents are compared in."""
    return F.greatest(F.ceil(total / TOKENS), F.ceil(rows / ROWS), F.lit(1)).cast("long")


def compare(bins: DataFrame, sets: DataFrame, percent: int, links: Callable) -> DataFrame:
    """``a, b``: what ``links`` finds in each block of ``bins`` (``bin, part, visits, id``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, block in groupby(rows, key=lambda r: r[:2]):
            _, _, visits, ids, tokens = zip(*block, strict=True)
            if len(ids) > 1:
                a, b = links(np.array(ids), [np.frombuffer(t, np.uint64) for t in tokens], np.array(visits), percent)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    dealt = bins.join(sets, "id").repartition("bin", "part").sortWithinPartitions("bin", "part")
    return staged(dealt.select("bin", "part", "visits", "id", "tokens").mapInArrow(scan, "a long, b long").filter("a <> b").distinct(), "set-links")


def gather(sets: DataFrame, corpus: Corpus, percent: int) -> DataFrame:
    """Links among sets that agree in a key, each with those of its block and with the first set of the key."""
    keyed = sets.select("id", "n", F.posexplode(F.array(*KEY_NAMES)).alias("i", "key")).select("id", "n", F.xxhash64("i", "key").alias("bin"))
    bins = keyed.groupBy("bin").agg(F.min("id").alias("first"), F.max("id").alias("last"), _blocks(F.sum("n"), F.count("id")).alias("parts"))
    bins = staged(bins.filter("first < last"), "set-keys")
    dealt = keyed.join(bins, "bin").select("bin", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id")
    leaders = bins.select("bin", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("first").alias("id"))
    dealt = staged(dealt.union(leaders).distinct().withColumn("visits", F.lit(False)), "gathered")
    return compare(dealt, corpus.sets(dealt), percent, _gathered)


def needed(n: Column, m: Column, percent: int) -> Column:
    """First shingles that similar sets of n and m shingles have in common, at least."""
    least = F.ceil((n + m) * percent / (100 + percent)) - F.ceil(F.greatest(n, m) * percent / 100)
    return F.greatest(least, F.lit(1))  # one less than exact, as sizes between two are rounded otherwise


def visits(shared: DataFrame, percent: int) -> DataFrame:
    """``id, n, group``: documents and the other groups that may hold similar ones; of two groups, the later one's visit the first.

    ``shared`` has ``token, id, n, group``. Sizes are compared in steps, so that a
    shingle's groups are only met by documents that are not too long or short.
    """
    step = lambda n: F.floor(F.log(n.cast("double")) / float(np.log(100 / percent)))
    matrix = shared.groupBy("token", "group").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    matrix = matrix.select("token", F.col("group").alias("other"), "low", "high", F.explode(F.sequence(step(F.col("low")) - 1, step(F.col("high")) + 1)).alias("step"))
    n, low, high = F.col("n"), F.col("low"), F.col("high")
    met = shared.withColumn("step", step(n)).join(matrix, ["token", "step"]).filter(
        (F.col("group") > F.col("other")) & (low * percent <= n * 100) & (n * percent <= high * 100))
    counted = met.groupBy("id", "n", F.col("other").alias("group")).agg(F.count("*").alias("met"), F.min("low").alias("low"), F.max("high").alias("high"))
    fitting = [F.greatest(low, F.ceil(n * percent / 100)), F.least(high, F.floor(n * 100 / percent))]
    return counted.filter(F.col("met") >= F.least(*(needed(n, m, percent) for m in fitting))).select("id", "n", "group")


def open_groups(asked: DataFrame, groups: DataFrame, corpus: Corpus, percent: int) -> DataFrame:
    """Links between documents and members of the groups they visit; both sides are compared in blocks."""
    sizes = lambda rows, name: rows.groupBy("group").agg(_blocks(F.sum("n"), F.count("id")).alias(name))
    members = groups.join(asked.select("group").distinct(), "group")
    parts = staged(sizes(members, "rows").join(sizes(asked, "columns"), "group"), "opened-groups")
    own = lambda name: F.pmod(F.xxhash64("id"), name)
    each = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    inside = members.join(parts, "group").select("group", "id", "columns", own("rows").alias("row"), each("columns").alias("column"))
    outside = asked.join(parts, "group").select("group", "id", "columns", each("rows").alias("row"), own("columns").alias("column"))
    bins = inside.withColumn("visits", F.lit(False)).union(outside.withColumn("visits", F.lit(True))).select(
        F.col("group").alias("bin"), (F.col("row") * F.col("columns") + F.col("column")).alias("part"), "visits", "id")
    bins = staged(bins, "visits")
    return compare(bins, corpus.sets(bins), percent, _opened)


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row: the smallest id that its links reach, its own included.

    Two documents link if the shingles they share are at least ``percent`` hundredths
    of those in either. A text without words, or null, has no shingles and no links.
    Repeated rows link like copies, and texts under one id share its component. A row
    without an id gets the component of the rows with the same shingles, if there are any.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = staged(docs.mapInArrow(lambda b: _summaries(b, shingle), ", ".join(f"{c} long" for c in SUMMARY)), "set-digests")
    rows = found.filter("text_hash is not null")
    often = found.filter("text_hash is null").groupBy("a").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "a").limit(FREQUENT).toPandas()
    frequent = np.zeros(len(often), [("token", np.uint64)])
    frequent["token"] = often["a"].to_numpy(np.int64)[::-1].view(np.uint64) if len(often) else []

    same = rows.filter("n > 0").groupBy("a", "b").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), *(F.first(k).alias(k) for k in KEY_NAMES))
    sets = staged(same, "distinct-sets")
    named = rows.join(sets.select("a", "b", "id"), ["a", "b"], "left")
    copies = staged(named.filter("doc_id is null or n = 0 or doc_id <> id").select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).distinct(), "copied-texts")
    corpus = Corpus(docs, _few(copies), shingle)

    first_links = gather(sets.dropna(subset=["id"]).select("id", "n", *KEY_NAMES), corpus, percent)
    group = components(first_links).select(F.col("node").alias("id"), F.col("root").alias("group"))
    token = Window.partitionBy("token")
    lookups = corpus.first_shingles(frequent, percent)
    shared = lookups.withColumns({"low": F.min("id").over(token), "high": F.max("id").over(token)}).filter("low < high").drop("low", "high")
    with_group = lambda df: df.join(group, "id", "left").withColumn("group", F.coalesce("group", "id"))
    asked = staged(visits(staged(with_group(shared), "shared-shingles"), percent), "asked")
    groups = with_group(sets.dropna(subset=["id"]).select("id", "n"))
    links = first_links.union(open_groups(asked, groups, corpus, percent))

    root = components(links).select(F.col("node").alias("id"), "root")
    placed = staged(sets.select("a", "b", "id").join(root, "id", "left").select("a", "b", F.coalesce("root", "id").alias("component_id")), "set-components")
    return rows.join(placed, ["a", "b"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
