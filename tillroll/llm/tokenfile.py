"""Token files: ids of a tokenizer, entropy-coded in independent blocks.

``write_token_files`` encodes texts in ascending id order and stores the ids
with one canonical, length-limited Huffman code whose lengths come from the
counts of the whole corpus. A token folder holds two Parquet datasets:

* ``codebook``: ``id, length``, one row for each id that occurs. The code
  words follow from the lengths, so they are not stored.
* ``blocks``: partitioned by ``shard``, ascending in document order. A row is a
  block that can be decoded alone: ``start`` (ids before it in the whole
  corpus), the block's ``doc_ids`` and ``doc_tokens``, the bit string
  ``payload`` and ``checkpoints``, the bit offset of every 256th id.

Decoding looks up the next bits in a table and runs from all checkpoints of a
batch at once. Texts that are null count as empty; a repeated document is
stored each time it occurs; documents with a null id come first.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import by_size, held
from tillroll.sources.checkpoints import staged

STEP = 256  # ids between two checkpoints
BLOCK_TOKENS = 1 << 16  # ids in a block, about; a longer document has a block of its own
SLICE_BYTES = 2 << 20  # texts whose pieces are looked up together
AT_ONCE = 100  # lines given to the tokenizer in one call
LINE = 100  # pieces in a line
CACHED_PIECES = 300_000  # words and marks whose ids a worker remembers
MIN_CODE_LIMIT = 12

LETTER, MARK, SPACE, BLANK, WORDLIKE = 1, 2, 4, 8, 16


def _byte_kinds() -> np.ndarray:
    """What each byte of UTF-8 says about its character, where it says so for sure."""
    kinds = np.zeros(256, np.uint8)
    for c in range(33, 127):
        kinds[c] = WORDLIKE | (LETTER if chr(c).isalpha() else 0 if chr(c).isdigit() or chr(c) == "'" else MARK)
    kinds[9:14], kinds[32] = BLANK, SPACE
    kinds[0xC3:0xE0] = WORDLIKE  # first bytes of characters from À on, none of them white space
    return kinds


KINDS = _byte_kinds()


def piece_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where byte-level BPE always splits UTF-8 texts with these ends, as true at the first byte after each split.

    Its split pattern ends a word before white space and before a mark. Of a run of
    white space before a word it takes the last character apart, to join the word if
    it is a space. Missing a split does no harm, as the tokenizer makes the rest.
    """
    kind = KINDS[data]
    before, after = np.r_[np.uint8(0), kind[:-1]], np.r_[kind[1:], np.uint8(0)]
    after[ends[ends > 0] - 1] = 0
    return (
        ((kind & (SPACE | BLANK) > 0) & (after & WORDLIKE > 0))
        | ((kind & BLANK > 0) & (before & WORDLIKE > 0) & (before < 128) & (np.r_[np.uint8(0), data[:-1]] < 128))
        | ((kind & WORDLIKE > 0) & (before & BLANK > 0))
        | ((kind & MARK > 0) & (before & LETTER > 0))
    )


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer; remembers the ids of pieces it met.

    Texts that hold one of the tokenizer's added tokens, such as an end mark, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(map(re.escape, added))
        (self.line_feed,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.rows: dict[bytes, int] = {}  # the ids of piece number i are ids[ends[i]:ends[i + 1]]
        self.ends, self.ids, self.met = np.zeros(1, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def _forget(self) -> None:
        """Keep only pieces met in several slices, if that is less than half."""
        kept = np.nonzero(self.met > 1)[0]
        kept = kept if 2 * len(kept) < CACHED_PIECES else kept[:0]
        names = list(self.rows)
        length = np.diff(self.ends)[kept]
        ends = np.r_[0, np.cumsum(length)]
        self.ids = self.ids[np.repeat(self.ends[kept] - ends[:-1], length) + np.arange(ends[-1])]
        self.rows, self.ends, self.met = {names[i]: n for n, i in enumerate(kept)}, ends, np.ones(len(kept), np.int32)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each has.

        Pieces are encoded many to a line: a line feed is always an id of its own
        between texts that hold none, begin with at most one blank and end in none.
        """
        texts = [p.decode() for p in pieces]
        apart = np.fromiter((t[-1].isspace() or t[:2].isspace() or "\n" in t for t in texts), bool, len(texts))
        joined, alone = np.nonzero(~apart)[0], np.nonzero(apart)[0]
        lines = ["\n".join([texts[i] for i in joined[k : k + LINE]]) + "\n" for k in range(0, len(joined), LINE)]
        encode = lambda t: [np.array(e.ids, np.uint32) for k in range(0, len(t), AT_ONCE)
                            for e in self.tokenizer.encode_batch_fast(t[k : k + AT_ONCE], add_special_tokens=False)]
        found = np.concatenate([np.zeros(0, np.uint32), *encode(lines)])
        ends = np.nonzero(found == self.line_feed)[0]
        others = encode([texts[i] for i in alone])
        length = np.zeros(len(texts), np.int64)
        length[joined], length[alone] = np.diff(ends, prepend=-1) - 1, [len(o) for o in others]
        ids = np.empty(length.sum(), np.uint32)
        own = np.repeat(~apart, length)
        ids[own], ids[~own] = found[found != self.line_feed], np.concatenate([np.zeros(0, np.uint32), *others])
        return ids, length

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        """The number of each of these distinct pieces, new ones encoded first."""
        look_up = lambda: np.fromiter(map(self.rows.get, pieces, repeat(-1)), np.int64, len(pieces))
        numbers = look_up()
        if len(self.rows) + np.count_nonzero(numbers < 0) > CACHED_PIECES:
            self._forget()
            numbers = look_up()
        (new,) = np.nonzero(numbers < 0)
        if len(new):
            names = [pieces[i] for i in new.tolist()]
            ids, length = self._encode_pieces(names)
            numbers[new] = np.arange(len(self.rows), len(self.rows) + len(new))
            self.rows.update(zip(names, numbers[new].tolist(), strict=True))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(length)])
            self.ids, self.met = np.concatenate([self.ids, ids]), np.r_[self.met, np.zeros(len(new), np.int32)]
        self.met[numbers] += 1
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        whole = pc.match_substring_regex(texts, self.added) if self.added else pa.array([False] * len(texts), pa.bool_())
        ids, counts = self._encode_by_pieces(pc.if_else(whole, "", texts))
        if pc.any(whole).as_py():
            found = self.tokenizer.encode_batch_fast(texts.filter(whole).to_pylist(), add_special_tokens=False)
            at, length = np.cumsum(counts), np.array([len(e.ids) for e in found])
            whole = whole.to_numpy(zero_copy_only=False)
            ids = np.insert(ids, np.repeat(at[whole], length), np.concatenate([np.array(e.ids, np.uint32) for e in found]))
            counts[whole] = length
        return ids, counts

    def _encode_by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts without added tokens."""
        texts = pa.concat_arrays([texts])
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, "<i4", len(texts) + 1, 4 * texts.offset)
        data = (data or pa.py_buffer(b""))[int(bounds[0]) : int(bounds[-1])]
        bounds = bounds - bounds[0]
        starts = np.r_[piece_starts(np.frombuffer(data, np.uint8), bounds), True]
        starts[bounds] = True
        (starts,) = np.nonzero(starts)
        cut = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype("<i4")), data])
        pieces = cut.dictionary_encode()
        number = self._numbers(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        length = self.ends[number + 1] - self.ends[number]
        end = np.r_[0, np.cumsum(length)]
        ids = self.ids[np.repeat(self.ends[number] - end[:-1], length) + np.arange(end[-1])]
        return ids, np.diff(end[np.searchsorted(starts, bounds)])


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``limit`` bits (package-merge)."""
    if len(counts) == 1:
        return np.ones(1, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.int64)
    merged, leaves = weights, [np.ones(len(weights), bool)]
    for _ in range(limit - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        leaves.append(by_weight < len(weights))
    lengths, take = np.zeros(len(weights), np.int64), 2 * len(weights) - 2
    for leaf in reversed(leaves):
        n = int(leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """A canonical code: the code words follow from the ids' lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.limit = int(lengths.max(initial=1))
        width = 1 << (self.limit - lengths)
        first = np.cumsum(width) - width
        self.lengths = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.words = np.zeros(len(self.lengths), np.uint64)
        self.lengths[ids] = lengths
        self.words[ids] = first >> (self.limit - lengths)
        self.symbols = np.zeros(1 << self.limit, np.uint32)
        self.symbols[: width.sum()] = np.repeat(ids, width)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' code words as one bit string, and the bit offset of every STEP-th id."""
        length = self.lengths[ids]
        end = np.cumsum(length)
        start = end - length
        word, room = start >> 6, 64 - (start & 63) - length
        value = self.words[ids]
        head = np.where(room >= 0, value << np.maximum(room, 0).astype(np.uint64),
                        value >> np.maximum(-room, 0).astype(np.uint64))
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[:-1] = np.bitwise_or.reduceat(head, np.searchsorted(word, np.arange(len(out) - 1)))
        over = room < 0
        out[word[over] + 1] |= value[over] << (64 + room[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[: (int(end[-1]) + 7) // 8], start[::STEP]

    def unpack(self, payloads: list[bytes], checkpoints: list[np.ndarray], counts: list[int]) -> list[np.ndarray]:
        """The ids of several blocks, read from all their checkpoints at once."""
        pads = [-len(p) % 8 + 8 for p in payloads]
        begin = np.cumsum([0, *(8 * (len(p) + pad) for p, pad in zip(payloads, pads, strict=True))])
        data = b"".join(p + bytes(pad) for p, pad in zip(payloads, pads, strict=True)) + bytes(8)
        words = np.frombuffer(data, ">u8").astype(np.uint64)
        at = np.concatenate([c + b for c, b in zip(checkpoints, begin, strict=False)])
        out = np.empty((STEP, len(at)), np.uint32)
        down = np.uint64(64 - self.limit)
        for i in range(min(STEP, max(counts))):
            word, bit = np.minimum(at >> 6, len(words) - 2), (at & 63).astype(np.uint64)
            ahead = (words[word] << bit) | (words[word + 1] >> np.uint64(1) >> (np.uint64(63) - bit))
            out[i] = self.symbols[ahead >> down]
            at = at + self.lengths[out[i]]
        lanes = np.cumsum([0, *map(len, checkpoints)])
        return [out[:, a:b].T.reshape(-1)[:n] for a, b, n in zip(lanes, lanes[1:], counts, strict=False)]


RAW_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("at", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int32())), ("ids", pa.binary()),
])
BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int32())), ("checkpoints", pa.list_(pa.int64())), ("payload", pa.binary()),
])


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Blocks of ids of one partition; ``at`` counts the partition's ids before the block."""
    encoder, shard, at = held(tokenizer_json, lambda: Encoder(tokenizer_json)), TaskContext.get().partitionId(), 0
    for batch in by_size(batches, 1, SLICE_BYTES):
        found, tokens = encoder.encode(batch[1])
        ids = np.full(len(found) + len(tokens), end_id, "<u4")
        ids[np.arange(len(found)) + np.repeat(np.arange(len(tokens)), tokens)] = found
        bounds = np.r_[0, np.cumsum(tokens + 1)]
        first = np.nonzero(np.diff((bounds[1:] - 1) // BLOCK_TOKENS, prepend=-1))[0]
        rows = [
            {"shard": shard, "at": at + int(bounds[i]), "doc_ids": batch[0][i:j], "doc_tokens": tokens[i:j] + 1,
             "ids": ids[bounds[i] : bounds[j]].tobytes()}
            for i, j in zip(first, [*first[1:], len(tokens)], strict=True)
        ]
        at += len(ids)
        yield pa.RecordBatch.from_pylist([r | {"doc_ids": r["doc_ids"].to_pylist()} for r in rows], RAW_SCHEMA)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for ids in batch[0]:
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
    (seen,) = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def _pack(batches: Iterator[pa.RecordBatch], code: Code, before: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            payload, checkpoints = code.pack(np.frombuffer(row["ids"][0].as_buffer(), "<u4"))
            shard = row["shard"][0].as_py()
            yield pa.RecordBatch.from_arrays(
                [row["shard"], pa.array([before[shard] + row["at"][0].as_py()]), row["doc_ids"], row["doc_tokens"],
                 pa.array([checkpoints], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
                schema=BLOCK_SCHEMA,
            )


def _unpack(batches: Iterator[pa.RecordBatch], code: Code) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for few in (batch.slice(i, 16) for i in range(0, batch.num_rows, 16)):
            tokens = [t.values.to_numpy() for t in few["doc_tokens"]]
            blocks = code.unpack(few["payload"].to_pylist(), [c.values.to_numpy() for c in few["checkpoints"]],
                                 [int(t.sum()) for t in tokens])
            for start, doc_ids, n, ids in zip(few["start"].to_pylist(), few["doc_ids"], tokens, blocks, strict=True):
                offsets = np.cumsum([0, *n])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start + offsets[:-1]), pa.array(n.astype(np.int64)),
                     pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((4 * offsets).astype("<i4")),
                                                                 pa.py_buffer(ids.astype("<u4"))])],
                    ["doc_id", "start", "n_tokens", "ids"],
                )


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode the texts of ``docs`` into token files at ``path``, a folder that must not exist.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file.
    ``end_id`` follows each document's ids.
    """
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    raw = staged(
        ordered.mapInArrow(
            lambda b: _encode(b, tokenizer_json, end_id),
            "shard int, at long, doc_ids array<long>, doc_tokens array<int>, ids binary",
        ),
        "token-ids",
    )
    # One row for each id of the vocabulary and one for each shard: small at any size of the corpus.
    counts = raw.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    sizes = (
        raw.groupBy("shard").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
        .orderBy("shard").toPandas()
    )
    before = dict(zip(sizes["shard"], np.cumsum(sizes["n"]) - sizes["n"], strict=True))
    limit = max(MIN_CODE_LIMIT, int(len(counts)).bit_length() + 2)
    lengths = code_lengths(counts["n"].to_numpy(), limit) if len(counts) else np.zeros(0, np.int64)
    spark, ids = docs.sparkSession, counts["id"].to_numpy().astype(np.int64)
    book = [(int(i), int(n)) for i, n in zip(ids, lengths, strict=True)]
    spark.createDataFrame(book, "id long, length int").coalesce(1).write.parquet(f"{path}/codebook")
    code = Code(ids, lengths)
    raw.mapInArrow(
        lambda b: _pack(b, code, before),
        "shard int, start long, doc_ids array<long>, doc_tokens array<int>, checkpoints array<long>, payload binary",
    ).write.partitionBy("shard").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document; ids as little-endian unsigned 32-bit integers."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if book.empty:
        return spark.createDataFrame([], schema)
    code = Code(book["id"].to_numpy(), book["length"].to_numpy().astype(np.int64))
    blocks = spark.read.parquet(f"{path}/blocks").select("start", "doc_ids", "doc_tokens", "checkpoints", "payload")
    return blocks.mapInArrow(lambda b: _unpack(b, code), schema)
