"""Helpers for training samples and for functions that read Arrow batches."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTES = 1 << 20
_held: dict[str, Any] = {}


def held(key: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, which this worker process keeps for later tasks.

    It keeps one thing at a time, so that models of several steps don't add up in memory,
    and hands what the last one took back to the system.
    """
    if key not in _held:
        let_go()
        _held[key] = make()
    return _held[key]


def let_go() -> None:
    """Drop what an earlier step left in this worker process, and hand its memory back to the system."""
    _held.clear()
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def by_size(batches: Iterator[pa.RecordBatch], text: int, size: int = BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose column number ``text`` holds about ``size`` bytes, or one row."""
    for batch in batches:
        if batch.num_rows:
            part = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
            starts = np.nonzero(np.diff(part, prepend=-1))[0]
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                yield batch.slice(start, end - start)


def sample(docs: DataFrame, rows: int) -> DataFrame:
    """About so many rows of ``docs`` that have a text, all if there are fewer, without their ``doc_id``.

    A hash of ``doc_id`` and ``text`` chooses them, so that copies of a text under other ids are
    chosen like other rows. Equal rows count once.
    """
    docs, key = docs.filter(F.col("text").isNotNull()), F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    share = rows / max(1, docs.count())
    if share < 1:
        # Equal rows make the first draw too small; hashing all texts to count them would shuffle them in a join.
        drawn = docs.filter(key < int(share * (1 << 30))).select("doc_id", F.xxhash64("text")).distinct().count()
        share *= rows / max(1, drawn)
    return docs.filter(key < int(min(1.0, share) * (1 << 30))).distinct().drop("doc_id")
