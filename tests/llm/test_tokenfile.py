"""Token files: exact round trips against the tokenizer itself."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm.tokenfile import STEP, Code, Encoder, code_lengths, read_token_files, write_token_files

ODD = [
    None, "", " ", "\n\n  x", "a  b   c\t\td \n", "don't we'll  'S", "é è　ü  z", "\x1c a\x1f\x85b\xa0 c",
    "<|endoftext|> x", "a <|endoftext|>\n<|endoftext|>b", "<|endoftext", "123 45.6 ½²", "日本語 テキスト", "!" * 3, "word " * 5000, "🙂 🙂🙂", " lead", "trail ",
]


def direct(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_by_pieces_equals_encoding_whole_texts(tokenizer_json):
    rng = random.Random(2)
    letters = "ab É×'s,.#1½ \n\t\x85\xa0\u2003\u3000\x1cñ漢🙂"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(3000)]
    encoder, tokenizer = Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    ids, counts = encoder.encode(pa.array(["x", *texts])[1:])
    assert np.split(ids, np.cumsum(counts))[-1].tolist() == []
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]] == [direct(tokenizer, t) for t in texts]


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert (code_lengths(counts, 12) * counts).sum() == 132  # Huffman's cost, merged by hand
    short = code_lengths(counts, 4)
    assert short.max() <= 4 and sum(2.0 ** -short) == 1


@pytest.mark.parametrize("n", [1, 2, STEP - 1, STEP, STEP + 1, 5 * STEP + 3])
def test_blocks_decode_from_their_checkpoints(n):
    rng = np.random.default_rng(n)
    ids = rng.zipf(1.3, n).clip(max=500).astype(np.uint32)
    seen, counts = np.unique(ids, return_counts=True)
    code = Code(seen.astype(np.int64), code_lengths(counts, 12))
    a, b = code.pack(ids), code.pack(ids[::-1].copy())
    first, second = code.unpack([a[0], b[0]], [a[1], b[1]], [n, n])
    assert first.tolist() == ids.tolist() and second.tolist() == ids[::-1].tolist()


def test_round_trip_of_odd_documents(spark, folder, tokenizer_json):
    rows = [(i * 3 % 17, t, "x") for i, t in enumerate(ODD)] + [(5, "again", "y"), (5, "again", "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    write_token_files(docs, f"{folder}/t", tokenizer_json)
    got = read_token_files(spark, f"{folder}/t").orderBy("start").collect()
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    at, tokenizer = 0, Tokenizer.from_str(tokenizer_json)
    for g, w in zip(got, want, strict=True):
        ids = [*direct(tokenizer, w[1]), 0]
        assert (g.doc_id, g.start, g.n_tokens) == (w[0], at, len(ids))
        assert np.frombuffer(g.ids, "<u4").tolist() == ids
        at += len(ids)


def test_no_documents(spark, folder, tokenizer_json):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{folder}/t", tokenizer_json)
    assert read_token_files(spark, f"{folder}/t").collect() == []
