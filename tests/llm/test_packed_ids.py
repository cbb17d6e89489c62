"""Ids come back from the files as the tokenizer's own."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hostlens.llm.packed_ids import END, TOKENIZER, document_ids, pack, read_ids, unpack, write_ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 1, 2, 5, 16, 30, 59, 60, 61, 64]), st.integers(1, 700)), max_size=6), st.integers(0, 2**32))
def test_packing(parts, seed):
    random = np.random.default_rng(seed)
    values = np.concatenate([*(random.integers(0, 2**bits, n, np.uint64, endpoint=False) if bits else np.zeros(n, np.uint64) for bits, n in parts if bits < 64), *(np.full(min(n, 9), 2**64 - 1, np.uint64) for bits, n in parts if bits == 64), np.empty(0, np.uint64)])
    words, offsets = pack(values)
    assert (unpack(words, offsets, len(values)) == values).all()


def test_packing_saves_words():
    assert len(pack(np.full(1024, 9, np.uint64))[0]) == 69 and len(pack(np.full(6, 50_000, np.uint64))[0]) == 2


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_odd_texts(spark, tokenizer, scratch):
    texts = [None, "", " ", "  a", "it's  it'll 's\n\n x\t y", "a   b  c　 d   e", "été,été's a1b2 3x", "x" * 5000, "word, " * 50_000, "\x1c a\x85 b", "<|endoftext|> a<|endoftext|>", "日本 語🎉 !? ?!"]
    docs = spark.createDataFrame([(7 * i % 12, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, ids string").repartition(5)
    write_ids(docs, tokenizer, f"{scratch}/ids")
    rows = {r.doc_id: r for r in read_ids(spark, f"{scratch}/ids").collect()}
    library, start = Tokenizer.from_file(tokenizer), 0
    for doc, text in sorted([(7 * i % 12, t) for i, t in enumerate(texts)] + [(-1, "no id")]):
        row = rows[doc if doc >= 0 else None]
        assert row.ids == [*library.encode(text or "", add_special_tokens=False).ids, END], repr((text or "")[:40])
        assert row.start == start
        start += len(row.ids)
    write_ids(docs.limit(0), tokenizer, f"{scratch}/none")
    assert read_ids(spark, f"{scratch}/none").count() == 0


def test_whole_table(spark, data_root, tokenizer):
    root, library, start, want = f"{data_root}/sf0.01", Tokenizer.from_file(tokenizer), 0, {}
    for doc, text in sorted(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, END]
        want[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in document_ids(spark, root).collect()} == want
