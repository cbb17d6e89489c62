"""Piece ids and decoded texts equal the library's; spans cover the original."""

import hashlib
import os
import struct

import numpy as np
import pytest
import sentencepiece

from hostlens.llm.pieces import MODEL, CharacterMap, PieceEncoder, document_pieces, encode_pieces

TEXTS = [
    None, "", " ", "   ", "a", "  a  b ", "\n", "\n\n a\n\n\nb \n", "\t x\t", "▁a ▁ b▁", " ▁", "▁▁  ▁x", "　é à \x00 z", "日本語 𝔘 🎉🎉 text",
    "a" * 3000, "word " * 40_000, "été été, ÉTÉ!", "<s> </s> <unk> <0x0A>", "\r\n x", "é ﬁ",
]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_texts(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    rows = encode_pieces(docs, model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.row.doc_id] or ""
        assert r.ids == library.encode(text), repr(text[:50])
        assert r.decoded == library.decode(r.ids)
        raw = text.encode()
        assert b"".join(raw[a:b] for a, b in zip(r.starts, r.ends)) == raw
        assert all(a <= b for a, b in zip(r.starts, r.ends))


def test_whole_table(spark, data_root, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    root = f"{data_root}/sf0.01"
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for doc, text in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "")
        want[doc] = (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
    assert {r.doc_id: tuple(r)[1:] for r in document_pieces(spark, root).collect()} == want


def compiled(rules: dict[bytes, bytes]) -> bytes:
    """A character map in compiled form: each node's children lie in their own
    block of 256 units."""
    strings, children, values = b"", {b"": set()}, {}
    for key, new in rules.items():
        values[key] = len(strings)
        strings += new + b"\0"
        for i in range(len(key)):
            children.setdefault(key[:i], set()).add(key[i])
            children.setdefault(key[: i + 1], set())
    units = [0] * (256 * (len(children) + 1))
    blocks = {node: 256 * (i + 1) for i, node in enumerate(children)}
    place = lambda node: blocks[node[:-1]] ^ node[-1] if node else 0
    for node in children:
        at = place(node)
        units[at] = (node[-1] if node else 0) | (at ^ blocks[node]) << 10 | (node in values) << 8
        if node in values:
            units[blocks[node]] = 1 << 31 | values[node]
    return struct.pack("<I", 4 * len(units)) + np.array(units, "<u4").tobytes() + strings


def test_character_map():
    known = CharacterMap(compiled({b"a": b"b", b"abc": b"X", "ﬁ".encode(): b"fi", b"\t": b" "}))
    assert known.apply("abab abc é ﬁ".encode()) == ("bbbb X é fi".replace("bbbb", "bbbb").encode(), [0, 1, 2, 3, 4, 5, 8, 9, 10, 11, 12, 12, 15])


def test_normalised_spans(model, tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(open(model, "rb").read())
    proto.normalizer_spec.precompiled_charsmap = compiled({"ﬁ".encode(): b"fi", b"\t": b" ", b"colour": b"color"})
    proto.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "mapped.model"
    path.write_bytes(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    encoder = PieceEncoder(str(path))
    for text in ["  the ﬁsh\t\tcolour  ", "", "   ", "ﬁ", "a  b"]:
        raw = np.frombuffer(text.encode(), np.uint8)
        ids, starts, ends, decoded = (c.to_pylist()[0] for c in encoder(raw, np.array([0, len(raw)])))
        assert ids == library.encode(text), text
        assert decoded == library.decode(ids)
        assert starts == sorted(starts) and all(0 <= a <= b <= len(raw) for a, b in zip(starts, ends))
