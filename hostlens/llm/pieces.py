"""SentencePiece encoding that keeps each piece's place in the original text.

Text is first normalised as the model asks: the longest prefix known to the
model's compiled character map is replaced, again and again, and each byte of
the result remembers the byte of the original that it came from.  The pieces of
the normalised text then project to spans of the original.

A compiled character map is a double-array trie of 32-bit units followed by the
replacement strings; a unit holds a label, an offset to its children and
whether a value (a position in the strings) stands below it.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from hostlens.llm.segments import SegmentEncoder
from hostlens.llm.textbuf import list_column, map_texts

SPACE, LINE, MARK = 0x20, 0x0A, "▁".encode()
MODEL = "piece_bpe_32k.model"


class CharacterMap:
    """The compiled character map of a model; without one, text stays as it is."""

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.strings = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        found, node = None, 0
        unit = self.units[0]
        node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(self.units) or (unit := self.units[node]) & 0x800000FF != text[i]:
                break
            node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.strings[value : self.strings.index(b"\0", value)]
        return found

    def apply(self, text: bytes) -> tuple[bytes, list[int]]:
        """The normalised text, and for each of its bytes and for its end the
        place in ``text``."""
        out, origin, at = bytearray(), [], 0
        while at < len(text):
            step, new = self.longest(text, at) or (n := 1 if text[at] < 0x80 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4, text[at : at + n])
            origin += range(at, at + step) if new == text[at : at + step] else [at] * len(new)
            out += new
            at += step
        return bytes(out), [*origin, at]


class PieceEncoder:
    """Ids, original spans and decoded text, as the model's own library has them."""

    def __init__(self, path: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        rules = model.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        # What follows is normalised already; the library only finds the pieces.
        rules.precompiled_charsmap, rules.name = b"", "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.size = np.array([1 if p.type == kinds.BYTE else len(p.piece.replace("▁", " ").encode()) for p in model.pieces], np.int32)
        # No piece joins a word's end and the next space, or a line's end and
        # what surrounds it, so text can be cut there.
        normal = [p.piece for p in model.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        merges = model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.cut_space = merges and not any(re.search("[^▁]▁", p) for p in normal)
        self.cut_line = self.cut_space and not any("\n" in p for p in normal)
        self.segments = SegmentEncoder(self.encode_segments)

    def encode_segments(self, segments: list[bytes]) -> list[tuple[list[int], list[int]]]:
        out = []
        for segment, ids in zip(segments, self.plain.encode([s.decode() for s in segments], num_threads=1), strict=True):
            sizes = self.size[ids].tolist()
            if sum(sizes) != len(segment):  # unknown characters, or the mark itself in the text
                sizes = [p.end - p.begin for p in self.plain.encode(segment.decode(), return_type="proto").pieces]
            out.append((ids, sizes))
        return out

    def normalise(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Normalised bytes and offsets, and the original place of each byte and
        of each text's end; None where only the leading space is new."""
        if not self.map.units and not self.trim:
            if not self.prefix:
                return data, offsets, None
            full = np.diff(offsets) > 0
            return np.insert(data, offsets[:-1][full], SPACE), offsets + np.append(0, np.cumsum(full)), None
        texts, places = [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            text, place = self.map.apply(data[a:b].tobytes()) if self.map.units else (data[a:b].tobytes(), list(range(b - a + 1)))
            if self.trim:
                keep = [i for i, c in enumerate(text) if c != SPACE or i and text[i - 1] != SPACE]
                while keep and text[keep[-1]] == SPACE:
                    keep.pop()
                end = place[keep[-1] + 1] if keep else 0
                text, place = bytes(text[i] for i in keep), [*(place[i] for i in keep), end]
            if self.prefix and text:
                text, place = b" " + text, [place[0], *place]
            texts.append(text)
            places += place
        return np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64), np.array(places)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        """Ids, starts and ends (original bytes) of the pieces, and decoded text."""
        text, at, places = self.normalise(data, offsets)
        first = np.zeros(len(text) + 1, bool)
        first[at] = True
        if self.cut_space and len(text) > 1:
            marked = np.zeros(len(text), bool)  # positions after a mark
            marked[3:] = (text[:-3] == MARK[0]) & (text[1:-2] == MARK[1]) & (text[2:-1] == MARK[2])
            first[1:-1] |= (text[1:] == SPACE) & (text[:-1] != SPACE) & ~marked[1:]
        if self.cut_line and len(text) > 1:
            first[1:-1] |= (text[1:] == LINE) != (text[:-1] == LINE)
        cuts = np.flatnonzero(first)
        ids, sizes, counts = self.segments(text, cuts[:-1], cuts[1:])
        ends = np.cumsum(sizes, dtype=np.int64)
        docs = len(at) - 1
        bounds = np.append(0, np.cumsum(counts))[np.searchsorted(cuts, at)]
        doc = np.repeat(np.arange(docs), np.diff(bounds))
        starts, ends = ends - sizes - at[doc], ends - at[doc]
        if places is None:
            starts, ends = np.maximum(starts - self.prefix, 0), ends - self.prefix
        else:
            base = at[doc] + doc  # each text has one place more than bytes
            starts, ends = places[base + starts], places[base + ends]
        lists = np.split(ids, bounds[1:-1])
        return [
            list_column(ids, np.diff(bounds), pa.int32()),
            list_column(starts, np.diff(bounds), pa.int32()),
            list_column(ends, np.diff(bounds), pa.int32()),
            pa.array(self.library.decode([x.tolist() for x in lists], num_threads=1) if docs else [], pa.string()),
        ]


FIELDS = [
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("starts", T.ArrayType(T.IntegerType())),
    T.StructField("ends", T.ArrayType(T.IntegerType())),
    T.StructField("decoded", T.StringType()),
]


@functools.lru_cache(1)
def encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, carry: list[str] | None = None) -> DataFrame:
    """Each row's columns packed as ``row`` (``carry`` names some), the ``ids``
    of the pieces of its ``text``, their ``starts`` and ``ends`` in the UTF-8
    bytes of that text, and the text ``decoded`` from the ids.

    ``model`` is the path of a SentencePiece model that every executor can open.
    Without begin or end ids.  A null or empty text has no ids and decodes to an
    empty text."""
    return map_texts(docs, lambda data, offsets: encoder(model)(data, offsets), FIELDS, carry=carry)


def piece_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per document, the number of piece ids and digests of ids and decoded text."""
    found = encode_pieces(docs, model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), carry=["doc_id"])
    sha = lambda c: F.sha2(c.cast("binary"), 256)
    return found.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"), sha(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"), sha(F.col("decoded")).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """:func:`piece_digests` of the documents table."""
    return piece_digests(spark.read.parquet(f"{root}/documents.parquet"))
