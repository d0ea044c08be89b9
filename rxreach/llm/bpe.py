"""Byte-level BPE encoding and decoding with a model built from the vocabulary alone.

A byte-level vocabulary maps byte strings to ranks. ``serialise_model`` writes
it as a sentencepiece BPE model without any training: every byte becomes one
printable character, every vocabulary entry becomes a piece scored by its
negative rank, and the normaliser leaves text alone. Merging the best-scored
pair first is then the same as merging the lowest rank first. Texts are cut by
the vocabulary's split pattern and each pre-token is encoded on its own, so
special tokens are never produced. Decoding maps pieces back to bytes.

Null and empty texts give no tokens. Token ids are kept as one binary value
per text, 32-bit little-endian, the layout of token shard files.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from array import array
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from rxreach.llm.words import frees_after_batch

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# White space of the split pattern; a text is cut at single spaces before it is cut by the pattern.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
CACHED_WORDS = 1 << 18
CACHED_CHARS = 64
# A byte that UTF-8 never uses, and the character it becomes, which no piece contains.
SEPARATOR, SEPARATOR_CHAR = b"\xff", "\n"


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is one, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    table = {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


def unassigned_character() -> re.Pattern:
    """Matches a character that Python's own Unicode tables do not assign yet."""
    ranges = []
    for assigned, run in groupby(range(0x110000), lambda c: unicodedata.category(chr(c)) != "Cn"):
        if assigned:
            first, *rest = run
            ranges.append(f"\\U{first:08x}-\\U{(rest or [first])[-1]:08x}")
    return re.compile(f"[^{''.join(ranges)}]")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 byte string and its rank per line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a sentencepiece BPE model; piece ids are the ranks."""
    from sentencepiece import sentencepiece_model_pb2 as schema

    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    chars = byte_characters()
    model = schema.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece="".join(chars[b] for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=schema.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = schema.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes texts to ids and decodes ids to bytes with a serialised model."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unknown = self.model.unk_id()
        self.split = regex.compile(pattern).findall
        self.split_recent = pre_tokenizers.Split(tokenizers.Regex(pattern), "isolated")
        self.find_recent = unassigned_character().search
        chars = byte_characters()
        self.table = dict(enumerate(chars)) | {SEPARATOR[0]: SEPARATOR_CHAR}
        byte_of = {c: b for b, c in enumerate(chars)}
        self.bytes = [
            bytes(byte_of[c] for c in self.model.id_to_piece(i)) for i in range(self.unknown)
        ]
        self.ids = {token: i for i, token in enumerate(self.bytes)}
        self.words: dict[str, bytes] = {}

    def pretokens(self, text: str) -> list[str]:
        """Cut a text by the pattern.

        The regex library knows newer letters and digits than the tables
        that BPE tokenizers are built with. Texts with characters that
        Python's own tables do not assign yet go through the tokenizers
        library, whose tables agree with theirs.
        """
        if text.isascii() or not self.find_recent(text):
            return self.split(text)
        return [piece for piece, _ in self.split_recent.pre_tokenize_str(text)]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of each part of a text; pre-tokens that are no whole piece are merged in one call."""
        cut = [
            [part] if part[:1] == " " and part[1:].isalpha() else self.pretokens(part) for part in parts
        ]
        tokens = [pretoken.encode() for pretokens in cut for pretoken in pretokens]
        whole = list(map(self.ids.get, tokens))
        merged = SEPARATOR.join([token for token, i in zip(tokens, whole) if i is None])
        merges = iter(self.model.encode(merged.decode("latin-1").translate(self.table)))
        found, encoded = iter(whole), []
        for pretokens in cut:
            ids: list[int] = []
            for i in islice(found, len(pretokens)):
                if i is None:
                    ids.extend(iter(merges.__next__, self.unknown))
                else:
                    ids.append(i)
            encoded.append(array("I", ids).tobytes())
        return encoded

    def encode(self, text: str) -> bytes:
        """Ids of a text, 32-bit little-endian.

        No pre-token runs from other characters into white space, so a text
        can be cut before a space that follows none. The words so found
        repeat, and their ids are kept, up to a bound.
        """
        if any(space + " " in text for space in WHITE_SPACE):
            return self.encode_parts([text])[0]
        first, *words = text.split(" ")
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list(set(words).difference(self.words))
        self.words.update(zip(new, self.encode_parts([" " + word for word in new])))
        ids = self.encode_parts([first])[0] + b"".join(map(self.words.__getitem__, words))
        for word in new:
            if len(word) > CACHED_CHARS:
                del self.words[word]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[tuple[int, str], Codec] = {}


def _codec(model, pattern: str) -> Codec:
    """One codec per worker process and model."""
    key = (hash(model.value), pattern)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(model.value, pattern)
    return _codecs[key]


class BpeColumns:
    """Column functions that encode and decode with one rank file.

    The file is read once where the job starts; its model, a few megabytes at
    most, is sent to the executors.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        model = spark.sparkContext.broadcast(serialise_model(read_ranks(ranks_path)))

        @F.arrow_udf("binary")
        @frees_after_batch
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(model, pattern)
            return pa.array((codec.encode(text.as_py() or "") for text in texts), pa.binary())

        @F.arrow_udf("ids binary, decoded binary")
        @frees_after_batch
        def round_trip(texts: pa.Array) -> pa.Array:
            codec = _codec(model, pattern)
            ids = [codec.encode(text.as_py() or "") for text in texts]
            decoded = pa.array(map(codec.decode, ids), pa.binary())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

        @F.arrow_udf("binary")
        @frees_after_batch
        def decode(ids: pa.Array) -> pa.Array:
            codec = _codec(model, pattern)
            return pa.array((codec.decode(i.as_py() or b"") for i in ids), pa.binary())

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: str | Column) -> Column:
        """Token ids of a text column as binary, 32-bit little-endian."""
        return self._encode(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that encoded ids stand for."""
        return self._decode(ids)

    def round_trip(self, text: str | Column) -> Column:
        """``ids`` of a text and the bytes ``decoded`` from them, by one Python worker per task."""
        return self._round_trip(text)
