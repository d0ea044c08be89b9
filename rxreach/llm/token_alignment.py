"""Align the tokens of two tokenizers over the same texts.

Vocabulary A is byte-level BPE, vocabulary B a sentencepiece model with byte
fallback. B puts a space before every text, so A encodes the text with one
too. Tokens of both then cover the same bytes. Two tokens are linked where
their byte ranges overlap, and a text is cut into groups where an A token and
a B token end together.

All texts of a batch are walked in lockstep: one vector holds the current A
token of every text, another the current B token. Each step links the two,
notes where both end, and advances the one that ends first, or both. Finished
texts leave the vectors. A long text takes several places in them, which begin
where both vocabularies begin a token, so that all finish at about the same
time.

How often two ids are linked is counted over the whole corpus. The table of
these pairs is bounded by the vocabularies but can be large, so links are
scored against one part of at most ``PAIRS_AT_ONCE`` pairs after another.

A text has no tokens if it is null or empty, or if tokens of B do not give back
its bytes. Rows with null or repeated ids are kept apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxreach.llm.token_ids import byte_level_ids, word_parts
from rxreach.llm.words import text_of
from rxreach.sources.storage import new_work_dir

LANE_TOKENS = 256
TOKENS_AT_ONCE = 1_000_000
PAIRS_AT_ONCE = 4_000_000
SPACE_PIECE = "▁"
ID = np.dtype("<u2")

COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
SCORE_NAMES = ["row", "doc_id", *COUNTS, "groups_sha256"]
SCORES = f"row long, doc_id long, {' long, '.join(COUNTS)} long, groups_sha256 string"


class PieceIds:
    """Encodes texts with a sentencepiece model and knows the bytes of its pieces."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.vocab_size())
        self.bytes = [
            bytes([int(self.model.id_to_piece(i)[3:5], 16)])
            if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace(SPACE_PIECE, " ").encode()
            for i in ids
        ]
        self.lengths = np.array([len(piece) for piece in self.bytes])

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of a text that begins with a space; None if they stand for other bytes."""
        ids = self.model.encode(text[1:])
        same = b"".join(map(self.bytes.__getitem__, ids)) == text.encode()
        return np.array(ids, ID) if same else None


_pieces: dict[int, PieceIds] = {}


def piece_ids(model: bytes) -> PieceIds:
    """One encoder per process and model."""
    key = hash(model)
    if key not in _pieces:
        _pieces.clear()
        _pieces[key] = PieceIds(model)
    return _pieces[key]


class Walk(NamedTuple):
    """Linked tokens, and the last tokens of all groups, by position."""

    link_a: np.ndarray
    link_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def walk(length_a: np.ndarray, length_b: np.ndarray, first_a: np.ndarray, lane: int = LANE_TOKENS) -> Walk:
    """Walk over the tokens of several texts at once, given their lengths in bytes.

    ``first_a`` has the first A token of every text. Both vocabularies cover
    the same bytes of each.
    """
    end_a, end_b = np.cumsum(length_a), np.cumsum(length_b)
    inner = np.arange(lane - 1, len(end_a) - 1, lane)
    inner = inner[end_b[np.searchsorted(end_b, end_a[inner])] == end_a[inner]] + 1
    a = np.union1d(first_a, inner)
    stop = np.append(a[1:], len(end_a))
    b = np.searchsorted(end_b, end_a[a] - length_a[a], "right")
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        ends = end_a[a], end_b[b]
        both = ends[0] == ends[1]
        cuts.append((a[both], b[both]))
        a, b = a + (ends[0] <= ends[1]), b + (ends[1] <= ends[0])
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    none = [(np.zeros(0, np.int64),) * 2]
    link_a, link_b = map(np.concatenate, zip(*(links or none)))
    last_a, last_b = map(np.concatenate, zip(*(cuts or none)))
    return Walk(link_a, link_b, np.sort(last_a), np.sort(last_b))


class Part(NamedTuple):
    """Token ids of consecutive text parts of a batch, and what the walk over them found."""

    row: np.ndarray
    a: np.ndarray
    b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    walk: Walk


def groups_text(part: Part, names: list[bytes]) -> Iterator[bytes]:
    """Each text part's groups as ``;a,a|b;a|b,b``; ``names`` has every id after each of the marks ``,|;``."""
    last_a, last_b = part.walk.last_a, part.walk.last_b
    size = len(names) // 3
    out = np.empty(len(part.a) + len(part.b), np.int64)
    first_b = np.append(0, last_b[:-1] + 1)
    for ids, last, before, mark in ((part.a, last_a, first_b, 2), (part.b, last_b, last_a + 1, 1)):
        first = np.append(0, last[:-1] + 1)
        codes = ids.astype(np.int64)
        codes[first] += mark * size
        out[np.arange(len(ids)) + np.repeat(before, last - first + 1)] = codes
    ends = (part.first_a + part.first_b)[1:]
    for begin, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
        yield b"".join(map(names.__getitem__, out[begin:end].tolist()))


class TokenAlignment:
    """Alignment of ``documents`` (``doc_id, text``; other columns are ignored) under two vocabularies.

    ``vocabulary_a`` is a tokenizer's JSON file and ``vocabulary_b`` a
    sentencepiece model, both read where the job starts. Texts are encoded
    once; their ids are written to shared storage.
    """

    def __init__(
        self, documents: DataFrame, vocabulary_a: str, vocabulary_b: str, pairs_at_once: int = PAIRS_AT_ONCE
    ) -> None:
        self.spark, self.pairs_at_once = documents.sparkSession, pairs_at_once
        with open(vocabulary_a, "rb") as a, open(vocabulary_b, "rb") as b:
            held = self.held = self.spark.sparkContext.broadcast((a.read(), b.read()))
        self.size_b = len(piece_ids(held.value[1]).lengths)
        if max(self.size_b, len(byte_level_ids(held.value[0]).lengths)) > np.iinfo(ID).max + 1:
            raise ValueError("vocabularies of more than 65536 tokens are not supported")

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode_a, encode_b = byte_level_ids(held.value[0]).encode, piece_ids(held.value[1]).encode
            for batch in batches:
                columns: tuple[list, list] = ([], [])
                for text in batch["text"]:
                    parts = word_parts(" " + text.as_py()) if text.is_valid and len(text.as_buffer()) else []
                    b = [encode_b(part) for part in parts]
                    if any(ids is None for ids in b):
                        parts, b = [], []
                    columns[0].append([encode_a(part).astype(ID).tobytes() for part in parts])
                    columns[1].append([ids.tobytes() for ids in b])
                ids = [pa.array(column, pa.list_(pa.binary())) for column in columns]
                yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *ids], ["row", "doc_id", "a", "b"])

        path = f"{new_work_dir(self.spark, 'alignment')}/tokens"
        rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
        encoded = rows.mapInArrow(encode, "row long, doc_id long, a array<binary>, b array<binary>")
        encoded.write.option("compression", "zstd").parquet(path)
        self.tokens = self.spark.read.schema(encoded.schema).parquet(path)

    def _parts(self):
        """Function that walks over the texts of an Arrow batch, a bounded number of tokens at a time."""
        held = self.held

        def parts(batch: pa.RecordBatch) -> Iterator[Part]:
            lengths = byte_level_ids(held.value[0]).lengths, piece_ids(held.value[1]).lengths
            row = batch["a"].value_parent_indices().to_numpy()
            (data_a, ends_a), (data_b, ends_b) = (text_of(batch[side].flatten()) for side in "ab")
            at = 0
            while at < len(row):
                most = ends_a[at] + TOKENS_AT_ONCE * ID.itemsize
                upto = max(at + 1, int(np.searchsorted(ends_a, most, "right")) - 1)
                a = np.frombuffer(data_a[ends_a[at] : ends_a[upto]], ID)
                b = np.frombuffer(data_b[ends_b[at] : ends_b[upto]], ID)
                first_a, first_b = ((e[at : upto + 1] - e[at]) // ID.itemsize for e in (ends_a, ends_b))
                found = walk(lengths[0][a], lengths[1][b], first_a[:-1])
                yield Part(row[at:upto], a, b, first_a, first_b, found)
                at = upto

        return parts

    def pair_counts(self) -> DataFrame:
        """How many links of the corpus hold each pair of ids: ``a, b, times``."""
        parts, size_b = self._parts(), self.size_b

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in parts(batch):
                    pair = part.a[part.walk.link_a].astype(np.uint32) * np.uint32(size_b) + part.b[part.walk.link_b]
                    pair, times = np.unique(pair, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(times)], ["pair", "times"])

        counted = self.tokens.select("a", "b").mapInArrow(count, "pair long, times long")
        return (
            counted.groupBy("pair")
            .agg(F.sum("times").alias("times"))
            .select(F.expr(f"pair div {size_b}").alias("a"), F.expr(f"pair % {size_b}").alias("b"), "times")
        )

    def scores(self) -> DataFrame:
        """Per row: tokens, groups, links, and how common the linked pairs are.

        ``n_best`` counts links to the id that the B token is most often
        linked with, ties included; ``count_sum`` adds up the pairs' counts.
        ``groups_sha256`` digests the ids group by group.
        """
        path = f"{new_work_dir(self.spark, 'alignment')}/pairs"
        self.pair_counts().write.parquet(path)
        pairs = self.spark.read.parquet(path)
        best = pairs.groupBy("b").agg(F.max("times").alias("most"))
        pairs = pairs.join(best, "b").select(
            (F.col("a") * self.size_b + F.col("b")).alias("pair"), "times", (F.col("times") == F.col("most")).alias("best")
        )
        passes = max(1, -(-pairs.count() // self.pairs_at_once))
        scored = None
        for nth in range(passes):
            some = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == nth).orderBy("pair").toArrow()
            table = (some["pair"].to_numpy().astype(np.uint32), some["times"].to_numpy(), some["best"].to_numpy())
            part = self._score(self.spark.sparkContext.broadcast(table), nth == 0)
            scored = part if scored is None else scored.union(part)
        return scored.groupBy("row", "doc_id").agg(
            *[F.sum(name).alias(name) for name in COUNTS], F.max("groups_sha256").alias("groups_sha256")
        )

    def _score(self, table, first: bool) -> DataFrame:
        """Scores by one part of the pairs; counts and digests only in the ``first`` pass."""
        parts, size_b = self._parts(), self.size_b

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, times, best = table.value
            names = [b"%c%d" % (mark, i) for mark in b",|;" for i in range(np.iinfo(ID).max + 1)] if first else []
            for batch in batches:
                sums = np.zeros((6, batch.num_rows), np.int64)
                digests, begun = [hashlib.sha256() for _ in range(batch.num_rows)], set()
                for part in parts(batch):
                    found = part.walk
                    row_of_a = np.repeat(part.row, np.diff(part.first_a))
                    pair = part.a[found.link_a].astype(np.uint32) * np.uint32(size_b) + part.b[found.link_b]
                    row = row_of_a[found.link_a]
                    if len(known):
                        at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
                        hit = known[at] == pair
                        np.add.at(sums[4], row, best[at] & hit)
                        np.add.at(sums[5], row, np.where(hit, times[at], 0))
                    if not first:
                        continue
                    for n, counted in enumerate((row_of_a, np.repeat(part.row, np.diff(part.first_b)), row_of_a[found.last_a], row)):
                        sums[n] += np.bincount(counted, minlength=batch.num_rows)
                    for at, text in zip(part.row.tolist(), groups_text(part, names)):
                        digests[at].update(text if at in begun else text[1:])
                        begun.add(at)
                digest = [d.hexdigest() if first and at in begun else "" for at, d in enumerate(digests)]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["doc_id"], *map(pa.array, sums), pa.array(digest, pa.string())], SCORE_NAMES
                )

        return self.tokens.mapInArrow(score, SCORES)
