"""Pack tokenised documents into sequences of equal length with balanced attention cost.

A piece of n tokens costs ``LINEAR_COST * n + n * n``: the first term stands
for the layers that treat every token alike, the second for attention, which
compares all tokens of a piece with each other. Documents are taken from the
longest to the shortest, and each goes to the sequence of least cost that has
room for it.

Every task packs the documents it reads, in blocks of about ``BLOCK_TOKENS``
tokens, so nothing is shuffled and no source or group of copies can fill one
task. A block gets as few sequences as can hold its tokens. Therefore less
than one sequence of a block is padding. What no longer fits anywhere in one
piece is cut to fill the room that is left, and documents longer than a
sequence first fill sequences of their own.

Texts are encoded whole; a null text counts as an empty one, which is only the
end token. Rows with null or repeated ids are packed like any others. An empty
table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxreach.llm.token_ids import byte_level_ids

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
BLOCK_TOKENS = 4_000_000
# Tokens at which attention costs as much as all other layers.
LINEAR_COST = 4096
TASK_SEQUENCES = 1 << 40

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def assign_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of the given lengths into pieces and deal them to sequences.

    Returns each piece's document, first token, length and sequence.
    """
    full = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    pieces = [np.stack([doc, start, np.full(len(doc), capacity), np.arange(len(doc))], 1)]

    rest = lengths - full * capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    placed, uncut = [], []
    for at in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)].tolist():
        size = int(rest[at])
        best = int(np.argmin(np.where(room >= size, cost, np.inf)))
        if room[best] < size:
            uncut.append(at)
            continue
        room[best] -= size
        cost[best] += LINEAR_COST * size + size * size
        placed.append((at, full[at] * capacity, size, best))
    for at in uncut:
        done = 0
        while done < rest[at]:
            best = int(np.argmax(room))
            size = int(min(room[best], rest[at] - done))
            room[best] -= size
            placed.append((at, full[at] * capacity + done, size, best))
            done += size
    if placed:
        pieces.append(np.array(placed) + [0, 0, 0, len(doc)])
    return tuple(np.concatenate(pieces).T)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their token ids (32-bit little-endian) and place in a sequence.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``vocabulary`` is a tokenizer's JSON file, read where the job starts.
    ``start`` is a piece's first token in its document, ``offset`` in its
    sequence. ``doc_tokens`` counts the end token.
    """
    with open(vocabulary, "rb") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_ids(spec.value).encode
        sequences = TaskContext.get().partitionId() * TASK_SEQUENCES
        names: list[int | None] = []
        held: list[np.ndarray] = []
        tokens = 0
        rows = (row for batch in batches for row in zip(batch["doc_id"], batch["text"]))
        for row in chain(rows, [None]):
            if row:
                names.append(row[0].as_py())
                held.append(np.append(encode(row[1].as_py() or ""), np.uint32(END_TOKEN)))
                tokens += len(held[-1])
            if not held or (row and tokens < BLOCK_TOKENS):
                continue
            lengths = np.array([len(ids) for ids in held])
            doc, start, length, sequence = assign_pieces(lengths, capacity)
            order = np.lexsort((start, doc, sequence))
            doc, start, length, sequence = doc[order], start[order], length[order], sequence[order]
            before = np.cumsum(length) - length
            first = np.searchsorted(sequence, sequence)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([names[i] for i in doc.tolist()], pa.int64()),
                    pa.array(start),
                    pa.array(length),
                    pa.array([held[i][a : a + n].tobytes() for i, a, n in zip(doc, start, length)], pa.binary()),
                    pa.array(lengths[doc]),
                    pa.array(sequence + sequences),
                    pa.array(before - before[first]),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequences += int(sequence.max()) + 1
            names, held, tokens = [], [], 0

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
