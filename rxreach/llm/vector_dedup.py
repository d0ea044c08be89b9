"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random sign flips and fast Hadamard transforms and
hashed to the signed axis it then lies closest to. ``rounds`` such hashes name
a bucket. Each vector also probes the buckets of its next closest axes, and
the whole is repeated in several tables, so that vectors at the threshold meet
with a probability of more than 0.9999. Vectors in a common bucket are
compared by exact cosine in double precision; links that keep each group
connected are passed on.

Link counts are exact within a component: all its vectors are compared with
each other in blocks, and only counts leave the tasks. Equal vectors are one
node throughout. Null, zero and non-finite vectors link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxreach.llm.groups import connected_components, pair_blocks, spanning_links, whole_groups
from rxreach.sources.storage import checkpoint_root

PROBES = 4
#: Tables needed for each number of rounds, from the chance that two vectors at cosine 0.95 meet in one.
TABLES = {1: 3, 2: 6, 3: 10, 4: 16}
BLOCK_VECTORS = 2000
GROUP_ROWS = 20_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, width // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(count, width)
        half *= 2
    return rows


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_codes(rows: np.ndarray, rounds: int, table: int, probes: int = PROBES) -> np.ndarray:
    """The ``probes`` most likely buckets of each row in one table."""
    width = 1 << max(1, math.ceil(math.log2(rows.shape[1])))
    padded = np.zeros((len(rows), width))
    padded[:, : rows.shape[1]] = rows
    codes, losses = np.zeros((len(rows), 1), np.int64), np.zeros((len(rows), 1))
    for nth in range(rounds):
        draw, turned = np.random.default_rng([width, table, nth]), padded
        for _ in range(3):
            turned = hadamard(turned * draw.choice([-1.0, 1.0], width)) / math.sqrt(width)
        keep = min(probes, width)
        axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :keep]
        size = np.take_along_axis(turned, axes, 1)
        signed = 2 * axes + (size > 0)
        lost = size[:, :1] ** 2 - size**2
        codes = (codes[:, :, None] * (2 * width) + signed[:, None, :]).reshape(len(rows), -1)
        losses = (losses[:, :, None] + lost[:, None, :]).reshape(len(rows), -1)
        best = np.argsort(losses, axis=1, kind="stable")[:, :probes]
        codes, losses = np.take_along_axis(codes, best, 1), np.take_along_axis(losses, best, 1)
    return codes * len(TABLES) * 8 + table


def rounds_for(vectors: int, width: int) -> int:
    """Enough hashes that an average bucket stays small as the table grows."""
    return min(max(TABLES), max(1, round(math.log(max(vectors, 2)) / math.log(2 * max(width, 2)))))


def _buckets(rounds: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, node = unit_rows(batch["embedding"]), batch["node"].to_numpy()
            for table in range(TABLES[rounds]):
                codes = bucket_codes(rows, rounds, table)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes.ravel()), pa.array(np.repeat(node, codes.shape[1]))], ["bucket", "node"]
                )

    return emit


def _links(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, _ in whole_groups(batches, ["bucket", "low", "high"], GROUP_ROWS):
            rows, node = unit_rows(table["embedding"].combine_chunks()), table["node"].to_numpy()
            a, b = [], []
            for begin, end in zip(first[:-1], first[1:]):
                near = np.triu(rows[begin:end] @ rows[begin:end].T >= least, 1)
                if near.any():
                    left, right = np.nonzero(near)
                    left, right = spanning_links(node[begin + left], node[begin + right])
                    a.append(left)
                    b.append(right)
            if a:
                a, b = spanning_links(np.concatenate(a), np.concatenate(b))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compare


def _link_counts(least: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, _ in whole_groups(batches, ["component", "low", "high"], GROUP_ROWS):
            rows, copies = unit_rows(table["embedding"].combine_chunks()), table["copies"].to_numpy()
            block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
            found = np.zeros(len(rows), np.int64)
            for begin, end in zip(first[:-1], first[1:]):
                part = slice(begin, end)
                near = rows[part] @ rows[part].T >= least
                np.fill_diagonal(near, False)
                if low[begin] != high[begin]:
                    near &= block[part][:, None] != block[part][None, :]
                found[part] = near @ copies[part]
            yield pa.RecordBatch.from_arrays([table["node"].combine_chunks(), pa.array(found)], ["node", "links"])

    return count


def link_vectors(vectors: DataFrame, least: float = 0.95, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    ``n_links`` counts the other vectors with a cosine of at least ``least``;
    ``component_id`` is the smallest id reachable by links. ``kept`` marks the
    one vector that stays of each component. All vectors must have the same
    number of components; an empty array counts as null.
    """
    checkpoint_root(vectors.sparkSession)
    usable = F.expr(
        "coalesce(forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0), false)"
    )
    named = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("node"))
    nodes = (
        named.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("vec_id").alias("least"),
            F.count(F.lit(1)).alias("copies"),
            F.any_value("embedding").alias("embedding"),
        )
        .checkpoint(eager=True)
    )
    some = nodes.select(F.size("embedding").alias("width")).first()
    rounds = rounds_for(nodes.count(), some["width"] if some else 2)
    buckets = nodes.select("node", "embedding").mapInArrow(_buckets(rounds), "bucket long, node long")
    links = (
        pair_blocks(buckets, "bucket", "node", block_vectors)
        .join(nodes.select("node", "embedding"), "node")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .select("bucket", "low", "high", "node", "embedding")
        .mapInArrow(_links(least), "a long, b long")
    )
    groups = connected_components(links)
    counts = (
        pair_blocks(groups, "component", "node", block_vectors)
        .join(nodes.select("node", "embedding", "copies"), "node")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
        .mapInArrow(_link_counts(least), "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    placed = nodes.select("node", "least", "copies").join(groups, "node", "left").join(counts, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    found = placed.join(smallest, "component").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return (
        named.drop("embedding")
        .join(found, "node", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
