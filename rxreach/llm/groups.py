"""Working on groups of related rows: connected components, large groups in blocks, sorted streams."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxreach.sources.storage import checkpoint_root

MAX_ROUNDS = 60


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python workers batches of at most ``rows`` rows, for jobs that run inside this block."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links with the same connected groups: each node to the least one of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        for end in (a, b, least[a], least[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == least).all():
            break
        least = new
    linked = least != np.arange(len(nodes))
    return nodes[linked], nodes[least[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links (a, b)``; a component is named by its least node.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the least node it knows. Both are
    aggregates and joins that Spark can split at hubs. Links are checkpointed
    after each round, which keeps the plan short and survives lost executors.
    """
    checkpoint_root(links.sparkSession)
    state, seen = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), None
    for _ in range(MAX_ROUNDS):
        state = state.distinct().checkpoint(eager=True)
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                state.select("v", "v").distinct()
            )
        seen = now
        both = state.union(state.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        state = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        state = state.union(least)
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def pair_blocks(members: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Cut groups of more than ``limit`` rows into blocks, so that all pairs can be compared in parts.

    Adds ``block``, ``low`` and ``high``. Every pair of blocks of a group is
    one part (``low`` = ``high`` for a block with itself), and a row goes to
    each part that its block is in: once, unless its group is large. Rows that
    are alone in their group are left out.
    """
    size = F.count(F.lit(1))
    sizes = members.groupBy(group).agg(F.ceil(size / limit).cast("int").alias("_blocks"), size.alias("_size"))
    blocks = sizes.where("_size > 1").drop("_size")
    return (
        members.join(blocks, group)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
    )


def whole_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str], rows: int, most: int | None = None
) -> Iterator[tuple[pa.Table, np.ndarray, bool]]:
    """Cut a stream sorted by ``keys`` into tables of complete groups, of about ``rows`` rows or more.

    Yields the table, the first row of each group with the table's length at
    the end, and True. A group of more than ``most`` rows comes in several
    tables of its own, with False.
    """
    held: list[pa.RecordBatch] = []
    count, oversized = 0, None

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    def key_at(table: pa.Table, row: int) -> tuple:
        return tuple(table[key][row].as_py() for key in keys)

    def parts(table: pa.Table, last: bool) -> Iterator[tuple[pa.Table, np.ndarray, bool]]:
        nonlocal oversized, held, count
        first = starts(table)
        if oversized is not None and key_at(table, 0) == oversized:
            yield table.slice(0, first[1]), np.array([0, first[1]]), False
            table, first = table.slice(first[1]), first[1:] - first[1]
        held, count = [], 0
        if not table.num_rows:
            return
        cut = len(first) - 1 if last else len(first) - 2
        if cut:
            yield table.slice(0, first[cut]), first[: cut + 1], True
        rest = table.slice(first[cut])
        if most is not None and rest.num_rows > most:
            oversized = key_at(rest, 0)
            yield rest, np.array([0, rest.num_rows]), False
        elif rest.num_rows:
            held, count = rest.to_batches(), rest.num_rows

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            count += batch.num_rows
        if count >= rows:
            yield from parts(pa.Table.from_batches(held).combine_chunks(), False)
    if count:
        yield from parts(pa.Table.from_batches(held).combine_chunks(), True)
