"""Mix sources to target weights with a low-discrepancy schedule of equal blocks.

The mix is a row of slots of ``block`` words. Slot i looks at the i-th point
of the golden-ratio sequence; the source whose stretch of the cumulative
weights holds that point fills the slot, so every stretch of the mix has the
sources in nearly the right proportion. The n-th slot of a source takes the
n-th block of its documents, which are shuffled by hash and laid end to end,
up to ``MAX_PASSES`` times over.

Every source gives exactly its target, rounded up to whole words: its last
block is cut there, and blocks for which the sequence has too few slots are
spread over the mix, each as a second block of some slot.

One row per source passes through the driver, as the table of weights does;
``MAX_SOURCES`` guards it. All other tables stay distributed: a source's
documents and slots are counted in many chunks, whose totals are then summed,
so one source may hold most of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxreach.sources.storage import checkpoint_root

MAX_PASSES = 3
MAX_SOURCES = 100_000
CHUNK_SLOTS = 1 << 16
MAX_BLOCK_WORDS = 2048
LEAST_SLOTS = 100_000
_GOLDEN = 0x9E3779B97F4A7C15


def resolve_targets(sizes: list[int], weights: list[float], most: float = MAX_PASSES) -> list[float]:
    """Share the sum of all sizes by weight; no target exceeds ``most`` times its size.

    What a full source cannot take is shared among the others by weight.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def cycling_weights(sources: int) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3 and so on."""
    return [1.0 + i % 3 for i in range(sources)]


class Mixture:
    """A mix of ``documents`` (any columns, with ``doc_id``, ``text`` and ``source``).

    ``sized`` has one row per document with its size in words, its source's
    size and target; ``schedule`` says which words of which document fill
    which slot. Rows are identified by ``row``. Null texts have size 0 and
    are never scheduled; a null source is a source of its own, ordered last.
    """

    def __init__(self, documents: DataFrame, weights=cycling_weights, buckets: int = 256):
        spark = documents.sparkSession
        checkpoint_root(spark)
        slim = (
            documents.select(
                "doc_id",
                "source",
                F.xxhash64("doc_id", "text").alias("key"),
                F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
                .cast("long")
                .alias("size"),
            )
            .withColumn("row", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
        totals = slim.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
        if len(totals) > MAX_SOURCES:
            raise ValueError(f"more than {MAX_SOURCES} sources")
        totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
        sizes = [r["size"] for r in totals]
        targets = resolve_targets(sizes, weights(len(sizes))) if sum(sizes) else [0.0] * len(sizes)
        self.block = max(1, min(MAX_BLOCK_WORDS, sum(sizes) // LEAST_SLOTS))
        self.slots = _scheduled_slots(spark, targets, self.block)
        plan = spark.createDataFrame(
            [(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(totals, targets))],
            "of int, source string, source_size long, target double",
        )
        self.sized = slim.join(F.broadcast(plan), slim["source"].eqNullSafe(plan["source"])).select(
            "row", "doc_id", "key", "size", "of", "source_size", "target"
        )
        self.buckets = buckets

    def schedule(self) -> DataFrame:
        """Which words fill which slot: ``slot, row, turn, first_word, words``, in any order.

        ``turn`` counts the passes over the source, from 0.
        """
        filled = self.sized.where("size > 0").withColumn(
            "bucket", F.pmod(F.shiftrightunsigned("key", 20), F.lit(self.buckets)).cast("int")
        )
        inner = Window.partitionBy("of", "bucket").orderBy("key", "row")
        earlier = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        before = (
            filled.groupBy("of", "bucket")
            .agg(F.sum("size").alias("words"))
            .select("of", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
        )
        block, target = F.lit(self.block), F.ceil("target")
        return (
            filled.withColumn("start", F.sum("size").over(inner) - F.col("size"))
            .join(before, ["of", "bucket"])
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
            .withColumn("start", F.col("turn") * F.col("source_size") + F.col("before") + F.col("start"))
            .where(F.col("start") < target)
            .withColumn("size", F.least("size", target - F.col("start")))
            .withColumn(
                "nth",
                F.explode(F.expr(f"sequence(start div {self.block}, (start + size - 1) div {self.block})")),
            )
            .join(self.slots, ["of", "nth"])
            .withColumn("first_word", F.greatest(F.lit(0), F.col("nth") * block - F.col("start")))
            .withColumn("end", F.least("size", (F.col("nth") + 1) * block - F.col("start")))
            .select("slot", "row", "turn", "first_word", (F.col("end") - F.col("first_word")).alias("words"))
        )

    def taken(self) -> DataFrame:
        """``sized`` with ``taken``: how many of each document's words the mix takes, repeats counted.

        ``begins`` has the slot where each pass over the document begins, null for passes not made.
        """
        begins = [
            F.min(F.when((F.col("turn") == turn) & (F.col("first_word") == 0), F.col("slot")))
            for turn in range(MAX_PASSES)
        ]
        words = self.schedule().groupBy("row").agg(F.sum("words").alias("taken"), F.array(*begins).alias("begins"))
        return self.sized.join(words, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def _scheduled_slots(spark, targets: list[float], block: int) -> DataFrame:
    """Slots of the mix with their source and which of its blocks they take: ``slot, of, nth``."""
    count = round(sum(targets) / block)
    ends = np.cumsum(targets) / max(sum(targets), 1)

    def assign(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in (int(c) for frame in chunks for c in frame["id"]):
            slot = np.arange(chunk * CHUNK_SLOTS, min(count, (chunk + 1) * CHUNK_SLOTS))
            point = ((slot + 1).astype(np.uint64) * np.uint64(_GOLDEN) >> np.uint64(11)) / 2.0**53
            of = np.minimum(np.searchsorted(ends, point, "right"), len(targets) - 1)
            out = pd.DataFrame({"slot": slot, "of": of.astype(np.int32), "chunk": chunk})
            yield out.assign(nth=out.groupby("of").cumcount())

    chunks = spark.range(-(-count // CHUNK_SLOTS))
    slots = chunks.mapInPandas(assign, "slot long, of int, chunk long, nth long")
    earlier = Window.partitionBy("of").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        slots.groupBy("of", "chunk")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("of", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    needed = spark.createDataFrame(
        [(i, math.ceil(math.ceil(t) / block)) for i, t in enumerate(targets)], "of int, blocks long"
    )
    given = slots.groupBy("of").agg(F.count(F.lit(1)).alias("n"))
    missing = (
        needed.join(given, "of", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .where("n < blocks")
        .select("of", F.explode(F.expr("sequence(n, blocks - 1)")).alias("nth"))
        .select(F.pmod(F.xxhash64("of", "nth"), F.lit(max(count, 1))).alias("slot"), "of", "nth")
    )
    return (
        slots.join(before, ["of", "chunk"])
        .select("slot", "of", (F.col("nth") + F.col("before")).alias("nth"))
        .union(missing)
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Documents as often as the mix takes them, rounded to whole copies; columns unchanged.

    Copies are in the order of the slots where they begin, across and within
    partitions. Rows that repeat an id and text share their slots.
    """
    begins = F.array(*[F.min(F.col("begins")[turn]) for turn in range(MAX_PASSES)])
    copies = (
        Mixture(documents)
        .taken()
        .groupBy("key")
        .agg((F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).alias("share"), begins.alias("begins"))
        .select(
            F.col("key").alias("_key"),
            F.explode(F.slice("begins", F.lit(1), F.round("share").cast("int"))).alias("_slot"),
        )
    )
    return (
        documents.withColumn("_key", F.xxhash64("doc_id", "text"))
        .join(copies, "_key")
        .repartitionByRange("_slot", "_key")
        .sortWithinPartitions("_slot", "_key")
        .select(*[F.col(f"`{c}`") for c in documents.columns])
    )
