"""Exact join of documents whose word n-gram sets have a high Jaccard similarity.

Jaccard distance is a metric, so pivots can cut the space into regions and the
triangle inequality tells which documents near a boundary belong to a second
region too. The join descends in three steps:

1. A document's first pivot is the set of its ``k`` first shingles in one
   global order, at distance 1 - k/n. A document that shares none of them is
   at distance 1, so with ``k`` > (1 - similarity) * n it is too far away to be
   linked. Documents therefore enter the region of each of these shingles;
   frequent shingles come last in the order, which keeps regions small.
2. Each set is also a point of 32 counts, its shingles by hash. Two points are
   never farther apart than their sets differ, so pairs of one region whose
   points, sizes or shingle places rule out a link are dropped; the others are
   joined into larger regions without overlap. In a large corpus, chance
   pairs chain unrelated documents into very large regions; these are divided
   again by points of 128 counts. Only the documents left in regions have
   their full sets moved. Regions still large are compared in pairs of blocks.
3. Within a region, documents go to the nearest of a few pivot documents, and
   also to each pivot not farther than that by twice the greatest link
   distance; cells are split again in the same way until they are small or
   splitting no longer saves comparisons, and are then compared exactly.

Links are kept as few as needed to connect each group. Documents with equal
sets are one node throughout (sets are told apart by a 64-bit hash).
Texts have ASCII letters lower-cased; one with fewer words than a shingle has
its whole word sequence as its only element, and one without words, like a
null text, has an empty set and no links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxreach.llm.groups import arrow_batches, connected_components, pair_blocks, spanning_links, whole_groups
from rxreach.llm.words import (
    LOWER_WORD_CODES,
    frees_after_batch,
    frees_memory,
    mix,
    ngrams,
    slices,
    text_of,
    words_of,
)
from rxreach.sources.storage import checkpoint_root, settings

# Sets from this size on are matched by parts of several shingles.
LONG_SET = 1024
FREQUENT_SHINGLES = 1 << 17
FREQUENT_FROM = 8
COUNTED_AT_ONCE = 3_000_000
BATCH_ROWS = 1000
NEAR_SIZES = 4096
PAIRS_AT_ONCE = 500_000
# Counts in a set's point, and in the finer one that divides large regions.
COUNTS, FINE_COUNTS = 32, 128
# Files of a finished shuffle are deleted at once, not when the driver next collects garbage.
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
FILTER_BITS = 22
BLOCK_DOCUMENTS = 300
CELL_DOCUMENTS = 128
PIVOTS = 8


def shingle_sets(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    for part in slices(texts):
        words = words_of(text_of(part), LOWER_WORD_CODES)
        grams, at = ngrams(words, words_each)
        ends = np.searchsorted(words.row[at], np.arange(len(part) + 1))
        for row in range(len(part)):
            if ends[row] < ends[row + 1]:
                found = np.sort(grams[ends[row] : ends[row + 1]])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield _whole_sequence(words.hashes[words.first[row] : words.first[row + 1]])


def _whole_sequence(words: np.ndarray) -> np.ndarray:
    """One hash for all words of a short text; none if there are no words."""
    places = np.arange(1, len(words) + 1, dtype=np.uint64)
    return mix(np.bitwise_xor.reduce(mix(words + places), keepdims=True))[: len(words)]


def set_name(shingles: np.ndarray) -> int:
    """A hash of a whole set; sets are equal if their names are."""
    spread = mix(np.array([mix(shingles).sum(), np.bitwise_xor.reduce(shingles)], np.uint64))
    return int(mix(spread[:1] ^ (spread[1:] >> np.uint64(1)))[0].view(np.int64))


def _point_columns(counts: int) -> list[str]:
    """Columns that hold a point, eight counts in each."""
    return [f"p{i}" for i in range(counts // 8)]


def _node_filter(nodes: DataFrame) -> Broadcast:
    """Bits of the hashes in ``node``, to pass over most other sets early."""
    bits = nodes.select(F.expr(f"int(node & {(1 << FILTER_BITS) - 1})").alias("bit")).distinct().toArrow()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[bits["bit"].to_numpy()] = True
    return nodes.sparkSession.sparkContext.broadcast(np.packbits(wanted))


def _part_load(apart: float) -> float | None:
    """Shingles per part, as many as possible, so that more than ``apart`` times a set's size have two or more.

    It holds for sets of half the size too, whose shingles are spread more
    thinly. None if there is no such load.
    """
    loads = np.arange(0.25, 8, 0.05)
    several = [(1 - np.exp(-load) * (1 + load)) / load for load in (loads, loads / 2)]
    enough = loads[np.minimum(*several) > 1.1 * apart]
    return enough.max() if len(enough) else None


class JaccardJoin:
    """Join with shingles of ``words_each`` words and links from ``percent`` % similarity."""

    def __init__(self, words_each: int = 5, percent: int = 80, block_documents: int = BLOCK_DOCUMENTS):
        self.words_each, self.percent, self.block_documents = words_each, percent, block_documents
        self.part_load = _part_load((100 - percent) / percent)
        self.long_set = LONG_SET if self.part_load else 1 << 62

    def sets(self):
        """Column function: size and name of a text's shingle set (name null for an empty one)."""
        words_each = self.words_each

        @F.arrow_udf(T.StructType().add("n_shingles", T.LongType()).add("node", T.LongType()))
        @frees_after_batch
        def describe(texts: pa.Array) -> pa.Array:
            found = [(len(s), set_name(s) if len(s) else None) for s in shingle_sets(texts, words_each)]
            return pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.int64())],
                ["n_shingles", "node"],
            )

        return describe

    def frequent_shingles(self, texts: DataFrame) -> np.ndarray:
        """The most frequent shingles, most frequent last, at most ``FREQUENT_SHINGLES``.

        Only the order of shingles depends on them, never which links are found.
        """
        words_each = self.words_each

        @frees_memory
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, total = [np.zeros(0, np.uint64)], 0
            for batch in chain(batches, [None]):
                for shingles in shingle_sets(batch["text"], words_each) if batch else []:
                    held.append(shingles)
                    total += len(shingles)
                if batch and total < COUNTED_AT_ONCE:
                    continue
                shingles = np.concatenate(held)
                held, total = held[:1], 0
                shingles.sort()
                again, times = np.unique(shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(again.view(np.int64)), pa.array(times + 1)], ["shingle", "times"]
                )

        counted = texts.mapInArrow(count, "shingle long, times long").groupBy("shingle")
        top = counted.agg(F.sum("times").alias("times")).where(F.col("times") >= FREQUENT_FROM)
        top = top.orderBy(F.desc("times"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
        return top["shingle"].to_numpy().view(np.uint64)[::-1]

    def shared_parts(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Keys for links in which the larger set is long: such sets have one in common.

        The range of hashes is cut into parts. Linked sets differ in at most
        ``apart`` shingles, so of any ``apart + 1`` parts one is equal in
        both. The keys are the contents of the first parts that hold at least
        two shingles, which unrelated sets hardly ever share. How fine the
        parts are depends on the larger set's size, up to a power of two.
        """
        size = len(shingles)
        largest = 100 * size // self.percent
        apart = (size + largest) * (100 - self.percent) // (100 + self.percent)
        for power in range(max(size, self.long_set).bit_length(), largest.bit_length() + 1):
            parts = np.uint64((1 << power) / self.part_load)
            part = (shingles >> np.uint64(32)) * parts >> np.uint64(32)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            content = np.add.reduceat(mix(shingles), first)
            several = np.flatnonzero(np.diff(np.append(first, size)) > 1)[: apart + 1]
            yield mix(content[several] ^ mix(part[first[several]] + np.uint64(power << 40)))

    def first_shingles(
        self, texts: DataFrame, frequent: np.ndarray, counts: int = COUNTS, only: Broadcast | None = None
    ) -> DataFrame:
        """Each set's first pivot: ``shingle, node, size, place`` for its first shingles, and its point.

        ``only`` is a filter of the sets to take.
        """
        words_each, percent, columns_of_point = self.words_each, self.percent, _point_columns(counts)
        shift = np.uint64(65 - counts.bit_length())
        order = np.argsort(frequent)
        held = texts.sparkSession.sparkContext.broadcast((frequent[order], order + 1))

        @frees_memory
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, rank = held.value
            wanted = np.unpackbits(only.value) if only else None
            done: set[int] = set()
            for batch in batches:
                rows: list[list[np.ndarray]] = [[] for _ in range(4 + len(columns_of_point))]
                for shingles in shingle_sets(batch["text"], words_each):
                    size = len(shingles)
                    name = set_name(shingles) if size else 0
                    if not size or name in done:
                        continue
                    if wanted is not None and not wanted[name & ((1 << FILTER_BITS) - 1)]:
                        continue
                    done.add(name)
                    point = np.bincount((shingles >> shift).astype(np.int64), minlength=counts)
                    point = np.minimum(point, 255).astype(np.uint8).view(np.int64)
                    keys = [(key, np.zeros(len(key), np.int32)) for key in self.shared_parts(shingles)]
                    first = size - -(-percent * size // 100) + 1
                    if size >= self.long_set:
                        shingles = shingles[:0]
                    elif len(known):
                        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                        late = np.where(known[at] == shingles, rank[at], 0)
                        shingles = shingles[np.argsort(late, kind="stable")]
                    keys.append((shingles[:first], np.arange(len(shingles[:first]), dtype=np.int32)))
                    for key, place in keys:
                        rows[0].append(key)
                        rows[1].append(np.full(len(key), name))
                        rows[2].append(np.full(len(key), size, np.int32))
                        rows[3].append(place)
                        for column, part in zip(rows[4:], point):
                            column.append(np.full(len(key), part))
                if rows[2]:
                    columns = [np.concatenate(column) for column in rows]
                    columns[0] = columns[0].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns], ["shingle", "node", "size", "place", *columns_of_point]
                    )

        points = "".join(f", {part} long" for part in columns_of_point)
        return texts.mapInArrow(emit, "shingle long, node long, size int, place int" + points)

    def may_link(self, size: np.ndarray, place: np.ndarray, point: np.ndarray, a: np.ndarray, b: np.ndarray):
        """Which pairs of rows of one region can be similar enough."""
        sums = size[a] + size[b]
        shared = np.minimum(size[a] - place[a], size[b] - place[b])
        near = (100 + self.percent) * shared >= self.percent * sums
        apart = np.abs(point[a[near]].astype(np.int16) - point[b[near]]).sum(1)
        near[near] = (100 + self.percent) * apart <= (100 - self.percent) * sums[near]
        return near

    def regions(self, pivots: DataFrame) -> DataFrame:
        """``node, component``: every possible link lies within one component."""
        percent = self.percent
        columns_of_point = [column for column in pivots.columns if column not in ("shingle", "node", "size", "place")]

        @frees_memory
        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, first, _ in whole_groups(batches, ["shingle"], 200_000):
                shingle, node = table["shingle"].to_numpy(), table["node"].to_numpy()
                size, place = table["size"].to_numpy().astype(np.int64), table["place"].to_numpy()
                point = np.stack([table[part].to_numpy() for part in columns_of_point], 1).view(np.uint8)
                longest = int(np.diff(first).max())
                links, waiting = (np.zeros(0, np.int64), np.zeros(0, np.int64)), []
                a = np.arange(len(shingle))
                for step in range(1, min(longest, NEAR_SIZES + 1)):
                    a = a[a + step < len(shingle)]
                    a = a[shingle[a] == shingle[a + step]]
                    near = a[self.may_link(size, place, point, a, a + step)]
                    waiting.append((node[near], node[near + step]))
                    if step == 1 and longest > NEAR_SIZES:
                        # In a very long region, neighbours by size stand in for pairs farther apart.
                        many = a[np.repeat(np.diff(first), np.diff(first))[a] > NEAR_SIZES]
                        many = many[percent * size[many + 1] <= 100 * size[many]]
                        waiting.append((node[many], node[many + 1]))
                    if sum(len(pair[0]) for pair in waiting) > PAIRS_AT_ONCE:
                        links, waiting = spanning_links(*map(np.concatenate, zip(links, *waiting))), []
                a, b = spanning_links(*map(np.concatenate, zip(links, *waiting)))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        ordered = pivots.repartition("shingle").sortWithinPartitions("shingle", "size", "node")
        return connected_components(ordered.mapInArrow(join, "a long, b long"))

    def divided(self, texts: DataFrame, frequent: np.ndarray, regions: DataFrame) -> DataFrame:
        """``regions`` with those of more than one block divided by finer points."""
        sizes = regions.groupBy("component").agg(F.count(F.lit(1)).alias("_size"))
        large = sizes.where(F.col("_size") > self.block_documents).select("component")
        members = regions.join(large, "component", "left_semi").select("node").checkpoint(eager=True)
        if members.isEmpty():
            return regions
        finer = self.regions(self.first_shingles(texts, frequent, FINE_COUNTS, _node_filter(members)))
        return regions.join(large, "component", "left_anti").unionByName(finer.join(members, "node", "left_semi"))

    def links(self, texts: DataFrame, regions: DataFrame) -> DataFrame:
        """Links ``a, b`` that connect the same sets as all links within the regions do."""
        words_each, percent = self.words_each, self.percent
        held = _node_filter(regions)

        @frees_memory
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted, done = np.unpackbits(held.value), set()
            for batch in batches:
                nodes, sets = [], []
                for shingles in shingle_sets(batch["text"], words_each):
                    name = set_name(shingles) if len(shingles) else None
                    if name is not None and wanted[name & ((1 << FILTER_BITS) - 1)] and name not in done:
                        done.add(name)
                        nodes.append(name)
                        sets.append(shingles.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"]
                )

        @frees_memory
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, first, _ in whole_groups(batches, ["component", "low", "high"], 1):
                a, b = [], []
                for begin, end in zip(first[:-1], first[1:]):
                    part = table.slice(begin, end - begin)
                    nodes, once = np.unique(part["node"].to_numpy(), return_index=True)
                    held_sets = part["shingles"].to_pylist()
                    found = link_region([np.frombuffer(held_sets[i], np.uint64) for i in once], percent)
                    a.append(nodes[found[0]])
                    b.append(nodes[found[1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"]
                )

        parts = pair_blocks(regions, "component", "node", self.block_documents)
        return (
            texts.mapInArrow(emit, "node long, shingles binary")
            .join(parts, "node")
            .repartition("component", "low", "high")
            .sortWithinPartitions("component", "low", "high")
            .select("component", "low", "high", "node", "shingles")
            .mapInArrow(compare, "a long, b long")
        )

    def components(self, documents: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the least ``doc_id`` reachable by links.

        Existing columns of these names are replaced. Documents whose ids are
        all null within a component get a null component.
        """
        spark = documents.sparkSession
        checkpoint_root(spark)
        texts = documents.where("text is not null").select("text")
        with arrow_batches(spark, BATCH_ROWS), settings(spark, DROP_SHUFFLES):
            frequent = self.frequent_shingles(texts)
            regions = self.divided(texts, frequent, self.regions(self.first_shingles(texts, frequent)))
            groups = connected_components(self.links(texts, regions))
        described = documents.drop("n_shingles", "component_id").withColumn("_set", self.sets()("text"))
        named = described.select("doc_id", F.col("_set.node").alias("node")).where("node is not null")
        least = (
            named.groupBy("node")
            .agg(F.min("doc_id").alias("least"))
            .join(groups, "node", "left")
            .select("node", "least", F.coalesce("component", "node").alias("component"))
            .checkpoint(eager=True)
        )
        found = (
            least.join(least.groupBy("component").agg(F.min("least").alias("component_id")), "component")
            .select(F.col("node").alias("_node"), "component_id")
        )
        return described.join(found, F.col("_set.node") == F.col("_node"), "left").select(
            *[F.col(f"`{c}`") for c in documents.columns if c not in ("n_shingles", "component_id")],
            F.col("_set.n_shingles").alias("n_shingles"),
            F.when(F.col("_node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        )


def link_region(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same sets as all pairs with enough similarity do."""
    size = np.array([len(s) for s in sets], np.int64)
    row = np.repeat(np.arange(len(sets), dtype=np.int32), size)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1, dtype=np.int32) - 1)[column[shared]]
    first = np.searchsorted(row, np.arange(len(sets) + 1))
    reach = 2 * (1 - percent / 100) + 1e-9
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(members: np.ndarray) -> None:
        entries = np.concatenate([np.arange(first[m], first[m + 1]) for m in members])
        local = np.repeat(np.arange(len(members)), first[members + 1] - first[members])
        used, place = np.unique(column[entries], return_inverse=True)
        both = np.zeros((len(members), len(members)), np.float32)
        by_column = np.argsort(place, kind="stable")
        local, place = local[by_column], place[by_column]
        del entries, by_column
        for at in range(0, len(used), 2048):
            chosen = slice(*np.searchsorted(place, [at, at + 2048]))
            holds = np.zeros((len(members), min(2048, len(used) - at)), np.float32)
            holds[local[chosen], place[chosen] - at] = 1
            both += holds @ holds.T
        for at in range(0, len(members), 256):
            sums = (size[members[at : at + 256], None] + size[None, members]).astype(np.float64)
            near = (100 + percent) * both[at : at + 256].astype(np.float64) >= percent * sums
            a, b = np.nonzero(np.triu(near, at + 1))
            found.append(spanning_links(members[at + a], members[b]))

    def split(members: np.ndarray) -> None:
        if len(members) <= CELL_DOCUMENTS:
            return compare(members)
        distance = np.empty((len(members), PIVOTS))
        entries = np.concatenate([np.arange(first[m], first[m + 1]) for m in members])
        local = np.repeat(np.arange(len(members)), first[members + 1] - first[members])
        nearest = np.full(len(members), 2.0)
        pivot = 0
        for i in range(PIVOTS):
            # Each pivot is the document farthest from the earlier ones.
            p = members[pivot]
            holds = np.zeros(len(times), bool)
            holds[column[first[p] : first[p + 1]]] = True
            both = np.bincount(local, holds[column[entries]], len(members))
            distance[:, i] = 1 - both / (size[members] + size[p] - both)
            distance[pivot, i] = 0
            nearest = np.minimum(nearest, distance[:, i])
            pivot = int(np.argmax(nearest))
        cells = [members[distance[:, i] <= nearest + reach] for i in range(PIVOTS)]
        # Splitting must at least halve the number of pairs, or all pairs are compared at once.
        if 2 * sum(len(cell) ** 2 for cell in cells) > len(members) ** 2:
            return compare(members)
        for cell in cells:
            if len(cell) > 1:
                split(cell)

    if len(sets) > 1:
        split(np.arange(len(sets)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return spanning_links(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))
