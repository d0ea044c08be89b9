"""Rank all documents for a set of queries by summed term impacts.

A term is a run of ASCII letters and digits and of characters outside ASCII,
with ASCII letters lower-cased. A rare term weighs more than a common one, and
a term's impact on a document grows with its occurrences there and shrinks
with the document's length. A document's score is the sum of its impacts over
the query's terms. All of this is integer arithmetic but for the logarithm in
the weight, so scores are equal on every machine.

The documents are searched in shards that fit in memory. A shard has one
posting list per query term, and a sparse table over its impacts finds the
greatest one in any interval of documents. The sum of these maxima over a
query's terms bounds every score in the interval. The search opens the
intervals of highest bound first: it scores the document with the greatest
single impact there and splits the interval at that document. It ends when no
bound can reach the best scores found, so most documents are never scored.

Queries are taken in blocks of about ``QUERIES_AT_ONCE``; only the terms of
one block are sent to the executors. Rows of a query that share its id are one
query with the terms of all. Null texts have no terms, and queries or tables
without any give no rows. Documents with a null id come last among equal
scores; documents with equal ids are ranked each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxreach.llm.words import LOWER_WORD_CODES, segment_hashes, slices, text_of
from rxreach.sources.storage import new_work_dir

TOP = 10
QUERIES_AT_ONCE = 1000
SHARD_POSTINGS = 1_000_000
OPENED_AT_ONCE = 64

IN_TERM = np.ones(256, bool)
IN_TERM[:128] = [chr(c).isalnum() for c in range(128)]
TERM_CODES = np.where(IN_TERM, LOWER_WORD_CODES, np.uint64(0))


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a column of texts without nulls, and each text's first term."""
    data, offsets = text_of(texts)
    inside = IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[row_starts] = inside[row_starts]
    start = np.flatnonzero(begins)
    return segment_hashes(data, start, TERM_CODES), np.searchsorted(start, offsets)


class PostingLists:
    """Impacts of one shard's documents by term, with a sparse table to find the greatest in a range."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int, docs: int) -> None:
        self.docs = docs
        order = np.argsort(term * docs + doc, kind="stable")
        self.key, self.impact = (term * docs + doc)[order], np.append(impact[order], 0)
        self.first = np.searchsorted(self.key, np.arange(terms + 1) * docs)
        longest = int(np.diff(self.first).max(initial=0))
        self.greatest = [np.arange(len(self.key), dtype=np.int32)]
        while 2 ** len(self.greatest) <= longest:
            held, step = self.greatest[-1], 2 ** (len(self.greatest) - 1)
            left, right = held[:-step], held[step:]
            self.greatest.append(np.where(self.impact[left] >= self.impact[right], left, right))
        self.level_start = np.cumsum([0, *map(len, self.greatest)])[:-1]
        self.levels = np.concatenate(self.greatest)

    def greatest_in(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Position of the first greatest impact of each range; the last position for empty ones."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        if not len(self.levels):
            return np.full(size.shape, len(self.key))
        start = self.level_start[level]
        most = len(self.levels) - 1
        left = self.levels[np.minimum(start + low, most)]
        right = self.levels[np.clip(start + high - (1 << level), 0, most)]
        return np.where(size > 0, np.where(self.impact[left] >= self.impact[right], left, right), len(self.key))

    def best(self, terms: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents by summed impact of some terms, earlier ones first among equals."""
        low, high = self.first[terms][None], self.first[terms + 1][None]
        base = terms * self.docs
        bound, split = self._bounds(low, high)
        found_score, found_doc = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            least = found_score[top - 1] if len(found_score) >= top else 0
            open_ = bound > least
            if least:
                open_ |= (bound == least) & (split < found_doc[top - 1])
            bound, split, low, high = bound[open_], split[open_], low[open_], high[open_]
            if not len(bound):
                return found_score, found_doc
            order = np.lexsort((split, -bound))
            now, later = order[:OPENED_AT_ONCE], order[OPENED_AT_ONCE:]
            doc = split[now]
            at = np.searchsorted(self.key, base + doc[:, None])
            holds = (at < high[now]) & (self.key[np.minimum(at, len(self.key) - 1)] == base + doc[:, None])
            score = np.where(holds, self.impact[at], 0).sum(1)
            found_score, found_doc = np.append(found_score, score), np.append(found_doc, doc)
            rank = np.lexsort((found_doc, -found_score))[:top]
            found_score, found_doc = found_score[rank], found_doc[rank]
            at = np.clip(at, low[now], high[now])
            new_low, new_high = np.concatenate([low[now], at + holds]), np.concatenate([at, high[now]])
            new_bound, new_split = self._bounds(new_low, new_high)
            bound, split = np.append(bound[later], new_bound), np.append(split[later], new_split)
            low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])

    def _bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The summed maxima of intervals, and the document with the greatest impact in each."""
        at = self.greatest_in(low, high)
        impact = self.impact[at]
        most = at[np.arange(len(at)), impact.argmax(1)]
        return impact.sum(1), self.key[np.minimum(most, len(self.key) - 1)] % self.docs


class QueryBlock:
    """The terms of some queries: all of them in order, and those of each query by place."""

    def __init__(self, queries: pa.Table) -> None:
        hashes, first = term_hashes(queries["text"].combine_chunks().fill_null(""))
        self.terms = np.unique(hashes)
        places: dict[int | None, list[np.ndarray]] = {}
        for at, item in enumerate(queries["item_id"].to_pylist()):
            places.setdefault(item, []).append(np.searchsorted(self.terms, hashes[first[at] : first[at + 1]]))
        self.items = list(places)
        self.places = [np.unique(np.concatenate(found)) for found in places.values()]


def _find_terms(known: np.ndarray):
    """Count each text's terms, and the occurrences of those that some query has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in slices(batch["text"]):
                hashes, first = term_hashes(part)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                row = np.repeat(np.arange(len(part)), np.diff(first))[hit]
                key, times = np.unique(row * len(known) + at[hit], return_counts=True)
                place = (key % max(len(known), 1)).astype(np.int32)
                ends = np.searchsorted(key, np.arange(len(part) + 1) * len(known))
                for n, begin, end in zip(np.diff(first).tolist(), ends[:-1], ends[1:]):
                    rows.append((n, place[begin:end].tobytes(), times[begin:end].astype(np.int32).tobytes()))
            n, place, times = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(place, pa.binary()), pa.array(times, pa.binary())],
                ["doc_id", "n", "terms", "times"],
            )

    return find


def _documents_with(terms: int):
    """In how many documents of a task each query term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(text_of(batch["terms"]).data, np.int32), minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(found)], ["term", "documents"])

    return count


def _search_shards(held, top: int):
    """The best documents of every shard for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weight, documents, all_terms = held.value
        shard, postings = [], 0
        for batch in chain(batches, [None]):
            if batch:
                shard.append(batch)
                postings += len(text_of(batch["terms"]).data) // 4
            if not shard or (batch and postings < SHARD_POSTINGS):
                continue
            table = pa.Table.from_batches(shard).sort_by("doc_id").combine_chunks()
            shard, postings = [], 0
            data, ends = text_of(table["terms"].chunk(0)) if table.num_rows else (np.zeros(0, np.uint8), np.zeros(1, int))
            term = np.frombuffer(data, np.int32).astype(np.int64)
            times = np.frombuffer(text_of(table["times"].chunk(0)).data, np.int32).astype(np.int64)
            doc = np.repeat(np.arange(table.num_rows), np.diff(ends) // 4)
            length = 100 - 90 + 90 * table["n"].to_numpy() * documents // max(all_terms, 1)
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
            some = impact > 0
            lists = PostingLists(term[some], doc[some], impact[some], len(weight), table.num_rows)
            rows = [(item, *lists.best(places, top)) for item, places in enumerate(block.places) if len(places)]
            item = np.repeat([item for item, _, _ in rows], [len(score) for _, score, _ in rows]).astype(np.int64)
            found = np.concatenate([np.zeros(0, np.int64), *(doc for _, _, doc in rows)])
            score = np.concatenate([np.zeros(0, np.int64), *(score for _, score, _ in rows)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block.items[i] for i in item.tolist()], pa.int64()),
                    table["doc_id"].combine_chunks().take(pa.array(found)),
                    pa.array(score),
                ],
                ["item_id", "doc_id", "score"],
            )

    return search


def rank_documents(
    documents: DataFrame, queries: DataFrame, top: int = TOP, queries_at_once: int = QUERIES_AT_ONCE
) -> DataFrame:
    """The ``top`` documents of positive score for each query: ``item_id, rank, doc_id, score``.

    ``documents`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and ``text``.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "search")
    queries = queries.select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-queries.count() // queries_at_once))
    found = None
    for nth in range(blocks):
        block = QueryBlock(queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == nth).toArrow())
        path = f"{folder}/terms-{nth}"
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _find_terms(block.terms), "doc_id long, n long, terms binary, times binary"
        ).write.parquet(path)
        held = spark.read.parquet(path)
        size = held.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
        total, all_terms = size["documents"], size["terms"] or 0
        counted = held.select("terms").mapInArrow(_documents_with(len(block.terms)), "term long, documents long")
        holding = np.zeros(len(block.terms), np.int64)
        for row in counted.groupBy("term").agg(F.sum("documents").alias("documents")).toLocalIterator():
            holding[row["term"]] = row["documents"]
        weight = np.floor(1000 * np.log((2 * total + 2) / (2 * holding + 1))).astype(np.int64)
        search = _search_shards(spark.sparkContext.broadcast((block, weight, total, all_terms)), top)
        part = held.mapInArrow(search, "item_id long, doc_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("item_id", "rank", "doc_id", "score")
    )
