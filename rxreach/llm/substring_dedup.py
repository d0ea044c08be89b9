"""Remove long passages that already occur in an earlier document.

A window is ``WINDOW`` consecutive words of one document; a word goes when a
window that covers it also occurs in a document with a smaller id. Every
window starts a suffix, so equal windows are leaves under one internal node,
at that depth or below, of the suffix tree of the whole corpus.

The tree is never built whole. Suffixes are split by a prefix of variable
length: from the suffix's first word to the end of the ``ANCHOR`` words with
the least hash in its window. Equal windows have equal prefixes, hence land
in one group, and consecutive suffixes that end in the same anchor travel as
one run. The work goes in three steps:

1. Runs are counted by anchor, without their words. Most anchors occur in one
   document only, and their runs go no further.
2. The words of all other runs are cut from the texts and brought together by
   anchor. Each group gets a suffix tree of its words, as a sorted list of
   suffixes with the length that neighbours have in common. Its deep nodes
   give the passages that repeat.
3. Where an anchor has more than ``MOST_RUNS`` runs, the prefix grows to the
   whole window. Each such group is one deep node, and its first document is
   an aggregate that Spark combines before the shuffle. These prefixes are
   compared by 128 bits of hash.

Null texts have no words. Rows with a null ``doc_id`` are kept whole and
remove nothing; rows that share a ``doc_id`` do not remove each other's words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxreach.llm.groups import whole_groups
from rxreach.llm.words import (
    SPACES,
    WORD_CODES,
    frees_after_batch,
    frees_memory,
    mix,
    ngrams,
    segment_hashes,
    singly,
    slices,
    text_of,
    words_of,
)
from rxreach.sources.storage import checkpoint_root

WINDOW = 50
ANCHOR = 8
GROUP_RUNS = 4_000
# A tree of this many runs takes about 250 MB to build.
MOST_RUNS = 40_000

_RUNS = "doc_id long, version long, anchor long, first int, windows int"
_WORDS = "doc_id long, version long, anchor long, first int, words string"
_PREFIXES = "doc_id long, version long, first int, window long, other long"
_SPANS = "doc_id long, version long, first int, end int"
_OTHER_CODES = np.where(SPACES, np.uint64(0), mix(WORD_CODES) | np.uint64(1))


def _least_anchor(hashes: np.ndarray, span: int) -> np.ndarray:
    """Position of the least of every ``span`` consecutive hashes."""
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


@frees_memory
def _suffix_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of consecutive windows that share an anchor, for every document."""
    for batch in batches:
        ids, versions, at_row = batch["doc_id"].to_numpy(), batch["version"].to_numpy(), 0
        for part in slices(batch["text"]):
            rows, at_row = np.arange(at_row, at_row + len(part)), at_row + len(part)
            words = words_of(text_of(part))
            count = len(words.hashes) - WINDOW + 1
            at = np.flatnonzero(words.row[: max(count, 0)] == words.row[WINDOW - 1 :])
            if not len(at):
                continue
            grams = np.zeros(len(words.hashes) - ANCHOR + 1, np.uint64)
            found, gram_at = ngrams(words, ANCHOR)
            grams[gram_at] = found
            anchor = _least_anchor(grams, WINDOW - ANCHOR + 1)[at]
            start = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)))
            row = words.row[at[start]]
            columns = {
                "doc_id": ids[rows[row]],
                "version": versions[rows[row]],
                "anchor": grams[anchor[start]].view(np.int64),
                "first": (at[start] - words.first[row]).astype(np.int32),
                "windows": np.diff(np.append(start, len(at))).astype(np.int32),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _texts_with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Texts in parts of bounded size, with the document, first word and number of windows of each run."""
    for batch in batches:
        at_row = 0
        for part in slices(batch["text"]):
            rows = batch.slice(at_row, len(part))
            at_row += len(part)
            runs = rows["runs"]
            row = np.repeat(np.arange(len(part)), pc.list_value_length(runs).to_numpy())
            anchor, first, windows = runs.flatten().flatten()
            held = text_of(part)
            words = words_of(held)
            yield rows, row, anchor, first.to_numpy(), windows.to_numpy(), held, words


@frees_memory
def _run_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of every run."""
    for rows, row, anchor, first, windows, held, words in _texts_with_runs(batches):
        begin = words.first[row] + first
        end = begin + windows + WINDOW - 1
        start = np.append(words.start, len(held.data))
        # The last word of a row ends with the row, not where the next row's first word starts.
        stop = np.minimum(start[end], held.offsets[row + 1])
        cut = [held.data[a:b].tobytes() for a, b in zip(start[begin], stop)]
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"].take(row), rows["version"].take(row), anchor, pa.array(first), pa.array(cut, pa.binary()).cast(pa.string())],
            ["doc_id", "version", "anchor", "first", "words"],
        )


@frees_memory
def _whole_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of every run, as 128 bits of hash."""
    for rows, row, _, first, windows, held, words in _texts_with_runs(batches):
        hashes, at = ngrams(words, WINDOW)
        others, _ = ngrams(words._replace(hashes=segment_hashes(held.data, words.start, _OTHER_CODES)), WINDOW)
        run = np.repeat(np.arange(len(row)), windows)
        first = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
        row = row[run]
        window = np.searchsorted(at, words.first[row] + first)
        yield pa.RecordBatch.from_arrays(
            [
                rows["doc_id"].take(row),
                rows["version"].take(row),
                pa.array(first.astype(np.int32)),
                pa.array(hashes[window].view(np.int64)),
                pa.array(others[window].view(np.int64)),
            ],
            ["doc_id", "version", "first", "window", "other"],
        )


def suffix_tree(words: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that start at ``leaves``, sorted, and how many words each shares with the one before.

    This is a suffix tree in flat form: the leaves under an internal node are
    neighbours that share at least as many words as the node is deep. Lengths
    are exact below 64 words, and at least 63 from there on. ``words`` are
    numbers from 0, and each sequence in it must end in a number of its own.
    """
    ranks, width = [words.astype(np.int32)], 1
    while width < 64:
        pair = ranks[-1] * (np.int64(ranks[-1].max()) + 1)
        pair[:-width] += ranks[-1][width:]
        order = np.argsort(pair)
        pair = pair[order]
        rank = np.zeros(len(pair), np.int32)
        rank[order[1:]] = np.cumsum(pair[1:] != pair[:-1], dtype=np.int32)
        ranks.append(rank)
        width *= 2
    order = leaves[np.argsort(ranks.pop()[leaves], kind="stable")]
    common = np.zeros(len(order), np.int64)
    before, here = order[:-1], order[1:]
    for rank in reversed(ranks):
        width //= 2
        same = rank[before + common[1:]] == rank[here + common[1:]]
        common[1:] += width * same
    return order, common


@frees_memory
def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each group's suffix tree and find the passages that an earlier document has too."""
    for table, _, _ in whole_groups(batches, ["anchor"], GROUP_RUNS):
        split = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(table["words"].combine_chunks()))
        sizes = pc.list_value_length(split).to_numpy()
        coded = split.flatten().dictionary_encode()
        # Every run's words, then a number that ends this run only.
        ends = np.cumsum(sizes + 1) - 1
        words = np.empty(ends[-1] + 1, np.int32)
        inside = np.ones(len(words), bool)
        inside[ends] = False
        words[inside] = coded.indices.to_numpy()
        words[ends] = len(coded.dictionary) + np.arange(len(ends))
        windows = sizes - WINDOW + 1
        run = np.repeat(np.arange(len(sizes)), windows)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
        leaves = (ends - sizes)[run] + nth
        order, common = suffix_tree(words, leaves)

        docs = table["doc_id"].to_numpy()
        leaf = np.searchsorted(leaves, order)
        node = np.flatnonzero(common < WINDOW)
        owner = np.empty(len(leaves), np.int64)
        owner[leaf] = np.repeat(np.minimum.reduceat(docs[run[leaf]], node), np.diff(np.append(node, len(leaf))))
        again = np.flatnonzero(docs[run] > owner)
        if not len(again):
            continue
        cut = np.flatnonzero(np.append(True, (run[again][1:] != run[again][:-1]) | (np.diff(again) != 1)))
        begin, end = again[cut], again[np.append(cut[1:], len(again)) - 1]
        first = table["first"].to_numpy()[run[begin]]
        columns = {
            "doc_id": docs[run[begin]],
            "version": table["version"].to_numpy()[run[begin]],
            "first": (first + nth[begin]).astype(np.int32),
            "end": (first + nth[end] + WINDOW).astype(np.int32),
        }
        yield pa.RecordBatch.from_pydict(columns)


def repeated_passages(documents: DataFrame, most_runs: int = MOST_RUNS) -> DataFrame:
    """Word spans to remove: ``doc_id, version, spans``; ``version`` is the text's hash."""
    checkpoint_root(documents.sparkSession)
    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    runs = texts.mapInArrow(_suffix_runs, _RUNS)
    anchors = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count(F.lit(1)).alias("size")
    )
    shared = anchors.where("least < most").select("anchor", (F.col("size") > most_runs).alias("hot"))
    by_text = (
        runs.join(shared, "anchor")
        .groupBy("doc_id", "version", "hot")
        .agg(F.collect_set(F.struct("anchor", "first", "windows")).alias("runs"))
        .checkpoint(eager=True)
    )

    def cut(hot: bool) -> DataFrame:
        return texts.join(by_text.where(F.col("hot") == hot).drop("hot"), ["doc_id", "version"])

    in_trees = (
        cut(False)
        .mapInArrow(_run_words, _WORDS)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_deep_nodes, _SPANS)
    )
    spans = in_trees
    if not by_text.where("hot").isEmpty():
        prefixes = cut(True).mapInArrow(_whole_prefixes, _PREFIXES)
        owners = prefixes.groupBy("window", "other").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        again = prefixes.join(owners.where("owner < last"), ["window", "other"]).where("doc_id > owner")
        spans = in_trees.union(again.select("doc_id", "version", "first", (F.col("first") + WINDOW).alias("end")))
    return spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def with_repeats(documents: DataFrame, most_runs: int = MOST_RUNS) -> DataFrame:
    """Add ``spans``, the words to remove (null for none), to ``doc_id, text`` and any other columns."""
    documents = documents.drop("spans")
    spans = repeated_passages(documents, most_runs)
    joined = documents.alias("d").join(
        spans.alias("s"),
        (F.col("d.doc_id") == F.col("s.doc_id")) & (F.xxhash64("d.text") == F.col("s.version")),
        "left",
    )
    return joined.select("d.*", "s.spans")


def _removed(spans: pa.Scalar, words: int) -> np.ndarray:
    """Which words the spans cover."""
    gone = np.zeros(words + 1, np.int64)
    if spans.is_valid and len(spans.values):
        np.add.at(gone, spans.values.field("first").to_numpy(), 1)
        np.add.at(gone, spans.values.field("end").to_numpy(), -1)
    return np.cumsum(gone[:-1]) > 0


@F.arrow_udf(T.StringType())
@frees_after_batch
def cut_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words in their spans; what is left keeps its white space."""
    out = []
    for text, part, gone in zip(texts, singly(texts), spans):
        if not gone.is_valid:
            out.append(text.as_py())
            continue
        held = text_of(part)
        words = words_of(held)
        removed = _removed(gone, len(words.start))
        change = np.diff(np.concatenate([[0], removed, [0]]))
        start = np.append(words.start, len(held.data))
        keep = np.ones(len(held.data), bool)
        for first, end in zip(start[np.flatnonzero(change == 1)], start[np.flatnonzero(change == -1)]):
            keep[first:end] = False
        out.append(held.data[keep].tobytes().decode())
    return pa.array(out, pa.string())


@F.arrow_udf(
    T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()).add("kept_sha256", T.StringType())
)
@frees_after_batch
def kept_digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Word count, removed words, and the hash of the kept words joined by one space."""
    out = []
    for text, gone in zip(texts, spans):
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []
        removed = _removed(gone, len(words)) if gone.is_valid else np.zeros(len(words), bool)
        if removed.any():
            kept = b" ".join([words[i] for i in np.flatnonzero(~removed)])
        else:
            kept = b" ".join(words)
        out.append((len(words), int(removed.sum()), hashlib.sha256(kept).hexdigest()))
    names = ["n_words", "n_removed", "kept_sha256"]
    return pa.array([dict(zip(names, row)) for row in out], pa.struct(
        [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]
    ))
