"""Quality filtering: fixed rules on text statistics, then an n-gram classifier's verdict.

``text_statistics`` counts words, symbols, repeated lines and repeated phrases
over whole texts. Documents that are too short or repeat themselves too much
fail outright. The others are judged by a logistic regression on hashed word
and character n-grams, trained on labelled documents and calibrated so that
its score is a probability, which is held against a fixed threshold.

Texts are scored in Arrow batches; a null text counts as an empty one, which
fails for having too few words. Without labels of both classes there is no
classifier and the fixed rules alone decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxreach.llm.labelled import Adam, fit_calibration, labelled_sample, sigmoid
from rxreach.llm.words import (
    LINE_CODES,
    SPACES,
    Text,
    Words,
    by_row,
    frees_after_batch,
    mix,
    ngrams,
    repeated,
    segment_hashes,
    singly,
    slices,
    text_of,
    words_of,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PHRASE_WORDS = 5
MIN_PROBABILITY = 0.5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

FEATURE_BITS = 17
CHARACTER_BYTES = 4
SAMPLE_PER_CLASS = 1500
TRAINING_STEPS = 60
FEATURES_AT_ONCE = 1 << 19

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def duplicate_lines(text: Text) -> np.ndarray:
    """Lines with a word that are equal to an earlier line of their row."""
    data, offsets = text
    rows = len(offsets) - 1
    starts = np.union1d(offsets[:-1], np.flatnonzero(data == ord("\n")) + 1)
    starts = starts[starts < len(data)]
    if not len(starts):
        return np.zeros(rows, np.int64)
    row = np.searchsorted(offsets, starts, "right") - 1
    hashes = segment_hashes(data, starts, LINE_CODES)
    with_word = np.logical_or.reduceat(~SPACES[data], starts)
    _, later = repeated(by_row(hashes[with_word], row[with_word]))
    return np.bincount(row[with_word][later], minlength=rows)


def repeated_phrase_words(words: Words) -> np.ndarray:
    """Words inside phrases that occur twice or more in their row."""
    hashes, at = ngrams(words, PHRASE_WORDS)
    many, _ = repeated(by_row(hashes, words.row[at]))
    covered = np.zeros(len(words.row), bool)
    for step in range(PHRASE_WORDS):
        covered[at[many] + step] = True
    return _count(covered, words.first)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
@frees_after_batch
def text_statistics(texts: pa.Array) -> pa.Array:
    """Word, symbol, repeated-line and repeated-phrase counts of whole texts."""
    parts = [np.zeros((5, 0), np.int64)]
    for part in slices(texts):
        text = text_of(part)
        words = words_of(text)
        leading = (text.data & 0xC0) != 0x80
        parts.append(
            np.stack(
                [
                    np.diff(words.first),
                    _count(leading & ~SPACES[text.data], text.offsets),
                    _count(SYMBOLS[text.data], text.offsets),
                    duplicate_lines(text),
                    repeated_phrase_words(words),
                ]
            )
        )
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], STATISTICS)


def fails_rules(statistics: str) -> Column:
    """True for texts with too few words or too many repeated phrases."""
    words, again = F.col(f"{statistics}.n_words"), F.col(f"{statistics}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * again > MAX_REPEATED_PERCENT * words)


def feature_slots(text: Text) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of each kind (words, word pairs, character runs): slot and row."""
    words = words_of(text)
    size = np.uint64((1 << FEATURE_BITS) - 1)
    pairs, at = ngrams(words, 2)
    found = [(words.hashes & size, words.row), ((pairs & size) + size + np.uint64(1), words.row[at])]
    count = len(text.data) - CHARACTER_BYTES + 1
    if count > 0:
        run = np.zeros(count, np.uint32)
        for i in range(CHARACTER_BYTES):
            run = (run << np.uint32(8)) | text.data[i : i + count]
        row = np.repeat(np.arange(len(text.offsets) - 1), np.diff(text.offsets))
        inside = row[:count] == row[CHARACTER_BYTES - 1 :]
        slot = (run * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
        found.append((slot[inside] + np.uint32(2 << FEATURE_BITS), row[:count][inside]))
    return found


@F.arrow_udf(
    T.StructType().add("slots", T.ArrayType(T.IntegerType())).add("shares", T.ArrayType(T.FloatType()))
)
@frees_after_batch
def _training_features(texts: pa.Array) -> pa.Array:
    """Each text's distinct feature slots and their shares within their kind."""
    rows = []
    for part in singly(texts):
        kinds = [np.unique(s, return_counts=True) for s, _ in feature_slots(text_of(part)) if len(s)]
        slots = [s.astype(np.int32) for s, _ in kinds]
        shares = [(c / c.sum()).astype(np.float32) for _, c in kinds]
        empty = np.zeros(0)
        rows.append({"slots": np.concatenate(slots or [empty]), "shares": np.concatenate(shares or [empty])})
    kind = pa.struct([("slots", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])
    return pa.array(rows, kind)


@dataclass
class NgramClassifier:
    """Feature weights and the calibration from raw score to probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def raw_scores(self, text: Text) -> np.ndarray:
        rows = len(text.offsets) - 1
        total = np.zeros(rows)
        for slots, row in feature_slots(text):
            sums = np.bincount(row, self.weights[slots], rows)
            total += sums / np.maximum(np.bincount(row, minlength=rows), 1)
        return total

    def probability(self, text: str | Column) -> Column:
        """Probability that a text is of good quality."""
        return _scorer(self)(text)


def _scorer(model: NgramClassifier):
    @F.arrow_udf("double")
    @frees_after_batch
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.raw_scores(text_of(part)) for part in slices(texts)]
        raw = np.concatenate([np.zeros(0), *parts])
        return pa.array(sigmoid(model.slope * raw + model.offset))

    return score


def train_classifier(
    documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS
) -> NgramClassifier | None:
    """Fit on at most ``per_class`` documents of each class; a third of them only calibrates.

    Returns None unless both classes have a few examples.
    """
    sample = labelled_sample(documents, labels, label, per_class)
    rows = (
        sample.repartition(F.xxhash64("doc_id"))
        .select("doc_id", "label", "weight", _training_features("text").alias("f"))
        .select("doc_id", "label", "weight", "f.slots", "f.shares")
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
    y = rows["label"].to_numpy()
    if min((y == 0).sum(), (y == 1).sum()) < 6:
        return None
    lists = rows["slots"].combine_chunks()
    ends = lists.offsets.to_numpy().astype(np.int64)
    slots = lists.values.to_numpy()[ends[0] : ends[-1]]
    shares = rows["shares"].combine_chunks().values.to_numpy()[ends[0] : ends[-1]]
    owner = np.repeat(np.arange(len(y), dtype=np.int32), np.diff(ends))
    calibrates = mix(rows["doc_id"].to_numpy().astype(np.uint64)) % np.uint64(3) == 0
    # Features are added up in parts, to keep the working memory small.
    parts = [slice(at, at + FEATURES_AT_ONCE) for at in range(0, len(slots), FEATURES_AT_ONCE)]

    def raw_scores(w: np.ndarray) -> np.ndarray:
        return sum(np.bincount(owner[part], w[slots[part]] * shares[part], len(y)) for part in parts)

    fit = np.where(calibrates, 0.0, np.where(y == 1, 1 / (y == 1).sum(), 1 / (y == 0).sum()))
    model = {"w": np.zeros(3 << FEATURE_BITS), "b": np.zeros(1)}
    steps = Adam(model, 1.0)
    for _ in range(TRAINING_STEPS):
        error = fit * (sigmoid(raw_scores(model["w"]) + model["b"]) - y)
        slope = sum(np.bincount(slots[part], error[owner[part]] * shares[part], len(model["w"])) for part in parts)
        slope += 1e-7 * model["w"]
        steps.step({"w": slope, "b": np.array([error.sum()])})
    raw = raw_scores(model["w"])
    calibration = fit_calibration(raw[calibrates], y[calibrates], rows["weight"].to_numpy()[calibrates])
    return NgramClassifier(model["w"].astype(np.float32), *calibration)


def judge_quality(
    documents: DataFrame, model: NgramClassifier | None, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add ``statistics``, ``base_failed``, ``probability`` and ``kept`` to every document.

    Columns of these names are replaced.
    """
    judged = documents.withColumn("statistics", text_statistics("text")).withColumn(
        "base_failed", fails_rules("statistics")
    )
    score = F.lit(1.0) if model is None else model.probability("text")
    return judged.withColumn("probability", score).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
    )
