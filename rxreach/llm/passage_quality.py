"""Document quality from attention over passages, learned from document labels alone.

A document is a bag of passages of ``PASSAGE_WORDS`` words. Each passage is
encoded from its hashed character runs and the share of words it repeats;
gated attention decides how much each passage counts, and the weighted passage representation gives the score. Only
whole documents carry labels, so encoder, attention and output are learned
together. Every passage of a text is scored, however long it is; null and
empty texts are a bag of one empty passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rxreach.llm.labelled import Adam, labelled_sample, sigmoid
from rxreach.llm.words import Text, by_row, repeated, singly, slices, text_of, words_of

PASSAGE_WORDS = 64
BUCKETS = 256
HIDDEN = 32
SAMPLE_PER_CLASS = 1500
STEPS = 400
BATCH = 128
FEATURES = BUCKETS + 1


def passages(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and each row's first passage.

    Square roots of the shares of hashed character runs, then the share of
    words that the passage had before.
    """
    data, offsets = text
    words = words_of(text)
    rows = len(offsets) - 1
    place = np.arange(len(words.row)) - words.first[words.row]
    starts = words.start[place % PASSAGE_WORDS == 0]
    owner = words.row[place % PASSAGE_WORDS == 0]
    count = np.maximum(np.bincount(owner, minlength=rows), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    index = first[owner] + np.arange(len(owner)) - np.searchsorted(owner, owner)
    histogram = np.zeros(first[-1] * BUCKETS)
    if len(starts) and len(data) > 2:
        run = data[:-2].astype(np.uint32) << np.uint32(16)
        run |= data[1:-1].astype(np.uint32) << np.uint32(8)
        run |= data[2:]
        bucket = (run * np.uint32(0x9E3779B1)) >> np.uint32(24)
        of = np.repeat(index, np.diff(np.append(starts, len(data))))[: max(0, len(run) - starts[0])]
        inside = np.ones(len(data) + 2, bool)
        inside[offsets[1:] - 1] = inside[offsets[1:] - 2] = False
        slots = of * BUCKETS + bucket[starts[0] :]
        histogram = np.bincount(slots[inside[starts[0] : len(run)]], minlength=len(histogram))
    features = np.zeros((first[-1], FEATURES), np.float32)
    runs = histogram.reshape(-1, BUCKETS)
    features[:, :BUCKETS] = np.sqrt(runs / np.maximum(runs.sum(1, keepdims=True), 1))
    holder = first[words.row] + place // PASSAGE_WORDS
    _, later = repeated(by_row(words.hashes, holder))
    length = np.maximum(np.bincount(holder, minlength=len(features)), 1)
    features[:, BUCKETS] = np.bincount(holder[later], minlength=len(features)) / length
    return features, first


class AttentionModel:
    """Passage encoder, gated attention and output layer."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shape = {"encode": (FEATURES, HIDDEN), "look": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN)}
        self.p = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shape.items()}
        self.p["encode"] *= np.sqrt(FEATURES)
        self.p |= {"weigh": draw.normal(0, 0.1, HIDDEN), "out": draw.normal(0, 0.1, HIDDEN)}
        self.p |= {"centre": np.zeros(HIDDEN), "bias": np.zeros(1)}

    def forward(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Raw scores of bags of passages, and what the gradient needs."""
        p, bag = self.p, np.repeat(np.arange(len(first) - 1), np.diff(first))
        encoded = np.tanh(features @ p["encode"] + p["centre"])
        look, gate = np.tanh(encoded @ p["look"]), sigmoid(encoded @ p["gate"])
        energy = (look * gate) @ p["weigh"]
        power = np.exp(energy - np.maximum.reduceat(energy, first[:-1])[bag])
        share = power / np.add.reduceat(power, first[:-1])[bag]
        pooled = np.add.reduceat(share[:, None] * encoded, first[:-1])
        return pooled @ p["out"] + p["bias"], (bag, encoded, look, gate, share, pooled)

    def gradient(self, features: np.ndarray, held: tuple, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all parameters for the error of each bag's raw score."""
        p, (bag, encoded, look, gate, share, pooled) = self.p, held
        to_pooled = np.outer(error, p["out"])[bag]
        to_energy = share * (to_pooled * (encoded - pooled[bag])).sum(1)
        to_look = np.outer(to_energy, p["weigh"]) * gate * (1 - look**2)
        to_gate = np.outer(to_energy, p["weigh"]) * look * gate * (1 - gate)
        to_encoded = share[:, None] * to_pooled + to_look @ p["look"].T + to_gate @ p["gate"].T
        to_input = to_encoded * (1 - encoded**2)
        return {
            "encode": features.T @ to_input,
            "centre": to_input.sum(0),
            "look": encoded.T @ to_look,
            "gate": encoded.T @ to_gate,
            "weigh": (look * gate).T @ to_energy,
            "out": pooled.T @ error,
            "bias": np.array([error.sum()]),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, seed: int = 7) -> None:
        """Learn from labelled bags in random batches."""
        draw, steps = np.random.default_rng(seed), Adam(self.p, 0.01)
        for _ in range(STEPS):
            chosen = draw.choice(len(bags), min(BATCH, len(bags)), replace=False)
            features = np.concatenate([bags[i] for i in chosen])
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])])
            raw, held = self.forward(features, first)
            error = weights[chosen] * (sigmoid(raw) - labels[chosen]) / weights[chosen].sum()
            steps.step(self.gradient(features, held, error))

    def score(self, text: str | Column) -> Column:
        """Score from 0 to 1 of a text column; higher means label 1 is likelier."""
        return _scorer(self)(text)


def _scorer(model: AttentionModel):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [sigmoid(model.forward(*passages(text_of(part)))[0]) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score


@F.arrow_udf(BinaryType())
def _encoded_bags(texts: pa.Array) -> pa.Array:
    return pa.array(
        [passages(text_of(part))[0].astype("<f2").tobytes() for part in singly(texts)], pa.binary()
    )


def train_attention(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    where: Column | None = None,
    per_class: int = SAMPLE_PER_CLASS,
) -> AttentionModel:
    """Learn from at most ``per_class`` labelled documents of each class.

    ``where`` limits the label rows that may be used. Classes weigh as they
    do among all labelled rows. Without labels the model stays untrained and
    its scores say nothing.
    """
    sample = labelled_sample(documents, labels, label, per_class, where)
    rows = (
        sample.repartition(F.xxhash64("doc_id"))
        .select("doc_id", "label", "weight", _encoded_bags("text").alias("bag"))
        .toArrow()
        .sort_by("doc_id")
    )
    model = AttentionModel()
    if rows.num_rows:
        bags = [np.frombuffer(b.as_py(), "<f2").reshape(-1, FEATURES).astype(np.float32) for b in rows["bag"]]
        model.fit(bags, rows["label"].to_numpy(), rows["weight"].to_numpy())
    return model
