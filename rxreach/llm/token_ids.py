"""Token ids of whole texts for a byte-level BPE vocabulary.

Strings of special tokens inside a text are ordinary text.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

from rxreach.llm.bpe import SPLIT_PATTERN, WHITE_SPACE, byte_characters

# The split pattern needs to look ahead only where white space meets white space.
SPACE_RUN = r"\s+(?!\S)|"
PART_CHARS = 1 << 20


next_word = re.compile(f"[^{WHITE_SPACE}] [^{WHITE_SPACE}]").search


def word_parts(text: str, chars: int = PART_CHARS) -> list[str]:
    """A text in parts that are encoded alone as they are within it, to bound memory.

    Parts begin with a single space between words, where every token begins anew.
    """
    parts, at = [], 0
    while len(text) - at > chars and (word := next_word(text, at + chars)):
        parts.append(text[at : word.start() + 1])
        at = word.start() + 1
    return [*parts, text[at:]]


class ByteLevelIds:
    """Encodes texts by the vocabulary of a tokenizer's JSON file; its ids must be in merge order."""

    def __init__(self, spec: bytes) -> None:
        held = json.loads(spec)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        special = {token["content"] for token in held["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special
        }
        self.encode_runs, self.encode_single = (
            tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (SPLIT_PATTERN, SPLIT_PATTERN.replace(SPACE_RUN, ""))
        )
        self.has_runs = re.compile(f"[{WHITE_SPACE}]{{2}}").search
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit integers."""
        parts = [
            np.array((self.encode_runs if self.has_runs(part) else self.encode_single)(part), np.uint32)
            for part in word_parts(text)
        ]
        return np.concatenate(parts) if len(parts) > 1 else parts[0]


_encoders: dict[int, ByteLevelIds] = {}


def byte_level_ids(spec: bytes) -> ByteLevelIds:
    """One encoder per process and vocabulary."""
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ByteLevelIds(spec)
    return _encoders[key]
