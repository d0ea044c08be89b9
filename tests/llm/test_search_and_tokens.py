"""Ranked search, token alignment and packing against brute force on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from corpus import texts

from rxreach.llm import packing, ranked_search, token_alignment, token_ids
from rxreach.llm.bpe import byte_characters

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, row string, rank string, a string"
ODD = ["<|endoftext|> <s>", " two  spaces ", "▁", "tab\t \n end ", "日本 語 123", "I'll 'S", " "]


@pytest.fixture(scope="module")
def found():
    return dict(enumerate([*texts().values(), *ODD]))


def table(spark, found):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in found.items()], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    model = tokenizers.Tokenizer.from_file(VOCABULARY)
    model.encode_special_tokens = True
    return lambda text: model.encode(text, add_special_tokens=False).ids


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize(("postings", "at_once"), [(1_000_000, 1000), (300, 2)])
def test_search_ranks_like_scoring_every_document(spark, found, monkeypatch, postings, at_once):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    queries = [(i, " ".join((found[d] or "").split()[:30])) for i, d in enumerate((0, 5, 12, 20, 33, 40))]
    queries += [(0, "one two"), (90, None), (91, "!?"), (92, "ONE words")]
    asked = collections.defaultdict(set)
    for item, text in queries:
        asked[item] |= set(terms(text))
    counts = {d: collections.Counter(terms(t)) for d, t in found.items()}
    documents, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holding = collections.Counter(t for c in counts.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}
    expected = []
    for item, wanted in asked.items():
        scores = []
        for d, c in counts.items():
            length = 10 + 90 * c.total() * documents // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in wanted if c[t])
            scores += [(-score, d)] if score else []
        expected += [(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:10], 1)]
    asked_table = spark.createDataFrame(queries, "item_id long, text string")
    ranked = ranked_search.rank_documents(table(spark, found), asked_table, queries_at_once=at_once)
    assert sorted(map(tuple, ranked.collect())) == sorted(expected)


def test_search_without_documents_or_queries(spark):
    documents, queries = table(spark, {1: "a b"}), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(documents.limit(0), queries).count() == 0
    assert ranked_search.rank_documents(documents, queries.limit(0)).count() == 0


@pytest.mark.parametrize("pairs_at_once", [4_000_000, 700])
def test_alignment_links_all_tokens_that_overlap(spark, found, encode, monkeypatch, pairs_at_once):
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    names = tokenizers.Tokenizer.from_file(VOCABULARY).id_to_token
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    exact, links = {}, {}
    for doc, text in found.items():
        a, b = (encode(" " + text), model.encode(text)) if text else ([], [])
        held = b"".join(bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in zip(b, map(model.id_to_piece, b)))
        if held != (" " + (text or "")).encode():
            a, b = [], []
        ends_a = np.cumsum([len([byte_of[c] for c in names(i)]) for i in a]).tolist()
        ends_b = np.cumsum([1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode()) for i in b]).tolist()
        groups, links[doc], i, j = [([], [])], [], 0, 0
        while i < len(a):
            links[doc].append((a[i], b[j]))
            end, other = ends_a[i], ends_b[j]
            if end <= other:
                groups[-1][0].append(a[i])
                i += 1
            if other <= end:
                groups[-1][1].append(b[j])
                j += 1
            if end == other:
                groups.append(([], []))
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[:-1])
        exact[doc] = (len(a), len(b), len(groups) - 1, hashlib.sha256(text.encode()).hexdigest() if a else "")
    times = collections.Counter(pair for found_links in links.values() for pair in found_links)
    most = collections.defaultdict(int)
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    rows = token_alignment.TokenAlignment(table(spark, found), VOCABULARY, PIECES, pairs_at_once).scores().collect()
    assert len(rows) == len(found)
    for r in rows:
        mine = links[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups_sha256"]) == exact[r["doc_id"]]
        assert (r["n_links"], r["count_sum"]) == (len(mine), sum(times[pair] for pair in mine))
        assert r["n_best"] == sum(times[pair] == most[pair[1]] for pair in mine)


def test_alignment_of_an_empty_table(spark):
    assert token_alignment.TokenAlignment(table(spark, {1: "a"}).limit(0), VOCABULARY, PIECES).scores().count() == 0


def test_long_texts_are_encoded_in_parts(encode):
    text = "It's  a text\n with many words " * 50
    parts = token_ids.word_parts(text, 40)
    assert len(parts) > 20 and "".join(parts) == text
    assert [i for part in parts for i in encode(part)] == encode(text)


@pytest.mark.parametrize("block", [4_000_000, 500])
def test_packed_pieces_hold_every_token_once(spark, found, encode, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    rows = packing.pack_documents(table(spark, found).coalesce(1), VOCABULARY, 256).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for doc, text in found.items():
        ids = np.array([*encode(text or ""), 0], "<u4")
        held = b"".join(bytes(r["ids"]) for r in sorted(pieces[doc], key=lambda r: r["start"]))
        assert zlib.crc32(held) == zlib.crc32(ids.tobytes()) and {r["doc_tokens"] for r in pieces[doc]} == {len(ids)}
    for held in sequences.values():
        held.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in held] == [sum(r["length"] for r in held[:i]) for i in range(len(held))]
        assert sum(r["length"] for r in held) <= 256
    assert packing.pack_documents(table(spark, found).limit(0), VOCABULARY).count() == 0


def test_packing_balances_cost_without_more_sequences_than_needed():
    lengths = np.random.default_rng(2).integers(1, 3000, 800)
    doc, start, length, sequence = packing.assign_pieces(lengths, 1024)
    assert (np.bincount(doc, length) == lengths).all() and np.bincount(sequence, length).max() <= 1024
    whole = lengths // 1024
    assert sequence.max() + 1 == whole.sum() + -(-(lengths % 1024).sum() // 1024)
    cost = np.bincount(sequence, packing.LINEAR_COST * length + length * length)[whole.sum() :]
    assert np.percentile(cost, 95) < 1.2 * np.percentile(cost, 5)
