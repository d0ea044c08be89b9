"""Archives, chat formatting, encoding, quality, sharding and mixing."""

from __future__ import annotations

import collections
import hashlib
import heapq
import os
import re
from datetime import datetime

import numpy as np
import pytest
import tiktoken
from corpus import WORD, texts
from hypothesis import given
from hypothesis import strategies as st

from rxreach.llm import bpe, chat_format, mixing, passage_quality, quality_rules, sharding, web_archive

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merges_like_a_heap(runs):
    keyed = [[(key,) for key in run] for run in runs]
    merged = [keyed[run][place] for run, place in web_archive.merge_runs(keyed)]
    assert merged == list(heapq.merge(*keyed))


def test_archives_are_read_back_in_order(spark, scratch):
    long, other = "ü" * 600, "y" * 1500
    html = [long, long, other, "short", "short", None, "", long]
    urls = ["http://b.org/x", "https://a.org:8080/?q=1#top", "http://b.org/x", None, "not a url\r\n", "http://[bad", "", "http://b.org/é"]
    pages = [(i, u, datetime(2024, 1, 9 - i), h) for i, (u, h) in enumerate(zip(urls, html))]
    table = spark.createDataFrame(pages, "page_id long, url string, captured_at timestamp, html string")
    rows = web_archive.archive_pages(table, f"file://{scratch}/archives", ranges=3).collect()
    for r in rows:
        payload = (html[r["page_id"]] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {r["page_id"]: r["refers_to"] for r in rows} == {**dict.fromkeys(range(8)), 0: 7, 1: 7}
    history = [(r["url_key"], r["captured_at"]) for r in sorted(rows, key=lambda r: (r["key_range"], r["place"]))]
    assert history == sorted(history)
    assert web_archive.archive_pages(table.limit(0), f"file://{scratch}/none", ranges=3).count() == 0


# Made-up turns, some of which contain the template's own marks.
TURN_TEXT = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "<|\\im_", "<|", "\\", "\n", "im_", "hi "])).map("".join)


@given(st.lists(st.tuples(TURN_TEXT, TURN_TEXT), max_size=4))
def test_turns_survive_the_template(turns):
    formatted = "".join(chat_format.render(role, text) for role, text in turns)
    assert [turn[:2] for turn in chat_format.parse(formatted)] == turns
    marks = re.findall(r"<\|im_(?:start|end)\|>", formatted)
    assert marks == [chat_format.START, chat_format.END] * len(turns)


def test_conversations_are_digested_in_turn_order(spark):
    turns = [(1, 1, "assistant", "b"), (1, 0, "user", "a<|im_end|>"), (1, 2, "assistant", None), (None, 0, None, "c")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r["conv_id"]: r for r in chat_format.digest_conversations(formatted).collect()}
    assert rows[1]["turns_sha256"] == hashlib.sha256(b"user\na<|im_end|>\nassistant\nb\nassistant\n\n").hexdigest()
    assert (rows[1]["n_turns"], rows[1]["loss_chars"], rows[None]["n_turns"]) == (3, 1, 1)


def test_encoding_equals_tiktoken_and_decodes():
    ranks = bpe.read_ranks(RANKS)
    codec = bpe.Codec(bpe.serialise_model(ranks))
    peer = tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in [*texts().values(), "it's  a\n\n b \n", "a՘b \U0003d000", "日本 語 123４"]:
        ids = codec.encode(text or "")
        assert np.frombuffer(ids, "<u4").tolist() == peer.encode_ordinary(text or "")
        assert codec.decode(ids) == (text or "").encode()


def test_text_statistics(spark):
    found = {**texts(), 900: "a b\na b\n a b\nc#\n\n\n", 901: "p q r s t p q r s t u"}
    rows = spark.createDataFrame(list(found.items()), "doc_id long, text string")
    for r in rows.select("doc_id", quality_rules.text_statistics("text").alias("s")).collect():
        text = found[r["doc_id"]] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        phrases = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(phrases)
        again = {i + j for i, phrase in enumerate(phrases) if times[phrase] > 1 for j in range(5)}
        assert tuple(r["s"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)
        )


def held_out_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "labels"))


def test_classifier_separates_held_out_documents(spark):
    documents, labels = held_out_tables(spark)
    held = "doc_id % 4 = 0"
    model = quality_rules.train_classifier(documents, labels.where(f"not {held}"))
    judged = quality_rules.judge_quality(documents.where(held), model).join(labels, "doc_id").where("not base_failed")
    right = [(r["kept"] == bool(r["quality"])) for r in judged.select("kept", "quality").collect()]
    assert np.mean(right) > 0.95
    assert quality_rules.train_classifier(documents, labels.where("quality = 1")) is None


def test_attention_model_beats_the_majority_on_held_out_documents(spark):
    documents, labels = held_out_tables(spark)
    held = "doc_id % 4 = 0"
    model = passage_quality.train_attention(documents, labels.where(f"not {held}"))
    rows = documents.where(held).join(labels, "doc_id").select("quality", model.score("text").alias("score")).collect()
    good = [r["score"] >= 0.3 for r in rows if r["quality"] == 1]
    bad = [r["score"] < 0.3 for r in rows if r["quality"] == 0]
    assert np.mean(good) > 0.95 and np.mean(bad) > 0.6
    odd = spark.createDataFrame([(None,), ("",), ("ab",)], "text string").select(model.score("text").alias("s"))
    assert all(0 <= r["s"] <= 1 for r in odd.collect())


@pytest.mark.parametrize("keys", [range(500), [7] * 400 + list(range(100))])
def test_shards_are_contiguous_and_balanced(spark, keys):
    rows = [(key, 1 + (i * 37) % 50, "extra") for i, key in enumerate(keys)]
    dealt = sharding.shard_by_size(spark.createDataFrame(rows, "k long, size long, slot string"), "size", ["k"], 8).collect()
    shards = collections.defaultdict(list)
    for r in dealt:
        shards[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in shards[s]) for s in range(8)]
    assert len(dealt) == 500 and max(sizes) - min(sizes) <= 100
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    order = [r["k"] for r in sorted(dealt, key=lambda r: (r["shard"], r["slot"]))]
    assert order == sorted(order)


def test_targets_respect_the_most_passes():
    assert mixing.resolve_targets([100, 100], [1, 3]) == [50, 150]
    assert mixing.resolve_targets([1000, 10, 0], [1, 1, 1]) == [980, 30, 0]


def test_mix_takes_each_source_to_its_target(spark):
    rows = [(i, "w " * (i % 40), [None, "a", "é"][min(i % 7, 2)]) for i in range(2000)] + [(1, None, "a")] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.Mixture(table).taken().collect()
    assert len(taken) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in taken)
    for target in {r["target"] for r in taken}:
        assert sum(r["taken"] for r in taken if r["target"] == target) == pytest.approx(target, rel=0.01)
    assert mixing.Mixture(table.limit(0)).taken().count() == 0
    assert mixing.mixed_documents(table).columns == table.columns


def test_mixed_documents_keep_the_order_of_the_mix(spark):
    rows = [(i, f"w{i} " * 10, "small" if i < 300 else "large") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [(r["doc_id"], r["source"]) for r in mixing.mixed_documents(table).collect()]
    assert collections.Counter(source for _, source in mixed) == {"small": 900, "large": 2100}
    assert all(a != b for a, b in zip(mixed, mixed[1:]))
    parts = [[source for _, source in mixed[at : at + 100]].count("small") for at in range(0, 3000, 100)]
    assert min(parts) >= 27 and max(parts) <= 33


def test_sources_smaller_than_a_block_reach_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEAST_SLOTS", 100)
    rows = [(i, "w " * 40, "large") for i in range(1000)] + [(2000 + i, "w " * 10, f"small {i % 20}") for i in range(60)]
    mix = mixing.Mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = collections.Counter()
    targets = {}
    for r in mix.taken().collect():
        taken[r["of"]] += r["taken"]
        targets[r["of"]] = r["target"]
    assert min(targets.values()) < mix.block and len(targets) == 21
    assert taken == {of: np.ceil(target) for of, target in targets.items()}
