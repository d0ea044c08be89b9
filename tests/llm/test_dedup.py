"""Deduplication operators against brute force over all pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from corpus import WORD, groups, texts

from rxreach.llm import words as word_hashes
from rxreach.llm.groups import connected_components, spanning_links
from rxreach.llm.jaccard_join import JaccardJoin, link_region
from rxreach.llm.quality_rules import text_statistics
from rxreach.llm.substring_dedup import WINDOW, cut_text, suffix_tree, with_repeats
from rxreach.llm.vector_dedup import link_vectors
from rxreach.llm.words import ngrams, text_of, words_of

SCHEMA = "doc_id long, text string, spans string, component_id string"


def documents(spark, found):
    """A table whose extra columns clash with names that the operators add."""
    return spark.createDataFrame([(i, t, "extra", "extra") for i, t in found.items()], SCHEMA)


def shingles(text, n):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("words_each", "percent", "block"), [(4, 85, 2000), (5, 80, 3), (2, 60, 4)])
def test_jaccard_join_finds_all_groups(spark, words_each, percent, block):
    found = texts()
    sets = {i: shingles(t, words_each) for i, t in found.items()}
    linked = [
        (a, b)
        for a, b in itertools.combinations(found, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert len(linked) > 8
    expected = groups(found, linked)
    rows = JaccardJoin(words_each, percent, block).components(documents(spark, found)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(sets[i]), expected[i]) for i in found
    }


def test_jaccard_join_of_an_empty_table(spark):
    rows = JaccardJoin().components(documents(spark, {0: "x"}).where("doc_id > 0"))
    assert rows.count() == 0


def test_chance_pairs_of_long_documents_leave_no_large_regions(spark):
    # Made-up texts: each shares a passage with the next, far too short for a link.
    draw = np.random.default_rng(8)
    words = draw.integers(0, 1 << 40, (40, 900)).astype(str)
    words[1:, :60] = words[:-1, -60:]
    texts = spark.createDataFrame([(" ".join(row),) for row in words], "text string")
    join = JaccardJoin(block_documents=2)
    frequent = join.frequent_shingles(texts)
    regions = join.regions(join.first_shingles(texts, frequent)).checkpoint()
    assert regions.groupBy("component").count().agg({"count": "max"}).first()[0] > 2
    assert join.divided(texts, frequent, regions).groupBy("component").count().where("count > 2").isEmpty()


def test_regions_split_by_pivots_link_the_same_sets():
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(40):
        base = draw.integers(0, 1 << 60, 80).astype(np.uint64)
        for _ in range(12):
            copy = base.copy()
            copy[draw.choice(80, draw.integers(0, 14), replace=False)] = draw.integers(0, 1 << 60, 1)
            sets.append(np.unique(copy))
    a, b = link_region(sets, 80)
    exact = [
        (i, j)
        for i, j in itertools.combinations(range(len(sets)), 2)
        if 180 * len(np.intersect1d(sets[i], sets[j])) >= 80 * (len(sets[i]) + len(sets[j]))
    ]
    assert groups(range(len(sets)), zip(a.tolist(), b.tolist())) == groups(range(len(sets)), exact)


def test_suffix_tree_sorts_suffixes_and_measures_common_prefixes():
    draw = np.random.default_rng(2)
    runs = [list(draw.integers(0, 2, n)) for n in (1, 5, 30, 30)] + [[1] * 90, [1] * 90, [0, 1] * 40]
    words, place = [], []
    for number, run in enumerate(runs):
        place += range(len(words), len(words) + len(run))
        words += [*run, 2 + number]
    order, common = suffix_tree(np.array(words), np.array(place))
    assert sorted(order) == place and common[0] == 0
    for before, here, length in zip(order, order[1:], common[1:]):
        exact = next(n for n in range(100) if words[before + n] != words[here + n])
        assert length == exact if exact < 64 else length >= 63
        assert exact >= 64 or words[before + exact] < words[here + exact]


@pytest.mark.parametrize("most_runs", [100_000, 3, 0])
def test_repeated_passages_are_cut(spark, most_runs):
    found = texts(8)
    first: dict[tuple, int] = {}
    expected = {}
    for i in sorted(found):
        words = WORD.findall(found[i] or "")
        gone = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        expected[i] = [w for n, w in enumerate(words) if n not in gone]
    assert sum(map(len, expected.values())) < sum(len(WORD.findall(t or "")) for t in found.values())
    marked = with_repeats(documents(spark, found), most_runs)
    rows = marked.select("doc_id", cut_text("text", "spans").alias("text")).collect()
    assert {r["doc_id"]: WORD.findall(r["text"] or "") for r in rows} == expected
    whole = {i for i in found if len(expected[i]) == len(WORD.findall(found[i] or ""))}
    assert all(r["text"] == found[r["doc_id"]] for r in rows if r["doc_id"] in whole)


def test_repeats_of_an_empty_table_and_of_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    table = spark.createDataFrame([(1, text, 5, 6), (2, text, 7, 8), (None, text, 9, 9)], "doc_id long, text string, version int, _doc int")
    assert with_repeats(table.where("doc_id > 5")).count() == 0
    rows = with_repeats(table).select("doc_id", "version", "_doc", cut_text("text", "spans").alias("text")).collect()
    assert sorted(rows, key=lambda r: r["version"]) == [(1, 5, 6, text), (2, 7, 8, ""), (None, 9, 9, text)]


@pytest.mark.parametrize("most_runs", [100_000, 1])
def test_passages_with_half_equal_hashes_are_kept(spark, most_runs):
    # Made-up texts that differ in the last word only; it is chosen so that half of their hashes' bits agree.
    same = " ".join(f"w{i}" for i in range(WINDOW - 1))
    found = {i: f"{same} {last}" for i, last in enumerate((39566, 90579, 90579))}
    hashes, _ = ngrams(words_of(text_of(pa.array(found.values()))), WINDOW)
    assert hashes[0] != hashes[1] and hashes[0] >> np.uint64(32) == hashes[1] >> np.uint64(32)
    rows = with_repeats(documents(spark, found), most_runs).select("doc_id", cut_text("text", "spans").alias("text"))
    assert dict(rows.select("doc_id", "text").collect()) == found | {2: ""}


@pytest.mark.parametrize("block", [2000, 5])
def test_vectors_link_like_brute_force(spark, block):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 24))
    rows = [c + draw.normal(scale=s, size=24) for c in centres for s in (0, 0, 0.05, 0.1, 0.2, 0.25, 0.3)]
    rows += [rows[0] * 3, np.zeros(24), np.full(24, np.nan)]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(90, None), (91, [None] * 24)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in table[:-4]}
    linked = [(a, b) for a, b in itertools.combinations(unit, 2) if unit[a] @ unit[b] >= 0.95]
    expected = groups([i for i, _ in table], linked)
    got = link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>"), 0.95, block).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
        i: (sum(i in pair for pair in linked), expected[i], expected[i] == i) for i, _ in table
    }


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 340)] + [(5, 5), (2, 9), (9, 4), (4, 2)]
    nodes = {n for link in links if link[0] != link[1] for n in link}
    expected = groups(nodes, links[:-4] + links[-3:])
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r["node"], r["component"]) for r in rows) == sorted(expected.items())
    a, b = (np.array(side) for side in zip(*links))
    a, b = spanning_links(a, b)
    assert len(a) == len(nodes) - len(set(expected.values()))
    assert groups(nodes, zip(a.tolist(), b.tolist())) == expected


@pytest.mark.parametrize("column", [JaccardJoin().sets(), text_statistics])
def test_column_functions_keep_no_working_memory_between_batches(column):
    column.func(pa.array(["a few words to be hashed", None]))
    assert sum(len(table) for table in word_hashes._powers) == 2
