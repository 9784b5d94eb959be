"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import math
import random
import re

import pytest

from forumlens.llm import near_duplicates as nd
from forumlens.llm.components import connected_components


def shingles(text, width=5):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def expected_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_corpus(seed):
    """Invented texts: copies, light and heavy edits, a shared passage, short and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ß", "漢字"]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    texts = [None, "", " \n\t", "one", "One", "one two", "one two three four five", "x" * 50_000, " a b"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 40, 150, 400]))]
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy += passage
            texts.append(rng.choice([" ", "\n", "  "]).join(copy).capitalize())
    texts += [" ".join(passage)] * 3
    rng.shuffle(texts)
    return [(3 * i + 5, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,block", [(1, 1_000), (2, 7), (3, 4)])
def test_groups_match_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", block)  # small blocks: families are split over tasks
    rows = made_up_corpus(seed)
    docs = spark.createDataFrame([(i, t, 7, 8) for i, t in rows], "doc_id long, text string, family int, value int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs).collect()}
    assert got == expected_groups(rows)


@pytest.mark.parametrize("percent,longer", [(85, 37), (80, 39), (80, 40)])
def test_partner_of_a_whole_sketch_is_larger_than_the_sketch(spark, percent, longer):
    rows = []
    for pair in range(0, 100, 2):
        words = [f"w{pair}x{i}" for i in range(longer + 4)]  # made-up texts of 32 and of ``longer`` shingles
        rows += [(pair, " ".join(words[:36])), (pair + 1, " ".join(words))]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent).collect()
    assert {r.n_shingles for r in got} == {32, longer}
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(100)}


def test_unshared_limit_of_large_sets_loses_no_similar_pair(spark):
    limits = spark.createDataFrame([(1_000,)], "n_shingles long").select(nd._unshared_limit(85), nd._unshared_limit(80)).first()
    for limit, share in zip(limits, (0.15, 0.2)):
        beyond = sum(math.comb(32, n) * share ** n * (1 - share) ** (32 - n) for n in range(limit + 1, 33))
        assert limit < 32 and beyond < 1e-12


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (2, text), (2, text), (1, text)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in nd.near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, True), (2, 1, False), (2, 1, False), (None, None, True)]
    assert nd.near_duplicates(docs.limit(0)).collect() == []


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 300), (300, 5), (9, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {5: 5, 7: 5, 300: 5}


def test_shared_passage_builds_no_large_family(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 20)
    passage = [f"p{i}" for i in range(200)]  # made-up texts that have two thirds of their words in common
    texts = [" ".join(passage + [f"w{doc}x{i}" for i in range(100)]) for doc in range(60)]
    rows = [(i, t) for i, t in enumerate(texts + [texts[7] + " end"])]
    docs = spark.createDataFrame([(i, t, 0, len(t)) for i, t in rows], "doc_id long, text string, family long, bytes int")
    split = nd._split_families(docs, 85, 5).collect()
    assert {r.doc_id for r in split} == {7, 60} and len({r.family for r in split}) == 1
    got = {r.doc_id: r.component_id for r in nd.near_duplicates(docs).collect()}
    assert got == {i: 7 if i == 60 else i for i, _ in rows}


def test_each_near_copy_of_a_large_group_is_compared_with_few_others(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 20)
    compared, groups = spark.sparkContext.accumulator(0), nd._groups

    def counted(sets, percent):
        compared.add(len(sets))
        return groups(sets, percent)

    monkeypatch.setattr(nd, "_groups", counted)
    words = [f"w{i}" for i in range(300)]  # made-up texts that differ in one word each
    rows = [(i, " ".join(words[:i] + ["other"] + words[i + 1:])) for i in range(200)]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 200
    assert compared.value <= 3 * len(rows)


def test_texts_outside_the_main_group_of_a_family_find_their_partners(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 5)
    words = [f"w{i}" for i in range(400)]  # made-up texts: each step replaces more words, so only neighbours are similar
    rows = [(i, " ".join([f"v{j}" for j in range(12 * i)] + words[12 * i:])) for i in range(30)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected_groups(rows)
