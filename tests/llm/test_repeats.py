"""Cut passages against a comparison of all strings of the given length."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from forumlens.llm import repeats


def expected(rows, least):
    first = {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for p in range(len(data) - least + 1):
            first.setdefault(data[p:p + least], i)
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for p in range(len(data) - least + 1):
            if i is not None and first[data[p:p + least]] < i:
                gone[p:p + least] = 1
        runs = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_corpus(seed):
    """Invented texts that share passages of many lengths, with copies, runs of one letter and odd texts."""
    rng = random.Random(seed)
    letters = "ab é\n漢"
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [word(n) for n in (20, 45, 50, 51, 60, 120, 400)] + ["a" * 130, "ab" * 70]
    texts = [None, "", "a", "a" * 49, "a" * 50, "a" * 50, "a" * 400, word(3_000)]
    for _ in range(50):
        texts.append("".join(rng.choice([word(rng.randrange(1, 90)), rng.choice(passages), rng.choice(passages)[rng.randrange(9):]])
                             for _ in range(rng.randrange(1, 7))))
    texts += texts[10:16]
    rng.shuffle(texts)
    return [(7 * i - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,task,chunk", [(1, 6 << 20, 1 << 21), (2, 500, 300), (3, 3_000, 1 << 21)])
def test_cuts_match_all_strings(spark, monkeypatch, seed, task, chunk):
    monkeypatch.setattr(repeats, "TEXT_PER_TASK", task)
    rows = made_up_corpus(seed) + [(None, "a" * 200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, starts int").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.without_repeats(docs).collect()}
    assert got == expected(rows, 50)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_intervals_of_a_known_text():
    data = np.frombuffer(b"xabcyabczabd", np.uint8)
    suffix = np.arange(len(data))
    order, common = repeats.suffix_array(data, suffix, len(data) - suffix)
    left = np.append(256, data[:-1].astype(int))[order]
    found = {(data[order[low]:][:depth].tobytes(), tuple(sorted(order[low:high].tolist()))) for depth, low, high in zip(*repeats.maximal_repeats(common, left, 1))}
    assert found == {(b"abc", (1, 5)), (b"ab", (1, 5, 9))}
