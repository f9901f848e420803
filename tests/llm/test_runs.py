"""Periodic runs against a search of every period. All texts are made up here."""

import hashlib
import random

import numpy as np
import pytest

from demand_engine.llm import runs


def every_period(w, length, copies):
    best = {}
    for q in range(1, len(w) // copies + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j - i + q >= max(length, copies * q):
                best.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, n, q) for (start, n), q in best.items())


def kept_words(w, found):
    dropped = {i for start, n, q in found for i in range(start + q, start + n)}
    return [x for i, x in enumerate(w) if i not in dropped]


@pytest.mark.parametrize("length,copies", [(24, 3), (6, 2), (9, 3), (10, 4), (2, 2)])
def test_runs_match_a_search_of_every_period(length, copies):
    rng, seen = random.Random(length), 0
    for _ in range(150):
        docs = []
        for _ in range(rng.randint(1, 4)):
            w = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.choice([0, 1, 5, 30, 60, 90]))]
            for _ in range(rng.randint(0, 3) if len(w) > 5 else 0):
                a, p = rng.randrange(len(w)), rng.randint(1, 9)
                for i in range(a + p, min(len(w), a + rng.randint(5, 50))):
                    w[i] = w[i - p]
            docs.append(w)
        hashes = np.array([x for d in docs for x in d], np.uint64)
        got = runs.find_runs(hashes, np.repeat(np.arange(len(docs)), [len(d) for d in docs]), length, copies)
        want = [(i, *r) for i, d in enumerate(docs) for r in sorted(every_period(d, length, copies), key=lambda r: (r[0], r[2]))]
        assert [tuple(r) for r in got.tolist()] == want
        seen += len(want)
    assert seen > 20


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    line = " ".join(word() for _ in range(9))
    return [None, "", " \n\t ", "one", "na " * 40, "Na na " * 20, "start " + (line + "\n") * 5 + "end", line * 3,
            "a b c\x0bd " * 7000, (line + " x " + line + " y ") * 4, " ".join(word() for _ in range(300)),
            "ünï  çödé x " * 30, "ha " * 30 + line + " ha" * 30]


def test_texts_lose_only_what_repeats(spark, texts):
    rows = [(i, t, "mine", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4], (None, texts[4], None, None)],
                                 "doc_id long, text string, runs string, period int").repartition(3)
    got = runs.collapse_runs(docs).collect()
    assert len(got) == len(texts) + 2 and {"doc_id", "text", "runs", "period", "collapsed_text"} == set(got[0].asDict())
    for row in got:
        w = [x.decode() for x in (row.text or "").encode().split()]  # splits at the same six bytes
        want = every_period(w, 24, 3) if len(w) < 1000 else [(0, len(w), 4)]
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed_text == " ".join(kept_words(w, want))
    digests = {r.doc_id: r for r in runs.run_digests(docs).collect()}
    assert digests[0].n_runs == 0 and digests[0].start is None
    assert digests[0].collapsed_sha256 == digests[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert (digests[12].n_runs, digests[12].start, digests[12].period, digests[12].exponent_milli) == (2, 0, 1, 30000)
    assert digests[12].runs_sha256 == hashlib.sha256(b"0,30,1\n39,30,1\n").hexdigest()
    assert runs.collapse_runs(docs.limit(0)).count() == 0
