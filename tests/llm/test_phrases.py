"""Collocations against plain counting. All texts are made up here."""

import collections
import random
import re

import pytest

from demand_engine.llm import phrases


def plain(docs, longest, least, share):
    n, f = collections.Counter(), collections.Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            for i in range(len(w)):
                for k in range(1, min(longest, len(w) - i) + 1):
                    f[lang, tuple(w[i:i + k])] += 1
    found = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
    out = {}
    for (lang, p), a in found.items():
        if any(l == lang and len(q) > len(p) and 100 * b >= share * a and inside(p, q) for (l, q), b in found.items()):
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out[lang, " ".join(p)] = (a, f[lang, p[:k]], f[lang, p[k:]], n[lang], score)
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    vocabulary = ["the", "of", "The", "new", "york", "city", "Ünï", "x y", "d'or"]
    fixed = ["new york city hall", "one two three four five six seven"]
    out = [(None, "en"), ("", None), (" \t.,;\n", "en"), ("New York", None), ("of the. of the", "und")]
    for _ in range(300):
        words = [rng.choice(vocabulary + fixed) + rng.choice(["", "", "", ",", "\n", " \t"]) for _ in range(rng.randint(1, 40))]
        out.append((" ".join(words), rng.choice(["en", "de", None])))
    return out


@pytest.mark.parametrize("longest,least,share", [(5, 20, 100), (3, 5, 80), (2, 1, 100)])
def test_collocations_match_plain_counting(spark, docs, longest, least, share):
    table = spark.createDataFrame([(t, l, 1, "x") for t, l in docs], "text string, lang string, n int, phrase string").repartition(5)
    got = phrases.collocations(table, longest, least, share).collect()
    want = plain(docs, longest, least, share)
    assert len(got) == len(want) > 5
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in got} == want
    assert phrases.collocations(table.limit(0), longest, least, share).count() == 0
