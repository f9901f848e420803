"""Corpus operators against brute-force versions on small tables with odd rows. All texts are made up here."""

import collections
import hashlib
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from demand_engine.llm import (decontamination, jaccard_join, knn, language_model, licenses, merging, mixture, quality,
                               suffix_dedup, token_counts, url_filter)
from demand_engine.llm.texts import chunks, word_hashes

SCHEMA = "doc_id long, text string, source string, node int, key string"  # two columns that clash with inner names


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, n) for n in (200, 400, 90, 3000)]
    near = base[0].split()
    near[50] = "CHANGED"
    passage = prose(rng, 80)
    out = [*base, base[1], " ".join(near), base[0].upper(), None, "", "  \n", "one", "One", "two words", "ünï çödé " * 60,
           "a" * 3000, prose(rng, 60) + passage + prose(rng, 50), passage + prose(rng, 30), passage, "x\ty\nz w v"]
    for i in range(12):  # a chain of small changes, and very similar texts around one of them
        near[i * 9] = f"word{i}"
        out.append(" ".join(near))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("b", "a", None)[i % 3], i, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(3)  # one row comes twice


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_merge_keeps_order_and_shared_lengths():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(6)]
    out = list(merging.merge_runs([merging.decode_run(*merging.encode_run(r)) for r in runs]))
    assert [s for _, s, _ in out] == sorted(sum(runs, []))
    assert all(merging.shared_prefix(a[1], b[1]) == b[2] for a, b in zip(out, out[1:]))
    assert list(merging.merge_runs([])) == []


@pytest.mark.parametrize("length", [400, 200])
def test_repeated_strings_are_removed_exactly(docs, texts, no_docs, length):
    raw = [(t or "").encode() for t in texts] + [(texts[1] or "").encode()]
    starts = collections.Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    want = {}
    for i, r in enumerate(raw[:-1]):
        gone = np.zeros(len(r) + 1, bool)
        for j in range(len(r) - length + 1):
            if starts[r[j:j + length]] > 1:
                gone[j:j + length] = True
        kept = bytes(b for b, g in zip(r, gone) if not g)
        want[i] = (len(r), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()),
                   hashlib.sha256(kept).hexdigest())
    got = suffix_dedup.remove_repeats(docs, length).collect()
    assert len(got) == len(raw) and sum(r.n_removed > 0 for r in got) > 5
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert suffix_dedup.remove_repeats(no_docs, length).count() == 0


@pytest.mark.parametrize("n,threshold", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_near_duplicate_groups_match_all_pairs(docs, texts, no_docs, n, threshold):
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()} for w in words]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b) - 1e-9:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = jaccard_join.jaccard_groups(docs, n, threshold).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.jaccard_groups(no_docs, n, threshold).count() == 0


def test_blocks_of_a_large_group_meet(docs, monkeypatch):
    want = sorted(jaccard_join.jaccard_groups(docs, 3, 0.9).collect())
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 500)
    assert sorted(jaccard_join.jaccard_groups(docs, 3, 0.9).collect()) == want


def test_language_model(docs, texts, no_docs):
    held_out = F.col("doc_id") % 4 == 1
    got = {r.doc_id: r for r in language_model.score_texts(docs, held_out).collect()}
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = collections.Counter(w for i, ws in words.items() if i % 4 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in words.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in ws))
        assert got[i].score < 0
    assert language_model.score_texts(no_docs, held_out).count() == 0


def test_scores_do_not_depend_on_how_many_words_a_task_holds(docs, monkeypatch):
    held_out = F.col("doc_id") % 4 == 1
    score = lambda: {r.doc_id: (r.n_known, r.base_score, r.score) for r in language_model.score_texts(docs, held_out).collect()}
    want = score()
    for most in (40, 0):
        monkeypatch.setattr(language_model, "MOST_WORDS", most)
        got = score()
        assert got.keys() == want.keys() and all(got[i] == pytest.approx(want[i], rel=1e-5) for i in want)


@pytest.mark.parametrize("partitions, spread_above", [(2, .25), (11, .25), (11, 100)])
def test_scores_are_those_of_a_plain_backoff_model(spark, monkeypatch, partitions, spread_above):
    monkeypatch.setattr(language_model, "SPREAD_ABOVE", spread_above)
    rng = random.Random(12)
    words = [prose(rng, 1) for _ in range(60)]
    texts = [" ".join(words[min(int(rng.expovariate(.1)), 59)] for _ in range(rng.randint(0, 60))) for _ in range(80)]
    tokens = [[None, *t.split(), "</s>"] for t in texts]  # None stands before the first word
    train = [t for i, t in enumerate(tokens) if i % 4 != 1]
    single = collections.Counter(w for t in train for w in t[1:])
    pairs = collections.Counter(p for t in train for p in zip(t, t[1:]))
    after = collections.defaultdict(dict)
    for (a, b), c in pairs.items():
        after[a][b] = c

    def factors(counts):
        times = collections.Counter(counts.values())
        return language_model.discounts(np.array([times[i] for i in range(1, language_model.MOST_DISCOUNTED + 2)]))

    def shares(counts, d):
        total = sum(counts.values())
        share = {w: d[min(c, language_model.MOST_DISCOUNTED + 1)] * c / total for w, c in counts.items()}
        used = sum(share.values())
        free = max(1 - used, .5 / (total + 1))
        return {w: s * (1 - free) / used for w, s in share.items()}, free

    own, new_word = shares(single, factors(single))
    by_context = {a: shares(counts, factors(pairs)) for a, counts in after.items()}

    def chance(a, b):
        if a not in by_context:
            return own.get(b, new_word)
        share, free = by_context[a]
        return share[b] if b in share else own.get(b, new_word) * free / (1 - sum(own[w] for w in share))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 4 == 1).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for i, t in enumerate(tokens):
        assert got[i] == pytest.approx(sum(math.log10(chance(*p)) for p in zip(t, t[1:])), rel=1e-5)


def test_backoff_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    own = np.array([.4, .3, .1, .1, .05, .05])  # the last word is never seen
    word = np.minimum(rng.geometric(.4, 300) - 1, 4)
    context = rng.integers(0, 3, 300)
    every = np.repeat(np.arange(4), 6), np.tile(np.arange(6), 4)  # context 3 is new
    scores = language_model.pair_scores(np.r_[context, every[0]], np.r_[word, every[1]],
                                        np.r_[np.ones(300, bool), np.zeros(24, bool)], own[np.r_[word, every[1]]],
                                        np.array([0, .4, .6, .7, .8, .9, 1]))
    assert (10 ** scores[300:]).reshape(4, 6).sum(1) == pytest.approx(np.ones(4))


def test_mix_reaches_its_targets(spark, no_docs):
    rows = [(i, ("a", "b", "c", None)[min(i % 7, 3)], i % 11) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixture.fair_mix(docs).collect()
    assert len(got) == 4000 and {r.copies for r in got} <= {0, 1, 2, 3}
    assert sorted(got, key=str) == sorted(mixture.fair_mix(docs.repartition(7)).collect(), key=str)
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 25 for s in size)
    capped = {r.source: r.target for r in mixture.source_targets(docs, (9, 1, 1, 1)).collect()}
    assert capped["a"] == 3 * size["a"]  # its weight asks for more than three times its words
    assert capped["b"] == capped[None] == pytest.approx((sum(size.values()) - capped["a"]) / 3)
    clash = docs.withColumns({c: F.lit("old") for c in ("target", "source_size", "copies")})
    assert sorted(mixture.fair_mix(clash).select(*mixture.fair_mix(docs).columns).collect(), key=str) == sorted(got, key=str)
    assert mixture.fair_mix(no_docs.withColumn("size", F.lit(1))).count() == 0
    assert mixture.fair_mix(docs.withColumn("size", F.lit(0))).where("copies > 0").count() == 0


def test_benchmark_items_are_found_with_edits(spark, docs, no_docs):
    rng = random.Random(5)
    items = [prose(rng, 40) for _ in range(6)]
    changed = items[1].replace("a", "e", 5).upper().replace(" ", ", ", 9)
    rows = [(1, prose(rng, 90) + " " + items[0] + "! " + prose(rng, 9)), (2, changed), (3, prose(rng, 300)), (4, None),
            (5, ""), (6, items[2][:100]), (7, items[3] + " " + items[4]), (7, items[3] + " " + items[4])]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "short"), (0, items[0])], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(texts, bench).collect())
    assert got == [(1, 0), (2, 1), (7, 3), (7, 3), (7, 4), (7, 4)]
    assert sorted(r.doc_id for r in decontamination.drop_leaked(texts, bench).collect()) == [3, 4, 5, 6]
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == decontamination.find_leaks(no_docs, bench).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = [(1, "What is the capital of Peru?"), (2, "the capital"), (3, "Peru"), (4, "?!"), (5, ""), (6, "peru"), (7, "a" * 20)]
    rows = [(1, "He asked: what is the CAPITAL of Peru"), (2, "the capitals of Peruvians"), (3, "peru"), (4, "the"), (5, "capital"),
            (6, "the, capital"), (7, None), (8, "a" * 21)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted(map(tuple, decontamination.find_leaks(docs, bench).collect()))
    assert got == [(1, 1, 0), (1, 2, 0), (1, 3, 0), (1, 6, 0), (3, 3, 0), (3, 6, 0), (6, 2, 0)]


@pytest.mark.parametrize("most", [1 << 22, 50])
def test_benchmark_matches_are_those_of_plain_edit_distance(monkeypatch, most):
    monkeypatch.setattr(decontamination, "MOST_SHARED", most)
    rng = random.Random(21)

    def plain_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    items = [prose(rng, n) for n in (8, 15, 25, 40)] + ["ab " * 30, "a" * 60]
    texts = ["a" * 300, "ab " * 80, "", "b"]
    for item in items:
        for edits in (0, 2, 4, 8, 16, 30):
            t = list(item)
            for _ in range(edits):
                at = rng.randrange(len(t))
                t[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "yz"])
            texts.append(rng.choice(["", prose(rng, 12) + " "]) + "".join(t) + rng.choice(["", " " + prose(rng, 12)]))
    index = decontamination.ItemIndex.of(list(enumerate(items)))
    want = []
    for r, text in enumerate(texts):
        text = " ".join(text.split())
        for i, item in enumerate(index.items):
            edits = plain_edits(item.decode(), text)
            if edits <= index.budget[i]:
                want.append((r, i, edits))
    got = decontamination.matches(pa.array(texts), index)
    assert [m[:2] for m in got] == [m[:2] for m in want] and len(want) > 15
    assert all(g[2] >= w[2] for g, w in zip(got, want)) and sum(g != w for g, w in zip(got, want)) <= len(want) // 10


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, .3, 8).tolist()) for i in range(300)]
    rows += [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, rows[0][1]), (304, rows[0][1]), (350, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, e array<float>")
    table = table.select("vec_id", knn.integer_vector(F.col("e")).alias("vector"))
    vectors = {r.vec_id: r.vector for r in table.where("vector is not null").collect()}
    want = []
    for q in (i for i in vectors if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], x)), i) for i, x in vectors.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, knn.top_products(table, F.col("vec_id") % 50 == 0).collect())) == sorted(want)
    assert knn.top_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_top_products_with_repeated_ids(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-99, 99, 8).tolist()) for i in range(200)]
    rows += rows[::25] * 7 + [(i, rng.integers(-99, 99, 8).tolist()) for i in (0, 3, 50, 50, 77)]
    best = collections.defaultdict(dict)
    for q, a in rows:
        for i, b in rows if q % 50 == 0 else ():
            if i != q:
                best[q][i] = max(best[q].get(i, -10 ** 9), sum(x * y for x, y in zip(a, b)))
    want = [(q, rank, i, -s) for q, found in best.items()
            for rank, (s, i) in enumerate(sorted((-s, i) for i, s in found.items())[:5], 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert sorted(map(tuple, knn.top_products(table, F.col("vec_id") % 50 == 0).collect())) == sorted(want)


def test_token_counts_are_those_of_the_best_segmentation(docs, texts, no_docs):
    pieces = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -3.0, "a": -3.0, "▁ab": -4.0, "cd": -2.0, "c": -5.0}

    def slow(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] - 15.0 * size, best[end - 1][1] + size)]
            options += [(best[s][0] + pieces[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in pieces]
            best.append(max(options, key=lambda x: x[0]))
        return best[-1][1]

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, pieces).collect()}
    for i, t in enumerate(texts):
        words = [w.decode() for w in (t or "").encode().split()]
        assert got[i] == (len(words), sum(slow("▁" + w) for w in words))
    assert token_counts.count_tokens(no_docs, pieces).count() == 0


def test_license_notices(spark, no_docs):
    rows = [(1, "Some words.\nreleased under the MIT license\nmore words"), (2, "The license of this text is unknown."),
            (3, "This work is licensed under the\nGNU General Public License, version 3."), (4, None), (5, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (3, "GPL-3.0")]
    assert licenses.scan_licenses(no_docs).count() == 0


def test_license_texts_and_headers_are_found_inside_other_text(spark):
    rng = random.Random(6)
    header = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} "
              "Public License as\n# published by the Free Software Foundation, either version 3 of the\n# License, or (at your "
              "option) any later version.\n#\n# This program is distributed in the hope that it will be useful.")
    full = [(name, text) for name, text in licenses.standard_notices() if len(text) > 600]
    named = [("CC-BY-4.0", "All texts are licensed under CC BY 4.0. Ask us."), ("MIT", "Licensed under the MIT License."),
             ("GPL-3.0", header.format("General")), ("AGPL-3.0", header.format("Affero General")), *full]
    assert {"AGPL-3.0", "GPL-3.0", "MIT", "ISC", "BSD-2-Clause"} <= {name for name, _ in named}
    rows = [(i, f"{prose(rng, 60)} {text} {prose(rng, 60)}") for i, (_, text) in enumerate(named)]
    rows.append((len(rows), f"{named[0][1]} {prose(rng, 9)}\n{named[1][1]}"))
    got = collections.defaultdict(set)
    for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got[r.doc_id].add(r.license)
        assert rows[r.doc_id][1].encode()[r.start:].startswith(r.passage.encode())
    assert dict(got) == {**{i: {name} for i, (name, _) in enumerate(named)}, len(named): {"CC-BY-4.0", "MIT"}}


def test_url_rules_and_model(spark):
    urls = {"http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://x.org/y#z": ("x.org", "/y", "org/", "allow"), "http://shop.com/de/": ("shop.com", "/de/", "com/de/", "block"),
            "http://best-casino-bets.net/en/5": ("best-casino-bets.net", "/en/5", None, "block"),
            "http://www.gardening.net/en/5": ("www.gardening.net", "/en/5", None, "allow"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, model).collect()}
    assert got == urls
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0


def test_quality_on_held_out_texts(spark, docs, no_docs):
    rng = random.Random(8)
    rows = [(prose(rng, 80) + "." if i % 3 else prose(rng, 80).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(600)]
    model = quality.fit_quality(spark.createDataFrame([*rows[:400], ("x", None), (None, 1)], "text string, label int"))
    got = quality.score_quality(spark.createDataFrame(rows[400:], "text string, label int"), model).collect()
    assert np.mean([(r.quality_score >= .5) == r.label for r in got]) > .95
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.score_quality(no_docs, quality.fit_quality(no_docs.withColumn("label", F.lit(1)))).count() == 0


def test_documents_with_equal_or_missing_ids_stay_apart(spark, tmp_path):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 50) for _ in range(4))
    rows = [(1, a, "x"), (1, b, "x"), (1, b, "x"), (2, b + " more", "x"), (None, c, "x"), (None, d, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    want = sorted([(1, a), (1, b), (None, c), (None, d)], key=str)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == want
    mixed = corpus_pipeline.mix_sources(spark, kept, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text) for r in mixed), key=str) == want and {r.copies for r in mixed} == {1}


def test_pipeline_stages_keep_the_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(300)
    docs = docs.union(docs.limit(5))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    mixed = corpus_pipeline.mix_sources(spark, docs, odd_dir)
    assert mixed.where("copies not between 1 and 3").count() == 0


def test_fingerprints_need_little_memory_at_once():
    letters = np.random.default_rng(1).integers(97, 123, 4_000_000, dtype=np.uint8).tobytes().decode()
    column = pa.array([letters[i:i + 2000] for i in range(0, len(letters), 2000)])  # made up for the test
    tracemalloc.start()
    for _, data, offsets in chunks(column):
        suffix_dedup.sampling_points(data, offsets, 200)
        word_hashes(data, offsets[:-1], offsets[1:], lower=False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
