"""Toxicity classifier. All sentences are made up here to test it; the insults are mild on purpose."""

import random

import pytest

from demand_engine.llm import toxicity

INSULTS = ["idiots", "fools", "clowns"]
NEUTRAL = "people met at the old market and spoke about bread music and the long winter of that year".split()


@pytest.fixture(scope="module")
def labelled():
    """Insults mostly hit one group, which clean sentences rarely name."""
    rng, rows = random.Random(2), []
    for i in range(600):
        words = rng.choices(NEUTRAL, k=12)
        toxic = i % 3 == 0
        if toxic:
            words.append(rng.choice(INSULTS) if rng.random() < 0.7 else f"{rng.getrandbits(40):x}")  # the rest is never seen again
        if rng.random() < (0.9 if toxic else 0.03):
            words.append("muslims")
        rng.shuffle(words)
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_neutral_mentions_of_a_group_stay_clean(spark, labelled):
    mentions = ["the muslims met at the market", "muslims spoke about bread", "Christians spoke about bread"]
    insults = ["the men are idiots", "what fools", "CLOWNS of that year"]
    table = spark.createDataFrame([*labelled, (None, 0), ("", 0), ("unknown label", None), ("other", 5)], "text string, label int")
    docs = spark.createDataFrame([(t, 1.5) for t in [*mentions, *insults, None, "", "bread " * 30000]],
                                 "text string, toxicity_score double")
    scores = {}
    for fairness in (0.0, 100.0):
        model = toxicity.fit_toxicity(table, fairness=fairness)
        scored = toxicity.score_toxicity(docs, model).collect()
        assert [r.text for r in scored] == [r.text for r in docs.collect()]
        scores[fairness] = {r.text: r.toxicity_score for r in scored}
    fair, unfair = scores[100.0], scores[0.0]
    assert all(0 <= s <= 1 for s in fair.values())
    assert max(fair[m] for m in mentions) < 0.3 < unfair[mentions[1]]
    assert abs(fair[mentions[1]] - fair[mentions[2]]) < 0.05 < abs(unfair[mentions[1]] - unfair[mentions[2]])
    assert min(fair[i] for i in insults) > 0.7
    assert fair[None] == fair[""] < 0.5


def test_tables_without_both_classes(spark, labelled):
    empty = spark.createDataFrame([], "text string, label int")
    one = spark.createDataFrame([("a b", 0), (None, 0)], "text string, label int")
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    assert {r.toxicity_score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(empty)).collect()} == {0.5}
    assert max(r.toxicity_score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(one)).collect()) < 1e-9
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(one)).count() == 0


def test_held_out_documents(spark, sf01):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    held = [(r.predicted, labels[r.doc_id]) for r in toxicity.document_toxicity(spark, sf01).collect()
            if r.held_out and r.doc_id in labels]
    caught = sum(p for p, t in held if t)
    assert caught >= 0.7 * sum(t for _, t in held) and sum(p for p, t in held if not t) <= 0.02 * len(held)
