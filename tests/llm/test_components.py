"""Connected components against a plain union-find."""

import random

import pytest

from demand_engine.llm import components


def plain(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return sorted((x, root(x)) for x in parent)


rng = random.Random(1)


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(2000)],
    [(0, i) for i in range(1, 900)] + [(9000, i) for i in range(700, 1500)],
    [(rng.randrange(-900, 900), rng.randrange(-900, 900)) for _ in range(800)] + [(5, 5), (None, 3), (3, None), (7, 8), (7, 8)],
    [],
], ids=["chain", "hubs", "random", "none"])
@pytest.mark.parametrize("task_links", [40, components.TASK_LINKS])
def test_components_match_union_find(spark, monkeypatch, links, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    assert sorted(map(tuple, components.connected_components(table).collect())) == plain(links)
