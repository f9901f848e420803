"""Large groups of near copies in the near-duplicate join."""

from demand_engine.llm import jaccard_join


def test_near_copies_bring_few_links(spark, monkeypatch):
    """Most near copies share their smallest hashes and need no links of their own."""
    words, copies, links = [f"w{i}" for i in range(200)], 600, []

    def counted(table, components=jaccard_join.connected_components):
        links.append(table.count())
        return components(table)

    monkeypatch.setattr(jaccard_join, "connected_components", counted)
    texts = [(i, " ".join([*words[:i % 200], f"new{i}", *words[i % 200 + 1:]])) for i in range(copies)]
    docs = spark.createDataFrame([*texts, (copies, "some other text of few words")], "doc_id long, text string")
    got = jaccard_join.jaccard_groups(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [*((i, 0) for i in range(copies)), (copies, copies)]
    assert links[0] < 6 * copies, links


def test_links_of_near_copies_do_not_grow_with_the_partitions(spark, monkeypatch):
    """Copies that agree in many slices are linked about once, however many partitions a shuffle makes."""
    words, copies, links = [f"w{i}" for i in range(400)], 300, []

    def counted(table, components=jaccard_join.connected_components):
        links.append(table.count())
        return components(table)

    monkeypatch.setattr(jaccard_join, "connected_components", counted)
    # Every copy has eight words of its own; those that stand side by side in two copies make these similar.
    texts = [(i, " ".join(f"new{i}" if (w - i) % 50 == 0 else word for w, word in enumerate(words))) for i in range(copies)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        got = jaccard_join.jaccard_groups(spark.createDataFrame(texts, "doc_id long, text string"), threshold=0.7).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert [r.component_id for r in got] == [0] * copies
    assert links[0] < 2 * copies, links
