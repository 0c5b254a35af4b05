import random

from ledgerscope.llm.near_duplicates import components, least_matches, near_duplicates
from tests_llm_data import prose


def brute_components(texts, percent=85):
    """Component of each text by comparing the shingle sets of all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root, [len(s) for s in sets]


def test_components_equal_those_of_all_pairs(spark):
    rng, texts = random.Random(3), []
    for group in range(12):
        base = prose(group, rng.choice([4, 30, 120, 400])).split()
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want, sizes = brute_components(texts)
    for settings in ({}, {"block_rows": 3}):  # blocks of three cut the larger groups
        got = {r.doc_id: r for r in near_duplicates(docs, **settings).collect()}
        assert [got[i].component_id for i in range(len(texts))] == want
        assert [got[i].n_shingles for i in range(len(texts))] == sizes
        assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_odd_rows(spark, odd_docs, odd_texts):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == len(odd_texts) + 2
    got = {r.doc_id: r for r in rows}
    assert [got[i].component_id for i in range(7)] == [0, 1, 2, 3, 4, 5, 5]
    assert got[None].component_id is None and not got[None].kept
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(101, 100)], "child long, parent long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_pruning_keeps_pairs_at_the_threshold():
    least = least_matches(0.85, 1e-6)
    assert all(a <= b for a, b in zip(least, least[1:]))
    assert least[-1] < 0.85 * 125 and least[0] == 0
