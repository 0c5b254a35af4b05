from ledgerscope.llm.decontamination import RADIUS, ItemIndex, benchmark_leaks
from tests_llm_data import prose

import numpy as np


def test_finds_planted_items_and_nothing_else(spark):
    items = [(i, prose(100 + i, 20 + 3 * i)) for i in range(12)] + [(12, "three little words"), (13, None), (14, " ")]
    docs, planted = [], set()
    for d in range(40):
        words = prose(d, 300).split()
        if d % 3 == 0:
            item, text = items[d % 13]
            at = (d * 37) % 250
            words[at:at] = text.upper().split() if d % 2 else text.split()
            planted.add((d, item))
        docs.append((d, " ".join(words)))
    changed = items[11][1].split()
    changed[25] = "other"  # one word of 53 leaves four fifths of the runs
    docs.append((99, prose(5, 50) + " " + " ".join(changed)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for slice_bytes in (8_000_000, 1000):
        found = benchmark_leaks(docs, benchmark, slice_bytes=slice_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in found} == planted | {(99, 11)}
        assert all(r.similarity == 1.0 for r in found if r.doc_id != 99)


def test_index_finds_every_fingerprint_within_the_radius():
    index = ItemIndex([(i, prose(i, 30)) for i in range(50)], 0.8)
    rng = np.random.default_rng(1)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 20), replace=False)) for _ in range(50)], np.uint64)
    prints = index.prints ^ flips
    want = {(i, j) for i in range(50) for j in range(50) if bin(int(prints[i] ^ index.prints[j])).count("1") <= RADIUS}
    assert set(zip(*(x.tolist() for x in index.within_radius(prints)))) == want


def test_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "one two"), (None, "one"), (2, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_leaks(odd_docs, items).collect()] == [(4, 1)]
    assert benchmark_leaks(odd_docs, items.limit(0)).count() == 0
    assert benchmark_leaks(odd_docs.limit(0), items).count() == 0
