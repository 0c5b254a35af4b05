import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from tests_llm_data import prose

from ledgerscope.llm.katz import DISCOUNTED, discounts, katz_scores


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def held(i):
    return zlib.crc32(str(i).encode()) % 7 == 2


@pytest.fixture(scope="module")
def rows():
    # Every sentence comes from a few phrases, so that pairs of words carry information.
    phrases = [prose(i, 12) for i in range(40)]
    return [(i, " ".join(phrases[(i * k + k * k) % 40] for k in range(1, 9)) + f" only{i} here{i % 90}") for i in range(300)]


def plain_model(texts):
    """P(w | v) as a function of two words, with one dictionary per context."""
    words = Counter(t for text in texts for t in tokens(text))
    pairs = defaultdict(Counter)
    for text in texts:
        own = tokens(text)
        for v, w in zip(["begin", *own], own):
            pairs[v][w] += 1
    total, types = sum(words.values()), len(words)
    total, types = sum(words.values()), len(words)

    def single(w):
        return (words[w] + 1) / (total + types + 1)

    times = Counter(n for after in pairs.values() for n in after.values())
    ratios = discounts([times[r] for r in range(1, DISCOUNTED + 2)])

    def chance(v, w):
        after = pairs.get(v)
        if not after:
            return single(w)
        kept = {x: n * (ratios[n] if n <= DISCOUNTED else 1) for x, n in after.items()}
        mass = max(sum(after.values()), sum(kept.values()) + 0.5)
        if w in after:
            return kept[w] / mass
        return (1 - sum(kept.values()) / mass) / (1 - sum(map(single, after))) * single(w)

    return words, total, types, pairs, chance


@pytest.mark.parametrize("most", [100_000, 60])
def test_scores_equal_a_plain_model(spark, rows, most):
    words, total, types, pairs, chance = plain_model([text for i, text in rows if not held(i)])
    for v in [*list(pairs)[:20], b"unknown"]:
        # All known words and one unknown word.
        assert abs(sum(chance(v, w) for w in [*words, b"unknown"]) - 1) < 1e-9
    got = {r.doc_id: r for r in katz_scores(spark.createDataFrame(rows, "doc_id long, text string"), frequent=most).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        own, r = tokens(text), got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(i), len(own), sum(t in words for t in own), total)
        assert abs(r.base_score - sum(log10((words[t] + 1) / (total + types + 1)) for t in own)) < 1e-6
        assert abs(r.score - sum(log10(chance(v, w)) for v, w in zip(["begin", *own], own))) < 1e-6
    unseen = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_discounts_follow_good_turing():
    times = [1000, 300, 150, 90, 60, 40]
    rest = 6 * 40 / 1000
    assert abs(discounts(times)[1] - (2 * 300 / 1000 - rest) / (1 - rest)) < 1e-12
    assert discounts([0])[1] == 0.5


def test_odd_rows(spark, odd_docs, odd_texts):
    got = katz_scores(odd_docs).collect()
    assert len(got) == len(odd_texts) + 2
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)
    assert {r.doc_id: r.n_tokens for r in got if r.doc_id is not None} == {i: len(tokens(t)) for i, t in enumerate(odd_texts)}
    assert katz_scores(odd_docs.limit(0)).count() == 0
