"""Find benchmark items inside documents by SimHash windows.

A window as long as an item slides over the text word by word. Its 64-bit
SimHash is looked up in a multi-index of the items' fingerprints: the
fingerprint is cut into four blocks, and two fingerprints within ``RADIUS`` bits
differ by at most two bits in some block, so probing each block's table of keys
with up to two flipped bits finds every item within the radius. Candidates are
verified by the exact weighted similarity of their five-word shingles.

Only windows that can still verify are fingerprinted: the similarity bound asks
for a share of five-word runs that occur somewhere in the benchmark, and a
running count of such runs rules the other windows out without loss.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.texts import SHINGLE_WORDS, WordHashes, lower_words, shingles

BLOCKS, BLOCK_BITS, FLIPS = 4, 16, 2
RADIUS = BLOCKS * (FLIPS + 1) - 1
_FLIPPED = np.array(
    [sum(1 << b for b in c) for n in range(FLIPS + 1) for c in combinations(range(BLOCK_BITS), n)], np.uint64
)


def simhashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` words from each start: the majority of every bit."""
    bits = np.unpackbits(words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.zeros((len(words) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=ones[1:])
    major = 2 * (ones[starts + size] - ones[starts]) > size
    return np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared occurrences over all occurrences: sum of minima over sum of maxima."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class ItemIndex:
    """Fingerprints, shingle counts and block tables of one slice of the benchmark."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        hashes, self.similarity = WordHashes(), similarity
        words = [(i, hashes.of(lower_words(t))) for i, t in items]
        words = [(i, w) for i, w in words if len(w)]
        self.ids = [i for i, _ in words]
        self.lengths = np.array([len(w) for _, w in words], np.int64)
        self.sizes = sorted(set(self.lengths.tolist()))
        self.counts = [Counter(shingles(w).tolist()) for _, w in words]
        self.known = {
            k: np.unique(np.concatenate([shingles(w) for _, w in words if min(len(w), SHINGLE_WORDS) == k]))
            for k in {min(n, SHINGLE_WORDS) for n in self.sizes}
        }
        self.maybe = {k: np.bincount((v >> np.uint64(42)).astype(np.int64), minlength=1 << 22) > 0 for k, v in self.known.items()}
        prints = [simhashes(w, np.zeros(1, np.int64), len(w)) for _, w in words]
        self.prints = np.concatenate(prints) if prints else np.zeros(0, np.uint64)
        self.tables = []
        for b in range(BLOCKS):
            keys = (self._block(self.prints, b)[:, None] ^ _FLIPPED[None, :]).astype(np.int64)
            order = np.argsort(keys, axis=None, kind="stable")
            firsts = np.searchsorted(keys.ravel()[order], np.arange((1 << BLOCK_BITS) + 1))
            self.tables.append((firsts, order // len(_FLIPPED)))

    @staticmethod
    def _block(prints: np.ndarray, b: int) -> np.ndarray:
        return (prints >> np.uint64(b * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (position in ``prints``, item) whose fingerprints differ in at most RADIUS bits."""
        found = []
        for b, (firsts, items) in enumerate(self.tables):
            keys = self._block(prints, b).astype(np.int64)
            n = firsts[keys + 1] - firsts[keys]
            at = np.repeat(np.arange(len(prints)), n)
            offset = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
            found.append(at * len(self.ids) + items[firsts[keys][at] + offset])
        pairs = np.unique(np.concatenate(found))
        at, item = pairs // len(self.ids), pairs % len(self.ids)
        near = np.bitwise_count(prints[at] ^ self.prints[item]) <= RADIUS
        return at[near], item[near]

    def _hits(self, words: np.ndarray, k: int) -> np.ndarray:
        runs = shingles(words, k)
        hit = self.maybe[k][(runs >> np.uint64(42)).astype(np.int64)]
        places = np.searchsorted(self.known[k][:-1], runs[hit])
        hit[hit] = self.known[k][places] == runs[hit]
        return hit

    def search(self, words: np.ndarray) -> list[tuple[int, int, int, float]]:
        """The best window of every item found: (item id, first word, words, similarity)."""
        near: dict[int, list[tuple[int, int]]] = {}
        running = {
            k: np.concatenate([[0], np.cumsum(hit)])
            for k in self.known if len(words) >= k and (hit := self._hits(words, k)).any()
        }
        for size in self.sizes:
            k = min(size, SHINGLE_WORDS)
            if k not in running or size > len(words):
                continue
            runs = size - k + 1
            seen = running[k][runs:] - running[k][:-runs]
            starts = np.flatnonzero(seen >= max(1, ceil(self.similarity * runs - 1e-9)))
            # Windows far apart are fingerprinted apart, so the text between them costs nothing.
            for group in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1) if len(starts) else ():
                low = int(group[0])
                at, items = self.within_radius(simhashes(words[low : int(group[-1]) + size], group - low, size))
                for start, item in zip(group[at].tolist(), items.tolist()):
                    if min(int(self.lengths[item]), SHINGLE_WORDS) == k:
                        near.setdefault(item, []).append((start, size))
        return [(self.ids[item], *found) for item, windows in sorted(near.items()) if (found := self._best(words, item, windows))]

    def _best(self, words: np.ndarray, item: int, windows: list[tuple[int, int]]) -> tuple[int, int, float] | None:
        """The most similar window, verified from the item's own length outwards."""
        length, best, found = int(self.lengths[item]), 0.0, None
        less = min(length, SHINGLE_WORDS) - 1
        for start, size in sorted(windows, key=lambda w: (abs(w[1] - length), w)):
            bound = (min(size, length) - less) / (max(size, length) - less)
            if bound <= best:
                continue
            alike = weighted_similarity(Counter(shingles(words[start : start + size]).tolist()), self.counts[item])
            if alike >= self.similarity and alike > best:
                best, found = alike, (start, size, alike)
        return found


def _search(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [
                (doc, *match)
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for match in index.search(hashes.of(lower_words(text)))
            ]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            names = ["doc_id", "item_id", "first_word", "n_words", "similarity"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, slice_bytes: int = 8_000_000) -> DataFrame:
    """One row per document and benchmark item that it contains, with the best window.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A benchmark of
    more than ``slice_bytes`` of text is worked through in slices of about that
    size, so what a task holds stays bounded; every slice sees every document.
    Items shorter than five words are found as their whole word sequence. Texts
    and items without words match nothing; repeated documents give repeated
    rows; items equal in text are all reported. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null and item_id is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = max(1, ceil(total / slice_bytes))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("text is not null")
    found = []
    for i in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == i)
        index = ItemIndex(sorted((r.item_id, r.text) for r in part.collect()), similarity)
        found.append(texts.mapInArrow(
            _search(index), "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"))
    return reduce(DataFrame.unionAll, found)
