"""Words and word shingles as 64-bit hashes, computed batch-wise inside tasks.

Words are maximal runs of characters other than space and the ASCII controls
tab to carriage return, which is how ``bytes.split()`` separates them.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from ledgerscope.workspace import run_folder

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """Word (bytes) to a stable 64-bit hash; emptied when ``limit`` words are held."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text with only A-Z lower-cased; none for a null text."""
    return text.encode().lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is a single run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i : i + n]
    return mixed(total)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from files that every executor can reach, so losing
    an executor never repeats the work before this point.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
