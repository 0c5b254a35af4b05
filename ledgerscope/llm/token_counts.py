"""Token counts of whole texts without keeping any token.

Texts are cut where the tokenizer always starts anew, so the counts of the
pieces add up to the count of the text however long it is. Each distinct piece
is encoded once per worker, in batches balanced by bytes, and only its length is
kept. Texts in which a cut could change the result are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# A word with the one space before it, or a run of white space up to that space.
_PIECE = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# White space for Python but not for the tokenizer's pattern.
_ODD = re.compile("[\x1c-\x1f]")


def byte_batches(pieces: list[str], most: int) -> Iterator[list[str]]:
    """Consecutive pieces of about ``most`` characters a batch; a longer one stands alone."""
    batch, size = [], 0
    for piece in pieces:
        if batch and size + len(piece) > most:
            yield batch
            batch, size = [], 0
        batch.append(piece)
        size += len(piece)
    if batch:
        yield batch


class LengthCounter:
    """Counts tokens as the tokenizers library gives them for a byte-level file."""

    def __init__(self, tokenizer_json: str, batch_chars: int = 200_000, keep: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens") or []]
        self.batch_chars, self.keep, self.lengths = batch_chars, keep, {}

    def pieces(self, text: str) -> list[str]:
        if _ODD.search(text) or any(s in text for s in self.special):
            return [text]
        return _PIECE.findall(text)

    def count(self, texts: list[str | None]) -> list[int]:
        split = [self.pieces(t) if t else [] for t in texts]
        if len(self.lengths) > self.keep:
            self.lengths.clear()
        new = set().union(*split).difference(self.lengths)
        for batch in byte_batches(sorted(new, key=len), self.batch_chars):
            codes = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.lengths.update(zip(batch, map(len, codes)))
        length = self.lengths.__getitem__
        return [sum(map(length, p)) for p in split]


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> LengthCounter:
    """Kept by a worker from task to task."""
    return LengthCounter(tokenizer_json)


def _count(tokenizer_json: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                n = pa.array(counter.count(part.column("text").to_pylist()), pa.int64())
                size = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), size, n, pc.greater(n, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"]
                )

    return run


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) per row of ``docs``.

    ``tokenizer_json`` is the content of a byte-level tokenizer file whose split
    pattern keeps one space with the word after it. Null and empty texts have no
    bytes and no tokens; repeated rows are counted each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return docs.mapInArrow(_count(tokenizer_json, limit), "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
