"""Token ids of a corpus in keyed binary shards.

A token folder holds one row per shard: the raw ids of consecutive documents in
ascending doc_id order, and an index that finds a document's ids in constant
time. The index is a minimal perfect hash over the shard's document keys. It
maps a key to a slot, and the slot holds the document's offset and a stored
fingerprint, which tells foreign keys apart. Shards are written by Spark, so any
storage it can reach will do and lost tasks are simply run again.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerscope.llm.texts import mixed, stored

SHARD_SCHEMA = (
    "part int, shard int, first_id bigint, n_tokens bigint, before bigint, width int, payload binary, "
    "keys binary, levels array<int>, bits binary, offsets binary, prints binary"
)
_SPACE = 2  # bits per key on each level of the hash
_MARKS = frozenset((b".", b",", b";", b":", b"!", b"?"))


class KeyIndex:
    """Minimal perfect hash from distinct 64-bit keys to slots 0..n-1.

    Each level hashes the keys that are left into a bit array and keeps those
    that are alone on their bit; a key's slot is the rank of its bit.
    """

    def __init__(self, levels: list[int], bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.ranks = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys ^ mixed(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, arrays, left = [], [], keys
        while len(left):
            size = max(2, _SPACE * len(left))
            places = cls._places(left, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(size)
            arrays.append(alone)
            left = left[~alone[places]]
        return cls(levels, np.concatenate(arrays) if arrays else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; -1 or any slot for a key that was not indexed."""
        out, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            places = base + self._places(keys[left], level, size)
            hit = self.bits[places]
            out[left[hit]] = self.ranks[places[hit]]
            left, base = left[~hit], base + size
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys + np.uint64(0x51)) >> np.uint64(32)).astype("<u4")


class TokenShard:
    """Keyed access to the ids in one row of a token folder."""

    def __init__(self, row: dict):
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["levels"])).astype(bool)
        self.index = KeyIndex(row["levels"], bits)
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.offsets = np.frombuffer(row["offsets"], "<i8").reshape(-1, 2)
        self.prints = np.frombuffer(row["prints"], "<u4")
        self.ids = np.frombuffer(row["payload"], f"<u{row['width']}")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First position and length in ``ids`` for each key; length -1 where it is absent."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        slots = self.index.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == fingerprints(keys[known])
        found = np.where(known[:, None], self.offsets[np.where(known, slots, 0)], [0, -1])
        return found[:, 0], found[:, 1]

    def get(self, key: int) -> np.ndarray | None:
        start, n = (int(x[0]) for x in self.find(np.array([key])))
        return None if n < 0 else self.ids[start : start + n]


class WordEncoder:
    """Ids of whole texts from a tokenizer that drops white space between words.

    As no token crosses white space, distinct words are encoded once by the
    library and joined, and so are a word's letters and a mark that ends it.
    Texts that hold a special token's string go through the library whole.
    """

    def __init__(self, tokenizer_json: str, keep: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.keep, self.known = keep, {}
        upper, lower, apart, joined = (self.tokenizer.encode(t).ids for t in ("ABC", "abc", "abc ,", "abc,"))
        self.folded, self.marked = upper == lower, apart == joined

    def _packed(self, codes) -> bytes:
        return array("H" if self.width == 2 else "I", codes.ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > self.keep:
            self.known.clear()
        fold = bytes.lower if self.folded else bytes
        split = [[] if not t or any(s in t for s in self.special) else fold(t.encode()).split() for t in texts]
        new = set().union(*split).difference(self.known)
        ends = {w for w in new if w[-1:] in _MARKS and w[-2:-1].isalpha()} if self.marked else set()
        new = list((new - ends | {w[:-1] for w in ends} | {w[-1:] for w in ends}).difference(self.known))
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            codes = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update(zip(part, map(self._packed, codes)))
        self.known.update([(w, self.known[w[:-1]] + self.known[w[-1:]]) for w in ends])
        ids = self.known.__getitem__
        return [
            b"".join(map(ids, words)) if words or not text
            else self._packed(self.tokenizer.encode(text, add_special_tokens=False))
            for text, words in zip(texts, split)
        ]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """Kept by a worker from task to task."""
    return WordEncoder(tokenizer_json)


def shard_row(part: int, shard: int, before: int, width: int, keys: list[int], payloads: list[bytes]) -> dict:
    """One shard: payloads of distinct keys, in the given order, with their index."""
    lengths = np.array([len(p) // width for p in payloads], np.int64)
    own = np.array(keys, np.int64).view(np.uint64)
    index = KeyIndex.build(own)
    slots = index.slots(own)
    offsets, prints = np.empty((len(keys), 2), "<i8"), np.empty(len(keys), "<u4")
    offsets[slots] = np.stack([np.cumsum(lengths) - lengths, lengths], axis=1)
    prints[slots] = fingerprints(own)
    return {
        "part": part, "shard": shard, "first_id": keys[0], "n_tokens": int(lengths.sum()), "before": before,
        "width": width, "payload": b"".join(payloads), "keys": own.tobytes(), "levels": index.levels,
        "bits": np.packbits(index.bits).tobytes(), "offsets": offsets.tobytes(), "prints": prints.tobytes(),
    }


def _shards(tokenizer_json: str, end_id: int, shard_bytes: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        shard = before = size = part = 0
        keys, payloads = [], []

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([shard_row(part, shard, before, encoder.width, keys, payloads)], schema)

        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = batch.slice(start, 200)
                part = rows.column("part")[0].as_py()
                for key, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text").to_pylist())):
                    if keys and (size + len(ids) > shard_bytes or key == keys[-1]):
                        yield full()
                        shard, before = shard + 1, before + size // encoder.width
                        keys, payloads, size = [], [], 0
                    keys.append(key)
                    payloads.append(ids + end)
                    size += len(ids) + len(end)
        if keys:
            yield full()

    return run


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int = 1, shard_bytes: int = 8_000_000) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into a new token folder and return its rows.

    Shards follow each other in ascending doc_id order by (part, shard); each
    document's ids end with ``end_id``. A null text has only the end id. A
    repeated doc_id opens a new shard, so that both copies stay and keys within a
    shard are distinct. Rows without doc_id have no key and are left out. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
        .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    schema = spark.createDataFrame([], SHARD_SCHEMA).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    return stored(ordered.mapInArrow(_shards(tokenizer_json, end_id, shard_bytes, to_arrow_schema(schema)), SHARD_SCHEMA), "tokens")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = TokenShard(row)
            starts, lengths = shard.find(shard.keys)
            wide = shard.ids.astype("<u4")
            sums = [zlib.crc32(wide[s : s + n]) for s, n in zip(starts.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.keys), pa.array(starts + row["base"] + row["before"]), pa.array(lengths), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_digests(shards: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in a token folder.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers
    its ids as little-endian 32-bit integers.
    """
    # One row per written partition, a number that the writer's setting bounds.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return shards.join(F.broadcast(bases), "part").mapInArrow(
        _digests, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
