"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

1. Each text becomes its set of distinct five-word shingles and a MinHash
   signature. Texts with equal sets form one class and are handled once.
2. Signatures are cut into bands; classes that agree on a band share a bucket.
   A pair at similarity 0.85 misses every band with a chance below one in a
   million, and one at 0.8 with a chance of 5 in 100,000.
3. Inside a bucket, signatures are compared band by band. After each batch a
   pair is dropped once the posterior chance that its similarity reaches the
   threshold falls below the chosen miss probability. Survivors are verified
   on their full shingle sets.
4. Links are joined to components by alternating star contractions.

Large buckets are cut into blocks, and each pair of blocks is its own group, so
no task holds a whole bucket. Only stars of linked classes leave a task, never
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.texts import WordHashes, lower_words, mixed, shingles, stored

BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
_BAND_BYTES = 2 * ROWS
_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text in ascending order."""
    members = np.sort(shingles(words))
    return members[np.concatenate([[True], members[1:] != members[:-1]])] if len(members) else members


def class_hash(members: np.ndarray) -> int:
    """One signed 64-bit hash for a whole set of shingles, given in ascending order."""
    places = mixed(np.arange(1, len(members) + 1, dtype=np.uint64))
    return int(mixed(members ^ places).sum(dtype=np.uint64).view(np.int64))


def signature(members: np.ndarray) -> np.ndarray:
    """Sixteen bits of the smallest member under each of the hash functions."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(members), 2048):
        np.minimum(least, (_SEEDS[:, None] * members[None, start : start + 2048]).min(axis=1), out=least)
    return ((least * _FOLD) >> np.uint64(48)).astype("<u2")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sizes, nodes, signatures = [], [], []
        for text in batch.column("text").to_pylist():
            members = shingle_set(hashes.of(lower_words(text)))
            sizes.append(len(members))
            if len(members):
                nodes.append(class_hash(members))
                signatures.append(signature(members).tobytes())
            else:
                nodes.append(None)
                signatures.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "node", "signature"],
        )


def _member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            sets = [shingle_set(hashes.of(lower_words(t))) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(class_hash, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "members"],
            )


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of compared bands, the fewest equal hashes that keep a pair.

    With a uniform prior and ``a`` of ``n`` hashes equal, the similarity s has a
    Beta(a + 1, n - a + 1) posterior, and P(s >= t) = P(Binomial(n + 1, t) <= a).
    """
    out = []
    for n in range(ROWS, HASHES + 1, ROWS):
        below, least = 0.0, 0
        for a in range(n + 1):
            below += comb(n + 1, a) * similarity**a * (1 - similarity) ** (n + 1 - a)
            if below >= miss:
                least = a
                break
        out.append(least)
    return out


class _Groups:
    """Disjoint sets over positions 0..n-1; the smallest position is the root."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: int, others: np.ndarray) -> None:
        roots = np.unique(self.root[np.append(others, a)])
        self.root[np.isin(self.root, roots)] = roots[0]


def linked_stars(
    nodes: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
    band: int, percent: int, least: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare every left row with every right row; return (node, smallest linked node).

    Pairs that already agree on an earlier band are left to that band's bucket,
    and pairs that are linked through others need no comparison.
    """
    order = np.argsort(nodes, kind="stable")
    nodes, signatures, left, right = nodes[order], signatures[order], left[order], right[order]
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    mark = np.zeros(max(int(c.max()) for c in codes) + 1, np.int64)
    groups, bands = _Groups(len(nodes)), signatures.reshape(len(nodes), BANDS, ROWS)
    for i in range(len(nodes)):
        here = ((left[i] & right) | (right[i] & left)) & (groups.root != groups.root[i])
        here[: i + 1] = False
        small, large = np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
        rest = np.flatnonzero(here & (100 * small >= percent * large))
        equal, earlier = np.zeros(len(rest), np.int64), np.zeros(len(rest), bool)
        for b in range(BANDS):
            if not len(rest):
                break
            same = (bands[rest, b] == bands[i, b]).sum(axis=1)
            equal += same
            earlier |= (same == ROWS) & (b < band)
            keep = (equal >= least[b]) & ~earlier
            rest, equal, earlier = rest[keep], equal[keep], earlier[keep]
        if len(rest):
            mark[codes[i]] = 1
            starts = np.cumsum([0, *sizes[rest[:-1]]])
            common = np.add.reduceat(mark[np.concatenate([codes[j] for j in rest])], starts)
            mark[codes[i]] = 0
            linked = rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]
            if len(linked):
                groups.join(i, linked)
    moved = np.flatnonzero(groups.root != np.arange(len(nodes)))
    return nodes[moved], nodes[groups.root[moved]]


def _verify(percent: int, miss: float):
    least = least_matches(percent / 100, miss)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u2").reshape(len(nodes), HASHES)
        sets = [np.frombuffer(m, np.uint64) for m in table.column("members").to_pylist()]
        block, first, second = table.column("block").to_numpy(), key[2].as_py(), key[3].as_py()
        child, parent = linked_stars(
            nodes, signatures, sets, block == first, block == second, key[1].as_py(), percent, least
        )
        return pa.table({"child": pa.array(child, pa.int64()), "parent": pa.array(parent, pa.int64())})

    return run


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (child, parent).

    Alternates large-star and small-star steps until the links stop changing;
    then every node points straight at the smallest node it can reach.
    """
    links = stored(links.where("child != parent").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("parent", "child")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        links = both.join(least, "node").where("other > node").select(F.col("other").alias("child"), F.col("low").alias("parent"))
        down = links.select(F.greatest("child", "parent").alias("node"), F.least("child", "parent").alias("other")).where("node != other")
        least = down.groupBy("node").agg(F.min("other").alias("low"))
        links = (
            down.join(least, "node")
            .select(F.explode(F.array("node", "other")).alias("child"), F.col("low").alias("parent"))
            .where("child != parent")
            .distinct()
        )
        links = stored(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
        before = now


def near_duplicates(
    docs: DataFrame, percent: int = 85, miss: float = 1e-6, block_rows: int = 512, block_shingles: int = 4_000_000
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles, component_id, kept.

    Documents are linked when 100 * shared shingles >= ``percent`` * all their
    shingles. ``component_id`` is the smallest doc_id that links reach and
    ``kept`` marks that document. Null or wordless texts have no shingles and
    link with nothing, and so do rows without doc_id, whose component is null
    and which are not kept, as nothing can refer to them. Repeated rows come
    back as often as they came. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = stored(
        docs.mapInArrow(_fingerprints, "doc_id bigint, n_shingles bigint, node bigint, signature binary"), "signatures"
    )
    known = rows.where("node is not null and doc_id is not null")
    classes = known.dropDuplicates(["node"]).select("node", "n_shingles", "signature")
    banded = classes.select(
        "node", "n_shingles",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(
            b, F.substr(F.col("signature"), b * _BAND_BYTES + 1, F.lit(_BAND_BYTES))))).alias("band", "bucket"),
    )
    # Near copies agree on many bands; buckets with equal members are worked through once.
    buckets = (
        banded.groupBy("bucket")
        .agg(F.min("band").alias("band"), F.count("*").alias("n"), F.sum("n_shingles").alias("total"),
             F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"))
        .where("n > 1")
        .groupBy("who", "n", "total")
        .agg(F.min(F.struct("band", "bucket")).alias("b"))
        .select("b.*", F.greatest(F.ceil(F.col("n") / block_rows), F.ceil(F.col("total") / block_shingles)).cast("int").alias("blocks"))
    )
    members = stored(
        banded.select("node", "bucket").join(buckets, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")),
        "buckets",
    )
    shown = known.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(members, "node", "left_semi")
    sets = docs.join(shown, "doc_id", "left_semi").select("text").mapInArrow(_member_sets, "node bigint, members binary")
    payload = classes.select("node", "signature").join(sets.dropDuplicates(["node"]), "node")
    paired = members.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("node", "bucket", "band", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    links = paired.join(payload, "node").groupBy("bucket", "band", "first", "second").applyInArrow(
        _verify(percent, miss), "child bigint, parent bigint"
    )
    found = rows.drop("signature").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = found.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return found.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
