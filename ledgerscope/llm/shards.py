"""Pack documents into shards by best-fit decreasing, equal texts together.

Documents with equal texts form an indivisible group. Groups are taken from large
to small, and each enters the shard whose remaining capacity is the tightest that
holds it, found in a balanced tree. Given a capacity, this opens few shards; given
a number of shards, the smallest capacity that suffices is sought by bisection,
which makes the sizes nearly equal.

The driver packs a summary: groups above a certain share of all bytes stand alone,
and all smaller ones are first gathered by hash into parcels. Their number grows
with the number of shards needed, so that a parcel is small against a shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.texts import stored

PARCELS, SHARD_PARCELS = 4096, 32  # at least, and for each shard that a given capacity needs


class CapacityTree:
    """Remaining capacities in order: a balanced tree of two levels with split leaves."""

    LEAF = 256

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = []

    def add(self, room: int, shard: int) -> None:
        entry = (room, shard)
        at = bisect_left(self.leaves, entry, key=lambda leaf: leaf[-1]) if self.leaves else 0
        if not self.leaves:
            self.leaves.append([entry])
            return
        leaf = self.leaves[min(at, len(self.leaves) - 1)]
        insort(leaf, entry)
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            at = min(at, len(self.leaves) - 1)
            self.leaves[at : at + 1] = [leaf[:half], leaf[half:]]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room of at least ``size``."""
        at = bisect_left(self.leaves, (size, -1), key=lambda leaf: leaf[-1])
        if at == len(self.leaves):
            return None
        leaf = self.leaves[at]
        entry = leaf.pop(bisect_left(leaf, (size, -1)))
        if not leaf:
            del self.leaves[at]
        return entry


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each size, taking ``sizes`` in the given (descending) order.

    A size above ``capacity`` gets a shard of its own.
    """
    tree, out, opened = CapacityTree(), [], 0
    for size in sizes:
        entry = tree.take_tightest(size)
        if entry is None:
            entry = (max(capacity, size), opened)
            opened += 1
        out.append(entry[1])
        tree.add(entry[0] - size, entry[1])
    return out


def fit_shards(sizes: list[int], shards: int) -> list[int]:
    """Best fit of descending sizes into ``shards`` shards under the smallest capacity that suffices.

    A size above the fair share of what is left stands alone, so that it does
    not stretch the capacity of the other shards.
    """
    alone, left = 0, sum(sizes)
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest = sizes[alone:]
    low, high, best = -(-left // (shards - alone)), left, [0] * len(rest)
    while low < high:
        middle = (low + high) // 2
        packed = best_fit(rest, middle)
        if max(packed) < shards - alone:
            best, high = packed, middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + s for s in best)]


def pack_shards(docs: DataFrame, shards: int = 8, capacity: int | None = None) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its place in a shard.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, law, shard, slot and
    grown_shard. With ``capacity`` as many shards are opened as best fit needs;
    otherwise ``shards`` shards of nearly equal bytes. The law is ``bytes``, under
    which one more shard would move groups freely, so ``grown_shard`` is null. A
    null text counts and groups as an empty one. Slots are gapless from 0 in each
    shard; repeated rows take a slot each. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "sizes",
    )
    groups = rows.groupBy("group", "size", "text_crc32").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    count = max(PARCELS, SHARD_PARCELS * -(-total // capacity)) if capacity else PARCELS
    # At most ``count`` groups reach this share, so they fit on the driver and in a broadcast.
    large = groups.where(F.col("bytes").cast("decimal(38,0)") * count >= total).select("group", "size", "text_crc32")
    large = large.withColumn("own", F.lit(True))
    parcel = F.when(F.col("own"), F.concat_ws("-", "group", "size", "text_crc32")).otherwise(F.pmod("group", F.lit(count)).cast("string"))
    placed = rows.join(F.broadcast(large), ["group", "size", "text_crc32"], "left").withColumn("parcel", parcel)
    parcels = placed.groupBy("parcel").agg(F.sum("size").alias("bytes")).collect()
    parcels.sort(key=lambda p: (-p.bytes, p.parcel))
    sizes = [p.bytes for p in parcels]
    packed = best_fit(sizes, capacity) if capacity else fit_shards(sizes, shards)
    plan = docs.sparkSession.createDataFrame([(p.parcel, s) for p, s in zip(parcels, packed)], "parcel string, shard int")
    placed = placed.join(F.broadcast(plan), "parcel").select("doc_id", "size", "text_crc32", "shard")
    # Slots count up through hashed cells of a shard, each of about a million rows at most.
    cells = max(16, rows.count() // 1_000_000)
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "cell").agg(F.count("*").alias("n")).select(
        "shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")
    )
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1
    return placed.join(firsts, ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + within).cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
