"""Align the tokens that two tokenizers make of the same texts, and count linked pairs.

Both tokenizers start anew at white space, so a text falls into units: a run of white
space and the word after it. Places where both end a token cut a unit into groups, and
tokens whose bytes overlap are linked. Equal units align alike, so a worker aligns each
once in a pass.

The first pass counts linked pairs. Counts of many tasks are added in a tree, a bounded
number at a time. Minimal perfect hashes number the distinct pairs; a dense vector holds
the count under each pair's number, beside the pair itself, which tells foreign pairs
apart. The second pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.texts import stored
from ledgerscope.llm.token_files import KeyIndex

_UNIT = re.compile(r"\s*\S+|\s+")
# White space other than blanks, tabs and line feeds may stand inside pieces, and not every pattern counts it
# as such. Texts that hold it are cut before plain spaces only.
_ODD = re.compile(r"[^\S \t\n]")
_SPACED = re.compile(r"(?<=\S)(?= )")
# How byte-level tokenizers split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE = "\u2581"  # stands for a space in pieces
_SHARD_BITS, _FAN = 6, 64  # shards of the pair table; tasks whose counts are added at a time
_KEEP = 600_000  # units that a worker remembers
_HELD_PAIRS = 4_000_000  # pairs whose counts a worker holds


def units(text: str) -> list[str]:
    """A space and the text, cut where both tokenizers start anew."""
    return _SPACED.split(" " + text) if _ODD.search(text) else _UNIT.findall(" " + text)


def byte_entries(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer file, without added tokens."""
    model = json.loads(tokenizer_json)["model"]
    # Every byte has a character: its own if that is printable, else one of those from 256 on, in order.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    codes = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - plain))}
    merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
    names = sorted((t for t in model["vocab"] if len(t) == 1), key=model["vocab"].get) + merges
    if [model["vocab"][t] for t in names] != list(range(len(names))):
        raise ValueError("ids of the byte-level tokenizer do not follow its merges")
    return [bytes(map(codes.__getitem__, name)) for name in names]


class Aligner:
    """A byte-level tokenizer (A) beside a piece model that adds a space before texts (B)."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        entries = byte_entries(tokenizer_json)
        self.bytes = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks={t: i for i, t in enumerate(entries)}, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.entries = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(names)]
        self.sizes = np.array([len(t) for t in entries]), np.array([len(t) for t in self.entries])
        self.space = self.pieces.piece_to_id(_SPACE)

    def _piece_ids(self, parts: list[str]) -> list[list[int]]:
        """Ids of B for each unit; none where their bytes are not those of the unit."""
        # The model adds a space of its own: it stands for a unit's first one, or is taken off again.
        ids = self.pieces.encode([p.removeprefix(" ") for p in parts], num_threads=1)
        ids = [(b or [self.space]) if p[0] == " " else b[1:] for p, b in zip(parts, ids)]
        entry = self.entries.__getitem__
        if b"".join(map(entry, chain.from_iterable(ids))) != "".join(parts).encode():
            ids = [b if b"".join(map(entry, b)) == p.encode() else [] for p, b in zip(parts, ids)]
        return ids

    def align(self, parts: list[str]) -> tuple[tuple[str, ...], Aligned]:
        """The units that both sides give back byte by byte, and how their tokens are linked."""
        ids = self._piece_ids(parts)
        # Units that end in a word are encoded in one go, as the next one starts with white space. The others follow.
        blank = [bool(b) and p[-1].isspace() for p, b in zip(parts, ids)]
        order = [i for i, b in enumerate(ids) if b and not blank[i]], [i for i, last in enumerate(blank) if last]
        a = self.bytes.encode_ordinary("".join([parts[i] for i in order[0]]))
        for i in order[1]:
            a += self.bytes.encode_ordinary(parts[i])
        parts, ids = zip(*[(parts[i], ids[i]) for i in chain(*order)]) if a else ((), ())
        a, b = np.array(a, np.int64), np.fromiter(chain.from_iterable(ids), np.int64)
        sizes = np.fromiter(map(len, map(str.encode, parts)), np.int64, len(parts))
        return parts, Aligned(a, b, np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]), np.cumsum(sizes))


def _among(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which values are among the others; both ascend, and the others reach as far."""
    return others[np.searchsorted(others, values)] == values


@dataclass
class Aligned:
    """Tokens of consecutive units: ids, and where tokens and units end in bytes."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    ends: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked pair as one number, and its unit: a pair overlaps between two neighbouring ends of either side."""
        cuts = np.sort(np.concatenate([self.a_ends, self.b_ends[~_among(self.b_ends, self.a_ends)]]), kind="stable")
        pairs = self.a[np.searchsorted(self.a_ends, cuts)] << 32 | self.b[np.searchsorted(self.b_ends, cuts)]
        return pairs.astype(np.uint64), np.searchsorted(self.ends, cuts)

    def groups(self, names: list[str]) -> tuple[list[str], np.ndarray]:
        """Every unit's groups as text, and the numbers of A tokens, B tokens and groups in it.

        ``names`` are those of :func:`marked_numbers`.
        """
        shared, n = self.a_ends[_among(self.a_ends, self.b_ends)], len(self.ends)
        a_mark = _among(self.a_ends, shared)
        b_mark = np.where(_among(self.b_ends, self.ends), 3, 2 * _among(self.b_ends, shared))
        place = np.concatenate([2 * np.searchsorted(shared, self.a_ends), 2 * np.searchsorted(shared, self.b_ends) + 1])
        codes = np.concatenate([4 * self.a + a_mark, 4 * self.b + b_mark])[np.argsort(place, kind="stable")]
        text = "".join(map(names.__getitem__, codes.tolist()))
        sizes = [np.bincount(np.searchsorted(self.ends, ends), minlength=n) for ends in (self.a_ends, self.b_ends, shared)]
        return text.split("\n")[:-1], np.stack(sizes, axis=1)


def marked_numbers(n: int) -> list[str]:
    """Every id followed by what may stand after it: more of its side, the other side, a new group or the unit's end."""
    return [f"{i}{mark}" for i in range(n) for mark in ",|;\n"]


class PairCounts:
    """Counts of linked pairs, found by minimal perfect hashes; ``best`` is each B id's highest count."""

    def __init__(self, rows: list[dict], best: np.ndarray):
        self.best, self.shards = best, {}
        for r in rows:
            bits = np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=sum(r["levels"])).astype(bool)
            self.shards[r["shard"]] = KeyIndex(r["levels"], bits), np.frombuffer(r["pairs"], "<u8"), np.frombuffer(r["counts"], "<i8")

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The count of every pair, 0 for one that is not here."""
        out, shard = np.zeros(len(pairs), np.int64), _shard(pairs)
        for number, (index, own, counts) in self.shards.items():
            at = np.flatnonzero(shard == number)
            slots = index.slots(pairs[at])
            known = (slots >= 0) & (own[slots] == pairs[at])
            out[at[known]] = counts[slots[known]]
        return out


def _shard(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SHARD_BITS)).astype(np.int32)


class Units:
    """Numbers of the units a worker has aligned; 0 is one that a side does not give back byte by byte."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.known, self.n = aligner, {}, 1

    def learn(self, texts: list[list[str]]) -> Iterator[tuple[int, Aligned]]:
        """Align the units that are new: the number of the first and, numbered on from it, all that came back."""
        new = list(set().union(*texts).difference(self.known))
        for at in range(0, len(new), 20_000):
            parts, aligned = self.aligner.align(new[at : at + 20_000])
            self.known.update(dict.fromkeys(new[at : at + 20_000], 0))
            self.known.update(zip(parts, range(self.n, self.n + len(parts))))
            if parts:
                yield self.n, aligned
            self.n += len(parts)

    def numbers(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The unit numbers of all texts, and where each text ends; texts with a unit 0 have none."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        found = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        whole = np.ones(len(texts), bool)
        whole[owner[found == 0]] = False
        return found[whole[owner]], np.cumsum(sizes * whole)


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[str]]]]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            yield part, [units(t) if t else [] for t in part.column("text").to_pylist()]


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in ascending order with their summed counts."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    firsts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    return pairs[firsts], np.add.reduceat(counts[order], firsts) if len(pairs) else counts


def _count(aligner_files: tuple[str, bytes]):
    """How often pairs are linked in a task's texts, in packed rows by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*aligner_files)

        def packed() -> pa.RecordBatch:
            pairs, counts = _summed(np.concatenate(links), times[np.concatenate(owners)])
            pairs, counts, shard = pairs[counts > 0], counts[counts > 0], _shard(pairs[counts > 0])
            rows = [(s, pairs[shard == s].tobytes(), counts[shard == s].tobytes()) for s in np.unique(shard).tolist()]
            columns = zip((pa.int32(), pa.binary(), pa.binary()), zip(*rows) if rows else [()] * 3)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for k, c in columns], ["shard", "pairs", "counts"])

        known, links, owners, times = Units(aligner), [], [], np.zeros(0, np.int64)
        for _, texts in _text_slices(batches):
            for first, aligned in known.learn(texts):
                pairs, unit = aligned.links()
                links.append(pairs)
                owners.append(unit + first)
            more = np.bincount(known.numbers(texts)[0], minlength=known.n)
            more[: len(times)] += times
            times = more
            if known.n > _KEEP:
                yield packed()
                known, links, owners, times = Units(aligner), [], [], np.zeros(0, np.int64)
        if links:
            yield packed()

    return run


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    pairs, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("pairs", "<u8"), ("counts", "<i8")))
    return _summed(pairs, counts)


def _branch(key: tuple, table: pa.Table) -> pa.Table:
    pairs, counts = _merged(table)
    return pa.table({
        "shard": pa.array([key[0].as_py()], pa.int32()), "task": pa.array([key[1].as_py()], pa.int32()),
        "pairs": pa.array([pairs.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary()),
    })


def _numbered(key: tuple, table: pa.Table) -> pa.Table:
    """A shard's hash, and its counts and pairs as dense vectors in the order of the hash."""
    distinct = np.unique(np.frombuffer(b"".join(table.column("pairs").to_pylist()), "<u8"))
    index = KeyIndex.build(distinct)
    counts, pairs = np.zeros(len(distinct), "<i8"), np.zeros(len(distinct), "<u8")
    for some, n in zip(table.column("pairs"), table.column("counts")):
        some = np.frombuffer(some.as_buffer(), "<u8")
        slots = index.slots(some)
        pairs[slots] = some
        np.add.at(counts, slots, np.frombuffer(n.as_buffer(), "<i8"))
    return pa.table({
        "shard": pa.array([key[0].as_py()], pa.int32()), "n": pa.array([len(distinct)], pa.int64()),
        "levels": pa.array([index.levels], pa.list_(pa.int32())), "bits": pa.array([np.packbits(index.bits).tobytes()], pa.binary()),
        "pairs": pa.array([pairs.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary()),
    })


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The highest count of every B id in a shard."""
    for batch in batches:
        for pairs, counts in zip(batch.column("pairs"), batch.column("counts")):
            b = (np.frombuffer(pairs.as_buffer(), "<u8") & np.uint64(0xFFFFFFFF)).astype(np.int64)
            most = np.zeros(b.max(initial=-1) + 1, np.int64)
            np.maximum.at(most, b, np.frombuffer(counts.as_buffer(), "<i8"))
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(most)), pa.array(most[most > 0])], ["b", "most"])


def pair_counts(docs: DataFrame, aligner_files: tuple[str, bytes]) -> DataFrame:
    """A row per shard of all pairs linked in ``docs`` (text): n, and what :class:`PairCounts` reads."""
    counted = docs.select("text").mapInArrow(_count(aligner_files), "shard int, pairs binary, counts binary")
    parts = stored(counted.select("shard", F.spark_partition_id().alias("task"), "pairs", "counts"), "linked-pairs")
    tasks = parts.agg(F.coalesce(F.max("task"), F.lit(0)) + 1).first()[0]
    while tasks > _FAN:
        fewer = parts.withColumn("task", (F.col("task") / _FAN).cast("int"))
        parts = fewer.groupBy("shard", "task").applyInArrow(_branch, parts.schema)
        tasks = -(-tasks // _FAN)
    return stored(
        parts.groupBy("shard").applyInArrow(_numbered, "shard int, n bigint, levels array<int>, bits binary, pairs binary, counts binary"), "pair-counts"
    )


_SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _look_up(aligner_files: tuple[str, bytes], counts, keep_text: bool):
    """Align texts and add up what ``counts``, a broadcast PairCounts, holds of their links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, table = Aligner(*aligner_files), PairCounts(*counts.value)
        marked = marked_numbers(max(map(len, aligner.sizes)))
        known = None
        for part, texts in _text_slices(batches):
            if known is None or known.n > _KEEP:
                known, groups, sums = Units(aligner), [""], [np.zeros((1, 6), np.int64)]
            for _, aligned in known.learn(texts):
                pairs, unit = aligned.links()
                distinct, at = np.unique(pairs, return_inverse=True)
                count = table.find(distinct)[at]
                best = (count > 0) & (count == table.best[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)])
                names, sizes = aligned.groups(marked)
                groups += names
                # Links of a unit stand together, and each unit has at least one.
                firsts = np.searchsorted(unit, np.arange(len(names)))
                links = [np.add.reduceat(v.astype(np.int64), firsts) for v in (np.ones(len(unit)), best, count)]
                sums.append(np.column_stack([sizes, *links]))
            if len(sums) > 1:
                sums = [np.concatenate(sums)]
            found, ends = known.numbers(texts)
            total = np.zeros((len(found) + 1, 6), np.int64)
            np.cumsum(sums[0][found], axis=0, out=total[1:])
            starts = np.append(0, ends[:-1])
            total = total[ends] - total[starts]
            for i, column in ((4, "n_best"), (5, "count_sum")):
                total[:, i] += part.column(column).to_numpy()
            name, found = groups.__getitem__, found.tolist()
            lines = [";".join(map(name, found[a:b])) for a, b in zip(starts.tolist(), ends.tolist())]
            text = part.column("text") if keep_text else pa.nulls(len(part), pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), text, *(pa.array(np.ascontiguousarray(c)) for c in total.T), pa.array(lines, pa.string())],
                ["doc_id", "text", *_SUMS, "groups"],
            )

    return run


def aligned_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """How two tokenizers' tokens are linked in every row of ``docs`` (doc_id, text).

    A is a byte-level tokenizer file and reads a space and the text; B is a piece model
    that adds that space itself. Special tokens' strings are plain text. Returns doc_id,
    the numbers of tokens, groups and links, ``n_best`` (links of a pair that is linked as
    often as any of its B id), ``count_sum`` (how often each link's pair is linked in all
    documents, added up) and ``groups``: the ids of both sides, as in ``5,6|9;7|10,11``.

    Null and empty texts, and texts that a side does not give back byte by byte, have no
    tokens. Repeated rows count and are returned each; other columns are ignored.
    """
    spark, files = docs.sparkSession, (tokenizer_json, piece_model)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    table = pair_counts(docs, files)
    most = table.mapInArrow(_best, "b bigint, most bigint").groupBy("b").agg(F.max("most").alias("most")).collect()
    best = np.zeros(max((r.b for r in most), default=0) + 1, np.int64)
    best[[r.b for r in most]] = [r.most for r in most]
    # Workers hold a bounded number of pairs. Where there are more, the documents are gone through again for the rest.
    slices, held = [[]], 0
    for r in table.select("shard", "n").orderBy("shard").collect():
        if slices[-1] and held + r.n > _HELD_PAIRS:
            slices.append([])
            held = 0
        slices[-1].append(r.shard)
        held += r.n
    docs = docs.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    schema = f"doc_id bigint, text string, {', '.join(f'{c} bigint' for c in _SUMS)}, groups string"
    for shards in slices:
        rows = [r.asDict() for r in table.where(F.col("shard").isin(shards)).collect()]
        more = shards is not slices[-1]
        docs = docs.mapInArrow(_look_up(files, spark.sparkContext.broadcast((rows, best)), more), schema)
        if more:
            docs = stored(docs.select("doc_id", "text", "n_best", "count_sum"), "partly-counted")
    return docs.drop("text")
