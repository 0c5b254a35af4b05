"""Score texts with a Katz back-off model of word pairs counted over a whole corpus.

    P(w | v) = discounted count of (v, w) / count of v     if the pair was seen
             = weight of v * P(w)                          otherwise

Good-Turing discounts free mass for unseen pairs, and the weight of every context v
makes its probabilities sum to exactly one. P(w) follows the count of w, with one added
to every count; all unknown words together count as one more word.

Pairs are counted in a table partitioned by key. Pairs of two frequent words take four
bytes there and on the way to it. A frequent context with a rare word is placed by the
word, along with the word's own count, and a rare context by itself, so no partition
grows with a frequent word. Partitions of rare contexts get the counts of the rare words
seen there from the partitions of these words. The table grows with the corpus. What every
task holds does not: the frequent words with their weights, and the pairs that each make
up at least one in 2^14 tokens, which it scores where it reads the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.texts import WordHashes, lower_words, stored

WORD_BITS, DISCOUNTED = 18, 5
PAIR_BITS, FREQUENT_WORDS = 2 * WORD_BITS, (1 << WORD_BITS) - 3
HOT_PAIRS = 1 << 14
SUMS, FREQUENT, RARE_WORD, RARE_CONTEXT, WORD_COUNTS = range(5)
_TOKENS = 300_000  # tokens packed at a time
_PART_BYTES = 16e6  # of text for each partition of the count table
_SLICES = 64  # of the frequent contexts, when their sums are added up
# Not words, as they hold white space.
BEGIN, END = (np.uint64(WordHashes()[mark]) for mark in (b"\nbegin", b"\nend"))
_SPREAD = 0x9E3779B97F
_GATHER = pow(_SPREAD, -1, 1 << PAIR_BITS)
_RARE = np.uint32(1 << 31)  # marks the code of a rare word; other codes are places among the frequent words
_LEAST_HASH = np.uint64(1 << 33)  # of a word, so that no hash looks like a place among the frequent words
_OWN = np.uint64((1 << WORD_BITS) - 1)  # stands in place of the context in the key of a rare word's own count


def _codes(words: np.ndarray) -> np.ndarray:
    """Short codes, in the same order, of frequent words given by place and rare words given by hash."""
    return np.where(words < _LEAST_HASH, words, (words >> np.uint64(33)) | np.uint64(_RARE)).astype(np.uint32)


def _scrambled(pairs: np.ndarray, factor: int) -> np.ndarray:
    """A one-to-one map of frequent pairs that spreads frequent words over all partitions."""
    return (pairs * np.uint64(factor)) & np.uint64((1 << PAIR_BITS) - 1)


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(rows, tokens, their positions in the rows) for about _TOKENS tokens at a time.

    The text is the last column of the batches; a row is a tuple of the others.
    """
    hashes, rows, parts, held = WordHashes(200_000), [], [], 0
    for batch in batches:
        for start in range(0, len(batch), 200):
            for *row, text in zip(*(c.to_pylist() for c in batch.slice(start, 200).columns)):
                rows.append(row)
                parts.append(np.append(np.maximum(hashes.of(lower_words(text)), _LEAST_HASH), END))
                held += len(parts[-1])
            if held >= _TOKENS:
                yield rows, np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
                rows, parts, held = [], [], 0
    if rows:
        yield rows, np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens, _ in text_chunks(batches):
        words, counts = np.unique(tokens, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


def discounts(times: list[int]) -> np.ndarray:
    """Good-Turing ratios for counts 0..DISCOUNTED, from the numbers of pairs seen once, twice and so on.

    Where a small corpus gives no ratio between 0 and 1, half an occurrence is taken off instead.
    """
    out = np.array([1.0, *((r - 0.5) / r for r in range(1, DISCOUNTED + 1))])
    if all(times):
        rest = (DISCOUNTED + 1) * times[DISCOUNTED] / times[0]
        for r in range(1, DISCOUNTED + 1):
            ratio = ((r + 1) * times[r] / (r * times[r - 1]) - rest) / (1 - rest) if rest < 1 else 0
            if 0 < ratio < 1:
                out[r] = ratio
    return out


@dataclass
class Model:
    """What every task holds; logarithms are to base 10."""

    part_bits: int
    tokens: int
    types: int
    words: np.ndarray  # frequent words in ascending order, with both marks
    counts: np.ndarray
    single: np.ndarray | None = None  # log P(w) of each frequent word
    ratios: np.ndarray | None = None  # discount by count
    mass: np.ndarray | None = None  # what the discounted counts of each frequent context are divided by
    weight: np.ndarray | None = None  # log back-off weight of each frequent context
    hot_pairs: np.ndarray | None = None
    hot_gains: np.ndarray | None = None

    def __post_init__(self):
        self.single = np.where(self.words != BEGIN, self.base(self.counts), -np.inf)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log P(w) of words by count."""
        return np.log10(counts + 1.0) - np.log10(self.tokens + self.types + 1.0)

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.where(counts <= DISCOUNTED, self.ratios[np.minimum(counts, DISCOUNTED)], 1.0)

    def pairs(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple]]:
        """Codes of tokens and contexts, frequent pairs, and (kind, tokens, keys, words) of all pairs by kind.

        The leading bits of a key name its partition.
        """
        at, usual = _found(self.words, tokens)
        words = np.where(usual, at.astype(np.uint64), tokens)
        codes = _codes(words)
        begin = np.searchsorted(self.words, BEGIN)
        first = np.concatenate([[True], tokens[:-1] == END])
        contexts = np.where(first, np.uint32(begin), np.concatenate([codes[:1], codes[:-1]]))
        known = contexts < _RARE
        both, word, context = (np.flatnonzero(x) for x in (known & usual, known & ~usual, ~known))
        pairs = _scrambled((contexts[both].astype(np.uint64) << np.uint64(WORD_BITS)) | codes[both], _SPREAD)
        return codes, contexts, pairs, [
            (FREQUENT, both, pairs << np.uint64(64 - PAIR_BITS), None),
            (RARE_WORD, word, (tokens[word] & ~_OWN) | contexts[word], None),
            (RARE_CONTEXT, context, tokens[context - 1], words[context]),
        ]

    def back_off(self, count: np.ndarray, kept: np.ndarray, single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mass and log weight of contexts, from the sums over the words seen after them.

        A context of frequent pairs only frees no mass; half an occurrence is then added to what it divides by.
        """
        mass = np.where(count > 0, np.maximum(count, kept + 0.5), 1.0)
        return mass, np.log10((1 - kept / mass) / (1 - single))

    def frequent_pairs(self, part: int, keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.uint64) | np.uint64((part >> (self.part_bits - PAIR_BITS + 32)) << 32)

    def contexts_and_singles(self, kind: int, keys: np.ndarray, held: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Contexts of pairs whose context is frequent, and log P(w) of their words.

        ``held`` and ``counts`` are all keys and counts of the partition.
        """
        if kind == RARE_WORD:
            return (keys & _OWN).astype(np.int64), self.base(counts[np.searchsorted(held, keys | _OWN)])
        pairs = _scrambled(keys, _GATHER).astype(np.int64)
        return pairs >> WORD_BITS, self.single[pairs & int(_OWN)]

    def gains(self, kind: int, at: np.ndarray, held: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What the seen pairs at some places of a partition add to the back-off score."""
        contexts, single = self.contexts_and_singles(kind, held[at], held, counts)
        return np.log10(self.discounted(counts[at]) / self.mass[contexts]) - self.weight[contexts] - single


def _packed(kind: int, keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - PAIR_BITS)).astype("<u4") if kind == FREQUENT else keys.astype("<u8")


def _counted(keys: np.ndarray, codes: np.ndarray | None, counts: np.ndarray | None) -> tuple:
    """Distinct keys (with codes) in ascending order, and their counts."""
    order = np.argsort(keys) if codes is None else np.lexsort((codes, keys))
    keys = keys[order]
    new = keys[1:] != keys[:-1]
    if codes is not None:
        codes = codes[order]
        new |= codes[1:] != codes[:-1]
    firsts = np.flatnonzero(np.concatenate([[True], new])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        total = np.diff(np.append(firsts, len(keys)))
    else:
        total = np.add.reduceat(counts[order], firsts, dtype="<i8")
    return keys[firsts], None if codes is None else codes[firsts], total


_COUNTS = "kind int, part int, keys binary, codes binary, counts binary"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    names, types = zip(*(column.split(" ") for column in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def _bytes(codes: np.ndarray | None) -> bytes:
    return b"" if codes is None else codes.tobytes()


def _count(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in text_chunks(batches):
            short, _, _, kinds = model.pairs(tokens)
            for kind, _, keys, codes in kinds:
                if kind == RARE_WORD:
                    keys = np.concatenate([keys, tokens[short >= _RARE] | _OWN])
                keys, codes, counts = _counted(keys, codes, None)
                cuts = np.searchsorted(keys >> np.uint64(64 - model.part_bits), np.arange((1 << model.part_bits) + 1, dtype=np.uint64))
                yield _batch([
                    (kind, p, _packed(kind, keys[a:b]).tobytes(), _bytes(None if codes is None else codes[a:b]), counts[a:b].astype("<u4").tobytes())
                    for p, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a
                ], _COUNTS)

    return run


def _joined(table: pa.Table, column: str, of_type: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), of_type)


def _merge(key: tuple, table: pa.Table) -> pa.Table:
    kind, part = (k.as_py() for k in key)
    codes = _joined(table, "codes", "<u8") if kind == RARE_CONTEXT else None
    keys, codes, counts = _counted(_joined(table, "keys", "<u4" if kind == FREQUENT else "<u8"), codes, _joined(table, "counts", "<u4"))
    return pa.Table.from_batches([_batch([(kind, part, keys.tobytes(), _bytes(codes), counts.tobytes())], _COUNTS)])


_TIMES = ", ".join(f"n{r} bigint" for r in range(1, DISCOUNTED + 2))


def _times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pairs of a partition occur once, twice and so on."""
    for batch in batches:
        for kind, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("kind", "keys", "counts"))):
            counts = np.frombuffer(counts, "<i8")
            if kind == RARE_WORD:
                counts = counts[_pairs_only(np.frombuffer(keys, "<u8"))]
            yield _batch([tuple(np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1].tolist())], _TIMES)


def _pairs_only(keys: np.ndarray) -> np.ndarray:
    """Which keys of rare words are pairs, not the words' own counts."""
    return (keys & _OWN) != _OWN


def _frequent_rows(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for kind, part, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("kind", "part", "keys", "counts"))):
            keys = model.frequent_pairs(part, np.frombuffer(keys, "<u4")) if kind == FREQUENT else np.frombuffer(keys, "<u8")
            yield kind, keys, np.frombuffer(counts, "<i8")


def _context_rows(model: Model):
    """Per slice of frequent contexts: count, discounted count and P(w) of the words seen in a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, keys, counts in _frequent_rows(model, batches):
            pairs = _pairs_only(keys) if kind == RARE_WORD else slice(None)
            contexts, single = model.contexts_and_singles(kind, keys[pairs], keys, counts)
            seen, at = np.unique(contexts, return_inverse=True)
            sums = np.stack([np.bincount(at, w, len(seen)) for w in (counts[pairs], model.discounted(counts[pairs]), 10.0**single)], axis=1)
            cuts = np.searchsorted(seen, np.arange(_SLICES + 1) * ((1 << WORD_BITS) // _SLICES))
            yield _batch([
                (i, seen[a:b].astype("<i4").tobytes(), sums[a:b].astype("<f8").tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a
            ], "slice int, contexts binary, sums binary")

    return run


def _context_sums(key: tuple, table: pa.Table) -> pa.Table:
    width = (1 << WORD_BITS) // _SLICES
    at = _joined(table, "contexts", "<i4") - key[0].as_py() * width
    sums = _joined(table, "sums", "<f8").reshape(-1, 3)
    dense = np.stack([np.bincount(at, sums[:, i], width) for i in range(3)])
    return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "sums": pa.array([dense.tobytes()], pa.binary())})


def _hot_pairs(model: Model, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, keys, counts in _frequent_rows(model, batches):
            hot = np.flatnonzero(counts >= least)
            yield _batch(list(zip(keys[hot].tolist(), model.gains(kind, hot, keys, counts).view(np.int64).tolist())), "pair bigint, gain bigint")

    return run


_ASKED_WORDS = "part int, asking int, words binary, counts binary"


def _asked_words(part_bits: int):
    """The own counts of rare words, and the rare words seen after rare contexts, both sent to the words' partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, part, keys, codes, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == RARE_WORD:
                    keys = np.frombuffer(keys, "<u8")
                    own = ~_pairs_only(keys)
                    yield _batch([(part, None, keys[own].tobytes(), np.frombuffer(counts, "<i8")[own].tobytes())], _ASKED_WORDS)
                elif kind == RARE_CONTEXT:
                    after = np.frombuffer(codes, "<u8")
                    after = np.unique(after[after >= _LEAST_HASH] | _OWN)
                    cuts = np.searchsorted(after >> np.uint64(64 - part_bits), np.arange((1 << part_bits) + 1, dtype=np.uint64)).tolist()
                    yield _batch([(p, part, after[a:b].tobytes(), b"") for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a], _ASKED_WORDS)

    return run


def _word_answers(table: pa.Table) -> pa.Table:
    """Rows of the count table that tell each asking partition the counts of its words."""
    rows = list(zip(*(table.column(c).to_pylist() for c in ("asking", "words", "counts"))))
    words, counts = next((np.frombuffer(w, "<u8"), np.frombuffer(n, "<i8")) for asking, w, n in rows if asking is None)
    return pa.Table.from_batches([_batch([
        (WORD_COUNTS, asking, w, b"", counts[np.searchsorted(words, np.frombuffer(w, "<u8"))].tobytes()) for asking, w, _ in rows if asking is not None
    ], _COUNTS)])


def frequent_words(texts: DataFrame, most: int, part_bits: int) -> Model:
    """Totals of all words, and the most frequent ones: at most ``most``, all down to some count."""
    words = stored(texts.select("text").mapInArrow(_word_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    level = F.floor(F.log2("n") * 16)
    levels = words.groupBy(level.alias("level")).agg(F.count("*").alias("types"), F.sum("n").alias("tokens"), F.min("n").alias("least")).collect()
    held, least = 0, None
    for r in sorted(levels, key=lambda r: -r.level):
        held += r.types
        if held > most:
            break
        least = r.least
    chosen = words.where(F.lit(False) if least is None else F.col("n") >= least).toPandas()
    counts = dict(zip(chosen.word.to_numpy(np.int64).view(np.uint64).tolist(), chosen.n.tolist()))
    if int(END) not in counts:
        ends = words.where(F.col("word") == int(END.view(np.int64))).first()
        counts[int(END)] = ends.n if ends else 0
    ordered = sorted((counts | {int(BEGIN): 0}).items())
    keys, numbers = np.array([k for k, _ in ordered], np.uint64), np.array([n for _, n in ordered], np.int64)
    return Model(part_bits, sum(r.tokens for r in levels), sum(r.types for r in levels), keys, numbers)


def train(texts: DataFrame, part_bits: int, most: int = FREQUENT_WORDS) -> tuple[Model, DataFrame]:
    """The model of ``texts`` (text) and its count table (kind, part, keys, codes, counts)."""
    model = frequent_words(texts, most, part_bits)
    table = stored(texts.select("text").mapInArrow(_count(model), _COUNTS).groupBy("kind", "part").applyInArrow(_merge, _COUNTS), "counts")
    names = [f"n{r}" for r in range(1, DISCOUNTED + 2)]
    times = table.mapInArrow(_times, _TIMES).agg(*(F.coalesce(F.sum(n), F.lit(0)) for n in names)).first()
    model.ratios = discounts(list(times))
    sums, width = np.zeros((3, 1 << WORD_BITS)), (1 << WORD_BITS) // _SLICES
    contexts = table.where(F.col("kind") != RARE_CONTEXT).mapInArrow(_context_rows(model), "slice int, contexts binary, sums binary")
    for r in contexts.groupBy("slice").applyInArrow(_context_sums, "slice int, sums binary").collect():
        sums[:, r.slice * width : (r.slice + 1) * width] = np.frombuffer(r.sums).reshape(3, width)
    model.mass, model.weight = model.back_off(*sums[:, : len(model.words)])
    least = max(1, ceil(model.tokens / HOT_PAIRS))
    hot = table.where(F.col("kind") == FREQUENT).mapInArrow(_hot_pairs(model, least), "pair bigint, gain bigint").toPandas().sort_values("pair")
    model.hot_pairs, model.hot_gains = hot.pair.to_numpy(np.int64).astype(np.uint64), hot.gain.to_numpy(np.int64).view(np.float64)
    asked = table.where(F.col("kind").isin(RARE_WORD, RARE_CONTEXT)).mapInArrow(_asked_words(part_bits), _ASKED_WORDS)
    return model, table.unionByName(asked.groupBy("part").applyInArrow(_word_answers, _COUNTS))


_REQUESTS = "part int, kind int, first bigint, ids array<bigint>, sizes binary, keys binary, codes binary"


def _requests(model: Model):
    """Score what a task can, and pack the rest for the partitions that hold the counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = 1 << model.part_bits
        # What a task scores itself joins the answers of any partition; tasks start at different ones.
        for number, (rows, tokens, who) in enumerate(text_chunks(batches), TaskContext.get().partitionId() * 7):
            n, first = len(rows), rows[0][0]  # rows are numbered without gaps in a task
            codes, contexts, pairs, kinds = model.pairs(tokens)
            usual, known = codes < _RARE, contexts < _RARE
            counts = model.counts[codes[usual]]
            at, hot = _found(model.hot_pairs, pairs)
            both = kinds[0][1]
            sums = np.stack([
                np.bincount(who, minlength=n), np.bincount(who[usual], counts > 0, n), np.bincount(who[usual], model.base(counts), n),
                np.bincount(who[usual], model.base(counts), n) + np.bincount(who[known], model.weight[contexts[known]], n)
                + np.bincount(who[both[hot]], model.hot_gains[at[hot]], n),
            ], axis=1)
            out = [(number % parts, SUMS, first, [i for _, i in rows], b"", sums.astype("<f8").tobytes(), b"")]
            for kind, which, keys, after in kinds:
                if kind == FREQUENT:
                    which, keys = which[~hot], keys[~hot]
                part = (keys >> np.uint64(64 - model.part_bits)).astype(np.uint32 if model.part_bits > 16 else np.uint16)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                keys, own = _packed(kind, keys[order]), who[which[order]]
                for p, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                    if b > a:
                        sizes = np.bincount(own[a:b], minlength=n).astype("<u4").tobytes()
                        out.append((p, kind, first, [], sizes, keys[a:b].tobytes(), _bytes(None if after is None else _codes(after[order[a:b]]))))
            yield _batch(out, _REQUESTS)

    return run


def _rare_contexts(model: Model, contexts: np.ndarray, after: np.ndarray, counts: np.ndarray, rare: np.ndarray, rare_counts: np.ndarray):
    """A function from contexts and codes to (known, base score, score to add) of each.

    ``rare`` and ``rare_counts`` are the rare words seen after the contexts and their own counts.
    """
    usual = after < _LEAST_HASH
    log_single = np.zeros(len(after))
    log_single[usual] = model.single[after[usual].astype(np.int64)]
    log_single[~usual] = model.base(rare_counts[np.searchsorted(rare, after[~usual] | _OWN)])
    codes = _codes(after)
    firsts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(contexts) else np.zeros(0, np.int64)
    words, place = contexts[firsts], np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(contexts))))
    total, kept, single = (
        np.bincount(place, w, len(firsts)) for w in (counts, model.discounted(counts), 10.0**log_single)
    )
    mass, weight = model.back_off(total, kept, single)
    pairs = (place.astype(np.uint64) << np.uint64(32)) | codes

    def answer(asked: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, known = _found(words, asked)
        found, seen = _found(pairs, (at.astype(np.uint64) << np.uint64(32)) | after)
        seen &= known
        score = np.zeros(len(asked))
        score[known] = weight[at[known]]
        score[seen] = np.log10(model.discounted(counts[found[seen]]) / mass[at[seen]]) - log_single[found[seen]]
        own = np.zeros(len(asked))
        own[known] = total[at[known]]
        base = model.base(own)
        return known, base, base + score

    return answer


_ANSWERS = "first bigint, kind int, ids array<bigint>, steps binary, sums binary"


def _answer(model: Model):
    """Per message to a partition, packed: which of its rows get something, and what is added to each.

    Rare contexts add known tokens, base score and score, for themselves and for the pair;
    other pairs add to the score only.
    """

    def run(key: tuple, asked: pa.Table, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        held = {k: [np.zeros(0, t) for t in ("<u8", "<u8", "<i8")] for k in (FREQUENT, RARE_WORD, RARE_CONTEXT)}
        told = table.filter(pc.equal(table.column("kind"), WORD_COUNTS))
        words, _, numbers = _counted(_joined(told, "keys", "<u8"), None, _joined(told, "counts", "<i8"))
        table = table.filter(pc.not_equal(table.column("kind"), WORD_COUNTS))
        for i, kind in enumerate(table.column("kind").to_pylist()):
            keys, codes, counts = (table.column(c)[i].as_buffer() for c in ("keys", "codes", "counts"))
            keys = model.frequent_pairs(part, np.frombuffer(keys, "<u4")) if kind == FREQUENT else np.frombuffer(keys, "<u8")
            held[kind] = [keys, np.frombuffer(codes, "<u8"), np.frombuffer(counts, "<i8")]
        rare, answers = _rare_contexts(model, *held[RARE_CONTEXT], words, numbers), []
        for i, (kind, first) in enumerate(zip(asked.column("kind").to_pylist(), asked.column("first").to_pylist())):
            sizes, keys, codes = (asked.column(c)[i].as_buffer() for c in ("sizes", "keys", "codes"))
            if kind == SUMS:
                answers.append((first, kind, asked.column("ids")[i].as_py(), b"", keys.to_pybytes()))
                continue
            sizes = np.frombuffer(sizes, "<u4")
            who = np.repeat(np.arange(len(sizes)), sizes)
            if kind == RARE_CONTEXT:
                values = rare(np.frombuffer(keys, "<u8"), np.frombuffer(codes, "<u4"))
            else:
                keys = model.frequent_pairs(part, np.frombuffer(keys, "<u4")) if kind == FREQUENT else np.frombuffer(keys, "<u8")
                at, seen = _found(held[kind][0], keys)
                who, values = who[seen], [model.gains(kind, at[seen], held[kind][0], held[kind][2])]
            own, at = np.unique(who, return_inverse=True)
            if len(own):
                sums = np.stack([np.bincount(at, v, len(own)) for v in values])
                answers.append((first, kind, [], np.diff(own, prepend=0).astype("<u4").tobytes(), sums.tobytes()))
        return pa.Table.from_batches([_batch(answers, _ANSWERS)])

    return run


_SCORES = "doc_id bigint, tokens double, known double, base double, score double"


def _add_up(key: tuple, answers: pa.Table) -> pa.Table:
    """All answers to one chunk of texts, as one row per text."""
    kinds = answers.column("kind").to_pylist()
    own = kinds.index(SUMS)
    total = np.frombuffer(answers.column("sums")[own].as_buffer(), "<f8").reshape(-1, 4).T.copy()
    for i, kind in enumerate(kinds):
        if kind != SUMS:
            who = np.cumsum(np.frombuffer(answers.column("steps")[i].as_buffer(), "<u4"))
            sums = np.frombuffer(answers.column("sums")[i].as_buffer(), "<f8").reshape(-1, len(who))
            total[-len(sums) :, who] += sums
    columns = dict(zip(("tokens", "known", "base", "score"), map(pa.array, total)))
    return pa.table({"doc_id": pa.array(answers.column("ids")[own].as_py(), pa.int64())} | columns)


def katz_scores(docs: DataFrame, folds: int = 7, held_out: int = 2, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model of the rows that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (single
    words with one added to each count) and score. A row is held out if crc32 of its
    doc_id as text leaves ``held_out`` when divided by ``folds``; rows without
    doc_id are not. Every task holds at most ``frequent`` words. A null text
    has only its end token. Repeated rows count and are scored each; other columns
    are ignored.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    part_bits = min(WORD_BITS, max(PAIR_BITS - 32, ceil(log2(size / _PART_BYTES + 1))))
    model, table = train(docs.where(~fold), part_bits, min(frequent, FREQUENT_WORDS))
    asked = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(_requests(model), _REQUESTS)
    answers = asked.groupBy("part").cogroup(table.groupBy("part")).applyInArrow(_answer(model), _ANSWERS)
    sums = answers.groupBy("first").applyInArrow(_add_up, _SCORES)
    return sums.select(
        "doc_id", fold.alias("held_out"), F.col("tokens").cast("bigint").alias("n_tokens"), F.col("known").cast("bigint").alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score",
    )
