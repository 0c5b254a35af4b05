"""Encode and decode text with a SentencePiece vocabulary as a unigram model.

Spaces become the marker U+2581, one marker goes in front, and the pieces with
the highest sum of log scores are chosen by a Viterbi search over a double-array
trie. A character that no piece covers is written as its UTF-8 bytes. No piece
reaches from one marked word into the next, nor from letters into other
characters, so the best pieces of a text are the best pieces of these parts, and
each distinct part is solved once.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
# Marked words, cut between letters and other characters too.
_LETTER = r"[^\W\d_²³¹]"
_WORD = re.compile(rf"{MARK}*{_LETTER}+|{MARK}*(?:(?!{MARK}|{_LETTER}).)+|{MARK}+", re.S)
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with log scores; ``byte_ids`` are the ids of the 256 byte pieces."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    control: frozenset[int]


def load_vocabulary(model: bytes) -> Vocabulary:
    """Read a SentencePiece model file.

    A unigram file stores log scores. A merge-rank file stores minus the rank,
    which is turned into a log score by Zipf's law: a piece's share falls with
    its rank.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    pieces, scores = processor.id_to_piece(list(ids)), processor.get_score(list(ids))
    control = frozenset(i for i in ids if processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))
    byte_ids = [i for i in ids if processor.is_byte(i)]
    if min(scores) < -1000:
        total = log(sum(1 / r for r in range(1, len(pieces) + 1)))
        scores = [-log(1 - s) - total for s in scores]
    if len(byte_ids) != 256 or not all(_WORD.fullmatch(p) for i, p in enumerate(pieces) if i not in {*control, *byte_ids}):
        raise ValueError("the vocabulary needs 256 byte pieces, and no piece may span two words")
    return Vocabulary(pieces, scores, byte_ids, control)


class DoubleArrayTrie:
    """Two arrays in place of nodes: the child of s by code c is t = base[s] + c if check[t] == s."""

    def __init__(self, entries: dict[str, int]):
        often = Counter(c for word in entries for c in word)
        self.codes = {c: i for i, (c, _) in enumerate(often.most_common(), 1)}  # frequent ones lie close together
        children: dict[str, list[str]] = {}
        for prefix, c in dict.fromkeys((word[:i], word[i]) for word in entries for i in range(len(word))):
            children.setdefault(prefix, []).append(c)
        room = len(self.codes) + 2
        self.base, self.check, self.value = (array("i", [x]) * room for x in (0, -1, -1))
        self.check[0] = self.check[1] = 0  # no state ever moves into these two
        free = dense = 2
        queue = [("", 0)]
        for prefix, state in queue:
            codes = sorted(self.codes[c] for c in children.get(prefix, ()))
            if not codes:
                continue
            while self.check[free] != -1:
                free += 1
                self._grow(free, room)
            # A lone child fills the first gap; several need room, sought beyond the dense part.
            first = free if len(codes) == 1 else max(free, dense)
            start = tried = max(1, first - codes[0])
            self._grow(start + codes[-1], room)
            while any(self.check[start + c] != -1 for c in codes):
                start += 1
                self._grow(start + codes[-1], room)
            if start - tried > 20:
                dense = start + codes[0]
            self.base[state] = start
            for c in children[prefix]:
                word, child = prefix + c, start + self.codes[c]
                self.check[child], self.value[child] = state, entries.get(word, -1)
                queue.append((word, child))

    def _grow(self, last: int, room: int) -> None:
        while len(self.check) <= last:
            self.base.extend([0] * room)
            self.check.extend([-1] * room)
            self.value.extend([-1] * room)


class PieceCoder:
    """Encodes to and decodes from ids; keeps at most ``keep`` solved words."""

    def __init__(self, vocabulary: Vocabulary, keep: int = 500_000):
        self.vocabulary, self.keep = vocabulary, keep
        own = {*vocabulary.control, *vocabulary.byte_ids}
        normal = {p: i for i, p in reversed(list(enumerate(vocabulary.pieces))) if i not in own}
        self.trie = DoubleArrayTrie(normal)
        self.unknown = min(vocabulary.scores[i] for i in normal.values()) - _UNKNOWN_PENALTY
        self.solved: dict[str, bytes] = {}
        texts = [p.replace(MARK, " ").encode() for p in vocabulary.pieces]
        for b, i in enumerate(vocabulary.byte_ids):
            texts[i] = bytes([b])
        for i in vocabulary.control:
            texts[i] = b""
        self.texts = texts

    def best_pieces(self, word: str) -> list[int]:
        """The ids of the best segmentation; of equal ones, that with the longest last piece."""
        trie, scores = self.trie, self.vocabulary.scores
        base, check, value, n = trie.base, trie.check, trie.value, len(word)
        codes = [trie.codes.get(c, 0) for c in word]
        best, start, piece = [-1e300] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        best[0] = 0.0
        for i in range(n):
            here, state, single = best[i], 0, False
            for j in range(i, n):
                code = codes[j]
                child = base[state] + code
                if not code or child >= len(check) or check[child] != state or not child:
                    break
                state = child
                found = value[state]
                if found >= 0:
                    score = here + scores[found]
                    if score > best[j + 1]:
                        best[j + 1], start[j + 1], piece[j + 1] = score, i, found
                    single = single or j == i
            if not single and here + self.unknown > best[i + 1]:
                best[i + 1], start[i + 1], piece[i + 1] = here + self.unknown, i, -1
        ids, end = [], n
        while end:
            if piece[end] < 0:
                ids.extend(self.vocabulary.byte_ids[b] for b in reversed(word[start[end] : end].encode()))
            else:
                ids.append(piece[end])
            end = start[end]
        return ids[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.int32)
        words, solved = _WORD.findall(MARK + text.replace(" ", MARK)), self.solved
        if len(solved) > self.keep:
            solved.clear()
        for word in set(words).difference(solved):
            solved[word] = array("i", self.best_pieces(word)).tobytes()
        return np.frombuffer(b"".join(map(solved.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: bytes joined, markers back to spaces, without the marker in front."""
        data = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return data.decode(errors="replace").removeprefix(" ")


_coders: dict[int, PieceCoder] = {}


def _coder(model: bytes) -> PieceCoder:
    """The worker's coder of this model, kept from task to task."""
    key = hash(model)
    if key not in _coders:
        _coders.clear()
        _coders[key] = PieceCoder(load_vocabulary(model))
    return _coders[key]


def _encode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = part.column("text").to_pylist()
                ids = [coder.encode(t) for t in texts]
                same = [coder.decode(i) == (t or "").replace(MARK, " ") for t, i in zip(texts, ids)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(ends), pa.int64()), lists, pa.array(same)],
                    ["doc_id", "n_pieces", "piece_ids", "round_trip"],
                )

    return run


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_pieces, piece_ids and round_trip for every row of ``docs`` (doc_id, text).

    ``model`` is the content of a SentencePiece file. ``round_trip`` tells whether
    decoding gives the text back; a marker character inside a text counts as the
    space that it becomes. Null and empty texts have no pieces; repeated rows are
    encoded each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return docs.mapInArrow(_encode(model), "doc_id bigint, n_pieces bigint, piece_ids array<int>, round_trip boolean")


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            texts = [None if i is None else coder.decode(np.array(i, np.int64)) for i in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return run


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text for every row of ``encoded`` (doc_id, piece_ids); null ids give a null text."""
    return encoded.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("piece_ids").cast("array<int>").alias("piece_ids")).mapInArrow(
        _decode(model), "doc_id bigint, text string"
    )
