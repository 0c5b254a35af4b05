"""Repair the structure of chat conversations at the least cost.

A sound conversation is an optional system turn followed by exchanges of one user and
one assistant turn. Repairs are weighted deductions over items (turns read, place in
that pattern): keep a turn, change its role, delete it, or insert an empty turn. An
agenda pops items in the order of (cost, audit), where the audit is the string of edit
initials. Every deduction makes both larger, so the first derivation of an item is its
lightest, and a run of turns is solved once the wanted items are popped.

Conversations are read turn by turn in runs of bounded length. A run's lightest
derivations depend only on the roles and faults of its turns, so equal runs are solved
once per worker, and joining them to those of the turns before is one more deduction.
Edits on which all open derivations agree are final and leave memory at once. A
conversation of any length therefore takes one pass and little memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import count
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WHOLE = (0, 3)
_FILL = ("user", "user", "assistant", "user")  # the role of an inserted or changed turn at each place
_BLANKS = " \t\n\v\f\r"
RUN = 256  # turns solved at a time
# Whatever follows one place can follow any other for two inserts, or a deleted system turn and an insert, more.
_LEAD = max(2 * INSERT_COST, DELETE_COST + INSERT_COST)


@lru_cache(maxsize=50_000)
def lightest(turns: str, place: int, last: bool) -> dict[int, tuple[int, str]]:
    """(cost, audit) of the lightest edits of ``turns`` from ``place``, by the place they lead to.

    A turn is the initial of its role, in upper case if it is truncated, or ``-`` if it
    must be deleted. With ``last``, only the lightest edits that end the pattern are returned.
    """
    agenda, known, found = [(0, "", 0, place)], set(), {}
    while agenda:
        cost, audit, read, place = heappop(agenda)
        if (read, place) in known:
            continue
        known.add((read, place))
        if read == len(turns) and (not last or place in _WHOLE):
            found[place] = cost, audit
            if last:
                break
        filled = _NEXT[place, _FILL[place][0]]
        heappush(agenda, (cost + INSERT_COST, audit + INSERT, read, filled))
        if read < len(turns):
            turn = turns[read]
            heappush(agenda, (cost + DELETE_COST, audit + DELETE, read + 1, place))
            if turn != "-":
                kept = cost + TRUNCATED_COST * turn.isupper()
                heappush(agenda, (kept + REROLE_COST, audit + REROLE, read + 1, filled))
                if (place, turn.lower()) in _NEXT:
                    heappush(agenda, (kept, audit + KEEP, read + 1, _NEXT[place, turn.lower()]))
    return found


class Repair:
    """One conversation, given turn by turn in order; ``emit`` receives each repaired (role, text) in order."""

    def __init__(self, conv_id: int | None, emit: Callable[[str, str], None]):
        self.conv_id, self.emit = conv_id, emit
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.first = self.last = self.before = None  # turn numbers, and the last role's initial
        self.numbers = self.place = 0
        self.seen: set[bytes] = set()
        self.waiting: deque[tuple[str, str]] = deque()  # turns whose edits are open
        self.run: list[str] = []
        self.open: dict[int, tuple[int, str]] = {0: (0, "")}
        self.audit: list[str] = []

    def add(self, number: int | None, role: str | None, text: str | None) -> None:
        role, text = " " if role is None else role, " " if text is None else text
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.numbers = number, self.numbers + 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        said = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        body = text.rstrip(_BLANKS)
        turn = initial if initial and initial in "sua" else "x"
        if not body:
            self.blank += 1
            turn = "-"
        elif said in self.seen:
            self.duplicate += 1
            turn = "-"
        elif body[-1] not in ".!?":
            self.truncated += 1
            turn = turn.upper()
        self.seen.add(said)
        self.run.append(turn)
        self.waiting.append((role, text))
        if len(self.run) == RUN:
            self._solve(last=False)

    def _solve(self, last: bool) -> None:
        run, ends = "".join(self.run), {}
        for place, (cost, audit) in self.open.items():
            for end, (more, edits) in lightest(run, place, last).items():
                ends[end] = min(ends.get(end, (float("inf"), "")), (cost + more, audit + edits))
        least = min(ends.values())
        ends = {0: least} if last else {end: o for end, o in ends.items() if o[0] <= least[0] + _LEAD}
        final = commonprefix([audit for _, audit in ends.values()])
        self.run, self.open = [], {end: (cost, audit[len(final) :]) for end, (cost, audit) in ends.items()}
        self.audit.append(final)
        for edit in final:
            role, text = (_FILL[self.place], "") if edit == INSERT else self.waiting.popleft()
            if edit != DELETE:
                role = _FILL[self.place] if edit == REROLE else role
                self.place = _NEXT[self.place, role[0]]
                self.emit(role, text)

    def close(self) -> None:
        self._solve(last=True)
        self.cost = self.open[0][0]

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.numbers


def _read(batches: Iterator[pa.RecordBatch], start: Callable[[int | None], Repair]) -> Iterator[list[Repair]]:
    """Read sorted turns; after every slice, return the conversations that ended in it."""
    repair, closed = None, []
    for batch in batches:
        for at in range(0, len(batch), 1000):
            for conv_id, number, role, text, there in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)):
                if repair is None or conv_id != repair.conv_id:
                    if repair:
                        repair.close()
                        closed.append(repair)
                    repair = start(conv_id)
                if there:
                    repair.add(number, role, text)
            yield closed
            closed = []
    if repair:
        repair.close()
        yield [repair]


def _table(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), columns.values())], list(columns))


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = dict.fromkeys(("conv_id", *_COUNTS), pa.int64()) | {"audit": pa.string(), "repaired_sha256": pa.string()}
_TURN = {"conv_id": pa.int64(), "position": pa.int64(), "role": pa.string(), "text": pa.string()}


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digests = {}

    def start(conv_id: int | None) -> Repair:
        digest, joint = hashlib.sha256(), b""

        def emit(role: str, text: str) -> None:
            nonlocal joint
            digest.update(joint + f"{role}:{text}".encode())
            joint = b"\n"

        digests[conv_id] = digest
        return Repair(conv_id, emit)

    for closed in _read(batches, start):
        if closed:
            yield _table(
                [(r.conv_id, *(getattr(r, c) for c in _COUNTS), "".join(r.audit), digests.pop(r.conv_id).hexdigest()) for r in closed],
                _REPORT,
            )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []

    def start(conv_id: int | None) -> Repair:
        numbers = count(1)
        return Repair(conv_id, lambda role, text: rows.append((conv_id, next(numbers), role, text)))

    for _ in _read(batches, start):
        if rows:
            yield _table(rows, _TURN)
            rows.clear()


def _in_order(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All turns of a conversation together, by turn number; ``there`` is false for mere ids."""
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    rows = turns.select(conv_id, F.col("turn").cast("bigint").alias("turn"), "role", "text", F.lit(True).alias("there"))
    if conversations is not None:
        none = F.lit(None)
        rows = rows.union(conversations.select(conv_id, none.cast("bigint"), none.cast("string"), none.cast("string"), F.lit(False)))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after repair: conv_id, position from 1, role and text.

    See :func:`repair_reports` for what is repaired. A conversation of deleted turns
    only has no rows.
    """
    return _in_order(turns).mapInArrow(_repaired, "conv_id bigint, position bigint, role string, text string")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and lightest repair.

    Turns stand in the order of ``turn``, nulls first, and of role and text where numbers
    repeat. A turn has one fault at most: it is ``blank``, a ``duplicate`` of an earlier
    role and text, or ``truncated``, as its text does not end in ``.``, ``!`` or ``?``.
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles may not
    follow each other. ``cost`` and ``audit`` describe the repair, with one initial per
    edit: Keep, Rerole, Delete, Insert. ``repaired_sha256`` covers the lines ``role:text``
    of the repaired turns.

    A null role or text reads as one space. Turns without conv_id form one conversation.
    Repeated rows are duplicates; other columns are ignored. ``conversations`` (conv_id)
    names conversations to report even if they have no turns: they have no faults and
    nothing to repair.
    """
    counts = ", ".join(f"{c} bigint" for c in ("conv_id", *_COUNTS))
    return _in_order(turns, conversations).mapInArrow(_reports, f"{counts}, audit string, repaired_sha256 string")
