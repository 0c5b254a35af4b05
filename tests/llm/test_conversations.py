"""Conversation repair against a search through all edits; the chat turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from ledgerscope.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
BLANK = " \t\n\v\f\r"


def cheapest(rows):
    """(cost, audit, repaired turns) by trying every edit, kept only per turns read and roles so far."""
    seen, options = set(), [(0, "", ())]
    for role, text in rows:
        must_go = not text.strip(BLANK) or (role, text) in seen
        seen.add((role, text))
        cut = text.rstrip(BLANK)[-1:] not in (".", "!", "?")
        grown = []
        for cost, audit, done in with_inserts(options):
            grown.append((cost + 3, audit + "D", done))
            if not must_go:
                grown += [(cost + cut, audit + "K", (*done, (role, text)))]
                grown += [(cost + cut + 2, audit + "R", (*done, (r, text))) for r in ("user", "assistant")]
        options = best_by_pattern(grown)
    whole = [o for o in with_inserts(options) if re.fullmatch("(s?(ua)+)?", initials(o[2]))]
    return min(whole, key=lambda o: o[:2])


def initials(done):
    return "".join(role[:1] or "-" for role, _ in done)


def with_inserts(options):
    out, new = list(options), options
    for _ in range(2):
        new = [(c + 2, a + "I", (*d, (r, ""))) for c, a, d in new for r in ("user", "assistant")]
        new = [o for o in new if re.fullmatch("s?(ua)*u?", initials(o[2]))]
        out += new
    return out


def best_by_pattern(options):
    best = {}
    for option in options:
        roles = initials(option[2])
        if re.fullmatch("s?(ua)*u?", roles):
            key = (roles[-1:], len(roles) == 0)
            best[key] = min(best.get(key, option), option, key=lambda o: o[:2])
    return list(best.values())


def random_turns(rng, n):
    texts = ["Yes.", "No!", "Why", "", " \t", "Fine?", "so it"]
    return [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(texts) + rng.choice(["", "", str(i) + "."])) for i in range(n)]


@pytest.mark.parametrize("run", [2, 3, 256])
def test_repairs_equal_an_exhaustive_search(monkeypatch, run):
    monkeypatch.setattr(cv, "RUN", run)
    rng = random.Random(5)
    for _ in range(400):
        rows = random_turns(rng, rng.randrange(0, 9))
        done = []
        repair = cv.Repair(1, lambda role, text: done.append((role, text)))
        for i, (role, text) in enumerate(rows):
            repair.add(i, role, text)
        repair.close()
        cost, audit, turns = cheapest(rows)
        assert (repair.cost, "".join(repair.audit), tuple(done)) == (cost, audit, turns), rows


def test_long_conversations_leave_memory_as_they_are_read():
    repair = cv.Repair(1, lambda role, text: None)
    most = 0
    for i in range(20_000):
        repair.add(i, "assistant" if i % 7 == 3 else "user", f"Turn {i}.")
        most = max(most, len(repair.waiting))
    repair.close()
    assert most <= 2 * cv.RUN and len("".join(repair.audit)) >= 20_000


def test_reports_and_turns_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello there.", "x"), (1, 4, "assistant", "Good day.", "x"),
        (2, None, "user", "No number.", None), (2, 3, None, "No role.", None), (2, 3, "user", None, None), (2, 3, "user", None, None),
        (None, 1, "assistant", "x" * 100_000, None),
        (4, 1, "user", "", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in cv.repair_reports(turns, ids).collect()}
    none = hashlib.sha256(b"").hexdigest()
    assert set(got) == {1, 2, None, 4, 9}
    assert tuple(got[1])[1:8] == (2, 0, 0, 0, 0, 0, "KKK")
    assert got[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello there.\nassistant:Good day.").hexdigest()
    assert (got[2].blank, got[2].duplicate, got[2].gaps, got[2].illegal, got[2].cost, got[2].audit) == (2, 0, 0, 3, 8, "KRDD")
    assert (got[None].truncated, got[None].cost, got[None].audit) == (1, 3, "D")
    assert tuple(got[4])[1:] == (0, 1, 0, 0, 0, 3, "D", none)
    assert tuple(got[9])[1:] == (0, 0, 0, 0, 0, 0, "", none)
    repaired = [tuple(r) for r in cv.repaired_turns(turns).where("conv_id = 1").orderBy("position").collect()]
    assert repaired == [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello there."), (1, 3, "assistant", "Good day.")]
    assert cv.repair_reports(turns.limit(0)).count() == 0 and cv.repaired_turns(turns.limit(0)).count() == 0
