"""Conversation repair against a search through all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import groupby

import pytest

from fleetscope.llm.conversations import RUN, cheapest_edits, repair_report

VISIBLE = " \t\n\x0b\f\r"


def plain_search(turns):
    """Cost and edits of the best path over ``(initial, must go, truncated)``, by cost, then alphabet."""
    following = {"": {"s", "u"}, "s": {"u"}, "u": {"a"}, "a": {"u"}}
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        given = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", i, given))
        if i < len(turns):
            initial, gone, short = turns[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
            if not gone:
                heapq.heappush(heap, (cost + 2 + short, edits + "R", i + 1, given))
                if initial in following[last]:
                    heapq.heappush(heap, (cost + short, edits + "K", i + 1, initial))


@pytest.mark.parametrize("most", [6, 12, 3 * RUN])
def test_edits_are_the_cheapest(most):
    draw = random.Random(most)
    for _ in range(400 if most < RUN else 40):
        letters = "".join(draw.choice("suauauauxSUAX--") for _ in range(draw.randint(0, most)))
        turns = [(c.lower(), c == "-", c.isupper()) for c in letters]
        assert cheapest_edits(letters) == plain_search(turns), letters


def test_time_grows_with_the_turns():
    cost, edits = cheapest_edits("ua-uU" * 20_000)
    assert len(edits.replace("I", "")) == 100_000 and cost > 100_000


def plain_report(rows):
    """The report of one conversation's ``(turn, role, text)``."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults, turns = set(), [], []
    for _, role, text in rows:
        body = text.rstrip(VISIBLE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else
                      "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role[:1], faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
    cost, edits = plain_search(turns)
    numbers = [t for t, _, _ in rows if t is not None]
    lines, last, left = [], "", iter(rows)
    for edit in edits:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if last == "u" else "user"
        lines.append(f"{role}:{text}")
        last = role[0]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_equals_a_plain_one(spark):
    draw = random.Random(11)
    texts = ["Hello there.", "Fine", "Why?", "é!", "", " \n", None, "long " * 5000 + "end.", "line\nline."]
    rows = [(c or None, draw.choice([None, *range(9)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             draw.choice(texts), "extra") for c in range(80) for _ in range(draw.randint(1, 12))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string")
    ids = spark.createDataFrame([(c or None,) for c in range(81)] * 2, "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    expected = {k: plain_report([r[1:4] for r in group]) for k, group in groupby(rows, lambda r: r[0])}
    assert found == expected | {80: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert repair_report(turns.limit(0), ids.limit(0)).collect() == []
