"""Conversation repair against a search over all edits. All turns are made up for the test."""

import random
from collections import defaultdict

import pytest

from visaledger.llm import conversations

WHITE = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """Faults and the (cost, audit) that a plain search from the last turn to the first finds."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.rstrip(WHITE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "a": (0, ""), "u": (2, "I"), "s": (4, "II")}
    for (role, _), fault in reversed(list(zip(rows, faults))):
        options = defaultdict(list)
        for state, allowed in follows.items():
            options[state].append((3 + best[state][0], "D" + best[state][1]))
            if fault in (None, "truncated"):
                extra = fault is not None
                for new in allowed:
                    if role[:1] == new:
                        options[state].append((extra + best[new][0], "K" + best[new][1]))
                    if new in "ua":
                        options[state].append((2 + extra + best[new][0], "R" + best[new][1]))
        for _ in follows:  # inserts may follow each other
            for state, allowed in follows.items():
                options[state] += [(2 + min(options[new])[0], "I" + min(options[new])[1]) for new in allowed if new in "ua"]
                options[state] = [min(options[state])]
        best = {state: min(found) for state, found in options.items()}
    return faults, best[""]


def random_rows(size):
    roles = ["user", "assistant", "system", "user", "assistant", "tool", " ", ""]
    texts = ["Yes.", "No!", "Why?", "open end", "", " \t", "Yes.", *(f"Turn {i}." for i in range(size))]
    return [(random.choice(roles), random.choice(texts)) for _ in range(size)]


@pytest.mark.parametrize("span_bits", [10, 1])
def test_repairs_equal_a_plain_search(spark, monkeypatch, span_bits):
    """Also in spans of two turns, which must not change a thing."""
    monkeypatch.setattr(conversations, "SPAN_BITS", span_bits)
    random.seed(5)
    given = {c: random_rows(random.choice([1, 2, 3, 5, 8, 13])) for c in range(150)} | {500: random_rows(300)}
    numbers = {c: sorted(random.sample(range(-3, 2 * len(rows)), len(rows))) for c, rows in given.items()}
    turns = spark.createDataFrame([(c, t, *row) for c, rows in given.items() for t, row in zip(numbers[c], rows)],
                                  "conv_id long, turn long, role string, text string").repartition(5).persist()
    repairs = conversations.find_repairs(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    repaired = defaultdict(list)
    for r in conversations.repair_turns(turns, repairs).collect():
        repaired[r.conv_id].append((r.position, r.role, r.text, r.edit))
    assert found.keys() == given.keys()
    for c, rows in given.items():
        faults, (cost, audit) = plain_repair(rows)
        r = found[c]
        assert (r.cost, r.audit) == (cost, audit), (c, rows)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert r.gaps == numbers[c][-1] - numbers[c][0] + 1 - len(rows)
        kept, source = [], iter(rows)
        for edit in audit:
            row = ("", "") if edit == "I" else next(source)
            if edit != "D":
                kept.append((edit, row))
        assert [(e, t) for _, _, t, e in repaired[c]] == [(e, t) for e, (_, t) in kept]
        roles = "".join(role[0] for _, role, _, _ in repaired[c])
        assert roles.removeprefix("s").replace("ua", "") == "" and roles != "s"
        assert all(role == old for (_, role, _, e), (_, (old, _)) in zip(repaired[c], kept) if e == "K")


def test_nulls_ties_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string, digest string"
    turns = spark.createDataFrame([(1, None, "user", "Hi.", "x"), (1, None, "user", "Hi.", "x"), (1, 4, "assistant", "Yes.", "x"),
                                   (2, None, None, None, None), (3, 0, "user", "Ask?", None), (3, 0, "user", "Ask?", None)], schema)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.find_repairs(turns).collect()}
    assert found == {1: (0, 0, 1, 0, 1, 3, "KDK"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 1, 0, 1, 5, "KDI")}
    none = turns.where("conv_id = 0")
    assert not conversations.find_repairs(none).collect()
    assert not conversations.repair_turns(none, conversations.find_repairs(none)).collect()
