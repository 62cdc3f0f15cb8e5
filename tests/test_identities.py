"""Employer identities against a plain search over all links. All names and tax ids are invented for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from visaledger.operators.identities import employer_identities

SCHEMA = "case_number string, employer_key string, employer_fein string"


def searched(rows) -> set[tuple]:
    """Grow each group from one row until no other row shares a key or a tax id with it."""
    rows = {(c, k, "".join(d for d in t or "" if d in "0123456789")) for c, k, t in rows}
    left, found = {r for r in rows if r[1] is not None and r[2]}, set()
    while left:
        group, size = {next(iter(left))}, 0
        while len(group) > size:
            size = len(group)
            keys, taxes = {r[1] for r in group}, {r[2] for r in group}
            group |= {r for r in left if r[1] in keys or r[2] in taxes}
        left -= group
        if len(keys) > 1 or len(taxes) > 1:
            found.add((min(keys), tuple(sorted(keys)), tuple(sorted(taxes)), len({r[0] for r in group})))
    return found


def chain(n):
    """Keys and tax ids in one long chain, in no order."""
    names = random.Random(1).sample(range(1000, 9999), n)
    return [(f"C{i}", f"EMPLOYER {names[i // 2 * 2]}", f"{names[(i + 1) // 2 * 2 - 1]}") for i in range(n - 1)]


@pytest.mark.parametrize("rows", [
    [("A", "ACME", "12-3"), ("B", "ACME", "123"), ("B", "ACME", "12 3"), ("C", "ZEN", "9")],  # one id written in several ways
    [("A", "ACME", "1"), ("A", "ACME", "2"), ("B", "", "2"), ("C", "tÜV", "7"), ("D", "TÜV", "7"), ("E", None, "7"), ("F", "TÜV", None),
     ("G", "TÜV", "none"), ("H", "ZEN", "1")],
    chain(60) + [(f"D{i}", f"SHARED {i}", "000000000") for i in range(300)],
    [],
], ids=["spellings", "odd rows", "chain and common id", "empty"])
def test_groups_equal_a_search(spark, rows):
    table = spark.createDataFrame(rows + rows[:3], SCHEMA).orderBy(F.rand(3))
    found = employer_identities(table).collect()
    assert len(found) == len(searched(rows))
    assert {(r.group_key, tuple(r.employer_keys), tuple(r.tax_ids), r.cases) for r in found} == searched(rows)
