"""Answers worked out by hand for the marts and rankings, over eight filings invented for the test."""

from __future__ import annotations

import pytest

from visaledger.operators import marts, reports

FACT = """employer_key string, worksite_state string, wage_level string, annual_wage double, worker_positions int, seniority string,
    is_new_employment boolean, is_change_employer boolean, is_full_time boolean, is_wage_valid boolean, is_certified boolean,
    is_h1b boolean, fiscal_year int, role_family string, is_data_role boolean"""


def row(employer, state, level, wage, positions=1, seniority="mid", new=False, change=False, full_time=True, valid=True,
        certified=True, h1b=True):
    return (employer, state, level, wage, positions, seniority, new, change, full_time, valid, certified, h1b, 2025, "data_analyst", True)


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        row("ACME", "NY", "I", 100_000.0, new=True), row("ACME", "NY", "II", 120_000.0, 3, "entry", change=True),
        row("ACME", "CA", None, 90_000.0), row("ACME", None, "II", 10.0, valid=False),
        row("ZEN", "NY", "II", 200_000.0, 2, full_time=False), row(None, "NY", "II", 130_000.0),
        row("ZEN", "NY", "II", 1e5, certified=False), row("ZEN", "NY", "II", 1e5, h1b=False),
    ], FACT).repartition(3)


@pytest.fixture(scope="module")
def employers(spark):
    return spark.createDataFrame([("ACME", "Acme Inc", "NJ"), ("ZEN", "Zen LLC", None)], "employer_key string, display_name string, hq_state string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([("data_analyst", "Data Analyst", "Analyst")], "role_family string, role string, role_group string")


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_employer_role_year(fact, employers):
    assert rows(marts.employer_role_year(fact, employers)) == {
        ("ACME", "Acme Inc", "NJ", 2025, "data_analyst", True, 4, 6, 1, 1, 2, 2, 100_000, 95_000, 110_000),
        ("ZEN", "Zen LLC", None, 2025, "data_analyst", True, 1, 2, 0, 0, 0, 1, None, None, None)}


def test_wage_distribution(fact):
    two = (2, 121_000, 122_500, 125_000, 127_500, 129_000)
    expected = {("I", "NY"): (1, *[100_000] * 5), ("I", "ALL"): (1, *[100_000] * 5), ("II", "NY"): two, ("II", "ALL"): two,
                ("Unknown", "CA"): (1, *[90_000] * 5), ("Unknown", "ALL"): (1, *[90_000] * 5),
                ("ALL", "ALL"): (4, 93_000, 97_500, 110_000, 122_500, 127_000)}
    found = {(r.wage_level, r.worksite_state): tuple(r)[4:] for r in marts.wage_distribution(fact).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in found)


def test_states_and_roles(fact, employers, labels):
    states = marts.state_role_year(fact)
    assert rows(states) == {(2025, "NY", "data_analyst", 4, 2, 120_000), (2025, "CA", "data_analyst", 1, 1, 90_000)}
    assert rows(marts.employer_state_role_year(fact, employers)) == {
        ("Acme Inc", 2025, "data_analyst", "NY", 2, 110_000), ("Acme Inc", 2025, "data_analyst", "CA", 1, 90_000),
        ("Zen LLC", 2025, "data_analyst", "NY", 1, None)}
    assert rows(marts.role_totals(fact)) == {(2025, "data_analyst", 6, 2)}
    ranked = reports.rank_states(states, labels)
    assert rows(ranked, "state", "role", "rank_in_role") == {("NY", "Data Analyst", 1), ("CA", "Data Analyst", 2)}
    assert rows(reports.top_ranked(ranked, 1), "state") == {("NY",)}


def test_sponsor_ranking(spark, fact, employers, labels):
    by_role = marts.employer_role_year(fact, employers)
    outcomes = spark.createDataFrame([("ACME", 2025, 5, 1), ("ZEN", 2024, 7, 0)],
                                     "employer_key string, fiscal_year int, new_employment_approved bigint, new_employment_denied bigint")
    assert rows(reports.rank_sponsors(by_role, outcomes, labels)) == {
        ("ACME", "Acme Inc", "NJ", 2025, "Data Analyst", "Analyst", 4, 2, 1, 100_000, 5, 1, 1),
        ("ZEN", "Zen LLC", None, 2025, "Data Analyst", "Analyst", 1, 0, 0, None, None, None, 2)}
    assert rows(reports.eligible_employers(by_role)) == {("ACME", 4)}
