"""Each warehouse query equals its DuckDB reference SQL on the shared tables."""

from __future__ import annotations

import pytest

from conftest import duckdb_rows, normalized_rows, tables
from visaledger.operators.expected_sql import REFERENCE_SQL
from visaledger.plans import queries as q
from visaledger.streaming import latest_cases

QUERIES = {
    "stage_filings": q.staged_filings,
    "employer_keys": q.employer_keys,
    "tax_digits": q.tax_digits,
    "annualize_wages": q.annual_wages,
    "fiscal_year_of_decision": q.decision_fiscal_years,
    "latest_release_per_case": q.latest_cases,
    "classify_titles": q.classified_titles,
    "classify_filings": q.classified_filings,
    "build_fact": q.fact,
    "certified_h1b_filter": q.certified_h1b_cases,
    "parse_measures": q.measures,
    "upsert_latest_cases_stream": latest_cases.stream_latest_cases,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = tables(scale)
    cols, expected = duckdb_rows(REFERENCE_SQL[name], folder)
    result = QUERIES[name](spark, folder)
    assert result.columns == cols, f"{name}: columns {result.columns} != {cols}"
    actual = normalized_rows(result.collect(), cols)
    wanted = normalized_rows(expected, cols)
    assert len(actual) == len(wanted), f"{name}: {len(actual)} rows, expected {len(wanted)}"
    mismatches = [(a, w) for a, w in zip(actual, wanted) if a != w]
    assert not mismatches, f"{name}: {len(mismatches)} differing rows, first {mismatches[:2]}"
