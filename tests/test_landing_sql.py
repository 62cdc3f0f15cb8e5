"""Landing-zone queries equal their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from conftest import duckdb_rows, normalized_rows, tables
from visaledger.plans import landing
from visaledger.sources.expected_sql import REFERENCE_SQL

QUERIES = {
    "parse_release_names": landing.release_names,
    "plan_ingest": landing.ingest_plan,
    "ingest_summary": landing.ingest_summary,
    "changed_sources": landing.changed_sources,
    "source_lineage": landing.source_lineage,
    "allow_list_projection": landing.projected_sheet_rows,
    "serial_dates_to_text": landing.sheet_dates,
    "canonical_numbers": landing.sheet_numbers,
    "ingest_filing_releases": landing.ingested_filings,
    "ingest_restart": landing.restart_after_stop,
    "discover_releases": landing.new_releases,
    "read_petition_csv": landing.petition_records,
    "ingest_petition_releases": landing.ingested_petitions,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = tables(scale)
    cols, expected = duckdb_rows(REFERENCE_SQL[name], folder)
    result = QUERIES[name](spark, folder)
    assert result.columns == cols
    actual = normalized_rows(result.collect(), cols)
    wanted = normalized_rows(expected, cols)
    assert len(actual) == len(wanted)
    mismatches = [(a, w) for a, w in zip(actual, wanted) if a != w]
    assert not mismatches, f"{name}: {len(mismatches)} differing rows, first {mismatches[:2]}"
