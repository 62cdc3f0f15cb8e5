"""How the build's steps move rows: what is sorted, shuffled, built and written. All cases below are invented for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import normalized_rows, tables
from visaledger.operators import cases, marts, petitions, reviews
from visaledger.operators.staging import STAGED_FILING_COLUMNS, stage_filings
from visaledger.plans import queries
from visaledger.plans.warehouse import Warehouse, open_warehouse
from visaledger.schemas import FILING_COLUMNS, FILING_SCHEMA
from visaledger.sources import workbook
from visaledger.streaming import latest_cases


def _plan(df) -> list[str]:
    """Lines of the physical plan, from the result down to the scans."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[-1].splitlines()


def _scratch(spark, prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse(spark, tables("sf0.001"), _scratch(spark, "scaling-"))


def _filings(spark, rows):
    """Filings given as (case, year, quarter, status); all else is the same for every case."""
    known = {"decision_date": "2025-03-10 00:00:00", "job_title": "Data Analyst", "visa_class": "H-1B"}
    full = [tuple({**known, "case_number": c, "case_status": s}.get(n) for n in FILING_COLUMNS) + (y, q, f"FY{y}_Q{q}.xlsx")
            for c, y, q, s in rows]
    return spark.createDataFrame(full, FILING_SCHEMA)


def test_rows_are_not_sorted_before_they_are_gathered_by_case(warehouse):
    plan = _plan(cases.latest_release(warehouse.staged_filings()))
    exchanges = [i for i, line in enumerate(plan) if "Exchange" in line]
    assert len(exchanges) == 1
    assert not any("Sort [" in line or "WindowGroupLimit" in line for line in plan[exchanges[0]:])


@pytest.mark.parametrize("slots", [cases.CASE_SLOTS, 64])
def test_only_repeated_cases_are_gathered(spark, monkeypatch, slots):
    monkeypatch.setattr(cases, "CASE_SLOTS", slots)  # with few slots, single rows share them with repeated cases
    rows = [(f"C-{i}", 2024, 1, "Certified") for i in range(300)]
    rows += [("C-7", 2025, 1, "Withdrawn"), ("C-7", 2024, 2, "Denied"), ("C-8", 2024, 1, "Certified"), ("C-9", 2024, 1, "Denied")]
    given = _filings(spark, rows)
    single, repeated = cases.single_and_repeated(given)
    alone = {r.case_number for r in single.collect()}
    assert not alone & {"C-7", "C-8", "C-9"} and single.count() + repeated.count() == len(rows)
    assert len(alone) == 297 if slots > 64 else len(alone) < 297
    found, expected = cases.newest_filings(given), cases.latest_release(stage_filings(given))
    assert normalized_rows(found.collect(), STAGED_FILING_COLUMNS) == normalized_rows(expected.collect(), STAGED_FILING_COLUMNS)


def test_few_single_rows_are_gathered_when_the_filter_fills(spark, monkeypatch):
    monkeypatch.setattr(cases, "CASE_SLOTS", 2 ** 14)
    rows = [(f"C-{i}", 2024, 1, "Certified") for i in range(20_000)] + [(f"C-{i}", 2025, 1, "Denied") for i in range(1000)]
    single, repeated = cases.single_and_repeated(_filings(spark, rows).select("case_number"))
    assert repeated.where("int(substr(case_number, 3)) < 1000").count() == 2000
    assert single.count() > 0.97 * 19_000  # the filter has 16 slots for each repeated case


def test_places_of_columns_are_looked_up_once_per_file(spark):
    cells = spark.createDataFrame([("a.xlsx", 1, ["C-1", "", "Denied"]), ("b.xlsx", 1, ["Certified", "C-2"])],
                                  "source_file string, row_number int, cells array<string>")
    headers = spark.createDataFrame([("a.xlsx", ["CASE_NUMBER", "VISA_CLASS", "CASE_STATUS"]), ("b.xlsx", ["CASE_STATUS", "CASE_NUMBER"])],
                                    "source_file string, headers array<string>")
    found = workbook.allow_list_projection(cells, headers)
    plan = _plan(found)
    join = next(i for i, line in enumerate(plan) if "Join" in line)
    assert not any("array_position" in line for line in plan[:join])
    assert sorted((r.case_number, r.case_status, r.visa_class) for r in found.collect()) == [("C-1", "Denied", None), ("C-2", "Certified", None)]


def test_releases_of_a_case_are_ranked_after_one_shuffle(warehouse):
    plan = _plan(reviews.role_totals_by_release(warehouse.staged_filings(), warehouse.rules()))
    gathered = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(case_number" in line]
    assert len(gathered) == 1
    assert not any("Sort [case_number" in line for line in plan[gathered[0]:])


def test_the_fact_is_written_without_partition_folders(warehouse):
    warehouse.fact()
    assert not [name for name in os.listdir(f"{warehouse.out_dir}/fact") if "=" in name]
    assert not os.path.exists(f"{warehouse.out_dir}/latest")


def test_titles_of_the_fact_are_classified_once_each(warehouse):
    rules, latest = warehouse.rules(), cases.latest_release(warehouse.staged_filings())
    known = cases.known_titles(warehouse.bronze_filings(), rules)
    fact, by_row = cases.build_fact(latest, rules, known), cases.build_fact(latest, rules)
    plan = _plan(fact)
    join = next(i for i, line in enumerate(plan) if "BroadcastHashJoin" in line)
    assert not any("RLIKE" in line for line in plan[:join])
    assert normalized_rows(fact.collect(), cases.FACT_COLUMNS) == normalized_rows(by_row.collect(), cases.FACT_COLUMNS)


def test_too_many_titles_are_left_to_the_rows(warehouse):
    assert cases.known_titles(warehouse.bronze_filings(), warehouse.rules(), most=2) is None


def test_cases_are_sorted_by_a_hash_first(warehouse):
    plan = _plan(cases.latest_release(warehouse.staged_filings()))
    assert any("Sort [_w" in line or "Sort [xxhash64" in line for line in plan)


def test_employer_keys_are_computed_after_repeated_names_are_gone(warehouse):
    pairs = petitions.filing_tax_pairs(warehouse.bronze_filings()).where(F.col("employer_key").isNotNull())
    plan = _plan(pairs)
    shuffles = [i for i, line in enumerate(plan) if "Exchange" in line]
    assert not any("regexp_replace" in line for line in plan[shuffles[-1]:])


def test_states_are_counted_without_sets(warehouse):
    ch = marts.employer_role_year(warehouse.fact(), warehouse.employers())
    assert not any("collect_set" in line for line in _plan(ch))


def test_a_check_builds_only_the_tables_that_it_reads(spark):
    folder = _scratch(spark, "checked-")
    for name in ("lca_filings", "uscis_petitions", "role_rules"):
        os.symlink(f"{tables('sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet")
    assert queries.unique_failures(spark, folder).count() == 0
    assert set(open_warehouse(spark, folder)._tables) == {"fact", "employers", "coverage"}


def test_a_stream_of_many_batches_rewrites_rows_only_a_few_times(spark):
    table, files, all_rows = f"{_scratch(spark, 'parts-')}/cases", 17, []
    merge = latest_cases.merge_batch(table)
    for i in range(files):
        # One case of its own per batch, and one that every batch has; the newest release comes in the middle.
        rows = [(f"C-{i}", 2024, 1, "Certified"), ("C-all", 2025 if i == 8 else 2024, 1 + i % 4, "Denied" if i == 8 else "Certified")]
        all_rows += rows
        merge(_filings(spark, rows).coalesce(1), i)
    expected = cases.latest_release(stage_filings(_filings(spark, all_rows)))
    got = latest_cases.read_case_table(spark, table, with_keys=True)
    assert normalized_rows(got.collect(), STAGED_FILING_COLUMNS) == normalized_rows(expected.collect(), STAGED_FILING_COLUMNS)
    assert [(first, last) for first, last, _ in latest_cases.table_parts(spark, table)] == [(0, 7), (8, 15), (16, 16)]
    written = sum(spark.read.parquet(f"{table}/{part}").count() for part in os.listdir(table))
    assert written <= 3 * len(all_rows)


def test_a_table_stored_as_one_snapshot_is_carried_on(spark):
    table = f"{_scratch(spark, 'snapshot-')}/cases"
    old = cases.latest_release(stage_filings(_filings(spark, [("C-1", 2024, 1, "Certified"), ("C-2", 2024, 1, "Certified")])))
    for version in (0, 1):
        old.write.parquet(f"{table}/v={version}")
    latest_cases.merge_batch(table)(_filings(spark, [("C-1", 2024, 2, "Withdrawn")]), 2)
    rows = latest_cases.read_case_table(spark, table).select("case_number", "case_status").collect()
    assert sorted(map(tuple, rows)) == [("C-1", "Withdrawn"), ("C-2", "Certified")]


def test_newest_rows_of_two_overlapping_sides_come_from_one_pass(spark):
    rows = [("C-1", 2024, 1, "Certified"), ("C-1", 2024, 2, "Denied"), ("C-1", 2024, 3, "Withdrawn"), ("C-2", 2024, 1, "Certified"),
            ("C-3", 2024, 2, "Denied"), ("C-4", 2024, 3, "Certified")]
    sides = {"old": F.col("source_quarter") < 3, "new": F.col("source_quarter") != 2}
    given = _filings(spark, rows).withColumns(sides)
    found = cases.latest_of_each(stage_filings(given, keep=tuple(sides)), tuple(sides))
    assert sum("Exchange" in line for line in _plan(found)) == 1
    for side, rule in sides.items():
        expected = cases.latest_release(stage_filings(_filings(spark, rows).where(rule)))
        got = found.where(side)
        assert normalized_rows(got.collect(), STAGED_FILING_COLUMNS) == normalized_rows(expected.collect(), STAGED_FILING_COLUMNS)
    again = cases.newest_filings(given, tuple(sides))
    columns = [*STAGED_FILING_COLUMNS, *sides]
    assert normalized_rows(again.collect(), columns) == normalized_rows(found.collect(), columns)
