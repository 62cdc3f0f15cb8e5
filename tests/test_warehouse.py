"""Known answers of the warehouse build on a small bronze table built here.

All employers, tax ids and cases below are invented for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import tables
from visaledger.operators import marts, quality, reports
from visaledger.plans.warehouse import Warehouse, open_warehouse
from visaledger.schemas import FILING_COLUMNS, FILING_SCHEMA, PETITION_COLUMNS, PETITION_SCHEMA


def filing(case, fy, q, **values):
    row = {c: None for c in FILING_COLUMNS}
    row.update(case_number=case, case_status="Certified", visa_class="H-1B", decision_date="2025-03-10 00:00:00",
               job_title="Data Analyst", employer_name="Acme Analytics LLC", employer_fein="12-3450001",
               employer_state="NY", worksite_state="NY", full_time_position="Y", wage_rate_of_pay_from="100000",
               wage_unit_of_pay="Year", pw_wage_level="II", new_employment="1", willful_violator="N",
               total_worker_positions="1", soc_code="15-2051.00", naics_code="541511")
    row.update(values)
    return tuple(row[c] for c in FILING_COLUMNS) + (fy, q, f"LCA_Disclosure_Data_FY{fy}_Q{q}.xlsx")


def petition(name, fy, measure, value, tax="0001"):
    return (name, str(fy), "54", measure, "NEW YORK", "NY", "10001", tax, value, f"uscis_h1b_employers_fy{fy}.csv")


FILINGS = [
    # republished: the Q2 row wins
    filing("C-1", 2025, 1), filing("C-1", 2025, 2, case_status="Certified - Withdrawn"),
    # two spellings of one employer
    filing("C-2", 2025, 2, employer_name="Zembari.com Services LLC", employer_fein="91-0000002"),
    filing("C-3", 2025, 2, employer_name="ZEMBARI.COM SERVICES LLC", employer_fein="91-0000002"),
    filing("C-3", 2025, 2, employer_name="ZEMBARI.COM SERVICES LLC", employer_fein="91-0000002"),  # exact repeat
    # wage typo is kept but flagged; hourly wage annualised
    filing("C-4", 2025, 2, wage_rate_of_pay_from="1111111111"),
    filing("C-5", 2025, 2, wage_rate_of_pay_from="50", wage_unit_of_pay="Hour"),
    # the newest row lost its date, so the case is absent from the fact
    filing("C-6", 2025, 1), filing("C-6", 2025, 3, decision_date="TBD"),
    # NULL level and worksite state
    filing("C-7", 2025, 2, pw_wage_level="N/A", worksite_state=None),
    # other years: FY2024 complete months Oct..Sep needed for shared months; a gap year FY2022
    filing("C-8", 2024, 1, decision_date="2024-03-02 00:00:00"),
    filing("C-9", 2024, 1, decision_date="2023-10-05 00:00:00"),
    filing("C-10", 2024, 1, decision_date="2022-05-05 00:00:00"),
    filing("C-11", 2025, 2, job_title="Senior Software Engineer", employer_name="Ernst & Young U.S. LLP",
           employer_fein="13-5550123"),
    filing("C-12", 2025, 2, visa_class="E-3 Australian"),
]

PETITIONS = [
    petition("ACME ANALYTICS, LLC", 2025, "New Employment Approval", "1204"),
    petition("ACME ANALYTICS, LLC", 2025, "New Employment Denial", "6"),
    petition("ERNST AND YOUNG U S LLP", 2025, "New Employment Approval", "10", tax="0123"),
    petition("ZEMBARI COM SERVICES LLC", 2025, "Continuation Approval", "7", tax="9999"),
    petition("UNLISTED CORP", 2025, "New Employment Approval", "3", tax="4444"),
    petition("ACME ANALYTICS, LLC", 2025, "New Employment approval", "N/A"),
]


@pytest.fixture(scope="module")
def wh(spark):
    folder = tempfile.mkdtemp(prefix="bronze-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    spark.createDataFrame(FILINGS, FILING_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "lca_filings.parquet"))
    spark.createDataFrame(PETITIONS, PETITION_SCHEMA).select(*PETITION_COLUMNS).coalesce(1).write.parquet(
        os.path.join(folder, "uscis_petitions.parquet"))
    spark.read.parquet(os.path.join(tables("sf0.001"), "role_rules.parquet")).write.parquet(
        os.path.join(folder, "role_rules.parquet"))
    return Warehouse(spark, folder)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_newest_release_wins_and_lost_dates_drop(wh):
    fact = _by(wh.fact(), "case_number")
    assert fact["C-1"]["case_status"] == "Certified - Withdrawn"
    assert "C-6" not in fact
    assert wh.latest().where(F.col("case_number") == "C-6").count() == 1
    assert wh.fact().count() == wh.fact().select("case_number").distinct().count()


def test_name_variants_merge(wh):
    employers = _by(wh.employers(), "employer_key")
    zembari = employers["ZEMBARI COM SERVICES"]
    assert zembari["name_variants"] == 2 and zembari["total_applications"] == 2


def test_wages_flagged_not_dropped(wh):
    fact = _by(wh.fact(), "case_number")
    assert fact["C-4"]["annual_wage"] == 1111111111.0 and fact["C-4"]["is_wage_valid"] is False
    assert fact["C-5"]["annual_wage"] == 104000.0 and fact["C-5"]["is_wage_valid"] is True


def test_match_tiers_and_rates(wh):
    matched = {(r["employer_key"], r["tax_id_last4"]): r["match_type"] for r in wh.matched().collect()}
    assert matched[("ACME ANALYTICS", "0001")] == "name_and_tax_id"
    assert matched[("ERNST AND YOUNG U S", "0123")] == "name_and_tax_id"
    assert matched[("ZEMBARI COM SERVICES", "9999")] == "name_only"
    assert matched[("UNLISTED", "4444")] == "unmatched"
    outcomes = _by(wh.outcomes(), "employer_key")
    assert "UNLISTED" not in outcomes
    assert outcomes["ACME ANALYTICS"]["new_employment_denial_rate"] == pytest.approx(6 / 1210)
    # approvals without any denial row give a NULL rate
    assert outcomes["ERNST AND YOUNG U S"]["new_employment_denial_rate"] is None
    assert outcomes["ZEMBARI COM SERVICES"]["new_employment_approved"] is None


def test_wage_cells_and_rollups(wh):
    wages = wh.wage_distribution()
    cells = {(r["fiscal_year"], r["role_family"], r["wage_level"], r["worksite_state"]): r["applications"]
             for r in wages.collect()}
    assert cells[(2025, "data_analyst", "Unknown", "UNKNOWN")] == 1
    # an ALL row's applications equal the sum over what it rolls up
    for (fy, role, level, state), n in cells.items():
        if state == "ALL" and level != "ALL":
            assert n == sum(v for (f, r, lv, s), v in cells.items() if (f, r, lv) == (fy, role, level) and s != "ALL")
        if level == "ALL":
            assert n == sum(v for (f, r, lv, s), v in cells.items() if (f, r) == (fy, role) and s == "ALL"
                            and lv != "ALL")
    assert not [k for k in cells if k[2] == "ALL" and k[3] != "ALL"]


def test_shared_months_and_like_for_like(wh):
    shared = {r["fiscal_year"]: list(r["months"]) for r in marts.shared_months(wh.fact()).collect()}
    assert shared == {2025: [3]}
    lfl = {(r["fiscal_year"], r["role_family"]): (r["prior"], r["current"])
           for r in marts.like_for_like(wh.fact()).collect()}
    assert lfl[(2025, "data_analyst")] == (1, 6)


def test_default_year_and_labels(wh):
    year = marts.default_year(wh.coverage()).first()
    assert year["newest_complete_fiscal_year"] is None and year["default_fiscal_year"] == 2025
    labels = _by(reports.period_labels(wh.coverage(), marts.shared_months(wh.fact())), "fiscal_year")
    assert labels[2025]["coverage_label"] == "FY2025 (Mar–Mar only)"
    assert labels[2025]["comparison_label"] == "FY2025 vs FY2024 (same 1 months)"
    assert labels[2022]["comparison_label"] is None


def test_checks_catch_planted_faults(wh):
    spark = wh.spark
    failing = {r["check_name"]: r["failures"] for r in quality.data_quality_suite(wh).collect()}
    # C-6 lost its date in the newest release: conservation fires by design
    assert failing.get("check_case_conservation") == 1
    # the odd measure name gives a NULL decision and an unknown petition type
    assert failing.get("not_null:staged_petitions.decision") == 1
    assert failing.get("accepted_values:staged_petitions.petition_type") == 1
    # few approvals: the match-rate check does not apply
    assert "check_match_rate" not in failing
    broken = {**quality.build_tables(wh)}
    broken["fact"] = broken["fact"].unionByName(broken["fact"].limit(1))
    assert quality.check_unique(spark, broken).where(F.col("table_name") == "fact").first()["failures"] == 1


def test_a_changed_release_inside_a_folder_opens_a_new_build(spark, tmp_path):
    for name in ("uscis_petitions", "role_rules"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    filings = spark.read.parquet(f"{tables('sf0.001')}/lca_filings.parquet")
    release = lambda year: f"{tmp_path}/lca_filings.parquet/source_fiscal_year={year}"
    for year in (2024, 2025):
        filings.where(F.col("source_fiscal_year") == year).drop("source_fiscal_year").write.parquet(release(year))
    first = open_warehouse(spark, str(tmp_path))
    before = first.latest().count()
    assert open_warehouse(spark, str(tmp_path)) is first
    filings.where("source_fiscal_year = 2026").drop("source_fiscal_year").write.mode("append").parquet(release(2025))
    assert open_warehouse(spark, str(tmp_path)).latest().count() > before
