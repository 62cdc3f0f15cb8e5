"""Ingest behaviour on a small landing zone built here.

File names, etags, people, e-mails and rows below are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from visaledger.plans import ingest_jobs
from visaledger.plans.ingest_jobs import IngestInterrupted
from visaledger.schemas import FILING_COLUMNS, FILING_SCHEMA, MANIFEST_SCHEMA, PETITION_SCHEMA
from visaledger.sources import petition_csv, releases, workbook
from visaledger.sources.bronze import partition_values

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RAW = "path string, source string, file_name string, bytes bigint, modified_at timestamp, etag string"


def raw_files(spark, rows):
    return spark.createDataFrame([(f"raw/{s}/{n}", s, n, 10, T0, e) for s, n, e in rows], RAW)


def manifest(spark, rows):
    return spark.createDataFrame(
        [(n, e, 10, "x", fy, q, 1, 48, "b", v, 1, "2026-01-01T00:00:00+00:00", 1.0) for n, e, fy, q, v in rows],
        MANIFEST_SCHEMA,
    )


def test_release_names(spark):
    df = raw_files(spark, [
        ("lca", "LCA_Disclosure_Data_FY2025_Q3.xlsx", "a"), ("lca", "lca_disclosure_data_fy2025_q1.XLSX", "b"),
        ("lca", "Copy_of_LCA_Disclosure_Data_FY2025_Q3.xlsx", "c"), ("lca", "LCA_Appendix_A.xlsx", "d"),
        ("lca", "LCA_Disclosure_Data_FY2025_Q5.xlsx", "e"), ("lca", "LCA_Disclosure_Data_FY2026_Q2.xlsx.tmp", "f"),
        ("uscis", "uscis_h1b_employers_fy2024.csv", "g"), ("uscis", "uscis_h1b_employers_fy2024_backup.csv", "h"),
        ("uscis", "USCIS_H1B_Employers_FY2023.CSV", "i"), ("uscis", "LCA_Disclosure_Data_FY2025_Q3.xlsx", "j"),
    ])
    got = {r["file_name"] + "/" + r["source"]: (r["fiscal_year"], r["quarter"])
           for r in releases.parse_release_names(df).collect()}
    assert got == {
        "LCA_Disclosure_Data_FY2025_Q3.xlsx/lca": (2025, 3), "lca_disclosure_data_fy2025_q1.XLSX/lca": (2025, 1),
        "Copy_of_LCA_Disclosure_Data_FY2025_Q3.xlsx/lca": (2025, 3), "LCA_Appendix_A.xlsx/lca": (None, None),
        "LCA_Disclosure_Data_FY2025_Q5.xlsx/lca": (None, None),
        "LCA_Disclosure_Data_FY2026_Q2.xlsx.tmp/lca": (None, None),
        "uscis_h1b_employers_fy2024.csv/uscis": (2024, None),
        "uscis_h1b_employers_fy2024_backup.csv/uscis": (None, None),
        "USCIS_H1B_Employers_FY2023.CSV/uscis": (2023, None),
        "LCA_Disclosure_Data_FY2025_Q3.xlsx/uscis": (None, None),
    }


def test_plan_statuses(spark):
    listing = raw_files(spark, [
        ("lca", "LCA_Disclosure_Data_FY2025_Q1.xlsx", "e1"), ("lca", "LCA_Disclosure_Data_FY2025_Q2.xlsx", "e2-new"),
        ("lca", "LCA_Disclosure_Data_FY2025_Q3.xlsx", "e3"), ("lca", "LCA_Disclosure_Data_FY2025_Q4.xlsx", "e4"),
        ("lca", "README.txt", "e5"),
    ])
    prior = manifest(spark, [
        ("LCA_Disclosure_Data_FY2025_Q1.xlsx", "e1", 2025, 1, "duckdb-xlsx-1"),
        ("LCA_Disclosure_Data_FY2025_Q2.xlsx", "e2", 2025, 2, "duckdb-xlsx-1"),
        ("LCA_Disclosure_Data_FY2025_Q3.xlsx", "e3", 2025, 3, "duckdb-xlsx-0"),
        ("LCA_Disclosure_Data_FY2024_Q4.xlsx", "e0", 2024, 4, "duckdb-xlsx-1"),
    ])
    plan = {r["file_name"]: r["status"] for r in releases.plan_ingest(listing, prior).collect()}
    assert plan == {
        "LCA_Disclosure_Data_FY2025_Q1.xlsx": "unchanged", "LCA_Disclosure_Data_FY2025_Q2.xlsx": "processed",
        "LCA_Disclosure_Data_FY2025_Q3.xlsx": "processed", "LCA_Disclosure_Data_FY2025_Q4.xlsx": "processed",
        "README.txt": "ignored",
    }
    forced = {r["file_name"]: r["status"] for r in releases.plan_ingest(listing, prior, force=True).collect()}
    assert forced["LCA_Disclosure_Data_FY2025_Q1.xlsx"] == "processed" and forced["README.txt"] == "ignored"
    summary = {r["status"]: r["files"] for r in releases.ingest_summary(releases.plan_ingest(listing, prior)).collect()}
    assert summary == {"unchanged": 1, "processed": 3, "ignored": 1}
    changes = {r["source_file"]: r["change"] for r in releases.changed_sources(listing, prior).collect()}
    assert changes == {
        "LCA_Disclosure_Data_FY2025_Q1.xlsx": "unchanged", "LCA_Disclosure_Data_FY2025_Q2.xlsx": "changed",
        "LCA_Disclosure_Data_FY2025_Q3.xlsx": "unchanged", "LCA_Disclosure_Data_FY2025_Q4.xlsx": "added",
        "LCA_Disclosure_Data_FY2024_Q4.xlsx": "removed",
    }
    assert releases.needs_rebuild(releases.changed_sources(listing, prior))


# Header of an invented workbook: personal columns, an unknown column, CASE_STATUS and
# VISA_CLASS swapped, and no H1B_DEPENDENT column.
HEADERS = ["CASE_NUMBER", "VISA_CLASS", "CASE_STATUS", "DECISION_DATE", "EMPLOYER_NAME", "EMPLOYER_POC_EMAIL",
           "WAGE_RATE_OF_PAY_FROM", "TOTAL_WORKER_POSITIONS", "EXTRA_COLUMN"]


def sheet(spark, name, rows):
    data = [(name, i + 2, cells) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, "source_file string, row_number bigint, cells array<string>")


def test_allow_list_projection(spark):
    rows = sheet(spark, "F.xlsx", [
        ["C-1", "H-1B", "Certified", "46234.7", "Acme LLC", "person@example.invalid", "85000.0", "1.0", "zzz"],
        ["", "H-1B", "Denied", "2026-09-22 00:00:00", "Acme LLC", None, "1.2e5", "", None],
        ["C-3", "H-1B"],
    ])
    headers = spark.createDataFrame([("F.xlsx", HEADERS)], "source_file string, headers array<string>")
    projected = workbook.allow_list_projection(rows, headers)
    assert "employer_poc_email" not in projected.columns and "extra_column" not in projected.columns
    got = {r["row_number"]: r for r in workbook.bronze_payload(projected).collect()}
    assert got[2]["case_status"] == "Certified" and got[2]["visa_class"] == "H-1B"
    assert got[2]["decision_date"] == "2026-07-31 00:00:00" and got[2]["wage_rate_of_pay_from"] == "85000"
    assert got[2]["total_worker_positions"] == "1" and got[2]["h1b_dependent"] is None
    assert got[3]["case_number"] is None and got[3]["wage_rate_of_pay_from"] == "120000"
    assert got[3]["total_worker_positions"] is None
    assert got[4]["case_status"] is None and got[4]["employer_name"] is None


# Invented export header lines: reordered, padded, an extra column, and one without Tax ID.
CSV_HEADERS = [
    ("a.csv", "Line by line,Fiscal Year   ,Employer (Petitioner) Name,Tax ID,Industry (NAICS) Code,"
              "Petitioner City,Petitioner State,Petitioner Zip Code,Measure Names,Measure Values"),
    ("b.csv", " Employer (Petitioner) Name,Petitioner State,Petitioner City,Petitioner Zip Code,Tax ID,"
              "Industry (NAICS) Code,Fiscal Year,Measure Values,Measure Names"),
    ("c.csv", "Fiscal Year,Employer (Petitioner) Name,Industry (NAICS) Code,Petitioner City,Petitioner State,"
              "Petitioner Zip Code,Measure Names,Measure Values"),
]
CSV_LINES = [
    ("a.csv", 2, '5,2026,ACME, LLC,1583,54,CLEVELAND,OH,47203,New Employment Approval,"30,435"'),
    ("a.csv", 3, '6,2026,"ACME, LLC",1583,54,CLEVELAND,OH,47203,New Employment Denial,"1,204"'),
    ("b.csv", 2, '"""BETA"" BETA CLOUD LLC",NY,ALBANY,18287,,54,2023,1,Continuation Approval'),
    ("b.csv", 3, ' GAMMA INC ,NY, ALBANY ,18287,0825,54,2023,,New Employment Approval'),
    ("c.csv", 2, "2022,DELTA,54,MIAMI,FL,38257,New Employment Approval,3"),
]


def test_read_petition_csv(spark):
    lines = spark.createDataFrame(CSV_LINES, "source_file string, line_number bigint, line string")
    headers = spark.createDataFrame(CSV_HEADERS, "source_file string, header string")
    problems = {r["source_file"]: list(r["missing"]) for r in petition_csv.header_problems(headers).collect()}
    assert problems == {"c.csv": ["Tax ID"]}
    got = {(r["source_file"], r["line_number"]): r for r in petition_csv.read_petition_csv(lines, headers).collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3)}
    assert got[("a.csv", 3)]["employer_name"] == "ACME, LLC" and got[("a.csv", 3)]["measure_value"] == "1204"
    assert got[("a.csv", 3)]["fiscal_year"] == "2026"
    assert got[("b.csv", 2)]["employer_name"] == '"BETA" BETA CLOUD LLC' and got[("b.csv", 2)]["tax_id_last4"] is None
    assert got[("b.csv", 3)]["employer_name"] == "GAMMA INC" and got[("b.csv", 3)]["petitioner_city"] == "ALBANY"
    assert got[("b.csv", 3)]["measure_value"] is None


def _filing(case, fy, q, status="Certified"):
    row = {c: None for c in FILING_COLUMNS}
    row.update(case_number=case, case_status=status)
    return tuple(row[c] for c in FILING_COLUMNS) + (fy, q, f"LCA_Disclosure_Data_FY{fy}_Q{q}.xlsx")


@pytest.fixture()
def lake(spark):
    root = tempfile.mkdtemp(prefix="lake-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    bronze = spark.createDataFrame([_filing("C-1", 2026, 2), _filing("C-2", 2026, 3), _filing("C-3", 2026, 3)],
                                   FILING_SCHEMA)
    prior = manifest(spark, [
        ("LCA_Disclosure_Data_FY2026_Q2.xlsx", "e2", 2026, 2, "duckdb-xlsx-1"),
        ("LCA_Disclosure_Data_FY2026_Q3.xlsx", "e3", 2026, 3, "duckdb-xlsx-1"),
    ])
    pets = spark.createDataFrame([], PETITION_SCHEMA)
    bronze.write.parquet(os.path.join(root, "given", "lca_filings.parquet"))
    pets.write.parquet(os.path.join(root, "given", "uscis_petitions.parquet"))
    return ingest_jobs.adopt_bronze(spark, os.path.join(root, "lake"), os.path.join(root, "given"), prior)


LANDING = [("lca", "LCA_Disclosure_Data_FY2026_Q2.xlsx", "e2"), ("lca", "LCA_Disclosure_Data_FY2026_Q3.xlsx", "e3-b"),
           ("lca", "LCA_Disclosure_Data_FY2026_Q4.xlsx", "e4")]


def _sheets(spark):
    rows = sheet(spark, "LCA_Disclosure_Data_FY2026_Q4.xlsx", [
        ["C-9", "H-1B", "Certified", "46234", "Acme LLC", "person@example.invalid", "1", "1", "x"],
        ["C-9", "H-1B", "Certified", "46234", "Acme LLC", "person@example.invalid", "1", "1", "x"],
    ]).unionByName(sheet(spark, "LCA_Disclosure_Data_FY2026_Q3.xlsx", [["", "H-1B"], [None, "H-1B"]]))
    headers = spark.createDataFrame(
        [("LCA_Disclosure_Data_FY2026_Q4.xlsx", HEADERS), ("LCA_Disclosure_Data_FY2026_Q3.xlsx", HEADERS)],
        "source_file string, headers array<string>",
    )
    return rows, headers


def _counts(spark, lake):
    return {r["source_file"]: r["n"] for r in ingest_jobs.read_lake_filings(spark, lake)
            .groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_ingest_replaces_whole_releases(spark, lake):
    rows, headers = _sheets(spark)
    report = ingest_jobs.ingest_filings(spark, lake, raw_files(spark, LANDING), rows, headers)
    assert sorted(report.processed) == ["LCA_Disclosure_Data_FY2026_Q3.xlsx", "LCA_Disclosure_Data_FY2026_Q4.xlsx"]
    # Q3 was replaced by a file with no usable rows; Q4 is new, repeats kept; Q2 untouched
    assert _counts(spark, lake) == {"LCA_Disclosure_Data_FY2026_Q2.xlsx": 1, "LCA_Disclosure_Data_FY2026_Q4.xlsx": 2}
    bronze = ingest_jobs.read_lake_filings(spark, lake)
    assert bronze.columns == list(FILING_SCHEMA.fieldNames())
    assert "employer_poc_email" not in bronze.columns
    record = {r["source_file"]: r for r in ingest_jobs.read_manifest(spark, lake).collect()}
    assert record["LCA_Disclosure_Data_FY2026_Q4.xlsx"]["rows"] == 2
    assert record["LCA_Disclosure_Data_FY2026_Q3.xlsx"]["source_etag"] == "e3-b"
    # releases that did not arrive are read where they were, and only the two that did were written
    assert partition_values(spark, lake.filings, 2) == [("2026", "3"), ("2026", "4")]
    # a run after success finds nothing to do
    again = ingest_jobs.ingest_filings(spark, lake, raw_files(spark, LANDING), rows, headers)
    assert again.processed == []


def test_restart_after_stop_equals_one_run(spark, lake):
    rows, headers = _sheets(spark)

    def stop(name):
        raise IngestInterrupted(name)

    with pytest.raises(IngestInterrupted):
        ingest_jobs.ingest_filings(spark, lake, raw_files(spark, LANDING), rows, headers, on_data_written=stop)
    # the stopped release wrote data but no manifest record, so it is processed again
    report = ingest_jobs.ingest_filings(spark, lake, raw_files(spark, LANDING), rows, headers)
    assert sorted(report.processed) == ["LCA_Disclosure_Data_FY2026_Q3.xlsx", "LCA_Disclosure_Data_FY2026_Q4.xlsx"]
    assert _counts(spark, lake) == {"LCA_Disclosure_Data_FY2026_Q2.xlsx": 1, "LCA_Disclosure_Data_FY2026_Q4.xlsx": 2}


def test_discover_releases(spark):
    # invented stored copies of a release page
    html = ('<a href="/files/LCA_Disclosure_Data_FY2024_Q1.xlsx">a</a>'
            '<A HREF="../files/lca_disclosure_data_fy2024_q3.xlsx">b</A>'
            '<a href="https://files.example.invalid/LCA_Disclosure_Data_FY2024_Q2.xlsx?v=8">c</a>'
            '<a href="files/LCA_Disclosure_Data_FY2025_Q1.xlsx">d</a><a href="/Record_Layout.pdf">e</a>')
    pages = spark.createDataFrame([(1, "https://site.example.invalid/programs/performance", T0, html),
                                   (2, "https://site.example.invalid/x", T0, "<p>no links</p>")],
                                  "page_id bigint, url string, fetched_at timestamp, html string")
    seen = spark.createDataFrame([("LCA_Disclosure_Data_FY2024_Q1.xlsx",)], "file_name string")
    got = {r["file_name"]: r["url"] for r in releases.discover_releases(pages, seen).collect()}
    assert got == {
        "lca_disclosure_data_fy2024_q3.xlsx": "https://site.example.invalid/files/lca_disclosure_data_fy2024_q3.xlsx",
        "LCA_Disclosure_Data_FY2025_Q1.xlsx":
            "https://site.example.invalid/programs/files/LCA_Disclosure_Data_FY2025_Q1.xlsx",
    }
    empty = pages.where(F.col("page_id") == 2)
    with pytest.raises(ValueError):
        releases.discover_releases(empty, seen)
    out = os.path.join(tempfile.mkdtemp(dir=spark.sparkContext.getCheckpointDir().replace("file:", "")), "seen")
    updated = releases.announce_releases(releases.discover_releases(pages, seen), seen, out)
    assert updated.count() == 3
