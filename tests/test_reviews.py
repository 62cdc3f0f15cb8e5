"""Hand-worked answers of the source and rule reviews, and the laws of the scheduled refresh.

All employers, tax ids, titles and cases below are invented for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import tables
from test_warehouse import filing
from visaledger.functions.text import filing_tax_digits
from visaledger.operators import cases, marts, reviews, staging
from visaledger.plans import exports, landing, queries, refresh
from visaledger.schemas import FILING_SCHEMA
from visaledger.session import new_run_folder

RULES = [(10, "ml_engineer", "machine learning", True), (20, "data_engineer", "data engineer", True), (30, "data_analyst", "data|analyst", True),
         (40, "other_it", "never found", False)]


def filings(spark, rows):
    return spark.createDataFrame(rows, FILING_SCHEMA).repartition(3)


def test_revisions_follow_each_case_over_gaps(spark):
    given = filings(spark, [
        # certified, absent from Q2, withdrawn in Q3 without a date, then unchanged
        filing("A", 2024, 1), filing("A", 2024, 3, case_status="Withdrawn", decision_date="TBD"), filing("A", 2025, 1, case_status="Withdrawn"),
        # exact repeats count once; a NULL status is a status
        filing("B", 2024, 1, case_status=None), filing("B", 2024, 1, case_status=None), filing("B", 2024, 3, case_status="Withdrawn"),
        # two statuses in one release: every combination, and one readable date keeps the case dated
        filing("C", 2024, 1), filing("C", 2024, 1, case_status="Denied"), filing("C", 2024, 3, case_status="Withdrawn", decision_date=None),
        filing("C", 2024, 3, case_status="Withdrawn"),
        # one release only
        filing("D", 2024, 3),
    ])
    assert {tuple(r) for r in reviews.release_revisions(given).collect()} == {
        (2024, 3, "Certified", "Withdrawn", 2, 1), (2024, 3, None, "Withdrawn", 1, 0), (2024, 3, "Denied", "Withdrawn", 1, 0),
        (2025, 1, "Withdrawn", "Withdrawn", 1, 0),
    }


def test_every_row_has_one_fate(spark):
    given = filings(spark, [
        filing("A", 2024, 1), filing("A", 2024, 2), filing("A", 2024, 2), filing("B", 2024, 1, decision_date="TBD"),
        filing("C", 2024, 1, case_status="Denied"), filing("D", 2024, 1, visa_class="E-3"), filing("E", 2024, 1, case_status=None),
        filing("F", 2024, 1, visa_class=None), filing("G", 2024, 1, case_status="Certified - Withdrawn"),
    ])
    found = reviews.filing_fates(given, cases.latest_release(staging.stage_filings(given)))
    assert {(r.source_file[-7:-5], r.fate, r.rows) for r in found.collect()} == {
        ("Q1", "superseded", 1), ("Q2", "repeated", 1), ("Q2", "counted", 1), ("Q1", "undated", 1), ("Q1", "not_certified", 2),
        ("Q1", "other_visa", 2), ("Q1", "counted", 1)}


def test_rule_overlaps(spark):
    titles = ["data engineer", "data engineer", "machine learning engineer", "machine learning data engineer", "analyst", "cook", None]
    latest = spark.createDataFrame([(t,) for t in titles], "job_title_lower string")
    assert {tuple(r) for r in reviews.rule_overlaps(latest, RULES).collect()} == {
        (10, "ml_engineer", None, None, 2, 2), (10, "ml_engineer", 20, "data_engineer", 1, 1), (10, "ml_engineer", 30, "data_analyst", 1, 1),
        (20, "data_engineer", None, None, 1, 2), (20, "data_engineer", 30, "data_analyst", 1, 2), (30, "data_analyst", None, None, 1, 1),
        (None, None, None, None, 1, 1)}
    assert [tuple(r) for r in reviews.rule_overlaps(latest, []).collect()] == [(None, None, None, None, 5, 6)]


def test_unmatched_petitioners_and_their_candidates(spark):
    names = [("Blue Fox LLC", "12-3450001"), ("BLUE FOX, LLC", "12-3450001"), ("Alder Works Inc", "99-0000001"), ("Cedar Corp", "12-3450002"), (None, "1")]
    given = filings(spark, [filing(str(i), 2024, 1, employer_name=n, employer_fein=t, case_status="Denied") for i, (n, t) in enumerate(names)])
    matched = spark.createDataFrame([("ZED", "0001", 5, None, "unmatched"), ("ZED", "0001", 2, 1, "unmatched"), ("ZED", None, None, None, "unmatched"),
                                     ("YAK", "7777", 1, 0, "unmatched"), ("BLUE FOX LLC", "0001", 9, 9, "name_and_tax_id")],
                                    "employer_key string, tax_id_last4 string, total_approved long, total_denied long, match_type string")
    pairs = [(r.employer_key, r.tax_id_last4) for r in staging.stage_filings(given).select(
        "employer_key", filing_tax_digits(F.col("employer_fein")).alias("tax_id_last4")).distinct().collect()]
    search = sorted(k for k, digits in pairs if k is not None and digits == "0001")
    assert len(search) == 2
    found = {(r.employer_key, r.tax_id_last4): (r.approved, r.denied, r.candidates) for r in reviews.unmatched_petitioners(matched, given).collect()}
    assert found == {("ZED", "0001"): (7, 1, search), ("ZED", None): (None, None, []), ("YAK", "7777"): (1, 0, [])}


def test_role_totals_after_each_release(spark):
    given = filings(spark, [
        filing("A", 2024, 1), filing("A", 2024, 3, case_status="Withdrawn"), filing("B", 2024, 2), filing("B", 2024, 2),
        filing("C", 2024, 2, employer_name="Other Co"), filing("C", 2024, 3, job_title="Data Engineer", employer_name="Other Co"),
    ])
    staged = staging.stage_filings(given)
    found = {tuple(r) for r in reviews.role_totals_by_release(staged, RULES).collect()}
    assert found == {(2024, 1, 2025, "data_analyst", 1, 1), (2024, 2, 2025, "data_analyst", 3, 2), (2024, 3, 2025, "data_analyst", 1, 1),
                     (2024, 3, 2025, "data_engineer", 1, 1)}
    fact = cases.build_fact(cases.latest_release(staged), RULES)
    assert {r[2:] for r in found if r[1] == 3} == {tuple(r) for r in marts.role_totals(fact).collect()}


def test_national_denial_rates(spark):
    staged = spark.createDataFrame([(2024, "amended", "approval", 3), (2024, "amended", "denial", 1), (2024, "amended", "denial", 1),
                                    (2024, "new", "approval", 5), (None, "new", "denial", 0), (2024, "pending", None, 9)],
                                   "fiscal_year int, petition_type string, decision string, petitions long")
    assert {tuple(r) for r in reviews.national_denial_rates(staged).collect()} == {
        (2024, "amended", 3, 2, 0.4), (2024, "new", 5, None, None), (2024, "all", 8, 2, 0.2), (None, "new", None, 0, None), (None, "all", None, 0, None)}


def test_titles_states_and_companies(spark):
    day = dt.date(2024, 3, 1)
    ch = "true is_certified, true is_h1b"
    fact = spark.createDataFrame(
        [("K", "data_analyst", "Data Analyst", day, 2024, "NY"), ("K", "data_analyst", "DATA ANALYST", dt.date(2024, 4, 1), 2024, None),
         ("K", "data_analyst", "Analyst", day, 2024, "CA"), ("L", "data_analyst", "Analyst", day, 2024, "NY"),
         ("K", "data_analyst", "Analyst", dt.date(2025, 3, 9), 2025, "NY"), ("K", "data_analyst", "Analyst", dt.date(2025, 5, 9), 2025, "NY")],
        "employer_key string, role_family string, job_title string, decision_date date, fiscal_year int, worksite_state string").selectExpr("*", *ch.split(", "))
    eligible = spark.createDataFrame([("K",)], "employer_key string")
    employers = spark.createDataFrame([("K", "Kay"), ("L", "Ell")], "employer_key string, display_name string")
    assert {tuple(r) for r in reviews.sponsor_job_titles(fact, eligible, employers).collect()} == {
        ("K", "Kay", "data_analyst", "data analyst", 2, 0.4, dt.date(2024, 4, 1)), ("K", "Kay", "data_analyst", "analyst", 3, 0.6, dt.date(2025, 5, 9))}
    # Only March is in both years: 3 filings before, 1 after; one of them in California, without any successor.
    assert {tuple(r) for r in reviews.state_growth_all_roles(fact, min_base=1).collect()} == {
        (2025, "data_analyst", "ALL", 3, 1, -66.7), (2025, "data_analyst", "NY", 2, 1, -50.0), (2025, "data_analyst", "CA", 1, 0, -100.0)}

    card = spark.createDataFrame([("VELQUO LABS", 5), ("VELQUO LABS WEST", 4), ("VELQUOR", 3)], "employer_key string, filings_all int")
    for column in reviews.SPONSOR_FIGURES:
        card = card if column in card.columns else card.withColumn(column, F.lit(None).cast("string"))
    names = spark.createDataFrame([("Velquo",), ("Velquo Labs",), ("Vel",), ("",)], "company string")
    found = {(r.company, r.match, r.employer_key) for r in reviews.match_companies(names, card).collect()}
    assert found == {("Velquo", "longer_name", "VELQUO LABS"), ("Velquo", "longer_name", "VELQUO LABS WEST"), ("Velquo Labs", "same_name", "VELQUO LABS"),
                     ("Vel", None, None), ("", None, None)}


def test_refresh_publishes_once_and_previews_the_same_changes(spark):
    folder = tables("sf0.001")
    lake, build, out = landing.adopt_current_lake(spark, folder), new_run_folder(spark, "build"), new_run_folder(spark, "out")
    first = refresh.refresh(spark, folder, lake, build, out)
    assert first.ingested and first.rebuilt and first.published
    rows = {tuple(r) for r in refresh.published_employers(spark, out).collect()}
    again = refresh.refresh(spark, folder, lake, build, out)
    assert not (again.ingested or again.rebuilt or again.published)
    assert {tuple(r) for r in refresh.published_employers(spark, out).collect()} == rows

    before = {tuple(r) for r in queries.employer_feed(spark, folder).collect()}
    key = lambda r: (r[0], r[3], r[4])
    old, new = {key(r): r for r in before}, {key(r): r for r in rows}
    changes = {(r.employer_key, r.fy, r.role): r for r in refresh.previewed_changes(spark, folder).collect()}
    assert changes.keys() == {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    for k, r in changes.items():
        assert r.change == ("added" if k not in old else "removed" if k not in new else "changed")
        assert (r.apps_before, r.apps_after) == (old[k][5] if k in old else None, new[k][5] if k in new else None)


@pytest.mark.parametrize("sql, columns", [("SELECT n * 1.5, n * 1.5, 1.23456D AS `a.b` FROM numbers", ["(n * 1.5)", "(n * 1.5)", "a.b"])])
def test_questions_may_leave_columns_unnamed(spark, sql, columns):
    spark.range(2).withColumnRenamed("id", "n").createOrReplaceTempView("numbers")
    found = exports.ask_gold(spark, sql)
    assert found.columns == [*columns, "truncated"] and [r[2] for r in found.collect()] == [1.2346, 1.2346]
