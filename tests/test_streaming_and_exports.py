"""Streaming upsert (order, batching, replay, restart) and export round trips.

Cases, employers and SQL questions below are invented for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import normalized_rows, tables
from visaledger.operators import cases
from visaledger.operators.staging import stage_filings
from visaledger.plans import exports
from visaledger.plans.warehouse import open_warehouse
from visaledger.schemas import FILING_COLUMNS, FILING_SCHEMA
from visaledger.streaming import latest_cases


def _filing(case, fy, q, status, date="2025-03-10 00:00:00", title="Data Analyst"):
    row = {c: None for c in FILING_COLUMNS}
    row.update(case_number=case, case_status=status, decision_date=date, job_title=title)
    return tuple(row[c] for c in FILING_COLUMNS) + (fy, q, f"LCA_Disclosure_Data_FY{fy}_Q{q}.xlsx")


RELEASES = {
    "r1": [_filing("C-1", 2025, 1, "Certified"), _filing("C-2", 2025, 1, "Certified"),
           _filing("C-2", 2025, 1, "Certified")],
    "r2": [_filing("C-1", 2025, 2, "Certified - Withdrawn"), _filing("C-3", 2025, 2, "Denied", date="TBD"),
           # same case twice in one release with different rows: the total order decides
           _filing("C-4", 2025, 2, "Certified", title="B"), _filing("C-4", 2025, 2, "Certified", title="A")],
    "r3": [_filing("C-2", 2025, 3, "Withdrawn", date=None), _filing("C-5", 2024, 4, "Certified")],
}


def _scratch(spark, prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))


def _land(spark, order):
    folder = _scratch(spark, "landing-")
    for i, name in enumerate(order):
        spark.createDataFrame(RELEASES[name], FILING_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}_{name}"))
    return folder


def _expected(spark):
    rows = [r for rs in RELEASES.values() for r in rs]
    latest = cases.latest_release(stage_filings(spark.createDataFrame(rows, FILING_SCHEMA)))
    return normalized_rows(latest.select(*latest_cases.CASE_COLUMNS).collect(), latest_cases.CASE_COLUMNS)


def _run(spark, source, run):
    q = latest_cases.upsert_latest_cases(spark, source + "/*", f"{run}/cases", f"{run}/checkpoint",
                                         max_files_per_trigger=1)
    q.awaitTermination()
    return latest_cases.read_case_table(spark, f"{run}/cases")


@pytest.mark.parametrize("order", [["r1", "r2", "r3"], ["r3", "r1", "r2"], ["r2", "r3", "r1"]])
def test_stream_equals_batch_whatever_the_order(spark, order):
    source = _land(spark, order)
    table = _run(spark, source, _scratch(spark, "stream-"))
    assert normalized_rows(table.collect(), latest_cases.CASE_COLUMNS) == _expected(spark)
    c4 = table.where(F.col("case_number") == "C-4").count()
    assert c4 == 1


def test_stream_replay_and_restart(spark):
    source = _land(spark, ["r1", "r2", "r3"])
    run = _scratch(spark, "stream-")
    first = _run(spark, source, run)
    before = normalized_rows(first.collect(), latest_cases.CASE_COLUMNS)
    # replaying an already committed batch changes nothing
    merge = latest_cases.merge_batch(f"{run}/cases")
    merge(spark.createDataFrame(RELEASES["r1"], FILING_SCHEMA), 0)
    # restarting from the checkpoint with nothing new keeps the table as it is
    again = _run(spark, source, run)
    assert normalized_rows(again.collect(), latest_cases.CASE_COLUMNS) == before == _expected(spark)


def test_exports_round_trip(spark):
    folder = tables("sf0.001")
    wh = open_warehouse(spark, folder)
    gold_dir = _scratch(spark, "gold-")
    counts = {r["table_name"]: r["rows"] for r in exports.export_gold(wh, gold_dir).collect()}
    assert set(counts) == {"employer_role_year", "employer_state_role_year", "employer_approvals", "role_wages",
                           "state_role_year", "coverage"}
    for name, n in counts.items():
        back = spark.read.parquet(os.path.join(gold_dir, name))
        assert back.count() == n
        assert "employer_key" not in back.columns and "case_number" not in back.columns
    feeds_dir = _scratch(spark, "feeds-")
    feeds = {r["feed"]: r["rows"] for r in exports.export_feeds(wh, feeds_dir).collect()}
    employers = spark.read.json(os.path.join(feeds_dir, "employers"))
    assert employers.count() == feeds["employers"]
    first_line = next(open(os.path.join(feeds_dir, "coverage", f)).readline()
                      for f in sorted(os.listdir(os.path.join(feeds_dir, "coverage"))) if f.endswith(".json")
                      and os.path.getsize(os.path.join(feeds_dir, "coverage", f)) > 0)
    record = json.loads(first_line)
    assert len(record["first_decision"]) == 10 and set(record) >= {"fiscal_year", "is_complete"}
    extracts_dir = _scratch(spark, "extracts-")
    extracts = {r["extract"]: r["rows"] for r in exports.export_extracts(wh, extracts_dir).collect()}
    sponsors = spark.read.option("header", "true").csv(os.path.join(extracts_dir, "sponsors"))
    assert sponsors.count() == extracts["sponsors"] and "employer_key" not in sponsors.columns


def test_ask_gold_caps_rows(spark):
    wh = open_warehouse(spark, tables("sf0.01"))
    exports.export_gold(wh, _scratch(spark, "gold-"))
    big = exports.ask_gold(spark, "SELECT * FROM employer_role_year")
    assert big.count() == 200 and big.select(F.max("truncated")).first()[0] is True
    small = exports.ask_gold(spark, "SELECT fiscal_year, 1.0D / 3 AS third FROM coverage")
    rows = small.collect()
    assert rows and all(r["truncated"] is False and r["third"] == 0.3333 for r in rows)


@pytest.mark.parametrize("sql", ["DROP VIEW coverage", "SELECT 1; DROP VIEW coverage", "INSERT INTO t VALUES (1)",
                                 "CREATE TABLE x AS SELECT 1"])
def test_ask_gold_rejects_commands(spark, sql):
    with pytest.raises(ValueError):
        exports.ask_gold(spark, sql)


def test_ask_gold_accepts_queries():
    for sql in ["SELECT 1", "  with a as (select 1) select * from a;", "-- note\nSELECT 2", "VALUES (1)"]:
        assert exports.require_query(sql)
