"""Scalar rules on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from visaledger.functions import dates, numbers, text, titles


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_employer_key_examples(spark):
    names = [
        "Smith & Co.", "Velquo Labs, L.L.C.", "Zembari.com Services LLC", "ZEMBARI.COM SERVICES LLC",
        "Ernst & Young U.S. LLP", "ERNST AND YOUNG U S LLP", "Firm 7 & Sons, Inc.", "  Acme   Corp  ",
        "Straße GmbH", "Café Ltd", "LLC", "&", "", None, "Acme Inc Co Ltd.", "Beta P C", "Gamma Company Inc",
        "Delta Incorporated", "Coco Corp",
    ]
    keys = _one(spark, text.employer_key, names)
    assert keys == [
        "SMITH AND", "VELQUO LABS", "ZEMBARI COM SERVICES", "ZEMBARI COM SERVICES",
        "ERNST AND YOUNG U S", "ERNST AND YOUNG U S", "FIRM 7 AND SONS", "ACME",
        "STRA E GMBH", "CAF", "LLC", "AND", None, None, "ACME", "BETA", "GAMMA", "DELTA", "COCO",
    ]


def test_employer_key_keeps_only_ascii_letters_and_digits(spark):
    kept = "".join(c for c in map(chr, range(1, 0x300)) if c.isascii() and c.isalnum())
    names = [f"A{chr(i)}{chr(i)}B" for i in (*range(1, 0x300), 0x1F600) if chr(i) not in kept + "&"]
    assert set(_one(spark, text.employer_key, names)) == {"A B"}
    assert _one(spark, text.employer_key, [kept]) == [kept.upper()]


def test_employer_key_is_idempotent(spark):
    names = ["Smith & Co.", "Velquo Labs, L.L.C.", "Quorvexa Cloud Services LLC", "Terbra Services PLLC"]
    keys = _one(spark, text.employer_key, names)
    assert _one(spark, text.employer_key, keys) == keys


def test_tax_digits(spark):
    assert _one(spark, text.petition_tax_digits, ["123", "12345", "0825", "12-34", "n/a", "", None]) == [
        "0123", "1234", "0825", "1234", None, None, None,
    ]
    assert _one(spark, text.filing_tax_digits, ["12-3450123", "12-345", "99", "none", None]) == [
        "0123", "2345", "99", "", None,
    ]


def test_plain_number(spark):
    got = _one(spark, text.plain_number, ["117500", "62.25", "-3", "1e2", "12.", ".5", " 12", "12\n", "1_000", "5d",
                                          None])
    assert got == [117500.0, 62.25, -3.0, None, None, None, None, None, None, None, None]


def test_measures(spark):
    names = ["Change of Employer Denial", "New Employment Approval", "New Employment approval",
             "Continuation Pending", "Amended  Approval", None]
    assert _one(spark, text.petition_type, names) == [
        "change_of_employer", "new_employment", "new_employment_approval", "continuation_pending", "amended", None,
    ]
    assert _one(spark, text.decision, names) == ["denial", "approval", None, None, "approval", None]


def test_parse_day_and_fiscal_year(spark):
    texts = ["2025-09-30 00:00:00", "2025-10-01", "2025/03/04", "2025-03-04T10:11:12", "2025-02-30 00:00:00",
             "00/00/0000", "TBD", "2025-03", "2025", "2025-03/04", "2025-03-04 25:00:00", "2025-03-04\n", None]
    days = _one(spark, dates.parse_day, texts)
    assert days == [dt.date(2025, 9, 30), dt.date(2025, 10, 1), dt.date(2025, 3, 4), dt.date(2025, 3, 4),
                    None, None, None, None, None, None, None, None, None]
    fys = _one(spark, lambda c: dates.fiscal_year(dates.parse_day(c)), texts[:3])
    assert fys == [2025, 2026, 2025]


def test_serial_dates(spark):
    got = _one(spark, dates.serial_to_date_text, ["46234", "46234.7", "46228.0", "2026-09-22 00:00:00", "abc", None])
    assert got == ["2026-07-31 00:00:00", "2026-07-31 00:00:00", "2026-07-25 00:00:00", "2026-09-22 00:00:00",
                   "abc", None]


def test_canonical_numbers(spark):
    got = _one(spark, numbers.canonical_number_text,
               ["85000.0", "1.2e5", "88753.600000000006", "0.1", "129250.00000000001", "-0.0", "12345678.5", "N/A",
                None])
    assert got == ["85000", "120000", "88753.6", "0.1", "129250.00000000001", "0", "12345678.5", "N/A", None]


def test_canonical_numbers_read_back_as_the_same_double(spark):
    texts = ["1e-19", "0.0012345678901234567", "-2.5e-7", "0.00025", "1e20", "123456789012345678", "98765432.125"]
    got = _one(spark, numbers.canonical_number_text, texts)
    assert [float(g) for g in got] == [float(t) for t in texts] and not any("E" in g for g in got)
    assert got[0] == "0.0000000000000000001" and got[4] == "100000000000000000000" and got[6] == "98765432.125"


def test_annualize_and_validity(spark):
    df = spark.createDataFrame(
        [("100", "Year"), ("50", "Hour"), ("1000", "Month"), ("2000", "Bi-Weekly"), ("300", "Week"), ("100000", "year"),
         ("15000", "Year"), ("1000000", "Year"), ("14999.99", "Year"), ("1111111111", "Year"), (None, "Year")],
        "rate string, unit string",
    )
    annual = numbers.annualize(text.plain_number(F.col("rate")), F.col("unit"))
    rows = df.select(annual.alias("a"), numbers.is_wage_valid(annual).alias("ok")).collect()
    assert [r["a"] for r in rows] == [100.0, 104000.0, 12000.0, 52000.0, 15600.0, None, 15000.0, 1e6, 14999.99,
                                      1111111111.0, None]
    assert [r["ok"] for r in rows] == [False, True, False, True, True, False, True, True, False, False, False]


@pytest.mark.parametrize(
    "title, tier",
    [
        ("senior data analyst", "senior"), ("engineer ii", "mid"), ("software engineer iii", "senior"),
        ("software engineer i", "entry"), ("software engineer i  ", "entry"), ("data intern", "intern"),
        ("internship program", "intern"), ("internal auditor", "mid"), ("vp engineering", "director"),
        ("head of data", "director"), ("engineering manager", "manager"), ("sr. developer", "senior"),
        ("junior analyst", "entry"), ("new grad engineer", "entry"), ("staff engineer", "senior"),
        ("leadership coach", "mid"), ("senior_analyst", "mid"), ("associate professor", "entry"),
        ("director of senior care", "director"), (None, "mid"),
    ],
)
def test_seniority(spark, title, tier):
    assert _one(spark, titles.seniority, [title]) == [tier]


RULES = [
    (10, "analytics_engineer", "analytics engineer", True),
    (60, "data_analyst", "data (analyst|analytics|analysis)", True),
    (90, "software_engineer", "software|developer", False),
    (95, "data_analyst", "reporting", False),
]


def test_rule_fold_priority_and_fallback(spark):
    df = spark.createDataFrame(
        [("senior data analyst", "15-2051"), ("analytics engineer, data analysis", "15-1252"),
         ("risk consultant", "15-1212"), ("manager", "15-1212"), ("software developer", "15-1252"),
         (None, "15-1212")],
        "t string, soc string",
    )
    role = titles.final_role(titles.rule_role(F.col("t"), RULES), F.col("soc"), F.col("t"))
    rows = df.select(role.alias("r")).withColumn("d", titles.data_role_flag(F.col("r"), RULES)).collect()
    assert [r["r"] for r in rows] == ["data_analyst", "analytics_engineer", "cybersecurity", "other",
                                      "software_engineer", "other"]
    assert [r["d"] for r in rows] == [True, True, False, False, False, False]


def test_cap_exempt(spark):
    df = spark.createDataFrame(
        [("State University", "54"), ("Acme Medical Center", None), ("Acme", "61"), ("Acme", "54"), ("Acme", None)],
        "n string, s string",
    )
    got = [r[0] for r in df.select(titles.possibly_cap_exempt(F.col("n"), F.col("s"))).collect()]
    assert got == [True, True, True, False, None]


def test_rounded_ratio_is_exact_at_boundaries(spark):
    df = spark.createDataFrame([(1, 8), (57, 200), (-1, 8), (1, 3), (0, 5), (1, 0), (None, 5)], "n bigint, d bigint")
    got = [r[0] for r in df.select(numbers.rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, 0.29, -0.13, 0.33, 0.0, None, None]
