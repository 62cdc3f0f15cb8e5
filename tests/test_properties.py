"""Results do not depend on how rows are split into partitions or ordered."""

from __future__ import annotations

from conftest import normalized_rows, tables
from visaledger.operators import marts
from visaledger.plans.warehouse import Warehouse


def _snapshot(wh, build):
    df = build(wh)
    return normalized_rows(df.collect(), df.columns)


BUILDS = {
    "fact": lambda wh: wh.fact(),
    "employers": lambda wh: wh.employers(),
    "employer_role_year": lambda wh: wh.employer_role_year(),
    "wage_distribution": lambda wh: wh.wage_distribution(),
    "outcomes": lambda wh: wh.outcomes(),
    "like_for_like": lambda wh: marts.like_for_like(wh.fact()),
}


def test_results_ignore_partitioning(spark):
    folder = tables("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Warehouse(spark, folder)
        first = {name: _snapshot(one, b) for name, b in BUILDS.items()}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = Warehouse(spark, folder)
        second = {name: _snapshot(many, b) for name, b in BUILDS.items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in BUILDS:
        assert first[name] == second[name], name


def test_wage_rollups_add_up(spark):
    wages = Warehouse(spark, tables("sf0.01")).wage_distribution()
    cells = {(r["fiscal_year"], r["role_family"], r["wage_level"], r["worksite_state"]): r["applications"]
             for r in wages.collect()}
    for (fy, role, level, state), n in cells.items():
        if level == "ALL":
            assert state == "ALL"
            assert n == sum(v for (f, r, lv, s), v in cells.items() if (f, r) == (fy, role) and lv != "ALL"
                            and s == "ALL")
        elif state == "ALL":
            assert n == sum(v for (f, r, lv, s), v in cells.items() if (f, r, lv) == (fy, role, level)
                            and s != "ALL")
