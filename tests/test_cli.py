"""The command line runs the build, an export and discovery in-process."""

from __future__ import annotations

import json
import os
import tempfile

from conftest import tables
from visaledger.__main__ import main
from visaledger.plans.ingest_jobs import Lake, read_lake_filings
from visaledger.sources.bronze import files_state


def _scratch(spark):
    return tempfile.mkdtemp(prefix="cli-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))


def test_build_export_and_discover(spark, capsys):
    folder = tables("sf0.001")
    out = _scratch(spark)
    assert main(["build", "--bronze", folder, "--out", os.path.join(out, "wh")]) == 0
    built = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(built["tables"]) == {"fact", "employers", "coverage", "employer_role_year", "role_wages",
                                    "petitions_matched", "employer_outcomes"}
    assert "check_case_conservation" in built["failing_checks"]
    assert main(["export", "gold", "--bronze", folder, "--out", os.path.join(out, "gold")]) == 0
    exported = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(exported["written"]) >= {"employer_role_year", "coverage"}
    assert main(["discover", "--landing", tables("sf0.01"), "--seen-out", os.path.join(out, "seen")]) == 0
    found = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert found["new"]
    seen_before = spark.read.parquet(os.path.join(tables("sf0.01"), "seen_releases.parquet")).count()
    assert spark.read.parquet(os.path.join(out, "seen")).count() == seen_before + found["new"]


def test_ingested_releases_reach_exports_and_unchanged_ones_are_not_built_again(spark, capsys):
    folder, out = tables("sf0.001"), _scratch(spark)
    lake, built, gold = (os.path.join(out, name) for name in ("lake", "built", "gold"))

    def run(*argv: str) -> dict:
        assert main(list(argv)) == 0
        return json.loads(capsys.readouterr().out.strip().splitlines()[-1])

    build = ("build", "--bronze", folder, "--lake", lake, "--out", built, "--only-if-changed")
    assert run("ingest", "--landing", folder, "--lake", lake)["lca"]["processed"]
    assert run(*build)["tables"]["fact"] > 0
    cases = spark.read.parquet(os.path.join(built, "fact")).select("case_number")
    arrived = read_lake_filings(spark, Lake(lake)).select("case_number")
    assert cases.exceptAll(arrived.distinct()).isEmpty()
    before = files_state(spark, [built])
    assert run("export", "gold", "--build", built, "--out", gold)["written"]["employer_role_year"] > 0
    for what in ("feeds", "extracts", "scorecard"):
        run("export", what, "--build", built, "--out", os.path.join(out, what))
    assert files_state(spark, [built]) == before
    assert run(*build) == {"rebuilt": False}
    run("ingest", "--landing", folder, "--lake", lake, "--force")
    assert "tables" in run(*build)
