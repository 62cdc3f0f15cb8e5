"""Session helpers: run folders under the shared work folder; small scans are rebalanced only when needed."""

from __future__ import annotations

from visaledger.session import new_run_folder, work_root


def test_run_folders_are_new_and_under_the_work_root(spark):
    root = work_root(spark)
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
