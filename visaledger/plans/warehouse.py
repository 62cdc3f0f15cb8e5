"""The warehouse build: bronze -> staged -> latest -> fact -> dimension -> marts.

A :class:`Warehouse` is one build over one bronze folder. Shared tables (the
fact, the employer dimension, the petition linkage and the main marts) are
written once as Parquet under the session's shared work folder and read back,
so every report reads the same materialised fact and lineage stays short.
Everything else is lazy DataFrame code that Catalyst plans on demand.

A finished build can be opened again with :func:`open_build`; exports then read
its tables and write none. Filings and petitions come from the bronze tables of
a folder, or from the lake that the ingest jobs keep.
"""

from __future__ import annotations

import logging
import os
import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from visaledger.operators import cases, marts, petitions, staging
from visaledger.plans import ingest_jobs
from visaledger.schemas import MANIFEST_SCHEMA
from visaledger.session import new_run_folder
from visaledger.sources import bronze

log = logging.getLogger(__name__)

# Tables a full build writes, in build order, with their output names.
BUILD_TABLES: tuple[str, ...] = (
    "fact", "employers", "coverage", "employer_role_year", "role_wages", "petitions_matched",
    "employer_outcomes",
)

# Tables that only exports read.
EXPORT_TABLES: tuple[str, ...] = ("state_role_year", "sources")

# Manifest records of the releases that a build from a lake has used, written when it is finished.
BUILT_FROM = "built_from"


@dataclass
class Warehouse:
    spark: SparkSession
    bronze_dir: str
    out_dir: str | None = None
    lake: ingest_jobs.Lake | None = None
    finished: bool = False
    _tables: dict[str, DataFrame] = field(default_factory=dict)
    _rules: list | None = None
    _lock: threading.RLock = field(default_factory=threading.RLock)

    def __post_init__(self) -> None:
        if self.out_dir is None:
            self.out_dir = new_run_folder(self.spark, "warehouse")

    # ------------------------------------------------------------ inputs

    def bronze_filings(self) -> DataFrame:
        if self.lake:
            return ingest_jobs.read_lake_filings(self.spark, self.lake)
        return bronze.read_filings(self.spark, self.bronze_dir)

    def bronze_petitions(self) -> DataFrame:
        if self.lake:
            return ingest_jobs.read_lake_petitions(self.spark, self.lake)
        return bronze.read_petitions(self.spark, self.bronze_dir)

    def rules_table(self) -> DataFrame:
        return bronze.read_rules(self.spark, self.bronze_dir)

    def rules(self) -> list:
        with self._lock:
            if self._rules is None:
                self._rules = bronze.collect_rules(self.rules_table())
            return self._rules

    # ------------------------------------------------------------ lazy stages

    def staged_filings(self) -> DataFrame:
        return staging.stage_filings(self.bronze_filings())

    def staged_petitions(self) -> DataFrame:
        return staging.stage_petitions(self.bronze_petitions())

    # ------------------------------------------------------------ materialised

    def _path(self, name: str) -> str:
        return os.path.join(self.out_dir, name) if "://" not in self.out_dir else f"{self.out_dir}/{name}"

    def _materialize(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            if name not in self._tables and self.finished:
                self._tables[name] = self.spark.read.parquet(self._path(name))
            if name not in self._tables:
                df = build()
                path = self._path(name)
                df.write.mode("overwrite").option("compression", "zstd").parquet(path)
                self._tables[name] = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
            return self._tables[name]

    def latest(self) -> DataFrame:
        """The newest staged row of every case (also those without a decision date), written once."""
        return self._materialize("latest", lambda: cases.newest_filings(self.bronze_filings()))

    def fact(self) -> DataFrame:
        """The fact table, written once.

        It has no partition folders, as writing them would sort whole tasks of wide rows. The newest rows are
        classified as they are found, unless they have been written already.
        """
        def build() -> DataFrame:
            latest = self._tables.get("latest")
            return cases.build_fact(cases.newest_filings(self.bronze_filings()) if latest is None else latest, self.rules(),
                                    cases.known_titles(self.bronze_filings(), self.rules()))
        return self._materialize("fact", build)

    def use_fact(self, fact: DataFrame) -> None:
        """Read a fact table that has been written elsewhere, in place of building one."""
        self._tables["fact"] = fact

    def employers(self) -> DataFrame:
        return self._materialize("employers", lambda: marts.employer_dimension(self.fact()))

    def coverage(self) -> DataFrame:
        return self._materialize("coverage", lambda: marts.fiscal_coverage(self.fact()))

    def employer_role_year(self) -> DataFrame:
        return self._materialize("employer_role_year",
                                 lambda: marts.employer_role_year(self.fact(), self.employers()))

    def wage_distribution(self) -> DataFrame:
        return self._materialize("role_wages", lambda: marts.wage_distribution(self.fact()))

    def matched(self) -> DataFrame:
        """Petition linkage; the dimension is built first because matching reads it."""
        def build() -> DataFrame:
            employers = self.employers()
            pivoted = petitions.pivot_petitions(self.staged_petitions())
            return petitions.match_employers(pivoted, self.bronze_filings(), employers)
        return self._materialize("petitions_matched", build)

    def outcomes(self) -> DataFrame:
        return self._materialize("employer_outcomes", lambda: petitions.employer_outcomes(self.matched()))

    def state_role_year(self) -> DataFrame:
        return self._materialize("state_role_year", lambda: marts.state_role_year(self.fact()))

    def sources(self) -> DataFrame:
        """The releases this build used, with checksums when an ingest recorded them."""
        def build() -> DataFrame:
            manifest = ingest_jobs.read_manifest(self.spark, self.lake) if self.lake else None
            return ingest_jobs.source_lineage(manifest, self.bronze_filings())
        return self._materialize("sources", build)

    def table(self, name: str) -> DataFrame:
        builders = {
            "latest": self.latest, "fact": self.fact, "employers": self.employers, "coverage": self.coverage,
            "employer_role_year": self.employer_role_year, "role_wages": self.wage_distribution,
            "petitions_matched": self.matched, "employer_outcomes": self.outcomes,
            "state_role_year": self.state_role_year, "sources": self.sources,
        }
        return builders[name]()

    def build(self) -> dict[str, DataFrame]:
        """Build every table of a full warehouse build, in dependency order."""
        return {name: self.table(name) for name in BUILD_TABLES}


_OPEN: dict[tuple, Warehouse] = {}
_OPEN_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, folder: str) -> tuple:
    """State of every file of the bronze inputs, so a changed input opens a new build."""
    paths = [bronze.table_path(folder, name) for name in ("lca_filings", "uscis_petitions", "role_rules")]
    return bronze.files_state(spark, [p for p in paths if bronze.path_exists(spark, p)])


def open_warehouse(spark: SparkSession, bronze_dir: str) -> Warehouse:
    """The build of this session over a bronze folder, shared by every report of the session."""
    key = (spark.sparkContext.applicationId, os.path.abspath(bronze_dir) if "://" not in bronze_dir else bronze_dir,
           _fingerprint(spark, bronze_dir))
    with _OPEN_LOCK:
        wh = _OPEN.get(key)
        if wh is None or wh.spark is not spark:
            wh = Warehouse(spark, bronze_dir)
            _OPEN[key] = wh
        return wh


def open_build(spark: SparkSession, build_dir: str) -> Warehouse:
    """A finished build, to read from: its tables are never written, and a missing one is an error."""
    return Warehouse(spark, bronze_dir=build_dir, out_dir=build_dir, finished=True)


def is_current(spark: SparkSession, lake: ingest_jobs.Lake, build_dir: str) -> bool:
    """Whether a finished build in the folder has used exactly the releases that the lake holds now."""
    path = f"{build_dir.rstrip('/')}/{BUILT_FROM}"
    if not bronze.path_exists(spark, path):
        return False
    used = spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    held = ingest_jobs.read_manifest(spark, lake)
    return not used.isEmpty() and used.exceptAll(held).isEmpty() and held.exceptAll(used).isEmpty()


def build_warehouse(spark: SparkSession, bronze_dir: str, out_dir: str | None = None,
                    lake: ingest_jobs.Lake | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the whole build from bronze and then every data check.

    Returns (tables, failures): the row count of each written table and the
    failing data checks. Every check runs even when an earlier one fails; the
    failures are also logged. With a lake, filings and petitions come from there
    and only the title rules from the bronze folder; the releases used are recorded
    last, so a build that stops half-way never counts as current.
    """
    from visaledger.operators.quality import data_quality_suite

    wh = Warehouse(spark, bronze_dir, out_dir, lake)
    if lake:
        used = spark.createDataFrame(ingest_jobs.read_manifest(spark, lake).collect(), MANIFEST_SCHEMA)
        used.limit(0).write.mode("overwrite").parquet(wh._path(BUILT_FROM))
    built = wh.build()
    if out_dir:
        for name in EXPORT_TABLES:
            wh.table(name)
    counts = [(name, built[name].count()) for name in BUILD_TABLES]
    failures = data_quality_suite(wh)
    failing = failures.collect()
    for row in failing:
        log.warning("data check failed: %s (%s)", row["check_name"], row["failures"])
    tables = spark.createDataFrame(counts, "table_name string, rows bigint")
    if lake:
        used.write.mode("overwrite").parquet(wh._path(BUILT_FROM))
    failures_df = spark.createDataFrame(failing, "check_name string, failures bigint")
    return tables, failures_df
