"""Incremental ingest of filing workbooks and petition exports into a bronze lake.

Lake layout under one root folder:

- ``bronze/lca/source_fiscal_year=Y/source_quarter=Q/``: one filing release per partition
- ``bronze/uscis/release_fiscal_year=Y/``: one petition fiscal year per partition
- ``manifest/source_file=<name>/``: one manifest record per raw file

A run plans every listed file against the manifest (unchanged files are
skipped, badly named ones ignored), then replaces the whole partition of every
processed release in one job and only afterwards writes the manifest records
of the files it read. A run that stops between the two leaves files without a
current manifest record, and the next run simply processes them again: a
partition overwrite is idempotent, so no release is lost, doubled or mixed
with its older content. Only file metadata (the plan, per-file counts) reaches
the driver; the rows are read, projected and written by Spark jobs.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visaledger.schemas import (
    FILING_COLUMNS, FILING_SCHEMA, MANIFEST_SCHEMA, PETITION_COLUMNS, PETITION_SCHEMA, READER_VERSIONS,
)
from visaledger.sources import petition_csv, releases, workbook
from visaledger.sources.bronze import partition_values, path_exists, read_filings, read_petitions

log = logging.getLogger(__name__)


class IngestInterrupted(RuntimeError):
    """Raised by a data-written hook to stop a run between a release's data and its manifest record."""


@dataclass(frozen=True)
class Lake:
    """The lake's folder and, optionally, a folder of bronze tables that it adopts.

    Adopted releases are read where they are. An ingested release takes the place of its adopted rows.
    """
    root: str
    adopted: str | None = None

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def filings(self) -> str:
        return self._join("bronze", "lca")

    @property
    def petitions(self) -> str:
        return self._join("bronze", "uscis")

    @property
    def manifest(self) -> str:
        return self._join("manifest")

    def filing_partition(self, fiscal_year: int, quarter: int) -> str:
        return self._join("bronze", "lca", f"source_fiscal_year={fiscal_year}", f"source_quarter={quarter}")

    def petition_partition(self, fiscal_year: int) -> str:
        return self._join("bronze", "uscis", f"release_fiscal_year={fiscal_year}")


@dataclass
class IngestReport:
    plan: DataFrame
    processed: list[str] = field(default_factory=list)
    errors: dict[str, str] = field(default_factory=dict)


# ---------------------------------------------------------------- lake state


def _write_zstd(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def _own_filings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Filings of the releases that the lake has ingested itself."""
    if not path_exists(spark, lake.filings):
        return spark.createDataFrame([], FILING_SCHEMA)
    return spark.read.schema(FILING_SCHEMA).option("basePath", lake.filings).parquet(lake.filings).select(*FILING_SCHEMA.fieldNames())


def _still_adopted(spark: SparkSession, lake: Lake) -> Column:
    """Whether an adopted filing belongs to a release that no ingested one has replaced."""
    keep = F.lit(True)
    for year, quarter in partition_values(spark, lake.filings, 2):
        keep &= ~(F.col("source_fiscal_year").eqNullSafe(int(year)) & F.col("source_quarter").eqNullSafe(int(quarter)))
    return keep


def read_lake_filings(spark: SparkSession, lake: Lake) -> DataFrame:
    """The bronze filing table of a lake: every release, columns in bronze order."""
    own = _own_filings(spark, lake)
    if not lake.adopted:
        return own
    return read_filings(spark, lake.adopted).where(_still_adopted(spark, lake)).unionByName(own)


# Flags of a filing: whether it is in the adopted tables, and whether it is in the lake.
SIDES = ("in_adopted", "in_lake")


def read_both_filings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every filing of the adopted tables or of the lake, once, with a flag for each."""
    adopted = read_filings(spark, lake.adopted).withColumns(dict(zip(SIDES, (F.lit(True), _still_adopted(spark, lake)))))
    return adopted.unionByName(_own_filings(spark, lake).withColumns(dict(zip(SIDES, (F.lit(False), F.lit(True))))))


def read_lake_petitions(spark: SparkSession, lake: Lake) -> DataFrame:
    """The bronze petition table of a lake: every fiscal year, columns in bronze order."""
    own = spark.createDataFrame([], PETITION_SCHEMA)
    if path_exists(spark, lake.petitions):
        own = spark.read.schema(PETITION_SCHEMA).option("basePath", lake.petitions).parquet(lake.petitions).select(*PETITION_COLUMNS)
    if not lake.adopted:
        return own
    replaced = [int(year) for year, in partition_values(spark, lake.petitions, 1)]
    year, _ = releases.release_period(F.lit("uscis"), F.col("source_file"))
    return read_petitions(spark, lake.adopted).where(~F.coalesce(year.isin(*replaced), F.lit(False))).unionByName(own)


def read_manifest(spark: SparkSession, lake: Lake) -> DataFrame:
    if not path_exists(spark, lake.manifest):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    df = spark.read.schema(MANIFEST_SCHEMA).option("basePath", lake.manifest).parquet(lake.manifest)
    return df.select(*MANIFEST_SCHEMA.fieldNames())


def _write_manifest_records(records: DataFrame, lake: Lake) -> None:
    (records.select(*MANIFEST_SCHEMA.fieldNames()).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(lake.manifest))


def adopt_bronze(spark: SparkSession, root: str, folder: str, manifest: DataFrame) -> Lake:
    """A lake over existing bronze tables and the manifest of their files; only the manifest is written."""
    lake = Lake(root, folder)
    _write_manifest_records(manifest, lake)
    return lake


# ---------------------------------------------------------------- runs


def _bytes_under(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """Bytes of the Parquet files under each partition folder (from file listings, contents unread)."""
    if not paths:
        return {}
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(list(paths))
    sizes = {p.rstrip("/"): 0 for p in paths}
    for row in files.select("path", "length").collect():
        folder = row["path"].rsplit("/", 1)[0]
        for p in sizes:
            if folder.endswith(p.split("://", 1)[-1]):
                sizes[p] += int(row["length"])
    return sizes


def _written_counts(written: DataFrame, columns: list[str]) -> dict[str, tuple[int, str]]:
    """Rows per source file of written data, with a SHA-256 over an order-independent row digest."""
    h = F.xxhash64(*[F.col(c) for c in columns])
    per_file = written.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h.cast("decimal(38,0)")).cast("string").alias("hash_sum"),
        F.sum(F.abs(h).cast("decimal(38,0)")).cast("string").alias("abs_sum"),
    ).collect()
    return {
        r["source_file"]: (int(r["rows"]),
                           hashlib.sha256(f"{r['rows']}:{r['hash_sum']}:{r['abs_sum']}".encode()).hexdigest())
        for r in per_file
    }


_EMPTY_DIGEST = hashlib.sha256(b"0:0:0").hexdigest()


def _record(listed, counts: dict[str, tuple[int, str]], columns: int, blob: str, version: str,
            bronze_bytes: int, started: float) -> tuple:
    rows, digest = counts.get(listed["file_name"], (0, _EMPTY_DIGEST))
    now = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    return (listed["file_name"], listed["etag"], int(listed["bytes"]), digest, listed["fiscal_year"],
            listed["quarter"], rows, int(columns), blob, version, int(bronze_bytes), now.isoformat(),
            round(time.time() - started, 3))


def _processed(plan: DataFrame, raw_files: DataFrame, source: str, available: DataFrame) -> list:
    files = (
        plan.where((F.col("source") == source) & (F.col("status") == "processed"))
        .join(raw_files.select("path", "etag", "bytes"), "path")
        .join(available.select(F.col("source_file").alias("file_name")).distinct(), "file_name", "left_semi")
        .orderBy("fiscal_year", "quarter", "file_name")
    )
    return files.collect()


def _replace_partitions(spark: SparkSession, payload: DataFrame, root: str, keys: list[str],
                        periods: dict[tuple, str]) -> None:
    """Replace every listed release partition as a whole, in one job.

    Dynamic partition overwrite replaces the partitions that receive rows and
    leaves all others; a listed release that ends up with no rows is
    overwritten with an empty file set at its own path, so its old rows go too.
    """
    with_rows = {tuple(r) for r in payload.select(*keys).distinct().collect()}
    (payload.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*keys).parquet(root))
    data_columns = [c for c in payload.columns if c not in keys]
    for period, path in periods.items():
        if period not in with_rows:
            _write_zstd(payload.select(*data_columns).limit(0), path)


def ingest_filings(spark: SparkSession, lake: Lake, raw_files: DataFrame, sheet_rows: DataFrame,
                   sheet_headers: DataFrame, force: bool = False,
                   reader_versions: Mapping[str, str] = READER_VERSIONS,
                   on_data_written: Callable[[str], None] | None = None) -> IngestReport:
    """Ingest processed filing workbooks: each release replaces its whole partition, then the manifest records.

    All processed releases are projected and written in one job; the manifest
    records of their files are written only after that data.
    """
    started = time.time()
    plan = releases.plan_ingest(raw_files, read_manifest(spark, lake), reader_versions, force)
    report = IngestReport(plan=plan)
    listed = _processed(plan, raw_files, "lca", sheet_rows)
    if not listed:
        return report
    names = [f["file_name"] for f in listed]
    periods = {(f["fiscal_year"], f["quarter"]): lake.filing_partition(f["fiscal_year"], f["quarter"]) for f in listed}
    files = spark.createDataFrame([(f["file_name"], f["fiscal_year"], f["quarter"]) for f in listed],
                                  "source_file string, source_fiscal_year int, source_quarter int")
    projected = workbook.allow_list_projection(sheet_rows.where(F.col("source_file").isin(*names)), sheet_headers)
    payload = (
        workbook.bronze_payload(projected)
        .where(F.col("case_number").isNotNull() & (F.col("case_number") != ""))
        .join(F.broadcast(files), "source_file")
        .select(*FILING_COLUMNS, "source_file", "source_fiscal_year", "source_quarter")
    )
    _replace_partitions(spark, payload, lake.filings, ["source_fiscal_year", "source_quarter"], periods)
    for name in names:
        if on_data_written is not None:
            on_data_written(name)
    written = read_lake_filings(spark, lake).where(F.col("source_file").isin(*names))
    counts = _written_counts(written, list(FILING_COLUMNS))
    sizes = _bytes_under(spark, list(periods.values()))
    version = reader_versions["lca"]
    records = []
    for f in listed:
        path = periods[(f["fiscal_year"], f["quarter"])]
        records.append(_record(f, counts, len(FILING_SCHEMA.fields), path, version, sizes.get(path, 0), started))
    _write_manifest_records(spark.createDataFrame(records, MANIFEST_SCHEMA), lake)
    report.processed.extend(names)
    log.info("ingested filing releases %s", names)
    return report


def ingest_petitions(spark: SparkSession, lake: Lake, raw_files: DataFrame, lines: DataFrame,
                     csv_headers: DataFrame, force: bool = False,
                     reader_versions: Mapping[str, str] = READER_VERSIONS,
                     on_data_written: Callable[[str], None] | None = None) -> IngestReport:
    """Ingest processed petition exports: each fiscal year is replaced whole, then the manifest records.

    An export lacking a required header is rejected with the missing headers
    named in the report; it changes nothing and gets no manifest record.
    """
    started = time.time()
    plan = releases.plan_ingest(raw_files, read_manifest(spark, lake), reader_versions, force)
    report = IngestReport(plan=plan)
    listed = _processed(plan, raw_files, "uscis", lines)
    problems = {r["source_file"]: list(r["missing"]) for r in petition_csv.header_problems(csv_headers).collect()}
    accepted = []
    for f in listed:
        if f["file_name"] in problems:
            report.errors[f["file_name"]] = f"missing required headers: {', '.join(problems[f['file_name']])}"
            log.error("rejected %s: %s", f["file_name"], report.errors[f["file_name"]])
        else:
            accepted.append(f)
    if not accepted:
        return report
    names = [f["file_name"] for f in accepted]
    periods = {(f["fiscal_year"],): lake.petition_partition(f["fiscal_year"]) for f in accepted}
    files = spark.createDataFrame([(f["file_name"], f["fiscal_year"]) for f in accepted],
                                  "source_file string, release_fiscal_year int")
    payload = (
        petition_csv.read_petition_csv(lines.where(F.col("source_file").isin(*names)), csv_headers)
        .join(F.broadcast(files), "source_file")
        .select(*PETITION_COLUMNS, "release_fiscal_year")
    )
    _replace_partitions(spark, payload, lake.petitions, ["release_fiscal_year"], periods)
    for name in names:
        if on_data_written is not None:
            on_data_written(name)
    written = read_lake_petitions(spark, lake).where(F.col("source_file").isin(*names))
    counts = _written_counts(written, list(PETITION_COLUMNS))
    sizes = _bytes_under(spark, list(periods.values()))
    version = reader_versions["uscis"]
    records = [_record(f, counts, len(PETITION_COLUMNS), periods[(f["fiscal_year"],)], version,
                       sizes.get(periods[(f["fiscal_year"],)], 0), started) for f in accepted]
    _write_manifest_records(spark.createDataFrame(records, MANIFEST_SCHEMA), lake)
    report.processed.extend(names)
    return report


def source_lineage(manifest: DataFrame | None, filings: DataFrame | None = None) -> DataFrame:
    """Releases a build used: manifest records, or bronze row counts when there is no manifest."""
    if manifest is not None:
        return manifest.select("source_file", "sha256", F.col("rows").cast("long"))
    return filings.groupBy("source_file").agg(
        F.lit(None).cast("string").alias("sha256"), F.count(F.lit(1)).alias("rows")
    )
