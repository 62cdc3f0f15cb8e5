"""Named landing-zone and ingest queries, each a function of (spark, tables_dir).

`tables_dir` holds the current bronze tables and the landing-zone tables:
the listing (`raw_files`), the last manifest (`ingest_manifest`), decoded
workbook rows (`sheet_rows`, `sheet_headers`), raw export lines
(`petition_csv_lines`, `csv_headers`), stored release pages and the set of
announced releases. Ingest queries run in a fresh lake folder that adopts the
current bronze where it is, so the inputs stay untouched and only arrived
releases are written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visaledger.plans import ingest_jobs
from visaledger.plans.ingest_jobs import IngestInterrupted, Lake
from visaledger.schemas import MANIFEST_SCHEMA
from visaledger.session import new_run_folder
from visaledger.sources import petition_csv, releases, workbook
from visaledger.sources.bronze import read_filings, read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _t(spark, tables_dir, "ingest_manifest")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in MANIFEST_SCHEMA.fields])


def release_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed landing-zone file with the release period its name gives."""
    return releases.parse_release_names(_t(spark, tables_dir, "raw_files"))


def ingest_plan(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """Per listed file, the ingest decision: processed, unchanged or ignored."""
    return releases.plan_ingest(_t(spark, tables_dir, "raw_files"), _manifest(spark, tables_dir), force=force)


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of listed files per ingest decision."""
    return releases.ingest_summary(ingest_plan(spark, tables_dir))


def changed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases added, removed, changed or unchanged since the last manifest."""
    return releases.changed_sources(_t(spark, tables_dir, "raw_files"), _manifest(spark, tables_dir))


def new_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release files never announced before; the updated seen set is written under a new run folder."""
    seen = _t(spark, tables_dir, "seen_releases")
    fresh = releases.discover_releases(_t(spark, tables_dir, "release_pages"), seen)
    releases.announce_releases(fresh, seen, new_run_folder(spark, "seen-releases"))
    return fresh


def source_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source releases with checksums and row counts that a build used."""
    return ingest_jobs.source_lineage(_manifest(spark, tables_dir), read_filings(spark, tables_dir))


def projected_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded workbook rows projected onto the allow-listed filing columns."""
    return workbook.allow_list_projection(_t(spark, tables_dir, "sheet_rows"), _t(spark, tables_dir, "sheet_headers"))


def sheet_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five date columns of the projected rows with day serials as date text."""
    return workbook.serial_dates_to_text(projected_sheet_rows(spark, tables_dir))


def sheet_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven number columns of the projected rows in canonical text."""
    return workbook.canonical_numbers(projected_sheet_rows(spark, tables_dir))


def petition_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed export records of every file with all required headers; files lacking one are logged."""
    headers = _t(spark, tables_dir, "csv_headers")
    for row in petition_csv.header_problems(headers).collect():
        log.warning("%s lacks required headers: %s", row["source_file"], ", ".join(row["missing"]))
    return petition_csv.read_petition_csv(_t(spark, tables_dir, "petition_csv_lines"), headers)


# ---------------------------------------------------------------- ingest runs


def adopt_current_lake(spark: SparkSession, tables_dir: str) -> Lake:
    """A fresh lake over the current bronze tables, which stay where they are, and the manifest."""
    return ingest_jobs.adopt_bronze(spark, new_run_folder(spark, "lake"), tables_dir, _manifest(spark, tables_dir))


def run_filing_ingest(spark: SparkSession, tables_dir: str, lake: Lake, force: bool = False, on_data_written=None):
    return ingest_jobs.ingest_filings(
        spark, lake, _t(spark, tables_dir, "raw_files"), _t(spark, tables_dir, "sheet_rows"),
        _t(spark, tables_dir, "sheet_headers"), force=force, on_data_written=on_data_written,
    )


def run_petition_ingest(spark: SparkSession, tables_dir: str, lake: Lake, force: bool = False, on_data_written=None):
    return ingest_jobs.ingest_petitions(
        spark, lake, _t(spark, tables_dir, "raw_files"), _t(spark, tables_dir, "petition_csv_lines"),
        _t(spark, tables_dir, "csv_headers"), force=force, on_data_written=on_data_written,
    )


def ingested_filings(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """The bronze filing table after ingesting newly arrived or replaced workbooks."""
    lake = adopt_current_lake(spark, tables_dir)
    run_filing_ingest(spark, tables_dir, lake, force)
    return ingest_jobs.read_lake_filings(spark, lake)


def ingested_petitions(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """The bronze petition table after ingesting newly arrived or re-read exports."""
    lake = adopt_current_lake(spark, tables_dir)
    run_petition_ingest(spark, tables_dir, lake, force)
    return ingest_jobs.read_lake_petitions(spark, lake)


def manifest_records(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """Manifest records written by one ingest run of both sources."""
    lake = adopt_current_lake(spark, tables_dir)
    done = run_filing_ingest(spark, tables_dir, lake, force).processed
    done += run_petition_ingest(spark, tables_dir, lake, force).processed
    return ingest_jobs.read_manifest(spark, lake).where(F.col("source_file").isin(*done))


def restart_after_stop(spark: SparkSession, tables_dir: str, stop_after: int = 1) -> DataFrame:
    """Bronze row counts per source file after a run stopped between data and manifest, then re-run.

    The first run of each source stops after `stop_after` releases have
    written their data but not their manifest records; the second run (force
    false) processes those files again. A third run must find nothing to do.
    """
    lake = adopt_current_lake(spark, tables_dir)
    written: list[str] = []

    def stop(name: str) -> None:
        written.append(name)
        if len(written) >= stop_after:
            raise IngestInterrupted(name)

    for run in (run_filing_ingest, run_petition_ingest):
        written.clear()
        try:
            run(spark, tables_dir, lake, on_data_written=stop)
        except IngestInterrupted:
            pass
        run(spark, tables_dir, lake)
    again = run_filing_ingest(spark, tables_dir, lake).processed + run_petition_ingest(spark, tables_dir, lake).processed
    if again:
        raise RuntimeError(f"a run after success processed files again: {again}")
    files = ingest_jobs.read_lake_filings(spark, lake).select("source_file").unionByName(
        ingest_jobs.read_lake_petitions(spark, lake).select("source_file")
    )
    return files.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
