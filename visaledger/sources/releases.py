"""Landing-zone metadata: release periods from file names, ingest plans, changes, new links."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visaledger.schemas import READER_VERSIONS

# Release file names, case-insensitive and anchored at the end only (any prefix is allowed).
FILING_RELEASE_NAME = r"(?i)LCA_Disclosure_Data_FY([0-9]{4})_Q([1-4])\.xlsx\z"
PETITION_RELEASE_NAME = r"(?i)uscis_h1b_employers_fy([0-9]{4})\.csv\z"

# A release link: an href whose value ends in a filing release file name (no query string).
RELEASE_LINK = r'(?i)href="([^"]*LCA_Disclosure_Data_FY[0-9]{4}_Q[0-9][^"/]*\.xlsx)"'
RELEASE_FILE_IN_LINK = r"(?i)(LCA_Disclosure_Data_FY[0-9]{4}_Q[0-9][^\"/]*\.xlsx)\z"


def release_period(source: Column, file_name: Column) -> tuple[Column, Column]:
    """(fiscal_year, quarter) of a release file name; quarter is NULL for petition files."""
    lca = source == "lca"
    uscis = source == "uscis"
    fy = (
        F.when(lca & file_name.rlike(FILING_RELEASE_NAME), F.regexp_extract(file_name, FILING_RELEASE_NAME, 1))
        .when(uscis & file_name.rlike(PETITION_RELEASE_NAME), F.regexp_extract(file_name, PETITION_RELEASE_NAME, 1))
    ).cast("int")
    quarter = F.when(lca & file_name.rlike(FILING_RELEASE_NAME),
                     F.regexp_extract(file_name, FILING_RELEASE_NAME, 2)).cast("int")
    return fy, quarter


def parse_release_names(raw_files: DataFrame) -> DataFrame:
    """Each listed raw file with the release period its name gives, or NULLs."""
    fy, quarter = release_period(F.col("source"), F.col("file_name"))
    return raw_files.select("path", "source", "file_name", fy.alias("fiscal_year"), quarter.alias("quarter"))


def plan_ingest(raw_files: DataFrame, manifest: DataFrame, reader_versions: Mapping[str, str] = READER_VERSIONS,
                force: bool = False) -> DataFrame:
    """Per listed file: `ignored` (no period), `unchanged` (same etag and reader version), else `processed`."""
    named = parse_release_names(raw_files).join(
        raw_files.select("path", "etag"), "path"
    )
    previous = manifest.select(
        F.col("source_file").alias("file_name"), F.col("source_etag").alias("_etag"),
        F.col("reader_version").alias("_version"),
    )
    current_version = None
    for source, version in reader_versions.items():
        current_version = (F.when(F.col("source") == source, F.lit(version)) if current_version is None
                           else current_version.when(F.col("source") == source, F.lit(version)))
    same = (F.col("_etag") == F.col("etag")) & (F.col("_version") == current_version)
    status = (
        F.when(F.col("fiscal_year").isNull(), F.lit("ignored"))
        .when(F.lit(not force) & F.coalesce(same, F.lit(False)), F.lit("unchanged"))
        .otherwise(F.lit("processed"))
    )
    return named.join(previous, "file_name", "left").select(
        "path", "source", "file_name", "fiscal_year", "quarter", status.alias("status"),
    )


def ingest_summary(plan: DataFrame) -> DataFrame:
    """Number of listed files per ingest decision."""
    return plan.groupBy("status").agg(F.count(F.lit(1)).alias("files"))


def changed_sources(raw_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Releases added, removed, changed or unchanged since the last build's manifest."""
    current = parse_release_names(raw_files).where(F.col("fiscal_year").isNotNull()).join(
        raw_files.select("path", "etag"), "path"
    ).select(F.col("file_name").alias("source_file"), "etag", F.lit(True).alias("_listed"))
    previous = manifest.select("source_file", "source_etag", F.lit(True).alias("_known"))
    both = current.join(previous, "source_file", "full_outer")
    change = (
        F.when(F.col("_known").isNull(), F.lit("added"))
        .when(F.col("_listed").isNull(), F.lit("removed"))
        .when(~F.col("etag").eqNullSafe(F.col("source_etag")), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return both.select("source_file", change.alias("change"))


def needs_rebuild(changes: DataFrame) -> bool:
    """True when some release differs from what the last build used."""
    return changes.where(F.col("change") != "unchanged").limit(1).count() > 0


def _remove_dot_segments(path: Column) -> Column:
    segments = F.split(path, "/")
    kept = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    ends_in_dot = F.element_at(segments, -1).isin(".", "..")
    kept = F.when(ends_in_dot, F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    return F.array_join(kept, "/")


def resolve_url(base: Column, ref: Column) -> Column:
    """Resolve a link against its page URL by the standard relative-reference rules."""
    scheme_prefix = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
    b_scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    b_auth = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    b_path = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    r_path = F.regexp_extract(ref, r"^([^?#]*)", 1)
    r_tail = F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
    base_dir = F.when(b_path == "", F.lit("/")).otherwise(F.regexp_extract(b_path, r"^(.*/)", 1))
    merged = (
        F.when(r_path.startswith("/"), r_path)
        .when(r_path == "", b_path)
        .otherwise(F.concat(base_dir, r_path))
    )
    joined = F.concat(b_scheme, F.lit("://"), b_auth, _remove_dot_segments(merged), r_tail)
    return (
        F.when(ref.rlike(scheme_prefix), ref)
        .when(ref.startswith("//"), F.concat(b_scheme, F.lit(":"), ref))
        .otherwise(joined)
    )


def release_links(pages: DataFrame) -> DataFrame:
    """Every release link of every stored page: (file_name, url resolved against the page)."""
    hrefs = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(RELEASE_LINK), 1)).alias("href"))
    return hrefs.select(
        F.regexp_extract("href", RELEASE_FILE_IN_LINK, 1).alias("file_name"),
        resolve_url(F.col("url"), F.col("href")).alias("url"),
    )


def discover_releases(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """Release files linked from the stored pages that were never announced, with one URL each.

    Raises when no stored page has any release link (the page layout changed).
    """
    links = release_links(pages)
    if links.limit(1).count() == 0:
        raise ValueError("no release links found in any stored page")
    fresh = links.join(seen.select("file_name"), "file_name", "left_anti")
    return fresh.groupBy("file_name").agg(F.min("url").alias("url"))


def announce_releases(new_releases: DataFrame, seen: DataFrame, out_path: str) -> DataFrame:
    """Write the updated seen set (old names plus the new ones) and return it."""
    updated = seen.select("file_name").unionByName(new_releases.select("file_name")).distinct()
    updated.write.mode("overwrite").parquet(out_path)
    return updated.sparkSession.read.parquet(out_path)
