"""The scheduled refresh: from arrived releases to published feeds.

Each step leaves a record of the releases it has used only when it is finished, and is left out when that record equals the lake's
manifest. So a refresh without anything new does no work, and one that stopped half-way goes on where it has to.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visaledger.operators import cases, reports
from visaledger.plans import exports, ingest_jobs, landing
from visaledger.plans.ingest_jobs import Lake
from visaledger.plans.warehouse import BUILT_FROM, Warehouse, build_warehouse, is_current, open_build
from visaledger.schemas import MANIFEST_SCHEMA
from visaledger.session import new_run_folder

log = logging.getLogger(__name__)

FEED_KEY = ["employer_key", "fy", "role"]


@dataclass
class Refresh:
    """What one refresh did."""
    ingested: list[str] = field(default_factory=list)
    rejected: dict[str, str] = field(default_factory=dict)
    failing_checks: dict[str, int] = field(default_factory=dict)
    rebuilt: bool = False
    published: bool = False


def refresh(spark: SparkSession, landing_dir: str, lake: Lake, build_dir: str, out_dir: str) -> Refresh:
    """Ingest arrived releases, rebuild and check the warehouse, and publish its feeds and gold tables.

    ``landing_dir`` also holds the title rules. Failing checks are logged and returned, but hold nothing back.
    """
    done = Refresh()
    for run in (landing.run_filing_ingest, landing.run_petition_ingest):
        report = run(spark, landing_dir, lake)
        done.ingested += report.processed
        done.rejected |= report.errors
    if not is_current(spark, lake, build_dir):
        _, failures = build_warehouse(spark, landing_dir, build_dir, lake)
        done.failing_checks = {r["check_name"]: r["failures"] for r in failures.collect()}
        done.rebuilt = True
    if done.rebuilt or not is_current(spark, lake, out_dir):
        used = spark.createDataFrame(ingest_jobs.read_manifest(spark, lake).collect(), MANIFEST_SCHEMA)
        record = f"{out_dir.rstrip('/')}/{BUILT_FROM}"
        used.limit(0).write.mode("overwrite").parquet(record)
        build = open_build(spark, build_dir)
        exports.export_feeds(build, f"{out_dir.rstrip('/')}/feeds", used)
        exports.export_gold(build, f"{out_dir.rstrip('/')}/gold")
        used.write.mode("overwrite").parquet(record)
        done.published = True
    log.info("refresh: %s", done)
    return done


def published_employers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The employers feed that a refresh has published."""
    return spark.read.schema(
        "employer_key string, name string, hq string, fy int, role string, apps bigint, entry bigint, new_hires bigint, "
        "median_wage double, uscis_new_ok bigint, uscis_new_denied bigint").json(f"{out_dir.rstrip('/')}/feeds/employers")


def feed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the employers feed that only one side has (`added`, `removed`) or that differ (`changed`), with the columns that do."""
    values = [c for c in before.columns if c not in FEED_KEY]
    side = lambda df: df.select(*FEED_KEY, F.struct(*values).alias("row"))
    both = side(before).withColumnRenamed("row", "old").join(side(after).withColumnRenamed("row", "new"), FEED_KEY, "full")
    differ = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in values)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        *FEED_KEY, change.alias("change"), F.col("old.apps").alias("apps_before"), F.col("new.apps").alias("apps_after"),
        F.when(change == "changed", differ).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def refreshed_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employers feed as published after a refresh with the releases that have arrived."""
    out = new_run_folder(spark, "published")
    refresh(spark, tables_dir, landing.adopt_current_lake(spark, tables_dir), new_run_folder(spark, "refreshed-build"), out)
    return published_employers(spark, out)


def both_facts(after: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The facts of a lake's adopted tables and of the lake itself, from one pass over the filings.

    Most filings are on both sides. They are typed, gathered by case and classified once, and each case keeps its
    newest row of either side.
    """
    filings = ingest_jobs.read_both_filings(after.spark, after.lake)
    rules = after.rules()
    fact = cases.build_fact(cases.newest_filings(filings, ingest_jobs.SIDES), rules, cases.known_titles(filings, rules), ingest_jobs.SIDES)
    path = new_run_folder(after.spark, "both-facts")
    fact.write.option("compression", "zstd").parquet(path)
    written = after.spark.read.schema(fact.schema).parquet(path)
    return tuple(written.where(side).select(*cases.FACT_COLUMNS) for side in ingest_jobs.SIDES)


def previewed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What arrived releases would change in the employers feed. They are ingested beside the lake, and nothing is published."""
    lake = landing.adopt_current_lake(spark, tables_dir)
    for run in (landing.run_filing_ingest, landing.run_petition_ingest):
        run(spark, tables_dir, lake)
    before, after = Warehouse(spark, tables_dir), Warehouse(spark, tables_dir, lake=lake)
    for side, fact in zip((before, after), both_facts(after)):
        side.use_fact(fact)
    feed = lambda wh: reports.employer_feed(wh.employer_role_year(), wh.outcomes())
    return feed_changes(feed(before), feed(after))
