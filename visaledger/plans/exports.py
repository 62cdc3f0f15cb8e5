"""Export jobs: gold tables, web report feeds, workbook extracts, the sponsor scorecard.

Each export runs as its own job over the built tables (read-only), writes its
outputs under a target folder and returns one row per output with its row
count. Row counts come from a Spark ``Observation`` on the write itself, so no
output is scanned twice. Sinks are ordered totally so a rebuild writes the
same rows in the same order.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visaledger.operators import marts, reports
from visaledger.plans import ingest_jobs
from visaledger.plans.warehouse import Warehouse, open_warehouse
from visaledger.schemas import DASHBOARD_ROLES
from visaledger.session import new_run_folder
from visaledger.sources.bronze import path_exists, read_table

# Result cap and float precision of ad-hoc questions over the gold tables.
ASK_MAX_ROWS = 200
ASK_FLOAT_PLACES = 4


def _join(folder: str, name: str) -> str:
    return os.path.join(folder, name) if "://" not in folder else f"{folder.rstrip('/')}/{name}"


def _write_counted(df: DataFrame, name: str, write) -> int:
    obs = Observation(f"rows_{name}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0))


def _counts_frame(spark: SparkSession, rows: list[tuple[str, int]], label: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{label} string, rows bigint")


# ---------------------------------------------------------------- gold


def gold_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The six gold tables: aggregates only, display names instead of employer keys."""
    return {
        "employer_role_year": reports.gold_employer_role_year(wh.employer_role_year()),
        "employer_state_role_year": marts.employer_state_role_year(wh.fact(), wh.employers()),
        "employer_approvals": reports.gold_employer_approvals(wh.outcomes(), wh.employers()),
        "role_wages": reports.gold_role_wages(wh.wage_distribution()),
        "state_role_year": wh.state_role_year(),
        "coverage": wh.coverage(),
    }


def export_gold(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write the gold tables as zstd Parquet, register them as views and report their row counts."""
    spark = wh.spark
    counts = []
    for name, df in gold_tables(wh).items():
        path = _join(out_dir, name)
        n = _write_counted(df, name, lambda d: d.write.mode("overwrite").option("compression", "zstd").parquet(path))
        counts.append((name, n))
    open_gold(spark, out_dir)
    return _counts_frame(spark, counts, "table_name")


def open_gold(spark: SparkSession, gold_dir: str, names: tuple[str, ...] = ("employer_role_year",
              "employer_state_role_year", "employer_approvals", "role_wages", "state_role_year", "coverage")) -> list[str]:
    """Register gold tables found under a folder as temporary views; finding none is an error."""
    found = []
    for name in names:
        path = _join(gold_dir, name)
        if path_exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            found.append(name)
    if not found:
        raise FileNotFoundError(f"no gold tables under {gold_dir}")
    return found


_QUERY_START = re.compile(r"^\s*(?:(?:--[^\n]*\n|/\*.*?\*/)\s*)*(select|with|values|table)\b", re.I | re.S)


def require_query(sql: str) -> str:
    """Accept one SELECT / WITH / VALUES / TABLE statement (an optional trailing `;`), else raise.

    `spark.sql` runs commands such as DROP or INSERT as soon as it is called,
    so a question must start like a query; `ask_gold` then runs it as a subquery,
    where Spark's parser admits neither commands nor a second statement.
    """
    body = sql.strip().rstrip(";")
    if not _QUERY_START.match(body):
        raise ValueError("only a single read-only query (SELECT, WITH, VALUES or TABLE) is allowed")
    return body


def ask_gold(spark: SparkSession, sql: str, max_rows: int = ASK_MAX_ROWS,
             places: int = ASK_FLOAT_PLACES) -> DataFrame:
    """Run a read-only query over the registered gold views.

    At most max_rows rows come back, with a `truncated` flag telling whether
    more existed; floating-point columns are rounded to `places` decimals. The
    limit is pushed into the plan (max_rows + 1 rows are taken), so only a
    capped result ever reaches the driver.
    """
    body = require_query(sql)
    files = spark.conf.get("spark.sql.runSQLOnFiles")
    spark.conf.set("spark.sql.runSQLOnFiles", "false")  # no reading of files by path
    try:
        result = spark.sql(f"SELECT * FROM (\n{body}\n) AS question")
    except ParseException as error:
        raise ValueError("only a single read-only query (SELECT, WITH, VALUES or TABLE) is allowed") from error
    finally:
        spark.conf.set("spark.sql.runSQLOnFiles", files)
    # Unnamed expressions give names that hold dots or repeat, so columns go by position until the end.
    placed = result.toDF(*(f"c{i}" for i in range(len(result.columns))))
    floats = {f.name for f in placed.schema.fields if f.dataType.typeName() in ("double", "float")}
    shaped = placed.select(*(F.round(c, places).alias(c) if c in floats else c for c in placed.columns))
    rows = shaped.limit(max_rows + 1).collect()
    page = spark.createDataFrame([tuple(r) for r in rows[:max_rows]], shaped.schema)
    return page.withColumn("truncated", F.lit(len(rows) > max_rows)).toDF(*result.columns, "truncated")


# ---------------------------------------------------------------- web feeds


def report_feeds(wh: Warehouse, manifest: DataFrame | None) -> dict[str, tuple[DataFrame, list[str]]]:
    """The web report feeds with the total order each is written in."""
    fact = wh.fact()
    wages = reports.wage_feed(wh.wage_distribution())
    lfl = marts.like_for_like(fact)
    return {
        "coverage": (wh.coverage(), ["fiscal_year"]),
        "totals": (marts.role_totals(fact), ["fiscal_year", "role_family"]),
        "sources": (wh.sources() if manifest is None else ingest_jobs.source_lineage(manifest), ["source_file"]),
        "trend": (lfl, ["fiscal_year", "role_family"]),
        "wages": (wages, ["fiscal_year", "role_family", "wage_level", "worksite_state"]),
        "employers": (reports.employer_feed(wh.employer_role_year(), wh.outcomes()), ["employer_key", "fy", "role"]),
        "states": (reports.state_feed(wh.state_role_year()), ["fiscal_year", "state", "role_family"]),
    }


def export_feeds(wh: Warehouse, out_dir: str, manifest: DataFrame | None = None) -> DataFrame:
    """Write each feed as JSON Lines (ISO dates, explicit NULLs), plus a metadata record."""
    spark = wh.spark
    counts = []
    for name, (df, order) in report_feeds(wh, manifest).items():
        path = _join(out_dir, name)
        ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        n = _write_counted(ordered, name, lambda d: d.write.mode("overwrite").option("ignoreNullFields", "false")
                           .option("dateFormat", "yyyy-MM-dd").json(path))
        counts.append((name, n))
    meta = {"built_at": _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0).isoformat(),
            "roles": list(DASHBOARD_ROLES), "feeds": dict(counts)}
    spark.createDataFrame([(json.dumps(meta),)], "value string").write.mode("overwrite").text(_join(out_dir, "meta"))
    return _counts_frame(spark, counts, "feed")


# ---------------------------------------------------------------- workbook extracts


def workbook_extracts(wh: Warehouse) -> dict[str, DataFrame]:
    """The four workbook extracts, ordered as the workbook reads them."""
    spark = wh.spark
    labels = reports.role_labels(spark)
    fact = wh.fact()
    sponsors = reports.rank_sponsors(wh.employer_role_year(), wh.outcomes(), labels)
    states = reports.rank_states(wh.state_role_year(), labels)
    periods = reports.period_labels(wh.coverage(), marts.shared_months(fact))
    growth = reports.role_growth(marts.like_for_like(fact), reports.role_labels(spark, True), periods)
    return {
        "sponsors": sponsors.drop("employer_key").orderBy("fiscal_year", "role", "rank_in_role", "employer",
                                                          "hq_state"),
        "wages": reports.wage_ladder(wh.wage_distribution(), labels).orderBy("fiscal_year", "role", "wage_level"),
        "states": states.drop("role_family").orderBy("fiscal_year", "role", "rank_in_role", "state"),
        "growth": growth.orderBy(F.col("fiscal_year").asc(), F.col("pct_change").desc_nulls_last(),
                                 F.col("role").asc()),
    }


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)


def export_extracts(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write the workbook extracts as headered comma-separated text."""
    counts = []
    for name, df in workbook_extracts(wh).items():
        path = _join(out_dir, name)
        counts.append((name, _write_counted(df, name, lambda d: _write_csv(d, path))))
    return _counts_frame(wh.spark, counts, "extract")


def export_scorecard(wh: Warehouse, out_dir: str, min_filings: int = 3) -> DataFrame:
    """Write the sponsor scorecard as a headered CSV ordered by filings, most first; return the scorecard."""
    recent = reports.recent_filings(wh.fact(), wh.coverage())
    card = reports.sponsor_scorecard(recent, wh.employers(), wh.outcomes(), wh.coverage(), min_filings)
    ordered = card.orderBy(F.col("filings_all").desc(), F.col("employer_key").asc())
    _write_csv(ordered, _join(out_dir, "sponsors"))
    return ordered


def scorecard_export(spark: SparkSession, tables_dir: str, min_filings: int = 3) -> DataFrame:
    """The sponsor scorecard, also written as a headered CSV extract under a new run folder."""
    return export_scorecard(open_warehouse(spark, tables_dir), new_run_folder(spark, "scorecard"), min_filings)


# ---------------------------------------------------------------- named queries


def scorecard_extract(spark: SparkSession, tables_dir: str, min_filings: int = 3) -> DataFrame:
    """Number of sponsors in the scorecard written as a headered CSV extract under a new run folder."""
    out = new_run_folder(spark, "scorecard")
    schema = export_scorecard(open_warehouse(spark, tables_dir), out, min_filings).schema
    written = spark.read.schema(schema).option("header", "true").option("escape", '"').csv(_join(out, "sponsors"))
    return written.agg(F.lit("sponsor_scorecard").alias("extract"), F.count(F.lit(1)).alias("rows"))


def gold_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the six gold tables written for ad-hoc questions."""
    return export_gold(open_warehouse(spark, tables_dir), new_run_folder(spark, "gold"))


def feeds_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the web report feeds written as JSON."""
    manifest = read_table(spark, tables_dir, "ingest_manifest")
    return export_feeds(open_warehouse(spark, tables_dir), new_run_folder(spark, "feeds"), manifest)


def extracts_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the four workbook extracts written as CSV."""
    return export_extracts(open_warehouse(spark, tables_dir), new_run_folder(spark, "extracts"))


# A default question over the gold tables: the largest sponsors of the newest year.
DEFAULT_QUESTION_SQL = """
SELECT employer, fiscal_year, role_family, certified_applications, median_wage
FROM employer_role_year
WHERE fiscal_year = (SELECT max(fiscal_year) FROM coverage)
ORDER BY certified_applications DESC, employer, role_family
"""


def gold_question(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_QUESTION_SQL) -> DataFrame:
    """Answer one ad-hoc question over freshly exported gold tables."""
    export_gold(open_warehouse(spark, tables_dir), new_run_folder(spark, "gold"))
    return ask_gold(spark, sql)
