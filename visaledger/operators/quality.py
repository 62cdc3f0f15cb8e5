"""Data-quality checks. Each returns a DataFrame of violations; no row means pass.

Column checks on one table are folded into one aggregate per table, so a
check suite scans each table once per check family rather than once per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visaledger.functions.dates import parse_day
from visaledger.operators.cases import certified_h1b
from visaledger import schemas

# Declared column checks of a build: (table, column) pairs and domains.
NOT_NULL_USES: tuple[tuple[str, str], ...] = (
    ("bronze_filings", "case_number"), ("bronze_petitions", "measure_name"),
    ("staged_petitions", "decision"), ("staged_petitions", "fiscal_year"),
    ("fact", "case_number"), ("fact", "fiscal_year"), ("fact", "role_family"),
    ("employers", "employer_key"), ("employers", "display_name"),
    ("coverage", "fiscal_year"), ("rules", "priority"), ("rules", "role_family"),
)
UNIQUE_USES: tuple[tuple[str, str], ...] = (
    ("fact", "case_number"), ("employers", "employer_key"), ("coverage", "fiscal_year"),
    ("rules", "priority"), ("rules", "role_family"),
)
UNIQUE_COMBINATION_USES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("employer_role_year", ("employer_key", "fiscal_year", "role_family")),
    ("role_wages", ("fiscal_year", "role_family", "wage_level", "worksite_state")),
    ("outcomes", ("employer_key", "fiscal_year")),
)
ACCEPTED_VALUES_USES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("staged_petitions", "petition_type", schemas.PETITION_TYPES),
    ("staged_petitions", "decision", schemas.DECISIONS),
    ("fact", "case_status", schemas.CASE_STATUSES),
    ("fact", "visa_class", schemas.VISA_CLASSES),
    ("fact", "seniority", schemas.SENIORITY_TIERS),
    ("fact", "wage_level", schemas.WAGE_LEVELS),
    ("outcomes", "match_type", schemas.MATCH_TYPES),
)
RELATIONSHIP_TABLES: tuple[tuple[str], ...] = (("fact",), ("rules",), ("outcomes",), ("employers",))

_RESULT = "table_name string, column_name string, failures bigint"


def _empty(spark: SparkSession, schema: str = _RESULT) -> DataFrame:
    return spark.createDataFrame([], schema)


def _union(parts: list[DataFrame], spark: SparkSession, schema: str = _RESULT) -> DataFrame:
    if not parts:
        return _empty(spark, schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _per_table(tables: Mapping[str, DataFrame], uses: Sequence[tuple], measure) -> list[DataFrame]:
    """One aggregate per table computing a failure count for each declared column, as rows."""
    by_table: dict[str, list[tuple]] = {}
    for use in uses:
        by_table.setdefault(use[0], []).append(use)
    parts = []
    for table, table_uses in by_table.items():
        df = tables[table]
        aggs = [measure(df, *use[1:]).alias(f"c{i}") for i, use in enumerate(table_uses)]
        stacked = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(use[1]).alias("column_name"),
                     F.col(f"c{i}").cast("long").alias("failures"))
            for i, use in enumerate(table_uses)
        ])).alias("r")
        parts.append(df.agg(*aggs).select(stacked).select("r.*"))
    return parts


def check_not_null(spark: SparkSession, tables: Mapping[str, DataFrame],
                   uses: Sequence[tuple[str, str]] = NOT_NULL_USES) -> DataFrame:
    """Declared columns holding NULLs, with the number of NULL rows."""
    parts = _per_table(tables, uses, lambda df, col: F.count_if(F.col(col).isNull()))
    return _union(parts, spark).where(F.col("failures") > 0)


def check_unique(spark: SparkSession, tables: Mapping[str, DataFrame],
                 uses: Sequence[tuple[str, str]] = UNIQUE_USES) -> DataFrame:
    """Declared key columns whose non-NULL values repeat: the number of repeated values."""
    parts = []
    for table, col in uses:
        repeated = (
            tables[table].where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("failures"))
        )
        parts.append(repeated.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                     F.col("failures").cast("long")))
    return _union(parts, spark).where(F.col("failures") > 0)


def check_unique_combination(spark: SparkSession, tables: Mapping[str, DataFrame],
                             uses: Sequence[tuple[str, Sequence[str]]] = UNIQUE_COMBINATION_USES) -> DataFrame:
    """Composite keys that repeat, NULLs grouped together: the number of repeated combinations."""
    schema = "table_name string, columns string, failures bigint"
    parts = []
    for table, cols in uses:
        repeated = (
            tables[table].groupBy(*cols).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("failures"))
        )
        parts.append(repeated.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("columns"),
                                     F.col("failures").cast("long")))
    return _union(parts, spark, schema).where(F.col("failures") > 0)


def check_accepted_values(spark: SparkSession, tables: Mapping[str, DataFrame],
                          uses: Sequence[tuple[str, str, Sequence[str]]] = ACCEPTED_VALUES_USES) -> DataFrame:
    """Non-NULL values outside their declared domain: the number of such rows."""
    parts = _per_table(
        tables, uses,
        lambda df, col, values: F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*values)),
    )
    return _union(parts, spark).where(F.col("failures") > 0)


def check_relationships(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fact roles without a rule (except `other`) and outcome employers without a dimension row."""
    fact = tables["fact"].where(F.col("role_family").isNotNull() & (F.col("role_family") != "other"))
    # The rule table is small configuration (its size is checked when rules are loaded), so it is
    # broadcast: a role family holding a third of all filings then never lands in one task.
    roles = F.broadcast(tables["rules"].select("role_family").distinct())
    orphan_roles = fact.join(roles, "role_family", "left_anti").agg(F.count(F.lit(1)).alias("failures"))
    outcomes = tables["outcomes"].where(F.col("employer_key").isNotNull())
    keys = tables["employers"].select("employer_key").distinct()
    orphan_keys = outcomes.join(keys, "employer_key", "left_anti").agg(F.count(F.lit(1)).alias("failures"))
    parts = [
        orphan_roles.select(F.lit("fact").alias("table_name"), F.lit("role_family").alias("column_name"), "failures"),
        orphan_keys.select(F.lit("outcomes").alias("table_name"), F.lit("employer_key").alias("column_name"),
                           "failures"),
    ]
    return _union(parts, spark).where(F.col("failures") > 0)


def check_invalid_wage_share(fact: DataFrame, max_share: float = 0.01) -> DataFrame:
    """One row with the invalid-wage share of CH rows when it exceeds max_share."""
    ch = certified_h1b(fact)
    share = ch.agg(F.try_divide(F.count_if(~F.col("is_wage_valid")), F.count(F.lit(1))).cast("double")
                   .alias("invalid_share"))
    return share.where(F.col("invalid_share") > max_share)


def check_case_conservation(bronze_filings: DataFrame, fact: DataFrame) -> DataFrame:
    """One row with both counts when distinct dated bronze cases differ from fact rows."""
    dated = bronze_filings.where(parse_day(F.col("decision_date")).isNotNull())
    bronze_cases = dated.agg(F.count_distinct("case_number").alias("bronze_cases"))
    fact_cases = fact.select(F.count(F.lit(1))).scalar()
    return bronze_cases.select("bronze_cases", fact_cases.alias("fact_cases")).where(
        F.col("bronze_cases") != F.col("fact_cases")
    )


def check_match_rate(matched: DataFrame, min_share: float = 0.85, min_approved: int = 10_000) -> DataFrame:
    """Years with many approvals of which too few match on name and tax digits."""
    per_year = matched.groupBy("fiscal_year").agg(
        F.sum("total_approved").cast("long").alias("approved"),
        F.sum(F.when(F.col("match_type") == "name_and_tax_id", F.col("total_approved"))).cast("long")
        .alias("matched"),
    )
    return per_year.select(
        "fiscal_year", "approved", "matched",
        F.try_divide(F.col("matched"), F.col("approved")).cast("double").alias("match_share"),
    ).where((F.col("approved") >= min_approved) & (F.col("match_share") < min_share))


def build_tables(wh, uses: Sequence[tuple] | None = None) -> dict[str, DataFrame]:
    """The named tables the declared checks read; with `uses`, only those that they name are built."""
    readers = {
        "bronze_filings": wh.bronze_filings,
        "bronze_petitions": wh.bronze_petitions,
        "staged_petitions": wh.staged_petitions,
        "fact": wh.fact,
        "employers": wh.employers,
        "coverage": wh.coverage,
        "employer_role_year": wh.employer_role_year,
        "role_wages": wh.wage_distribution,
        "outcomes": wh.outcomes,
        "rules": wh.rules_table,
    }
    named = readers if uses is None else {use[0] for use in uses}
    return {name: read() for name, read in readers.items() if name in named}


def data_quality_suite(wh) -> DataFrame:
    """All 32 checks of a build; one row per failing check with its failure count.

    Every check is part of one union, so all of them run even when an earlier
    one fails.
    """
    spark = wh.spark
    tables = build_tables(wh)
    named = [
        check_not_null(spark, tables).select(
            F.concat(F.lit("not_null:"), F.col("table_name"), F.lit("."), F.col("column_name")).alias("check_name"),
            "failures"),
        check_unique(spark, tables).select(
            F.concat(F.lit("unique:"), F.col("table_name"), F.lit("."), F.col("column_name")).alias("check_name"),
            "failures"),
        check_unique_combination(spark, tables).select(
            F.concat(F.lit("unique_combination:"), F.col("table_name")).alias("check_name"), "failures"),
        check_accepted_values(spark, tables).select(
            F.concat(F.lit("accepted_values:"), F.col("table_name"), F.lit("."), F.col("column_name"))
            .alias("check_name"), "failures"),
        check_relationships(spark, tables).select(
            F.concat(F.lit("relationships:"), F.col("table_name"), F.lit("."), F.col("column_name"))
            .alias("check_name"), "failures"),
    ]
    singular = {
        "check_invalid_wage_share": check_invalid_wage_share(tables["fact"]),
        "check_case_conservation": check_case_conservation(tables["bronze_filings"], tables["fact"]),
        "check_match_rate": check_match_rate(wh.matched()),
    }
    for name, df in singular.items():
        named.append(
            df.agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(name).alias("check_name"), F.col("failures").cast("long"))
            .where(F.col("failures") > 0)
        )
    return _union(named, spark, "check_name string, failures bigint")
