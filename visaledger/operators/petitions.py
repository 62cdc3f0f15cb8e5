"""Petition outcomes: long-to-wide pivot, tiered employer linkage and per-employer rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visaledger.functions.text import employer_key, filing_tax_digits

# Counter name prefix and the petition type it sums (None: every type).
COUNTERS: tuple[tuple[str, str | None], ...] = (
    ("new_employment", "new_employment"),
    ("change_of_employer", "change_of_employer"),
    ("continuation", "continuation"),
    ("total", None),
)

COUNTER_COLUMNS: tuple[str, ...] = tuple(
    f"{prefix}_{suffix}" for prefix, _ in COUNTERS for suffix in ("approved", "denied")
)


def _counter(petition_type: str | None, decision: str) -> Column:
    cond = F.col("decision") == decision
    if petition_type is not None:
        cond = cond & (F.col("petition_type") == petition_type)
    # A filtered sum with no contributing row stays NULL, unlike a count.
    return F.sum(F.when(cond, F.col("petitions"))).cast("long")


def pivot_petitions(staged: DataFrame) -> DataFrame:
    """Eight approval/denial counters per (employer key, tax digits, fiscal year)."""
    aggs = []
    for prefix, ptype in COUNTERS:
        aggs.append(_counter(ptype, "approval").alias(f"{prefix}_approved"))
        aggs.append(_counter(ptype, "denial").alias(f"{prefix}_denied"))
    return (
        staged.where(F.col("employer_key").isNotNull())
        .groupBy("employer_key", "tax_id_last4", "fiscal_year")
        .agg(*aggs)
    )


def filing_tax_pairs(filings: DataFrame) -> DataFrame:
    """Distinct (employer key, last four tax digits) pairs over every filing row, before de-duplication.

    The key and digits are functions of the raw name and tax id, so they are
    computed once per distinct raw pair (after a map-side distinct) instead of
    once per filing row. The explode of a single key keeps it so: Spark would
    move a test for NULL on a plain column in front of the distinct.
    """
    raw = filings.select("employer_name", "employer_fein").where(F.col("employer_fein").isNotNull()).distinct()
    return (
        raw.select(F.explode(F.array(employer_key(F.col("employer_name")))).alias("employer_key"),
                   filing_tax_digits(F.col("employer_fein")).alias("tax_id_last4"))
        .where(F.col("employer_key").isNotNull())
        .distinct()
    )


def match_employers(pivoted: DataFrame, filings: DataFrame, employers: DataFrame) -> DataFrame:
    """Tiered linkage: name and tax digits, else name only, else unmatched.

    Tax pairs come from every filing row (bronze or staged: the key of a
    trimmed name equals that of the raw name) before de-duplication, names from
    the dimension. Both sides are distinct key sets, so the joins are 1:1 and
    cannot multiply rows. A NULL tax id never equals anything.
    """
    pairs = filing_tax_pairs(filings).withColumn("_tax_hit", F.lit(True))
    keys = employers.select("employer_key").distinct().withColumn("_name_hit", F.lit(True))
    joined = (
        pivoted.join(pairs, ["employer_key", "tax_id_last4"], "left")
        .join(keys, "employer_key", "left")
    )
    match_type = (
        F.when(F.col("_tax_hit"), F.lit("name_and_tax_id"))
        .when(F.col("_name_hit"), F.lit("name_only"))
        .otherwise(F.lit("unmatched"))
    )
    return joined.select(
        "employer_key", "tax_id_last4", "fiscal_year", *COUNTER_COLUMNS, match_type.alias("match_type"),
    )


def employer_outcomes(matched: DataFrame) -> DataFrame:
    """Matched petition decisions per (employer key, fiscal year) with denial rates."""
    sums = [F.sum(c).cast("long").alias(c) for c in COUNTER_COLUMNS]
    agg = (
        matched.where(F.col("match_type") != "unmatched")
        .groupBy("employer_key", "fiscal_year")
        .agg(F.min("match_type").alias("match_type"), *sums)
    )
    return agg.select(
        "employer_key", "fiscal_year", "match_type", *COUNTER_COLUMNS,
        F.try_divide(F.col("new_employment_denied"),
                     F.col("new_employment_approved") + F.col("new_employment_denied"))
        .cast("double").alias("new_employment_denial_rate"),
        F.try_divide(F.col("total_denied"), F.col("total_approved") + F.col("total_denied"))
        .cast("double").alias("total_denial_rate"),
    )
