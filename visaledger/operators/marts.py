"""Marts over the fact table: employer dimension, coverage and the aggregate tables.

Every aggregate here is a single hash or object-hash aggregation with a
map-side partial step, so a very large employer (a third of all rows) never
sends more than one partial row per map task to the reducer. Exact quantiles
use ``percentile``, whose state is a value->count map: it grows with the
distinct wages of a group, not with its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visaledger.operators.cases import certified_h1b, pay_rows
from visaledger.schemas import DASHBOARD_ROLES, TREND_ROLES


def _is_ch() -> Column:
    return F.col("is_certified") & F.col("is_h1b")


def _is_pay() -> Column:
    return _is_ch() & F.col("is_wage_valid") & F.col("is_full_time")


def _pay_wage() -> Column:
    return F.when(_is_pay(), F.col("annual_wage"))


def value_counts(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Non-NULL values per group collapsed to (keys, _v, _n) counts, with a map-side combine.

    The shuffle is on (keys, value), so even a group holding a third of all
    rows is spread over many tasks; what reaches the per-group step is one row
    per distinct value.
    """
    return (
        rows.select(*keys, value.alias("_v")).where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    )


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: Column, probs: Sequence[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of `value` per group: keys plus `_q` (array, in probs order).

    ``percentile`` with a frequency over the distinct-value counts gives the
    same result as over the raw rows, but its per-group merge now handles each
    distinct value once instead of once per map task.
    """
    counted = value_counts(rows, keys, value)
    return counted.groupBy(*keys).agg(F.percentile(F.col("_v"), list(probs), F.col("_n")).alias("_q"))


def employer_dimension(fact: DataFrame) -> DataFrame:
    """One row per employer entity over every status and visa class."""
    return (
        fact.where(F.col("employer_key").isNotNull())
        .groupBy("employer_key")
        .agg(
            F.mode("employer_name", True).alias("display_name"),
            F.mode("employer_state", True).alias("hq_state"),
            F.size(F.collect_set("employer_name")).cast("long").alias("name_variants"),
            F.count(F.lit(1)).alias("total_applications"),
            F.count_if(_is_ch()).alias("certified_h1b"),
            F.count_if(_is_ch() & F.col("is_data_role")).alias("certified_h1b_data_roles"),
            F.min("decision_date").alias("first_seen"),
            F.max("decision_date").alias("last_seen"),
            F.max("is_willful_violator").alias("ever_willful_violator"),
        )
    )


def fiscal_coverage(fact: DataFrame) -> DataFrame:
    """Per fiscal year: decision range, distinct months, completeness and counts."""
    months = F.size(F.collect_set(F.trunc("decision_date", "month"))).cast("long")
    return (
        fact.groupBy("fiscal_year")
        .agg(
            F.min("decision_date").alias("first_decision"),
            F.max("decision_date").alias("last_decision"),
            months.alias("months_covered"),
            F.count(F.lit(1)).alias("applications"),
            F.count_if(_is_ch()).alias("certified_h1b"),
        )
        .select(
            "fiscal_year", "first_decision", "last_decision", "months_covered",
            (F.col("months_covered") == 12).alias("is_complete"), "applications", "certified_h1b",
        )
    )


def default_year(coverage: DataFrame) -> DataFrame:
    """The year reports show by default: newest complete year, else newest year."""
    newest_complete = F.max(F.when(F.col("is_complete"), F.col("fiscal_year")))
    return coverage.agg(
        F.coalesce(newest_complete, F.max("fiscal_year")).alias("default_fiscal_year"),
        newest_complete.alias("newest_complete_fiscal_year"),
    )


def employer_role_year(fact: DataFrame, employers: DataFrame) -> DataFrame:
    """CH counts and pay quantiles per (employer, fiscal year, role family).

    Counters are summed per state first, which leaves one row per state to count and
    needs no sets of states; quantiles come from distinct-wage
    counts (see :func:`exact_quantiles`). Both sides hold one row per group and
    are hash-partitioned on the same keys, so joining them adds no shuffle; the
    dimension is joined last, to one row per group.
    """
    keys = ["employer_key", "fiscal_year", "role_family"]
    ch = certified_h1b(fact).where(F.col("employer_key").isNotNull())
    by_state = ch.groupBy(*keys, "worksite_state").agg(
        F.max("is_data_role").alias("is_data_role"),
        F.count(F.lit(1)).alias("certified_applications"),
        F.sum("worker_positions").alias("worker_positions"),
        F.count_if(F.col("is_new_employment")).alias("new_employment"),
        F.count_if(F.col("is_change_employer")).alias("change_employer"),
        F.count_if((F.col("seniority") == "entry") | (F.col("wage_level") == "I")).alias("entry_level"),
    )
    sums = ("certified_applications", "worker_positions", "new_employment", "change_employer", "entry_level")
    counters = by_state.groupBy(*keys).agg(
        F.max("is_data_role").alias("is_data_role"), *[F.sum(c).cast("long").alias(c) for c in sums],
        F.count("worksite_state").alias("worksite_states"),
    )
    quantiles = exact_quantiles(ch, keys, _pay_wage(), [0.5, 0.25, 0.75])
    agg = counters.join(quantiles, keys, "left")
    return agg.join(employers.select("employer_key", "display_name", "hq_state"), "employer_key").select(
        "employer_key", "display_name", "hq_state", "fiscal_year", "role_family", "is_data_role",
        "certified_applications", "worker_positions", "new_employment", "change_employer",
        "entry_level", "worksite_states",
        F.col("_q")[0].alias("median_wage"), F.col("_q")[1].alias("p25_wage"), F.col("_q")[2].alias("p75_wage"),
    )


WAGE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def wage_distribution(fact: DataFrame) -> DataFrame:
    """Pay-row wage percentiles at (FY, role, level, state), (FY, role, level) and (FY, role).

    Pay rows are first collapsed to distinct-wage counts at the finest grain;
    one grouping-sets aggregation over those counts then computes all three
    grains, so the national cells (the largest groups) merge one entry per
    distinct wage.
    """
    pay = pay_rows(fact).select(
        "fiscal_year", "role_family", "annual_wage",
        F.coalesce(F.col("wage_level"), F.lit("Unknown")).alias("wage_level"),
        F.coalesce(F.col("worksite_state"), F.lit("UNKNOWN")).alias("worksite_state"),
    )
    cols = ["fiscal_year", "role_family", "wage_level", "worksite_state"]
    counted = value_counts(pay, cols, F.col("annual_wage"))
    grains = [
        ["fiscal_year", "role_family", "wage_level", "worksite_state"],
        ["fiscal_year", "role_family", "wage_level"],
        ["fiscal_year", "role_family"],
    ]
    agg = counted.groupingSets(grains, *cols).agg(
        F.grouping("wage_level").alias("_gl"),
        F.grouping("worksite_state").alias("_gs"),
        F.sum("_n").cast("long").alias("applications"),
        F.percentile(F.col("_v"), list(WAGE_QUANTILES), F.col("_n")).alias("_q"),
    )
    return agg.select(
        "fiscal_year", "role_family",
        F.when(F.col("_gl") == 1, F.lit("ALL")).otherwise(F.col("wage_level")).alias("wage_level"),
        F.when(F.col("_gs") == 1, F.lit("ALL")).otherwise(F.col("worksite_state")).alias("worksite_state"),
        "applications",
        F.col("_q")[0].alias("p10_wage"), F.col("_q")[1].alias("p25_wage"), F.col("_q")[2].alias("median_wage"),
        F.col("_q")[3].alias("p75_wage"), F.col("_q")[4].alias("p90_wage"),
    )


def role_totals(fact: DataFrame, roles: Sequence[str] = DASHBOARD_ROLES) -> DataFrame:
    """CH filings and distinct employers per (FY, role) for the listed roles."""
    return (
        certified_h1b(fact).where(F.col("role_family").isin(*roles))
        .groupBy("fiscal_year", "role_family")
        .agg(F.count(F.lit(1)).alias("certified"), F.count_distinct("employer_key").alias("employers"))
    )


def state_role_year(fact: DataFrame) -> DataFrame:
    """CH filings, employers and rounded median pay per (FY, worksite state, role)."""
    keys = ["fiscal_year", "state", "role_family"]
    ch = certified_h1b(fact).where(F.col("worksite_state").isNotNull()).withColumn("state", F.col("worksite_state"))
    counters = ch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("certified_applications"),
        F.count_distinct("employer_key").alias("employers"),
    )
    median = exact_quantiles(ch, keys, _pay_wage(), [0.5])
    return counters.join(median, keys, "left").select(
        *keys, "certified_applications", "employers", F.round(F.col("_q")[0], 0).alias("median_wage"),
    )


def employer_state_role_year(fact: DataFrame, employers: DataFrame) -> DataFrame:
    """CH filings and rounded median pay per (display name, FY, role, worksite state).

    Rows are first collapsed to (key, FY, role, state, wage) counts with a
    map-side combine; only those counts are joined to the dimension, and the
    median is taken with ``percentile``'s frequency argument, which stays exact.
    """
    counted = (
        certified_h1b(fact).where(F.col("worksite_state").isNotNull() & F.col("employer_key").isNotNull())
        .groupBy("employer_key", "fiscal_year", "role_family", "worksite_state", _pay_wage().alias("pay_wage"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = counted.join(employers.select("employer_key", F.col("display_name").alias("employer")), "employer_key")
    return named.groupBy("employer", "fiscal_year", "role_family", "worksite_state").agg(
        F.sum("n").cast("long").alias("certified_applications"),
        F.round(F.percentile(F.col("pay_wage"), F.lit(0.5), F.col("n")), 0).alias("median_wage"),
    )


def fact_months(fact: DataFrame) -> DataFrame:
    """Distinct (fiscal year, calendar month 1-12) pairs of the fact's decision dates."""
    return fact.select("fiscal_year", F.month("decision_date").alias("month")).distinct()


def shared_months(fact: DataFrame) -> DataFrame:
    """Per fiscal year, the calendar months that it and the previous year both cover."""
    months = fact_months(fact)
    prior = months.select((F.col("fiscal_year") + 1).alias("fiscal_year"), "month")
    both = months.join(prior, ["fiscal_year", "month"], "left_semi")
    return both.groupBy("fiscal_year").agg(F.array_sort(F.collect_list("month")).alias("months"))


def like_for_like(fact: DataFrame, roles: Sequence[str] = TREND_ROLES) -> DataFrame:
    """Prior and current CH counts per (FY, role) over the months both years cover."""
    counts = (
        certified_h1b(fact).where(F.col("role_family").isin(*roles))
        .groupBy("fiscal_year", F.month("decision_date").alias("month"), "role_family")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    windows = shared_months(fact).select(
        F.col("fiscal_year").alias("year"), F.explode("months").alias("month"),
    )
    joined = windows.join(counts, "month")
    return (
        joined.groupBy(F.col("year").alias("fiscal_year"), "role_family")
        .agg(
            F.coalesce(F.sum(F.when(F.col("fiscal_year") == F.col("year") - 1, F.col("n"))), F.lit(0))
            .cast("long").alias("prior"),
            F.coalesce(F.sum(F.when(F.col("fiscal_year") == F.col("year"), F.col("n"))), F.lit(0))
            .cast("long").alias("current"),
        )
    )
