"""Staging: typed, cleaned views of the bronze filing and petition rows.

Staging is lazy: these functions only add projections, so Catalyst prunes the
columns a downstream job does not need and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visaledger.functions import dates, numbers, text
from visaledger.schemas import CERTIFIED_STATUSES

# Columns of a staged filing row, in output order.
STAGED_FILING_COLUMNS: tuple[str, ...] = (
    "case_number", "case_status", "visa_class", "received_date", "decision_date", "begin_date",
    "end_date", "employer_name", "employer_key", "employer_state", "employer_fein", "naics_code",
    "naics_sector", "job_title", "job_title_lower", "soc_code", "soc_title", "is_full_time",
    "worker_positions", "is_new_employment", "is_change_employer", "is_continued_employment",
    "worksite_city", "worksite_state", "worksite_zip", "wage_level", "is_willful_violator",
    "fiscal_year", "annual_wage", "annual_prevailing_wage", "is_certified", "is_wage_valid",
    "source_fiscal_year", "source_quarter", "source_file",
)

# Staged columns that follow from other staged columns of the same row.
DERIVED_FILING_COLUMNS: tuple[str, ...] = (
    "naics_sector", "job_title_lower", "fiscal_year", "is_certified", "is_wage_valid",
)


def _positive_count(col: str) -> Column:
    return F.coalesce(text.plain_number(F.col(col)) > 0, F.lit(False))


def stage_filings(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type and clean every bronze filing row; repeats are kept, and so are further columns named in `keep`."""
    positions = F.coalesce(text.plain_number(F.col("total_worker_positions")), F.lit(1.0))
    typed = bronze.select(
        F.col("case_number"),
        F.col("case_status"),
        F.col("visa_class"),
        dates.parse_day(F.col("received_date")).alias("received_date"),
        dates.parse_day(F.col("decision_date")).alias("decision_date"),
        dates.parse_day(F.col("begin_date")).alias("begin_date"),
        dates.parse_day(F.col("end_date")).alias("end_date"),
        text.trim_spaces(F.col("employer_name")).alias("employer_name"),
        text.employer_key(F.col("employer_name")).alias("employer_key"),
        F.upper(text.trim_spaces(F.col("employer_state"))).alias("employer_state"),
        F.col("employer_fein"),
        F.col("naics_code"),
        text.trim_spaces(F.col("job_title")).alias("job_title"),
        F.substring("soc_code", 1, 7).alias("soc_code"),
        F.col("soc_title"),
        (F.col("full_time_position") == "Y").alias("is_full_time"),
        F.bround(positions, 0).try_cast("int").alias("worker_positions"),
        _positive_count("new_employment").alias("is_new_employment"),
        _positive_count("change_employer").alias("is_change_employer"),
        _positive_count("continued_employment").alias("is_continued_employment"),
        F.upper(text.trim_spaces(F.col("worksite_city"))).alias("worksite_city"),
        F.upper(text.trim_spaces(F.col("worksite_state"))).alias("worksite_state"),
        F.substring("worksite_postal_code", 1, 5).alias("worksite_zip"),
        F.nullif(F.col("pw_wage_level"), F.lit("N/A")).alias("wage_level"),
        (F.col("willful_violator") == "Y").alias("is_willful_violator"),
        numbers.annualize(text.plain_number(F.col("wage_rate_of_pay_from")), F.col("wage_unit_of_pay"))
        .alias("annual_wage"),
        numbers.annualize(text.plain_number(F.col("prevailing_wage")), F.col("pw_unit_of_pay"))
        .alias("annual_prevailing_wage"),
        F.col("source_fiscal_year"),
        F.col("source_quarter"),
        F.col("source_file"),
        *keep,
    )
    return with_derived_columns(typed).select(*STAGED_FILING_COLUMNS, *keep)


def with_derived_columns(typed: DataFrame) -> DataFrame:
    """Add the staged columns that follow from others, so that a shuffle can leave them behind."""
    return typed.withColumns({
        "naics_sector": F.substring("naics_code", 1, 2),
        "job_title_lower": F.lower("job_title"),
        "fiscal_year": dates.fiscal_year(F.col("decision_date")),
        "is_certified": F.col("case_status").isin(*CERTIFIED_STATUSES),
        "is_wage_valid": numbers.is_wage_valid(F.col("annual_wage")),
    })


def stage_petitions(bronze: DataFrame) -> DataFrame:
    """Type and clean bronze petition rows with a name; repeats are kept."""
    measure = F.col("measure_name")
    return bronze.where(F.col("employer_name").isNotNull()).select(
        F.col("employer_name"),
        text.employer_key(F.col("employer_name")).alias("employer_key"),
        text.petition_tax_digits(F.col("tax_id_last4")).alias("tax_id_last4"),
        text.rounded_int(text.plain_number(F.col("fiscal_year"))).alias("fiscal_year"),
        F.upper(F.col("petitioner_state")).alias("petitioner_state"),
        text.petition_type(measure).alias("petition_type"),
        text.decision(measure).alias("decision"),
        F.coalesce(text.rounded_int(text.plain_number(F.col("measure_value"))), F.lit(0)).alias("petitions"),
        F.col("source_file"),
    )


def employer_keys(filings: DataFrame, petitions: DataFrame) -> DataFrame:
    """Every distinct employer spelling of either source with its entity key."""
    names = (
        filings.select("employer_name").unionByName(petitions.select("employer_name"))
        .where(F.col("employer_name").isNotNull()).distinct()
    )
    return names.select("employer_name", text.employer_key(F.col("employer_name")).alias("employer_key"))


def tax_digits(petitions: DataFrame, filings: DataFrame) -> DataFrame:
    """Distinct raw tax ids of both sides with the four digits used for linking."""
    pet = (
        petitions.select(F.col("tax_id_last4").alias("raw")).where(F.col("raw").isNotNull()).distinct()
        .select(F.lit("petition").alias("side"), "raw", text.petition_tax_digits(F.col("raw")).alias("digits"))
    )
    fil = (
        filings.select(F.col("employer_fein").alias("raw")).where(F.col("raw").isNotNull()).distinct()
        .select(F.lit("filing").alias("side"), "raw", text.filing_tax_digits(F.col("raw")).alias("digits"))
    )
    return pet.unionByName(fil)


def parse_measures(petitions: DataFrame) -> DataFrame:
    """Distinct measure names split into petition type and decision."""
    names = petitions.select("measure_name").where(F.col("measure_name").isNotNull()).distinct()
    return names.select(
        "measure_name",
        text.petition_type(F.col("measure_name")).alias("petition_type"),
        text.decision(F.col("measure_name")).alias("decision"),
    )


def annualize_wages(filings: DataFrame) -> DataFrame:
    """Distinct (rate text, unit) pairs with their annual amount and plausibility flag."""
    pairs = filings.select("wage_rate_of_pay_from", "wage_unit_of_pay").distinct()
    annual = numbers.annualize(text.plain_number(F.col("wage_rate_of_pay_from")), F.col("wage_unit_of_pay"))
    return pairs.select(
        "wage_rate_of_pay_from", "wage_unit_of_pay",
        annual.alias("annual_wage"), numbers.is_wage_valid(annual).alias("is_wage_valid"),
    )


def fiscal_year_of_decision(filings: DataFrame) -> DataFrame:
    """Distinct decision-date texts with their calendar day and fiscal year."""
    texts = filings.select("decision_date").distinct()
    day = dates.parse_day(F.col("decision_date"))
    return texts.select("decision_date", day.alias("decision_day"), dates.fiscal_year(day).alias("fiscal_year"))
