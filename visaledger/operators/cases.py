"""Case-level operators: newest release per case, title classification and the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from visaledger.functions import titles
from visaledger.functions.text import trim_spaces
from visaledger.operators.staging import DERIVED_FILING_COLUMNS, STAGED_FILING_COLUMNS, stage_filings, with_derived_columns
from visaledger.schemas import H1B

# Columns of the fact table, in output order.
FACT_COLUMNS: tuple[str, ...] = (
    "case_number", "fiscal_year", "decision_date", "received_date", "case_status", "is_certified",
    "visa_class", "is_h1b", "employer_key", "employer_name", "employer_state", "naics_code",
    "naics_sector", "job_title", "role_family", "is_data_role", "seniority", "soc_code", "soc_title",
    "wage_level", "is_full_time", "worker_positions", "is_new_employment", "is_change_employer",
    "is_continued_employment", "worksite_city", "worksite_state", "worksite_zip", "annual_wage",
    "annual_prevailing_wage", "is_wage_valid", "is_willful_violator", "begin_date", "end_date",
    "source_file",
)

Rules = Sequence[tuple[int, str, str, bool]]

# Slots of the filter for cases with several rows, which every task holds: 64 in a word.
CASE_SLOTS = 2 ** 26

# Bits that stand for a case in its word. A single row is taken for a repeated one only if all of its bits are set: with one
# bit, such rows would soon grow with the square of the input; with more than two, the filter fills when many cases repeat.
CASE_BITS = 2

# Distinct titles that every task can hold. Where there are more, each row's title is classified by itself.
HELD_TITLES = 300_000


def release_order() -> list:
    """Total order of the staged rows of one case, newest first.

    Newest is the highest (source_fiscal_year, source_quarter). Rows of one
    release that differ are broken by the newest decision date and then by
    every other staged column in turn (ascending, NULLs last), so reruns,
    other engines and the streaming upsert all pick the same row. Derived
    columns come after their source and so never decide; they are left out.
    """
    first = ("source_fiscal_year", "source_quarter", "decision_date", *DERIVED_FILING_COLUMNS)
    return [
        F.col("source_fiscal_year").desc_nulls_last(),
        F.col("source_quarter").desc_nulls_last(),
        F.col("decision_date").desc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in STAGED_FILING_COLUMNS if c not in first]


def gathered_by_case(staged: DataFrame) -> DataFrame:
    """The staged rows without derived columns, all rows of a case in one partition.

    Almost every row is its case's only one. Ranking rows before the shuffle would sort whole input
    splits of wide rows to drop hardly any, so rows are gathered first and ranked afterwards.
    """
    return staged.drop(*DERIVED_FILING_COLUMNS).repartition("case_number")


def _newest_first() -> WindowSpec:
    """The rows of each case in release order.

    The long sort key is only compared on ties. Case numbers begin alike, so their hash comes first:
    most comparisons then end at it.
    """
    return Window.partitionBy(F.xxhash64("case_number"), "case_number").orderBy(*release_order())


def latest_release(staged: DataFrame) -> DataFrame:
    """One whole staged row per case: the row of the newest release wins."""
    order = _newest_first()
    newest = gathered_by_case(staged).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
    return with_derived_columns(newest).select(*staged.columns)


def _place(case: Column) -> tuple[Column, Column]:
    """The word and the bits in it that stand for a case, given by its hash, in the filter for repeated cases."""
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(case, 64 - 6 * (i + 1)).bitwiseAND(63).cast("int"))
            for i in range(CASE_BITS)]
    return F.pmod(case, F.lit(CASE_SLOTS // 64)), reduce(Column.bitwiseOR, bits)


def _repeated_cases(filings: DataFrame) -> DataFrame:
    """A filter of bounded size: words of 64 bits, where the bits of every case with several rows are set."""
    word, bits = _place(F.col("_case"))
    return (
        filings.groupBy(F.xxhash64("case_number").alias("_case")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        .groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    )


def single_and_repeated(filings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Filings that are their case's only row, and all others.

    Only hashes of the case numbers are shuffled to tell them apart. Cases may share bits of the filter, so the
    others include a few single rows too; with very many repeated cases, they include most.
    """
    word, bits = _place(F.xxhash64("case_number"))
    found = (F.col("_word") == word) & (F.col("_bits").bitwiseAND(bits) == bits)
    words = F.broadcast(_repeated_cases(filings))
    return filings.join(words, found, "left_anti"), filings.join(words, found, "left_semi")


def latest_of_each(staged: DataFrame, sides: Sequence[str]) -> DataFrame:
    """The newest row of every case among the rows of each side; a row that is newest on no side is left out.

    `sides` names boolean columns that tell which rows a side has. They come back true only for its newest rows.
    """
    before = _newest_first().rowsBetween(Window.unboundedPreceding, -1)
    first = {side: F.col(side) & ~F.coalesce(F.max(side).over(before), F.lit(False)) for side in sides}
    newest = gathered_by_case(staged).select("*", *[flag.alias(f"_{side}") for side, flag in first.items()]) \
        .where(" or ".join(f"_{side}" for side in sides)).withColumns({side: F.col(f"_{side}") for side in sides})
    return with_derived_columns(newest).select(*staged.columns)


def newest_filings(filings: DataFrame, sides: Sequence[str] = ()) -> DataFrame:
    """The newest staged row of every case of bronze filings, as :func:`latest_release` finds it.

    With `sides`, the newest rows of each side, as :func:`latest_of_each` finds them. Almost every row is its
    case's only one, so only the others are gathered by case and ranked.
    """
    single, repeated = single_and_repeated(filings)
    if sides:
        newest = latest_of_each(stage_filings(repeated, keep=sides), sides)
        return stage_filings(single.where(" or ".join(sides)), keep=sides).unionByName(newest)
    return stage_filings(single).unionByName(latest_release(stage_filings(repeated)))


def latest_release_summary(latest: DataFrame) -> DataFrame:
    """Release and decision columns of the newest row per case."""
    return latest.select(
        "case_number", "source_fiscal_year", "source_quarter", "source_file", "case_status", "decision_date",
    )


def with_classification(cases: DataFrame, rules: Rules, known: DataFrame | None = None) -> DataFrame:
    """Add role_family, is_data_role and seniority to each row.

    The rules cost a row many regex searches. ``known`` holds titles that are classified already (as
    :func:`classify_titles` returns them) and has to cover every title of the cases; it is sent to every task,
    so that no row moves. Without it the folded rules are evaluated per row.
    """
    title = F.col("job_title_lower")
    if known is None:
        found = cases.withColumns({"rule_role": titles.rule_role(title, rules), "seniority": titles.seniority(title)})
    else:
        found = cases.join(F.broadcast(known), "job_title_lower", "left").fillna("mid", "seniority")
    return (
        found.withColumn("role_family", titles.final_role(F.col("rule_role"), F.col("soc_code"), title))
        .withColumn("is_data_role", titles.data_role_flag(F.col("role_family"), rules))
        .drop("rule_role")
    )


def known_titles(filings: DataFrame, rules: Rules, most: int = HELD_TITLES) -> DataFrame | None:
    """The titles of bronze filings, each classified once, or None when there are more than `most`."""
    texts = filings.select("job_title").distinct().limit(most + 1).localCheckpoint()
    if texts.count() > most:
        return None
    return classify_titles(texts.select(F.lower(trim_spaces(F.col("job_title"))).alias("job_title_lower")), rules)


def classify_titles(latest: DataFrame, rules: Rules) -> DataFrame:
    """Each distinct non-NULL lower-cased title of the latest cases, classified once."""
    distinct_titles = latest.select("job_title_lower").where(F.col("job_title_lower").isNotNull()).distinct()
    title = F.col("job_title_lower")
    return distinct_titles.select(
        "job_title_lower",
        titles.rule_role(title, rules).alias("rule_role"),
        titles.seniority(title).alias("seniority"),
    )


def classify_filings(latest: DataFrame, rules: Rules) -> DataFrame:
    """Role family, data-role flag and seniority of every latest case."""
    return with_classification(latest, rules).select(
        "case_number", "job_title_lower", "role_family", "is_data_role", "seniority",
    )


def build_fact(latest: DataFrame, rules: Rules, known: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The filing fact: one classified row per case whose newest row has a decision date, with the columns in `keep`.

    The date filter runs after choosing the newest row, so a case whose newest
    row lost its date is absent even when an older row had one.
    """
    decided = latest.where(F.col("decision_date").isNotNull())
    classified = with_classification(decided, rules, known).withColumn("is_h1b", F.col("visa_class") == H1B)
    return classified.select(*FACT_COLUMNS, *keep)


def certified_h1b(fact: DataFrame) -> DataFrame:
    """The certified H-1B population (CH) that most reports count."""
    return fact.where(F.col("is_certified") & F.col("is_h1b"))


def pay_rows(fact: DataFrame) -> DataFrame:
    """CH rows with a plausible wage for a full-time position."""
    return certified_h1b(fact).where(F.col("is_wage_valid") & F.col("is_full_time"))
