"""Named warehouse and report queries, each a function of (spark, tables_dir).

`tables_dir` is the folder holding the bronze tables (`lca_filings`,
`uscis_petitions`, `role_rules`, ...). Every function opens the session's
shared build over that folder, so the fact and the marts are written once and
each query reads them; the functions return lazy DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visaledger.operators import cases, identities, marts, petitions, quality, reports, reviews, staging
from visaledger.operators.staging import STAGED_FILING_COLUMNS
from visaledger.plans.warehouse import Warehouse, open_warehouse


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return open_warehouse(spark, tables_dir)


def _default_year(wh: Warehouse) -> Column:
    return marts.default_year(wh.coverage()).select("default_fiscal_year").scalar()


# ---------------------------------------------------------------- flagship


def top_analyst_sponsors(spark: SparkSession, tables_dir: str, role: str = "data_analyst", k: int = 15) -> DataFrame:
    """Which k employers filed the most certified applications of a role in the default year, at what median wage?"""
    wh = _wh(spark, tables_dir)
    order = (F.col("certified_applications").desc(), F.col("display_name").asc(), F.col("employer_key").asc())
    top = (
        wh.employer_role_year()
        .where((F.col("role_family") == role) & (F.col("fiscal_year") == _default_year(wh)))
        .orderBy(*order).limit(k)
    )
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "employer_key", "display_name", "fiscal_year", "certified_applications", "median_wage",
    )


# ---------------------------------------------------------------- staging and scalar rules


def staged_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze filing row typed and cleaned (repeats kept)."""
    return _wh(spark, tables_dir).staged_filings().select(*STAGED_FILING_COLUMNS)


def staged_petitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze petition rows with a name, typed and cleaned (repeats kept)."""
    return _wh(spark, tables_dir).staged_petitions()


def employer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct employer spelling of either source with its entity key."""
    wh = _wh(spark, tables_dir)
    return staging.employer_keys(wh.bronze_filings(), wh.bronze_petitions())


def tax_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw tax id of either side with the four digits used for linking."""
    wh = _wh(spark, tables_dir)
    return staging.tax_digits(wh.bronze_petitions(), wh.bronze_filings())


def measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct petition measure name split into petition type and decision."""
    return staging.parse_measures(_wh(spark, tables_dir).bronze_petitions())


def annual_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (pay rate, unit) pair with its annual amount and plausibility flag."""
    return staging.annualize_wages(_wh(spark, tables_dir).bronze_filings())


def decision_fiscal_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct decision-date text with its calendar day and fiscal year."""
    return staging.fiscal_year_of_decision(_wh(spark, tables_dir).bronze_filings())


# ---------------------------------------------------------------- cases and fact


def latest_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest release row of every case: release, status and decision date."""
    return cases.latest_release_summary(_wh(spark, tables_dir).latest())


def classified_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct lower-cased title of the latest cases with its rule role and seniority."""
    wh = _wh(spark, tables_dir)
    return cases.classify_titles(wh.latest(), wh.rules())


def classified_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role family, data-role flag and seniority of every latest case."""
    wh = _wh(spark, tables_dir)
    return cases.classify_filings(wh.latest(), wh.rules())


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filing fact: one classified row per decided case."""
    return _wh(spark, tables_dir).fact()


def certified_h1b_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The certified H-1B cases of the fact."""
    return cases.certified_h1b(_wh(spark, tables_dir).fact()).select(
        "case_number", "case_status", "visa_class", "fiscal_year",
    )


# ---------------------------------------------------------------- marts


def employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per employer entity: display name, head office, spellings, counts, dates."""
    return _wh(spark, tables_dir).employers()


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fiscal year: decision range, months loaded, completeness and counts."""
    return _wh(spark, tables_dir).coverage()


def default_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default fiscal year of reports and the newest complete one."""
    return marts.default_year(_wh(spark, tables_dir).coverage())


def employer_role_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certified H-1B counts and pay quantiles per employer, year and role."""
    return _wh(spark, tables_dir).employer_role_year()


def wage_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay percentiles by year, role, level and state with national roll-ups."""
    return _wh(spark, tables_dir).wage_distribution()


def role_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certified H-1B filings and employers per year and dashboard role."""
    return marts.role_totals(_wh(spark, tables_dir).fact())


def state_role_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certified H-1B filings, employers and median pay per year, state and role."""
    return _wh(spark, tables_dir).state_role_year()


def employer_state_role_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certified H-1B filings and median pay per employer name, year, role and state."""
    wh = _wh(spark, tables_dir)
    return marts.employer_state_role_year(wh.fact(), wh.employers())


def shared_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fiscal year, the calendar months it shares with the previous year."""
    return marts.shared_months(_wh(spark, tables_dir).fact())


def like_for_like_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior and current filings per year and role over shared months only."""
    return marts.like_for_like(_wh(spark, tables_dir).fact())


# ---------------------------------------------------------------- petitions


def pivoted_petitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight approval and denial counters per employer key, tax digits and year."""
    return petitions.pivot_petitions(_wh(spark, tables_dir).staged_petitions())


def matched_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivoted petitions with their match tier to filing employers."""
    return _wh(spark, tables_dir).matched()


def employer_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched petition decisions per employer and year with denial rates."""
    return _wh(spark, tables_dir).outcomes()


# ---------------------------------------------------------------- reports


def _labels(spark: SparkSession) -> DataFrame:
    return reports.role_labels(spark)


def sponsor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers ranked within each year and labelled role, with new-hire outcomes."""
    wh = _wh(spark, tables_dir)
    return reports.rank_sponsors(wh.employer_role_year(), wh.outcomes(), _labels(spark))


def state_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksite states ranked within each year and labelled role, with median pay."""
    wh = _wh(spark, tables_dir)
    return reports.rank_states(wh.state_role_year(), _labels(spark))


def top_sponsors(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Sponsors ranked at most k in every year and role (ties kept)."""
    return reports.top_ranked(sponsor_ranking(spark, tables_dir), k)


def top_states(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """States ranked at most k in every year and role (ties kept)."""
    return reports.top_ranked(state_ranking(spark, tables_dir), k)


def eligible_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers with enough certified filings in the dashboard roles to be listed."""
    return reports.eligible_employers(_wh(spark, tables_dir).employer_role_year())


def employer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed employer, year and role: counts, pay and new-hire outcomes."""
    wh = _wh(spark, tables_dir)
    return reports.employer_feed(wh.employer_role_year(), wh.outcomes())


def wage_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard wage cells with at least ten filings, in whole units."""
    return reports.wage_feed(_wh(spark, tables_dir).wage_distribution())


def state_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard state cells with at least five filings."""
    return reports.state_feed(_wh(spark, tables_dir).state_role_year())


def role_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per year and dashboard role."""
    wh = _wh(spark, tables_dir)
    fact_df = wh.fact()
    return reports.role_kpis(marts.role_totals(fact_df), reports.wage_feed(wh.wage_distribution()),
                             marts.like_for_like(fact_df))


def wage_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National percentiles by wage level per labelled role and year."""
    return reports.wage_ladder(_wh(spark, tables_dir).wage_distribution(), _labels(spark))


def period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage and comparison labels per fiscal year."""
    wh = _wh(spark, tables_dir)
    return reports.period_labels(wh.coverage(), marts.shared_months(wh.fact()))


def role_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year growth per labelled role over shared months, with its trend."""
    wh = _wh(spark, tables_dir)
    fact_df = wh.fact()
    labels = reports.period_labels(wh.coverage(), marts.shared_months(fact_df))
    return reports.role_growth(marts.like_for_like(fact_df), reports.role_labels(spark, True), labels)


def denial_rates(spark: SparkSession, tables_dir: str, min_decisions: int = 10) -> DataFrame:
    """New-hire denial rate per employer feed row, suppressed on small samples."""
    return reports.denial_rates(employer_feed(spark, tables_dir), min_decisions)


def workbook_denial_rates(spark: SparkSession, tables_dir: str, min_decisions: int = 20,
                          max_rank: int = 25) -> DataFrame:
    """New-hire denial rate of the leading sponsors per year and role, as the workbook shows it."""
    return reports.workbook_denial_rates(sponsor_ranking(spark, tables_dir), min_decisions, max_rank)


def prevailing_wage_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far offered pay sits above the prevailing wage per year, role and level."""
    return reports.prevailing_wage_premium(_wh(spark, tables_dir).fact())


def search_sponsors(spark: SparkSession, tables_dir: str, role: str = "data_analyst", text: str = " labs ",
                    limit: int = 25, fiscal_year: int | None = None) -> DataFrame:
    """One page of listed sponsors whose name contains a fragment, with the match total."""
    wh = _wh(spark, tables_dir)
    year = F.lit(fiscal_year) if fiscal_year is not None else _default_year(wh)
    return reports.search_sponsors(employer_feed(spark, tables_dir), year, role, text, limit)


def recent_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certified H-1B cases of the two newest loaded fiscal years."""
    wh = _wh(spark, tables_dir)
    return reports.recent_filings(wh.fact(), wh.coverage()).select("case_number", "fiscal_year")


def sponsor_activity(spark: SparkSession, tables_dir: str, min_filings: int = 3) -> DataFrame:
    """Recent filing profile of each employer with enough filings."""
    wh = _wh(spark, tables_dir)
    return reports.sponsor_activity(reports.recent_filings(wh.fact(), wh.coverage()), min_filings)


def sponsor_scorecard(spark: SparkSession, tables_dir: str, min_filings: int = 3) -> DataFrame:
    """Recent sponsors scored for job seekers."""
    wh = _wh(spark, tables_dir)
    recent = reports.recent_filings(wh.fact(), wh.coverage())
    return reports.sponsor_scorecard(recent, wh.employers(), wh.outcomes(), wh.coverage(), min_filings)


def cap_exempt_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer name and sector pairs flagged as possibly cap-exempt."""
    return reports.cap_exempt_flags(_wh(spark, tables_dir).fact())


# ---------------------------------------------------------------- gold views and look-ups


def gold_employer_role_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold employer x role x year counts with display names and whole-unit pay."""
    return reports.gold_employer_role_year(_wh(spark, tables_dir).employer_role_year())


def gold_employer_approvals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold petition outcomes per employer and year with rates to four decimals."""
    wh = _wh(spark, tables_dir)
    return reports.gold_employer_approvals(wh.outcomes(), wh.employers())


def gold_role_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold wage distribution in whole units."""
    return reports.gold_role_wages(_wh(spark, tables_dir).wage_distribution())


def big_sponsor_denials(spark: SparkSession, tables_dir: str, min_apps: int = 50, min_decisions: int = 20,
                        k: int = 25, fiscal_year: int | None = None) -> DataFrame:
    """Large sponsors of the dashboard roles by new-hire denial rate."""
    wh = _wh(spark, tables_dir)
    year = F.lit(fiscal_year) if fiscal_year is not None else _default_year(wh)
    return reports.big_sponsor_denials(
        gold_employer_role_year(spark, tables_dir), gold_employer_approvals(spark, tables_dir), year,
        min_apps=min_apps, min_decisions=min_decisions, k=k,
    )


def sponsors_in_state(spark: SparkSession, tables_dir: str, role: str = "data_engineer", state: str = "TX",
                      k: int = 25, fiscal_year: int | None = None) -> DataFrame:
    """Top sponsors of a role by jobs located in a state."""
    wh = _wh(spark, tables_dir)
    year = F.lit(fiscal_year) if fiscal_year is not None else _default_year(wh)
    return reports.sponsors_in_state(employer_state_role_year(spark, tables_dir), year, role, state, k)


def state_growth(spark: SparkSession, tables_dir: str, role: str = "data_analyst", fiscal_year: int | None = None,
                 min_base: int = 20) -> DataFrame:
    """Same-month growth of a role by worksite state, national row first."""
    wh = _wh(spark, tables_dir)
    fact_df = wh.fact()
    return reports.state_growth(fact_df, marts.shared_months(fact_df), role, fiscal_year, min_base)


def wage_lookup(spark: SparkSession, tables_dir: str, role: str = "data_engineer", wage_level: str = "II",
                state: str = "CA", fiscal_year: int | None = None) -> DataFrame:
    """The wage cell of one role, level and state in one year."""
    wh = _wh(spark, tables_dir)
    year = F.lit(fiscal_year) if fiscal_year is not None else _default_year(wh)
    return reports.wage_lookup(gold_role_wages(spark, tables_dir), year, role, wage_level, state)


# ---------------------------------------------------------------- reviews


def release_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each filing release revised cases that were published before."""
    return reviews.release_revisions(_wh(spark, tables_dir).bronze_filings())


def unmatched_petitioners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Petition employers that match no filing employer, with those that share their tax digits."""
    wh = _wh(spark, tables_dir)
    return reviews.unmatched_petitioners(wh.matched(), wh.bronze_filings())


def role_rule_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each job-title rule decides, and where only the order of the rules does."""
    wh = _wh(spark, tables_dir)
    return reviews.rule_overlaps(wh.latest(), wh.rules())


def filing_fates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received filing row as counted, or as left out for a reason."""
    wh = _wh(spark, tables_dir)
    return reviews.filing_fates(wh.bronze_filings(), wh.latest())


def role_totals_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly role totals as they stood after every release."""
    wh = _wh(spark, tables_dir)
    return reviews.role_totals_by_release(wh.staged_filings(), wh.rules())


def employer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer keys and tax ids that filings tie together, where there is more than one of either."""
    return identities.employer_identities(_wh(spark, tables_dir).staged_filings())


def national_denial_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denial rate of all petitions per fiscal year and petition type."""
    return reviews.national_denial_rates(_wh(spark, tables_dir).staged_petitions())


def sponsor_job_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The titles under which each listed sponsor files each role."""
    wh = _wh(spark, tables_dir)
    return reviews.sponsor_job_titles(wh.fact(), reports.eligible_employers(wh.employer_role_year()), wh.employers())


def state_growth_all_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-month growth of every dashboard role by worksite state."""
    return reviews.state_growth_all_roles(_wh(spark, tables_dir).fact())


def matched_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sponsors behind the company names that petitions are filed under."""
    wh = _wh(spark, tables_dir)
    recent = reports.recent_filings(wh.fact(), wh.coverage())
    card = reports.sponsor_scorecard(recent, wh.employers(), wh.outcomes(), wh.coverage(), 3)
    names = wh.bronze_petitions().select(F.col("employer_name").alias("company")).where("company is not null").distinct()
    return reviews.match_companies(names, card)


# ---------------------------------------------------------------- data checks


def _check_tables(spark: SparkSession, tables_dir: str, uses: Sequence[tuple]) -> dict[str, DataFrame]:
    return quality.build_tables(_wh(spark, tables_dir), uses)


def not_null_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared columns holding NULLs."""
    return quality.check_not_null(spark, _check_tables(spark, tables_dir, quality.NOT_NULL_USES))


def unique_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared key columns with repeated values."""
    return quality.check_unique(spark, _check_tables(spark, tables_dir, quality.UNIQUE_USES))


def unique_combination_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared composite keys that repeat."""
    return quality.check_unique_combination(spark, _check_tables(spark, tables_dir, quality.UNIQUE_COMBINATION_USES))


def accepted_values_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared columns with values outside their domain."""
    return quality.check_accepted_values(spark, _check_tables(spark, tables_dir, quality.ACCEPTED_VALUES_USES))


def relationship_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values without a parent row."""
    return quality.check_relationships(spark, _check_tables(spark, tables_dir, quality.RELATIONSHIP_TABLES))


def invalid_wage_share(spark: SparkSession, tables_dir: str, max_share: float = 0.01) -> DataFrame:
    """The invalid-wage share of certified H-1B filings when above the limit."""
    return quality.check_invalid_wage_share(_wh(spark, tables_dir).fact(), max_share)


def case_conservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated bronze cases against fact rows when they differ."""
    wh = _wh(spark, tables_dir)
    return quality.check_case_conservation(wh.bronze_filings(), wh.fact())


def match_rate(spark: SparkSession, tables_dir: str, min_share: float = 0.85, min_approved: int = 10_000) -> DataFrame:
    """Years with many approvals of which too few match on name and tax digits."""
    return quality.check_match_rate(_wh(spark, tables_dir).matched(), min_share, min_approved)


def data_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing data check of the build."""
    return quality.data_quality_suite(_wh(spark, tables_dir))
