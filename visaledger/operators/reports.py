"""Reports over the marts: rankings, feeds, growth, scorecard, gold views and look-ups.

Inputs are DataFrames; parameters (roles, thresholds, years) are arguments so
the same operators serve other years and role sets. A year left as None is the
default year of the coverage table, taken as a scalar subquery so it never
round-trips through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visaledger.functions.dates import month_abbrev
from visaledger.functions.numbers import round_whole, rounded_ratio
from visaledger.functions.titles import possibly_cap_exempt
from visaledger.operators.cases import certified_h1b
from visaledger.operators.marts import default_year, exact_quantiles
from visaledger.schemas import COMPARISON_LABELS, DASHBOARD_ROLES, ROLE_LABELS, SCORECARD_GROUPS


def role_labels(spark: SparkSession, with_comparison: bool = False) -> DataFrame:
    """Fixed lookup of report roles: role_family, role label and role group."""
    rows = list(ROLE_LABELS) + (list(COMPARISON_LABELS) if with_comparison else [])
    return F.broadcast(spark.createDataFrame(rows, "role_family string, role string, role_group string"))


def _positions(df: DataFrame, *order: Column) -> DataFrame:
    """Number the rows of a small, already limited result from 1 in the given order."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- rankings


def rank_sponsors(employer_role_year: DataFrame, outcomes: DataFrame, labels: DataFrame) -> DataFrame:
    """Employers ranked within (FY, labelled role) by CH filings, with new-hire outcomes.

    Ranks are computed over employer-level rows (already aggregated), so each
    window partition holds one row per employer of a year and role.
    """
    uscis = outcomes.select(
        "employer_key", "fiscal_year",
        F.col("new_employment_approved").alias("uscis_new_approved"),
        F.col("new_employment_denied").alias("uscis_new_denied"),
    )
    order = Window.partitionBy("fiscal_year", "role_family").orderBy(
        F.col("certified_applications").desc(), F.col("display_name").asc_nulls_first()
    )
    return (
        employer_role_year.join(labels, "role_family")
        .join(uscis, ["employer_key", "fiscal_year"], "left")
        .select(
            "employer_key", F.col("display_name").alias("employer"), "hq_state", "fiscal_year", "role",
            "role_group", "certified_applications", "entry_level",
            F.col("new_employment").alias("new_hires"), round_whole(F.col("median_wage")).alias("median_wage"),
            "uscis_new_approved", "uscis_new_denied",
            F.rank().over(order).cast("int").alias("rank_in_role"),
        )
    )


def rank_states(state_role_year: DataFrame, labels: DataFrame) -> DataFrame:
    """Worksite states ranked within (FY, labelled role) by CH filings, with median pay."""
    order = Window.partitionBy("fiscal_year", "role_family").orderBy(
        F.col("certified_applications").desc(), F.col("state").asc()
    )
    return state_role_year.join(labels, "role_family").select(
        "fiscal_year", "role_family", "role", "role_group", "state", "certified_applications", "median_wage",
        F.rank().over(order).cast("int").alias("rank_in_role"),
    )


def top_ranked(ranked: DataFrame, k: int = 15) -> DataFrame:
    """Rows ranked at most k in every group at once; ties at rank k are all kept."""
    return ranked.where(F.col("rank_in_role") <= k)


# ---------------------------------------------------------------- feeds


def eligible_employers(employer_role_year: DataFrame, roles: Sequence[str] = DASHBOARD_ROLES,
                       min_apps: int = 3) -> DataFrame:
    """Employers whose CH filings over all years and the listed roles reach min_apps."""
    return (
        employer_role_year.where(F.col("role_family").isin(*roles))
        .groupBy("employer_key")
        .agg(F.sum("certified_applications").cast("long").alias("applications"))
        .where(F.col("applications") >= min_apps)
    )


def employer_feed(employer_role_year: DataFrame, outcomes: DataFrame,
                  roles: Sequence[str] = DASHBOARD_ROLES, min_apps: int = 3) -> DataFrame:
    """Per employer, year and dashboard role: counts, pay and the employer's new-hire outcomes."""
    listed = employer_role_year.where(F.col("role_family").isin(*roles))
    eligible = eligible_employers(employer_role_year, roles, min_apps).select("employer_key")
    uscis = outcomes.select(
        "employer_key", "fiscal_year",
        F.col("new_employment_approved").alias("uscis_new_ok"),
        F.col("new_employment_denied").alias("uscis_new_denied"),
    )
    return (
        listed.join(eligible, "employer_key", "left_semi")
        .join(uscis, ["employer_key", "fiscal_year"], "left")
        .select(
            "employer_key", F.col("display_name").alias("name"), F.col("hq_state").alias("hq"),
            F.col("fiscal_year").alias("fy"), F.col("role_family").alias("role"),
            F.col("certified_applications").alias("apps"), F.col("entry_level").alias("entry"),
            F.col("new_employment").alias("new_hires"), round_whole(F.col("median_wage")).alias("median_wage"),
            "uscis_new_ok", "uscis_new_denied",
        )
    )


def wage_feed(wages: DataFrame, roles: Sequence[str] = DASHBOARD_ROLES, min_n: int = 10) -> DataFrame:
    """Wage cells of dashboard roles with at least min_n filings, percentiles in whole units."""
    return wages.where(F.col("role_family").isin(*roles) & (F.col("applications") >= min_n)).select(
        "fiscal_year", "role_family", "wage_level", "worksite_state", "applications",
        round_whole(F.col("p10_wage")).alias("p10"), round_whole(F.col("p25_wage")).alias("p25"),
        round_whole(F.col("median_wage")).alias("p50"), round_whole(F.col("p75_wage")).alias("p75"),
        round_whole(F.col("p90_wage")).alias("p90"),
    )


def state_feed(state_role_year: DataFrame, roles: Sequence[str] = DASHBOARD_ROLES, min_n: int = 5) -> DataFrame:
    """State cells of dashboard roles with at least min_n CH filings."""
    return state_role_year.where(
        F.col("role_family").isin(*roles) & (F.col("certified_applications") >= min_n)
    ).select("fiscal_year", "state", "role_family", F.col("certified_applications").alias("apps"), "median_wage")


def role_kpis(totals: DataFrame, wages_feed: DataFrame, like_for_like: DataFrame) -> DataFrame:
    """Headline figures per (FY, dashboard role): filings, employers, national quartiles, change."""
    national = wages_feed.where((F.col("wage_level") == "ALL") & (F.col("worksite_state") == "ALL")).select(
        "fiscal_year", "role_family", "p25", "p50", "p75",
    )
    growth = like_for_like.select(
        "fiscal_year", "role_family",
        F.when(F.col("prior") > 0, (F.col("current") / F.col("prior") - 1) * 100).alias("pct_change"),
    )
    return (
        totals.join(national, ["fiscal_year", "role_family"], "left")
        .join(growth, ["fiscal_year", "role_family"], "left")
        .select(
            "fiscal_year", "role_family", F.col("certified").alias("filings"), "employers",
            "p25", "p50", "p75", "pct_change",
        )
    )


def wage_ladder(wages: DataFrame, labels: DataFrame) -> DataFrame:
    """National percentiles by wage level (I-IV and ALL, never Unknown) per labelled role and year."""
    national = wages.where(
        (F.col("worksite_state") == "ALL") & F.col("wage_level").isin("I", "II", "III", "IV", "ALL")
    )
    return national.join(labels, "role_family").select(
        "fiscal_year", "role", "role_group", "wage_level", "applications",
        *[round_whole(F.col(c)).alias(c) for c in ("p10_wage", "p25_wage", "median_wage", "p75_wage", "p90_wage")],
    )


def period_labels(coverage: DataFrame, shared: DataFrame) -> DataFrame:
    """Coverage label per fiscal year and a full-year or same-months comparison label."""
    fy = F.col("fiscal_year").cast("string")
    prev = (F.col("fiscal_year") - 1).cast("string")
    n_shared = F.size("months")
    coverage_label = F.when(F.col("is_complete"), F.concat(F.lit("FY"), fy)).otherwise(
        F.concat(F.lit("FY"), fy, F.lit(" ("), month_abbrev(F.col("first_decision")), F.lit("–"),
                 month_abbrev(F.col("last_decision")), F.lit(" only)"))
    )
    comparison = (
        F.when(F.col("months").isNull(), F.lit(None).cast("string"))
        .when(n_shared == 12, F.concat(F.lit("FY"), fy, F.lit(" vs FY"), prev, F.lit(" (full year)")))
        .otherwise(F.concat(F.lit("FY"), fy, F.lit(" vs FY"), prev, F.lit(" (same "),
                            n_shared.cast("string"), F.lit(" months)")))
    )
    return coverage.join(shared, "fiscal_year", "left").select(
        "fiscal_year", coverage_label.alias("coverage_label"), comparison.alias("comparison_label"),
    )


def role_growth(like_for_like: DataFrame, labels_with_comparison: DataFrame, labels: DataFrame) -> DataFrame:
    """Year-over-year growth per labelled role over shared months, with a growing or shrinking trend."""
    pct = F.try_divide(F.col("current"), F.col("prior")) - 1
    return (
        like_for_like.join(labels_with_comparison, "role_family")
        .join(labels.select("fiscal_year", F.col("comparison_label").alias("comparison")), "fiscal_year", "left")
        .select(
            "fiscal_year", "comparison", "role", "role_group",
            F.col("prior").alias("prior_year"), F.col("current").alias("this_year"),
            pct.cast("double").alias("pct_change"),
        )
        .withColumn("trend", F.when(F.col("pct_change") >= 0, F.lit("Growing")).otherwise(F.lit("Shrinking")))
    )


def denial_rates(feed: DataFrame, min_decisions: int = 10) -> DataFrame:
    """New-hire denial rate per feed row, suppressed when too few decisions back it."""
    denied = F.coalesce(F.col("uscis_new_denied"), F.lit(0))
    decisions = F.when(F.col("uscis_new_ok").isNotNull(), F.col("uscis_new_ok") + denied)
    pct = F.when(decisions >= min_decisions, F.try_divide(denied * 100.0, decisions))
    return feed.select("employer_key", "fy", "role", decisions.cast("long").alias("decisions"),
                       pct.cast("double").alias("denial_pct"))


def workbook_denial_rates(ranked: DataFrame, min_decisions: int = 20, max_rank: int = 25) -> DataFrame:
    """New-hire denial rate of the leading sponsors per (FY, role), as the workbook shows it.

    Only rows ranked at most max_rank are listed; a missing denial count reads
    as 0, and the rate is suppressed under min_decisions decisions.
    """
    denied = F.coalesce(F.col("uscis_new_denied"), F.lit(0))
    decisions = F.when(F.col("uscis_new_approved").isNotNull(), F.col("uscis_new_approved") + denied)
    pct = F.when(decisions >= min_decisions, F.try_divide(denied * 100.0, decisions))
    return ranked.where(F.col("rank_in_role") <= max_rank).select(
        "employer_key", "fiscal_year", "role", "rank_in_role", decisions.cast("long").alias("decisions"),
        pct.cast("double").alias("denial_pct"),
    )


def prevailing_wage_premium(fact: DataFrame) -> DataFrame:
    """How far offered pay sits above the prevailing wage, per (FY, role, wage level) and all levels.

    Over pay rows with a positive prevailing wage: the median of offered /
    prevailing - 1 and the share of filings paid above the prevailing wage
    (rounded half away from zero to 4 decimals). A NULL level is `Unknown`;
    the all-levels row reads `ALL`.
    """
    rows = (
        certified_h1b(fact)
        .where(F.col("is_wage_valid") & F.col("is_full_time") & (F.col("annual_prevailing_wage") > 0))
        .select(
            "fiscal_year", "role_family",
            F.coalesce(F.col("wage_level"), F.lit("Unknown")).alias("wage_level"),
            (F.col("annual_wage") / F.col("annual_prevailing_wage") - 1).alias("premium"),
            (F.col("annual_wage") > F.col("annual_prevailing_wage")).alias("above"),
        )
    )
    # Collapse to distinct (premium, above) counts first so the all-levels cells merge each value once.
    counted = rows.groupBy("fiscal_year", "role_family", "wage_level", "premium", "above").agg(
        F.count(F.lit(1)).alias("_n"))
    agg = counted.groupingSets(
        [["fiscal_year", "role_family", "wage_level"], ["fiscal_year", "role_family"]],
        "fiscal_year", "role_family", "wage_level",
    ).agg(
        F.grouping("wage_level").alias("_all"),
        F.sum("_n").cast("long").alias("applications"),
        F.percentile(F.col("premium"), F.lit(0.5), F.col("_n")).alias("median_premium"),
        F.sum(F.when(F.col("above"), F.col("_n"))).alias("_above"),
    )
    return agg.select(
        "fiscal_year", "role_family",
        F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("wage_level")).alias("wage_level"),
        "applications", "median_premium",
        rounded_ratio(F.coalesce(F.col("_above"), F.lit(0)), F.col("applications"), 4).alias("above_prevailing_share"),
    )


def search_sponsors(feed: DataFrame, fiscal_year: Column, role: str = "data_analyst", text: str = " labs ",
                    limit: int = 25) -> DataFrame:
    """One page of feed rows whose name contains the text, most filings first, with the match total."""
    needle = F.lower(F.trim(F.lit(text)))
    candidates = feed.where((F.col("fy") == fiscal_year) & (F.col("role") == role))
    matches = candidates.where(F.lower(F.col("name")).contains(needle))
    total = matches.select(F.count(F.lit(1))).scalar()
    order = (F.col("apps").desc(), F.col("name").asc_nulls_first(), F.col("hq").asc_nulls_first())
    page = matches.orderBy(*order).limit(limit)
    return _positions(page, *order).select(
        "position", "name", "hq", "apps", "entry", "new_hires", "median_wage", "uscis_new_ok",
        "uscis_new_denied", total.alias("total_matched"),
    )


# ---------------------------------------------------------------- sponsors


def recent_filings(fact: DataFrame, coverage: DataFrame, years: int = 2) -> DataFrame:
    """CH rows of the newest `years` loaded fiscal years, whatever their completeness."""
    newest = coverage.select(F.max("fiscal_year")).scalar()
    return certified_h1b(fact).where(F.col("fiscal_year") >= newest - (years - 1))


ACTIVITY_COLUMNS: tuple[str, ...] = (
    "employer_key", "filings_all", *[f"filings_{name}" for name, _ in SCORECARD_GROUPS], "active_months",
    "new_hires_latest_fy", "new_hire_share", "median_wage_data", "last_filing", "willful_violator",
    "naics_sector", "worksite_states",
)


def sponsor_activity(recent: DataFrame, min_filings: int = 3) -> DataFrame:
    """Each employer's recent CH filing profile (NULL keys form one group)."""
    latest_fy = recent.select(F.max("fiscal_year")).scalar()
    groups = [
        F.count_if(F.col("role_family").isin(*families)).alias(f"filings_{name}")
        for name, families in SCORECARD_GROUPS
    ]
    new_hires = F.count_if(F.col("is_new_employment"))
    rows = F.count(F.lit(1))
    data_wage = F.when(F.col("is_data_role") & F.col("is_wage_valid"), F.col("annual_wage"))
    activity = (
        recent.groupBy("employer_key")
        .agg(
            rows.alias("filings_all"), *groups,
            F.count_distinct(F.trunc("decision_date", "month")).alias("active_months"),
            F.count_if(F.col("is_new_employment") & (F.col("fiscal_year") == latest_fy)).alias("new_hires_latest_fy"),
            rounded_ratio(new_hires, rows, 3).alias("new_hire_share"),
            F.max("decision_date").alias("last_filing"),
            F.max("is_willful_violator").alias("willful_violator"),
            F.mode("naics_sector", True).alias("naics_sector"),
            F.collect_set("worksite_state").alias("_states"),
        )
        .where(F.col("filings_all") >= min_filings)
        .withColumn("worksite_states",
                    F.when(F.size("_states") > 0, F.array_join(F.array_sort("_states"), ",")))
        .drop("_states")
    )
    median = exact_quantiles(recent, ["employer_key"], data_wage, [0.5]).select(
        F.col("employer_key").alias("_key"), round_whole(F.col("_q")[0]).alias("median_wage_data"),
    )
    # NULL keys form one group, so the median joins back null-safely.
    joined = activity.join(median, activity["employer_key"].eqNullSafe(median["_key"]), "left").drop("_key")
    return joined.select(*ACTIVITY_COLUMNS)


def cap_exempt_flags(fact: DataFrame) -> DataFrame:
    """Distinct (employer name, sector) pairs flagged as possibly exempt from the visa cap."""
    pairs = fact.where(F.col("employer_name").isNotNull()).select("employer_name", "naics_sector").distinct()
    return pairs.select(
        "employer_name", "naics_sector",
        possibly_cap_exempt(F.col("employer_name"), F.col("naics_sector")).alias("possibly_cap_exempt"),
    )


def sponsor_scorecard(recent: DataFrame, employers: DataFrame, outcomes: DataFrame, coverage: DataFrame,
                      min_filings: int = 3) -> DataFrame:
    """Recent sponsors scored for job seekers; violators and unknown-flag employers are left out."""
    activity = sponsor_activity(recent, min_filings).join(
        employers.select("employer_key", F.col("display_name").alias("employer")), "employer_key"
    ).where(F.col("willful_violator") == F.lit(False))
    months_covered = recent.select(F.count_distinct(F.trunc("decision_date", "month"))).scalar()
    newest_complete = default_year(coverage).select("newest_complete_fiscal_year").scalar()
    uscis = (
        outcomes.where(F.col("fiscal_year") == newest_complete)
        .groupBy("employer_key")
        .agg(F.sum("new_employment_approved").alias("_ok"), F.sum("new_employment_denied").alias("_denied"))
    )
    return activity.join(uscis, "employer_key", "left").select(
        "employer_key", "employer", "filings_all",
        *[f"filings_{name}" for name, _ in SCORECARD_GROUPS],
        "active_months", "new_hires_latest_fy", "new_hire_share", "median_wage_data", "last_filing",
        "naics_sector", months_covered.alias("months_covered"),
        F.coalesce(F.col("_ok"), F.lit(0)).cast("long").alias("uscis_new_approved"),
        F.coalesce(F.col("_denied"), F.lit(0)).cast("long").alias("uscis_new_denied"),
        possibly_cap_exempt(F.col("employer"), F.col("naics_sector")).alias("possibly_cap_exempt"),
    )


# ---------------------------------------------------------------- gold views


def gold_employer_role_year(employer_role_year: DataFrame) -> DataFrame:
    """Employer x role x year counts with display names and whole-unit pay quantiles."""
    return employer_role_year.select(
        F.col("display_name").alias("employer"), "hq_state", "fiscal_year", "role_family",
        "certified_applications", "new_employment", "change_employer", "entry_level", "worksite_states",
        round_whole(F.col("median_wage")).alias("median_wage"),
        round_whole(F.col("p25_wage")).alias("p25_wage"),
        round_whole(F.col("p75_wage")).alias("p75_wage"),
    )


def gold_employer_approvals(outcomes: DataFrame, employers: DataFrame) -> DataFrame:
    """Petition outcomes per employer and year with display names and rates to 4 decimals."""
    from visaledger.operators.petitions import COUNTER_COLUMNS

    new_den = F.col("new_employment_approved") + F.col("new_employment_denied")
    tot_den = F.col("total_approved") + F.col("total_denied")
    return outcomes.join(employers.select("employer_key", "display_name", "hq_state"), "employer_key").select(
        F.col("display_name").alias("employer"), "hq_state", "fiscal_year", "match_type", *COUNTER_COLUMNS,
        rounded_ratio(F.col("new_employment_denied"), new_den, 4).alias("new_employment_denial_rate"),
        rounded_ratio(F.col("total_denied"), tot_den, 4).alias("total_denial_rate"),
    )


def gold_role_wages(wages: DataFrame) -> DataFrame:
    """The wage distribution with percentiles in whole units."""
    return wages.select(
        "fiscal_year", "role_family", "wage_level", "worksite_state", "applications",
        *[round_whole(F.col(c)).alias(c) for c in ("p10_wage", "p25_wage", "median_wage", "p75_wage", "p90_wage")],
    )


# ---------------------------------------------------------------- look-ups


def big_sponsor_denials(gold_ery: DataFrame, gold_approvals: DataFrame, fiscal_year: Column,
                        roles: Sequence[str] = DASHBOARD_ROLES, min_apps: int = 50, min_decisions: int = 20,
                        k: int = 25) -> DataFrame:
    """Large sponsors of the roles ordered by new-hire denial rate, small samples ignored."""
    apps = (
        gold_ery.where((F.col("fiscal_year") == fiscal_year) & F.col("role_family").isin(*roles))
        .groupBy("employer").agg(F.sum("certified_applications").cast("long").alias("applications"))
        .where(F.col("applications") >= min_apps)
    )
    outcomes = (
        gold_approvals.where(F.col("fiscal_year") == fiscal_year)
        .groupBy("employer")
        .agg(F.sum("new_employment_approved").alias("_ok"), F.sum("new_employment_denied").alias("_denied"))
        .withColumn("decisions", (F.col("_ok") + F.col("_denied")).cast("long"))
        .where(F.col("decisions") >= min_decisions)
    )
    return (
        apps.join(outcomes, "employer")
        .select("employer", "applications", "decisions",
                rounded_ratio(F.col("_denied"), F.col("decisions"), 1, scale=100).alias("denial_pct"))
        .orderBy(F.col("denial_pct").desc_nulls_last(), F.col("employer").asc())
        .limit(k)
    )


def sponsors_in_state(esry: DataFrame, fiscal_year: Column, role: str = "data_engineer", state: str = "TX",
                      k: int = 25) -> DataFrame:
    """Top sponsors of a role by jobs located in a state (never by head-office state)."""
    order = (F.col("certified_applications").desc(), F.col("employer").asc())
    top = (
        esry.where((F.col("role_family") == role) & (F.col("worksite_state") == state)
                   & (F.col("fiscal_year") == fiscal_year))
        .orderBy(*order).limit(k)
    )
    return _positions(top, *order).select("position", "employer", "certified_applications", "median_wage")


def state_growth(fact: DataFrame, shared: DataFrame, role: str = "data_analyst", fiscal_year: int | None = None,
                 min_base: int = 20) -> DataFrame:
    """Same-month growth of one role by worksite state, national row first, small bases hidden."""
    year = F.lit(int(fiscal_year)) if fiscal_year is not None else shared.select(F.max("fiscal_year")).scalar()
    months = shared.where(F.col("fiscal_year") == year).select("months").scalar()
    rows = certified_h1b(fact).where(
        (F.col("role_family") == role)
        & F.col("fiscal_year").between(year - 1, year)
        & F.array_contains(months, F.month("decision_date"))
    )
    counts = rows.groupingSets([["worksite_state"], []], "worksite_state").agg(
        F.grouping("worksite_state").alias("_national"),
        F.count_if(F.col("fiscal_year") == year - 1).alias("prior"),
        F.count_if(F.col("fiscal_year") == year).alias("current"),
    )
    cells = counts.where((F.col("_national") == 1) | F.col("worksite_state").isNotNull()).select(
        F.when(F.col("_national") == 1, F.lit("ALL")).otherwise(F.col("worksite_state")).alias("state"),
        "_national", "prior", "current",
        rounded_ratio(F.col("current") - F.col("prior"), F.col("prior"), 1, scale=100).alias("pct_change"),
    ).where(F.col("prior") >= min_base)
    order = (F.col("_national").desc(), F.col("pct_change").desc_nulls_last(), F.col("state").asc())
    ranked = cells.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", "state", "prior", "current", "pct_change")


def wage_lookup(gold_wages: DataFrame, fiscal_year: Column, role: str = "data_engineer", wage_level: str = "II",
                state: str = "CA") -> DataFrame:
    """The wage cell of one role, level and state in one year (no row when empty)."""
    return gold_wages.where(
        (F.col("fiscal_year") == fiscal_year) & (F.col("role_family") == role)
        & (F.col("wage_level") == wage_level) & (F.col("worksite_state") == state)
    )
