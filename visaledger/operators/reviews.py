"""Reviews of the sources and rules behind the figures.

They show what later releases changed, how every received row was used, which petition employers
found no filing employer, and what each job-title rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visaledger.functions import dates
from visaledger.functions.numbers import rounded_ratio
from visaledger.functions.text import employer_key
from visaledger.operators.cases import certified_h1b, gathered_by_case, release_order, with_classification
from visaledger.operators.marts import shared_months
from visaledger.operators.petitions import filing_tax_pairs
from visaledger.operators.staging import CERTIFIED_STATUSES, with_derived_columns
from visaledger.schemas import DASHBOARD_ROLES

RELEASE = ["source_fiscal_year", "source_quarter"]

# What a job seeker sees of a sponsor's scorecard.
SPONSOR_FIGURES = (
    "employer_key", "employer", "filings_all", "filings_analyst", "filings_data_science", "filings_ai", "filings_data_engineering",
    "filings_software", "active_months", "median_wage_data", "last_filing", "uscis_new_approved", "uscis_new_denied", "possibly_cap_exempt",
)


def release_revisions(filings: DataFrame) -> DataFrame:
    """Cases per later release and pair of old and new status, and how many of them lost their decision date.

    Each case is compared with its own previous release, however far back. Rows are first reduced to one for each case and
    release, holding the set of its statuses (NULL is one) and whether any row has a readable decision date, so repeats
    count once and only short histories are put in order.
    """
    history = filings.groupBy("case_number", *RELEASE).agg(
        F.collect_set(F.struct("case_status")).alias("statuses"),
        F.max(dates.parse_day(F.col("decision_date")).isNotNull()).alias("dated"),
    )
    case = Window.partitionBy("case_number").orderBy(*RELEASE)
    revised = history.withColumn("before", F.lag(F.struct("statuses", "dated")).over(case)).where(F.col("before").isNotNull())
    pairs = revised.withColumn("old", F.explode("before.statuses")).withColumn("new", F.explode("statuses"))
    return pairs.groupBy(*RELEASE, F.col("old.case_status").alias("old_status"), F.col("new.case_status").alias("new_status")).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("before.dated") & ~F.col("dated")).alias("lost_date"),
    )


def unmatched_petitioners(matched: DataFrame, filings: DataFrame) -> DataFrame:
    """Petition employers without a filing employer, with the filing employers that share their four tax digits.

    The filing side becomes an index from digits to employer keys, read only for digits that an unmatched
    employer has. It is built from distinct pairs, in two steps, so that a very common set of digits is gathered by many tasks
    before its list is complete.
    """
    unmatched = matched.where(F.col("match_type") == "unmatched").groupBy("employer_key", "tax_id_last4").agg(
        F.sum("total_approved").cast("long").alias("approved"), F.sum("total_denied").cast("long").alias("denied"),
    )
    wanted = unmatched.select("tax_id_last4").where(F.col("tax_id_last4").isNotNull()).distinct()
    index = (
        filing_tax_pairs(filings).join(wanted, "tax_id_last4", "left_semi")
        .groupBy("tax_id_last4", F.pmod(F.xxhash64("employer_key"), F.lit(32))).agg(F.collect_list("employer_key").alias("keys"))
        .groupBy("tax_id_last4").agg(F.array_sort(F.flatten(F.collect_list("keys"))).alias("keys"))
    )
    return unmatched.join(index, "tax_id_last4", "left").select(
        "employer_key", "tax_id_last4", "approved", "denied", F.coalesce("keys", F.array().cast("array<string>")).alias("candidates"),
    )


def rule_overlaps(latest: DataFrame, rules: list[tuple[int, str, str, bool]]) -> DataFrame:
    """What each title rule decides, and which other rules match the same titles.

    Every distinct title is tested once against every rule. Titles that the same rules match are then counted
    together, so the overlaps are worked out over a few sets of rules instead of over titles. A row without ``also_priority``
    covers all titles that a rule wins; the row without any priority covers those that no rule matches.
    """
    titles = latest.where(F.col("job_title_lower").isNotNull()).groupBy("job_title_lower").agg(F.count(F.lit(1)).alias("cases"))
    rule = "struct<priority:int,role_family:string>"
    ordered = sorted(rules, key=lambda r: r[0])
    hits = [F.when(F.col("job_title_lower").rlike(pattern), F.struct(F.lit(priority).alias("priority"), F.lit(role).alias("role_family")))
            for priority, role, pattern, _ in ordered]
    matched = F.array_compact(F.array(*hits)) if hits else F.array()
    sets = titles.groupBy(matched.cast(f"array<{rule}>").alias("rules")).agg(
        F.count(F.lit(1)).alias("titles"), F.sum("cases").alias("cases"))
    others = F.concat(F.array(F.lit(None).cast(rule)), F.slice("rules", 2, F.greatest(F.size("rules") - 1, F.lit(0))))
    return sets.select(F.get("rules", F.lit(0)).alias("winner"), F.explode(others).alias("also"), "titles", "cases").groupBy(
        F.col("winner.priority").alias("priority"), F.col("winner.role_family").alias("role_family"),
        F.col("also.priority").alias("also_priority"), F.col("also.role_family").alias("also_role"),
    ).agg(F.sum("titles").alias("titles"), F.sum("cases").alias("cases"))


def filing_fates(filings: DataFrame, latest: DataFrame) -> DataFrame:
    """How many rows of each source file count, and how many are left out for which reason.

    Older releases' rows are superseded, and all rows of a case's newest release but the one in ``latest`` are repeated. The rest
    depends on that row. Rows are counted for each case and file before they meet it.
    """
    counts = filings.groupBy("case_number", *RELEASE, "source_file").agg(F.count(F.lit(1)).alias("n"))
    kept = latest.select(
        "case_number", F.struct(*RELEASE).alias("newest"), F.col("source_file").alias("kept_file"),
        F.when(F.col("decision_date").isNull(), "undated")
        .when(~F.coalesce(F.col("case_status").isin(*CERTIFIED_STATUSES), F.lit(False)), "not_certified")
        .when(~F.coalesce(F.col("visa_class") == "H-1B", F.lit(False)), "other_visa").otherwise("counted").alias("fate"),
    )
    held = (F.struct(*RELEASE) == F.col("newest")) & (F.col("source_file") == F.col("kept_file"))
    one = F.when(held, 1).otherwise(0)
    fates = F.array(
        F.struct(F.when(F.struct(*RELEASE) == F.col("newest"), "repeated").otherwise("superseded").alias("fate"), (F.col("n") - one).alias("n")),
        F.struct("fate", one.cast("bigint").alias("n")),
    )
    return (
        counts.join(kept, "case_number").select("source_file", F.explode(fates).alias("part")).where("part.n > 0")
        .groupBy("source_file", F.col("part.fate").alias("fate")).agg(F.sum("part.n").alias("rows"))
    )


def role_totals_by_release(staged: DataFrame, rules: list[tuple[int, str, str, bool]],
                           roles: tuple[str, ...] = DASHBOARD_ROLES) -> DataFrame:
    """Certified filings and employers per year and role, as they stood after every release.

    A case's row of one release holds until the next release that has the case. So it adds one to its employer, role and year there
    and takes it away again later, and running sums over the releases give every state at once.
    """
    newest = Window.partitionBy("case_number", *RELEASE).orderBy(*release_order())
    release = F.struct(*RELEASE)
    versions = gathered_by_case(staged).withColumn("rank", F.row_number().over(newest)).where("rank = 1") \
        .withColumn("until", F.lead(release).over(Window.partitionBy("case_number").orderBy(*RELEASE)))
    decided = with_derived_columns(versions.where(F.col("decision_date").isNotNull()))
    counted = certified_h1b(with_classification(decided, rules)
                            .withColumn("is_h1b", F.col("visa_class") == "H-1B")).where(F.col("role_family").isin(*roles))
    steps = counted.select("fiscal_year", "role_family", "employer_key", F.explode(F.array(
        F.struct(release.alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")),
    )).alias("step")).where("step.at is not null").groupBy("fiscal_year", "role_family", "employer_key", "step.at").agg(F.sum("step.change").alias("change"))
    releases = staged.select(release.alias("release")).distinct()
    # A few dozen releases, each with the changes up to it.
    return steps.join(F.broadcast(releases), F.col("at") <= F.col("release")) \
        .groupBy("release", "fiscal_year", "role_family", "employer_key").agg(F.sum("change").alias("held")).where("held > 0") \
        .groupBy("release.source_fiscal_year", "release.source_quarter", "fiscal_year", "role_family") \
        .agg(F.sum("held").alias("certified"), F.count("employer_key").alias("employers"))


def national_denial_rates(staged: DataFrame) -> DataFrame:
    """Approved and denied petitions of all employers per fiscal year and petition type, and per year over every type (`all`)."""
    decided = staged.where(F.col("decision").isin("approval", "denial"))
    total = lambda decision: F.sum(F.when(F.col("decision") == decision, F.col("petitions"))).cast("long")
    sums = decided.groupingSets([["fiscal_year", "petition_type"], ["fiscal_year"]], "fiscal_year", "petition_type").agg(
        F.grouping("petition_type").alias("every"), total("approval").alias("approved"), total("denial").alias("denied"))
    return sums.select(
        "fiscal_year", F.when(F.col("every") == 1, "all").otherwise(F.col("petition_type")).alias("petition_type"), "approved", "denied",
        F.try_divide(F.col("denied"), F.col("approved") + F.col("denied")).cast("double").alias("denial_rate"),
    )


def sponsor_job_titles(fact: DataFrame, eligible: DataFrame, employers: DataFrame, roles: tuple[str, ...] = DASHBOARD_ROLES) -> DataFrame:
    """Every title under which a listed sponsor files each role, with its share of the sponsor's filings of that role."""
    role = ["employer_key", "role_family"]
    counts = certified_h1b(fact).where(F.col("role_family").isin(*roles)).groupBy(*role, F.lower("job_title").alias("title")).agg(
        F.count(F.lit(1)).alias("filings"), F.max("decision_date").alias("last_filing"))
    return (
        counts.join(eligible, "employer_key", "left_semi")
        .join(employers.select("employer_key", F.col("display_name").alias("employer")), "employer_key")
        .withColumn("share", F.col("filings") / F.sum("filings").over(Window.partitionBy(*role)))
        .select("employer_key", "employer", "role_family", "title", "filings", "share", "last_filing")
    )


def state_growth_all_roles(fact: DataFrame, roles: tuple[str, ...] = DASHBOARD_ROLES, min_base: int = 20) -> DataFrame:
    """Growth of each role by worksite state and nation-wide (`ALL`), over the months that a year shares with the one before."""
    counts = certified_h1b(fact).where(F.col("role_family").isin(*roles)) \
        .groupBy("fiscal_year", F.month("decision_date").alias("month"), "role_family", "worksite_state").agg(F.count(F.lit(1)).alias("n"))
    months = shared_months(fact).select(F.col("fiscal_year").alias("year"), F.explode("months").alias("month"))
    compared = counts.join(F.broadcast(months), "month").where(F.col("year") - F.col("fiscal_year") <= 1).where("year >= fiscal_year")
    total = lambda behind: F.coalesce(F.sum(F.when(F.col("year") - F.col("fiscal_year") == behind, F.col("n"))), F.lit(0))
    cells = compared.groupingSets([["year", "role_family", "worksite_state"], ["year", "role_family"]], "year", "role_family", "worksite_state") \
        .agg(F.grouping("worksite_state").alias("national"), total(1).alias("prior"), total(0).alias("current"))
    return cells.where((F.col("prior") >= min_base) & ((F.col("national") == 1) | F.col("worksite_state").isNotNull())).select(
        F.col("year").alias("fiscal_year"), "role_family", F.when(F.col("national") == 1, "ALL").otherwise(F.col("worksite_state")).alias("state"),
        "prior", "current", rounded_ratio(F.col("current") - F.col("prior"), F.col("prior"), 1, scale=100).alias("pct_change"),
    )


def match_companies(names: DataFrame, scorecard: DataFrame) -> DataFrame:
    """The sponsors behind company names (column ``company``), with their scorecard rows.

    A name finds the sponsor of the same employer key, or else all sponsors whose keys go on after it with another word. Sponsors are
    indexed by every run of words that their key begins with, so both are joins on equal keys.
    """
    words = F.split("employer_key", " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    index = scorecard.select("employer_key", F.explode(starts).alias("company_key")) \
        .withColumn("same", F.col("employer_key") == F.col("company_key"))
    exact = index.where("same").select("company_key", F.lit(True).alias("has_same"))
    found = index.join(exact, "company_key", "left").where(F.col("same") | F.col("has_same").isNull()).select(
        "company_key", F.when(F.col("same"), "same_name").otherwise("longer_name").alias("match"), "employer_key")
    return (
        names.select("company", employer_key(F.col("company")).alias("company_key"))
        .join(found, "company_key", "left").join(scorecard, "employer_key", "left")
        .select("company", "company_key", "match", *SPONSOR_FIGURES)
    )
