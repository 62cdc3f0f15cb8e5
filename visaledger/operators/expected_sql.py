"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

Each constant is one complete query over the bronze tables registered as views
under their table names (`lca_filings`, `uscis_petitions`, `role_rules`). The
tests run them in DuckDB and compare with the Spark jobs. They are written
from the definitions of the tables, not from the Spark code, and use DuckDB's
own idioms (RE2 patterns without look-arounds, `round_even`, `quantile_cont`).
"""

from __future__ import annotations

_WORD_L = "(^|[^A-Za-z0-9_])"
_WORD_R = "([^A-Za-z0-9_]|$)"
_TIME = "([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _day(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_TIME}') "
        f"OR regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}{_TIME}') "
        f"THEN try_cast(replace(left({col}, 10), '/', '-') AS DATE) END"
    )


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+([.][0-9]+)?') THEN CAST({col} AS DOUBLE) END"


def _fy(day: str) -> str:
    return f"CAST(year({day}) + CASE WHEN month({day}) >= 10 THEN 1 ELSE 0 END AS INTEGER)"


def _annual(rate: str, unit: str) -> str:
    return (
        f"CASE {unit} WHEN 'Year' THEN {rate} WHEN 'Month' THEN {rate} * 12 WHEN 'Bi-Weekly' THEN {rate} * 26 "
        f"WHEN 'Week' THEN {rate} * 52 WHEN 'Hour' THEN {rate} * 2080 END"
    )


def _key(col: str) -> str:
    suffixes = "L ?L ?C|L ?L ?P|L ?P|P ?C|PLLC|INC|INCORPORATED|CORP|CORPORATION|CO|COMPANY|LTD|LIMITED"
    s = f"regexp_replace(replace({col}, '&', ' AND '), '[^A-Za-z0-9]+', ' ', 'g')"
    s = f"regexp_replace(upper({s}), '( ({suffixes}))+ ?$', '')"
    return f"nullif(trim(regexp_replace({s}, ' +', ' ', 'g'), ' '), '')"


def _seniority(t: str) -> str:
    def words(*w: str) -> str:
        return f"regexp_matches({t}, '{_WORD_L}({'|'.join(w)}){_WORD_R}')"

    def last(*w: str) -> str:
        return f"regexp_matches({t}, '{_WORD_L}({'|'.join(w)}) *$')"

    return (
        "CASE "
        f"WHEN {words('intern')} OR contains({t}, 'internship') THEN 'intern' "
        f"WHEN {words('director', 'vp', 'vice president', 'head of')} THEN 'director' "
        f"WHEN {words('manager')} THEN 'manager' "
        f"WHEN {words('senior', 'sr', 'lead', 'principal', 'staff')} OR {last('iii', 'iv', 'v')} THEN 'senior' "
        f"WHEN {words('junior', 'jr', 'entry', 'associate', 'graduate', 'new grad')} OR {last('i')} THEN 'entry' "
        "ELSE 'mid' END"
    )


def _pos(col: str) -> str:
    return f"coalesce({_num(col)} > 0, false)"


_STAGED = f"""
staged AS (
    SELECT
        case_number, case_status, visa_class,
        {_day('received_date')} AS received_date,
        {_day('decision_date')} AS decision_date,
        {_day('begin_date')} AS begin_date,
        {_day('end_date')} AS end_date,
        trim(employer_name, ' ') AS employer_name,
        {_key('employer_name')} AS employer_key,
        upper(trim(employer_state, ' ')) AS employer_state,
        employer_fein, naics_code, left(naics_code, 2) AS naics_sector,
        trim(job_title, ' ') AS job_title,
        lower(trim(job_title, ' ')) AS job_title_lower,
        left(soc_code, 7) AS soc_code, soc_title,
        full_time_position = 'Y' AS is_full_time,
        CAST(round_even(coalesce({_num('total_worker_positions')}, 1.0), 0) AS INTEGER) AS worker_positions,
        {_pos('new_employment')} AS is_new_employment,
        {_pos('change_employer')} AS is_change_employer,
        {_pos('continued_employment')} AS is_continued_employment,
        upper(trim(worksite_city, ' ')) AS worksite_city,
        upper(trim(worksite_state, ' ')) AS worksite_state,
        left(worksite_postal_code, 5) AS worksite_zip,
        nullif(pw_wage_level, 'N/A') AS wage_level,
        willful_violator = 'Y' AS is_willful_violator,
        {_fy(_day('decision_date'))} AS fiscal_year,
        {_annual(_num('wage_rate_of_pay_from'), 'wage_unit_of_pay')} AS annual_wage,
        {_annual(_num('prevailing_wage'), 'pw_unit_of_pay')} AS annual_prevailing_wage,
        case_status IN ('Certified', 'Certified - Withdrawn') AS is_certified,
        coalesce({_annual(_num('wage_rate_of_pay_from'), 'wage_unit_of_pay')} BETWEEN 15000 AND 1000000, false)
            AS is_wage_valid,
        source_fiscal_year, source_quarter, source_file
    FROM lca_filings
)"""

_STAGED_COLUMNS = (
    "case_number", "case_status", "visa_class", "received_date", "decision_date", "begin_date", "end_date",
    "employer_name", "employer_key", "employer_state", "employer_fein", "naics_code", "naics_sector", "job_title",
    "job_title_lower", "soc_code", "soc_title", "is_full_time", "worker_positions", "is_new_employment",
    "is_change_employer", "is_continued_employment", "worksite_city", "worksite_state", "worksite_zip",
    "wage_level", "is_willful_violator", "fiscal_year", "annual_wage", "annual_prevailing_wage", "is_certified",
    "is_wage_valid", "source_fiscal_year", "source_quarter", "source_file",
)

# Newest release first; ties by newest decision date, then every staged column ascending, NULLs last.
_RELEASE_ORDER = ", ".join(
    ["source_fiscal_year DESC NULLS LAST", "source_quarter DESC NULLS LAST", "decision_date DESC NULLS LAST"]
    + [f"{c} ASC NULLS LAST" for c in _STAGED_COLUMNS
       if c not in ("source_fiscal_year", "source_quarter", "decision_date")]
)

_LATEST = """
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_number ORDER BY {order}) AS rn
        FROM staged
    ) WHERE rn = 1
)""".replace("{order}", _RELEASE_ORDER)

_CLASSIFIED = f"""
titles AS (SELECT DISTINCT job_title_lower FROM latest WHERE job_title_lower IS NOT NULL),
title_role AS (
    SELECT t.job_title_lower, arg_min(r.role_family, r.priority) AS rule_role
    FROM titles t JOIN role_rules r ON regexp_matches(t.job_title_lower, r.pattern)
    GROUP BY t.job_title_lower
),
families AS (SELECT role_family, arg_min(is_data_role, priority) AS is_data_role FROM role_rules GROUP BY 1),
classified_roles AS (
    SELECT l.*,
        coalesce(tr.rule_role,
                 CASE WHEN l.soc_code = '15-1212'
                       AND regexp_matches(l.job_title_lower, 'secur|threat|vulnerab|risk|privacy|forensic')
                      THEN 'cybersecurity' END,
                 'other') AS role_family,
        {_seniority('l.job_title_lower')} AS seniority
    FROM latest l LEFT JOIN title_role tr USING (job_title_lower)
),
classified AS (
    SELECT c.*, coalesce(f.is_data_role, false) AS is_data_role
    FROM classified_roles c LEFT JOIN families f USING (role_family)
)"""

_FACT = """
fact AS (
    SELECT case_number, fiscal_year, decision_date, received_date, case_status, is_certified, visa_class,
        visa_class = 'H-1B' AS is_h1b, employer_key, employer_name, employer_state, naics_code, naics_sector,
        job_title, role_family, is_data_role, seniority, soc_code, soc_title, wage_level, is_full_time,
        worker_positions, is_new_employment, is_change_employer, is_continued_employment, worksite_city,
        worksite_state, worksite_zip, annual_wage, annual_prevailing_wage, is_wage_valid, is_willful_violator,
        begin_date, end_date, source_file
    FROM classified WHERE decision_date IS NOT NULL
),
ch AS (SELECT * FROM fact WHERE is_certified AND is_h1b),
pay AS (SELECT * FROM ch WHERE is_wage_valid AND is_full_time)"""


_FACT_CTES = ",".join([_STAGED, _LATEST, _CLASSIFIED, _FACT])

STAGED_FILINGS_SQL = "WITH " + _STAGED + "\nSELECT * FROM staged"

LATEST_RELEASE_SQL = "WITH " + ",".join([_STAGED, _LATEST]) + """
SELECT case_number, source_fiscal_year, source_quarter, source_file, case_status, decision_date FROM latest"""

CLASSIFIED_TITLES_SQL = "WITH " + ",".join([_STAGED, _LATEST, _CLASSIFIED]) + f"""
SELECT t.job_title_lower, tr.rule_role, {_seniority('t.job_title_lower')} AS seniority
FROM titles t LEFT JOIN title_role tr USING (job_title_lower)"""

CLASSIFIED_FILINGS_SQL = "WITH " + ",".join([_STAGED, _LATEST, _CLASSIFIED]) + """
SELECT case_number, job_title_lower, role_family, is_data_role, seniority FROM classified"""

FACT_SQL = "WITH " + _FACT_CTES + "\nSELECT * FROM fact"

CERTIFIED_H1B_SQL = "WITH " + _FACT_CTES + """
SELECT case_number, case_status, visa_class, fiscal_year FROM fact WHERE is_certified AND is_h1b"""

EMPLOYER_KEYS_SQL = f"""
SELECT employer_name, {_key('employer_name')} AS employer_key FROM (
    SELECT employer_name FROM lca_filings UNION SELECT employer_name FROM uscis_petitions
) WHERE employer_name IS NOT NULL"""

TAX_DIGITS_SQL = """
SELECT 'petition' AS side, raw,
    CASE WHEN regexp_replace(raw, '[^0-9]', '', 'g') = '' THEN NULL
         ELSE left(lpad(regexp_replace(raw, '[^0-9]', '', 'g'), 4, '0'), 4) END AS digits
FROM (SELECT DISTINCT tax_id_last4 AS raw FROM uscis_petitions WHERE tax_id_last4 IS NOT NULL)
UNION ALL
SELECT 'filing', raw, right(regexp_replace(raw, '[^0-9]', '', 'g'), 4)
FROM (SELECT DISTINCT employer_fein AS raw FROM lca_filings WHERE employer_fein IS NOT NULL)"""

ANNUALIZE_WAGES_SQL = f"""
SELECT wage_rate_of_pay_from, wage_unit_of_pay,
    {_annual(_num('wage_rate_of_pay_from'), 'wage_unit_of_pay')} AS annual_wage,
    coalesce({_annual(_num('wage_rate_of_pay_from'), 'wage_unit_of_pay')} BETWEEN 15000 AND 1000000, false)
        AS is_wage_valid
FROM (SELECT DISTINCT wage_rate_of_pay_from, wage_unit_of_pay FROM lca_filings)"""

FISCAL_YEAR_OF_DECISION_SQL = f"""
SELECT decision_date, {_day('decision_date')} AS decision_day, {_fy(_day('decision_date'))} AS fiscal_year
FROM (SELECT DISTINCT decision_date FROM lca_filings)"""

REFERENCE_SQL: dict[str, str] = {
    "stage_filings": STAGED_FILINGS_SQL,
    "employer_keys": EMPLOYER_KEYS_SQL,
    "tax_digits": TAX_DIGITS_SQL,
    "annualize_wages": ANNUALIZE_WAGES_SQL,
    "fiscal_year_of_decision": FISCAL_YEAR_OF_DECISION_SQL,
    "latest_release_per_case": LATEST_RELEASE_SQL,
    "classify_titles": CLASSIFIED_TITLES_SQL,
    "classify_filings": CLASSIFIED_FILINGS_SQL,
    "build_fact": FACT_SQL,
    "certified_h1b_filter": CERTIFIED_H1B_SQL,
    "upsert_latest_cases_stream": LATEST_RELEASE_SQL,
    "parse_measures": """
        SELECT measure_name,
            regexp_replace(lower(regexp_replace(regexp_replace(measure_name,
                '[ \\t\\n\\r\\f\\v]*(Approval|Denial)$', ''), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')),
                '[ \\t\\n\\r\\f\\v]+', '_', 'g') AS petition_type,
            CASE WHEN ends_with(measure_name, ' Approval') THEN 'approval'
                 WHEN ends_with(measure_name, ' Denial') THEN 'denial' END AS decision
        FROM (SELECT DISTINCT measure_name FROM uscis_petitions WHERE measure_name IS NOT NULL)""",
}
