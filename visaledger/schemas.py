"""Column lists, table schemas and fixed lookups shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 45 allow-listed payload columns of a bronze filing release, in bronze order.
# Everything else in a raw workbook (contact names, e-mails, phones, street
# addresses, attorney and preparer fields) is dropped at ingest.
FILING_COLUMNS: tuple[str, ...] = (
    "case_number", "case_status", "received_date", "decision_date", "original_cert_date",
    "visa_class", "job_title", "soc_code", "soc_title", "full_time_position", "begin_date",
    "end_date", "total_worker_positions", "new_employment", "continued_employment",
    "change_previous_employment", "new_concurrent_employment", "change_employer",
    "amended_petition", "employer_name", "trade_name_dba", "employer_city", "employer_state",
    "employer_postal_code", "employer_country", "employer_fein", "naics_code",
    "agent_representing_employer", "secondary_entity", "worksite_city", "worksite_county",
    "worksite_state", "worksite_postal_code", "wage_rate_of_pay_from", "wage_rate_of_pay_to",
    "wage_unit_of_pay", "prevailing_wage", "pw_unit_of_pay", "pw_wage_level", "pw_oes_year",
    "total_worksite_locations", "willful_violator", "support_h1b", "h1b_dependent",
    "statutory_basis",
)

# Release lineage columns appended to every bronze filing row.
FILING_LINEAGE: tuple[str, ...] = ("source_fiscal_year", "source_quarter", "source_file")

# The five workbook date columns (spreadsheet day serials become date text).
DATE_COLUMNS: tuple[str, ...] = (
    "received_date", "decision_date", "original_cert_date", "begin_date", "end_date",
)

# The eleven workbook number columns (written in one canonical text form).
NUMBER_COLUMNS: tuple[str, ...] = (
    "wage_rate_of_pay_from", "wage_rate_of_pay_to", "prevailing_wage", "total_worker_positions",
    "new_employment", "continued_employment", "change_previous_employment",
    "new_concurrent_employment", "change_employer", "amended_petition", "total_worksite_locations",
)

FILING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FILING_COLUMNS]
    + [
        T.StructField("source_fiscal_year", T.IntegerType()),
        T.StructField("source_quarter", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Raw petition export headers (matched after trimming) and their bronze names, in bronze order.
PETITION_HEADERS: tuple[tuple[str, str], ...] = (
    ("Employer (Petitioner) Name", "employer_name"),
    ("Fiscal Year", "fiscal_year"),
    ("Industry (NAICS) Code", "naics"),
    ("Measure Names", "measure_name"),
    ("Petitioner City", "petitioner_city"),
    ("Petitioner State", "petitioner_state"),
    ("Petitioner Zip Code", "petitioner_zip"),
    ("Tax ID", "tax_id_last4"),
    ("Measure Values", "measure_value"),
)

PETITION_COLUMNS: tuple[str, ...] = tuple(name for _, name in PETITION_HEADERS) + ("source_file",)

PETITION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PETITION_COLUMNS])

RULES_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("role_family", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("is_data_role", T.BooleanType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_etag", T.StringType()),
        T.StructField("source_bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("bronze_blob", T.StringType()),
        T.StructField("reader_version", T.StringType()),
        T.StructField("bronze_bytes", T.LongType()),
        T.StructField("processed_at", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)

# Current reader version per source; a manifest entry written by another version is re-read.
READER_VERSIONS: dict[str, str] = {"lca": "duckdb-xlsx-1", "uscis": "uscis-csv-1"}

# Case statuses that count as certified.
CERTIFIED_STATUSES: tuple[str, ...] = ("Certified", "Certified - Withdrawn")

# Visa class of the population most reports count.
H1B = "H-1B"

# The ten roles shown on the web dashboard.
DASHBOARD_ROLES: tuple[str, ...] = (
    "data_analyst", "bi_analyst", "data_engineer", "analytics_engineer", "data_scientist",
    "ai_engineer", "ml_engineer", "cybersecurity", "cloud_engineer", "devops_engineer",
)

# Report role labels and groups: role_family, label, group.
ROLE_LABELS: tuple[tuple[str, str, str], ...] = (
    ("data_analyst", "Data Analyst", "Data & Analytics"),
    ("bi_analyst", "BI Analyst / Engineer", "Data & Analytics"),
    ("data_engineer", "Data Engineer", "Data & Analytics"),
    ("analytics_engineer", "Analytics Engineer", "Data & Analytics"),
    ("data_scientist", "Data Scientist", "Data & Analytics"),
    ("ai_engineer", "AI Engineer / Scientist", "AI & ML"),
    ("ml_engineer", "ML Engineer", "AI & ML"),
    ("cybersecurity", "Cybersecurity", "Security"),
    ("cloud_engineer", "Cloud Engineer / Architect", "Cloud & DevOps"),
    ("devops_engineer", "DevOps / SRE / Platform", "Cloud & DevOps"),
)

# Extra comparison roles that appear only in growth reports.
COMPARISON_LABELS: tuple[tuple[str, str, str], ...] = (
    ("software_engineer", "Software Engineer", "Comparison"),
    ("business_analyst", "Business Analyst", "Comparison"),
)

# Roles of the like-for-like trend: the dashboard roles plus the comparison roles.
TREND_ROLES: tuple[str, ...] = DASHBOARD_ROLES + tuple(r for r, _, _ in COMPARISON_LABELS)

# Sponsor scorecard role groups: output suffix and the role families it counts.
SCORECARD_GROUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("analyst", ("data_analyst", "bi_analyst")),
    ("data_science", ("data_scientist", "ml_engineer")),
    ("ai", ("ai_engineer",)),
    ("data_engineering", ("data_engineer", "analytics_engineer")),
    ("software", ("software_engineer",)),
)

# Fixed domains declared for the accepted-values checks.
PETITION_TYPES: tuple[str, ...] = (
    "new_employment", "change_of_employer", "continuation", "change_with_same_employer",
    "new_concurrent", "amended",
)
DECISIONS: tuple[str, ...] = ("approval", "denial")
CASE_STATUSES: tuple[str, ...] = ("Certified", "Certified - Withdrawn", "Withdrawn", "Denied")
VISA_CLASSES: tuple[str, ...] = ("H-1B", "E-3 Australian", "H-1B1 Chile", "H-1B1 Singapore")
SENIORITY_TIERS: tuple[str, ...] = ("intern", "entry", "mid", "senior", "manager", "director")
WAGE_LEVELS: tuple[str, ...] = ("I", "II", "III", "IV")
MATCH_TYPES: tuple[str, ...] = ("name_and_tax_id", "name_only")
