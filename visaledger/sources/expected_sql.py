"""Reference SQL (DuckDB dialect) for the landing-zone queries.

Views are the landing-zone tables under their names (`raw_files`,
`ingest_manifest`, `sheet_rows`, `sheet_headers`, `lca_filings`). Written
from the table definitions, not from the Spark code.
"""

from __future__ import annotations

from visaledger.schemas import DATE_COLUMNS, FILING_COLUMNS, NUMBER_COLUMNS

_LCA_NAME = r"(?i)LCA_Disclosure_Data_FY([0-9]{4})_Q([1-4])\.xlsx$"
_USCIS_NAME = r"(?i)uscis_h1b_employers_fy([0-9]{4})\.csv$"

_NAMES = f"""
names AS (
    SELECT path, source, file_name,
        CAST(CASE WHEN source = 'lca' AND regexp_matches(file_name, '{_LCA_NAME}')
                  THEN regexp_extract(file_name, '{_LCA_NAME}', 1)
                  WHEN source = 'uscis' AND regexp_matches(file_name, '{_USCIS_NAME}')
                  THEN regexp_extract(file_name, '{_USCIS_NAME}', 1) END AS INTEGER) AS fiscal_year,
        CAST(CASE WHEN source = 'lca' AND regexp_matches(file_name, '{_LCA_NAME}')
                  THEN regexp_extract(file_name, '{_LCA_NAME}', 2) END AS INTEGER) AS quarter
    FROM raw_files
)"""

_PLAN = _NAMES + """,
plan AS (
    SELECT n.path, n.source, n.file_name, n.fiscal_year, n.quarter,
        CASE WHEN n.fiscal_year IS NULL THEN 'ignored'
             WHEN m.source_etag = r.etag
              AND m.reader_version = CASE n.source WHEN 'lca' THEN 'duckdb-xlsx-1' WHEN 'uscis' THEN 'uscis-csv-1' END
             THEN 'unchanged'
             ELSE 'processed' END AS status
    FROM names n JOIN raw_files r USING (path) LEFT JOIN ingest_manifest m ON m.source_file = n.file_name
)"""

PARSE_RELEASE_NAMES_SQL = "WITH " + _NAMES + "\nSELECT * FROM names"

PLAN_INGEST_SQL = "WITH " + _PLAN + "\nSELECT * FROM plan"

INGEST_SUMMARY_SQL = "WITH " + _PLAN + "\nSELECT status, count(*) AS files FROM plan GROUP BY status"

CHANGED_SOURCES_SQL = "WITH " + _NAMES + """
SELECT coalesce(c.file_name, m.source_file) AS source_file,
    CASE WHEN m.source_file IS NULL THEN 'added'
         WHEN c.file_name IS NULL THEN 'removed'
         WHEN c.etag IS DISTINCT FROM m.source_etag THEN 'changed'
         ELSE 'unchanged' END AS change
FROM (SELECT n.file_name, r.etag FROM names n JOIN raw_files r USING (path) WHERE n.fiscal_year IS NOT NULL) c
FULL OUTER JOIN ingest_manifest m ON m.source_file = c.file_name"""

SOURCE_LINEAGE_SQL = "SELECT source_file, sha256, CAST(rows AS BIGINT) AS rows FROM ingest_manifest"

_PROJECTED = "projected AS (\n    SELECT r.source_file, r.row_number,\n" + ",\n".join(
    f"        nullif(r.cells[list_position(h.headers, '{c.upper()}')], '') AS {c}" for c in FILING_COLUMNS
) + "\n    FROM sheet_rows r JOIN sheet_headers h USING (source_file)\n)"

_DECIMAL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _serial(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_DECIMAL}') "
            f"THEN strftime(DATE '1899-12-30' + CAST(floor(CAST({col} AS DOUBLE)) AS INTEGER), '%Y-%m-%d')"
            f" || ' 00:00:00' ELSE {col} END")


def _canonical(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return (f"CASE WHEN NOT regexp_full_match({col}, '{_DECIMAL}') OR {col} IS NULL THEN {col} "
            f"WHEN {x} = floor({x}) AND abs({x}) < 1e15 THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({x} AS VARCHAR) END")


ALLOW_LIST_PROJECTION_SQL = "WITH " + _PROJECTED + "\nSELECT * FROM projected"

SERIAL_DATES_SQL = "WITH " + _PROJECTED + "\nSELECT source_file, row_number, " + ", ".join(
    f"{_serial(c)} AS {c}" for c in DATE_COLUMNS) + " FROM projected"

CANONICAL_NUMBERS_SQL = "WITH " + _PROJECTED + "\nSELECT source_file, row_number, " + ", ".join(
    f"{_canonical(c)} AS {c}" for c in NUMBER_COLUMNS) + " FROM projected"

REFERENCE_SQL: dict[str, str] = {
    "parse_release_names": PARSE_RELEASE_NAMES_SQL,
    "plan_ingest": PLAN_INGEST_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "changed_sources": CHANGED_SOURCES_SQL,
    "source_lineage": SOURCE_LINEAGE_SQL,
    "allow_list_projection": ALLOW_LIST_PROJECTION_SQL,
    "serial_dates_to_text": SERIAL_DATES_SQL,
    "canonical_numbers": CANONICAL_NUMBERS_SQL,
}

_REQUIRED_HEADERS = (
    "['Employer (Petitioner) Name', 'Fiscal Year', 'Industry (NAICS) Code', 'Measure Names', 'Petitioner City', "
    "'Petitioner State', 'Petitioner Zip Code', 'Tax ID', 'Measure Values']"
)


def _payload(col: str) -> str:
    if col in DATE_COLUMNS:
        return _serial(f"p.{col}")
    if col in NUMBER_COLUMNS:
        return _canonical(f"p.{col}")
    return f"p.{col}"


_INGESTED = _PLAN + ",\n" + _PROJECTED + f""",
lca_processed AS (
    SELECT file_name, fiscal_year, quarter FROM plan
    WHERE source = 'lca' AND status = 'processed' AND file_name IN (SELECT source_file FROM sheet_rows)
),
filings_after AS (
    SELECT {', '.join(FILING_COLUMNS)}, source_fiscal_year, source_quarter, source_file
    FROM lca_filings f
    WHERE NOT EXISTS (SELECT 1 FROM lca_processed x
                      WHERE x.fiscal_year = f.source_fiscal_year AND x.quarter = f.source_quarter)
    UNION ALL
    SELECT {', '.join(_payload(c) + ' AS ' + c for c in FILING_COLUMNS)},
        x.fiscal_year AS source_fiscal_year, x.quarter AS source_quarter, p.source_file
    FROM projected p JOIN lca_processed x ON x.file_name = p.source_file
    WHERE p.case_number IS NOT NULL AND p.case_number <> ''
),
uscis_processed AS (
    SELECT file_name, fiscal_year FROM plan
    WHERE source = 'uscis' AND status = 'processed'
      AND file_name IN (SELECT source_file FROM petition_csv_lines)
      AND file_name IN (SELECT source_file FROM csv_headers
                        WHERE list_has_all(list_transform(string_split(header, ','), lambda h: trim(h)),
                                           {_REQUIRED_HEADERS}))
),
petitions_after AS (
    SELECT source_file FROM uscis_petitions
    WHERE coalesce(CAST(regexp_extract(source_file, '{_USCIS_NAME}', 1) AS INTEGER), -1)
          NOT IN (SELECT fiscal_year FROM uscis_processed)
    UNION ALL
    SELECT source_file FROM petition_csv_lines WHERE source_file IN (SELECT file_name FROM uscis_processed)
)"""

INGESTED_FILINGS_SQL = "WITH " + _INGESTED + "\nSELECT * FROM filings_after"

RESTART_COUNTS_SQL = "WITH " + _INGESTED + """
SELECT source_file, count(*) AS rows FROM (
    SELECT source_file FROM filings_after UNION ALL SELECT source_file FROM petitions_after
) GROUP BY source_file"""

REFERENCE_SQL["ingest_filing_releases"] = INGESTED_FILINGS_SQL
REFERENCE_SQL["ingest_restart"] = RESTART_COUNTS_SQL

_LINK = r'(?i)href="([^"]*LCA_Disclosure_Data_FY[0-9]{4}_Q[0-9][^"/]*\.xlsx)"'
_LINK_FILE = r'(?i)(LCA_Disclosure_Data_FY[0-9]{4}_Q[0-9][^"/]*\.xlsx)$'
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"


def _without_dots(path: str, passes: int = 8) -> str:
    """Dot-segment removal by repeated rewriting (exact up to `passes` nested `..` levels)."""
    s = f"regexp_replace({path}, '/(\\.(/|$))+', '/', 'g')"
    for _ in range(passes):
        s = f"regexp_replace(regexp_replace({s}, '^/\\.\\.(/|$)', '/'), '/[^/]+/\\.\\.(/|$)', '/')"
    return s


DISCOVER_RELEASES_SQL = f"""
WITH hrefs AS (
    SELECT url AS base, unnest(regexp_extract_all(html, '{_LINK}', 1)) AS href FROM release_pages
),
parts AS (
    SELECT regexp_extract(href, '{_LINK_FILE}', 1) AS file_name, href,
        regexp_extract(base, '{_SCHEME}', 1) AS scheme,
        regexp_extract(base, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1) AS auth,
        regexp_extract(base, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) AS base_path,
        regexp_extract(href, '^([^?#]*)', 1) AS ref_path,
        regexp_extract(href, '^[^?#]*(.*)$', 1) AS ref_tail
    FROM hrefs
),
resolved AS (
    SELECT file_name,
        CASE WHEN regexp_matches(href, '{_SCHEME}') THEN href
             WHEN starts_with(href, '//') THEN scheme || ':' || href
             ELSE scheme || '://' || auth || {_without_dots(
                 "CASE WHEN starts_with(ref_path, '/') THEN ref_path "
                 "WHEN ref_path = '' THEN base_path "
                 "WHEN base_path = '' THEN '/' || ref_path "
                 "ELSE regexp_extract(base_path, '^(.*/)', 1) || ref_path END")} || ref_tail
        END AS url
    FROM parts
)
SELECT file_name, min(url) AS url FROM resolved
WHERE file_name NOT IN (SELECT file_name FROM seen_releases)
GROUP BY file_name"""

REFERENCE_SQL["discover_releases"] = DISCOVER_RELEASES_SQL

# One CSV field after its separator: a double-quoted field (doubled quotes inside) or a run
# without commas. Lines get a leading comma, so every match consumes one separator.
_CSV_FIELD = ',("(?:[^"]|"")*"|[^,]*)'


def _unquoted(x: str) -> str:
    return (f"CASE WHEN starts_with({x}, '\"') AND ends_with({x}, '\"') AND length({x}) >= 2 "
            f"THEN replace({x}[2:-2], '\"\"', '\"') ELSE {x} END")


def _petition_value(header: str, column: str) -> str:
    v = _unquoted(f"f.vals[list_position(f.names, '{header}')]")
    if column == "measure_value":
        return f"nullif(replace({v}, ',', ''), '') AS {column}"
    return f"nullif(trim({v}), '') AS {column}"


def _petition_records(lines: str) -> str:
    from visaledger.schemas import PETITION_HEADERS

    values = ", ".join(_petition_value(h, c) for h, c in PETITION_HEADERS)
    return f"""
heads AS (
    SELECT source_file, list_transform(regexp_extract_all(',' || header, '{_CSV_FIELD}', 1), lambda h: trim(h)) AS names
    FROM csv_headers
),
complete AS (SELECT * FROM heads WHERE list_has_all(names, {_REQUIRED_HEADERS})),
f AS (
    SELECT l.source_file, l.line_number, c.names, regexp_extract_all(',' || l.line, '{_CSV_FIELD}', 1) AS vals
    FROM {lines} l JOIN complete c USING (source_file)
),
records AS (SELECT f.source_file, f.line_number, {values} FROM f)"""


READ_PETITION_CSV_SQL = "WITH " + _petition_records("petition_csv_lines") + "\nSELECT * FROM records"

INGESTED_PETITIONS_SQL = "WITH " + _INGESTED + ",\n" + _petition_records(
    "(SELECT * FROM petition_csv_lines WHERE source_file IN (SELECT file_name FROM uscis_processed))"
) + """
SELECT employer_name, fiscal_year, naics, measure_name, petitioner_city, petitioner_state, petitioner_zip,
    tax_id_last4, measure_value, source_file
FROM uscis_petitions
WHERE coalesce(CAST(regexp_extract(source_file, '""" + _USCIS_NAME + """', 1) AS INTEGER), -1)
      NOT IN (SELECT fiscal_year FROM uscis_processed)
UNION ALL
SELECT employer_name, fiscal_year, naics, measure_name, petitioner_city, petitioner_state, petitioner_zip,
    tax_id_last4, measure_value, source_file
FROM records"""

REFERENCE_SQL["read_petition_csv"] = READ_PETITION_CSV_SQL
REFERENCE_SQL["ingest_petition_releases"] = INGESTED_PETITIONS_SQL
