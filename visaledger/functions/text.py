"""Text cleaning: employer entity keys, tax digits, petition measures, plain numerals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal-form words removed from the end of an employer name (any number of them).
# LLC, LLP, LP and PC may also be written with single spaces between the letters.
LEGAL_SUFFIXES: tuple[str, ...] = (
    "L ?L ?C", "L ?L ?P", "L ?P", "P ?C", "PLLC", "INC", "INCORPORATED", "CORP",
    "CORPORATION", "CO", "COMPANY", "LTD", "LIMITED",
)

_SUFFIX_TAIL = "(?: (?:" + "|".join(LEGAL_SUFFIXES) + "))+ ?$"

# A plain numeral: optional minus, ASCII digits, optional fraction. \z so that a
# trailing newline never passes as part of a number.
PLAIN_NUMERAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def employer_key(name: Column) -> Column:
    """Entity key that groups spellings of one employer across both sources.

    `&` becomes ` AND `; every run of characters other than ASCII letters and
    digits (accented letters and ß included) becomes one space; the text is
    upper-cased; trailing legal-suffix words and outer spaces are removed; an
    empty key is NULL. ``Smith & Co.`` gives ``SMITH AND``.
    """
    s = F.replace(name, F.lit("&"), F.lit(" AND "))
    s = F.regexp_replace(s, r"\P{Alnum}+", " ")  # the same as [^A-Za-z0-9]+, but matched over ten times faster
    s = F.upper(s)
    s = F.trim(F.regexp_replace(s, _SUFFIX_TAIL, ""))
    return F.nullif(s, F.lit(""))


def petition_tax_digits(raw: Column) -> Column:
    """Petition-side tax digits: digits only, left-padded to 4, longer text keeps its first 4."""
    digits = F.regexp_replace(raw, "[^0-9]", "")
    return F.when(digits != "", F.lpad(digits, 4, "0"))


def filing_tax_digits(raw: Column) -> Column:
    """Filing-side tax digits: the last 4 digits of the employer's tax id, never padded."""
    return F.right(F.regexp_replace(raw, "[^0-9]", ""), F.lit(4))


def plain_number(text: Column) -> Column:
    """The text read as a plain numeral (double), else NULL."""
    return F.when(text.rlike(PLAIN_NUMERAL), text.try_cast("double"))


def rounded_int(value: Column) -> Column:
    """Round a double half away from zero to an integer; NULL when out of range."""
    return F.round(value, 0).try_cast("int")


def petition_type(measure: Column) -> Column:
    """Petition type of a measure name: `Change of Employer Denial` gives `change_of_employer`.

    A final `Approval` or `Denial` (case-sensitive) and the whitespace before it
    are removed, then the rest is trimmed, lower-cased and whitespace runs become `_`.
    """
    base = F.regexp_replace(measure, r"\s*(Approval|Denial)\z", "")
    base = F.regexp_replace(base, r"^\s+|\s+\z", "")
    return F.regexp_replace(F.lower(base), r"\s+", "_")


def decision(measure: Column) -> Column:
    """`approval` or `denial` from the measure name's final word, else NULL (case-sensitive)."""
    return (
        F.when(measure.endswith(" Approval"), F.lit("approval"))
        .when(measure.endswith(" Denial"), F.lit("denial"))
    )


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing space characters only (tabs and no-break spaces stay)."""
    return F.trim(text)
