"""Job-title classification: ordered role rules, the security fallback and seniority tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is delimited by characters other than ASCII letters, digits and `_`.
_BEFORE = "(?<![A-Za-z0-9_])"
_AFTER = "(?![A-Za-z0-9_])"


def _words(*words: str) -> str:
    return _BEFORE + "(" + "|".join(words) + ")" + _AFTER


def _last_word(*words: str) -> str:
    return _BEFORE + "(" + "|".join(words) + r") *\z"


# Seniority tiers, first match wins; a title matching none is `mid`.
SENIORITY_RULES: tuple[tuple[str, str], ...] = (
    ("intern", _words("intern") + "|internship"),
    ("director", _words("director", "vp", "vice president", "head of")),
    ("manager", _words("manager")),
    ("senior", _words("senior", "sr", "lead", "principal", "staff") + "|" + _last_word("iii", "iv", "v")),
    ("entry", _words("junior", "jr", "entry", "associate", "graduate", "new grad") + "|" + _last_word("i")),
)

# Title fragments that make an otherwise unclassified information-security SOC code a security role.
SECURITY_SOC_CODE = "15-1212"
SECURITY_TITLE_FRAGMENTS: tuple[str, ...] = ("secur", "threat", "vulnerab", "risk", "privacy", "forensic")


def seniority(title_lower: Column) -> Column:
    """Seniority tier of a lower-cased title; NULL titles are `mid`."""
    expr = None
    for tier, pattern in SENIORITY_RULES:
        cond = title_lower.rlike(pattern)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return F.coalesce(expr, F.lit("mid"))


def rule_role(title_lower: Column, rules: Sequence[tuple[int, str, str, bool]]) -> Column:
    """Role family of the lowest-priority rule whose pattern occurs in the title, else NULL.

    The rule table is small configuration; it is folded on the driver into one
    CASE expression of literal regexes, which Spark compiles once per task and
    evaluates inside whole-stage code generation.
    """
    ordered = sorted(rules, key=lambda r: r[0])
    expr = None
    for _, role, pattern, _ in ordered:
        cond = title_lower.rlike(pattern)
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr if expr is not None else F.lit(None).cast("string")


def final_role(matched: Column, soc_code: Column, title_lower: Column) -> Column:
    """Role family after the fallback: security SOC code plus a security word, else `other`."""
    security_word = None
    for fragment in SECURITY_TITLE_FRAGMENTS:
        hit = title_lower.contains(fragment)
        security_word = hit if security_word is None else (security_word | hit)
    fallback = F.when((soc_code == SECURITY_SOC_CODE) & security_word, F.lit("cybersecurity"))
    return F.coalesce(matched, fallback, F.lit("other"))


def data_role_flag(role: Column, rules: Sequence[tuple[int, str, str, bool]]) -> Column:
    """is_data_role of the lowest-priority rule with this role family; false when none."""
    flags: dict[str, bool] = {}
    for _, family, _, flag in sorted(rules, key=lambda r: r[0]):
        flags.setdefault(family, bool(flag))
    expr = None
    for family, flag in flags.items():
        expr = F.when(role == family, F.lit(flag)) if expr is None else expr.when(role == family, F.lit(flag))
    return F.coalesce(expr, F.lit(False)) if expr is not None else F.lit(False)


# Name words that suggest a cap-exempt employer (universities, hospitals, research bodies).
CAP_EXEMPT_NAME_PATTERN = (
    "(?i)(universit|college|institute|hospital|medical cent|health system|research|foundation)"
)
EDUCATION_SECTOR = "61"


def possibly_cap_exempt(name: Column, sector: Column) -> Column:
    """True on a name word or education sector; false when neither and the sector is known; else NULL."""
    return name.rlike(CAP_EXEMPT_NAME_PATTERN) | (sector == EDUCATION_SECTOR)
