"""Numbers: wage annualisation, plausibility and canonical number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visaledger.functions.dates import DECIMAL_TEXT

# Pay periods per year for each wage unit (units match exactly, case-sensitive).
PERIODS_PER_YEAR: tuple[tuple[str, int], ...] = (
    ("Year", 1), ("Month", 12), ("Bi-Weekly", 26), ("Week", 52), ("Hour", 2080),
)

# Plausible annual wage range, inclusive.
MIN_ANNUAL_WAGE = 15_000.0
MAX_ANNUAL_WAGE = 1_000_000.0


def annualize(rate: Column, unit: Column) -> Column:
    """Annual amount of a pay rate; an unknown unit (or `year`) gives NULL."""
    factor = None
    for name, periods in PERIODS_PER_YEAR:
        factor = (F.when(unit == name, F.lit(periods)) if factor is None
                  else factor.when(unit == name, F.lit(periods)))
    return rate * factor


def is_wage_valid(annual: Column, low: float = MIN_ANNUAL_WAGE,
                  high: float = MAX_ANNUAL_WAGE) -> Column:
    """Annual wage within [low, high]; NULL counts as invalid. Rows are flagged, never dropped."""
    return F.coalesce(annual.between(low, high), F.lit(False))


def canonical_number_texts(texts: Column) -> Column:
    """One canonical text per number of an array, so that re-reading a release gives identical bronze.

    Whole values below 1e15 in magnitude print as integer digits (`85000.0` and
    `1.2e5` give `85000` and `120000`); other numbers print as the shortest
    decimal text that reads back as the same double (`88753.600000000006` gives
    `88753.6`), in positional notation. Non-numeric text is unchanged.

    Each step names its value for the next, which keeps many columns within one generated stage.
    """
    read = F.transform(texts, lambda t: F.struct(t.alias("text"), F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")).alias("x")))
    shown = F.transform(read, lambda r: F.struct(r.text.alias("text"), r.x.alias("x"), F.abs(r.x).cast("string").alias("shown")))

    def canonical(r: Column) -> Column:
        other = F.concat(F.when(r.x < 0, "-").otherwise(""), _positional(r.shown))
        return F.when(r.x.isNull() | (F.abs(r.x) == float("inf")), r.text) \
            .when((r.x == F.floor(r.x)) & (F.abs(r.x) < 1e15), r.x.cast("long").cast("string")).otherwise(other)

    return F.transform(shown, canonical)


def canonical_number_text(text: Column) -> Column:
    """The canonical text of a single number."""
    return F.get(canonical_number_texts(F.array(text)), F.lit(0))


def _positional(shown: Column) -> Column:
    """Text of a positive double such as `1.25E-7`, written without an exponent and with the same digits."""
    digits = F.regexp_replace(F.substring_index(shown, "E", 1), r"\.0$|\.", "")
    exponent = F.regexp_extract(shown, r"E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    before = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    after = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(before, F.when(after != "", F.concat(F.lit("."), after)).otherwise(""))
    return F.when(exponent.isNull(), shown).when(exponent < 0, small).otherwise(large)


def rounded_ratio(numerator: Column, denominator: Column, places: int, scale: int = 1) -> Column:
    """scale x numerator / denominator rounded half away from zero to `places` decimals.

    Integer arithmetic only, so a quotient that sits exactly on a rounding
    boundary rounds the same way on every engine. NULL when the denominator is
    NULL or not positive.
    """
    unit = 10 ** places * scale
    num = numerator.cast("long")
    den = denominator.cast("long")
    magnitude = F.call_function("div", F.abs(num) * (2 * unit) + den, den * 2)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed / F.lit(float(10 ** places)))


def round_whole(value: Column) -> Column:
    """Round half away from zero to whole units (NULL stays NULL)."""
    return F.round(value, 0)
