"""Dates: decision-day parsing, fiscal years, spreadsheet serials, month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `yyyy-MM-dd` or `yyyy/MM/dd` (one separator throughout), alone or followed by a
# space or `T` and a valid `HH:mm:ss`.
DAY_TEXT = (
    r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)

# Decimal text with optional sign, fraction and exponent (a spreadsheet number).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Day zero of spreadsheet day serials.
SERIAL_EPOCH = "1899-12-30"

# 9999-12-31, the last day of the four-digit-year calendar.
_LAST_SERIAL_DAY = 2_958_465


def parse_day(text: Column) -> Column:
    """Calendar day of a date text; impossible days and other text give NULL."""
    day_part = F.replace(F.substring(text, 1, 10), F.lit("/"), F.lit("-"))
    return F.when(text.rlike(DAY_TEXT), day_part.try_cast("date"))


def fiscal_year(day: Column) -> Column:
    """October-to-September fiscal year: the calendar year, plus 1 from October."""
    return (F.year(day) + F.when(F.month(day) >= 10, 1).otherwise(0)).cast("int")


def serial_to_date_text(text: Column) -> Column:
    """A day serial becomes `yyyy-MM-dd 00:00:00` (1899-12-30 plus floor(n) days); other text stays."""
    n = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    days = F.when((F.floor(n) <= _LAST_SERIAL_DAY) & (n > -_LAST_SERIAL_DAY), F.floor(n).try_cast("int"))
    day = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days)
    return F.coalesce(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 00:00:00")), text)


def month_abbrev(day: Column) -> Column:
    """English three-letter month name (Jan to Dec)."""
    return F.date_format(day, "MMM")
