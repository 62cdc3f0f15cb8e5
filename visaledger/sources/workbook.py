"""Decoded workbook rows to bronze filing columns.

A workbook release arrives as rows of cell texts (in the order of the file's
header row) plus one header row per file. Columns are bound by header name
per file, so reordered, missing or extra columns are all handled by the same
projection; personal and unknown columns never leave it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visaledger.functions.dates import serial_to_date_text
from visaledger.functions.numbers import canonical_number_texts
from visaledger.schemas import DATE_COLUMNS, FILING_COLUMNS, NUMBER_COLUMNS


def allow_list_projection(sheet_rows: DataFrame, sheet_headers: DataFrame,
                          columns: Sequence[str] = FILING_COLUMNS) -> DataFrame:
    """Project each data row onto the allow-listed columns, by exact upper-case header name.

    A column whose header is absent, or a row with fewer cells, gives NULL; an
    empty cell becomes NULL; nothing is trimmed. The header table holds one
    row per file, so the join is small on its build side, and a column's place
    is looked up once per file.
    """
    found = [F.array_position("headers", name.upper()) for name in columns]
    places = sheet_headers.select("source_file", *(F.when(at > 0, at.cast("int")).alias(f"_at{i}") for i, at in enumerate(found)))
    rows = sheet_rows.join(places, "source_file")
    cells = (F.try_element_at("cells", F.col(f"_at{i}")) for i in range(len(columns)))
    return rows.select("source_file", "row_number", *(F.nullif(cell, F.lit("")).alias(c) for c, cell in zip(columns, cells)))


def serial_dates_to_text(projected: DataFrame) -> DataFrame:
    """The five date columns with day serials turned into date text."""
    return projected.select(
        "source_file", "row_number", *[serial_to_date_text(F.col(c)).alias(c) for c in DATE_COLUMNS]
    )


def _with_numbers(projected: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The rows with their canonical numbers in one array, and where each number column is found in it."""
    rows = projected.withColumn("_numbers", canonical_number_texts(F.array(*NUMBER_COLUMNS)))
    return rows, {c: F.get("_numbers", F.lit(i)) for i, c in enumerate(NUMBER_COLUMNS)}


def canonical_numbers(projected: DataFrame) -> DataFrame:
    """The eleven number columns in canonical number text."""
    rows, numbers = _with_numbers(projected)
    return rows.select("source_file", "row_number", *(number.alias(c) for c, number in numbers.items()))


def bronze_payload(projected: DataFrame) -> DataFrame:
    """Allow-listed rows with canonical dates and numbers, keeping source_file and row_number."""
    rows, made = _with_numbers(projected)
    made |= {c: serial_to_date_text(F.col(c)) for c in DATE_COLUMNS}
    return rows.select("source_file", "row_number", *(made.get(c, F.col(c)).alias(c) for c in FILING_COLUMNS))
