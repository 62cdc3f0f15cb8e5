"""Raw petition export lines to bronze petition columns.

Lines are parsed with Spark's CSV parser (``from_csv``: double-quoted fields,
doubled quotes inside them), and fields are bound to the nine required
headers by name per file, so reordered or extra columns cannot shift values.
Files that lack a required header produce no rows; they are reported instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visaledger.schemas import PETITION_HEADERS

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000", "emptyValue": ""}


def _field_count(csv_headers: DataFrame) -> int:
    widest = csv_headers.select(F.max(F.size(F.split("header", ",")))).first()[0]
    return int(widest or 1)


def _parse(line: Column, width: int) -> Column:
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, _CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def header_fields(csv_headers: DataFrame) -> DataFrame:
    """Each export's header names, trimmed of spaces, in file order."""
    width = _field_count(csv_headers)
    return csv_headers.select(
        "source_file", F.transform(_parse(F.col("header"), width), lambda h: F.trim(h)).alias("names")
    )


def header_problems(csv_headers: DataFrame) -> DataFrame:
    """Exports lacking required headers, with the missing ones named."""
    names = header_fields(csv_headers)
    missing = F.filter(
        F.array(*[F.lit(h) for h, _ in PETITION_HEADERS]),
        lambda h: ~F.coalesce(F.array_contains(F.col("names"), h), F.lit(False)),
    )
    return names.select("source_file", missing.alias("missing")).where(F.size("missing") > 0)


def read_petition_csv(lines: DataFrame, csv_headers: DataFrame) -> DataFrame:
    """One row per record of every export that has all nine required headers.

    Values are trimmed of spaces and empty becomes NULL, except measure_value,
    which only loses its thousands separators (an empty field is NULL).
    """
    width = _field_count(csv_headers)
    names = header_fields(csv_headers)
    complete = names.join(header_problems(csv_headers).select("source_file"), "source_file", "left_anti")
    records = lines.join(complete, "source_file").select(
        "source_file", "line_number", "names", _parse(F.col("line"), width).alias("values")
    )
    out = []
    for header, column in PETITION_HEADERS:
        value = F.try_element_at(F.col("values"), F.array_position(F.col("names"), header).cast("int"))
        if column == "measure_value":
            cleaned = F.nullif(F.replace(value, F.lit(","), F.lit("")), F.lit(""))
        else:
            cleaned = F.nullif(F.trim(value), F.lit(""))
        out.append(cleaned.alias(column))
    return records.select("source_file", "line_number", *out)
