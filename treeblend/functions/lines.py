"""Checks and parsing of landed text lines.

A landed line is a label and features separated by a tab (files ending in
``.tsv``) or a comma (all other files). Fields are trimmed of spaces and
carriage returns. A good line has exactly the expected number of fields and
every field is a finite decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# NaN and infinities in any case, with an optional sign.
NON_FINITE_PATTERN = r"^[+-]?(nan|inf|infinity)\z"
TRIM_CHARS = " \r"
LINE_WIDTH = 9

REASON_BLANK = "blank"
REASON_FIELD_COUNT = "field_count"
REASON_NOT_A_NUMBER = "not_a_number"
REASON_NOT_FINITE = "not_finite"


def delimiter_split(file_name: Column, value: Column) -> Column:
    """The raw fields of a line, split on tab for .tsv files and comma otherwise."""
    return F.when(file_name.endswith(".tsv"), F.split(value, "\t", -1)).otherwise(F.split(value, ",", -1))


def trimmed(col: Column) -> Column:
    return F.trim(col, F.lit(TRIM_CHARS))


def trimmed_fields(file_name: Column, value: Column) -> Column:
    return F.transform(delimiter_split(file_name, value), trimmed)


def _is_decimal(field: Column) -> Column:
    return field.rlike(DECIMAL_PATTERN)


def _is_non_finite_spelling(field: Column) -> Column:
    return F.lower(field).rlike(NON_FINITE_PATTERN)


def parsed_values(fields: Column) -> Column:
    """Fields as doubles when every one is a finite decimal number, else null."""
    as_double = F.transform(fields, lambda f: F.when(_is_decimal(f), f.try_cast("double")))
    ok = F.coalesce(
        F.forall(as_double, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf")))), F.lit(False)
    )
    return F.when(ok & (F.size(fields) > 0), as_double)


def bad_reason(value: Column, fields: Column, width: int = LINE_WIDTH) -> Column:
    """The first reason a line fails validation, or null for a good line.

    Order: blank, field_count, not_a_number (a field that is neither a decimal
    number nor a NaN/infinity spelling), not_finite (NaN, infinity, overflow).
    """
    not_number = F.exists(fields, lambda f: ~_is_decimal(f) & ~_is_non_finite_spelling(f))
    # Only decimals and spellings of NaN or infinity are left by then.
    not_finite = F.exists(fields, lambda f: ~F.coalesce(F.abs(f.try_cast("double")) < F.lit(float("inf")), F.lit(False)))
    return (
        F.when(trimmed(value) == "", F.lit(REASON_BLANK))
        .when(F.size(fields) != width, F.lit(REASON_FIELD_COUNT))
        .when(not_number, F.lit(REASON_NOT_A_NUMBER))
        .when(not_finite, F.lit(REASON_NOT_FINITE))
    )


def source_of(file_name: Column) -> Column:
    """The text between the first and second '/' of a landed file path."""
    return F.split(file_name, "/", -1)[1]


def business_date_of(file_name: Column) -> Column:
    """The YYYY/MM/DD date in the path after the source, or null when absent."""
    pattern = r"^[^/]*/[^/]*/([0-9]{4})/([0-9]{2})/([0-9]{2})/"
    text = F.concat_ws(
        "-",
        F.regexp_extract(file_name, pattern, 1),
        F.regexp_extract(file_name, pattern, 2),
        F.regexp_extract(file_name, pattern, 3),
    )
    return F.when(file_name.rlike(pattern), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
