"""Parse string cells into numbers, timestamps and codes. Invalid values become null."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    overlay,
    replace,
    rint,
    rlike,
    substring,
    translate,
    trim,
    try_divide,
    try_to_date,
    when,
)

from doselake.formats import DELIMITER

MEASUREMENT_TYPE = "decimal(12,3)"
TOTAL_TYPE = "decimal(22,3)"

_YEAR_PATTERN = r"(?:19[7-9]|20\d)\d"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d"
_DOTTED_DATE_PATTERN = r"\d\d\.\d\d\." + _YEAR_PATTERN
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d\d\d)?"


def _matches_fully(cell: Column | str, pattern: str) -> Column:
    return rlike(cell, lit(rf"\A *{pattern} *\z"))


def as_number(cell: Column | str) -> Column:
    """Parse a decimal with up to 9 integer and 3 fractional digits, separated by ``,`` or ``.``."""
    is_valid = _matches_fully(cell, "-?[0-9]{1,9}(?:[.,][0-9]{1,3})?")
    return when(is_valid, replace(cell, lit(","), lit(".")).try_cast(MEASUREMENT_TYPE))


def as_counter(cell: Column | str) -> Column:
    """Parse an unsigned integer of up to 18 digits."""
    return when(_matches_fully(cell, "[0-9]{1,18}"), trim(cell).try_cast("bigint"))


def as_time(cell: Column | str) -> Column:
    """Parse a UTC timestamp (1970-2099): ``yyyy-MM-dd`` or ``dd.MM.yyyy``, then ``HH:mm:ss[.SSS]``."""
    is_valid = _matches_fully(
        cell, f"(?:{_ISO_DATE_PATTERN}|{_DOTTED_DATE_PATTERN}) {_TIME_PATTERN}"
    )
    text = trim(cell)
    day = substring(text, 1, 2)
    month = substring(text, 4, 2)
    year = substring(text, 7, 4)
    reordered = overlay(text, concat_ws("-", year, month, day), 1)
    iso_text = when(text.contains("-"), text).otherwise(reordered)
    return when(is_valid, concat(iso_text, lit("Z")).try_cast("timestamp"))


def parse_date(text: Column | str) -> Column:
    """Parse a date (1970-2099) formatted exactly as ``yyyy-MM-dd``."""
    return when(rlike(text, lit(rf"\A{_ISO_DATE_PATTERN}\z")), try_to_date(text))


def as_code(cell: Column | str) -> Column:
    """Normalize a cell by trimming spaces and uppercasing ASCII letters; null if it is blank.

    Non-ASCII letters keep their case, so the result is locale-independent.
    """
    upper = translate(trim(cell), string.ascii_lowercase, string.ascii_uppercase)
    return when(trim(cell) != "", upper)


def is_same_value(left: Column | str, right: Column | str) -> Column:
    """Compare two cells as numbers (10,5 equals 10.50), falling back to their normalized codes.

    Returns null if either cell is null or blank.
    """
    return coalesce(
        as_number(left) == as_number(right), as_code(left) == as_code(right)
    )


def serialize_cells(columns: Sequence[str]) -> Column:
    """Serialize cells into one string that is equal for two rows only if all their cells are.

    Cells never contain a delimiter or a newline, so a newline is a safe null placeholder.
    """
    return array_join(array(*columns), DELIMITER, "\n")


def to_thousandths(column: str) -> Column:
    """Scale a numeric column to whole thousandths, for exact integer arithmetic."""
    return rint(col(column).cast("double") * 1000).cast("bigint")


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two numeric columns, returning the nearest double; null if the denominator is 0.

    Both are scaled to integers first, so that equal fractions always give the same double.
    """
    return try_divide(to_thousandths(numerator), to_thousandths(denominator))


def as_verdict(status: Column | str) -> Column:
    """Map a status to a rejection flag: true for NOK, false for OK and null for anything else."""
    code = as_code(status)
    return when(code == "OK", False).when(code == "NOK", True)
