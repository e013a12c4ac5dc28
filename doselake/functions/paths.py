"""Extract metadata from source-relative paths of the form ``<date folder>/<line folder>/<file>``.

Every ``path`` argument is the name of a column that holds such paths.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    contains,
    get,
    length,
    lit,
    regexp_extract_all,
    rlike,
    size,
    split,
    split_part,
    substring,
    substring_index,
    translate,
    when,
)

from doselake.formats import KINDS, PRODUCTION, LogKind

# Characters 5 to 8 of a line folder's name hold the production line number.
LINE_NUMBER_START = 5
LINE_NUMBER_LENGTH = 4

# File system limit on the length of a single path segment.
MAX_NAME_BYTES = 255


def extract_date_dir(path: str = "file_path") -> Column:
    """Return the date folder, the first path segment."""
    return substring_index(path, "/", 1)


def folder(path: str = "file_path") -> Column:
    """Return the line folder, the second path segment."""
    return split_part(path, lit("/"), lit(2))


def extract_file_name(path: str = "file_path") -> Column:
    """Return the file name, the last path segment."""
    return substring_index(path, "/", -1)


def has_log_depth(path: str = "file_path") -> Column:
    """Return whether the path has exactly three segments."""
    return size(split(path, "/")) == 3


def is_hidden(path: str = "file_path") -> Column:
    """Return whether any segment starts with ``_`` or ``.``, as in-progress uploads do."""
    return rlike(path, lit(r"(?:\A|/)[_.]"))


def kind(path: str = "file_path") -> Column:
    """Return the name of the first log kind whose token appears in the path; null if none does."""
    return coalesce(*(when(contains(path, lit(k.path_token)), k.name) for k in KINDS))


def has_token(kinds: Sequence[LogKind], path: str = "file_path") -> Column:
    """Return whether the path contains the token of any of ``kinds``, as all their logs must."""
    return reduce(or_, (contains(path, lit(k.path_token)) for k in kinds), lit(False))


def is_in_line_folder(path: str = "file_path") -> Column:
    """Return whether the path has exactly three segments, none of them hidden."""
    return rlike(path, lit(r"\A(?:[^_./][^/]*+/){2}[^_./][^/]*+\z"))


def is_log(path: str = "file_path") -> Column:
    """Return whether the path is a log path. The file also needs at least one line to be a log."""
    return has_token(KINDS, path) & is_in_line_folder(path)


def extract_line_number(folder_name: Column) -> Column:
    """Extract the line number from a line folder's name; null if the name is too short."""
    digits = substring(folder_name, LINE_NUMBER_START, LINE_NUMBER_LENGTH)
    return when(length(digits) == LINE_NUMBER_LENGTH, digits)


def line_number(path: str = "file_path") -> Column:
    """Extract the production line number from the path's line folder."""
    return extract_line_number(folder(path))


def extract_doser(file_name: Column) -> Column:
    """Extract the doser ID from a production log's file name.

    The ID runs from the end of a token-length prefix to the first dot, and may be empty or
    non-numeric. Returns null if the name has no dot or its first dot is inside the prefix.
    """
    pattern = rf"\A[^.]{{{len(PRODUCTION.path_token)}}}([^.]*)\."
    return get(regexp_extract_all(file_name, lit(pattern)), 0)


def doser(path: str = "file_path") -> Column:
    """Extract the doser ID from a production log's path; null for other kinds."""
    return when(kind(path) == PRODUCTION.name, extract_doser(extract_file_name(path)))


def map_by_kind(
    kind_name: Column, get_value: Callable[[LogKind], Column | str | int]
) -> Column:
    """Map each row's ``kind_name`` to the result of ``get_value`` for the matching ``LogKind``."""
    return coalesce(*(when(kind_name == k.name, get_value(k)) for k in KINDS))


def build_report_name(path: str = "file_path") -> Column:
    """Build the file name of a log's quality report, without the timestamp."""
    suffix = map_by_kind(kind(path), lambda k: k.report_suffix)
    return concat_ws("_", translate(path, "/", "_"), suffix)
