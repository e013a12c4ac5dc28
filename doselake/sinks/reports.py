"""Text quality reports, stored as one ``<report name><stamp>`` folder of part files per log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from doselake import folders
from doselake.files import list_files, write_text_files
from doselake.formats import PRODUCTION, LogKind
from doselake.functions import paths
from doselake.sources.tree import scan_plain_text, with_line_numbers, with_line_sort_key

LINES_PER_PART = 1_000_000

# A report name concatenates three names and may exceed the folder name limit. If so, it is split
# into nested folders of this many characters, with a marker on both sides of each split.
CHARACTERS_PER_FOLDER = 60
FOLDER_SPLIT_MARKER = "+/+"


def _encode_report_folder(report_name: Column) -> Column:
    nested_path = regexp_replace(
        report_name,
        f"(?s).{{{CHARACTERS_PER_FOLDER}}}(?=.)",
        f"$0{FOLDER_SPLIT_MARKER}",
    )
    return when(
        octet_length(report_name) > paths.MAX_NAME_BYTES, nested_path
    ).otherwise(report_name)


def _decode_report_name(path_col: str) -> Column:
    """Extract the report name from a part file's path, or null if it has no parent folder."""
    decoded_path = replace(path_col, lit(FOLDER_SPLIT_MARKER), lit(""))
    return try_element_at(split(decoded_path, "/"), lit(-2))


def write_reports(
    report_lines_df: DataFrame,
    kind: LogKind,
    reports_dir: str,
    stamp: int,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write the reports for one log kind. Writing again with the same ``stamp`` is a no-op.

    A flat log's report is its total followed by two blank lines. A production log's report ends
    with its total; long reports are split into part files so no single task has to write them.
    """
    n_parts = ceil(col("n_report_lines") / lines_per_part)
    part_index = pmod(when(col("is_total"), -1).otherwise(xxhash64("message")), n_parts)
    line_suffix = "" if kind == PRODUCTION else "\n\n"
    report_subdir = _encode_report_folder(concat("report_name", lit(str(stamp))))
    parts_df = report_lines_df.select(
        format_string("%s/part-%05d", report_subdir, part_index).alias("file_path"),
        "is_total",
        concat("message", lit(line_suffix)).alias("line_text"),
    )
    folders.make_dirs(report_lines_df.sparkSession, reports_dir)
    write_text_files(parts_df, reports_dir, ["is_total", "line_text"])


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read reports recursively as ``report_name``, ``line_no`` and ``line_text``."""
    parts_df = scan_plain_text(spark, reports_dir).select(
        _decode_report_name("file_path").alias("file_path"),
        struct(col("file_path").alias("part"), "split").alias("split"),
        "line_text",
    )
    numbered_df = with_line_numbers(
        with_line_sort_key(parts_df.dropna(subset=["file_path"]))
    )
    return numbered_df.withColumnRenamed("file_path", "report_name")


def list_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Recursively list the ``report_name``, including its stamp, of each complete part file."""
    # There is one subfolder per report, too many to pass individually.
    parts_df = list_files(spark, reports_dir, within=[""]).where(
        paths.extract_file_name().startswith("part-")
    )
    return parts_df.select(_decode_report_name("file_path").alias("report_name"))
