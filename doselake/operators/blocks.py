"""Transformations that parse text lines into table rows: headers, layouts, cells, blocks, records.

Input lines have ``file_path``, ``line_text`` and ``place``, a sort key for the line order within a
file. A *block* is a contiguous range of cells: a group in a flat log, or a program or seam in a
production log. Per-line transformations use generators rather than higher-order functions so that
they compile into a single whole-stage codegen stage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    get,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    size,
    when,
)

from doselake.formats import (
    PRODUCTION,
    PROGRAM_CELLS,
    PROGRAM_LABEL,
    SEAM_CELLS,
    SEAM_LABEL,
    LogKind,
)
from doselake.functions import layout, paths


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, even if blank. ``place`` must be a line number."""
    return lines.where(col("place") == 1).select(
        "file_path", col("line_text").alias("header")
    )


def with_source_columns(files: DataFrame) -> DataFrame:
    """Add ``kind``, ``line_number`` and ``doser``, parsed from ``file_path``."""
    return files.withColumns(
        {
            "kind": paths.kind(),
            "line_number": paths.line_number(),
            "doser": paths.doser(),
        }
    )


def with_layout(headers: DataFrame) -> DataFrame:
    """Add layout columns derived from each log's ``header`` and ``kind``.

    Flat logs get ``width``. Production logs get ``program_positions``, ``seam_positions`` and
    ``programs``, which maps each program to its seams. ``n_stray_labels`` counts the header labels
    outside those blocks.
    """
    is_production = col("kind") == PRODUCTION.name
    program_layout = layout.build_program_layout(
        "program_positions", "seam_positions", size("labels")
    )
    return (
        headers.withColumn("width", when(~is_production, layout.group_width("header")))
        .withColumn("labels", when(is_production, layout.parse_header_labels("header")))
        .withColumn(
            "program_positions", layout.find_label_positions("labels", PROGRAM_LABEL)
        )
        .withColumn("seam_positions", layout.find_label_positions("labels", SEAM_LABEL))
        .withColumn("programs", program_layout)
        .withColumn(
            "n_stray_labels", layout.count_unmapped_labels("labels", "programs")
        )
        .drop("labels")
    )


def with_header_digest(headers: DataFrame) -> DataFrame:
    """Replace ``header``, which is often kilobytes long, with its byte length and SHA-256."""
    digest_columns = {
        "header_bytes": octet_length("header"),
        "header_digest": sha2("header", 256),
    }
    return headers.withColumns(digest_columns).drop("header")


def is_header() -> Column:
    """Check whether a line equals its file's header. Only lines of the same length are hashed."""
    same_length = octet_length("line_text") == col("header_bytes")
    same_digest = sha2("line_text", 256) == col("header_digest")
    return same_length & same_digest


def with_cells(lines: DataFrame) -> DataFrame:
    """Split each line into a ``cells`` array column."""
    return lines.withColumn("cells", layout.cells_of("line_text"))


def explode_groups(lines: DataFrame, keep_bare: bool = False) -> DataFrame:
    """Explode lines into one row per complete group of ``width`` cells.

    Adds ``position``, ``group`` and ``is_filled``. The group count comes from the line, not the
    header. With ``keep_bare``, a line with no groups is kept as one row with a null position.
    """
    explode = explode_outer if keep_bare else F.explode
    max_start = size("cells") - col("width")
    starts = when(max_start >= 0, sequence(lit(0), max_start, col("width")))
    return (
        lines.withColumn("position", explode(starts))
        .withColumn("group", layout.slice_block("cells", col("position"), col("width")))
        .withColumn("is_filled", layout.is_non_empty("group"))
    )


def explode_program_slots(lines: DataFrame, keep_bare: bool = False) -> DataFrame:
    """Explode lines into one row per program in the layout.

    Adds ``program_slot``, ``program`` and ``program_filled``. A program past the end of the line is
    empty. With ``keep_bare``, a line whose layout has no programs is kept with a null slot.
    """
    explode = posexplode_outer if keep_bare else posexplode
    return (
        lines.select("*", explode("programs").alias("program_slot", "owner"))
        .withColumn("program_slot", col("program_slot") + 1)
        .withColumn(
            "program", layout.slice_block("cells", col("owner.position"), PROGRAM_CELLS)
        )
        .withColumn("program_filled", layout.is_non_empty("program"))
    )


def explode_seam_slots(programs: DataFrame, keep_bare: bool = False) -> DataFrame:
    """Explode non-empty programs into one row per seam.

    Adds ``seam_slot``, ``position``, ``seam`` and ``is_filled``. With ``keep_bare``, a program that
    is empty or has no seams is kept as one row with a null slot.
    """
    explode = posexplode_outer if keep_bare else posexplode
    seam_positions = when(col("program_filled"), col("owner.seams"))
    return (
        programs.select("*", explode(seam_positions).alias("seam_slot", "position"))
        .withColumn("seam_slot", col("seam_slot") + 1)
        .withColumn("seam", layout.slice_block("cells", col("position"), SEAM_CELLS))
        .withColumn("is_filled", layout.is_non_empty("seam"))
    )


def has_wrong_width() -> Column:
    """Check whether a flat log's group width differs from its table's column count."""
    return col("width") != paths.map_by_kind(
        col("kind"), lambda kind: len(kind.columns)
    )


def is_truncated_seam() -> Column:
    """Check whether a non-empty seam is missing trailing cells."""
    return (size("cells") < col("position") + SEAM_CELLS) & col("is_filled")


def group_record() -> Column:
    """Build a record from a group, prepending the line number to the text of its spacer cell."""
    first_cell = concat("line_number", get("group", 0))
    return concat(array(first_cell), F.slice("group", 2, col("width")))


def seam_record() -> Column:
    """Build a record from the line number, doser, program cells and seam cells."""
    return concat(array("line_number", "doser"), "program", "seam")


def bind_columns(
    records: DataFrame, kind: LogKind, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Map each ``record`` array to the table columns of ``kind`` by position."""
    cells = (
        get("record", index).alias(name) for index, name in enumerate(kind.columns)
    )
    return records.select(*cells, *passthrough_columns)
