"""Split log lines into cells and derive their layout from the header."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    rlike,
    rtrim,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from doselake.formats import DELIMITER, PROGRAM_CELLS, SEAM_CELLS


def cells_of(line: Column | str) -> Column:
    """Split a line into delimiter-terminated cells, dropping any text after the last delimiter."""
    parts = split(line, DELIMITER)
    return F.slice(parts, 1, F.size(parts) - 1)


def get_trailing_text(line: Column | str) -> Column:
    """Return the text after the last delimiter, which is not part of any cell."""
    return substring_index(line, DELIMITER, -1)


def slice_block(cells: Column | str, position: Column, size: Column | int) -> Column:
    """Return ``size`` cells from the zero-based ``position``, or fewer if the line ends first."""
    return F.slice(cells, position + 1, size)


def is_non_empty(block: Column | str) -> Column:
    """Return whether any cell of the block is non-empty. Whitespace counts as content."""
    return array_join(block, "") != ""


def join_cells(block: Column | str) -> Column:
    """Join the cells of a block with the delimiter."""
    return array_join(block, DELIMITER)


def parse_header_labels(header: Column | str) -> Column:
    """Split a header into labels, dropping trailing empty ones."""
    return split(rtrim(header, lit(DELIMITER)), DELIMITER)


def group_width(header: Column | str) -> Column:
    """Return the cells per group of a flat log: the label count before the second group's spacer.

    The spacer is an empty label. Returns null if the header contains only delimiters.
    """
    first_group = substring_index(header, DELIMITER * 2, 1)
    return when(
        ~rlike(header, lit(rf"\A{DELIMITER}+\z")),
        F.size(parse_header_labels(first_group)),
    )


def find_label_positions(labels: Column | str, label: str) -> Column:
    """Return the zero-based positions of the labels that equal ``label``."""
    return array_compact(transform(labels, lambda text, i: when(text == label, i)))


def build_program_layout(
    program_positions: Column | str, seam_positions: Column | str, n_labels: Column
) -> Column:
    """Build one struct per program, with its ``position`` and the positions of its ``seams``.

    Each seam is assigned to the preceding program. The last header label is never assigned.
    """

    def build_program(start: Column, index: Column) -> Column:
        end = coalesce(get(program_positions, index + 1), n_labels - 1)
        program_seams = F.filter(
            seam_positions, lambda seam: (seam > start) & (seam < end)
        )
        return struct(start.alias("position"), program_seams.alias("seams"))

    return transform(program_positions, build_program)


def count_unmapped_labels(labels: str, programs: str) -> Column:
    """Count the non-empty labels that fall outside every program block and assigned seam block."""

    def expand_blocks(starts: Column, size: int) -> Column:
        return flatten(
            transform(starts, lambda start: sequence(start, start + size - 1))
        )

    label_positions = array_compact(
        transform(labels, lambda text, i: when(text != "", i))
    )
    mapped_positions = concat(
        expand_blocks(col(programs)["position"], PROGRAM_CELLS),
        expand_blocks(flatten(col(programs)["seams"]), SEAM_CELLS),
    )
    return array_size(array_except(label_positions, mapped_positions))
