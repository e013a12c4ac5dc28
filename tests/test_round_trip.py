"""Property-based test that records rendered as logs in any layout parse back to the same rows."""

from dataclasses import dataclass, field

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from doselake.formats import (
    FLAT_KINDS,
    KINDS,
    PRODUCTION,
    PROGRAM_CELLS,
    SEAM_CELLS,
    LogKind,
)
from doselake.operators.logs import LogSet
from doselake.operators.quality import Inspection
from tests.building import PROGRAM_HEADER, SEAM_HEADER, make_lines_df
from tests.comparing import assert_rows_equal


@dataclass
class RenderedLog:
    """A synthetic log with its expected rows and expected number of empty blocks."""

    kind: LogKind
    lines: list[str]
    rows: list[tuple] = field(default_factory=list)
    n_empty: int = 0

    def add(self, block: list[str], row_prefix: list[str] | None) -> None:
        """Append a block to the last line and, unless ``row_prefix`` is None, record it as a row or as empty."""
        self.lines[-1] += "".join(f"{cell};" for cell in block)
        if row_prefix is not None and any(block):
            self.rows.append((*row_prefix, *block))
        elif row_prefix is not None:
            self.n_empty += 1


def block_strategy(size: int) -> st.SearchStrategy:
    cells = st.sampled_from(["", " ", "7", "1,5", '"', "\t", "ü", "Seam number"])
    return st.just([""] * size) | st.lists(cells, min_size=size, max_size=size)


@st.composite
def flat_logs(draw) -> RenderedLog:
    kind = draw(st.sampled_from(FLAT_KINDS))
    block_size = len(kind.columns) - 1
    log = RenderedLog(kind, [(";" + "label;" * block_size) * draw(st.integers(1, 3))])
    for blocks in draw(
        st.lists(st.lists(block_strategy(block_size), max_size=4), max_size=3)
    ):
        log.lines.append("")
        for block in blocks:
            log.add([""], None)
            log.add(block, ["0001"])
    return log


@st.composite
def production_logs(draw) -> RenderedLog:
    layout = draw(st.lists(st.integers(0, 3), min_size=1, max_size=3))
    log = RenderedLog(
        PRODUCTION, ["".join(PROGRAM_HEADER + SEAM_HEADER * n for n in layout)]
    )
    for _ in range(draw(st.integers(0, 3))):
        log.lines.append("")
        for n_seams in layout:
            program = draw(block_strategy(PROGRAM_CELLS))
            log.add(program, None if any(program) else [])
            for _ in range(n_seams):
                log.add(
                    draw(block_strategy(SEAM_CELLS)),
                    ["0001", "1", *program] if any(program) else None,
                )
    return log


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(flat_logs() | production_logs(), min_size=20, max_size=20))
def test_records_round_trip_and_empty_blocks_are_counted(spark, logs):
    logs_by_path = {
        f"d/Line0001/{log.kind.path_token}1.{n}": log for n, log in enumerate(logs)
    }
    lines_df = make_lines_df(
        spark, {path: log.lines for path, log in logs_by_path.items()}
    )
    inspection = Inspection.of(LogSet.read(lines_df))
    counts_df = inspection.outcomes().select("file_path", "n_rows", "n_empty")
    assert_rows_equal(
        counts_df,
        ((path, len(log.rows), log.n_empty) for path, log in logs_by_path.items()),
    )
    for kind in KINDS:
        expected = (row for log in logs if log.kind == kind for row in log.rows)
        assert_rows_equal(inspection.sound_logs().rows(kind), expected)
