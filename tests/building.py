"""Builders for small test tables and log directory trees. All data is synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from doselake.sources.tables import SCHEMAS

BASE_TIME = datetime(2024, 3, 4, tzinfo=UTC)

MALFUNCTION_HEADER = ";No;Time;Doser;Type;Text;User;"
CONFIG_HEADER = ";No;Time;Doser;Part;Param;Old;New;User;Comment;"
PROGRAM_HEADER = "Program number;SV;AV;St;Time;"
SEAM_HEADER = "Seam number;St;SV;AV;MaxS;MaxA;MinS;MinA;"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(seconds: float = 0, days: int = 0) -> datetime:
    """Return the UTC timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(days=days, seconds=seconds)


def make_naive_timestamp(seconds: float) -> datetime:
    """Return ``make_timestamp`` as a naive datetime, as it appears in collected results."""
    return make_timestamp(seconds).replace(tzinfo=None)


def make_cell_timestamp(seconds: float = 0, days: int = 0) -> str:
    """Return ``make_timestamp`` as a string in the controller's log format."""
    return make_timestamp(seconds, days).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def seam(**cells) -> tuple:
    """Build a seam history row. Defaults to an OK seam; ``cells`` overrides fields."""
    defaults = {
        **{"line": "0001", "doser": "1", "program": "7", "program_set": "10"},
        **{
            "program_actual": "10",
            "program_status": "OK",
            "time": make_cell_timestamp(),
        },
        **{"seam": "1", "status": "OK", "set": "10", "actual": "10"},
        **{
            "upper": "200",
            "peak": "170",
            "lower": "20",
            "lowest": "28",
            "loaded_at": BASE_TIME,
        },
    }
    return _make_row(defaults, cells)


def message(**cells) -> tuple:
    """Build a malfunction history row. Defaults to a fault; ``cells`` overrides fields."""
    defaults = {
        **{
            "line": "0001",
            "number": "1",
            "time": make_cell_timestamp(),
            "doser": "1",
            "type": "Fault",
        },
        **{"text": "Nozzle blocked", "user": "system", "loaded_at": BASE_TIME},
    }
    return _make_row(defaults, cells)


def change(**cells) -> tuple:
    """Build a config history row. Defaults to a pump speed change; ``cells`` overrides fields."""
    defaults = {
        **{
            "line": "0001",
            "number": "1",
            "time": make_cell_timestamp(),
            "doser": "1",
            "part": "Pump",
        },
        **{
            "parameter": "Speed",
            "old": "10",
            "new": "11",
            "user": "op1",
            "comment": None,
        },
        "loaded_at": BASE_TIME,
    }
    return _make_row(defaults, cells)


def _make_row(defaults: dict, cells: dict) -> tuple:
    assert cells.keys() <= defaults.keys()
    values = (defaults | cells).values()
    formatted = (f"{v:.3f}" if isinstance(v, float) else v for v in values)
    return tuple(str(v) if isinstance(v, int) else v for v in formatted)


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or a DDL string with primitive types."""
    columns = (column.split() for column in SCHEMAS.get(schema, schema).split(", "))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows; see ``arrow_table`` for the ``schema`` format."""
    return spark.createDataFrame(arrow_table(rows, schema))


def make_landing_line_rows(tree: Mapping[str, list[str]]) -> list[tuple]:
    """Build ``landing_lines`` rows from a mapping of file paths to lines."""
    return [
        (path, line_no, text)
        for path, lines in tree.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_lines_df(spark: SparkSession, tree: Mapping[str, list[str]]) -> DataFrame:
    """Build the input DataFrame for the log operators from a mapping of file paths to lines."""
    return make_df(
        spark,
        make_landing_line_rows(tree),
        "file_path string, place bigint, line_text string",
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables as Parquet to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_tree(root: Path | str, tree: Mapping[str, list[str]]) -> None:
    """Write files under ``root`` from a mapping of relative paths to lines."""
    for path, lines in tree.items():
        target = Path(root, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read_tree(root: Path | str) -> dict[str, list[str]]:
    """Return the lines of every non-hidden file under ``root``, keyed by relative path."""
    files = {
        path.relative_to(root): path for path in Path(root).rglob("*") if path.is_file()
    }
    return {
        str(relative_path): path.read_text(encoding="utf-8").split("\n")[:-1]
        for relative_path, path in sorted(files.items())
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }
