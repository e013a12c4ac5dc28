"""Typed views with readable field names over the all-string tables.

The tables have no primary keys and contain duplicates from reruns, so most reports use *records*:
the distinct rows, regardless of load time. An amended row counts as a separate record.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    struct,
    substring_index,
    trim,
)

from doselake.formats import CONFIG, MALFUNCTION, PRODUCTION, PROGRAM_CELLS
from doselake.functions.cells import (
    as_code,
    as_number,
    as_time,
    as_verdict,
    serialize_cells,
    safe_ratio,
)
from doselake.functions.times import to_utc_date
from doselake.operators.parts import (
    PARTITION_COLUMN,
    aggregate_by_partition,
    skew_split_keys,
)

DOSER_KEY = ("line_number", "doser")
POSITION_KEY = (*DOSER_KEY, "program", "seam")
SETTING_KEY = (*DOSER_KEY, "component", "parameter")

VOLUME_FIELDS = ("set_volume", "actual_volume")
PRESSURE_FIELDS = ("upper_limit", "peak_pressure", "lower_limit", "lowest_pressure")

# The type codes of controller messages.
INFO = "INFO"
WARNING = "WARNING"
FAULT = "FAULT"

FieldParser = Callable[..., Column]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TypedView:
    """A mapping from a table's string columns to typed fields.

    Attributes:
        cells: The string columns that form the deduplication key.
        fields: The parser and source columns of each field.
        together: Partition keys for a large table with few duplicates: columns that adjacent rows
            share. Rows are repartitioned by these into tasks of bounded size before deduplication.
    """

    cells: tuple[str, ...]
    fields: Mapping[str, tuple[FieldParser, *tuple[str, ...]]]
    together: tuple[str, ...] = ()

    def cell_of(self, name: str) -> str:
        """Return the name of a field's source column."""
        return self.fields[name][1]

    def field(self, name: str) -> Column:
        """Return the parsed field, or the table column of that name if there is no such field."""
        parser, *columns = self._definition(name)
        return parser(*columns).alias(name)

    def _definition(self, name: str) -> tuple:
        return self.fields.get(name, (col, name))

    def rows(
        self, table: DataFrame, need: Sequence[str] = (), keep: Sequence[str] = ()
    ) -> DataFrame:
        """Select ``line_number`` and the named fields, dropping rows with a null ``need`` field."""
        fields = map(self.field, dict.fromkeys(["line_number", *need, *keep]))
        # Catalyst inlines a projected expression into every filter on it and pushes the filter down.
        # The generator blocks that pushdown, so each cell is parsed exactly once.
        parsed = inline(array(struct(*fields)))
        typed = (
            table.select(parsed, PARTITION_COLUMN)
            if PARTITION_COLUMN in table.columns
            else table.select(parsed)
        )
        return typed.dropna(subset=list(need)) if need else typed

    def narrowed(
        self, table: DataFrame, need: Sequence[str] = (), keep: Sequence[str] = ()
    ) -> DataFrame:
        """Select the named fields' source columns and serialize all other cells into one column.

        This deduplicates identically, with far fewer bytes to hash and shuffle. Rows with a null
        source column for a ``need`` field are filtered out in the scan.
        """
        for name in need:
            table = table.where(isnotnull(self.cell_of(name)))
        source_columns = {
            c
            for name in ["line_number", *need, *keep]
            for c in self._definition(name)[1:]
        }
        other_cells = serialize_cells(
            [cell for cell in self.cells if cell not in source_columns]
        ).alias("other_cells")
        return table.select(
            *(cell for cell in self.cells if cell in source_columns), other_cells
        )

    def records(
        self,
        table: DataFrame,
        need: Sequence[str] = (),
        keep: Sequence[str] = (),
        near: Sequence[str] = (),
    ) -> DataFrame:
        """Like ``rows``, but deduplicate the source rows first.

        In a large table, records with equal ``near`` fields are co-located in a few tasks. A later
        aggregation by those fields then holds only its own groups per task, not part of every group.
        """
        projected = self.narrowed(table, need, [*keep, *near, *self.together])
        if not self.together:
            return self.rows(projected.distinct(), need, keep)
        return self.rows(self._distinct(projected, near), need, keep)

    def records_by(
        self, table: DataFrame, partition_field: str, keep: Sequence[str]
    ) -> DataFrame:
        """Return the records range-partitioned by ``partition_field``.

        Each value spans as few tasks as possible, so the deduplication shuffle also prepares the
        data for writing a table partitioned by that field.
        """
        projected = self.narrowed(table, keep=[partition_field, *keep, *self.together])
        keyed = projected.withColumn(partition_field, self.field(partition_field))
        return self.rows(self._distinct(keyed, ranges=[partition_field]), keep=keep)

    def summaries(
        self,
        table: DataFrame,
        need: Sequence[str],
        near: Sequence[str],
        aggregate: Transform,
    ) -> DataFrame:
        """Deduplicate and apply ``aggregate`` in the same tasks, avoiding a second shuffle.

        ``aggregate`` must group by ``PARTITION_COLUMN``. Records with equal ``near`` fields are
        aggregated together, except for large groups, which yield several partial aggregates.
        """
        projected = self.narrowed(table, need, [*near, *self.together])
        return self._distinct(
            projected, near, then=lambda df: aggregate(self.rows(df, need))
        )

    def _distinct(
        self,
        projected: DataFrame,
        near: Sequence[str] = (),
        ranges: Sequence[str] = (),
        then: Transform = lambda df: df,
    ) -> DataFrame:
        keys = self.together or projected.columns
        if near:
            keys = skew_split_keys(projected, [*map(self.field, near)], keys)
        return aggregate_by_partition(
            projected, keys, lambda df: then(df.distinct()), ranges, projected.columns
        )


def _parse_date(cell: str) -> Column:
    return to_utc_date(as_time(cell))


def _date_text(cell: str) -> Column:
    """Extract the raw date string, which is much cheaper than parsing the date."""
    return substring_index(trim(cell), " ", 1)


def _tiebreak_key(message_number: str, *later_cells: str) -> Column:
    """Build a sort key for equal timestamps: the message number, then the cells as strings."""
    return struct(
        as_number(message_number).alias("number"), message_number, *later_cells
    )


_RUN_COLUMNS = PRODUCTION.columns[: len(DOSER_KEY) + PROGRAM_CELLS]

# A run is one execution of a program; the seam table repeats its cells for each of its seams.
RUNS_VIEW = TypedView(
    cells=_RUN_COLUMNS,
    fields={
        "line_number": (col, "prod_line_number"),
        "doser": (col, "prod_doser_id"),
        "program": (col, "prod_seam_progm_num"),
        "program_set_volume": (as_number, "prod_seam_progm_sp_vol"),
        "program_actual_volume": (as_number, "prod_seam_progm_act_vol"),
        "program_status": (as_code, "prod_seam_progm_stat"),
        "run_rejected": (as_verdict, "prod_seam_progm_stat"),
        "run_time": (as_time, "prod_seam_dt"),
        "run_date": (_parse_date, "prod_seam_dt"),
        "date_text": (_date_text, "prod_seam_dt"),
    },
)

SEAMS_VIEW = TypedView(
    cells=PRODUCTION.columns,
    fields={
        **RUNS_VIEW.fields,
        "seam": (col, "prod_seam_num"),
        "seam_status": (as_code, "prod_seam_stat"),
        "rejected": (as_verdict, "prod_seam_stat"),
        "set_volume": (as_number, "prod_seam_sp_vol"),
        "actual_volume": (as_number, "prod_seam_act_vol"),
        "upper_limit": (as_number, "prod_seam_presu_max_sp"),
        "peak_pressure": (as_number, "prod_seam_presu_max_act"),
        "lower_limit": (as_number, "prod_seam_presu_min_sp"),
        "lowest_pressure": (as_number, "prod_seam_presu_min_act"),
    },
    together=("prod_line_number", "prod_doser_id", "prod_seam_dt"),
)

# Run timestamps per doser. The same instant can appear once per distinct string representation.
RUN_TIMES_VIEW = TypedView(
    cells=("prod_line_number", "prod_doser_id", "prod_seam_dt"),
    fields={name: RUNS_VIEW.fields[name] for name in (*DOSER_KEY, "run_time")},
)

MESSAGES_VIEW = TypedView(
    cells=MALFUNCTION.columns,
    fields={
        "line_number": (col, "prod_doser_line_number"),
        "message_number": (col, "prod_doser_malf_mesg_num"),
        "tiebreak": (_tiebreak_key, *MALFUNCTION.columns[1:]),
        "logged_at": (as_time, "prod_doser_malf_dt"),
        "doser": (col, "prod_doser_number"),
        "type": (as_code, "prod_doser_malf_mesg_typ"),
        "text": (col, "prod_doser_malf_mesg_txt"),
        "message": (as_code, "prod_doser_malf_mesg_txt"),
        "user_name": (as_code, "prod_doser_malf_usr"),
    },
)

CHANGES_VIEW = TypedView(
    cells=CONFIG.columns,
    fields={
        "line_number": (col, "prod_doser_line_number"),
        "message_number": (col, "prod_doser_mesg_num"),
        "tiebreak": (_tiebreak_key, *CONFIG.columns[1:]),
        "changed_at": (as_time, "prod_doser_config_dt"),
        "doser": (col, "prod_doser_number"),
        "component": (col, "prod_doser_part"),
        "parameter": (col, "prod_doser_paramt_type"),
        "old_value": (col, "prod_doser_org_val"),
        "new_value": (col, "prod_doser_mod_val"),
        "changed_by": (col, "prod_doser_user"),
        "user_name": (as_code, "prod_doser_user"),
    },
)


def get_fault_records(message_rows: DataFrame) -> DataFrame:
    """Return the doser and ``logged_at`` of each fault record where both are non-null."""
    faults = message_rows.where(MESSAGES_VIEW.field("type") == FAULT)
    return MESSAGES_VIEW.records(faults, need=["doser", "logged_at"])


def filter_alarms(message_rows: DataFrame) -> DataFrame:
    """Filter the malfunction table to warnings and faults."""
    return message_rows.where(MESSAGES_VIEW.field("type").isin(WARNING, FAULT))


def compute_volume_ratios(
    seam_rows: DataFrame, need: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return seam records with a positive set volume, adding ``ratio`` (actual / set volume)."""
    seams = SEAMS_VIEW.records(seam_rows, [*need, *VOLUME_FIELDS], keep).where(
        col("set_volume") > 0
    )
    return seams.withColumn("ratio", safe_ratio("actual_volume", "set_volume"))
