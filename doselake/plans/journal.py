"""Load journal that tracks the logs and the state of each batch.

Each batch is stored as a Parquet directory of per-log outcomes. One rename moves it from ``open``
(validated) to ``written`` (tables and reports complete), and another to ``done`` (input archived).
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doselake import folders

OPEN = "open"
WRITTEN = "written"
DONE = "done"

OUTCOME_SCHEMA = (
    "file_path string, kind string, defects array<string>, is_sound boolean, n_rows bigint, "
    "n_empty bigint, n_empty_seams bigint, has_report boolean, batch bigint"
)


@dataclass(frozen=True)
class Journal:
    """Batch journal stored in ``folder``. Only one load may write to it at a time."""

    spark: SparkSession
    folder: str

    def batches(self, *states: str) -> list[int]:
        """Return the IDs of the batches in any of the given states, in ascending order."""
        by_state = (
            folders.list_folder_numbers(self.spark, f"{self.folder}/{state}")
            for state in states
        )
        return sorted(batch_id for batch_ids in by_state for batch_id in batch_ids)

    def begin(self, outcomes: DataFrame) -> int:
        """Open a batch for these logs and return its ID, a timestamp in epoch milliseconds."""
        last_id = max(self.batches(OPEN, WRITTEN, DONE), default=0)
        batch_id = max(time.time_ns() // 1_000_000, last_id + 1)
        entry_df = outcomes.withColumn("batch", lit(batch_id).cast("bigint"))
        folders.publish_atomically(
            self.spark, self.entry(OPEN, batch_id), entry_df.write.parquet
        )
        return batch_id

    def advance(self, batch_id: int, old_state: str, new_state: str) -> None:
        """Move a batch from ``old_state`` to ``new_state``."""
        folders.move(
            self.spark, self.entry(old_state, batch_id), self.entry(new_state, batch_id)
        )

    def outcomes(self, state: str, batch_ids: Sequence[int]) -> DataFrame:
        """Return one row per log in the given batches, with its defects, counts and ``batch``."""
        entry_paths = [
            folders.literal(self.entry(state, batch_id)) for batch_id in batch_ids
        ]
        return self.spark.read.schema(OUTCOME_SCHEMA).parquet(*entry_paths)

    def entry(self, state: str, batch_id: int) -> str:
        """Return the directory of a batch in the given state."""
        return f"{self.folder}/{state}/{batch_id}"
