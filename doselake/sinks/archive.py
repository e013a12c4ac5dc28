"""Move processed input files from the source folder to the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    format_string,
    isnull,
    lit,
    when,
)

from doselake import folders
from doselake.files import REDELIVERY_DIR_FORMAT, list_files, move_files
from doselake.functions import paths
from doselake.workspace import materialize_with_metrics


def archive_path(delivery_number: Column) -> Column:
    """Return the archive path of ``file_path`` for the given one-based delivery number."""
    redelivery_dir = when(
        delivery_number > 1, format_string(REDELIVERY_DIR_FORMAT, delivery_number)
    )
    return concat_ws("/", redelivery_dir, "file_path")


def archive_date_folders(
    processed_df: DataFrame, source_dir: str, archive_dir: str
) -> None:
    """Archive the date folders, except logs whose ``file_path`` is not in ``processed_df``.

    Those logs arrived during the load and are left for the next run. A date folder is moved with
    a single rename if it has no pending logs and is not yet in the archive. Otherwise its files
    are moved individually, in parallel, and the empty folders are left in place.
    """
    spark = processed_df.sparkSession
    folders.make_dirs(spark, archive_dir)
    date_dirs = folders.subfolders(spark, source_dir)

    def list_with_pending_flag(root: str, dir_names: list[str]) -> DataFrame:
        processed_paths_df = processed_df.select(
            "file_path", lit(True).alias("handled")
        ).hint("merge")
        files_df = list_files(spark, root, dir_names).join(
            processed_paths_df, "file_path", "left"
        )
        is_new_log = paths.is_log() & (col("n_bytes") > 0) & isnull("handled")
        return files_df.withColumn("waits", is_new_log)

    def collect_date_dirs(condition: Column) -> Column:
        return collect_set(when(condition, paths.extract_date_dir()))

    is_pending = col("waits")
    source_files_df, metrics = materialize_with_metrics(
        list_with_pending_flag(source_dir, date_dirs),
        staying=collect_date_dirs(is_pending),
        going=collect_date_dirs(~is_pending),
    )
    per_file_dirs = {*metrics["staying"], *folders.subfolders(spark, archive_dir)}
    if dirs_to_rename := [name for name in date_dirs if name not in per_file_dirs]:
        for name in dirs_to_rename:
            folders.move(spark, f"{source_dir}/{name}", f"{archive_dir}/{name}")
        # Move back any log that arrived between the listing and the rename, for the next run.
        move_files(
            list_with_pending_flag(archive_dir, dirs_to_rename).where(is_pending),
            archive_dir,
            source_dir,
        )
    if dirs_to_merge := sorted(per_file_dirs.intersection(metrics["going"])):
        move_files(
            source_files_df.where(
                paths.extract_date_dir().isin(dirs_to_merge) & ~is_pending
            ),
            source_dir,
            archive_dir,
        )
