"""Snapshot the load directories into the Parquet tables that audits and reports read."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doselake import folders
from doselake.files import list_files
from doselake.formats import CONFIG, KINDS, MALFUNCTION, PRODUCTION, LogKind
from doselake.plans.settings import LoadSettings
from doselake.sinks.delimited import read_history
from doselake.sinks.reports import read_reports
from doselake.sources.tables import SCHEMAS
from doselake.sources.tree import open_tree, with_line_numbers


def take_snapshot(spark: SparkSession, settings: LoadSettings, data_dir: str) -> None:
    """Write the landing files, loaded history and reports as new tables in ``data_dir``.

    Hidden and corrupt files appear in ``landing_files`` but have no rows in ``landing_lines``.
    """

    def read_kind_history(kind: LogKind) -> DataFrame:
        return read_history(spark, settings.table(kind), kind.columns)

    report_dirs = dict.fromkeys(map(settings.reports, KINDS))
    reports = (
        read_reports(spark, path) for path in report_dirs if folders.exists(spark, path)
    )
    empty_df = spark.createDataFrame([], SCHEMAS["report_history"])
    files = list_files(spark, settings.source)
    tables = {
        "landing_lines": with_line_numbers(
            open_tree(spark, settings.source).lines.dropna()
        ),
        "landing_files": files.select(
            "file_path", col("modified_at").alias("arrived_at")
        ),
        "malfunction_history": read_kind_history(MALFUNCTION),
        "config_history": read_kind_history(CONFIG),
        "seam_history": read_kind_history(PRODUCTION),
        "report_history": reduce(DataFrame.unionByName, reports, empty_df),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
