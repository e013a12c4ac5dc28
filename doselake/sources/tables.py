"""The Parquet tables of a data folder, each a file or folder named ``<table>.parquet``.

The landing tables are a snapshot of the files pending load. The history tables hold the output
of earlier loads. Schemas are declared here so that reading a table triggers no inference job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doselake import folders
from doselake.formats import CONFIG, MALFUNCTION, PRODUCTION


def text_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    "landing_files": "file_path string, arrived_at timestamp",
    "landing_lines": "file_path string, line_no bigint, line_text string",
    "malfunction_history": f"{text_schema(MALFUNCTION.columns)}, loaded_at timestamp",
    "config_history": f"{text_schema(CONFIG.columns)}, loaded_at timestamp",
    "seam_history": f"{text_schema(PRODUCTION.columns)}, loaded_at timestamp",
    "report_history": "report_name string, line_no bigint, line_text string",
}
# Manually entered malfunctions, and config changes and seams from trial lines, have separate tables.
SCHEMAS |= {
    "manual_malfunctions": SCHEMAS["malfunction_history"],
    "trial_changes": SCHEMAS["config_history"],
    "trial_seams": SCHEMAS["seam_history"],
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data folder."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        folders.literal(f"{data_dir}/{table_name}.parquet")
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from the data folder, in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing lines, renaming ``line_no`` to ``place``, the log operators' sort key."""
    return read_table(spark, data_dir, "landing_lines").withColumnRenamed(
        "line_no", "place"
    )
