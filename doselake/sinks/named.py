"""Register delimited table folders as external tables in the session catalog for SQL access.

Each subfolder is registered in place as a partition. No data is copied, and dropping the table
does not delete its files.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doselake import folders
from doselake.formats import CONFIG, DELIMITER, MALFUNCTION, PRODUCTION
from doselake.sources.tables import text_schema

TABLE_NAMES = {
    MALFUNCTION: "doser_malfunction",
    CONFIG: "doser_config",
    PRODUCTION: "production_seam",
}

# Table property that marks a table as registered by doselake and records its location.
FOLDER_PROPERTY = "doselake.folder"
PARTITIONS_PER_STATEMENT = 500


def register_delimited(
    spark: SparkSession,
    table_name: str,
    table_path: str,
    columns: Sequence[str],
    partition_ddl: str,
) -> DataFrame:
    """Register ``table_path`` as ``table_name``. Call again to pick up new partitions.

    ``partition_ddl`` is the name and type of the partition column, which holds each subfolder's
    name. A table that doselake registered for another location is recreated; any other existing
    table with this name raises ``ValueError``.
    """
    location = folders.qualify_path(spark, table_path)
    folders.make_dirs(spark, location)
    if spark.catalog.tableExists(table_name):
        registered_location = dict(
            spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
        ).get(FOLDER_PROPERTY)
        if registered_location is None:
            raise ValueError(f"The catalog has another table called {table_name}.")
        if registered_location != location:
            spark.sql(f"DROP TABLE {table_name}")
    partition_col = partition_ddl.split()[0]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({text_schema(columns)}, {partition_ddl}) USING csv "
        f"OPTIONS (sep {_quote_sql_string(DELIMITER)}) PARTITIONED BY ({partition_col}) LOCATION {_quote_sql_string(location)} "
        f"TBLPROPERTIES ({_quote_sql_string(FOLDER_PROPERTY)} = {_quote_sql_string(location)})"
    )
    partition_specs = (
        f"PARTITION ({partition_col} = {_quote_sql_string(subfolder)}) LOCATION {_quote_sql_string(f'{location}/{subfolder}')}"
        for subfolder in folders.subfolders(spark, location)
        if not subfolder.startswith(("_", "."))
    )
    for spec_batch in itertools.batched(partition_specs, PARTITIONS_PER_STATEMENT):
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(spec_batch)}")
    return spark.table(table_name)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
