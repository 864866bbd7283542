"""Catalog registration for stored tables. Registration is idempotent and never modifies data files."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tachoflow.folder import Folder


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the schema if it does not exist. The location defaults to the session's warehouse directory."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name}"
        + (f" LOCATION {_quote_literal(location)}" if location else "")
    )


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Register the Parquet files at `path` as an external table with an explicit schema."""
    if table_type := _get_replaceable_table_type(spark, name):
        spark.sql(f"DROP {table_type} {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {_quote_literal(Folder(spark, path).path)}"
    )


def register_snapshot(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Register a view over the snapshot table at `path`. The writer must already have created the table.

    An external table would pin the current directories. This view resolves the latest version at query time and
    scans only that version's directories, so it needs only the path from the writer and sees merges atomically.
    If one of those directories is missing, the query fails rather than returning partial results.
    """
    if _get_replaceable_table_type(spark, name) == "TABLE":
        spark.sql(f"DROP TABLE {name}")
    path = Folder(spark, path).path
    columns = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    spark.sql(f"""
        CREATE OR REPLACE VIEW {name} AS
        WITH newest AS (
            SELECT from_json(max_by(value, _metadata.file_name), 'folders MAP<STRING, STRING>').folders AS folders
            FROM text.{_quote_identifier(f"{path}/versions")} WITH (ignoreMissingFiles = true)
        ),
        in_use AS (
            SELECT *, _metadata.row_index = 0 AS opens_file
            FROM parquet.{_quote_identifier(f"{path}/data/write=*/period=*")} WITH (basePath = {_quote_literal(f"{path}/data")})
            WHERE (SELECT folders FROM newest)[period] = concat('data/write=', write, '/period=', period)
        )
        SELECT {columns}, period
        FROM in_use
        WHERE assert_true(
            (SELECT count(DISTINCT period) FROM in_use WHERE opens_file) = (SELECT size(folders) FROM newest),
            {_quote_literal(f"folders of {path} are missing")}
        ) IS NULL
        """)


def _get_replaceable_table_type(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    table_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
        spark.catalog.getTable(name).tableType
    )
    if table_type is None:
        raise ValueError(
            f"{name} exists and is not an external table; replacing it could delete its data"
        )
    return table_type


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _quote_identifier(text: str) -> str:
    return f"`{text.replace('`', '``')}`"
