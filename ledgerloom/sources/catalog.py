"""Helpers for managing databases and tables in the session catalog."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit
from pyspark.sql.types import StructType

from ledgerloom import filesystem
from ledgerloom.plans.scratch import new_scratch_path


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({quoted(name)}) LOCATION {quoted(location)}"
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in the shared scratch directory and return its name."""
    name = f"ledgerloom_{uuid.uuid4().hex}"
    create_database(spark, name, new_scratch_path(spark, "database"))
    return name


def create_table(spark: SparkSession, table: str, columns_ddl: str) -> None:
    """Create an empty Parquet table from DDL column definitions. An existing table is left unchanged."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER({quoted(table)}) ({columns_ddl}) USING parquet"
    )


def register_partitioned_table(
    spark: SparkSession, table: str, path: str, schema: StructType, by: str
) -> None:
    """Register a partitioned Parquet directory as a table if needed, and discover any new partitions.

    The table is external, so dropping it does not delete the files. A different partition layout is rejected.
    """
    filesystem.validate_partition_columns(spark, path, [by])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER({quoted(table)}) ({schema.toDDL()})"
        f" USING parquet PARTITIONED BY (`{by}`) LOCATION {quoted(filesystem.get_qualified_uri(spark, path))}"
    )
    spark.catalog.recoverPartitions(table)


def table_location(spark: SparkSession, table: str) -> str:
    """Return the table's storage location."""
    details = spark.sql(
        f"DESCRIBE TABLE EXTENDED IDENTIFIER({quoted(table)})"
    ).collect()
    return {row.col_name: row.data_type for row in details}["Location"]


def _exceeds_varchar_limit(spark: SparkSession, table: str) -> Column:
    """Build a predicate that is true when any value exceeds its column's declared ``VARCHAR`` length."""
    condition = lit(False)
    for name, data_type, _ in spark.sql(
        f"DESCRIBE TABLE IDENTIFIER({quoted(table)})"
    ).collect():
        if data_type.startswith("varchar("):
            condition |= length(name) > int(
                data_type.removeprefix("varchar(").removesuffix(")")
            )
    return coalesce(condition, lit(False))


def append_within_limits(df: DataFrame, table: str) -> DataFrame:
    """Append the rows that fit the table's ``VARCHAR`` limits and return the rejected rows.

    Without this filter, Spark would fail the whole insert on one oversized value, or silently trim its trailing spaces.
    """
    spark = df.sparkSession
    exceeds_limit = _exceeds_varchar_limit(spark, table)
    df.where(~exceeds_limit).select(spark.table(table).columns).write.insertInto(table)
    return df.where(exceeds_limit)


def add_column(
    spark: SparkSession, table: str, name: str, data_type: str, default: str
) -> None:
    """Append a column if it does not exist. No files are rewritten; existing rows return the default value."""
    if name.lower() not in map(str.lower, spark.table(table).columns):
        spark.sql(
            f"ALTER TABLE IDENTIFIER({quoted(table)}) ADD COLUMN `{name}` {data_type} DEFAULT {quoted(default)}"
        )
