"""Read Parquet tables with explicit schemas, including the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.schemas import TABLES


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory without triggering a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty and can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])
