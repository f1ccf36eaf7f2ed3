"""CSV and JSON Lines exports for downstream tools. Each export overwrites the previous one at the same path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom import filesystem

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header. A sorted DataFrame keeps its order when the files are read in filename order."""
    filesystem.validate_safe_to_overwrite(df.sparkSession, path)
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing on malformed records instead of filling them with nulls."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON object per row, preserving nested values and null fields."""
    filesystem.validate_safe_to_overwrite(df.sparkSession, path)
    df.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_json_lines``, failing on malformed records instead of filling them with nulls."""
    return spark.read.json(path, schema, mode="FAILFAST")
