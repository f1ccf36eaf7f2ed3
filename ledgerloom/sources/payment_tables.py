"""Partitioned and bucketed Parquet layouts for payments.

Writers rebalance by the partition or bucket column instead of repartitioning by it. A small partition still gets a
single file, while a skewed hour, type or bucket is split across tasks according to its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, pmod, sha2, when
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom import filesystem
from ledgerloom.schemas import PAYMENT
from ledgerloom.sources import catalog
from ledgerloom.sources.tables import empty_table, read_parquet

# A type that is unsafe in a directory name uses this prefix plus its hash as the partition value.
_HASH_PREFIX = "~"
_SAFE_PARTITION_VALUE_PATTERN = (
    rf"\A(?!{_HASH_PREFIX}|__HIVE_DEFAULT_PARTITION__)\p{{Print}}{{0,64}}\z"
)


def _write(payments: DataFrame, path: str, by: Sequence[str], overwrite: str) -> None:
    writer = (
        payments.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
    )
    writer.partitionBy(*by).parquet(path)


def write_partitioned(
    payments: DataFrame, path: str, by: Sequence[str] = ("step",)
) -> None:
    """Write payments as a partitioned table, overwriting any existing table."""
    filesystem.validate_safe_to_overwrite(payments.sparkSession, path)
    _write(payments, path, by, "static")


def overwrite_partitions(
    payments: DataFrame, path: str, by: Sequence[str] = ("step",)
) -> None:
    """Overwrite only the partitions present in ``payments``. This operation is idempotent."""
    filesystem.validate_partition_columns(payments.sparkSession, path, by)
    _write(payments, path, by, "dynamic")


def replace_table(spark: SparkSession, source: str, path: str) -> None:
    """Replace the hour-partitioned table at ``path`` with a copy of the table at ``source``.

    Unless a partition must be removed, the existing table stays intact until all new files are written.
    """
    filesystem.validate_safe_to_overwrite(spark, path)
    existing_partitions, new_partitions = (
        {name for name in filesystem.list_directory(spark, table_dir) if "=" in name}
        for table_dir in (path, source)
    )
    write = (
        overwrite_partitions
        if existing_partitions and existing_partitions <= new_partitions
        else write_partitioned
    )
    write(read_payments(spark, source), path)


def write_by_type(payments: DataFrame, path: str) -> None:
    """Overwrite a table with payments partitioned by type. Any string is supported; an empty type becomes null."""
    unsafe_type = when(~col("type").rlike(_SAFE_PARTITION_VALUE_PATTERN), col("type"))
    partition_value = coalesce(
        concat(lit(_HASH_PREFIX), sha2(unsafe_type, 256)), "type"
    )
    write_partitioned(
        payments.withColumns({"exact_type": unsafe_type, "type": partition_value}),
        path,
        by=["type"],
    )


def read_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_by_type``. A filter on type scans only that partition and the hashed partitions."""
    stored_df = read_parquet(
        spark, path, StructType([*PAYMENT, StructField("exact_type", StringType())])
    )
    is_hashed = coalesce(col("type").startswith(_HASH_PREFIX), lit(False))
    restored_df = stored_df.where(is_hashed).withColumn("type", col("exact_type"))
    return stored_df.where(~is_hashed).union(restored_df).select(PAYMENT.names)


def read_payments(
    spark: SparkSession, path: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table that is unpartitioned, bucketed or partitioned by hour."""
    if missing_ok and not filesystem.exists(spark, path):
        return empty_table(spark, PAYMENT)
    return read_parquet(spark, path, PAYMENT).select(PAYMENT.names)


def write_bucketed(
    payments: DataFrame, table: str, by: str = "nameorig", num_buckets: int = 16
) -> None:
    """Write payments as a catalog table bucketed by ``nameorig`` or ``namedest``, overwriting any existing table."""
    (
        payments.withColumn("bucket", pmod(F.hash(by), lit(num_buckets)))
        .hint("rebalance", "bucket")
        .select(PAYMENT.names)
        .write.bucketBy(num_buckets, by)
        .saveAsTable(table, format="parquet", mode="overwrite")
    )


def read_bucketed(spark: SparkSession, table: str, by_file: bool = False) -> DataFrame:
    """Read a bucketed table with one task per bucket, so grouping by the bucket key needs no shuffle.

    ``by_file`` ignores bucketing so that parallelism scales with table size, which helps when a bucket is skewed.
    """
    return (
        read_payments(spark, catalog.table_location(spark, table))
        if by_file
        else spark.table(table)
    )
