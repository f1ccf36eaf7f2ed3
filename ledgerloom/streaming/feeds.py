"""Helpers for streaming file sources and for replaying a stored table as a stream."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def file_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that accepts old files. By default, Spark silently skips files over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in a directory."""
    return file_reader(spark).schema(schema).parquet(path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def wait_for_available_files(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available files."""
    # The first call can return after a trigger that listed the directory just before the last files arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def split_by_range(df: DataFrame, column: str, parts: int = 2) -> list[DataFrame]:
    """Split a DataFrame into consecutive, equal-width ranges of a non-null integer column. Some may be empty."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(column), F.max(column)).first()
    )
    upper_bounds = [
        min_value + (max_value - min_value) * part // parts
        for part in range(1, parts + 1)
    ]
    key = col(column)
    predicates = [
        key <= upper_bounds[0],
        *((key > start) & (key <= end) for start, end in pairwise(upper_bounds)),
    ]
    return [df.where(predicate) for predicate in predicates]


def replay(
    parts: Sequence[DataFrame], path: str, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Append ``parts`` to a source directory one at a time, running the job from its checkpoint after each."""
    for part_df in parts:
        part_df.write.mode("append").parquet(path)
        run_available_now(job(read_feed(part_df.sparkSession, path, part_df.schema)))
