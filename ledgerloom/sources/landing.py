"""Parse landing zone payment files: a header line, then rows of eleven unquoted tab- or comma-delimited fields.

Input is either a directory of text files or a table of ``(file_id, line_no, line_text)``. Spark's CSV reader is
not used because the delimiter varies between files, and because it drops whitespace-only lines.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.functions.numbers import to_double, to_int
from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import StagedFrame, stage
from ledgerloom.schemas import PAYMENT

# Field values that represent null in the source files.
NULL_MARKERS = ("", "\\N")

_CONVERSIONS = {IntegerType(): to_int, DoubleType(): to_double}


class ParsedPayments(NamedTuple):
    """Typed payments and the number of data lines counted before parsing."""

    payments: DataFrame
    data_lines: int


def scan_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of all files under a directory, as a batch or a stream. Large files span multiple splits."""
    line = col("value")
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def parse_files(lines_df: DataFrame) -> ParsedPayments:
    """Parse a batch from ``scan_files`` into one payment per non-empty line, skipping the first line of each file.

    One scan finds the headers and a second parses the data without a shuffle. The second cannot distinguish a header
    from identical lines in the same split, so it drops them all and the duplicates are restored from their count.
    """
    headers = _extract_file_headers(lines_df)
    text, header = col("line_text"), col("header")
    non_empty_df = lookup(lines_df.where(text != ""), headers, ["file"], "inner")
    data_df = non_empty_df.where(~col("in_first_split") | (text != header)).select(
        header, text
    )
    duplicates_df = headers.frame.where(header != "").select(
        header, explode(array_repeat(header, "repeats"))
    )
    return ParsedPayments(
        _with_fields(data_df.union(duplicates_df)).select(*_cast_fields()),
        headers.metrics["data_lines"] or 0,
    )


def read_files(spark: SparkSession, path: str) -> ParsedPayments:
    """Read the payments in a landing directory so they can be queried in place."""
    return parse_files(scan_files(spark.read, path))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a table of lines into payments, using the same rules as for files."""
    return _with_fields(_filter_data_lines(lines_df)).select(*_cast_fields())


def write_files(lines_df: DataFrame, path: str, lines_per_part: int = 100_000) -> None:
    """Append a table of lines to a landing directory as text files.

    Large files are split into parts, each with a copy of the header, to spread the work across tasks.
    """
    part = concat_ws("-", "file_id", floor(col("line_no") / lines_per_part))
    parts_df = lines_df.withColumn("part", part)
    part_headers_df = (
        parts_df.groupBy("file_id", "part")
        .agg(F.min("line_no").alias("first_no"))
        .join(_extract_table_headers(lines_df), "file_id")
        .where(col("first_no") > col("header_no"))
        .select("part", "header_no", "header")
    )
    text = col("line_text")
    (
        parts_df.select("part", "line_no", "line_text")
        .union(part_headers_df)
        # The reader strips one trailing carriage return, so add another to preserve it.
        .withColumn(
            "line_text",
            when(text.endswith("\r"), concat(text, lit("\r"))).otherwise(text),
        )
        .repartition("part")
        .sortWithinPartitions("part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("part")
        .text(path)
    )


def detect_delimiters(lines_df: DataFrame) -> DataFrame:
    """Report the delimiter and the number of data lines without exactly eleven fields for each ``file_id``."""
    header = col("header")
    headers = stage(_extract_table_headers(lines_df))
    has_wrong_field_count = _is_data_line() & (
        size(_split_line(col("line_text"), header)) != len(PAYMENT)
    )
    return (
        lookup(lines_df, headers, ["file_id"], "inner")
        .groupBy("file_id")
        .agg(
            count_if(_is_data_line()).alias("data_lines"),
            count_if(has_wrong_field_count).alias("misfit_lines"),
        )
        .join(headers.frame, "file_id")
        .select(
            "file_id",
            when(_uses_commas(header), "comma").otherwise("tab").alias("separator"),
            size(_split_line(header, header)).alias("header_fields"),
            "data_lines",
            "misfit_lines",
        )
    )


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines of a table that have the wrong field count or unparseable numbers."""
    invalid_columns = [
        when(col(field.name).isNotNull() & typed_col.isNull(), field.name)
        for field, typed_col in zip(PAYMENT, _cast_fields())
        if field.dataType in _CONVERSIONS
    ]
    validated_df = _with_fields(_filter_data_lines(lines_df)).withColumn(
        "bad_columns", concat_ws(",", *invalid_columns)
    )
    # Use explode instead of a filter: predicate pushdown would re-split the line for every field reference.
    errors = when(
        (col("field_count") != len(PAYMENT)) | (col("bad_columns") != ""),
        array("bad_columns"),
    )
    return validated_df.select(
        "file_id",
        "line_no",
        "field_count",
        explode(errors).alias("bad_columns"),
        "line_text",
    )


def _extract_file_headers(lines_df: DataFrame) -> StagedFrame:
    """Return each file's ``header`` and its duplicate count within the first split (``repeats``).

    Lines that start with a digit are aggregated into one group per file, which keeps the shuffle small. Only files
    whose first line starts with a digit need a second, full aggregation.
    """
    header = col("header")
    metrics = {
        "data_lines": F.sum("filled") - count_if(header != ""),
        "unresolved": count_if(header.isNull()),
    }
    starts_with_digit = F.ascii("line_text").between(ord("0"), ord("9"))
    indexed_df = lines_df.withColumn("place", monotonically_increasing_id())
    headers = stage(
        _find_header_candidates(indexed_df, told_apart=~starts_with_digit), **metrics
    )
    if not headers.metrics["unresolved"]:
        return headers
    unresolved_df = lookup(
        indexed_df, headers.frame.where(header.isNull()), ["file"], "left_semi"
    )
    return stage(
        headers.frame.where(header.isNotNull()).union(
            _find_header_candidates(unresolved_df, told_apart=lit(True))
        ),
        **metrics,
    )


def _find_header_candidates(lines_df: DataFrame, told_apart: Column) -> DataFrame:
    text = col("line_text")
    in_first_split = col("in_first_split")
    return (
        lines_df.groupBy(
            "file", when(in_first_split & told_apart, text).alias("header")
        )
        .agg(
            F.min(when(in_first_split, col("place"))).alias("place"),
            (count("*") - 1).try_cast("int").alias("repeats"),
            count_if(text != "").alias("filled"),
        )
        .groupBy("file")
        .agg(
            *(min_by(name, "place").alias(name) for name in ("header", "repeats")),
            F.sum("filled").alias("filled"),
        )
    )


def _extract_table_headers(lines_df: DataFrame) -> DataFrame:
    header = min_by("line_text", "line_no").alias("header")
    return lines_df.groupBy("file_id").agg(F.min("line_no").alias("header_no"), header)


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lookup(
        lines_df, _extract_table_headers(lines_df), ["file_id"], "inner"
    ).where(_is_data_line())


def _is_data_line() -> Column:
    return (col("line_no") > col("header_no")) & (col("line_text") != "")


def _uses_commas(header: Column) -> Column:
    return header.contains(",") & ~header.contains("\t")


def _split_line(line: Column, header: Column) -> Column:
    return when(_uses_commas(header), split(line, ",")).otherwise(split(line, "\t"))


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``field_count`` and the payment columns as strings, splitting ``line_text`` on the ``header`` delimiter."""
    fields = {name: get("fields", index) for index, name in enumerate(PAYMENT.names)}
    return lines_df.withColumn(
        "fields", _split_line(col("line_text"), col("header"))
    ).withColumns(
        {"field_count": size("fields")}
        | {
            name: when(~field.isin(*NULL_MARKERS), field)
            for name, field in fields.items()
        }
    )


@cache
def _cast_fields() -> tuple[Column, ...]:
    def cast_field(field: StructField) -> Column:
        convert = _CONVERSIONS.get(field.dataType)
        return (
            convert(col(field.name)).alias(field.name) if convert else col(field.name)
        )

    return tuple(map(cast_field, PAYMENT))
