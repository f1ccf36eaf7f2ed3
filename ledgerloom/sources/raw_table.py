"""Expose landing zone payment files as a typed catalog table, read in place with an explicit delimiter.

Spark's CSV tables drop whitespace-only lines and parse numbers leniently. The table is therefore a view that applies
the ``landing`` parsing rules to an external text table. Dropping either one does not delete the files.
"""

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, DoubleType, IntegerType

from ledgerloom import filesystem
from ledgerloom.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from ledgerloom.schemas import PAYMENT
from ledgerloom.sources.catalog import quoted, table_location
from ledgerloom.sources.landing import NULL_MARKERS

# A scan cannot distinguish a header from identical lines, so drop them all and restore the duplicates from their count.
# Only one line per file is broadcast.
_DATA_LINES_SQL = """
WITH lines AS (
    SELECT _metadata.file_path AS file, _metadata.file_block_start = 0 AS in_first_split,
           if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line
    FROM IDENTIFIER({source})),
headers AS (
    SELECT file, min_by(line, place) AS line
    FROM (SELECT *, monotonically_increasing_id() AS place FROM lines WHERE in_first_split) GROUP BY file)
SELECT /*+ BROADCAST(headers) */ line FROM lines ANTI JOIN headers USING (file, line)
UNION ALL
SELECT explode(array_repeat(line, int(copies - 1))) FROM (
    SELECT /*+ BROADCAST(headers) */ line, count(*) AS copies
    FROM lines SEMI JOIN headers USING (file, line) GROUP BY file, line)
"""


def create_raw_table(
    spark: SparkSession, path: str, table: str, delimiter: str = "\t"
) -> None:
    """Create ``table`` and ``<table>_lines`` over all files under a directory, unless ``table`` already exists."""
    if len(delimiter) != 1:
        raise ValueError(f"The separator must be one character, not {delimiter!r}")
    if spark.catalog.tableExists(table):
        return
    source = quoted(f"{table}_lines")
    location = filesystem.get_qualified_uri(spark, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER({source}) (value STRING) USING text"
        f" OPTIONS (recursiveFileLookup 'true', lineSep '\\n') LOCATION {quoted(location)}"
    )
    if (
        filesystem.get_qualified_uri(spark, table_location(spark, f"{table}_lines"))
        != location
    ):
        raise ValueError(f"{table}_lines reads another folder; drop it first")
    columns_sql = ", ".join(
        f"{_typed_field_sql(index, field.dataType)} AS {field.name}"
        for index, field in enumerate(PAYMENT)
    )
    fields_sql = f"split(line, {quoted(re.escape(delimiter))}) AS fields"
    spark.sql(
        f"CREATE VIEW IDENTIFIER({quoted(table)}) AS SELECT {columns_sql}"
        f" FROM (SELECT {fields_sql} FROM ({_DATA_LINES_SQL.format(source=source)}) WHERE line <> '')"
    )


def _typed_field_sql(index: int, data_type: DataType) -> str:
    text = f"get(fields, {index})"
    match data_type:
        case IntegerType():
            return f"if({text} RLIKE {quoted(INTEGER_PATTERN)}, try_cast({text} AS INT), NULL)"
        case DoubleType():
            number = f"try_cast({text} AS DOUBLE)"
            return f"if({text} RLIKE {quoted(DECIMAL_PATTERN)} AND abs({number}) < double('inf'), {number}, NULL)"
    return f"if({text} IN ({', '.join(map(quoted, NULL_MARKERS))}), NULL, {text})"
