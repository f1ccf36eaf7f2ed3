"""Queries for payment file ingestion and payment storage layouts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerloom.functions.payments import volume_totals
from ledgerloom.jobs import payments as jobs
from ledgerloom.operators.payments import accounts, quality
from ledgerloom.plans.scratch import materialize, new_scratch_path, temporary_folder
from ledgerloom.queries import fraud_reports
from ledgerloom.schemas import PAYMENT
from ledgerloom.sources import catalog, landing, payment_tables
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)


def _write_landing_files(spark: SparkSession, data_dir: str) -> str:
    """Recreate the text files archived in ``tx_landing`` in a temporary directory and return its path."""
    landing_dir = temporary_folder(spark).path
    landing.write_files(read_table(spark, data_dir, "tx_landing"), landing_dir)
    return landing_dir


def _read_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions").select(PAYMENT.names)


_SPLIT_LINES_SQL = """
SELECT file_id, line_no, separator, string_split(line_text, separator) AS fields,
       line_no = header_no AS is_header, line_no > header_no AND line_text <> '' AS is_data
FROM tx_landing JOIN (
    SELECT file_id, min(line_no) AS header_no, arg_min(line_text, line_no) AS header,
           if(contains(header, ',') AND NOT contains(header, chr(9)), ',', chr(9)) AS separator
    FROM tx_landing GROUP BY file_id) USING (file_id)
"""
_PARSERS_BY_TYPE_SQL = {
    "string": "{text}",
    "int": "TRY_CAST(regexp_extract({text}, '^[+-]?[0-9]+$') AS INT)",
    "double": (
        "list_filter([TRY_CAST(regexp_extract({text}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')"
        " AS DOUBLE)], lambda number: isfinite(number))[1]"
    ),
}
_RAW_FIELDS_SQL = {
    name: f"nullif(nullif(fields[{index}], ''), '\\N')"
    for index, name in enumerate(PAYMENT.names, 1)
}
_TYPED_FIELDS_SQL = {
    field.name: _PARSERS_BY_TYPE_SQL[field.dataType.simpleString()].format(
        text=_RAW_FIELDS_SQL[field.name]
    )
    for field in PAYMENT
}


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each landing file's delimiter (tab or comma) and count lines with the wrong number of fields."""
    return landing.detect_delimiters(read_table(spark, data_dir, "tx_landing"))


DELIMITERS_SQL = f"""
SELECT file_id, if(separator = ',', 'comma', 'tab') AS separator,
       (max(len(fields)) FILTER (is_header))::INT AS header_fields,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND len(fields) <> 11) AS misfit_lines
FROM ({_SPLIT_LINES_SQL}) GROUP BY ALL
"""


def landing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines that would cause silent data loss, and return their locations and errors."""
    lines = read_table(spark, data_dir, "tx_landing")
    return jobs.quarantine_malformed_lines(
        lines, new_scratch_path(spark, "quarantine")
    ).drop("line_text")


_UNPARSEABLE_FIELDS_SQL = ", ".join(
    f"CASE WHEN {_RAW_FIELDS_SQL[name]} IS NOT NULL AND {expr} IS NULL THEN '{name}' END"
    for name, expr in _TYPED_FIELDS_SQL.items()
)
MALFORMED_LINES_SQL = f"""
SELECT file_id, line_no, len(fields)::INT AS field_count, concat_ws(',', {_UNPARSEABLE_FIELDS_SQL}) AS bad_columns
FROM ({_SPLIT_LINES_SQL}) WHERE is_data AND (field_count <> 11 OR bad_columns <> '')
"""


def load_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into a typed table partitioned by hour, and return that table."""
    return jobs.load_landing(
        spark,
        _write_landing_files(spark, data_dir),
        new_scratch_path(spark, "payments"),
    )


LANDED_PAYMENTS_SQL = f"""
SELECT {", ".join(f"{expr} AS {name}" for name, expr in _TYPED_FIELDS_SQL.items())}
FROM ({_SPLIT_LINES_SQL}) WHERE is_data
"""


def raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landing files as tab- and comma-delimited external tables, and aggregate each by hour."""
    landing_dir = _write_landing_files(spark, data_dir)
    database = catalog.create_scratch_database(spark)

    def register_and_aggregate(separator_name: str, separator: str) -> DataFrame:
        table = f"{database}.landed_by_{separator_name}"
        log.info(
            "%s: %s",
            table,
            jobs.declare_raw_table(spark, landing_dir, table, separator).collect(),
        )
        hourly_totals = spark.table(table).groupBy("step").agg(*volume_totals())
        return hourly_totals.select(
            lit(separator_name).alias("separator"),
            "step",
            "cnt",
            "total_amount",
            "fraud_tx",
        )

    return register_and_aggregate("tab", "\t").union(
        register_and_aggregate("comma", ",")
    )


RAW_TOTALS_SQL = f"""
SELECT separator, {_TYPED_FIELDS_SQL["step"]} AS step, count(*) AS cnt, sum({_TYPED_FIELDS_SQL["amount"]}) AS total_amount,
       count(*) FILTER ({_TYPED_FIELDS_SQL["isfraud"]} = 1) AS fraud_tx
FROM (SELECT unnest(['tab', 'comma']) AS separator,
             unnest([string_split(line_text, chr(9)), string_split(line_text, ',')]) AS fields
      FROM (FROM tx_landing QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)) WHERE line_text <> '')
GROUP BY 1, 2
"""


def fraud_runbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full fraud analysis on the landing files and return a control total for each stored report."""
    return jobs.fraud_runbook(
        spark, _write_landing_files(spark, data_dir), new_scratch_path(spark, "runbook")
    )


RUNBOOK_TOTALS_SQL = f"WITH transactions AS MATERIALIZED ({LANDED_PAYMENTS_SQL})" + " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum({column}), 0)::DOUBLE AS check_total FROM ({sql})"
    for name, column, sql in [
        ("tx_type_summary", "total_amount", fraud_reports.TYPE_SUMMARY_SQL),
        ("tx_fraud_rate", "fraud_percent", fraud_reports.FRAUD_RATE_SQL),
        ("tx_drained_accounts", "amount", fraud_reports.DRAINED_ACCOUNTS_SQL),
        ("tx_frauds_per_step", "frauds_per_step", fraud_reports.FRAUDS_PER_STEP_SQL),
        ("tx_top_recipients", "total_received", fraud_reports.TOP_RECIPIENTS_SQL),
        ("tx_amount_outliers", "amount", fraud_reports.AMOUNT_OUTLIERS_SQL),
        ("tx_flag_confusion", "false_negatives", fraud_reports.FLAG_CONFUSION_SQL),
        ("tx_export_step_totals", "daily_sum", fraud_reports.STEP_TOTALS_SQL),
    ]
)


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff redelivered hours against the stored payments to catch an incomplete delivery before reloading."""
    redelivered = landing.parse_lines(read_table(spark, data_dir, "tx_redelivery"))
    return quality.diff_restatement(_read_payment_history(spark, data_dir), redelivered)


RESTATEMENT_DIFF_SQL = f"""
WITH tx_landing AS (FROM tx_redelivery),
landed AS MATERIALIZED ({LANDED_PAYMENTS_SQL}),
stored AS (
    SELECT * EXCLUDE (load_day) FROM transactions old SEMI JOIN landed ON old.step IS NOT DISTINCT FROM landed.step)
SELECT step, count(*) FILTER (change = 0) AS kept, count(*) FILTER (change < 0) AS dropped,
       count(*) FILTER (change > 0) AS added, coalesce(sum(change * amount), 0) AS amount_change
FROM (SELECT *, 0 AS change FROM (FROM stored INTERSECT ALL FROM landed)
      UNION ALL SELECT *, -1 FROM (FROM stored EXCEPT ALL FROM landed)
      UNION ALL SELECT *, 1 FROM (FROM landed EXCEPT ALL FROM stored))
GROUP BY step
"""


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the history by hour, overwrite partitions restated by the landing files, and return hourly totals."""
    table_path = new_scratch_path(spark, "payments")
    payment_tables.write_partitioned(_read_payment_history(spark, data_dir), table_path)
    reloaded = jobs.reload_hours(
        spark, _write_landing_files(spark, data_dir), table_path
    )
    return (
        reloaded.groupBy("step")
        .agg(*volume_totals())
        .select("step", "cnt", "total_amount", "fraud_tx")
    )


RELOADED_HOURS_SQL = f"""
WITH landed AS MATERIALIZED ({LANDED_PAYMENTS_SQL})
SELECT step, count(*) AS cnt, sum(amount) AS total_amount, count(*) FILTER (isfraud = 1) AS fraud_tx
FROM (SELECT step, amount, isfraud FROM landed
      UNION ALL
      SELECT step, amount, isfraud FROM transactions old ANTI JOIN landed ON old.step IS NOT DISTINCT FROM landed.step)
GROUP BY step
"""


def write_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments partitioned by type to enable partition pruning, and summarize each partition."""
    table_path = new_scratch_path(spark, "payments")
    payment_tables.write_by_type(_read_payment_history(spark, data_dir), table_path)
    return (
        payment_tables.read_by_type(spark, table_path)
        .groupBy("type")
        .agg(
            count("*").alias("cnt"),
            F.sum("amount").alias("total_amount"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
    )


TYPE_PARTITIONS_SQL = """
SELECT nullif(type, '') AS type, count(*) AS cnt, sum(amount) AS total_amount,
       min(step) AS first_step, max(step) AS last_step
FROM transactions GROUP BY 1
"""


def write_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments in 16 buckets by sender for repeated aggregation, and return per-sender totals from that table."""
    table = f"{catalog.create_scratch_database(spark)}.payments_by_sender"
    payment_tables.write_bucketed(_read_payment_history(spark, data_dir), table)
    return accounts.summarize_by_sender(payment_tables.read_bucketed(spark, table))


SENDER_TOTALS_SQL = "SELECT nameorig, count(*) AS tx_count, sum(amount) AS total_sent FROM transactions GROUP BY ALL"


def materialize_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the per-type summary table and return its rows before (``initial``) and after the last load."""
    payments = read_table(spark, data_dir, "transactions")
    is_last_load = col("load_day") == payments.agg(F.max("load_day")).first()[0]
    table = f"{catalog.create_scratch_database(spark)}.type_summary"
    totals_path = new_scratch_path(spark, "load_totals")

    def refresh_summary(new_payments: DataFrame, stage: str) -> DataFrame:
        jobs.refresh_type_summary(new_payments, table, totals_path)
        return spark.table(table).select(lit(stage).alias("stage"), "*")

    initial_summary = materialize(
        refresh_summary(payments.where(~is_last_load), "initial")
    )
    return initial_summary.union(
        refresh_summary(payments.where(is_last_load), "refreshed")
    )


SUMMARY_STAGES_SQL = f"""
SELECT 'initial' AS stage, type, count(*) AS cnt, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM transactions WHERE load_day < (SELECT max(load_day) FROM transactions) GROUP BY type
UNION ALL
SELECT 'refreshed', * FROM ({fraud_reports.TYPE_SUMMARY_SQL})
"""
