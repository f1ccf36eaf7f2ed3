"""Jobs that load, store and analyse payments. All are idempotent, so rerunning after a failure adds no duplicates."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullifzero, zeroifnull

from ledgerloom import filesystem
from ledgerloom.operators.learning import LogisticModel
from ledgerloom.operators.payments import outliers, quality, reports, scoring
from ledgerloom.plans.scratch import materialize, scratch_scope, temporary_folder
from ledgerloom.sources import exports, landing, payment_tables, raw_table, releases

log = logging.getLogger(__name__)

# Maps each runbook report to the column that is summed for its control total.
_CONTROL_COLUMNS = {
    "tx_type_summary": "total_amount",
    "tx_fraud_rate": "fraud_percent",
    "tx_drained_accounts": "amount",
    "tx_frauds_per_step": "frauds_per_step",
    "tx_top_recipients": "total_received",
    "tx_amount_outliers": "amount",
    "tx_flag_confusion": "false_negatives",
    "tx_export_step_totals": "daily_sum",
}


class RowCountMismatchError(RuntimeError):
    """Raised when the number of rows written differs from the number of rows in the source files."""


def _read_landing(
    spark: SparkSession, landing_folder: str, target: str
) -> landing.ParsedPayments:
    filesystem.validate_no_overlap(spark, target, landing_folder)
    return landing.read_files(spark, landing_folder)


def load_landing(
    spark: SparkSession, landing_folder: str, table_path: str
) -> DataFrame:
    """Load all landing files into the hour-partitioned table, validate its row count and return it.

    The source files are left in place. An existing table is replaced only after a staging load passes validation.
    """
    payments, expected_count = _read_landing(spark, landing_folder, table_path)

    def read_and_validate(path: str) -> DataFrame:
        stored_df = payment_tables.read_payments(spark, path)
        if (count := stored_df.count()) != expected_count:
            raise RowCountMismatchError(
                f"{landing_folder} has {expected_count} data lines, but {count} rows were stored"
            )
        return stored_df

    if filesystem.list_directory(spark, table_path):
        with scratch_scope():
            staging_path = temporary_folder(spark).path
            payment_tables.write_partitioned(payments, staging_path)
            read_and_validate(staging_path)
            payment_tables.replace_table(spark, staging_path, table_path)
    else:
        payment_tables.write_partitioned(payments, table_path)
    table_df = read_and_validate(table_path)
    log.info("Loaded %d payments into %s", expected_count, table_path)
    return table_df


def declare_raw_table(
    spark: SparkSession, landing_folder: str, table: str, separator: str = "\t"
) -> DataFrame:
    """Register a SQL table over the landing files if it does not exist, and return its row count and a preview."""
    raw_table.create_raw_table(spark, landing_folder, table, separator)
    return quality.load_check(spark.table(table))


def reload_hours(
    spark: SparkSession, landing_folder: str, table_path: str
) -> DataFrame:
    """Overwrite only the hourly partitions present in the landing files, and return the full table."""
    payment_tables.overwrite_partitions(
        _read_landing(spark, landing_folder, table_path).payments, table_path
    )
    return payment_tables.read_payments(spark, table_path)


def quarantine_malformed_lines(lines: DataFrame, target: str) -> DataFrame:
    """Quarantine and return the lines that lose data when parsed, with their location, error and raw text."""
    return releases.publish(
        target, {"quarantine": landing.find_malformed_lines(lines)}
    ).table("quarantine")


def export_step_totals(payments: DataFrame, target: str) -> DataFrame:
    """Export the total amount per hour as sorted CSV to ``target/step_totals``, and return the data read back."""
    totals = reports.sum_amount_by_step(payments)
    output_path = f"{target}/step_totals"
    exports.write_csv(totals, output_path)
    return exports.read_csv(payments.sparkSession, output_path, totals.schema).orderBy(
        "step"
    )


def export_day_type_totals(payments: DataFrame, target: str) -> DataFrame:
    """Export volume and losses by day and type as CSV to ``target/day_type_totals``, and return them."""
    totals = materialize(reports.day_type_totals(payments))
    exports.write_csv(totals, f"{target}/day_type_totals")
    return totals


def fraud_runbook(spark: SparkSession, landing_folder: str, target: str) -> DataFrame:
    """Load the landing files, publish the seven analyses and export the hourly totals.

    Five of these eight reports share one scan. Returns each report's row count and control total, computed from the
    written output.
    """
    payments = load_landing(spark, landing_folder, f"{target}/payments")
    with scratch_scope():
        preaggregated_df = materialize(reports.preaggregate_payments(payments))
        weight = col("copies")
        analyses = {
            "tx_type_summary": reports.type_summary(preaggregated_df, weight),
            "tx_fraud_rate": reports.fraud_rate(preaggregated_df, weight),
            "tx_drained_accounts": reports.drained_accounts(payments),
            "tx_frauds_per_step": reports.frauds_per_step(preaggregated_df, weight),
            "tx_top_recipients": reports.top_recipients(payments),
            "tx_amount_outliers": outliers.amount_outliers(payments),
            "tx_flag_confusion": reports.flag_confusion(preaggregated_df, weight),
        }
        release = releases.publish(
            f"{target}/reports",
            {"load_check": quality.load_check(payments), **analyses},
        )
        stored_reports = {name: release.table(name) for name in analyses}
        stored_reports["tx_export_step_totals"] = export_step_totals(
            preaggregated_df, target
        )
    control_totals = [
        report.agg(
            lit(name).alias("report"),
            F.count("*").alias("row_count"),
            zeroifnull(F.sum(_CONTROL_COLUMNS[name]))
            .cast("double")
            .alias("check_total"),
        )
        for name, report in stored_reports.items()
    ]
    return reduce(DataFrame.union, control_totals)


def refresh_type_summary(daily_loads: DataFrame, table: str, totals_path: str) -> None:
    """Incrementally refresh the per-type summary table from complete daily loads, without rescanning older payments.

    Totals are stored under ``totals_path``, partitioned by load day. Reprocessing a load overwrites its partition, so
    it is not double-counted.
    """
    totals = daily_loads.groupBy("type", "load_day").agg(
        F.count("*").alias("cnt"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("total_amount"),
    )
    payment_tables.overwrite_partitions(totals, totals_path, by=["load_day"])
    (
        daily_loads.sparkSession.read.schema(totals.schema)
        .parquet(totals_path)
        .groupBy("type")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum("total_amount").alias("total_amount"),
            (F.sum("total_amount") / nullifzero(F.sum("amounts"))).alias("avg_amount"),
        )
        .write.saveAsTable(table, format="parquet", mode="overwrite")
    )


def fraud_model(
    payments: DataFrame, target: str, last_training_step: int = 240
) -> DataFrame:
    """Train on the hours up to and including ``last_training_step``, and score all later ones.

    Writes ``model.json``, ``scores`` and ``quality`` under ``target``.
    """
    spark = payments.sparkSession
    model_path = f"{target}/model.json"
    is_training = col("step") <= last_training_step
    scoring.train_fraud_model(payments.where(is_training)).save(spark, model_path)
    scored_df = scoring.score_payments(
        LogisticModel.load(spark, model_path), payments.where(~is_training)
    )
    scores = releases.publish(target, {"scores": scored_df}).table("scores")
    exports.write_json_lines(scoring.evaluate_fraud_model(scores), f"{target}/quality")
    return scores
