"""Reports and models for a credit portfolio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from ledgerloom import filesystem
from ledgerloom.operators.credit import portfolio, scoring, segments
from ledgerloom.operators.learning import LogisticModel
from ledgerloom.plans.scratch import materialize
from ledgerloom.sources import exports, releases


def write_report(clients: DataFrame, target: str) -> DataFrame:
    """Write the portfolio report to ``target/report.json`` as a single JSON object, and return it as a flat row."""
    report = materialize(portfolio.report(clients))
    report_json = (
        portfolio.to_nested_report(report)
        .select(to_json(struct("*"), {"ignoreNullFields": "false"}))
        .first()[0]
    )
    filesystem.write_text(
        clients.sparkSession, f"{target}/report.json", report_json + "\n"
    )
    return report


def generate_and_report(
    spark: SparkSession, target: str, size: int = 100_000, seed: int = 42
) -> DataFrame:
    """Generate a synthetic portfolio, write its report, and return the clients."""
    clients = portfolio.generate(spark, size, seed)
    write_report(clients, target)
    return clients


def overdue_model(clients: DataFrame, target: str) -> DataFrame:
    """Train on 80% of the clients, score all of them, and write ``model.json``, ``scores`` and ``quality``."""
    spark = clients.sparkSession
    model_path = f"{target}/model.json"
    scoring.train_overdue_model(clients).save(spark, model_path)
    scored_df = scoring.score_clients(LogisticModel.load(spark, model_path), clients)
    scores = releases.publish(target, {"scores": scored_df}).table("scores")
    exports.write_json_lines(
        scoring.evaluate_overdue_model(scores), f"{target}/quality"
    )
    return scores


def segment_portfolio(clients: DataFrame, target: str) -> DataFrame:
    """Publish per-segment counts and means as ``profiles``, and return the clients with their assigned segment."""
    segmented_df = segments.segments(clients)
    releases.publish(target, {"profiles": segments.summarize_segments(segmented_df)})
    return segmented_df
