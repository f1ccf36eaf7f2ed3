"""Checkpoint pipeline steps to durable storage so that an interrupted run can resume in a new application."""

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from ledgerloom import filesystem
from ledgerloom.plans.scratch import releasing_shuffles, scratch_scope


class CheckpointedRun:
    """A resumable run that stores one Parquet table per step in ``run_dir`` and tracks completion in ``report.json``.

    Each step attempt writes to a new subdirectory and replaces the report last, so an interruption never exposes a
    partially written table and no table is overwritten. Resuming raises ``ValueError`` if the input files have changed
    since the run started. ``inputs`` must be plain file scans.
    """

    def __init__(self, spark: SparkSession, run_dir: str, *inputs: DataFrame):
        self._spark = spark
        self._folder = run_dir
        self._report = f"{run_dir}/report.json"
        self._inputs = list(map(_fingerprint_files, inputs))
        self.steps: dict[str, dict] = {}
        if filesystem.exists(spark, self._report):
            report = json.loads(filesystem.read_text(spark, self._report))
            if report["inputs"] != self._inputs:
                raise ValueError(f"{run_dir} holds a run over other input files")
            self.steps = report["steps"]

    def step(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the result of ``build`` unless the step has already completed, then read the stored table."""
        if name not in self.steps:
            start_time = time.monotonic()
            subfolder = f"{name}-{uuid.uuid4().hex[:8]}"
            with releasing_shuffles(self._spark), scratch_scope():
                build().write.parquet(f"{self._folder}/{subfolder}")
            row_count = self._spark.read.parquet(f"{self._folder}/{subfolder}").count()
            self.steps[name] = {
                "subfolder": subfolder,
                "rows": row_count,
                "seconds": round(time.monotonic() - start_time, 1),
            }
            report = json.dumps({"inputs": self._inputs, "steps": self.steps}, indent=2)
            filesystem.replace_text(self._spark, self._report, report)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Read the output of a completed step."""
        return self._spark.read.parquet(
            f"{self._folder}/{self.steps[name]['subfolder']}"
        )


def _fingerprint_files(scan: DataFrame) -> int | None:
    """Hash the names, sizes and modification times of all files that contain rows, without reading any data columns."""
    metadata = scan.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_name"], metadata["file_size"], metadata["file_modification_time"]
    )
    return (
        scan.select(file_hash.alias("file")).distinct().agg(bit_xor("file")).first()[0]
    )
