"""Staging of intermediate tables in the cluster's shared checkpoint directory.

A staged table truncates lineage and survives executor loss. Unlike a checkpointed RDD, it also supports column
pruning, and its size is measured rather than estimated, so estimation errors do not compound across joins.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from ledgerloom.filesystem import TemporaryDirectory
from ledgerloom.session import is_single_machine

_SLOT_BYTES = 8
_OBSERVATION_WAIT_SECONDS = 2
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[list[TemporaryDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class StagedFrame:
    """A DataFrame backed by files in the checkpoint directory, with statistics collected during the write.

    ``size_bytes`` is the uncompressed size, which can be many times the size on disk.
    """

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any]
    folder: TemporaryDirectory

    def select(self, *columns: str | Column) -> Self:
        """Project columns, keeping the original statistics since the rows are unchanged."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: str | Column) -> Self:
        """Filter rows, keeping the original statistics as an upper bound."""
        return replace(self, frame=self.frame.where(condition))

    def discard(self) -> None:
        """Delete the staged files early. ``frame`` must not be read afterwards."""
        self.folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a ``temporary_folder`` and return a DataFrame that reads it back."""
    return _write(frame, temporary_folder(frame.sparkSession))


def stage(frame: DataFrame, **metrics: Column) -> StagedFrame:
    """Materialize ``frame``, observing its size and the ``metrics`` aggregates without an extra Spark job."""
    temp_dir = temporary_folder(frame.sparkSession)
    observation = Observation()
    columns = [col(f"`{name.replace('`', '``')}`") for name in frame.columns]
    row_bytes = lit(
        sum(
            _estimate_size_bytes(column, field.dataType)
            for column, field in zip(columns, frame.schema)
        )
    )
    size_metrics = {"rows": count("*"), "size_bytes": F.sum(row_bytes)}
    aggregates = [
        metric.alias(name) for name, metric in (size_metrics | metrics).items()
    ]
    materialized = _write(frame.observe(observation, *aggregates), temp_dir)
    stats = (
        _await_observed_metrics(observation) or materialized.agg(*aggregates).first()
    )
    requested_metrics = {name: stats[name] for name in metrics}
    return StagedFrame(
        materialized,
        stats["rows"],
        stats["size_bytes"] or 0,
        requested_metrics,
        temp_dir,
    )


def stage_in_isolated_scope(build: Callable[[], DataFrame]) -> StagedFrame:
    """Stage the result of ``build`` and delete any intermediate tables it staged."""
    with scratch_scope():
        result = stage(build())
        _current_scope.get().remove(result.folder)
    if (outer_scope := _current_scope.get()) is not None:
        outer_scope.append(result.folder)
    return result


def temporary_folder(spark: SparkSession) -> TemporaryDirectory:
    """Create an empty directory that is removed when the process or the enclosing ``scratch_scope`` exits."""
    temp_dir = TemporaryDirectory(spark, new_scratch_path(spark, "scratch"))
    if (scope := _current_scope.get()) is not None:
        scope.append(temp_dir)
    return temp_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables staged inside the block on exit, so that they do not accumulate in a long-running job."""
    temp_dirs: list[TemporaryDirectory] = []
    token = _current_scope.set(temp_dirs)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _write(frame: DataFrame, temp_dir: TemporaryDirectory) -> DataFrame:
    frame.write.mode("append").parquet(temp_dir.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(temp_dir.path)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's size as a fixed-width slot plus any string bytes, recursing into structs and arrays."""
    match kind:
        case StringType():
            return _SLOT_BYTES + zeroifnull(octet_length(value))
        case StructType():
            return _SLOT_BYTES + sum(
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in kind
            )
        case ArrayType():
            array_bytes = aggregate(
                value,
                lit(0),
                lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
            )
            return _SLOT_BYTES + zeroifnull(array_bytes)
    return _SLOT_BYTES


def _await_observed_metrics(observation: Observation) -> Mapping[str, Any] | None:
    """Return the metrics, or None on timeout. They arrive as a listener event, which Spark may drop under load."""
    results: list[Mapping[str, Any]] = []
    thread = threading.Thread(
        target=lambda: results.append(observation.get), daemon=True
    )
    thread.start()
    thread.join(_OBSERVATION_WAIT_SECONDS)
    return results[0] if results else None
