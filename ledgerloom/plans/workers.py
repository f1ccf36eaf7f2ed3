"""Helpers for running library functions on Arrow batches, including on clusters without the library installed."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.filesystem import TemporaryDirectory, write_bytes
from ledgerloom.plans.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first shipping this library so that executors can import it."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches to at least ``min_rows`` rows, for functions that benefit from larger batches.

    The last batch may be smaller.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def ship_package(spark: SparkSession) -> None:
    """Distribute the library's source to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        # A package imported from an archive was submitted with the application, so executors already have it.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        path = f"{TemporaryDirectory(spark, new_scratch_path(spark, 'package')).path}/{_PACKAGE_DIR.name}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
