"""Atomic publishing for sets of Parquet tables.

Parquet directories are not transactional. A release is a directory with a manifest pointing to the active one of two
subdirectories. Publishing writes the tables to the inactive one and replaces the manifest last. A failed job therefore
leaves the previous release readable, and a directory never holds more than the current and previous releases.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom import filesystem
from ledgerloom.sources.tables import empty_table

_MANIFEST = "_manifest.json"
_FIRST_SIDE, _SECOND_SIDE = "a", "b"


@dataclass(frozen=True)
class Release:
    """A committed set of tables and the metadata (``facts``) stored with them."""

    spark: SparkSession
    folder: str
    side: str
    schemas: Mapping[str, dict]
    facts: Mapping[str, Any]

    def table(self, name: str) -> DataFrame:
        """Read a table from this release."""
        return read_across_releases([self], name)

    def path(self, name: str) -> str:
        """Return the Parquet directory of a table in this release."""
        return f"{self.folder}/{self.side}/{name}"

    def manifest(self) -> dict[str, Any]:
        """Return the fields needed to reopen the release, other than its directory."""
        return {"side": self.side, "schemas": self.schemas, "facts": self.facts}


def publish(path: str, tables: Mapping[str, DataFrame], **facts: Any) -> Release:
    """Write ``tables`` concurrently so straggler tasks do not leave the cluster idle, then commit the manifest."""
    spark = next(iter(tables.values())).sparkSession
    current = find(spark, path)
    target_subdir = (
        _SECOND_SIDE if current and current.side == _FIRST_SIDE else _FIRST_SIDE
    )
    release = Release(
        spark,
        path,
        target_subdir,
        {name: df.schema.jsonValue() for name, df in tables.items()},
        facts,
    )
    for name in tables:
        filesystem.validate_safe_to_overwrite(spark, release.path(name))

    def write_table(name: str) -> None:
        tables[name].write.parquet(release.path(name), mode="overwrite")

    if not current:
        filesystem.write_text(spark, f"{path}/{_MANIFEST}", "")
    with ThreadPoolExecutor(len(tables)) as pool:
        # Each thread needs its own copy of the caller's job group and scheduler pool.
        for future in [
            pool.submit(inheritable_thread_target(spark)(write_table), name)
            for name in tables
        ]:
            future.result()
    write_manifest = filesystem.replace_text if current else filesystem.write_text
    write_manifest(spark, f"{path}/{_MANIFEST}", json.dumps(release.manifest()))
    return release


def is_release_dir(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains a release, committed or not."""
    return filesystem.exists(spark, f"{path}/{_MANIFEST}")


def find(spark: SparkSession, path: str) -> Release | None:
    """Return the release at ``path``, or None if there is none or the first one is still being written."""
    if not is_release_dir(spark, path):
        return None
    try:
        return Release(
            spark,
            path,
            **json.loads(filesystem.read_text(spark, f"{path}/{_MANIFEST}")),
        )
    except json.JSONDecodeError:
        return None


def require_release(spark: SparkSession, path: str) -> Release:
    """Return the release at ``path``, raising ValueError if none has been committed."""
    if release := find(spark, path):
        return release
    raise ValueError(f"The job that writes {path} has not finished")


def release_path(root: str, version: int) -> str:
    """Return the directory for a numbered release, zero-padded so that names sort in numeric order."""
    return f"{root}/{version:010d}"


def iter_newest_first(spark: SparkSession, root: str) -> Iterator[Release]:
    """Yield the committed releases under ``root``, newest first."""
    for name in reversed(filesystem.list_directory(spark, root)):
        if release := find(spark, f"{root}/{name}"):
            yield release


def get_latest(spark: SparkSession, root: str) -> Release | None:
    """Return the latest committed release under ``root``, if any."""
    return next(iter_newest_first(spark, root), None)


def read_across_releases(releases: Sequence[Release], name: str) -> DataFrame:
    """Read a table from multiple releases in a single scan."""
    schema = StructType.fromJson(releases[0].schemas[name])
    return (
        releases[0]
        .spark.read.schema(schema)
        .parquet(*(release.path(name) for release in releases))
    )


def read_across_releases_or_empty(
    spark: SparkSession,
    releases: Sequence[Release],
    name: str,
    schema: StructType | str,
) -> DataFrame:
    """Read a table from the releases that contain it, or return an empty DataFrame if none do."""
    matching_releases = [release for release in releases if name in release.schemas]
    return (
        read_across_releases(matching_releases, name)
        if matching_releases
        else empty_table(spark, schema)
    )
