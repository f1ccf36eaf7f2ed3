"""Directory listing, file moves and small-file I/O on any Spark-supported file system, via the Hadoop API."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches Spark writer output: data files, partition directories, markers, checksums and staging directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*", re.DOTALL
)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def validate_no_overlap(spark: SparkSession, target: str, *sources: str) -> None:
    """Raise ValueError if the target equals, contains or is inside a source, since writing would corrupt the input."""
    for source in sources:
        shorter, longer = sorted(
            (get_qualified_uri(spark, source), get_qualified_uri(spark, target)),
            key=len,
        )
        if longer.startswith(shorter):
            raise ValueError(f"The target {target} overlaps the input {source}")


def validate_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ValueError if overwriting the directory would delete anything other than previous Spark output."""
    if unexpected := [
        name
        for name in list_directory(spark, folder)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise ValueError(
            f"{folder} is not replaced, because {unexpected[0]} is not part of a table"
        )


def validate_partition_columns(
    spark: SparkSession, table: str, by: Sequence[str]
) -> None:
    """Raise ValueError if the partition columns differ from ``by``, since mixed layouts make a table unreadable."""
    directory = table
    for column in [*by, None]:
        names = [
            name
            for name in list_directory(spark, directory)
            if "=" in name or not name.startswith(("_", "."))
        ]
        if unexpected := [
            name
            for name in names
            if (name.partition("=")[0] if "=" in name else None) != column
        ]:
            raise ValueError(
                f"{table} is not partitioned by {', '.join(by)} alone: it holds {unexpected[0]}"
            )
        if not names:
            return
        directory = f"{directory}/{names[0]}"


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all files from ``source`` into ``target``, keeping the target's existing files."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path)
    for status in fs.listStatus(_resolve_path(spark, source)[1]):
        if not fs.rename(
            status.getPath(), target_path.suffix(f"/{status.getPath().getName()}")
        ):
            raise OSError(f"{status.getPath()} could not be moved to {target}")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a directory's fully qualified URI with a trailing slash."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file to a temporary path and rename it, so a crash cannot leave it partially written."""
    write_text(spark, f"{path}.new", text)
    fs, hadoop_path = _resolve_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(hadoop_path.suffix(".new"), hadoop_path, rename_options)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryDirectory:
    """A directory created by this process and deleted by ``remove`` or on exit."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
