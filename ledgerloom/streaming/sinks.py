"""Exactly-once streaming sinks for plain Parquet. After a restart, Spark may replay a micro-batch with the same id."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import filesystem
from ledgerloom.plans.scratch import materialize, scratch_scope
from ledgerloom.sources import releases
from ledgerloom.sources.releases import Release
from ledgerloom.sources.tables import empty_table


def foreach_batch_writer(
    stream: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that checkpoints under ``target`` and cleans up scratch data after each batch."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{target}/checkpoint"
    )
    return writer.foreachBatch(process_in_scratch_scope)


def append_each_batch(
    stream: DataFrame,
    target: str,
    table: str,
    partition_col: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Return a writer that appends each transformed micro-batch exactly once to the partitioned table ``target/table``.

    Each batch is written to a staging directory, then moved into the table. A replay only completes pending moves.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        staging_dir = f"{target}/arriving"
        if not filesystem.exists(spark, f"{staging_dir}/_batch-{batch_id}"):
            filesystem.validate_partition_columns(
                spark, f"{target}/{table}", [partition_col]
            )
            transform(batch_df).write.parquet(
                staging_dir, mode="overwrite", partitionBy=partition_col
            )
            filesystem.write_text(spark, f"{staging_dir}/_batch-{batch_id}", "")
        for name in filesystem.list_directory(spark, staging_dir):
            if name.startswith(f"{partition_col}="):
                filesystem.move_files(
                    spark, f"{staging_dir}/{name}", f"{target}/{table}/{name}"
                )

    filesystem.ensure_directory(stream.sparkSession, f"{target}/{table}")
    return foreach_batch_writer(stream, target, append_batch)


def merge_changes(
    base_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    keep: str = "true",
) -> DataFrame:
    """Upsert the change with the highest ``version_col`` per key. A change failing the ``keep`` predicate is a delete."""
    latest_df = (
        changes_df.groupBy(*keys)
        .agg(max_by(struct("*"), version_col).alias("row"))
        .select("row.*")
    )
    changed_keys_df = changes_df.select(*(col(key).alias(f"new_{key}") for key in keys))
    join_condition = [col(key).eqNullSafe(col(f"new_{key}")) for key in keys]
    return base_df.join(changed_keys_df, join_condition, "left_anti").union(
        latest_df.where(keep).select(base_df.columns)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts without a full rewrite each time.

    Most micro-batches write only a delta, which readers merge into the latest snapshot. After ``rewrite_every``
    batches the table is compacted into a new snapshot and the directories are reused, so only the current and
    previous generations are retained. Rows that fail the SQL predicate ``keep`` are treated as deleted.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    keep: str = "true"
    rewrite_every: int = 8

    def read(self) -> DataFrame:
        """Return the table as of the last committed upsert."""
        return self._combine(self._generation())

    def last_stored(self) -> DataFrame:
        """Return the rows written by the last upsert: its delta, or all rows if it wrote a snapshot."""
        return self._combine(self._generation()[-1:]).drop("batch_id")

    def holds(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed."""
        return any(
            release.facts["batch_id"] >= batch_id for release in self._generation()
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one micro-batch, unless it has already been committed."""
        if self.holds(batch_id):
            # A stateful stream commits its state only when its output is fully consumed.
            changes_df.write.format("noop").mode("append").save()
            return
        generation = self._generation()
        release_index = len(generation)
        output_df = changes_df.withColumn("batch_id", lit(batch_id))
        if not generation:
            output_df = changes_df.where(self.keep)
        elif release_index >= self.rewrite_every:
            # The merge reads the changes twice, so materialize them to avoid running a stateful stream twice.
            release_index = 0
            output_df = merge_changes(
                self._combine(generation),
                materialize(output_df),
                self.keys,
                "batch_id",
                self.keep,
            )
        releases.publish(
            releases.release_path(self.folder, release_index),
            {"rows": output_df},
            batch_id=batch_id,
        )

    def _generation(self) -> list[Release]:
        """Return the latest snapshot, followed by the deltas written since."""
        generation: list[Release] = []
        while release := releases.find(
            self.spark, releases.release_path(self.folder, len(generation))
        ):
            if (
                generation
                and release.facts["batch_id"] < generation[-1].facts["batch_id"]
            ):
                break
            generation.append(release)
        return generation

    def _combine(self, generation: list[Release]) -> DataFrame:
        if not generation:
            return empty_table(self.spark, self.schema)
        snapshot, *deltas = generation
        if not deltas:
            return snapshot.table("rows")
        return merge_changes(
            snapshot.table("rows"),
            releases.read_across_releases(deltas, "rows"),
            self.keys,
            "batch_id",
            self.keep,
        )
