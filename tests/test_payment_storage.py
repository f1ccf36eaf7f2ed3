"""Tests for landing files, table layouts and exports. Payment records are synthetic, some deliberately malformed."""

import csv
import gzip

import pytest
from pyspark.sql.functions import col, raise_error

from ledgerloom.jobs import payments as jobs
from ledgerloom.operators.payments import reports
from ledgerloom.plans import scratch
from ledgerloom.queries import payment_storage
from ledgerloom.schemas import PAYMENT
from ledgerloom.sources import catalog, landing, payment_tables, releases
from tests.support.compare import assert_same_rows, get_physical_plan, to_tuples
from tests.support.tables import HEADER, frame, payments, settings


def write_landing_file(directory, filename, *lines, ending="\n"):
    directory.mkdir(exist_ok=True)
    (directory / filename).write_bytes(
        "".join(line + ending for line in lines).encode()
    )
    return str(directory)


def read_csv_rows(directory):
    return [
        row
        for part in sorted(directory.glob("*.csv"))
        for row in csv.reader(part.read_text().splitlines(True))
    ]


def test_header_and_delimiter_are_detected_per_file(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "tabs.txt",
        HEADER,
        '1\t"x" \t2.5',
        "",
        "zz\t\\N\t1,5",
        "\t" * 10,
        HEADER,
    )
    write_landing_file(
        tmp_path, "commas.csv", HEADER.replace("\t", ","), "2,a\tb,1e2", ending="\r\n"
    )
    write_landing_file(tmp_path, "headerless.txt", "3,first", "3,first", "4,second")
    write_landing_file(tmp_path, "empty.txt")
    (tmp_path / "packed.txt.gz").write_bytes(
        gzip.compress(f"{HEADER}\n5\tpacked".encode())
    )
    parsed = landing.read_files(spark, str(tmp_path))
    expected = [
        (1, '"x" ', 2.5),
        (None, None, None),
        (None, None, None),
        (None, "type", None),
        (2, "a\tb", 100.0),
    ]
    expected += [(3, "first", None), (4, "second", None), (5, "packed", None)]
    assert_same_rows(parsed.payments.select("step", "type", "amount"), expected)
    assert parsed.data_lines == len(expected)


def test_multi_split_file_skips_only_first_line(spark, tmp_path, as_if_large):
    write_landing_file(
        tmp_path,
        "long.txt",
        *(HEADER if i % 3 == 0 else f"{i}\tPAYMENT" for i in range(90)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        steps_df = landing.read_files(spark, str(tmp_path)).payments.select("step")
        assert_same_rows(steps_df, [(None if i % 3 == 0 else i,) for i in range(1, 90)])


def test_long_file_round_trips_through_part_files(spark, tmp_path):
    lines = ["step,type", *(f"{i},ends in return\r" for i in range(25))]
    lines_df = frame(
        spark,
        "tx_landing",
        [{"file_id": 1, "line_no": n, "line_text": t} for n, t in enumerate(lines, 1)],
    )
    landing.write_files(lines_df, str(tmp_path), lines_per_part=10)
    assert len(list(tmp_path.rglob("*.txt"))) == 3
    assert_same_rows(
        landing.read_files(spark, str(tmp_path)).payments, landing.parse_lines(lines_df)
    )


def test_reload_overwrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    table_dir = tmp_path / "table"
    history_df = payments(
        spark, {"step": 1}, {"step": 2}, {"step": 2}, {"step": None}
    ).select(PAYMENT.names)
    payment_tables.write_partitioned(history_df, str(table_dir))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in (table_dir / "step=1").iterdir()
    }
    landing_dir = write_landing_file(
        tmp_path / "landing", "new.txt", HEADER, "2\tA\t7", "3\tA\t8", "\tA\t9"
    )
    for _ in range(2):
        reloaded_df = jobs.reload_hours(spark, landing_dir, str(table_dir))
        assert_same_rows(
            reloaded_df.select("step", "amount"),
            [(1, 10.0), (2, 7.0), (3, 8.0), (None, 9.0)],
        )
    assert {
        path: path.stat().st_mtime_ns for path in (table_dir / "step=1").iterdir()
    } == original_mtimes


def test_load_rejects_target_overlapping_input(spark, tmp_path):
    landing_dir = write_landing_file(tmp_path / "landing", "day.txt", HEADER, "1")
    for table_dir in (landing_dir, str(tmp_path), f"{landing_dir}/table"):
        with pytest.raises(ValueError, match="overlaps"):
            jobs.load_landing(spark, landing_dir, table_dir)


def test_load_rejects_target_containing_non_table_files(spark, tmp_path):
    landing_dir = write_landing_file(tmp_path / "landing", "day.txt", HEADER, "1")
    documents_dir = write_landing_file(tmp_path / "documents", "notes.txt")
    with pytest.raises(ValueError, match="notes.txt is not part of a table"):
        jobs.load_landing(spark, landing_dir, documents_dir)


def test_row_count_mismatch_fails_load_and_preserves_existing_table(
    spark, tmp_path, monkeypatch
):
    jobs.load_landing(
        spark,
        write_landing_file(tmp_path / "earlier", "day.txt", HEADER, "7"),
        str(tmp_path / "old"),
    )
    original_write = payment_tables.write_partitioned
    monkeypatch.setattr(
        payment_tables,
        "write_partitioned",
        lambda df, path: original_write(df.limit(1), path),
    )
    for table in ("new", "old"):
        with pytest.raises(jobs.RowCountMismatchError):
            jobs.load_landing(
                spark,
                write_landing_file(tmp_path / "landing", "day.txt", HEADER, "1", "2"),
                str(tmp_path / table),
            )
    assert to_tuples(
        payment_tables.read_payments(spark, str(tmp_path / "old")).select("step")
    ) == [(7,)]


def test_write_failure_during_reload_preserves_existing_table(
    spark, tmp_path, monkeypatch
):
    def fail_target_write(df, path, *layout):
        # Spark does not bundle the LZO codec, so every task fails when it opens its first file.
        with settings(
            spark,
            {
                "spark.sql.parquet.compression.codec": (
                    "lzo" if path == table_dir else "snappy"
                )
            },
        ):
            original_write(df, path, *layout)

    table_dir = str(tmp_path / "table")
    original_write = payment_tables._write
    jobs.load_landing(
        spark,
        write_landing_file(tmp_path / "landing", "first.txt", HEADER, "7"),
        table_dir,
    )
    landing_dir = write_landing_file(
        tmp_path / "landing", "second.txt", HEADER, "7", "8"
    )
    with monkeypatch.context() as patcher, pytest.raises(Exception, match="LzoCodec"):
        patcher.setattr(payment_tables, "_write", fail_target_write)
        jobs.load_landing(spark, landing_dir, table_dir)
    assert_same_rows(
        payment_tables.read_payments(spark, table_dir).select("step"), [(7,)]
    )
    assert_same_rows(
        jobs.load_landing(spark, landing_dir, table_dir).select("step"),
        [(7,), (7,), (8,)],
    )
    single_hour_dir = write_landing_file(tmp_path / "other", "day.txt", HEADER, "8")
    assert_same_rows(
        jobs.load_landing(spark, single_hour_dir, table_dir).select("step"), [(8,)]
    )


def test_failed_publish_preserves_previous_release(spark, tmp_path):
    for size in (1, 2, 3):
        releases.publish(
            str(tmp_path),
            {"good": spark.range(size), "bad": spark.range(size)},
            size=size,
        )
    with pytest.raises(Exception, match="made-up outage"):
        failing_df = spark.range(1, numPartitions=1).select(
            raise_error("made-up outage").cast("int").alias("id")
        )
        releases.publish(
            str(tmp_path), {"good": spark.range(4), "bad": failing_df}, size=4
        )
    release = releases.find(spark, str(tmp_path))
    assert (
        release.facts["size"],
        release.table("good").count(),
        release.table("bad").count(),
    ) == (3, 3, 3)


def test_temporary_landing_files_are_deleted_on_scope_exit(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with scratch.scratch_scope():
        loaded_df = payment_storage.load_landing(spark, odd_dir)
    assert loaded_df.count() and not list(tmp_path.rglob("*.txt"))


def test_raw_table_keeps_delimiter_reads_new_files_and_preserves_files_on_drop(
    spark, tmp_path
):
    table = f"{catalog.create_scratch_database(spark)}.raw"
    landing_dir = write_landing_file(tmp_path, "a.txt", "1,x", "1,x", "", "2\ty", " ")
    assert {
        row.cnt
        for row in jobs.declare_raw_table(spark, landing_dir, table, ",").collect()
    } == {3}
    jobs.declare_raw_table(spark, landing_dir, table)
    write_landing_file(tmp_path, "b.txt", "", "3,\\N,1e999", ending="\r\n")
    spark.catalog.refreshTable(f"{table}_lines")
    expected = [(1, "x", None), (None, None, None), (None, None, None), (3, None, None)]
    assert_same_rows(spark.sql(f"SELECT step, type, amount FROM {table}"), expected)
    spark.sql(f"DROP VIEW {table}")
    spark.sql(f"DROP TABLE {table}_lines")
    assert len(list(tmp_path.glob("*.txt"))) == 2


def test_runbook_can_be_rerun_after_interruption(spark, tmp_path):
    landing_dir = write_landing_file(
        tmp_path / "landing",
        "day.txt",
        HEADER,
        "1\tTRANSFER\t5\tA\t5\t0\tB\t0\t5\t1\t0",
        "2\tDEBIT\t3",
    )
    target = tmp_path / "out"
    first_run_rows = to_tuples(jobs.fraud_runbook(spark, landing_dir, str(target)))
    (target / "reports" / "_manifest.json").write_text("")
    assert releases.find(spark, f"{target}/reports") is None
    assert_same_rows(
        jobs.fraud_runbook(spark, landing_dir, str(target)), first_run_rows
    )
    assert ("tx_type_summary", 2, 8.0) in first_run_rows
    assert to_tuples(
        releases.find(spark, f"{target}/reports").table("load_check").select("cnt")
    ) == [(2,), (2,)]


def test_partitioning_by_type_preserves_values_and_enables_partition_pruning(
    spark, tmp_path
):
    tx_types = ["007", "7", "a/b", "x=y ", "%41", "Перевод", "2025-01-01", None]
    tx_types += [
        "я" * 1000,
        "x" * 1000,
        "__HIVE_DEFAULT_PARTITION__",
        "~marked",
        "\x00",
    ]
    payments_df = payments(spark, *({"type": tx_type} for tx_type in tx_types)).select(
        PAYMENT.names
    )
    payment_tables.write_by_type(payments_df, str(tmp_path))
    assert_same_rows(payment_tables.read_by_type(spark, str(tmp_path)), payments_df)
    # Corrupt a file in another partition so the read fails unless that partition is pruned.
    next((tmp_path / "type=7").glob("*.parquet")).write_text("not Parquet")
    for tx_type in ("007", "я" * 1000):
        assert (
            payment_tables.read_by_type(spark, str(tmp_path))
            .where(col("type") == tx_type)
            .count()
            == 1
        )


@pytest.mark.parametrize("account", ["nameorig", "namedest"])
def test_bucketed_aggregation_avoids_shuffle_unless_read_by_file(spark, account):
    table = f"{catalog.create_scratch_database(spark)}.payments"
    for size in (5, 30):
        payments_df = payments(spark, *({account: f"C{i}"} for i in range(size)))
        payment_tables.write_bucketed(payments_df, table, by=account)
    by_bucket = payment_tables.read_bucketed(spark, table).groupBy(account).count()
    by_file = (
        payment_tables.read_bucketed(spark, table, by_file=True)
        .groupBy(account)
        .count()
    )
    assert "Exchange" not in get_physical_plan(
        by_bucket
    ) and "Exchange" in get_physical_plan(by_file)
    assert_same_rows(by_bucket, payments_df.groupBy(account).count())
    assert_same_rows(by_file, by_bucket)


def test_refresh_type_summary_is_idempotent(spark, tmp_path):
    table = f"{catalog.create_scratch_database(spark)}.summary"
    payments_df = payments(
        spark,
        {"amount": 1.0},
        {"amount": None, "load_day": 2},
        {"amount": 5.0, "load_day": 2},
    )
    for day in (1, 2, 2):
        jobs.refresh_type_summary(
            payments_df.where(col("load_day") == day), table, str(tmp_path)
        )
    assert_same_rows(spark.table(table), reports.type_summary(payments_df))


def test_hourly_export_is_sorted_lossless_and_overwritten_on_rerun(spark, tmp_path):
    jobs.export_step_totals(payments(spark, {"step": 99}), str(tmp_path))
    rows = [
        {"step": 10, "amount": 0.1 + 0.2},
        {"step": 9, "amount": None},
        {"step": None, "amount": None},
    ]
    exported_df = jobs.export_step_totals(payments(spark, *rows), str(tmp_path))
    assert to_tuples(exported_df) == [(None, None), (9, None), (10, 0.1 + 0.2)]
    assert read_csv_rows(tmp_path / "step_totals") == [
        ["step", "daily_sum"],
        ["", ""],
        ["9", ""],
        ["10", repr(0.1 + 0.2)],
    ]


def test_dashboard_export_preserves_quotes_and_whitespace_in_standard_csv(
    spark, tmp_path
):
    special_chars = ' say "hi",\\ \n'
    jobs.export_day_type_totals(payments(spark, {"type": special_chars}), str(tmp_path))
    assert ["type", "", special_chars, "1", "0", "10.0", "0.0"] in read_csv_rows(
        tmp_path / "day_type_totals"
    )
