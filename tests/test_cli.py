"""End-to-end CLI tests, from collected log lines to stored samples."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from fleetgauge.cli import main
from fleetgauge.jobs.catalog import discover_jobs
from fleetgauge.streaming.consumer import Stores
from tests.support import at, line, make_message, sample, write_file


def test_list_prints_every_job(capsys):
    main(["list"])
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_run_writes_the_result(spark, small_data, tmp_path):
    main(["run", "offset_gaps", "--data", small_data, "--out", str(tmp_path / "gaps")])
    assert spark.read.parquet(str(tmp_path / "gaps")).count() > 0
    with pytest.raises(SystemExit, match="takes no --work"):
        main(["run", "offset_gaps", "--data", small_data, "--work", str(tmp_path)])


def test_collect_then_consume(spark, tmp_path):
    rows = [
        {
            "capture_id": 1,
            "line_no": n,
            "host_id": 1,
            "captured_ts": at(n),
            "line": line(at(n)),
        }
        for n in range(6)
    ]
    write_file(tmp_path / "lines", "shipped", "collector_lines", rows)
    topic_arg = f"--topic-folder={tmp_path}/topic"
    main(
        [
            "collect",
            f"--lines={tmp_path}/lines",
            f"--audit={tmp_path}/audit",
            topic_arg,
            f"--checkpoint={tmp_path}/a",
        ]
    )
    main(
        [
            "consume",
            f"--stores={tmp_path}/stores",
            "--keep=first",
            topic_arg,
            f"--checkpoint={tmp_path}/b",
        ]
    )
    assert Stores.in_folder(spark, f"{tmp_path}/stores").index.read().count() == 3


def test_recover_stores_rolled_over_date_idempotently(spark, tmp_path, capsys):
    write_file(
        tmp_path / "topic",
        "sent",
        "topic_messages",
        [make_message(0, 0, line(at(0)).replace("09-30", "09-31"))],
    )
    stores_arg = f"--stores={tmp_path}/stores"
    with pytest.raises(SystemExit, match="holds no keyed table"):
        main(["recover", stores_arg])
    main(
        [
            "consume",
            stores_arg,
            f"--topic-folder={tmp_path}/topic",
            f"--checkpoint={tmp_path}/progress",
        ]
    )
    for _ in range(2):
        main(["recover", stores_arg])
    assert capsys.readouterr().out.splitlines() == [
        "samples recovered: 1",
        "samples recovered: 0",
    ]
    rows_df = Stores.in_folder(spark, f"{tmp_path}/stores").table.rows.read()
    assert [row.row_key for row in rows_df.collect()] == ["2024-10-01 23:59:00"]


def test_text_logs_are_ingested_incrementally_without_duplicates(spark, tmp_path):
    topic_arg = f"--topic-folder={tmp_path}/topic"
    folder_args = [f"--{name}={tmp_path}/{name}" for name in ("logs", "lines", "audit")]
    (tmp_path / "logs").mkdir()
    for capture_id in (1, 2):
        lines = [
            "procs",
            "r b swpd",
            line(at(capture_id)),
            line(at(10), cpu_user=capture_id),
        ]
        (tmp_path / "logs" / f"host_id=7.capture_id={capture_id}.log").write_text(
            "\n".join(lines)
        )
        main(["collect", *folder_args, topic_arg, f"--checkpoint={tmp_path}/collector"])
        main(
            [
                "consume",
                f"--stores={tmp_path}/stores",
                topic_arg,
                f"--checkpoint={tmp_path}/consumer",
            ]
        )

    stores = Stores.in_folder(spark, f"{tmp_path}/stores")
    indexed_rows = (
        stores.index.read().select("host_id", "capture_id", "line_no").collect()
    )
    assert sorted(map(tuple, indexed_rows)) == [
        (7, 1, 3),
        (7, 1, 4),
        (7, 2, 3),
        (7, 2, 4),
    ]
    assert (stores.table.rows.read().count(), stores.quarantine.read().count()) == (
        3,
        2,
    )


@pytest.mark.parametrize("cores", [1, 5])
def test_stored_samples_are_independent_of_parallelism(
    spark, tmp_path, monkeypatch, cores
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "host_id=7.capture_id=1.log").write_text(
        "".join(f"{line(at(n))}\n" for n in range(60))
    )
    topic_arg = f"--topic-folder={tmp_path}/topic"
    folder_args = [f"--{name}={tmp_path}/{name}" for name in ("logs", "lines", "audit")]
    main(["collect", *folder_args, topic_arg, f"--checkpoint={tmp_path}/collector"])
    main(
        [
            "consume",
            f"--stores={tmp_path}/stores",
            "--keep=first",
            topic_arg,
            f"--checkpoint={tmp_path}/consumer",
        ]
    )
    stored_df = Stores.in_folder(spark, f"{tmp_path}/stores").index.read()
    assert sorted(row.line_no for row in stored_df.collect()) == list(range(1, 60, 2))


def test_single_host_follow_mode_skips_backlog_and_fails_on_malformed_line(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkSession, "getActiveSession", lambda: spark)
    write_file(
        tmp_path / "topic",
        "backlog",
        "topic_messages",
        [make_message(0, 0, line(at(0)))],
    )
    path_args = [
        f"--stores={tmp_path}/stores",
        f"--topic-folder={tmp_path}/topic",
        f"--checkpoint={tmp_path}/progress",
    ]
    lines = [
        line(at(2)).replace("09-30", "02-30"),
        line(at(3)),
        line(at(4)),
        "cut off 1",
        line(at(6)),
    ]
    write_file(
        tmp_path,
        "live",
        "topic_messages",
        [make_message(n, n, text) for n, text in enumerate(lines, start=2)],
    )
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            main, ["consume", "--single-host", "--follow", *path_args]
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (tmp_path / "live.parquet").rename(tmp_path / "topic" / "live.parquet")
        with pytest.raises(StreamingQueryException, match="cut off 1"):
            future.result(timeout=300)
    rows = Stores.in_folder(spark, f"{tmp_path}/stores").table.rows.read().collect()
    assert [(row.host_id, row.row_key) for row in rows] == [
        (None, "2024-3-01 23:59:02")
    ]


def test_tailed_log_is_written_to_named_table_in_bounded_micro_batches(spark, tmp_path):
    topic_arg = f"--topic-folder={tmp_path}/topic"
    log_path = tmp_path / "logs" / "host_id=7.log"
    log_path.parent.mkdir()
    for chunk in (f"{line(at(0))}\n{line(at(1))[:9]}", f"{line(at(1))[9:]}\n"):
        with log_path.open("a") as log_file:
            log_file.write(chunk)
        main(
            [
                "tail",
                f"--logs={log_path.parent}",
                f"--audit={tmp_path}/audit",
                topic_arg,
                f"--checkpoint={tmp_path}/a",
            ]
        )
    store_args = [
        f"--stores={tmp_path}/stores",
        "--table=from_the_command_line",
        f"--index-folder={tmp_path}/documents",
    ]
    main(
        [
            "consume",
            *store_args,
            "--max-messages=1",
            topic_arg,
            f"--checkpoint={tmp_path}/b",
        ]
    )
    stored_rows = (
        spark.table("from_the_command_line").select("host_id", "line_no").collect()
    )
    assert sorted(map(tuple, stored_rows)) == [(7, 1), (7, 2)]
    assert spark.read.json(f"{tmp_path}/documents").count() == 2


def test_missed_messages_are_replayed(spark, tmp_path, capsys):
    write_file(
        tmp_path / "topic",
        "backlog",
        "topic_messages",
        [make_message(0, 0, line(at(0))), make_message(1, 0, "")],
    )
    write_file(tmp_path, "runs", "consumer_runs", [{"run_id": 1, "started_ts": at(1)}])
    path_args = [f"--stores={tmp_path}/stores", f"--topic-folder={tmp_path}/topic"]
    main(
        [
            "consume",
            *path_args,
            "--start=latest",
            "--max-messages=9",
            f"--checkpoint={tmp_path}/progress",
        ]
    )
    main(["replay-missed", *path_args, f"--runs={tmp_path}/runs.parquet"])
    assert capsys.readouterr().out.splitlines() == ["inserted: 1", "noise: 1"]


def test_alert_raised_in_one_run_is_cleared_in_the_next(spark, tmp_path):
    for run, (cpu_idle, is_open) in enumerate([(0, True), (50, False)]):
        rows = [
            make_message(n, n, line(at(n), cpu_idle=cpu_idle))
            for n in range(5 * run, 5 * run + 5)
        ]
        write_file(
            tmp_path / "topic_messages.parquet", str(run), "topic_messages", rows
        )
        output_path = f"{tmp_path}/alerts-{run}"
        main(
            [
                "run",
                "stream_saturation_alerts",
                f"--data={tmp_path}",
                f"--work={tmp_path}/work",
                f"--out={output_path}",
            ]
        )
        assert [
            row.cleared_ts is None for row in spark.read.parquet(output_path).collect()
        ] == [is_open]


def test_expired_partitions_are_listed_as_superseded(spark, tmp_path, capsys):
    write_file(tmp_path, "machine_samples", "machine_samples", [sample(1, 1, at(0))])
    main(
        [
            "run",
            "expire_old_samples",
            f"--data={tmp_path}",
            f"--work={tmp_path}/work",
            f"--out={tmp_path}/out",
        ]
    )
    main(["superseded", f"--archive={tmp_path}/work/archive"])
    assert [path.rpartition("/")[2] for path in capsys.readouterr().out.split()] == [
        "sample_date=2024-09-30"
    ]
