"""Check that batch boundaries and restarts do not affect collector or streaming results. All test data is synthetic."""

import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.jobs.catalog import discover_jobs
from fleetgauge.jobs.expected import load_expected_sql
from fleetgauge.sources.replay import replay
from fleetgauge.sources.tables import read_table, table_path
from fleetgauge.sources.topic import FolderTopic, from_kafka_records, to_kafka_records
from fleetgauge.streaming import ordered, summaries
from tests.support import (
    assert_same_rows,
    at,
    corrupt_files,
    fail_once,
    make_df,
    line,
    make_message,
    query_duckdb,
    write_file,
)

STREAMS = {
    "count_per_batch": summaries.BatchCounts,
    "stream_minute_stats": summaries.MinuteStats,
    "stream_sliding_zone_load": summaries.ZoneLoad,
    "stream_drop_resends": summaries.ResendDeduplicator,
    "stream_latest_per_host": summaries.LatestHostStatus,
    "stream_reporting_sessions": summaries.ReportingSessions,
    "stream_saturation_alerts": ordered.SaturationAlerts,
    "stream_route_late_samples": ordered.LateSampleRouter,
}


def drain_with_crash(job, stream_df) -> None:
    """Crash the job after a micro-batch is written but before Spark commits its checkpoint, then restart it."""
    original_write_step = job.write_step

    def write_then_crash(batch_df, label):
        original_write_step(batch_df, label)
        raise RuntimeError("crash made up by the test")

    job.write_step = write_then_crash
    with pytest.raises(StreamingQueryException, match="made up"):
        job.drain(stream_df)
    job.write_step = original_write_step
    job.drain(stream_df)


@pytest.mark.parametrize("name", STREAMS)
def test_retried_batch_is_applied_exactly_once(spark, awkward_data, tmp_path, name):
    extra_args = (
        [read_table(spark, awkward_data, "hosts")]
        if STREAMS[name] is summaries.ZoneLoad
        else []
    )
    for batch_id, messages_df in enumerate(
        replay(FolderTopic(spark, table_path(awkward_data, "topic_messages")), 3)
    ):
        job = STREAMS[name](spark, str(tmp_path), *extra_args)
        if batch_id == 1:
            drain_with_crash(job, messages_df)
        else:
            job.drain(messages_df)
    expected = query_duckdb(awkward_data, load_expected_sql(name))
    assert_same_rows(job.read().select(expected.column_names), expected)


def test_resends_are_deduplicated_across_restarts(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    batches = [[line(at(0))], [line(at(0)) + " UTC", line(at(0), cpu_user=1)]]
    for batch_id, lines in enumerate(batches):
        messages = [
            make_message(10 * batch_id + n, batch_id * 10**7, text)
            for n, text in enumerate(lines)
        ]
        write_file(tmp_path / "topic", str(batch_id), "topic_messages", messages)
        job = summaries.ResendDeduplicator(spark, str(tmp_path / "kept"))
        job.drain(topic.subscribe())
    assert sorted(
        row.src_offset for row in job.table.read_unfolded(job.table.parts()).collect()
    ) == [0, 11]


def test_resend_deduplicator_reads_only_day_partitions_in_batch(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job = summaries.ResendDeduplicator(spark, str(tmp_path / "kept"))
    write_file(
        tmp_path / "topic",
        "0",
        "topic_messages",
        [make_message(n, n, line(at(n * 86_400))) for n in range(3)],
    )
    job.drain(topic.subscribe())
    # Corrupt the other day partitions so that reading any of them would fail the micro-batch.
    for path in sorted((tmp_path / "kept").glob("part=*/day=*/*.parquet"))[1:]:
        path.write_bytes(b"damaged")
    write_file(
        tmp_path / "topic",
        "1",
        "topic_messages",
        [make_message(8, 8, line(at(0))), make_message(9, 9, line(at(1)))],
    )
    job.drain(topic.subscribe())
    assert [
        row.src_offset for row in job.table.read(job.table.parts()[1:]).collect()
    ] == [9]


def compute_expected_alerts(samples: list[tuple[int, int, int]]) -> list[dict]:
    alerts = []
    max_second_by_host = {}
    streaks = {}
    open_alerts = {}
    for host_id, second, idle in samples:
        if second <= max_second_by_host.get(host_id, -1):
            continue
        max_second_by_host[host_id] = second
        alert = open_alerts.get(host_id)
        streaks[host_id] = (
            streaks.get(host_id, 0) + 1 if (idle >= 20 if alert else idle < 10) else 0
        )
        if alert:
            alert["min_idle"] = min(alert["min_idle"], idle)
        if streaks[host_id] == 5:
            streaks[host_id] = 0
            if alert:
                open_alerts.pop(host_id)["cleared_ts"] = at(second)
            else:
                alerts.append(
                    {
                        "host_id": host_id,
                        "raised_ts": at(second),
                        "cleared_ts": None,
                        "min_idle": idle,
                    }
                )
                open_alerts[host_id] = alerts[-1]
    return alerts


def generate_drifting_samples() -> list[tuple[int, int, int]]:
    """Return (host_id, second, cpu_idle) tuples in arrival order, with load phases, gaps and backward clock jumps."""
    rng = random.Random(5)
    samples = []
    for host_id in range(30):
        second, idle_range = 0, (0, 9)
        for _ in range(120):
            idle_range = (
                rng.choice(((0, 9), (0, 9), (10, 19), (20, 21), (20, 21)))
                if rng.random() < 0.2
                else idle_range
            )
            second += rng.choice((1, 1, 1, 1, 40_000, 0, -2))
            samples.append((host_id, max(second, 0), rng.randint(*idle_range)))
    return [samples[host_id * 120 + n] for n in range(120) for host_id in range(30)]


@pytest.mark.parametrize(
    "name", ["stream_route_late_samples", "stream_saturation_alerts"]
)
def test_late_arriving_topic_partition_does_not_change_result(
    spark, small_data, tmp_path, name
):
    messages = pq.read_table(table_path(small_data, "topic_messages"))
    is_late = pc.field("src_partition") == 0
    (topic_dir := tmp_path / "topic_messages.parquet").mkdir()
    for batch_id, batch in enumerate(
        (messages.filter(~is_late), messages.filter(is_late))
    ):
        pq.write_table(batch, topic_dir / f"{batch_id}.parquet")
        result_df = discover_jobs()[name](spark, str(tmp_path), str(tmp_path / "work"))
    assert_same_rows(result_df, query_duckdb(small_data, load_expected_sql(name)))


@pytest.mark.parametrize("kind", [ordered.SaturationAlerts, ordered.LateSampleRouter])
def test_reprocessing_matches_sequential_result_after_each_batch_and_survives_crash(
    spark, tmp_path, monkeypatch, kind
):
    """Delay about a fifth of the messages by one or two batches. Some are future-dated, invalidating earlier output."""
    rng = random.Random(6)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    samples = generate_drifting_samples()
    arrival_batch_ids = [
        n // 1800 + rng.choice((1, 2, *[0] * 8)) * (host_id < 25)
        for n, (host_id, *_) in enumerate(samples)
    ]
    for n in rng.sample(
        [n for n, batch_id in enumerate(arrival_batch_ids) if batch_id > n // 1800], 20
    ):
        samples[n] = samples[n][0], samples[n][1] + 90_000, samples[n][2]

    for batch_id in range(4):
        batch_samples = [
            (n, *sample)
            for n, sample in enumerate(samples)
            if arrival_batch_ids[n] == batch_id
        ]
        messages = [
            make_message(n, n, line(at(second), cpu_idle=idle), host_id)
            for n, host_id, second, idle in batch_samples
        ]
        write_file(tmp_path / "topic", str(batch_id), "topic_messages", messages)
        job = kind(spark, str(tmp_path / "job"))
        if batch_id == 2:
            fail_once(monkeypatch, job._memory, "add")
            with pytest.raises(StreamingQueryException, match="made up"):
                job.drain(topic.subscribe())
        job.drain(topic.subscribe())
        received_samples = {
            n: sample
            for n, sample in enumerate(samples)
            if arrival_batch_ids[n] <= batch_id
        }
        if kind is ordered.SaturationAlerts:
            assert_same_rows(
                job.read(), compute_expected_alerts(list(received_samples.values()))
            )
        else:
            assert_same_rows(
                job.read().select("src_offset", "lag_seconds", "route"),
                list(compute_expected_routes(received_samples)),
            )


def compute_expected_routes(samples_by_offset: dict[int, tuple[int, int, int]]):
    max_second_by_host = {}
    for offset, (host_id, second, _) in samples_by_offset.items():
        max_second_by_host[host_id] = max(max_second_by_host.get(host_id, 0), second)
        lag = max_second_by_host[host_id] - second
        yield {
            "src_offset": offset,
            "lag_seconds": lag,
            "route": "late" if lag > 60 else "timely",
        }


def test_reprocessing_skips_earlier_partitions_and_writes_state_only_for_affected_hosts(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    router = ordered.LateSampleRouter(spark, str(tmp_path / "routed"))
    messages = [
        make_message(n, n // 2 * 86_400, line(at(n)), host_id=(None, 1)[n % 2])
        for n in range(6)
    ]
    write_file(tmp_path / "topic", "0", "topic_messages", messages)
    router.drain(topic.subscribe())
    corrupt_files(sorted(tmp_path.glob("routed/timely/*/day=*/*.parquet"))[:-1])
    write_file(
        tmp_path / "topic",
        "1",
        "topic_messages",
        [make_message(9, 2 * 86_400 - 1, line(at(100)), host_id=None)],
    )
    router.drain(topic.subscribe())
    late_rows = (
        spark.read.option("recursiveFileLookup", True)
        .parquet(str(tmp_path / "routed/late"))
        .collect()
    )
    assert [(row.src_offset, row.lag_seconds) for row in late_rows] == [(4, 96)]
    state_rows = spark.read.parquet(
        str(max(tmp_path.glob("routed/hosts/part=*")))
    ).collect()
    assert [row.host_id for row in state_rows] == [None]


def test_alerts_match_reference_state_machine_after_each_batch(spark, tmp_path):
    samples = generate_drifting_samples()
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    batch_boundaries = [0, 70, 1500, 1560, 1590, len(samples)]
    for start, end in zip(batch_boundaries, batch_boundaries[1:]):
        messages = [
            make_message(n, n, line(at(second), cpu_idle=idle), host_id)
            for n, (host_id, second, idle) in enumerate(samples[start:end], start)
        ]
        write_file(tmp_path / "topic", str(start), "topic_messages", messages)
        job = ordered.SaturationAlerts(spark, str(tmp_path / "alerts"))
        job.drain(topic.subscribe())
        assert_same_rows(job.read(), compute_expected_alerts(samples[:end]))
    assert len(compute_expected_alerts(samples)) > 50


def test_lines_round_trip_through_kafka_records(spark):
    rows = [
        {"capture_id": 7, "line_no": 1, "host_id": 3, "line": "größe"},
        {"capture_id": 7, "line_no": 2, "host_id": None, "line": ""},
    ]
    kafka_df = to_kafka_records(make_df(spark, "collector_lines", rows)).selectExpr(
        "CAST(NULL AS BINARY) AS key",
        "value",
        "'vmstat' AS topic",
        "0 AS partition",
        "0L AS offset",
        "current_timestamp() AS timestamp",
        "0 AS timestampType",
        "headers",
    )
    messages_df = from_kafka_records(kafka_df).selectExpr(
        "capture_id", "line_no", "host_id", "string(msg_value) AS line"
    )
    assert_same_rows(messages_df, rows)
