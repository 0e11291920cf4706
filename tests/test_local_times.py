"""Tests for collectors that emit local timestamps. All test data is synthetic."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from fleetgauge.cli import main
from fleetgauge.operators import local_times
from fleetgauge.operators.cells import decode_rows
from fleetgauge.stores.loading import backfill, load_local_lines
from fleetgauge.streaming.consumer import ConsumerPolicy, Stores
from tests.support import make_df, line, make_message, collect_records, write_file

# DST transitions in 2024: forward and backward, east and west of UTC, a 30-minute shift, and one at midnight.
DST_TRANSITIONS = [
    ("Europe/Berlin", datetime(2024, 10, 27, 1, tzinfo=UTC)),
    ("Europe/Berlin", datetime(2024, 3, 31, 1, tzinfo=UTC)),
    ("America/New_York", datetime(2024, 11, 3, 6, tzinfo=UTC)),
    ("America/New_York", datetime(2024, 3, 10, 7, tzinfo=UTC)),
    ("Australia/Lord_Howe", datetime(2024, 4, 6, 15, tzinfo=UTC)),
    ("America/Santiago", datetime(2024, 4, 7, 3, tzinfo=UTC)),
    (None, datetime(2024, 10, 27, 1, tzinfo=UTC)),
]


def load(spark, tmp_path, rows: list[tuple]) -> list[dict]:
    lines_df = spark.createDataFrame(
        rows, "capture_id LONG, line_no LONG, zone STRING, line STRING"
    )
    return collect_records(
        load_local_lines(lines_df, str(tmp_path), F.col("zone")).orderBy(
            "capture_id", "line_no"
        )
    )


def test_local_times_resolve_to_utc_across_two_years_of_dst_transitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(local_times, "_LINES_PER_BUCKET_BITS", 2)
    rows, expected = [], []
    for capture_id, (zone, transition) in enumerate(DST_TRANSITIONS):
        deltas = [
            timedelta(weeks=weeks, minutes=minutes)
            for weeks in (0, 52)
            for minutes in range(-1500, 1500, 10)
        ]
        for line_no, instant in enumerate(transition + delta for delta in deltas):
            local_ts = instant.astimezone(ZoneInfo(zone or "UTC"))
            rows.append((capture_id, line_no, zone, line(local_ts)))
            is_ambiguous = (
                local_ts.replace(fold=0).utcoffset()
                != local_ts.replace(fold=1).utcoffset()
            )
            expected.append((f"{local_ts:%Y-%m-%d %H:%M:%S}", is_ambiguous, instant))
    assert [
        (row["local_time"], row["is_ambiguous"], row["ts"])
        for row in load(spark, tmp_path, rows)
    ] == expected


def test_only_backward_jump_over_30_minutes_counts_as_dst_transition(spark, tmp_path):
    wall_times = [
        "02:40:00",
        "02:10:00",
        "02:50:01",
        "03:00:00",
        "02:20:00",
        "01:59:59",
        "02:55:00",
        "02:00:00",
    ]
    utc_times = [
        "00:40:00",
        "00:10:00",
        "00:50:01",
        "02:00:00",
        "01:20:00",
        "23:59:59",
        "01:55:00",
        "01:00:00",
    ]
    local_timestamps = [
        *(f"2024-10-27 {time}" for time in wall_times),
        "2024-03-31 02:30:00",
    ]
    rows = [
        (None, n, "Europe/Berlin", line(datetime.fromisoformat(local_ts)))
        for n, local_ts in enumerate(local_timestamps)
    ]
    assert [f"{row['ts']:%H:%M:%S}" for row in load(spark, tmp_path, rows)] == [
        *utc_times,
        "01:30:00",
    ]


def test_backfill_needs_time_zone_to_keep_both_occurrences_of_repeated_hour(
    spark, tmp_path
):
    instants = [
        DST_TRANSITIONS[0][1] + timedelta(minutes=minutes)
        for minutes in range(-60, 60, 20)
    ]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/a.log").write_text(
        "\n".join(line(ts.astimezone(ZoneInfo("Europe/Berlin"))) for ts in instants)
    )
    archive = backfill(
        spark, str(tmp_path / "logs"), str(tmp_path / "local"), "Europe/Berlin"
    )
    assert (
        sorted(row["ts"] for row in collect_records(archive.seconds.read())) == instants
    )
    assert (
        backfill(spark, str(tmp_path / "logs"), str(tmp_path / "utc"))
        .seconds.read()
        .count()
        == 3
    )


def make_local_time_message(
    offset: int, instant: datetime, zone: str, delay_minutes: int = 0, suffix: str = ""
) -> dict:
    text = line(instant.astimezone(ZoneInfo(zone))) + suffix
    return make_message(offset, 0, text) | {
        "arrival_ts": instant + timedelta(minutes=delay_minutes)
    }


def test_consumer_disambiguates_repeated_hour_by_arrival_time(spark):
    for zone, transition in DST_TRANSITIONS[:-1]:
        cases = [
            (transition + timedelta(minutes=n), delay)
            for n in range(-1500, 1500, 5)
            for delay in (-4, 0, 24)
        ]
        rows = [
            make_local_time_message(n, instant, zone, delay)
            for n, (instant, delay) in enumerate(cases)
        ]
        lines_df = ConsumerPolicy(zone=zone).read_lines(
            make_df(spark, "topic_messages", rows)
        )
        assert [
            row["ts"] for row in collect_records(lines_df.orderBy("src_offset"))
        ] == [instant for instant, _ in cases]


def test_local_time_before_utc_year_one_is_malformed(spark):
    rows = [
        make_message(0, 0, "0 " * 17 + "0001-01-01 00:00:00"),
        make_message(1, 0, None),
        make_message(2, 0, ""),
    ]
    lines_df = (
        ConsumerPolicy(zone="Europe/Berlin")
        .read_lines(make_df(spark, "topic_messages", rows))
        .orderBy("src_offset")
    )
    assert [row.outcome for row in lines_df.select("outcome").collect()] == [
        "bad_timestamp",
        "null_value",
        "noise",
    ]


def test_repeated_hour_samples_stay_distinct_across_consume_recover_and_replay(
    spark, tmp_path
):
    zone, transition = DST_TRANSITIONS[0]
    instants = [
        transition + timedelta(minutes=minutes) for minutes in range(-60, 60, 20)
    ]
    rows = [
        make_local_time_message(n, instant, zone, suffix="CET" * (n == 3))
        for n, instant in enumerate(instants)
    ]
    write_file(tmp_path / "topic", "seen", "topic_messages", rows[:5])
    options = [f"--stores={tmp_path}/stores", f"--zone={zone}"]
    topic_option = f"--topic-folder={tmp_path}/topic"
    main(["consume", *options, topic_option, f"--checkpoint={tmp_path}/progress"])
    main(["recover", *options])
    write_file(tmp_path / "topic", "missed", "topic_messages", rows[5:])
    write_file(
        tmp_path,
        "runs",
        "consumer_runs",
        [{"run_id": 1, "started_ts": instants[0], "stopped_ts": instants[5]}],
    )
    main(["replay-missed", *options, topic_option, f"--runs={tmp_path}/runs.parquet"])
    stored_df = decode_rows(
        Stores.in_folder(spark, f"{tmp_path}/stores").table.rows.read()
    )
    assert sorted(row["ts"] for row in collect_records(stored_df)) == instants
