"""Edge-case test tables covering day and bucket boundaries, ties, extreme values and hot keys.

All data is synthetic, including the deliberately corrupted lines and documents.
"""

import itertools
import json
import random
import struct
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path

from fleetgauge.schema import METRIC_COLUMNS, METRICS
from tests.support import line, sample, write_tables

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
HOT_HOST = 1
HOSTS = (HOT_HOST, HOT_HOST, HOT_HOST, 2, 3, 4, 5, 99, None)

# Timestamps just before the epoch, the end of a leap day, a DST gap, two month ends and a year end.
TIME_BOUNDARIES = [
    datetime(*parts, tzinfo=UTC)
    for parts in (
        (1969, 12, 31, 23, 58),
        (2024, 2, 29, 23, 58),
        (2024, 3, 10, 1, 58),
        (2024, 9, 30, 23, 58),
        (2024, 10, 31, 23, 58),
        (2024, 12, 31, 23, 58),
    )
]

ZEROS = " ".join(["0"] * 16)
EDGE_CASE_LINES = [
    "",
    " \t ",
    " procs ",
    "two words",
    "Überlast",
    "﻿" + line(TIME_BOUNDARIES[3]),
    "procs -----memory----- ---swap-- ---io--- -system-- ---cpu--- ---timestamp---",
    f"1 {ZEROS}",
    f"\x00\t+5\x0b{ZEROS}\f2024-9-3 1:2:3\x1a\r",
    f"-0 {ZEROS} 2024-10-01 00:00:00 CET extra",
    f"000000000000007 {ZEROS} 2024-10-01 00:00:00",
    f"{INT_MIN} {ZEROS} 2024-10-01 00:00:00",
    f"{INT_MAX + 1} {ZEROS} 2024-10-01 00:00:00",
    f"{ZEROS} 1.5 2024-10-01 00:00:00",
    f"{ZEROS} 1e3 2024-10-01 00:00:00",
    f"{ZEROS} - 2024-10-01 00:00:00",
    f"{ZEROS} +-1 2024-10-01 00:00:00",
    f"{ZEROS} 5\x01 2024-10-01 00:00:00",
    f"٣ {ZEROS} 2024-10-01 00:00:00",
    f"𝟑 {ZEROS} 2024-10-01 00:00:00",
    f"1 {ZEROS} 2024-10-01 00:00:00 ٣",
    f"1 {ZEROS} ２０２４-10-01 00:00:0٣",
    f"1 {ZEROS} 0 2024-10-01 00:00:00",
    *(
        f"1 {ZEROS} {timestamp}"
        for timestamp in (
            "2023-02-29 10:00:00",
            "2024-02-30 10:00:00",
            "2024-13-00 24:60:60",
            "2024-00-99 99:99:99",
            "2024-10-01 24:00:00",
            "2024-10-01 23:59:60",
            "2024-10-01 10:00:00x",
            "2024-10-01 10:00:00.5",
            "2024-10-01 10:00:001",
            "2024-10-01 10:00:00\x01 UTC",
            "2024/10/01 10:00:00",
            "24-10-01 10:00:00",
            "2024-10-01 10:00",
            "2024-03-10 02:30:00",
            "1582-10-10 00:00:00",
            "9999-12-31 23:59:59",
        )
    ),
    "junk " * 5000,
]
HEADERS = [
    " r b swpd free buff cache si so bi bo in cs us sy id wa st UTC",
    " r b swpd free buff cache si so bi bo in cs us sy id wa st gu UTC",
    "r b swpd free buff cache si so bi bo in cs us sy id wa CET",
    "r b free free inact ST si so bi bo in cs us sy id wa st st",
    "r b",
]


def _generate_host_series(
    rng: random.Random, start: datetime, seconds: int
) -> Iterator[tuple[datetime, dict[str, int]]]:
    """Yield one host's readings, with varying load phases and gaps near the thresholds used by the jobs."""
    elapsed = rng.randrange(20)
    cpu_load = 20
    steal = 0
    while elapsed < seconds:
        if rng.random() < 0.04:
            cpu_load = rng.choice((5, 20, 60, 85, 95, 95))
            steal = rng.choice((0, 0, 5, 20))
        metrics = {
            column: rng.choice((0, 1, 2, 4, 7, 8, 1024)) for column in METRIC_COLUMNS
        }
        metrics |= {
            "cpu_user": cpu_load + rng.randrange(3),
            "cpu_system": 1,
            "cpu_iowait": 0,
            "cpu_steal": steal,
        }
        metrics |= {
            "cpu_idle": 99 - metrics["cpu_user"],
            "mem_free": 2_000_000_000 - elapsed * rng.choice((1, 1, 2)),
        }
        if rng.random() < 0.02:
            metrics[rng.choice(METRIC_COLUMNS)] = rng.choice(
                (INT_MAX, INT_MIN, -1, 2**29, 2**29 - 1)
            )
        yield start + timedelta(seconds=elapsed), metrics
        elapsed += (
            1
            if rng.random() < 0.95
            else rng.choice((2, 2, 5, 6, 10, 11, 30, 31, 60, 61))
        )


def _generate_readings(
    rng: random.Random, seconds: int
) -> Iterator[tuple[int | None, datetime, datetime, dict[str, int]]]:
    """Yield (host ID, event time, arrival time, metrics). Many share an arrival time, and some arrive hours late."""
    for start, host_id in itertools.product(TIME_BOUNDARIES, HOSTS):
        for ts, metrics in _generate_host_series(rng, start, seconds):
            delay = rng.choice((0, 0, 0, 0, 0, 0.2505, 1, -0.0005, -3) * 5 + (61, 7200))
            is_burst = host_id == HOT_HOST and start == TIME_BOUNDARIES[1]
            yield host_id, ts, (
                start + timedelta(minutes=9)
                if is_burst
                else ts + timedelta(seconds=delay)
            ), metrics


def _generate_machine_samples(rng: random.Random) -> list[dict]:
    rows = [
        sample(sample_id, host_id, ts, arrival_ts=arrival_ts, **metrics)
        for sample_id, (host_id, ts, arrival_ts, metrics) in enumerate(
            _generate_readings(rng, 260)
        )
    ]
    max_metrics = dict.fromkeys(METRIC_COLUMNS, INT_MAX)
    rows += [
        sample(
            len(rows) + n, 6, TIME_BOUNDARIES[3] + timedelta(seconds=n), **max_metrics
        )
        for n in range(3)
    ]
    return rows + rng.sample(rows, 200) + [rows[0]] * 500


def _generate_topic_messages(rng: random.Random) -> list[dict]:
    offsets = {0: -3, 1: 2**20 - 50, 2: 5_000_000_000}
    corrupt_values = [
        None,
        b"\xff\xfe",
        b"caf\xc3",
        b"\xe2\x82 \xf0\x9f\x98 \xed\xa0\x80",
        "�".encode(),
    ]
    edge_cases = itertools.cycle(
        [text.encode() for text in (*EDGE_CASE_LINES, *HEADERS)] + corrupt_values
    )
    rows = []
    for host_id, ts, arrival_ts, metrics in _generate_readings(rng, 160):
        values = [line(ts, **metrics).encode()] * (2 if rng.random() < 0.05 else 1)
        for value in values + ([next(edge_cases)] if rng.random() < 0.05 else []):
            partition = rng.choice((0, 0, 1, 2))
            offsets[partition] += rng.choice((1,) * 40 + (2, 9, 2**21))
            rows.append(
                {
                    "topic": rng.choice(("vmstat",) * 30 + ("VMSTAT", "vmstat2")),
                    "src_partition": partition,
                    "src_offset": offsets[partition],
                    "arrival_ts": arrival_ts
                    + timedelta(seconds=rng.choice((0,) * 20 + (40,))),
                    "timestamp_type": 1,
                    "host_id": host_id,
                    "msg_key": rng.choice((None, None, b"", b"key", b"\x80")),
                    "msg_value": value,
                }
            )
    isolated_message = {
        **rows[0],
        "topic": "vmstat",
        "src_partition": 7,
        "host_id": 77,
        "msg_value": b"procs",
    }
    return [*rows, {**isolated_message, "arrival_ts": datetime(2024, 7, 1, tzinfo=UTC)}]


def _generate_collector_lines(rng: random.Random) -> list[dict]:
    edge_cases = itertools.cycle(
        [*EDGE_CASE_LINES, *HEADERS, "inner\rreturn", "inner\nfeed"]
    )
    rows = []
    for capture_id, (start, host_id) in enumerate(
        itertools.product(TIME_BOUNDARIES[2:], HOSTS[:4] + HOSTS[-1:])
    ):
        line_no = rng.choice((0, 2**16 - 40))
        for ts, metrics in _generate_host_series(rng, start, 250):
            text = line(ts, **metrics)
            variants = (text,) * 8 + (
                f"9 {text}",
                text.partition(" ")[2],
                next(edge_cases),
            )
            line_no += rng.choice((1,) * 60 + (3, 2**17))
            rows.append(
                {
                    "capture_id": capture_id,
                    "line_no": line_no,
                    "host_id": None if capture_id == 3 and line_no % 2 else host_id,
                    "captured_ts": ts
                    + timedelta(seconds=rng.choice((0, 0, 0, 0.5, 3))),
                    "line": rng.choice(variants),
                }
            )
    rows.append({**rows[0], "capture_id": 100, "line_no": 1, "line": "﻿first line"})
    return rows + rng.sample(rows, 50)


def _generate_document(
    rng: random.Random, ts: datetime, metrics: dict[str, int]
) -> str:
    display_ts = f"{ts:%b} {ts.day}, {ts.year} {int(f'{ts:%I}')}:{ts:%M:%S %p}"
    timestamps = [display_ts] * 12 + [
        display_ts.replace(f"{ts.year} ", f"{ts.year}, "),
        f"{ts:%Y-%m-%dT%H:%M:%SZ}",
    ] * 3
    timestamps += [
        display_ts.lower(),
        f"{display_ts} ",
        "Feb 30, 2024 1:02:03 PM",
        "Sep 03, 2024 01:02:03 PM",
    ]
    timestamps += [
        "Sep 3, 2024 0:02:03 AM",
        "2024-9-03T13:02:03Z",
        "2024-09-03T13:02:03",
        "2024-09-03T24:00:00Z",
        17,
        None,
    ]
    fields = {metric.json_field: str(metrics[metric.column]) for metric in METRICS}
    fields["timestamp"] = json.dumps(rng.choice(timestamps))
    if rng.random() < 0.3:
        name = rng.choice([*fields, "FreeMemory", "a.b", "", "büro", "onlyNull"])
        overflow_values = [str(INT_MAX + 1), "9" * 50]
        values = [
            '"5"',
            "null",
            "1.0",
            "1e2",
            "-0",
            "true",
            "[1]",
            '{"freeMemory":1}',
            '""',
            *overflow_values,
        ]
        fields[name] = "null" if name == "onlyNull" else rng.choice(values)
    items = list(fields.items())
    if rng.random() < 0.1:
        rng.shuffle(items)
        items.pop()
    text = (
        "{"
        + rng.choice((",",) * 9 + (" ,\n ",)).join(
            f'"{name}":{value}' for name, value in items
        )
        + "}"
    )
    corrupted = [
        text[:-1],
        text[:40],
        f"{text} x",
        f"{text}{text}",
        f"{text},1",
        f"{text}] x",
        f"[{text}]",
        "",
        "null",
    ]
    corrupted += [
        text.replace('"', "'"),
        text[:-1] + ",}",
        '{"a":NaN}',
        '{"a":01}',
        "{}",
        f" {text}\n",
    ]
    return rng.choice(corrupted) if rng.random() < 0.1 else text


def _stores(rng: random.Random) -> tuple[list[dict], list[dict]]:
    cells, documents = [], []
    for put_id, (host_id, ts, arrival_ts, metrics) in enumerate(
        _generate_readings(rng, 26)
    ):
        # Clamp timestamps near the epoch to keep the hourly histogram small.
        ts = max(ts, TIME_BOUNDARIES[1])
        key = f"{ts.year}-{ts.month}-{ts:%d %H:%M:%S}"
        keys = (key,) * 20 + (
            f"{ts:%Y-%m-%d %H:%M:%S}",
            f"{key} ",
            "2024-2-30 00:00:00",
            "2024-9-3 13:02:03",
            "probe",
        )
        row = {
            "put_id": put_id,
            "host_id": host_id,
            "row_key": rng.choice(keys),
            "written_ts": arrival_ts,
        }
        for metric in METRICS:
            value = struct.pack(">i", metrics[metric.column])
            cell = {"family": "gnl", "qualifier": metric.qualifier, "cell_value": value}
            corruptions = [
                {"cell_value": b""},
                {"cell_value": value * 2},
                {"family": "GNL"},
            ]
            corruptions.append({"qualifier": metric.qualifier.upper()})
            cells.append(
                row | cell | (rng.choice(corruptions) if rng.random() < 0.01 else {})
            )
        for _ in range(rng.choice((0, 1, 1, 1, 2))):
            doc_id = f"{rng.choice('aZé𝄞～')}{len(documents)}"
            documents.append(
                {
                    "doc_id": doc_id,
                    "host_id": host_id,
                    "indexed_ts": arrival_ts,
                    "doc": _generate_document(rng, ts, metrics),
                }
            )
    return cells + rng.sample(cells, 100), documents


def _hosts() -> list[dict]:
    columns = "host_id host_name host_role zone_name service_id hypervisor_id cpu_cores mem_total_kib".split()
    rows = [
        (1, "a", "web", "north", 1, 1, 4, 4_000_000_000),
        (2, "a", "Web", "North", 1, 2, 0, 1000),
        (3, None, None, None, None, 2, None, None),
        (4, "d", "unknown", "süd", 2, 2, 8, 2_000_000_500),
        (5, "e", "web", "unknown", None, None, 2, 4_000_000_000),
        (6, "f", "batch", "north", 2, 1, INT_MAX, 1),
        (8, "silent", "cache", "north", 1, 1, 4, 1000),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _generate_incidents(rng: random.Random) -> list[dict]:
    rows = []
    for start, host_id in itertools.product(TIME_BOUNDARIES, HOSTS):
        started_ts = start + timedelta(seconds=rng.choice((0, 60, 61.5, 120, 150)))
        duration = rng.choice((None, -5, 0, 30, 45, 3600, 7260, 86400 * 200))
        ended_ts = (
            None if duration is None else started_ts + timedelta(seconds=duration)
        )
        kind = rng.choice(("cpu_saturation", "cpu_steal", None))
        rows.append(
            {
                "incident_id": len(rows),
                "host_id": host_id,
                "started_ts": started_ts,
                "ended_ts": ended_ts,
                "kind": kind,
            }
        )
    return rows


def _generate_consumer_runs() -> list[dict]:
    intervals = [
        (1, 30, 60),
        (1, 60, 90.5),
        (2, 10, 100),
        (2, 20, 30),
        (2, 121, 121),
        (2, 130, 125),
        (3, 140, 86400 * 31),
    ]
    rows = [
        {
            "started_ts": TIME_BOUNDARIES[i] + timedelta(seconds=start),
            "stopped_ts": TIME_BOUNDARIES[i] + timedelta(seconds=stop),
        }
        for i, start, stop in intervals
    ]
    rows.append(
        {"started_ts": TIME_BOUNDARIES[5] + timedelta(seconds=50), "stopped_ts": None}
    )
    return [{"run_id": 100 - i, **row} for i, row in enumerate(rows)]


def _generate_alert_rules() -> list[dict]:
    columns = "metric direction threshold min_samples host_role".split()
    rows = [
        ("cpu_idle", "below", 10, 3, None),
        ("cpu_idle", "below", 10, 3, None),
        ("cpu_user", "above", 60, 1, "web"),
        ("mem_free", "above", INT_MIN, 0, None),
        ("swap_in", "below", 0, 1, None),
        ("cpu_user", "ABOVE", 0, 1, None),
        ("cpu_user", "above", None, 1, None),
        ("cpu_user", "above", 0, None, None),
        ("CPU_USER", "above", 0, 1, None),
        (None, None, 0, 1, None),
    ]
    return [
        {"rule_id": rule_id, **dict(zip(columns, row))}
        for rule_id, row in enumerate(rows)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all tables, each with its rows shuffled and split across three files."""
    rng = random.Random(seed)
    cells, documents = _stores(rng)
    tables = {
        "machine_samples": _generate_machine_samples(rng),
        "topic_messages": _generate_topic_messages(rng),
        "collector_lines": _generate_collector_lines(rng),
        "stored_cells": cells,
        "indexed_docs": documents,
        "hosts": _hosts(),
        "incidents": _generate_incidents(rng),
        "consumer_runs": _generate_consumer_runs(),
        "alert_rules": _generate_alert_rules(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, n_files=3, **tables)
