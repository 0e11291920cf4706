"""Byte-exact tests of the line, cell and document formats. All lines are synthetic, some deliberately malformed."""

import json
import re
import struct
import unicodedata
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.functions.documents import ISO_TIME_FORMAT, document
from fleetgauge.functions.lines import decode_utf8
from fleetgauge.jobs.expected import render_sql
from fleetgauge.jobs.ingestion import recover_quarantined_lines
from fleetgauge.jobs.parsing import parse_lenient, validate_samples
from fleetgauge.operators.cells import (
    get_latest_rows,
    decode_rows,
    explode_cells,
    encode_rows,
)
from fleetgauge.operators.documents import parse_documents
from fleetgauge.operators.parsing import (
    MalformedLineError,
    classify_lines,
    drop_noise,
    get_rejected_lines,
    get_valid_samples,
)
from fleetgauge.schema import METRIC_COLUMNS, METRICS, POSITION_COLUMNS
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    line,
    make_message,
    query_duckdb,
    collect_records,
    sample,
    write_tables,
)

GOLDEN_LINE = " 2  1   4096 812344  20480 655360    3    4    12    34  258  512 10  5 72  6  7 2020-04-03 13:02:03 UTC"
ZERO_METRICS = " ".join(["0"] * 16)
TIMESTAMP = "2020-04-13 10:00:00"

EXPECTED_PARSE_STATUSES = {
    f"1 {ZERO_METRICS} {TIMESTAMP}": "valid",
    f"\t 1\t{ZERO_METRICS}   {TIMESTAMP} \r": "valid",
    f"1 {ZERO_METRICS} {TIMESTAMP} PDT": "valid",
    f"+5 {ZERO_METRICS} {TIMESTAMP}": "valid",
    f"-2147483648 {ZERO_METRICS} {TIMESTAMP}": "valid",
    f"1 {ZERO_METRICS} 2020-4-3 1:2:3": "valid",
    "": "noise",
    " \t ": "noise",
    " procs ": "noise",
    "procs -----memory----- ---swap-- ---io--- -system-- ---cpu--- ---timestamp---": "too_few_tokens",
    " r b swpd free buff cache si so bi bo in cs us sy id wa st UTC": "too_few_tokens",
    f"1 {ZERO_METRICS}": "too_few_tokens",
    f"2147483648 {ZERO_METRICS} {TIMESTAMP}": "bad_int",
    f"1.5 {ZERO_METRICS} {TIMESTAMP}": "bad_int",
    f"٣ {ZERO_METRICS} {TIMESTAMP}": "bad_int",
    f"1 {ZERO_METRICS} 0 {TIMESTAMP}": "bad_timestamp",
    f"1 {ZERO_METRICS} 2020/04/13 10:00:00": "bad_timestamp",
    f"1 {ZERO_METRICS} 2020-02-30 10:00:00": "bad_timestamp",
    f"1 {ZERO_METRICS} {TIMESTAMP}x": "bad_timestamp",
    None: "null_value",
}

# Each example runs a Spark job over many rows, so limit the number of examples and disable shrinking.
fast_hypothesis_settings = settings(
    max_examples=4,
    phases=[Phase.generate],
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
seconds = st.datetimes(datetime(1000, 1, 1), datetime(9999, 12, 31)).map(
    lambda ts: ts.replace(microsecond=0, fold=0, tzinfo=UTC)
)
metrics = st.tuples(*[st.integers(-(2**31), 2**31 - 1)] * 17).map(
    lambda values: dict(zip(METRIC_COLUMNS, values))
)
readings_strategy = st.lists(st.tuples(seconds, metrics), min_size=20, max_size=40)


def make_lines_df(spark, lines):
    return make_df(
        spark,
        "collector_lines",
        [{"line_no": n, "line": text} for n, text in enumerate(lines)],
    )


def test_golden_line_as_cells(spark):
    cells = explode_cells(
        encode_rows(
            get_valid_samples(classify_lines(make_lines_df(spark, [GOLDEN_LINE]))), []
        )
    ).collect()
    assert {(cell.row_key, cell.family) for cell in cells} == {
        ("2020-4-03 13:02:03", "gnl")
    }
    assert " ".join(
        f"{cell.qualifier}={cell.cell_value.hex().upper()}" for cell in cells
    ) == (
        "pwfrt=00000002 piuis=00000001 vmu=00001000 fm=000C6538 bmu=00005000 cmu=000A0000 "
        "msifd=00000003 mstd=00000004 brfbd=0000000C bstbd=00000022 ips=00000102 csps=00000200 "
        "trnkc=0000000A trkc=00000005 ti=00000048 twfio=00000006 tsfvm=00000007"
    )


def test_golden_line_as_document(spark):
    assert get_valid_samples(
        classify_lines(make_lines_df(spark, [GOLDEN_LINE]))
    ).select(document()).first()[0] == (
        '{"processesWaitingForRunTime":2,"processesInUninterruptibleSleep":1,"virtualMemoryUsed":4096,'
        '"freeMemory":812344,"bufferMemoryUsed":20480,"cacheMemoryUsed":655360,"memorySwappedInFromDisk":3,'
        '"memorySwappedToDisk":4,"blockReceivedFromBlockDevice":12,"blockSentToBlockDevice":34,'
        '"interruptsPerSecond":258,"contextSwitchPerSecond":512,"timeRunningNonKernelCode":10,'
        '"timeRunningKernelCode":5,"timeIdle":72,"timeWaitingForIo":6,"timeStolenFromVM":7,'
        '"timestamp":"Apr 3, 2020 1:02:03 PM"}'
    )


def test_classifies_each_line_type(spark):
    lines_df = make_lines_df(spark, EXPECTED_PARSE_STATUSES)
    assert {
        row.line: row.outcome for row in classify_lines(lines_df).collect()
    } == EXPECTED_PARSE_STATUSES
    assert {row.line for row in drop_noise(lines_df).collect()} == {
        text
        for text in EXPECTED_PARSE_STATUSES
        if EXPECTED_PARSE_STATUSES[text] != "noise"
    }


def test_fail_fast_mode_writes_nothing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        topic_messages=[make_message(0, 0, line(at(0))), make_message(1, 0, "a b")],
    )
    with pytest.raises(MalformedLineError, match="too_few_tokens"):
        validate_samples(spark, data_dir, str(tmp_path / "work"), fail=True)
    assert not (tmp_path / "work").exists()


@fast_hypothesis_settings
@given(readings_strategy, st.text(" \t\x0b\f\r", min_size=1, max_size=3))
def test_lines_round_trip_with_any_whitespace(spark, readings, whitespace):
    lines = [
        whitespace + line(ts, **values).replace(" ", whitespace) + whitespace
        for ts, values in readings
    ]
    parsed_df = get_valid_samples(classify_lines(make_lines_df(spark, lines))).select(
        "line_no", "ts", *METRIC_COLUMNS
    )
    assert_same_rows(
        parsed_df,
        [{"line_no": n, "ts": ts, **values} for n, (ts, values) in enumerate(readings)],
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.text("0 1a-:\t\x00é"),
            st.sampled_from(list(EXPECTED_PARSE_STATUSES)),
        ),
        min_size=30,
    )
)
def test_each_line_is_exactly_one_of_valid_noise_or_rejected(spark, lines):
    lines_df = make_lines_df(spark, lines)
    classified_df = classify_lines(lines_df)
    noise_df = lines_df.select("line_no").subtract(
        drop_noise(lines_df).select("line_no")
    )
    line_numbers_df = noise_df.union(
        get_valid_samples(classified_df).select("line_no")
    ).union(get_rejected_lines(classified_df).select("line_no"))
    assert sorted(row.line_no for row in line_numbers_df.collect()) == list(
        range(len(lines))
    )


@fast_hypothesis_settings
@given(readings_strategy)
def test_cells_and_documents_round_trip(spark, readings):
    samples_df = make_df(
        spark,
        "machine_samples",
        [sample(n, n, ts, **values) for n, (ts, values) in enumerate(readings)],
    )
    columns = ["host_id", "ts", *METRIC_COLUMNS]
    cells_df = explode_cells(encode_rows(samples_df, ["host_id"]))
    history_df = cells_df.withColumns({"written_ts": F.lit(at(0)), "put_id": F.lit(0)})
    assert_same_rows(
        decode_rows(get_latest_rows(history_df)).select(columns),
        samples_df.select(columns),
    )
    mem_free_by_host = {
        cell.host_id: struct.unpack(">i", cell.cell_value)[0]
        for cell in cells_df.filter("qualifier = 'fm'").collect()
    }
    assert mem_free_by_host == {
        n: values["mem_free"] for n, (_, values) in enumerate(readings)
    }
    for doc_col in (document(), document(ISO_TIME_FORMAT)):
        documents_df = samples_df.select("host_id", doc_col.alias("doc"))
        assert_same_rows(
            parse_documents(documents_df).select(columns), samples_df.select(columns)
        )


@fast_hypothesis_settings
@given(st.lists(st.binary(max_size=6), min_size=50))
def test_utf8_decoding_matches_python(spark, values):
    messages_df = make_df(
        spark, "topic_messages", [{"msg_value": value} for value in values]
    )
    decoded_rows = messages_df.select(
        "msg_value", decode_utf8("msg_value").alias("text")
    ).collect()
    assert all(
        row.text == row.msg_value.decode(errors="replace") for row in decoded_rows
    )


def test_document_parsing_matches_strict_json_parser(spark, awkward_data):
    def reject_constant(constant):
        raise ValueError(constant)

    documents = collect_records(query_duckdb(awkward_data, "FROM indexed_docs"))
    expected = []
    for row in documents:
        try:
            fields = json.loads(row["doc"], parse_constant=reject_constant)
        except ValueError:
            fields = None
        is_object = isinstance(fields, dict)
        values = {
            metric.column: fields.get(metric.json_field) if is_object else None
            for metric in METRICS
        }
        int32_values = {
            name: v if type(v) is int and -(2**31) <= v < 2**31 else None
            for name, v in values.items()
        }
        expected.append(
            {"doc_id": row["doc_id"], "is_broken": not is_object, **int32_values}
        )
    parsed_df = parse_documents(make_df(spark, "indexed_docs", documents))
    assert_same_rows(
        parsed_df.select(
            "doc_id", F.expr("status = 'broken' AS is_broken"), *METRIC_COLUMNS
        ),
        expected,
    )


def _parse_leniently(text: str) -> dict | None:
    raw_tokens = re.split(
        r"[ \t\n\x0b\f\r]+", text.strip("".join(map(chr, range(33))))
    )[:19]
    tokens = [
        "".join(
            str(unicodedata.decimal(c)) if c.isdecimal() and ord(c) < 0x10000 else c
            for c in token
        )
        for token in raw_tokens
    ]
    ts_match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(\D.*)?",
        " ".join(tokens[17:]),
        re.A | re.S,
    )
    if not ts_match or not all(
        re.fullmatch(r"[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31
        for t in tokens[:17]
    ):
        return None
    year, month, day, hour, minute, second = ts_fields = tuple(
        map(int, ts_match.groups()[:6])
    )
    year, month = divmod(year * 12 + month - 1, 12)
    ts = datetime(year, month + 1, 1, tzinfo=UTC) + timedelta(
        day - 1, hours=hour, minutes=minute, seconds=second
    )
    is_recovered = (
        tokens != raw_tokens
        or ts_match[7] is not None
        or ts.timetuple()[:6] != ts_fields
    )
    return {
        **dict(zip(METRIC_COLUMNS, map(int, tokens))),
        "ts": ts,
        "recovered": is_recovered,
    }


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_lenient_parser_matches_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lines = collect_records(
        query_duckdb(
            data_dir,
            "SELECT DISTINCT capture_id, line_no, host_id, line FROM collector_lines",
        )
    )
    expected = [
        row | parsed for row in lines if (parsed := _parse_leniently(row.pop("line")))
    ]
    assert any(row["recovered"] for row in expected)
    assert_same_rows(parse_lenient(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_quarantine_recovery_matches_lenient_ingestion(spark, request, data):
    data_dir = request.getfixturevalue(data)
    write_order_sql = """
        SELECT src_partition, src_offset, host_id, outcome AS reason, line FROM topic_outcomes
        WHERE line IS NOT NULL ORDER BY batch_id, src_partition, src_offset
    """
    lines = collect_records(query_duckdb(data_dir, render_sql(write_order_sql)))
    samples = [
        row | parsed for row in lines if (parsed := _parse_leniently(row.pop("line")))
    ]
    latest_by_key = {(row["host_id"], row["ts"]): row for row in samples}
    columns = (*POSITION_COLUMNS, "host_id", "reason", "ts", *METRIC_COLUMNS)
    expected = [
        {name: row[name] for name in columns}
        | {"is_current": latest_by_key[row["host_id"], row["ts"]] is row}
        for row in samples
        if row["reason"] != "valid"
    ]
    assert expected
    assert_same_rows(
        parse_documents(recover_quarantined_lines(spark, data_dir)).select(
            *columns, "is_current"
        ),
        expected,
    )
