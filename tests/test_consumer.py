"""Consumer tests covering micro-batches, crashes and restarts. All input lines are synthetic."""

import os
from collections import defaultdict
from threading import current_thread

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from fleetgauge.filesystem import Location
from fleetgauge.jobs.catalog import discover_jobs
from fleetgauge.jobs.expected import render_sql, load_expected_sql
from fleetgauge.jobs.ingestion import ingest_live_topic, ingest_strict_batches
from fleetgauge.operators.delivery import get_missed_messages, get_messages_during_runs
from fleetgauge.sources.tables import STEP_BYTES_SETTING, table_path
from fleetgauge.sources.topic import KafkaTopic
from fleetgauge.stores import table as tables
from fleetgauge.stores.remote import ElasticsearchIndex, HBaseTable
from fleetgauge.streaming.consumer import (
    SINGLE_HOST_POLICY,
    Consumer,
    ConsumerPolicy,
    Stores,
)
from fleetgauge.streaming.ledger import BATCHES_PER_DAY, BatchLedger
from fleetgauge.streaming.recovery import recover_quarantined, replay_missed
from fleetgauge.streaming.runs import SingleHostRunSimulator
from tests.rig import HEADER, ConsumerHarness, make_tagged_line
from tests.support import (
    assert_same_rows,
    at,
    corrupt_files,
    fail_once,
    read_files_recursively,
    make_df,
    make_message,
    get_physical_plan,
    query_duckdb,
    collect_records,
    write_file,
    write_tables,
)

BATCHES = [
    [make_tagged_line("A", 0), make_tagged_line("B", 1)],
    ["", "procs"],
    ["", make_tagged_line("C", 2), make_tagged_line("D", 3)],
    [make_tagged_line("E", 0), make_tagged_line("F", 4)],
]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ({"keep": "all"}, ("BCDEF", "ABCDEF")),
        ({"keep": "first", "per_host": False}, ("CE", "ACE")),
        ({"keep": "first"}, ("CE", "ACE")),
        ({"keep": "first", "revise": False}, ("CE", "ACE")),
    ],
)
def test_table_upserts_and_index_appends(spark, tmp_path, policy, expected):
    harness = ConsumerHarness(spark, tmp_path, **policy)
    for batch, lines in enumerate(BATCHES):
        harness.deliver(batch, *lines)
        harness.run()
    assert harness.contents() == expected
    assert harness.stores.table.read().count() == 17 * len(expected[0])

    files_before = read_files_recursively(tmp_path / "stores")
    harness.run()
    assert read_files_recursively(tmp_path / "stores") == files_before


@pytest.mark.parametrize("policy", [{"keep": "all"}, {"keep": "first"}])
def test_running_consumer_lists_each_directory_once(
    spark, settings, tmp_path, monkeypatch, policy
):
    settings({STEP_BYTES_SETTING: "1"})
    harness = ConsumerHarness(spark, tmp_path, **policy)
    for batch, tag in enumerate("ABCD"):
        harness.deliver(batch, make_tagged_line(tag, batch), HEADER)
        os.utime(
            tmp_path / "topic" / f"{harness.offset}.parquet", (batch + 1, batch + 1)
        )
    listed_paths, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    harness.run()
    assert listed_paths and len(listed_paths) == len(set(listed_paths))
    assert harness.contents() == ("ABCD", "ABCD")
    assert len(harness.stores.index.read().inputFiles()) == 4
    assert len(harness.stores.quarantine.parts()) == 4


def test_compaction_runs_in_background_and_external_readers_see_no_duplicates(
    spark, settings, tmp_path, monkeypatch
):
    settings({STEP_BYTES_SETTING: "1"})
    monkeypatch.setattr(tables, "_MERGE_EVERY", 2)
    monkeypatch.setattr("fleetgauge.stores.document_index._SMALL_FILES", 4)
    thread_names = set()
    original_merge = tables.Table._merge
    monkeypatch.setattr(
        tables.Table,
        "_merge",
        lambda *args: thread_names.add(current_thread().name) or original_merge(*args),
    )
    harness = ConsumerHarness(spark, tmp_path, keep="first")
    for batch, tag in enumerate("ABCDE"):
        harness.deliver(batch, make_tagged_line(tag, batch), HEADER)
    harness.run()
    assert thread_names == {"merges_0"}
    assert [(part.first, part.last) for part in harness.stores.quarantine.parts()] == [
        (0, 3),
        (4, 4),
    ]
    assert len(harness.stores.index.read().inputFiles()) == 2
    assert harness.contents() == ("ABCDE", "ABCDE")
    assert spark.read.json(str(tmp_path / "stores" / "index")).count() == 5


@pytest.mark.parametrize("per_host", [True, False])
def test_recovery_preserves_original_message_order(
    spark, tmp_path, monkeypatch, per_host
):
    harness = ConsumerHarness(spark, tmp_path, per_host=per_host)
    past_year_9999 = make_tagged_line("E", 0).replace("2024-09", "9999-13")
    harness.deliver(
        0,
        make_tagged_line("A", 0),
        make_tagged_line("B", 0) + "Z",
        make_tagged_line("C", 1) + ".5",
        make_tagged_line("D", 1),
        past_year_9999,
        HEADER,
    )
    harness.run()
    assert harness.contents() == ("AD", "AD")

    fail_once(monkeypatch, harness.stores.index, "append")
    with pytest.raises(RuntimeError, match="made up"):
        recover_quarantined(harness.stores, per_host)
    assert recover_quarantined(harness.stores, per_host) == 2
    assert harness.contents() == ("BD", "ABCD")

    files_before = read_files_recursively(tmp_path / "stores")
    assert recover_quarantined(harness.stores, per_host) == 0
    assert read_files_recursively(tmp_path / "stores") == files_before


@pytest.mark.parametrize("keep", ["all", "first"])
def test_noise_only_batch_writes_nothing(spark, tmp_path, keep):
    harness = ConsumerHarness(spark, tmp_path, keep=keep)
    harness.deliver(0, "", "procs")
    harness.run()
    assert read_files_recursively(tmp_path / "stores") == {}
    assert (tmp_path / "stores" / "table").is_dir()


@pytest.mark.parametrize(
    ("on_error", "stored"), [("quarantine", "GH"), ("fail_batch", "H")]
)
def test_error_policy_applies_to_malformed_line_in_later_micro_batch(
    spark, tmp_path, on_error, stored
):
    harness = ConsumerHarness(spark, tmp_path, keep="first", on_error=on_error)
    for batch, text in (
        (0, make_tagged_line("G", 5)),
        (0, HEADER),
        (1, make_tagged_line("H", 6)),
    ):
        harness.deliver(batch, text)
        harness.run()
    assert harness.contents() == (stored, stored)
    assert harness.reasons() == ["too_few_tokens"]


@pytest.mark.parametrize("keep", ["all", "first"])
def test_stop_on_error_stores_earlier_batches_and_restart_stores_the_rest(
    spark, tmp_path, keep
):
    harness = ConsumerHarness(spark, tmp_path, keep=keep, on_error="stop")
    for batch, lines in enumerate(
        [
            [make_tagged_line("F", 4)],
            [make_tagged_line("G", 5), None],
            [make_tagged_line("H", 6), HEADER],
        ]
    ):
        harness.deliver(batch, *lines)
    with pytest.raises(StreamingQueryException, match="null_value"):
        harness.run()
    assert harness.contents() == ("F", "F")
    harness.policy = ConsumerPolicy(keep=keep)
    harness.run()
    assert harness.contents() == ("FGH", "FGH") and harness.reasons() == [
        "null_value",
        "too_few_tokens",
    ]


@pytest.mark.parametrize(
    ("revise", "stored"),
    [(True, ["B", "BC", "AC", "AC"]), (False, ["B", "BC", "BC", "BC"])],
)
def test_late_line_that_sorts_first_replaces_sample_only_when_revising(
    spark, tmp_path, revise, stored
):
    harness = ConsumerHarness(spark, tmp_path, keep="first", revise=revise)
    for (batch, tag, partition), expected in zip(
        [(0, "B", 1), (900, "C", 0), (0, "A", 0), (0, "Z", 0)], stored
    ):
        harness.deliver(batch, make_tagged_line(tag, ord(tag)), partition=partition)
        harness.run()
        assert harness.contents() == (expected, expected)
    assert harness.reasons() == []


def test_retraction_restores_overwritten_sample(spark, tmp_path, monkeypatch):
    harness = ConsumerHarness(spark, tmp_path, keep="first")
    harness.deliver(0, make_tagged_line("A", 0))
    harness.deliver(1, make_tagged_line("B", 0), partition=1)
    harness.run()
    assert harness.contents() == ("B", "AB")
    harness.deliver(1, make_tagged_line("C", 1))
    fail_once(monkeypatch, harness.stores.index, "withdraw")
    with pytest.raises(StreamingQueryException, match="made up"):
        harness.run()
    harness.run()
    assert harness.contents() == ("AC", "AC")
    harness.stores.table.rows.compact()
    assert harness.contents() == ("AC", "AC")


def test_micro_batch_with_old_and_new_lines_reads_only_matching_ledger_entries(
    spark, tmp_path, monkeypatch
):
    harness = ConsumerHarness(spark, tmp_path, keep="first")
    batches_per_month = 30 * BATCHES_PER_DAY
    batches = [
        day * BATCHES_PER_DAY + n for day in (0, 10, 20, 30) for n in range(-3, 4)
    ]
    batch_host_pairs = [(batch, host_id) for batch in batches for host_id in (1, 2)]
    rows = [
        make_message(n, 2 * batch, make_tagged_line("o", 2 * batch), host_id, 1)
        for n, (batch, host_id) in enumerate(batch_host_pairs)
    ]
    write_file(tmp_path / "topic", "history", "topic_messages", rows)
    harness.run()
    corrupt_files(sorted(tmp_path.glob("progress/choices/*/day=*/*.parquet"))[1:-1])
    unaffected_files = read_files_recursively(tmp_path / "stores/index/day=2024-10-20")

    lookups = []
    original_entries_of = BatchLedger.entries_of
    monkeypatch.setattr(
        BatchLedger,
        "entries_of",
        lambda *args: lookups.append(original_entries_of(*args)) or lookups[-1],
    )
    harness.deliver(0, make_tagged_line("A", 1))
    harness.deliver(batches_per_month, make_tagged_line("B", 2 * batches_per_month + 1))
    harness.run()
    (entries_df,), first_batch_id = lookups, int(at(0).timestamp()) // 2
    assert sorted(
        (row.batch_id - first_batch_id, row.host_id) for row in entries_df.collect()
    ) == [(0, 1), (batches_per_month, 1)]
    assert (
        f"And(GreaterThanOrEqual(batch_id,{first_batch_id}),LessThanOrEqual(batch_id,{first_batch_id}))"
        in get_physical_plan(entries_df)
    )
    assert harness.contents() == ("AB" + "o" * (len(rows) - 2),) * 2
    assert (
        unaffected_files
        and unaffected_files.items()
        <= read_files_recursively(tmp_path / "stores/index").items()
    )


def test_retraction_restores_sample_that_arrived_days_late(spark, tmp_path):
    harness = ConsumerHarness(spark, tmp_path, keep="first")
    harness.deliver(3 * BATCHES_PER_DAY, make_tagged_line("A", 0))
    harness.deliver(9 * BATCHES_PER_DAY, make_tagged_line("B", 0), partition=1)
    harness.run()
    harness.stores.table.rows.compact()
    harness.deliver(9 * BATCHES_PER_DAY, make_tagged_line("C", 1))
    harness.run()
    assert harness.contents() == ("AC", "AC")


def test_micro_batch_reports_observed_metrics_and_runs_one_job_besides_writes(
    spark, tmp_path
):
    harness = ConsumerHarness(spark, tmp_path)
    harness.deliver(
        0,
        make_tagged_line("A", 0),
        make_tagged_line("B", 0),
        make_tagged_line("C", 1),
        "",
        "procs",
        HEADER,
    )
    query = Consumer(spark, harness.stores, str(tmp_path / "progress")).start(
        harness.topic.subscribe()
    )
    query.awaitTermination()
    (progress,) = query.recentProgress
    assert progress.observedMetrics["lines"].asDict() == {
        "n_messages": 6,
        "n_noise": 2,
        "n_malformed": 1,
        "n_samples": 3,
    }
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 4


def test_small_micro_batch_disables_aqe_only_in_stream_session(
    spark, tmp_path, monkeypatch
):
    harness = ConsumerHarness(spark, tmp_path)
    aqe_settings = []

    def record_aqe_settings(label, samples):
        aqe_settings.extend(
            session.conf.get("spark.sql.adaptive.enabled")
            for session in (samples.sparkSession, spark)
        )

    monkeypatch.setattr(harness.stores.table, "upsert", record_aqe_settings)
    harness.deliver(0, make_tagged_line("A", 0))
    harness.run()
    assert aqe_settings == ["false", "true"]


def test_starting_from_latest_offsets_does_not_read_backlog(spark, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    harness = ConsumerHarness(spark, tmp_path)
    for partition in (0, 2):
        harness.deliver(0, *[make_tagged_line("o", 0)] * 500, partition=partition)
    messages_df = harness.topic.subscribe_from_latest(str(tmp_path / "start"))
    for partition, tag in enumerate("ABCD"):
        harness.deliver(1, make_tagged_line(tag, partition), partition=partition)
    query = Consumer(spark, harness.stores, str(tmp_path / "progress")).start(
        messages_df
    )
    query.awaitTermination()
    assert harness.contents() == ("ABCD", "ABCD")
    assert [progress.numInputRows for progress in query.recentProgress] == [4]
    assert (
        "And(EqualTo(src_partition,2),GreaterThanOrEqual(src_offset,1000))"
        in query._jsq.explainInternal(False)
    )


def test_outage_replay_preserves_newer_cells_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    harness = ConsumerHarness(spark, tmp_path)
    run_rows = [
        {"run_id": 1, "started_ts": at(2), "stopped_ts": at(4)},
        {"run_id": 2, "started_ts": at(6)},
    ]
    runs_df = make_df(spark, "consumer_runs", run_rows)
    harness.deliver(0, make_tagged_line("A", 0), HEADER)
    harness.deliver(1, make_tagged_line("B", 0), make_tagged_line("C", 1))
    harness.deliver(
        2,
        make_tagged_line("D", 1),
        make_tagged_line("E", 2),
        make_tagged_line("F", 2),
        "",
    )
    harness.deliver(3, make_tagged_line("G", 3))
    harness.run(messages=get_messages_during_runs(harness.topic.subscribe(), runs_df))
    assert harness.contents() == ("BCG", "BCG")
    assert "Or(LessThan(arrival_ts" in get_physical_plan(
        get_missed_messages(harness.topic.read(), runs_df)
    )

    fail_once(monkeypatch, harness.stores.table, "upsert")
    with pytest.raises(RuntimeError, match="made up"):
        replay_missed(harness.topic.read(), runs_df, harness.stores)
    outcomes = [
        row.outcome
        for row in replay_missed(harness.topic.read(), runs_df, harness.stores)
        .sort("src_offset")
        .collect()
    ]
    assert outcomes == [
        "stale",
        "too_few_tokens",
        "replaced",
        "stale",
        "inserted",
        "noise",
    ]
    assert harness.contents() == ("BDFG", "ABCDEFG") and harness.reasons() == [
        "too_few_tokens"
    ]

    files_before = read_files_recursively(tmp_path / "stores")
    replay_missed(harness.topic.read(), runs_df, harness.stores)
    assert read_files_recursively(tmp_path / "stores") == files_before


def test_single_host_run_simulator_matches_real_consumer(spark, tmp_path):
    harness = ConsumerHarness(spark, tmp_path)
    harness.policy = SINGLE_HOST_POLICY
    harness.deliver(0, make_tagged_line("o", 9), HEADER)
    messages_df = harness.topic.subscribe_from_latest(str(tmp_path / "start"))
    dropped_line = make_tagged_line("o", 1)
    later_batches = [
        [make_tagged_line("A", 0) + "Z", dropped_line],
        [""],
        [make_tagged_line("B", 0)],
        [dropped_line, "cut 1", None],
        [dropped_line],
    ]
    for batch, lines in enumerate(later_batches, start=1):
        harness.deliver(batch, *lines)
    with pytest.raises(StreamingQueryException, match="'src_offset': 7.*cut 1"):
        harness.run(messages=messages_df)

    simulated_stores = Stores.in_folder(spark, str(tmp_path / "reported"))
    runs_df = make_df(spark, "consumer_runs", [{"run_id": 1, "started_ts": at(2)}])
    simulator = SingleHostRunSimulator(
        spark, simulated_stores, str(tmp_path / "report"), runs_df
    )
    simulator.drain(harness.topic.subscribe())
    assert [
        row.src_offset
        for row in simulator.report().filter("status = 'crashed'").collect()
    ] == [7]
    assert harness.contents() == ("B", "AB")
    assert_same_rows(
        simulated_stores.table.rows.read(), harness.stores.table.rows.read()
    )
    assert_same_rows(simulated_stores.index.read(), harness.stores.index.read())


def test_future_dated_message_does_not_drop_other_samples(spark, tmp_path):
    harness = ConsumerHarness(spark, tmp_path, keep="first")
    harness.deliver(16_000_000, "procs", make_tagged_line("Z", 99))
    harness.run()
    for batch, tag in enumerate("AB"):
        harness.deliver(batch, make_tagged_line(tag, batch))
    harness.run()
    assert harness.contents() == ("ABZ", "ABZ") and harness.reasons() == []


@pytest.mark.parametrize("keep", ["all", "first"])
def test_lenient_consumer_rolls_over_february_30(spark, tmp_path, keep):
    harness = ConsumerHarness(spark, tmp_path, keep=keep, lenient=True)
    harness.deliver(0, HEADER, make_tagged_line("A", 0).replace("09-30", "02-30"))
    harness.run()
    assert [row.row_key for row in harness.stores.table.rows.read().collect()] == [
        "2024-3-01 23:59:00"
    ]
    assert harness.contents() == ("A", "A") and harness.reasons() == ["too_few_tokens"]


@pytest.mark.parametrize("policy", [{"keep": "all"}, {"keep": "first"}])
@pytest.mark.parametrize(
    ("store", "method"),
    [("quarantine", "add"), ("table", "upsert"), ("index", "append")],
)
def test_restart_recovers_from_failed_write_to_any_store(
    spark, tmp_path, monkeypatch, policy, store, method
):
    harness = ConsumerHarness(spark, tmp_path, **policy)
    harness.deliver(0, make_tagged_line("A", 0), HEADER)
    harness.deliver(1, make_tagged_line("B", 1))
    fail_once(monkeypatch, getattr(harness.stores, store), method)
    with pytest.raises(StreamingQueryException, match="made up"):
        harness.run()
    harness.deliver(2, make_tagged_line("C", 2))
    harness.run()
    assert harness.contents() == ("ABC", "ABC")
    assert harness.reasons() == ["too_few_tokens"]


def test_runs_with_fresh_checkpoints_skip_backlog_and_share_stores(spark, tmp_path):
    harness = ConsumerHarness(spark, tmp_path)
    for run, (missed_tag, consumed_tag) in enumerate(("AB", "CD")):
        harness.deliver(run, make_tagged_line(missed_tag, ord(missed_tag)))
        messages_df = harness.topic.subscribe_from_latest(
            str(tmp_path / f"start-{run}")
        )
        harness.deliver(
            run, make_tagged_line(consumed_tag, ord(consumed_tag)), partition=run
        )
        harness.run(f"progress-{run}", messages_df)
    assert harness.contents() == ("BD", "BD")


@pytest.mark.parametrize(
    ("name", "table", "late"),
    [
        ("ingest_first_per_batch", "topic_messages", pc.field("src_partition") == 0),
        (
            "ingest_first_per_batch_documents",
            "topic_messages",
            pc.field("src_partition") == 0,
        ),
        ("ingest_strict_batches", "topic_messages", pc.field("src_partition") == 0),
        (
            "collect_to_stores",
            "collector_lines",
            pc.bit_wise_and(pc.field("line_no"), 1) == 0,
        ),
    ],
)
def test_incremental_run_with_late_rows_matches_full_load(
    spark, small_data, tmp_path, name, table, late
):
    source_table = pq.read_table(table_path(small_data, table))
    input_dir = tmp_path / f"{table}.parquet"
    input_dir.mkdir()
    for part_index, part in enumerate(
        (source_table.filter(~late), source_table.filter(late))
    ):
        pq.write_table(part, input_dir / f"{part_index}.parquet")
        result_df = discover_jobs()[name](spark, str(tmp_path), str(tmp_path / "work"))
    if name == "ingest_first_per_batch_documents":
        expected_sql = render_sql(
            "SELECT batch_id, src_partition, src_offset, doc FROM first_samples"
        )
        assert_same_rows(
            result_df.drop("doc_id"), query_duckdb(small_data, expected_sql)
        )
    else:
        assert_same_rows(result_df, query_duckdb(small_data, load_expected_sql(name)))


def test_index_holds_one_document_per_written_batch(spark, small_data, tmp_path):
    written_df = ingest_strict_batches(spark, small_data, str(tmp_path)).filter(
        "status = 'written'"
    )
    columns = ["batch_id", "src_partition", "src_offset"]
    assert_same_rows(
        Stores.in_folder(spark, str(tmp_path)).index.read().select(columns),
        written_df.select(columns),
    )


def test_live_consumer_stores_one_sample_per_host_and_batch_regardless_of_trigger_timing(
    spark, small_data
):
    rows = collect_records(ingest_live_topic(spark, small_data))
    assert (
        len(rows)
        == query_duckdb(small_data, load_expected_sql("parse_samples")).num_rows
    )
    assert len({row["trigger_ts"] for row in rows}) >= 3

    rows_by_batch = defaultdict(list)
    rows_by_key = defaultdict(list)
    triggers_by_partition = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["src_partition"], row["src_offset"])):
        rows_by_batch[row["host_id"], row["batch_id"]].append(row)
        rows_by_key[row["host_id"], row["row_key"]].append(row)
        triggers_by_partition[row["src_partition"]].append(row["trigger_ts"])
    for batch_rows in rows_by_batch.values():
        assert [row for row in batch_rows if row["is_stored"]] == [
            min(batch_rows, key=lambda row: row["trigger_ts"])
        ]
    for versions in rows_by_key.values():
        stored_rows = sorted(
            (row for row in versions if row["is_stored"]),
            key=lambda row: row["batch_id"],
        )
        assert [row for row in versions if row["is_current"]] == stored_rows[-1:]
    assert all(
        triggers == sorted(triggers) for triggers in triggers_by_partition.values()
    )


def test_remote_connectors_receive_expected_rows(spark, tmp_path):
    """Use Spark's Parquet writer in place of the connectors, which require running servers."""
    table = HBaseTable("samples", {"path": str(tmp_path / "rows")})
    index = ElasticsearchIndex(
        "nowhere.invalid", "samples", {"path": str(tmp_path / "documents")}
    )
    table.connector = index.connector = "parquet"
    harness = ConsumerHarness(spark, tmp_path)
    harness.stores = Stores(table, index, harness.stores.quarantine)
    harness.deliver(0, make_tagged_line("A", 0), make_tagged_line("B", 0))
    harness.run()

    rows_df = spark.read.parquet(str(tmp_path / "rows"))
    assert [(row.row_key, row.pwfrt) for row in rows_df.collect()] == [
        ("1|2024-9-30 23:59:00", ord("B"))
    ]
    assert [
        entry.split()[0] for entry in table.options["hbase.columns.mapping"].split(", ")
    ] == rows_df.columns
    documents = spark.read.parquet(str(tmp_path / "documents")).collect()
    assert len({document.doc_id for document in documents}) == 2
    assert {document.timestamp for document in documents} == {
        "Sep 30, 2024 11:59:00 PM"
    }


def test_connectors_receive_expected_options(spark, tmp_path, monkeypatch):
    """Stub the reader and writer to capture their options without connecting to a server."""
    options_by_connector = defaultdict(dict)
    lines_df = make_df(
        spark, "collector_lines", [{"host_id": 7, "line": make_tagged_line("A", 0)}]
    )
    kafka_schema = """
        key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP, timestampType INT,
        headers ARRAY<STRUCT<key: STRING, value: BINARY>>
    """
    kafka_df = spark.createDataFrame([], kafka_schema)
    harness = ConsumerHarness(spark, tmp_path)
    harness.deliver(0, make_tagged_line("A", 0))
    samples_df = ConsumerPolicy().read_lines(harness.topic.read())
    for io_class, io_method, result in (
        (DataStreamReader, "load", kafka_df),
        (DataFrameWriter, "save", None),
    ):
        monkeypatch.setattr(
            io_class,
            "format",
            lambda self, name: setattr(self, "connector", name) or self,
        )
        monkeypatch.setattr(
            io_class,
            "options",
            lambda self, **options: options_by_connector[self.connector].update(options)
            or self,
        )
        monkeypatch.setattr(io_class, io_method, lambda self, result=result: result)

    topic = KafkaTopic(spark, "broker.invalid:9092", "metrics")
    assert set(topic.subscribe("latest", 60).columns) == set(
        harness.topic.read().columns
    )
    topic.publish("step", lines_df)
    table = HBaseTable("samples")
    table.create_if_absent()
    Stores(
        table, ElasticsearchIndex("search.invalid", "docs"), harness.stores.quarantine
    ).write("step", samples_df)
    assert options_by_connector["kafka"] == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "metrics",
        "topic": "metrics",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 60,
        "includeHeaders": True,
    }
    assert (
        options_by_connector[HBaseTable.connector].items()
        >= {"hbase.table": "samples", "newtable": "5"}.items()
    )
    assert options_by_connector[ElasticsearchIndex.connector] == {
        "es.nodes": "search.invalid",
        "es.resource": "docs",
        "es.index.auto.create": "true",
        "es.mapping.id": "doc_id",
        "es.mapping.exclude": "doc_id",
    }


def test_revise_policy_is_rejected_for_remote_stores(spark, tmp_path):
    stores = Stores(
        HBaseTable("samples"), ElasticsearchIndex("search.invalid", "docs"), None
    )
    with pytest.raises(ValueError, match="revise=False"):
        Consumer(spark, stores, str(tmp_path), ConsumerPolicy(keep="first"))


@pytest.mark.parametrize(
    "policy", [{"keep": "last"}, {"on_error": "fail_batch"}, {"on_error": "shrug"}]
)
def test_invalid_policies_are_rejected(policy):
    with pytest.raises(ValueError):
        ConsumerPolicy(**policy)


def test_live_report_does_not_broadcast_the_index(spark, tmp_path):
    messages = [make_message(n, n, make_tagged_line("A", n)) for n in range(2)]
    report_df = ingest_live_topic(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert sorted((row.src_offset, row.is_stored) for row in report_df.collect()) == [
        (0, True),
        (1, False),
    ]
    assert "SortMergeJoin LeftOuter" in get_physical_plan(report_df)
