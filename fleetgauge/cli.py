"""Command-line interface. Run ``python -m fleetgauge``, or pass ``fleetgauge/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import time
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.jobs.catalog import discover_jobs
from fleetgauge.schema import BATCH_SECONDS, METRICS_TOPIC
from fleetgauge.session import build_session
from fleetgauge.sources.growing_logs import follow_log_files
from fleetgauge.sources.log_files import stream_log_files
from fleetgauge.sources.rotated_logs import ROTATIONS, follow_rotated_logs
from fleetgauge.sources.tables import SCHEMAS, stream_files
from fleetgauge.sources.topic import FolderTopic, KafkaTopic
from fleetgauge.stores.archive import Archive
from fleetgauge.stores.loading import backfill
from fleetgauge.stores.remote import ElasticsearchIndex, HBaseTable
from fleetgauge.streaming.backlog import BoundedConsumer
from fleetgauge.streaming.collector import Collector, LogIntake
from fleetgauge.streaming.consumer import (
    SINGLE_HOST_POLICY,
    Consumer,
    ConsumerPolicy,
    Stores,
)
from fleetgauge.streaming.follower import LogFollower
from fleetgauge.streaming.recovery import recover_quarantined, replay_missed


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name, job in discover_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
    else:
        arguments.command(
            SparkSession.getActiveSession() or build_session(arguments.cores), arguments
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetgauge", description="Collect, store and analyse machine metrics."
    )
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=None)

    run = commands.add_parser(
        "run", help="run one job over a folder of exported tables"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of exported tables")
    run.add_argument("--work", help="folder for the tables that the job keeps")
    run.add_argument(
        "--out", help="new folder for the result; without it the first rows are shown"
    )
    run.set_defaults(command=_run)

    collect = commands.add_parser(
        "collect", help="send captured lines to the topic and the audit log"
    )
    collect.add_argument(
        "--lines", required=True, help="folder of captured lines as Parquet"
    )
    collect.add_argument(
        "--logs",
        help="folder into which text logs are shipped; their lines are added to --lines",
    )
    collect.add_argument("--audit", required=True, help="folder of the audit log")
    _add_stream_options(collect)
    collect.set_defaults(command=_run_collect)

    tail = commands.add_parser(
        "tail", help="ship the lines of logs that are still being written"
    )
    tail.add_argument(
        "--logs", required=True, help="folder in which the collectors write their logs"
    )
    tail.add_argument(
        "--pattern",
        default="*",
        help="names of the live logs, as opposed to rotated ones",
    )
    tail.add_argument(
        "--rotation",
        choices=ROTATIONS,
        help="follow each log into the files that it is rotated to",
    )
    tail.add_argument(
        "--max-bytes",
        type=int,
        help="per step, shared evenly among the logs that have new bytes",
    )
    tail.add_argument("--audit", required=True, help="folder of the audit log")
    _add_stream_options(tail)
    tail.set_defaults(command=_run_tail)

    consume = commands.add_parser(
        "consume", help="store the topic's samples in the keyed table and the index"
    )
    _add_store_options(consume)
    consume.add_argument(
        "--hbase-table", help="write this HBase table instead of the folder's"
    )
    consume.add_argument(
        "--es-nodes",
        help="write the index on these Elasticsearch nodes instead of the folder's",
    )
    consume.add_argument("--es-index", default="samples")
    consume.add_argument(
        "--start",
        choices=("earliest", "latest"),
        default="earliest",
        help="on the first run",
    )
    consume.add_argument(
        "--max-messages",
        type=int,
        help="per step: of each partition of a folder, or of all on Kafka",
    )
    consume.add_argument(
        "--keep",
        choices=("all", "first"),
        default="all",
        help="samples to keep of each batch",
    )
    consume.add_argument(
        "--ignore-hosts",
        action="store_true",
        help="share row keys and batches among all hosts",
    )
    consume.add_argument(
        "--on-error", choices=("quarantine", "fail_batch", "stop"), default="quarantine"
    )
    consume.add_argument(
        "--lenient",
        action="store_true",
        help="accept rolled-over dates and foreign digits",
    )
    consume.add_argument(
        "--zone",
        default="UTC",
        help="whose wall clock the collectors print, like Europe/Berlin",
    )
    consume.add_argument(
        "--no-revise",
        action="store_true",
        help="never replace a batch's sample by a late one",
    )
    consume.add_argument(
        "--single-host",
        action="store_true",
        help="short for --start latest --keep first --ignore-hosts --lenient --on-error stop",
    )
    _add_stream_options(consume)
    consume.set_defaults(command=_run_consume)

    recover = commands.add_parser(
        "recover", help="store the quarantined lines that the lenient parser can read"
    )
    _add_store_options(recover)
    recover.add_argument("--topic", default=METRICS_TOPIC)
    recover.add_argument(
        "--ignore-hosts", action="store_true", help="as given to that consumer"
    )
    recover.add_argument("--zone", default="UTC", help="as given to that consumer")
    recover.set_defaults(command=_run_recover)

    replay = commands.add_parser(
        "replay-missed", help="store the messages that arrived while no consumer was up"
    )
    _add_store_options(replay)
    replay.add_argument(
        "--topic-folder",
        required=True,
        help="folder of a file-backed topic, or an export",
    )
    replay.add_argument("--topic", default=METRICS_TOPIC)
    replay.add_argument(
        "--runs", required=True, help="Parquet table of the consumer's runs"
    )
    replay.add_argument(
        "--lenient", action="store_true", help="as given to that consumer"
    )
    replay.add_argument("--zone", default="UTC", help="as given to that consumer")
    replay.set_defaults(command=_run_replay_missed)

    load = commands.add_parser(
        "backfill", help="load a folder of log files into an archive"
    )
    load.add_argument("--logs", required=True)
    load.add_argument("--archive", required=True)
    load.add_argument(
        "--zone",
        default="UTC",
        help="whose wall clock the logs print, like Europe/Berlin",
    )
    load.set_defaults(
        command=lambda spark, args: backfill(spark, args.logs, args.archive, args.zone)
    )

    superseded = commands.add_parser(
        "superseded",
        help="list the folders that stores no longer use, for you to delete",
    )
    _add_store_options(superseded, required=False)
    superseded.add_argument("--archive", help="folder of an archive")
    superseded.set_defaults(command=_run_superseded, topic=METRICS_TOPIC)
    return parser


def _add_store_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--stores",
        required=required,
        help="folder of the table, the index and the quarantine",
    )
    parser.add_argument(
        "--table", help="name under which the keyed table is kept in Spark's catalog"
    )
    parser.add_argument("--index-folder", help="keep the index here instead")


def _stores(spark: SparkSession, arguments: argparse.Namespace) -> Stores:
    return Stores.in_folder(
        spark,
        arguments.stores,
        arguments.topic,
        arguments.table,
        arguments.index_folder,
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--topic-folder", help="folder of a file-backed topic")
    backend_group.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", default=METRICS_TOPIC)
    parser.add_argument(
        "--checkpoint", required=True, help="folder in which progress is saved"
    )
    parser.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping when caught up",
    )
    parser.add_argument(
        "--every",
        type=int,
        default=BATCH_SECONDS,
        help="seconds between steps under --follow",
    )


def _topic(
    spark: SparkSession, arguments: argparse.Namespace
) -> FolderTopic | KafkaTopic:
    if arguments.brokers:
        return KafkaTopic(spark, arguments.brokers, arguments.topic)
    return FolderTopic(spark, arguments.topic_folder, arguments.topic)


def _read_messages(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    topic = _topic(spark, arguments)
    start = "latest" if arguments.single_host else arguments.start
    if isinstance(topic, KafkaTopic):
        return (
            topic.subscribe(start, arguments.max_messages)
            if arguments.max_messages
            else topic.subscribe(start)
        )
    if start == "latest":
        return topic.subscribe_from_latest(f"{arguments.checkpoint}/first_start")
    return topic.subscribe()


def _await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until any query fails or is stopped, then stop all of them."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    if arguments.work and "work_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.job} keeps no tables, so it takes no --work")
    result = job(
        spark,
        arguments.data,
        **({"work_dir": arguments.work} if arguments.work else {}),
    )
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        result.show(truncate=60)


def _run_collect(spark: SparkSession, arguments: argparse.Namespace) -> None:
    intake_queries = []
    if arguments.logs:
        intake = LogIntake(spark, arguments.lines, f"{arguments.checkpoint}/logs")
        logs = stream_log_files(spark, arguments.logs)
        if arguments.follow:
            intake_queries.append(intake.start(logs, arguments.every))
        else:
            intake.drain(logs)
    collector = Collector(
        spark, _topic(spark, arguments), arguments.audit, arguments.checkpoint
    )
    lines = stream_files(spark, arguments.lines, SCHEMAS["collector_lines"])
    if arguments.follow:
        _await_queries([*intake_queries, *collector.start(lines, arguments.every)])
    else:
        collector.drain(lines)


def _run_tail(spark: SparkSession, arguments: argparse.Namespace) -> None:
    follower = LogFollower(
        spark, _topic(spark, arguments), arguments.audit, arguments.checkpoint
    )
    tail_logs = (
        partial(follow_rotated_logs, rotation=arguments.rotation)
        if arguments.rotation
        else follow_log_files
    )
    lines = tail_logs(
        spark, arguments.logs, arguments.pattern, max_bytes=arguments.max_bytes
    )
    if arguments.follow:
        _await_queries([follower.start(lines, arguments.every)])
    else:
        follower.drain(lines)


def _run_consume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    local_stores = _stores(spark, arguments)
    table = (
        HBaseTable(arguments.hbase_table)
        if arguments.hbase_table
        else local_stores.table
    )
    index = local_stores.index
    if arguments.es_nodes:
        index = ElasticsearchIndex(
            arguments.es_nodes, arguments.es_index, topic=arguments.topic
        )
    stores = Stores(table, index, local_stores.quarantine)
    policy = ConsumerPolicy(
        arguments.keep,
        not arguments.ignore_hosts,
        arguments.on_error,
        arguments.lenient,
    )
    revise = stores.can_withdraw and not arguments.no_revise
    policy = replace(
        SINGLE_HOST_POLICY if arguments.single_host else policy,
        revise=revise,
        zone=arguments.zone,
    )
    if arguments.max_messages is not None and arguments.topic_folder:
        _run_bounded_consume(spark, arguments, stores, policy)
        return
    consumer = Consumer(spark, stores, arguments.checkpoint, policy)
    if arguments.follow:
        try:
            _await_queries(
                [consumer.start(_read_messages(spark, arguments), arguments.every)]
            )
        finally:
            consumer.finish_merges()
    else:
        consumer.drain(_read_messages(spark, arguments))


def _run_bounded_consume(
    spark: SparkSession,
    arguments: argparse.Namespace,
    stores: Stores,
    policy: ConsumerPolicy,
) -> None:
    topic = _topic(spark, arguments)
    checkpoint = arguments.checkpoint
    start_from_latest = arguments.single_host or arguments.start == "latest"
    start_offsets = (
        topic.bookmark(f"{checkpoint}/first_start") if start_from_latest else None
    )
    consumer = BoundedConsumer(
        spark, topic, stores, checkpoint, arguments.max_messages, policy, start_offsets
    )
    consumer.work_off()
    while arguments.follow:
        time.sleep(arguments.every)
        consumer.work_off()


def _run_superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    paths = Archive(spark, arguments.archive).superseded() if arguments.archive else []
    if arguments.stores:
        stores = _stores(spark, arguments)
        paths += [
            path
            for table in (stores.table.rows, stores.index, stores.quarantine)
            for path in table.superseded()
        ]
    print(*paths, sep="\n")


def _run_recover(spark: SparkSession, arguments: argparse.Namespace) -> None:
    n_samples = recover_quarantined(
        _open_existing_stores(spark, arguments),
        not arguments.ignore_hosts,
        arguments.zone,
    )
    print(f"samples recovered: {n_samples}")


def _run_replay_missed(spark: SparkSession, arguments: argparse.Namespace) -> None:
    messages = FolderTopic(spark, arguments.topic_folder, arguments.topic).read()
    runs = spark.read.schema(SCHEMAS["consumer_runs"]).parquet(arguments.runs)
    outcomes = replay_missed(
        messages,
        runs,
        _open_existing_stores(spark, arguments),
        arguments.lenient,
        arguments.zone,
    )
    for outcome, count in sorted(outcomes.groupBy("outcome").count().collect()):
        print(f"{outcome}: {count}")


def _open_existing_stores(spark: SparkSession, arguments: argparse.Namespace) -> Stores:
    stores = _stores(spark, arguments)
    if not stores.table.rows.folder.exists():
        raise SystemExit(f"{arguments.stores} holds no keyed table")
    return stores
