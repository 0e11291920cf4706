"""Consumer jobs that ingest the metrics topic into the keyed table and the document index."""

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.cells import row_key
from fleetgauge.functions.clock import slot
from fleetgauge.jobs._inputs import (
    stream_collector_lines,
    open_metrics_topic,
    workspace,
)
from fleetgauge.operators.batching import LINES_PER_TRANSACTION
from fleetgauge.operators.cells import decode_rows
from fleetgauge.operators.delivery import get_messages_during_runs
from fleetgauge.operators.parsing import to_lines
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.plans.shaping import repartition_by_row_count
from fleetgauge.schema import (
    BATCH_SECONDS,
    CAPTURE_POSITION,
    METRIC_COLUMNS,
    POSITION_COLUMNS,
    ROW_KEY,
)
from fleetgauge.sources.replay import ReplayFeed, replay
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.topic import FolderTopic
from fleetgauge.stores.document_index import DocumentIndex
from fleetgauge.streaming.backlog import BoundedConsumer
from fleetgauge.streaming.collector import Collector
from fleetgauge.streaming.consumer import Consumer, ConsumerPolicy, Stores
from fleetgauge.streaming.job import write_stream_to_parquet
from fleetgauge.streaming.recovery import recover_quarantined
from fleetgauge.streaming.runs import SingleHostRunSimulator, LoggedConsumer

# Keep one sample per two-second batch across the whole fleet, keyed by timestamp only.
FIRST_PER_BATCH_POLICY = ConsumerPolicy(keep="first", per_host=False)


def consume(
    spark: SparkSession, messages: DataFrame, work: str, policy: ConsumerPolicy
) -> Consumer:
    """Process all available messages in the stream and write them to stores under ``work``."""
    consumer = Consumer(
        spark, Stores.in_folder(spark, work), f"{work}/consumer", policy
    )
    consumer.drain(messages)
    return consumer


def ingest_first_per_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the first sample of each two-second batch to both stores and return the keyed table."""
    consumer = consume(
        spark,
        open_metrics_topic(spark, data_dir).subscribe(),
        workspace(spark, work_dir),
        FIRST_PER_BATCH_POLICY,
    )
    return consumer.stores.table.read().selectExpr(
        "row_key", "qualifier", "family", "hex(cell_value) AS value_hex", "batch_id"
    )


def ingest_first_per_batch_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the first sample of each two-second batch to both stores and return the document index."""
    consumer = consume(
        spark,
        open_metrics_topic(spark, data_dir).subscribe(),
        workspace(spark, work_dir),
        FIRST_PER_BATCH_POLICY,
    )
    return consumer.stores.index.read().select(
        "batch_id", *POSITION_COLUMNS, "doc_id", "doc"
    )


def ingest_strict_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the topic, failing any batch that contains a malformed line, and return each batch's outcome."""
    policy = ConsumerPolicy(keep="first", per_host=False, on_error="fail_batch")
    return consume(
        spark,
        open_metrics_topic(spark, data_dir).subscribe(),
        workspace(spark, work_dir),
        policy,
    ).batch_report()


def ingest_from_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate a consumer without committed offsets, which ingests only messages that arrive while it is running."""
    runs = read_table(spark, data_dir, "consumer_runs")
    received_messages = get_messages_during_runs(
        open_metrics_topic(spark, data_dir).subscribe(), runs
    ).drop("run_id")
    stores = consume(
        spark, received_messages, workspace(spark, work_dir), FIRST_PER_BATCH_POLICY
    ).stores
    documents = _with_is_current(
        get_messages_during_runs(stores.index.read(), runs), stores
    )
    return documents.select(
        "batch_id", *POSITION_COLUMNS, "run_id", "ts", "row_key", "is_current"
    )


def start_position(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the messages received by a consumer that skips the backlog on its first run and then commits offsets."""
    work = workspace(spark, work_dir)
    (first_start_micros,) = (
        read_table(spark, data_dir, "consumer_runs")
        .selectExpr("unix_micros(min(started_ts))")
        .first()
    )
    as_of = F.timestamp_micros(F.lit(first_start_micros).cast("long"))
    messages = open_metrics_topic(spark, data_dir).subscribe_from_latest(
        f"{work}/first_start", as_of
    )
    return write_stream_to_parquet(
        to_lines(messages).select(*POSITION_COLUMNS, "arrival_ts", "host_id", "line"),
        f"{work}/received",
    )


def skip_empty_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each host's first sample per batch and return the document count of each non-empty batch.

    Batches that contain only noise and malformed lines must not appear in the result.
    """
    policy = ConsumerPolicy(keep="first")
    stores = consume(
        spark,
        open_metrics_topic(spark, data_dir).subscribe(),
        workspace(spark, work_dir),
        policy,
    ).stores
    return (
        stores.index.read().groupBy("batch_id").agg(F.expr("count(*) AS n_documents"))
    )


def ingest_all_samples(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest every valid sample, keyed by host and timestamp, and return each row with its document count."""
    stores = consume(
        spark,
        open_metrics_topic(spark, data_dir).subscribe(),
        workspace(spark, work_dir),
        ConsumerPolicy(),
    ).stores
    rows = decode_rows(stores.table.rows.read())
    document_counts = (
        stores.index.read()
        .groupBy("host_id", "ts")
        .agg(F.expr("count(*) AS n_documents"))
    )
    return join_null_safe(rows, document_counts, ["host_id", "ts"], "left").selectExpr(
        *ROW_KEY,
        *METRIC_COLUMNS,
        *POSITION_COLUMNS,
        "coalesce(n_documents, 0) AS n_documents",
    )


def ingest_local_clocks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    zone: str = "Europe/Berlin",
) -> DataFrame:
    """Ingest samples from collectors that log local time in ``zone``, and return each document's UTC timestamp."""
    messages = open_metrics_topic(spark, data_dir).subscribe()
    stores = consume(
        spark, messages, workspace(spark, work_dir), ConsumerPolicy(zone=zone)
    ).stores
    return stores.index.read().select(*POSITION_COLUMNS, "host_id", "ts")


def recover_quarantined_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the topic, then reprocess the quarantined lines with the lenient parser.

    Returns the recovered documents with their original rejection reason and ``is_current``,
    which is false if a later message for the same host and second supersedes them in the table.
    """
    stores = consume(
        spark,
        open_metrics_topic(spark, data_dir).subscribe(),
        workspace(spark, work_dir),
        ConsumerPolicy(),
    ).stores
    recover_quarantined(stores)
    reasons = stores.quarantine.read().select(*POSITION_COLUMNS, "reason")
    # Filter first: once the quarantine is too large to broadcast, the join would shuffle and sort every document's text.
    recovered = _with_is_current(
        stores.index.read().filter("recovered").join(reasons, list(POSITION_COLUMNS)),
        stores,
    )
    return recovered.select(
        *POSITION_COLUMNS, "host_id", "reason", "ts", "doc", "is_current"
    )


def ingest_lenient(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest twice with the lenient parser: keeping all samples, then only each host's first per batch.

    Returns the documents from both runs. ``recovered`` flags lines that the strict parser rejects.
    """
    work = workspace(spark, work_dir)

    def ingest_documents(keep_mode: str) -> DataFrame:
        policy = ConsumerPolicy(keep=keep_mode, lenient=True)
        stores = consume(
            spark,
            open_metrics_topic(spark, data_dir).subscribe(),
            f"{work}/{keep_mode}",
            policy,
        ).stores
        documents = _with_is_current(stores.index.read(), stores).withColumn(
            "keep_mode", F.lit(keep_mode)
        )
        return documents.select(
            "keep_mode",
            *POSITION_COLUMNS,
            "host_id",
            "batch_id",
            "row_key",
            "doc",
            "recovered",
            "is_current",
        )

    return reduce(DataFrame.union, map(ingest_documents, ("all", "first")))


def ingest_until_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded run as a single-host consumer that skips the backlog and crashes on a malformed line.

    Returns the outcome of every batch in every run: written, empty, crashed, or lost (arrived after the crash).
    """
    work = workspace(spark, None)
    simulator = SingleHostRunSimulator(
        spark,
        Stores.in_folder(spark, work),
        work,
        read_table(spark, data_dir, "consumer_runs"),
    )
    for messages in replay(
        open_metrics_topic(spark, data_dir), order=[slot("arrival_ts", BATCH_SECONDS)]
    ):
        simulator.drain(messages)
    return simulator.report()


def ingest_live_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into a long-running consumer with a two-second processing-time trigger.

    The consumer stores the first sample it receives per host and batch. Returns every valid message
    with the trigger that processed it. ``python -m fleetgauge consume --follow`` runs the same consumer
    indefinitely, and also supports a Kafka topic and remote stores.
    """
    work = workspace(spark, None)
    stores = Stores.in_folder(spark, work)
    consumer = LoggedConsumer(
        spark, stores, f"{work}/consumer", ConsumerPolicy(keep="first", revise=False)
    )
    feed = ReplayFeed(
        open_metrics_topic(spark, data_dir),
        min_steps=3,
        order=("src_offset", "src_partition"),
    )
    query = consumer.start(feed.stream, every_seconds=BATCH_SECONDS)
    try:
        for _ in feed.deliveries():
            consumer.await_step(query)
        query.processAllAvailable()
    finally:
        query.stop()
    consumer.finish_merges()
    stored_positions = (
        stores.index.read()
        .selectExpr(*POSITION_COLUMNS, "true AS is_stored")
        .hint("merge")
    )
    received_messages = (
        consumer.log.read()
        .join(stored_positions, list(POSITION_COLUMNS), "left")
        .fillna({"is_stored": False})
    )
    return _with_is_current(received_messages, stores).select(
        *POSITION_COLUMNS,
        "host_id",
        "batch_id",
        "row_key",
        "trigger_ts",
        "is_stored",
        "is_current",
    )


class _SimulatedOutageError(RuntimeError):
    pass


class _FaultInjectingIndex(DocumentIndex):
    """A document index that fails the next write after ``is_down`` is set."""

    is_down = False
    was_hit = False

    def append(self, label: str, samples: DataFrame) -> None:
        if self.is_down:
            self.is_down, self.was_hit = False, True
            raise _SimulatedOutageError("recovery drill: the index is unreachable")
        super().append(label, samples)


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a recovery drill: inject a failure between a micro-batch's table write and index write, then restart.

    Returns the union of the index and the quarantine, in which every non-noise message must appear
    exactly once.
    """
    work = workspace(spark, None)
    stores = Stores.in_folder(spark, work)
    faulty_index = _FaultInjectingIndex(spark, stores.index.folder.path, gzipped=True)
    for step, messages in enumerate(
        replay(open_metrics_topic(spark, data_dir), min_steps=3)
    ):
        faulty_index.is_down = step > 0 and not faulty_index.was_hit
        consumer = Consumer(
            spark,
            Stores(stores.table, faulty_index, stores.quarantine),
            f"{work}/consumer",
        )
        failure_expected = faulty_index.is_down
        try:
            consumer.drain(messages)
        except StreamingQueryException:
            if not (failure_expected and faulty_index.was_hit):
                raise
            Consumer(spark, stores, f"{work}/consumer").drain(messages)

    # Many documents may share a row key. Compact first, as Spark only splits skewed keys when joining plain tables.
    stores.table.rows.compact()
    cell_counts = decode_rows(stores.table.rows.read()).selectExpr(
        *ROW_KEY, "n_metrics AS n_cells"
    )
    documents = stores.index.read().withColumn("row_key", row_key("ts"))
    stored_df = join_null_safe(documents, cell_counts, ROW_KEY, "left").selectExpr(
        *POSITION_COLUMNS,
        "host_id",
        "'stored' AS outcome",
        "row_key",
        "coalesce(n_cells, 0) AS n_cells",
    )
    rejected_df = stores.quarantine.read().selectExpr(
        *POSITION_COLUMNS, "host_id", "reason AS outcome", "0 AS n_cells"
    )
    return stored_df.unionByName(rejected_df, allowMissingColumns=True)


def drain_backlog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the backlog in micro-batches of at most 1,000 messages per partition, and return their counts and lag.

    The first consumer stops after one micro-batch, like a trial run, and a second resumes from the committed offsets.
    """
    work = workspace(spark, work_dir)
    for max_steps in (1, None):
        topic = open_metrics_topic(spark, data_dir)
        stores = Stores.in_folder(spark, work)
        consumer = BoundedConsumer(
            spark, topic, stores, f"{work}/consumer", LINES_PER_TRANSACTION
        )
        consumer.work_off(max_steps)
    return consumer.progress.read().withColumnsRenamed(
        {"n_malformed": "n_quarantined", "n_samples": "n_documents"}
    )


def collect_to_stores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the collector and consumer end to end for a fleet, storing one sample per host and two-second batch."""
    work = workspace(spark, work_dir)
    topic = FolderTopic(spark, f"{work}/topic")
    Collector(spark, topic, f"{work}/audit", f"{work}/collector").drain(
        stream_collector_lines(spark, data_dir)
    )
    stores = consume(
        spark, topic.subscribe(), work, ConsumerPolicy(keep="first")
    ).stores
    return _with_is_current(stores.index.read(), stores).select(
        "host_id", "batch_id", *CAPTURE_POSITION, "row_key", "doc", "is_current"
    )


def _with_is_current(samples: DataFrame, stores: Stores) -> DataFrame:
    """Add ``row_key`` and ``is_current``, which is true if the table's cells for that key come from this message."""
    row_store = stores.table.rows
    current_positions = row_store.read().selectExpr(
        *POSITION_COLUMNS, "true AS is_current"
    )
    if n_rows := row_store.count_if_large():
        current_positions = repartition_by_row_count(
            current_positions, n_rows, *POSITION_COLUMNS
        )
    keyed_samples = samples.withColumn("row_key", row_key("ts"))
    # Force a sort-merge join: Spark attributes nearly all of the table's size to the pruned cells, and would broadcast millions of positions.
    return keyed_samples.join(
        current_positions.hint("merge"), list(POSITION_COLUMNS), "left"
    ).fillna({"is_current": False})
