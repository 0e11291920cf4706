"""Consumers that report on their own runs: the messages each trigger processed and the data lost to crashes."""

import threading

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import floor_timestamp
from fleetgauge.operators.delivery import explode_messages_by_run
from fleetgauge.operators.parsing import (
    NOISE,
    VALID,
    get_rejected_lines,
    get_valid_samples,
)
from fleetgauge.plans.picks import first_row_per_group
from fleetgauge.plans.scratch import cached, pin
from fleetgauge.schema import BATCH_SECONDS, POSITION_COLUMNS
from fleetgauge.stores.table import Table
from fleetgauge.streaming.consumer import (
    SINGLE_HOST_POLICY,
    Consumer,
    ConsumerPolicy,
    Stores,
)
from fleetgauge.streaming.job import StreamJob
from fleetgauge.streaming.ledger import precedence

_MESSAGE_DDL = "src_partition INT, src_offset BIGINT, batch_id BIGINT"


class LoggedConsumer(Consumer):
    """A consumer that records each valid message in ``log`` with the start time of the trigger that processed it."""

    def __init__(
        self,
        spark: SparkSession,
        stores: Stores,
        checkpoint: str,
        policy: ConsumerPolicy,
    ):
        super().__init__(spark, stores, checkpoint, policy)
        self.log = Table(
            spark,
            f"{checkpoint}/log",
            f"{_MESSAGE_DDL}, host_id BIGINT, ts TIMESTAMP, trigger_ts TIMESTAMP",
        )
        self._steps_done = threading.Semaphore(0)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
        return (
            super()
            .prepare(stream)
            .withColumn(
                "trigger_ts", floor_timestamp("current_timestamp()", BATCH_SECONDS)
            )
        )

    def write_lines(self, lines: DataFrame, label: str, step_stats: Row) -> None:
        super().write_lines(lines, label, step_stats)
        self._steps_done.release()

    def record(self, lines: DataFrame, label: str) -> None:
        self.log.add(label, get_valid_samples(lines))

    def await_step(self, query: StreamingQuery) -> None:
        """Block until another micro-batch is written or ``query`` terminates. Raises if the query failed."""
        while not self._steps_done.acquire(timeout=0.2) and not query.awaitTermination(
            0.001
        ):
            pass


class SingleHostRunSimulator(StreamJob):
    """Simulates ``SINGLE_HOST_POLICY`` over multiple runs, each starting from the topic's latest offsets.

    A run consumes the messages that arrive while it is up, stores one sample per batch, and crashes on
    the first batch with a malformed line. All runs share one stream and the same stores.
    Micro-batches must arrive in batch order and contain only complete batches.
    """

    def __init__(self, spark: SparkSession, stores: Stores, path: str, runs: DataFrame):
        super().__init__(f"{path}/progress")
        self._stores = stores
        self._runs = runs
        self._batches = Table(
            spark,
            f"{path}/batches",
            f"run_id BIGINT, status STRING, n_samples BIGINT, {_MESSAGE_DDL}",
        )
        stores.table.create_if_absent()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return SINGLE_HOST_POLICY.read_lines(
            explode_messages_by_run(stream, self._runs)
        )

    def write_step(self, rows: DataFrame, label: str) -> None:
        if self._batches.has(label):
            return
        batches = self._judge(rows)
        # Overlapping runs select the same messages, so deduplicate before writing.
        written = batches.filter("status = 'written'").dropDuplicates(
            list(POSITION_COLUMNS)
        )
        with cached(get_valid_samples(written)) as samples:
            if samples.count():
                self._stores.write(label, samples, SINGLE_HOST_POLICY.per_host)
        self._stores.quarantine.add(
            label,
            get_rejected_lines(
                batches.filter("status = 'crashed'").dropDuplicates(
                    list(POSITION_COLUMNS)
                )
            ),
        )
        self._batches.add(label, batches)

    def report(self) -> DataFrame:
        """Return each run's batches with the position of the stored or crash-causing line and the stored document."""
        batches = self._batches.read().withColumns(
            {
                column: F.expr(f"if(status IN ('written', 'crashed'), {column}, NULL)")
                for column in POSITION_COLUMNS
            }
        )
        documents = self._stores.index.read().select(*POSITION_COLUMNS, "doc")
        written = batches.filter("status = 'written'").join(
            documents, list(POSITION_COLUMNS), "left"
        )
        return written.unionByName(
            batches.filter("status <> 'written'"), allowMissingColumns=True
        ).select("run_id", "batch_id", "status", "n_samples", *POSITION_COLUMNS, "doc")

    def _judge(self, rows: DataFrame) -> DataFrame:
        """Return the selected line for each run and batch, with the batch's ``status`` and ``n_samples``."""
        keys = ["run_id", "batch_id"]
        with cached(rows) as lines:
            counts = lines.groupBy(*keys).agg(
                F.expr(f"count_if(outcome = '{VALID}') AS n_samples")
            )
            selected_lines = pin(
                first_row_per_group(lines, keys, [precedence()]).join(counts, keys)
            )
        crashes = (
            selected_lines.filter(f"outcome NOT IN ('{VALID}', '{NOISE}')")
            .select(*keys)
            .union(self._batches.read().filter("status = 'crashed'").select(*keys))
            .groupBy("run_id")
            .agg(F.min("batch_id").alias("crashed_at"))
        )
        status_expr = f"""
            CASE WHEN batch_id > crashed_at THEN 'lost' WHEN batch_id = crashed_at THEN 'crashed'
                 WHEN outcome = '{VALID}' THEN 'written' ELSE 'empty' END
        """
        return pin(
            selected_lines.join(crashes, "run_id", "left").withColumn(
                "status", F.expr(status_expr)
            )
        )
