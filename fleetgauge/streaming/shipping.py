"""End-to-end pipeline from a directory of text logs to the stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.parsing import VALID
from fleetgauge.schema import POSITION_COLUMNS
from fleetgauge.sources.log_files import stream_log_files
from fleetgauge.sources.tables import SCHEMAS, stream_files
from fleetgauge.sources.topic import FolderTopic
from fleetgauge.streaming.collector import Collector, LogIntake
from fleetgauge.streaming.consumer import Consumer, ConsumerPolicy, Stores


def replay_logs(
    spark: SparkSession, log_folder: str, topic_folder: str, stores_folder: str
) -> DataFrame:
    """Replay logs through the topic as if they had arrived live, and store each host's first sample per batch.

    Each line is published with the time it was logged. Returns each published line with its
    ``outcome``: stored, skipped in favor of an earlier line in its batch, noise, or the rejection reason.
    Subsequent runs process only new files.
    """
    intake = LogIntake(
        spark, f"{stores_folder}/lines", f"{stores_folder}/progress/logs"
    )
    intake.drain(stream_log_files(spark, log_folder))
    topic = FolderTopic(spark, topic_folder)
    lines = stream_files(spark, intake.table.folder.path, SCHEMAS["collector_lines"])
    Collector(
        spark, topic, f"{stores_folder}/audit", f"{stores_folder}/progress/collector"
    ).drain(lines)
    stores = Stores.in_folder(spark, stores_folder)
    policy = ConsumerPolicy(keep="first")
    Consumer(spark, stores, f"{stores_folder}/progress/consumer", policy).drain(
        topic.subscribe()
    )

    documents = stores.index.read().select(*POSITION_COLUMNS, "doc")
    published = policy.read_lines(topic.read()).join(
        documents, list(POSITION_COLUMNS), "left"
    )
    outcome = F.when(F.isnotnull("doc"), "stored").otherwise(
        F.expr(f"if(outcome = '{VALID}', 'skipped', outcome)")
    )
    return published.select(
        "capture_id",
        F.col("line_no").alias("file_line"),
        "host_id",
        F.col("arrival_ts").alias("line_ts"),
        "batch_id",
        outcome.alias("outcome"),
        "doc",
    )
