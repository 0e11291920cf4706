"""Producer jobs that write captured lines to the topic and the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.lines import decode_utf8
from fleetgauge.jobs._inputs import stream_collector_lines, workspace
from fleetgauge.operators.batching import plan_transfers
from fleetgauge.schema import CAPTURE_POSITION, POSITION_COLUMNS
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.topic import FolderTopic
from fleetgauge.streaming.collector import AuditLog, Collector, Publisher

_SOURCE_COLUMNS = (*CAPTURE_POSITION, "host_id")


def collect_and_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream every captured line to the topic and the audit log, and return their union labelled by branch."""
    messages, audit = _run_collector(spark, data_dir, workspace(spark, work_dir))
    published = messages.select(
        F.lit("topic").alias("branch"),
        *_SOURCE_COLUMNS,
        "topic",
        decode_utf8("msg_value").alias("line"),
    )
    audited = audit.selectExpr(
        "'audit' AS branch", *_SOURCE_COLUMNS, "n_bytes", "preview_hex"
    )
    return published.unionByName(audited, allowMissingColumns=True)


def replicate_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the collector and count lines and bytes per capture in the topic and the audit log, which must match."""
    messages, audit = _run_collector(spark, data_dir, workspace(spark, work_dir))
    return (
        messages.selectExpr("capture_id", "length(msg_value) AS published")
        .unionByName(
            audit.selectExpr("capture_id", "n_bytes AS audited"),
            allowMissingColumns=True,
        )
        .groupBy("capture_id")
        .agg(
            *(
                F.count(branch).alias(f"n_{branch}")
                for branch in ("published", "audited")
            ),
            *(
                F.sum(branch).alias(f"bytes_{branch}")
                for branch in ("published", "audited")
            ),
        )
    )


def publish_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the captured lines, and return each message with its assigned partition and offset."""
    work_path = workspace(spark, work_dir)
    topic = FolderTopic(spark, f"{work_path}/topic")
    Publisher(topic, f"{work_path}/publisher").drain(
        stream_collector_lines(spark, data_dir)
    )
    return topic.read().select(
        "topic",
        *POSITION_COLUMNS,
        *_SOURCE_COLUMNS,
        "arrival_ts",
        decode_utf8("msg_value").alias("line"),
    )


def audit_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log the size, first 16 bytes and ingestion time of every captured line."""
    work_path = workspace(spark, work_dir)
    audit = AuditLog(spark, f"{work_path}/audit", f"{work_path}/auditor")
    audit.drain(stream_collector_lines(spark, data_dir))
    return audit.table.read()


def bounded_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each host's backlog into transactions of 1,000 lines and publish batches of 60."""
    return plan_transfers(read_table(spark, data_dir, "collector_lines"))


def _run_collector(
    spark: SparkSession, data_dir: str, work_path: str
) -> tuple[DataFrame, DataFrame]:
    """Process all available captured lines, and return the topic's messages and the audit log."""
    topic = FolderTopic(spark, f"{work_path}/topic")
    collector = Collector(spark, topic, f"{work_path}/audit", f"{work_path}/collector")
    collector.drain(stream_collector_lines(spark, data_dir))
    return topic.read(), collector.audit.table.read()
