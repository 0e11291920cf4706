"""HBase and Elasticsearch sinks for the keyed table and document index, using Spark connectors.

These are alternatives to a consumer's file-backed stores. The connector JARs must be on the classpath.
Executors write their rows directly, and a retried micro-batch overwrites the same keys.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.cells import row_key
from fleetgauge.functions.documents import DISPLAY_TIME_FORMAT, document, document_id
from fleetgauge.schema import CELL_FAMILY, METRICS, METRICS_TOPIC
from fleetgauge.stores.keyed_table import get_latest_writes


class HBaseTable:
    """HBase sink with one row per sample, keyed by timestamp with a ``host|`` prefix if the host is set."""

    connector = "org.apache.hadoop.hbase.spark"

    def __init__(self, name: str, options: Mapping[str, str] | None = None):
        column_mapping = ", ".join(
            f"{metric.qualifier} INT {CELL_FAMILY}:{metric.qualifier}"
            for metric in METRICS
        )
        self.options = {
            "hbase.table": name,
            "hbase.columns.mapping": f"row_key STRING :key, {column_mapping}",
            "hbase.spark.use.hbasecontext": "false",
            **(options or {}),
        }

    def create_if_absent(self) -> None:
        """Configure the connector to create a missing table on write. ``newtable`` is the region count."""
        self.options.setdefault("newtable", "5")

    def publish(self) -> None:
        """Do nothing, since HBase writes are visible immediately."""

    def upsert(self, label: str, samples: DataFrame) -> None:
        output_df = get_latest_writes(samples).select(
            F.concat_ws("|", "host_id", row_key("ts")).alias("row_key"),
            *(F.expr(f"{metric.column} AS {metric.qualifier}") for metric in METRICS),
        )
        output_df.write.format(self.connector).options(**self.options).mode(
            "append"
        ).save()


class ElasticsearchIndex:
    """Elasticsearch sink with one document per sample. The document ID is derived from the source message."""

    connector = "org.elasticsearch.spark.sql"

    def __init__(
        self,
        nodes: str,
        name: str,
        options: Mapping[str, str] | None = None,
        topic: str = METRICS_TOPIC,
        time_format: str = DISPLAY_TIME_FORMAT,
    ):
        self.options = {
            "es.nodes": nodes,
            "es.resource": name,
            "es.index.auto.create": "true",
            "es.mapping.id": "doc_id",
            "es.mapping.exclude": "doc_id",
            **(options or {}),
        }
        self._topic = topic
        self._time_format = time_format

    def append(self, label: str, samples: DataFrame) -> None:
        documents_df = samples.select(
            document_id(self._topic).alias("doc_id"),
            "host_id",
            *(F.expr(f"{metric.column} AS {metric.json_field}") for metric in METRICS),
            F.get_json_object(document(self._time_format), "$.timestamp").alias(
                "timestamp"
            ),
        )
        documents_df.write.format(self.connector).options(**self.options).mode(
            "append"
        ).save()
