"""Jobs that populate, read and repair the document index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.cells import sortable_row_key
from fleetgauge.functions.documents import ISO_TIME_FORMAT, document
from fleetgauge.jobs._inputs import open_metrics_topic, read_parsed_documents, workspace
from fleetgauge.operators import documents, reconciliation
from fleetgauge.operators.cells import get_latest_rows, decode_rows
from fleetgauge.plans.scratch import cached
from fleetgauge.plans.shaping import repartition_small_input
from fleetgauge.schema import METRIC_COLUMNS, POSITION_COLUMNS
from fleetgauge.sources.tables import SCHEMAS, read_table
from fleetgauge.stores.document_index import DocumentIndex
from fleetgauge.stores.table import GZIP_OPTIONS, Table, new_write_label


def render_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the sample archive as gzipped JSON Lines, with one document per line in the index's format."""
    samples = (
        read_table(spark, data_dir, "machine_samples").drop("arrival_ts").distinct()
    )
    schema = "sample_id BIGINT, host_id BIGINT, doc STRING"
    export = Table(
        spark,
        f"{workspace(spark, work_dir)}/documents",
        schema,
        file_format="json",
        write_options=GZIP_OPTIONS,
    )
    return export.refresh(samples.withColumn("doc", document()))


def append_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append one document per valid message to the index, leaving existing documents unchanged."""
    index = _restore_index(spark, data_dir, work_dir)
    index.append_unseen(new_write_label(), open_metrics_topic(spark, data_dir).read())
    return index.read().selectExpr(
        "if(src_offset IS NULL, doc_id, NULL) AS old_doc_id",
        *POSITION_COLUMNS,
        "doc_id",
        "host_id",
        "doc",
    )


def read_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the index as typed samples, marking each document as complete, partial or broken."""
    return read_parsed_documents(spark, data_dir).select(
        "doc_id", "host_id", *METRIC_COLUMNS, "ts", "status"
    )


def reindex_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reindex with ISO timestamps, deduplicating by host and second and quarantining incomplete documents."""
    work_path = workspace(spark, work_dir)
    quarantine = Table(
        spark, f"{work_path}/incomplete", f"{SCHEMAS['indexed_docs']}, status STRING"
    )
    schema = "host_id BIGINT, ts TIMESTAMP, source_doc_id STRING, n_merged BIGINT, doc STRING"
    with cached(read_parsed_documents(spark, data_dir)) as parsed:
        quarantine.refresh(parsed.filter("status <> 'complete'"))
        deduplicated = documents.get_latest_per_second(
            parsed.filter("status = 'complete'")
        )
        renamed = deduplicated.withColumnsRenamed(
            {"doc_id": "source_doc_id", "n_documents": "n_merged"}
        )
        index = Table(
            spark,
            f"{work_path}/reindexed",
            schema,
            file_format="json",
            write_options=GZIP_OPTIONS,
        )
        return index.refresh(renamed.withColumn("doc", document(ISO_TIME_FORMAT)))


def infer_index_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the value types found in each field, flagging the one that determined the index mapping."""
    return documents.infer_mapping(
        repartition_small_input(read_table(spark, data_dir, "indexed_docs"))
    )


def index_date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly document counts and CPU usage for the dashboard, including empty hours."""
    return documents.compute_hourly_histogram(read_parsed_documents(spark, data_dir))


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the keyed table with the index, reporting whether they match for each host and timestamp."""
    table_rows = decode_rows(
        get_latest_rows(read_table(spark, data_dir, "stored_cells"))
    )
    return reconciliation.reconcile(table_rows, read_parsed_documents(spark, data_dir))


def repair_index_from_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the index with samples found only in the keyed table, and return the added documents."""
    index = _restore_index(spark, data_dir, work_dir)
    table_rows = decode_rows(
        get_latest_rows(read_table(spark, data_dir, "stored_cells"))
    )
    missing = reconciliation.find_missing_from_index(
        table_rows, documents.parse_documents(index.read())
    )
    repair_id = F.sha2(
        F.concat(F.lit("repair/"), sortable_row_key("host_id", "ts")), 256
    )
    index.add(
        label := new_write_label(),
        missing.withColumns({"doc_id": repair_id, "doc": document()}),
    )
    return index.read(label).select("host_id", "ts", "doc")


def _restore_index(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DocumentIndex:
    index = DocumentIndex(spark, f"{workspace(spark, work_dir)}/index", gzipped=True)
    index.add("restored", read_table(spark, data_dir, "indexed_docs"))
    return index
