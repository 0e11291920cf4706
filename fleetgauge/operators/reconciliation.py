"""Reconcile the keyed table with the document index. They are written sequentially and can diverge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.documents import get_latest_per_second
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.schema import METRIC_COLUMNS

_JOIN_KEY = ("host_id", "ts")


def reconcile(table_rows: DataFrame, parsed_documents: DataFrame) -> DataFrame:
    """Classify each host and timestamp as equal, different, or present in only one store.

    ``table_rows`` holds the table's rows as typed samples. Each is compared with the latest document for its key.
    """
    metrics = F.struct(*METRIC_COLUMNS)
    table = table_rows.filter("ts IS NOT NULL").select(
        *_JOIN_KEY, metrics.alias("stored")
    )
    index = get_latest_per_second(parsed_documents).select(
        *_JOIN_KEY, "n_documents", metrics.alias("indexed")
    )
    mismatch_count_sql = " + ".join(
        f"int(NOT stored.{column} <=> indexed.{column})" for column in METRIC_COLUMNS
    )
    return (
        join_null_safe(table, index, _JOIN_KEY, "full")
        .withColumn(
            "n_differing",
            F.expr(
                f"if(stored IS NULL OR indexed IS NULL, NULL, {mismatch_count_sql})"
            ),
        )
        .selectExpr(
            *_JOIN_KEY,
            """
            CASE WHEN indexed IS NULL THEN 'table_only'
                 WHEN stored IS NULL THEN 'index_only'
                 WHEN n_differing = 0 THEN 'equal'
                 ELSE 'different' END AS status
            """,
            "coalesce(n_documents, 0) AS n_documents",
            "n_differing",
        )
    )


def find_missing_from_index(
    table_rows: DataFrame, parsed_documents: DataFrame
) -> DataFrame:
    """Return the complete table rows that have no indexed document with the same host and timestamp."""
    complete_rows = table_rows.filter(
        f"ts IS NOT NULL AND n_metrics = {len(METRIC_COLUMNS)}"
    )
    indexed_keys = (
        parsed_documents.filter("ts IS NOT NULL").select(*_JOIN_KEY).distinct()
    )
    return join_null_safe(complete_rows, indexed_keys, _JOIN_KEY, "left_anti")
