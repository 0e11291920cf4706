"""Parse and analyze indexed JSON documents, tolerating malformed input and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import HOUR, slot
from fleetgauge.functions.documents import (
    DOCUMENT_SCHEMA,
    parse_document_time,
    parse_json_object,
)
from fleetgauge.plans.scratch import pin
from fleetgauge.plans.shaping import with_columns_no_pushdown
from fleetgauge.schema import METRIC_COLUMNS, METRICS

# Sort key that orders documents from oldest to newest.
INDEX_ORDER = ("indexed_ts", "doc_id")

_HOURS_PER_BLOCK = 1024


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each ``doc`` and add the metric, ``ts`` and ``status`` columns.

    A metric that is missing or not a plain 32-bit integer becomes null without affecting other fields. The status
    is ``broken`` if the text is not a single valid JSON object, ``complete`` if no field is null, else ``partial``.
    """
    fields = F.when(
        parse_json_object("doc").isNotNull(), F.from_json("doc", DOCUMENT_SCHEMA)
    )
    parsed = with_columns_no_pushdown(documents.drop("ts"), _fields=fields)
    with_ts = with_columns_no_pushdown(
        parsed, ts=parse_document_time(F.col("_fields.timestamp"))
    )
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in (*METRIC_COLUMNS, "ts")
    )
    return (
        with_ts.selectExpr(
            "*",
            *(f"_fields.{metric.json_field} AS {metric.column}" for metric in METRICS),
        )
        .selectExpr(
            "*",
            f"CASE WHEN _fields IS NULL THEN 'broken' WHEN {is_complete} THEN 'complete' ELSE 'partial' END status",
        )
        .drop("_fields")
    )


def get_latest_per_second(parsed_documents: DataFrame) -> DataFrame:
    """Return the latest document's id and metrics per host and non-null ``ts``, with the count ``n_documents``."""
    return (
        parsed_documents.filter("ts IS NOT NULL")
        .groupBy("host_id", "ts")
        .agg(
            F.max(F.struct(*INDEX_ORDER, *METRIC_COLUMNS)).alias("latest"),
            F.expr("count(*) AS n_documents"),
        )
        .select("host_id", "ts", "latest.*", "n_documents")
    )


def infer_mapping(documents: DataFrame) -> DataFrame:
    """Count the value types of each top-level field and flag the type that was indexed first.

    With dynamic mapping, an index sets a field's type from its first non-null value. Any other
    type listed for that field is a mapping conflict.
    """
    objects = with_columns_no_pushdown(documents, _object=parse_json_object("doc"))
    fields = objects.lateralJoin(
        documents.sparkSession.tvf.variant_explode(F.col("_object").outer())
    )
    # A variant cannot distinguish 1.0 from an integer wider than 64 bits, so these rare cases are re-parsed.
    value_type_sql = r"""
        CASE substring_index(substring_index(schema_of_variant(value), '<', 1), '(', 1)
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'VOID' THEN 'null'
            ELSE if(from_json(doc, 'map<string, string>')[key] RLIKE r'\A-?\d+\z', 'integer', 'decimal')
        END
    """
    type_counts = fields.groupBy(
        F.col("key").alias("field_name"), F.expr(value_type_sql).alias("value_kind")
    ).agg(
        F.expr("count(*) AS n_documents"), F.min(F.struct(*INDEX_ORDER)).alias("first")
    )
    first_non_null = F.expr("min(if(value_kind = 'null', NULL, first))").over(
        Window.partitionBy("field_name")
    )
    return type_counts.select(
        "field_name",
        "value_kind",
        "n_documents",
        F.col("first.indexed_ts").alias("first_indexed_ts"),
        F.col("first").eqNullSafe(first_non_null).alias("is_mapped"),
    )


def compute_hourly_histogram(parsed_documents: DataFrame) -> DataFrame:
    """Compute document and host counts, mean CPU usage and minimum free memory per hour, including empty hours."""
    per_host = (
        parsed_documents.filter("ts IS NOT NULL")
        .groupBy(slot("ts", HOUR).alias("hour"), "host_id")
        .agg(
            F.expr("count(*) AS n_documents"),
            F.expr("min(mem_free) AS min_mem_free"),
            *(
                F.expr(f"{agg}({c}) AS {agg}_{c}")
                for c in ("cpu_user", "cpu_system")
                for agg in ("sum", "count")
            ),
        )
    )
    hourly_stats = pin(
        per_host.groupBy("hour").agg(
            F.expr("sum(n_documents) AS n_documents"),
            F.expr("count(host_id) AS n_hosts"),
            *(
                F.expr(f"try_divide(sum(sum_{c}), sum(count_{c})) AS mean_{c}")
                for c in ("cpu_user", "cpu_system")
            ),
            F.expr("min(min_mem_free) AS min_mem_free"),
        )
    )
    # A single bad timestamp can extend the range by centuries, so generate the time spine in blocks.
    time_spine = (
        hourly_stats.selectExpr("min(hour) AS first", "max(hour) AS last")
        .selectExpr(
            f"explode(sequence(first, last, {_HOURS_PER_BLOCK})) AS block", "last"
        )
        .repartition("block")
        .selectExpr(
            f"explode(sequence(block, least(block + {_HOURS_PER_BLOCK - 1}, last))) AS hour"
        )
    )
    return (
        time_spine.join(hourly_stats, "hour", "left")
        .fillna({"n_documents": 0, "n_hosts": 0})
        .selectExpr(
            f"timestamp_seconds(hour * {HOUR}) AS hour_start", *hourly_stats.columns[1:]
        )
    )
