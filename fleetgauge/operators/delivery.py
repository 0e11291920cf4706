"""Delivery health metrics: malformed lines, lost messages, downtime, delays and row key collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.operators.parsing import (
    NOISE,
    REJECT_REASONS,
    VALID,
    classify_lines,
    to_lines,
)
from fleetgauge.plans.intervals import with_covering_interval, with_covering_intervals
from fleetgauge.plans.percentiles import exact_percentiles
from fleetgauge.plans.scans import (
    RANGE_BUCKET_COLUMN,
    with_range_bucket,
    with_running_aggregates,
    with_trailing_row_window,
)
from fleetgauge.plans.scratch import pin

_OFFSETS_PER_BUCKET_BITS = 20
_MAX_LONG = 2**63 - 1
_MAX_PUSHDOWN_RUNS = 64


def summarize_line_quality(classified: DataFrame) -> DataFrame:
    """Count lines by outcome and find the most common token count, per host and arrival date."""
    count_columns = [f"n_{outcome}" for outcome in (VALID, NOISE, *REJECT_REASONS)]
    per_token_count = classified.groupBy(
        "host_id",
        utc_date("arrival_ts").alias("arrival_date"),
        F.expr(f"if(outcome = '{NOISE}', NULL, n_tokens) AS n_tokens"),
    ).agg(
        F.expr("count(*) AS n_messages"),
        *(
            F.expr(f"count_if(outcome = '{column.removeprefix('n_')}') AS {column}")
            for column in count_columns
        ),
    )
    return per_token_count.groupBy("host_id", "arrival_date").agg(
        *(
            F.expr(f"sum({column}) AS {column}")
            for column in ("n_messages", *count_columns)
        ),
        F.expr(
            f"sum(n_messages - n_{VALID} - n_{NOISE}) / sum(n_messages) AS malformed_share"
        ),
        F.expr(
            "min_by(n_tokens, struct(-n_messages, n_tokens)) FILTER (WHERE n_tokens IS NOT NULL) AS usual_tokens"
        ),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each topic partition."""
    lagged = with_trailing_row_window(
        messages.select("topic", "src_partition", "src_offset", "arrival_ts"),
        ["topic", "src_partition"],
        F.shiftright("src_offset", _OFFSETS_PER_BUCKET_BITS),
        "src_offset",
        1,
        lambda window: {
            "before": F.lag("src_offset").over(window),
            "before_ts": F.lag("arrival_ts").over(window),
        },
    )
    return lagged.filter("src_offset - 1 > before").selectExpr(
        "topic",
        "src_partition",
        "before + 1 AS first_missing",
        "src_offset - 1 AS last_missing",
        "src_offset - before - 1 AS n_missing",
        "before_ts",
        "arrival_ts AS after_ts",
    )


def get_messages_during_runs(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return messages that arrived while a consumer was running, with the smallest matching ``run_id``."""
    return with_covering_interval(
        messages, "arrival_ts", _get_uptime_intervals(runs), "run_id"
    ).filter("run_id IS NOT NULL")


def get_missed_messages(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return messages that arrived while no consumer was running. The longest runs are pushed down as a scan filter."""
    run_intervals = runs.selectExpr(
        "unix_micros(started_ts) AS up", "unix_micros(stopped_ts) AS down"
    )
    longest_runs = (
        run_intervals.orderBy(F.desc_nulls_first(F.expr("down - up")))
        .limit(_MAX_PUSHDOWN_RUNS)
        .collect()
    )
    predicate_template = (
        "(arrival_ts < timestamp_micros({}) OR arrival_ts >= timestamp_micros({}))"
    )
    predicates = (
        predicate_template.format(start, "NULL" if end is None else end)
        for start, end in longest_runs
    )
    candidates = messages.filter(" AND ".join(predicates) or "true")
    return (
        with_covering_interval(
            candidates, "arrival_ts", _get_uptime_intervals(runs), "run_id"
        )
        .filter("run_id IS NULL")
        .drop("run_id")
    )


def explode_messages_by_run(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per message and ``run_id`` that was active when the message arrived."""
    with_run_ids = with_covering_intervals(
        messages, "arrival_ts", _get_uptime_intervals(runs), "run_id"
    )
    return with_run_ids.withColumn("run_id", F.explode("run_id"))


def _get_uptime_intervals(runs: DataFrame) -> DataFrame:
    return runs.selectExpr("run_id", "started_ts AS start_ts", "stopped_ts AS end_ts")


def find_outages(runs: DataFrame) -> DataFrame:
    """Find the maximal intervals (``start_ts`` to ``end_ts``) not covered by any run. A null bound is open-ended."""
    run_intervals = runs.selectExpr(
        "unix_micros(started_ts) AS up",
        f"coalesce(unix_micros(stopped_ts), {_MAX_LONG}) AS down",
    ).filter("up < down")
    # Append a sentinel run so that the open-ended outage after the last run is also emitted.
    with_sentinel = run_intervals.unionByName(
        runs.sparkSession.range(1).selectExpr(
            f"{_MAX_LONG} AS up", f"{_MAX_LONG} AS down"
        )
    )
    with_max_end = with_running_aggregates(
        with_sentinel,
        [],
        F.shiftright("up", 40),
        ["up"],
        maxima={"reached": F.col("down")},
    )
    return with_max_end.filter("reached IS NULL OR reached < up").selectExpr(
        "timestamp_micros(reached) AS start_ts",
        f"timestamp_micros(nullif(up, {_MAX_LONG})) AS end_ts",
    )


def downtime_losses(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the messages, samples and hosts that a consumer without committed offsets missed in each outage.

    Only messages that arrived during an outage are parsed.
    """
    outages = pin(
        find_outages(runs).selectExpr(
            "*", f"coalesce(unix_micros(end_ts), {_MAX_LONG}) AS outage"
        )
    )
    missed_messages = with_covering_interval(
        messages, "arrival_ts", outages, "outage"
    ).filter("outage IS NOT NULL")
    losses = (
        classify_lines(to_lines(missed_messages))
        .groupBy("outage", "host_id")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr(f"count_if(outcome = '{VALID}') AS n_samples"),
        )
        .groupBy("outage")
        .agg(
            F.expr("sum(n_messages) AS n_messages"),
            F.expr("sum(n_samples) AS n_samples"),
            F.expr("count(host_id) FILTER (WHERE n_samples > 0) AS n_hosts"),
        )
    )
    return outages.join(losses, "outage", "left").selectExpr(
        "start_ts AS outage_start",
        "end_ts AS outage_end",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("n_messages", "n_samples", "n_hosts")
        ),
    )


def compute_arrival_delays(samples: DataFrame) -> DataFrame:
    """Compute exact delivery delay percentiles and the out-of-order sample count per host.

    A negative delay means that the host's clock is ahead.
    """
    order_by = ["arrival_ts", "sample_id"]
    arrivals = (
        samples.filter("host_id IS NOT NULL")
        .select("host_id", *order_by, "ts")
        .distinct()
    )
    bucketed = with_range_bucket(arrivals, ["host_id"], order_by)
    delays = exact_percentiles(
        bucketed.selectExpr(
            "host_id", "unix_millis(arrival_ts) - unix_millis(ts) AS delay"
        ),
        ["host_id"],
        "delay",
        {
            "min_delay_ms": 0,
            "median_delay_ms": 50,
            "p99_delay_ms": 99,
            "max_delay_ms": 100,
        },
    )
    out_of_order_counts = (
        with_running_aggregates(
            bucketed,
            ["host_id"],
            F.col(RANGE_BUCKET_COLUMN),
            order_by,
            maxima={"newest_ts": F.col("ts")},
        )
        .groupBy("host_id")
        .agg(F.expr("count_if(ts < newest_ts) AS n_out_of_order"))
    )
    return delays.withColumnRenamed("n_values", "n_samples").join(
        out_of_order_counts, "host_id"
    )


def count_row_key_collisions(samples: DataFrame) -> DataFrame:
    """Count the samples per day that a timestamp-only row key would overwrite."""
    per_host = samples.groupBy("ts", "host_id").agg(
        F.expr("count(DISTINCT sample_id) AS n_samples")
    )
    per_key = per_host.groupBy("ts").agg(
        F.expr("sum(n_samples) AS n_samples"), F.expr("count(*) AS n_hosts")
    )
    return per_key.groupBy(utc_date("ts").alias("sample_date")).agg(
        F.expr("sum(n_samples) AS n_samples"),
        F.expr("count(*) AS n_keys"),
        F.expr("sum(n_samples - n_hosts) AS n_lost_same_host"),
        F.expr("sum(n_hosts - 1) AS n_lost_other_host"),
        F.expr("count_if(n_hosts > 1) AS n_shared_keys"),
        F.expr("max(n_hosts) AS max_hosts_per_key"),
    )
