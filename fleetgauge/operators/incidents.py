"""Correlate host metrics with reported incidents and across hosts that share a service or hypervisor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    slot,
    floor_timestamp,
)
from fleetgauge.functions.load import busy, is_saturated
from fleetgauge.operators.fleet import with_inventory
from fleetgauge.plans.components import connected_components
from fleetgauge.plans.intervals import range_join
from fleetgauge.plans.picks import top_n_per_group
from fleetgauge.plans.scans import with_running_aggregates
from fleetgauge.plans.scratch import pin

_PHASE_MEANS = {
    "mean_busy": "busy",
    "mean_iowait": "cpu_iowait",
    "mean_steal": "cpu_steal",
}
_PHASE_AGGS = {
    "n": "sum",
    **dict.fromkeys(_PHASE_MEANS.values(), "sum"),
    "mem_free": "min",
    "swap_out": "max",
}


def with_end_ts(incidents: DataFrame) -> DataFrame:
    """Add ``end_ts``: the reported end, or the start plus one minute if the end is null or precedes the start."""
    reported_end = F.when(F.expr("ended_ts >= started_ts"), F.col("ended_ts"))
    return incidents.withColumn(
        "end_ts", F.coalesce(reported_end, add_seconds("started_ts", MINUTE))
    )


def with_incident_flag(
    windows: DataFrame, window_seconds: int, incidents: DataFrame
) -> DataFrame:
    """Add ``in_incident``: whether any incident on the host overlaps the window starting at ``window_start``.

    Uses a running maximum of the end times of the incidents started so far. This handles any
    number and duration of incidents without joining them to the windows.
    """
    incident_starts = with_end_ts(incidents).selectExpr(
        "host_id", "started_ts AS _at", "1 AS _is_incident", "end_ts"
    )
    window_ends = windows.withColumns(
        {"_at": add_seconds("window_start", window_seconds), "_is_incident": F.lit(0)}
    )
    timeline = with_running_aggregates(
        window_ends.unionByName(incident_starts, allowMissingColumns=True),
        ["host_id"],
        slot("_at", DAY),
        ["_at", "_is_incident"],
        maxima={"_reach": F.col("end_ts")},
    )
    return timeline.filter("_is_incident = 0").selectExpr(
        *windows.columns, "coalesce(_reach > window_start, false) AS in_incident"
    )


def summarize_incident_phases(series: DataFrame, incidents: DataFrame) -> DataFrame:
    """Summarize host metrics for the minute before each incident, the incident itself and the minute after.

    For long phases, raw samples are joined only to the first and last partial hours. The full hours in between
    use hourly pre-aggregates, so an incident that stayed open for months costs little more than a short one.
    """
    incident_bounds = with_end_ts(incidents).withColumns(
        {
            "before_ts": add_seconds("started_ts", -MINUTE),
            "after_ts": add_seconds("end_ts", MINUTE),
        }
    )
    phases = incident_bounds.selectExpr(
        "incident_id",
        "host_id",
        "stack(3, 'before', before_ts, started_ts, 'during', started_ts, end_ts, 'after', end_ts, after_ts)"
        " AS (phase, start_ts, end_ts)",
    )
    with_hour_bounds = phases.withColumns(
        {
            "first_hour": floor_timestamp(
                f"timestamp_seconds(unix_seconds(start_ts) + {HOUR})", HOUR
            ),
            "last_hour": floor_timestamp("end_ts", HOUR),
        }
    )
    long_phases = with_hour_bounds.filter("first_hour < last_hour")
    short_phases = with_hour_bounds.filter("first_hour >= last_hour").select(
        phases.columns
    )
    raw_ranges = short_phases.unionByName(
        long_phases.selectExpr(
            "incident_id",
            "host_id",
            "phase",
            "stack(2, start_ts, first_hour, last_hour, end_ts) AS (start_ts, end_ts)",
        )
    )

    agg_exprs = [
        F.expr(f"{function}({name}) AS {name}")
        for name, function in _PHASE_AGGS.items()
    ]
    measures = series.withColumns({"n": F.lit(1), "busy": busy()}).select(
        "host_id", "ts", *_PHASE_AGGS
    )
    matched = range_join(measures, raw_ranges, 2 * MINUTE).select(
        "incident_id", "phase", *_PHASE_AGGS
    )
    if not long_phases.isEmpty():
        hourly_stats = pin(
            measures.join(long_phases.select("host_id"), "host_id", "left_semi")
            .groupBy("host_id", floor_timestamp("ts", HOUR).alias("ts"))
            .agg(*agg_exprs)
        )
        # A reported end may be centuries away, so clamp each phase to the time range of its host's samples.
        host_bounds = hourly_stats.groupBy("host_id").agg(
            F.expr("min(ts) AS first_ts"), F.expr("max(ts) AS last_ts")
        )
        hourly_ranges = long_phases.join(host_bounds, "host_id").withColumns(
            {
                "start_ts": F.greatest("first_hour", "first_ts"),
                "end_ts": F.least("last_hour", add_seconds("last_ts", HOUR)),
            }
        )
        matched = matched.unionByName(
            range_join(hourly_stats, hourly_ranges, DAY).select(matched.columns)
        )

    totals = matched.groupBy("incident_id", "phase").agg(*agg_exprs)
    return phases.join(totals, ["incident_id", "phase"], "left").selectExpr(
        "incident_id",
        "phase",
        "coalesce(n, 0) AS n_samples",
        *(f"{measure} / n AS {name}" for name, measure in _PHASE_MEANS.items()),
        "mem_free AS min_mem_free",
        "swap_out AS max_swap_out",
    )


def noisy_neighbours(
    series: DataFrame, hosts: DataFrame, min_steal: float = 5
) -> DataFrame:
    """For each host-minute with mean CPU steal of at least ``min_steal``, find the hypervisor's busiest other host.

    The suspect is the busiest host, or the second busiest if the affected host ranks first. Only the
    top two hosts per hypervisor and minute are therefore needed, however many share the hypervisor.
    """
    host_minutes = (
        series.withColumn("busy", busy())
        .groupBy("host_id", floor_timestamp("ts", MINUTE).alias("minute_start"))
        .agg(F.expr("avg(cpu_steal) AS mean_steal"), F.expr("avg(busy) AS mean_busy"))
    )
    enriched = pin(with_inventory(host_minutes, hosts, "hypervisor_id"))
    group_keys = ["hypervisor_id", "minute_start"]
    guests = enriched.filter("hypervisor_id IS NOT NULL")
    top_hosts = top_n_per_group(
        guests, group_keys, [F.desc("mean_busy"), "host_id"], 2
    ).selectExpr(*group_keys, "place", "struct(host_id, mean_busy) AS leader")
    hypervisor_stats = (
        top_hosts.unionByName(
            guests.groupBy(*group_keys).count(), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("max(count) AS n_hosts"),
            F.expr("max(leader) FILTER (WHERE place = 1) AS busiest"),
            F.expr("max(leader) FILTER (WHERE place = 2) AS runner_up"),
        )
    )
    return (
        enriched.filter(F.col("mean_steal") >= min_steal)
        .join(hypervisor_stats, group_keys, "left")
        .selectExpr("*", "if(busiest.host_id = host_id, runner_up, busiest) AS suspect")
        .selectExpr(
            "host_id",
            "minute_start",
            "mean_steal",
            "hypervisor_id",
            "coalesce(n_hosts - 1, 0) AS n_neighbours",
            "suspect.host_id AS suspect_host_id",
            "suspect.mean_busy AS suspect_busy",
        )
    )


def find_saturation_storms(
    series: DataFrame, hosts: DataFrame, min_saturated: int = 10
) -> DataFrame:
    """Group saturated host-minutes into storms using connected components.

    Two host-minutes are linked if their minutes are equal or adjacent and they share a host, service
    or hypervisor. To avoid a self-join, each gets an edge to a vertex for the start and the end of its
    minute in each of its three groups. Two host-minutes are linked exactly when they share such a vertex.
    """
    saturated = (
        series.filter(is_saturated())
        .groupBy("host_id", slot("ts", MINUTE).alias("minute"))
        .count()
        .filter(f"count >= {min_saturated}")
        .selectExpr(
            "host_id", "minute", "concat('host_id=', host_id, '@', minute) AS vertex"
        )
    )
    nodes = pin(with_inventory(saturated, hosts, "service_id", "hypervisor_id"))
    link_keys = ("host_id", "service_id", "hypervisor_id")
    boundaries = ", ".join(
        f"concat('{key}=', {key}, '@', minute + {offset})"
        for key in link_keys
        for offset in (0, 1)
    )
    components = connected_components(
        nodes.selectExpr("vertex AS a", f"explode(array({boundaries})) AS b")
    )

    members = pin(
        nodes.join(components, "vertex").select("host_id", "minute", "component")
    )
    # Spark splits a skewed join key (here, one very large storm) only if both sides are plain table scans.
    storms = pin(
        members.groupBy("component", "host_id")
        .agg(F.expr("min(minute) AS minute"), F.expr("count(*) AS n_nodes"))
        .groupBy("component")
        .agg(
            F.expr("min(struct(minute, host_id)) AS origin"),
            F.expr("sum(n_nodes) AS n_nodes"),
            F.expr("count(*) AS n_hosts"),
        )
    )
    return members.join(storms, "component").selectExpr(
        "host_id",
        f"timestamp_seconds(minute * {MINUTE}) AS minute_start",
        f"timestamp_seconds(origin.minute * {MINUTE}) AS storm_start",
        "origin.host_id AS storm_host_id",
        "n_nodes",
        "n_hosts",
    )
