"""Rank likely root causes of an incident by metric changes at its onset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import slot
from fleetgauge.models.features import scaled_metric_sql
from fleetgauge.operators.fleet import with_inventory
from fleetgauge.plans.picks import first_row_per_group, top_n_per_group
from fleetgauge.plans.scratch import pin
from fleetgauge.schema import METRIC_COLUMNS

_SLOT_SECONDS = 20
# Slot offsets relative to the incident's start slot. Faults build up before they are reported,
# so there is a gap between the baseline and the onset.
_ONSET_SLOTS = (0, 1)
_BASELINE_SLOTS = (-7, -6, -5, -4, -3)
# Added to the baseline standard deviation (in scaled units) so tiny changes in a flat metric don't score highly.
_MIN_DEVIATION = 0.25
_RELATION_COLUMNS = {"hypervisor": "hypervisor_id", "service": "service_id"}
_RELATION_PAIRS_SQL = ", ".join(
    f"'{relation}', {column}" for relation, column in _RELATION_COLUMNS.items()
)
_RELATION_GROUPS_EXPR = (
    f"stack({len(_RELATION_COLUMNS)}, {_RELATION_PAIRS_SQL}) AS (relation, group_id)"
)


def rank_root_causes(
    series: DataFrame, incidents: DataFrame, hosts: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return two rankings of up to ``top_n`` rows per incident, distinguished by ``candidate``.

    'metric' ranks the metrics of the incident's own host. 'host' ranks the other hosts on the same
    hypervisor or in the same service, each with its highest-scoring metric. ``score`` is the change
    from baseline to onset, in baseline standard deviations. Hosts without readings in both
    windows are excluded.

    Only readings of candidate hosts near an onset are unpivoted into metrics. To avoid joining
    each incident to all related hosts, the top hosts are computed once per group and onset and
    then joined to the incidents.
    """
    onsets = with_inventory(
        incidents.select(
            "incident_id", "host_id", slot("started_ts", _SLOT_SECONDS).alias("onset")
        ),
        hosts,
        *_RELATION_COLUMNS.values(),
    )
    shifts = pin(_compute_metric_shifts(series, get_candidate_hosts(onsets, hosts)))
    evidence_columns = ("metric", "baseline_mean", "onset_mean", "score")
    score_order = [F.desc("score"), "metric", "host_id"]

    metric_ranking = (
        top_n_per_group(shifts, ["host_id", "onset"], score_order, top_n)
        .join(onsets, ["host_id", "onset"])
        .selectExpr(
            "incident_id",
            "'metric' AS candidate",
            "place",
            "host_id",
            "'self' AS relation",
            *evidence_columns,
        )
    )

    group_keys = ["relation", "group_id", "onset"]
    top_shifts = (
        with_inventory(
            first_row_per_group(shifts, ["host_id", "onset"], score_order),
            hosts,
            *_RELATION_COLUMNS.values(),
        )
        .selectExpr("host_id", "onset", *evidence_columns, _RELATION_GROUPS_EXPR)
        .filter("group_id IS NOT NULL")
    )
    # Take one extra row, since the incident's own host may be in the top N.
    candidates = (
        top_n_per_group(top_shifts, group_keys, score_order, top_n + 1)
        .drop("place")
        .join(
            onsets.selectExpr(
                "incident_id", "host_id AS own_host_id", "onset", _RELATION_GROUPS_EXPR
            ),
            group_keys,
        )
        .filter("host_id <> own_host_id")
    )
    host_ranking = top_n_per_group(
        first_row_per_group(candidates, ["incident_id", "host_id"], ["relation"]),
        ["incident_id"],
        score_order,
        top_n,
    )
    return metric_ranking.unionByName(
        host_ranking.selectExpr(
            "incident_id",
            "'host' AS candidate",
            "place",
            "host_id",
            "relation",
            *evidence_columns,
        )
    )


def get_candidate_hosts(onsets: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return distinct (``host_id``, ``onset``) pairs for each incident's host and its related hosts."""
    affected_groups = onsets.selectExpr("onset", _RELATION_GROUPS_EXPR).distinct()
    related_hosts = hosts.selectExpr("host_id", _RELATION_GROUPS_EXPR).join(
        affected_groups, ["relation", "group_id"]
    )
    return (
        related_hosts.select("host_id", "onset")
        .union(onsets.select("host_id", "onset"))
        .distinct()
    )


def _compute_metric_shifts(series: DataFrame, candidate_hosts: DataFrame) -> DataFrame:
    """Score each metric's change from baseline for each ``host_id`` and ``onset`` in ``candidate_hosts``."""
    offsets = ", ".join(map(str, (*_BASELINE_SLOTS, *_ONSET_SLOTS)))
    window_slots = (
        pin(candidate_hosts)
        .selectExpr("host_id", "onset", f"explode(array({offsets})) AS offset")
        .selectExpr(
            "host_id", "onset", "onset + offset AS slot", "offset >= 0 AS is_onset"
        )
    )
    join_keys = ["host_id", "slot"]
    window_readings = series.withColumn("slot", slot("ts", _SLOT_SECONDS)).join(
        window_slots.select(*join_keys), join_keys, "left_semi"
    )
    stack_args = ", ".join(
        f"'{metric}', {metric}, {scaled_metric_sql(metric)}"
        for metric in METRIC_COLUMNS
    )
    moments = (
        window_readings.repartition("host_id", "slot")
        .selectExpr(
            "host_id",
            "slot",
            f"stack({len(METRIC_COLUMNS)}, {stack_args}) AS (metric, value, x)",
        )
        .groupBy("host_id", "slot", "metric")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n",
                    "sum(value) AS raw",
                    "sum(x) AS x",
                    "sum(x * x) AS xx",
                ),
            )
        )
    )

    def mean_sql(sum_column: str, condition: str) -> str:
        return f"sum({sum_column}) FILTER (WHERE {condition}) / sum(n) FILTER (WHERE {condition})"

    stddev_sql = f"sqrt(greatest({mean_sql('xx', 'NOT is_onset')} - pow({mean_sql('x', 'NOT is_onset')}, 2), 0))"
    change_sql = f"abs({mean_sql('x', 'is_onset')} - {mean_sql('x', 'NOT is_onset')})"
    return (
        moments.join(window_slots, join_keys)
        .groupBy("host_id", "onset", "metric")
        .agg(
            F.expr(f"{mean_sql('raw', 'NOT is_onset')} AS baseline_mean"),
            F.expr(f"{mean_sql('raw', 'is_onset')} AS onset_mean"),
            F.expr(
                f"round({change_sql} / ({stddev_sql} + {_MIN_DEVIATION}), 6) AS score"
            ),
        )
        .filter("score IS NOT NULL")
    )
