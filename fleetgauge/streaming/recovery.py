"""Backfill data that a consumer did not store: quarantined lines and messages missed during outages.

Both jobs require file-based stores. Stop the consumer first, since a store supports only one writer.
"""

from pyspark.sql import DataFrame

from fleetgauge.functions.cells import row_key
from fleetgauge.operators.delivery import get_missed_messages
from fleetgauge.operators.dialects import recover_rejected_lines
from fleetgauge.operators.local_times import resolve_by_arrival
from fleetgauge.operators.parsing import (
    VALID,
    classify_lines,
    get_rejected_lines,
    get_valid_samples,
)
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.plans.scratch import pin, scratch_scope
from fleetgauge.plans.shaping import repartition_small_input
from fleetgauge.schema import POSITION_COLUMNS, ROW_KEY
from fleetgauge.stores.table import new_write_label
from fleetgauge.streaming.consumer import ConsumerPolicy, Stores


def recover_quarantined(
    stores: Stores, per_host: bool = True, time_zone: str = "UTC"
) -> int:
    """Store the quarantined lines that the lenient parser accepts and return the number of new samples.

    Each sample keeps its source partition and offset, so the result is the same as if the consumer had
    accepted the line originally. The index is written last and records completed work, which makes
    this idempotent. The quarantine is not modified.
    """
    lines = (
        stores.quarantine.read()
        .filter("reason IN ('bad_int', 'bad_timestamp')")
        .drop("n_tokens")
    )
    samples = get_valid_samples(
        resolve_by_arrival(recover_rejected_lines(classify_lines(lines)), time_zone)
    )
    with scratch_scope():
        return _store_new_samples(pin(samples), stores, per_host)


def replay_missed(
    messages: DataFrame,
    runs: DataFrame,
    stores: Stores,
    lenient: bool = False,
    time_zone: str = "UTC",
) -> DataFrame:
    """Backfill the messages that arrived outside a consumer's ``runs``, storing every valid one keyed by its host.

    The result is the same as if nothing had been missed: a replayed sample never overwrites a newer one,
    and a second replay writes nothing. Returns each missed message with its ``row_key``, its ``doc`` as
    read back, and its ``outcome``: noise, the rejection reason, or the upsert result (stale if another
    line is current for its key, replaced if the key already existed, otherwise inserted).
    """
    lines = pin(
        ConsumerPolicy(lenient=lenient, zone=time_zone).read_lines(
            get_missed_messages(repartition_small_input(messages), runs)
        )
    )
    samples = get_valid_samples(lines)
    keys = pin(samples.select("host_id", row_key("ts").alias("row_key")).distinct())

    def read_matching_rows() -> DataFrame:
        return pin(
            join_null_safe(stores.table.rows.read(), keys, ROW_KEY, "left_semi").select(
                *ROW_KEY, *POSITION_COLUMNS
            )
        )

    existing_keys = read_matching_rows().selectExpr(*ROW_KEY, "true AS existed")
    stores.quarantine.add_unseen(get_rejected_lines(lines), POSITION_COLUMNS)
    with scratch_scope():
        _store_new_samples(samples, stores, per_host=True)

    current_positions = read_matching_rows().selectExpr(
        *POSITION_COLUMNS, "true AS is_current"
    )
    documents = _find_indexed_documents(samples, stores).select(
        *POSITION_COLUMNS, "host_id", row_key("ts").alias("row_key"), "doc"
    )
    stored = join_null_safe(
        documents.join(current_positions, list(POSITION_COLUMNS), "left"),
        existing_keys,
        ROW_KEY,
        "left",
    ).selectExpr(
        *documents.columns,
        "if(is_current, if(existed, 'replaced', 'inserted'), 'stale') AS outcome",
    )
    invalid_lines = lines.filter(f"outcome <> '{VALID}'").select(
        *POSITION_COLUMNS, "host_id", "outcome"
    )
    return stored.unionByName(invalid_lines, allowMissingColumns=True)


def _store_new_samples(samples: DataFrame, stores: Stores, per_host: bool) -> int:
    """Store unindexed samples and return their count. The index is written last, so indexed samples are in both stores."""
    new_samples = pin(
        samples.join(
            _find_indexed_documents(samples, stores),
            list(POSITION_COLUMNS),
            "left_anti",
        )
    )
    n_new = new_samples.count()
    if n_new:
        stores.write(new_write_label(), new_samples, per_host)
    stores.table.publish()
    return n_new


def _find_indexed_documents(samples: DataFrame, stores: Stores) -> DataFrame:
    # Filter the index to the days and positions of this small sample set first to avoid shuffling it.
    return stores.index.read_days_of(samples).join(
        samples, list(POSITION_COLUMNS), "left_semi"
    )
