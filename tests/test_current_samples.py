"""Tests that flagging current samples does not broadcast the table. All input lines are synthetic."""

from fleetgauge.jobs import ingestion
from tests.support import at, line, make_message, get_physical_plan, write_tables

# The second line has a timestamp suffix that only the lenient parser accepts.
MESSAGES = [
    make_message(0, 0, line(at(0))),
    make_message(1, 4, f"{line(at(0))}Z"),
    make_message(2, 4, line(at(1))),
]


def test_lenient_ingestion_does_not_broadcast_the_table(spark, tmp_path):
    documents_df = ingestion.ingest_lenient(
        spark, write_tables(tmp_path, topic_messages=MESSAGES)
    )
    current_samples = sorted(
        (row.keep_mode, row.src_offset)
        for row in documents_df.collect()
        if row.is_current
    )
    assert current_samples == [("all", 1), ("all", 2), ("first", 1)]
    assert "Broadcast" not in get_physical_plan(documents_df)


def test_recovery_does_not_broadcast_the_table(spark, tmp_path):
    recovered_df = ingestion.recover_quarantined_lines(
        spark, write_tables(tmp_path, topic_messages=MESSAGES)
    )
    assert [(row.src_offset, row.is_current) for row in recovered_df.collect()] == [
        (1, True)
    ]
    plan = get_physical_plan(recovered_df)
    assert (
        "SortMergeJoin LeftOuter" in plan and "BroadcastHashJoin LeftOuter" not in plan
    )
