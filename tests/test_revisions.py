"""A micro-batch that retracts samples must avoid redundant store reads. All test data is synthetic."""

from collections import Counter

import pytest

from fleetgauge.stores.document_index import DocumentIndex
from fleetgauge.streaming.ledger import BATCHES_PER_DAY, BatchLedger
from tests.rig import ConsumerHarness, make_tagged_line
from tests.support import make_message, get_physical_plan, write_file


def test_retraction_searches_only_day_partitions_with_multiple_files(
    spark, tmp_path, monkeypatch
):
    harness = ConsumerHarness(spark, tmp_path, keep="first")
    for batch, tag in ((0, "A"), (1, "B"), (BATCHES_PER_DAY, "C")):
        harness.deliver(batch, make_tagged_line(tag, batch), partition=1)
        harness.run()
    opened_files = []
    original_load = DocumentIndex._load
    with monkeypatch.context() as patch:
        patch.setattr(
            DocumentIndex,
            "_load",
            lambda *args: opened_files.extend(args[1]) or original_load(*args),
        )
        harness.deliver(0, make_tagged_line("D", 0))
        harness.deliver(BATCHES_PER_DAY, make_tagged_line("E", BATCHES_PER_DAY))
        harness.run()
    # Day one: both files are searched and one is rewritten. Day two: the only file is rewritten without a search.
    assert Counter(file.partition("/")[0] for file in opened_files) == {
        "day=2024-09-30": 3,
        "day=2024-10-01": 1,
    }
    assert harness.contents() == ("BDE", "BDE")


@pytest.mark.parametrize("host_id", [1, None])
def test_restoring_overwritten_sample_does_not_repeat_timestamp_scan(
    spark, tmp_path, monkeypatch, settings, host_id
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    harness = ConsumerHarness(spark, tmp_path, keep="first")
    plans = []
    original_samples_under = BatchLedger.samples_under

    def capture_plan(*args):
        restored_df = original_samples_under(*args)
        plans.append(get_physical_plan(restored_df))
        return restored_df

    monkeypatch.setattr(BatchLedger, "samples_under", capture_plan)
    # The host's clock is stuck, so the early samples share a timestamp. Every message is delivered twice.
    early = [
        make_message(batch, 2 * batch, make_tagged_line(tag, 0), host_id, 1)
        for batch, tag in enumerate("ABCD")
    ]
    late = [
        make_message(0, 4, make_tagged_line("E", 1), host_id),
        make_message(1, 6, make_tagged_line("F", 2), host_id),
        make_message(2, 6, None, host_id),
    ]
    for name, rows in (("early", early), ("late", late)):
        write_file(tmp_path / "topic", name, "topic_messages", rows * 2)
        harness.run()
    assert harness.contents() == ("BEF", "ABEF")
    (plan,) = plans
    # The ledger is filtered by batch_id. The timestamp scan has already run and is no longer part of the plan.
    assert (
        "GreaterThanOrEqual(batch_id," in plan and "GreaterThanOrEqual(ts," not in plan
    )
