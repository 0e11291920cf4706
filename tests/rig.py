"""Test harness for running a consumer against a topic and stores. All collector lines are synthetic."""

from fleetgauge.operators.cells import decode_rows
from fleetgauge.operators.documents import parse_documents
from fleetgauge.sources.topic import FolderTopic
from fleetgauge.streaming.consumer import Consumer, ConsumerPolicy, Stores
from tests.support import at, line, make_message, write_file

HEADER = " r b swpd free buff cache si so bi bo in cs us sy id wa st UTC"


def make_tagged_line(tag: str, second: int) -> str:
    """Build a collector line whose first metric encodes the single-character ``tag``."""
    return line(at(second), procs_runnable=ord(tag))


class ConsumerHarness:
    """Provide a topic to publish to and stores that persist across consumer runs."""

    def __init__(self, spark, base_dir, **policy_options):
        self.spark = spark
        self.folder = base_dir
        self.policy = ConsumerPolicy(**policy_options)
        self.stores = Stores.in_folder(spark, str(base_dir / "stores"))
        self.topic = FolderTopic(spark, str(base_dir / "topic"))
        self.topic.create_if_absent()
        self.offset = 0

    def deliver(self, batch: int, *payloads: str | None, partition: int = 0) -> None:
        rows = [
            make_message(self.offset + n, 2 * batch, payload, partition=partition)
            for n, payload in enumerate(payloads)
        ]
        self.offset += len(rows)
        write_file(self.folder / "topic", str(self.offset), "topic_messages", rows)

    def run(self, checkpoint: str = "progress", messages=None) -> Consumer:
        consumer = Consumer(
            self.spark, self.stores, str(self.folder / checkpoint), self.policy
        )
        consumer.drain(self.topic.subscribe() if messages is None else messages)
        return consumer

    def contents(self) -> tuple[str, str]:
        """Return the tags in the keyed table and in the index, each as a sorted string."""
        table_df = decode_rows(self.stores.table.rows.read())
        index_df = parse_documents(self.stores.index.read())
        return tuple(
            "".join(sorted(chr(row.procs_runnable) for row in df.collect()))
            for df in (table_df, index_df)
        )

    def reasons(self) -> list[str]:
        return sorted(row.reason for row in self.stores.quarantine.read().collect())
