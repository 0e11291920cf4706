"""The sample schema and its field names in each format."""

from typing import NamedTuple


class Metric(NamedTuple):
    column: str
    header: str
    qualifier: str
    json_field: str


# Metrics in vmstat output order. Each entry has the column name, the vmstat header name, the
# cell qualifier in the keyed table and the JSON field name in the document index.
METRICS = (
    Metric("procs_runnable", "r", "pwfrt", "processesWaitingForRunTime"),
    Metric("procs_blocked", "b", "piuis", "processesInUninterruptibleSleep"),
    Metric("mem_swapped", "swpd", "vmu", "virtualMemoryUsed"),
    Metric("mem_free", "free", "fm", "freeMemory"),
    Metric("mem_buffer", "buff", "bmu", "bufferMemoryUsed"),
    Metric("mem_cache", "cache", "cmu", "cacheMemoryUsed"),
    Metric("swap_in", "si", "msifd", "memorySwappedInFromDisk"),
    Metric("swap_out", "so", "mstd", "memorySwappedToDisk"),
    Metric("blocks_in", "bi", "brfbd", "blockReceivedFromBlockDevice"),
    Metric("blocks_out", "bo", "bstbd", "blockSentToBlockDevice"),
    Metric("interrupts", "in", "ips", "interruptsPerSecond"),
    Metric("context_switches", "cs", "csps", "contextSwitchPerSecond"),
    Metric("cpu_user", "us", "trnkc", "timeRunningNonKernelCode"),
    Metric("cpu_system", "sy", "trkc", "timeRunningKernelCode"),
    Metric("cpu_idle", "id", "ti", "timeIdle"),
    Metric("cpu_iowait", "wa", "twfio", "timeWaitingForIo"),
    Metric("cpu_steal", "st", "tsfvm", "timeStolenFromVM"),
)

METRIC_COLUMNS = tuple(metric.column for metric in METRICS)
CPU_COLUMNS = tuple(column for column in METRIC_COLUMNS if column.startswith("cpu_"))
QUALIFIERS = tuple(metric.qualifier for metric in METRICS)
METRICS_DDL = ", ".join(f"{column} INT" for column in METRIC_COLUMNS)
CELLS_DDL = ", ".join(f"{qualifier} BINARY" for qualifier in QUALIFIERS)

METRICS_TOPIC = "vmstat"
CELL_FAMILY = "gnl"
BATCH_SECONDS = 2

# A message's position in its topic, and the sort key for broker arrival order.
POSITION_COLUMNS = ("src_partition", "src_offset")
ARRIVAL_ORDER = ("arrival_ts", *POSITION_COLUMNS)

# A line's position in its collector's output.
CAPTURE_POSITION = ("capture_id", "line_no")

# Sort key for lines within a batch. The capture position takes precedence when present, so the
# order does not depend on how messages were assigned to partitions.
LINE_ORDER = (*CAPTURE_POSITION, *POSITION_COLUMNS)
LINE_ORDER_DDL = (
    "capture_id BIGINT, line_no BIGINT, src_partition INT, src_offset BIGINT"
)

# Unique keys for rows and cells in the keyed table.
ROW_KEY = ("host_id", "row_key")
CELL_KEY = (*ROW_KEY, "family", "qualifier")
