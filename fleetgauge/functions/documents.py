"""Serialize and parse the JSON documents stored in the index."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.clock import parse_utc_timestamp
from fleetgauge.schema import METRICS

# Timestamp formats used in documents: the index's native display format, and sortable ISO 8601.
DISPLAY_TIME_FORMAT = "MMM d, yyyy h:mm:ss a"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

DOCUMENT_SCHEMA = ", ".join(
    [*(f"{metric.json_field} INT" for metric in METRICS), "timestamp STRING"]
)

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_DISPLAY_TIME_PATTERN = (
    rf"\A(?:{_MONTHS}) [1-9]\d?, (?!0000)\d{{4}},? (?:[1-9]|1[0-2]):\d\d:\d\d [AP]M\z"
)
_ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def document(time_format: str = DISPLAY_TIME_FORMAT) -> Column:
    """Serialize the row's metrics and ``ts`` as a flat, compact JSON object."""
    fields = ", ".join(f"{metric.column} AS {metric.json_field}" for metric in METRICS)
    return F.to_json(
        F.expr(f"struct({fields}, ts AS timestamp)"),
        {"timestampFormat": time_format, "timeZone": "UTC"},
    )


def document_id(topic: str) -> Column:
    """Build a deterministic id from the topic, partition and offset, so redeliveries can be deduplicated."""
    return F.sha2(F.concat_ws("/", F.lit(topic), "src_partition", "src_offset"), 256)


def parse_json_object(text: str) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is
    wrapped in an array with a sentinel appended, and is accepted only if the sentinel is the second element.
    """
    sentinel = f"xxhash64({text})"
    pair = f"try_variant_get(try_parse_json(concat('[', {text}, ',', {sentinel}, ']')), '$', 'array<variant>')"
    is_single_value = f"try_variant_get(get(pair, 1), '$', 'bigint') = {sentinel}"
    first_value = f"transform(array({pair}), pair -> if({is_single_value}, get(pair, 0), NULL))[0]"
    return F.when(F.col(text).rlike(r"\A\s*+\{"), F.expr(first_value))


def parse_document_time(text: Column) -> Column:
    """Parse a timestamp in the display format (comma after the year optional) or the ISO format."""
    display_ts = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit("MMM d, yyyy[,] h:mm:ss a X")
    )
    iso_ts = parse_utc_timestamp(
        F.regexp_extract(text, r"\A(.*)Z\z", 1), _ISO_TIME_PATTERN
    )
    return F.when(text.rlike(_DISPLAY_TIME_PATTERN), display_ts).otherwise(iso_ts)
