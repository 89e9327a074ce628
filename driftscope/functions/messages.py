"""JSON serialization and parsing of articles sent through a message broker."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    struct,
    timestamp_micros,
    to_json,
    try_multiply,
    try_validate_utf8,
    when,
)

from driftscope.functions.times import parse_date

ARTICLE_TOPIC = "news-stream"
LIVE_TOPIC = "news-stream-live"

MICROS_PER_UNIT = {"seconds": 1_000_000, "milliseconds": 1_000}
_YEAR_10000_MICROS = 253_402_300_800_000_000

# Variant fields preserve their JSON type, which prevents implicit coercion between numbers and strings.
_PAYLOAD_SCHEMA = "struct<id: variant, text: variant, date: variant, timestamp: variant, seal: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_time_unit(topic: str) -> str:
    """Return the timestamp unit used by a topic."""
    return "milliseconds" if topic == LIVE_TOPIC else "seconds"


def encode_payload(
    msg_id: Column, text: Column, msg_date: Column, timestamp: Column
) -> Column:
    payload = struct(
        msg_id.alias("id"),
        text.alias("text"),
        msg_date.alias("date"),
        timestamp.alias("timestamp"),
    )
    return to_json(payload).cast("binary")


def parse_payload(value: Column) -> Column:
    """Parse a message into ``items`` (the payload plus a sentinel object) and ``seal`` (the sentinel's checksum).

    The parser ignores trailing content after the first JSON value, so the payload is wrapped in an array with a
    sentinel. It is a single UTF-8 JSON object only if the sentinel directly follows it. A payload cannot forge the
    sentinel, because it would have to contain its own digest.
    """
    checksum = md5(value)
    envelope = concat(
        lit("["),
        try_validate_utf8(value.cast("string")),
        lit(',{"seal":"'),
        checksum,
        lit('"}]'),
    )
    return struct(
        from_json(envelope, f"array<{_PAYLOAD_SCHEMA}>", _STRICT_JSON_OPTIONS).alias(
            "items"
        ),
        checksum.alias("seal"),
    )


def payload_columns(parsed: Column, topic: Column) -> dict[str, Column]:
    """Extract typed columns from :func:`parse_payload` output. A missing or invalid field nulls only its own column."""
    is_well_formed = get(parsed["items"], 1)["seal"] == parsed["seal"]

    def extract_field(name: str, data_type: str) -> Column:
        value = get(parsed["items"], 0)[name]
        return when(
            is_well_formed & (schema_of_variant(value) == data_type),
            value.try_cast(data_type),
        )

    micros_per_unit = when(
        topic == LIVE_TOPIC, MICROS_PER_UNIT["milliseconds"]
    ).otherwise(MICROS_PER_UNIT["seconds"])
    micros = try_multiply(extract_field("timestamp", "BIGINT"), micros_per_unit)
    return {
        "msg_id": extract_field("id", "BIGINT"),
        "text": extract_field("text", "STRING"),
        "msg_date": parse_date(extract_field("date", "STRING")),
        "event_time": timestamp_micros(
            when(micros.between(0, _YEAR_10000_MICROS - 1), micros)
        ),
    }
