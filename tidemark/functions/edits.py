"""Decoding recent-change messages (one JSON object per message) into typed edit fields.

The payload is parsed once into a VARIANT, so each field keeps its JSON type: a
field counts only when it has the expected type (a numeric title or a text
``bot`` is null, not coerced).  Text that is not exactly one JSON object marks
the message malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Epoch seconds that map to years 1 to 9999.
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799

# ISO-8601 text: a date, then perhaps a time of day, its seconds and a zone (Z or an offset).
_ISO_TEXT = (r"(?i)^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:[.,][0-9]+)?)?"
             r"\s*(z|utc|gmt|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z")


def _of_type(v: Column, json_type: str, spark_type: str) -> Column:
    return F.when(F.schema_of_variant(v) == json_type, F.try_variant_get(v, "$", spark_type))


def iso_instant(text: Column) -> Column:
    """ISO-8601 text as an instant; text without a zone is read as UTC, text without a date is null."""
    trimmed = F.trim(text)

    def part(group: int, default: str) -> Column:
        found = F.regexp_extract(trimmed, _ISO_TEXT, group)
        return F.when(found == "", F.lit(default)).otherwise(found)

    whole = F.concat(part(1, ""), F.lit("T"), part(2, "00:00"), F.replace(part(3, ":00"), F.lit(","), F.lit(".")), part(4, "Z"))
    return F.when(trimmed.rlike(_ISO_TEXT), whole.try_cast("timestamp"))


def event_time(v: Column) -> Column:
    """A JSON integer is epoch seconds; JSON text is an ISO-8601 instant; anything else is null."""
    seconds = _of_type(v, "BIGINT", "bigint")
    in_range = seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return (F.when(in_range, F.timestamp_seconds(seconds))
            .when(F.schema_of_variant(v) == "STRING", iso_instant(F.try_variant_get(v, "$", "string"))))


def json_object(text: Column) -> Column:
    """Text that is one JSON object and nothing else as a VARIANT, else null.

    The parser stops behind the first value it finds.  Inside an array with a
    closing zero, whatever follows the object is an error or another element.
    """
    def alone(parsed: Column) -> Column:
        value = F.try_variant_get(parsed, "$[0]", "variant")
        is_alone = ((F.try_variant_get(parsed, "$[1]", "int") == 0) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
                    & F.schema_of_variant(value).startswith("OBJECT"))
        return F.when(is_alone, value)

    # As an array element the parsed text has a name, so that it is parsed once however often it is used.
    parsed = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))))
    return F.transform(parsed, alone)[0]


def decode_edit(value: Column) -> Column:
    """A struct of the typed edit fields plus ``malformed`` for one message payload."""
    return F.transform(F.array(json_object(value)), _edit_fields)[0]


def _edit_fields(edit: Column) -> Column:
    def field(name: str, json_type: str, spark_type: str) -> Column:
        return _of_type(F.try_variant_get(edit, f"$.{name}", "variant"), json_type, spark_type)

    return F.struct(
        field("title", "STRING", "string").alias("title"),
        field("user", "STRING", "string").alias("user"),
        field("bot", "BOOLEAN", "boolean").alias("bot"),
        event_time(F.try_variant_get(edit, "$.timestamp", "variant")).alias("event_time"),
        field("id", "BIGINT", "bigint").alias("id"),
        field("log_action_comment", "STRING", "string").alias("log_action_comment"),
        field("wiki", "STRING", "string").alias("wiki"),
        field("type", "STRING", "string").alias("type"),
        edit.isNull().alias("malformed"),
    )


def utc_text(ts: Column) -> Column:
    """An instant as ``YYYY-MM-DD HH:MM:SS`` in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    day = F.floor(seconds / F.lit(86_400))
    of_day = seconds - day * F.lit(86_400)
    return F.when(ts.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d", F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(of_day / 3600), F.floor((of_day % 3600) / 60), of_day % 60))
