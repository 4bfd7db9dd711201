"""The JSON event message: ``{"id", "user", "event", "timestamp"}``.

``timestamp`` travels as epoch seconds with a fractional part (microseconds).
Decoding validates the JSON types of each field; invalid messages are
flagged, not dropped, so a job can set them aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON value types (as Spark's variant reports them) accepted for each field.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Furthest instant a TIMESTAMP can hold, in epoch seconds: it counts microseconds in 64 bits.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def event_message(id_col: Column | str, user: Column | str, event: Column | str,
                  event_time: Column | str) -> Column:
    """The message value as JSON text; a NULL user is written as ``null``."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    body = F.struct(
        col(id_col).cast("bigint").alias("id"),
        col(user).cast("string").alias("user"),
        col(event).cast("string").alias("event"),
        (F.unix_micros(col(event_time)) / F.lit(1_000_000.0)).alias("timestamp"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def encode_events(df: DataFrame, id_col: str = "id", user: str = "username",
                  event: str = "event_type", event_time: str = "event_time") -> DataFrame:
    """Rows to message fields ``(id, user, event, timestamp, value)``."""
    return df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(user).alias("user"),
        F.col(event).alias("event"),
        (F.unix_micros(F.col(event_time)) / F.lit(1_000_000.0)).alias("timestamp"),
        event_message(id_col, user, event, event_time).alias("value"),
    )


def decode_events(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id, username, event_type, event_time`` and a ``valid`` flag.

    A message is valid when it is a JSON object with an integer ``id``, a
    string ``event`` and a numeric (not quoted) ``timestamp`` within the
    TIMESTAMP range; ``user`` is taken as sent (null or missing is NULL). The
    time is truncated to whole seconds, towards 1970.
    """
    v = F.try_parse_json(F.col(value))
    doc_type = F.schema_of_variant(v)
    id_type = F.schema_of_variant(F.try_variant_get(v, "$.id", "variant"))
    event_type = F.schema_of_variant(F.try_variant_get(v, "$.event", "variant"))
    ts_type = F.schema_of_variant(F.try_variant_get(v, "$.timestamp", "variant"))
    seconds = F.try_variant_get(v, "$.timestamp", "double")
    numeric_ts = (ts_type.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT")
                  | ts_type.startswith("DECIMAL"))
    valid = (
        v.isNotNull()
        & doc_type.startswith("OBJECT")
        & id_type.isin(*_INTEGER_TYPES)
        & (event_type == "STRING")
        & numeric_ts
        & (F.abs(seconds) <= _MAX_EPOCH_SECONDS)
    )
    valid = F.coalesce(valid, F.lit(False))
    return df.withColumns({
        "valid": valid,
        "id": F.when(valid, F.try_variant_get(v, "$.id", "bigint")),
        "username": F.when(valid, F.try_variant_get(v, "$.user", "string")),
        "event_type": F.when(valid, F.try_variant_get(v, "$.event", "string")),
        "event_time": F.when(valid, F.timestamp_seconds(seconds.cast("bigint"))),
    })
