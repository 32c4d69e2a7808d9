"""Parsing and validation of live crash messages.

Payloads are parsed once into Spark's VARIANT type, which keeps each JSON
value's own type: a quoted "3" stays a string and 3 stays an integer, so the
checks below can require real JSON integers without a Python parser.  All of
it is built-in expressions and works the same on a stream and on a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_unit", T.StringType()),
    T.StructField("payload", T.StringType()),
])

CRASH_COLUMNS = ["feed_offset", "received_at", "collision_id", "crash_time", "borough", "on_street",
                 "cross_street", "injured", "killed", "factors", "vehicles", "lat", "lon"]
REJECT_COLUMNS = ["feed_offset", "received_at", "source_unit", "payload", "reason"]

END_OF_PAYLOAD = "end of payload"
# Checked fields keep their JSON type; the others are read as what they should be, or NULL.
_MESSAGE = ("struct<collision_id: variant, crash_time: variant, borough: string, on_street: string, cross_street: string, "
            "injured: variant, killed: variant, factors: array<string>, vehicles: array<string>, lat: double, lon: double>")
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def crash_time_of(text: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' or with a space for T, as TIMESTAMP_NTZ; NULL
    unless it names a real time.  Built from its parts, so the session time
    zone plays no part."""
    part = [F.substring(text, at, n).try_cast("int") for at, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    ts = F.try_make_timestamp_ntz(years=part[0], months=part[1], days=part[2],
                                  hours=part[3], mins=part[4], secs=part[5])
    return F.when(text.rlike(_TIME_TEXT), ts)


def validated(feed: DataFrame) -> DataFrame:
    """Feed messages with their parsed fields and the first failing check
    (reason), NULL when the message is valid."""
    # The parser ignores what follows a value.  Within a list that ends with
    # a known text, the payload is the only other element or isn't JSON.
    # Whatever checks and fields refer to several times is an exploded column:
    # it's worked out once a row, not again wherever it is named.
    listed = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(f',"{END_OF_PAYLOAD}"]')))
    feed = feed.withColumn("_listed", F.explode(F.array(listed)))
    alone = F.coalesce(F.try_variant_get("_listed", "$[1]", "string") == END_OF_PAYLOAD, F.lit(False))
    message = F.when(alone, F.try_variant_get("_listed", "$[0]", _MESSAGE))  # NULL unless it's an object
    feed = feed.withColumn("_message", F.explode(F.array(message)))

    def typed(name: str, json_type: str, type_: str) -> Column:
        value = F.col("_message")[name]
        return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(value, "$", type_)).alias(name)

    checked = F.struct(typed("collision_id", "BIGINT", "bigint"), typed("crash_time", "STRING", "string"),
                       typed("injured", "BIGINT", "int"), typed("killed", "BIGINT", "int"))
    feed = feed.withColumn("_checked", F.explode(F.array(checked)))
    feed = feed.withColumn("_crash_time", F.explode(F.array(crash_time_of(F.col("_checked.crash_time")))))

    def count_ok(name: str) -> Column:  # an absent field makes the check NULL, which must count as failed
        return F.coalesce(F.col("_checked")[name] >= 0, F.lit(False))

    reason = (
        F.when(F.col("_message").isNull(), "not_json")
        .when(F.col("_checked.collision_id").isNull(), "no_collision_id")
        .when(F.col("_crash_time").isNull(), "bad_crash_time")
        .when(~count_ok("injured"), "bad_injured")
        .when(~count_ok("killed"), "bad_killed")
    )
    return feed.select(
        "feed_offset", "received_at", "source_unit", "payload",
        "_checked.collision_id", F.col("_crash_time").alias("crash_time"),
        "_message.borough", "_message.on_street", "_message.cross_street",
        "_checked.injured", "_checked.killed",
        "_message.factors", "_message.vehicles", "_message.lat", "_message.lon",
        reason.alias("reason"),
    )


def valid_crashes(checked: DataFrame) -> DataFrame:
    """Valid messages as typed crash rows (source_unit kept for lateness reports)."""
    return checked.where(F.col("reason").isNull()).select(*CRASH_COLUMNS, "source_unit")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
