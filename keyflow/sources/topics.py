"""Reading records from message topics and parsing reading payloads.

Records have the columns of Spark's Kafka source, renamed
(``topic, topic_partition, record_offset, record_key, record_value,
record_ts``), so the same parser serves a live Kafka subscription and a
table of captured records.  A payload is UTF-8 ``device_id,temp,event_time_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.time import ms_to_ts

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An optional sign followed by digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def read_kafka(spark: SparkSession, servers: str, topics: list[str], group: str | None = None,
               streaming: bool = True) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offsets; columns renamed to the record schema.

    Needs the Spark Kafka connector on the classpath.  Offsets are tracked in
    the streaming checkpoint, so a restarted query resumes where it stopped.
    """
    reader = spark.readStream if streaming else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
    if group:
        r = r.option("kafka.group.id", group)
    return r.load().select(
        "topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("record_offset"),
        F.col("key").alias("record_key"), F.col("value").alias("record_value"),
        F.col("timestamp").alias("record_ts"))


def parse_reading_payloads(records: DataFrame) -> DataFrame:
    """Parse payloads; adds ``device_id, temp, event_time`` and ``reason`` (null when good).

    Rules: the value must be UTF-8; splitting on ``,`` must give exactly
    three fields, each trimmed of surrounding spaces; the id must be
    non-empty; temp must be a decimal number with a finite double value;
    event_time must be a sign plus digits, read as epoch milliseconds.
    """
    text = F.col("record_value").cast("string")
    fields = F.split(text, ",", -1)
    f = [F.trim(F.get(fields, i)) for i in range(3)]
    temp = f[1].try_cast("double")
    finite = temp.isNotNull() & ~F.isnan(temp) & (F.abs(temp) < F.lit(float("inf")))
    et = f[2].try_cast("long")
    reason: Column = (
        F.when(F.col("record_value").isNull(), F.lit("null value"))
        .when(~F.is_valid_utf8(text), F.lit("invalid utf-8"))
        .when(F.size(fields) != 3, F.lit("expected 3 fields"))
        .when(f[0] == "", F.lit("empty device id"))
        .when(~f[1].rlike(DECIMAL_TEXT) | ~finite, F.lit("bad temp"))
        .when(~f[2].rlike(INTEGER_TEXT) | ms_to_ts(et).isNull(), F.lit("bad event time")))
    return records.select(
        "*", F.when(reason.isNull(), f[0]).alias("device_id"),
        F.when(reason.isNull(), temp).alias("temp"),
        F.when(reason.isNull(), ms_to_ts(et)).alias("event_time"), reason.alias("reason"))


def good_readings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "topic", "topic_partition", "record_offset", "device_id", "temp", "event_time")


def bad_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "topic", "topic_partition", "record_offset", "record_value", "reason")
