"""Stream forms of the keyed alert rules, as processors for ``keyed_process_stream``.

Each processor keeps the same per-device state as the batch rule in
``keyflow.operators.alerts`` and gives the same rows when the stream is
replayed in event-time order.  Input rows carry ``kind`` (0 for control
rows, 1 for readings), ``id``, ``event_time`` and the value columns; the
helpers below build that tagged stream.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.streaming.process import KeyedProcessor, keyed_process_stream

ORDER = ["event_time", "kind", "id"]
ALERT_SCHEMA = "reading_id long, device_id string, event_time long, temp double, diff double"


def tagged_readings(readings: DataFrame) -> DataFrame:
    return (readings.where(F.col("device_id").isNotNull() & F.col("temp").isNotNull()
                           & F.col("event_time").isNotNull())
            .select("device_id", "event_time", F.lit(1).alias("kind"), F.col("reading_id").alias("id"),
                    "temp", F.lit(None).cast("double").alias("value")))


def tagged_controls(control: DataFrame, id_col: str, value_col: str) -> DataFrame:
    return (control.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
                          & F.col(value_col).isNotNull())
            .select("device_id", "event_time", F.lit(0).alias("kind"), F.col(id_col).alias("id"),
                    F.lit(None).cast("double").alias("temp"), F.col(value_col).cast("double").alias("value")))


class JumpAlerts(KeyedProcessor):
    """Alert when a reading differs from the previous by more than ``threshold``.

    With ``ttl_ms`` the previous reading is forgotten after that much event
    time without readings.
    """

    state = "at long, temp double"

    def __init__(self, threshold: float, ttl_ms: int | None = None):
        self.threshold, self.ttl_ms = threshold, ttl_ms

    def on_row(self, key, row, kept):
        diff = abs(row.temp - kept["temp"]) if kept else 0.0
        kept.update(at=int(row.event_time), temp=float(row.temp))
        return [(row.id, key, row.event_time, row.temp, diff)] if diff > self.threshold else []

    def due(self, kept):
        return kept["at"] + self.ttl_ms if kept and self.ttl_ms is not None else None

    def on_time(self, key, ts, kept):
        kept.clear()
        return []


class DynamicThresholdAlerts(KeyedProcessor):
    """Jump alerts against the device's current rule; control rows set it, 0 deletes it."""

    state = "temp double, rule double"

    def on_row(self, key, row, kept):
        if row.kind == 0:
            kept.pop("rule", None)
            if row.value != 0:
                kept["rule"] = float(row.value)
            return []
        diff = abs(row.temp - kept["temp"]) if "temp" in kept and "rule" in kept else None
        kept["temp"] = float(row.temp)
        return [(row.id, key, row.event_time, row.temp, diff)] if diff is not None and diff > kept["rule"] else []


class Gate(KeyedProcessor):
    """Forward readings while a switch holds the gate open; switches only extend it."""

    state = "until double"

    def on_row(self, key, row, kept):
        until = kept.get("until", -math.inf)
        if row.kind == 0:
            if row.value > 0:
                kept["until"] = float(max(until, row.event_time + row.value))
            return []
        return [(row.id, key, row.event_time, row.temp, 0.0)] if row.event_time < until else []


class SustainedRise(KeyedProcessor):
    """Alert ``hold_ms`` into an unbroken rise; a first, equal or lower reading cancels."""

    state = "temp double, alert_at long"

    def __init__(self, hold_ms: int):
        self.hold_ms = hold_ms

    def on_row(self, key, row, kept):
        if "temp" in kept and row.temp > kept["temp"]:
            kept.setdefault("alert_at", int(row.event_time) + self.hold_ms)
        else:
            kept.pop("alert_at", None)
        kept["temp"] = float(row.temp)
        return []

    def due(self, kept):
        return kept.get("alert_at")

    def on_time(self, key, ts, kept):
        del kept["alert_at"]
        return [(None, key, ts, None, None)]


class Silence(KeyedProcessor):
    """Report a key that has sent nothing for ``gap_ms``: ``(key, last row's time, time of the report)``."""

    state = "last long"

    def __init__(self, gap_ms: int):
        self.gap_ms = gap_ms

    def on_row(self, key, row, kept):
        kept["last"] = int(row.event_time)
        return []

    def due(self, kept):
        return kept["last"] + self.gap_ms if kept else None

    def on_time(self, key, ts, kept):
        return [(key, kept.pop("last"), ts)]


def run_rule(stream: DataFrame, proc: KeyedProcessor, watermark: str = "0 seconds") -> DataFrame:
    """Run a rule processor per device over a tagged stream (readings and control rows)."""
    return keyed_process_stream(stream, "device_id", "event_time", ORDER, proc, ALERT_SCHEMA,
                                watermark)


class LateWindowRouter(KeyedProcessor):
    """Per source partition, route arrivals whose window closed before they came.

    State is the largest event time seen in the partition (the watermark)
    and the last offset taken: a partition's offsets arrive in increasing
    order, so a row at an offset already passed is a re-read copy and is
    skipped.  An arrival is late when its ``size_ms`` window ends at or
    before the watermark.
    Emits ``(src_partition, src_offset, reading_id, device_id, event_time,
    window_end, watermark, is_late)`` for arrivals with device and temperature.  Run it with the partition as the key and
    ``src_offset`` as the order.
    """

    state = "src_offset long, latest long"

    def __init__(self, size_ms: int = 3_600_000):
        self.size_ms = size_ms

    def on_row(self, key, row, kept):
        if row.src_offset <= kept.get("src_offset", -1):
            return []
        wm, at = kept.get("latest"), int(row.event_time)
        kept.update(src_offset=int(row.src_offset), latest=at if wm is None else max(wm, at))
        if row.device_id is None or row.temp is None or math.isnan(row.temp):
            return []
        end = at - at % self.size_ms + self.size_ms
        return [(key, int(row.src_offset), int(row.reading_id), row.device_id, at, end, wm, wm is not None and end <= wm)]


ROUTED_SCHEMA = ("src_offset long, reading_id long, device_id string, event_time long, window_end long, "
                 "watermark long, is_late boolean")


def route_late_arrivals(readings: DataFrame, size_ms: int = 3_600_000) -> DataFrame:
    """Stream form of the late-window side output; filter ``is_late`` for the side output."""
    arrivals = (readings.where(F.col("event_time").isNotNull())
                .select("src_partition", "src_offset", "reading_id", "device_id", "temp", "event_time"))
    return keyed_process_stream(arrivals, "src_partition", "event_time", ["src_offset"],
                                LateWindowRouter(size_ms), "src_partition int, " + ROUTED_SCHEMA, watermark=None)
