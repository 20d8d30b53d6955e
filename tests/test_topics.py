"""Reading-payload parsing on made-up records covering every rejection rule."""

from __future__ import annotations

from keyflow.sources.tables import TOPIC_RECORDS
from keyflow.sources.topics import bad_records, good_readings, parse_reading_payloads

# Made-up payloads: (value bytes, expected (device, temp, event_ms) or rejection reason).
CASES = [
    (b"sensor_1,21.5,1710000000000", ("sensor_1", 21.5, 1710000000000)),
    (b" sensor_2 , -3.0 , 1710000000001 ", ("sensor_2", -3.0, 1710000000001)),
    (b"sensor_3,2e1,1710000", ("sensor_3", 20.0, 1710000)),
    (b"sensor_4,+7,-5", ("sensor_4", 7.0, -5)),
    (None, "null value"),
    (b"\xff\xfe,1.0,1", "invalid utf-8"),
    (b"", "expected 3 fields"),
    (b"sensor_1,21,5,17", "expected 3 fields"),
    (b"sensor_1,21.5", "expected 3 fields"),
    (b",21.5,1", "empty device id"),
    (b"sensor_1,NaN,1", "bad temp"),
    (b"sensor_1,hot,1", "bad temp"),
    (b"sensor_1,1e400,1", "bad temp"),
    (b"sensor_1,,1", "bad temp"),
    (b"sensor_1,21.5,1.5", "bad event time"),
    (b"sensor_1,21.5,", "bad event time"),
]


def test_payload_rules(spark):
    rows = [("t", 0, i, None, v, None) for i, (v, _) in enumerate(CASES)]
    parsed = parse_reading_payloads(spark.createDataFrame(rows, TOPIC_RECORDS)).cache()
    good = {r.record_offset: (r.device_id, r.temp, round(r.event_time.timestamp() * 1000))
            for r in good_readings(parsed).collect()}
    bad = {r.record_offset: r.reason for r in bad_records(parsed).collect()}
    for i, (_, want) in enumerate(CASES):
        if isinstance(want, tuple):
            assert good.get(i) == want, (i, good.get(i), bad.get(i))
        else:
            assert bad.get(i) == want, (i, bad.get(i))
