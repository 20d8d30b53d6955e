"""Stateful rules against short row-by-row models, on generated readings.

Generated rows use few devices, small times (so ties and gaps at the
boundaries happen) and tiny chunk sizes, so the split path is exercised.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyflow.operators import alerts
from keyflow.sources.tables import READINGS

DEVICES = ["a", "b"]
settings.register_profile("spark", max_examples=12, deadline=None, derandomize=True,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")

readings_st = st.lists(
    st.tuples(st.sampled_from(DEVICES), st.integers(0, 3000), st.sampled_from([0.0, 5.0, 13.0, 20.0, 40.0])),
    min_size=1, max_size=25)


def _frame(spark, rows):
    data = [(i + 1, d, t, e, None, 0, i) for i, (d, e, t) in enumerate(rows)]
    return spark.createDataFrame(data, READINGS)


def _ordered(rows):
    """Per device, (time, id, temp) in processing order."""
    out = {}
    for i, (d, e, t) in enumerate(rows):
        out.setdefault(d, []).append((e, i + 1, t))
    return {d: sorted(v) for d, v in out.items()}


@given(readings_st)
def test_jump_alerts_model(spark, rows):
    want = set()
    for d, seq in _ordered(rows).items():
        for (e0, i0, t0), (e1, i1, t1) in zip(seq, seq[1:]):
            if abs(t1 - t0) > 12:
                want.add((i1, abs(t1 - t0)))
    got = {(r.reading_id, r.diff) for r in alerts.jump_alerts(_frame(spark, rows), 12.0,
                                                              rows_per_chunk=3).collect()}
    assert got == want


@given(readings_st)
def test_jump_alerts_ttl_model(spark, rows):
    want = set()
    for d, seq in _ordered(rows).items():
        for (e0, i0, t0), (e1, i1, t1) in zip(seq, seq[1:]):
            if e1 - e0 < 1000 and abs(t1 - t0) > 12:
                want.add(i1)
    got = {r.reading_id for r in alerts.jump_alerts_ttl(_frame(spark, rows), 12.0, 1000,
                                                        rows_per_chunk=3).collect()}
    assert got == want


@given(readings_st)
def test_sustained_rise_model(spark, rows):
    want = []
    for d, seq in _ordered(rows).items():
        pending, prev = None, None
        for e, _, t in seq:
            if pending is not None and pending <= e:
                want.append((d, pending))
                pending = None
            if prev is not None and t > prev:
                if pending is None:
                    pending = e + 1000
            else:
                pending = None
            prev = t
        if pending is not None:
            want.append((d, pending))
    found, _ = alerts.sustained_rise(_frame(spark, rows), 1000, rows_per_chunk=3)
    got = sorted((r.device_id, round(r.alert_time.timestamp() * 1000)) for r in found.collect())
    assert got == sorted(want)


switches_st = st.lists(
    st.tuples(st.sampled_from(DEVICES), st.integers(0, 3000), st.integers(-5, 800)),
    min_size=0, max_size=8)


@given(readings_st, switches_st)
def test_gate_model(spark, rows, sws):
    want = set()
    for i, (d, e, t) in enumerate(rows):
        if any(sd == d and se <= e < se + dur for sd, se, dur in sws):
            want.add(i + 1)
    s = spark.createDataFrame([(j + 1, d, dur, e, None) for j, (d, e, dur) in enumerate(sws)],
                              "switch_id long, device_id string, duration_ms long, event_time long, "
                              "arrival_ts timestamp")
    got = {r.reading_id for r in alerts.gated_readings(_frame(spark, rows), s, rows_per_chunk=3).collect()}
    assert got == want


rules_st = st.lists(
    st.tuples(st.sampled_from(DEVICES), st.integers(0, 3000), st.sampled_from([0.0, 3.0, 10.0, -5.0])),
    min_size=0, max_size=8)


@given(readings_st, rules_st)
def test_dynamic_threshold_model(spark, rows, rules):
    want = set()
    for d in DEVICES:
        events = [(e, 0, j + 1, th) for j, (rd, e, th) in enumerate(rules) if rd == d]
        events += [(e, 1, i + 1, t) for i, (rd, e, t) in enumerate(rows) if rd == d]
        rule, prev = None, None
        for e, kind, ident, v in sorted(events):
            if kind == 0:
                rule = None if v == 0 else v
                continue
            if prev is not None and rule is not None and abs(v - prev) > rule:
                want.add(ident)
            prev = v
    u = spark.createDataFrame([(j + 1, d, th, e, None) for j, (d, e, th) in enumerate(rules)],
                              "update_id long, device_id string, threshold double, event_time long, "
                              "arrival_ts timestamp")
    got = {r.reading_id for r in alerts.dynamic_threshold_alerts(_frame(spark, rows), u,
                                                                 rows_per_chunk=3).collect()}
    assert got == want
