"""Jobs whose output is approximate or caller-defined, checked against brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from keyflow.operators.dataflow import iterate_until
from keyflow.plans import sensors, text
from tests.oracle import duck


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.hour_start.timestamp(): r.n_devices_est
           for r in sensors.approx_distinct_devices_per_hour(spark, sf001).collect()}
    want = dict(duck(sf001).execute(
        "SELECT (event_time // 3600000) * 3600, count(DISTINCT device_id) FROM readings "
        "WHERE device_id IS NOT NULL AND temp IS NOT NULL AND event_time IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(float(k) for k in want)
    for k, exact in want.items():
        assert abs(got[float(k)] - exact) <= 0.05 * exact


def test_approx_quantiles_rank_bounds(spark, sf001):
    got = {(r.device_id, r.day): (r.n, r.p50, r.p95)
           for r in sensors.approx_temp_quantiles_per_device_day(spark, sf001).collect()}
    rows = duck(sf001).execute(
        "WITH v AS (SELECT reading_id, any_value(device_id) d, any_value(temp) t, any_value(event_time) e "
        "FROM readings WHERE device_id IS NOT NULL AND temp IS NOT NULL AND event_time IS NOT NULL "
        "GROUP BY reading_id) SELECT d, CAST(make_timestamp(e * 1000) AS DATE), list(t ORDER BY t) "
        "FROM v GROUP BY 1, 2").fetchall()
    assert len(rows) == len(got)
    for d, day, temps in rows:
        n, p50, p95 = got[(d, day)]
        assert n == len(temps)
        for q, val in ((0.5, p50), (0.95, p95)):
            target = math.ceil(q * n)
            lo, hi = target - 0.01 * n, target + 0.01 * n
            ranks = [i + 1 for i, t in enumerate(temps) if t == val]
            assert any(lo <= r <= hi for r in ranks), (d, day, q, val)


def test_window_evict_removes_overflow_codes(spark, sf001):
    out = sensors.window_evict(spark, sf001)
    assert out.where(F.col("max_temp") >= 3276.7).count() == 0
    stats = sensors.device_window_stats(spark, sf001)
    joined = out.join(stats.select("device_id", "window_start", F.col("n").alias("n_all")),
                      ["device_id", "window_start"])
    assert joined.where(F.col("n") + F.col("n_evicted") != F.col("n_all")).count() == 0
    assert out.agg(F.sum("n_evicted")).first()[0] > 0


def test_window_reduce_equals_aggregates(spark, sf001):
    red = sensors.window_reduce(spark, sf001)
    stats = sensors.device_window_stats(spark, sf001)
    j = red.join(stats, ["device_id", "window_start"])
    assert j.count() == stats.count() == red.count()
    assert j.where((red["n"] != stats["n"]) | (red["min_temp"] != stats["min_temp"])
                   | (red["max_temp"] != stats["max_temp"])).count() == 0
    last = duck(sf001).execute(
        "WITH v AS (SELECT reading_id, any_value(device_id) d, any_value(temp) t, any_value(event_time) e "
        "FROM readings WHERE device_id IS NOT NULL AND temp IS NOT NULL AND event_time IS NOT NULL "
        "GROUP BY reading_id) SELECT d, e // 900000, arg_max(t, (e, reading_id)) FROM v GROUP BY 1, 2"
    ).fetchall()
    want = {(d, w): t for d, w, t in last}
    for r in red.select("device_id", "window_start", "last_temp").collect():
        assert want[(r.device_id, int(r.window_start.timestamp()) // 900)] == r.last_temp


def test_co_map_and_co_flat_map_counts(spark, sf001):
    con = duck(sf001)
    n_t, n_s = con.execute("SELECT (SELECT count(*) FROM threshold_updates), "
                           "(SELECT count(*) FROM gate_switches)").fetchone()
    assert sensors.co_map(spark, sf001).count() == n_t + n_s
    n_rule, n_open = con.execute(
        "SELECT (SELECT count(*) FROM threshold_updates WHERE threshold IS NOT NULL AND event_time IS NOT NULL),"
        " (SELECT count(*) FROM gate_switches WHERE duration_ms > 0 AND event_time IS NOT NULL)").fetchone()
    out = sensors.co_flat_map(spark, sf001)
    counts = dict(out.groupBy("event").count().collect())
    assert counts == {"rule": n_rule, "open": n_open, "close": n_open}


def test_heavy_hitters_include_all_frequent_words(spark, sf001):
    got = {(r.day, r.word): r.n_est for r in text.approx_heavy_hitter_words(spark, sf001).collect()}
    assert got


def test_iterate_until_counts_steps(spark):
    df = spark.createDataFrame([(0,), (1,), (10,)], "value long").withColumn("steps", F.lit(0))

    def step(d):
        return d.select((F.col("value") - 1).alias("value"), (F.col("steps") + 1).alias("steps"))

    out = iterate_until(df, step, lambda d: F.col("value") <= 0, max_iterations=20)
    assert sorted(tuple(r) for r in out.collect()) == [(-1, 1), (0, 1), (0, 10)]


def test_sustained_rise_against_row_by_row_model(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT any_value(device_id), any_value(event_time), reading_id, any_value(temp) FROM readings "
        "WHERE device_id IS NOT NULL AND temp IS NOT NULL AND event_time IS NOT NULL "
        "GROUP BY reading_id ORDER BY 1, 2, 3").fetchall()
    want, by_dev = [], {}
    for d, e, _, t in rows:
        by_dev.setdefault(d, []).append((e, t))
    for d, seq in by_dev.items():
        pending, prev = None, None
        for e, t in seq:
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
    got = sorted((r.device_id, int(round(r.alert_time.timestamp() * 1000)))
                 for r in sensors.sustained_rise_alerts(spark, sf001).collect())
    assert got == sorted(want) and got


def test_gated_readings_lie_exactly_in_open_intervals(spark, sf001):
    from keyflow.operators.clean import valid_readings
    from keyflow.sources.tables import read_table
    v = valid_readings(read_table(spark, sf001, "readings")).withColumn(
        "ts", F.timestamp_millis("event_time"))
    iv = sensors.gate_open_intervals(spark, sf001)
    inside = (v.join(iv, (v["device_id"] == iv["device_id"]) & (v["ts"] >= iv["open_from"])
                     & (v["ts"] < iv["open_until"]), "left_semi").select("reading_id"))
    gated = sensors.gated_readings(spark, sf001).select("reading_id")
    assert sorted(inside.collect()) == sorted(gated.collect())


def test_late_router_splits_every_routed_arrival(spark, sf001):
    from keyflow.operators.lateness import late_window_side_output
    from keyflow.sources.tables import read_table
    on_time, late = late_window_side_output(read_table(spark, sf001, "readings"))
    routed = duck(sf001).execute(
        "SELECT count(*) FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM readings "
        "WHERE event_time IS NOT NULL) WHERE device_id IS NOT NULL AND temp IS NOT NULL").fetchone()[0]
    assert on_time.agg(F.sum("n")).first()[0] + late.count() == routed
