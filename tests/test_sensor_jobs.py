"""Sensor jobs against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from keyflow.plans import sensors
from keyflow.sources.tables import read_table
from tests.oracle import assert_same
from tests.test_operators import shuffled_rows

JOBS = [
    ("device_window_stats", sensors.device_window_stats, sensors.DEVICE_WINDOW_STATS_SQL),
    ("window_tumbling_offset", sensors.window_tumbling_offset, sensors.WINDOW_TUMBLING_OFFSET_SQL),
    ("window_tumbling_proctime", sensors.window_tumbling_proctime,
     sensors.WINDOW_TUMBLING_PROCTIME_SQL),
    ("window_sliding", sensors.window_sliding, sensors.WINDOW_SLIDING_SQL),
    ("window_sliding_proctime", sensors.window_sliding_proctime, sensors.WINDOW_SLIDING_PROCTIME_SQL),
    ("window_session", sensors.window_session, sensors.WINDOW_SESSION_SQL),
    ("window_session_proctime", sensors.window_session_proctime, sensors.WINDOW_SESSION_PROCTIME_SQL),
    ("window_custom_assign", sensors.window_custom_assign, sensors.WINDOW_CUSTOM_ASSIGN_SQL),
    ("window_early_results", sensors.window_early_results, sensors.WINDOW_EARLY_RESULTS_SQL),
    ("jump_alerts", sensors.jump_alerts, sensors.JUMP_ALERTS_SQL),
    ("jump_alerts_ttl", sensors.jump_alerts_ttl, sensors.JUMP_ALERTS_TTL_SQL),
    ("dynamic_threshold_alerts", sensors.dynamic_threshold_alerts,
     sensors.DYNAMIC_THRESHOLD_ALERTS_SQL),
    ("join_rules_asof", sensors.join_rules_asof, sensors.JOIN_RULES_ASOF_SQL),
    ("running_high_count", sensors.running_high_count, sensors.RUNNING_HIGH_COUNT_SQL),
    ("gated_readings", sensors.gated_readings, sensors.GATED_READINGS_SQL),
    ("gate_open_intervals", sensors.gate_open_intervals, sensors.GATE_OPEN_INTERVALS_SQL),
    ("connect_keyed", sensors.connect_keyed, sensors.CONNECT_KEYED_SQL),
    ("device_daily_summary", sensors.device_daily_summary, sensors.DEVICE_DAILY_SUMMARY_SQL),
    ("alert_summary_per_site_day", sensors.alert_summary_per_site_day,
     sensors.ALERT_SUMMARY_PER_SITE_DAY_SQL),
    ("site_hourly_stats", sensors.site_hourly_stats, sensors.SITE_HOURLY_STATS_SQL),
    ("device_last_seen", sensors.device_last_seen, sensors.DEVICE_LAST_SEEN_SQL),
    ("unregistered_devices", sensors.unregistered_devices, sensors.UNREGISTERED_DEVICES_SQL),
    ("current_thresholds", sensors.current_thresholds, sensors.CURRENT_THRESHOLDS_SQL),
    ("union_all", sensors.union_all, sensors.UNION_ALL_SQL),
    ("side_output", sensors.side_output, sensors.SIDE_OUTPUT_SQL),
    ("interval_join_switches", sensors.interval_join_switches, sensors.INTERVAL_JOIN_SWITCHES_SQL),
    ("window_join_switches", sensors.window_join_switches, sensors.WINDOW_JOIN_SWITCHES_SQL),
    ("device_lookup_enrichment", sensors.device_lookup_enrichment,
     sensors.DEVICE_LOOKUP_ENRICHMENT_SQL),
    ("rule_intervals", sensors.rule_intervals, sensors.RULE_INTERVALS_SQL),
    ("gate_open_share_per_device_day", sensors.gate_open_share_per_device_day,
     sensors.GATE_OPEN_SHARE_PER_DEVICE_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job", [sensors.window_sliding, sensors.window_sliding_proctime])
def test_sliding_windows_shuffle_a_reading_about_twice(spark, sf0001, job):
    """Once to drop copies and once to sum it up, though four windows hold it."""
    assert shuffled_rows(job(spark, sf0001)) < 2.6 * read_table(spark, sf0001, "readings").count()
