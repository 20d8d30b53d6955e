"""Physical-plan checks: expression-only jobs stay in the JVM and every window is partitioned."""

from __future__ import annotations

import pytest

from keyflow.plans import lateness, sensors, text, tournament

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonMapInArrow", "MapInArrow")
# An unpartitioned window (or any global gather) shows as a single-partition exchange.
SINGLE_PARTITION = "Exchange SinglePartition"

JOBS = {name: getattr(mod, name) for mod, names in [
    (sensors, ["device_window_stats", "window_tumbling_offset", "window_tumbling_proctime",
               "window_sliding", "window_sliding_proctime", "window_session", "window_session_proctime",
               "window_custom_assign", "window_early_results", "window_evict", "window_reduce",
               "jump_alerts", "jump_alerts_ttl", "dynamic_threshold_alerts", "join_rules_asof",
               "running_high_count", "gated_readings", "gate_open_intervals", "connect_keyed",
               "sustained_rise_alerts", "device_daily_summary", "alert_summary_per_site_day",
               "site_hourly_stats", "device_last_seen", "unregistered_devices",
               "approx_distinct_devices_per_hour", "approx_temp_quantiles_per_device_day",
               "current_thresholds", "union_all", "co_map", "co_flat_map", "side_output",
               "interval_join_switches", "window_join_switches", "device_lookup_enrichment",
               "rule_intervals", "gate_open_share_per_device_day"]),
    (lateness, ["watermark_bounded_audit", "watermark_ascending_audit", "watermark_punctuated_audit",
                "watermark_time_lag_audit", "late_rate_per_partition_hour", "late_readings_side_output",
                "feed_copy_audit"]),
    (tournament, ["parse_match_log", "resolve_players", "tournament_leaderboard", "leaderboard_update",
                  "team_combinations", "unplayed_teams", "next_fixture"]),
    (text, ["socket_word_count", "top_words_per_day", "approx_heavy_hitter_words",
            "rolling_list_concat", "word_lists_reduce_by_lang"]),
] for name in names}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_jvm_only_and_windows_are_partitioned(spark, sf0001, name):
    plan = JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
    assert SINGLE_PARTITION not in plan, name


def test_detector_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert SINGLE_PARTITION in plan
