"""Lateness audits against their DuckDB statements."""

from __future__ import annotations

import pytest

from keyflow.plans import lateness
from tests.oracle import assert_same

JOBS = [
    ("watermark_bounded_audit", lateness.watermark_bounded_audit,
     lateness.WATERMARK_BOUNDED_AUDIT_SQL),
    ("watermark_ascending_audit", lateness.watermark_ascending_audit,
     lateness.WATERMARK_ASCENDING_AUDIT_SQL),
    ("watermark_punctuated_audit", lateness.watermark_punctuated_audit,
     lateness.WATERMARK_PUNCTUATED_AUDIT_SQL),
    ("watermark_time_lag_audit", lateness.watermark_time_lag_audit,
     lateness.WATERMARK_TIME_LAG_AUDIT_SQL),
    ("late_rate_per_partition_hour", lateness.late_rate_per_partition_hour,
     lateness.LATE_RATE_PER_PARTITION_HOUR_SQL),
    ("late_readings_side_output", lateness.late_readings_side_output,
     lateness.LATE_READINGS_SIDE_OUTPUT_SQL),
    ("late_window_corrections", lateness.late_window_corrections,
     lateness.LATE_WINDOW_CORRECTIONS_SQL),
    ("feed_copy_audit", lateness.feed_copy_audit, lateness.FEED_COPY_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_audit_matches_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_audit_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)
