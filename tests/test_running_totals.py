"""Running totals over several micro-batches, stopped and resumed, give the rows of one run."""

from __future__ import annotations

import tempfile

import pytest

from keyflow.operators import alerts, tournament
from keyflow.plans import sensors
from keyflow.plans import tournament as tournaments
from keyflow.sinks.keyed_table import KeyedTable
from keyflow.sources.tables import read_table, replay_table
from keyflow.streaming.running import read_running, start_running
from tests.oracle import assert_same


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _stopped_and_resumed(spark, base, name, order, monkeypatch, **how):
    run = tempfile.mkdtemp(prefix="keyflow-run-")

    def go(feed):
        start_running(feed, folder=f"{run}/out", checkpoint=f"{run}/checkpoint", **how).awaitTermination()

    for k, feed in enumerate(replay_table(spark, base, name, order, run, splits_per_batch=2)):
        if k == 1:  # the batch's rows are written, but not its totals
            with monkeypatch.context() as stop:
                stop.setattr(KeyedTable, "merge", lambda *_: 1 / 0)
                with pytest.raises(Exception):
                    go(feed)
        go(feed)
    assert k > 1
    return read_running(spark, f"{run}/out")


def test_high_counts(spark, sf0001, small_splits, monkeypatch):
    got = _stopped_and_resumed(spark, sf0001, "readings", ["event_time", "reading_id"], monkeypatch,
                               step=lambda b: alerts.running_high_count(b, 30.0), total="n", keys=["device_id"], version=["n"])
    assert assert_same(got, sensors.RUNNING_HIGH_COUNT_SQL, sf0001) > 0


def test_standings(spark, sf001, small_splits, monkeypatch):
    rosters = read_table(spark, sf001, "rosters")
    got = _stopped_and_resumed(spark, sf001, "match_logs", ["logged_at", "log_id"], monkeypatch,
                               step=lambda b: tournament.leaderboard_updates(b, rosters), total="score",
                               keys=["tournament_id", "player"], version=["logged_at", "log_id"])
    assert assert_same(got, tournaments.LEADERBOARD_UPDATE_SQL, sf001) > 0
