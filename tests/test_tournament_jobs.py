"""Tournament jobs against DuckDB, plus the worked example of a six-player roster."""

from __future__ import annotations

import math

import pytest

from keyflow.operators import tournament as t
from keyflow.plans import tournament
from tests.oracle import assert_same, duck

JOBS = [
    ("parse_match_log", tournament.parse_match_log, tournament.PARSE_MATCH_LOG_SQL),
    ("resolve_players", tournament.resolve_players, tournament.RESOLVE_PLAYERS_SQL),
    ("tournament_leaderboard", tournament.tournament_leaderboard, tournament.TOURNAMENT_LEADERBOARD_SQL),
    ("leaderboard_update", tournament.leaderboard_update, tournament.LEADERBOARD_UPDATE_SQL),
    ("team_combinations", tournament.team_combinations, tournament.TEAM_COMBINATIONS_SQL),
    ("unplayed_teams", tournament.unplayed_teams, tournament.UNPLAYED_TEAMS_SQL),
    ("next_fixture", tournament.next_fixture, tournament.NEXT_FIXTURE_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)


def _example(spark):
    # A made-up six-player roster and one made-up result log.
    roster = spark.createDataFrame(
        [(1, i, p) for i, p in enumerate(["QA", "RB", "TC", "UD", "VE", "WF"])],
        "tournament_id long, pos int, player string")
    logs = spark.createDataFrame(
        [(10, 1, None, "QA,RB,TC,1-RB,UD,VE,99999999999-QA,WF,UD,1")],
        "log_id long, tournament_id long, logged_at timestamp, log string")
    return logs, roster


def test_six_player_example(spark):
    logs, roster = _example(spark)
    standings, invalid = t.leaderboard(logs, roster)
    assert dict((r.player, r.score) for r in standings.collect()) == {
        "QA": 3, "RB": 1, "TC": 2, "UD": 1, "VE": 0, "WF": 2}
    assert invalid.count() == 0
    assert t.team_combinations(roster).count() == 20
    assert t.unplayed_teams(logs, roster).count() == 17
    nxt = t.next_fixture(logs, roster).collect()
    assert [list(r.team) for r in nxt] == [["QA", "RB", "UD"]]


def test_parse_edge_cases(spark):
    # Made-up logs covering empty segments, trailing separators and bad results.
    logs = spark.createDataFrame(
        [(1, 1, None, "A,B,C,1--A,B,C,x-A,B,C,+2-A,B,C, 1-A,B,C,--"), (5, 1, None, "A,B,C,,D"), (2, 1, None, None),
         (3, 1, None, "A,B,C,,"), (4, 1, None, "A,B,C,99999999999")],
        "log_id long, tournament_id long, logged_at timestamp, log string")
    rows = sorted((r.log_id, r.match_no, list(r.names), r.result_text, r.result)
                  for r in t.parse_match_logs(logs).collect())
    assert rows == [
        (1, 1, ["A", "B", "C"], "1", 1), (1, 2, [""], None, 0), (1, 3, ["A", "B", "C"], "x", None),
        (1, 4, ["A", "B", "C"], "+2", 2), (1, 5, ["A", "B", "C"], " 1", None),
        (1, 6, ["A", "B", "C"], None, 0), (3, 1, ["A", "B", "C"], None, 0),
        (4, 1, ["A", "B", "C"], "99999999999", None), (5, 1, ["A", "B", "C", "D"], "", None)]


def test_fixture_plan_against_a_plain_loop(spark, sf001, odd):
    for base in (sf001, odd):
        con = duck(base)
        loads, left, rosters = {}, {}, {}
        for t, player, n in con.execute(f"""WITH {tournament.PARSED_CTE}, named AS (
                SELECT tournament_id, unnest(list_distinct(names)) AS player FROM chk WHERE is_valid)
                SELECT tournament_id, player, count(*) FROM named GROUP BY 1, 2""").fetchall():
            loads[t, player] = n
        for t, number, team in con.execute(tournament.UNPLAYED_TEAMS_SQL).fetchall():
            left.setdefault(t, {})[number] = team
        want = set()
        for t, teams in left.items():
            for round_no in range(1, len(teams) + 1):
                number = min(teams, key=lambda k: (sum(loads.get((t, p), 0) for p in teams[k]), k))
                want.add((t, round_no, number, tuple(teams[number])))
                for p in teams.pop(number):
                    loads[t, p] = loads.get((t, p), 0) + 1
        got = [(r.tournament_id, r.round_no, r.team_no, tuple(r.team)) for r in tournament.fixture_plan(spark, base).collect()]
        assert len(got) == len(want) and set(got) == want and want


def test_strengths_agree_with_wins(spark, sf001, odd):
    for base in (sf001, odd):
        matches = duck(base).execute(f"""WITH {tournament.PARSED_CTE} SELECT tournament_id, players, list_distinct(names),
            coalesce(result = 1, false) FROM chk WHERE is_valid""").fetchall()
        got = {(r.tournament_id, r.player): r for r in tournament.player_strength(spark, base).collect()}
        won, expected = dict.fromkeys(got, 0), dict.fromkeys(got, 0.0)
        for t, players, names, named_win in matches:
            named, others = (math.prod(got[t, p].strength for p in players if (p in names) == side) for side in (True, False))
            for p in players:
                own = named if p in names else others
                expected[t, p] += own / (named + others)
                won[t, p] += (p in names) == named_win
        assert got and len(got) == duck(base).execute("SELECT count(*) FROM (SELECT DISTINCT tournament_id, player FROM rosters)").fetchone()[0]
        for key, r in got.items():
            assert r.n_won == won[key] and r.expected_won == pytest.approx(expected[key], abs=1e-8)
            assert math.log(r.strength) == pytest.approx(won[key] - expected[key], abs=1e-8)


def test_strengths_of_one_match(spark):
    # A made-up roster and result.
    roster = spark.createDataFrame([(1, i, p) for i, p in enumerate("ABCD")], "tournament_id long, pos int, player string")
    logs = spark.createDataFrame([(1, 1, None, "A,B,C,1")], "log_id long, tournament_id long, logged_at timestamp, log string")
    got = {r.player: round(r.strength, 3) for r in t.player_strength(logs, roster).collect()}
    assert got == {"A": 1.298, "B": 1.298, "C": 1.298, "D": 0.771}
