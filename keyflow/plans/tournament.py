"""Tournament jobs: parse raw result logs, resolve players, score, list teams and fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import tournament
from keyflow.session import run_folder
from keyflow.sinks.tables import write_beside
from keyflow.sources.tables import read_table, replay_table
from keyflow.streaming.running import read_running, start_running


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "match_logs"), read_table(spark, base_dir, "rosters")


# Matches parsed from the logs, in DuckDB.
PARSED_CTE = r"""
l AS (SELECT log_id, tournament_id, logged_at, regexp_replace(log, '-+$', '') AS t
      FROM match_logs WHERE log IS NOT NULL),
sg AS (SELECT log_id, tournament_id, logged_at,
              unnest(CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split(t, '-') END) AS seg,
              unnest(generate_series(1, CASE WHEN t = '' THEN 0 ELSE len(string_split(t, '-')) END))
                AS match_no
       FROM l),
fl AS (SELECT *, CASE WHEN seg = '' THEN ['']
                      WHEN regexp_replace(seg, ',+$', '') = '' THEN []::VARCHAR[]
                      ELSE string_split(regexp_replace(seg, ',+$', ''), ',') END AS f FROM sg),
pm AS (SELECT log_id, tournament_id, logged_at, CAST(match_no AS INTEGER) AS match_no,
              list_concat(f[1:3], f[5:]) AS names,
              CASE WHEN len(f) >= 4 THEN f[4] END AS result_text FROM fl),
parsed AS (SELECT *, CASE WHEN result_text IS NULL THEN 0
                          WHEN regexp_full_match(result_text, '[+-]?[0-9]+')
                            THEN TRY_CAST(result_text AS INTEGER) END AS result FROM pm),
rp AS (SELECT tournament_id, player, min(pos) AS pos FROM rosters GROUP BY 1, 2),
ra AS (SELECT tournament_id, list(player ORDER BY pos) AS players FROM rp GROUP BY 1),
chk AS (SELECT p.*, ra.players,
               (result_text IS NULL OR regexp_full_match(result_text, '[+-]?[0-9]+')) AND len(list_filter(names, lambda n: NOT list_contains(ra.players, n))) = 0
                 AS is_valid
        FROM parsed p JOIN ra USING (tournament_id)),
pts AS (SELECT tournament_id, log_id,
               unnest(CASE WHEN result = 1 THEN names
                           ELSE list_filter(players, lambda x: NOT list_contains(names, x)) END) AS player
        FROM chk WHERE is_valid)"""


def parse_match_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per logged match with its named players and result."""
    logs, _ = _inputs(spark, base_dir)
    return tournament.parse_match_logs(logs).drop("logged_at")


PARSE_MATCH_LOG_SQL = f"""
WITH {PARSED_CTE}
SELECT log_id, tournament_id, match_no, names, result_text, result FROM parsed
"""


def resolve_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each written player name resolved to a roster player of its tournament, or null."""
    logs, rosters = _inputs(spark, base_dir)
    return tournament.resolve_players(logs, rosters)


RESOLVE_PLAYERS_SQL = f"""
WITH {PARSED_CTE},
nm AS (SELECT log_id, tournament_id, match_no, unnest(names) AS name,
              unnest(generate_series(1, len(names))) AS member_no FROM parsed)
SELECT nm.log_id, nm.tournament_id, nm.match_no, CAST(nm.member_no AS INTEGER) AS member_no, nm.name,
       rp.player, rp.pos
FROM nm LEFT JOIN rp ON rp.tournament_id = nm.tournament_id AND rp.player = nm.name
"""


def tournament_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every roster player from the raw logs; invalid matches score nothing and are written beside the result."""
    logs, rosters = _inputs(spark, base_dir)
    standings, invalid = tournament.leaderboard(logs, rosters)
    write_beside(invalid, "tournament_leaderboard", "invalid_matches")
    return standings


TOURNAMENT_LEADERBOARD_SQL = f"""
WITH {PARSED_CTE},
s AS (SELECT tournament_id, player, count(*) AS pts FROM pts GROUP BY 1, 2)
SELECT rp.tournament_id, rp.player, coalesce(s.pts, 0) AS score
FROM rp LEFT JOIN s USING (tournament_id, player)
"""


def leaderboard_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standings emitted after every log, applied in arrival order; they are kept between logs and across restarts."""
    run, rosters = run_folder(spark, "leaderboard_update"), read_table(spark, base_dir, "rosters")
    for feed in replay_table(spark, base_dir, "match_logs", ["logged_at", "log_id"], run):
        start_running(feed, lambda logs: tournament.leaderboard_updates(logs, rosters), "score", ["tournament_id", "player"],
                      ["logged_at", "log_id"], f"{run}/standings", f"{run}/checkpoint").awaitTermination()
    return read_running(spark, f"{run}/standings")


LEADERBOARD_UPDATE_SQL = f"""
WITH {PARSED_CTE},
s AS (SELECT log_id, player, count(*) AS pts FROM pts GROUP BY 1, 2),
g AS (SELECT m.tournament_id, m.log_id, m.logged_at, rp.player
      FROM match_logs m JOIN rp USING (tournament_id) WHERE m.log IS NOT NULL)
SELECT g.tournament_id, g.log_id, make_timestamp(epoch_us(g.logged_at)) AS logged_at, g.player,
       sum(coalesce(s.pts, 0)) OVER (PARTITION BY g.tournament_id, g.player
                                     ORDER BY g.logged_at, g.log_id
                                     ROWS UNBOUNDED PRECEDING)::BIGINT AS score
FROM g LEFT JOIN s USING (log_id, player)
"""


def team_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every three-player team of each roster, in roster order."""
    _, rosters = _inputs(spark, base_dir)
    return tournament.team_combinations(rosters).drop("idx")


TEAMS_CTE = f"""
{PARSED_CTE},
ix AS (SELECT tournament_id, player, pos, row_number() OVER (PARTITION BY tournament_id ORDER BY pos) - 1
         AS i FROM rp),
teams AS (SELECT a.tournament_id, CAST(row_number() OVER (PARTITION BY a.tournament_id
                                                           ORDER BY a.i, b.i, c.i) AS INTEGER) AS team_no,
                 [a.player, b.player, c.player] AS team
          FROM ix a JOIN ix b ON b.tournament_id = a.tournament_id AND b.i > a.i
                    JOIN ix c ON c.tournament_id = a.tournament_id AND c.i > b.i)"""

TEAM_COMBINATIONS_SQL = f"""
WITH {TEAMS_CTE}
SELECT tournament_id, team_no, team FROM teams
"""


def unplayed_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-player teams no valid logged match has covered yet."""
    logs, rosters = _inputs(spark, base_dir)
    return tournament.unplayed_teams(logs, rosters)


UNPLAYED_CTE = f"""
{TEAMS_CTE},
un AS (SELECT t.* FROM teams t WHERE NOT EXISTS (
         SELECT 1 FROM chk c WHERE c.is_valid AND c.tournament_id = t.tournament_id
           AND list_contains(c.names, t.team[1]) AND list_contains(c.names, t.team[2])
           AND list_contains(c.names, t.team[3])))"""

UNPLAYED_TEAMS_SQL = f"""
WITH {UNPLAYED_CTE}
SELECT tournament_id, team_no, team FROM un
"""


def next_fixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tournament, the first unplayed team in roster order, if any."""
    logs, rosters = _inputs(spark, base_dir)
    return tournament.next_fixture(logs, rosters)


NEXT_FIXTURE_SQL = f"""
WITH {UNPLAYED_CTE}
SELECT tournament_id, min(team_no) AS team_no, arg_min(team, team_no) AS team FROM un GROUP BY 1
"""


def fixture_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tournament, all remaining rounds, planned so that its players are fielded evenly."""
    logs, rosters = _inputs(spark, base_dir)
    return tournament.fixture_plan(logs, rosters)


def player_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tournament and player, a rating by the matches the player's side won, allowing for who played."""
    logs, rosters = _inputs(spark, base_dir)
    return tournament.player_strength(logs, rosters)
