"""Tournament scoring from raw result logs.

A log lists matches joined by ``-``; a match is ``P1,P2,P3,R`` where the
fourth field is the result (1: the listed team won; anything else: it lost;
absent: 0) and the other fields name players.  Everything is keyed by
``tournament_id``: rosters hold 4 to 8 players, so per-tournament arrays
(roster, teams) are small and travel with each row, and the work scales
with the number of tournaments.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.dataflow import iterate_until

# An optional sign followed by digits, and nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _split_dropping_trailing_empties(text: Column, sep: str, empty_gives_one: bool) -> Column:
    """Split on ``sep`` keeping leading and inner empty pieces, dropping trailing ones.

    With ``empty_gives_one``, an empty input gives one empty piece.
    """
    stripped = F.regexp_replace(text, f"{sep}+\\z", "")
    pieces = F.split(stripped, sep, -1)
    none = F.array().cast("array<string>")
    out = F.when(stripped == "", none).otherwise(pieces)
    if empty_gives_one:
        out = F.when(text == "", F.array(F.lit(""))).otherwise(out)
    return out


def parse_match_logs(logs: DataFrame) -> DataFrame:
    """One row per match: ``log_id, tournament_id, logged_at, match_no, names, result_text, result``.

    Null logs give nothing.  ``result`` is 0 when the result is absent, the
    integer when it is a sign plus digits within int range, else null.
    Nothing is trimmed or case-folded.
    """
    segments = _split_dropping_trailing_empties(F.col("log"), "-", empty_gives_one=False)
    matches = (logs.where(F.col("log").isNotNull())
               .select("log_id", "tournament_id", "logged_at", F.posexplode(segments).alias("p", "seg")))
    fields = _split_dropping_trailing_empties(F.col("seg"), ",", empty_gives_one=True)
    with_fields = matches.select("log_id", "tournament_id", "logged_at",
                                 (F.col("p") + 1).alias("match_no"), fields.alias("f"))
    result_text = F.when(F.size("f") >= 4, F.get(F.col("f"), 3))
    names = F.concat(F.slice("f", 1, 3), F.slice("f", 5, F.greatest(F.size("f") - 4, F.lit(0))))
    return with_fields.select(
        "log_id", "tournament_id", "logged_at", F.col("match_no").cast("int").alias("match_no"),
        names.alias("names"), result_text.alias("result_text")
    ).withColumn("result", F.when(F.col("result_text").isNull(), F.lit(0))
                 .when(F.col("result_text").rlike(INTEGER_TEXT), F.col("result_text").try_cast("int")))


def roster_players(rosters: DataFrame) -> DataFrame:
    """Per tournament, its distinct player codes in order of first roster position."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("pos", "player"))), lambda x: x["player"])
    return rosters.groupBy("tournament_id").agg(F.array_distinct(ordered).alias("players"))


def resolve_players(logs: DataFrame, rosters: DataFrame) -> DataFrame:
    """One row per written name with the roster player it denotes (exact match) and its position."""
    names = parse_match_logs(logs).select(
        "log_id", "tournament_id", "match_no", F.posexplode("names").alias("m", "name"))
    first_pos = rosters.groupBy("tournament_id", "player").agg(F.min("pos").alias("pos"))
    return (names.join(first_pos, (names["tournament_id"] == first_pos["tournament_id"])
                       & (names["name"] == first_pos["player"]), "left")
            .select(names["log_id"], names["tournament_id"], names["match_no"],
                    (F.col("m") + 1).cast("int").alias("member_no"), "name",
                    first_pos["player"], first_pos["pos"]))


def checked_matches(logs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Parsed matches of tournaments with a roster, with ``players`` and ``is_valid``.

    A match is valid when every name is one of the tournament's roster codes
    and the result is absent or an integer.
    """
    players = roster_players(rosters)
    m = parse_match_logs(logs).join(players, "tournament_id")
    known = F.forall("names", lambda n: F.array_contains(F.col("players"), n))
    # Judged by its text: an integer too large for a number is still a result, though not a win.
    is_result = F.col("result_text").isNull() | F.col("result_text").rlike(INTEGER_TEXT)
    return m.withColumn("is_valid", known & is_result)


def _points(valid: DataFrame) -> Column:
    """Players scoring from one valid match: the named on a win, else every unnamed roster player."""
    losers_rest = F.filter("players", lambda p: ~F.array_contains(F.col("names"), p))
    return F.explode(F.when(F.col("result") == 1, F.col("names")).otherwise(losers_rest))


def leaderboard(logs: DataFrame, rosters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standings per tournament and roster player, plus the side output of invalid matches.

    Returns ``(standings, invalid)``: ``tournament_id, player, score`` with
    every roster player (from 0), and the matches flagged invalid.
    """
    checked = checked_matches(logs, rosters)
    points = (checked.where("is_valid").select("tournament_id", _points(checked).alias("player"))
              .groupBy("tournament_id", "player").agg(F.count(F.lit(1)).alias("pts")))
    everyone = roster_players(rosters).select("tournament_id", F.explode("players").alias("player"))
    standings = (everyone.join(points, ["tournament_id", "player"], "left")
                 .select("tournament_id", "player", F.coalesce("pts", F.lit(0)).cast("long").alias("score")))
    invalid = checked.where(~F.col("is_valid")).drop("players", "is_valid")
    return standings, invalid


def leaderboard_updates(logs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Standings after each log, logs applied per tournament in ``(logged_at, log_id)`` order."""
    checked = checked_matches(logs, rosters)
    per_log = (checked.where("is_valid").select("log_id", _points(checked).alias("player"))
               .groupBy("log_id", "player").agg(F.count(F.lit(1)).alias("pts")))
    players = roster_players(rosters)
    grid = (logs.where(F.col("log").isNotNull()).join(players, "tournament_id")
            .select("tournament_id", "log_id", "logged_at", F.explode("players").alias("player")))
    w = (Window.partitionBy("tournament_id", "player").orderBy("logged_at", "log_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (grid.join(per_log, ["log_id", "player"], "left")
            .select("tournament_id", "log_id", "logged_at", "player",
                    F.sum(F.coalesce("pts", F.lit(0))).over(w).cast("long").alias("score")))


def _triples(n: Column) -> Column:
    """All increasing index triples ``[i, j, k]`` below ``n``, in lexicographic order."""
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    return F.when(n >= 3, F.flatten(F.transform(idx, lambda i: F.flatten(F.transform(
        F.filter(idx, lambda j: j > i),
        lambda j: F.transform(F.filter(idx, lambda k: k > j), lambda k: F.array(i, j, k))))))
                  ).otherwise(F.array().cast("array<array<int>>"))


def team_combinations(rosters: DataFrame) -> DataFrame:
    """Every three-player team of each roster, in roster order, numbered lexicographically.

    Returns ``tournament_id, team_no, team, idx`` where ``idx`` holds the
    members' positions among the distinct players.
    """
    players = roster_players(rosters).where(F.size("players") >= 3)
    teams = players.select("tournament_id", "players",
                           F.posexplode(_triples(F.size("players"))).alias("p", "idx"))
    return teams.select("tournament_id", (F.col("p") + 1).cast("int").alias("team_no"),
                        F.transform("idx", lambda i: F.col("players")[i]).alias("team"), "idx")


def played_teams(logs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Teams covered by a valid match: every three of the players it names.

    Each match generates the triples of its distinct named players (by
    roster index), so no match is compared with every team.
    """
    checked = checked_matches(logs, rosters).where("is_valid")
    idx = F.array_sort(F.array_distinct(F.transform(
        "names", lambda n: F.array_position(F.col("players"), n).cast("int") - 1)))
    with_idx = checked.select("tournament_id", idx.alias("named"))
    covered = with_idx.select("tournament_id", "named",
                              F.explode(_triples(F.size("named"))).alias("t"))
    return covered.select("tournament_id", F.transform("t", lambda i: F.col("named")[i]).alias("idx")
                          ).distinct()


def unplayed_teams(logs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Teams of each tournament that no valid match has covered yet."""
    return (team_combinations(rosters)
            .join(played_teams(logs, rosters), ["tournament_id", "idx"], "left_anti")
            .select("tournament_id", "team_no", "team"))


def next_fixture(logs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per tournament, the unplayed team with the smallest number; none when all are played."""
    return (unplayed_teams(logs, rosters).groupBy("tournament_id")
            .agg(F.min("team_no").alias("team_no"), F.min_by("team", "team_no").alias("team")))


def fixture_plan(logs: DataFrame, rosters: DataFrame) -> DataFrame:
    """All remaining rounds: ``tournament_id, round_no, team_no, team``, players fielded as evenly as can be.

    A player's load is the number of valid matches that name the player. Each
    round fields the unplayed team whose members have the smallest load
    together (then the smallest number), which adds 1 to the load of each. The
    rounds of a tournament follow from each other, so they are folded over its
    row; tournaments are independent.
    """
    named = (checked_matches(logs, rosters).where("is_valid")
             .select("tournament_id", F.explode(F.array_distinct("names")).alias("player"))
             .groupBy("tournament_id", "player").agg(F.count("*").alias("load")))
    loads = named.groupBy("tournament_id").agg(F.map_from_entries(F.collect_list(F.struct("player", "load"))).alias("loads"))
    left = unplayed_teams(logs, rosters).groupBy("tournament_id").agg(F.collect_list(F.struct("team_no", "team")).alias("teams"))
    start = roster_players(rosters).join(left, "tournament_id").join(loads, "tournament_id", "left").select(
        "tournament_id", "players", "teams",
        F.transform("players", lambda p: F.coalesce(F.try_element_at("loads", p), F.lit(0).cast("long"))).alias("loads"))

    def next_round(state: Column, _: Column) -> Column:
        def load(team: Column) -> Column:
            return F.aggregate(team["team"], F.lit(0).cast("long"),
                               lambda total, p: total + F.element_at(state["loads"], F.array_position("players", p).cast("int")))

        best = F.array_min(F.transform(state["left"], lambda t: F.struct(load(t).alias("load"), t["team_no"].alias("team_no"), t["team"].alias("team"))))
        # The choice is made once and kept in an array of one, from which the new state is built.
        return F.element_at(F.transform(F.array(best), lambda b: F.struct(
            F.filter(state["left"], lambda t: t["team_no"] != b["team_no"]).alias("left"),
            F.zip_with("players", state["loads"], lambda p, n: n + F.array_contains(b["team"], p).cast("long")).alias("loads"),
            F.concat(state["plan"], F.array(F.struct(b["team_no"].alias("team_no"), b["team"].alias("team")))).alias("plan"))), 1)

    first = F.struct(F.col("teams").alias("left"), "loads", F.slice("teams", 1, 0).alias("plan"))
    rounds = F.aggregate("teams", first, next_round, lambda state: state["plan"])
    return (start.select("tournament_id", F.posexplode(rounds).alias("p", "t"))
            .select("tournament_id", (F.col("p") + 1).cast("int").alias("round_no"), "t.team_no", "t.team"))


def player_strength(logs: DataFrame, rosters: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Ratings that agree with each other: ``tournament_id, player, n_won, expected_won, strength``.

    A side's strength is the product of its players' strengths, and its chance to
    win is its share of both sides' strengths. ``ln(strength)`` is what a player's
    sides won beyond their chances. Each round improves the ratings of all
    tournaments at once, and those that no longer change leave the loop.
    """
    # Per tournament and outcome, 1 for players of the side that won and -1 for the others.
    won = F.coalesce(F.col("result") == 1, F.lit(False))
    sides = F.transform("players", lambda p: F.when(F.array_contains("names", p) == won, 1.0).otherwise(-1.0))
    outcomes = (checked_matches(logs, rosters).where("is_valid").groupBy("tournament_id", sides.alias("sides")).agg(F.count("*").alias("n"))
                .groupBy("tournament_id").agg(F.collect_list(F.struct("sides", "n")).alias("outcomes")))
    start = roster_players(rosters).join(outcomes, "tournament_id", "left").select(
        "tournament_id", "players", F.coalesce("outcomes", F.array()).alias("outcomes"),
        F.transform("players", lambda _: F.lit(0.0)).alias("ratings"), F.lit(0.0).alias("change"))

    def better(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_better_ratings(*row) for row in zip(batch["outcomes"], batch["ratings"])]
            yield batch.assign(ratings=[r for r, _ in found], change=[c for _, c in found])

    rated = iterate_until(start, lambda df: df.mapInPandas(better, start.schema), lambda df: df["change"] <= tolerance)
    n_won = F.aggregate("outcomes", F.lit(0).cast("long"), lambda n, o: n + F.when(F.get(o["sides"], F.col("i")) > 0, o["n"]).otherwise(0))
    players = rated.select("tournament_id", "outcomes", "ratings", F.posexplode("players").alias("i", "player"))
    return (players.select("tournament_id", "player", n_won.alias("n_won"), F.get("ratings", F.col("i")).alias("rating"))
            .select("tournament_id", "player", "n_won", (F.col("n_won") - F.col("rating")).alias("expected_won"), F.exp("rating").alias("strength")))


def _better_ratings(outcomes, ratings: np.ndarray) -> tuple[np.ndarray, float]:
    """One Newton step towards the ratings that agree, halved until it is an improvement; and its size."""
    if not len(outcomes):
        return ratings, 0.0
    sides, n = np.array([list(o["sides"]) for o in outcomes]), np.array([o["n"] for o in outcomes], float)

    def misfit(r: np.ndarray) -> float:
        return n @ np.logaddexp(0, -sides @ r) + r @ r / 2

    surprise = 1 / (1 + np.exp(sides @ ratings))
    slope = sides.T @ (n * surprise) - ratings
    step = np.linalg.solve((sides.T * (n * surprise * (1 - surprise))) @ sides + np.eye(len(ratings)), slope)
    while np.abs(step).max() > 1e-6 and misfit(ratings + step) > misfit(ratings):
        step = step / 2
    return ratings + step, float(np.abs(step).max())
