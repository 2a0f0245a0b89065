"""Standings of each season file, at its end and before every match, and how busy both sides of a match have been."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days before a match over which a team's other match days are counted.
BUSY_DAYS = 14


def _team_results(matches: DataFrame, *columns: str) -> DataFrame:
    """Each match from both sides: ``Team``, ``win``, ``draw``, ``loss``, and the goals of matches with a result."""
    def side(team: str, own: str, other: str, win: int):
        known = F.col("Result").isNotNull()
        return F.struct(F.col(team).alias("Team"), (known & (F.col("Result") == win)).alias("win"),
                        (known & (F.col("Result") == 1)).alias("draw"), (known & (F.col("Result") == 2 - win)).alias("loss"),
                        F.when(known, F.col(own)).alias("scored"), F.when(known, F.col(other)).alias("conceded"))

    return matches.select(*columns, F.inline(F.array(side("HomeTeam", "FTHG", "FTAG", 0), side("AwayTeam", "FTAG", "FTHG", 2))))


def league_table(matches: DataFrame) -> DataFrame:
    """One row per season file and team: its matches with a result, goals, points and position.

    Teams equal in points, goal difference and goals share a position.
    """
    teams = _team_results(matches, "SeasonFile", "league").groupBy("SeasonFile", "Team").agg(
        F.min("league").alias("league"), F.count_if("win").alias("won"), F.count_if("draw").alias("drawn"),
        F.count_if("loss").alias("lost"), F.coalesce(F.sum("scored"), F.lit(0)).alias("goals_for"),
        F.coalesce(F.sum("conceded"), F.lit(0)).alias("goals_against")).withColumns({
            "played": F.col("won") + F.col("drawn") + F.col("lost"),
            "goal_difference": F.col("goals_for") - F.col("goals_against"), "points": 3 * F.col("won") + F.col("drawn")})
    # a window holds the teams of one file, not its matches
    order = Window.partitionBy("SeasonFile").orderBy(F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"))
    return teams.select("SeasonFile", "league", "Team", "played", "won", "drawn", "lost", "goals_for", "goals_against",
                        "goal_difference", "points", F.rank().over(order).alias("position"))


def table_positions(matches: DataFrame) -> DataFrame:
    """Per match: place and points of both sides in their season file's table, as it stood before that day.

    Every team of the file stands in the table from the first day on.  Ties and unknown results count as in
    ``league_table``.
    """
    goals = F.coalesce("scored", F.lit(0))
    days = _team_results(matches, "SeasonFile", "match_date").groupBy("SeasonFile", "Team", "match_date").agg(
        (3 * F.count_if("win") + F.count_if("draw")).alias("points"),
        F.sum(goals - F.coalesce("conceded", F.lit(0))).alias("difference"), F.sum(goals).alias("goals"))
    # one row for each team and match day of a file, so that idle teams keep their place
    grid = days.select("SeasonFile", "Team").distinct().join(days.select("SeasonFile", "match_date").distinct(), "SeasonFile")
    earlier = Window.partitionBy("SeasonFile", "Team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    standing = grid.join(days, ["SeasonFile", "Team", "match_date"], "left").select("SeasonFile", "Team", "match_date", *[
        F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in ("points", "difference", "goals")])
    order = Window.partitionBy("SeasonFile", "match_date").orderBy(F.desc("points"), F.desc("difference"), F.desc("goals"))
    places = standing.select("SeasonFile", "Team", "match_date", "points", F.rank().over(order).alias("position"))
    sides = matches.select("match_id", "SeasonFile", "match_date", F.posexplode(F.array("HomeTeam", "AwayTeam")).alias("away", "Team"))
    both = sides.join(places, ["SeasonFile", "match_date", "Team"]).groupBy("match_id").agg(*[
        F.max(F.when(F.col("away") == away, F.col(value))).alias(f"{side}_{name}")
        for value, name in (("position", "position"), ("points", "table_points")) for away, side in enumerate(("Home", "Away"))])
    return both.select("match_id", "Home_position", "Away_position", (F.col("Away_position") - F.col("Home_position")).alias(
        "Position_gap"), "Home_table_points", "Away_table_points")


def schedule_features(matches: DataFrame) -> DataFrame:
    """Per match and side: days since the team's last match day, and its match days in the BUSY_DAYS before."""
    sides = matches.select("match_id", "match_date", F.posexplode(F.array("HomeTeam", "AwayTeam")).alias("away", "Team"))
    day = F.unix_date("match_date")
    order = Window.partitionBy("Team").orderBy(day)
    days = sides.select("Team", "match_date").distinct().select(
        "Team", "match_date", F.date_diff("match_date", F.lag("match_date").over(order)).alias("rest"),
        F.count(F.lit(1)).over(order.rangeBetween(-BUSY_DAYS, -1)).alias("busy"))
    both = sides.join(days, ["Team", "match_date"]).groupBy("match_id").agg(*[
        F.max(F.when(F.col("away") == away, F.col(value))).alias(f"{side}_{name}")
        for away, side in enumerate(("Home", "Away")) for value, name in (("rest", "rest_days"), ("busy", f"days_{BUSY_DAYS}"))])
    return both.select("match_id", "Home_rest_days", "Away_rest_days", (F.col("Home_rest_days") - F.col("Away_rest_days")).alias(
        "Rest_gap"), f"Home_days_{BUSY_DAYS}", f"Away_days_{BUSY_DAYS}")
