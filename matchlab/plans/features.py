"""The match feature table: market, form, season, venue, Elo and head-to-head.

``build_match_features`` is the flagship plan.  The match table is read
once; it branches into (a) one team-row pass for every form, season and venue
window, (b) the Elo fold per rating pool and (c) the head-to-head window per
pairing.  All three come back keyed by ``match_id`` and meet the match table
in joins on that key, so the row count never changes.  No side is broadcast:
every input grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab.functions.odds import home_favourite, implied_probabilities, margin_free_probabilities
from matchlab.functions.results import away_points, goal_difference, home_points
from matchlab.operators.elo import elo_ratings
from matchlab.operators.form import (FORM_COLUMNS, GAP_COLUMNS, SEASON_COLUMNS, VENUE_COLUMNS,
                                     match_form_features)
from matchlab.operators.head_to_head import head_to_head

BASIC_COLUMNS = ["GoalDiff", "HomeFav", "p_home", "p_draw", "p_away"]
ELO_COLUMNS = ["ELO_Home", "ELO_Away", "ELO_Diff"]
H2H_COLUMNS = ["H2H_PTS_avg", "H2H_GD_avg", "H2H_Count"]
# All 44 derived columns, in the order they are added.
DERIVED_COLUMNS = (["Result"] + BASIC_COLUMNS + ["HomePoints", "AwayPoints"] + FORM_COLUMNS
                   + GAP_COLUMNS + SEASON_COLUMNS + VENUE_COLUMNS + ELO_COLUMNS + H2H_COLUMNS)


def basic_columns() -> dict[str, Column]:
    raw = implied_probabilities(F.col("B365H"), F.col("B365D"), F.col("B365A"))
    p_home, p_draw, p_away = margin_free_probabilities(*raw)
    return {"GoalDiff": goal_difference(F.col("FTHG"), F.col("FTAG")),
            "HomeFav": home_favourite(F.col("B365H"), F.col("B365A")),
            "p_home": p_home, "p_draw": p_draw, "p_away": p_away}


def basic_match_features(matches: DataFrame) -> DataFrame:
    """Goal difference, home-favourite flag and margin-free probabilities (one projection)."""
    return matches.withColumns(basic_columns())


def implied_probability(matches: DataFrame) -> DataFrame:
    raw = implied_probabilities(F.col("B365H"), F.col("B365D"), F.col("B365A"))
    return matches.select("match_id", *[c.alias(n) for c, n in zip(raw, ("raw_home", "raw_draw", "raw_away"))])


def build_match_features(matches: DataFrame, window: int = 5, include_current: bool = True,
                         with_head_to_head: bool = True, elo_k: float = 20.0,
                         elo_start: float = 1500.0, skip_unplayed: bool = False,
                         ratings: DataFrame | None = None) -> DataFrame:
    """The full feature table, one row per match, input columns plus the derived ones.

    ``ratings`` may hold the Elo ratings if they are known already.  With ``skip_unplayed`` (and frames that
    leave the match itself out), matches without a result get features but enter no history.
    """
    form = match_form_features(matches, window, include_current, skip_unplayed)
    elo = elo_ratings(matches, k=elo_k, start=elo_start, skip_unplayed=skip_unplayed) if ratings is None else ratings
    out = matches.join(form, "match_id", "left").join(elo.select("match_id", "ELO_Home", "ELO_Away"), "match_id", "left")
    if with_head_to_head:
        out = out.join(head_to_head(matches, skip_unplayed=skip_unplayed), "match_id", "left")
    # what follows from a match's own row is derived after the joins, so that no shuffle carries it
    own = {**basic_columns(), "HomePoints": home_points(F.col("Result")), "AwayPoints": away_points(F.col("Result")),
           "ELO_Diff": F.col("ELO_Home") - F.col("ELO_Away")}
    columns = [*matches.columns, *DERIVED_COLUMNS[1:]]
    return out.withColumns(own).select(*[c for c in columns if with_head_to_head or c not in H2H_COLUMNS])


def leak_free_form_features(matches: DataFrame, window: int = 5) -> DataFrame:
    """Form, season and venue means from earlier matches only."""
    return match_form_features(matches, window, include_current=False)


# DuckDB statements for the per-match market and result columns.
def _basic_sql(select: str) -> str:
    from matchlab.sources.loader import MATCHES_CTE_SQL
    return f"""WITH {MATCHES_CTE_SQL},
raw AS (
  SELECT *, 1.0 / B365H AS raw_home, 1.0 / B365D AS raw_draw, 1.0 / B365A AS raw_away FROM matches),
basic AS (
  SELECT *, FTHG - FTAG AS GoalDiff,
    CASE WHEN B365H IS NOT NULL AND B365A IS NOT NULL AND B365H < B365A THEN 1 ELSE 0 END AS HomeFav,
    raw_home / nullif(coalesce(raw_home, 0.0) + coalesce(raw_draw, 0.0) + coalesce(raw_away, 0.0), 0) AS p_home,
    raw_draw / nullif(coalesce(raw_home, 0.0) + coalesce(raw_draw, 0.0) + coalesce(raw_away, 0.0), 0) AS p_draw,
    raw_away / nullif(coalesce(raw_home, 0.0) + coalesce(raw_draw, 0.0) + coalesce(raw_away, 0.0), 0) AS p_away,
    CAST(CASE Result WHEN 0 THEN 3 WHEN 1 THEN 1 WHEN 2 THEN 0 END AS INTEGER) AS HomePoints,
    CAST(CASE Result WHEN 2 THEN 3 WHEN 1 THEN 1 WHEN 0 THEN 0 END AS INTEGER) AS AwayPoints
  FROM raw)
{select}"""


ENCODED_RESULT_SQL = _basic_sql("SELECT match_id, FTR, Result FROM basic")
GOAL_DIFFERENCE_SQL = _basic_sql("SELECT match_id, GoalDiff FROM basic")
HOME_FAVOURITE_SQL = _basic_sql("SELECT match_id, HomeFav FROM basic")
IMPLIED_PROBABILITY_SQL = _basic_sql("SELECT match_id, raw_home, raw_draw, raw_away FROM basic")
MARGIN_FREE_PROBABILITY_SQL = _basic_sql("SELECT match_id, p_home, p_draw, p_away FROM basic")
MATCH_POINTS_SQL = _basic_sql("SELECT match_id, HomePoints, AwayPoints FROM basic")
BASIC_MATCH_FEATURES_SQL = _basic_sql("SELECT match_id, GoalDiff, HomeFav, p_home, p_draw, p_away FROM basic")
