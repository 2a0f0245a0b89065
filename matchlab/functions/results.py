"""Result label, goal difference and league points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels of the full-time result letter: home win, draw, away win.
RESULT_LABELS = {"H": 0, "D": 1, "A": 2}


def encode_result(ftr: Column) -> Column:
    """0 for exactly 'H', 1 for 'D', 2 for 'A'; anything else is null."""
    return (F.when(ftr == "H", F.lit(0)).when(ftr == "D", F.lit(1))
            .when(ftr == "A", F.lit(2)).cast("int"))


def goal_difference(home_goals: Column, away_goals: Column) -> Column:
    return (home_goals - away_goals).cast("int")


def home_points(result: Column) -> Column:
    """3 for a home win, 1 for a draw, 0 for a loss, null for an unknown result."""
    return F.when(result == 0, 3).when(result == 1, 1).when(result == 2, 0).cast("int")


def away_points(result: Column) -> Column:
    return F.when(result == 2, 3).when(result == 1, 1).when(result == 0, 0).cast("int")
