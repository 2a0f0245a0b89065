"""Elo arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard Elo scale: a 400-point gap means ten-to-one expected odds.
ELO_SCALE = 400.0
DEFAULT_K = 20.0
DEFAULT_START = 1500.0


def expected_score(rating: Column, opponent: Column) -> Column:
    """Expected score 1 / (1 + 10^((opponent - rating) / 400))."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (opponent - rating) / ELO_SCALE))


def actual_score(result: Column) -> Column:
    """Home side's score: 1 for a home win, 0.5 for a draw, 0 otherwise (null included)."""
    return F.when(result == 0, 1.0).when(result == 1, 0.5).otherwise(0.0)
