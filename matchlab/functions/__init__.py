"""Column expressions shared by the jobs: dates, results, points, prices, Elo."""

from matchlab.functions.dates import parse_match_date
from matchlab.functions.odds import home_favourite, implied_probabilities, margin_free_probabilities, clean_price
from matchlab.functions.results import encode_result, goal_difference, home_points, away_points
from matchlab.functions.ratings import expected_score

__all__ = [
    "parse_match_date", "home_favourite", "implied_probabilities",
    "margin_free_probabilities", "clean_price", "encode_result",
    "goal_difference", "home_points", "away_points", "expected_score",
]
