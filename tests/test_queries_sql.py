"""Each job against the DuckDB statement that states its result."""

import os

import pytest

from matchlab import jobs
from matchlab.operators import form, head_to_head
from matchlab.plans import features, metrics, profile
from tests.oracle import assert_same

CASES = [
    (jobs.encode_result, features.ENCODED_RESULT_SQL),
    (jobs.goal_difference_job, features.GOAL_DIFFERENCE_SQL),
    (jobs.home_favourite_job, features.HOME_FAVOURITE_SQL),
    (jobs.implied_probability, features.IMPLIED_PROBABILITY_SQL),
    (jobs.remove_margin, features.MARGIN_FREE_PROBABILITY_SQL),
    (jobs.match_points, features.MATCH_POINTS_SQL),
    (jobs.basic_match_features, features.BASIC_MATCH_FEATURES_SQL),
    (jobs.team_match_rows, form.TEAM_ROWS_SQL),
    (jobs.rolling_form, form.ROLLING_FORM_SQL),
    (jobs.season_strength, form.SEASON_STRENGTH_SQL),
    (jobs.home_venue_form, form.HOME_VENUE_FORM_SQL),
    (jobs.away_venue_form, form.AWAY_VENUE_FORM_SQL),
    (jobs.team_form_features, form.TEAM_FORM_FEATURES_SQL),
    (jobs.gap_features, form.FORM_GAPS_SQL),
    (jobs.team_strength_features, form.TEAM_STRENGTH_FEATURES_SQL),
    (jobs.leak_free_form_features, form.LEAK_FREE_FORM_SQL),
    (jobs.head_to_head, head_to_head.HEAD_TO_HEAD_SQL),
    (jobs.head_to_head_current_home, head_to_head.HEAD_TO_HEAD_CURRENT_HOME_SQL),
    (jobs.matches_per_season, profile.MATCHES_PER_SEASON_SQL),
    (jobs.outcome_distribution, profile.OUTCOME_DISTRIBUTION_SQL),
    (jobs.order_matches, profile.ORDERED_MATCHES_SQL),
    (jobs.duplicate_match_report, profile.DUPLICATE_MATCHES_SQL),
    (jobs.team_double_booking, profile.TEAM_DOUBLE_BOOKING_SQL),
    (jobs.season_end_strength, profile.SEASON_END_STRENGTH_SQL),
    (jobs.bookmaker_margin, profile.BOOKMAKER_MARGIN_SQL),
    (jobs.competition_profile, profile.COMPETITION_PROFILE_SQL),
    (jobs.accuracy, metrics.RUN_ACCURACY_SQL),
    (jobs.confusion_matrix, metrics.RUN_CONFUSION_SQL),
    (jobs.classification_report, metrics.RUN_CLASSIFICATION_REPORT_SQL),
    (jobs.brier_per_class, metrics.RUN_BRIER_SQL),
    (jobs.brier_macro, metrics.RUN_BRIER_MACRO_SQL),
    (jobs.calibration_comparison, metrics.CALIBRATION_COMPARISON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql, tol=1e-9)
