"""The feature table and reports on stored runs, on small made-up rows with hand-worked results."""

import datetime as dt

import pytest

from matchlab.operators import elo
from matchlab.plans import features, metrics, profile

MATCHES = ("match_id bigint, SeasonFile string, league string, match_date date, HomeTeam string, AwayTeam string, FTR string, "
           "FTHG int, FTAG int, Result int, B365H double, B365D double, B365A double")


@pytest.fixture(scope="module")
def meetings(spark):
    # made-up fixtures of one pair: a home win, a draw with a price missing, an away win
    rows = [(3, "f", "L", dt.date(2020, 3, 15), "Ash", "Elm", "A", 0, 3, 2, 4.0, 4.0, 2.0),
            (1, "f", "L", dt.date(2020, 3, 1), "Ash", "Elm", "H", 2, 0, 0, 2.0, 4.0, 4.0),
            (2, "f", "L", dt.date(2020, 3, 8), "Elm", "Ash", "D", 1, 1, 1, 2.0, None, 2.0)]
    return spark.createDataFrame(rows, MATCHES)


def test_match_feature_table(meetings):
    table = features.build_match_features(meetings)
    assert set(table.columns) == {*meetings.columns, *features.DERIVED_COLUMNS}
    first, second, third = [row.asDict() for row in table.orderBy("match_id").collect()]
    expected = {
        "GoalDiff": -3, "HomeFav": 0, "p_home": 0.25, "p_draw": 0.25, "p_away": 0.5, "HomePoints": 0, "AwayPoints": 3,
        "Home_Season_GF_avg": 1, "Home_Season_GA_avg": 4 / 3, "Home_Season_PTS_avg": 4 / 3, "Away_Season_GF_avg": 4 / 3,
        "Away_Season_GA_avg": 1, "Away_Season_PTS_avg": 4 / 3, "Season_PTS_gap": 0, "Season_GF_gap": -1 / 3, "Season_GA_gap": -1 / 3}
    assert {name: third[name] for name in expected} == pytest.approx(expected)
    assert third["Home_Home_PTS_roll"] is None  # two home matches are too few
    assert (first["ELO_Home"], first["ELO_Away"], first["H2H_Count"]) == (1500, 1500, 0)
    # the first meeting's winner took ten points, half of the update factor
    assert (second["ELO_Home"], second["ELO_Away"], second["ELO_Diff"]) == (1490, 1510, -20)
    assert (second["p_home"], second["p_draw"], second["p_away"]) == (0.5, None, 0.5)
    assert (second["H2H_PTS_avg"], second["H2H_GD_avg"], second["H2H_Count"]) == (3, 2, 1)
    assert (third["H2H_PTS_avg"], third["H2H_GD_avg"], third["H2H_Count"]) == (2, 1, 2)


def test_expected_scores(meetings):
    rows = {row.match_id: tuple(row)[1:] for row in elo.elo_expected_score(elo.elo_ratings(meetings)).collect()}
    assert rows[1] == (0.5, 0.5)
    assert rows[2] == pytest.approx((1 / (1 + 10 ** 0.05), 1 / (1 + 10 ** -0.05)))


def test_preview_follows_the_dates(meetings):
    rows = profile.preview_matches(features.basic_match_features(meetings), 2).collect()
    assert [(row.match_id, row.HomeTeam, row.FTR, row.p_home) for row in rows] == [(1, "Ash", "H", 0.5), (2, "Elm", "D", 0.5)]


def test_market_baseline(meetings):
    # the second match has no draw price and isn't scored; the market foresees both others
    row = metrics.market_baseline_metrics(features.basic_match_features(meetings)).first()
    assert (row.n, row.accuracy) == (2, 1.0)
    assert row.brier_macro == pytest.approx((0.25 + 0.0625 + 0.0625) / 3)


@pytest.fixture(scope="module")
def stored(spark):
    """Made-up forecasts: run 1 is sure and right, run 2 is sure and once wrong, run 3 has none."""
    rows = spark.createDataFrame([(1, 1, 0, 1.0, 0.0, 0.0, 0), (1, 2, 1, 0.0, 1.0, 0.0, 1), (2, 1, 0, 1.0, 0.0, 0.0, 0),
                                  (2, 2, 1, 1.0, 0.0, 0.0, 0), (2, 3, 2, 0.0, 0.0, 1.0, 2)],
                                 "run_id long, row_id long, label int, p0 double, p1 double, p2 double, prediction int")
    return rows, spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "run_id long, run_name string")


def test_evaluated_runs(stored):
    got = {row.run_id: tuple(row)[1:] for row in metrics.evaluate_scored_runs(*stored).collect()}
    # run 1 never meets class 2, whose F1 is 0; run 2 has F1 of 2/3, 0 and 1
    assert got[1] == pytest.approx(("one", 2, 1.0, 2 / 3, 0.0))
    assert got[2][:2] == ("two", 3) and got[2][2:] == pytest.approx((2 / 3, 5 / 9, 2 / 9))
    assert got[3] == ("three", 0, None, None, None)


def test_leaderboard(stored):
    rows, runs = stored
    # only matches 1 and 2 were scored by both runs; a third run without forecasts leaves none in common
    got = {row.run_id: (row.n_common, row.brier_macro, row["rank"]) for row in metrics.tipster_leaderboard(rows, runs.where("run_id < 3")).collect()}
    assert got == {1: (2, 0.0, 1), 2: (2, pytest.approx(1 / 3), 2)}
    assert {tuple(row)[1:] for row in metrics.tipster_leaderboard(rows, runs).collect()} == {(0, None, None)}
