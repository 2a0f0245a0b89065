"""Forecasts from goals: the fit against its own gradient, and chances against sums over all scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab import jobs
from matchlab.plans import goals


def _slopes(rows, model):
    """The objective's derivatives by each attack, each defence, the base and the home advantage."""
    strengths = {r.team: (r.attack, r.defence) for r in model.strengths.collect()}
    attack, defence = {t: s[0] for t, s in strengths.items()}, {t: s[1] for t, s in strengths.items()}
    base = home = 0.0
    for one, two, scored, conceded in rows:
        m = math.exp(model.base + model.home + strengths[one][0] - strengths[two][1])
        n = math.exp(model.base + strengths[two][0] - strengths[one][1])
        attack[one] += m - scored
        defence[two] -= m - scored
        attack[two] += n - conceded
        defence[one] -= n - conceded
        home += m - scored
        base += m - scored + n - conceded
    return [*attack.values(), *defence.values(), base, home]


def test_fit_has_no_slope_left(spark, small_dir):
    matches = jobs.matches(spark, small_dir)
    rows = [tuple(r) for r in matches.where("FTHG >= 0 and FTAG >= 0").select("HomeTeam", "AwayTeam", "FTHG", "FTAG").collect()]
    assert max(map(abs, _slopes(rows, goals.fit_goal_strengths(matches)))) < 1e-6


def test_large_groups_are_fitted_together(spark):
    # made-up scores
    rows = [("a", "b", 2, 1), ("b", "a", 0, 3)]
    matches = spark.createDataFrame(rows, "HomeTeam string, AwayTeam string, FTHG int, FTAG int")
    assert max(map(abs, _slopes(rows, goals.fit_goal_strengths(matches, largest_group=1)))) < 1e-6


def test_small_groups_take_few_jobs(spark, small_dir):
    matches = jobs.matches(spark, small_dir)
    spark.sparkContext.setJobGroup("goal fit", "fit of small groups")
    try:
        goals.fit_goal_strengths(matches).strengths.collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("goal fit")) < 100


def test_chances_sum_over_all_scores(spark):
    means = [(1.4, 1.1), (0.01, 6.0), (30.0, 28.0), (900.0, 1.0)]
    rows = spark.createDataFrame(means, "h double, a double").select("h", goals.result_chances(F.col("h"), F.col("a")).alias("p")).collect()
    k = np.arange(1400)
    factorials = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    for (h, a), row in zip(means, rows):
        table = np.outer(np.exp(k * math.log(h) - h - factorials), np.exp(k * math.log(a) - a - factorials))
        assert tuple(row.p) == pytest.approx((np.tril(table, -1).sum(), np.trace(table), np.triu(table, 1).sum()), abs=1e-10)


def test_unknown_teams_and_matches_without_goals(spark):
    # made-up scores; one is unknown, one negative
    schema = "match_id int, HomeTeam string, AwayTeam string, FTHG int, FTAG int"
    matches = spark.createDataFrame([(1, "a", "b", 2, 1), (2, "b", "a", 0, 1), (3, "a", "c", None, 4), (4, "a", "b", -1, 0)], schema)
    model = goals.fit_goal_strengths(matches)
    assert {r.team for r in model.strengths.collect()} == {"a", "b"}
    row = goals.forecast_goals(spark.createDataFrame([(9, "x", "y", None, None)], schema), model).first()
    assert row.home_goals == pytest.approx(math.exp(model.base + model.home)) and row.away_goals == pytest.approx(math.exp(model.base))
    for nothing in (matches.where("match_id > 2"), matches.where("match_id = 2")):
        assert tuple(goals.forecast_goals(matches.where("match_id = 1"), goals.fit_goal_strengths(nothing)).first()) == (1, *[None] * 5)
