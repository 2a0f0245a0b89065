"""Forecasts from goals: each team's attack and defence strength, and the scores they lead to.

A side is expected to score exp(base + its attack - the opponent's defence) goals, the home side exp(home) times as
many.  Strengths are those under which the goals of all training matches are likeliest, held towards 0 by half the
sum of their squares.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab import storage
from matchlab.operators.components import connected_components
from matchlab.operators.equations import solve
from matchlab.plans.metrics import argmax3, forecast_metrics

#: Goals by which expected and scored goals of a team may still differ (its strength included) when a fit ends.
EXACT_GOALS = 1e-8

#: Teams of the largest linked group that one task may fit; its equations take 32 MB then.
LARGEST_GROUP = 1000


class GoalModel(NamedTuple):
    """``strengths`` has ``team``, ``attack`` and ``defence``; ``base`` and ``home`` are None if a side never scored."""

    strengths: DataFrame
    base: float | None
    home: float | None


def _by_team(values: DataFrame) -> DataFrame:
    return values.groupBy("node.team").agg(
        F.coalesce(F.max(F.when(F.col("node.attacks"), F.col("value"))), F.lit(0.0)).alias("attack"),
        F.coalesce(-F.max(F.when(~F.col("node.attacks"), F.col("value"))), F.lit(0.0)).alias("defence"))


def fit_goal_strengths(matches: DataFrame, largest_group: int = LARGEST_GROUP) -> GoalModel:
    """Fit to matches with ``HomeTeam``, ``AwayTeam``, ``FTHG`` and ``FTAG``; those with an unknown or negative score are left out.

    Only the number of meetings and the goals of each pair of teams matter, so matches are read once.  Groups of
    teams that no match links share nothing but ``base`` and ``home``.  So each is fitted by itself, unless one has
    more than ``largest_group`` teams: then all strengths are found together, by steps over tables.
    """
    folder = storage.run_dir(matches.sparkSession, "goal_strengths")
    pairs = storage.write_table(matches.where("FTHG >= 0 and FTAG >= 0").groupBy("HomeTeam", "AwayTeam").agg(
        F.count(F.lit(1)).alias("n"), F.sum("FTHG").alias("home_goals"), F.sum("FTAG").alias("away_goals")), f"{folder}/pairs")
    n, home_goals, away_goals = pairs.agg(F.sum("n"), F.sum("home_goals"), F.sum("away_goals")).first()
    if not home_goals or not away_goals:
        teams = pairs.select(F.explode(F.array("HomeTeam", "AwayTeam")).alias("team")).distinct()
        return GoalModel(teams.select("team", F.lit(0.0).alias("attack"), F.lit(0.0).alias("defence")), None, None)
    groups = storage.write_table(connected_components(pairs, "HomeTeam", "AwayTeam"), f"{folder}/groups")
    if groups.groupBy("component").count().agg(F.max("count")).first()[0] > largest_group:
        return _fit_together(pairs, (home_goals, away_goals), folder)
    grouped = storage.write_table(pairs.join(groups.withColumnRenamed("node", "HomeTeam"), "HomeTeam"), f"{folder}/grouped")
    return _fit_groups(grouped, n, (home_goals, away_goals))


class _Group:
    """One group's likeliest strengths, if a meeting brings the home side exp(home) goals and the away side exp(away), before strengths."""

    def __init__(self, pairs: pd.DataFrame, home: float, away: float):
        self.teams, at = np.unique(np.concatenate([pairs["HomeTeam"], pairs["AwayTeam"]]), return_inverse=True)
        size, (one, two) = len(self.teams), at.reshape(2, -1)
        meetings = np.zeros((size, size))
        meetings[one, two] = pairs["n"]
        goals = np.concatenate([np.bincount(i, pairs["home_goals"], size) + np.bincount(j, pairs["away_goals"], size) for i, j in ((one, two), (two, one))])
        self.values, self.cost = np.zeros(2 * size), math.inf  # attacks, then how much each team lets through
        step, share = np.zeros(2 * size), 1.0
        while True:
            values = self.values + share * step
            strength = np.exp(values[:size, None] + values[size:])
            self.rates = [math.exp(home) * meetings * strength, math.exp(away) * meetings.T * strength]
            rate = sum(self.rates)
            cost = rate.sum() - goals @ values + values @ values / 2
            if not cost <= self.cost + 1e-12 * abs(self.cost):  # too far: take half the step
                share /= 2
                continue
            self.values, self.cost, share = values, cost, 1.0
            sums = np.concatenate([rate.sum(1), rate.sum(0)])
            self.matrix = np.block([[np.zeros_like(rate), rate], [rate.T, np.zeros_like(rate)]]) + np.diag(1 + sums)
            slope = goals - sums - values
            if np.abs(slope).max() <= max(EXACT_GOALS, 1e-12 * sums.max()):
                return
            step = np.linalg.solve(self.matrix, slope)

    def totals(self) -> pd.DataFrame:
        """Cost, expected goals of the home and away sides, and how these change with ``home`` and ``away``."""
        sides = np.stack([np.concatenate([r.sum(1), r.sum(0)]) for r in self.rates], 1)
        expected = [r.sum() for r in self.rates]
        change = np.diag(expected) - sides.T @ np.linalg.solve(self.matrix, sides)
        return pd.DataFrame([[self.cost, *expected, change[0, 0], change[0, 1], change[1, 1]]])

    def strengths(self) -> pd.DataFrame:
        attack, leak = self.values.reshape(2, -1)
        return pd.DataFrame({"team": self.teams, "attack": attack, "defence": -leak})


def _fit_groups(pairs: DataFrame, n: int, scored: tuple[int, int]) -> GoalModel:
    """Newton steps for the goals of either side; each fits all groups in parallel and adds up a few numbers of each."""
    names = ["cost", "home", "away", "home_home", "home_away", "away_away"]
    scored = np.array(scored, float)
    found, step, before = np.log(scored / n), np.zeros(2), math.inf
    while True:
        home, away = map(float, found + step)
        sums = pairs.groupBy("component").applyInPandas(
            lambda group: _Group(group, home, away).totals(), ", ".join(f"{name} double" for name in names)).agg(
            *[F.sum(name) for name in names]).first()
        cost = sums[0] - scored @ (home, away)
        if cost > before + 1e-12 * abs(before):  # too far: take half the step
            step /= 2
            continue
        found, before = np.array([home, away]), cost
        step = np.linalg.solve([[sums[3], sums[4]], [sums[4], sums[5]]], scored - sums[1:3])
        if np.abs(step).max() <= 1e-8:  # the next error is about the square of this step
            home, away = map(float, found + step)
            strengths = pairs.groupBy("component").applyInPandas(
                lambda group: _Group(group, home, away).strengths(), "team string, attack double, defence double")
            return GoalModel(strengths, away, home - away)


def _fit_together(pairs: DataFrame, scored: tuple[int, int], folder: str) -> GoalModel:
    """Newton steps, each a sparse system of equations with two unknowns a team (see ``equations.solve``): how well
    it attacks, and how much it lets through.  ``base`` and ``home`` follow from these, as expected goals must add up
    to those scored.
    """
    def node(team: str, attacks: bool) -> Column:
        return F.struct(F.lit(attacks).alias("attacks"), F.col(team).alias("team"))

    duels = storage.write_table(pairs.select("n", F.inline(F.array(
        F.struct(node("HomeTeam", True).alias("one"), node("AwayTeam", False).alias("two"), F.lit(True).alias("at_home"),
                 F.col("home_goals").alias("goals")),
        F.struct(node("AwayTeam", True).alias("one"), node("HomeTeam", False).alias("two"), F.lit(False).alias("at_home"),
                 F.col("away_goals").alias("goals"))))), f"{folder}/duels")
    values = duels.select(F.explode(F.array("one", "two")).alias("node")).distinct().withColumn("value", F.lit(0.0))
    moves = values.withColumn("move", F.lit(0.0))
    before, share, first, number = math.inf, 1.0, None, 0
    while True:
        at = f"{folder}/step-{number}"
        number += 1
        values = storage.write_table(moves.select("node", (F.col("value") + F.lit(share) * F.col("move")).alias("value")), f"{at}/values")
        strength = F.col("attack") + F.col("leak")
        rated = storage.write_table(
            duels.join(values.select(F.col("node").alias("one"), F.col("value").alias("attack")), "one")
            .join(values.select(F.col("node").alias("two"), F.col("value").alias("leak")), "two")
            .select("one", "two", "at_home", "goals", (F.col("n") * F.exp(strength)).alias("rate"), (F.col("goals") * strength).alias("gain")),
            f"{at}/rates")
        home_rate, away_rate, gain = rated.agg(F.sum(F.when(F.col("at_home"), F.col("rate"))),
                                               F.sum(F.when(~F.col("at_home"), F.col("rate"))), F.sum("gain")).first()
        cost = (scored[0] * math.log(home_rate) + scored[1] * math.log(away_rate) - gain
                + values.agg(F.sum(F.col("value") ** 2)).first()[0] / 2)
        if cost > before + 1e-12 * abs(before):  # too far: take half the step
            share /= 2
            continue
        expected = F.col("rate") * F.when(F.col("at_home"), scored[0] / home_rate).otherwise(scored[1] / away_rate)
        ends = rated.withColumn("weight", expected).select("at_home", "goals", "weight", F.inline(F.array(
            F.struct(F.col("one").alias("node"), F.col("two").alias("other")), F.struct(F.col("two").alias("node"), F.col("one").alias("other")))))
        sums = ends.groupBy("node").agg(
            F.sum("goals").alias("goals"), F.sum("weight").alias("weight"),
            F.sum(F.when(F.col("at_home"), F.col("weight")).otherwise(0.0)).alias("at_home"),
            F.sum(F.when(F.col("at_home"), 0.0).otherwise(F.col("weight"))).alias("away"))
        nodes = storage.write_table(sums.join(values, "node").select(
            "node", "value", "at_home", "away", (1 + F.col("weight")).alias("diagonal"),
            (F.col("goals") - F.col("weight") - F.col("value")).alias("right")), f"{at}/nodes")
        slope = nodes.agg(F.max(F.abs("right"))).first()[0]
        if slope <= EXACT_GOALS:
            base = math.log(scored[1] / away_rate)
            return GoalModel(_by_team(values), base, math.log(scored[0] / home_rate) - base)
        first = first or slope
        # far from the end, a rough direction does
        step = solve(nodes.drop("value"), ends.select("node", "other", "weight"), min(0.1, max(slope / first, 1e-5)),
                     [("at_home", float(scored[0])), ("away", float(scored[1]))])
        moves = storage.write_table(nodes.select("node", "value").join(step.withColumnRenamed("value", "move"), "node"), f"{at}/moves")
        before, share = cost, 1.0


def result_chances(home_goals: Column, away_goals: Column) -> Column:
    """``p0``, ``p1``, ``p2``: chances of home win, draw and away win if both sides' goals are independent Poisson numbers."""
    most = F.greatest(home_goals, away_goals)
    scores = F.sequence(F.lit(0), F.ceil(most + 12 * F.sqrt(most) + 40).cast("int"))
    none = F.lit(0.0)
    start = F.struct(none.alias("factorial"), none.alias("home"), none.alias("away"), none.alias("p0"), none.alias("p1"), none.alias("p2"))

    def add(state: Column, k: Column) -> Column:
        # factorial is a logarithm; home and away are the chances of fewer than k goals
        factorial = state["factorial"] + F.when(k > 0, F.ln(k.cast("double"))).otherwise(0.0)
        home = F.exp(k * F.ln(home_goals) - home_goals - factorial)
        away = F.exp(k * F.ln(away_goals) - away_goals - factorial)
        return F.struct(factorial.alias("factorial"), (state["home"] + home).alias("home"), (state["away"] + away).alias("away"),
                        (state["p0"] + home * state["away"]).alias("p0"), (state["p1"] + home * away).alias("p1"),
                        (state["p2"] + away * state["home"]).alias("p2"))

    def shares(state: Column) -> Column:
        total = state["p0"] + state["p1"] + state["p2"]
        return F.struct(*[(state[p] / total).alias(p) for p in ("p0", "p1", "p2")])

    return F.aggregate(scores, start, add, shares)


def forecast_goals(matches: DataFrame, model: GoalModel) -> DataFrame:
    """``match_id``, ``home_goals``, ``away_goals``, ``p0``, ``p1`` and ``p2``; teams that the model doesn't know have strengths 0.

    All five are null if the model was fitted to matches without a home goal or without an away goal.
    """
    def of(side: str) -> DataFrame:
        return model.strengths.select(F.col("team").alias(f"{side}Team"), F.col("attack").alias(f"{side}_attack"),
                                      F.col("defence").alias(f"{side}_defence"))

    def goals(own: str, other: str, *terms: float | None) -> Column:
        constant = F.lit(None if None in terms else sum(terms)).cast("double")
        return F.exp(constant + F.coalesce(f"{own}_attack", F.lit(0.0)) - F.coalesce(f"{other}_defence", F.lit(0.0)))

    expected = matches.select("match_id", "HomeTeam", "AwayTeam").join(of("Home"), "HomeTeam", "left").join(of("Away"), "AwayTeam", "left").select(
        "match_id", goals("Home", "Away", model.base, model.home).alias("home_goals"), goals("Away", "Home", model.base).alias("away_goals"))
    return expected.withColumn("chances", result_chances(F.col("home_goals"), F.col("away_goals"))).select(
        "match_id", "home_goals", "away_goals", "chances.p0", "chances.p1", "chances.p2")


def compare_with_market(forecasts: DataFrame, priced: DataFrame) -> DataFrame:
    """Accuracy and Brier scores of ``goals`` and ``market`` forecasts, on the matches that have both and a result.

    ``priced`` needs ``match_id``, ``Result`` and the market's ``p_home``, ``p_draw`` and ``p_away``.
    """
    both = forecasts.join(priced.select("match_id", F.col("Result").alias("label"), "p_home", "p_draw", "p_away"), "match_id").dropna()
    rows = both.select("label", F.inline(F.array(
        F.struct(F.lit("goals").alias("forecast"), "p0", "p1", "p2"),
        F.struct(F.lit("market").alias("forecast"), F.col("p_home").alias("p0"), F.col("p_draw").alias("p1"), F.col("p_away").alias("p2")))))
    return forecast_metrics(rows.withColumn("prediction", argmax3(F.col("p0"), F.col("p1"), F.col("p2"))), ["forecast"])
