"""Forecasts of unplayed matches, rating factors, pool history and simulated seasons, on small made-up leagues."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from matchlab.operators import elo, form, head_to_head
from matchlab.operators.pool_history import pool_history
from matchlab.plans import features, simulation

MATCHES = ("match_id bigint, SeasonFile string, league string, match_date date, HomeTeam string, AwayTeam string, "
           "FTHG int, FTAG int, FTR string, Result int, B365H double, B365D double, B365A double")


def season(n_matches, teams="ABCDEF", seed=1, unplayed=0.0, first_id=0):
    draw, rows = random.Random(seed), []
    for i in range(first_id, first_id + n_matches):
        home, away = draw.sample(teams, 2)
        goals = None if draw.random() < unplayed else (draw.randrange(4), draw.randrange(4))
        result = None if goals is None else 0 if goals[0] > goals[1] else 1 if goals[0] == goals[1] else 2
        rows.append((i, f"f{i * 2 // max(1, n_matches)}", "L", dt.date(2020, 1, 1) + dt.timedelta(i // 2), home, away,
                     *(goals or (None, None)), None, result, 1.5 + draw.random(), 3.0 + draw.random(), 2.5 + draw.random()))
    return rows


def by_match(df):
    return {row["match_id"]: tuple(row)[1:] for row in df.collect()}


def unplayed_features(matches):
    built = features.build_match_features(matches, include_current=False, skip_unplayed=True)
    return built.select("match_id", *form.FORM_COLUMNS, *form.SEASON_COLUMNS, *form.VENUE_COLUMNS, *features.ELO_COLUMNS, *features.H2H_COLUMNS)


def test_unplayed_matches_enter_no_history(spark):
    rows = season(80, "ABCD", unplayed=0.2)
    all_of_them = by_match(unplayed_features(spark.createDataFrame(rows, MATCHES)))
    played = [row for row in rows if row[9] is not None]
    alone = by_match(unplayed_features(spark.createDataFrame(played, MATCHES)))
    assert len(played) < len(rows) and alone == {i: all_of_them[i] for i in alone}
    # a fixture gets what a match played on its day would get
    fixture = next(row for row in rows[60:] if row[9] is None)
    with_score = [row for row in played if row[0] != fixture[0]] + [(*fixture[:6], 1, 0, "H", 0, *fixture[10:])]
    assert by_match(unplayed_features(spark.createDataFrame(with_score, MATCHES)))[fixture[0]] == all_of_them[fixture[0]]
    assert None not in all_of_them[fixture[0]]


def test_without_gaps_the_earlier_means_are_the_same(spark):
    matches = spark.createDataFrame(season(60), MATCHES)
    assert by_match(form.match_form_features(matches, include_current=False, skip_unplayed=True)) == by_match(
        form.match_form_features(matches, include_current=False))
    assert by_match(head_to_head.head_to_head(matches, skip_unplayed=True)) == by_match(head_to_head.head_to_head(matches))
    with pytest.raises(ValueError):
        form.match_form_features(matches, skip_unplayed=True)


def test_k_factors_as_separate_ratings(spark):
    matches = spark.createDataFrame(season(150, unplayed=0.1) + season(60, "UVWX", 2, first_id=500), MATCHES)
    results = {row.match_id: row.Result for row in matches.collect()}
    found = {row.k_factor: (row.n, row.mean_squared_error) for row in elo.compare_k_factors(matches, [3, 20.0, 64]).collect()}
    assert sorted(found) == [3.0, 20.0, 64.0]
    for k, (n, error) in found.items():
        rated = by_match(elo.elo_ratings(matches, k=k, start=0.0))
        misses = [({0: 1, 1: 0.5, 2: 0}[results[i]] - 1 / (1 + 10 ** (-gap / 400))) ** 2 for i, (_, _, gap) in rated.items() if results[i] is not None]
        assert n == len(misses) and error == pytest.approx(np.mean(misses), abs=1e-12)
    assert [tuple(row) for row in elo.compare_k_factors(matches.where("false"), [20]).collect()] == [(20.0, 0, None)]
    with pytest.raises(ValueError):
        elo.compare_k_factors(matches, [20, 20.0])


def union_find(links):
    first = {team: team for link in links for team in link}
    for _ in first:
        for one, other in links:
            first[one] = first[other] = min(first[one], first[other], first[first[one]], first[first[other]])
    return first


def test_pool_history(spark):
    draw = random.Random(5)
    rows = [(label, *draw.choice(["AB", "CD", "EF", "éÉ", "GG"] + ["BC", "Fé", "XA"] * (label > "2011"))) for label in
            ("2010-11", "2011-12", "2013-14", "2012-13") for _ in range(draw.randrange(3, 7))]
    found = {tuple(row) for row in pool_history(spark.createDataFrame(rows, "season_label string, HomeTeam string, AwayTeam string")).collect()}
    expected, before = set(), {}
    for label in sorted({row[0] for row in rows}):
        links = [row[1:] for row in rows if row[0] <= label]
        first = union_find(links)
        for pool in set(first.values()):
            expected.add((label, pool, sum(p == pool for p in first.values()), sum(first[home] == pool for home, _ in links),
                          len({before[team] for team, p in first.items() if p == pool and team in before})))
        before = first
    assert found == expected
    assert pool_history(spark.createDataFrame([], "season_label string, HomeTeam string, AwayTeam string")).count() == 0


def all_outcomes(rows):
    """Expected points and title chances, from every combination of results."""
    teams = sorted({team for row in rows for team in (row[4], row[5])})
    options = []
    for row in rows:
        if None in row[10:13]:
            options.append([(row[9], 1.0)])
        else:
            raw = 1 / np.array(row[10:13])
            options.append(list(enumerate(raw / raw.sum())))
    points, titles = dict.fromkeys(teams, 0.0), dict.fromkeys(teams, 0.0)
    for outcome in itertools.product(*options):
        chance, table = np.prod([p for _, p in outcome]), dict.fromkeys(teams, 0)
        for row, (result, _) in zip(rows, outcome):
            if result is not None:
                table[row[4]] += (3, 1, 0)[result]
                table[row[5]] += (0, 1, 3)[result]
        first = [team for team in teams if table[team] == max(table.values())]
        for team in teams:
            points[team] += chance * table[team]
            titles[team] += chance * (team in first) / len(first)
    return {team: (points[team], titles[team]) for team in teams}


def test_simulated_season_against_all_outcomes(spark, monkeypatch):
    rows = [(*row[:1], "f", *row[2:]) for row in season(8, "ABCD")]
    rows[3], rows[5] = (*rows[3][:9], 2, None, 3.0, 2.0), (*rows[5][:9], None, 2.0, None, None)
    rows += [(i, "none", "L", None, "A", "B", None, None, None, None, None, None, None) for i in (70, 71)]
    matches = spark.createDataFrame(rows, MATCHES)
    found = {(row.SeasonFile, row.Team): (row.expected_points, row.title_chance) for row in simulation.simulate_seasons(matches).collect()}
    exact = {("f", team): values for team, values in all_outcomes(rows[:8]).items()} | {("none", "A"): (0, 0.5), ("none", "B"): (0, 0.5)}
    assert found.keys() == exact.keys()
    for team, (points, title) in exact.items():
        assert found[team][0] == pytest.approx(points) and abs(found[team][1] - title) < 0.02
    assert sum(title for (file, _), (_, title) in found.items() if file == "f") == pytest.approx(1)
    monkeypatch.setattr(simulation, "_HELD_TEAMS", 2)
    again = simulation.simulate_seasons(matches.repartition(5)).collect()
    assert {(row.SeasonFile, row.Team): row.title_chance for row in again} == pytest.approx({team: title for team, (_, title) in found.items()})


def test_only_seasons_spread_over_tasks_send_points_on(spark, monkeypatch):
    matches = spark.createDataFrame(season(60, "ABCD"), MATCHES)  # two files
    settled = simulation.play_seasons(matches, runs=50).collect()
    assert len(settled) == 8 and all(row.points is None and 0 <= row.title_chance <= 1 for row in settled)
    monkeypatch.setattr(simulation, "_HELD_TEAMS", 2)
    assert all(len(row.points) == 4 * 50 and row.title_chance is None for row in simulation.play_seasons(matches, runs=50).collect())


@pytest.mark.parametrize("include_current", [False, True])
def test_window_tasks_stay_small_as_matches_grow(spark, monkeypatch, include_current):
    # made-up matches of 40 teams
    matches = spark.range(400).selectExpr(
        "id AS match_id", "'A 2019-20.csv' AS SeasonFile", "date_add(date'2019-08-01', int(id div 20)) AS match_date",
        "concat('t', id % 20) AS HomeTeam", "concat('t', 20 + (id * 7) % 20) AS AwayTeam", "int(id % 4) AS FTHG", "int(id % 3) AS FTAG",
        "int(id % 3) AS Result")
    expected = form.match_form_features(matches, include_current=include_current)
    monkeypatch.setattr(form, "ROWS_PER_TASK", 40)
    assert form._by_team(matches).rdd.getNumPartitions() == 20
    found = form.match_form_features(matches, include_current=include_current)
    assert found.count() == 400 and found.exceptAll(expected).isEmpty()
